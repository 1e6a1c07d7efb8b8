"""Jobs over zone irrigation and lighting telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import IRRIGATION_TYPES
from growlake.operators import sequence as S
from growlake.operators.refine import first_arrival
from growlake.session import use_utc
from growlake.sources.tables import read_table

ORDER = ["timestamp", "event_id"]
ZONE = ["facility_id", "zone_id"]


def irrigation_events(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return first_arrival(read_table(spark, base, "irrigation_readings"))


def irrigation_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive active irrigation readings of a zone collapsed into runs.

    A run starts at an active reading whose predecessor is inactive (or
    absent) and ends at the first inactive reading after it.
    """
    ev = irrigation_events(spark, base).select(
        "event_id", C.upper_trim("facility_id").alias("facility_id"), C.upper_trim("zone_id").alias("zone_id"),
        "timestamp", F.coalesce(F.col("irrigation_active"), F.lit(False)).alias("active"),
        "water_delivered_liters").filter(F.col("facility_id").isNotNull() & F.col("zone_id").isNotNull())
    b = S.hour_bucket("timestamp")
    n = S.with_neighbors(ev, ZONE, ORDER, ["active"], b, nxt=False)
    start = F.col("active") & (F.col("is_first") | ~F.col("prev_active"))
    n = n.withColumn("_start", start).drop("is_first", "is_last")
    r = S.running_count(n, ZONE, ORDER, F.col("_start"), "_run", b)
    # The reading that ends a run is the first inactive one after it; it
    # carries the run number of the run it closes.
    runs = r.filter("active").groupBy(*ZONE, "_run").agg(
        F.min_by(F.col("timestamp"), F.struct(*ORDER)).alias("start_time"),
        F.count("*").alias("readings"), F.max("water_delivered_liters").alias("water_liters"))
    ends = r.filter(~F.col("active") & (F.col("_run") > 0)).groupBy(*ZONE, "_run").agg(
        F.min_by(F.col("timestamp"), F.struct(*ORDER)).alias("end_time"))
    return runs.join(ends, [*ZONE, "_run"], "left").select(*ZONE, "start_time", "end_time", "readings",
                                                            "water_liters")


def irrigation_rules() -> Column:
    """Names of the presence and range rules an irrigation event breaks."""
    nums = ["flow_rate_liters_per_minute", "pressure_kpa", "irrigation_duration_seconds", "water_delivered_liters",
            "nutrient_solution_delivered_liters"]
    rules = [("facility_id_missing", C.is_missing("facility_id")), ("zone_id_missing", C.is_missing("zone_id")),
             ("event_type_enum", ~F.coalesce(F.col("event_type").isin(*IRRIGATION_TYPES), F.lit(False)))]
    rules += [(f"{c}_range", F.col(c).isNull() | (F.col(c) < 0)) for c in nums]
    return C.rule_array(rules)


def irrigation_rule_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every presence and range rule each irrigation event breaks."""
    errors = irrigation_events(spark, base).select("event_id", irrigation_rules().alias("errors"))
    return errors.withColumn("valid", F.size("errors") == 0)


def lighting_summary(spark: SparkSession, base: str) -> DataFrame:
    """Enabled readings and the range of intensity, photoperiod and light integral per site."""
    use_utc(spark)
    ev = first_arrival(read_table(spark, base, "lighting_readings"))
    aggs = [F.count("*").alias("readings"), F.count_if(F.col("lighting_enabled") == F.lit(True)).alias("enabled_readings")]
    for c, n in (("lighting_intensity_percent", "intensity"), ("photoperiod_hours", "photoperiod"),
                 ("daily_light_integral", "dli")):
        aggs += [F.avg(c).alias(f"mean_{n}"), F.min(c).alias(f"min_{n}"), F.max(c).alias(f"max_{n}")]
    return ev.groupBy(C.upper_trim("facility_id").alias("facility_id")).agg(*aggs)
