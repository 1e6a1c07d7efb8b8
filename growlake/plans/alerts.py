"""Jobs over raised alerts: summaries, open critical alerts, response times
and incident merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import ALERT_SEVERITIES, DEFAULT_AS_OF
from growlake.operators import sequence as S
from growlake.session import use_utc
from growlake.sources.tables import read_table


def alerts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "alerts")


def alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alerts by severity and type, with the true-positive rate where labelled."""
    a = alerts(spark, base)
    g = a.groupBy(C.upper_trim("severity").alias("severity"), "alert_type").agg(
        F.count("*").alias("alerts"), F.count("true_positive").alias("labelled"),
        F.count_if(F.col("true_positive") == F.lit(True)).alias("true_positives"))
    return g.withColumn("tp_rate_pct", F.when(F.col("labelled") > 0,
                                              F.lit(100.0) * F.col("true_positives") / F.col("labelled")))


def open_critical(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Critical alerts raised by `as_of` and not resolved by then."""
    t = F.lit(as_of).cast("timestamp")
    a = alerts(spark, base)
    return a.filter((C.upper_trim("severity") == "CRITICAL") & (F.col("raised_at") <= t)
                    & (F.col("resolved_at").isNull() | (F.col("resolved_at") > t))).withColumn(
        "facility_id", C.upper_trim("facility_id"))


def active_critical_alerts(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Unresolved critical alerts per site at `as_of`."""
    counts = open_critical(spark, base, as_of).groupBy("facility_id").agg(F.count("*").alias("n"))
    sites = read_table(spark, base, "farm_sites").select("facility_id")
    j = sites.join(counts, "facility_id", "left")
    v = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    return j.select("facility_id", *C.kpi_columns(v, 0.0, v == 0))


def alert_response_time(spark: SparkSession, base: str) -> DataFrame:
    """Mean minutes from raising to acknowledgement per site."""
    a = alerts(spark, base).filter(F.col("acknowledged_at").isNotNull()
                                   & (F.col("acknowledged_at") >= F.col("raised_at")))
    g = a.groupBy(C.upper_trim("facility_id").alias("facility_id")).agg(
        F.avg(C.seconds_between("acknowledged_at", "raised_at") / 60.0).alias("v"))
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 5.0, F.col("v") < 5))


SEVERITY_RANK = {s: i + 1 for i, s in enumerate(ALERT_SEVERITIES)}


def alert_incidents(spark: SparkSession, base: str, gap_minutes: float = 10.0) -> DataFrame:
    """Repeated alerts of one entity and type merged into incidents split by quiet gaps."""
    key = ["entity_id", "alert_type"]
    a = alerts(spark, base).select(*key, "alert_id", "raised_at", C.upper_trim("severity").alias("sev"))
    order = ["raised_at", "alert_id"]
    b = S.hour_bucket("raised_at")
    n = S.with_neighbors(a, key, order, ["raised_at"], b, nxt=False)
    new = F.col("is_first") | (C.seconds_between("raised_at", "prev_raised_at") > gap_minutes * 60)
    n = n.withColumn("_new", new).drop("is_first", "is_last")
    r = S.running_count(n, key, order, F.col("_new"), "_inc", b)
    rank = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    r = r.withColumn("_rank", F.try_element_at(rank, F.col("sev")))
    g = r.groupBy(*key, "_inc").agg(F.min("raised_at").alias("incident_start"), F.max("raised_at").alias("incident_end"),
                                    F.count("*").alias("alerts"), F.max("_rank").alias("_mx"))
    names = F.array(*[F.lit(s) for s in ALERT_SEVERITIES])
    return g.select(*key, "incident_start", "incident_end", "alerts",
                    F.when(F.col("_mx").isNotNull(), F.element_at(names, F.col("_mx").cast("int"))).alias("max_severity"))
