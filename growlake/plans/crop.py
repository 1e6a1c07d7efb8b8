"""Jobs over crop lifecycle and crop telemetry events."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growlake.functions import columns as C
from growlake.functions.lookups import (
    CROP_EVENT_TYPES, CROP_LIFECYCLE_TYPES, CROP_TELEMETRY_TYPES, LIFECYCLE_STAGES,
)
from growlake.operators import sequence as S
from growlake.operators.refine import first_arrival
from growlake.operators.joins import asof_latest
from growlake.session import use_utc
from growlake.sources.tables import read_table

ORDER = ["timestamp", "event_id"]
AS_OF_DATE = "2026-05-18"


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "crop_readings")


def events(spark: SparkSession, base: str) -> DataFrame:
    return first_arrival(readings(spark, base))


def telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Crop telemetry events, one per event_id."""
    return events(spark, base).filter(F.col("event_type").isin(*CROP_TELEMETRY_TYPES))


def profiles(spark: SparkSession, base: str) -> DataFrame:
    """The fixed ten-row crop profile table, keyed by lower-cased display name."""
    cs = read_table(spark, base, "crop_specs")
    return F.broadcast(cs.withColumn("_name", F.lower(F.trim("display_name"))))


def with_profile(df: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    p = profiles(spark, base)
    return df.join(p, F.lower(F.trim(df["crop_type"])) == p["_name"], "left")


def stress_score() -> Column:
    """Environmental stress against the crop optimum; null if an input is missing."""
    return (F.lit(0.20) * F.abs(F.col("ambient_temperature_celsius") - F.col("optimal_temp_c"))
            + F.lit(0.05) * F.abs(F.col("ambient_humidity_percent") - F.col("optimal_humidity_pct"))
            + F.lit(4.0) * F.abs(F.col("water_ph") - F.col("optimal_ph"))
            + F.lit(1.5) * F.abs(F.col("electrical_conductivity") - F.col("optimal_ec")))


def health_delta(s: Column) -> Column:
    return (F.when(s.isNull(), F.lit(None)).when(s <= 1, F.lit(0.05)).when(s <= 3, F.lit(-0.01))
            .when(s <= 6, F.lit(-0.05)).otherwise(F.lit(-0.10)))


def batches(spark: SparkSession, base: str) -> DataFrame:
    """One row per crop batch: site of its latest row, whether it was harvested,
    whether it ever went inactive, and its latest row's stage, health and age."""
    ev = events(spark, base).withColumn("stage", C.upper_trim("lifecycle_stage"))
    return ev.groupBy("crop_batch_id").agg(
        F.max_by(F.struct(C.upper_trim("facility_id").alias("facility_id"), F.col("stage"),
                          F.col("health_score"), F.col("age_days"), F.col("crop_type")),
                 F.struct(*ORDER)).alias("_last"),
        F.max((F.col("stage") == "HARVESTED").cast("int")).alias("_harvested"),
        F.max((F.col("is_active") == F.lit(False)).cast("int")).alias("_inactive"),
    ).select("crop_batch_id", "_last.*", (F.coalesce("_harvested", F.lit(0)) == 1).alias("harvested"),
             (F.coalesce("_inactive", F.lit(0)) == 1).alias("went_inactive"))


def crop_stage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Batches per current stage with mean health and age, plus an ALL row."""
    b = batches(spark, base)
    active = (F.col("stage") != "HARVESTED") & ~F.col("went_inactive")
    metrics = [F.count("*").alias("batches"), F.avg("health_score").alias("mh"), F.avg("age_days").alias("ma"),
               F.count_if(F.coalesce(active, F.lit(False))).alias("active_batches"),
               F.count_if(F.col("stage") == "HARVESTED").alias("harvested_batches")]
    per_stage = b.filter(F.col("stage").isin(*LIFECYCLE_STAGES)).groupBy(
        F.col("stage").alias("lifecycle_stage")).agg(*metrics)
    overall = b.agg(*metrics).withColumn("lifecycle_stage", F.lit("ALL"))
    stages = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in LIFECYCLE_STAGES])).alias("lifecycle_stage"))
    filled = stages.join(per_stage, "lifecycle_stage", "left").unionByName(overall)
    return filled.select("lifecycle_stage", F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
                         F.coalesce("mh", F.lit(0.0)).alias("mean_health"), F.coalesce("ma", F.lit(0.0)).alias("mean_age"),
                         F.coalesce("active_batches", F.lit(0)).cast("long").alias("active_batches"),
                         F.coalesce("harvested_batches", F.lit(0)).cast("long").alias("harvested_batches"))


def crop_health_score_parts(spark: SparkSession, base: str) -> DataFrame:
    b = batches(spark, base).filter(~F.col("harvested") & ~F.col("went_inactive")).select(
        "crop_batch_id", F.col("facility_id").alias("_site"))
    rows = with_profile(events(spark, base).join(b, "crop_batch_id"), spark, base)
    s = stress_score()
    g = rows.groupBy(F.col("_site").alias("facility_id")).agg(
        F.avg("health_score").alias("a"),
        F.try_divide(F.lit(100.0) * F.count_if(s <= 1), F.count(s)).alias("b"))
    return g.withColumn("value", F.try_divide(F.coalesce(F.col("a"), F.lit(0.0)) + F.coalesce(F.col("b"), F.lit(0.0)),
                                              F.col("a").isNotNull().cast("int") + F.col("b").isNotNull().cast("int")))


def crop_health_score(spark: SparkSession, base: str) -> DataFrame:
    """Composite crop health of active batches per site."""
    g = crop_health_score_parts(spark, base)
    return g.select("facility_id", *C.kpi_columns(F.col("value"), 95.0, F.col("value") >= 95))


def crop_mortality_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of batches per site that failed before harvest."""
    b = batches(spark, base)
    failed = ~F.col("harvested") & (F.col("went_inactive") | F.coalesce(F.col("health_score") < 20, F.lit(False)))
    g = b.groupBy("facility_id").agg((F.lit(100.0) * F.count_if(failed) / F.count("*")).alias("v"))
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 5.0, F.col("v") < 5))


def crop_batch_report(spark: SparkSession, base: str) -> DataFrame:
    """Outcome, duration, yield against target, water and nutrients used and mean stress of every batch."""
    ev = with_profile(events(spark, base), spark, base)
    order, stage = F.struct(*ORDER), C.upper_trim("lifecycle_stage")

    def last(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), order)).alias(name)

    stress = F.when(F.col("event_type").isin(*CROP_TELEMETRY_TYPES), stress_score())
    g = ev.groupBy("crop_batch_id").agg(
        F.max_by(F.struct(C.upper_trim("facility_id").alias("facility_id"), F.trim("crop_type").alias("crop_type"), "health_score"),
                 order).alias("_last"),
        F.bool_or(F.coalesce(stage == "HARVESTED", F.lit(False))).alias("harvested"),
        F.bool_or(F.coalesce(~F.col("is_active"), F.lit(False))).alias("went_inactive"),
        (C.seconds_between(F.max("timestamp"), F.min("timestamp")) / 86400.0).alias("observed_days"),
        last("biomass_grams"), last("target_biomass_g"),
        F.coalesce(F.sum("water_consumption_liters"), F.lit(0.0)).alias("water_liters"),
        F.coalesce(F.sum("nutrient_consumption_grams"), F.lit(0.0)).alias("nutrient_grams"),
        F.avg(stress).alias("mean_stress"))
    outcome = F.when(F.col("harvested"), "harvested").when(
        F.col("went_inactive") | (F.col("_last.health_score") < 20), "failed").otherwise("growing")
    biomass, target = F.col("biomass_grams"), F.col("target_biomass_g")
    return g.select("crop_batch_id", "_last.facility_id", "_last.crop_type", outcome.alias("outcome"), "observed_days", "biomass_grams",
                    F.when(target > 0, 100.0 * biomass / target).alias("attainment_pct"), "water_liters", "nutrient_grams",
                    F.when(biomass > 0, F.col("water_liters") / (biomass / 1000.0)).alias("water_l_per_kg"), "mean_stress")


def cycle_completion_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of batches per site that reached harvest."""
    b = batches(spark, base)
    g = b.groupBy("facility_id").agg((F.lit(100.0) * F.count_if("harvested") / F.count("*")).alias("v"))
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 98.0, F.col("v") >= 98))


def biomass_attainment(spark: SparkSession, base: str) -> DataFrame:
    """Actual biomass against profile biomass for age, per site, as a ratio of sums."""
    ev = with_profile(events(spark, base).filter(F.col("biomass_grams").isNotNull() & F.col("age_days").isNotNull()),
                      spark, base).filter(F.col("crop_key").isNotNull())
    g = ev.groupBy(C.upper_trim("facility_id").alias("facility_id")).agg(
        F.sum("biomass_grams").alias("act"), F.sum(F.col("biomass_rate_g_day") * F.col("age_days")).alias("exp"))
    v = F.when(F.col("exp") != 0, F.lit(100.0) * F.col("act") / F.col("exp"))
    return g.select("facility_id", *C.kpi_columns(v, 95.0, v >= 95))


def enrich_crop_profile(spark: SparkSession, base: str) -> DataFrame:
    """Crop profile attached to each crop event by display name."""
    ev = with_profile(events(spark, base).select("event_id", "crop_type"), spark, base)
    return ev.select("event_id", "crop_type", "crop_key", "optimal_temp_c", "optimal_humidity_pct",
                     "optimal_ph", "optimal_ec", "biomass_rate_g_day")


def growth_rate() -> Column:
    t, rh = F.col("ambient_temperature_celsius"), F.col("ambient_humidity_percent")
    return (F.col("health_score") / 100.0 * F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(t - 22) / 10.0)
            * F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(rh - 65) / 25.0)
            * (F.lit(1.0) - F.lit(0.005) * F.col("environmental_stress_index")))


def expected_growth(spark: SparkSession, base: str) -> DataFrame:
    """Expected growth rate, biomass, water and nutrient use from observed conditions."""
    ev = telemetry(spark, base)
    g = growth_rate()
    g = F.when(F.col("ambient_temperature_celsius").isNotNull() & F.col("ambient_humidity_percent").isNotNull(), g)
    biomass = F.lit(10.0) * F.col("age_days") * g * (F.lit(1.0) - F.lit(0.004) * F.col("environmental_stress_index"))
    water = F.lit(0.002) * biomass
    return ev.select("event_id", g.alias("expected_growth_rate"), biomass.alias("expected_biomass_g"),
                     water.alias("expected_water_l"), (F.lit(45.0) * water).alias("expected_nutrient_g"))


def expected_stage(spark: SparkSession, base: str) -> DataFrame:
    """Expected growth stage and days to harvest from age and the crop's stage lengths."""
    ev = with_profile(events(spark, base), spark, base)
    g, s, v, m = (F.col(c) for c in ("germination_days", "seedling_days", "vegetative_days", "maturity_days"))
    age = F.col("age_days")
    stage = (F.when(age.isNull() | F.col("crop_key").isNull(), F.lit(None)).when(age < g, "GERMINATION")
             .when(age < g + s, "SEEDLING").when(age < g + s + v, "VEGETATIVE")
             .when(age < g + s + v + m, "MATURE").otherwise("HARVESTED"))
    left = F.when(stage.isNotNull(), F.greatest(F.lit(0.0), (g + s + v + m).cast("double") - age))
    return ev.select("event_id", stage.alias("expected_stage"), left.alias("days_to_harvest"),
                     F.when(stage.isNotNull(), F.coalesce(stage == C.upper_trim("lifecycle_stage"), F.lit(False)))
                     .alias("matches"))


def score_crop_stress(spark: SparkSession, base: str) -> DataFrame:
    """Stress of each telemetry reading against its crop optimum, and the health change it implies."""
    ev = with_profile(telemetry(spark, base), spark, base)
    s = stress_score()
    return ev.select("event_id", "crop_batch_id", s.alias("stress_score"), health_delta(s).alias("health_delta"))


def _zone(df: DataFrame) -> DataFrame:
    return df.withColumn("_fac", C.upper_trim("facility_id")).withColumn("_zone", C.upper_trim("zone_id"))


def irrigation_match(spark: SparkSession, base: str) -> DataFrame:
    """Each crop telemetry event with the latest irrigation reading of its zone within six hours."""
    left = _zone(telemetry(spark, base))
    irr = _zone(first_arrival(read_table(spark, base, "irrigation_readings"))).select(
        "_fac", "_zone", F.col("event_id").alias("irrigation_event_id"),
        F.col("timestamp").alias("irrigation_timestamp"), "irrigation_active", "flow_rate_liters_per_minute",
        "water_delivered_liters", "irrigation_duration_seconds")
    return asof_latest(left, irr, ["_fac", "_zone"], "timestamp", "irrigation_timestamp", "irrigation_event_id",
                       ["irrigation_event_id", "irrigation_timestamp", "irrigation_active",
                        "flow_rate_liters_per_minute", "water_delivered_liters", "irrigation_duration_seconds"],
                       "_irr", tolerance_seconds=6 * 3600)


def crop_asof_irrigation(spark: SparkSession, base: str) -> DataFrame:
    """The latest irrigation reading of each crop event's zone at or before it, within six hours."""
    j = irrigation_match(spark, base)
    return j.select("event_id", "_irr.irrigation_event_id", "_irr.irrigation_timestamp", "_irr.irrigation_active",
                    "_irr.flow_rate_liters_per_minute", "_irr.water_delivered_liters")


def water_balance(spark: SparkSession, base: str) -> DataFrame:
    """Water demand of each crop reading against the irrigation delivered to its zone."""
    j = irrigation_match(spark, base)
    g = F.when(F.col("ambient_temperature_celsius").isNotNull() & F.col("ambient_humidity_percent").isNotNull(),
               growth_rate())
    demand = F.lit(0.2) * g
    delivered = F.coalesce(F.col("_irr.water_delivered_liters"), F.lit(0.0))
    expected = F.col("_irr.flow_rate_liters_per_minute") * F.col("_irr.irrigation_duration_seconds") / 60.0
    return j.select("event_id", demand.alias("demand_l"), delivered.alias("delivered_l"),
                    F.when(demand.isNotNull(), F.greatest(F.lit(0.0), demand - delivered)).alias("deficit_l"),
                    F.when(demand.isNotNull(), F.greatest(F.lit(0.0), delivered - demand)).alias("surplus_l"),
                    F.when(F.col("_irr").isNotNull(), expected).alias("expected_delivery_l"),
                    F.when(F.col("_irr").isNotNull(), F.lit(0.05) * expected).alias("expected_nutrient_l"))


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative water consumption of each crop batch over its telemetry."""
    ev = telemetry(spark, base).filter(F.col("crop_batch_id").isNotNull())
    r = S.running_sum(ev, ["crop_batch_id"], ORDER, F.col("water_consumption_liters"), "cumulative_water_liters",
                      S.hour_bucket("timestamp"))
    return r.select("event_id", "crop_batch_id", "timestamp", "cumulative_water_liters")


# A clamp-add step maps h to min(max(h + a, lo), hi); such maps compose into
# another map of the same form, which lets the clamped health recurrence be
# summarised per bucket and chained across buckets.


def _identity() -> Column:
    return F.struct(F.lit(0.0).alias("a"), F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"))


def _compose(acc: Column, step: Column) -> Column:
    """acc followed by step."""
    def clamp(x: Column) -> Column:
        return F.least(step["hi"], F.greatest(step["lo"], x))
    return F.struct((acc["a"] + step["a"]).alias("a"), clamp(acc["lo"] + step["a"]).alias("lo"),
                    clamp(acc["hi"] + step["a"]).alias("hi"))


def _apply(m: Column, h: Column) -> Column:
    return F.least(m["hi"], F.greatest(m["lo"], h + m["a"]))


def crop_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Health accumulated over observed conditions, clamped at every step, and developmental age."""
    ev = with_profile(telemetry(spark, base).filter(F.col("crop_batch_id").isNotNull()), spark, base)
    ev = ev.withColumn("_d", F.coalesce(health_delta(stress_score()), F.lit(0.0)))
    key = ["crop_batch_id"]
    ev = S.with_neighbors(ev, key, ORDER, ["timestamp"], S.hour_bucket("timestamp"), nxt=False)
    step = F.when(F.col("is_first"), F.struct(F.lit(0.0).alias("a"), F.col("health_score").cast("double").alias("lo"),
                                               F.col("health_score").cast("double").alias("hi"))) \
        .otherwise(F.struct(F.col("_d").alias("a"), F.lit(0.0).alias("lo"), F.lit(100.0).alias("hi")))
    ev = ev.withColumn("_step", step).withColumn(S.BUCKET, F.date_trunc("hour", "timestamp"))
    w = Window.partitionBy(*key, S.BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    prefix = F.aggregate(F.collect_list("_step").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                         _identity(), _compose)
    ev = ev.withColumn("_prefix", prefix)
    summary = ev.groupBy(*key, S.BUCKET).agg(F.max_by("_prefix", F.struct(*ORDER)).alias("_m")).select(
        *key, S.BUCKET, F.col("_m.a").alias("a"), F.col("_m.lo").alias("lo"), F.col("_m.hi").alias("hi"))
    schema = T.StructType([T.StructField("crop_batch_id", T.StringType()),
                           T.StructField(S.BUCKET, T.TimestampType()), T.StructField("_h_in", T.DoubleType())])

    bucket = S.BUCKET

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(bucket)
        h, entering = None, []
        for a, lo, hi in zip(pdf["a"].values, pdf["lo"].values, pdf["hi"].values):
            entering.append(h)
            x = 0.0 if h is None else h
            h = float(min(hi, max(lo, x + a)))
        return pd.DataFrame({"crop_batch_id": pdf["crop_batch_id"].values, bucket: pdf[bucket].values,
                             "_h_in": pd.array(entering, dtype="Float64").astype("float64")})

    entering = summary.groupBy(*key).applyInPandas(chain, schema)
    ev = ev.join(entering, [*key, S.BUCKET], "left")
    ev = ev.withColumn("exposure_health", _apply(F.col("_prefix"), F.coalesce(F.col("_h_in"), F.lit(0.0))))
    ev = ev.drop(S.BUCKET, "prev_timestamp", "is_first", "is_last")
    ev = S.with_neighbors(ev, key, ORDER, ["timestamp", "exposure_health"], S.hour_bucket("timestamp"), nxt=False)
    ph = F.col("prev_exposure_health")
    f = (F.when(ph >= 90, 1.0).when(ph >= 75, 0.9).when(ph >= 60, 0.75).when(ph >= 40, 0.5)
         .when(ph >= 20, 0.25).otherwise(0.0))
    days = C.seconds_between("timestamp", "prev_timestamp") / 86400.0
    inc = F.when(F.col("is_first"), F.col("age_days")).otherwise(days * f)
    ev = S.running_sum(ev, key, ORDER, inc, "dev_age_days", S.hour_bucket("timestamp"))
    return ev.select("event_id", "crop_batch_id", "exposure_health", "dev_age_days")


STAGE_ORDINAL = {s: i + 1 for i, s in enumerate(LIFECYCLE_STAGES)}


def stage_order_violations(spark: SparkSession, base: str) -> DataFrame:
    """Lifecycle events that regress, repeat or skip a growth stage within their batch."""
    ev = events(spark, base).filter(F.col("event_type").isin(*CROP_LIFECYCLE_TYPES)).withColumn(
        "stage", C.upper_trim("lifecycle_stage")).filter(F.col("stage").isin(*LIFECYCLE_STAGES))
    ordinal = F.create_map(*[x for k, v in STAGE_ORDINAL.items() for x in (F.lit(k), F.lit(v))])
    ev = ev.withColumn("ord", F.try_element_at(ordinal, F.col("stage")))
    n = S.with_neighbors(ev.filter(F.col("crop_batch_id").isNotNull()), ["crop_batch_id"], ORDER,
                         ["stage", "ord"], S.hour_bucket("timestamp"), nxt=False)
    kind = (F.when(F.col("ord") < F.col("prev_ord"), "regressed").when(F.col("ord") == F.col("prev_ord"), "repeated")
            .when(F.col("ord") > F.col("prev_ord") + 1, "skipped"))
    return n.filter(~F.col("is_first") & kind.isNotNull()).select(
        "event_id", "crop_batch_id", F.col("prev_stage").alias("previous_stage"),
        F.col("stage").alias("lifecycle_stage"), kind.alias("kind"))


def crop_rule_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every presence, enum and range rule each crop event breaks."""
    ev = events(spark, base)

    def opt(c: str, lo: float | None, hi: float | None) -> Column:
        v = F.col(c)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < lo)
        if hi is not None:
            bad = bad | (v > hi)
        return v.isNotNull() & bad

    rules = C.rule_array([
        ("crop_batch_id_missing", C.is_missing("crop_batch_id")),
        ("facility_id_missing", C.is_missing("facility_id")),
        ("crop_type_missing", C.is_missing("crop_type")),
        ("event_type_enum", ~F.coalesce(F.col("event_type").isin(*CROP_EVENT_TYPES), F.lit(False))),
        ("lifecycle_stage_enum", ~F.coalesce(C.upper_trim("lifecycle_stage").isin(*LIFECYCLE_STAGES), F.lit(False))),
        ("age_days_range", F.col("age_days").isNull() | (F.col("age_days") < 0)),
        ("health_score_range", F.col("health_score").isNull() | ~C.between(F.col("health_score"), 0, 100)),
        ("electrical_conductivity_range", opt("electrical_conductivity", 0, None)),
        ("simulation_cycle_range", opt("simulation_cycle", 0, None)),
        ("ambient_humidity_percent_range", opt("ambient_humidity_percent", 0, 100)),
        ("ambient_temperature_celsius_range", opt("ambient_temperature_celsius", -20, None)),
        ("water_ph_range", opt("water_ph", 0, 14)),
    ])
    return ev.select("event_id", rules.alias("errors")).withColumn("valid", F.size("errors") == 0)


def crop_date_errors(spark: SparkSession, base: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Planting and harvest dates checked for impossible orderings."""
    ev = events(spark, base).filter(F.col("planting_date").isNotNull())
    p, e, a = F.col("planting_date"), F.col("expected_harvest_date"), F.col("actual_harvest_date")
    rules = C.rule_array([
        ("planting_in_future", p > F.to_date(F.lit(as_of))),
        ("expected_before_planting", e.isNotNull() & (e <= p)),
        ("actual_without_harvest", a.isNotNull() & ~F.coalesce(C.upper_trim("lifecycle_stage") == "HARVESTED",
                                                                F.lit(False))),
        ("actual_before_planting", a.isNotNull() & (a < p)),
    ])
    return ev.select("event_id", "crop_batch_id", rules.alias("errors")).withColumn("valid", F.size("errors") == 0)


def top_crops(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each site's `k` most developed batches by current age (a top-k report)."""
    b = batches(spark, base)
    w = Window.partitionBy("facility_id").orderBy(F.col("age_days").desc_nulls_last(), F.col("crop_batch_id"))
    r = b.withColumn("rank", F.row_number().over(w).cast("int"))
    return r.filter(F.col("rank") <= k).select("facility_id", "rank", "crop_batch_id", "crop_type", "age_days")
