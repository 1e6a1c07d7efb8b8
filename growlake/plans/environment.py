"""Jobs over environmental sensor readings.

A sensor is (facility, sensor type); readings arrive in a few non-canonical
units, so most jobs first convert values with `converted()`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import (
    CANONICAL_UNITS, OPERATING_RANGES, PLAUSIBLE_RANGES, SAFE_BANDS, SENSOR_STATUSES, SENSOR_TYPES,
    STABILITY_TYPES, UNIT_CONVERSIONS, WARNING_MARGINS,
)
from growlake.operators import sequence as S
from growlake.operators.refine import first_arrival
from growlake.operators.ordering import exact_percentile
from growlake.plans.equipment import span_bounds
from growlake.session import use_utc
from growlake.sources.tables import read_table

ORDER = ["timestamp", "event_id"]
SENSOR = ["facility_id", "sensor_type"]


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_readings")


def events(spark: SparkSession, base: str) -> DataFrame:
    """One row per event_id."""
    return first_arrival(readings(spark, base))


def convert(value: Column, unit: Column) -> tuple[Column, Column, Column]:
    """(value, unit, converted) with the three non-canonical units converted."""
    u = F.trim(unit)
    v_out, u_out, done = value, unit, F.lit(False)
    for src, (dst, scale, offset) in UNIT_CONVERSIONS.items():
        hit = u == F.lit(src)
        v_out = F.when(hit, (value + F.lit(offset)) * F.lit(scale)).otherwise(v_out)
        u_out = F.when(hit, F.lit(dst)).otherwise(u_out)
        done = F.when(hit, F.lit(True)).otherwise(done)
    return v_out, u_out, F.coalesce(done, F.lit(False))


def converted(spark: SparkSession, base: str) -> DataFrame:
    """Events with `value` in the canonical unit and `stype` trimmed and lower-cased."""
    ev = events(spark, base)
    v, _, _ = convert(F.col("sensor_value"), F.col("unit"))
    return ev.withColumn("value", v).withColumn("stype", C.lower_trim("sensor_type"))


def by_type(stype: Column, table: dict, make) -> Column:
    """Chain `make(lo, hi)` over a per-type table; null for unknown types."""
    out = F.lit(None)
    for t, bounds in table.items():
        if bounds is None:
            continue
        out = F.when(stype == F.lit(t), make(*bounds)).otherwise(out)
    return out


def plausible(value: Column, stype: Column) -> Column:
    """True inside the type's plausible range, false outside or for unknown types."""
    return F.coalesce(by_type(stype, PLAUSIBLE_RANGES, lambda lo, hi: C.between(value, lo, hi)), F.lit(False))


def clean_series(spark: SparkSession, base: str) -> DataFrame:
    """Converted, non-null, plausible readings keyed by normalised sensor."""
    c = converted(spark, base)
    return c.filter(F.col("value").isNotNull() & plausible(F.col("value"), F.col("stype"))).select(
        "event_id", C.upper_trim("facility_id").alias("facility_id"), F.col("stype").alias("sensor_type"),
        "timestamp", "value")


def standardize_units(spark: SparkSession, base: str) -> DataFrame:
    """Readings in other units converted to their sensor type's canonical unit."""
    ev = events(spark, base)
    v, u, done = convert(F.col("sensor_value"), F.col("unit"))
    return ev.select("event_id", "sensor_type", v.alias("sensor_value"), u.alias("unit"), done.alias("converted"))


def impute_missing(spark: SparkSession, base: str) -> DataFrame:
    """Missing values filled with the exact median of the same sensor and unit."""
    ev = events(spark, base).select("event_id", C.upper_trim("facility_id").alias("facility_id"),
                                    C.lower_trim("sensor_type").alias("sensor_type"), "unit", "sensor_value")
    grp = ev.withColumn("_u", F.coalesce(F.col("unit"), F.lit("\u0000null")))
    med = exact_percentile(grp, ["facility_id", "sensor_type", "_u"], "sensor_value", 0.5, "_median").select(
        F.col("facility_id").alias("_mf"), F.col("sensor_type").alias("_mt"), F.col("_u").alias("_mu"), "_median")
    j = grp.join(med, [grp["facility_id"].eqNullSafe(med["_mf"]), grp["sensor_type"].eqNullSafe(med["_mt"]),
                       grp["_u"] == med["_mu"]], "left")
    imputed = F.col("sensor_value").isNull()
    return j.select("event_id", "facility_id", "sensor_type", "unit",
                    F.when(imputed, F.col("_median")).otherwise(F.col("sensor_value")).alias("sensor_value"),
                    imputed.alias("imputed"))


def sensor_attention(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose sensor status is anything but healthy."""
    ev = events(spark, base).withColumn("sensor_status", C.upper_trim("sensor_status"))
    return ev.filter(~F.coalesce(F.col("sensor_status") == "HEALTHY", F.lit(False))).select(
        "event_id", "facility_id", "sensor_type", "sensor_value", "sensor_status", "timestamp")


def sensor_rules(value: Column) -> Column:
    st = F.upper(F.trim("sensor_status"))
    stype = C.lower_trim("sensor_type")
    return C.rule_array([
        ("facility_id_missing", C.is_missing("facility_id")),
        ("sensor_type_missing", C.is_missing("sensor_type")),
        ("sensor_status_missing", C.is_missing("sensor_status")),
        ("weather_missing", C.is_missing("weather")),
        ("sensor_status_enum", ~F.coalesce(st.isin(*SENSOR_STATUSES), F.lit(False))),
        ("sensor_type_enum", ~F.coalesce(stype.isin(*SENSOR_TYPES), F.lit(False))),
        ("sensor_value_range", value.isNotNull() & ~plausible(value, stype)),
    ])


def sensor_rule_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every presence and plausibility rule each reading breaks."""
    c = converted(spark, base)
    return c.select("event_id", sensor_rules(F.col("value")).alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def quality_flags(spark: SparkSession, base: str) -> DataFrame:
    """One data-quality flag per reading by fixed precedence."""
    c = converted(spark, base)
    v = F.col("value")
    flag = (F.when(C.upper_trim("sensor_status") == "FAILED", "FAULTY")
            .when(v.isNotNull() & ~plausible(v, F.col("stype")), "OUT_OF_BOUNDS")
            .when(v.isNull(), "MISSING_VALUE").otherwise("GOOD"))
    return c.select("event_id", "sensor_type", flag.alias("data_quality_flag"))


def reading_band(value: Column, stype: Column) -> Column:
    """in_range, warning or beyond, by the type's operating range and its margin."""
    def band(lo: float, hi: float) -> Column:
        d = WARNING_MARGINS_BY_RANGE[(lo, hi)] * (hi - lo)
        return (F.when(C.between(value, lo, hi), "in_range")
                .when(C.between(value, lo - d, hi + d), "warning").otherwise("beyond"))
    return F.when(value.isNotNull(), by_type(stype, OPERATING_RANGES, band))


def classify_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each reading in range, in its warning margin or beyond, and any safe-band breach."""
    c = converted(spark, base)
    v, t = F.col("value"), F.col("stype")
    safe = by_type(t, SAFE_BANDS, lambda lo, hi: ~C.between(v, lo, hi))
    return c.select("event_id", t.alias("sensor_type"), reading_band(v, t).alias("band"),
                    F.when(v.isNotNull(), safe).alias("safe_breach"))


WARNING_MARGINS_BY_RANGE = {OPERATING_RANGES[t]: WARNING_MARGINS[t] for t in OPERATING_RANGES}


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Local hour, daytime, part of day and wet season against the reported daytime flag."""
    ev = events(spark, base)
    local = C.local_time("timestamp", 8)
    h = F.hour(local)
    part = F.when(h.between(5, 10), "morning").when(h.between(11, 16), "afternoon").otherwise("night")
    return ev.select("event_id", h.alias("local_hour"), h.between(6, 17).alias("is_daytime"),
                     F.when(h.isNotNull(), part).alias("part_of_day"),
                     F.month(local).between(5, 10).alias("is_wet_season"),
                     F.col("is_daytime").alias("reported_daytime"))


def _in_operating(stypes: tuple[str, ...]) -> Column:
    v, t = F.col("value"), F.col("stype")
    return by_type(t, {k: OPERATING_RANGES[k] for k in stypes}, lambda lo, hi: C.between(v, lo, hi))


def stability(spark: SparkSession, base: str, *groups: Column) -> DataFrame:
    """`v`, the percent of readings inside the operating range of six sensor types, per site and further groups."""
    c = converted(spark, base).filter(F.col("value").isNotNull() & F.col("stype").isin(*STABILITY_TYPES))
    return c.groupBy(C.upper_trim("facility_id").alias("facility_id"), *groups).agg(
        (F.lit(100.0) * F.count_if(_in_operating(STABILITY_TYPES)) / F.count("*")).alias("v"))


def environmental_stability(spark: SparkSession, base: str) -> DataFrame:
    """Share of readings per site inside the operating range of six sensor types."""
    g = stability(spark, base)
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 98.0, F.col("v") >= 98))


def out_of_range_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly out-of-range readings per site against the month before."""
    c = converted(spark, base).filter(F.col("value").isNotNull() & F.col("stype").isin(*SENSOR_TYPES))
    g = c.groupBy(C.upper_trim("facility_id").alias("facility_id"),
                  F.to_date(F.date_trunc("month", "timestamp")).alias("month")).agg(
        F.count_if(~_in_operating(SENSOR_TYPES)).cast("double").alias("value"))
    prev = g.select("facility_id", F.add_months("month", 1).alias("month"), F.col("value").alias("target"))
    j = g.join(prev, ["facility_id", "month"], "left")
    return j.select("facility_id", "month", "value", "target",
                    F.when(F.col("target").isNotNull(), F.col("value") < F.col("target")).alias("meets_target"))


def _reporting_days(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base).filter(F.col("sensor_value").isNotNull()
                                     & ~F.coalesce(F.upper("sensor_status") == "FAILED", F.lit(False)))
    return r.select(C.upper_trim("facility_id").alias("facility_id"),
                    C.lower_trim("sensor_type").alias("sensor_type"),
                    C.utc_date("timestamp").alias("day")).filter(F.col("sensor_type").isin(*SENSOR_TYPES)).distinct()


def sensor_availability(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of each site's seven registered sensors that delivered a usable reading."""
    lo, hi = span_bounds(spark, base)
    sites = read_table(spark, base, "farm_sites").select("facility_id")
    grid = sites.select("facility_id", F.explode(F.sequence(lo, hi)).alias("day"))
    rep = _reporting_days(spark, base).groupBy("facility_id", "day").agg(F.count("*").alias("n"))
    j = grid.join(rep, ["facility_id", "day"], "left")
    v = F.lit(100.0) * F.coalesce(F.col("n"), F.lit(0)) / 7.0
    return j.select("facility_id", "day", *C.kpi_columns(v, 99.0, v >= 99))


def sensor_availability_overall(spark: SparkSession, base: str) -> DataFrame:
    """Share of each site's seven sensors that reported on any day of the span."""
    sites = read_table(spark, base, "farm_sites").select("facility_id")
    rep = _reporting_days(spark, base).select("facility_id", "sensor_type").distinct().groupBy(
        "facility_id").agg(F.count("*").alias("n"))
    j = sites.join(rep, "facility_id", "left")
    return j.select("facility_id", (F.lit(100.0) * F.coalesce(F.col("n"), F.lit(0)) / 7.0).alias("value"))


def sensor_drift(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares drift per day of each sensor over the whole span."""
    s = clean_series(spark, base)
    t = F.unix_micros("timestamp") / 86_400_000_000.0
    g = s.groupBy(*SENSOR).agg(F.count("*").alias("readings"), F.count_distinct("timestamp").alias("_ts"),
                               F.regr_slope(F.col("value"), t).alias("drift_per_day"))
    return g.filter(F.col("_ts") >= 2).select(*SENSOR, "readings", "drift_per_day")


def approx_reading_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile per sensor (rank error 1e-4 of n)."""
    s = clean_series(spark, base)
    g = s.groupBy(*SENSOR).agg(F.count("*").alias("n"),
                               F.percentile_approx("value", [0.5, 0.95], 10000).alias("_q"))
    return g.select(*SENSOR, "n", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p95"))


def sensor_faults(spark: SparkSession, base: str) -> DataFrame:
    """Last valid value carried forward, with dropouts and stuck runs flagged."""
    ev = events(spark, base).select("event_id", C.upper_trim("facility_id").alias("facility_id"),
                                    C.lower_trim("sensor_type").alias("sensor_type"), "timestamp", "sensor_value")
    b = S.hour_bucket("timestamp")
    f = S.forward_fill(ev, SENSOR, ORDER, "sensor_value", "filled_value", b)
    n = S.with_neighbors(f, SENSOR, ORDER, ["sensor_value"], b, nxt=False)
    starts = F.col("is_first") | ~F.col("prev_sensor_value").eqNullSafe(F.col("sensor_value"))
    r = S.running_count(n, SENSOR, ORDER, starts, "_run", b)
    lengths = r.groupBy(*SENSOR, "_run").agg(F.count("*").alias("_len"))
    j = r.join(lengths, [*SENSOR, "_run"])
    run_length = F.when(F.col("sensor_value").isNull(), F.lit(0)).otherwise(F.col("_len")).cast("long")
    return j.select("event_id", "facility_id", "sensor_type", "filled_value",
                    F.col("sensor_value").isNull().alias("is_dropout"), run_length.alias("run_length"),
                    (run_length >= 3).alias("is_stuck"))


def sensor_offline(spark: SparkSession, base: str, timeout_seconds: float = 7200.0) -> DataFrame:
    """Silences longer than the timeout per sensor, with when each ended (null if it has not)."""
    ev = events(spark, base).select("event_id", C.upper_trim("facility_id").alias("facility_id"),
                                    C.lower_trim("sensor_type").alias("sensor_type"), "timestamp")
    latest = readings(spark, base).select(F.max("timestamp")).scalar()
    n = S.with_neighbors(ev, SENSOR, ORDER, ["timestamp"], S.hour_bucket("timestamp"), prev=False)
    gap = C.seconds_between("next_timestamp", "timestamp")
    timeout = F.make_interval(secs=F.lit(float(timeout_seconds)))
    silent = (~F.col("is_last") & (gap > timeout_seconds)) | (F.col("is_last") & (latest > F.col("timestamp") + timeout))
    return n.filter(silent).select(*SENSOR, F.col("timestamp").alias("last_seen"),
                                   (F.col("timestamp") + timeout).alias("offline_at"),
                                   F.when(~F.col("is_last"), F.col("next_timestamp")).alias("resumed_at"))


def decompose_series(spark: SparkSession, base: str) -> DataFrame:
    """Hourly series per sensor split into trend, daily seasonal part and residual."""
    s = clean_series(spark, base)
    hourly = s.groupBy(*SENSOR, F.date_trunc("hour", "timestamp").alias("hour")).agg(F.avg("value").alias("value"))
    w = Window.partitionBy(*SENSOR).orderBy(F.unix_seconds("hour")).rangeBetween(-43200, 43200)
    h = hourly.withColumn("trend", F.avg("value").over(w)).withColumn("phase", F.hour("hour"))
    phase = h.groupBy(*SENSOR, "phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm"))
    phase = phase.withColumn("_seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(*SENSOR)))
    j = h.join(phase.select(*SENSOR, "phase", "_seasonal"), [*SENSOR, "phase"])
    j = j.withColumn("seasonal", F.col("_seasonal")).withColumn(
        "residual", F.col("value") - F.col("trend") - F.col("seasonal"))
    ws = Window.partitionBy(*SENSOR)
    z = F.try_divide(F.col("residual") - F.avg("residual").over(ws), F.stddev_samp("residual").over(ws))
    z = F.when(F.isnan(z), F.lit(None)).otherwise(z)
    return j.select(*SENSOR, "hour", "value", "trend", "seasonal", "residual", z.alias("z"),
                    (F.abs(z) > 3).alias("is_anomaly"))
