"""Jobs over the typed equipment telemetry store.

Most answers count an event once however often it was delivered, so they
start from `events()`: one row per event_id. Per-asset ordered work goes
through `growlake.operators.sequence`, which keeps a hot asset spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import (
    EQUIPMENT_TYPES, OPERATING_STATUSES, PUMP_TYPES,
)
from growlake.operators import sequence as S
from growlake.operators.refine import first_arrival
from growlake.operators.joins import asof_latest, interval_join
from growlake.operators.ordering import exact_percentile, global_row_number
from growlake.session import use_utc
from growlake.sources.tables import read_table

ORDER = ["timestamp", "event_id"]
MEASURE_MAXIMA = (
    ("health", 100.0), ("current_load", 100.0), ("failure_probability", 1.0),
    ("operating_temperature_c", 100.0), ("vibration_vps", 20.0), ("power_consumption_kw", 100.0),
)
PRECISION = (
    ("health", 2), ("current_load", 2), ("runtime_hours", 2), ("operating_temperature_c", 2),
    ("power_consumption_kw", 3), ("vibration_vps", 3), ("failure_probability", 4),
)
DOWN = ("ERROR", "OFFLINE")
UP = ("ONLINE", "DEGRADED", "WARNING")
MAX_HOLD_SECONDS = 7200.0


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "equipment_readings")


def events(spark: SparkSession, base: str) -> DataFrame:
    """One row per event_id (re-deliveries differ only in arrival time)."""
    return first_arrival(readings(spark, base))


def first_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """One row per event_id: the copy that arrived first."""
    return first_arrival(readings(spark, base))


def type_group(c: str = "equipment_type") -> Column:
    """Equipment type trimmed and lower-cased, with missing tokens as null."""
    return C.clean_lower(c)


def specs(spark: SparkSession, base: str) -> DataFrame:
    """The fixed ten-row equipment profile table, broadcast to every task."""
    return F.broadcast(read_table(spark, base, "equipment_specs"))


def with_specs(df: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    sp = specs(spark, base).withColumnRenamed("equipment_type", "_spec_type")
    return df.withColumn("_type", F.lower(F.trim("equipment_type"))).join(
        sp, F.col("_type") == F.col("_spec_type"), "left")


def asset_events(spark: SparkSession, base: str) -> DataFrame:
    """Events with a non-null asset id and the normalised status."""
    return (events(spark, base).filter(F.col("equipment_id").isNotNull())
            .withColumn("status", C.normalize_status("operating_status")))


# ---------------------------------------------------------------- aggregates

def equipment_averages(spark: SparkSession, base: str) -> DataFrame:
    """Event count, mean health and mean operating temperature per equipment type."""
    return events(spark, base).groupBy(type_group().alias("equipment_type")).agg(
        F.count("*").alias("events"), F.avg("health").alias("avg_health"),
        F.avg("operating_temperature_c").alias("avg_temperature_c"))


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Event count and share per operating status, zero rows included."""
    ev = events(spark, base).select(
        C.status_bucket(C.normalize_status("operating_status"), OPERATING_STATUSES).alias("operating_status"))
    counts = ev.groupBy("operating_status").agg(F.count("*").alias("n"))
    statuses = spark.range(1).select(F.explode(F.array(
        *[F.lit(s) for s in OPERATING_STATUSES + ("OTHER",)])).alias("operating_status"))
    j = statuses.join(counts, "operating_status", "left").withColumn("events", F.coalesce("n", F.lit(0)))
    total = F.sum("events").over(Window.partitionBy())
    return j.select("operating_status", F.col("events").cast("long"),
                    F.when(total > 0, F.lit(100.0) * F.col("events") / total).alias("pct"))


def high_risk_equipment(spark: SparkSession, base: str) -> DataFrame:
    """Events at or above 0.35 failure probability, ranked highest first."""
    ev = events(spark, base).filter(F.col("failure_probability") >= 0.35).select(
        "event_id", "equipment_id", "equipment_type", "failure_probability", "health", "timestamp")
    # Buckets (exact probability, id prefix) are monotone in the ranking order,
    # so each bucket is numbered on its own and offsets come from bucket counts.
    ranked = global_row_number(ev, [F.col("failure_probability").desc(), F.col("event_id").asc()], "rank",
                               buckets=[-F.col("failure_probability"), F.substring("event_id", 1, 2)])
    return ranked.select("rank", "event_id", "equipment_id", "equipment_type", "failure_probability",
                         "health", "timestamp")


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Each asset's most recent event, status normalised."""
    ev = asset_events(spark, base)
    last = ev.groupBy("equipment_id").agg(F.max_by(
        F.struct("event_id", "status", "health", "current_load", "failure_probability", "timestamp"),
        F.struct(*ORDER)).alias("_r"))
    return last.select("equipment_id", "_r.event_id", F.col("_r.status").alias("operating_status"),
                       "_r.health", "_r.current_load", "_r.failure_probability", "_r.timestamp")


def condition_profile(spark: SparkSession, base: str) -> DataFrame:
    """Condition of each equipment type: means, ranges and risk shares."""
    p = F.col("failure_probability")
    known = F.count(p)
    return events(spark, base).groupBy(type_group().alias("equipment_type")).agg(
        F.count("*").alias("events"), F.avg("health").alias("mean_health"),
        F.avg("current_load").alias("mean_load"), F.avg(p).alias("mean_risk"),
        F.min(p).alias("min_risk"), F.max(p).alias("max_risk"),
        F.min("power_consumption_kw").alias("min_power_kw"), F.max("power_consumption_kw").alias("max_power_kw"),
        F.min("operating_temperature_c").alias("min_temperature_c"),
        F.max("operating_temperature_c").alias("max_temperature_c"),
        F.min("vibration_vps").alias("min_vibration"), F.max("vibration_vps").alias("max_vibration"),
        F.when(known > 0, F.lit(100.0) * F.count_if((p >= 0.10) & (p < 0.35)) / known).alias("elevated_risk_pct"),
        F.when(known > 0, F.lit(100.0) * F.count_if(p >= 0.35) / known).alias("high_risk_pct"))


def comparison_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Facility by equipment type matrix of mean health."""
    ev = events(spark, base).select(C.upper_trim("facility_id").alias("facility_id"),
                                    C.lower_trim("equipment_type").alias("t"), "health")
    m = ev.filter(F.col("t").isin(*EQUIPMENT_TYPES)).groupBy("facility_id").pivot(
        "t", list(EQUIPMENT_TYPES)).agg(F.avg("health"))
    sites = read_table(spark, base, "farm_sites").select("facility_id")
    return sites.join(m, "facility_id", "left").select("facility_id", *EQUIPMENT_TYPES)


def bound_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Negative measures nulled and those above their maximum capped, with the changed columns listed."""
    ev = events(spark, base)
    cols, changed = [], []
    for name, mx in MEASURE_MAXIMA:
        x = F.col(name)
        cols.append(F.when(x < 0, F.lit(None)).when(x > mx, F.lit(mx)).otherwise(x).alias(name))
        changed.append((name, (x < 0) | (x > mx)))
    return ev.select("event_id", *cols, C.rule_array(changed).alias("bounded_columns"))


def round_precision(spark: SparkSession, base: str) -> DataFrame:
    """Measures rounded half-up to their documented precision."""
    ev = events(spark, base)
    order = ["health", "current_load", "runtime_hours", "operating_temperature_c",
             "power_consumption_kw", "vibration_vps", "failure_probability"]
    places = dict(PRECISION)
    rounded = {c: C.round_half_up(c, places[c]) for c in order}
    changed = F.lit(False)
    for c in order:
        changed = changed | F.coalesce(F.abs(rounded[c] - F.col(c)) > 1e-9, F.lit(False))
    return ev.select("event_id", *[rounded[c].alias(c) for c in order], changed.alias("changed"))


def derived_status(health: Column, p: Column) -> Column:
    """Status implied by health and failure probability."""
    return (F.when(health.isNull() | p.isNull(), F.lit(None))
            .when((health < 35) | (p >= 0.8), F.lit("ERROR"))
            .when((health < 65) | (p >= 0.5), F.lit("WARNING"))
            .when(health < 85, F.lit("DEGRADED")).otherwise(F.lit("ONLINE")))


def classify_status(spark: SparkSession, base: str) -> DataFrame:
    """Status derived from health and risk compared with the reported status."""
    ev = events(spark, base)
    d = derived_status(F.col("health"), F.col("failure_probability"))
    r = C.normalize_status("operating_status")
    return ev.select("event_id", d.alias("derived_status"), r.alias("reported_status"),
                     F.coalesce(d == r, F.lit(False)).alias("agrees"))


def failure_risk(load: Column, health: Column, runtime: Column) -> Column:
    """Failure probability from the type's load-risk curve (needs profile columns)."""
    n, w = F.col("load_knee_pct"), F.col("load_warn_pct")
    m, c, f = F.col("mid_load_factor"), F.col("high_load_factor"), F.col("failure_multiplier")
    curve = (F.when(load <= n, F.lit(0.05) * load / n)
             .when(load <= w, F.lit(0.05) + m * (load - n) / (w - n))
             .otherwise(F.lit(0.05) + m + (c - m) * F.pow((load - w) / (F.lit(100.0) - w), 2)))
    p = f * (F.lit(0.65) * (F.lit(100.0) - health) / 100.0 + F.lit(0.30) * curve
             + F.lit(0.05) * F.when(runtime.isNotNull(), F.least(runtime / 50000.0, c)))
    clamped = F.when(p.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)))
    return C.round_half_up(clamped, 4)


def score_failure_risk(spark: SparkSession, base: str) -> DataFrame:
    """Failure probability scored from health, load and runtime."""
    ev = with_specs(events(spark, base), spark, base)
    risk = failure_risk(F.col("current_load"), F.col("health"), F.col("runtime_hours"))
    return ev.select("event_id", F.col("_type").alias("equipment_type"), risk.alias("risk_score"),
                     F.col("failure_probability").alias("reported_probability"))


def sensor_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Observed power, temperature and vibration against what load, health and risk imply."""
    ev = with_specs(events(spark, base), spark, base)
    l = F.col("current_load") / 100.0
    h = F.pow((F.lit(100.0) - F.col("health")) / 100.0, 2)
    p = F.col("failure_probability")

    def clamp(x: Column, lo: Column, hi: Column) -> Column:
        return F.when(x.isNotNull(), F.greatest(lo, F.least(hi, x)))

    idle, mx = F.col("idle_power_kw"), F.col("max_power_kw")
    power = clamp((idle + (mx - idle) * l) * (F.lit(1.0) + F.lit(0.08) * h), idle, F.lit(5.0) * mx)
    bt, mt = F.col("base_temp_c"), F.col("max_temp_c")
    temp = clamp(bt + (mt - bt) * l + F.lit(6.0) * h + F.lit(12.0) * p, bt, mt)
    bv, mv = F.col("base_vibration"), F.col("max_vibration")
    vib = clamp(bv + (mv - bv) * l + F.lit(1.5) * h + F.lit(2.5) * p, bv, mv)
    return ev.select("event_id", power.alias("expected_power_kw"), temp.alias("expected_temperature_c"),
                     vib.alias("expected_vibration"),
                     (F.col("power_consumption_kw") - power).alias("power_residual"),
                     (F.col("operating_temperature_c") - temp).alias("temperature_residual"),
                     (F.col("vibration_vps") - vib).alias("vibration_residual"))


def load_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Load against the type's target under the day-night demand cycle."""
    ev = with_specs(events(spark, base), spark, base)
    hour = F.pmod(F.floor("runtime_hours"), F.lit(24))
    demand = F.when(hour.isNull(), F.lit(None)).when(hour.between(6, 17), F.lit(1.0)).otherwise(F.lit(0.65))
    expected = F.col("target_load_pct") * demand
    return ev.select("event_id", expected.alias("expected_load"),
                     (F.col("current_load") - expected).alias("load_deviation"))


# ---------------------------------------------------------------- validation

def equipment_rules(df: DataFrame) -> Column:
    """Ordered names of the presence, range and precision rules an event breaks."""
    x = {c: F.col(c) for c in ("health", "current_load", "runtime_hours", "failure_probability",
                               "power_consumption_kw", "operating_temperature_c", "vibration_vps")}

    def out(c: str, lo: float | None, hi: float | None, lo_open: bool = False) -> Column:
        v = x[c]
        bad = v.isNull()
        if lo is not None:
            bad = bad | ((v <= lo) if lo_open else (v < lo))
        if hi is not None:
            bad = bad | (v > hi)
        return bad

    ranges = [("health", out("health", 0, 100)), ("current_load", out("current_load", 0, 100)),
              ("runtime_hours", out("runtime_hours", 0, None)),
              ("failure_probability", out("failure_probability", 0, 1)),
              ("power_consumption_kw", out("power_consumption_kw", 0, 100, True)),
              ("operating_temperature_c", out("operating_temperature_c", 0, 100, True)),
              ("vibration_vps", out("vibration_vps", 0, 20, True))]
    bad = dict(ranges)
    rules = [("equipment_id_missing", C.is_missing("equipment_id")),
             ("facility_id_missing", C.is_missing("facility_id")),
             ("zone_id_missing", C.is_missing("zone_id"))]
    rules += [(f"{c}_range", b) for c, b in ranges]
    for c, n in (("health", 2), ("current_load", 2), ("runtime_hours", 2),
                 ("operating_temperature_c", 2), ("vibration_vps", 3), ("failure_probability", 4)):
        rules.append((f"{c}_precision", ~bad[c] & (F.abs(x[c] - C.round_half_up(x[c], n)) > 1e-9)))
    return C.rule_array(rules)


def equipment_rule_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every presence, range and precision rule each event breaks."""
    ev = events(spark, base)
    return ev.select("event_id", equipment_rules(ev).alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def equipment_profile_errors(spark: SparkSession, base: str, allow_inrush: bool = False) -> DataFrame:
    """Power, temperature and vibration checked against the type's operating profile.

    Strict by default. With `allow_inrush`, a start-up reading (back online
    from a known non-online status) may draw up to five times the profile's
    maximum power.
    """
    ev = with_specs(events(spark, base), spark, base)
    known = F.col("_spec_type").isNotNull()
    if allow_inrush:
        ev = S.with_neighbors(ev.withColumn("status", C.normalize_status("operating_status")), ["equipment_id"],
                              ORDER, ["status"], _bucket(), nxt=False)
        startup = (F.col("status") == "ONLINE") & F.col("prev_status").isin("DEGRADED", "WARNING", "ERROR", "OFFLINE")
        ev = ev.withColumn("max_power_kw", F.when(F.coalesce(startup, F.lit(False)), F.col("max_power_kw") * 5)
                           .otherwise(F.col("max_power_kw")))

    def outside(c: str, lo: str, hi: str) -> Column:
        v = F.col(c)
        return v.isNull() | (v < F.col(lo)) | (v > F.col(hi))

    rules = C.rule_array([("power_profile", outside("power_consumption_kw", "idle_power_kw", "max_power_kw")),
                          ("temperature_profile", outside("operating_temperature_c", "base_temp_c", "max_temp_c")),
                          ("vibration_profile", outside("vibration_vps", "base_vibration", "max_vibration"))])
    errors = F.when(known, rules).otherwise(F.array(F.lit("equipment_type_unknown")))
    return ev.select("event_id", F.col("_type").alias("equipment_type"), errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def data_quality_score(spark: SparkSession, base: str) -> DataFrame:
    """Share of distinct events per site passing every validation rule."""
    ev = events(spark, base)
    g = ev.select(C.upper_trim("facility_id").alias("facility_id"),
                  (F.size(equipment_rules(ev)) == 0).alias("ok")).groupBy("facility_id").agg(
        (F.lit(100.0) * F.count_if("ok") / F.count("*")).alias("v"))
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 99.5, F.col("v") >= 99.5))


def orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    """Events whose asset id is not in the registry."""
    ev = events(spark, base).filter(F.col("equipment_id").isNotNull())
    reg = read_table(spark, base, "assets").select(F.trim("equipment_id").alias("_rid")).distinct()
    o = ev.join(reg, F.trim(ev["equipment_id"]) == reg["_rid"], "left_anti")
    return o.select("event_id", "equipment_id", "facility_id", "timestamp")


def defect_rates(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate, missing, format, out-of-range and orphan row rates per site."""
    r = readings(spark, base)
    reg = read_table(spark, base, "assets").select(F.trim("equipment_id").alias("_rid")).distinct() \
        .withColumn("_known", F.lit(True))
    j = r.join(reg, F.trim(r["equipment_id"]) == reg["_rid"], "left")
    status = F.col("operating_status")
    repaired = C.normalize_status(status)
    fmt = ((F.col("facility_id") != C.upper_trim("facility_id"))
           | (~F.coalesce(status.isin(*OPERATING_STATUSES), F.lit(False))
              & F.coalesce(repaired.isin(*OPERATING_STATUSES), F.lit(False))))
    missing = C.is_missing("operating_status") | C.is_missing("zone_id") | C.is_missing("equipment_type")

    def rng(c: str, lo: float | None, hi: float | None, lo_open: bool = False) -> Column:
        v = F.col(c)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | ((v <= lo) if lo_open else (v < lo))
        if hi is not None:
            bad = bad | (v > hi)
        return v.isNotNull() & bad

    oor = (rng("health", 0, 100) | rng("current_load", 0, 100) | rng("runtime_hours", 0, None)
           | rng("failure_probability", 0, 1) | rng("power_consumption_kw", 0, 100, True)
           | rng("operating_temperature_c", 0, 100, True) | rng("vibration_vps", 0, 20, True))
    orphan = F.col("equipment_id").isNotNull() & F.col("_known").isNull()
    g = j.select(C.upper_trim("facility_id").alias("f"), "event_id", F.coalesce(missing, F.lit(False)).alias("m"),
                 F.coalesce(fmt, F.lit(False)).alias("fm"), F.coalesce(oor, F.lit(False)).alias("o"),
                 orphan.alias("orph"))
    a = g.groupBy("f").agg(F.count("*").alias("rows"), F.count_distinct("event_id").alias("ids"),
                           F.count_if("m").alias("m"), F.count_if("fm").alias("fm"),
                           F.count_if("o").alias("o"), F.count_if("orph").alias("orph"))
    def pct(c: Column) -> Column:
        return F.lit(100.0) * c / F.col("rows")

    return a.select(F.col("f").alias("facility_id"), "rows",
                    pct(F.col("rows") - F.col("ids")).alias("duplicate_pct"), pct(F.col("m")).alias("missing_pct"),
                    pct(F.col("fm")).alias("format_pct"), pct(F.col("o")).alias("out_of_range_pct"),
                    pct(F.col("orph")).alias("orphan_pct"))


# ---------------------------------------------------------------- arrival and lineage

def processing_latency(spark: SparkSession, base: str) -> DataFrame:
    """Delay from event time to availability per site: mean, p95 and maximum."""
    ev = first_arrivals(spark, base).select(
        C.upper_trim("facility_id").alias("facility_id"),
        C.seconds_between("ingested_at", "timestamp").alias("delay"))
    stats = ev.groupBy("facility_id").agg(F.avg("delay").alias("v"), F.max("delay").alias("max_seconds"))
    p95 = exact_percentile(ev, ["facility_id"], "delay", 0.95, "p95_seconds")
    j = stats.join(p95, "facility_id", "left")
    return j.select("facility_id", F.col("v").alias("value"), "p95_seconds", "max_seconds",
                    F.lit(15.0).alias("target"), (F.col("v") < 15).alias("meets_target"))


def late_event_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Each event's arrival delay classified on time, late or too late.

    Events beyond the allowed lateness are replayed from bronze: their raw
    copies are refined with the silver equipment rules and appended to the
    silver replay table, so the stream's watermark never loses them.
    """
    ev = first_arrivals(spark, base)
    d = C.seconds_between("ingested_at", "timestamp")
    lateness = F.when(d <= 900, "on_time").when(d <= 7500, "late").otherwise("too_late")
    out = ev.select("event_id", "timestamp", "ingested_at", d.alias("delay_seconds"),
                    F.when(d.isNotNull(), lateness).alias("lateness"))
    replay_from_bronze(spark, base, out.filter(F.col("lateness") == "too_late").select("event_id"))
    return out


def replay_from_bronze(spark: SparkSession, base: str, event_ids: DataFrame) -> None:
    """Refine the bronze copies of `event_ids` and append the valid ones to the
    silver equipment replay table."""
    from growlake.operators import refine as R
    from growlake.plans.bronze import typed
    from growlake.sources import sinks
    t = typed(spark, base, R.EQUIPMENT).join(event_ids, "event_id", "left_semi")
    replayed = R.silver(t, R.EQUIPMENT)
    replayed.write.mode("append").parquet(sinks.table_for(spark, "silver_equipment_replay", base))


def pump_failure_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of pump events per site reporting an error."""
    ev = events(spark, base).filter(F.lower(F.trim("equipment_type")).isin(*PUMP_TYPES))
    g = ev.groupBy(C.upper_trim("facility_id").alias("facility_id")).agg(
        (F.lit(100.0) * F.count_if(C.normalize_status("operating_status") == "ERROR") / F.count("*")).alias("v"))
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 1.0, F.col("v") < 1))


def enrich_facility(spark: SparkSession, base: str) -> DataFrame:
    """Site region, city, island group and coordinates attached to each event."""
    ev = events(spark, base).select("event_id", C.upper_trim("facility_id").alias("facility_id"))
    sites = read_table(spark, base, "farm_sites").select("facility_id", "region", "city", "island_group",
                                                         "latitude", "longitude")
    return ev.join(sites, "facility_id", "left").select("event_id", "facility_id", "region", "city",
                                                        "island_group", "latitude", "longitude")


def preview_events(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first `n` rows in event-type order (a top-n preview)."""
    order = [F.col(c).asc_nulls_first() for c in ("event_type", "timestamp", "event_id", "ingested_at")]
    top = readings(spark, base).select("event_id", "event_type", "equipment_id", "timestamp",
                                       "ingested_at").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "event_id", "event_type", "equipment_id", "timestamp", "ingested_at")


def approx_daily_reporters(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reporting assets per site and day, estimated with HyperLogLog++."""
    r = readings(spark, base)
    return r.groupBy(C.upper_trim("facility_id").alias("facility_id"), C.utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"), F.approx_count_distinct("equipment_id", 0.01).alias("approx_assets"))


def secure_view(spark: SparkSession, base: str, principal: str = "analyst_a",
                grants: DataFrame | None = None) -> DataFrame:
    """Readings limited to the facilities and regions granted to `principal`.

    `grants` has columns principal, facility_id, region (either may be null).
    A principal with no grant rows sees nothing.
    """
    if grants is None:
        grants = spark.createDataFrame([("analyst_a", "FAC-002", None), ("analyst_a", None, "Central Isles")],
                                       "principal string, facility_id string, region string")
    g = grants.filter(F.col("principal") == principal)
    sites = read_table(spark, base, "farm_sites").select("facility_id", "region")
    by_region = sites.join(g.select("region").filter(F.col("region").isNotNull()), "region", "left_semi") \
        .select("facility_id")
    allowed = g.select("facility_id").filter(F.col("facility_id").isNotNull()).unionByName(by_region) \
        .select(C.upper_trim("facility_id").alias("_f")).distinct()
    r = readings(spark, base).withColumn("facility_id", C.upper_trim("facility_id"))
    v = r.join(allowed, r["facility_id"] == allowed["_f"], "left_semi")
    return v.select("event_id", "facility_id", "equipment_id", "health", "timestamp", "ingested_at")


def sample_assets(spark: SparkSession, base: str, rate: float = 0.25, seed: int = 7) -> DataFrame:
    """A seeded sample of exactly max(1, floor(n * rate)) reporting assets per hour."""
    r = readings(spark, base).filter(F.col("equipment_id").isNotNull()).select(
        F.date_trunc("hour", "timestamp").alias("snapshot_hour"), "equipment_id").distinct()
    w = Window.partitionBy("snapshot_hour")
    h = F.xxhash64(F.lit(seed), F.col("equipment_id"), F.col("snapshot_hour"))
    ranked = r.withColumn("_n", F.count("*").over(w)).withColumn(
        "_rk", F.row_number().over(w.orderBy(h, F.col("equipment_id"))))
    keep = F.greatest(F.lit(1), F.floor(F.col("_n") * rate))
    return ranked.filter(F.col("_rk") <= keep).select("snapshot_hour", "equipment_id")


# ---------------------------------------------------------------- ordered per asset

def _bucket() -> Column:
    return S.hour_bucket("timestamp")


def state_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Each asset's first event and every status change."""
    ev = S.with_neighbors(asset_events(spark, base), ["equipment_id"], ORDER, ["status"], _bucket(), nxt=False)
    keep = ev.filter(F.col("is_first") | ~F.col("prev_status").eqNullSafe(F.col("status")))
    return keep.select("event_id", "equipment_id", F.when(~F.col("is_first"), F.col("prev_status")).alias(
        "previous_status"), F.col("status").alias("operating_status"), "timestamp")


def with_hold(df: DataFrame) -> DataFrame:
    """Add hold_seconds: time to the asset's next event, at most two hours, 0 for the last."""
    n = S.with_neighbors(df, ["equipment_id"], ORDER, ["timestamp"], _bucket(), prev=False)
    hold = F.when(F.col("is_last"), F.lit(0.0)).otherwise(
        F.least(F.lit(MAX_HOLD_SECONDS), C.seconds_between("next_timestamp", "timestamp")))
    return n.withColumn("hold_seconds", hold)


def state_durations(spark: SparkSession, base: str) -> DataFrame:
    """How long each observation holds until the asset's next one."""
    ev = with_hold(asset_events(spark, base))
    return ev.select("event_id", "equipment_id", F.col("status").alias("operating_status"), "hold_seconds")


def detect_startups(spark: SparkSession, base: str) -> DataFrame:
    """Events where an asset comes back online from a known non-online status."""
    ev = S.with_neighbors(asset_events(spark, base), ["equipment_id"], ORDER,
                          ["status", "power_consumption_kw"], _bucket(), nxt=False)
    s = ev.filter((F.col("status") == "ONLINE") & F.col("prev_status").isin("DEGRADED", "WARNING", "ERROR", "OFFLINE"))
    return s.select("event_id", "equipment_id", F.col("prev_status").alias("previous_status"),
                    "power_consumption_kw", F.col("prev_power_consumption_kw").alias("previous_power_kw"),
                    "timestamp")


def hold_parts(spark: SparkSession, base: str) -> DataFrame:
    """Hold time of every reading as facility_id, zone_id, status, power_kw, month and seconds, split at month edges.

    Each reading gives a row for its own month, and one for the next month
    where its hold time reaches into it.
    """
    ev = with_hold(asset_events(spark, base))
    start = F.col("timestamp")
    end = start + F.make_interval(secs=F.col("hold_seconds"))
    month = F.to_date(F.date_trunc("month", start))
    following = F.add_months(month, 1)
    edge = following.cast("timestamp")

    def part(month: Column, seconds: Column) -> Column:
        return F.struct(month.alias("month"), seconds.alias("seconds"))

    parts = F.when(end > edge, F.array(part(month, C.seconds_between(edge, start)), part(following, C.seconds_between(end, edge)))
                   ).otherwise(F.array(part(month, F.col("hold_seconds"))))
    return ev.select(C.upper_trim("facility_id").alias("facility_id"), C.clean_upper("zone_id").alias("zone_id"), "status",
                     F.coalesce("power_consumption_kw", F.lit(0.0)).alias("power_kw"), F.inline(parts))


def energy_parts(spark: SparkSession, base: str) -> DataFrame:
    """Energy of every reading's hold time as facility_id, zone_id, month and kwh."""
    return hold_parts(spark, base).select("facility_id", "zone_id", "month", (F.col("power_kw") * F.col("seconds") / 3600.0).alias("kwh"))


def energy_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Monthly energy per site, each reading's power held until the next, split at month edges."""
    return energy_parts(spark, base).groupBy("facility_id", "month").agg(F.sum("kwh").alias("energy_kwh"))


def energy_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Monthly energy per site and zone; readings without a zone count as one more zone of their site."""
    return energy_parts(spark, base).groupBy("facility_id", "zone_id", "month").agg(F.sum("kwh").alias("energy_kwh"))


def up_share(seconds: str) -> Column:
    """Percent of held time spent up, of that up or down; null where there is none."""
    up = F.sum(F.when(F.col("status").isin(*UP), F.col(seconds)).otherwise(0.0))
    down = F.sum(F.when(F.col("status").isin(*DOWN), F.col(seconds)).otherwise(0.0))
    return F.when(up + down > 0, F.lit(100.0) * up / (up + down))


def equipment_availability(spark: SparkSession, base: str) -> DataFrame:
    """Share of equipment time per site spent up rather than in error or offline."""
    ev = with_hold(asset_events(spark, base))
    g = ev.groupBy(C.upper_trim("facility_id").alias("facility_id")).agg(up_share("hold_seconds").alias("v"))
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 99.0, F.col("v") >= 99))


def services(spark: SparkSession, base: str) -> DataFrame:
    """Completed-maintenance instants per asset (equipment_id, service_ts)."""
    wo = read_table(spark, base, "work_orders")
    return wo.filter(C.upper_trim("maintenance_status") == "COMPLETED").select(
        "equipment_id", F.col("timestamp").alias("service_ts")).filter(
        F.col("equipment_id").isNotNull() & F.col("service_ts").isNotNull())


def with_service_segment(ev: DataFrame, svc: DataFrame) -> DataFrame:
    """Add `segment`: how many services of the asset happened strictly before the event.

    Services are merged into the event stream as marker rows that sort after
    events of the same instant, and counted with the bucketed running count.
    """
    cols = ev.columns
    markers = svc.select("equipment_id", F.col("service_ts").alias("timestamp"))
    e = ev.withColumn("_kind", F.lit(0)).withColumn("_tie", F.col("event_id"))
    m = markers
    for c in cols:
        if c not in ("equipment_id", "timestamp"):
            m = m.withColumn(c, F.lit(None).cast(ev.schema[c].dataType))
    m = m.withColumn("_kind", F.lit(1)).withColumn("_tie", F.lit(None).cast("string")).select(*e.columns)
    u = e.unionByName(m)
    counted = S.running_count(u, ["equipment_id"], ["timestamp", "_kind", "_tie"], F.col("_kind") == 1,
                              "segment", S.hour_bucket("timestamp"))
    return counted.filter(F.col("_kind") == 0).drop("_kind", "_tie")


def expected_wear(spark: SparkSession, base: str) -> DataFrame:
    """Expected health from load-weighted runtime since the last service, against observed health."""
    ev = with_service_segment(asset_events(spark, base), services(spark, base))
    ev = S.with_neighbors(ev, ["equipment_id"], ORDER, ["timestamp", "current_load", "segment"], _bucket(),
                          nxt=False)
    sp = specs(spark, base).select(F.col("equipment_type").alias("_st"), "wear_multiplier")
    ev = ev.join(sp, F.lower(F.trim(ev["equipment_type"])) == sp["_st"], "left")
    same_seg = ~F.col("is_first") & (F.col("prev_segment") == F.col("segment"))
    hours = C.seconds_between("timestamp", "prev_timestamp") / 3600.0
    dec = F.when(same_seg, F.lit(0.002) * hours * (F.lit(0.5) + F.coalesce(F.col("prev_current_load"), F.lit(0.0))
                                                   / 100.0)).otherwise(F.lit(0.0))
    ev = S.running_sum(ev, ["equipment_id", "segment"], ORDER, dec, "_wear", _bucket())
    ev = S.first_in_segment(ev, ["equipment_id"], ORDER, "segment", "health", "_seg_health")
    first_seg = ev.groupBy("equipment_id").agg(F.min("segment").alias("_first_seg"))
    ev = ev.join(first_seg, "equipment_id")
    start = F.when(F.col("segment") == F.col("_first_seg"), F.col("_seg_health")).otherwise(F.lit(100.0))
    expected = F.greatest(F.lit(0.0), start - F.col("_wear") * F.col("wear_multiplier"))
    expected = F.when(F.col("wear_multiplier").isNotNull() & start.isNotNull(), expected)
    return ev.select("event_id", "equipment_id", expected.alias("expected_health"),
                     (F.col("health") - expected).alias("health_gap"))


def latch_errors(spark: SparkSession, base: str) -> DataFrame:
    """Error status held from the first error until the next completed service."""
    ev = with_service_segment(asset_events(spark, base), services(spark, base))
    ev = S.running_count(ev, ["equipment_id", "segment"], ORDER, F.col("status") == "ERROR", "_errs", _bucket())
    latched = F.when(F.col("_errs") > 0, F.lit("ERROR")).otherwise(F.col("status"))
    return ev.select("event_id", "equipment_id", F.col("status").alias("operating_status"),
                     latched.alias("latched_status"), "timestamp")


def maintenance_due_events(spark: SparkSession, base: str) -> DataFrame:
    ev = with_service_segment(asset_events(spark, base), services(spark, base))
    ev = S.first_in_segment(ev, ["equipment_id"], ORDER, "segment", "runtime_hours", "_seg_runtime")
    rss = F.col("runtime_hours") - F.col("_seg_runtime")
    low = F.coalesce(F.col("health") <= 40, F.lit(False))
    run = F.coalesce(rss >= 500, F.lit(False))
    reason = (F.when(low & run, F.lit("both")).when(low, F.lit("low_health")).when(run, F.lit("runtime")))
    return ev.select("*", rss.alias("runtime_since_service"), reason.alias("reason"),
                     reason.isNotNull().alias("due"))


def maintenance_due(spark: SparkSession, base: str) -> DataFrame:
    """Events whose asset is due for maintenance by low health or runtime since service."""
    return maintenance_due_events(spark, base).select("event_id", "equipment_id", "runtime_since_service",
                                                      "due", "reason")


def smooth_signals(spark: SparkSession, base: str) -> DataFrame:
    """Exponentially smoothed operating temperature and vibration per asset."""
    from growlake.operators.smoothing import ewm
    ev = asset_events(spark, base).select("event_id", "equipment_id", "timestamp",
                                          "operating_temperature_c", "vibration_vps")
    out = ewm(ev, "equipment_id", ORDER, {"operating_temperature_c": 0.15, "vibration_vps": 0.25})
    return out.select("event_id", "equipment_id",
                      F.col("operating_temperature_c_smoothed").alias("smoothed_temperature_c"),
                      F.col("vibration_vps_smoothed").alias("smoothed_vibration"))


# ---------------------------------------------------------------- registry joins

def asset_versions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct registry rows with half-open validity [valid_from, valid_to)."""
    a = read_table(spark, base, "assets").distinct()
    w = Window.partitionBy("equipment_id").orderBy("changed_at")
    return a.withColumn("valid_from", F.col("changed_at")).withColumn(
        "valid_to", F.lead("changed_at").over(w))


def current_assets(spark: SparkSession, base: str) -> DataFrame:
    """Current registry version per asset, normalised: the latest changed_at,
    ties broken by the greatest (zone_id, model)."""
    a = read_table(spark, base, "assets").distinct()
    last = a.groupBy("equipment_id").agg(F.max_by(F.struct("facility_id", "zone_id", "equipment_type",
                                                            "manufacturer", "model", "serial_number",
                                                            "changed_at"),
                                                  F.struct("changed_at", "zone_id", "model")).alias("_r"))
    return last.select("equipment_id", C.upper_trim("_r.facility_id").alias("facility_id"),
                       C.upper_trim("_r.zone_id").alias("zone_id"),
                       C.lower_trim("_r.equipment_type").alias("equipment_type"),
                       "_r.manufacturer", "_r.model", "_r.serial_number",
                       F.col("_r.changed_at").alias("valid_from"))


def asset_version_at_event(spark: SparkSession, base: str) -> DataFrame:
    """The registry version of each event's asset valid at event time."""
    ev = events(spark, base).select("event_id", "equipment_id", "zone_id", "timestamp")
    v = asset_versions(spark, base).select("equipment_id", "valid_from", "valid_to",
                                           F.col("zone_id").alias("version_zone_id"),
                                           F.col("model").alias("version_model"))
    j = asof_latest(ev, v, ["equipment_id"], "timestamp", "valid_from", "valid_from",
                    ["valid_from", "valid_to", "version_zone_id", "version_model"], "_v")
    ok = F.col("_v").isNotNull() & (F.col("_v.valid_to").isNull() | (F.col("timestamp") < F.col("_v.valid_to")))
    vv = F.when(ok, F.col("_v"))
    zone = C.upper_trim("zone_id")
    return j.select("event_id", "equipment_id", vv["valid_from"].alias("valid_from"),
                    vv["valid_to"].alias("valid_to"), vv["version_zone_id"].alias("version_zone_id"),
                    vv["version_model"].alias("version_model"),
                    F.when(zone.isNotNull() & vv["version_zone_id"].isNotNull(),
                           zone == vv["version_zone_id"]).alias("zone_matches"))


def facility_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each site summarised from the latest state of its registered assets."""
    reg = read_table(spark, base, "assets").select("equipment_id").distinct()
    ev = readings(spark, base).join(reg, "equipment_id", "left_semi")
    last = ev.groupBy("equipment_id").agg(F.max_by(
        F.struct("facility_id", "operating_status", "health", "power_consumption_kw"),
        F.struct(*ORDER)).alias("_r"))
    st = last.select(C.upper_trim("_r.facility_id").alias("facility_id"),
                     C.normalize_status("_r.operating_status").alias("status"), "_r.health",
                     "_r.power_consumption_kw")
    g = st.groupBy("facility_id").agg(F.count("*").alias("n"), F.avg("health").alias("h"),
                                      F.sum("power_consumption_kw").alias("p"),
                                      F.count_if(F.col("status").isin("WARNING", "ERROR")).alias("al"))
    sites = read_table(spark, base, "farm_sites").select("facility_id", F.size("zone_ids").alias("zones"))
    j = sites.join(g, "facility_id", "left")
    avg_h = F.coalesce(F.col("h"), F.lit(100.0))
    power = F.when(F.col("p") > 0, F.col("p")).otherwise(F.col("zones") * 45.5)
    return j.select("facility_id", F.coalesce("n", F.lit(0)).cast("long").alias("assets"),
                    avg_h.alias("avg_health"),
                    F.when(avg_h >= 70, "ONLINE").otherwise("WARNING").alias("status"),
                    power.cast("double").alias("power_kw"), (F.col("zones") * 250.0).alias("water_lph"),
                    F.coalesce("al", F.lit(0)).cast("long").alias("alerting_assets"))


def span_bounds(spark: SparkSession, base: str) -> tuple[Column, Column]:
    """First and last UTC date of the equipment telemetry, as scalar subqueries."""
    d = readings(spark, base).select(C.utc_date("timestamp").alias("d"))
    return d.select(F.min("d")).scalar(), d.select(F.max("d")).scalar()


def day_span(spark: SparkSession, base: str) -> DataFrame:
    """One row per UTC date from the first to the last equipment timestamp."""
    lo, hi = span_bounds(spark, base)
    return spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))


def missing_reporters(spark: SparkSession, base: str) -> DataFrame:
    """Registered assets that sent no reading on a day of the telemetry span.

    Each asset generates its own registered days from the span bounds, and
    the days it reported are removed with an anti join.
    """
    r = readings(spark, base)
    lo, hi = span_bounds(spark, base)
    first = read_table(spark, base, "assets").groupBy("equipment_id").agg(F.min("changed_at").alias("_since"))
    start = F.greatest(lo, C.utc_date("_since"))
    days = first.select("equipment_id", F.explode(F.when(start <= hi, F.sequence(start, hi))).alias("day"))
    reported = r.filter(F.col("equipment_id").isNotNull()).select(
        "equipment_id", C.utc_date("timestamp").alias("day")).distinct()
    return days.join(reported, ["equipment_id", "day"], "left_anti").select("day", "equipment_id")


def equipment_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Registered assets whose latest state is high risk or due for maintenance."""
    reg = read_table(spark, base, "assets").select("equipment_id").distinct()
    due = maintenance_due_events(spark, base).join(reg, "equipment_id", "left_semi")
    last = due.groupBy("equipment_id").agg(F.max_by(F.struct(
        "event_id", "facility_id", "equipment_type", "health", "current_load", "runtime_hours", "due"),
        F.struct(*ORDER)).alias("_r")).select("equipment_id", "_r.*")
    scored = with_specs(last, spark, base).withColumn(
        "risk_score", failure_risk(F.col("current_load"), F.col("health"), F.col("runtime_hours")))
    high = F.coalesce(F.col("risk_score") >= 0.35, F.lit(False))
    reason = F.when(high & F.col("due"), "both").when(high, "high_risk").when(F.col("due"), "maintenance_due")
    listed = scored.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    cur = current_assets(spark, base).select("equipment_id", "zone_id")
    sites = read_table(spark, base, "farm_sites").select(F.col("facility_id").alias("_f"), "region")
    j = listed.join(cur, "equipment_id", "left").join(sites, C.upper_trim(listed["facility_id"]) == F.col("_f"),
                                                      "left")
    return j.select("equipment_id", "event_id", "risk_score", "due", "reason", "zone_id", "region")


def maintenance_impact(spark: SparkSession, base: str) -> DataFrame:
    """Mean health and risk in the day before a completed repair and the day after."""
    from growlake.plans.maintenance import episodes
    ep = episodes(spark, base)
    ev = events(spark, base).select("equipment_id", "timestamp", "health", "failure_probability")
    win = ep.select("work_order_id", "maintenance_cycle", "equipment_id", "started_at", "completed_at",
                    (F.col("started_at") - F.expr("INTERVAL 24 HOURS")).alias("_lo"),
                    (F.col("completed_at") + F.expr("INTERVAL 24 HOURS")).alias("_hi"))
    j = interval_join(ev, win, ["equipment_id"], "timestamp", "_lo", "_hi")
    before = (F.col("timestamp") >= F.col("_lo")) & (F.col("timestamp") < F.col("started_at"))
    after = (F.col("timestamp") > F.col("completed_at")) & (F.col("timestamp") <= F.col("_hi"))
    agg = j.groupBy("work_order_id", "maintenance_cycle").agg(
        F.avg(F.when(before, F.col("health"))).alias("health_before"),
        F.avg(F.when(after, F.col("health"))).alias("health_after"),
        F.avg(F.when(before, F.col("failure_probability"))).alias("risk_before"),
        F.avg(F.when(after, F.col("failure_probability"))).alias("risk_after"),
        F.count_if(before).alias("readings_before"), F.count_if(after).alias("readings_after"))
    out = ep.join(agg, ["work_order_id", "maintenance_cycle"], "left")
    return out.select("work_order_id", "maintenance_cycle", "equipment_id", "started_at", "completed_at",
                      "health_before", "health_after", "risk_before", "risk_after",
                      F.coalesce("readings_before", F.lit(0)).cast("long").alias("readings_before"),
                      F.coalesce("readings_after", F.lit(0)).cast("long").alias("readings_after"))
