"""Composite business KPIs built from the per-site component KPIs, plus the
daily site trend and the stateless threshold alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import PUMP_TYPES
from growlake.plans import alerts as A
from growlake.plans import crop as CR
from growlake.plans import environment as EN
from growlake.plans import equipment as E
from growlake.plans import zones as Z
from growlake.sources.tables import read_table


def mean_of(*parts: Column) -> Column:
    """Mean of the non-null parts, null when all are null (equal weights)."""
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))
    n = sum((p.isNotNull().cast("int") for p in parts), F.lit(0))
    return F.when(n > 0, total / n)


def alert_part(spark: SparkSession, base: str) -> DataFrame:
    """Per site: percent of current assets with no open critical alert on them."""
    cur = E.current_assets(spark, base).select("equipment_id", "facility_id")
    hit = A.open_critical(spark, base).select(F.col("entity_id").alias("equipment_id")).distinct() \
        .withColumn("_hit", F.lit(True))
    j = cur.join(hit, "equipment_id", "left")
    return j.groupBy("facility_id").agg(
        (F.lit(100.0) * F.count_if(F.col("_hit").isNull()) / F.count("*")).alias("alerts"))


def facility_health_parts(spark: SparkSession, base: str) -> DataFrame:
    sites = read_table(spark, base, "farm_sites").select("facility_id", "island_group")
    stab = EN.environmental_stability(spark, base).select("facility_id", F.col("value").alias("stability"))
    avail = E.equipment_availability(spark, base).select("facility_id", F.col("value").alias("availability"))
    sens = EN.sensor_availability_overall(spark, base).select("facility_id", F.col("value").alias("sensors"))
    j = (sites.join(stab, "facility_id", "left").join(avail, "facility_id", "left")
         .join(alert_part(spark, base), "facility_id", "left").join(sens, "facility_id", "left"))
    return j.withColumn("value", mean_of(F.col("stability"), F.col("availability"), F.col("alerts"),
                                         F.col("sensors")))


def facility_health_score(spark: SparkSession, base: str) -> DataFrame:
    """Per-site composite of stability, availability, alert freedom and sensor availability."""
    p = facility_health_parts(spark, base)
    v = F.col("value")
    return p.select("facility_id", *C.kpi_columns(v, 95.0, F.when(v.isNotNull(), v >= 95)))


def regional_health_score(spark: SparkSession, base: str) -> DataFrame:
    """Facility health score averaged per island group, each facility weighted equally."""
    p = facility_health_parts(spark, base)
    g = p.groupBy("island_group").agg(F.avg("value").alias("v"))
    v = F.col("v")
    return g.select("island_group", *C.kpi_columns(v, 95.0, F.when(v.isNotNull(), v >= 95)))


def multi_facility_score(spark: SparkSession, base: str) -> DataFrame:
    """One platform-wide composite of five per-site KPIs, equally weighted."""
    parts = {
        "crop": CR.crop_health_score(spark, base),
        "facility": facility_health_score(spark, base),
        "availability": E.equipment_availability(spark, base),
        "dq": E.data_quality_score(spark, base),
    }
    means = [df.agg(F.avg("value").alias(n)) for n, df in parts.items()]
    means.append(alert_part(spark, base).agg(F.avg("alerts").alias("alerts")))
    cols = [m.scalar() for m in means]
    v = mean_of(*cols)
    return spark.range(1).select(F.lit("ALL").alias("facility_id"), *C.kpi_columns(v, 95.0, v >= 95))


def period_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily critical alerts, harvested batches and mean biomass per site, empty days filled."""
    lo, hi = E.span_bounds(spark, base)
    sites = read_table(spark, base, "farm_sites").select("facility_id")
    grid = sites.select("facility_id", F.explode(F.sequence(lo, hi)).alias("day"))
    al = A.alerts(spark, base).filter(C.upper_trim("severity") == "CRITICAL").groupBy(
        C.upper_trim("facility_id").alias("facility_id"), C.utc_date("raised_at").alias("day")).agg(
        F.count("*").alias("critical_alerts"))
    cr = CR.events(spark, base).select(C.upper_trim("facility_id").alias("facility_id"),
                                       C.utc_date("timestamp").alias("day"), "crop_batch_id", "biomass_grams",
                                       C.upper_trim("lifecycle_stage").alias("stage"))
    cg = cr.groupBy("facility_id", "day").agg(
        F.count_distinct(F.when(F.col("stage") == "HARVESTED", F.col("crop_batch_id"))).alias("harvested_batches"),
        F.avg("biomass_grams").alias("mean_biomass_g"))
    j = grid.join(al, ["facility_id", "day"], "left").join(cg, ["facility_id", "day"], "left")
    return j.select("facility_id", "day", F.coalesce("critical_alerts", F.lit(0)).cast("long").alias("critical_alerts"),
                    F.coalesce("harvested_batches", F.lit(0)).cast("long").alias("harvested_batches"),
                    "mean_biomass_g")


def harvests(crops: DataFrame) -> DataFrame:
    """Each harvested batch's facility, month and yield, taken at its first harvested reading."""
    order = F.struct("timestamp", "event_id")
    done = C.upper_trim("lifecycle_stage") == "HARVESTED"
    first = crops.filter(done & F.col("crop_batch_id").isNotNull()).groupBy("crop_batch_id").agg(
        F.min(order).alias("at"), F.min_by(C.upper_trim("facility_id"), order).alias("facility_id"))
    grown = crops.filter(F.col("biomass_grams").isNotNull()).join(first.select("crop_batch_id", "at"), "crop_batch_id").filter(order <= F.col("at"))
    weight = grown.groupBy("crop_batch_id").agg(F.max_by("biomass_grams", order).alias("grams"))
    return first.join(weight, "crop_batch_id", "left").select(
        "crop_batch_id", "facility_id", F.to_date(F.date_trunc("month", "at.timestamp")).alias("month"), F.coalesce("grams", F.lit(0.0)).alias("grams"))


def monthly_site_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Energy, availability, climate stability, critical alerts, harvests and yield per site and month."""
    key, month = ["facility_id", "month"], F.to_date(F.date_trunc("month", "timestamp")).alias("month")
    days = E.day_span(spark, base).groupBy(F.to_date(F.date_trunc("month", "day")).alias("month")).agg(F.count("*").alias("days"))
    held = E.hold_parts(spark, base).groupBy(*key).agg(
        F.sum(F.col("power_kw") * F.col("seconds") / 3600.0).alias("kwh"), E.up_share("seconds").alias("availability_pct"))
    stable = EN.stability(spark, base, month).withColumnRenamed("v", "stability_pct")
    critical = period_trend(spark, base).groupBy("facility_id", F.to_date(F.date_trunc("month", "day")).alias("month")).agg(
        F.sum("critical_alerts").alias("critical"))
    grown = harvests(read_table(spark, base, "crop_readings")).groupBy(*key).agg(F.count("*").alias("batches"), F.sum("grams").alias("grams"))
    rows = read_table(spark, base, "farm_sites").select("facility_id").crossJoin(F.broadcast(days))  # a row per site and month
    for part in (held, stable, critical, grown):
        rows = rows.join(part, key, "left")
    return rows.select(*key, F.coalesce("kwh", F.lit(0.0)).alias("energy_kwh"), "availability_pct", "stability_pct",
                       (F.coalesce("critical", F.lit(0)) / F.col("days")).alias("critical_alerts_per_day"),
                       F.coalesce("batches", F.lit(0)).alias("harvested_batches"), F.coalesce("grams", F.lit(0.0)).alias("yield_grams"))


ALERT_RULES = {
    # alert type: (severity, recommended action, notification channel)
    "HIGH_FAILURE_RISK": ("HIGH", "Schedule inspection of the asset", "TEAMS"),
    "PUMP_FAULT": ("CRITICAL", "Dispatch technician to the pump", "SMS"),
    "LED_FAULT": ("HIGH", "Replace or reset the LED panel", "TEAMS"),
    "LOW_PH": ("HIGH", "Dose pH up solution", "EMAIL"),
    "LOW_DISSOLVED_OXYGEN": ("CRITICAL", "Check aeration pumps", "SMS"),
    "HIGH_AIR_TEMPERATURE": ("HIGH", "Increase cooling", "TEAMS"),
    "LOW_HUMIDITY": ("MEDIUM", "Raise humidification", "EMAIL"),
    "FLOW_INTERRUPTED": ("CRITICAL", "Inspect irrigation line for blockage", "SMS"),
}


def _alert(df: DataFrame, alert_type: str, entity: Column, threshold: Column, actual: Column,
           carried: Sequence[str]) -> DataFrame:
    sev, action, channel = ALERT_RULES[alert_type]
    return df.select("event_id", F.lit(alert_type).alias("alert_type"), entity.alias("entity_id"),
                     threshold.cast("double").alias("threshold"), actual.cast("double").alias("actual_value"),
                     F.lit(sev).alias("severity"), F.lit(action).alias("recommended_action"),
                     F.lit(channel).alias("notification_channel"), "timestamp", *carried)


def alert_rows(equipment: DataFrame, sensors: DataFrame, irrigation: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Stateless alert rules over equipment, sensor and irrigation events that pass
    validation; for batch and streaming input. `carried` columns, which all three
    must have, stay on the alerts.
    """
    none = F.lit(None).cast("double")
    eq = equipment.filter(F.size(E.equipment_rules(equipment)) == 0)
    kind, error = C.lower_trim("equipment_type"), C.normalize_status("operating_status") == "ERROR"
    parts = [
        _alert(eq.filter(F.col("failure_probability") > 0.35), "HIGH_FAILURE_RISK", F.col("equipment_id"),
               F.lit(0.35), F.col("failure_probability"), carried),
        _alert(eq.filter(kind.isin(*PUMP_TYPES) & error), "PUMP_FAULT", F.col("equipment_id"), none, none, carried),
        _alert(eq.filter((kind == "led_panel") & error), "LED_FAULT", F.col("equipment_id"), none, none, carried),
    ]
    v, _, _ = EN.convert(F.col("sensor_value"), F.col("unit"))
    readings = sensors.filter(F.size(EN.sensor_rules(v)) == 0)
    site, stype = C.upper_trim("facility_id"), C.lower_trim("sensor_type")
    for t, op, lim, name in (("water_ph", "lt", 5.5, "LOW_PH"), ("dissolved_oxygen", "lt", 5.0, "LOW_DISSOLVED_OXYGEN"),
                             ("air_temperature", "gt", 28.0, "HIGH_AIR_TEMPERATURE"), ("humidity", "lt", 60.0, "LOW_HUMIDITY")):
        hit = (v < lim) if op == "lt" else (v > lim)
        parts.append(_alert(readings.filter((stype == t) & hit), name, F.concat_ws("/", site, stype), F.lit(lim), v, carried))
    flow = F.col("flow_rate_liters_per_minute")
    stopped = (F.size(Z.irrigation_rules()) == 0) & (F.col("irrigation_active") == F.lit(True)) & (flow <= 0)
    parts.append(_alert(irrigation.filter(stopped), "FLOW_INTERRUPTED", F.concat_ws("/", site, C.upper_trim("zone_id")),
                        F.lit(0.0), flow, carried))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Stateless threshold alerts from validated equipment, sensor and irrigation events."""
    return alert_rows(E.events(spark, base), EN.events(spark, base), Z.irrigation_events(spark, base))
