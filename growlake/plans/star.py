"""The star schema around the equipment fact: five dimensions and six telemetry
facts, each written as its own table and readable from SQL by name.

A dimension holds every member that any event names, so a fact derives most
of its keys from its own ids. Keys into registries (sites, crop profiles,
assets) are looked up, and stay null where the registry lacks the member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.operators import refine as R
from growlake.operators.refine import first_arrival
from growlake.plans import bronze as B
from growlake.plans import model as M
from growlake.session import use_utc
from growlake.sources import sinks
from growlake.sources.tables import read_table

ZONE_TABLES = ("irrigation_readings", "lighting_readings", "crop_readings", "work_orders")

#: Per fact: the refined family, its typed table, and measures beyond the family's fields.
FACTS = {
    "sensor": (R.ENVIRONMENTAL, "sensor_readings", ()),
    "irrigation": (R.IRRIGATION, "irrigation_readings", ()),
    "lighting": (R.LIGHTING, "lighting_readings", ()),
    "crop": (R.CROP, "crop_readings", ("growth_rate", "biomass_grams", "water_consumption_liters", "nutrient_consumption_grams")),
    "maintenance": (R.MAINTENANCE, "work_orders", ("health_restored",)),
}
#: Measures of each fact, in the order of the common result.
MEASURES = {
    "sensor": ("sensor_value",),
    "irrigation": ("flow_rate_liters_per_minute", "pressure_kpa", "irrigation_duration_seconds", "water_delivered_liters",
                   "nutrient_solution_delivered_liters"),
    "lighting": ("lighting_intensity_percent", "photoperiod_hours", "daily_light_integral"),
    "crop": ("age_days", "health_score", "growth_rate", "biomass_grams", "water_consumption_liters",
             "nutrient_consumption_grams", "environmental_stress_index"),
    "maintenance": ("estimated_duration_minutes", "remaining_duration_minutes", "completion_percent", "health_restored"),
    "facility": ("overall_health", "power_draw_kw", "water_circulation_lph", "active_critical_alerts"),
}
KEYS = ("facility_key", "zone_key", "sensor_key", "crop_batch_key", "crop_profile_key", "equipment_key")
IDS = ("facility_id", "zone_id", "sensor_type", "crop_batch_id", "crop_key", "equipment_id")


def member_key(dimension: str, *ids: Column) -> Column:
    """Surrogate key of a dimension's member, null unless it has all its ids."""
    known = reduce(lambda a, b: a & b, [one.isNotNull() for one in ids])
    return F.when(known, M.surrogate_key(F.lit(dimension), *ids))


def dimension_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The dimensions by name, each with `surrogate_key`, its ids and its source's attributes."""
    use_utc(spark)
    sites, profiles = read_table(spark, base, "farm_sites"), read_table(spark, base, "crop_specs")
    listed = sites.select(C.clean_upper("facility_id").alias("facility_id"), F.explode("zone_ids").alias("zone_id")).select("facility_id", C.clean_upper("zone_id").alias("zone_id"))
    for name in ZONE_TABLES:
        listed = listed.unionByName(read_table(spark, base, name).select(C.clean_upper("facility_id").alias("facility_id"), C.clean_upper("zone_id").alias("zone_id")))
    sensors = read_table(spark, base, "sensor_readings").select(C.clean_upper("facility_id").alias("facility_id"), C.clean_lower("sensor_type").alias("sensor_type"))
    latest = F.max_by(F.struct(C.clean_upper("facility_id").alias("facility_id"), C.clean_upper("zone_id").alias("zone_id"), F.trim("crop_type").alias("crop_type")),
                      F.struct("timestamp", "event_id"))
    batches = read_table(spark, base, "crop_readings").groupBy(C.clean_text("crop_batch_id").alias("crop_batch_id")).agg(latest.alias("_r")).select("crop_batch_id", "_r.*")
    site = F.struct(C.clean_upper("facility_id").alias("facility_id"), *[c for c in sites.columns if c not in ("facility_id", "zone_ids")])
    return {name: df.select(member_key(name, *map(F.col, ids)).alias("surrogate_key"), "*").filter("surrogate_key is not null") for name, ids, df in (
        ("facility", ["facility_id"], sites.select(site.alias("_r")).select("_r.*")),
        ("crop_profile", ["crop_key"], profiles),
        ("sensor", ["facility_id", "sensor_type"], sensors.distinct()),
        ("zone", ["facility_id", "zone_id"], listed.distinct()),
        ("crop_batch", ["crop_batch_id"], batches),
    )}


def star_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Publish dim_facility, dim_crop_profile, dim_sensor, dim_zone and dim_crop_batch; returns all members."""
    tables = {name: sinks.publish(df, f"dim_{name}") for name, df in dimension_tables(spark, base).items()}
    none = F.lit(None).cast("string")
    shown = {
        "facility": ([F.col("facility_id")], F.col("facility_id"), none, F.col("facility_name")),
        "crop_profile": ([F.col("crop_key")], none, none, F.col("display_name")),
        "sensor": ([F.col("facility_id"), F.col("sensor_type")], F.col("facility_id"), none, F.col("sensor_type")),
        "zone": ([F.col("facility_id"), F.col("zone_id")], F.col("facility_id"), F.col("zone_id"), none),
        "crop_batch": ([F.col("crop_batch_id")], F.col("facility_id"), F.col("zone_id"), F.col("crop_type")),
    }
    return reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("dimension"), F.concat_ws("/", *ids).alias("natural_key"), "surrogate_key",
                            facility.alias("facility_id"), zone.alias("zone_id"), label.alias("label"))
        for name, (ids, facility, zone, label) in shown.items()])


def fact_events(spark: SparkSession, base: str, fact: str) -> DataFrame:
    """Cleaned and valid events of a fact, one per event_id."""
    if fact == "facility":
        return R.silver(B.typed(spark, base, R.FACILITY), R.FACILITY)
    family, table, more = FACTS[fact]
    typed = R.typed_table(first_arrival(read_table(spark, base, table)), family, more)
    if fact == "maintenance":
        assets = read_table(spark, base, "assets").select(F.trim("equipment_id").alias("_rid"))
        typed = R.with_registry_rules(typed, "equipment_id", assets, "equipment_id_orphan")
    return typed.filter(F.size("errors") == 0).drop("errors")


def with_member(events: DataFrame, by: Column, members: DataFrame) -> DataFrame:
    """Look a registry member up; `members` has `_by` and the columns to add."""
    return events.withColumn("_of", by).join(members, F.col("_of") == F.col("_by"), "left").drop("_of", "_by")


def fact_table(spark: SparkSession, base: str, fact: str) -> DataFrame:
    """One row per event with its calendar keys, dimension keys, ids and measures."""
    events = fact_events(spark, base, fact)
    has = set(events.columns)
    events = events.withColumnRenamed("facility_id", "_site")
    sites = read_table(spark, base, "farm_sites").select(C.clean_upper("facility_id").alias("_by"), C.clean_upper("facility_id").alias("facility_id"))
    events = with_member(events, F.col("_site"), sites.dropDuplicates(["_by"]))
    columns = {"facility_key": member_key("facility", F.col("facility_id")), "facility_id": F.col("facility_id")}
    if "zone_id" in has:
        columns["zone_key"] = member_key("zone", F.col("_site"), F.col("zone_id"))
        columns["zone_id"] = F.when(F.col("_site").isNotNull(), F.col("zone_id"))
    if fact == "sensor":
        columns |= {"sensor_key": member_key("sensor", F.col("_site"), F.col("sensor_type")), "sensor_type": F.col("sensor_type")}
    if fact == "crop":
        profiles = read_table(spark, base, "crop_specs").select(F.lower(F.trim("display_name")).alias("_by"), "crop_key")
        events = with_member(events, F.lower(F.trim("crop_type")), profiles)
        columns |= {"crop_batch_key": member_key("crop_batch", F.col("crop_batch_id")), "crop_batch_id": F.col("crop_batch_id"),
                    "crop_profile_key": member_key("crop_profile", F.col("crop_key")), "crop_key": F.col("crop_key")}
    if fact == "maintenance":
        assets = M.equipment_dimension(spark, base).select(F.trim("equipment_id").alias("_by"), "equipment_key", F.col("equipment_id").alias("_asset"))
        events = with_member(events, F.trim("equipment_id"), assets)
        columns |= {"equipment_key": F.col("equipment_key"), "equipment_id": F.col("_asset")}
    return events.select(
        "event_id", F.date_format("timestamp", "yyyyMMdd").cast("int").alias("date_key"), F.hour("timestamp").alias("hour_key"),
        *[columns[name].alias(name) for name in (*KEYS, *IDS) if name in columns], *MEASURES[fact], "timestamp")


def unmatched_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> int:
    """How many distinct keys of a written fact find no row or several rows in their dimension."""
    keys = [key for key in KEYS if key in fact.columns]
    members = reduce(DataFrame.unionByName, [dimensions[key.removesuffix("_key")].select(F.lit(key).alias("name"), F.col("surrogate_key").alias("key"))
                                             for key in keys])
    single = members.groupBy("name", "key").agg(F.count("*").alias("_n")).filter("_n = 1")
    used = fact.select(F.inline(F.array(*[F.struct(F.lit(key).alias("name"), F.col(key).alias("key")) for key in keys])))
    return used.filter("key is not null").distinct().join(single, ["name", "key"], "left_anti").count()


def telemetry_facts(spark: SparkSession, base: str) -> DataFrame:
    """Publish the dimensions and six fact tables, partitioned by date; returns all fact rows.

    A fact gets its SQL name only after each of its keys was found to match
    exactly one dimension row; otherwise the earlier version stays in place.
    """
    dimensions = {name: sinks.publish(df, f"dim_{name}") for name, df in dimension_tables(spark, base).items()}
    dimensions["equipment"] = sinks.publish(M.equipment_dimension(spark, base), "dim_equipment").withColumnRenamed("equipment_key", "surrogate_key")

    def check(fact: DataFrame) -> None:
        if missing := unmatched_keys(fact, dimensions):
            raise ValueError(f"{missing} keys match no single dimension row")

    facts = [sinks.publish(fact_table(spark, base, name), f"fact_{name}", {"p_date_key": F.col("date_key")}, check).withColumn("fact", F.lit(name))
             for name in MEASURES]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    measures = [one for names in MEASURES.values() for one in names]
    return whole.select("fact", "event_id", "date_key", "hour_key", *KEYS, *IDS, *measures, "timestamp")
