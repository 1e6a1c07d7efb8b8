"""Jobs over the raw posted bodies: bronze landing, routing, silver refinement,
quarantine and the envelope views.

Every job reads `raw_events` (raw_id, received_at, source_path, body) from
a base folder, parses each body exactly once and works on the Variant
elements from there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import (
    ALERT_SEVERITIES, ENVIRONMENTS, MASTER_KEYS, NOTIFICATION_CHANNELS, NUMERIC_KEYS,
    PAYLOAD_RENAMES, PLATFORM_SEVERITIES, PUMP_STATUSES, WIDE_SENSOR_KEYS,
)
from growlake.operators import refine as R
from growlake.session import use_utc
from growlake.sources.raw import (
    ELEMENT, bronze_rows, field_text, has_payload, parse_bodies, raw_json, vtext, with_payload,
)
from growlake.sources import sinks
from growlake.sources.tables import read_table


def elements(spark: SparkSession, base: str) -> DataFrame:
    """Parsed elements of every posted body."""
    use_utc(spark)
    return parse_bodies(read_table(spark, base, "raw_events"))


BRONZE_COLUMNS = ["raw_id", "position", "event_id", "event_type", "facility_id", "event_time", "event_date",
                  "is_corrupt", "raw_json", "bronze_ingested_at"]


def bronze_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Land every posted body as bronze rows, one per JSON-object element.

    Corrupt bodies are kept whole as one row with `is_corrupt` set. Rows are
    appended to the bronze table partitioned by facility and event date; a
    rerun over the same input appends nothing. Returns the bronze table.
    """
    rows = bronze_rows(elements(spark, base))
    table = sinks.write_bronze(rows, sinks.table_for(spark, "bronze", base))
    return table.select(*BRONZE_COLUMNS)


def route_families(spark: SparkSession, base: str) -> DataFrame:
    """Canonical family (or quarantine) of every parsed element.

    Each family gets a table of its events with its own typed columns, which
    SQL reads as `events_<family>`. Auxiliary events and those of unknown type
    keep their JSON, in `events_auxiliary` and `events_quarantine`. The table
    `routed_families` holds the JSON of all elements by family.
    """
    parsed = elements(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    routed = R.route(parsed).select(
        F.col("raw_id").cast("long"), F.col("position").cast("int"), F.col("event_id_text").alias("event_id"),
        "event_type", "family", raw_json().alias("raw_json"))
    table = sinks.publish(routed, "routed_families", {"p_family": F.col("family")})
    for fam in R.FAMILIES:
        events = R.typed_family(parsed, fam, every=True)
        sinks.publish(events.select("raw_id", "position", "family", *[field.name for field in fam.fields]), f"events_{fam.name}")
    for name in ("auxiliary", "quarantine"):
        sinks.publish(table.filter(F.col("family") == name), f"events_{name}")
    parsed.unpersist()
    return table.select("raw_id", "position", "event_id", "event_type", "family")


def _asset_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "assets").select(F.trim("equipment_id").alias("_rid"))


def _site_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "farm_sites").select(F.trim("facility_id").alias("_rid"))


def typed(spark: SparkSession, base: str, fam: R.Family, els: DataFrame | None = None) -> DataFrame:
    """Typed rows with rule failures for one family, registry checks included."""
    els = els if els is not None else elements(spark, base)
    t = R.typed_family(els, fam)
    if fam is R.MAINTENANCE:
        t = R.with_registry_rules(t, "equipment_id", _asset_ids(spark, base), "equipment_id_orphan")
    if fam is R.FACILITY:
        t = R.with_registry_rules(t, "facility_id", _site_ids(spark, base), "facility_id_orphan")
    return t


def refine_family(spark: SparkSession, base: str, fam: R.Family, columns: list[str] | None = None,
                  enrich=None) -> DataFrame:
    """Refine one family: publish a new version of its silver table, and one of
    the table of its failed copies with the failed rule names.

    PII columns are hashed inside the typed projection, before any write.
    """
    # The typed copies feed two writes; keep them so the bodies are parsed once.
    t = typed(spark, base, fam).persist(StorageLevel.MEMORY_AND_DISK)
    one = R.first_copy(t, "event_id", ["received_at", "raw_id", "position"])
    valid = one.filter(F.size("errors") == 0)
    if enrich is not None:
        valid = enrich(valid)
    cols = columns or [f.name for f in fam.fields]
    out = sinks.publish(valid.select(*cols), f"silver_{fam.name}")
    failed = t.filter(F.size("errors") > 0).select(
        F.col("raw_id").cast("long"), F.col("position").cast("int"), "event_id", "family", "errors")
    sinks.publish(failed, f"rejected_{fam.name}")
    t.unpersist()
    return out


def silver_equipment(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, typed, valid equipment events with hashed operator contacts."""
    return refine_family(spark, base, R.EQUIPMENT)


def silver_environmental(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, unit-standardised, plausible environmental readings."""
    return refine_family(spark, base, R.ENVIRONMENTAL)


def silver_crop(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, valid crop lifecycle and crop telemetry events."""
    names = [f.name for f in R.CROP.fields]
    return refine_family(spark, base, R.CROP, ["event_id", "family"] + [n for n in names if n != "event_id"])


def silver_irrigation(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, valid irrigation readings."""
    return refine_family(spark, base, R.IRRIGATION)


def silver_lighting(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, valid lighting readings."""
    return refine_family(spark, base, R.LIGHTING)


def silver_maintenance(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, valid work-order snapshots with repaired enums and hashed technician."""
    return refine_family(spark, base, R.MAINTENANCE)


def silver_facility(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, valid facility status events with the site's region and island group."""
    sites = read_table(spark, base, "farm_sites").select("facility_id", "region", "island_group")
    cols = ["event_id", "facility_id", "operating_status", "active_zones_count", "total_equipment_count",
            "overall_health", "power_draw_kw", "water_circulation_lph", "active_critical_alerts", "region",
            "island_group", "timestamp"]
    return refine_family(spark, base, R.FACILITY, cols, enrich=lambda df: df.join(sites, "facility_id", "left"))


def quarantine_log(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Every failed rule of every element copy, plus unknown types and corrupt bodies.

    The rows are appended to the validation log table; each row keeps raw_id
    and position, so the failed copy can be read again from bronze and
    reprocessed. Returns this run's log rows.
    """
    run_id = run_id or R.new_run_id()
    rows = R.quarantine_log_rows(elements(spark, base), _asset_ids(spark, base), _site_ids(spark, base), run_id)
    # Each run lands in its own run_id partition folder of the log table.
    folder = sinks.table_for(spark, "validation_log", base) + f"/run_id={run_id}"
    rows.drop("run_id").write.mode("append").parquet(folder)
    return spark.read.parquet(folder).withColumn("run_id", F.lit(run_id)).select(*rows.columns)


def quarantine_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of incoming deduplicated bronze events that refinement quarantined."""
    # Only corrupt rows have no element. Told so, Spark filters what it has parsed; else it parses each body again to filter bodies first.
    els = elements(spark, base).withColumn("is_corrupt", F.col(ELEMENT).isNull())
    log = R.quarantine_log_rows(els, _asset_ids(spark, base), _site_ids(spark, base), "rate").filter(
        F.col("position").isNotNull()).select(
        "raw_id", "position").distinct().withColumn("_flag", F.lit(1))
    routed = R.route(els).filter(F.col("family") != "auxiliary")
    flagged = routed.join(log, ["raw_id", "position"], "left")
    copies = flagged.groupBy("event_id_text").agg(F.count("*").alias("copies"), F.max(F.col("_flag").isNotNull().cast("long")).alias("flagged"))
    # Elements without an id can't be told to be copies, so each of them counts, as quarantined.
    no_id = F.col("event_id_text").isNull()
    events = copies.select(F.when(no_id, F.col("copies")).otherwise(F.lit(1)).alias("incoming"),
                           F.when(no_id, F.col("copies")).otherwise(F.col("flagged")).alias("quarantined"))
    corrupt = els.filter("is_corrupt").agg(F.count("*").alias("incoming"), F.count("*").alias("quarantined"))
    tot = events.unionByName(corrupt).agg(F.sum("incoming").alias("incoming"), F.sum("quarantined").alias("quarantined"))
    value = F.when(F.col("incoming") > 0, F.lit(100.0) * F.col("quarantined") / F.col("incoming"))
    return tot.select(F.lit("ALL").alias("facility_id"),
                      *C.kpi_columns(value, 0.5, value < F.lit(0.5)))


def least_healthy_types(spark: SparkSession, base: str) -> DataFrame:
    """Equipment types ranked from least healthy, with their high-risk event counts,
    computed from raw bronze through the silver refinement."""
    s = R.silver(typed(spark, base, R.EQUIPMENT), R.EQUIPMENT)
    g = s.groupBy(F.lower(F.trim("equipment_type")).alias("equipment_type")).agg(
        F.count("*").alias("events"), F.avg("health").alias("avg_health"),
        F.count_if(F.col("failure_probability") >= 0.35).alias("high_risk_events"))
    w = Window.orderBy(F.col("avg_health").asc(), F.col("equipment_type").asc_nulls_last())
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "equipment_type",
                    "events", "avg_health", "high_risk_events")


def conform_unified(spark: SparkSession, base: str) -> DataFrame:
    """Flat elements padded to the 66-key unified record, other keys kept as extras."""
    els = R.route(elements(spark, base)).filter(
        F.try_variant_get(F.col(ELEMENT), "$.payload", "variant").isNull())
    # A column of its own, or the element would be cast again for each of the keys.
    els = els.withColumn("_m", F.col(ELEMENT).try_cast("map<string,string>"))
    m = F.col("_m")
    keys = F.array(*[F.lit(k) for k in MASTER_KEYS])
    master = F.map_from_arrays(keys, F.transform(keys, lambda k: F.try_element_at(m, k)))
    extras = F.map_filter(m, lambda k, v: ~k.isin(*MASTER_KEYS))
    return els.select(F.col("raw_id").cast("long"), F.col("position").cast("int"),
                      vtext("$.event_id").alias("event_id"), vtext("$.event_type").alias("event_type"),
                      master.alias("master"), extras.alias("extras"))


def _iso_time(text: Column) -> Column:
    t = F.trim(text)
    return F.when(~t.rlike(r"^[0-9]+$"), C.parse_event_time(t))


def flatten_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Nested-envelope elements lifted to flat rows with documented payload renames.

    Where a payload holds both the old and the new name of a field, the old
    one's value counts unless it is null, as in refinement.
    """
    els = R.route(elements(spark, base)).filter(has_payload()).withColumn(
        "_p", F.try_variant_get(F.col(ELEMENT), "$.payload", "map<string,string>"))
    p = F.col("_p")
    beaten = F.array(*[F.when(F.map_contains_key(p, s) & F.map_contains_key(p, d), F.when(p[s].isNotNull(), d).otherwise(F.lit(s)))
                       for s, d in PAYLOAD_RENAMES.items()])
    els = els.withColumn("_beaten", F.array_compact(beaten))
    payload = F.transform_keys(F.map_filter(p, lambda k, v: ~F.array_contains("_beaten", k)), lambda k, v: F.coalesce(
        *[F.when(k == F.lit(s), F.lit(d)) for s, d in PAYLOAD_RENAMES.items()], k))
    env = ["event_id", "event_type", "schema_version", "facility_id", "zone_id",
           "correlation_id", "producer_id", "environment"]
    return els.select(F.col("raw_id").cast("long"), F.col("position").cast("int"),
                      *[vtext("$." + k).alias(k) for k in env],
                      _iso_time(vtext("$.event_timestamp")).alias("timestamp"),
                      _iso_time(vtext("$.ingestion_timestamp")).alias("ingestion_timestamp"),
                      payload.alias("payload"))


def unpivot_wide_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Wide multi-sensor payloads as one long-form reading per measured quantity."""
    els = R.route(elements(spark, base)).filter(
        (F.trim("event_type") == "sensor.telemetry") & has_payload())
    items = F.array(*[F.struct(F.lit(t).alias("sensor_type"),
                               C.to_double(vtext("$.payload." + k)).alias("sensor_value"))
                      for k, t in WIDE_SENSOR_KEYS.items()])
    out = els.select(F.col("raw_id").cast("long"), F.col("position").cast("int"),
                     vtext("$.event_id").alias("event_id"), vtext("$.facility_id").alias("facility_id"),
                     vtext("$.payload.sensor_serial_number").alias("sensor_serial_number"),
                     vtext("$.payload.data_quality_flag").alias("data_quality_flag"),
                     _iso_time(vtext("$.event_timestamp")).alias("timestamp"),
                     F.inline(items))
    return out.filter(F.col("sensor_value").isNotNull()).select(
        "raw_id", "position", "event_id", "facility_id", "sensor_serial_number",
        "data_quality_flag", "sensor_type", "sensor_value", "timestamp")


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per event type and schema version: unexpected keys, missing master keys and
    numbers sent as text."""
    els = elements(spark, base).filter(~F.col("is_corrupt"))
    keys = F.map_keys(F.col(ELEMENT).try_cast("map<string,variant>"))
    master = F.array(*[F.lit(k) for k in MASTER_KEYS])
    kinds = [F.expr(f"schema_of_variant(try_variant_get({ELEMENT}, '$.{k}', 'variant'))") for k in NUMERIC_KEYS]
    texts = [vtext("$." + k) for k in NUMERIC_KEYS]
    text_num = F.lit(False)
    bad_num = F.lit(False)
    for kind, t in zip(kinds, texts):
        is_text = kind == F.lit("STRING")
        text_num = text_num | F.coalesce(is_text, F.lit(False))
        bad_num = bad_num | F.coalesce(is_text & C.to_double(t).isNull(), F.lit(False))
    rows = els.select(vtext("$.event_type").alias("event_type"),
                      vtext("$.schema_version").alias("schema_version"),
                      F.array_except(keys, master).alias("extra"),
                      (F.size(F.array_except(master, keys)) > 0).alias("missing"),
                      text_num.alias("text_num"), bad_num.alias("bad_num"))
    return rows.groupBy("event_type", "schema_version").agg(
        F.count("*").alias("elements"),
        F.count_if(F.size("extra") > 0).alias("with_extra_keys"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("extra")))).alias("extra_keys"),
        F.count_if("missing").alias("with_missing_keys"),
        F.count_if("text_num").alias("text_numbers"),
        F.count_if("bad_num").alias("bad_numbers"))


UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def envelope_errors(spark: SparkSession, base: str) -> DataFrame:
    """Nested-envelope elements checked against the envelope rules."""
    els = R.route(elements(spark, base)).filter(has_payload())
    req = ["event_id", "event_type", "schema_version", "facility_id", "event_timestamp",
           "correlation_id", "producer_id", "environment"]
    t = {k: vtext("$." + k) for k in req}
    blank = {k: t[k].isNull() | (F.trim(t[k]) == "") for k in req}
    rules = [(f"{k}_missing", blank[k]) for k in req]
    rules.append(("event_id_format", ~blank["event_id"] & ~t["event_id"].rlike(UUID_PATTERN)))
    rules.append(("event_timestamp_format", ~blank["event_timestamp"] & _iso_time(t["event_timestamp"]).isNull()))
    rules.append(("environment_enum", ~blank["environment"] & ~t["environment"].isin(*ENVIRONMENTS)))
    errors = C.rule_array(rules)
    return els.select(F.col("raw_id").cast("long"), F.col("position").cast("int"),
                      t["event_id"].alias("event_id"), errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def auxiliary_rule_errors(spark: SparkSession, base: str) -> DataFrame:
    """Platform, alert and legacy pump events checked against their schemas."""
    els = with_payload(R.route(elements(spark, base)).filter(F.col("family") == "auxiliary"))
    et = F.trim("event_type")

    def enum(name: str, values: tuple[str, ...]) -> Column:
        v = field_text(name)
        return v.isNull() | ~v.isin(*values)

    def nonneg(name: str, lo: float = 0.0) -> Column:
        v = C.to_double(field_text(name))
        return v.isNull() | (v < F.lit(lo))

    platform = [("severity_enum", enum("severity", PLATFORM_SEVERITIES)),
                ("status_code_range", nonneg("status_code", 100.0))]
    alert = [("severity_enum", enum("severity", ALERT_SEVERITIES)),
             ("notification_channel_enum", enum("notification_channel", NOTIFICATION_CHANNELS)),
             ("threshold_range", nonneg("threshold")), ("actual_value_range", nonneg("actual_value"))]
    pump = [("pump_status_enum", enum("pump_status", PUMP_STATUSES)),
            ("pump_pressure_psi_range", nonneg("pump_pressure_psi")),
            ("pump_rpm_range", nonneg("pump_rpm")),
            ("energy_consumption_kwh_range", nonneg("energy_consumption_kwh"))]
    errors = (F.when(et == "platform.system", C.rule_array(platform))
              .when(et == "alert.critical", C.rule_array(alert))
              .otherwise(C.rule_array(pump)))
    return els.select(F.col("raw_id").cast("long"), F.col("position").cast("int"),
                      F.col("event_id_text").alias("event_id"), "event_type",
                      errors.alias("errors")).withColumn("valid", F.size("errors") == 0)
