"""Table maintenance and lineage jobs: wire export, compaction, retention,
incremental merge, bag union of the typed stores and event lineage."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import DEFAULT_AS_OF
from growlake.operators import refine as R
from growlake.operators.joins import asof_latest
from growlake.plans import bronze as B
from growlake.plans import equipment as E
from growlake.plans import model as M
from growlake.plans.bronze import elements
from growlake.plans.merging import merge_windows
from growlake.session import use_utc
from growlake.sources import sinks
from growlake.sources.raw import vtext
from growlake.sources.tables import TYPED_TABLES, read_table, table_path
from growlake.streaming.live import live_folder

WIRE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def wire_json(df: DataFrame, exclude: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """Rows as wire JSON: every column present, nulls explicit, UTC ISO timestamps."""
    fields = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if f.dataType.simpleString() == "timestamp":
            c = F.date_format(c, WIRE_TIME)
        fields.append(c.alias(f.name))
    return df.select("event_id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def export_wire_json(spark: SparkSession, base: str) -> DataFrame:
    """Equipment events as wire-format JSON lines, one per event_id, written as
    gzip text files; returns the lines read back with their event ids."""
    lines = wire_json(E.events(spark, base))
    path = sinks.new_table_path(spark, "equipment_wire_json")
    sinks.write_text_lines(lines, "json", path)
    back = spark.read.text(path).select(F.col("value").alias("json"))
    return back.select(F.get_json_object("json", "$.event_id").alias("event_id"), "json")


def compact_readings(spark: SparkSession, base: str) -> DataFrame:
    """The equipment store rewritten into large files by facility and day, read back."""
    r = E.readings(spark, base)
    target = sinks.new_table_path(spark, "equipment_readings_compacted")
    return sinks.compact_table(r, target, {"p_facility": F.col("facility_id"),
                                           "p_day": C.utc_date("timestamp")})


RETENTION_DAYS = {**{t: 7 for t in TYPED_TABLES}, "raw_events": 365}


def retention_plan(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per stored table and day: keep, or archive then purge, under the retention policy.

    The plan is carried out: expired days are archived and verified, and
    verified ones leave the table that SQL reads as `<table>_current`.
    """
    use_utc(spark)
    plans = []
    for name, keep in RETENTION_DAYS.items():
        table, column = read_table(spark, base, name), "received_at" if name == "raw_events" else "timestamp"
        sinks.name_table(spark, name, table_path(base, name), table.columns)
        plans.append(retire(table, name, column, keep, as_of, base).select("table_name", "day", "rows", "action"))
    return reduce(DataFrame.unionByName, plans)


def retire(table: DataFrame, name: str, column: str, keep: int, as_of: str, base: str) -> DataFrame:
    """Apply a retention of `keep` days to a table that SQL knows by `name`; returns its plan per day."""
    spark, cutoff = table.sparkSession, F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), keep)
    dated = table.withColumn("_day", C.utc_date(column))
    report = sinks.archive_days(dated, "_day", cutoff, sinks.table_for(spark, f"archive_{name}", f"{base}|{as_of}"))
    sinks.purge_days(name, f"to_date(`{column}`)", report)
    days = dated.filter("_day is not null").groupBy(F.col("_day").alias("day")).agg(F.count("*").alias("rows"))
    action = F.when(F.col("day") < cutoff, "archive_then_purge").otherwise("keep")
    return days.select(F.lit(name).alias("table_name"), "day", "rows", action.alias("action"))


#: Days that the layers above bronze are kept.
LAYER_DAYS = {"silver": 365, "gold": 730, "quarantine": 90}


def layer_retention(spark: SparkSession, base: str, as_of: str = "2027-05-01") -> DataFrame:
    """Archive and purge expired days of the silver, gold and quarantine tables; returns the plan per table and day."""
    use_utc(spark)
    parsed = elements(spark, base).persist(StorageLevel.MEMORY_AND_DISK)  # read by every job below
    silver = {f"silver_{family}": job for family, job in (
        ("equipment", B.silver_equipment), ("environmental", B.silver_environmental), ("crop", B.silver_crop),
        ("irrigation", B.silver_irrigation), ("lighting", B.silver_lighting), ("maintenance", B.silver_maintenance),
        ("facility", B.silver_facility))}
    plans = [retire(job(spark, base), name, "timestamp", LAYER_DAYS["silver"], as_of, base).withColumn("layer", F.lit("silver"))
             for name, job in silver.items()]
    fact = sinks.publish(M.equipment_fact(spark, base), "gold_equipment_fact", {"p_date_key": F.col("date_key")})
    plans.append(retire(fact, "gold_equipment_fact", "timestamp", LAYER_DAYS["gold"], as_of, base).withColumn("layer", F.lit("gold")))
    received = read_table(spark, base, "raw_events").select("raw_id", "received_at")
    # The time of validation and the run differ between runs over the same rows.
    entries = B.quarantine_log(spark, base).drop("validated_at", "run_id").join(received, "raw_id")
    log = sinks.publish(entries, "quarantine_log")
    plans.append(retire(log, "quarantine_log", "received_at", LAYER_DAYS["quarantine"], as_of, base).withColumn("layer", F.lit("quarantine")))
    parsed.unpersist()
    return reduce(DataFrame.unionByName, plans).select("layer", "table_name", "day", "rows", "action")


def replay_quarantined_equipment(spark: SparkSession, base: str) -> DataFrame:
    """Give quarantined equipment events without a zone that of their asset, and validate them again.

    Accepted events join the valid ones in `silver_equipment`. The table
    `quarantine_equipment` keeps every event of the replay with the fields
    that still fail and whether it was accepted. Both are derived from bronze
    and the registry alone, so a second replay gives the same tables.
    """
    use_utc(spark)
    names = [field.name for field in R.EQUIPMENT.fields]
    once = R.first_copy(B.typed(spark, base, R.EQUIPMENT), "event_id", ["received_at", "raw_id", "position"])
    once = once.select(*names, "errors").persist(StorageLevel.MEMORY_AND_DISK)
    versions = E.asset_versions(spark, base).select("equipment_id", "valid_from", "valid_to", C.clean_upper("zone_id").alias("asset_zone"))
    held = asof_latest(once.filter(F.size("errors") > 0), versions, ["equipment_id"], "timestamp", "valid_from", "valid_from",
                       ["valid_to", "asset_zone"], "_v")
    valid = F.col("_v.valid_to").isNull() | (F.col("timestamp") < F.col("_v.valid_to"))
    filled = F.when(F.col("zone_id").isNull() & valid, F.col("_v.asset_zone"))
    left = F.when(filled.isNotNull(), F.array_remove("errors", "zone_id_missing")).otherwise(F.col("errors"))
    fields = F.array_sort(F.array_distinct(F.transform(left, lambda rule: F.regexp_replace(rule, "_(missing|range|enum)$", ""))))
    replayed = held.select(*[c for c in names if c != "zone_id"], F.coalesce("zone_id", filled).alias("zone_id"),
                           filled.isNotNull().alias("zone_filled"), fields.alias("failed_fields"))
    replayed = sinks.publish(replayed.withColumn("accepted", F.size("failed_fields") == 0), "quarantine_equipment")
    sinks.publish(once.filter(F.size("errors") == 0).select(names).unionByName(replayed.filter("accepted").select(names)), "silver_equipment")
    once.unpersist()
    return replayed.select("event_id", "equipment_id", "zone_id", "zone_filled", "failed_fields", "accepted", "timestamp")


def incremental_equipment_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge newly ingested equipment readings into one table by event; returns the log of all daily windows.

    A later call reads only windows that are new or have grown, so that a
    rerun changes nothing.
    """
    use_utc(spark)
    merged = merge_windows(read_table(spark, base, "equipment_readings"), live_folder(spark, "merged_equipment", base, "equipment_readings"))
    # A window that grew has an entry for each merge; its later ones read all of it again.
    log = merged.groupBy("window_start").agg(F.max("rows_read").alias("rows_read"), F.max("events").alias("events"),
                                             F.sum("rows_inserted").alias("rows_inserted"), F.sum("rows_updated").alias("rows_updated"))
    day = F.expr("INTERVAL 1 DAY")
    windows = log.agg(F.explode(F.sequence(F.min("window_start"), F.max("window_start"), day)).alias("window_start"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("rows_read", "rows_inserted", "rows_updated")]
    unchanged = F.greatest(F.col("events") - F.col("rows_inserted") - F.col("rows_updated"), F.lit(0)).alias("rows_unchanged")
    return windows.join(log, "window_start", "left").select("window_start", (F.col("window_start") + day).alias("window_end"), *counts, unchanged)


def union_families(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the six typed stores on their shared columns, tagged with the table."""
    use_utc(spark)
    cols = ["event_id", "event_type", "facility_id", "zone_id", "timestamp", "ingested_at"]
    out = None
    for t in TYPED_TABLES:
        part = read_table(spark, base, t).select(*cols, F.lit(t).alias("source_table"))
        out = part if out is None else out.unionByName(part)
    return out


def trace_lineage(spark: SparkSession, base: str) -> DataFrame:
    """For every event id: its bronze copies and the typed tables holding it."""
    bronze = elements(spark, base).filter(~F.col("is_corrupt")).select(
        vtext("$.event_id").alias("event_id"), F.lit(None).cast("string").alias("t"))
    u = bronze.filter(F.col("event_id").isNotNull())
    for t in TYPED_TABLES:
        u = u.unionByName(read_table(spark, base, t).select("event_id", F.lit(t).alias("t")))
    g = u.groupBy("event_id").agg(F.count_if(F.col("t").isNull()).alias("bronze_copies"),
                                  F.array_sort(F.collect_set("t")).alias("typed_tables"),
                                  F.count("t").alias("typed_copies"))
    return g.select("event_id", (F.col("bronze_copies") > 0).alias("in_bronze"), "bronze_copies",
                    "typed_tables", "typed_copies")
