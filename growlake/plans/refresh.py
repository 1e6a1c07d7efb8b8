"""One scheduled refresh end to end, its run log, and the run KPIs.

A refresh lands bronze, refines silver equipment (with quarantine), builds
the gold equipment fact and asset dimension, and computes a KPI, writing
every table to a fresh folder. Each step is recorded in a run log: rows
read, written and quarantined, duration and outcome.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.operators import refine as R
from growlake.plans import bronze as B
from growlake.plans import equipment as E
from growlake.plans import model as M
from growlake.plans import star as ST
from growlake.session import use_utc
from growlake.sources import sinks
from growlake.sources.raw import bronze_rows
from growlake.sources.tables import read_table

RUN_LOG_SCHEMA = ("run_id string, pipeline string, step string, status string, started_at timestamp, "
                  "ended_at timestamp, duration_seconds double, rows_read long, rows_written long, "
                  "rows_quarantined long, is_merge boolean, error string")


def run_refresh(spark: SparkSession, base: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run the refresh, and store and return its run log (one row per step)."""
    use_utc(spark)
    run_id = run_id or R.new_run_id()
    root = root or sinks.new_table_path(spark, "refresh")
    log: list[tuple] = []

    def step(name: str, read: Callable[[], int], work: Callable[[], tuple[int, int]], merge: bool) -> None:
        start = time.time()
        status, n_read, written, quarantined, error = "SUCCEEDED", 0, 0, 0, None
        try:
            n_read = read()
            written, quarantined = work()
        except Exception as exc:  # a failed step is recorded with its error, and the run goes on
            status, error = "FAILED", f"{type(exc).__name__}: {exc}"
        end = time.time()
        log.append((run_id, "bronze_to_gold", name, status, _ts(start), _ts(end), end - start,
                    n_read, written, quarantined, merge, error))

    raw = read_table(spark, base, "raw_events")
    raw_count = raw.count()
    parsed = B.elements(spark, base).persist(StorageLevel.MEMORY_AND_DISK)  # read by every step below

    def bronze() -> tuple[int, int]:
        t = sinks.write_bronze(bronze_rows(B.elements(spark, base)), f"{root}/bronze")
        return t.count(), 0

    def silver() -> tuple[int, int]:
        typed = B.typed(spark, base, R.EQUIPMENT).cache()
        s = sinks.save_table(R.silver(typed, R.EQUIPMENT), f"{root}/silver_equipment")
        q = sinks.save_table(R.quarantine_entries(typed, run_id), f"{root}/validation_log", mode="append")
        n = (s.count(), q.count())
        typed.unpersist()
        return n

    def gold() -> tuple[int, int]:
        dim = sinks.save_table(M.equipment_dimension(spark, base), f"{root}/dim_equipment")
        fact = sinks.save_table(M.equipment_fact(spark, base), f"{root}/fact_equipment", ["date_key"])
        written = dim.count() + fact.count()
        return written + ST.telemetry_facts(spark, base).count(), 0

    def kpi() -> tuple[int, int]:
        k = sinks.save_table(E.data_quality_score(spark, base), f"{root}/kpi_data_quality")
        return k.count(), 0

    step("bronze_ingest", lambda: raw_count, bronze, False)
    step("silver_equipment", lambda: raw_count, silver, True)
    step("gold_equipment", lambda: read_table(spark, base, "equipment_readings").count(), gold, True)
    step("kpi_data_quality", lambda: read_table(spark, base, "equipment_readings").count(), kpi, False)
    parsed.unpersist()
    entries = spark.createDataFrame(log, RUN_LOG_SCHEMA).coalesce(1)
    entries.write.mode("append").parquet(sinks.table_for(spark, "run_log", base))
    return entries


def _ts(epoch: float):
    import datetime as dt
    return dt.datetime.fromtimestamp(epoch, tz=dt.timezone.utc)


def bronze_to_gold_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run one refresh and return the tables it wrote with their row counts."""
    root = sinks.new_table_path(spark, "refresh")
    log = run_refresh(spark, base, root)
    return log.select("step", "status", "rows_read", "rows_written", "rows_quarantined", "duration_seconds")


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The stored log of all refreshes of these tables: rows read, written and quarantined, duration, outcome.

    Where none has run yet, the first one runs now.
    """
    path = sinks.table_for(spark, "run_log", base)
    if not sinks.path_exists(spark, path):
        run_refresh(spark, base)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


#: Fields compared per table, and the family of raw events that holds their state.
RECONCILED = {
    "equipment_readings": (R.EQUIPMENT, ["health", "runtime_hours", "current_load", "failure_probability", "operating_status",
                                         "power_consumption_kw", "operating_temperature_c", "vibration_vps"]),
    "crop_readings": (R.CROP, ["health_score", "age_days", "lifecycle_stage"]),
    "irrigation_readings": (R.IRRIGATION, ["irrigation_active", "flow_rate_liters_per_minute", "water_delivered_liters"]),
}


def differing_fields(events: DataFrame, state: DataFrame, fields: list[str]) -> DataFrame:
    """Each event with the sorted names of the fields that differ from its state; null if `state` lacks it.

    Status and stage are compared in their normalised spelling. Null equals
    null only.
    """
    spelling = {"operating_status": C.normalize_status("operating_status"), "lifecycle_stage": C.upper_trim("lifecycle_stage")}
    compared = F.struct(*[spelling.get(name, F.col(name)).alias(name) for name in fields])
    pairs = events.select("event_id", compared.alias("event")).join(state.select("event_id", compared.alias("state")), "event_id", "left")
    differ = C.rule_array([(name, ~F.col(f"event.{name}").eqNullSafe(F.col(f"state.{name}"))) for name in sorted(fields)])
    return pairs.select("event_id", F.when(F.col("state").isNotNull(), differ).alias("mismatched_fields"))


def reconcile_state(spark: SparkSession, base: str) -> DataFrame:
    """Stored events checked against the state that their posted body reports.

    The state is the valid event refined from the raw bodies. Events whose
    body was not landed or is invalid have no state: for them `reconciled` and
    `mismatched_fields` are null.
    """
    use_utc(spark)
    parts = []
    for table, (family, fields) in RECONCILED.items():
        state = R.silver(B.typed(spark, base, family), family)
        found = differing_fields(R.first_arrival(read_table(spark, base, table)), state, fields)
        parts.append(found.select(F.lit(table).alias("table_name"), "event_id", "mismatched_fields",
                                  F.when(F.col("mismatched_fields").isNotNull(), F.size("mismatched_fields") == 0).alias("reconciled")))
    return reduce(DataFrame.unionByName, parts)
