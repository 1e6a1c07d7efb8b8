"""Jobs over work-order snapshots.

Open orders are re-sent every cycle and order ids are reused, so the unit
of work is an episode, (work_order_id, maintenance_cycle), not a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import MAINTENANCE_STATUSES
from growlake.operators.refine import first_arrival
from growlake.session import use_utc
from growlake.sources.tables import read_table

EPISODE = ["work_order_id", "maintenance_cycle"]


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One row per work-order snapshot event, status trimmed and upper-cased."""
    use_utc(spark)
    return (first_arrival(read_table(spark, base, "work_orders"))
            .withColumn("status", C.upper_trim("maintenance_status")))


def episodes(spark: SparkSession, base: str) -> DataFrame:
    """Completed episodes with started_at, completed_at, asset and site.

    completed_at is the earliest COMPLETED snapshot; started_at the earliest
    IN_PROGRESS snapshot, else completed_at.
    """
    s = snapshots(spark, base)
    done = s.filter(F.col("status") == "COMPLETED").groupBy(*EPISODE).agg(
        F.min_by(F.struct("timestamp", "equipment_id", "facility_id"),
                 F.struct("timestamp", "event_id")).alias("_c"))
    started = s.filter(F.col("status") == "IN_PROGRESS").groupBy(*EPISODE).agg(
        F.min("timestamp").alias("_s"))
    j = done.join(started, EPISODE, "left")
    return j.select(*EPISODE, F.col("_c.equipment_id").alias("equipment_id"),
                    C.upper_trim("_c.facility_id").alias("facility_id"),
                    F.coalesce("_s", "_c.timestamp").alias("started_at"),
                    F.col("_c.timestamp").alias("completed_at"))


def mean_time_to_repair(spark: SparkSession, base: str) -> DataFrame:
    """Mean repair minutes per completed episode, per site."""
    ep = episodes(spark, base)
    g = ep.groupBy("facility_id").agg(F.avg(C.seconds_between("completed_at", "started_at") / 60.0).alias("v"))
    return g.select("facility_id", *C.kpi_columns(F.col("v"), 45.0, F.col("v") < 45))


def work_order_board(spark: SparkSession, base: str) -> DataFrame:
    """Per site: open episodes, their remaining minutes and mean completion, and completed episodes."""
    s = snapshots(spark, base)
    latest = s.groupBy(*EPISODE).agg(F.max_by(
        F.struct("facility_id", "status", "estimated_duration_minutes", "remaining_duration_minutes"),
        F.struct("timestamp", "event_id")).alias("_r")).select(*EPISODE, "_r.*")
    is_open = ~F.col("status").isin("COMPLETED", "CANCELLED")
    est, rem = F.col("estimated_duration_minutes"), F.col("remaining_duration_minutes")
    completion = F.when(is_open & (est != 0), F.least(F.lit(100.0), F.lit(100.0) * (est - rem) / est))
    g = latest.groupBy(C.upper_trim("facility_id").alias("facility_id")).agg(
        F.count_if(is_open).alias("open_orders"),
        F.coalesce(F.sum(F.when(is_open, rem)), F.lit(0)).cast("long").alias("remaining_minutes"),
        F.avg(completion).alias("mean_completion_pct"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed_orders"))
    return g


def technician_workload(spark: SparkSession, base: str) -> DataFrame:
    """Open work and repair speed per technician, who is named by a digest only.

    An episode belongs to the technician of its latest snapshot; those without
    one share a row.
    """
    fields = ["assigned_technician", "status", "remaining_duration_minutes", "health_restored"]
    each = snapshots(spark, base).groupBy(*EPISODE).agg(
        F.max_by(F.struct(*fields), F.struct("timestamp", "event_id")).alias("_r"),
        F.min(F.when(F.col("status") == "COMPLETED", F.col("timestamp"))).alias("completed_at"),
        F.min(F.when(F.col("status") == "IN_PROGRESS", F.col("timestamp"))).alias("started_at")).select(
            "_r.*", "completed_at", F.coalesce("started_at", "completed_at").alias("started_at"))
    name = F.trim("assigned_technician")
    is_open, done = ~F.col("status").isin("COMPLETED", "CANCELLED"), F.col("status") == "COMPLETED"
    return each.groupBy(C.sha256_hex(F.when(name != "", name)).alias("technician")).agg(
        F.count_if(is_open).alias("open_orders"),
        F.coalesce(F.sum(F.when(is_open, F.col("remaining_duration_minutes"))), F.lit(0)).cast("long").alias("remaining_minutes"),
        F.count_if(done).alias("completed_orders"),
        F.avg(F.when(done, C.seconds_between("completed_at", "started_at") / 60.0)).alias("mean_repair_minutes"),
        F.avg(F.when(done, F.col("health_restored"))).alias("mean_health_restored"))


def mask_pii(spark: SparkSession, base: str) -> DataFrame:
    """Work-order rows with operator and technician contacts replaced by SHA-256 digests."""
    use_utc(spark)
    wo = read_table(spark, base, "work_orders")
    return wo.select("event_id", "ingested_at", "work_order_id",
                     C.sha256_hex("operator_contact").alias("operator_contact"),
                     C.sha256_hex("operator_phone").alias("operator_phone"),
                     C.sha256_hex("assigned_technician").alias("assigned_technician"))


def work_order_rule_errors(spark: SparkSession, base: str) -> DataFrame:
    """Status, technician and asset rules each maintenance snapshot breaks."""
    s = first_arrival(read_table(spark, base, "work_orders"))
    reg = read_table(spark, base, "assets").select(F.trim("equipment_id").alias("_rid")).distinct() \
        .withColumn("_known", F.lit(True))
    j = s.join(reg, F.trim(s["equipment_id"]) == reg["_rid"], "left")
    tech = F.col("assigned_technician")
    rules = C.rule_array([
        ("maintenance_status_enum", ~F.coalesce(C.upper_trim("maintenance_status").isin(*MAINTENANCE_STATUSES),
                                                F.lit(False))),
        ("assigned_technician_missing", tech.isNull() | (F.trim(tech) == "")),
        ("equipment_id_orphan", F.col("equipment_id").isNotNull() & F.col("_known").isNull()),
        ("equipment_id_missing", F.col("equipment_id").isNull()),
    ])
    return j.select("event_id", "work_order_id", rules.alias("errors")).withColumn("valid", F.size("errors") == 0)
