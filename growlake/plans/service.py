"""Service levels from the stored run history and status intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.session import use_utc
from growlake.sources.tables import read_table

TARGET_PCT = 99.9
LOAD_STEPS = ("merge_dimensions", "merge_facts")


def finished_runs(runs: DataFrame) -> DataFrame:
    """One row per run: the month it first started in, whether all its steps succeeded, its retries and its loads."""
    rows = runs.dropDuplicates(["facility_id", "run_id", "step", "attempt"])
    done, load = F.upper(F.trim("status")) == "SUCCEEDED", F.col("step").isin(*LOAD_STEPS)
    steps = rows.groupBy("facility_id", "run_id", "step").agg(
        F.min("started_at").alias("started_at"), F.bool_or(done).alias("done"), F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(load).alias("loads"), F.count_if(load & done).alias("loaded"))
    return steps.groupBy("facility_id", "run_id").agg(
        F.to_date(F.date_trunc("month", F.min("started_at"))).alias("month"), F.bool_and("done").alias("done"),
        *[F.sum(name).alias(name) for name in ("retries", "loads", "loaded")])


def run_success() -> Column:
    """Percentage of runs whose steps all succeeded."""
    return 100.0 * F.count_if("done") / F.count("*")


def load_success() -> Column:
    """Percentage of attempts to load a table that succeeded; null without any."""
    return F.try_divide(100.0 * F.sum("loaded"), F.sum("loads"))


def run_levels(runs: DataFrame) -> DataFrame:
    """Runs, run and load success and retries per site and month of the run's first start."""
    return finished_runs(runs).groupBy("facility_id", "month").agg(
        F.count("*").alias("runs"), run_success().alias("run_success_pct"), load_success().alias("load_success_pct"),
        F.sum("retries").alias("retries"))


def service_time(intervals: DataFrame) -> DataFrame:
    """Monitored and unavailable time per site and month in microseconds; overlapping intervals count once.

    Intervals are cut at month ends first, so a window holds one component's
    month. Each interval adds what reaches beyond all that began before it.
    """
    last = intervals.agg(F.greatest(F.max("from_at"), F.max("to_at"))).first()[0]
    kinds = F.when(F.upper(F.trim("status")) == "UNAVAILABLE", F.array(F.lit("service"), F.lit("down"))).otherwise(F.array(F.lit("service")))
    spans = intervals.select("facility_id", "component", kinds.alias("kinds"), "from_at", F.coalesce("to_at", F.lit(last)).alias("to_at")).where("from_at < to_at")
    months = spans.withColumn("month", F.explode(F.expr("sequence(date_trunc('month', from_at), date_trunc('month', to_at), interval 1 month)")))
    cut = months.select(
        "facility_id", "component", F.explode("kinds").alias("kind"), F.to_date("month").alias("month"),
        F.unix_micros(F.greatest("from_at", "month")).alias("low"), F.unix_micros(F.least("to_at", F.expr("month + interval 1 month"))).alias("high"))
    before = Window.partitionBy("facility_id", "component", "month", "kind").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    added = cut.withColumn("added", F.greatest(F.lit(0), F.col("high") - F.greatest("low", F.coalesce(F.max("high").over(before), "low"))))
    return added.groupBy("facility_id", "month").agg(
        F.sum(F.when(F.col("kind") == "service", F.col("added"))).alias("service"),
        F.coalesce(F.sum(F.when(F.col("kind") == "down", F.col("added"))), F.lit(0)).alias("down")).where("service > 0")


def availability(time: DataFrame, keys: list[str]) -> DataFrame:
    """Available share of the service time per `keys`, as `availability_pct`."""
    share = 100.0 * (F.sum("service") - F.sum("down")) / F.sum("service")
    return time.groupBy(*keys).agg(share.alias("availability_pct"))


def service_level_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly run success, load success, retries and availability per site against 99.9 percent."""
    use_utc(spark)
    keys = ["facility_id", "month"]
    available = availability(service_time(read_table(spark, base, "service_status")), keys)
    levels = run_levels(read_table(spark, base, "runs")).join(available, keys, "full_outer")
    shares = ["run_success_pct", "load_success_pct", "availability_pct"]
    met = [F.coalesce(F.col(name) >= TARGET_PCT, F.lit(True)) for name in shares]
    return levels.select(
        "facility_id", "month", F.coalesce("runs", F.lit(0)).alias("runs"), "run_success_pct", "load_success_pct",
        F.coalesce("retries", F.lit(0)).alias("retries"), "availability_pct", (met[0] & met[1] & met[2]).alias("meets_target"))


def against_target(shares: DataFrame, name: str) -> DataFrame:
    """A site's percentage `name` as value, target and whether it is met."""
    return shares.select("facility_id", *C.kpi_columns(F.col(name), TARGET_PCT, F.col(name) >= TARGET_PCT))


def run_success_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of each site's runs in the run history whose steps all succeeded."""
    use_utc(spark)
    runs = finished_runs(read_table(spark, base, "runs"))
    return against_target(runs.groupBy("facility_id").agg(run_success().alias("share")), "share")


def load_success_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of each site's attempts to load a table that succeeded, over the run history."""
    use_utc(spark)
    runs = finished_runs(read_table(spark, base, "runs"))
    return against_target(runs.groupBy("facility_id").agg(load_success().alias("share")), "share")


def platform_availability(spark: SparkSession, base: str) -> DataFrame:
    """Available share of each site's monitored service time."""
    use_utc(spark)
    time = service_time(read_table(spark, base, "service_status"))
    return against_target(availability(time, ["facility_id"]), "availability_pct")
