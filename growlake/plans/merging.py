"""A table brought up to date by key, one ingestion window after another.

A merge reads only the windows that its log lacks. It writes new versions of
the days in which rows were inserted or changed and leaves all others alone;
readers take the newest version of each day. The log entry comes last and
makes a merge valid, so one that stopped halfway leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.sources import sinks
from growlake.streaming.live import read_batches, schema_text

LOG = ("window_start timestamp, rows_read long, events long, rows_inserted long, rows_updated long, "
       "touched_days array<date>")
#: The day of rows without a time.
NO_DAY = dt.date(1970, 1, 1)


def merged_rows(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """The merged table with the columns of the schema text `columns`, and `p_day`, which filters prune by."""
    log = read_batches(spark, f"{folder}/log", LOG)
    newest = log.select(F.explode("touched_days").alias("day"), "batch").groupBy("day").agg(F.max("batch")).collect()  # one row a day
    rows = read_batches(spark, f"{folder}/rows", f"{columns}, p_day date")
    return rows.filter(F.concat_ws("/", "p_day", "batch").isin([f"{day}/{batch}" for day, batch in newest])).drop("batch")


def unmerged(source: DataFrame, log: DataFrame, arrival: str) -> DataFrame:
    """Rows of the windows after the last merged one, and all rows of that one if it has grown since."""
    last = log.groupBy("window_start").agg(F.max("rows_read").alias("rows")).orderBy(F.desc("window_start")).first()
    if last is None:
        return source
    end = F.lit(last.window_start) + F.expr("INTERVAL 1 DAY")
    since = source.filter(F.col(arrival) >= F.lit(last.window_start))
    grown = since.filter(F.col(arrival) < end).count() > last.rows
    return since if grown else since.filter(F.col(arrival) >= end)


def merge_windows(source: DataFrame, folder: str, key: str = "event_id", arrival: str = "ingested_at", time: str = "timestamp") -> DataFrame:
    """Merge the new daily windows of `source` by `arrival` into the table in `folder`; returns the log of all windows.

    The latest row of each key in a window is inserted if the table lacks the
    key, and replaces the table's row if it differs in more than `arrival`.
    Several windows outstanding are merged in one pass with the outcome of
    single merges in order. Rows without a key are counted as read only. Rows
    may arrive in the last merged window or later, not in an earlier one.
    """
    spark, columns = source.sparkSession, schema_text(source)
    log = read_batches(spark, f"{folder}/log", LOG)
    new = unmerged(source, log, arrival).withColumn("_window", F.date_trunc("day", arrival))
    day = F.coalesce(C.utc_date(time), F.lit(NO_DAY))
    row = F.struct(*[c for c in source.columns if c != key])
    compared = F.struct(*[f"_row.{c}" for c in source.columns if c not in (key, arrival)])

    latest = new.filter(F.col(key).isNotNull()).groupBy(key, "_window").agg(F.max_by(row, arrival).alias("_row"), F.max_by(day, arrival).alias("_day"))
    table = merged_rows(spark, folder, columns)
    held = table.join(latest.select(key).distinct(), key, "left_semi").select(key, F.lit(None).cast("timestamp").alias("_window"), row.alias("_row"), F.col("p_day").alias("_day"))
    order = Window.partitionBy(key).orderBy(F.col("_window").asc_nulls_first())
    versions = held.unionByName(latest).withColumn("_now", compared).select(
        "*", F.lag("_now").over(order).alias("_before"), F.lag("_day").over(order).alias("_left"))
    changed = F.col("_before").isNull() | ~F.col("_now").eqNullSafe(F.col("_before"))
    versions = versions.filter("_window is not null").withColumn("_changed", changed).persist(StorageLevel.MEMORY_AND_DISK)

    days = F.array_distinct(F.flatten(F.collect_set(F.when(F.col("_changed"), F.array_compact(F.array("_day", "_left"))))))
    done = versions.groupBy("_window").agg(F.count("*").alias("events"), F.count_if(F.col("_before").isNull()).alias("rows_inserted"),
                                           F.count_if(F.col("_before").isNotNull() & F.col("_changed")).alias("rows_updated"), days.alias("touched_days"))
    read = new.groupBy("_window").agg(F.count("*").alias("rows_read"))
    zero = [F.coalesce(name, F.lit(0)).alias(name) for name in ("events", "rows_inserted", "rows_updated")]
    entries = read.join(done, "_window", "left").select(
        F.col("_window").alias("window_start"), "rows_read", *zero, F.coalesce("touched_days", F.array().cast("array<date>")).alias("touched_days")).persist()
    touched = [one.day for one in entries.select(F.explode("touched_days").alias("day")).distinct().collect()]
    batch = max([*sinks.written_batches(spark, f"{folder}/rows"), *sinks.written_batches(spark, f"{folder}/log"), -1]) + 1
    if touched:
        replaced = versions.filter("_changed").groupBy(key).agg(F.max_by(F.struct("_row", "_day"), "_window").alias("_last"))
        kept = table.filter(F.col("p_day").isin(touched)).join(replaced, key, "left_anti")
        rows = replaced.select(key, "_last._row.*", F.col("_last._day").alias("p_day")).unionByName(kept)
        sinks.append_batch(rows.hint("rebalance", "p_day"), f"{folder}/rows", batch, ["p_day"])
    if not entries.isEmpty():
        sinks.append_batch(entries.coalesce(1), f"{folder}/log", batch)
    entries.unpersist()
    versions.unpersist()
    return read_batches(spark, f"{folder}/log", LOG)
