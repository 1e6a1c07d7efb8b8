"""Table writers: merge-upsert actions, verified retention, compaction and
once-only micro-batch writes."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from growlake.sources import sinks


def test_merge_upsert_reports_each_action(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None)], "k string, v double")
    changes = spark.createDataFrame([("b", 2.0), ("c", 3.0), ("d", 4.0)], "k string, v double")
    got = {r.k: (r.v, r.action) for r in sinks.merge_upsert(target, changes, ["k"]).collect()}
    assert got == {"a": (1.0, "kept"), "b": (2.0, "unchanged"), "c": (3.0, "updated"), "d": (4.0, "inserted")}


def test_retention_archives_verifies_then_keeps_recent_days(spark):
    root = tempfile.mkdtemp(prefix="run-retention-")
    days = [dt.date(2026, 5, 1), dt.date(2026, 5, 10), dt.date(2026, 5, 17)]
    df = spark.createDataFrame([(f"e{i}", d, float(i)) for i, d in enumerate(days * 3)], "event_id string, day date, v double")
    sinks.publish(df, "dated_values")
    for _ in range(2):  # the second run finds every day archived
        report = sinks.archive_days(df, "day", F.lit("2026-05-11").cast("date"), f"{root}/archive")
        sinks.purge_days("dated_values", "day", report)
        assert {r.day: (r.rows, r.verified) for r in report.collect()} == {dt.date(2026, 5, 1): (3, True), dt.date(2026, 5, 10): (3, True)}
        assert {r.day for r in spark.table("dated_values_current").collect()} == {dt.date(2026, 5, 17)}
        assert spark.read.parquet(f"{root}/archive").count() == 6


def test_days_that_differ_from_their_archive_stay(spark):
    root = tempfile.mkdtemp(prefix="run-retention-")
    first = spark.createDataFrame([("a", dt.date(2026, 5, 1))], "event_id string, day date")
    cutoff = F.lit("2026-06-01").cast("date")
    sinks.archive_days(first, "day", cutoff, f"{root}/archive")
    grown = sinks.publish(first.unionByName(spark.createDataFrame([("b", dt.date(2026, 5, 1))], first.schema)), "grown_values")
    sinks.purge_days("grown_values", "day", sinks.archive_days(grown, "day", cutoff, f"{root}/archive"))
    assert spark.table("grown_values_current").count() == 2


def test_compaction_keeps_the_same_bag_of_rows(spark):
    root = tempfile.mkdtemp(prefix="run-compact-")
    df = spark.createDataFrame([("a", " fac-1", 1), ("a", " fac-1", 1), ("b", "FAC-2", 2)], "id string, f string, n long")
    out = sinks.compact_table(df.repartition(3), f"{root}/t", {"p_f": F.col("f")})
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))


def test_a_committed_batch_is_not_written_twice(spark):
    root = tempfile.mkdtemp(prefix="run-batch-")
    df = spark.createDataFrame([(1,), (2,)], "x long")
    sinks.append_batch(df, root, 3)
    sinks.append_batch(df, root, 3)
    assert spark.read.parquet(root).count() == 2
    assert os.path.exists(f"{root}/batch=3/_SUCCESS")
