"""Merges of ingestion windows against a row-by-row fold."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from growlake.plans.merging import merge_windows, merged_rows
from growlake.sources import sinks

SCHEMA = "event_id string, value int, timestamp timestamp, ingested_at timestamp"


def at(day, hour=0):
    return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)


#: Made-up arrivals: changed, repeated, moved to another day, without a key or a time.
ROWS = [
    ("a", 1, at(1), at(2)), ("b", 1, at(1), at(2, 1)), ("c", 1, at(2), at(2, 2)), (None, 1, at(2), at(2, 3)),
    ("a", 1, at(1), at(3)), ("b", 2, at(1), at(3)), ("d", 1, None, at(3, 1)),
    ("c", 1, at(4), at(5)), ("e", None, at(4), at(5)), ("e", 5, at(4), at(5, 1)),
    ("e", 5, at(4), at(6)), ("f", 1, at(1), at(6, 5)), ("b", None, at(1), at(7)),
]


def folded(rows):
    """The table and the counts per window when rows are merged one window at a time."""
    table, counts = {}, {}
    for day in sorted({row[3].day for row in rows}):
        window = [row for row in rows if row[3].day == day]
        latest = {row[0]: row for row in sorted(window, key=lambda row: row[3]) if row[0]}
        inserted = [key for key in latest if key not in table]
        updated = [key for key in latest if key in table and table[key][:3] != latest[key][:3]]
        table |= {key: latest[key] for key in inserted + updated}
        counts[day] = (len(window), len(latest), len(inserted), len(updated))
    return sorted(table.values()), counts


def state(spark, folder, log):
    table = merged_rows(spark, folder, SCHEMA).select("event_id", "value", "timestamp", "ingested_at")
    stamps = [F.unix_seconds(c) for c in ("timestamp", "ingested_at")]
    found = sorted(tuple(row) for row in table.select("event_id", "value", *stamps).collect())
    counts = log.select(F.day("window_start"), "rows_read", "events", "rows_inserted", "rows_updated").collect()
    return found, {row[0]: tuple(row[1:]) for row in counts}


def seconds(table):
    return [(key, value, time and int(time.timestamp()), int(arrival.timestamp())) for key, value, time, arrival in table]


def test_windows_merged_in_any_portions_give_the_same_table(spark):
    table, counts = folded(ROWS)
    for ends in ([7], [2, 3, 5, 6, 7], [3, 6, 7]):
        folder = tempfile.mkdtemp(prefix="run-merge-")
        for end in ends:
            log = merge_windows(spark.createDataFrame([row for row in ROWS if row[3].day <= end], SCHEMA), folder)
        assert state(spark, folder, log) == (seconds(table), counts)


def test_reruns_write_nothing_and_merges_leave_other_days_alone(spark):
    folder = tempfile.mkdtemp(prefix="run-merge-")
    for _ in range(2):
        merge_windows(spark.createDataFrame(ROWS[:10], SCHEMA), folder)
    assert sinks.written_batches(spark, f"{folder}/rows") == sinks.written_batches(spark, f"{folder}/log") == [0]
    log = merge_windows(spark.createDataFrame(ROWS[:12], SCHEMA), folder)
    assert [row.touched_days for row in log.filter("batch = 1").collect()] == [[dt.date(2026, 5, 1)]]
    late = ("g", 1, at(2), at(6, 9))  # the last window grows
    log = merge_windows(spark.createDataFrame([*ROWS[:12], late], SCHEMA), folder)
    assert [tuple(row)[1:5] for row in log.filter("batch = 2").collect()] == [(3, 3, 1, 0)]
    assert state(spark, folder, log)[0] == seconds(folded([*ROWS[:12], late])[0])


def test_an_unfinished_merge_leaves_the_table_as_it_was(spark, monkeypatch):
    folder, write = tempfile.mkdtemp(prefix="run-merge-"), sinks.append_batch
    log = merge_windows(spark.createDataFrame(ROWS[:4], SCHEMA), folder)
    before = state(spark, folder, log)

    def stopped(df, path, *rest):
        if path.endswith("/log"):
            raise OSError("stopped")
        write(df, path, *rest)

    monkeypatch.setattr(sinks, "append_batch", stopped)
    try:
        merge_windows(spark.createDataFrame(ROWS, SCHEMA), folder)
    except OSError:
        pass
    assert state(spark, folder, log) == before
    monkeypatch.setattr(sinks, "append_batch", write)
    log = merge_windows(spark.createDataFrame(ROWS, SCHEMA), folder)
    assert state(spark, folder, log) == (seconds(folded(ROWS)[0]), folded(ROWS)[1])


def test_no_rows_give_an_empty_log(spark):
    assert merge_windows(spark.createDataFrame([], SCHEMA), tempfile.mkdtemp(prefix="run-merge-")).count() == 0
