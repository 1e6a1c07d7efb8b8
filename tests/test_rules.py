"""Rules checked on rows made up for these tests."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.operators.refine import first_arrival
from growlake.plans import equipment
from growlake.session import checkpoint_dir
from growlake.sources import sinks


def test_numbers_take_no_type_suffix(spark):
    rows = spark.createDataFrame([("700d",), ("1e3",), (" 5. ",), ("NaN",), ("-2.5",), ("x",), (None,)], "t string")
    assert [r[0] for r in rows.select(C.to_double("t")).collect()] == [None, 1000.0, 5.0, None, -2.5, None, None]


def test_epoch_seconds_of_any_length(spark):
    rows = spark.createDataFrame([("0",), ("1776000000",), ("0001776000000",), ("99999999999999999999",)], "t string")
    seconds = rows.select(F.unix_seconds(C.parse_event_time("t"))).collect()
    assert [r[0] for r in seconds] == [0, 1776000000, 1776000000, None]


def test_first_arrival_reads_only_used_columns(spark, sf001):
    plan = equipment.equipment_averages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan)[1]
    assert sorted(re.sub(r"#\d+", "", columns).split(",")) == ["equipment_type", "event_id", "health", "ingested_at", "operating_temperature_c"]


def test_first_arrival_keeps_one_copy(spark):
    day = datetime(2026, 5, 1)
    rows = spark.createDataFrame([("a", day.replace(hour=3), 2), ("a", day, 1), ("b", None, 3), (None, day, 4)], "event_id string, ingested_at timestamp, n int")
    assert sorted(r.n for r in first_arrival(rows).collect()) == [1, 3, 4]


def test_risk_is_null_without_runtime(spark):
    row = "40.0D load, 90.0D health, 60.0D load_knee_pct, 80.0D load_warn_pct, 0.2D mid_load_factor, 1.0D high_load_factor, 1.0D failure_multiplier"
    rows = spark.range(1).selectExpr(*row.split(", "), "cast(null as double) none", "1000.0D hours")
    risks = rows.select(equipment.failure_risk(F.col("load"), F.col("health"), F.col("none")), equipment.failure_risk(F.col("load"), F.col("health"), F.col("hours"))).first()
    assert risks[0] is None and risks[1] == pytest.approx(0.076)


def test_stopped_batch_is_written_once(spark, table_dir):
    rows = spark.range(4)
    # A write that stopped before its end, made up here.
    rows.write.parquet(f"{table_dir}/t/_writing-0-stopped")
    for _ in range(2):
        sinks.append_batch(rows, f"{table_dir}/t", 0)
    assert spark.read.parquet(f"{table_dir}/t").count() == 4


def test_blank_facility_lands_once(spark, table_dir):
    rows = spark.createDataFrame([(1, 0, "", None), (2, 0, None, None), (3, 0, "FAC-1", None)], "raw_id long, position int, facility_id string, event_date date")
    for _ in range(2):
        table = sinks.write_bronze(rows, f"{table_dir}/bronze")
    assert table.count() == 3


def test_checkpoint_folder_is_known(spark):
    assert checkpoint_dir(spark)
