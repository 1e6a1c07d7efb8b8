"""Stored events against the state in their posted bodies."""

import os

from pyspark.sql import functions as F

from growlake.plans.refresh import reconcile_state


def test_only_a_changed_value_is_reported(spark, sf001, table_dir):
    found = reconcile_state(spark, sf001)
    counts = {row.table_name: (row["count"], row.good) for row in found.groupBy("table_name").agg(
        F.count("reconciled").alias("count"), F.count_if("reconciled").alias("good")).collect()}
    assert len(counts) == 3 and all(rows == good > 0 for rows, good in counts.values())

    for table in counts:
        events = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).select("event_id").distinct().count()
        assert found.where(F.col("table_name") == table).count() == events > counts[table][0]

    changed = found.where("table_name = 'equipment_readings' and reconciled").agg(F.min("event_id")).first()[0]
    for table in ("raw_events", "crop_readings", "irrigation_readings"):
        os.symlink(os.path.join(sf001, f"{table}.parquet"), os.path.join(table_dir, f"{table}.parquet"))
    # Two values of one event are altered on purpose.
    altered = spark.read.parquet(os.path.join(sf001, "equipment_readings.parquet")).withColumns({
        "health": F.when(F.col("event_id") == changed, F.col("health") + 1).otherwise(F.col("health")),
        "vibration_vps": F.when(F.col("event_id") != changed, F.col("vibration_vps"))})
    altered.write.parquet(os.path.join(table_dir, "equipment_readings.parquet"))
    wrong = reconcile_state(spark, table_dir).where("not reconciled").collect()
    assert [tuple(row) for row in wrong] == [("equipment_readings", changed, ["health", "vibration_vps"], False)]
