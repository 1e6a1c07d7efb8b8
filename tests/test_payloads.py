"""Nested payloads with old and new names, and wide ones with and without readings; all bodies are made up."""

import datetime as dt
import json
import os

import pytest

from growlake.plans import bronze

T0 = dt.datetime(2026, 4, 13, 1, 0, tzinfo=dt.timezone.utc)


def event(event_id, kind, payload):
    return json.dumps({"event_id": event_id, "event_type": kind, "facility_id": "FAC-001", "event_timestamp": "2026-04-13T02:00:00Z", "payload": payload})


BODIES = [
    event("both", "equipment", {"temperature_celsius": 30.5, "operating_temperature_c": 99, "notes": None, "technician_notes": "new", "health": 1}),
    event("wide", "sensor.telemetry", {"water_ph": "6.1", "humidity_percentage": None}),
    event("bare", "sensor.telemetry", {"sensor_serial_number": "S-1", "water_ph": "n/a"}),
    event("other", "environmental", {"water_ph": 6.0}),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run-payloads"))
    rows = [(i, T0, f"posted/{i}.json", body) for i, body in enumerate(BODIES)]
    spark.createDataFrame(rows, "raw_id long, received_at timestamp, source_path string, body string").write.parquet(os.path.join(folder, "raw_events.parquet"))
    spark.createDataFrame([("EQ-1",)], "equipment_id string").write.parquet(os.path.join(folder, "assets.parquet"))
    spark.createDataFrame([("FAC-001",)], "facility_id string").write.parquet(os.path.join(folder, "farm_sites.parquet"))
    return folder


def test_an_old_name_counts_unless_it_is_null(spark, base):
    payload = {row.event_id: row.payload for row in bronze.flatten_envelope(spark, base).collect()}["both"]
    assert payload == {"operating_temperature_c": "30.5", "technician_notes": "new", "health": "1"}


def test_wide_payloads_are_read_or_logged(spark, base):
    read = {row.event_id for row in bronze.unpivot_wide_sensors(spark, base).collect()}
    logged = [(row.event_id, row.reason) for row in bronze.quarantine_log(spark, base).filter("family = 'environmental'").collect()]
    assert read == {"wide"} and sorted(logged) == [("bare", "sensor_value_missing"), ("other", "sensor_value_missing")]


def test_a_rerun_repeats_no_rejected_row(spark, base):
    for _ in range(2):
        bronze.silver_equipment(spark, base)
        assert spark.table("rejected_equipment").count() == 1
