"""Raw-body parsing and silver refinement on small made-up bodies.

All ids, contacts and values below are made up for the tests; some bodies
are deliberately corrupt.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from growlake.operators import refine as R
from growlake.plans import bronze as B
from growlake.sources.raw import parse_bodies

T0 = dt.datetime(2026, 4, 13, 1, 0, tzinfo=dt.timezone.utc)


def equipment(event_id, **kw):
    e = {"event_id": event_id, "event_type": "equipment", "facility_id": "FAC-001", "zone_id": "ZONE-001",
         "equipment_id": "EQ-0000001", "equipment_type": "hvac", "operating_status": "ONLINE", "health": 90.0,
         "current_load": 50.0, "failure_probability": 0.1, "runtime_hours": 10.0, "vibration_vps": 2.0,
         "operating_temperature_c": 40.0, "power_consumption_kw": 5.0, "operator_contact": " ops@example.invalid ",
         "operator_phone": "+00 000", "timestamp": "2026-04-13T01:00:00.000000Z", "schema_version": "1.0"}
    e.update(kw)
    return e


BODIES = [
    (1, T0, json.dumps([equipment("a"), equipment("b", operating_status="onlne", health="88.5",
                                                  facility_id=" fac-001", timestamp="1776042000")])),
    (2, T0, json.dumps(equipment("c", zone_id="N/A"))),
    (3, T0, "[]"),
    (4, T0, '[{"event_id": "d", "event_type": "equipment"'),
    (5, T0, "<html>502</html>"),
    (6, T0, json.dumps([5, "text", equipment("e", health=145.0), None])),
    (7, T0 + dt.timedelta(minutes=5), json.dumps([equipment("a", health=10.0)])),
    (8, T0, json.dumps({"event_id": "f", "event_type": "equipment.telemetry", "schema_version": "2.0",
                        "facility_id": "FAC-002", "zone_id": "ZONE-002", "event_timestamp": "2026-04-13T02:00:00Z",
                        "payload": {"equipment_id": "EQ-0000002", "equipment_type": "hvac",
                                    "operating_status": "WARNIN", "health": 70.0, "current_load": 40.0,
                                    "failure_probability": 0.2, "runtime_hours": 5.0, "vibration_mm_s": 3.0,
                                    "temperature_celsius": 50.0, "power_consumption_kw": 6.0}})),
    (9, T0, json.dumps([{"event_id": "g", "event_type": "device.heartbeat"}])),
]


@pytest.fixture(scope="module")
def base(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-raw-")
    raw = spark.createDataFrame(
        [(i, t, f"posted/{i}.json", b) for i, t, b in BODIES],
        "raw_id long, received_at timestamp, source_path string, body string")
    raw.write.parquet(os.path.join(folder, "raw_events.parquet"))
    spark.createDataFrame([("EQ-0000001",)], "equipment_id string").write.parquet(os.path.join(folder, "assets.parquet"))
    spark.createDataFrame([("FAC-001",)], "facility_id string").write.parquet(os.path.join(folder, "farm_sites.parquet"))
    return folder


def test_bronze_keeps_every_object_element_and_each_corrupt_body(spark, base):
    rows = {(r.raw_id, r.position): r for r in B.bronze_ingest(spark, base).collect()}
    assert (1, 0) in rows and (1, 1) in rows
    assert rows[(2, 0)].event_id == "c"
    assert not any(k[0] == 3 for k in rows)
    assert rows[(4, None)].is_corrupt and rows[(5, None)].is_corrupt
    assert rows[(4, None)].raw_json.startswith('[{"event_id"')
    assert sorted(k[1] for k in rows if k[0] == 6) == [2]
    assert rows[(1, 1)].event_time == dt.datetime(2026, 4, 13, 1, 0)
    assert json.loads(rows[(1, 0)].raw_json)["health"] == 90.0


def test_silver_cleans_dedupes_and_validates(spark, base):
    s = {r.event_id: r for r in B.silver_equipment(spark, base).collect()}
    assert set(s) == {"a", "b", "f"}
    assert s["a"].health == 90.0
    assert s["b"].operating_status == "ONLINE" and s["b"].health == 88.5 and s["b"].facility_id == "FAC-001"
    assert s["f"].operating_status == "WARNING" and s["f"].vibration_vps == 3.0
    assert s["f"].operating_temperature_c == 50.0
    import hashlib
    assert s["a"].operator_contact == hashlib.sha256(b"ops@example.invalid").hexdigest()


def test_quarantine_log_names_each_failed_rule(spark, base):
    log = {(r.raw_id, r.position, r.reason) for r in B.quarantine_log(spark, base, R.new_run_id()).collect()}
    assert (2, 0, "zone_id_missing") in log
    assert (6, 2, "health_range") in log
    assert (4, None, "corrupt_body") in log and (5, None, "corrupt_body") in log
    assert (9, 0, "unknown_type") in log
    assert not any(k[0] == 1 for k in log)


def test_route_families_canonicalises_spellings(spark, base):
    fam = {r.event_id: r.family for r in B.route_families(spark, base).collect()}
    assert fam["f"] == "equipment" and fam["g"] == "quarantine"


def test_flatten_envelope_renames_payload_keys(spark, base):
    row = B.flatten_envelope(spark, base).collect()[0]
    assert float(row.payload["operating_temperature_c"]) == 50.0 and float(row.payload["vibration_vps"]) == 3.0
    assert row.timestamp == dt.datetime(2026, 4, 13, 2, 0)


def test_quarantine_rate_counts_copies_once_and_parses_once_per_use(spark, base, table_dir):
    # Made up: two events without an id, and a corrupt body and an event that come twice.
    more = [(10, T0, json.dumps([equipment(None), equipment(None)])), BODIES[4], BODIES[1]]
    raw = spark.createDataFrame([(i, t, f"posted/{i}.json", b) for i, t, b in [*BODIES, *more]],
                                "raw_id long, received_at timestamp, source_path string, body string")
    raw.write.parquet(f"{table_dir}/raw_events.parquet")
    for name in ("assets", "farm_sites"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{table_dir}/{name}.parquet")
    rate = B.quarantine_rate(spark, table_dir)
    # Of a, b, c, e, f and g those that fail are c, e and g.
    assert rate.first().value == pytest.approx(100 * (3 + 2 + 3) / (6 + 2 + 3))
    # The events, their failed rules and the corrupt bodies.
    assert rate._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 3
    raw.filter("raw_id = 3").write.mode("overwrite").parquet(f"{table_dir}/raw_events.parquet")
    assert B.quarantine_rate(spark, table_dir).first().value is None


def test_fields_are_looked_up_only_in_families_that_have_them(spark):
    texts = {str(one).rsplit(" AS ", 1)[1].strip("'>`"): str(one) for one in R._all_rule_projections()[0]}
    assert "family" in texts["_t_vibration_vps"] and "family" not in texts["_t_event_id"]
    # Made up: fields of other families change nothing, whatever they hold.
    foreign = {"sensor_value": "n/a", "water_ph": 99, "priority": {"a": 1}, "health_score": -5}
    bodies = [json.dumps([equipment("a"), equipment("b", health=145.0)]), json.dumps([equipment("a", **foreign), equipment("b", health=145.0, **foreign)])]
    raw = spark.createDataFrame([(i, T0, "posted", b) for i, b in enumerate(bodies)], "raw_id long, received_at timestamp, source_path string, body string")
    found = {(r.raw_id, r.event_id): r.errors for r in R.all_rule_failures(parse_bodies(raw)).collect()}
    assert found == {(0, "a"): [], (0, "b"): ["health_range"], (1, "a"): [], (1, "b"): ["health_range"]}


def test_single_pass_quarantine_matches_per_family_rules(spark, sf001):
    els = B.elements(spark, sf001)
    one = B.quarantine_log(spark, sf001, R.new_run_id()).filter(F.col("family").isin(*[f for fam in R.FAMILIES for f in fam.families]))
    per = None
    for fam in R.FAMILIES:
        p = R.quarantine_entries(B.typed(spark, sf001, fam, els), "r")
        per = p if per is None else per.unionByName(p)
    key = ["raw_id", "position", "reason"]
    assert sorted(map(tuple, one.select(*key).collect()), key=str) == sorted(map(tuple, per.select(*key).collect()), key=str)


def test_bronze_rerun_appends_nothing(spark, base):
    first = B.bronze_ingest(spark, base).count()
    again = B.bronze_ingest(spark, base)
    assert again.count() == first
    assert again.select("raw_id", "position").distinct().count() == first


def test_refresh_steps_all_succeed(spark, sf001):
    from growlake.plans import refresh
    log = refresh.run_refresh(spark, sf001).collect()
    assert [r.step for r in log] == ["bronze_ingest", "silver_equipment", "gold_equipment", "kpi_data_quality"]
    assert all(r.status == "SUCCEEDED" for r in log), [(r.step, r.error) for r in log]
    assert all(r.rows_written > 0 for r in log)
