"""Replay, retention and the monthly scorecard, each against its parts and after a second run."""

from pyspark.sql import functions as F

from growlake.plans import bronze, equipment, kpis, storage


def test_replay_fills_zones_and_is_repeatable(spark, odd):
    first = storage.replay_quarantined_equipment(spark, odd).persist()
    rows = first.collect()
    silver = spark.table("silver_equipment").select("event_id", "zone_id").persist()
    valid = bronze.silver_equipment(spark, odd).select("event_id")
    assert first.join(valid, "event_id", "left_semi").count() == 0
    assert any(row.zone_filled for row in rows) and all(row.zone_id for row in rows if row.zone_filled)
    assert all(row.accepted == (row.failed_fields == []) and row.failed_fields == sorted(set(row.failed_fields)) for row in rows)
    assert silver.count() == valid.count() + sum(row.accepted for row in rows)
    again = storage.replay_quarantined_equipment(spark, odd)
    assert again.exceptAll(first).count() == first.exceptAll(again).count() == 0
    assert spark.table("silver_equipment").count() == silver.count()


def test_layers_lose_only_expired_days(spark, data_root):
    base = f"{data_root}/sf0.001"
    plan = storage.layer_retention(spark, base).collect()
    assert {row.layer for row in plan} == {"silver", "gold", "quarantine"}
    for row in plan:
        keep = {"silver": "2026-05-01", "gold": "2025-05-01", "quarantine": "2027-01-31"}[row.layer]
        assert row.action == ("archive_then_purge" if str(row.day) < keep else "keep")
    kept = sum(row.rows for row in plan if row.table_name == "silver_equipment" and row.action == "keep")
    assert spark.table("silver_equipment_current").count() == kept
    assert spark.table("quarantine_log_current").count() == 0
    again = storage.layer_retention(spark, base).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, plan))


def test_scorecard_months_add_up(spark, sf001):
    card = kpis.monthly_site_scorecard(spark, sf001).persist()
    energy = {row.facility_id: row.kwh for row in equipment.energy_consumption(spark, sf001).groupBy("facility_id").agg(F.sum("energy_kwh").alias("kwh")).collect()}
    found = {row.facility_id: row.kwh for row in card.groupBy("facility_id").agg(F.sum("energy_kwh").alias("kwh")).collect()}
    assert all(abs(found[site] - energy.get(site, 0)) < 1e-6 * max(1, found[site]) for site in found)
    assert card.count() == card.select("facility_id", "month").distinct().count() == 2 * len(found)


def test_yield_is_taken_at_the_first_harvest(spark):
    # Made-up readings: a second harvested row, a later weight, and a batch that was never harvested.
    rows = [("b1", "e1", "MATURE", 5.0, 1), ("b1", "e2", "MATURE", 7.0, 2), ("b1", "e3", " harvested", None, 3), ("b1", "e4", "HARVESTED", 9.0, 4), ("b2", "e5", "MATURE", 3.0, 1)]
    table = spark.createDataFrame(rows, "crop_batch_id string, event_id string, lifecycle_stage string, biomass_grams double, day int").withColumn(
        "facility_id", F.lit("fac-1 ")).withColumn("timestamp", F.expr("timestamp'2026-04-28' + make_interval(0, 0, 0, day)"))
    found = [(row.crop_batch_id, row.facility_id, str(row.month), row.grams) for row in kpis.harvests(table).collect()]
    assert found == [("b1", "FAC-1", "2026-05-01", 7.0)]
