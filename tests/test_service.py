"""Service levels of a made-up site."""

from datetime import date, datetime

from growlake.plans.service import load_success_rate, platform_availability, run_success_rate, service_level_report


def test_service_levels(spark, table_dir):
    at = lambda month, day, hour=0: datetime(2026, month, day, hour)
    runs = [
        (1, "A", "land", 1, "FAILED", at(4, 30, 23)), (1, "A", "land", 2, "succeeded", at(5, 1)), (1, "A", "land", 2, "succeeded", at(5, 1)),
        (1, "A", "merge_facts", 1, "SUCCEEDED", at(5, 1)), (2, "A", "merge_facts", 1, "FAILED", at(4, 2)),
    ]
    status = [
        (1, "A", "x", "AVAILABLE", at(4, 30), at(5, 2)), (2, "A", "x", "UNAVAILABLE", at(4, 30, 12), at(4, 30, 18)),
        (3, "A", "x", "unavailable", at(4, 30, 15), at(5, 1, 12)), (4, "B", "x", "AVAILABLE", at(5, 1), None), (5, "B", "x", "AVAILABLE", at(5, 2), at(5, 1)),
    ]
    spark.createDataFrame(runs, "run_id long, facility_id string, step string, attempt long, status string, started_at timestamp").write.parquet(f"{table_dir}/runs.parquet")
    spark.createDataFrame(status, "interval_id long, facility_id string, component string, status string, from_at timestamp, to_at timestamp").write.parquet(f"{table_dir}/service_status.parquet")
    found = {(row.facility_id, row.month): tuple(row[2:]) for row in service_level_report(spark, table_dir).collect()}
    assert found == {
        ("A", date(2026, 4, 1)): (2, 50.0, 50.0, 1, 50.0, False), ("A", date(2026, 5, 1)): (0, None, None, 0, 50.0, False),
        ("B", date(2026, 5, 1)): (0, None, None, 0, 100.0, True),
    }
    assert [tuple(row) for row in run_success_rate(spark, table_dir).collect()] == [("A", 50.0, 99.9, False)]
    assert [tuple(row) for row in load_success_rate(spark, table_dir).collect()] == [("A", 50.0, 99.9, False)]
    assert {tuple(row) for row in platform_availability(spark, table_dir).collect()} == {("A", 50.0, 99.9, False), ("B", 100.0, 99.9, True)}


def test_service_levels_of_the_samples(spark, sf001, odd):
    for base in (sf001, odd):
        rows = service_level_report(spark, base).collect()
        assert rows and all(0 <= row.availability_pct <= 100 for row in rows if row.availability_pct is not None)
        assert len({(row.facility_id, row.month) for row in rows}) == len(rows)
