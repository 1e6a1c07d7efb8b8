"""Dimensions and facts of the star schema: unique members, keys that match, and values of single events."""

import pytest
from pyspark.sql import functions as F

from growlake.operators import refine
from growlake.plans import star
from growlake.sources import sinks


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_every_key_finds_one_member(spark, folder, request):
    base = request.getfixturevalue(folder)
    members = star.star_dimensions(spark, base)
    assert members.count() == members.select("surrogate_key").distinct().count() == members.select("dimension", "natural_key").distinct().count()
    facts = star.telemetry_facts(spark, base).persist()
    assert facts.count() == facts.select("fact", "event_id").distinct().count()
    assert {row.fact for row in facts.select("fact").distinct().collect()} == set(star.MEASURES)
    again = star.star_dimensions(spark, base)
    assert members.exceptAll(again).count() == 0  # a rerun gives the same keys
    for key, dimension in (("zone_key", "zone"), ("sensor_key", "sensor"), ("crop_batch_key", "crop_batch"), ("facility_key", "facility")):
        used = facts.filter(f"{key} is not null").select(F.col(key).alias("surrogate_key")).distinct()
        assert used.count() and used.join(members.filter(F.col("dimension") == dimension), "surrogate_key", "left_anti").count() == 0
    by_name = spark.sql("select count(*) n from fact_irrigation f join dim_zone z on f.zone_key = z.surrogate_key").first().n
    assert by_name == facts.filter("fact = 'irrigation' and zone_key is not null").count()
    facts.unpersist()


def test_typed_rows_follow_the_family_rules(spark):
    # Made-up readings: a value in another unit, an implausible one and a missing site.
    rows = [("a", " fac-1", "air_temperature ", 86.0, "°F", "healthy", "sunny"), ("b", "FAC-1", "water_ph", 15.0, "pH", "HEALTHY", "RAIN"),
            ("c", "N/A", "humidity", 50.0, "%", "HEALTHY", "RAIN")]
    table = spark.createDataFrame(rows, "event_id string, facility_id string, sensor_type string, sensor_value double, unit string, "
                                        "sensor_status string, weather string").withColumn("is_daytime", F.lit(True)).withColumn(
        "timestamp", F.expr("timestamp'2026-05-01 01:02:03.456789'"))
    found = {row.event_id: row for row in refine.typed_table(table, refine.ENVIRONMENTAL).collect()}
    good = found["a"]
    assert (good.facility_id, good.sensor_type, good.unit, good.sensor_status, good.errors) == ("FAC-1", "air_temperature", "°C", "HEALTHY", [])
    assert good.sensor_value == pytest.approx(30) and good.timestamp.microsecond == 456789
    assert found["b"].errors == ["sensor_value_range"] and found["c"].errors == ["facility_id_missing"]


def test_a_failed_check_leaves_the_named_version(spark):
    sinks.publish(spark.range(3), "checked_numbers")

    def refuse(written):
        raise ValueError("no")

    with pytest.raises(ValueError):
        sinks.publish(spark.range(5), "checked_numbers", check=refuse)
    assert spark.table("checked_numbers").count() == 3
