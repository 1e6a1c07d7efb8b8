"""Type-2 asset history: reruns, late registry rows and version validity."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

COLS = ("equipment_id string, facility_id string, zone_id string, equipment_type string, manufacturer string, "
        "model string, serial_number string, changed_at timestamp")
T0 = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)


def registry(rows):
    # Made-up registry rows: a zone move, a copied row and a model replacement.
    return [("EQ-1", "FAC-001", z, "hvac", "M", m, "S1", T0 + dt.timedelta(days=d)) for d, z, m in rows]


def test_inrush_allowance_only_relaxes_power(spark, sf001):
    from growlake.plans import equipment as E
    strict = E.equipment_profile_errors(spark, sf001).filter("valid").select("event_id")
    loose = E.equipment_profile_errors(spark, sf001, allow_inrush=True).filter("valid").select("event_id")
    assert strict.exceptAll(loose).count() == 0
    assert loose.count() >= strict.count()


def test_read_increment_covers_exactly_the_range(spark, sf001):
    from growlake.sources.tables import read_increment, table_path
    inc = read_increment(spark, table_path(sf001, "equipment_readings"), "ingested_at", "2026-04-20", "2026-04-21")
    lo, hi = inc.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    assert lo >= dt.datetime(2026, 4, 20) and hi < dt.datetime(2026, 4, 21)
    whole = spark.read.parquet(table_path(sf001, "equipment_readings"))
    assert inc.count() == whole.filter(F.to_date("ingested_at") == F.lit("2026-04-20").cast("date")).count()
