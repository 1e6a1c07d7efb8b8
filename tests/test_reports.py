"""Zone energy, technician workload and crop batch reports against plain Python over the same rows."""

import hashlib
import math
import os
from collections import defaultdict
from datetime import timedelta

import pytest

from growlake.plans import crop, equipment, maintenance


def first_copies(spark, base, table):
    """Rows of a table in event order; of each event the copy that arrived first."""
    copies = spark.read.parquet(os.path.join(base, f"{table}.parquet")).collect()
    rows = {row.event_id: row for row in sorted(copies, key=lambda row: row.ingested_at, reverse=True)}
    return sorted(rows.values(), key=lambda row: (row.timestamp, row.event_id))


def mean(values):
    values = [value for value in values if value is not None]
    return sum(values) / len(values) if values else None


def same(found, wanted):
    assert found.keys() == wanted.keys()
    for key, row in found.items():
        for a, b in zip(row, wanted[key], strict=True):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and b is not None else a == b, (key, row, wanted[key])


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_energy_by_zone(spark, base):
    found = {tuple(row[:3]): (row.energy_kwh,) for row in equipment.energy_by_zone(spark, base).collect()}
    assets, wanted = defaultdict(list), defaultdict(float)
    for row in first_copies(spark, base, "equipment_readings"):
        if row.equipment_id is not None:
            assets[row.equipment_id].append(row)
    for rows in assets.values():
        for row, later in zip(rows, [*rows[1:], None]):
            end = min(later.timestamp, row.timestamp + timedelta(hours=2)) if later else row.timestamp
            zone = (row.zone_id or "").strip(" ").upper()
            key = row.facility_id.strip(" ").upper(), None if zone in ("", "N/A", "UNKNOWN") else zone
            month = row.timestamp.date().replace(day=1)
            following = (month + timedelta(days=32)).replace(day=1)
            edge = row.timestamp.replace(year=following.year, month=following.month, day=1, hour=0, minute=0, second=0, microsecond=0)
            power = row.power_consumption_kw or 0.0
            wanted[*key, month] += power * (min(end, edge) - row.timestamp).total_seconds() / 3600
            if end > edge:
                wanted[*key, following] += power * (end - edge).total_seconds() / 3600
    same(found, {key: (value,) for key, value in wanted.items()})


def test_technician_workload(spark, base):
    found = {row.technician: tuple(row[1:]) for row in maintenance.technician_workload(spark, base).collect()}
    episodes, people = defaultdict(list), defaultdict(list)
    for row in first_copies(spark, base, "work_orders"):
        episodes[row.work_order_id, row.maintenance_cycle].append(((row.maintenance_status or "").strip(" ").upper(), row))
    for rows in episodes.values():
        name = (rows[-1][1].assigned_technician or "").strip(" ")
        people[hashlib.sha256(name.encode()).hexdigest() if name else None].append(rows)
    wanted = {}
    for name, held in people.items():
        open_rows = [rows[-1][1] for rows in held if rows[-1][0] not in ("COMPLETED", "CANCELLED", "")]
        done = [rows for rows in held if rows[-1][0] == "COMPLETED"]
        minutes = []
        for rows in done:
            completed = next(row.timestamp for status, row in rows if status == "COMPLETED")
            started = next((row.timestamp for status, row in rows if status == "IN_PROGRESS"), completed)
            minutes.append((completed - started).total_seconds() / 60)
        wanted[name] = (len(open_rows), sum(row.remaining_duration_minutes or 0 for row in open_rows), len(done), mean(minutes),
                        mean(rows[-1][1].health_restored for rows in done))
    same(found, wanted)


def test_crop_batch_report(spark, base):
    found = {row.crop_batch_id: tuple(row[1:]) for row in crop.crop_batch_report(spark, base).collect()}
    stress = defaultdict(list)
    for row in crop.score_crop_stress(spark, base).collect():
        stress[row.crop_batch_id].append(row.stress_score)
    batches, wanted = defaultdict(list), {}
    for row in first_copies(spark, base, "crop_readings"):
        batches[row.crop_batch_id].append(row)
    for batch, rows in batches.items():
        last = rows[-1]
        failed = any(row.is_active is False for row in rows) or last.health_score < 20
        harvested = any(row.lifecycle_stage.strip(" ").upper() == "HARVESTED" for row in rows)
        biomass, target = (next((row[name] for row in reversed(rows) if row[name] is not None), None) for name in ("biomass_grams", "target_biomass_g"))
        water, nutrients = (math.fsum(row[name] or 0.0 for row in rows) for name in ("water_consumption_liters", "nutrient_consumption_grams"))
        wanted[batch] = (
            last.facility_id.strip(" ").upper(), last.crop_type.strip(" "), "harvested" if harvested else "failed" if failed else "growing",
            (last.timestamp - rows[0].timestamp).total_seconds() / 86400, biomass,
            100 * biomass / target if biomass is not None and target is not None and target > 0 else None, water, nutrients,
            water / (biomass / 1000) if biomass is not None and biomass > 0 else None, mean(stress[batch]))
    same(found, wanted)
