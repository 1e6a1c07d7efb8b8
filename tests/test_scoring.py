"""Scoring formulas on made-up rows with hand-computed answers, and the
ordered recurrences against brute-force folds."""

import datetime as dt
import os
import shutil

import numpy as np
import pandas as pd
import pytest

from growlake.plans import crop, equipment

T0 = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)
EQ_COLS = ("event_id string, event_type string, facility_id string, zone_id string, equipment_id string, "
           "equipment_type string, manufacturer string, model_number string, operating_status string, health double, "
           "current_load double, failure_probability double, runtime_hours double, vibration_vps double, "
           "operating_temperature_c double, power_consumption_kw double, operator_contact string, "
           "operator_phone string, timestamp timestamp, schema_version string, ingested_at timestamp")


def eq_row(eid, t, health, load, p, runtime, kind="hvac", asset="EQ-1", status="ONLINE", temp=40.0, vib=2.0, power=5.0):
    return (eid, "equipment", "FAC-001", "ZONE-001", asset, kind, None, None, status, health, load, p, runtime, vib,
            temp, power, None, None, t, "1.0", t)


@pytest.fixture()
def eq_base(spark, sf001, table_dir):
    shutil.copytree(os.path.join(sf001, "equipment_specs.parquet"), os.path.join(table_dir, "equipment_specs.parquet")) \
        if os.path.isdir(os.path.join(sf001, "equipment_specs.parquet")) else \
        shutil.copy(os.path.join(sf001, "equipment_specs.parquet"), os.path.join(table_dir, "equipment_specs.parquet"))

    def write(rows):
        spark.createDataFrame(rows, EQ_COLS).write.mode("overwrite").parquet(
            os.path.join(table_dir, "equipment_readings.parquet"))
        return table_dir
    return write


def test_failure_risk_worked_examples(spark, eq_base):
    base = eq_base([eq_row("a", T0, 100.0, 35.0, 0.0, 0.0), eq_row("b", T0, 90.0, 80.0, 0.0, 1000.0),
                    eq_row("c", T0, 50.0, 100.0, 0.0, 5000.0), eq_row("d", T0, None, 50.0, 0.0, 1.0),
                    eq_row("e", T0, 90.0, 50.0, 0.0, 1.0, kind="teapot")])
    got = {r.event_id: r.risk_score for r in equipment.score_failure_risk(spark, base).collect()}
    assert got["a"] == pytest.approx(0.0075)
    assert got["b"] == pytest.approx(0.1335)
    assert got["c"] == pytest.approx(0.6450)
    assert got["d"] is None and got["e"] is None


def test_status_and_residual_examples(spark, eq_base):
    base = eq_base([eq_row("x", T0, 50.0, 50.0, 0.2, 10.0), eq_row("y", T0, 90.0, 80.0, 0.1335, 10.0)])
    res = {r.event_id: r for r in equipment.sensor_residuals(spark, base).collect()}
    assert res["x"].expected_power_kw == pytest.approx(10.965)
    assert res["x"].expected_temperature_c == pytest.approx(62.9)
    assert res["x"].expected_vibration == pytest.approx(4.875)
    st = {r.event_id: r.derived_status for r in equipment.classify_status(spark, base).collect()}
    assert st == {"x": "WARNING", "y": "ONLINE"}


def test_smoothing_matches_pandas_ewm_with_a_hot_asset(spark, eq_base):
    rows = []
    for i in range(300):
        t = T0 + dt.timedelta(minutes=7 * i)
        temp = None if i % 11 == 0 else 30.0 + (i % 17)
        rows.append(eq_row(f"e{i:04d}", t, 90.0, 50.0, 0.1, 1.0, asset="EQ-HOT" if i % 4 else "EQ-2", temp=temp,
                           vib=None if i < 3 else 1.0 + (i % 5) / 10))
    base = eq_base(rows)
    got = equipment.smooth_signals(spark, base).toPandas().set_index("event_id").sort_index()
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in EQ_COLS.split(", ")])
    for asset, g in pdf.sort_values(["timestamp", "event_id"]).groupby("equipment_id"):
        for col, a, out in (("operating_temperature_c", 0.15, "smoothed_temperature_c"),
                            ("vibration_vps", 0.25, "smoothed_vibration")):
            want = g[col].astype("float64").ewm(alpha=a, adjust=False, ignore_na=True).mean()
            first = g[col].first_valid_index()
            want[g.index < first] = float("nan")
            got_vals = got.loc[g["event_id"], out].to_numpy()
            assert np.allclose(got_vals.astype("float64"), want.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True)


CROP_COLS = ("event_id string, event_type string, facility_id string, zone_id string, crop_batch_id string, "
             "crop_type string, crop_variety string, lifecycle_stage string, age_days double, health_score double, "
             "growth_rate double, biomass_grams double, water_consumption_liters double, "
             "nutrient_consumption_grams double, environmental_stress_index double, ambient_temperature_celsius double, "
             "ambient_humidity_percent double, water_ph double, electrical_conductivity double, is_active boolean, "
             "harvest_cycle_days long, target_biomass_g double, planting_date date, expected_harvest_date date, "
             "actual_harvest_date date, simulation_cycle long, operator_contact string, operator_phone string, "
             "timestamp timestamp, schema_version string, ingested_at timestamp")


def crop_row(eid, t, batch, temp, rh, ph, ec, health=80.0, age=10.0, stress=20.0, kind="Butterhead Lettuce"):
    return (eid, "crop", "FAC-001", "ZONE-001", batch, kind, None, "VEGETATIVE", age, health, None, None, 1.0, None,
            stress, temp, rh, ph, ec, None, None, None, None, None, None, 1, None, None, t, "1.0", t)


@pytest.fixture()
def crop_base(spark, sf001, table_dir):
    shutil.copy(os.path.join(sf001, "crop_specs.parquet"), os.path.join(table_dir, "crop_specs.parquet")) \
        if os.path.isfile(os.path.join(sf001, "crop_specs.parquet")) else \
        shutil.copytree(os.path.join(sf001, "crop_specs.parquet"), os.path.join(table_dir, "crop_specs.parquet"))

    def write(rows):
        spark.createDataFrame(rows, CROP_COLS).write.mode("overwrite").parquet(os.path.join(table_dir, "crop_readings.parquet"))
        return table_dir
    return write


def test_crop_examples(spark, crop_base):
    base = crop_base([crop_row("s", T0, "B1", 25.0, 70.0, 6.3, 2.0)])
    s = crop.score_crop_stress(spark, base).collect()[0]
    assert s.stress_score == pytest.approx(2.35) and s.health_delta == pytest.approx(-0.01)
    g = crop.expected_growth(spark, base).collect()[0]
    assert g.expected_growth_rate == pytest.approx(0.4032) and g.expected_biomass_g == pytest.approx(37.0944)


def test_expected_stage_lettuce(spark, crop_base):
    ages = [3.9, 4.0, 11.0, 35.0, 70.0]
    base = crop_base([crop_row(f"a{i}", T0, "B1", 22.0, 65.0, 6.0, 1.8, age=a) for i, a in enumerate(ages)])
    got = {r.event_id: r.expected_stage for r in crop.expected_stage(spark, base).collect()}
    assert [got[f"a{i}"] for i in range(5)] == ["GERMINATION", "SEEDLING", "VEGETATIVE", "MATURE", "HARVESTED"]


def test_crop_exposure_matches_sequential_fold(spark, crop_base):
    rows = []
    for i in range(120):
        t = T0 + dt.timedelta(minutes=25 * i)
        batch = "HOT" if i % 5 else "B2"
        far = i % 9 == 0
        rows.append(crop_row(f"c{i:04d}", t, batch, 35.0 if far else 22.0, 65.0, 6.0, None if i % 13 == 0 else 1.8,
                             health=99.0 if i % 5 else 50.0, age=3.0))
    base = crop_base(rows)
    got = crop.crop_exposure(spark, base).toPandas().set_index("event_id")
    specs = {"Butterhead Lettuce": (22.0, 65.0, 6.0, 1.8)}
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in CROP_COLS.split(", ")]).sort_values(["timestamp", "event_id"])
    for batch, g in df.groupby("crop_batch_id"):
        h = age = prev_t = None
        for r in g.itertuples():
            topt, rhopt, phopt, ecopt = specs[r.crop_type]
            if r.electrical_conductivity is None or pd.isna(r.electrical_conductivity):
                d = 0.0
            else:
                s = (0.2 * abs(r.ambient_temperature_celsius - topt) + 0.05 * abs(r.ambient_humidity_percent - rhopt)
                     + 4 * abs(r.water_ph - phopt) + 1.5 * abs(r.electrical_conductivity - ecopt))
                d = 0.05 if s <= 1 else -0.01 if s <= 3 else -0.05 if s <= 6 else -0.10
            if h is None:
                h, age = r.health_score, r.age_days
            else:
                f = 1 if h >= 90 else 0.9 if h >= 75 else 0.75 if h >= 60 else 0.5 if h >= 40 else 0.25 if h >= 20 else 0
                age = age + (r.timestamp - prev_t).total_seconds() / 86400 * f
                h = min(100.0, max(0.0, h + d))
            prev_t = r.timestamp
            assert got.loc[r.event_id, "exposure_health"] == pytest.approx(h)
            assert got.loc[r.event_id, "dev_age_days"] == pytest.approx(age)
