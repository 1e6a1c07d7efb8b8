"""Tables per event family and the stored run log."""

import os
import shutil
import tempfile

import pytest

from growlake.operators.refine import FAMILIES
from growlake.plans import bronze, refresh


@pytest.fixture()
def base(data_root):
    """The small tables under a path that no earlier run has used."""
    return shutil.copytree(os.path.join(data_root, "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="run-tables-"), "tables"))


def test_every_event_is_in_the_table_of_its_family(spark, base):
    routed = {row.family: row["count"] for row in bronze.route_families(spark, base).groupBy("family").count().collect()}
    for fam in FAMILIES:
        table = spark.table(f"events_{fam.name}")
        assert table.columns == ["raw_id", "position", "family", *[field.name for field in fam.fields]]
        assert {row.family: row["count"] for row in table.groupBy("family").count().collect()} == {
            name: routed.pop(name) for name in fam.families if name in routed}
    for name in ("auxiliary", "quarantine"):
        assert spark.table(f"events_{name}").filter("raw_json is not null").count() == routed.pop(name, 0)
    assert not routed
    status = spark.table("events_equipment").filter("health is not null and equipment_id is not null")
    assert status.count() > 0 and dict(status.dtypes)["health"] == "double"


def test_run_metrics_report_stored_runs_and_start_none(spark, base, monkeypatch):
    first = refresh.run_metrics(spark, base).collect()
    assert {row.status for row in first} == {"SUCCEEDED"} and len({row.run_id for row in first}) == 1
    refresh.run_refresh(spark, base)
    monkeypatch.setattr(refresh, "run_refresh", None)
    both = refresh.run_metrics(spark, base).collect()
    assert len({row.run_id for row in both}) == 2 and set(first) < set(both)
