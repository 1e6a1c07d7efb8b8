"""Bucketed per-entity operators against a brute-force single-window version.

The data has one hot key spread over many hour buckets, empty buckets,
ties on timestamp broken by id, null values and a null timestamp.
"""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from growlake.operators import sequence as S
from growlake.operators.ordering import exact_percentile, global_row_number, prefix_max_before


def rows():
    rnd = random.Random(3)
    out = []
    t0 = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)
    for i in range(400):
        key = "HOT" if i % 3 else rnd.choice(["A", "B", "C"])
        ts = t0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 30))
        if i % 50 == 0:
            ts = t0 + dt.timedelta(hours=5)  # ties on the same instant
        val = None if i % 7 == 0 else float(rnd.randrange(0, 5))
        out.append((key, ts, f"e{i:04d}", val))
    out.append(("A", None, "e_null_ts", 1.0))
    return out


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(rows(), "k string, ts timestamp, id string, v double")


def brute(df):
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), F.col("id"))
    return df.select(
        "id", F.lag("v").over(w).alias("prev"), F.lead("ts").over(w).alias("next_ts"),
        F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ff"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
    ).toPandas().set_index("id").sort_index()


def test_neighbors_sums_fill_and_max_match_single_window(df):
    b = S.hour_bucket("ts")
    n = S.with_neighbors(df, ["k"], ["ts", "id"], ["v", "ts"], b)
    n = S.running_sum(n, ["k"], ["ts", "id"], F.col("v"), "cum", b)
    n = S.forward_fill(n, ["k"], ["ts", "id"], "v", "ff", b)
    n = S.running_max(n, ["k"], ["ts", "id"], F.col("v"), "mx", b, inclusive=False)
    got = n.select("id", F.col("prev_v").alias("prev"), F.col("next_ts").alias("next_ts"), "cum", "ff",
                   "mx").toPandas().set_index("id").sort_index()
    want = brute(df)
    assert len(got) == len(want)
    pd.testing.assert_series_equal(got["prev"], want["prev"], check_names=False)
    assert (got["next_ts"].isna() == want["next_ts"].isna()).all()
    pd.testing.assert_series_equal(got["cum"], want["cum"], check_names=False)
    pd.testing.assert_series_equal(got["ff"], want["ff"], check_names=False)
    pd.testing.assert_series_equal(got["mx"], want["mx"], check_names=False)


def test_first_and_last_flags(df):
    n = S.with_neighbors(df, ["k"], ["ts", "id"], ["v"], S.hour_bucket("ts")).toPandas()
    assert n.groupby("k")["is_first"].sum().eq(1).all()
    assert n.groupby("k")["is_last"].sum().eq(1).all()


def test_global_row_number_is_a_total_order(spark, df):
    buckets = [F.col("v").isNull().cast("int"), F.coalesce(-F.col("v"), F.lit(0.0))]
    r = global_row_number(df, [F.col("v").desc_nulls_last(), F.col("id")], "rn", buckets=buckets).toPandas()
    want = df.toPandas().sort_values(["v", "id"], ascending=[False, True], na_position="last")["id"].tolist()
    assert r.sort_values("rn")["id"].tolist() == want
    assert sorted(r["rn"]) == list(range(1, len(r) + 1))


def test_exact_percentile_matches_numpy_linear(df):
    got = exact_percentile(df, ["k"], "v", 0.95, "p").toPandas().set_index("k")["p"]
    pdf = df.toPandas()
    for k, g in pdf.groupby("k"):
        assert got[k] == pytest.approx(g["v"].dropna().quantile(0.95, interpolation="linear"))
    med = exact_percentile(df, ["k"], "v", 0.5, "m").toPandas().set_index("k")["m"]
    for k, g in pdf.groupby("k"):
        assert med[k] == pytest.approx(g["v"].dropna().median())


def test_prefix_max_before_ignores_ties(spark):
    t = [dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in range(5)]
    d = spark.createDataFrame([(t[0], 5), (t[1], 3), (t[1], 9), (t[2], 1), (t[4], 2)], "o timestamp, v long")
    got = sorted((r.o, r.v, r.m) for r in prefix_max_before(d, "o", "v", "m").collect())
    assert [x[2] for x in got] == [None, 5, 5, 9, 9]


def test_prefix_max_before_seeks_only_rows_far_behind(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Minutes of arrival and of the event; nulls, a repeated row, ties and a day between arrivals.
    rows = [(0, 0), (50, 49), (50, 49), (55, -20), (61, 60), (61, -61), (None, 5), (70, None), (1500, 1499), (1501, 61), (1502, 1400)]
    at = [[None if m is None else t0 + dt.timedelta(minutes=m) for m in row] for row in rows]
    d = spark.createDataFrame([(i, *row) for i, row in enumerate(at)], "id int, o timestamp, v timestamp")
    hour = dt.timedelta(hours=1)
    every = {r.id: (r.o, r.v, r.m) for r in prefix_max_before(d, "o", "v", "m").collect()}
    found = {r.id: (r.o, r.v, r.m) for r in prefix_max_before(d, "o", "v", "m", F.expr("interval 1 hour")).collect()}
    assert len(found) == len(rows) and all(found[i][:2] == every[i][:2] for i in every)
    ahead = {i for i, (_, v, m) in every.items() if v and m and m - v > hour}
    assert ahead == {3, 5, 9, 10} and all(found[i] == every[i] for i in ahead)
    assert [found[i][2] for i in (0, 1, 2, 4, 6, 7, 8)] == [None] * 7
