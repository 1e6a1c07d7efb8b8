"""Global ordering operators that never gather all rows into one task.

Each operator splits rows by a bucket key that is monotone in the sort order
(a rounded value, a truncated time, a key prefix) and computed from the data
alone, so results never depend on how Spark happened to partition or
coalesce a shuffle. Rows are numbered or accumulated within their bucket in
parallel, and a small table with one row per bucket supplies the offsets
from the buckets before. Its size is bounded by the value range and
precision of the bucket key, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_by_buckets(df: DataFrame, buckets: Sequence[Column], order: Sequence[Column], out: str,
                      group: Sequence[str] = ()) -> DataFrame:
    """Add `out` = 1, 2, ... in `order` (within `group` if given).

    `buckets` must be monotone in `order`: every row of an earlier bucket
    sorts before every row of a later one. Buckets are numbered in parallel;
    offsets come from a window over the per-bucket counts.
    """
    group = list(group)
    names = [f"_b{i}" for i in range(len(buckets))]
    b = df.select("*", *[c.alias(n) for c, n in zip(buckets, names)])
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*group, *names).orderBy(*order)))
    counts = b.groupBy(*group, *names).agg(F.count("*").alias("_cnt"))
    wo = Window.partitionBy(*group).orderBy(*[F.col(n) for n in names]) if group else \
        Window.orderBy(*[F.col(n) for n in names])
    offsets = counts.select(*group, *names, F.coalesce(
        F.sum("_cnt").over(wo.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    keys = [*group, *names]
    return (local.join(offsets, keys).withColumn(out, (F.col("_local") + F.col("_off")).cast("long"))
            .drop("_local", "_off", *names))


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                      buckets: Sequence[Column] | None = None) -> DataFrame:
    """Add `out` = 1, 2, ... in the total order given; `buckets` as in `ranked_by_buckets`."""
    if buckets is None:
        raise ValueError("global_row_number needs bucket columns monotone in the order")
    return ranked_by_buckets(df, buckets, order, out)


def exact_percentile(df: DataFrame, group: Sequence[str], value: str, q: float,
                     out: str, bucket_width: float = 1.0) -> DataFrame:
    """Per group, the q-quantile of non-null `value`, linearly interpolated between
    the two nearest ranks (the mean of the middle pair for a median of an even count).

    Ranks are found with value buckets of `bucket_width`, so no group is
    gathered whole. Returns one row per group with a non-null value. `group`
    must name at least one column.
    """
    group = list(group)
    if not group:
        raise ValueError("exact_percentile needs at least one group column")
    vals = df.select(*group, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    numbered = ranked_by_buckets(vals, [F.floor(F.col("_x") / F.lit(bucket_width))], [F.col("_x")], "_pos", group)
    stats = vals.groupBy(*group).agg(F.count("*").alias("_n"))
    h = (F.col("_n") - 1) * F.lit(q)
    stats = stats.select(*group, F.floor(h).alias("_lo"), F.ceil(h).alias("_hi"), (h - F.floor(h)).alias("_frac"))
    joined = numbered.join(stats, group, "inner")
    rank = F.col("_pos") - 1
    picked = joined.filter((rank == F.col("_lo")) | (rank == F.col("_hi")))
    agg = picked.groupBy(*group).agg(
        F.max(F.when(rank == F.col("_lo"), F.col("_x"))).alias("_xlo"),
        F.max(F.when(rank == F.col("_hi"), F.col("_x"))).alias("_xhi"),
        F.first("_frac").alias("_frac"))
    return agg.select(*group, (F.col("_xlo") + (F.col("_xhi") - F.col("_xlo")) * F.col("_frac")).alias(out))


def prefix_max_before(df: DataFrame, order: str, value: str, out: str, ahead: Column | None = None) -> DataFrame:
    """Add `out`: the largest `value` over rows whose `order` (a timestamp) is
    strictly smaller. Rows tied on `order` never see each other.

    Distinct `order` values are grouped by minute; within a minute a running
    maximum over earlier distinct values, and across minutes the maxima of
    the minutes before, give the answer.

    With `ahead`, an interval, only maxima that are further than that ahead of
    the row's own `value` are sought, and `out` may be null instead of others.
    Most rows are ruled out by the maximum up to the end of their hour, from a
    table with one row per hour, and so are not shuffled by `order`.
    """
    per_key = df.groupBy(order).agg(F.max(value).alias("_kmax")).withColumn(
        "_m", F.date_trunc("minute", F.col(order)))
    within = Window.partitionBy("_m").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = per_key.withColumn("_lmax", F.max("_kmax").over(within))
    # From the rows themselves: combined before the shuffle, they leave one row per minute and task.
    minutes = df.groupBy(F.date_trunc("minute", F.col(order)).alias("_m")).agg(F.max(value).alias("_mm"))
    carry = minutes.select("_m", F.max("_mm").over(
        Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    keyed = local.join(carry, "_m").select(order, F.greatest(F.col("_lmax"), F.col("_carry")).alias(out))
    if ahead is None:
        return df.join(keyed, order, "left")
    hours = minutes.groupBy(F.date_trunc("hour", "_m").alias("_h")).agg(F.max("_mm").alias("_hm"))
    upto = hours.select("_h", F.max("_hm").over(Window.orderBy("_h")).alias("_upto"))
    bounded = df.withColumn("_h", F.date_trunc("hour", F.col(order))).join(F.broadcast(upto), "_h", "left")
    behind = F.coalesce(F.col(value) < F.col("_upto") - ahead, F.lit(False))
    sought = bounded.filter(behind).select(df.columns).join(keyed, order, "left")
    others = bounded.filter(~behind).select(*df.columns, F.lit(None).cast(df.schema[value].dataType).alias(out))
    return sought.unionByName(others)
