"""Ordered per-entity operators that stay parallel when one entity is hot.

A plain `Window.partitionBy(entity)` sends all of an entity's rows to one
task; one asset can send a large share of all telemetry. These helpers
instead window within (entity, time bucket) and stitch bucket edges through
a small per-bucket summary table, which is the only part ordered per
entity. Results equal the single-window version exactly.

Rows are ordered by the given order columns within the entity; the bucket
must be monotone in that order (a truncation of the leading timestamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hour_bucket(ts: str) -> Column:
    """Default bucket: the UTC hour of the leading timestamp."""
    return F.date_trunc("hour", F.col(ts))


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    # Rows without a timestamp sort first and share the earliest bucket, so a
    # sentinel keeps them joinable without breaking the bucket order.
    return df.withColumn(BUCKET, F.coalesce(bucket, F.lit("0001-01-01 00:00:00").cast("timestamp")))


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def with_neighbors(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str],
                   bucket: Column, prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add `prev_<c>` and `next_<c>`: the value of `c` on the previous and next row
    of the same key in `order` (null at the ends), plus `is_first` / `is_last`."""
    key = list(key)
    b = _bucketed(df, bucket)
    w = Window.partitionBy(*key, BUCKET).orderBy(*_order(order))
    row = F.struct(*[F.col(c).alias(c) for c in cols], F.lit(True).alias("_present"))
    b = b.withColumn("_p", F.lag(row).over(w)).withColumn("_n", F.lead(row).over(w))
    edge_rows = b.filter(F.col("_p").isNull() | F.col("_n").isNull())
    okey = F.struct(*[F.col(c) for c in order])
    edges = edge_rows.groupBy(*key, BUCKET).agg(
        F.min_by(row, okey).alias("_first"), F.max_by(row, okey).alias("_last"))
    wb = Window.partitionBy(*key).orderBy(F.col(BUCKET).asc_nulls_first())
    edges = edges.select(*key, BUCKET, F.lag("_last").over(wb).alias("_pl"),
                         F.lead("_first").over(wb).alias("_nf"))
    j = b.join(edges, [*key, BUCKET], "left")
    pr = F.coalesce(F.col("_p"), F.col("_pl"))
    nx = F.coalesce(F.col("_n"), F.col("_nf"))
    out = j
    if prev:
        out = out.select("*", *[pr[c].alias("prev_" + c) for c in cols])
    if nxt:
        out = out.select("*", *[nx[c].alias("next_" + c) for c in cols])
    out = out.withColumn("is_first", pr.isNull()).withColumn("is_last", nx.isNull())
    return out.drop("_p", "_n", "_pl", "_nf", BUCKET)


def running_sum(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column,
                out: str, bucket: Column, inclusive: bool = True) -> DataFrame:
    """Add `out`: the sum of `value` (nulls add 0) over this and all earlier rows
    of the key, or only earlier rows when `inclusive` is false."""
    key = list(key)
    b = _bucketed(df, bucket).withColumn("_v", F.coalesce(value.cast("double"), F.lit(0.0)))
    w = Window.partitionBy(*key, BUCKET).orderBy(*_order(order))
    hi = Window.currentRow if inclusive else -1
    b = b.withColumn("_in", F.coalesce(F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, hi)),
                                       F.lit(0.0)))
    tot = b.groupBy(*key, BUCKET).agg(F.sum("_v").alias("_t"))
    wb = Window.partitionBy(*key).orderBy(F.col(BUCKET).asc_nulls_first())
    tot = tot.select(*key, BUCKET, F.coalesce(
        F.sum("_t").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_off"))
    j = b.join(tot, [*key, BUCKET], "left")
    return j.withColumn(out, F.col("_in") + F.col("_off")).drop("_v", "_in", "_off", BUCKET)


def running_count(df: DataFrame, key: Sequence[str], order: Sequence[str], flag: Column,
                  out: str, bucket: Column, inclusive: bool = True) -> DataFrame:
    """Add `out`: how many rows so far (this one included unless `inclusive` is false)
    have `flag` true; a segment number for gaps-and-islands logic."""
    r = running_sum(df, key, order, F.when(flag, 1.0).otherwise(0.0), out, bucket, inclusive)
    return r.withColumn(out, F.col(out).cast("long"))


def forward_fill(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
                 out: str, bucket: Column) -> DataFrame:
    """Add `out`: the latest non-null `value` at or before each row of the key."""
    key = list(key)
    b = _bucketed(df, bucket)
    w = Window.partitionBy(*key, BUCKET).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in", F.last(F.col(value), ignorenulls=True).over(w))
    okey = F.struct(*[F.col(c) for c in order])
    lastv = (b.filter(F.col(value).isNotNull()).groupBy(*key, BUCKET)
             .agg(F.max_by(F.col(value), okey).alias("_lv")))
    wb = Window.partitionBy(*key).orderBy(F.col(BUCKET).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    # Buckets without any non-null value need the carry of the buckets before
    # them too, so carry is resolved on the bucket list of the whole key.
    buckets = b.select(*key, BUCKET).distinct()
    allb = buckets.join(lastv, [*key, BUCKET], "left")
    carry = allb.select(*key, BUCKET, F.last("_lv", ignorenulls=True).over(wb).alias("_carry"))
    j = b.join(carry, [*key, BUCKET], "left")
    return j.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_in", "_carry", BUCKET)


def first_in_segment(df: DataFrame, key: Sequence[str], order: Sequence[str], segment: str,
                     value: str, out: str) -> DataFrame:
    """Add `out`: `value` on the first row (in order) of the row's (key, segment).

    Segments split a hot key, so the per-segment aggregate is grouped by
    (key, segment) and joined back rather than windowed per key.
    """
    key = list(key)
    okey = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(*key, segment).agg(F.min_by(F.col(value), okey).alias(out))
    return df.join(firsts, [*key, segment], "left")


def running_max(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column,
                out: str, bucket: Column, inclusive: bool = True) -> DataFrame:
    """Add `out`: the largest `value` over this (unless not `inclusive`) and all
    earlier rows of the key; `value` may be a struct, compared field by field."""
    key = list(key)
    b = _bucketed(df, bucket).withColumn("_v", value)
    w = Window.partitionBy(*key, BUCKET).orderBy(*_order(order))
    hi = Window.currentRow if inclusive else -1
    b = b.withColumn("_in", F.max("_v").over(w.rowsBetween(Window.unboundedPreceding, hi)))
    tot = b.groupBy(*key, BUCKET).agg(F.max("_v").alias("_t"))
    wb = Window.partitionBy(*key).orderBy(F.col(BUCKET).asc_nulls_first())
    tot = tot.select(*key, BUCKET, F.max("_t").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    j = b.join(tot, [*key, BUCKET], "left")
    return j.withColumn(out, F.greatest(F.col("_in"), F.col("_off"))).drop("_v", "_in", "_off", BUCKET)
