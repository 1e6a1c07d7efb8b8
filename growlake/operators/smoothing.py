"""Exponential smoothing per entity without gathering an entity into one task.

s = x at the entity's first non-null x; later s = a*x + (1-a)*s_prev, and a
null x keeps s. Rows are grouped by (entity, hour). Each hour is summarised
as count K, x_first and B = sum(a*x*(1-a)^(K-i)) with Spark windows; a pass
over the small per-entity list of hours chains the summaries into the
state entering each hour; a grouped pandas pass then runs the recurrence
inside each hour from that state. Every group is one entity-hour.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growlake.operators.sequence import BUCKET, hour_bucket


def ewm(df: DataFrame, key: str, order: Sequence[str], alphas: Mapping[str, float]) -> DataFrame:
    """Add `<col>_smoothed` for each column in `alphas` (its smoothing factor)."""
    order = list(order)
    cols = list(alphas)
    b = df.withColumn(BUCKET, F.coalesce(hour_bucket(order[0]), F.lit("0001-01-01").cast("timestamp")))
    w = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    whole = Window.partitionBy(key, BUCKET)
    aggs = []
    for c in cols:
        a = float(alphas[c])
        idx = F.count(c).over(w.rowsBetween(Window.unboundedPreceding, 0))
        k = F.count(c).over(whole)
        b = b.withColumn(f"_i_{c}", idx).withColumn(f"_k_{c}", k)
        term = F.when(F.col(c).isNotNull(), F.lit(a) * F.col(c) * F.pow(F.lit(1.0 - a), F.col(f"_k_{c}") - F.col(f"_i_{c}")))
        aggs += [F.max(f"_k_{c}").alias(f"k_{c}"), F.sum(term).alias(f"b_{c}"),
                 F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"x0_{c}")]
    summary = b.groupBy(key, BUCKET).agg(*aggs)

    state_fields = [T.StructField(key, df.schema[key].dataType), T.StructField(BUCKET, T.TimestampType())]
    state_fields += [T.StructField(f"s_{c}", T.DoubleType()) for c in cols]
    state_schema = T.StructType(state_fields)

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        out = {key: pdf[key].values, BUCKET: pdf[BUCKET].values}
        for c in cols:
            a = float(alphas[c])
            s = None
            entering = []
            for k, bb, x0 in zip(pdf[f"k_{c}"].values, pdf[f"b_{c}"].values, pdf[f"x0_{c}"].values):
                entering.append(np.nan if s is None else s)
                if k and k > 0:
                    start = s if s is not None else float(x0)
                    s = (1.0 - a) ** int(k) * start + float(bb)
            out[f"s_{c}"] = np.array(entering, dtype="float64")
        return pd.DataFrame(out)

    entering = summary.groupBy(key).applyInPandas(chain, state_schema)
    rows = df.withColumn(BUCKET, F.coalesce(hour_bucket(order[0]), F.lit("0001-01-01").cast("timestamp")))
    rows = rows.join(entering, [key, BUCKET], "left")
    out_schema = T.StructType(list(rows.schema.fields) + [
        T.StructField(f"{c}_smoothed", T.DoubleType()) for c in cols])

    names = [f.name for f in out_schema.fields]

    def run(batches):
        # Rows arrive sorted by (key, hour, order) within each partition, so the
        # state resets from the entering value whenever the (key, hour) changes.
        current = None
        states = {c: None for c in cols}
        for pdf in batches:
            keys = list(zip(pdf[key].values, pdf[BUCKET].values))
            results = {c: np.empty(len(pdf), dtype="float64") for c in cols}
            xs = {c: pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in cols}
            s_in = {c: pdf[f"s_{c}"].to_numpy(dtype="float64", na_value=np.nan) for c in cols}
            for i, kb in enumerate(keys):
                if kb != current:
                    current = kb
                    for c in cols:
                        states[c] = None if np.isnan(s_in[c][i]) else float(s_in[c][i])
                for c in cols:
                    x = xs[c][i]
                    if not np.isnan(x):
                        a = float(alphas[c])
                        states[c] = x if states[c] is None else a * x + (1.0 - a) * states[c]
                    results[c][i] = np.nan if states[c] is None else states[c]
            for c in cols:
                pdf[f"{c}_smoothed"] = results[c]
            yield pdf[names]

    ordered = rows.repartition(key, BUCKET).sortWithinPartitions(
        key, BUCKET, *[F.col(c).asc_nulls_first() for c in order])
    smoothed = ordered.mapInPandas(run, out_schema)
    return smoothed.drop(BUCKET, *[f"s_{c}" for c in cols])
