"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growlake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has whole-number columns `a` and `b`; loops and repeated links
    are harmless. Returns `node` and `component` for each node with a link
    to another one. Each round ties every node's neighbours to the smallest
    of them, first the larger neighbours and then the smaller ones, until
    all hang directly on their smallest node. Minima are aggregated before
    the shuffle and joined back, so a node with many neighbours is no
    bottleneck.
    """
    larger, smaller = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    tied = staged(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return tied.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).unionByName(
                tied.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        ends = tied.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")), F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("end")).select("end.*")
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        wide = ends.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = wide.groupBy("high").agg(F.min("low").alias("least"))
        moved = wide.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        tied = staged(moved.unionByName(lowest.withColumnRenamed("least", "low")).distinct(), "links")
