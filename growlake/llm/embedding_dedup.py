"""Near-duplicate embeddings by sorted projection passes.

Each pass orders all vectors by many random sign hashes, read as one number,
so that vectors of a small angle tend to stand close together. Every vector
is compared with the next ones in a window of fixed size. Pairs that pass
the exact test are united across passes. Passes go on until they unite almost
nothing new, however many vectors there are, and links are then counted
within the groups found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.llm.components import connected_components
from growlake.llm.forest import Forest
from growlake.llm.staging import staged
from growlake.llm.vectors import packed_vectors, unpacked

HASH_BITS = 62
#: Rows of a group compared with all others of the group by one task.
BLOCK_ROWS = 4096
#: Passes end when a round of them adds no more than this share to what is united.
LEAST_GAIN = 0.001


def unit(values: np.ndarray) -> np.ndarray | None:
    """The vector scaled to length one in double precision; None for a zero vector."""
    largest = np.abs(values).max(initial=0)
    if not largest:
        return None
    values = values / largest
    return values / np.linalg.norm(values)


def window_links(vectors: DataFrame, least_cosine: float, turns: range, window: int, range_rows: int) -> DataFrame:
    """Links `a`, `b` that connect what the sorted passes numbered `turns` find.

    A pass splits the sorted order into ranges of about `range_rows` vectors,
    one task each. Windows end at a range's end; the ends differ in every pass.
    """

    def keys(units: np.ndarray, turn: int) -> np.ndarray:
        planes = np.random.default_rng(turn).standard_normal((units.shape[1], HASH_BITS))
        return (units @ planes > 0) @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype="i8"))

    def sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unpacked(batch.column("packed"), "f8")
            for turn in turns:
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(turn, pa.int32()), len(units)), pa.array(keys(units, turn))], ["turn", "place"])

    ranges = -(-vectors.count() // range_rows)
    cuts = [i / ranges for i in range(1, ranges)] or [0.5]
    found = vectors.mapInArrow(sort_keys, "turn int, place long").groupBy("turn").agg(F.percentile_approx("place", cuts, 10 * max(ranges, 1000)))
    bounds = {turn: np.unique(places) for turn, places in found.collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unpacked(batch.column("packed"), "f8")
            for turn in turns:
                place = keys(units, turn)
                part = np.searchsorted(bounds[turn], place) * len(turns) + turn - turns.start
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(place), batch.column("node"), batch.column("packed")], ["part", "place", "node", "packed"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "node"])
        units, forest, step = unpacked(rows["packed"], "f8"), Forest(len(rows)), 512
        for start in range(0, len(rows), step):
            cosines = units[start : start + step] @ units[start : start + step + window].T
            a, b = np.nonzero(cosines >= least_cosine)
            close = (a < b) & (b <= a + window)
            forest.link(a[close] + start, b[close] + start)
        a, b = forest.links(rows["node"].to_numpy())
        return pd.DataFrame({"a": a, "b": b})

    dealt = vectors.mapInArrow(deal, "part long, place long, node long, packed binary")
    return dealt.groupBy("part").applyInPandas(compare, "a long, b long")


def linked_groups(vectors: DataFrame, least_cosine: float, passes: int, window: int, range_rows: int) -> DataFrame:
    """Return `node` and `component` of all linked vectors, from as many rounds of `passes` as it takes."""
    rows, united, start, links = vectors.count(), 0, 0, None
    while True:
        found = window_links(vectors, least_cosine, range(start, start + passes), window, range_rows)
        links = staged(found if links is None else links.unionByName(found).distinct(), "window-links")
        groups = staged(connected_components(links), "linked-vectors")
        before, start = united, start + passes
        united = groups.where("node <> component").count()  # every union of two groups adds one
        if rows <= min(window + 1, range_rows) or start > passes and united - before <= LEAST_GAIN * united:
            return groups


def block_pairs(grouped: DataFrame) -> DataFrame:
    """The rows of every component, dealt so that each two of its blocks meet as `low` and `high`; `own` is a row's block."""
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    sized = grouped.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    sent = sized.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return sent.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")


def count_links(grouped: DataFrame, least_cosine: float) -> DataFrame:
    """Return `node` and `links`, the copies of other vectors of its component that it is linked with.

    A component is cut into blocks of about BLOCK_ROWS vectors. One task
    compares two blocks, or one with itself, and returns a count per vector,
    so large components neither meet in one task nor yield their pairs.
    """

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        units, copies, links = unpacked(rows["packed"], "f8"), rows["copies"].to_numpy(), np.zeros(len(rows), "i8")
        low, high = (np.flatnonzero(rows["own"] == rows[side]) for side in ("low", "high"))
        same = rows["low"].iloc[0] == rows["high"].iloc[0]
        for here, there in [(low, high)] if same else [(low, high), (high, low)]:
            for start in range(0, len(here), 1024):
                part = here[start : start + 1024]
                links[part] = (units[part] @ units[there].T >= least_cosine) @ copies[there]
        if same:
            links -= copies * (np.einsum("ij,ij->i", units, units) >= least_cosine)
        return pd.DataFrame({"node": rows["node"], "links": links})

    counted = block_pairs(grouped).groupBy("component", "low", "high").applyInPandas(count, "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    least_cosine: float = 0.9,
    passes: int = 12,
    window: int = 1024,
    range_rows: int = 8192,
) -> DataFrame:
    """Return `key`, `n_links`, `component_id` and `kept` for every row.

    Rows link where their cosine, in double precision, is at least
    `least_cosine`. `component_id` is the smallest key that links reach, and
    `kept` marks the row that has it. Rounds of `passes` passes are made until
    one finds almost no new links. Equal vectors are compared once. Rows
    whose vector is null, zero or holds null or non-finite components have no
    links. Keys must be distinct whole numbers; other columns are left out.
    """
    packed = staged(packed_vectors(vectors, key, vector, unit), "units")
    distinct = packed.where("packed is not null").groupBy("packed").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    distinct = staged(distinct, "vectors")
    groups = linked_groups(distinct, least_cosine, passes, window, range_rows)
    grouped = staged(distinct.join(groups, "node"), "groups")
    counted = grouped.select("node", "component").join(count_links(grouped, least_cosine), "node")
    named = distinct.join(counted, "node", "left").select(
        "packed", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    found = packed.join(named, "packed", "left").select("key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
    return found.withColumn("kept", F.col("key") == F.col("component_id")).withColumnRenamed("key", key)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
