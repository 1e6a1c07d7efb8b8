"""Exact search for the highest inner products by a Voronoi join.

Data vectors are grouped by their nearest pivot. A group's summary (pivot,
radius, size) bounds every score a query can reach in it, so each query
travels only to the groups that could hold one of its best, where it is
scored against all members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.llm.staging import staged
from growlake.llm.vectors import packed_vectors, unpacked

#: Data rows that one task scores at most, about; larger groups are cut.
BLOCK_ROWS = 32768


def scaled(factor: int):
    """A function that turns components into whole numbers, floor(factor * x)."""
    return lambda values: np.floor(factor * values).astype("i8") if np.abs(values).max(initial=0) * factor < 2**62 else None


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact; by floating point where that is exact too."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype("f8") @ b.astype("f8").T).astype("i8") if largest < 2**53 else a @ b.T


def best_rows(scores: np.ndarray, keys: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query row, the data rows with its k highest scores; ties go to smaller keys."""
    for row, values in enumerate(scores):
        allowed = np.flatnonzero(keys != own[row])
        if len(allowed) > k:
            floor = np.partition(values[allowed], -k)[-k]
            allowed = allowed[values[allowed] >= floor]
        yield row, allowed[np.lexsort((keys[allowed], -values[allowed]))[:k]]


def top_products(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10, factor: int = 1024, pivots: int = 128
) -> DataFrame:
    """Return the `k` highest scores of every query: `query_id`, `rank`, `key` and `score`.

    Components become floor(factor * x) and the score is their inner product.
    Queries are the rows where `is_query` holds, a condition on `key`;
    candidates are all rows but the query's own, ties go to the smaller key.
    Vectors that are null or hold null or non-finite components take no part.
    The pivots are a fixed number of rows, spread over the table by a hash of
    their keys. Keys must be distinct whole numbers.
    """
    packed = staged(packed_vectors(vectors, key, vector, scaled(factor)).where("packed is not null"), "scaled")
    sample = packed.orderBy(F.xxhash64("key"), "key").limit(pivots).collect()
    names = np.array([row["key"] for row in sample])
    centres = unpacked([row["packed"] for row in sample], "i8").astype("f8") if sample else np.zeros((1, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = unpacked(batch.column("packed"), "i8").astype("f8")
            apart = (held**2).sum(1)[:, None] - 2 * held @ centres.T + (centres**2).sum(1)
            nearest = apart.argmin(1)
            radius = np.linalg.norm(held - centres[nearest], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype("i4")), pa.array(radius)], ["key", "packed", "cell", "radius"])

    data = staged(packed.mapInArrow(assign, "key long, packed binary, cell int, radius double"), "cells")
    summary = data.groupBy("cell").agg(F.max("radius"), F.count("*")).collect()  # a row per pivot
    cells = np.array([row[0] for row in summary], "i4")
    radii = np.array([row[1] for row in summary]) * (1 + 1e-9) + 1e-3
    blocks = {row[0]: -(-row[2] // BLOCK_ROWS) for row in summary}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, own = unpacked(batch.column("packed"), "i8").astype("f8"), np.asarray(batch.column("key"))
            if not len(own):
                continue
            middle = queries @ centres.T
            known = np.where(names == own[:, None], -np.inf, middle)
            sure = np.sort(known, 1)[:, -k] if len(names) >= k else np.full(len(own), -np.inf)
            most = middle[:, cells] + np.linalg.norm(queries, axis=1)[:, None] * radii
            row, at = np.nonzero(most * (1 + 1e-12) + 1 >= sure[:, None])
            targets = [(r, cells[c], block) for r, c in zip(row, at) for block in range(blocks[cells[c]])]
            rows, cell, block = map(np.array, zip(*targets))
            sent = batch.select(["key", "packed"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cell.astype("i4")), pa.array(block.astype("i4"))], ["key", "packed", "cell", "block"])

    def score(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            held, keys, asked = unpacked(rows["packed"], "i8"), rows["key"].to_numpy(), queries["key"].to_numpy()
            wanted = unpacked(queries["packed"], "i8")
            for start in range(0, len(asked), 256):
                scores = products(wanted[start : start + 256], held)
                for row, best in best_rows(scores, keys, asked[start : start + 256], k):
                    found.append(pd.DataFrame({"query_id": asked[start + row], "key": keys[best], "score": scores[row, best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "key": [], "score": []})

    asked = packed.withColumnRenamed("key", key).where(is_query).withColumnRenamed(key, "key")
    asked = asked.mapInArrow(send, "key long, packed binary, cell int, block int")
    counts = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else F.lit(None).cast("map<int,int>")
    rows = data.select("key", "packed", "cell", F.pmod(F.xxhash64("key"), counts[F.col("cell")]).cast("int").alias("block"))
    scored = asked.groupBy("cell", "block").cogroup(rows.groupBy("cell", "block")).applyInPandas(score, "query_id long, key long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
