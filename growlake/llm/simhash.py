"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree in one of a few parts, so those that
share a part meet in one group. There they are sorted by Gray rank, which lets
neighbours differ little. Nodes above them hold the bits that all their
members share, set or unset. Two nodes whose shared bits differ in more places
than allowed are dropped with all that is below them; two whose members can't
differ by more are linked without a look below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.llm.components import connected_components
from growlake.llm.encoding import text_slices
from growlake.llm.forest import Forest
from growlake.llm.staging import staged

#: Children of an index node.
FANOUT = 4
#: Node pairs looked at together, and codes read before a search; they bound a task's memory.
PAIRS_AT_ONCE, GROUP_ROWS = 1_000_000, 200_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts, reach = [0, *ends[:-1].tolist()], min(shingle_words, len(words)) - 1
    stops = (ends[reach:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype="i8") > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Return `key` and `fingerprint` (long) of every row; null counts as an empty text."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                found = np.array([fingerprint(one, shingle_words) for one in texts], "u8").view("i8")
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(found)], ["key", "fingerprint"])

    columns = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(hash_texts, "key long, fingerprint long").withColumnRenamed("key", key)


def gray_rank(code: Column) -> Column:
    """Place of a code in the Gray sequence, as a long in the same order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


class GrayIndex:
    """Levels of nodes over codes in Gray order: the bits that all and that any members have.

    The top level has one node for every FANOUT ** `height` codes.
    """

    def __init__(self, codes: np.ndarray, height: int) -> None:
        every = some = codes
        self.levels = [(every, some)]
        for _ in range(height):
            every = np.bitwise_and.reduce(every.reshape(-1, FANOUT), axis=1)
            some = np.bitwise_or.reduce(some.reshape(-1, FANOUT), axis=1)
            self.levels.append((every, some))

    def near(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of rows that connect all codes of a top node within `distance` bits.

        A group whose members are all near each other gives links along it
        only, not all its pairs.
        """
        roots = np.arange(len(self.levels[-1][0]))
        waiting = [(len(self.levels) - 1, roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            every, some = self.levels[level]
            sure = every[a] & ~some[b] | every[b] & ~some[a]
            near = np.bitwise_count(sure) <= distance
            a, b = a[near], b[near]
            if not level:
                yield a[a < b], b[a < b]
                continue
            most = np.bitwise_count((some[a] | some[b]) & ~(every[a] & every[b]))
            close, size = most <= distance, FANOUT**level
            yield a[close] * size, b[close] * size
            firsts = a[close & (a == b)] * size
            yield np.repeat(firsts, size), (firsts[:, None] + np.arange(size)).ravel()
            a, b = a[~close], b[~close]
            left, right = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            left, right = (a[:, None] * FANOUT + left).ravel(), (b[:, None] * FANOUT + right).ravel()
            waiting.append((level - 1, left[left <= right], right[left <= right]))


def linked_rows(start: np.ndarray, size: np.ndarray, codes: np.ndarray, distance: int) -> Forest:
    """Join near rows of each group; groups of similar size share one index.

    A group fills its top node up with copies of its last code.
    """
    forest = Forest(len(codes))
    height = np.ceil(np.log(size) / np.log(FANOUT) - 1e-9).astype("i8")
    for levels in np.unique(height[size > 1]):
        chosen = (height == levels) & (size > 1)
        places = np.minimum(np.arange(FANOUT**levels), size[chosen, None] - 1)
        rows = (start[chosen, None] + places).ravel()
        for a, b in GrayIndex(codes[rows], int(levels)).near(distance):
            forest.link(rows[a], rows[b])
    return forest


def parts(mask: int, count: int) -> list[int]:
    """The bits that `mask` lacks in `count` parts, each together with the mask, as signed numbers."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    masks = [mask | sum(1 << bit for bit in part.tolist()) for part in np.array_split(free, count)]
    return np.array(masks, "u8").view("i8").tolist()


def with_shared_bits(codes: DataFrame, distance: int, crowd: int) -> DataFrame:
    """Codes with a `mask` and the bits `shared` under it, so that near codes meet in one group.

    Codes that differ in at most `distance` bits agree in one of
    `distance` + 1 parts: each code gets that many rows, however large the
    table. Groups of more than `crowd` codes are split by their other bits
    in the same way.
    """
    masks = parts(0, distance + 1)
    finer = F.create_map(*[F.lit(one) for mask in masks for one in (mask, parts(mask % 2**64, distance + 1))])
    shared = F.col("code").bitwiseAND(F.col("mask")).alias("shared")
    coarse = codes.withColumn("mask", F.explode(F.lit(masks))).select("*", shared)
    crowded = coarse.groupBy("mask", "shared").agg(F.count("*").alias("size")).where(F.col("size") > crowd)
    split = coarse.join(crowded, ["mask", "shared"], "left")
    masks = F.when(F.col("size").isNull(), F.array("mask")).otherwise(finer[F.col("mask")])
    return split.select("code", "node", F.explode(masks).alias("mask")).select("*", shared)


def link_fingerprints(codes: DataFrame, distance: int, crowd: int = 50_000) -> DataFrame:
    """Links that connect all codes within `distance` bits, directly or through others.

    `codes` has distinct `code` values with a `node` number each; returns
    `a` and `b`. A task reads its groups one after the other, each in Gray
    order, and searches many of them at a time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], False
        batches = iter(batches)
        while not last:
            batch = next(batches, None)
            last = batch is None
            held += [] if last else [batch]
            if not held or sum(one.num_rows for one in held) < GROUP_ROWS and not last:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            mask, shared, codes, nodes = (table[name].to_numpy() for name in ("mask", "shared", "code", "node"))
            start = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])))
            end = len(nodes) if last else start[-1]  # the last group may go on
            size = np.diff(np.append(start[start < end], end))
            held = table.slice(end).to_batches()
            a, b = linked_rows(start[start < end], size, codes[:end].view("u8"), distance).links(nodes[:end])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    grouped = with_shared_bits(codes, distance, crowd).withColumn("rank", gray_rank(F.col("code")))
    ordered = grouped.repartition("mask", "shared").sortWithinPartitions("mask", "shared", "rank")
    return ordered.select("mask", "shared", "code", "node").mapInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Return `key`, `fingerprint` (long) and `component_id` of every row.

    Rows whose fingerprints differ in at most `distance` bits are linked; the
    component id is the smallest key that links reach. Keys must be whole
    numbers and not null. Texts without words, null ones too, have
    fingerprint zero and are linked like any other. Repeated rows stay, other
    columns are left out, and an empty table gives no rows.
    """
    prints = staged(fingerprints(documents, key, text, shingle_words).withColumnRenamed(key, "key"), "fingerprints")
    codes = staged(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("key").alias("node")), "codes")
    labels = connected_components(link_fingerprints(codes, distance))
    named = codes.join(labels, "node", "left").select(F.col("code").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
