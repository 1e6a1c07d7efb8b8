"""Removal of long byte strings that occur earlier in the corpus.

Equal strings of the searched length have the same smallest hash among the
short grams inside them, so every text is cut into stretches of string
starts that share this minimum, and only stretches with equal minima are
compared. Where whole stretches are equal, all but the first are repeats.
The rest are compared by a suffix array, sorted to the searched length, over
the stretches of some minima at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.llm.staging import staged
from growlake.operators.ordering import ranked_by_buckets

#: Bytes of the hashed grams; strings must be longer than this and 64 more.
GRAM = 24
#: Bytes of stretches whose suffixes one task sorts, about.
SORTED_BYTES = 1_000_000
#: Stretches of one minimum beyond which its strings are compared by digests across tasks.
MOST_STRETCHES = 10_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "u8")


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum, first start and number of starts of each stretch of `data`."""
    if len(data) < length:
        return np.zeros(0, "u8"), np.zeros(0, "i8"), np.zeros(0, "i8")
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    grams = len(data) - GRAM + 1
    hashed = eight[:grams] * MIX[0] + eight[8 : grams + 8] * MIX[1] + eight[16 : grams + 16] * MIX[2]
    hashed ^= hashed >> np.uint64(31)
    hashed *= MIX[3]
    hashed ^= hashed >> np.uint64(29)
    window, reach = length - GRAM + 1, 1
    while reach < window:
        step = min(reach, window - reach)
        hashed, reach = np.minimum(hashed[:-step], hashed[step:]), reach + step
    starts = np.concatenate([[0], np.flatnonzero(hashed[1:] != hashed[:-1]) + 1])
    return hashed[starts], starts, np.diff(starts, append=len(hashed))


def repeated_starts(parts: list[bytes], length: int) -> np.ndarray:
    """Whether the `length` bytes from each place of the joined parts occur before it.

    A suffix array by prefix doubling, which stops at `length` bytes. Strings
    that would run over the end of a part never count.
    """
    joined = b"".join(parts)
    text = np.ndarray(len(joined), "<u8", joined + bytes(8), strides=(1,))
    sizes = np.array([len(part) for part in parts])
    ends = np.repeat(np.cumsum(sizes), sizes)
    place = np.arange(len(text))
    rank, known = np.unique(text, return_inverse=True)[1], 8
    while known < length:
        step = min(known, length - known)
        pair = rank * len(text)
        pair[:-step] += rank[step:]
        order = np.argsort(pair, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank, known = np.empty_like(rank), known + step
        rank[order] = fresh
    order = order[(place + length <= ends)[order]]
    found = np.zeros(len(text), bool)
    found[order[1:]] = rank[order[1:]] == rank[order[:-1]]  # equal strings stand in the order of their places
    return found


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and size of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype("i1"), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def text_stretches(texts: DataFrame, length: int) -> DataFrame:
    """All stretches of the texts: `least`, `digest` of the bytes, `key`, `start`, `starts`, and `periodic` if it may repeat itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, rows = [], 0
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = value.as_py() or b""
                least, first, count = stretches(data, length)
                digests, periodic = [], []
                for a, n in zip(first.tolist(), count.tolist()):
                    digests.append(xxhash.xxh64_intdigest(data[a : a + n + length - 1]))
                    # A string that occurs twice in a stretch repeats the gram that ends its first one.
                    periodic.append(n > tail + 1 or data.find(data[a + tail : a + length], a + tail + 1, a + n + length - 1) >= 0)
                held.append((least.view("i8"), np.array(digests, "u8").view("i8"), np.full(len(first), key), first, count, np.array(periodic, bool)))
                rows += len(first)
                if rows > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
                    held, rows = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)

    tail = length - GRAM
    names = ["least", "digest", "key", "start", "starts", "periodic"]
    return texts.mapInArrow(cut, "least long, digest long, key long, start long, starts long, periodic boolean")


def compared(cut: DataFrame) -> DataFrame:
    """Stretches that repeat an earlier one (`again`), and those to compare with others of their minimum.

    Tasks read their stretches in order and hold one batch and one row of
    the batch before, however many stretches share a minimum.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, waiting = None, None  # minimum and digest of the last row; last new stretch, if not passed on yet
        for batch in batches:
            if not batch.num_rows:
                continue
            least, digest = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            again = np.concatenate([[before == (least[0], digest[0])], (least[1:] == least[:-1]) & (digest[1:] == digest[:-1])])
            new = np.flatnonzero(~again)
            chosen = np.flatnonzero(again)
            if len(new):
                same = least[new][1:] == least[new][:-1]
                follows = np.concatenate([[before is not None and before[0] == least[new[0]]], same])
                open_ones = follows | np.concatenate([same, [False]]) | np.asarray(batch.column(5))[new]
                chosen = np.sort(np.concatenate([chosen, new[open_ones]]))
                if waiting is not None and follows[0]:
                    yield waiting
                waiting = None if open_ones[-1] else batch.slice(new[-1], 1).append_column("again", pa.array([False]))
            yield batch.take(pa.array(chosen)).append_column("again", pa.array(again[chosen]))
            before = least[-1], digest[-1]

    ordered = cut.repartition("least").sortWithinPartitions("least", "digest", "key", "start")
    return ordered.mapInArrow(compare, "least long, digest long, key long, start long, starts long, periodic boolean, again boolean")


def mark_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Starts of strings that occur earlier, as `key`, `start` and `starts` (consecutive ones)."""
    found = staged(compared(text_stretches(texts, length)), "stretches")
    again, open_ones = found.where("again").select("key", "start", "starts"), found.where("not again")
    many = staged(open_ones.groupBy("least").agg(F.count("*").alias("stretches")).where(F.col("stretches") > MOST_STRETCHES), "common-minima")
    wanted = open_ones.join(many, "least", "left").select("key", F.struct("least", "start", "starts", F.col("stretches").isNotNull().alias("common")).alias("stretch"))
    wanted = wanted.groupBy("key").agg(F.collect_list("stretch").alias("wanted"))
    cut = texts.join(wanted, "key").select("key", F.explode("wanted").alias("w"), "data").select(
        "key", "w.*", F.expr(f"substring(data, int(w.start) + 1, int(w.starts) + {length - 1})").alias("data")
    )
    cut = staged(cut, "stretch-bytes")
    size = open_ones.agg(F.sum(F.col("starts") + length)).first()[0] or 0

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "start"])
        sizes = rows["data"].map(len).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        first, count = runs(repeated_starts(rows["data"].tolist(), length))
        row = np.searchsorted(offsets, first, side="right") - 1
        return pd.DataFrame({"key": rows["key"].to_numpy()[row], "start": rows["start"].to_numpy()[row] + first - offsets[row], "starts": count})

    groups = int(size // SORTED_BYTES) + 1
    parted = cut.where("not common").withColumn("part", F.pmod(F.xxhash64("least"), F.lit(groups))).repartition(groups, "part")
    sorted_ones = parted.groupBy("part").applyInPandas(sort, "key long, start long, starts long")

    strings = cut.where("common").select("key", F.explode(F.sequence(F.lit(0), F.col("starts").cast("int") - 1)).alias("i"), "start", "data")
    strings = strings.select("key", (F.col("start") + F.col("i")).alias("start"), F.md5(F.expr(f"substring(data, i + 1, {length})")).alias("digest"))
    firsts = strings.groupBy("digest").agg(F.min(F.struct("key", "start")).alias("first"))
    common = strings.join(firsts, "digest").where("key <> first.key or start <> first.start").select("key", "start", F.lit(1).cast("long").alias("starts"))
    return again.unionByName(sorted_ones).unionByName(common)


def numbered(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with a distinct whole number `_row` for each row, in the order of `key`, nulls first, then of `text`.

    Keys serve as they are where none is null or repeated.
    """
    whole = F.col(key).cast("long")
    odd = documents.groupBy(whole.alias("key")).agg(F.count("*").alias("n")).where("key is null or n > 1")
    if odd.isEmpty():
        return documents.withColumn("_row", whole)
    bucket = F.coalesce(F.shiftright(whole, 12), F.lit(-(1 << 62)))
    return staged(ranked_by_buckets(documents, [bucket], [whole, F.col(text)], "_row"), "numbered-rows")


def drop_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte that lies in a `length`-byte string which also starts earlier.

    Earlier means in a row of smaller key, or before in the same text. Rows
    with one key stand in the order of their texts, those without a key first;
    strings overlap freely, never cross texts, and are judged on the input.
    Returns `key`, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs)
    and `kept`, the remaining bytes. Null counts as an empty text. Keys must
    be whole numbers; other columns are left out. `length` must be
    at least 32.
    """
    data = F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b"")).alias("data")
    texts = numbered(documents, key, text).select(F.col("_row").alias("key"), data, F.col(key).cast("long").alias("name"))
    marks = staged(mark_repeats(texts, length).groupBy("key").agg(F.collect_list("start").alias("first"), F.collect_list("starts").alias("count")), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, first, count in zip(*batch.columns[1:]):
                data = data.as_py()
                depth = np.zeros(len(data) + 1, "i4")
                if first.is_valid:
                    starts = np.asarray(first.values)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + np.asarray(count.values) + length - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                rows.append((len(data), int(gone.sum()), len(runs(gone)[0]), np.frombuffer(data, "u1")[~gone].tobytes()))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int64(), pa.binary()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(marks, "key", "left").select("name", "data", "first", "count")
    return joined.mapInArrow(remove, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 100-byte strings."""
    found = drop_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
