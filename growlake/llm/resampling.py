"""Drawing the documents of a large corpus that look like a small target set.

Runs of words are hashed into buckets. A bucket that is more frequent in the
target than in the corpus has a positive gain, and a document's weight is the
sum of its gains. Random noise that depends on the document's key alone turns
the highest scores into a draw without replacement. Where the draw ends is
found without sorting the corpus: a quantile sketch brackets the last score,
exact counts outside confirm the bracket or widen it, and only the scores in
it are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.llm.encoding import text_slices
from growlake.llm.staging import staged
from growlake.operators.ordering import ranked_by_buckets

#: Bytes that are no part of a word become blanks, and A-Z lower case.
TO_WORDS = bytes(byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(TO_WORDS).split()


class Buckets(dict):
    """Bucket of each distinct feature; starts anew when it holds `limit` of them."""

    def __init__(self, buckets: int, limit: int = 500_000) -> None:
        self.buckets, self.limit = buckets, limit

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[feature] = zlib.crc32(feature) % self.buckets
        return found

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """Buckets of all runs of 1 to `longest` of the words, repeats included."""
        features = list(words)
        for size in range(2, longest + 1):
            features += map(b" ".join, zip(*(words[i:] for i in range(size))))
        return np.fromiter(map(self.__getitem__, features), "i8", len(features))


def bucket_counts(texts: DataFrame, text: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all rows fall into each bucket.

    Every task sends one row per bucket at most, and so does the sum of them
    to the driver.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = Buckets(buckets), np.zeros(buckets, "i8")
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                for one in part:
                    held += np.bincount(found.of(words_of(one), longest), minlength=buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    rows = texts.select(F.col(text).cast("string")).mapInArrow(tally, "bucket long, n long")
    counts = np.zeros(buckets, "i8")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus."""
    above, below = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * above / ((s + 1.0) * below) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], "i8")


def weighed(documents: DataFrame, gains: np.ndarray, key: str, text: str, longest: int) -> DataFrame:
    """Return `key`, `n_words`, `n_features` and `weight` of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(len(gains))
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                rows = []
                for one in texts:
                    words = words_of(one)
                    found = buckets.of(words, longest)
                    rows.append((len(words), len(found), int(gains[found].sum())))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *map(pa.array, zip(*rows))], names)

    names = ["key", "n_words", "n_features", "weight"]
    columns = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = columns.schema["key"].dataType.simpleString()
    return columns.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")


def nth_largest(rows: DataFrame, value: str, n: int, error: float = 0.001) -> int:
    """The `n`-th largest whole number in the column `value`, which must have that many.

    A sketch with a relative rank error of `error` gives a bracket. Counts of
    the rows above and inside tell whether the wanted one is in it; if not,
    the next bracket is four times as wide. Only its distinct values are
    sorted, one row each.
    """
    total = rows.count()
    while True:
        share = 1 - n / total
        ends = F.percentile_approx(value, [max(share - error, 0.0), min(share + error, 1.0)], round(2 / error) + 10)
        low, high = rows.agg(ends).first()[0]
        above, inside = rows.agg(F.count_if(F.col(value) > high), F.count_if(F.col(value).between(low, high))).first()
        if above < n <= above + inside:
            break
        error = min(4 * error, 1.0)
    counts = rows.where(F.col(value).between(low, high)).groupBy(value).agg(F.count("*").alias("rows"))
    reached = counts.withColumn("reached", F.sum("rows").over(Window.orderBy(F.desc(value))))
    return reached.where(F.col("reached") >= n - above).agg(F.max(value)).first()[0]


def draw_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    min_words: int = 20,
    buckets: int = 10_000,
    longest: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `key`, `n_features`, `weight`, `score` and `rank` of every row.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. `percent` of the rows with at least `min_words` words are drawn,
    those of the highest scores; `rank` numbers them from 1, ties by smaller
    key, and is null for the rest. Null and empty texts weigh nothing. Rows
    that repeat a key have equal scores if their texts are equal, and each
    counts. Null keys come last among ties. Other columns are left out. An
    empty corpus gives no rows; an empty target only evens out the draw.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets, longest), bucket_counts(target, text, buckets, longest))
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.col("key").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = staged(weighed(documents, gains, key, text, longest).withColumn("score", F.col("weight") + noise), "scores")

    names = [F.col("key").alias(key), "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    if not drawn:
        return scored.select(*names, undrawn)
    reaches = (F.col("n_words") >= min_words) & (F.col("score") >= nth_largest(eligible, "score", drawn))
    ranked = ranked_by_buckets(scored.where(reaches), [-F.col("score")], [F.desc("score"), F.asc_nulls_last("key")], "rank")
    ranked = ranked.select(*names, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(~reaches).select(*names, undrawn))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that looks most like the benchmark texts, ranked, among the rest."""
    documents, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_like_target(documents, target)
