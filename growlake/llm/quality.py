"""Graded text quality by ordinal cumulative-link regression.

One set of weights over hashed text features gives each document a score;
ordered thresholds cut the score into grades: P(grade > k) = s(score - t_k),
with s the logistic function. That yields an expected grade, and the
probability of reaching a grade, for selection.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_SLOTS, SHAPE_SLOTS = 1 << 18, 1 << 12
#: Letters at the start of a word that make a feature of their own, for inflected words.
STEM_LETTERS = 4
#: The last slots hold the shares of repeated words and of distinct features.
SLOTS = WORD_SLOTS + SHAPE_SLOTS + 2
#: Weight of a feature that is a share of all words, against 1 for a word's presence.
SHARE_WEIGHT = 30.0


class WordSlots(dict):
    """Packed slots of a token: its letters without case, their beginning, and its shape."""

    LETTERS, CAPITALS = re.compile(r"[^\W\d_]+"), re.compile(r"[^\W\d_a-zß-öø-ÿ]+")

    def __missing__(self, token: str) -> bytes:
        if len(self) >= 300_000:
            self.clear()
        word = "".join(self.LETTERS.findall(token)).lower()
        shape = self.LETTERS.sub("a", self.CAPITALS.sub("A", token) if token.isupper() else token.lower())
        shape = "A" + shape if token.isupper() and len(word) > 1 else shape
        slots = zlib.crc32(word.encode()) % WORD_SLOTS, zlib.crc32(b"stem " + word[:STEM_LETTERS].encode()) % WORD_SLOTS, WORD_SLOTS + zlib.crc32(shape.encode()) % SHAPE_SLOTS
        packed = self[token] = np.array(slots, "<i4").tobytes()
        return packed


_slots = WordSlots()


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a whole text; none for a text without words."""
    tokens = (text or "").split()
    if not tokens:
        return np.zeros(0, "i4"), np.zeros(0, "f4")
    slots = np.frombuffer(b"".join(map(_slots.__getitem__, tokens)), "<i4").reshape(-1, 3)
    words = np.unique(slots[:, :2])
    shapes, counts = np.unique(slots[:, 2], return_counts=True)
    repeated = np.mean(slots[1:, 0] == slots[:-1, 0]) if len(tokens) > 1 else 0.0
    shares = np.concatenate([np.sqrt(counts / len(tokens)), [repeated, len(words) / len(tokens) / 2]]) * SHARE_WEIGHT
    return np.concatenate([words, shapes, [SLOTS - 2, SLOTS - 1]]), np.concatenate([np.ones(len(words)), shares])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade > k) for every grade k but the highest."""
        slots, values = text_features(text)
        return logistic(self.weights[slots] @ values - self.thresholds)


def fit_grades(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, passes: int = 20, least_documents: int = 20) -> GradeModel:
    """Fit the model by adaptive gradient steps on small batches.

    Words seen in fewer than `least_documents` texts get no weight.
    """
    levels = int(grades.max(initial=0)) + 1
    seen = np.bincount(np.concatenate([slots for slots, _ in features] or [np.zeros(0, "i4")]), minlength=SLOTS)
    common = [(slots[kept], values[kept]) for slots, values in features for kept in [seen[slots] >= least_documents]]
    weights, thresholds = np.zeros(SLOTS), np.linspace(-1, 1, levels - 1) if levels > 2 else np.zeros(levels - 1)
    squares, threshold_squares = np.full(SLOTS, 1e-6), np.full(levels - 1, 1e-6)
    chance = np.random.default_rng(7)
    for _ in range(passes):
        order = chance.permutation(len(common))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            slots = np.concatenate([common[i][0] for i in batch] or [np.zeros(0, "i4")])
            values = np.concatenate([common[i][1] for i in batch] or [np.zeros(0)])
            row = np.repeat(np.arange(len(batch)), [len(common[i][0]) for i in batch])
            score = np.bincount(row, weights[slots] * values, len(batch))
            cuts = np.hstack([np.zeros((len(batch), 1)), logistic(thresholds - score[:, None]), np.ones((len(batch), 1))])
            at, grade = np.arange(len(batch)), grades[batch]
            below, upto = cuts[at, grade], cuts[at, grade + 1]
            chosen, inverse = np.unique(slots, return_inverse=True)
            step = np.bincount(inverse, ((below + upto - 1)[row]) * values, len(chosen)) / max(1, len(batch)) - 5e-4 * weights[chosen]
            squares[chosen] += step**2
            weights[chosen] += 0.3 * step / np.sqrt(squares[chosen])
            share = np.maximum(upto - below, 1e-9)
            pull = np.bincount(grade, upto * (1 - upto) / share, levels)[:-1] - np.bincount(grade, below * (1 - below) / share, levels)[1:]
            threshold_squares += (pull / max(1, len(batch))) ** 2
            thresholds = np.maximum.accumulate(thresholds + 0.1 * pull / max(1, len(batch)) / np.sqrt(threshold_squares))
    return GradeModel(weights.astype("f4"), thresholds)


def train_grades(documents: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 16000) -> GradeModel:
    """Fit on at most `sample` rated documents, chosen by a hash of their keys.

    `ratings` has `key` and `grade`, a whole number from 0; rows where either
    is null are left out. One task fits the model, whose size is fixed.
    Without ratings the model gives every text the same grade.
    """
    rated = ratings.select(F.col(key).alias("rated"), F.col("grade").cast("int").alias("grade")).dropna()
    rated = rated.groupBy("rated").agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("rated"), "rated").limit(sample)
    texts = documents.select(F.col(key).alias("rated"), F.col(text).cast("string").alias("text"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(one) for one in batch["text"]]
            slots, values = [a.astype("<i4").tobytes() for a, _ in found], [b.astype("<f4").tobytes() for _, b in found]
            yield pd.DataFrame({"part": 0, "rated": batch["rated"], "grade": batch["grade"], "slots": slots, "weights": values})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rated")
        features = [(np.frombuffer(a, "<i4"), np.frombuffer(b, "<f4")) for a, b in zip(rows["slots"], rows["weights"])]
        model = fit_grades(features, rows["grade"].to_numpy("i8"))
        return pd.DataFrame({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    # The rated sample is bounded by its size, so it can go to every task.
    features = texts.join(F.broadcast(rated), "rated").mapInPandas(digest, f"part int, rated {texts.schema['rated'].dataType.simpleString()}, grade int, slots binary, weights binary")
    fitted = features.groupBy("part").applyInPandas(fit, "weights binary, thresholds binary").first()
    if fitted is None:
        return GradeModel(np.zeros(SLOTS, "f4"), np.zeros(1))
    return GradeModel(np.frombuffer(fitted[0], "f4"), np.frombuffer(fitted[1], "f8"))


def graded(text: Column, model: GradeModel) -> Column:
    """`expected_grade` and `top_probability` of a text column, as a struct.

    Null and empty texts are scored as texts without words.
    """

    @F.pandas_udf("expected_grade double, top_probability double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = np.array([model.tails(one) for one in batch]).reshape(len(batch), -1)
            yield pd.DataFrame({"expected_grade": tails.sum(1), "top_probability": tails[:, -1] if tails.size else np.ones(len(batch))})

    return score.asNondeterministic()(text.cast("string"))  # so that Spark scores each text once


def site_ratings(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_grades(documents, site_ratings(spark.read.parquet(f"{folder}/labels.parquet")))
    found = documents.select("doc_id", graded(F.col("text"), model).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found.top_probability") >= 0.5).alias("kept"))
