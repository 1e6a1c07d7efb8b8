"""Draws that favour texts like a target set, against a plain ranking of all rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from growlake.llm.resampling import draw_like_target, nth_largest

BUCKETS = 500


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda one: one[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


@pytest.fixture(scope="module")
def corpus(spark):
    plain, wanted = ["river", "Stone", "été", "wind2"], ["proof", "lemma", "Axiom", "set"]
    rows = [(i, " ".join((wanted if i % 7 == 0 else plain)[(i * j + j // 3) % 4] for j in range(i % 11)), "clash", i) for i in range(400)]
    rows += [(500, None, "", 0), (501, "", "", 0), (502, "-- !!", "", 0), (503, "proof " * 20_000, "", 0), (14, rows[14][1], "", 0), (14, rows[14][1], "", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank int")


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_ranking_of_all_rows(spark, corpus, longest):
    target = spark.createDataFrame([("Proof: lemma, set. Axiom!",), (None,), ("set proof",)], "text string")
    rows = {row.doc_id: features(row.text, longest) for row in corpus.collect()}
    copies = Counter(row.doc_id for row in corpus.collect())
    held = Counter(bucket for key, (_, found) in rows.items() for bucket in found * copies[key])
    aim = Counter(bucket for row in target.collect() for bucket in features(row.text, longest)[1])
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (held.total() + BUCKETS) / ((held[b] + 1) * (aim.total() + BUCKETS)))) for b in range(BUCKETS)]
    scores = {}
    for key, (_, found) in rows.items():
        chance = (int(hashlib.sha256(f"5:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        scores[key] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))))
    order = sorted((-scores[key][2], key) for key, (words, _) in rows.items() if words >= 3 for _ in range(copies[key]))
    drawn = [key for _, key in order[: 20 * len(order) // 100]]

    found = draw_like_target(corpus, target, percent=20, seed=5, min_words=3, buckets=BUCKETS, longest=longest).collect()
    assert Counter(row.doc_id for row in found) == copies
    assert all((row.n_features, row.weight, row.score) == scores[row.doc_id] for row in found)
    assert [key for _, key in sorted((row.rank, row.doc_id) for row in found if row.rank)] == drawn
    assert sorted(row.rank for row in found if row.rank) == list(range(1, len(drawn) + 1))


def test_brackets_find_every_rank_among_ties(spark):
    values = spark.range(2000).select((F.floor(F.sqrt("id") / 3) * 10).alias("value"))
    ordered = sorted((row.value for row in values.collect()), reverse=True)
    assert all(nth_largest(values, "value", n) == ordered[n - 1] for n in (1, 2, 700, 1999, 2000))


def test_nothing_to_draw(spark, corpus):
    empty = corpus.where("doc_id < 0")
    assert draw_like_target(empty, corpus).count() == 0
    found = draw_like_target(corpus, empty, min_words=1_000_000)
    assert found.count() == corpus.count() and found.where("rank is not null").count() == 0
