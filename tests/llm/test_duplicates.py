"""Near-duplicate operators against brute force, on made-up rows."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from growlake.llm import embedding_dedup, nearest, repeats, simhash
from growlake.llm.components import connected_components
from growlake.llm.forest import Forest


def words(seed, count):
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 8))) for _ in range(count))


def grouped(rows, linked):
    """Smallest reachable key of each row under a pairwise test."""
    keys, root = sorted(rows), {}
    for key in keys:
        root[key] = key
    for a in keys:
        for b in keys:
            if a < b and root[a] != root[b] and linked(rows[a], rows[b]):
                high, low = max(root[a], root[b]), min(root[a], root[b])
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7), (200, 200), (3, 2)], "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    long = words(1, 3000)
    texts = [None, "", "\n", "One", "one", "two words", long, long.upper(), long + " end", "x " + long, "é É\x85a b c"] + [words(i, 30) for i in range(30)]
    rows = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id int, text string, fingerprint int")

    def fingerprint(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(one.encode(), 42) for one in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0

    prints = {i: fingerprint(text) for i, text in enumerate(texts)}
    found = simhash.near_duplicates(rows).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in found} == prints
    assert {row.doc_id: row.component_id for row in found} == grouped(prints, lambda a, b: (a ^ b).bit_count() <= 2)


def test_gray_index_finds_all_near_codes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 150)
    chance = np.random.default_rng(3)
    codes = chance.integers(0, 1 << 62, 400)
    codes = np.unique(np.concatenate([codes, codes ^ 1, codes ^ (1 << 61), codes[:1] ^ chance.integers(0, 256, 300)]))
    table = spark.createDataFrame([(int(code), i) for i, code in enumerate(codes)], "code long, node long").repartition(3)
    found = {row.node: row.component for row in connected_components(simhash.link_fingerprints(table, 2, crowd=60)).collect()}
    forest = Forest(len(codes))
    for i, code in enumerate(codes):
        near = np.flatnonzero(np.bitwise_count(codes ^ code) <= 2)
        forest.link(np.full(len(near), i), near)
    assert [found.get(i, i) for i in range(len(codes))] == forest.root.tolist()


def test_embedding_groups_equal_brute_force(spark):
    chance = np.random.default_rng(5)
    base = chance.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:20] + 0.05 * chance.standard_normal((20, 16)), 3 * base[:5], base[:3], base[0] + 0.02 * chance.standard_normal((50, 16))])
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), window=16, range_rows=64).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    wanted = {i: int(n) for i, n in enumerate(close.sum(1))} | {1000 + i: 0 for i in range(len(odd))}
    assert {row.vec_id: row.n_links for row in found} == wanted
    groups = grouped(dict(enumerate(range(len(units)))), lambda a, b: close[a, b]) | {1000 + i: 1000 + i for i in range(len(odd))}
    assert {row.vec_id: row.component_id for row in found} == groups and all(row.kept == (row.vec_id == row.component_id) for row in found)


def test_embedding_passes_go_on_until_links_run_out(spark):
    chance = np.random.default_rng(8)
    base = chance.standard_normal((1000, 32))
    vectors = np.concatenate([base, base + 0.3 * chance.standard_normal((1000, 32))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (units @ units.T >= 0.9).sum() - len(units)
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(table, window=8, range_rows=1000).agg(F.sum("n_links")).first()[0]
    assert 0.99 * wanted <= found <= wanted


def test_links_of_a_large_component_are_counted_two_blocks_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    vectors = np.random.default_rng(9).standard_normal((500, 3))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    grouped = spark.createDataFrame([(i, 0, 1 + i % 2, bytearray(one.tobytes())) for i, one in enumerate(units)], "node long, component long, copies long, packed binary")
    assert embedding_dedup.block_pairs(grouped).groupBy("component", "low", "high").count().agg(F.max("count")).first()[0] < 200
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    found = {row.node: row.links for row in embedding_dedup.count_links(grouped, 0.9).collect()}
    assert found == dict(enumerate((close @ (1 + np.arange(500) % 2)).tolist()))


def test_top_products_equal_brute_force(spark):
    chance = np.random.default_rng(6)
    vectors = np.round(chance.standard_normal((150, 4)), 1)  # coarse, so that scores tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(200, None), (210, [1.0, None, 0.0, 0.0]), (220, [float("nan")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole, wanted = np.floor(1024 * vectors).astype(int), set()
    for query in range(0, 150, 10):
        scores = whole @ whole[query]
        best = sorted((-scores[i], i) for i in range(150) if i != query)[:10]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(row) for row in nearest.top_products(table, F.col("vec_id") % 10 == 0, pivots=16).collect()} == wanted
    assert nearest.top_products(table.where("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    passage, chance = words(11, 40), random.Random(12)
    texts = [words(100 + i, 15)[: chance.randint(0, 90)] + passage[chance.randint(0, 9) :] + str(i) * 3 for i in range(60)]
    texts += ["a" * 1000, "ab" * 300, "a" * 150, None, "", "é" * 120, texts[0]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    seen, wanted = set(), {}
    for key, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            one = data[start : start + 100]
            gone[start : start + 100] |= one in seen
            seen.add(one)
        wanted[key] = (len(data), int(gone.sum()), len(repeats.runs(gone)[0]), np.frombuffer(data, "u1")[~gone].tobytes())
    for most in (10_000, 20):  # the second limit sends the common passage the other way
        monkeypatch.setattr(repeats, "MOST_STRETCHES", most)
        found = repeats.drop_repeats(rows).collect()
        assert {row[0]: (*row[1:4], bytes(row[4])) for row in found} == wanted


def test_rows_with_one_key_or_none_keep_their_text_once(spark):
    first, second, third = words(21, 60), words(22, 60), words(23, 60)
    rows = [(1, first), (1, first), (2, second), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = sorted([first, second, third])
    found = repeats.drop_repeats(docs).collect()
    assert len(found) == 5 and sorted(bytes(row.kept).decode() for row in found if row.kept) == wanted
    for stage in (corpus_pipeline.keep_new_lines, corpus_pipeline.keep_one_of_each, corpus_pipeline.keep_new_passages):
        found = stage(spark, docs, "").collect()
        assert sorted(row.text for row in found if row.text) == wanted
        assert {row.doc_id for row in found if row.text} == {None, 1, 2}
