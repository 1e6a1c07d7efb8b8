"""Runs of repeated words against a search of every period, on made-up texts."""

import numpy as np
import pytest

from growlake.llm.periodic import find_runs, periodic_runs, strongest_run


def every_run(words):
    """(start, length, period) of all runs, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            known = any(a <= start and end <= a + n and period % p == 0 for a, n, p in found)
            if end - start >= max(6, 4 * period) and not known:
                found.append((start, end - start, period))
            start = max(start + 1, end - period)
    return sorted(found)


def test_runs_equal_a_search_of_every_period():
    rng = np.random.default_rng(7)
    for _ in range(400):
        texts = []
        for size in rng.integers(0, 90, rng.integers(1, 5)).tolist():
            words = rng.integers(0, rng.integers(1, 4), size)
            if size and rng.random() < 0.7:
                start, period = int(rng.integers(0, size)), int(rng.integers(1, 20))
                words[start:] = np.resize(words[start : start + period], size - start)
            texts.append(words.tolist())
        flat = np.array([word for words in texts for word in words], "i8")
        document = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        start, end, period = find_runs(flat, document)
        first = np.searchsorted(document, document[start])
        found = list(zip(document[start].tolist(), (start - first).tolist(), (end - start).tolist(), period.tolist()))
        assert found == [(i, *run) for i, words in enumerate(texts) for run in every_run(words)]


@pytest.fixture(scope="module")
def documents(spark):
    texts = [None, "", " \n ", "one two three", "x y " * 5 + "z", "a a a a a", "a\ta\na a a a  ", "so " * 30_000, "x y " * 5 + "z", "é b c " * 4 + "w w w w w w"]
    return spark.createDataFrame([(i if i != 3 else None, text, "clash", 0) for i, text in enumerate(texts)], "doc_id long, text string, runs string, key int")


def test_texts_lose_their_repetitions(documents):
    found = {row.doc_id: (row.collapsed, [tuple(run) for run in row.runs]) for row in periodic_runs(documents).collect()}
    assert found == {
        0: ("", []), 1: ("", []), 2: ("", []), None: ("one two three", []), 5: ("a a a a a", []),
        4: ("x y z", [(0, 10, 2)]), 8: ("x y z", [(0, 10, 2)]), 6: ("a  ", [(0, 6, 1)]), 7: ("so", [(0, 30_000, 1)]),
        9: ("é b c w", [(0, 12, 3), (12, 6, 1)]),
    }


def test_strongest_run_repeats_most_and_comes_first(spark):
    runs = "array(named_struct('start', 9L, 'length', 8L, 'period', 2L), named_struct('start', 1L, 'length', 12L, 'period', 3L), named_struct('start', 1L, 'length', 4L, 'period', 1L))"
    table = spark.sql(f"select {runs} runs union all select array()")
    best = [row.best for row in table.select(strongest_run(table.runs).alias("best")).collect()]
    assert tuple(best[0]) == (1, 4, 1) and best[1] is None


def test_an_empty_table_has_no_runs(documents):
    assert periodic_runs(documents.where("doc_id < 0")).count() == 0
