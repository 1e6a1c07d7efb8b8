"""Stretches of text that repeat a word sequence over and over.

Every block of words whose length is a power of two asks where it occurs
next, in the window right behind it. A suffix array puts all occurrences of
a block side by side, and a wavelet tree over that array finds the next one
among them. Inside a run, a block at least as long as the period meets itself
again exactly one period later: its occurrences are a progression whose step
is the period. The run is then extended both ways as far as the step holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growlake.llm.encoding import text_slices

#: Words of a run at least, and times that its period fits into it.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Power of two of the shortest blocks. Blocks start at every half of their
#: length, so that each run of the size above holds one with its next occurrence.
SHORTEST = 2


def block_ranks(words: np.ndarray, document: np.ndarray) -> list[np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... words at each place, until no two are equal.

    Equal blocks of one document have equal ranks: the place of the first of
    them among all sorted suffixes. Blocks end with their document, and the
    last array orders all suffixes.
    """
    rows = len(words)
    key = document * rows + words
    rank, busy, old, span = np.zeros(rows, "i4"), np.arange(rows), np.zeros(rows, "i8"), 1
    levels = []
    while len(busy):
        order = np.argsort(key, kind="stable")
        busy, key, old = busy[order], key[order], old[order]
        place = np.arange(len(busy))
        changed = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(changed, place, 0))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        rank = rank.copy()
        rank[busy] = old + first - group
        levels.append(rank)
        busy = busy[~(changed & np.append(changed[1:], True))]
        after = np.minimum(busy + span, rows - 1)
        inside = (busy + span < rows) & (document[after] == document[busy])
        old = rank[busy].astype("i8")
        key = old * (rows + 1) + np.where(inside, rank[after] + 1, 0)
        span *= 2
    return levels


class WaveletTree:
    """Finds successors among the values at any range of places."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range((int(values.max()) + 1).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """The smallest value above `than` at the places `low` to `high` (exclusive), or -1."""
        start, end, smaller = low, high, np.zeros(len(low), "i8")
        for bit, zeros in self.levels:
            one, left, right = (than + 1) >> bit & 1 == 1, zeros[start], zeros[end]
            smaller += np.where(one, right - left, 0)
            start, end = np.where(one, zeros[-1] + start - left, left), np.where(one, zeros[-1] + end - right, right)
        found, start, end, nth, value = smaller < high - low, low, high, smaller, np.zeros(len(low), "i8")
        for bit, zeros in self.levels:
            left, right = zeros[start], zeros[end]
            one = nth >= right - left
            nth = nth - np.where(one, right - left, 0)
            value |= one.astype("i8") << bit
            start, end = np.where(one, zeros[-1] + start - left, left), np.where(one, zeros[-1] + end - right, right)
        return np.where(found, value, -1)


def candidate_periods(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks that occur again within their own length, and the distances."""
    rows = len(levels[0])
    sizes = np.bincount(levels[SHORTEST], minlength=rows)
    order = np.empty(rows, "i8")
    order[levels[-1]] = np.arange(rows)
    repeated = sizes[levels[SHORTEST][order]] > 1
    tree, before = WaveletTree(order[repeated]), np.append(0, np.cumsum(repeated))
    places, periods = [], []
    for power, ranks in enumerate(levels[SHORTEST:-1], SHORTEST):
        place = np.arange(0, rows, 1 << power - 1)
        first, size = ranks[place].astype("i8"), np.bincount(ranks, minlength=rows)[ranks[place]]
        place, first, size = place[size > 1], first[size > 1], size[size > 1]
        distance = tree.successor(before[first], before[first + size], place) - place
        near = (distance > 0) & (distance <= 1 << power)
        places.append(place[near])
        periods.append(distance[near])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and then period.

    `words` holds a number for each word and `document`, in ascending order,
    that of the text it belongs to; runs never cross texts.
    """
    levels = block_ranks(words, document)
    none = np.zeros(0, "i8")
    if len(levels) <= SHORTEST + 1:
        return none, none, none
    place, period = candidate_periods(levels)
    forward, back = np.zeros(len(place), "i8"), np.zeros(len(place), "i8")
    for power in reversed(range(len(levels) - 1)):
        ranks, span = levels[power], 1 << power
        ahead = np.minimum(place + period + forward, len(words) - 1)
        inside = place + period + forward < len(words)
        forward += np.where(inside & (ranks[place + forward] == ranks[ahead]), span, 0)
        behind = place - back - span
        back += np.where((behind >= 0) & (ranks[np.maximum(behind, 0)] == ranks[np.maximum(behind, 0) + period]), span, 0)
    start, end = place - back, place + period + forward
    long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    return tuple(np.unique(np.stack([start[long], period[long], end[long]]), axis=1)[[0, 2, 1]])


def periodic_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return `key`, `runs` and `collapsed` of every row.

    Words are what ASCII white space separates, numbered from 0. A run is a
    longest stretch of words in which those a period apart are equal, of at
    least six words and four periods; `runs` is an array of (`start`,
    `length`, `period`) with each run's smallest period, by start and then
    period. `collapsed` is the text without the words that a run repeats
    after its first period, joined by single blanks. Null and empty texts
    have no runs and collapse to an empty text. Repeated rows and null keys
    stay, other columns are left out, and every text is searched whole.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                words = [one.encode().split() for one in texts]
                flat = [word for one in words for word in one]
                ends = np.cumsum([len(one) for one in words])
                starts = ends - [len(one) for one in words]
                document = np.repeat(np.arange(len(words)), ends - starts)
                numbers: dict[bytes, int] = {}
                codes = np.fromiter(map(numbers.setdefault, flat, count()), "i8", len(flat))
                start, end, period = find_runs(codes, document)

                depth = np.zeros(len(flat) + 1, "i8")
                np.add.at(depth, start + period, 1)
                np.add.at(depth, end, -1)
                dropped = np.cumsum(depth) > 0
                for one in np.unique(document[start]):
                    held = ~dropped[starts[one] : ends[one]]
                    words[one] = [word for word, stays in zip(words[one], held.tolist()) if stays]

                home = document[start]
                columns = [start - starts[home], end - start, period]
                runs = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["start", "length", "period"])
                offsets = np.searchsorted(home, np.arange(len(words) + 1)).astype("i4")
                collapsed = pa.array([b" ".join(one) for one in words], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(offsets, runs), collapsed],
                    ["key", "runs", "collapsed"],
                )

    columns = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = columns.schema["key"].dataType.simpleString()
    found = columns.mapInArrow(search, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("key", key)


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first, then the shortest period."""
    order = F.transform(runs, lambda run: F.struct((run.length / run.period).alias("repeats"), (-run.start).alias("back"), (-run.period).alias("short"), run.alias("run")))
    return F.array_max(order).run
