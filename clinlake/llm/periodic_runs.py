"""Runs: stretches of words that repeat with a fixed period, such as looping boilerplate or stuck generators.

A run of period p is a pair of equal word sequences at distance p that can be made longer
on neither side: a maximal pair. All of them come from the tree of intervals of the
suffix array whose suffixes share their first words, walked from its leaves up. Each
interval lists where its wording stands, each place in the class of the word to its left.
Two places of different classes whose wordings part ways right here are a maximal pair,
and if their distance is small enough against the length that they share, it is a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.batches import append_columns, texts

#: A run is at least this many words long, and this many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that every maximal pair of a run shares: the least length, one period less.
SHARED = min(max(LEAST_WORDS, LEAST_PERIODS * p) - p for p in range(1, LEAST_WORDS + 1))
#: Text bytes searched at once.
SLICE = 2 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def may_repeat(words: np.ndarray, text: np.ndarray, texts_here: int) -> np.ndarray:
    """Texts in which a few words return so soon, and so many words in a row do so, that there may be a run.

    Every run passes: it starts with a stretch of words all of which return within its period.
    """
    size = len(words) - SHARED + 1
    if size < 1:
        return np.zeros(texts_here, bool)
    key = text[:size].astype(np.uint64)
    for k in range(SHARED):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[k : k + size].astype(np.uint64) + np.uint64(1)
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    distance = np.zeros(size + 1, np.int64)
    distance[order[same]] = order[same + 1] - order[same]
    ends = np.flatnonzero(distance == 0)  # of stretches in which every place returns
    at = np.flatnonzero(distance)
    begin = np.append(-1, ends)[np.searchsorted(ends, at)]
    stretch = ends[np.searchsorted(ends, at)] - begin - 1
    near = (LEAST_PERIODS - 1) * distance[at] <= stretch + SHARED - 1
    return np.bincount(text[at[near]], minlength=texts_here) > 0


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, and how many words each shares with the one before."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int32)
    levels, width = [rank], 1
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[: n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int32)
        rank[order] = np.append(0, np.cumsum(key[order[1:]] != key[order[:-1]]))
        if rank[order[-1]] == n - 1:
            break
        levels.append(rank)
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for power in range(len(levels) - 1, -1, -1):  # equal ranks: the next 2 ** power words are the same
        level = np.append(levels[power], -1)
        open_ = np.flatnonzero((left < n) & (right < n))
        same = open_[level[left[open_]] == level[right[open_]]]
        same = same[np.maximum(left[same], right[same]) + (1 << power) <= n]
        for values in (left, right, shared):
            values[same] += 1 << power
    return order, np.append(0, shared)


class Intervals:
    """Maximal pairs of one text, found while its intervals close."""

    def __init__(self, before: list[int]):
        self.before = before  # the class of each place: the word to its left
        self.runs: dict[tuple[int, int], int] = {}

    def pair(self, first: int, second: int, shared: int) -> None:
        """Two places that part ways after ``shared`` words."""
        period = second - first
        if ((LEAST_PERIODS - 1) * period <= shared and shared + period >= LEAST_WORDS
                and self.before[first] != self.before[second]):
            run = (first, second + shared)
            # multiples of the period give the same stretch
            self.runs[run] = min(period, self.runs.get(run, period))

    def close(self, shared: int, parts: list[list[int]]) -> list[int]:
        """The places of an interval, in order, from those of its parts; places next to each other are paired.

        The nearest place is enough: within a run's period there is none between its two.
        """
        parts.sort(key=len)
        places, added = parts[-1], {place: i for i, part in enumerate(parts[:-1]) for place in part}
        if len(added) * 8 < len(places):
            for place in added:
                insort(places, place)
        else:
            places = sorted([*places, *added])
        for place, part in added.items():
            at = bisect_left(places, place)
            if at and places[at - 1] not in added:
                self.pair(places[at - 1], place, shared)
            if at + 1 < len(places) and added.get(places[at + 1]) != part:
                self.pair(place, places[at + 1], shared)
        return places

    def walk(self, order: list[int], shared: list[int]) -> None:
        """Closes all intervals of neighbouring suffixes that share ``SHARED`` words or more, the longest wording first."""
        open_: list[tuple[int, list[list[int]]]] = []
        part = [order[0]]
        for place, length in zip([*order[1:], -1], [*shared[1:], 0], strict=True):
            while open_ and open_[-1][0] > length:
                depth, parts = open_.pop()
                part = self.close(depth, [*parts, part])
            if length >= SHARED:
                if open_ and open_[-1][0] == length:
                    open_[-1][1].append(part)
                else:
                    open_.append((length, [part]))
            part = [place]


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run in a sequence of word numbers, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    order, shared = suffix_order(words)
    inside = shared >= SHARED
    inside |= np.append(inside[1:], False)
    found = Intervals([-1, *words[:-1].tolist()])
    if inside.any():
        found.walk(order[inside].tolist(), shared[inside].tolist())
    return sorted((start, end - start, period) for (start, end), period in found.runs.items())


def kept_words(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words are left when each run keeps its first period only."""
    change = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def find_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` plus ``runs``, in words counted from 0, and ``collapsed``, the text's words with one period of each run left.

    Words are what ASCII white space divides, and stand one space apart in
    ``collapsed``. A null or empty text has no runs and an empty ``collapsed``.
    Rows are searched on their own, so equal texts get equal results. Columns
    of ``df`` with these names are replaced.
    """
    result = T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def compute(batch):
        split = [t.split() for t in texts(batch, text)]
        ends = np.cumsum([len(words) for words in split])
        ids = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
        check = may_repeat(ids, np.repeat(np.arange(len(split)), np.diff(np.append(0, ends))), len(split))
        runs, collapsed = [], []
        for words, end, periodic in zip(split, ends.tolist(), check.tolist(), strict=True):
            found = runs_of(ids[end - len(words) : end]) if periodic else []
            if found:
                words = [words[i] for i in np.flatnonzero(kept_words(len(words), found)).tolist()]
            runs.append([{"start": a, "length": b, "period": c} for a, b, c in found])
            collapsed.append(b" ".join(words))
        return [pa.array(runs, _ARROW), pa.array(collapsed, pa.binary()).cast(pa.string())]

    return append_columns(df, text, result, compute, SLICE)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most repetitions, and digests of all runs and of the collapsed text."""
    def better(best, run):
        gain = run.length * best.period - best.length * run.period  # compares length / period without rounding
        return F.when(best.isNull() | (gain > 0), run).otherwise(best)  # runs come by start, then period

    best = F.reduce("runs", F.lit(None).cast(RUNS.elementType), better)
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","),
                                                   r.period.cast("string"), F.lit("\n")))
    return find_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
