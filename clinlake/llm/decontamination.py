"""Benchmark passages in training texts, found with an FM-index of each shard.

A shard is a slice of whole documents. Its index holds the Burrows-Wheeler transform
of the shard's words in a wavelet matrix. All test phrases are searched backwards at
once, places are located through sampled suffix positions, and overlapping places
merge into spans. Words that no phrase has cannot lie in a match: they part the
shard into runs, and runs shorter than the shortest phrase are left out.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.batches import append_columns, plain_words, texts

WINDOW = 10
#: Every so many words of a run, and at its start, the position of the suffix is kept.
SAMPLE = 8
#: UTF-8 bytes of test texts that tasks hold at once; larger benchmarks take more passes.
PASS_BYTES = 64 << 20

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
RESULTS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
                        T.StructField("items", T.ArrayType(T.StringType()))])
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class Phrases:
    """Distinct windows of the test items as rows of word numbers (from 1, filled with 0 on the left)."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        of: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                of.setdefault(tuple(words[at : at + window]), set()).add(item)
        self.items = [sorted(x) for x in of.values()]
        self.lengths = np.array([len(x) for x in of], np.int64)
        self.rows = np.zeros((len(of), window), np.int64)
        for row, words in zip(self.rows, of, strict=True):
            row[window - len(words) :] = words


class WaveletMatrix:
    """How often a symbol stands before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = symbols >> shift & 1
            ones = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(bit, out=ones[1:])
            self.levels.append((shift, ones, len(symbols) - ones[-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class ShardIndex:
    """FM-index of runs of word numbers; 0 ends each run."""

    def __init__(self, text: np.ndarray):
        self.text, n = text, len(text)
        order, self.runs = suffix_order(text), int((text == 0).sum())
        self.last = text[order - 1]  # the transform: the word before each suffix
        bits = max(1, int(text.max()).bit_length())
        self.matrix = WaveletMatrix(self.last, bits)
        # how many suffixes start with a lesser word, for every word number that the matrix can tell apart
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << bits))])
        begins = np.concatenate([[0], np.flatnonzero(text == 0)[:-1] + 1])
        within = np.arange(n) - np.repeat(begins, np.diff([*begins, n]))
        self.kept = (within % SAMPLE == 0)[order]
        self.position = np.where(self.kept, order, -1)

    def find(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every place where a phrase stands."""
        count, window = phrases.rows.shape
        low, high = np.zeros(count, np.int64), np.full(count, len(self.text), np.int64)
        for at in range(window - 1, -1, -1):
            live = np.flatnonzero((phrases.rows[:, at] > 0) & (high > low))
            word = phrases.rows[live, at]
            known = word < len(self.first) - 1
            low[live[~known]] = high[live[~known]] = 0
            live, word = live[known], word[known]
            low[live] = self.first[word] + self.matrix.rank(word, low[live])
            high[live] = self.first[word] + self.matrix.rank(word, high[live])
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(count), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of suffixes: steps back through the text until one is kept."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(left := np.flatnonzero(~self.kept[row])):
            word = self.last[row[left]]
            row[left] = self.first[word] + self.matrix.rank(word, row[left])
            steps[left] += 1
        return self.position[row] + steps


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; the ends of runs differ, the earlier is less."""
    n, ends = len(text), text == 0
    key = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()))
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    sorted_key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]))
    length = 1
    while True:
        sizes = np.diff([*starts, n])
        rank[order] = np.repeat(starts, sizes)  # a group's rank is the place of its first
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            return order
        places = np.flatnonzero(tied)
        suffixes = order[places]
        after = rank[np.minimum(suffixes + length, n - 1)]
        group = rank[suffixes]
        again = np.lexsort((after, group))
        order[places] = suffixes[again]
        group, after = group[again], after[again]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        starts = np.union1d(starts, places[new])
        length *= 2


def _runs(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of known words that may hold a phrase, each ended by 0, and each place's position in ``words``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words > 0, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    long = end - start >= shortest
    start, sizes = start[long], end[long] - start[long] + 1
    origin = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(start, sizes)
    return words[origin], origin


def match_shard(shard: list[bytes], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """(words, merged spans of word positions, items found) for each text."""
    numbers = []
    for text in shard:
        words = plain_words(text)
        numbers.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))  # texts never share a run
    out = [(len(x), [], set()) for x in numbers[::2]]
    if not len(phrases.rows):
        return out
    starts = np.cumsum([0, *(len(x) for x in numbers)])[:-1:2]
    text, origin = _runs(np.concatenate(numbers), int(phrases.lengths.min()))
    if not len(text):
        return out
    phrase, place = ShardIndex(text).find(phrases)
    place = origin[place]
    doc = np.searchsorted(starts, place, side="right") - 1
    cover = np.zeros(starts[-1] + out[-1][0] + 2, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + phrases.lengths[phrase], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0]).astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        at = np.searchsorted(starts, start, side="right") - 1
        out[at][1].append((int(start - starts[at]), int(end - starts[at])))
    for at, found in np.unique(np.stack([doc, phrase], axis=1), axis=0):
        out[at][2].update(phrases.items[found])
    return out


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` plus n_words, ``spans`` of words that repeat a benchmark passage, and ``items``, the ids of the tests.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. ``benchmark`` has item_id and text; its null texts and items without
    words match nothing, null ids count as "". Null texts of ``docs`` have no
    words. Tasks hold the items of one pass, ``pass_bytes`` of text at most
    unless one item is longer.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-2 * total // pass_bytes) if total > pass_bytes else 1
    out = docs.drop(*RESULTS.names)
    for number in range(passes):
        part = items if passes == 1 else items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        block = docs.sparkSession.sparkContext.broadcast([(r.item, r.text.encode()) for r in part.collect()])  # pass_bytes
        out = _one_pass(out, text, window, block, number > 0)
    return out


def _one_pass(docs: DataFrame, text: str, window: int, block, further: bool) -> DataFrame:
    made: list[Phrases] = []

    def compute(batch):
        if not made:
            made.append(Phrases(block.value, window))
        found = match_shard(texts(batch, text), made[0])
        if further:
            found = [(n, merged([*spans, *((s["start"], s["end"]) for s in old)]), {*items, *names}) for (n, spans, items), old, names
                     in zip(found, batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found], span),
                pa.array([sorted(items) for _, _, items in found], pa.list_(pa.string()))]

    return append_columns(docs, text, RESULTS, compute)


def cut(text: str | None, spans) -> str | None:
    """The text without the words of ``spans`` and what stands between them."""
    if text is None or spans is None or not len(spans):
        return text
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw)]
    out, at = [], 0
    for span in spans:
        out.append(raw[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*out, raw[at:]]).decode()


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with benchmark passages cut out; other texts and columns stay as they are, n_chars follows the text."""
    found = find_passages(docs, benchmark, text)

    @F.pandas_udf("string")
    def shortened(column, spans):
        return column.combine(spans, cut)

    hit = found.withColumn(text, F.when(F.size("spans") > 0, shortened(text, "spans")).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        hit = hit.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return hit.select(docs.columns)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those that repeat benchmark passages, and which items these come from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return find_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
