"""Token counts, periodic runs and target sampling against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clinlake.llm import periodic_runs, target_sampling, token_counts
from clinlake.llm.batches import plain_words

SCHEMA = "doc_id long, text string, N_Tokens string, runs string, weight string"


def rows_with(texts: list[str | None]) -> list[tuple]:
    return [(i, text, "clash", None, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Invented texts of letters, spaces and signs that tokenizers treat in ways of their own."""
    rng = random.Random(6)
    signs = "aab teorsn  \n\té日本🙂'sl.19%²\x1c\x85▁  的是不"
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*mixed, *("a" * n for n in range(20)), *(" " * n for n in range(40)), *(" " * n + "Q" for n in range(20)),
            "<s> </s> <0x0A> <unk>", "\0a\0", "word" * 20_000, "river stone " * 20_000, "twice", "twice", None, ""]


def test_token_counts_equal_those_of_the_public_library(spark, odd_texts):
    path = token_counts.model_file()
    public = SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(spark.createDataFrame(rows_with(odd_texts), SCHEMA), path)
    assert got.columns == ["doc_id", "text", "runs", "weight", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {i: len(public.encode(t or "")) for i, t in enumerate(odd_texts)}
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_counts_do_not_depend_on_what_is_remembered(monkeypatch, odd_texts):
    import pyarrow as pa
    pieces = token_counts.Pieces.read(token_counts.model_file())
    expected = token_counts.Counter(pieces)(pa.array(odd_texts)).tolist()
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    monkeypatch.setattr(token_counts, "CHARACTERS", 16)
    counter = token_counts.Counter(pieces)
    assert [int(counter(pa.array([t], pa.string()))[0]) for t in odd_texts] == expected


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_match_brute_force():
    rng = random.Random(7)
    total = 0
    for _ in range(2000):
        letters = rng.choice([1, 2, 3, 6])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            part = words[-rng.randint(1, 8):]
            words += (part * 6)[: rng.randint(1, 6 * len(part))] + [rng.randrange(letters) for _ in range(rng.randint(0, 9))]
        expected, array = brute_runs(words), np.array(words, np.int64)
        assert periodic_runs.runs_of(array) == expected
        assert not expected or periodic_runs.may_repeat(array, np.zeros(len(words), np.int64), 1)[0]
        total += len(expected)
    assert total > 500


def test_texts_are_collapsed_to_one_period(spark):
    texts = ["so on and on and on and on and on then", "x " * 5, "x\t" * 6, None, "", " \n", "one two three", "é ü " * 30_000]
    df = spark.createDataFrame(rows_with(texts), SCHEMA)
    got = {r.doc_id: r for r in periodic_runs.find_runs(df).collect()}
    assert [got[i].collapsed for i in range(8)] == ["so on and then", "x x x x x", "x", "", "", "", "one two three", "é ü"]
    assert [tuple(r) for r in got[0].runs] == [(1, 9, 2)] and [tuple(r) for r in got[7].runs] == [(0, 60_000, 2)]
    digests = {r.doc_id: r for r in periodic_runs.run_digests(df).collect()}
    assert tuple(digests[0])[1:6] == (1, 1, 9, 2, 4500)
    assert digests[0].runs_sha256 == hashlib.sha256(b"1,9,2\n").hexdigest()
    assert tuple(digests[3])[1:6] == (0, None, None, None, None)
    assert digests[3].runs_sha256 == digests[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_run_with_most_repetitions_is_reported_first_among_ties(spark):
    df = spark.createDataFrame([(1, "a a a a a a b c d c d c d c d c d c d e e e e e e")], "doc_id long, text string")
    row = periodic_runs.run_digests(df).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 6, 1, 6000)


def word_grams(text: str | None, longest: int) -> list[str]:
    words = plain_words((text or "").encode())
    return [b" ".join(words[i : i + n]).decode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_target_sample_matches_its_definition(spark, monkeypatch, longest):
    monkeypatch.setattr(target_sampling, "ROWS_PER_PART", 17)
    rng = random.Random(8)
    vocabulary = ["river", "Stone", "light,", "UNDER", "gar\0den", "été", "9.5"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 30))) for _ in range(150)] + [None, "", " ", "river " * 9000]
    texts += texts[:20]
    targets = ["river stone river", None, "light under", ""]
    buckets = 50
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    source = Counter(bucket(g) for t in texts for g in word_grams(t, longest))
    target = Counter(bucket(g) for t in targets for g in word_grams(t, longest))
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + buckets)
                                          / ((source[b] + 1) * (target.total() + buckets)))) for b in range(buckets)}
    expected = {}
    for i, text in enumerate(texts):
        grams = word_grams(text, longest)
        weight = sum(gain[bucket(g)] for g in grams)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((i for i, t in enumerate(texts) if len(word_grams(t, 1)) >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: place for place, i in enumerate(fit[: len(fit) * 10 // 100], 1)}
    docs = spark.createDataFrame(rows_with(texts), SCHEMA).withColumn("SCORE", F.lit("clash"))
    got = target_sampling.sample(docs, spark.createDataFrame(rows_with(targets), SCHEMA), longest=longest, buckets=buckets)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {i: (*row, ranks.get(i)) for i, row in expected.items()}
    assert len(ranks) > 3 and got.columns == ["doc_id", "n_features", "weight", "score", "rank"]


def test_target_sample_of_nothing_and_without_a_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.sample(none, none).count() == 0
    docs = spark.createDataFrame([(i if i else None, "word " * (15 + i)) for i in range(30)] * 2, "doc_id long, text string")
    rows = target_sampling.sample(docs, none).collect()
    assert len(rows) == 60 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
