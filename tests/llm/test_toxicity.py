"""Restored words against every possible reading, and recall on held-out labels of each language."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from clinlake.llm import toxicity
from clinlake.llm.batches import shared, slices

LETTERS, ORDER = toxicity.LETTERS, toxicity.ORDER


def best_score(word: str, model: np.ndarray) -> float:
    """The highest score among all readings of a word without separators, each tried."""
    def tails(at: int, history: int, run: int) -> float:
        if at == len(word):
            return float(model[history * LETTERS])
        char = word[at]
        run = run + 1 if at and word[at - 1] == char else 1
        code = int(toxicity.FOLD[ord(char)])
        ways = [(code, 0.0 if code else toxicity.KEPT)]
        ways += [(ord(x) - 96, toxicity.SWAPPED) for x in toxicity.LOOKALIKES.get(char, "")]
        scores = [cost + float(model[history * LETTERS + letter])
                  + tails(at + 1, (history * LETTERS + letter) % LETTERS ** (ORDER - 1), run) for letter, cost in ways]
        if run > 1:
            scores.append(toxicity.REPEATED + tails(at + 1, history, run))
        return max(scores)
    return tails(0, 0, 0)


def reading_score(word: str, reading: str, model: np.ndarray) -> float:
    """The highest score with which ``word`` can be read as ``reading``."""
    states = {(0, 0): 0.0}  # letters read, history
    for at, char in enumerate(word):
        new: dict[tuple[int, int], float] = {}
        for (done, history), score in states.items():
            if at and word[at - 1] == char:
                new[done, history] = max(new.get((done, history), -1e9), score + toxicity.REPEATED)
            if done < len(reading):
                out = reading[done]
                code = int(toxicity.FOLD[ord(out)])
                cost = (0.0 if code else toxicity.KEPT) if out == char else toxicity.SWAPPED if out in toxicity.LOOKALIKES.get(char, "") else None
                if cost is not None:
                    key = done + 1, (history * LETTERS + code) % LETTERS ** (ORDER - 1)
                    new[key] = max(new.get(key, -1e9), score + cost + float(model[history * LETTERS + code]))
        states = new
    return max(score + float(model[history * LETTERS]) for (done, history), score in states.items() if done == len(reading))


def test_the_search_finds_the_best_of_all_readings():
    rng = random.Random(1)
    model = np.log(np.random.default_rng(1).dirichlet(np.full(LETTERS, 0.5), LETTERS ** (ORDER - 1)) + 1e-4).astype(np.float32).ravel()
    for _ in range(150):
        word = "".join(rng.choice("aabo10!|6") for _ in range(rng.randint(1, 8)))
        assert reading_score(word, toxicity.decode(word, model), model) == pytest.approx(best_score(word, model), abs=1e-3)


def test_very_long_words_are_read_in_linear_time():
    model = np.full(LETTERS**ORDER, -3.3, np.float32)
    assert len(toxicity.decode("ab1" * 100_000, model)) == 300_000


def test_recall_on_held_out_toxic_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxic = spark.read.parquet(f"{folder}/labels.parquet").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    rows = toxicity.toxicity_report(spark, folder).join(toxic, "doc_id").filter("held_out").select("lang", "toxic", "predicted").collect()
    caught = Counter((r.lang, r.toxic, r.predicted) for r in rows)
    every = {lang: caught[lang, 1, 1] / (caught[lang, 1, 0] + caught[lang, 1, 1]) for lang in {r.lang for r in rows}}
    assert sum(r.predicted for r in rows if r.toxic == 1) >= 0.9 * sum(r.toxic == 1 for r in rows)
    assert min(every.values()) >= 0.8, every
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * sum(r.toxic == 0 for r in rows)


def test_tasks_free_what_other_operators_shared():
    kept = shared("a", list)
    assert shared("a", list) is kept
    list(slices(iter([]), "text", key="a"))
    assert shared("a", list) is kept
    list(slices(iter([]), "text"))
    assert shared("a", list) is not kept


def test_pipeline_runs_twice_in_one_session(spark, odd):
    first, second = (sorted(r.doc_id for r in corpus_pipeline.run(spark, odd).select("doc_id").collect()) for _ in range(2))
    assert first == second and first
