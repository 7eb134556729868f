"""Text operators against brute force, on small made-up rows with nulls, ties and clashing columns."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from clinlake.llm import byte_pairs, decontamination, license_scan, line_dedup, near_duplicates, sharding, toxicity
from clinlake.llm.batches import plain_words

SCHEMA = "doc_id long, text string, score string, n_words string, source string"


def made(seed: int, count: int = 60) -> list[tuple]:
    """Invented texts over few words, so that lines, shingles and passages repeat."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma,", "delta", "épsilon", "ZETA", "eta."]
    rows = []
    for i in range(count):
        lines = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(0, 5))]
        rows.append((i, "\n".join(lines), "kept?", None, "a"))
    rows += [(count + i, rows[i][1], None, None, None) for i in range(0, count, 7)]
    return rows + [(1000, None, None, None, None), (1001, "", None, None, None), (1002, " \t", None, None, None),
                   (1003, "word " * 30_000, None, None, None), (None, "alpha Beta gamma, delta", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made(1), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_dedup_keeps_each_key_in_its_first_document(docs, empty):
    rows = docs.collect()
    first: dict[str, int] = {}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    for row in rows:
        if row.doc_id is not None:
            for line in (row.text or "").split("\n"):
                first[key(line)] = min(first.get(key(line), row.doc_id), row.doc_id)
    expected = Counter()
    for row in rows:
        lines = (row.text or "").split("\n")
        left = [x for x in lines if row.doc_id is None or len(key(x)) < 10 or first[key(x)] == row.doc_id]
        expected[row.doc_id, None if row.text is None else "\n".join(left), len(lines), len(lines) - len(left)] += 1
    got = line_dedup.without_repeated_lines(docs)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == expected
    assert set(docs.columns) <= set(got.columns)
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_a_text_of_many_repeated_lines_takes_linear_time(spark):
    lines = [f"made-up line {i % 300_000}" for i in range(600_000)]
    df = spark.createDataFrame([(1, "\n".join(lines[:300_000])), (2, "\n".join([*lines, "a new last line"]))], "doc_id long, text string")
    before = {t.name for t in spark.catalog.listTables()}
    start = time.monotonic()
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(df).collect()}
    assert time.monotonic() - start < 60
    assert (got[1].n_dropped, got[2].n_dropped, got[2].text) == (0, 600_000, "a new last line")
    assert {t.name for t in spark.catalog.listTables()} == before


def test_line_runs_are_compacted(spark):
    runs = line_dedup.LineRuns(spark, buckets=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(k, 0, batch) for k in range(batch + 2)], "h1 long, h2 long, doc long"))
    assert [len(level) for level in runs.levels] == [2, 1]
    assert {(r.h1, r.keeper) for r in runs.keepers().collect()} == {(0, 0), (1, 0), (2, 1), (3, 2), (4, 3), (5, 4)}


@pytest.mark.parametrize("count", [0, 1, 2, 7, 50, 1001])
def test_shards_are_even_gapless_and_reproducible(spark, count):
    df = spark.range(count).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit("x").alias("shard"))
    rows = sharding.shards(df, 4).collect()
    again = sharding.shards(df.repartition(3), 4).collect()
    assert Counter(rows) == Counter(again)
    sizes = [sorted(r.slot for r in rows if r["shard"] == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert {(r["size"], r.text_crc32) for r in rows} == ({(18, zlib.crc32("é".encode()))} if count else set())


def test_shards_take_nulls_and_repeated_rows(docs):
    twice = docs.unionByName(docs)
    rows = sharding.shards(twice, 3).collect()
    assert len(rows) == len({(r.shard, r.slot) for r in rows}) == twice.count()


def public_encoding(path):
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("public", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_the_public_library(docs, empty):
    path = byte_pairs.ranks_file()
    public = public_encoding(path)
    rng = random.Random(5)
    odd = ["".join(rng.choice("aab teorsn  \n\té日🙂'sl.19%²\x1c\x85") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    df = docs.unionByName(docs.sparkSession.createDataFrame([(i, t, None, None, None) for i, t in enumerate(odd)], SCHEMA))
    for row in byte_pairs.decode(byte_pairs.encode(df, path), path).collect():
        assert row.ids == public.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")
    assert byte_pairs.encode(empty, path).count() == 0


def test_streamed_bytes_decode_across_token_ends():
    data = "é日🙂".encode()
    assert "".join(byte_pairs.decode_stream(data[i : i + 1] for i in range(len(data)))) == "é日🙂"
    assert "".join(byte_pairs.decode_stream([b"a\xf0\x9f", b"b", b"\xc3"])) == "a�b�"


def link_groups(rows, size=5, percent=80):
    sets = {}
    for i, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        size_here = min(size, len(words))
        sets[i] = {tuple(words[a : a + size_here]) for a in range(len(words) - size_here + 1)} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark, empty):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, text) for i, text, *_ in made(3) if i is not None and i != 1003]
    for base in range(12):  # chains of edits, short and long, around one shared passage
        text = words[:30] + [rng.choice(words) for _ in range(rng.choice([4, 20, 90, 300]))]
        for copy in range(8):
            rows.append((2000 + base * 20 + copy, " ".join(text)))
            for _ in range(1 + len(text) // 60):
                text[rng.randrange(len(text))] = rng.choice(words)
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == link_groups(rows)
    assert near_duplicates.duplicate_groups(empty).count() == 0


def test_near_duplicate_filter_leaves_one_of_each_group(docs):
    left = near_duplicates.without_near_duplicates(docs)
    groups = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert {r.doc_id for r in left.collect()} == {i for i, c in groups.items() if i == c or i is None}
    assert left.columns == docs.columns


def test_passages_match_brute_force(spark, docs, empty):
    items = [("b", "delta Beta: alpha"), ("a", "ZETA"), ("c", None), (None, "eta eta"), ("d", ""), ("e", "alpha gamma beta delta zeta eta")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for pass_bytes in (1 << 20, 40):
        for row in decontamination.find_passages(docs, benchmark, window=3, pass_bytes=pass_bytes).collect():
            words, hit, names = plain_words((row.text or "").encode()), set(), set()
            for name, text in items:
                item = plain_words((text or "").encode())
                size = min(3, len(item))
                for a in range(len(item) - size + 1 if item else 0):
                    for at in range(len(words) - size + 1):
                        if words[at : at + size] == item[a : a + size]:
                            hit.update(range(at, at + size))
                            names.add(name or "")
            assert row.n_words == len(words) and row["items"] == sorted(names)
            assert {i for s in row.spans for i in range(s.start, s.end)} == hit
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_passages_are_found_where_the_last_words_of_a_benchmark_are_missing():
    words = [f"w{i}" for i in range(40)]
    phrases = decontamination.Phrases([("whole", " ".join(words).encode())], window=4)
    for known in range(4, 41):  # a shard that holds the first words only
        text = " ".join(words[:known])
        assert decontamination.match_shard([text.encode(), b"w0 w1 w2 w0"], phrases) == [(known, [(0, known)], {"whole"}), (4, [], set())]


def test_contamination_report_of_texts_with_few_benchmark_words(spark, tmp_path):
    words = [f"w{i}" for i in range(16)]
    spark.createDataFrame([("long", " ".join(words)), ("short", "w0 w1")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, "so w0 w1 w8, no more")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = decontamination.contamination_report(spark, str(tmp_path)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (6, 2, 1, True)
    assert row.items_sha256 == hashlib.sha256(b"short").hexdigest()


def test_cut_removes_only_the_passage():
    assert decontamination.cut("Keep, this! And (drop me). Then é go", [{"start": 3, "end": 5}]) == "Keep, this! And (). Then é go"


def test_license_phrases_and_templates(spark, empty):
    rows = [(1, "Released under the MIT License."), (2, "MIT  license, not Apache\nLICENSE: mit license"), (3, None), (4, ""),
            (5, "Licensed under the Apache License, Version 2.0"), (6, "licensed under an apache license"),
            (7, "the GNU General Public License as published by the Free Software Foundation")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].base_labels, got[1].labels, got[1].score, got[1].first_word) == ("mit", "mit,mit-notice", 1.0, 3)
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels, got[2].score) == (3, 0, 5, "apache,mit", 0.5)
    assert (got[3].n_words, got[3].first_word, got[3].labels, got[4].score) == (0, None, "", 0.0)
    assert "apache-2.0-notice" in got[5].labels and got[6].labels == "apache" and got[7].labels == "gpl"
    assert license_scan.scan_licenses(empty).count() == 0


def wording(template: str) -> str:
    """A text that a template accepts: the last of each choice, optional wording included, names filled in."""
    while "((" in template:
        template = re.sub(r"\(\((?:[^()]*\|)?([^()|]*)\)\)", r"\1", template)
    return re.sub(r"\[\[|\]\]|!\w+", "", re.sub(r"\{\d+\}", "holder", template))


def test_creative_commons_notices_and_whole_grants():
    automata = {name: license_scan.TemplateAutomaton(markup) for name, markup in license_scan.TEMPLATES.items()}

    def found(text):
        return {name: end for name, automaton in automata.items() for _, end in automaton.matches(plain_words(text.encode()))}

    assert found("Licensed under CC BY-NC 4.0.") == {"cc-by-nc": 7}
    assert found("Licensed under CC BY.") == {"cc-by": 4}
    assert found("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License") == {"cc-by-sa": 11}
    assert found("licensed under CC BY-NC-SA-ND 4.0") == found("licensed under CC BY-SA-NC") == found("licensed under CC NC") == {}
    assert found("licensed under CC BY 4.0 3.0") == {"cc-by": 6}
    assert set(found("under the terms of the GNU Lesser General Public License version 3")) == {"lgpl-notice"}
    for name, template in license_scan.TEMPLATES.items():
        assert name in found(wording(template)), name
    for name in ("mit-grant", "bsd-grant", "isc-grant"):
        whole = wording(license_scan.TEMPLATES[name])
        assert name not in found(whole.replace("above copyright notice", "above notice"))
        assert name not in found(" ".join(whole.split()[:40]))


def test_license_columns_match_brute_force(spark, odd):
    got = license_scan.license_report(spark, odd)
    expected = Counter()
    for row in spark.read.parquet(f"{odd}/documents.parquet").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected[row.doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                 ",".join(sorted({label for _, label in places}))] += 1
    assert Counter(got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()) == expected


def test_template_regions():
    automaton = license_scan.TemplateAutomaton("copyright {2} all [[of the]] rights")
    for text, ends in (("copyright all rights", 3), ("copyright a b all rights", 5), ("copyright a b c all rights", None),
                       ("copyright all of the rights", 5), ("copyright all of rights", None)):
        assert automaton.longest(text.encode().split(), 0) == ends
    automaton = license_scan.TemplateAutomaton("a ((b c | [[d]] e | (( f | g )) )) h !i")
    for text, end in (("a b c h", 4), ("a e h", 3), ("a d e h", 4), ("a g h", 3), ("a b e h", None), ("a h", None), ("a f h i", None)):
        assert automaton.longest(text.encode().split(), 0) == end
    assert license_scan.TemplateAutomaton("{2} rights").matches(b"x all the rights rights".split()) == [(1, 4), (4, 5)]


def test_disguised_insults_are_restored_and_scored(spark, empty):
    rng = random.Random(4)
    plain = ["river", "stone", "light", "under", "garden", "window", "morning", "letter"]
    rows, labels = [], []
    for i in range(300):  # made-up texts, a third of them with a mild insult
        words = [rng.choice(plain) for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(["idiot", "clown"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    disguised = ["you 1d10t", "river i d i o t stone", "an idiooooot", "such a cl0wn"]
    rows += [(1000 + i, t) for i, t in enumerate(disguised)] + [(2000, None), (2001, ""), (2002, "river 100 stone 20 light")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Score", F.lit("clash"))
    got = {r.doc_id: r.score for r in toxicity.score_texts(df, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, toxic in labels)
    assert all(got[1000 + i] >= 0.5 for i in range(len(disguised)))
    assert got[2000] == got[2001] == got[2002] == 0
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_texts(empty, none).count() == 0
    assert {r.score for r in toxicity.score_texts(df, none).collect()} == {0.0}


def test_slightly_disguised_insults_are_scored(spark):
    rng = random.Random(5)
    plain = ["river", "stone", "light", "under", "garden", "window", "morning", "letter", "audio"]
    rows = []
    for i in range(300):  # made-up texts, a third of them with a mild insult
        words = [rng.choice(plain) for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(["idiot", "stupid"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    disguised = ["idio7", "such an idio7.", "stuupid", "idiott river", "river st upid stone", "id iot", "stu-pid", "st up1d"]
    clean = ["audio7", "letter!", "a letter under stone", "river light", "window-garden", "\U0001f600 a", "a!"]
    rows += [(1000 + i, t, None) for i, t in enumerate(disguised)] + [(2000 + i, t, None) for i, t in enumerate(clean)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.text: r.score for r in toxicity.score_texts(df.select("doc_id", "text"), df.select("doc_id", "toxic")).collect()}
    assert all((got[text] >= 0.5) == bool(toxic) for _, text, toxic in rows[:300])
    assert [t for t in disguised if got[t] < 0.5] == []
    assert [t for t in clean if got[t] > 0] == []


def test_markers_do_not_depend_on_how_many_labels_are_sampled(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC_ROWS", 40)
    monkeypatch.setattr(toxicity, "CLEAN_ROWS", 40)
    # made-up texts: all toxic ones and a tenth of the clean ones hold the insult
    rows = [(i, f"river stone {i} " + ("idiot" if i % 2 or i % 20 == 0 else "garden"), i % 2) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_texts(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    assert all((r.score >= 0.5) == ("idiot" in r.text) for r in got.collect())


def test_held_out_labels_are_predicted(spark, odd):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    rows = [r for r in toxicity.toxicity_report(spark, odd).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_token_digests_are_those_of_the_text(spark, odd):
    public = public_encoding(byte_pairs.ranks_file())

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter((r.doc_id, digest(" ".join(map(str, public.encode_ordinary(r.text or "")))), digest(r.text or ""))
                       for r in spark.read.parquet(f"{odd}/documents.parquet").collect())
    got = byte_pairs.token_digests(spark, odd, os.environ["TOKENIZER_DIR"])
    assert Counter((r.doc_id, r.ids_sha256, r.decoded_sha256) for r in got.collect()) == expected
