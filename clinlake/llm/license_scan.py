"""License notices found by templates with optional, replaceable and alternative regions.

A template is wording with markup: ``[[ ... ]]`` may be left out, ``{n}`` stands for
up to n words of any kind, such as a holder's name, ``(( a | b ))`` is one of several
wordings, and a closing ``!word`` is a word that may not follow. Templates compile to
token automata, made deterministic as texts need it. A place matches only if every
mandatory word is there, in order, with nothing between but what markup allows.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinlake.llm.batches import append_columns, plain_words, texts

#: Phrases whose every place counts, with the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as their licenses word them. Case and punctuation don't matter.
TEMPLATES = {
    "mit-notice": "[[this {4} is]] [[((released | licensed | distributed))]] under the [[terms of the]] mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
                 "of the software and to permit persons to whom the software is furnished to do so subject to the "
                 "following conditions the above copyright notice and this permission notice [[including the next "
                 "paragraph]] shall be included in all copies or substantial portions of the software the software is "
                 "provided as is without warranty of any kind express or implied including but not limited to the "
                 "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
                 "{12} be liable for any claim damages or other liability whether in an action of contract tort or "
                 "otherwise arising from out of or in connection with the software or the use or other dealings in the "
                 "software",
    "apache-2.0-notice": "licensed under the apache license version 2 0 [[the license]]",
    "gpl-notice": "[[((released | licensed | distributed))]] under the [[terms of the]] [[gnu]] general public license "
                  "[[as published by the free software foundation]] [[either]] [[version {1}]]",
    "lgpl-notice": "under the [[terms of the]] [[gnu]] ((lesser | library)) general public license "
                   "[[as published by the free software foundation]] [[either]] [[version {1}]]",
    "agpl-notice": "under the [[terms of the]] [[gnu]] affero general public license "
                   "[[as published by the free software foundation]] [[either]] [[version {1}]]",
    "mpl-2.0-notice": "this source code form is subject to the terms of the mozilla public license v 2 0 [[if a copy of the "
                      "mpl was not distributed with this file you can obtain one at ((http | https)) mozilla org mpl 2 0]]",
    "isc-grant": "permission to use copy modify and ((or distribute | distribute)) this software for any purpose with or "
                 "without fee is hereby granted provided that the above copyright notice and this permission notice appear in "
                 "all copies the software is provided as is and {12} disclaims all warranties with regard to this software "
                 "including all implied warranties of merchantability and fitness in no event shall {12} be liable for any "
                 "special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data "
                 "or profits whether in an action of contract negligence or other tortious action arising out of or in "
                 "connection with the use or performance of this software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met {1} redistributions of source code must retain the above "
                 "copyright notice this list of conditions and the following disclaimer {1} redistributions in binary form "
                 "must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
                 "documentation and or other materials provided with the distribution [[{1} neither the name of {12} nor "
                 "the names of {3} contributors may be used to endorse or promote products derived from this software "
                 "without specific prior written permission]] this software is provided by {12} as is and any express or "
                 "implied warranties including but not limited to the implied warranties of merchantability and fitness "
                 "for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect "
                 "incidental special exemplary or consequential damages including but not limited to procurement of "
                 "substitute goods or services loss of use data or profits or business interruption however caused and on "
                 "any theory of liability whether in contract strict liability or tort including negligence or otherwise "
                 "arising in any way out of the use of this software even if advised of the possibility of such damage",
}

#: Terms of Creative Commons licenses that exist, in the order in which names give them.
CC_TERMS = ["by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd"]
_CC_WORDS = {"by": "attribution", "nc": "((noncommercial | non commercial))", "sa": "((sharealike | share alike))",
             "nd": "((noderivatives | noderivs | no derivatives))"}


def creative_commons(terms: str) -> str:
    """The template of one Creative Commons notice; no further term may follow."""
    long = " ".join(_CC_WORDS[term] for term in terms.split())
    return (f"licensed under [[((a | the))]] ((cc {terms} | creative commons {long})) [[((4 0 | 3 0 | 2 5 | 2 0 | 1 0))]] "
            "[[((international | unported))]] [[public]] [[license]] "
            "!nc !sa !nd !noncommercial !non !sharealike !share !noderivatives !noderivs !no")


TEMPLATES |= {"cc-" + terms.replace(" ", "-"): creative_commons(terms) for terms in CC_TERMS}

RESULTS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("template", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])
#: Any word, on an edge of an automaton.
ANY = None


class TemplateAutomaton:
    """Token automaton of one template; sets of its states become single states when a text first reaches them."""

    def __init__(self, markup: str):
        self.edges: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.mandatory: set[bytes] = set()
        self.barred: set[bytes] = set()
        last, opened = 0, []  # for each open region: where it begins, and the ends of its wordings so far
        for token in re.findall(r"\[\[|\]\]|\(\(|\)\)|\||\{\d+\}|[^\s\[\]{}()|]+", markup.lower()):
            if token in ("[[", "(("):
                opened.append((last, []))
            elif token == "|":
                opened[-1][1].append(last)
                last = opened[-1][0]
            elif token == "]]":
                self.skips[opened.pop()[0]].append(last)
            elif token == "))":
                ends = [*opened.pop()[1], last]
                last = self._state()
                for end in ends:
                    self.skips[end].append(last)
            elif token[0] == "{":
                begun = [last]
                for _ in range(int(token[1:-1])):
                    last = self._step(last, ANY)
                    begun.append(last)
                for state in begun[:-1]:
                    self.skips[state].append(last)
            elif token[0] == "!":
                self.barred.add(token[1:].encode())
            else:
                last = self._step(last, token.encode())
                if not opened:
                    self.mandatory.add(token.encode())
        self.final = last
        self.start = self._closed({0})
        self.moves: dict[tuple[frozenset, bytes], frozenset] = {}
        self.known = {word for edges in self.edges for word, _ in edges if word}
        first = {word for state in self.start for word, _ in self.edges[state]}
        self.first = None if ANY in first else first  # None: any word may begin a match

    def _state(self) -> int:
        self.edges.append([])
        self.skips.append([])
        return len(self.edges) - 1

    def _step(self, state: int, word: bytes | None) -> int:
        following = self._state()
        self.edges[state].append((word, following))
        return following

    def _closed(self, states: set[int]) -> frozenset:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return frozenset(states)

    def _move(self, states: frozenset, word: bytes) -> frozenset:
        key = (states, word if word in self.known else b"")
        if key not in self.moves:
            self.moves[key] = self._closed({to for s in states for label, to in self.edges[s] if label is ANY or label == word})
        return self.moves[key]

    def longest(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest match that begins at ``start``."""
        states, end = self.start, None
        for at in range(start, len(words)):
            states = self._move(states, words[at])
            if not states:
                break
            if self.final in states and not (at + 1 < len(words) and words[at + 1] in self.barred):
                end = at + 1
        return end

    def matches(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Longest matches from left to right, without overlap."""
        found, free = [], 0
        for at, word in enumerate(words):
            if at >= free and (self.first is None or word in self.first) and (end := self.longest(words, at)):
                found.append((at, end))
                free = end
        return found


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) wherever the words of a phrase stand one after another."""
    found = []
    for phrase, label in phrases.items():
        parts = phrase.encode().split()
        at = -1
        try:
            while True:
                at = words.index(parts[-1], at + 1)
                start = at - len(parts) + 1
                if start >= 0 and words[start : at + 1] == parts:
                    found.append((start, label))
        except ValueError:
            continue
    return sorted(found)


def _scan(text: bytes, automata: dict[str, TemplateAutomaton], phrases: dict[str, str]) -> tuple:
    words = plain_words(text)
    places = phrase_places(words, phrases)
    present = None
    lower = text.lower()
    notices = []
    for name, automaton in automata.items():
        if max(automaton.mandatory, key=len, default=b"") in lower:
            present = present if present is not None else set(words)
            if automaton.mandatory <= present:
                notices += [{"template": name, "start": a, "end": b} for a, b in automaton.matches(words)]
    base = sorted({label for _, label in places})
    spans = sorted((n["start"], n["end"]) for n in notices)
    within = sum(1 for start, _ in places if (i := bisect_left(spans, (start + 1,))) and spans[i - 1][1] > start)
    score = 0.0 if not places and not notices else 1.0 if not places else 0.5 + 0.5 * within / len(places)
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(base), ",".join(sorted({*base, *(n["template"] for n in notices)})), score, notices)


def scan_licenses(df: DataFrame, text: str = "text", templates: dict[str, str] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``df`` plus what its texts say about licenses.

    n_words; n_base, first_word, last_word and base_labels of the phrases;
    ``notices``, the places that match a template, as word ranges; labels of both
    kinds; score, 0 without any sign, 0.5 to 1 by the share of phrases that stand
    within a complete notice. Null texts count as empty: no words, no labels.
    Whole texts are read, and rows with equal texts get equal results.
    """
    def compute(batch):
        automata = {name: TemplateAutomaton(markup) for name, markup in templates.items()} if not made else made[0]
        made[:] = [automata]
        rows = [_scan(t, automata, phrases) for t in texts(batch, text)]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
            [("template", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    made: list = []
    return append_columns(df, text, RESULTS, compute)


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
