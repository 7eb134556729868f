"""Toxicity scores of texts whose insults may be written in disguise.

Characters that stand for letters, letters set apart and letters repeated turn a word
into a lattice of possible originals. A Viterbi search takes the path that a
character language model of the corpus and the costs of each disguise make likeliest.
Slighter signs, such as a doubled letter or a break within a word, are common in plain
texts too; there the likelier reading is added to the text and replaces nothing. The
restored text is then scored by word beginnings that mark toxic texts, learned from
labelled rows.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass, field
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.batches import append_columns, slices, texts
from clinlake.llm.storage import stored

#: Labelled rows of each kind that the markers are learned from, at most.
TOXIC_ROWS, CLEAN_ROWS = 4000, 12000
#: Chance that any marker at all is one by accident.
ACCIDENT = 0.05
#: Text bytes whose characters are counted at once.
SLICE = 1 << 20
#: Characters of decoded words that a task remembers.
REMEMBERED = 4 << 20

#: The model's alphabet: a to z without accents, and 0 for all else.
LETTERS = 27
ORDER = 4
#: Characters that look like letters.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Log probabilities of a lookalike, of a separator between letters, and of one more repetition.
SWAPPED, APART, REPEATED, KEPT = -1.0, -0.5, -1.5, -3.0
#: The same for a letter merely doubled, and for a single separator within a word.
SLIGHT = -3.0

_LIKE = "A-Za-z" + re.escape("".join(LOOKALIKES))
_APART = re.compile(rf"(?:[{_LIKE}][ .*_-])+[{_LIKE}](?![^\W_])")
_LIKES = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]+")
_SPACE = re.compile(r"\s")
_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that can be markers; a whole word ends with a space.
BEGINNINGS = (4, 5, 6, 7)


def _fold() -> np.ndarray:
    table = np.zeros(0x250, np.uint8)
    for code in range(0x250):
        base = unicodedata.normalize("NFKD", chr(code).lower())[0]
        base = {"ß": "s", "ø": "o", "æ": "a", "ł": "l"}.get(base, base)
        if "a" <= base <= "z":
            table[code] = ord(base) - 96
    return table


FOLD = _fold()
#: Bits for each character: letter, lookalike, separator, white space.
_KINDS = np.array([(FOLD[c] > 0) | (chr(c) in LOOKALIKES) << 1 | (chr(c) in " .*_-") << 2 | chr(c).isspace() << 3
                   for c in range(len(FOLD))] + [0], np.uint8)
_CODES = np.append(FOLD, np.uint8(0))


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    return np.where(points < len(FOLD), FOLD[np.minimum(points, len(FOLD) - 1)], 0)


def character_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(gram, n): how often each run of ``ORDER`` folded characters stands in all texts. Tasks add up before the shuffle."""
    def run(batches):
        total = np.zeros(LETTERS**ORDER, np.int64)
        for part in slices(batches, text, SLICE):
            codes = _codes(" ".join(t.decode() for t in texts(part, text))).astype(np.int32)
            grams = codes[: len(codes) - ORDER + 1].copy() if len(codes) >= ORDER else np.empty(0, np.int32)
            for k in range(1, ORDER if len(grams) else 0):
                grams = grams * LETTERS + codes[k : k + len(grams)]
            total += np.bincount(grams, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["gram", "n"])

    return docs.select(text).mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def language_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of a character after the three before it; its size follows from the alphabet alone."""
    rows = character_counts(docs, text).toArrow()
    counts = np.zeros(LETTERS**ORDER)
    counts[rows.column("gram").to_numpy()] = rows.column("n").to_numpy()
    grams = counts.reshape((LETTERS,) * ORDER)
    chance = np.full(LETTERS, 1 / LETTERS)
    for drop in range(ORDER - 1, -1, -1):  # longer histories lean on shorter ones where they are rare
        seen = grams.sum(axis=tuple(range(drop))) if drop else grams
        chance = (seen + 5 * chance) / (seen.sum(-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32).ravel()


def disguises(text: str) -> np.ndarray:
    """Where a lookalike stands before a letter, a letter three times, or three single letters apart."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(points) < 2:
        return np.empty(0, np.int64)
    kinds = _KINDS[np.minimum(points, len(FOLD))]
    letter, like, apart = kinds & 1, kinds >> 1 & 1, kinds >> 2 & 1
    found = np.zeros(len(points), np.uint8)
    found[:-1] = like[:-1] & letter[1:]
    same = points[:-1] == points[1:]
    found[:-2] |= letter[:-2] & same[:-1] & same[1:]
    if len(points) >= 5:
        single, free = letter | like, np.concatenate([[1], kinds >> 3, [1]]).astype(np.uint8)
        ends = free[6:] | np.append(apart[5:], np.uint8(1))
        found[:-4] |= single[:-4] & apart[1:-3] & single[2:-2] & apart[3:-1] & single[4:] & free[:-6] & ends
    return np.flatnonzero(found)


def decode(disguised: str, model: np.ndarray) -> str:
    """The likeliest original of a disguised word or run of single letters."""
    apart = bool(_APART.fullmatch(disguised))
    # a state is the last three letters; it holds its best score and the letters so far, each linked to the one before
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    run, last = 0, ""
    for char in disguised.lower():
        run = run + 1 if char == last else 1
        last = char
        code = int(FOLD[ord(char)]) if ord(char) < len(FOLD) else 0
        ways = [(char, code, 0.0 if code else KEPT)]
        ways += [(x, ord(x) - 96, SWAPPED) for x in LOOKALIKES.get(char, "")]
        skip = APART if apart and char in " .*_-" else REPEATED if run > 1 else None
        new: dict[int, tuple[float, tuple | None]] = {}
        for history, (score, path) in best.items():
            for out, letter, cost in ways:
                value = score + cost + float(model[history * LETTERS + letter])
                key = (history * LETTERS + letter) % LETTERS ** (ORDER - 1)
                if key not in new or value > new[key][0]:
                    new[key] = (value, (out, path))
            if skip is not None and (history not in new or score + skip > new[history][0]):
                new[history] = (score + skip, path)
        top = max(value for value, _ in new.values())
        best = {key: x for key, x in new.items() if x[0] > top - 25}
    # the word ends here; of equal scores the later state wins
    history = max(best, key=lambda history: (best[history][0] + float(model[history * LETTERS]), history))
    path = best[history][1]
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


def slight_disguises(text: str, model: np.ndarray) -> tuple[list[str], list[str]]:
    """Words that end in lookalikes; and words that are likelier without a doubled letter or a break inside, written without it."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(points) < 2:
        return [], []
    near = np.minimum(points, len(FOLD))
    kinds, codes = _KINDS[near], np.zeros(len(points) + 2 * ORDER - 2, np.int32)  # as if spaces stood around the text
    codes[ORDER - 1 : 1 - ORDER] = _CODES[near]
    own = codes[ORDER - 1 : 1 - ORDER]
    letter = own > 0
    doubled = np.flatnonzero((own[1:] == own[:-1]) & letter[1:]) + 1
    breaks = np.flatnonzero(letter[:-2] & (kinds[1:-1] >> 2 & 1).astype(bool) & letter[2:]) + 1
    at = np.concatenate([doubled, breaks])
    # only the characters right after it are more or less likely without it
    around = [codes[at + k] for k in range(2 * ORDER - 1)]
    gain = np.full(len(at), SLIGHT, np.float32)
    for sign, run in ((-1, around), (1, around[: ORDER - 1] + around[ORDER:])):
        gram = run[0] * LETTERS**2 + run[1] * LETTERS + run[2]
        for code in run[ORDER - 1 :]:
            gram = gram % LETTERS ** (ORDER - 1) * LETTERS + code
            gain += sign * model[gram]
    out = at[gain > 0]
    tails = np.flatnonzero(letter[:-1] & (kinds[1:] >> 1 & 1).astype(bool) & ~np.append(letter[2:], False)) + 1
    if not len(out) and not len(tails):
        return [], []
    starts = np.append(-1, np.flatnonzero(~letter)) + 1
    begins = starts[np.searchsorted(starts, tails, "right") - 1]
    ended = [text[a : _LIKES.match(text, i).end()] for a, i in zip(begins.tolist(), tails.tolist(), strict=True)]
    letter[out] = True  # a break left out ends no word
    ends = np.append(np.flatnonzero(~letter), len(points))
    words = np.unique(np.searchsorted(ends, out))
    left = np.ones(len(points), bool)
    left[out] = False
    closed = ["".join(compress(text[a:b], left[a:b].tolist()))
              for a, b in zip(np.where(words > 0, ends[words - 1] + 1, 0).tolist(), ends[words].tolist(), strict=True)]
    return ended, closed


@dataclass
class Restorer:
    """Puts the likeliest originals in place of disguised words; remembers those that it has decoded.

    Words that are only slightly odd stay, and their likelier readings follow the text.
    """

    model: np.ndarray
    known: dict[str, str] = field(default_factory=dict)
    held: int = 0  # characters of the words in ``known``

    def __call__(self, text: str) -> str:
        out, at = [], 0
        for start in disguises(text).tolist():
            if start < at:
                continue
            run = _APART.match(text, start)
            if run:
                end = run.end()
            else:
                space = _SPACE.search(text, start)
                while start > at and not text[start - 1].isspace():
                    start -= 1
                end = space.start() if space else len(text)
            out += [text[at:start], self._original(text[start:end])]
            at = end
        restored = "".join([*out, text[at:]])
        ended, closed = slight_disguises(restored, self.model)
        originals = [original for word in ended if (original := self._original(word)) != word.lower()]
        return " ".join([restored, *originals, *closed])

    def _original(self, word: str) -> str:
        if word not in self.known:
            self.held += len(word) + 50
            if self.held > REMEMBERED:
                self.known.clear()
                self.held = len(word) + 50
            self.known[word] = decode(word, self.model)
        return self.known[word]


def markers_of(text: str) -> set[str]:
    """Distinct words of a text, each followed by a space, and their beginnings."""
    words = set(_WORD.findall(text.lower()))
    return {w + " " for w in words} | {w[:n] for n in BEGINNINGS for w in words if len(w) >= n}


def learn_markers(docs: DataFrame, labels: DataFrame, model, id_column: str = "doc_id", text: str = "text") -> dict[str, float]:
    """Markers with the share of texts holding them that are toxic.

    ``labels``: id and toxic. At most ``TOXIC_ROWS`` and ``CLEAN_ROWS`` rows serve,
    those with the least hashed ids; equal texts count once. A marker's texts are
    toxic four times as often as clean, and so much more often than others that
    chance does not explain it, however many markers are looked at. So the words
    of a rare language count as much as those of a common one.
    """
    order = [F.xxhash64(id_column), F.col(id_column)]
    labels = labels.filter(F.col(id_column).isNotNull() & F.col("toxic").isin(0, 1)).select(id_column, "toxic")
    toxic, clean = labels.filter("toxic = 1"), labels.filter("toxic = 0")
    chosen = toxic.orderBy(*order).limit(TOXIC_ROWS).unionByName(clean.orderBy(*order).limit(CLEAN_ROWS))
    rows = docs.select(id_column, text).join(F.broadcast(chosen), id_column)  # TOXIC_ROWS + CLEAN_ROWS at most
    result = T.StructType([T.StructField("markers", T.ArrayType(T.StringType()))])

    def compute(batch):
        restore = Restorer(model.value)
        return [pa.array([sorted(markers_of(restore(t.decode()))) for t in texts(batch, text)], pa.list_(pa.string()))]

    rows = stored(append_columns(rows.withColumn("h", F.xxhash64(text)), text, result, compute)
                  .drop(text).dropDuplicates(["h", "toxic"]), "marked-texts")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return {}
    # each row stands for so many labels; a clean one counts as much as ``weight`` toxic ones
    weight = max(1.0, clean.count() / CLEAN_ROWS) / max(1.0, toxic.count() / TOXIC_ROWS)
    counts = stored(rows.select("toxic", F.explode("markers").alias("marker")).groupBy("marker")
                    .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).filter("toxic >= 2"), "marker-counts")
    usual = sizes[1] / (sizes[1] + sizes.get(0, 0) + 1)
    n, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # log of a bound on the chance that so many of n texts are toxic by accident
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0)
    surprise = n * (share * F.log(share / usual) + rest)
    tests = counts.filter("toxic >= 4").count()
    certain = (counts.filter((share > usual) & (surprise > math.log(max(1, tests) / ACCIDENT))
                             & (F.col("toxic") > 4 * weight * F.col("clean"))))
    found = {r.marker: (r.toxic, r.clean) for r in certain.collect()}  # from the words of a bounded number of labelled texts
    return {marker: t / (t + weight * c + 0.3) for marker, (t, c) in found.items()
            # a beginning says no more than a longer one that nearly all of its texts hold
            if not any(longer in found and found[longer][0] >= 0.95 * t for longer in _longer(marker, found))}


def _longer(marker: str, found: dict[str, tuple[int, int]]) -> list[str]:
    return [other for other in found if other != marker and other.startswith(marker)]


def markers_in(text: str, markers: dict[str, float]) -> list[str]:
    """The markers that begin a word of ``text``, or are one."""
    words = set(_WORD.findall(text.lower()))
    return [m for w in words for m in (w + " ", *(w[:n] for n in BEGINNINGS if n <= len(w))) if m in markers]


def score_texts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus score, from 0 to 1, and ``reasons``, the markers found in the restored text.

    The language model counts all texts. Markers are learned from ``labels``
    (id, toxic). A text without markers, an empty or a null one scores 0; without
    toxic labels all do. Equal texts score alike.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(language_model(docs, text))  # LETTERS ** ORDER numbers
    markers = learn_markers(docs, labels, model, id_column, text)
    result = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("reasons", T.ArrayType(T.StringType()))])

    def compute(batch):
        restore = Restorer(model.value)
        scores, reasons = [], []
        for raw in texts(batch, text):
            found = set(markers_in(restore(raw.decode()), markers))
            scores.append(1 - float(np.prod([1 - markers[m] for m in found])))
            reasons.append(sorted(found))
        return [pa.array(scores, pa.float64()), pa.array(reasons, pa.list_(pa.string()))]

    return append_columns(docs, text, result, compute)


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from training: a fifth of all, by checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and decision for every document; a fifth of the labels is held out for tests."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out())
    return score_texts(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "reasons")
