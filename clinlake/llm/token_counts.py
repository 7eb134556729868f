"""Token counts by a subword piece model, merged for many words at once.

The distinct words of a slice of texts lie one after another in arrays of symbols. In
each round every word gives up its own pair of lowest rank, all words together, and
what is left when no pair merges any more is counted. No token ids are made.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from clinlake.llm.batches import append_columns

MODEL_FILE = "piece_bpe_32k.model"
#: What piece models write for a space. Texts may hold it too; it then means the same.
SPACE = "▁"
#: Text bytes counted at once.
SLICE = 2 << 20
#: Characters of distinct words merged at once. A longer word is merged alone.
CHARACTERS = 1 << 20
#: Words whose counts a task remembers, about 0.1 KB each.
REMEMBERED = 500_000

_NONE = np.int32(2**31 - 1)


def model_file(tokenizer_dir: str | None = None) -> str:
    """The piece model in ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class Pieces:
    """The merges of a piece model. A symbol is numbered by its rank, so a pair's rank is the symbol that it makes."""

    single: np.ndarray  # by code point
    pairs: np.ndarray  # sorted keys of two symbols
    made: np.ndarray
    neighbours: np.ndarray  # sorted keys of characters that stand side by side in some piece
    size: int
    space: int
    spaces: frozenset[int]  # lengths of pieces of spaces alone

    @classmethod
    def read(cls, path: str) -> Pieces:
        """Reads a BPE model with byte fallback that leaves texts as they are but for a space put before each.

        Its merges must have ranks of their own, except that pieces of spaces alone tie for the last rank.
        """
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        blank = {piece for piece in scores if not piece.strip(SPACE)}
        words = sorted(scores.keys() - blank | {SPACE}, key=lambda piece: (-scores[piece], piece))
        if len({scores[piece] for piece in words}) < len(words) or scores[SPACE] > min(scores[w] for w in words):
            raise ValueError(f"{path}: merges tie, or spaces merge before words")
        ids = {piece: i for i, piece in enumerate(words)}
        size = len(words) + 1  # the last number stands for characters that no piece holds
        single = np.full(0x110000, size - 1, np.int32)
        pairs, neighbours = {}, set()
        for piece, i in ids.items():
            if len(piece) == 1:
                single[ord(piece)] = i
            for cut in range(1, len(piece)):
                if piece[:cut] in ids and piece[cut:] in ids:
                    pairs[ids[piece[:cut]] * size + ids[piece[cut:]]] = i
                neighbours.add((piece[cut - 1], piece[cut]))
        keys = np.array(sorted(pairs), np.int64)
        beside = np.array(sorted(int(single[ord(a)]) * size + int(single[ord(b)]) for a, b in neighbours), np.int64)
        return cls(single, keys, np.array([pairs[k] for k in keys.tolist()], np.int32), beside, size, ids[SPACE],
                   frozenset(map(len, blank)))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.made[at], _NONE)


def merged(pieces: Pieces, codes: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each word, and whether its leading space is one of them.

    ``codes``: code points of all words, one after another; ``word``: the number of the word that each belongs to.
    """
    symbols = pieces.single[codes]
    strange = symbols == pieces.size - 1  # written as its UTF-8 bytes
    more = strange * ((codes > 0x7F) + (codes > 0x7FF).astype(np.int8) + (codes > 0xFFFF))
    counts = np.bincount(word, more, words).astype(np.int64)
    alone = np.zeros(words, bool)

    def finish(symbols, word):
        counts[:] += np.bincount(word, minlength=words)
        alone[word[symbols == pieces.space]] = True

    # no merge reaches across two characters that are neighbours in no piece
    key = symbols[:-1].astype(np.int64) * pieces.size + symbols[1:]
    at = np.minimum(np.searchsorted(pieces.neighbours, key), len(pieces.neighbours) - 1)
    last = np.append((pieces.neighbours[at] != key) | (word[1:] != word[:-1]), True)
    single = last & np.append(True, last[:-1])
    finish(symbols[single], word[single])
    symbols, word, last = symbols[~single], word[~single], last[~single]
    ranks = np.append(pieces.ranks(symbols[:-1], symbols[1:]), _NONE) if len(symbols) else np.empty(0, np.int32)
    ranks[last] = _NONE
    while len(symbols):
        starts = np.flatnonzero(np.append(True, last[:-1]))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
        done = lowest == _NONE
        if done.any():
            finish(symbols[done], word[done])
            left = ~done
            symbols, word, last, ranks, lowest = symbols[left], word[left], last[left], ranks[left], lowest[left]
        pair = np.flatnonzero(ranks == lowest)
        order = np.arange(len(pair))
        # of pairs that overlap, as in "aaa", the first, third and so on merge
        chain = pair - order
        pair = pair[(order - np.searchsorted(chain, chain)) % 2 == 0]
        symbols[pair] = ranks[pair]
        last[pair] = last[pair + 1]
        left = np.ones(len(symbols), bool)
        left[pair + 1] = False
        symbols, word, last, ranks = symbols[left], word[left], last[left], ranks[left]
        pair -= np.arange(len(pair))
        changed = np.concatenate([pair, pair[pair > 0] - 1])
        ranks[changed] = np.where(last[changed], _NONE,
                                  pieces.ranks(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)]))
    return counts, alone


@dataclass
class Counter:
    """Counts tokens of texts, and remembers those of words."""

    pieces: Pieces
    known: dict[str, int] = field(default_factory=dict)
    runs: list[int] = field(default_factory=lambda: [0])
    open: list[int] = field(default_factory=list)

    def spaces(self, longest: int) -> np.ndarray:
        """Tokens of runs of 0 to ``longest`` spaces: these merges tie, so the leftmost goes first."""
        while len(self.runs) <= longest:
            self.open.append(1)
            while len(self.open) > 1 and self.open[-2] + self.open[-1] in self.pieces.spaces:
                self.open[-2:] = [self.open[-2] + self.open[-1]]
            self.runs.append(len(self.open))
        return np.array(self.runs, np.int64)

    def words(self, words: list[str]) -> np.ndarray:
        """Twice the tokens of each word with a space before it, plus one if the space stays a token; 0 without letters."""
        new = [word for word in words if word and word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = [word for word in words if word]
        sizes = np.fromiter(map(len, new), np.int64, len(new)) + 1
        groups = np.flatnonzero(np.diff(np.cumsum(sizes) // CHARACTERS)) + 1
        for start, end in zip([0, *groups], [*groups, len(new)], strict=True):
            part = new[start:end]
            if part:
                codes = np.frombuffer((SPACE + SPACE.join(part)).encode("utf-32-le", "surrogatepass"), np.uint32)
                counts, alone = merged(self.pieces, codes, np.repeat(np.arange(len(part), dtype=np.int32), sizes[start:end]), len(part))
                self.known.update(zip(part, (2 * counts + alone).tolist(), strict=True))
        return np.fromiter((self.known[word] if word else 0 for word in words), np.int64, len(words))

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text of a string column; null and empty texts have none."""
        column = pc.fill_null(column, "")
        split = pc.split_pattern(pc.replace_substring(column, SPACE, " "), " ")
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        parts = split.flatten().dictionary_encode()
        code = parts.indices.to_numpy()
        found = self.words(parts.dictionary.to_pylist())[code]
        sums = np.append(0, np.cumsum(found >> 1))
        counts = sums[offsets[1:]] - sums[offsets[:-1]]
        empty = np.flatnonzero(found == 0)  # further spaces; words have a token at least
        if len(empty):
            text = np.searchsorted(offsets, empty, "right") - 1
            begins = np.append(True, (np.diff(empty) > 1) | (np.diff(text) > 0))
            starts = np.flatnonzero(begins)
            sizes, text = np.diff(np.append(starts, len(empty))), text[starts]
            after = empty[starts] + sizes
            # the space before the next word belongs to the run if no letter took it
            free = np.where(after < offsets[text + 1], found[np.minimum(after, len(found) - 1)] & 1, 0)
            np.add.at(counts, text, self.spaces(int(sizes.max()) + 1)[sizes + free] - free)
        return np.where(pc.binary_length(column).to_numpy(zero_copy_only=False) > 0, counts, 0)


def count_tokens(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``df`` plus ``n_tokens``, the tokens of each whole text, without tokens that mark its begin or end.

    Strings of special tokens are ordinary text. A null or empty text has no
    tokens. Equal texts have equal counts. A column named n_tokens is replaced.
    """
    spark = df.sparkSession
    pieces = spark.sparkContext.broadcast(Pieces.read(model_path))  # a few entries per piece of the vocabulary
    made: list[Counter] = []

    def compute(batch):
        if not made:
            made.append(Counter(pieces.value))
        return [pa.array(made[0](batch.column(text).cast(pa.string())), pa.int64())]

    return append_columns(df, text, T.StructType([T.StructField("n_tokens", T.LongType())]), compute, SLICE)


def token_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, model_file(tokenizer_dir)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
