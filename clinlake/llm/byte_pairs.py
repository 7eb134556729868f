"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the encoding of its bytes exactly when each pair of
neighbours is, so the encoder needs no merge loop: it walks the bytes of a piece
with every token that may still be growing. Sets of growing tokens become states
of a deterministic transducer when a text first reaches them, and each state names
the tokens that can end there; the token before allows exactly one of them. Where
no earlier token is still growing, all tokens up to that byte are certain, and long
pieces emit them at once.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.batches import append_columns, shared, texts

#: How the rank files' vocabularies split a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTERS, _NUMBERS, _SPACES = r"A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
#: The same split for texts without characters from U+0250 on, where the three classes can be listed.
_NEAR = re.compile(f" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
                   f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_FAR = re.compile("[^\x00-ɏ]")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose encoding a task remembers, about 0.3 KB each with all that belongs to them. Further ones pass
#: through the transducer each time.
REMEMBERED = 500_000
#: Bytes of a piece from which on its tokens are emitted before its end.
LONG = 256
#: UTF-8 bytes encoded at once.
SLICE = 1 << 20


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file of base64 tokens and ranks on the machine that starts the job."""
    with open(path) as lines:
        rows = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in rows) + 1)
    for token, rank in rows:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Pieces(dict[str, bytes]):
    """Packed token ids by piece. A piece that is not remembered is encoded when it is looked up."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.transducer.encode_piece(piece.encode())).tobytes()
        if len(self) < self.transducer.remembered and len(piece) < 64:
            self[piece] = ids
        return ids


class Transducer:
    """Encodes pieces. A growing token is its trie node, and a state the longest of them, which implies the others."""

    def __init__(self, tokens: list[bytes], remembered: int = REMEMBERED):
        self.tokens, self.remembered = tokens, remembered
        self.lengths = [len(token) for token in tokens]
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.next: list[dict[int, int]] = [{}]
        self.ends: dict[int, int] = {}
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            self.ends[node] = rank
        self.pieces = Pieces(self)
        self.growing: dict[int, tuple[int, ...]] = {0: ()}  # by state, longest first; those that no byte continues are left out
        self.ending: dict[int, tuple[int, ...]] = {}
        self.moves: dict[int, int] = {}
        self.pairs: dict[int, bool] = {}
        self.parts: dict[int, tuple[int, int] | None] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``: what merging its bytes gives just before the last merge."""
        if token not in self.parts:
            text = self.tokens[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 60))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self.parts[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.parts[token]

    def allowed(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: while both merge, no merge of lower rank reaches across."""
        if len(self.pairs) >= self.remembered:
            self.pairs.clear()
        key, used = left << 20 | right, 1 << 60
        while True:  # takes the merges back, the latest first; of two equal ones the left one was earlier
            across = self.ranks.get(self.tokens[left] + self.tokens[right], used)
            inner, outer = self._halves(left), self._halves(right)
            if across < used or not (inner or outer):
                break
            if outer and (right >= left or not inner):
                used, right = right + 1, outer[0]
            else:
                used, left = left, inner[1]
        self.pairs[key] = across >= used
        return across >= used

    def _move(self, state: int, byte: int) -> int:
        """The state after ``byte``."""
        follow, ends = self.next, self.ends
        nodes = [follow[node][byte] for node in (*self.growing[state], 0) if byte in follow[node]]
        if nodes[0] not in self.growing:
            self.growing[nodes[0]] = tuple(node for node in nodes if follow[node])
            self.ending[nodes[0]] = tuple(ends[node] for node in nodes if node in ends)
        if len(self.moves) >= self.remembered:
            self.moves.clear()
        self.moves[state << 8 | byte] = nodes[0]
        return nodes[0]

    def _emitted(self, ended: list[int]) -> list[int]:
        """The tokens that lead to the last byte, from the token that can end at each byte; the first was emitted before."""
        out, at = [], len(ended) - 1
        while at:
            out.append(ended[at])
            at -= self.lengths[out[-1]]
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        moves, pairs, ending, lengths = self.moves, self.pairs, self.ending, self.lengths
        state, out, ended = 0, [], [-1]
        for byte in piece:
            state = moves.get(state << 8 | byte) or self._move(state, byte)
            for token in ending[state]:
                before = ended[-lengths[token]]
                if before < 0:
                    break
                fits = pairs.get(before << 20 | token)
                if fits or fits is None and self.allowed(before, token):
                    break
            ended.append(token)
            if len(ended) > LONG and not self.growing[state]:
                out += self._emitted(ended)
                ended = [token]
        return out + self._emitted(ended)

    def encode(self, text: str, split: regex.Pattern) -> np.ndarray:
        near = split.pattern == PATTERN and not _FAR.search(text)
        found = (_NEAR if near else split).findall(text)
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, found)), np.int32)


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of token bytes as they arrive. Characters cut by a token's end wait for the rest; broken ones become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for chunk in chunks:
        if part := machine.decode(chunk):
            yield part
    if part := machine.decode(b"", final=True):
        yield part


def encode(df: DataFrame, ranks_path: str, text: str = "text", pattern: str = PATTERN,
           remembered: int = REMEMBERED) -> DataFrame:
    """``df`` plus ``ids``, the token ids of each whole text; null and empty texts give an empty list.

    ``remembered`` trades memory of each task for speed.
    """
    spark = df.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_ranks(ranks_path))  # one entry per token of the vocabulary
    key = ("transducer", ranks_path, remembered)  # later tasks go on with the states that earlier ones made

    def compute(batch):
        transducer, split = shared(key, lambda: Transducer(vocabulary.value, remembered)), regex.compile(pattern)
        found = [transducer.encode(t.decode(), split) for t in texts(batch, text)]
        offsets = np.zeros(len(found) + 1, np.int32)
        np.cumsum([len(x) for x in found], out=offsets[1:])
        return [pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.array([], np.int32))]

    return append_columns(df, text, T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]), compute, SLICE, key)


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``df`` plus the text of its token ids; a null list gives an empty text."""
    spark = df.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [f for f in df.schema if f.name.lower() != name.lower()]

    def run(batches):
        tokens = vocabulary.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                column = part.column(ids)
                found = ["".join(decode_stream([b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist()))]))
                         if x.is_valid else "" for x in column]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(found, pa.string())],
                                                 names=[*(f.name for f in kept), name])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(name, T.StringType())]))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, a digest of the ids, and a digest of the text that they decode to."""
    path = ranks_file(tokenizer_dir)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
