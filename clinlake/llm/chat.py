"""Training texts from conversations whose turns hold text, images, audio and documents.

A visitor flattens each turn's typed parts: text is escaped, anything else becomes a
numbered placeholder with a reference to the attachment and the tokens that it
will take. A backslash stands before every character of a text that could begin
markup, so no text can forge a turn, and reading back gives every text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "<turn {role}>", "</turn>\n"
LOSS_ROLE = "assistant"
#: Tokens per unit of an attachment: a tile of 512 pixels squared, a second of sound, a page.
TOKENS = {"image": 170, "audio": 25, "document": 600}

PART = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("units", T.LongType())])
FORMATTED = T.StructType([
    T.StructField("formatted", T.StringType()),
    T.StructField("loss_spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("attachments", T.ArrayType(T.StructType([
        T.StructField("placeholder", T.StringType()), T.StructField("uri", T.StringType()), T.StructField("tokens", T.LongType())]))),
    T.StructField("attachment_tokens", T.LongType())])
READ = T.StructType([
    T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
    T.StructField("loss_text", T.StringType())])

_MARKUP = re.compile(r"[\\<>]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ((?:[^\\<>]++|\\.)*+)>((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def escape(text: str) -> str:
    return _MARKUP.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Writes the parts of a conversation in order; numbering runs through all of its turns."""

    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._attach(part)

    def visit_audio(self, part: dict) -> str:
        return self._attach(part)

    def visit_document(self, part: dict) -> str:
        return self._attach(part)

    def visit_unknown(self, part: dict) -> str:
        raise ValueError(f"no rule for a part of type {part['type']!r}")

    def _attach(self, part: dict) -> str:
        placeholder = f"<{part['type']} {len(self.attachments) + 1}>"
        units = 1 if part["units"] is None else part["units"]
        self.attachments.append({"placeholder": placeholder, "uri": part["uri"], "tokens": units * TOKENS[part["type"]]})
        return placeholder


def format_turns(turns: list[dict]) -> dict:
    visitor, out, at, spans = PartVisitor(), [], 0, []
    for turn in turns:
        role = turn["role"] or ""
        head = OPEN.format(role=escape(role))
        body = "".join(visitor.visit(part) for part in turn["parts"] if part is not None)
        if role == LOSS_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return {"formatted": "".join(out), "loss_spans": spans, "attachments": visitor.attachments,
            "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)}


def text_part(text: str = "text") -> F.Column:
    """A turn's parts when it holds plain text only."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("units")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One training text per conversation, from rows of (conversation, turn, role, parts).

    Turns are ordered by number, ties by role and content; repeated rows stay.
    Null roles, parts and texts count as empty. Other columns are ignored.
    ``loss_spans`` are the character ranges of the assistant's turns. A
    conversation is one text, so its turns meet in one task; conversations don't.
    """
    grouped = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.col("role").alias("role"),
        F.coalesce("parts", F.array().cast(T.ArrayType(PART))).alias("parts")))).alias("turns"))

    @F.pandas_udf(FORMATTED)
    def formatted(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turns(x) for x in column], columns=FORMATTED.names)

    return grouped.select(conversation, formatted("turns").alias("f")).select(conversation, "f.*")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` plus what it says: the turns with their texts unescaped, and all text under the loss mask."""
    @F.pandas_udf(READ)
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([
            {"turns": [{"role": unescape(role), "text": unescape(body)} for role, body in _TURN.findall(text)],
             "loss_text": "".join(unescape(text[s["start"] : s["end"]]) for s in found)}
            for text, found in zip(texts, spans, strict=True)], columns=READ.names)

    return formatted.withColumn("r", read("formatted", "loss_spans")).select("*", "r.*").drop("r")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain-text conversations, reads them back and sums up what was read."""
    read = read_conversations(format_conversations(turns.withColumn("parts", text_part())))
    flat = F.array_join(F.flatten(F.transform("turns", lambda t: F.array(t.role, F.lit("\n"), t.text, F.lit("\n")))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
