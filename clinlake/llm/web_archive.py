"""Derived records of a web archive: metadata and plain text for each stored response.

Every derivative names the response that it came from (WARC-Refers-To, with the
target's address and date), so it can be traced, and keeps the source's headers and
digests. Ids are derived from the response's id, so a rerun makes equal records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.batches import slices

RECORD = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("target_uri", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())), T.StructField("content", T.BinaryType())])

#: Elements whose content is not text of the page; comments have no name.
_HIDDEN = re.compile(r"<!--|<(script|style|template|noscript|head)\b", re.I)
_CLOSING = {"": re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I)
                                     for name in ("script", "style", "template", "noscript", "head", "title")}}
#: Elements that end a line.
_BLOCK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|pre|blockquote|title)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[ \t\r\f\v]+")
_TITLE = re.compile(r"<title[^>]*>", re.I)


def digest(content: bytes) -> str:
    """The labelled form that archive headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def without_hidden(page: str) -> str:
    """``page`` with a space for each comment, script and the like; those that never end stay.

    An ending that is missing is sought once, so the time grows with the length only.
    """
    parts, kept, at, endless = [], 0, 0, set()
    while opening := _HIDDEN.search(page, at):
        name, at = (opening[1] or "").lower(), opening.end()
        closing = None if name in endless else _CLOSING[name].search(page, at)
        if closing:
            parts += page[kept:opening.start()], " "
            kept = at = closing.end()
        else:
            endless.add(name)
    return "".join(parts) + page[kept:]


def plain_text(page: str) -> str:
    """Visible text of an HTML page, a line for each block."""
    shown = without_hidden(page)
    end = shown.rfind(">") + 1  # no tag ends beyond, so none is sought there
    bare = _TAG.sub("", _BLOCK.sub("\n", shown[:end])) + shown[end:]
    lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape(bare).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str:
    """The text of the title element, empty without one."""
    opening = _TITLE.search(page, 0, page.rfind(">") + 1)
    closing = opening and _CLOSING["title"].search(page, opening.end())
    return html.unescape(page[opening.end():closing.start()]).strip() if closing else ""


def split_response(content: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Header fields, with names in lower case, and the body of a stored HTTP response."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return [(name.strip().lower(), value.strip()) for name, _, value in fields], body


def derivatives(record_id: str | None, uri: str | None, date: str | None, content: bytes | None,
                block_digest: str | None = None, payload_digest: str | None = None) -> list[tuple]:
    """The metadata and conversion records of one response."""
    fields, body = split_response(content or b"")
    joined: dict[str, str] = {}
    for name, value in fields:
        joined[name] = f"{joined[name]}, {value}" if name in joined else value
    charset = re.search(r"charset=[\"']?([\w-]+)", joined.get("content-type", ""))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):  # no such charset, or one that isn't for pages
        page = body.decode("utf-8", "replace")
    text = plain_text(page).encode("utf-8", "replace")
    digests = {"source-block-digest": block_digest or digest(content or b""), "source-payload-digest": payload_digest or digest(body)}
    source = {**digests, **{f"source-{name}": value for name, value in joined.items()}}
    facts = [*digests.items(), *((f"source-{name}", value) for name, value in fields), ("title", page_title(page)), ("text-length", str(len(text)))]
    metadata = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in facts).encode("utf-8", "replace")
    out = []
    for kind, mime, block in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", text)):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id or uri}#{kind}')}>"
        other = {"metadata": "conversion", "conversion": "metadata"}[kind]
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": record_id, "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": date, "WARC-Target-URI": uri, "WARC-Date": date, "Content-Type": mime,
            "WARC-Concurrent-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id or uri}#{other}')}>",
            "WARC-Block-Digest": digest(block), "Content-Length": str(len(block)), **source}
        out.append((own, kind, record_id, uri, [(k, v) for k, v in headers.items() if v is not None], block))
    return out


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response of (record_id, target_uri, date, content); other columns are ignored.

    Null contents count as empty; null ids, addresses and dates give records
    without those headers. Repeated responses give repeated records. Digests that the
    archive holds are carried over from the text columns block_digest and payload_digest, if
    there are any, and computed where they are missing. A header field that occurs several
    times has a line for each value in the metadata, and one joined value among the headers.
    """
    stored = [F.col(c).cast("string") if c in responses.columns else F.lit(None).cast("string").alias(c) for c in ("block_digest", "payload_digest")]

    def run(batches):
        for part in slices(batches, "content"):
            rows = [r for row in zip(*(part.column(i).to_pylist() for i in range(6)), strict=True) for r in derivatives(*row)]
            kinds = [pa.string()] * 4 + [pa.map_(pa.string(), pa.string()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=RECORD.names)

    return responses.select("record_id", "target_uri", "date", F.col("content").cast("binary"), *stored).mapInArrow(run, RECORD)
