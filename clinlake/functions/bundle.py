"""Expressions over archived search-result pages (FHIR Bundles) held as JSON text.

A page body is parsed once into a VARIANT; everything else reads paths from
it.  VARIANT objects keep their keys sorted at every depth, so ``to_json`` of
a variant is the compact, key-sorted serialisation the content digests need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINK_TYPE = "array<struct<relation:string,url:string>>"


def parse_body(body: Column) -> Column:
    """VARIANT of a page body, NULL when the text is not valid JSON."""
    return F.try_parse_json(body)


def bundle_type(page: Column) -> Column:
    """Top-level ``resourceType`` of a parsed page."""
    return F.try_variant_get(page, "$.resourceType", "string")


def is_bundle(page: Column) -> Column:
    """True for a parsed page whose top-level resourceType is exactly Bundle."""
    return F.coalesce(bundle_type(page) == F.lit("Bundle"), F.lit(False))


def entry_array(page: Column) -> Column:
    """The page's ``entry`` array as ``array<variant>``; NULL when absent or null."""
    return F.try_variant_get(page, "$.entry", "array<variant>")


def entry_count(page: Column) -> Column:
    """Entries on a page: 0 when ``entry`` is absent, null, empty or unparsed."""
    return F.coalesce(F.array_size(entry_array(page)), F.lit(0)).cast("bigint")


def link_url(page: Column, relation: str) -> Column:
    """URL of the first link whose relation equals ``relation`` (case-sensitive)."""
    links = F.try_variant_get(page, "$.link", LINK_TYPE)
    return F.get(F.filter(links, lambda l: l["relation"] == F.lit(relation)), 0)["url"]


def next_link(page: Column) -> Column:
    return link_url(page, "next")


def self_link(page: Column) -> Column:
    return link_url(page, "self")


def canonical_json(value: Column) -> Column:
    """Compact JSON with keys sorted at every depth, of a VARIANT value."""
    return F.to_json(value)


def sha256_hex(text: Column) -> Column:
    """Lowercase 64-hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)


def entry_digest(entry: Column) -> Column:
    """Digest of a whole entry (fullUrl, resource with meta, search)."""
    return sha256_hex(canonical_json(entry))


def resource_of(entry: Column) -> Column:
    return F.try_variant_get(entry, "$.resource", "variant")


def resource_digest(entry: Column) -> Column:
    """Digest of an entry's resource only, independent of how the JSON was written."""
    return sha256_hex(canonical_json(resource_of(entry)))


def entry_text(entry: Column, path: str) -> Column:
    """A scalar under ``entry`` as text, NULL when absent."""
    return F.try_variant_get(entry, path, "string")
