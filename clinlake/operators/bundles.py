"""Raw-to-bronze operators over archived search-result pages.

A page is parsed once (``page`` VARIANT column); exploding, hashing and
flattening read paths from that variant.  Nothing here shuffles: bronze
loading is a narrow map over pages, so it scales with the archive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.functions import bundle as B
from clinlake.functions import clean_trim, naming, parse_instant

PAGE = "page"
ENTRY = "entry"


def parse_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed page (NULL when the body is not valid JSON)."""
    return pages.withColumn(PAGE, B.parse_body(F.col(body)))


def observe_unparsed(parsed: DataFrame, name: str = "unparsed_pages") -> tuple[DataFrame, Observation]:
    """Count pages whose body does not parse as the DataFrame is computed.

    The count is read from the returned ``Observation`` after the caller's
    action, so bad pages are reported without a separate pass over the data.
    """
    obs = Observation(name)
    counted = parsed.observe(obs, F.count_if(F.col(PAGE).isNull()).alias("unparsed"),
                             F.count(F.lit(1)).alias("pages"))
    return counted, obs


def with_report(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach ``observation`` as ``df.unparsed_pages``; ``.get`` holds the counts after an action."""
    df.unparsed_pages = observation
    return df


def quarantine(parsed: DataFrame) -> DataFrame:
    """Pages that cannot be loaded, with the reason: invalid_json or not_bundle."""
    reason = (F.when(F.col(PAGE).isNull(), F.lit("invalid_json"))
              .when(~B.is_bundle(F.col(PAGE)), F.lit("not_bundle")))
    return (parsed.select("page_id", "resource", "run_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def loadable(parsed: DataFrame) -> DataFrame:
    """Pages that parse as a Bundle (empty ones included)."""
    return parsed.where(B.is_bundle(F.col(PAGE)))


def require_entries(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Pages whose top-level ``entry`` is a non-NULL array (empty ones kept).

    In strict mode an input where no page has entries raises ``ValueError``;
    this check runs one small ``isEmpty`` action on the filtered pages.
    """
    out = parsed.where(B.entry_array(F.col(PAGE)).isNotNull())
    if strict and out.isEmpty():
        raise ValueError("no archived page has an entry field")
    return out


def explode_entries(parsed: DataFrame, *carry: str) -> DataFrame:
    """One row per entry with its 0-based ``entry_index``; empty or absent arrays give none."""
    return parsed.select(*carry, F.posexplode(B.entry_array(F.col(PAGE))).alias("entry_index", ENTRY))


def bronze_envelope(entries: DataFrame, load_ts: datetime) -> DataFrame:
    """Fixed bronze envelope: lineage keys, digest, ids and the resource as JSON text.

    Keeping the resource as text means a new source field can never break an
    append; typed columns are a projection of it (:func:`flatten_resources`).
    """
    e = F.col(ENTRY)
    return entries.select(
        "page_id",
        F.col("entry_index").cast("int").alias("entry_index"),
        "resource",
        F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
        B.entry_digest(e).alias("row_hash"),
        B.entry_text(e, "$.fullUrl").alias("api_url"),
        B.entry_text(e, "$.resource.id").alias("id"),
        B.entry_text(e, "$.resource.meta.lastUpdated").alias("last_updated"),
        B.canonical_json(B.resource_of(e)).alias("resource_json"),
    )


def bronze_load(pages: DataFrame, load_ts: datetime) -> DataFrame:
    """Archived pages to one hashed, stamped bronze row per entry."""
    return bronze_envelope(explode_entries(parse_pages(pages), "page_id", "resource"), load_ts)


def flatten_resources(entries: DataFrame, schema: StructType, *carry: str) -> DataFrame:
    """Lift each entry's resource fields to typed columns; ``fullUrl`` becomes ``api_url``.

    Fields absent from the JSON are NULL; unknown fields and other entry
    fields (``search``) are dropped.
    """
    r = F.try_variant_get(F.col(ENTRY), "$.resource", schema.simpleString())
    return entries.select(*carry, B.entry_text(F.col(ENTRY), "$.fullUrl").alias("api_url"),
                          r.alias("_r")).select(*carry, "api_url", "_r.*")


LINEAGE = ("page_id", "page_number", "run_id", "api_url_or_params")


def first_requests(pages: DataFrame) -> DataFrame:
    """The request that began each chain of pages (search parameters are sent on the first request only)."""
    return (pages.where((F.col("page_number") == 1) & F.col("request_params").isNotNull())
            .groupBy("resource", "run_id", "slice_id")
            .agg(F.min_by("request_params", "page_id").alias("api_url_or_params")))


def with_requests(parsed: DataFrame) -> DataFrame:
    """Pages with the request that began their chain."""
    return _joined_requests(parsed, first_requests(parsed))


def _joined_requests(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    # A chain has thousands of pages and one request: requests go to the pages, so no body is
    # shuffled and a long chain's pages stay spread over all tasks.
    return parsed.join(F.broadcast(requests), ["resource", "run_id", "slice_id"], "left")


def provenance(pages: DataFrame) -> DataFrame:
    """Per record: the page, run and request that delivered its newest version, and when it was first seen.

    Newest is the latest lastUpdated instant, then fetch time, then page id.  Entries are reduced to one row per
    record before requests are joined, and page bodies are never shuffled.
    """
    entry = F.col(ENTRY)
    page = ("page_id", "run_id", "slice_id", "page_number", "source_file")
    seen = explode_entries(parse_pages(pages), "resource", "fetched_at", *page).select(
        "resource", clean_trim(B.entry_text(entry, "$.resource.id")).alias("record_id"), "fetched_at",
        F.struct(parse_instant(B.entry_text(entry, "$.resource.meta.lastUpdated")).alias("last_updated"),
                 F.col("fetched_at").alias("extraction_timestamp"), *page).alias("_delivery"))
    newest = (seen.where(F.col("record_id").isNotNull()).groupBy("resource", "record_id")
              .agg(F.max("_delivery").alias("_delivery"), F.min("fetched_at").alias("first_extracted")))
    return (newest.select("resource", "record_id", "_delivery.*", "first_extracted")
            .join(first_requests(pages), ["resource", "run_id", "slice_id"], "left")
            .select("resource", "record_id", "last_updated", "page_id", "run_id", "page_number", "source_file",
                    "api_url_or_params", "extraction_timestamp", "first_extracted"))


def typed_bronze_rows(parsed: DataFrame, resource: str, resource_schema: StructType) -> DataFrame:
    """Entries of one resource's parsed pages in the shape of its bronze table.

    ``load_timestamp`` is the page's ``fetched_at`` and ``row_hash`` the digest
    of the key-sorted entry.  The lineage columns name the page, run and request
    that delivered the entry; ``load_timestamp`` is also its extraction time.
    """
    return _typed_entries(with_requests(parsed.where(F.col("resource") == resource)), resource_schema)


def typed_page_rows(pages: DataFrame, resource: str, resource_schema: StructType) -> DataFrame:
    """Like :func:`typed_bronze_rows`, for pages that are not parsed yet; a page that is no JSON names no request.

    Pages are chosen by their plain columns first, so other resources' bodies are not parsed, and
    only the first pages of chains are parsed for their requests.
    """
    chosen = pages.where(F.col("resource") == resource)
    first = parse_pages(chosen.where((F.col("page_number") == 1) & F.col("request_params").isNotNull()))
    requests = first_requests(first.where(F.col(PAGE).isNotNull()))
    return _typed_entries(_joined_requests(parse_pages(chosen), requests), resource_schema)


def _typed_entries(pages: DataFrame, resource_schema: StructType) -> DataFrame:
    entries = explode_entries(pages, *LINEAGE, "fetched_at")
    entries = entries.withColumn("row_hash", B.entry_digest(F.col(ENTRY)))
    flat = flatten_resources(entries, resource_schema, "fetched_at", "row_hash", *LINEAGE)
    return flat.select(F.col("fetched_at").alias("load_timestamp"), "row_hash", "api_url",
                       *resource_schema.fieldNames(), *LINEAGE)


def lineage_enrich(parsed: DataFrame, load_ts: datetime, run_id: str) -> DataFrame:
    """Entries with their resource digest and lineage columns.

    ``api_url_or_params`` is the request of page 1 of the same chain (the
    search parameters are sent on the first request only).
    """
    entries = explode_entries(with_requests(parsed), "page_id", "resource", "page_number", "fetched_at",
                              "api_url_or_params")
    return (entries
            .select("page_id",
                    F.col("entry_index").cast("int").alias("entry_index"),
                    B.resource_digest(F.col(ENTRY)).alias("row_hash"),
                    F.col("resource").alias("resource_name"),
                    "page_number",
                    "api_url_or_params",
                    F.col("fetched_at").alias("extraction_timestamp"),
                    F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
                    F.lit(run_id).alias("ingestion_run_id")))


def batch_rows(pages: DataFrame, load_ts: datetime) -> DataFrame:
    """Bronze rows with the batch partition columns and the page's metadata."""
    parsed = parse_pages(pages)
    entries = explode_entries(parsed, "page_id", "resource", "page_number", "source_file", "fetched_at")
    return entries.select(
        "page_id",
        F.col("entry_index").cast("int").alias("entry_index"),
        "page_number",
        F.col("resource").alias("resource_name"),
        naming.utc_date_text(F.col("fetched_at")).alias("extraction_date"),
        B.entry_text(F.col(ENTRY), "$.resource.id").alias("id"),
        B.entry_text(F.col(ENTRY), "$.fullUrl").alias("api_url"),
        "source_file",
        F.col("fetched_at").alias("extraction_timestamp"),
        F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
        B.entry_digest(F.col(ENTRY)).alias("row_hash"),
    )


def batch_manifest(written: DataFrame, created_at: datetime) -> DataFrame:
    """Describe every written batch from the rows actually written (one per page)."""
    return (written.groupBy("page_id", "resource_name", "page_number", "source_file", "extraction_timestamp")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select("page_id",
                    F.col("resource_name").alias("resource"),
                    "page_number",
                    "record_count",
                    "source_file",
                    naming.batch_file_name(F.col("page_number")).alias("parquet_file"),
                    "extraction_timestamp",
                    F.lit(created_at).cast("timestamp").alias("created_at")))


def partition_keys(pages: DataFrame) -> DataFrame:
    """Archive date folder and five-digit raw and batch file names of each page."""
    iso = naming.iso_utc_text(F.col("fetched_at"))
    return pages.select(
        "page_id",
        naming.utc_date_text(F.col("fetched_at")).alias("raw_date"),
        naming.raw_file_name(F.col("page_number")).alias("raw_file"),
        naming.text_before_t(iso).alias("bronze_date"),
        naming.batch_file_name(F.col("page_number")).alias("batch_file"),
    )
