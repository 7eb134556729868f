"""Append archive pages to bronze exactly once, as a restartable stream.

The archive folder is read with the file stream source; its checkpoint
records which files were processed, so a stop and restart resumes where it
left off.  Each micro-batch appends only pages whose ``page_id`` is not yet
in the bronze table, so a replayed batch (after a failure between the write
and the commit) or a rerun with a fresh checkpoint adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.context import utc_now
from clinlake.operators import bundles
from clinlake.sinks.tables import Lakehouse

PAGE_SCHEMA = ("page_id bigint, resource string, run_id string, slice_id bigint, page_number bigint, "
               "source_file string, fetched_at timestamp, request_params string, body string")
BRONZE_COLUMNS = ("page_id", "entry_index", "resource", "row_hash", "api_url", "id",
                  "last_updated", "load_timestamp")
BRONZE_ENTRY_SCHEMA = ("page_id bigint, entry_index int, resource string, row_hash string, api_url string, "
                       "id string, last_updated string, load_timestamp timestamp")


@dataclass
class IngestReport:
    """What the micro-batches did: pages seen, pages that did not parse, rows appended."""

    batches: int = 0
    pages: int = 0
    unparsed: int = 0
    appended: int = 0
    per_batch: list = field(default_factory=list)


# Archive files per micro-batch: bounds the size of each batch when catching up on a backlog.
MAX_FILES_PER_TRIGGER = 1000


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                file_filter: str | None = None) -> DataFrame:
    """Archive pages as a stream over the Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest_batch(pages: DataFrame, lake: Lakehouse, table: str, report: IngestReport) -> None:
    """Append the entries of pages not yet ingested; count pages that do not parse."""
    load_ts = utc_now()
    parsed = bundles.parse_pages(pages).persist()
    try:
        stats = parsed.agg(F.count(F.lit(1)).alias("pages"),
                           F.count_if(F.col(bundles.PAGE).isNull()).alias("unparsed"),
                           F.min("page_id").alias("lo"), F.max("page_id").alias("hi")).first()
        rows = bundles.bronze_envelope(bundles.explode_entries(parsed, "page_id", "resource"), load_ts)
        rows = rows.select(*BRONZE_COLUMNS)
        if lake.exists("bronze", table) and stats["pages"]:
            # Archive page ids grow with time, so bounding the lookup to this batch's id
            # range lets Parquet statistics skip the files of earlier batches.
            lo, hi = stats["lo"], stats["hi"]
            done = (lake.read("bronze", table).where(F.col("page_id").between(lo, hi))
                    .select("page_id").distinct())
            rows = rows.join(done, "page_id", "left_anti")
        rows = rows.persist()
        appended = rows.count()
        if appended:
            lake.append(rows, "bronze", table)
        rows.unpersist()
    finally:
        parsed.unpersist()
    report.batches += 1
    report.pages += stats["pages"]
    report.unparsed += stats["unparsed"]
    report.appended += appended
    report.per_batch.append((stats["pages"], stats["unparsed"], appended))


def run_ingest(spark: SparkSession, source: str, lake: Lakehouse, checkpoint: str,
               table: str = "entries", max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
               file_filter: str | None = None) -> IngestReport:
    """Process every archive file not yet recorded in ``checkpoint``, then stop."""
    report = IngestReport()
    query = (page_stream(spark, source, max_files_per_trigger, file_filter).writeStream
             .foreachBatch(lambda df, _epoch: ingest_batch(df, lake, table, report))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return report
