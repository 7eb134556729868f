"""Extraction state and run accounting: checkpoints, run status, page progress.

The extraction state is an append-only run log (one row per resource and
run); the current state of a resource is its latest row, and its incremental
bound is the start of its latest successful run.  A run fetches records up
to its own start, so that start is the next lower bound, and a failed run
never moves the bound.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.context import INITIAL_LOAD_DATE, RESOURCES
from clinlake.functions import bundle as B
from clinlake.functions import parse_instant
from clinlake.operators.bundles import PAGE

SUCCESS = "SUCCESS"
FAILED = "FAILED"
LOG_COLUMNS = ("log_id", "run_id", "resource", "started_at", "last_successful_run",
               "incremental_from", "last_page", "total_records", "status")
LOG_SCHEMA = ("log_id bigint, run_id string, resource string, started_at timestamp, "
              "last_successful_run string, incremental_from string, last_page bigint, "
              "total_records bigint, status string")


def is_success(status: Column) -> Column:
    return F.coalesce(F.upper(status) == F.lit(SUCCESS), F.lit(False))


def is_failed(status: Column) -> Column:
    return F.coalesce(F.upper(status) == F.lit(FAILED), F.lit(False))


def _latest_order() -> Column:
    return F.struct(F.col("started_at"), F.col("log_id"))


def resource_list(spark: SparkSession, resources=RESOURCES) -> DataFrame:
    """The requested resource names as a one-column DataFrame (a small parameter list)."""
    return spark.createDataFrame([(r,) for r in resources], "resource string")


def successful_bounds(log: DataFrame) -> DataFrame:
    """Per resource: ``started_at`` and ``run_id`` of its latest successful run."""
    ok = log.where(is_success(F.col("status")))
    return ok.groupBy("resource").agg(
        F.max_by(F.struct("started_at", "run_id"), _latest_order()).alias("_last"),
    ).select("resource", F.col("_last.started_at").alias("incremental_from"),
             F.col("_last.run_id").alias("last_success_run"))


def checkpoint_lookup(log: DataFrame, requested: DataFrame) -> DataFrame:
    """Each requested resource's incremental bound, NULL when it needs an initial load."""
    bounds = successful_bounds(log).select("resource", "incremental_from")
    return requested.join(bounds, "resource", "left").select("resource", "incremental_from")


def extraction_state(log: DataFrame) -> DataFrame:
    """Per resource: its latest logged outcome and its incremental bound (``next_from``)."""
    return log.groupBy("resource").agg(
        F.max_by(F.struct("run_id", F.upper("status").alias("status"), "last_page", "total_records"),
                 _latest_order()).alias("_latest"),
        F.max(F.when(is_success(F.col("status")), F.col("started_at"))).alias("next_from"),
    ).select("resource", "_latest.run_id", "_latest.status", "_latest.last_page",
             "_latest.total_records", "next_from")


def log_row(spark: SparkSession, resource: str, run_id: str, status: str, last_page: int,
            total_records: int, run_ts: datetime, last_successful_run: str | None = None,
            incremental_from: str | None = None, log_id: int | None = None) -> DataFrame:
    """One run-log row describing a resource's run outcome."""
    return spark.createDataFrame(
        [(log_id, run_id, resource, run_ts, last_successful_run or run_ts.isoformat(),
          incremental_from, last_page, total_records, status.upper())], LOG_SCHEMA)


def resume_points(log: DataFrame) -> DataFrame:
    """Per resource: the bound the next run resumes from, and failures since the last success."""
    bounds = successful_bounds(log)
    resources = log.select("resource").distinct()
    failed = (log.where(is_failed(F.col("status")))
              .select("resource", "run_id", F.col("started_at").alias("_failed_at")))
    joined = resources.join(bounds, "resource", "left")
    counts = (joined.join(failed, "resource", "left")
              .groupBy("resource", "last_success_run", "incremental_from")
              .agg(F.count_distinct(F.when(
                  F.col("incremental_from").isNull() | (F.col("_failed_at") > F.col("incremental_from")),
                  F.col("run_id"))).alias("failed_runs_since")))
    return counts.select(
        "resource", "last_success_run",
        F.coalesce(F.col("incremental_from"), F.lit(INITIAL_LOAD_DATE).cast("timestamp")).alias("resume_from"),
        F.col("incremental_from").isNull().alias("resume_inclusive"),
        F.col("failed_runs_since").cast("bigint").alias("failed_runs_since"),
    )


def incremental_filter(rows: DataFrame, bound: Column, run_ts: datetime,
                       last_updated: Column, initial: datetime = INITIAL_LOAD_DATE) -> DataFrame:
    """Rows updated after ``bound`` (or on/after ``initial`` when NULL) and up to ``run_ts``."""
    ts = parse_instant(last_updated)
    lower = F.when(bound.isNull(), ts >= F.lit(initial).cast("timestamp")).otherwise(ts > bound)
    return rows.where(lower & (ts <= F.lit(run_ts).cast("timestamp")))


def unseen_entries(rows: DataFrame, known: DataFrame) -> DataFrame:
    """One row for each entry digest of ``rows`` that ``known`` lacks: the one loaded first."""
    first = rows.groupBy("row_hash").agg(F.min_by(F.struct(*rows.columns), "load_timestamp").alias("_row"))
    return first.join(known.select("row_hash"), "row_hash", "left_anti").select("_row.*")


def answered_pages(exchange: DataFrame) -> DataFrame:
    """Recorded requests as archive pages, numbered along their slice's chain.

    A request without a proper answer (timeout, error status) has an empty body and so counts as a broken page.
    A request recorded twice gives copies of one page.  Each chain was fetched one request at a time by one task.
    """
    chain = Window.partitionBy("run_id", "resource", "slice_id").orderBy("requested_at", "request_url")
    numbers = exchange.select("exchange_id", F.dense_rank().over(chain).cast("bigint").alias("page_number"))
    return exchange.join(numbers, "exchange_id").select(
        F.col("exchange_id").alias("page_id"), "resource", "run_id", "slice_id", "page_number",
        F.col("request_url").alias("source_file"), F.col("requested_at").alias("fetched_at"), "request_params",
        F.coalesce(F.when(F.col("status") == 200, F.col("body")), F.lit("")).alias("body"))


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """Page metadata, one row per (resource, run, slice, page number); copies are one page."""
    meta = parsed.select(
        "resource", "run_id", "slice_id", "page_number", "page_id",
        (~B.is_bundle(F.col(PAGE))).alias("error"),
        B.entry_count(F.col(PAGE)).alias("entries"),
        B.next_link(F.col(PAGE)).alias("next_url"),
    )
    return (meta.groupBy("resource", "run_id", "slice_id", "page_number")
            .agg(F.min_by(F.struct("page_id", "error", "entries", "next_url"), "page_id").alias("p"))
            .select("resource", "run_id", "slice_id", "page_number", "p.*"))


def fetched_pages(pages: DataFrame, cap: int | None = None) -> DataFrame:
    """Mark each page of each slice as read, failed or never fetched.

    Within a slice pages are read in page-number order (a page's number is
    its position in the slice's chain); the first error stops the slice, and
    a cap stops it after ``cap`` pages, whatever their numbers.  The first error per slice is a
    partially aggregated per-slice table joined back to the pages, so even a
    slice holding most pages never lands in one task.
    """
    slices = ("resource", "run_id", "slice_id")
    first_error = (pages.where(F.col("error")).groupBy(*slices)
                   .agg(F.min("page_number").alias("_first_error")))
    out = pages.join(first_error, list(slices), "left")
    reached = F.col("_first_error").isNull() | (F.col("page_number") <= F.col("_first_error"))
    if cap is not None:
        # Only the first ``cap`` pages of a slice are ranked: the limit applies before the shuffle.
        rank = F.row_number().over(Window.partitionBy(*slices).orderBy("page_number"))
        first = pages.select(*slices, "page_number").withColumn("seq", rank).where(F.col("seq") <= cap)
        out = out.join(first, [*slices, "page_number"], "left")
        reached = reached & F.col("seq").isNotNull()
    # A capped slice is cut short when its last allowed page was read and links onward.
    truncated = F.lit(False) if cap is None else (
        (F.col("seq") == F.lit(cap)) & reached & ~F.col("error") & F.col("next_url").isNotNull())
    return out.withColumns({
        "reached": reached,
        "completed": reached & ~F.col("error"),
        "truncated": truncated,
    })


def run_outcomes(fetched: DataFrame) -> DataFrame:
    """Per resource and run: status, completed pages and records on them, truncation."""
    return fetched.groupBy("resource", "run_id").agg(
        F.when(F.bool_or(F.col("reached") & F.col("error")), F.lit(FAILED)).otherwise(F.lit(SUCCESS)).alias("status"),
        F.count_if(F.col("completed")).cast("bigint").alias("pages_fetched"),
        F.coalesce(F.sum(F.when(F.col("completed"), F.col("entries"))), F.lit(0)).cast("bigint").alias("records_fetched"),
        F.bool_or(F.col("truncated")).alias("truncated"),
    )


# Pages per block when numbering the pages of a run: bounds any one window's input.
PROGRESS_BLOCK = 4096


def page_progress(parsed: DataFrame, block: int = PROGRESS_BLOCK) -> DataFrame:
    """Sequence number and running record total of each page within its resource and run.

    Computed in levels so no task holds a whole run or slice: each slice is
    cut into blocks of ``block`` page numbers, block totals are aggregated,
    offsets are accumulated over the (few) blocks of a run, and the per-page
    numbering runs within one block.
    """
    meta = parsed.select("page_id", "resource", "run_id", "slice_id", "page_number",
                         B.entry_count(F.col(PAGE)).alias("entries"))
    meta = meta.withColumn("_block", F.floor(F.col("page_number") / F.lit(block)))
    run = ("resource", "run_id")
    part = (*run, "slice_id", "_block")
    totals = meta.groupBy(*part).agg(F.count(F.lit(1)).alias("_pages"), F.sum("entries").alias("_records"))
    before = (Window.partitionBy(*run).orderBy("slice_id", "_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*part,
                            F.coalesce(F.sum("_pages").over(before), F.lit(0)).alias("_pages_before"),
                            F.coalesce(F.sum("_records").over(before), F.lit(0)).alias("_records_before"))
    in_block = Window.partitionBy(*part).orderBy("page_number", "page_id")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = meta.select("page_id", *part, "entries",
                           F.row_number().over(in_block).alias("_seq"),
                           F.sum("entries").over(running).alias("_running"))
    return numbered.join(offsets, list(part)).select(
        "page_id", "resource", "run_id",
        (F.col("_pages_before") + F.col("_seq")).cast("bigint").alias("seq"),
        "entries",
        (F.col("_records_before") + F.col("_running")).cast("bigint").alias("running_records"),
    )
