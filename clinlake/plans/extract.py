"""Extraction jobs: state lookups, run accounting and incremental runs.

The archived pages of a run stand in for the server's answers, so a run can
be replayed and checked; :mod:`clinlake.sources.paged_api` fetches the same
pages from a live server.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.context import INITIAL_LOAD_DATE, RESOURCES, RunContext, path_exists, use_utc
from clinlake.operators import bundles, chains
from clinlake.operators import ingest as I
from clinlake.plans import DEFAULT_RUN_TS, sqlref
from clinlake.sinks.archive import write_raw_archive
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.paged_api import count_on_server, plan_even_slices, plan_slices, read_pages
from clinlake.sources.tables import bronze_table, read_table

LOG = "extract_log"
PAGES = "bundle_pages"
LOG_TABLE = "extract_log"

# Default page cap per slice of a capped run.
DEFAULT_MAX_PAGES = 3


class ExtractionFailed(RuntimeError):
    """Raised after a run's outcome is logged when some resource failed."""

    def __init__(self, outcomes: DataFrame, failed: list[str]):
        super().__init__(f"extraction failed for {', '.join(failed)}")
        self.outcomes = outcomes
        self.failed = failed


def read_log(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """The run log; a missing log means every resource needs an initial load.

    Rows that earlier runs logged in ``lakehouse`` are part of it.  Only a
    missing table resets the state; any read error propagates.
    """
    use_utc(spark)
    if path_exists(spark, f"{source_dir.rstrip('/')}/{LOG}.parquet"):
        log = read_table(spark, source_dir, LOG)
    else:
        log = spark.createDataFrame([], I.LOG_SCHEMA)
    return with_logged(log, lakehouse) if lakehouse else log


def with_logged(log: DataFrame, lake: Lakehouse) -> DataFrame:
    """A seed log and what runs have logged in the lakehouse since."""
    log = log.select(*I.LOG_COLUMNS)
    if not lake.exists("raw", LOG_TABLE):
        return log
    return log.unionByName(lake.read("raw", LOG_TABLE).select(*I.LOG_COLUMNS))


def lookup(spark: SparkSession, source_dir: str, resources=RESOURCES, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Each requested resource's incremental bound (NULL: initial load)."""
    return I.checkpoint_lookup(read_log(spark, source_dir, lakehouse), I.resource_list(spark, resources))


def resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each resource's next run resumes, and how many runs failed since."""
    return I.resume_points(read_log(spark, source_dir))


def next_log_ids(log: DataFrame, rows: DataFrame, order: str = "resource") -> DataFrame:
    """Number new log rows after the largest stored log id."""
    start = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    return rows.withColumn("log_id", start + F.row_number().over(Window.orderBy(order)))


def upsert(spark: SparkSession, source_dir: str, resource: str = "Patient", run_id: str = "run-manual",
           status: str = I.SUCCESS, last_page: int = 3, total_records: int = 60,
           run_ts: datetime = DEFAULT_RUN_TS, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Record one resource's run outcome and return the resulting state of every resource."""
    lake = lakehouse or Lakehouse.isolated(spark, "extract")
    log = read_log(spark, source_dir, lake)
    row = next_log_ids(log, I.log_row(spark, resource, run_id, status, last_page, total_records, run_ts)
                        .drop("log_id")).select(*I.LOG_COLUMNS)
    lake.append(row, "raw", LOG_TABLE)
    return I.extraction_state(read_log(spark, source_dir, lake))


def updated_since_bound(spark: SparkSession, source_dir: str, resource: str = "Observation",
                        run_ts: datetime = DEFAULT_RUN_TS, overlap: timedelta = timedelta()) -> DataFrame:
    """Bronze rows a run at ``run_ts`` must fetch for ``resource``, given the stored bound.

    Records can arrive after the bound with an earlier update time.  With an
    ``overlap`` the window starts that much earlier, and entries that were loaded
    up to the bound are left out, so late ones come once.
    """
    bound = lookup(spark, source_dir, [resource]).select("incremental_from").scalar()
    rows = bronze_table(spark, source_dir, resource)
    last_updated = F.col("meta.lastUpdated")
    if overlap:
        known = rows.where(F.col("load_timestamp") <= bound)
        rows = I.unseen_entries(I.incremental_filter(rows, bound - F.lit(overlap), run_ts, last_updated), known)
        return rows.select("load_timestamp", "row_hash", "id", last_updated.alias("last_updated"))
    return I.incremental_filter(rows, bound, run_ts, last_updated).select(
        "load_timestamp", "row_hash", "id", last_updated.alias("last_updated"))


def run_status(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None,
               raise_on_failure: bool = False) -> DataFrame:
    """Per extraction run and resource: status, completed pages and records before any failure.

    The outcomes are recorded in the lakehouse's run log.  With
    ``raise_on_failure`` a failed run then raises ``ExtractionFailed``, which holds
    all outcomes.
    """
    lake = lakehouse or Lakehouse.isolated(spark, "extract")
    use_utc(spark)
    pages = I.distinct_pages(bundles.parse_pages(read_table(spark, source_dir, PAGES)))
    out = I.run_outcomes(I.fetched_pages(pages)).select(
        "resource", "run_id", "status",
        F.col("pages_fetched").alias("last_page"),
        F.col("records_fetched").alias("total_records"))
    out = out.checkpoint(eager=True)
    started = read_table(spark, source_dir, PAGES).groupBy("resource", "run_id").agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("_last"))
    rows = out.join(started, ["resource", "run_id"], "left").select(
        "run_id", "resource", "started_at",
        F.col("_last").cast("string").alias("last_successful_run"),
        F.lit(None).cast("string").alias("incremental_from"), "last_page", "total_records", "status")
    lake.append(next_log_ids(read_log(spark, source_dir, lake), rows, "started_at").select(*I.LOG_COLUMNS), "raw", LOG_TABLE)
    failed = [r.resource for r in out.where(F.col("status") == I.FAILED).select("resource").distinct().collect()]
    if failed and raise_on_failure:
        raise ExtractionFailed(out, failed)
    return out


def latest_run(pages: DataFrame) -> str:
    """Id of the most recently fetched run in an archive."""
    return pages.agg(F.max_by("run_id", F.struct("fetched_at", "page_id"))).first()[0]


def run_extraction(spark: SparkSession, pages: DataFrame, log: DataFrame, ctx: RunContext,
                   lake: Lakehouse, max_pages: int | None = None, archive_root: str | None = None,
                   raise_on_failure: bool = True) -> DataFrame:
    """Replay one run against its archived pages: archive, log and report each resource.

    Each slice is read in page order until an error (or the page cap).  A
    failed or truncated resource keeps its previous bound; a successful one
    advances to the run time.  The outcome is logged before a failure is
    raised.
    """
    log = with_logged(log, lake)
    parsed = bundles.parse_pages(pages.where(F.col("run_id") == ctx.run_id))
    fetched = I.fetched_pages(I.distinct_pages(parsed), max_pages)
    bounds = I.successful_bounds(log).select("resource", F.col("incremental_from").alias("_bound"))
    advance = (F.col("status") == I.SUCCESS) & ~F.col("truncated")
    outcomes = (I.run_outcomes(fetched).join(bounds, "resource", "left")
                .withColumn("next_from", F.when(advance, F.lit(ctx.run_ts).cast("timestamp"))
                            .otherwise(F.col("_bound"))).drop("_bound")).checkpoint(eager=True)
    if archive_root:
        reached = fetched.where("reached").select("page_id")
        write_raw_archive(parsed.join(reached, "page_id", "left_semi").drop(bundles.PAGE), archive_root)
    rows = outcomes.select(
        F.col("run_id"), "resource", F.lit(ctx.run_ts).cast("timestamp").alias("started_at"),
        F.lit(ctx.run_ts.isoformat()).alias("last_successful_run"),
        F.col("next_from").cast("string").alias("incremental_from"),
        F.col("pages_fetched").alias("last_page"), F.col("records_fetched").alias("total_records"),
        "status")
    lake.append(next_log_ids(log, rows).select(*I.LOG_COLUMNS), "raw", LOG_TABLE)
    failed = [r.resource for r in outcomes.where(F.col("status") == I.FAILED).select("resource").collect()]
    if failed and raise_on_failure:
        raise ExtractionFailed(outcomes, failed)
    return outcomes


def incremental(spark: SparkSession, source_dir: str, run_id: str | None = None,
                run_ts: datetime = DEFAULT_RUN_TS, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replay one extraction run per resource and report each outcome and next bound."""
    log = read_log(spark, source_dir)
    pages = read_table(spark, source_dir, PAGES)
    ctx = RunContext.start(run_ts, run_id or latest_run(pages))
    lake = lakehouse or Lakehouse.isolated(spark, "extract")
    try:
        out = run_extraction(spark, pages, log, ctx, lake, archive_root=f"{lake.root}/archive")
    except ExtractionFailed as failure:
        out = failure.outcomes
    return out.select("resource", "run_id", "status", "pages_fetched", "records_fetched",
                      F.col("next_from").alias("incremental_from"))


def capped(spark: SparkSession, source_dir: str, run_id: str | None = None,
           max_pages: int = DEFAULT_MAX_PAGES, run_ts: datetime = DEFAULT_RUN_TS,
           lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replay a run with a per-slice page cap; a cut-short resource keeps its bound."""
    log = read_log(spark, source_dir)
    pages = read_table(spark, source_dir, PAGES)
    ctx = RunContext.start(run_ts, run_id or latest_run(pages))
    lake = lakehouse or Lakehouse.isolated(spark, "extract")
    out = run_extraction(spark, pages, log, ctx, lake, max_pages=max_pages, raise_on_failure=False)
    return out.select("resource", "pages_fetched", "records_fetched", "truncated", "status", "next_from")


def chain_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page reached by following next links from each chain's first page."""
    use_utc(spark)
    nodes = chains.page_nodes(bundles.parse_pages(read_table(spark, source_dir, PAGES)))
    return chains.rank_chains(nodes)


# Reference SQL (DuckDB) stating what each job returns, over extract_log and bundle_pages.
_LATEST_SUCCESS = """ok AS (SELECT * FROM extract_log WHERE upper(status) = 'SUCCESS'
        QUALIFY row_number() OVER (PARTITION BY resource ORDER BY started_at DESC, log_id DESC) = 1)"""

LOOKUP_SQL = f"""WITH {_LATEST_SUCCESS}
SELECT r.resource, ok.started_at AS incremental_from
FROM (VALUES ('Patient'), ('Encounter'), ('Observation'), ('Condition')) r(resource)
LEFT JOIN ok USING (resource)"""

RESUME_SQL = f"""WITH {_LATEST_SUCCESS},
res AS (SELECT DISTINCT resource FROM extract_log),
failed AS (SELECT resource, run_id, started_at FROM extract_log WHERE upper(status) = 'FAILED')
SELECT res.resource, ok.run_id AS last_success_run,
       coalesce(ok.started_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS resume_from,
       ok.started_at IS NULL AS resume_inclusive,
       (SELECT count(DISTINCT f.run_id) FROM failed f
         WHERE f.resource = res.resource AND (ok.started_at IS NULL OR f.started_at > ok.started_at))::BIGINT
         AS failed_runs_since
FROM res LEFT JOIN ok USING (resource)"""

UPSERT_SQL = """WITH log AS (
    SELECT log_id, run_id, resource, started_at, upper(status) AS status, last_page, total_records FROM extract_log
    UNION ALL SELECT (SELECT coalesce(max(log_id), 0) + 1 FROM extract_log), 'run-manual', 'Patient',
                     TIMESTAMPTZ '2026-08-06 00:00:00+00', 'SUCCESS', 3, 60),
latest AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY resource ORDER BY started_at DESC, log_id DESC) = 1),
bound AS (SELECT resource, max(started_at) AS next_from FROM log WHERE status = 'SUCCESS' GROUP BY 1)
SELECT latest.resource, run_id, status, last_page, total_records, bound.next_from
FROM latest LEFT JOIN bound USING (resource)"""

UPDATED_SINCE_BOUND_SQL = f"""WITH {_LATEST_SUCCESS},
b AS (SELECT (SELECT started_at FROM ok WHERE resource = 'Observation') AS bound),
r AS (SELECT load_timestamp, row_hash, id, meta.lastUpdated AS last_updated,
             {sqlref.instant('meta.lastUpdated')} AS ts FROM bronze_observation)
SELECT load_timestamp, row_hash, id, last_updated FROM r, b
WHERE (CASE WHEN b.bound IS NULL THEN ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE ts > b.bound END)
  AND ts <= {sqlref.RUN_TS}"""

_DISTINCT_PAGES = f"""{sqlref.pages_json()},
pages AS (SELECT resource, run_id, slice_id, page_number, min(page_id) AS page_id FROM pj GROUP BY ALL),
meta AS (SELECT p.*, NOT {sqlref.is_bundle()} AS error, {sqlref.entry_count()} AS entries,
                {sqlref.link_url('next')} AS next_url
         FROM pages p JOIN pj USING (page_id)),
seq AS (SELECT *, row_number() OVER (PARTITION BY resource, run_id, slice_id ORDER BY page_number) AS seq,
               min(CASE WHEN error THEN page_number END) OVER (PARTITION BY resource, run_id, slice_id) AS first_error
        FROM meta)"""

RUN_STATUS_SQL = f"""WITH {_DISTINCT_PAGES}
SELECT resource, run_id,
       CASE WHEN bool_or(error) THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       count(*) FILTER (WHERE NOT error AND (first_error IS NULL OR page_number < first_error))::BIGINT AS last_page,
       coalesce(sum(entries) FILTER (WHERE NOT error AND (first_error IS NULL OR page_number < first_error)), 0)::BIGINT
         AS total_records
FROM seq GROUP BY ALL"""


def _run_sql(cap: int | None) -> str:
    """One run of bundle_pages (the latest fetched) replayed, optionally with a page cap."""
    capped = f"seq <= {cap}" if cap else "true"
    return f"""WITH {_DISTINCT_PAGES}, {_LATEST_SUCCESS},
r AS (SELECT run_id FROM bundle_pages ORDER BY fetched_at DESC, page_id DESC LIMIT 1),
s AS (SELECT seq.*, min(CASE WHEN error THEN seq END) OVER (PARTITION BY resource, run_id, slice_id) AS first_error_seq
      FROM seq WHERE run_id = (SELECT run_id FROM r)),
f AS (SELECT *, (first_error_seq IS NULL OR seq <= first_error_seq) AND {capped} AS reached FROM s),
o AS (SELECT resource, run_id,
             CASE WHEN bool_or(reached AND error) THEN 'FAILED' ELSE 'SUCCESS' END AS status,
             count(*) FILTER (WHERE reached AND NOT error)::BIGINT AS pages_fetched,
             coalesce(sum(entries) FILTER (WHERE reached AND NOT error), 0)::BIGINT AS records_fetched,
             coalesce(bool_or({f"seq = {cap}" if cap else "false"} AND reached AND NOT error AND next_url IS NOT NULL), false)
               AS truncated
      FROM f GROUP BY ALL)
SELECT o.*, CASE WHEN o.status = 'SUCCESS' AND NOT o.truncated THEN {sqlref.RUN_TS} ELSE ok.started_at END AS next_from
FROM o LEFT JOIN ok USING (resource)"""


INCREMENTAL_SQL = f"""SELECT resource, run_id, status, pages_fetched, records_fetched, next_from AS incremental_from
FROM ({_run_sql(None)})"""

CAPPED_SQL = f"""SELECT resource, pages_fetched, records_fetched, truncated, status, next_from
FROM ({_run_sql(DEFAULT_MAX_PAGES)})"""

CHAIN_PAGES_SQL = f"""WITH RECURSIVE {sqlref.pages_json()},
nodes AS (SELECT resource, run_id, slice_id, page_number, min(page_id) AS page_id FROM pj GROUP BY ALL),
n AS (SELECT nodes.*, NOT {sqlref.is_bundle()} AS error,
             CASE WHEN {sqlref.is_bundle()} THEN {sqlref.entry_count()} END AS entries,
             {sqlref.link_url('self')} AS self_url, {sqlref.link_url('next')} AS next_url
      FROM nodes JOIN pj USING (page_id)),
answers AS (SELECT resource, run_id, slice_id, self_url, min(page_id) AS page_id FROM n
            WHERE self_url IS NOT NULL GROUP BY ALL),
walk(resource, run_id, slice_id, position, page_id, path) AS (
    SELECT resource, run_id, slice_id, 1::BIGINT, page_id, [page_id] FROM n WHERE page_number = 1
    UNION ALL
    SELECT w.resource, w.run_id, w.slice_id, w.position + 1, a.page_id, list_append(w.path, a.page_id)
    FROM walk w JOIN n ON n.page_id = w.page_id
    JOIN answers a ON a.resource = w.resource AND a.run_id = w.run_id AND a.slice_id = w.slice_id
                   AND a.self_url = n.next_url
    WHERE NOT n.error AND NOT list_contains(w.path, a.page_id))
SELECT w.resource, w.run_id, w.slice_id, w.position, w.page_id, n.entries, n.error
FROM walk w JOIN n USING (page_id)"""


def live_pages(spark: SparkSession, log: DataFrame, base_url: str, ctx: RunContext, slices_per_resource: int = 4,
               page_size: int = 500, transport: str = "http", records_per_slice: int | None = None, **options) -> DataFrame:
    """Pages that a live server returns for everything changed since each resource's bound in ``log``.

    Slices are equal in time; with ``records_per_slice`` the server's record
    counts decide instead, so that a busy day is spread over several tasks.
    They are checkpointed, so the server is read exactly once however many steps use them.
    """
    stored = I.resource_list(spark, RESOURCES).join(I.successful_bounds(log), "resource", "left")
    # Collected times are naive and in the machine's zone; slices are cut in UTC.
    bounds = {r.resource: r.incremental_from and r.incremental_from.astimezone(timezone.utc) for r in stored.collect()}
    if records_per_slice:
        count = count_on_server(base_url, {"transport": transport, **options})
        slices = plan_even_slices(bounds, ctx.run_ts, INITIAL_LOAD_DATE, count, records_per_slice, page_size)
    else:
        slices = plan_slices(bounds, ctx.run_ts, INITIAL_LOAD_DATE, slices_per_resource, page_size)
    fetched = read_pages(spark, base_url, slices, transport, **options)
    return fetched.select(
        F.xxhash64(F.lit(ctx.run_id), "resource", "slice_id", "page_number").alias("page_id"),
        "resource", F.lit(ctx.run_id).alias("run_id"), "slice_id", "page_number",
        F.col("url").alias("source_file"), "fetched_at", "request_params",
        F.coalesce(F.col("body"), F.lit("")).alias("body")).checkpoint(eager=True)


def fetch_live(spark: SparkSession, source_dir: str, base_url: str, run_ts: datetime | None = None,
               slices_per_resource: int = 4, page_size: int = 500, transport: str = "http",
               lakehouse: Lakehouse | None = None, raise_on_failure: bool = True, **options) -> DataFrame:
    """Fetch all four resources from a live server in parallel time slices, archive and log them.

    Each resource's window runs from its stored bound (or the initial load
    date) to the run time, cut into disjoint slices that executors fetch.
    The fetched pages are checkpointed once, so the server is read exactly
    once however many steps use them; then they are archived by resource,
    date and run, each resource's outcome is logged (a failure keeps the old
    bound), and a failure is raised after logging.
    """
    ctx = RunContext.start(run_ts)
    lake = lakehouse or Lakehouse.isolated(spark, "extract")
    log = read_log(spark, source_dir)
    pages = live_pages(spark, with_logged(log, lake), base_url, ctx, slices_per_resource, page_size, transport, **options)
    return run_extraction(spark, pages, log, ctx, lake, archive_root=f"{lake.root}/archive",
                          raise_on_failure=raise_on_failure)


def checkpoint_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resource: the extraction checkpoint as the run log implies it.

    The latest logged run (by start, then log id) gives the run id, status
    (upper case), pages and records; the bound is the start of the latest
    successful run, NULL when the resource still needs an initial load.
    """
    return I.extraction_state(read_log(spark, source_dir))


CHECKPOINT_STATE_SQL = """WITH log AS (SELECT log_id, run_id, resource, started_at, upper(status) AS status, last_page,
                    total_records FROM extract_log),
latest AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY resource ORDER BY started_at DESC, log_id DESC) = 1),
bound AS (SELECT resource, max(started_at) AS next_from FROM log WHERE status = 'SUCCESS' GROUP BY 1)
SELECT latest.resource, run_id, status, last_page, total_records, bound.next_from
FROM latest LEFT JOIN bound USING (resource)"""
