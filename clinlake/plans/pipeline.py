"""Whole-pipeline jobs: streaming bronze ingest, end-to-end refresh and full reload.

Each layer is written as a table and read back before the next layer uses
it, so a lost executor only recomputes from the last written layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake import specs
from clinlake.context import RESOURCES, RunContext, shared_work_dir, use_utc
from clinlake.operators import bundles, gold
from clinlake.operators import history as H
from clinlake.operators import ingest as I
from clinlake.operators import merge as M
from clinlake.operators import tallies as T
from clinlake.operators.silver import ORDER_INSTANT
from clinlake.plans import DEFAULT_RUN_TS, sqlref
from clinlake.plans.extract import live_pages, next_log_ids, with_logged
from clinlake.plans.history import extend_history, patient_batches, stored_schema
from clinlake.sinks.archive import write_raw_archive
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table, read_table
from clinlake.streaming.bronze_ingest import BRONZE_ENTRY_SCHEMA, run_ingest

PAGES = "bundle_pages"
EXCHANGE = "server_exchange"
GOLD_TABLE = "patient_summary"
HISTORY_TABLE = "patient_history"
LOG_TABLE = "extract_log"
# Key buckets of a new silver table.
KEY_BUCKETS = 16


def ingest_archive(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Stream archive pages that are not in bronze yet into it, and return the bronze table.

    Progress is kept in the lakehouse, so a restart or rerun takes up where the
    last call ended.  ``df.ingest_report`` says how many pages could not be parsed.
    """
    use_utc(spark)
    lake = lakehouse or Lakehouse.isolated(spark, "ingest")
    # The glob reads the page table whether it is one file or a folder of files.
    report = run_ingest(spark, f"{source_dir.rstrip('/')}/{PAGES}.parquet*", lake, f"{lake.root}/_stream")
    if not lake.exists("bronze", "entries"):
        out = spark.createDataFrame([], BRONZE_ENTRY_SCHEMA)
    else:
        out = lake.read("bronze", "entries")
    out.ingest_report = report
    return out


@dataclass
class RefreshInputs:
    """What a refresh starts from: newly fetched pages and the stored layers."""

    pages: DataFrame
    log: DataFrame
    bronze: dict[str, DataFrame]
    history: DataFrame


def _log_outcomes(parsed: DataFrame, ctx: RunContext, log: DataFrame, lake: Lakehouse, resources,
                  failed: tuple[str, ...] = (), log_repeats: bool = True) -> None:
    """Append one run-log row per resource with the bound it started from and its true outcome.

    A resource is FAILED if one of its pages could not be fetched or parsed, or
    if its refresh failed; it then keeps its bound.  Without
    ``log_repeats`` a run id that is already logged is not logged again.
    """
    log = with_logged(log, lake)
    bounds = I.successful_bounds(log).select("resource", F.col("incremental_from").cast("string"))
    logged = log.where((F.col("run_id") == ctx.run_id) & F.lit(not log_repeats)).select("resource")
    pages = I.fetched_pages(I.distinct_pages(parsed.where(F.col("resource").isin(*resources))))
    stats = I.run_outcomes(pages).groupBy("resource").agg(
        F.bool_or(F.col("status") == I.FAILED).alias("broken"),
        F.sum("pages_fetched").alias("last_page"), F.sum("records_fetched").alias("total_records"))
    broken = F.coalesce("broken", F.lit(False)) | F.col("resource").isin(*failed)
    rows = (I.resource_list(log.sparkSession, resources).join(logged, "resource", "left_anti")
            .join(stats, "resource", "left").join(bounds, "resource", "left")).select(
        F.lit(ctx.run_id).alias("run_id"), "resource",
        F.lit(ctx.run_ts).cast("timestamp").alias("started_at"),
        F.lit(ctx.run_ts.isoformat()).alias("last_successful_run"),
        "incremental_from",
        F.coalesce("last_page", F.lit(0)).cast("bigint").alias("last_page"),
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.when(broken, F.lit(I.FAILED)).otherwise(F.lit(I.SUCCESS)).alias("status"))
    lake.append(next_log_ids(log, rows).select(*I.LOG_COLUMNS), "raw", LOG_TABLE)


BUCKETS_NOTE = "clinlake.key_buckets"
LOADS_TABLE = "silver_loads"
TALLY_TABLE = "patient_tally"
# Whether the stored tally counts just what the silver tables hold.
TALLY_NOTE = "clinlake.tally_complete"
COUNTED = {"Encounter": "encounter_count", "Observation": "observation_count", "Condition": "condition_count"}


def build_silver(lake: Lakehouse, spec: specs.EntitySpec, bronze: DataFrame, ctx: RunContext, buckets: int = KEY_BUCKETS,
                 tie_break: str = "row_hash") -> None:
    """Write one entity's silver table anew, cut into key buckets.  Large tables want one bucket per few million keys."""
    lake.drop("silver", spec.table)
    lake.replace_parts(M.silver_versions(bronze, spec, ctx.run_ts, buckets, tie_break), "silver", spec.table, M.BUCKET)
    lake.note("silver", spec.table, BUCKETS_NOTE, str(buckets))


def merge_silver(lake: Lakehouse, spec: specs.EntitySpec, bronze: DataFrame, ctx: RunContext,
                 changes: list[DataFrame] | None = None) -> list[str]:
    """Merge bronze rows into one entity's silver table; return the key buckets written.

    Only buckets that hold keys of ``bronze`` are read, and only those in which
    a row is new or newer are written.  The table equals one built anew from all
    bronze rows, except that unchanged patients keep their ``effective_from``.  What the
    merge changes in the number of records per patient is added to ``changes``.
    """
    buckets = int(lake.note("silver", spec.table, BUCKETS_NOTE))
    fresh = M.silver_versions(bronze, spec, ctx.run_ts, buckets).checkpoint(eager=True)
    stored = lake.read("silver", spec.table)

    def within(rows: DataFrame) -> DataFrame:
        return stored.where(F.col(M.BUCKET).isin([r[0] for r in rows.select(M.BUCKET).distinct().collect()]))

    newer = M.newer_rows(within(fresh), fresh, spec.key).checkpoint(eager=True)
    if newer.isEmpty():
        return []
    if changes is not None and spec.resource in COUNTED:
        changes.append(T.changes(within(newer), newer, spec.key, COUNTED[spec.resource]).checkpoint(eager=True))
    return lake.replace_parts(M.replaced(within(newer), newer, spec.key), "silver", spec.table, M.BUCKET)


def update_tally(lake: Lakehouse, changes: list[DataFrame] | None) -> DataFrame:
    """Bring the stored counts per patient up to date with the silver tables and return them.

    Only key buckets of patients whose counts change are written.  Without
    ``changes``, or if a run stopped between silver and here, all records are counted anew.
    """
    if changes is None:
        lake.drop("silver", TALLY_TABLE)
        counts = [T.steps(lake.read("silver", specs.spec_for(r).table), name) for r, name in COUNTED.items()]
        lake.replace_parts(T.summed(counts, KEY_BUCKETS), "silver", TALLY_TABLE, M.BUCKET)
        lake.note("silver", TALLY_TABLE, BUCKETS_NOTE, str(KEY_BUCKETS))
    elif changes:
        moved = T.moved(T.summed(changes, int(lake.note("silver", TALLY_TABLE, BUCKETS_NOTE)))).checkpoint(eager=True)
        touched = [r[0] for r in moved.select(M.BUCKET).distinct().collect()]
        if touched:
            stored = lake.read("silver", TALLY_TABLE).where(F.col(M.BUCKET).isin(touched))
            sums = stored.unionByName(moved).groupBy(T.KEY, M.BUCKET).agg(*(F.sum(c).alias(c) for c in gold.COUNT_COLUMNS))
            lake.replace_parts(sums.select(*stored.columns), "silver", TALLY_TABLE, M.BUCKET)
    lake.note("silver", TALLY_TABLE, TALLY_NOTE, "yes")
    return lake.read("silver", TALLY_TABLE)


def _in_buckets(lake: Lakehouse, spec: specs.EntitySpec) -> bool:
    """Whether an entity's silver table exists in a form that batches can be merged into."""
    return lake.exists("silver", spec.table) and lake.note("silver", spec.table, BUCKETS_NOTE) is not None


def _open_tally(lake: Lakehouse) -> list[DataFrame] | None:
    """An empty list for changes to the stored tally, or None if it must be counted anew.

    From here on the tally counts as incomplete, until it is updated: a run that
    stops in between leaves a tally that the next one doesn't trust.
    """
    if not lake.exists("silver", TALLY_TABLE):
        return None
    complete = lake.note("silver", TALLY_TABLE, TALLY_NOTE) == "yes"
    lake.note("silver", TALLY_TABLE, TALLY_NOTE, "no")
    # a silver table built whole in this run leaves no list of changes
    return [] if complete and all(_in_buckets(lake, specs.spec_for(r)) for r in COUNTED) else None


def _refresh_silver(lake: Lakehouse, spec: specs.EntitySpec, seed: DataFrame, pages: DataFrame, ctx: RunContext,
                    changes: list[DataFrame] | None) -> DataFrame:
    """Bring one entity's silver table up to date with its stored bronze rows and the entries of new pages.

    Loads of the stored bronze table that silver has absorbed are skipped.
    """
    loads = seed.select(F.lit(spec.resource).alias("resource"), "load_timestamp").distinct()
    if lake.exists("silver", LOADS_TABLE):
        loads = loads.join(lake.read("silver", LOADS_TABLE), ["resource", "load_timestamp"], "left_anti")
    loads = loads.checkpoint(eager=True)
    if not _in_buckets(lake, spec):
        columns = [c for c in pages.columns if c not in bundles.LINEAGE]
        build_silver(lake, spec, seed.select(*columns).unionByName(lake.read("bronze", spec.table).select(*columns)), ctx)
    else:
        new = seed.join(loads.select("load_timestamp"), "load_timestamp", "left_semi")
        merge_silver(lake, spec, pages.select(*seed.columns).unionByName(new), ctx, changes)
    if not loads.isEmpty():
        lake.append(loads, "silver", LOADS_TABLE)
    return lake.read("silver", spec.table).drop(M.BUCKET, ORDER_INSTANT)


def _merge_history(spark: SparkSession, lake: Lakehouse, resource: str, silver_rows: DataFrame,
                   seed: DataFrame | None, ctx: RunContext) -> None:
    """Merge one entity's silver rows into its history table at the run time.

    Versions closed by earlier batches are neither read nor written.
    """
    spec = specs.spec_for(resource)
    if resource == "Patient":
        attributes, table = H.ATTRIBUTES, HISTORY_TABLE
    else:
        attributes = tuple(c.target for c in spec.columns if c.target != spec.key)
        table = f"{spec.table}_history"
    incoming = silver_rows.select(spec.key, H.DIGEST, *attributes)
    columns = (spec.key, H.DIGEST, *attributes, *H.VALIDITY)
    first = seed if seed is not None else _empty(spark, H.open_versions(incoming, ctx.run_ts).schema)
    extend_history(lake, first, lambda current: H.apply_batch(current, incoming, ctx.run_ts, spec.key, columns), table, columns)


def refresh(spark: SparkSession, inputs: RefreshInputs, lake: Lakehouse, ctx: RunContext,
            versioned: tuple[str, ...] = ("Patient",), load_ts: datetime | None = None,
            log_repeats: bool = True) -> DataFrame:
    """Extraction bookkeeping, bronze, silver, history and gold for all resources in turn.

    The fetched pages are archived by resource, date and run in one write;
    each resource's entries are then appended to bronze once (a rerun
    appends nothing) and merged into the key buckets of its silver table that
    they change; patients are merged into the history at the run
    time (``versioned`` names further entities whose history is kept the
    same way) and the gold table is overwritten.  The run log gets one row
    per resource once gold is written; the first failing resource is logged as FAILED
    and stops the run, and if gold fails, all are.  ``load_ts`` stamps the gold rows, by default with the run time;
    without ``log_repeats`` a repeated run keeps its first log rows.
    """
    shared_work_dir(spark, "refresh")  # makes sure that there is a checkpoint folder
    parsed = bundles.parse_pages(inputs.pages)
    done: list[str] = []
    resource = RESOURCES[0]
    try:
        write_raw_archive(inputs.pages, f"{lake.root}/archive")
        # Earliest fetch time per resource (one small aggregate): a lower bound of its new load times.
        earliest_by_resource = {r.resource: r.earliest for r in inputs.pages.groupBy("resource").agg(
            F.min("fetched_at").alias("earliest")).collect()}
        silver_tables: dict[str, DataFrame] = {}
        changes = _open_tally(lake)
        for resource in RESOURCES:
            silver_tables[resource] = _refresh_entity(lake, resource, inputs.bronze[resource], inputs.pages,
                                                      earliest_by_resource.get(resource), ctx, changes)
            done.append(resource)
        # Merge into the lakehouse's own histories once they exist; the stored patient table seeds its one.
        for resource in dict.fromkeys(("Patient", *versioned)):
            seed = inputs.history if resource == "Patient" else None
            _merge_history(spark, lake, resource, silver_tables[resource], seed, ctx)
        resource = None  # gold stands on all resources
        summary = gold.tallied_summary(silver_tables["Patient"], update_tally(lake, changes), load_ts or ctx.run_ts)
        lake.overwrite(summary, "gold", GOLD_TABLE)
    except Exception:
        failed = RESOURCES if resource is None else (resource,)
        _log_outcomes(parsed, ctx, inputs.log, lake, tuple(dict.fromkeys((*done, *failed))), failed, log_repeats)
        raise
    _log_outcomes(parsed, ctx, inputs.log, lake, RESOURCES, log_repeats=log_repeats)
    return lake.read("gold", GOLD_TABLE)


def _refresh_entity(lake: Lakehouse, resource: str, seed: DataFrame, pages: DataFrame, earliest: datetime | None,
                    ctx: RunContext, changes: list[DataFrame] | None) -> DataFrame:
    """Append one resource's entries to bronze and merge them into silver; return the silver rows."""
    spec = specs.spec_for(resource)
    fresh = (bundles.typed_page_rows(pages, resource, specs.resource_schema(resource))
             .dropDuplicates(["row_hash", "load_timestamp"]))
    if _in_buckets(lake, spec):  # then silver takes these rows too, not only bronze
        fresh = fresh.checkpoint(eager=True)
    columns = [c for c in fresh.columns if c not in bundles.LINEAGE]
    stored = seed.select(*columns)
    if lake.exists("bronze", spec.table):
        stored = stored.unionByName(lake.read("bronze", spec.table).select(*columns))
    # Only stored rows at or after the earliest new load time can repeat a new
    # entry; bronze is appended in load order, so Parquet statistics skip the rest.
    if earliest is not None:
        stored = stored.where(F.col("load_timestamp") >= F.lit(earliest))
    new_rows = fresh.join(stored.select("row_hash", "load_timestamp").distinct(), ["row_hash", "load_timestamp"], "left_anti")
    lake.append(new_rows, "bronze", spec.table)
    return _refresh_silver(lake, spec, seed.select(*columns), fresh, ctx, changes)


def _empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """No rows of ``schema``, in a form that the optimizer removes from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def _first_load(spark: SparkSession, pages: DataFrame) -> RefreshInputs:
    """Pages to refresh from when no tables are stored outside the lakehouse."""
    return RefreshInputs(pages, _empty(spark, I.LOG_SCHEMA),
                         {r: _empty(spark, specs.bronze_schema(r)) for r in RESOURCES}, _empty(spark, stored_schema()))


def fetch_and_refresh(spark: SparkSession, base_url: str, lake: Lakehouse, run_ts: datetime | None = None,
                      **fetching) -> DataFrame:
    """Fetch what the live server has changed since each resource's bound, refresh every layer, return gold.

    The first call on a lakehouse is an initial load; later ones are incremental.  ``fetching`` goes to
    :func:`clinlake.plans.extract.live_pages`.
    """
    use_utc(spark)
    ctx = RunContext.start(run_ts)
    log = with_logged(_empty(spark, I.LOG_SCHEMA), lake)
    return refresh(spark, _first_load(spark, live_pages(spark, log, base_url, ctx, **fetching)), lake, ctx)


def replay_exchange(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                    lakehouse: Lakehouse | None = None) -> DataFrame:
    """Build a lake from recorded server answers: a first load, then each incremental run, from fetch to gold.

    A run that failed for a resource leaves its bound, so the next run asks again; pages that were answered
    are loaded all the same.  ``run_ts`` stamps the gold rows.  Repeating the job on its lakehouse adds nothing.
    """
    use_utc(spark)
    lake = lakehouse or Lakehouse.isolated(spark, "exchange")
    shared_work_dir(spark, "exchange")  # makes sure that there is a checkpoint folder
    exchange = read_table(spark, source_dir, EXCHANGE)
    pages = I.answered_pages(exchange)
    starts = exchange.groupBy("run_id").agg(F.min(F.unix_micros("requested_at")).alias("start")).orderBy("start", "run_id")
    out = None
    for run in starts.collect():  # runs depend on the one before
        ctx = RunContext.start(datetime.fromtimestamp(run.start / 1e6, timezone.utc), run.run_id)
        inputs = _first_load(spark, pages.where(F.col("run_id") == run.run_id).checkpoint(eager=True))
        out = refresh(spark, inputs, lake, ctx, load_ts=run_ts, log_repeats=False)
    return out if out is not None else refresh(spark, _first_load(spark, pages), lake, RunContext.start(run_ts))


def end_to_end(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
               lakehouse: Lakehouse | None = None, full_refresh: bool = False,
               versioned: tuple[str, ...] = ("Patient",)) -> DataFrame:
    """Refresh every layer from the archived pages and stored tables; return the gold summary.

    With ``full_refresh`` the layer namespaces are reset first, so every
    layer table is rebuilt rather than extended.
    """
    use_utc(spark)
    inputs = RefreshInputs(
        pages=read_table(spark, source_dir, PAGES),
        log=read_table(spark, source_dir, "extract_log"),
        bronze={r: bronze_table(spark, source_dir, r) for r in RESOURCES},
        history=read_table(spark, source_dir, HISTORY_TABLE),
    )
    lake = lakehouse or Lakehouse.isolated(spark, "refresh")
    if full_refresh:
        lake.reset(("raw", "bronze", "silver", "gold"))
    return refresh(spark, inputs, lake, RunContext.start(run_ts), versioned)


def reload(spark: SparkSession, pages: DataFrame, lake: Lakehouse, ctx: RunContext) -> DataFrame:
    """Drop every layer table and rebuild bronze, silver, history and gold from pages alone.

    A page's load time is its fetch time; versions tie-break on the greatest
    page id, so pages archived twice add nothing.  The archive is read in place,
    and the run log stays: it says where the next extraction starts.
    """
    lake.ensure("raw")
    lake.reset(("bronze", "silver", "gold"))
    silver_tables = {}
    for resource in RESOURCES:
        spec = specs.spec_for(resource)
        rows = bundles.typed_page_rows(pages, resource, specs.resource_schema(resource))
        lake.overwrite(rows, "bronze", spec.table)
        bronze = lake.read("bronze", spec.table)
        build_silver(lake, spec, bronze, ctx, tie_break="page_id")
        silver_tables[resource] = lake.read("silver", spec.table)
    batches = patient_batches(lake.read("bronze", "patient"))
    empty = spark.createDataFrame([], stored_schema())
    extend_history(lake, empty, lambda current: H.apply_batches(current, batches))
    summary = gold.patient_summary(silver_tables["Patient"], silver_tables["Encounter"],
                                   silver_tables["Observation"], silver_tables["Condition"], ctx.run_ts)
    lake.overwrite(summary, "gold", GOLD_TABLE)
    return lake.read("gold", GOLD_TABLE)


def full_reload(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                lakehouse: Lakehouse | None = None) -> DataFrame:
    """Rebuild the lakehouse's layer namespaces from the page archive; return the gold summary."""
    use_utc(spark)
    lake = lakehouse or Lakehouse(spark, shared_work_dir(spark, "lakehouse"))
    return reload(spark, read_table(spark, source_dir, PAGES), lake, RunContext.start(run_ts))


# Reference SQL (DuckDB) stating what the refresh and the reload return.
def _page_entity_rows() -> str:
    """Entries of parsable pages as flat rows: resource, id, version instant and gold attributes."""
    lu = sqlref.instant("(r -> 'meta' ->> 'lastUpdated')")
    return f"""{sqlref.pages_json()},
pr AS (SELECT resource, page_id, fetched_at AS load_timestamp, e -> 'resource' AS r FROM ent),
page_rows AS (SELECT resource, page_id, load_timestamp, r ->> 'id' AS id, {lu} AS lu,
                     r ->> 'gender' AS gender, r ->> 'birthDate' AS birth_text,
                     json_extract_string(r, '$.address[0].country') AS country_text,
                     json_extract_string(r, '$.subject.reference') AS subject_ref
              FROM pr)"""


def _gold_from(rows: str, tie: str) -> str:
    """Gold summary over flat entity rows, newest version per trimmed id winning."""
    return f"""k AS (SELECT *, {sqlref.trim('id')} AS k FROM {rows} WHERE id IS NOT NULL),
w AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY resource, k
      ORDER BY lu DESC NULLS LAST, load_timestamp DESC NULLS LAST, {tie} DESC NULLS LAST) = 1),
p AS (SELECT k AS patient_id, {sqlref.gender('gender')} AS gender, {sqlref.date('birth_text')} AS birth_date,
             {sqlref.blank_null('country_text')} AS country
      FROM w WHERE resource = 'Patient'),
cnt AS (SELECT resource, {sqlref.strip_patient('subject_ref')} AS patient_id, count(*) AS n
        FROM w WHERE resource <> 'Patient' GROUP BY ALL)
SELECT p.patient_id, p.gender, p.birth_date, p.country,
       coalesce(e.n, 0)::BIGINT AS encounter_count, coalesce(o.n, 0)::BIGINT AS observation_count,
       coalesce(c.n, 0)::BIGINT AS condition_count, {sqlref.RUN_TS} AS load_timestamp
FROM p
LEFT JOIN cnt e ON e.resource = 'Encounter' AND e.patient_id = p.patient_id
LEFT JOIN cnt o ON o.resource = 'Observation' AND o.patient_id = p.patient_id
LEFT JOIN cnt c ON c.resource = 'Condition' AND c.patient_id = p.patient_id"""


FULL_RELOAD_SQL = f"WITH {_page_entity_rows()}, {_gold_from('page_rows', 'page_id')}"

_STORED_ROWS = " UNION ALL ".join(
    f"""SELECT '{r}' AS resource, row_hash, load_timestamp, id, {sqlref.instant('meta.lastUpdated')} AS lu,
       {"gender" if r == "Patient" else "NULL"} AS gender, {"birthDate" if r == "Patient" else "NULL"} AS birth_text,
       {"address[1].country" if r == "Patient" else "NULL"} AS country_text,
       {"NULL" if r == "Patient" else "subject.reference"} AS subject_ref
FROM bronze_{r.lower()}""" for r in RESOURCES)

END_TO_END_SQL = f"""WITH {_page_entity_rows()},
all_rows AS ({_STORED_ROWS}
    UNION ALL SELECT resource, NULL AS row_hash, load_timestamp, id, lu, gender, birth_text, country_text,
                     subject_ref FROM page_rows),
{_gold_from('all_rows', 'row_hash')}"""

EXCHANGE_SQL = f"""WITH bundle_pages AS (SELECT exchange_id AS page_id, resource, requested_at AS fetched_at,
       CASE WHEN status = 200 THEN body END AS body FROM server_exchange),
{_page_entity_rows()}, {_gold_from('page_rows', 'page_id')}"""
