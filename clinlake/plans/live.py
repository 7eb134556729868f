"""Jobs that follow a live server: its change stream, and time windows for a parallel first load."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.context import INITIAL_LOAD_DATE, RESOURCES, shared_work_dir, use_utc
from clinlake.functions import clean_trim, parse_instant
from clinlake.operators import versions as V
from clinlake.operators.slices import even_slices
from clinlake.plans import DEFAULT_RUN_TS, sqlref
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table
from clinlake.streaming.live_changes import TABLE, follow

EXCHANGE = "server_exchange"
EXCHANGE_SCHEMA = ("exchange_id bigint, run_id string, resource string, slice_id bigint, requested_at timestamp, "
                   "request_url string, request_params string, status bigint, body string")


def record_versions(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Every version of every record in a server's recorded answers, read as a stream; the latest ones are current.

    Progress is kept in the lakehouse: later calls read only new files of answers.
    """
    use_utc(spark)
    lake = lakehouse or Lakehouse.isolated(spark, "versions")
    shared_work_dir(spark, "versions")  # makes sure that there is a checkpoint folder
    answers = (spark.readStream.schema(EXCHANGE_SCHEMA).option("maxFilesPerTrigger", "100")
               .parquet(f"{source_dir.rstrip('/')}/{EXCHANGE}.parquet*").where("status = 200")
               .select("resource", F.col("exchange_id").alias("answer_id"), "requested_at", "body"))
    follow(answers, lake, f"{lake.root}/_versions")
    if not lake.exists("bronze", TABLE):
        lake.append(V.delivered_versions(spark.createDataFrame([], "resource string, answer_id bigint, requested_at timestamp, body string")),
                    "bronze", TABLE)
    return V.with_current(lake.read("bronze", TABLE)).select(
        *V.VERSION, F.col("answer_id").alias("first_exchange_id"), "is_current", "record")


def slice_plan(spark: SparkSession, source_dir: str, start: datetime = INITIAL_LOAD_DATE, end: datetime = DEFAULT_RUN_TS,
               most: int = 500) -> DataFrame:
    """Time windows with at most ``most`` records each for a first load; bronze tells when each record was last updated."""
    use_utc(spark)
    parts = [bronze_table(spark, source_dir, r).select(F.lit(r).alias("resource"), clean_trim(F.col("id")).alias("id"),
                                                       parse_instant(F.col("meta.lastUpdated")).alias("updated")) for r in RESOURCES]
    updates = reduce(DataFrame.unionByName, parts).where("id IS NOT NULL").groupBy("resource", "id").agg(F.max("updated").alias("updated"))
    return even_slices(updates, RESOURCES, start.astimezone(timezone.utc), end.astimezone(timezone.utc), most)


# Reference SQL (DuckDB) stating what the jobs return.
RECORD_VERSIONS_SQL = f"""WITH bundle_pages AS (SELECT *, body AS b FROM server_exchange WHERE status = 200), {sqlref.pages_json()},
v AS (SELECT resource, trim(json_extract_string(e, '$.resource.id'), ' ') AS record_id,
             json_extract_string(e, '$.resource.meta.versionId') AS version_id,
             {sqlref.instant("json_extract_string(e, '$.resource.meta.lastUpdated')")} AS last_updated, requested_at, exchange_id
      FROM ent WHERE {sqlref.is_bundle()}),
d AS (SELECT resource, record_id, version_id, last_updated,
             arg_min(exchange_id, (requested_at, exchange_id)) AS first_exchange_id
      FROM v WHERE record_id IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY resource, record_id
                             ORDER BY last_updated DESC NULLS LAST, version_id DESC NULLS LAST) = 1 AS is_current
FROM d"""

SLICE_PLAN_SQL = f"""WITH RECURSIVE ids AS ({" UNION ALL ".join(
    f"SELECT '{r}' AS resource, trim(id, ' ') AS id, {sqlref.instant('meta.lastUpdated')} AS t FROM bronze_{r.lower()}" for r in RESOURCES)}),
u AS (SELECT resource, max(t) AS t FROM ids WHERE id IS NOT NULL GROUP BY resource, id),
s AS (SELECT resource, greatest(ceil(epoch(t)), epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') + 1)::BIGINT AS second, count(*) AS n
      FROM u WHERE t BETWEEN TIMESTAMPTZ '2026-07-01 00:00:00+00' AND {sqlref.RUN_TS} GROUP BY ALL),
w(resource, low, high, n) AS (
    SELECT r.resource, epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00')::BIGINT, epoch({sqlref.RUN_TS})::BIGINT,
           (SELECT coalesce(sum(s.n), 0)::BIGINT FROM s WHERE s.resource = r.resource)
    FROM (VALUES ('Patient'), ('Encounter'), ('Observation'), ('Condition')) r(resource)
    UNION ALL
    SELECT c.resource, c.low, c.high, coalesce(sum(s.n), 0)::BIGINT
    FROM (SELECT resource, CASE WHEN half = 0 THEN low ELSE (low + high) // 2 END AS low,
                 CASE WHEN half = 0 THEN (low + high) // 2 ELSE high END AS high
          FROM w, (VALUES (0), (1)) h(half) WHERE w.n > 500 AND w.high - w.low > 1) c
    LEFT JOIN s ON s.resource = c.resource AND s.second > c.low AND s.second <= c.high GROUP BY ALL)
SELECT resource, row_number() OVER (PARTITION BY resource ORDER BY low)::BIGINT AS slice_number,
       to_timestamp(low) AS from_time, to_timestamp(high) AS to_time, n AS records
FROM w WHERE n <= 500 OR high - low <= 1"""
