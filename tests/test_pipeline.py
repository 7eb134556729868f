"""Whole-pipeline jobs: streaming ingest restarts, refresh reruns and the full reload."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinlake.context import RunContext, path_exists
from clinlake.functions.fingerprint import row_digest
from clinlake.operators import bundles, ingest
from clinlake.plans import DEFAULT_RUN_TS, extract, history, pipeline
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import read_table
from tests.conftest import assert_matches_sql, spark_rows


def test_full_reload_matches_reference_sql(spark, sf001):
    assert_matches_sql(pipeline.full_reload(spark, sf001), sf001, pipeline.FULL_RELOAD_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_end_to_end_matches_reference_sql_and_reruns(spark, request, folder):
    source = request.getfixturevalue(folder)
    lake = Lakehouse.isolated(spark, "e2e-test")
    first = pipeline.end_to_end(spark, source, lakehouse=lake)
    assert_matches_sql(first, source, pipeline.END_TO_END_SQL)
    first_rows = sorted(map(tuple, first.collect()))
    appended = lake.read("bronze", "patient").count()
    second = pipeline.end_to_end(spark, source, lakehouse=lake)
    assert sorted(map(tuple, second.collect())) == first_rows
    assert lake.read("bronze", "patient").count() == appended
    broken = {r.resource for r in extract.run_status(spark, source).where("status = 'FAILED'").collect()}
    log = lake.read("raw", "extract_log").collect()
    assert len(log) == len({r.log_id for r in log}) == 8
    assert all((r.status == "FAILED") == (r.resource in broken) for r in log)


def test_jobs_share_one_lakehouse(spark, odd):
    lake = Lakehouse.isolated(spark, "shared-test")
    pipeline.full_reload(spark, odd, lakehouse=lake)
    first = pipeline.end_to_end(spark, odd, lakehouse=lake).count()
    rows = lake.read("bronze", "observation").count()
    extract.upsert(spark, odd, run_id="run-own", lakehouse=lake)
    assert pipeline.end_to_end(spark, odd, lakehouse=lake).count() == first
    pipeline.full_reload(spark, odd, lakehouse=lake)
    assert lake.read("bronze", "observation").count() >= rows > 0
    assert set(bundles.LINEAGE) <= set(lake.read("bronze", "observation").columns)
    log = lake.read("raw", "extract_log").collect()
    assert len(log) == len({r.log_id for r in log}) == 9
    bound = extract.lookup(spark, odd, ["Patient"], lakehouse=lake).first().incremental_from
    assert bound.astimezone(dt.timezone.utc) == DEFAULT_RUN_TS


def test_incremental_history_resumes_after_the_last_applied_load(spark, odd, tmp_path):
    bronze = pq.read_table(os.path.join(odd, "bronze_patient.parquet"))
    early = dt.datetime(2026, 7, 20, tzinfo=dt.timezone.utc)
    pq.write_table(bronze.filter(pc.less(bronze["load_timestamp"], pa.scalar(early, bronze.schema.field("load_timestamp").type))),
                   tmp_path / "bronze_patient.parquet")
    os.symlink(os.path.join(odd, "patient_history.parquet"), tmp_path / "patient_history.parquet")
    lake = Lakehouse.isolated(spark, "resume-test")
    first = spark_rows(history.incremental(spark, str(tmp_path), lakehouse=lake))
    early_loads = lake.read("silver", history.APPLIED_LOADS_TABLE).count()
    whole = spark_rows(history.incremental(spark, odd, lakehouse=lake))
    assert whole == spark_rows(history.incremental(spark, odd)) != first
    assert spark_rows(history.incremental(spark, odd, lakehouse=lake)) == whole
    loads = [r[0] for r in lake.read("silver", history.APPLIED_LOADS_TABLE).collect()]
    assert len(loads) == len(set(loads)) > early_loads > 0


def test_cap_counts_pages_and_not_their_numbers(spark):
    # made-up slice whose third page was never archived
    pages_read = spark.createDataFrame(
        [("Patient", "r", 0, n, n, False, 5, "next") for n in (1, 2, 4, 5)],
        "resource string, run_id string, slice_id long, page_number long, page_id long, error boolean, entries long, next_url string")
    out = ingest.run_outcomes(ingest.fetched_pages(pages_read, cap=3)).first()
    assert (out.pages_fetched, out.truncated) == (3, True)


def test_paths_without_scheme_are_sought_on_the_default_filesystem(spark, odd):
    session = spark.newSession()
    # a filesystem of its own that shows the folder under another name
    session.conf.set("fs.viewfs.mounttable.lake.link./data", f"file://{os.path.realpath(odd)}")
    session.conf.set("fs.defaultFS", "viewfs://lake/")
    assert path_exists(session, "/data/extract_log.parquet") and not path_exists(session, odd)


def test_fingerprint_sees_one_microsecond(spark):
    def digest(micros):
        df = spark.sql(f"SELECT timestamp_micros({micros}) AS t, array(timestamp_micros({micros})) AS a")
        return df.select(row_digest(df).alias("d")).first().d

    assert digest(1_000_000_000) != digest(1_000_000_001)


def _parses(body: str) -> bool:
    try:
        json.loads(body)
        return True
    except ValueError:
        return False


def test_failed_run_keeps_bound_and_raises_after_logging(spark):
    # made-up archive for the test: one slice of two 5-entry pages, then a broken page
    entry = '{"fullUrl": "u", "resource": {"resourceType": "Patient", "id": "1"}}'
    body = '{"resourceType": "Bundle", "link": [], "entry": [' + ",".join([entry] * 5) + "]}"
    rows = [(1, "Patient", "run-2", 0, 1, "f1", DEFAULT_RUN_TS, None, body),
            (2, "Patient", "run-2", 0, 2, "f2", DEFAULT_RUN_TS, None, body),
            (3, "Patient", "run-2", 0, 3, "f3", DEFAULT_RUN_TS, None, '{"resourceType": "Bund')]
    page_df = spark.createDataFrame(rows, "page_id bigint, resource string, run_id string, slice_id bigint, "
                                    "page_number bigint, source_file string, fetched_at timestamp, "
                                    "request_params string, body string")
    bound = dt.datetime(2026, 7, 10, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(1, "run-1", "Patient", bound, "x", None, 1, 5, "success")],
        "log_id bigint, run_id string, resource string, started_at timestamp, last_successful_run string, "
        "incremental_from string, last_page bigint, total_records bigint, status string")
    lake = Lakehouse.isolated(spark, "fail-test")
    with pytest.raises(extract.ExtractionFailed) as failure:
        extract.run_extraction(spark, page_df, log, RunContext.start(DEFAULT_RUN_TS, "run-2"), lake)
    out = failure.value.outcomes.first()
    assert (out.status, out.pages_fetched, out.records_fetched) == ("FAILED", 2, 10)
    assert out.next_from.replace(tzinfo=dt.timezone.utc) == bound
    logged = lake.read("raw", "extract_log").first()
    assert (logged.status, logged.last_page, logged.total_records, logged.log_id) == ("FAILED", 2, 10, 2)


def test_refresh_stops_at_first_failing_resource(spark, odd):
    inputs = pipeline.RefreshInputs(
        pages=read_table(spark, odd, "bundle_pages"),
        log=read_table(spark, odd, "extract_log"),
        # the Observation table is left out on purpose so that resource fails
        bronze={r: read_table(spark, odd, f"bronze_{r.lower()}") for r in ("Patient", "Encounter", "Condition")},
        history=read_table(spark, odd, "patient_history"),
    )
    lake = Lakehouse.isolated(spark, "stop-test")
    with pytest.raises(KeyError):
        pipeline.refresh(spark, inputs, lake, RunContext.start(DEFAULT_RUN_TS, "run-stop"))
    logged = {r.resource: r.status for r in lake.read("raw", "extract_log").collect()}
    assert set(logged) == {"Patient", "Encounter", "Observation"} and logged["Observation"] == "FAILED"
    assert lake.exists("silver", "encounter") and not lake.exists("silver", "condition")
    assert not lake.exists("gold", "patient_summary")


def test_refresh_can_version_every_entity(spark, odd):
    lake = Lakehouse.isolated(spark, "versioned-test")
    pipeline.end_to_end(spark, odd, lakehouse=lake, versioned=("Patient", "Encounter", "Observation", "Condition"))
    for table, key in (("encounter_history", "encounter_id"), ("observation_history", "observation_id"),
                       ("condition_history", "condition_id")):
        hist = lake.read("silver", table)
        silver_rows = lake.read("silver", table.replace("_history", ""))
        assert hist.count() == silver_rows.count()
        assert hist.groupBy(key).agg(F.count_if("is_current").alias("n")).where("n != 1").isEmpty()
    again = pipeline.end_to_end(spark, odd, lakehouse=lake, versioned=("Patient", "Encounter"))
    assert again.count() > 0
    assert lake.read("silver", "encounter_history").where(~F.col("is_current")).isEmpty()
