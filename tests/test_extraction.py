"""Extraction state rules on small hand-made logs and pages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clinlake.context import RunContext
from clinlake.operators import bundles
from clinlake.operators import ingest as I
from clinlake.plans import extract
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import read_table

UTC = dt.timezone.utc
LOG = ("log_id bigint, run_id string, resource string, started_at timestamp, last_successful_run string, "
       "incremental_from string, last_page bigint, total_records bigint, status string")
PAGES = ("page_id bigint, resource string, run_id string, slice_id bigint, page_number bigint, "
         "source_file string, fetched_at timestamp, request_params string, body string")


def test_bound_is_inclusive_only_on_a_first_load(spark):
    initial = dt.datetime(2026, 7, 1, tzinfo=UTC)
    run_ts = dt.datetime(2026, 8, 1, tzinfo=UTC)
    rows = spark.createDataFrame([("a", "2026-07-01T00:00:00Z"), ("b", "2026-07-01T00:00:00+00:00"),
                                  ("c", "2026-06-30T23:59:59Z"), ("d", None), ("e", "junk"),
                                  ("f", "2026-08-01T00:00:01Z")], "id string, lu string")
    first = I.incremental_filter(rows, F.lit(None).cast("timestamp"), run_ts, F.col("lu"), initial)
    assert sorted(r.id for r in first.collect()) == ["a", "b"]
    later = I.incremental_filter(rows, F.lit(initial).cast("timestamp"), run_ts, F.col("lu"), initial)
    assert later.isEmpty()


def test_lookup_ignores_failures_and_case(spark):
    t = [dt.datetime(2026, 7, d, tzinfo=UTC) for d in (1, 2, 3)]
    log = spark.createDataFrame([
        (1, "r1", "Patient", t[0], "x", None, 1, 1, "success"),
        (2, "r2", "Patient", t[1], "x", None, 1, 1, "FAILED"),
        (3, "r3", "Encounter", t[2], "x", None, 1, 1, "FAILED"),
        (4, "r1", "Patient", t[0], "x", None, 1, 1, "success"),
    ], LOG)
    got = {r.resource: r.incremental_from for r in
           I.checkpoint_lookup(log, I.resource_list(spark, ["Patient", "Encounter", "patient"])).collect()}
    assert got == {"Patient": t[0].replace(tzinfo=None), "Encounter": None, "patient": None}
    resume = {r.resource: r for r in I.resume_points(log).collect()}
    assert resume["Patient"].failed_runs_since == 1 and not resume["Patient"].resume_inclusive
    assert resume["Encounter"].resume_inclusive and resume["Encounter"].failed_runs_since == 1


def test_missing_log_means_initial_load(spark):
    empty_folder = tempfile.mkdtemp(prefix="no-log-")
    got = extract.lookup(spark, empty_folder).collect()
    assert len(got) == 4 and all(r.incremental_from is None for r in got)
    assert os.listdir(empty_folder) == []


def test_capped_run_is_truncated_and_keeps_its_bound(spark):
    # made-up chain for the test: three pages linked by next, each with one entry
    def page(n, nxt):
        link = f', "link": [{{"relation": "next", "url": "p{nxt}"}}]' if nxt else ""
        return f'{{"resourceType": "Bundle", "entry": [{{"resource": {{"id": "{n}"}}}}]{link}}}'
    ts = dt.datetime(2026, 8, 1, tzinfo=UTC)
    pages = spark.createDataFrame([(n, "Condition", "run-9", 0, n, f"f{n}", ts, None, page(n, n + 1 if n < 3 else None))
                                   for n in (1, 2, 3)], PAGES)
    log = spark.createDataFrame([(1, "run-8", "Condition", ts - dt.timedelta(days=1), "x", None, 1, 1, "SUCCESS")],
                                LOG)
    lake = Lakehouse.isolated(spark, "cap-test")
    ctx = RunContext.start(ts, "run-9")
    capped = extract.run_extraction(spark, pages, log, ctx, lake, max_pages=2, raise_on_failure=False).first()
    assert (capped.pages_fetched, capped.records_fetched, capped.truncated, capped.status) == (2, 2, True, "SUCCESS")
    assert capped.next_from == (ts - dt.timedelta(days=1)).replace(tzinfo=None)
    whole = extract.run_extraction(spark, pages, log, ctx, lake, max_pages=3, raise_on_failure=False).first()
    assert (whole.pages_fetched, whole.truncated, whole.next_from) == (3, False, ts.replace(tzinfo=None))


def test_run_status_records_then_raises(spark, sf001):
    lake = Lakehouse.isolated(spark, "status-test")
    try:
        extract.run_status(spark, sf001, lakehouse=lake, raise_on_failure=True)
        raised = False
    except extract.ExtractionFailed as failure:
        raised = True
        assert failure.failed
    logged = lake.read("raw", "extract_log")
    statuses = {r.status for r in logged.collect()}
    assert raised == ("FAILED" in statuses)
    assert logged.count() == extract.run_status(spark, sf001).count()


def test_page_progress_is_the_same_with_tiny_blocks(spark, sf001):
    parsed = bundles.parse_pages(read_table(spark, sf001, "bundle_pages"))
    a = I.page_progress(parsed)
    b = I.page_progress(parsed, block=2)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
