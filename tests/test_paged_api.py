"""The paged-search data source follows next links slice by slice on executors."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from clinlake.context import INITIAL_LOAD_DATE
from clinlake.plans import extract, pipeline
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.paged_api import full_url, plan_slices, read_pages, url_key
from tests.conftest import assert_matches_sql

BASE = "https://records.example.test/api"


def save(folder, url, body):
    with open(os.path.join(folder, url_key(url)), "w", encoding="utf-8") as fh:
        fh.write(body)


def test_slices_are_disjoint_and_cover_the_window():
    run_ts = dt.datetime(2026, 8, 6, tzinfo=dt.timezone.utc)
    bound = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    slices = plan_slices({"Patient": None, "Encounter": bound}, run_ts, INITIAL_LOAD_DATE, 3, 20)
    first = [s["params"]["_lastUpdated"] for s in slices if s["resource"] == "Patient"]
    assert first[0][0] == "ge2026-07-01" and first[-1][1] == f"le{run_ts.isoformat()}"
    for a, b in zip(first, first[1:]):
        assert a[1][2:] == b[0][2:] and b[0].startswith("gt")
    assert [s["params"]["_lastUpdated"][0] for s in slices if s["resource"] == "Encounter"][0] == \
        f"gt{bound.isoformat()}"


def test_reads_each_chain_in_order_and_stops_at_errors(spark, sf001):
    # pages of recorded searches from the archive play the server; the URLs are made up for the test
    frame = pd.read_parquet(os.path.join(sf001, "bundle_pages.parquet"))
    folder = tempfile.mkdtemp(prefix="server-")
    run_ts = dt.datetime(2026, 8, 6, tzinfo=dt.timezone.utc)
    runs = frame.drop_duplicates(["resource", "run_id"]).groupby("resource").head(1)
    slices, expected = [], {}
    for i, row in enumerate(runs.itertuples()):
        chain = frame[(frame.resource == row.resource) & (frame.run_id == row.run_id)].sort_values("page_number")
        chain = chain.drop_duplicates("page_number")
        params = {"_count": 20, "_lastUpdated": [f"gt{row.run_id}", f"le{run_ts.isoformat()}"]}
        url = full_url(f"{BASE}/{row.resource}", params)
        count = 0
        for page in chain.itertuples():
            save(folder, url, page.body)
            count += 1
            try:
                parsed = json.loads(page.body)
            except ValueError:
                break
            if parsed.get("resourceType") != "Bundle":
                break
            nxt = [l["url"] for l in parsed.get("link") or [] if l.get("relation") == "next"]
            if not nxt:
                break
            url = nxt[0]
            if any(l.get("url") == url for l in parsed.get("link") or [] if l.get("relation") == "self"):
                break
        expected[(row.resource, i)] = count
        slices.append({"resource": row.resource, "slice_id": i, "params": params})
    got = read_pages(spark, BASE, slices, "files", folder=folder).collect()
    counts = {}
    for r in got:
        counts[(r.resource, r.slice_id)] = max(counts.get((r.resource, r.slice_id), 0), r.page_number)
        assert (r.request_params is not None) == (r.page_number == 1)
    assert counts == expected


def test_live_fetch_archives_and_logs_each_resource(spark):
    # made-up server answers for the test: one Patient page chain of two pages
    folder = tempfile.mkdtemp(prefix="server-")
    source = tempfile.mkdtemp(prefix="no-log-")
    run_ts = dt.datetime(2026, 8, 6, tzinfo=dt.timezone.utc)
    slices = plan_slices({"Patient": None}, run_ts, INITIAL_LOAD_DATE, 1, 20)
    first = full_url(f"{BASE}/Patient", slices[0]["params"])
    entry = '{"resource": {"resourceType": "Patient", "id": "p1"}}'
    save(folder, first, '{"resourceType": "Bundle", "link": [{"relation": "next", "url": "u2"}], '
                        f'"entry": [{entry}, {entry}]}}')
    save(folder, "u2", f'{{"resourceType": "Bundle", "entry": [{entry}]}}')
    for resource in ("Encounter", "Observation", "Condition"):
        params = plan_slices({resource: None}, run_ts, INITIAL_LOAD_DATE, 1, 20)[0]["params"]
        save(folder, full_url(f"{BASE}/{resource}", params), '{"resourceType": "Bundle", "entry": []}')
    lake = Lakehouse.isolated(spark, "live-test")
    out = extract.fetch_live(spark, source, BASE, run_ts=run_ts, slices_per_resource=1, page_size=20,
                             transport="files", folder=folder, lakehouse=lake)
    got = {r.resource: (r.status, r.pages_fetched, r.records_fetched) for r in out.collect()}
    assert got == {"Patient": ("SUCCESS", 2, 3), "Encounter": ("SUCCESS", 1, 0),
                   "Observation": ("SUCCESS", 1, 0), "Condition": ("SUCCESS", 1, 0)}
    assert lake.read("raw", "extract_log").count() == 4
    assert spark.read.parquet(f"{lake.root}/archive").count() == 5


def test_live_fetch_reaches_gold_and_continues_from_its_bound(spark):
    # made-up server answers for the test: a first load, then one changed patient
    folder = tempfile.mkdtemp(prefix="server-")
    first = dt.datetime(2026, 8, 6, tzinfo=dt.timezone.utc)
    lake = Lakehouse.isolated(spark, "live-gold")
    for bound, run_ts, gender in ((None, first, "male"), (first, first + dt.timedelta(days=1), "female")):
        for resource in ("Patient", "Encounter", "Observation", "Condition"):
            params = plan_slices({resource: bound}, run_ts, INITIAL_LOAD_DATE, 1, 20)[0]["params"]
            entry = ('{"resource": {"resourceType": "Patient", "id": "p1", "gender": "%s", "meta": {"lastUpdated": "%s"}}}'
                     % (gender, run_ts.isoformat())) if resource == "Patient" else ""
            save(folder, full_url(f"{BASE}/{resource}", params), '{"resourceType": "Bundle", "entry": [%s]}' % entry)
        gold = pipeline.fetch_and_refresh(spark, BASE, lake, run_ts, slices_per_resource=1, page_size=20,
                                          transport="files", folder=folder)
        assert [(r.patient_id, r.gender.lower()) for r in gold.collect()] == [("p1", gender)]
    assert {r.status for r in lake.read("raw", "extract_log").collect()} == {"SUCCESS"}


def test_recorded_runs_build_a_lake_once(spark, sf001, tmp_path):
    exchange = pq.read_table(f"{sf001}/server_exchange.parquet")
    runs = sorted(set(exchange["run_id"].to_pylist()))[:2]
    pq.write_table(exchange.filter(pc.is_in(exchange["run_id"], pa.array(runs))), tmp_path / "server_exchange.parquet")
    lake = Lakehouse.isolated(spark, "exchange")
    stored = []
    for _ in range(2):
        gold = pipeline.replay_exchange(spark, str(tmp_path), lakehouse=lake)
        assert_matches_sql(gold, str(tmp_path), pipeline.EXCHANGE_SQL)
        stored.append([lake.read("bronze", "patient").count(), lake.read("silver", "patient_history").count(),
                       lake.read("raw", "extract_log").count()])
    assert stored[0] == stored[1] and stored[0][2] == 8
