"""Following a server: restarts, repeated and late deliveries, chains that end in themselves, even slices."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from clinlake.context import INITIAL_LOAD_DATE
from clinlake.operators import versions as V
from clinlake.operators.slices import even_slices
from clinlake.plans import extract, live
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.paged_api import full_url, plan_even_slices, plan_slices, read_pages, url_key
from clinlake.streaming.live_changes import TABLE, follow_server
from tests.conftest import assert_matches_sql, spark_rows
from tests.test_plans import plan_text

BASE = "https://records.example.test/api"
DAY = dt.timedelta(days=1)
FIRST = dt.datetime(2026, 8, 6, tzinfo=dt.timezone.utc)


def save(folder: str, url: str, records: list[tuple[str, dt.datetime]], next_link: str | None = None) -> None:
    """A made-up answer of the server: patients with the times of their updates."""
    page = {"resourceType": "Bundle", "link": [{"relation": "next", "url": next_link}] if next_link else [],
            "entry": [{"resource": {"resourceType": "Patient", "id": i, "meta": {"lastUpdated": t.isoformat()}}} for i, t in records]}
    with open(os.path.join(folder, url_key(url)), "w", encoding="utf-8") as out:
        json.dump(page, out)


def first_url(lower: dt.datetime | None, upper: dt.datetime) -> str:
    return full_url(f"{BASE}/Patient", plan_slices({"Patient": lower}, upper, INITIAL_LOAD_DATE, 1, 500)[0]["params"])


def test_a_last_page_that_links_to_itself_ends_the_chain(spark):
    folder = tempfile.mkdtemp(prefix="server-")
    url, last = first_url(None, FIRST), f"{BASE}/Patient?page=2"
    save(folder, url, [("a", FIRST)], last)
    save(folder, last, [("b", FIRST)], last)
    rows = read_pages(spark, BASE, plan_slices({"Patient": None}, FIRST, INITIAL_LOAD_DATE), "files", folder=folder).collect()
    assert [(r.page_number, r.url, r.error) for r in rows] == [(1, url, None), (2, last, None)]


def test_the_stream_resumes_at_its_offset_and_finds_late_records_once(spark):
    folder = tempfile.mkdtemp(prefix="server-")
    lake = Lakehouse.isolated(spark, "live-test")

    def run(until: dt.datetime, **options) -> list[str]:
        follow_server(spark, BASE, lake, f"{lake.root}/_live", resources=("Patient",), transport="files", folder=folder,
                      until=until.isoformat(), **options)
        return sorted(r.record_id for r in lake.read("bronze", TABLE).collect())

    save(folder, first_url(None, FIRST), [("a", FIRST - DAY), ("b", FIRST)])
    assert run(FIRST) == ["a", "b"]
    assert run(FIRST) == ["a", "b"]  # nothing new to ask for
    with pytest.raises(Exception, match="failed"):
        run(FIRST + DAY)  # the server has no answer yet
    save(folder, first_url(FIRST, FIRST + DAY), [("c", FIRST + DAY)])
    assert run(FIRST + DAY) == ["a", "b", "c"]
    # "late" was updated before the last bound but reached the server's index after it
    save(folder, first_url(FIRST, FIRST + 2 * DAY), [("late", FIRST + DAY / 2), ("c", FIRST + DAY), ("d", FIRST + 2 * DAY)])
    assert run(FIRST + 2 * DAY, overlap_seconds=86400) == ["a", "b", "c", "d", "late"]


def test_versions_do_not_depend_on_how_answers_arrive(spark, odd, tmp_path):
    whole = live.record_versions(spark, odd)
    assert_matches_sql(whole.drop("record"), odd, live.RECORD_VERSIONS_SQL)
    exchange = pq.read_table(f"{odd}/server_exchange.parquet")
    cut = pc.quantile(exchange["exchange_id"], [0.5])[0].as_py()
    lake = Lakehouse.isolated(spark, "arrival-test")
    parts = [exchange.filter(pc.greater(exchange["exchange_id"], cut)), exchange.filter(pc.less_equal(exchange["exchange_id"], cut)), exchange]
    for number, part in enumerate(parts):  # later answers first, then all of them again
        pq.write_table(part, tmp_path / f"server_exchange.parquet{number}")
        got = live.record_versions(spark, str(tmp_path), lakehouse=lake)
    assert spark_rows(got.drop("record")) == spark_rows(whole.drop("record"))
    stored = lake.read("bronze", TABLE)
    assert stored.count() <= 2 * stored.select(*V.VERSION).distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slice_plan_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(live.slice_plan(spark, source), source, live.SLICE_PLAN_SQL)


@pytest.mark.parametrize("span, most", [(0, 3), (1, 3), (2, 1), (13, 5), (5000, 4), (40 * 86400, 2)])
def test_slices_equal_halving_one_by_one_and_join_no_counts(spark, span, most):
    # made-up updates: none, at both ends, outside, many in one second
    times = [None, -1, 0, 0, span, span + 1, *[span * 0.4] * 9, *(span * n / 37 for n in range(38))]
    rows = [("Patient", None if t is None else FIRST + dt.timedelta(seconds=t)) for t in times]
    start = int(FIRST.timestamp())
    seconds = [start + max(1, -int(-t // 1)) for t in times if t is not None and 0 <= t <= span]

    def halved(low, high, held):
        if len(held) <= most or high - low <= 1:
            return [(low, high, len(held))]
        middle = (low + high) // 2
        return halved(low, middle, [s for s in held if s <= middle]) + halved(middle, high, [s for s in held if s > middle])

    plan = even_slices(spark.createDataFrame(rows, "resource string, updated timestamp"), ("Patient", "Condition"),
                       FIRST, FIRST + dt.timedelta(seconds=span), most)
    got = plan.selectExpr("resource", "slice_number", "unix_seconds(from_time)", "unix_seconds(to_time)", "records").collect()
    expected = [("Patient", n, *w) for n, w in enumerate(halved(start, start + span, seconds), 1)] + [("Condition", 1, start, start + span, 0)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert "Join" not in plan_text(plan)


def test_busy_days_are_cut_by_the_servers_counts():
    updates = [FIRST - 30 * DAY] * 10 + [FIRST - DAY + dt.timedelta(seconds=s) for s in range(1000)]

    def count(_resource: str, params: dict) -> int:
        low, high = params["_lastUpdated"]
        begin = dt.datetime.fromisoformat(low[2:]).replace(tzinfo=dt.timezone.utc)
        return sum((t >= begin if low.startswith("ge") else t > begin) and t <= dt.datetime.fromisoformat(high[2:]) for t in updates)

    slices = plan_even_slices({"Patient": None}, FIRST, INITIAL_LOAD_DATE, count, most=100)
    sizes = [count("", s["params"]) for s in slices]
    assert sum(sizes) == len(updates) and max(sizes) <= 100 and [s["slice_id"] for s in slices] == list(range(len(slices)))
    bounds = [s["params"]["_lastUpdated"] for s in slices]
    assert all(a[1][2:] == b[0][2:] for a, b in zip(bounds, bounds[1:]))


def test_an_overlapping_window_loads_late_rows_once(spark, odd):
    bound = extract.lookup(spark, odd, ["Patient"]).first().incremental_from
    usual = extract.updated_since_bound(spark, odd, "Patient")
    wide = extract.updated_since_bound(spark, odd, "Patient", overlap=90 * DAY).collect()
    assert len({r.row_hash for r in wide}) == len(wide)
    assert all(r.load_timestamp > bound for r in wide)
    assert {r.row_hash for r in usual.where("load_timestamp > '%s'" % bound).collect()} <= {r.row_hash for r in wide}
