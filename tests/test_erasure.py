"""Erasure of patients: figures, what stays, and a second run."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from clinlake.operators import erasure
from clinlake.plans import gold, privacy
from clinlake.sinks.tables import Lakehouse
from tests.conftest import assert_matches_sql, spark_rows, write_bronze


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_figures_match_reference_sql_and_a_second_run_erases_nothing(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    first = privacy.erase_patients(spark, source, target_dir=f"{tmp_path}/once")
    assert_matches_sql(first, source, privacy.ERASED_PATIENTS_SQL)
    assert first.where("records_erased > 0").count() > 0
    again = privacy.erase_patients(spark, f"{tmp_path}/once", target_dir=f"{tmp_path}/twice")
    assert again.where("rows_deleted > 0 or rows_changed > 0 or records_erased > 0").count() == 0


def test_pages_lose_only_the_patients_entries(spark):
    # made-up pages
    def entry(kind, record_id, reference=None):
        return {"fullUrl": "u", "resource": {"resourceType": kind, "id": record_id, "subject": {"reference": reference}, "n": [1, None, 0.5, {"é": True}]}}

    gone = [entry("Patient", " p1 "), entry("Condition", "c", "http://a/Patient/p1/_history/2"), entry("Condition", "c", "Patient/p.2 ")]
    stay = [entry("Patient", "p10"), entry("Observation", "p1"), entry("Condition", "c", "Patient/p1-a"), entry("Condition", "c", "Patient/px2"), {}]
    rows = [json.dumps({"total": 8, "entry": gone + stay, "link": None}), json.dumps({"entry": stay}), json.dumps({"entry": gone}),
            "{broken p1", "{broken", None, "[1]", json.dumps({"entry": None})]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, body string")
    got = {r.page_id: r for r in erasure.erase_entries(pages, ["p1", "p.2"]).collect()}
    assert json.loads(got[0].body) == {"total": 8, "entry": stay, "link": None}
    assert json.loads(got[2].body) == {"entry": []}
    assert [got[i].body for i in (1, 3, 4, 5, 6, 7)] == [rows[i] for i in (1, 3, 4, 5, 6, 7)]
    assert [i for i in got if got[i]._deleted] == [3] and [(i, got[i]._erased) for i in got if got[i]._changed] == [(0, 3), (2, 3)]


def test_longer_ids_are_other_patients(spark):
    refs = spark.createDataFrame([("Patient/1",), ("Patient/12",), ("Patient/1.",), ("x/Patient/1|",), (None,)], "r string")
    assert [row[0] for row in refs.select(erasure.refers_to(F.col("r"), ["1"])).collect()] == [True, False, False, True, False]


def test_gold_is_built_from_the_silver_tables_just_written(spark, tmp_path, monkeypatch):
    # made-up rows: NULL and padded ids, NULL references, records stored twice and moved to another patient
    source = write_bronze(spark, tmp_path / "in", patient=[
        ("p1", "2026-07-01", 1, "a", None, "male"), (" p2 ", "2026-07-01", 1, "b", None, "female"), ("p2", "2026-07-02", 2, "c", None, None),
        (None, "2026-07-01", 1, "d", None, "male"), ("p3", None, 1, None, None, "male"), ("p3", None, 1, None, None, "male")],
        encounter=[("e", "2026-07-01", 1, "a", "Patient/p2", None)] * 2 + [("e", "2026-07-02", 2, "b", "Patient/p3", None), ("f", None, 1, "c", None, None)],
        observation=[("o", "2026-07-01", 1, "a", "Patient/p1", None), (None, "2026-07-01", 1, "a", "Patient/p2", None), ("", "x", 1, "b", "Patient/p2", None)])
    spark.createDataFrame([], "page_id bigint, body string").write.parquet(f"{source}/bundle_pages.parquet")
    spark.createDataFrame([("p1",), (None,)], "patient_id string").write.parquet(f"{source}/patient_history.parquet")
    lake = Lakehouse.isolated(spark, "erasure-test")
    with monkeypatch.context() as patched:
        patched.setattr(gold, "silver_table", None)  # gold must not map and deduplicate bronze once more
        privacy.erase_patients(spark, source, ["p1"], target_dir=f"{tmp_path}/out", lakehouse=lake)
    stored = spark_rows(lake.read("gold", gold.GOLD_TABLE))
    assert stored == spark_rows(gold.summary(spark, f"{tmp_path}/out"))
    assert sorted(row[:2] + row[4:7] for row in stored) == [("p2", "Unknown", 0, 1, 0), ("p3", "Male", 1, 0, 0)]
