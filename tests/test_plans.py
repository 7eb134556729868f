"""Physical plans: no Python in transforms, no shuffle when loading bronze, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.operators import bundles
from clinlake.plans import gold, history, silver
from tests.conftest import spark_rows, write_bronze

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", [
    
     gold.summary, gold.unmatched_report,
    history.replayed, history.faults,
])
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_dedup_limits_groups_before_the_shuffle(spark, sf001):
    text = plan_text(silver.build(spark, sf001, specs.OBSERVATION), "extended")
    limits = [line for line in text.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits)


def test_gold_scans_only_needed_columns_and_pushes_key_filter(spark, sf001):
    text = plan_text(gold.summary(spark, sf001), "extended")
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "bronze_observation" in line][0]
    assert "valueQuantity" not in scan and "PushedFilters: [IsNotNull(id)]" in scan


def test_summary_history_brings_events_together_once(spark, tmp_path):
    # made-up rows: repeated and late versions, ties that the digest or nothing decides, NULL ids, digests, references and loads
    source = write_bronze(spark, tmp_path / "in", patient=[
        ("p", "2026-07-01", 1, "a", None, "male"), ("p", "2026-07-01", 1, "b", None, "female"), (" p", "2026-07-01", 1, None, None, "other"),
        ("p", "2026-06-01", 2, "z", None, "male"), ("p", "2026-07-01", 3, "0", None, "male"), (None, "2026-07-01", 1, "a", None, "male"),
        ("q", None, 2, None, None, "male"), ("q", None, 2, None, None, "male")],
        observation=[("o", "2026-07-02", 1, "a", "Patient/q", None), ("o", "2026-07-02", 1, "b", "Patient/p", None),
                     ("o", "2026-07-02", 3, "0", "Patient/q", None), ("o", "2026-07-01", 4, "z", "Patient/p", None), ("o", "2026-07-03", 5, "a", None, None),
                     (None, "2026-07-02", 1, "a", "Patient/p", None), ("n", None, None, None, "Patient/q", None)])
    out = gold.summary_history(spark, source)
    got = spark_rows(out.selectExpr("patient_id", "gender", "observation_count", "day(valid_from)", "day(valid_to)"))
    assert got == {("p", "Female", 1, 1, 3): 1, ("p", "Male", 0, 3, None): 1, ("q", "Male", 1, 2, 3): 1, ("q", "Male", 2, 3, 5): 1, ("q", "Male", 1, 5, None): 1}
    # three shuffles for each kind of record, two for patients, and one for the events of all
    assert plan_text(out, "simple").count("Exchange") == 3 * 3 + 2 + 1


def test_pages_become_rows_where_they_are(spark):
    """Bodies are not shuffled to find the request of their chain, and only the wanted resource's are parsed."""
    body = '{"resourceType": "Bundle", "entry": [{"fullUrl": "u", "resource": {"resourceType": "Patient", "id": "%s"}}]}'
    made_up = [(1, "Patient", "r", 0, 1, '{"_count": 1}', body % "a"), (2, "Patient", "r", 0, 2, None, body % "b"),
               (3, "Patient", "r", 1, 1, '{"_count": 2}', "no JSON"), (4, "Patient", "r", 1, 2, None, body % "c"),
               (5, "Encounter", "r", 0, 1, '{"_count": 3}', body % "d")]
    pages = spark.createDataFrame(made_up, "page_id bigint, resource string, run_id string, slice_id bigint, page_number bigint, "
                                           "request_params string, body string").withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp"))
    rows = bundles.typed_page_rows(pages.checkpoint(), "Patient", specs.resource_schema("Patient"))
    assert {(r.id, r.api_url_or_params) for r in rows.collect()} == {("a", '{"_count": 1}'), ("b", '{"_count": 1}'), ("c", None)}
    text = plan_text(rows)
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text
