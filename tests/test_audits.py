"""Digest trees, audit trails, archive gaps and releases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinlake.operators import digest_tree
from clinlake.plans import audits
from clinlake.sinks.tables import Lakehouse
from tests.conftest import assert_matches_sql

CASES = {
    "attribute changes": (audits.attribute_changes, audits.ATTRIBUTE_CHANGES_SQL),
    "archive gaps": (audits.close_archive_gaps, audits.ARCHIVE_GAPS_SQL),
    "load effects": (audits.load_effects, audits.LOAD_EFFECTS_SQL),
    "released events": (audits.release_events, audits.RELEASED_EVENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    job, sql = CASES[name]
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, sql)


def test_one_changed_row_is_found_down_one_branch(spark):
    table = spark.range(5000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 7).alias("value"))
    copy = table.withColumn("value", F.when(F.col("id") == "1234", 99).otherwise(F.col("value"))).repartition(5)
    trees = [digest_tree.digest_tree(t, "id").checkpoint() for t in (table, copy)]
    nodes = digest_tree.differing_nodes(*trees)
    assert [level.count() for level in nodes] == [1, 1, 1, 1]
    assert [tuple(r) for r in digest_tree.changed_keys(table, copy, "id", nodes[-1]).collect()] == [("1234", "changed")]
    assert digest_tree.differing_nodes(trees[0], trees[0])[-1].count() == 0


def test_added_removed_and_repeated_rows_are_found(spark):
    rows = [("a", 1), ("b", 1), (None, 1), ("", 2)]
    before = spark.createDataFrame(rows, "id string, value int")
    after = spark.createDataFrame([*rows[1:], ("b", 1), ("c", None)], "id string, value int")
    leaves = digest_tree.differing_nodes(digest_tree.digest_tree(before, "id"), digest_tree.digest_tree(after, "id"))[-1]
    got = {tuple(r) for r in digest_tree.changed_keys(before, after, "id", leaves).collect()}
    assert got == {("a", "removed"), ("b", "changed"), ("c", "added")}
    empty = before.where("false")
    leaves = digest_tree.differing_nodes(digest_tree.digest_tree(empty, "id"), digest_tree.digest_tree(before, "id"))[-1]
    assert digest_tree.changed_keys(empty, before, "id", leaves).count() == 4


def test_closed_gaps_stay_closed(spark, odd):
    lake = Lakehouse.isolated(spark, "gaps-test")
    assert audits.close_archive_gaps(spark, odd, lake).count() > 0
    assert audits.close_archive_gaps(spark, odd, lake).count() == 0
