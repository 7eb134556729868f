"""Merging into stored tables: only changed parts are written, and the result equals a rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.context import RunContext
from clinlake.operators import history as H
from clinlake.operators import merge as M
from clinlake.operators.silver import silver_table
from clinlake.plans import pipeline
from clinlake.plans.history import extend_history, stored_history
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table
from tests.conftest import spark_rows

FIRST = dt.datetime(2026, 8, 6, tzinfo=dt.timezone.utc)


def files(lake: Lakehouse, table: str, by: str) -> dict[str, set[str]]:
    rows = lake.read("silver", table).select(by, F.input_file_name().alias("file")).distinct().collect()
    return {part: {r.file for r in rows if str(r[by]) == part} for part in {str(r[by]) for r in rows}}


def test_few_new_rows_write_few_buckets_and_equal_a_rebuild(spark, odd):
    spec = specs.ENCOUNTER
    bronze = bronze_table(spark, odd, "Encounter").select(*specs.bronze_schema("Encounter").fieldNames())
    late = F.trim("id").isin([r.id for r in bronze.select(F.trim("id").alias("id")).where("id <> ''").distinct().orderBy("id").limit(2).collect()])
    lake = Lakehouse.isolated(spark, "merge-test")
    ctx = RunContext.start(FIRST)
    pipeline.build_silver(lake, spec, bronze.where(~F.coalesce(late, F.lit(False))), ctx, buckets=32)
    before = files(lake, spec.table, M.BUCKET)
    written = pipeline.merge_silver(lake, spec, bronze.where(late), ctx)
    after = files(lake, spec.table, M.BUCKET)
    assert 1 <= len(written) <= 2 and {part for part in after if after[part] != before.get(part)} == set(written)
    whole = silver_table(bronze, spec, FIRST)
    assert spark_rows(lake.read("silver", spec.table).select(*whole.columns)) == spark_rows(whole)
    assert pipeline.merge_silver(lake, spec, bronze.where(late), ctx) == []  # a repeated run writes nothing
    assert pipeline.merge_silver(lake, spec, bronze.limit(0), ctx) == []


def test_a_batch_leaves_closed_versions_alone(spark, odd):
    lake = Lakehouse.isolated(spark, "history-test")
    expected = stored = stored_history(spark, odd).select(*H.HISTORY_COLUMNS)
    keys = stored.where("is_current").select(H.KEY).distinct().orderBy(H.KEY).limit(6)
    seen: dict[str, set[str]] = {}
    for day in range(3):  # the third batch comes with the time of the second
        ts = FIRST + dt.timedelta(days=min(day, 1))
        batch = keys.select(H.KEY, F.lit(f"digest {day}").alias(H.DIGEST), F.lit(True).alias("active"), F.lit("Male").alias("gender"),
                            F.lit("CH").alias("country"), F.lit(dt.date(2000, 1, 1)).alias("birth_date"))
        expected = H.apply_batch(expected, batch, ts).checkpoint()
        got = extend_history(lake, stored, lambda current: H.apply_batch(current, batch, ts))
        assert spark_rows(got) == spark_rows(expected)
        now = files(lake, "patient_history", M.PART)
        assert all(now[part] == old for part, old in seen.items() if part != M.OPEN)
        seen = now
    assert len(seen) == 4


def test_counts_by_differences_equal_a_recount(spark, odd):
    lake = Lakehouse.isolated(spark, "tally-test")
    ctx = RunContext.start(FIRST)
    bronze = {r: bronze_table(spark, odd, r).select(*specs.bronze_schema(r).fieldNames()) for r in pipeline.COUNTED}
    first = F.pmod(F.xxhash64(F.trim("id")), F.lit(3)) > 0  # a third of the records comes later
    for resource, rows in bronze.items():
        pipeline.build_silver(lake, specs.spec_for(resource), rows.where(first), ctx)

    def recount() -> dict:
        out: dict = {}
        for resource, name in pipeline.COUNTED.items():
            for row in lake.read("silver", specs.spec_for(resource).table).collect():
                if row.patient_reference is not None:
                    counts = out.setdefault(row.patient_reference.replace("Patient/", ""), dict.fromkeys(pipeline.COUNTED.values(), 0))
                    counts[name] += 1
        return out

    def tallied(table) -> dict:
        rows = {r.patient_id: {name: r[name] for name in pipeline.COUNTED.values()} for r in table.collect()}
        return {patient: counts for patient, counts in rows.items() if any(counts.values())}

    assert pipeline._open_tally(lake) is None
    assert tallied(pipeline.update_tally(lake, None)) == recount()
    # made-up later versions: every record of the third batch moves to a patient that nobody has seen
    moved = {r: rows.where(F.pmod(F.xxhash64(F.trim("id")), F.lit(3)) == 1)
             .withColumn("subject", F.col("subject").withField("reference", F.lit("Patient/moved")))
             .withColumn("meta", F.col("meta").withField("lastUpdated", F.lit("2027-01-01T00:00:00Z"))) for r, rows in bronze.items()}
    for batch in ({r: rows.where(~first) for r, rows in bronze.items()}, bronze, moved):
        changes = pipeline._open_tally(lake)
        assert changes == []
        for resource, rows in batch.items():
            pipeline.merge_silver(lake, specs.spec_for(resource), rows, ctx, changes)
        assert tallied(pipeline.update_tally(lake, changes)) == recount()
    assert recount()["moved"]["observation_count"] > 0
    pipeline._open_tally(lake)  # this run stops before it updates the tally
    assert pipeline._open_tally(lake) is None


def test_a_failed_gold_write_is_logged(spark, odd, monkeypatch):
    lake = Lakehouse.isolated(spark, "failing-test")
    overwrite = Lakehouse.overwrite

    def failing(self, df, layer, table):
        if layer == "gold":
            raise OSError("made-up failure")
        overwrite(self, df, layer, table)

    monkeypatch.setattr(Lakehouse, "overwrite", failing)
    with pytest.raises(OSError):
        pipeline.end_to_end(spark, odd, lakehouse=lake)
    assert [r.status for r in lake.read("raw", "extract_log").collect()] == ["FAILED"] * 4
