"""Storage jobs: the batch manifest describes exactly what was written."""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from clinlake.context import path_exists
from clinlake.sinks import archive
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import read_table


def entries_per_page(folder: str) -> dict:
    frame = pd.read_parquet(f"{folder}/bundle_pages.parquet")
    out = {}
    for row in frame.itertuples():
        try:
            page = json.loads(row.body)
        except ValueError:
            continue
        n = len(page.get("entry") or []) if isinstance(page, dict) else 0
        if n:
            out[row.page_id] = (row.resource, row.page_number, n, row.source_file, f"batch_{row.page_number:05d}.parquet")
    return out


def test_a_write_reads_only_folders_of_its_own_runs(spark, odd, monkeypatch):
    root = Lakehouse.isolated(spark, "folders-test").root + "/raw"
    pages = read_table(spark, odd, "bundle_pages").select("page_id", *archive.ARCHIVE_KEY, "source_file", "fetched_at",
                                                          "request_params", "body")
    runs = [r.run_id for r in pages.select("run_id").distinct().orderBy("run_id").collect()]
    archive.write_raw_archive(pages.where(F.col("run_id") != runs[0]), root)
    # made-up copy of a run's page that was fetched a day later
    later = pages.where(F.col("run_id") == runs[1]).withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    asked = []
    monkeypatch.setattr(archive, "path_exists", lambda session, path: asked.append(path) or path_exists(session, path))
    archive.write_raw_archive(pages.where(F.col("run_id") == runs[0]).unionByName(later), root)
    others = [run for run in runs[2:] if any(run in path for path in asked)]
    assert asked and not others
    stored = archive.read_raw_archive(spark, root)
    assert stored.count() == stored.select(*archive.ARCHIVE_KEY).distinct().count() == pages.select(*archive.ARCHIVE_KEY).distinct().count()
