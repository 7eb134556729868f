"""The raw page archive and bronze batch files on shared storage.

Both are append-only: a write adds only rows whose key is not stored yet,
so rerunning a write (after a failure or by mistake) adds nothing and no
existing file is ever replaced or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.context import path_exists
from clinlake.functions import naming

ARCHIVE_KEY = ("resource", "run_id", "slice_id", "page_number")
ARCHIVE_PARTITIONS = ("resource", "extraction_date", "run_id")
ARCHIVE_SCHEMA = ("page_id bigint, slice_id bigint, page_number bigint, source_file string, "
                  "fetched_at timestamp, request_params string, body string, "
                  "resource string, extraction_date date, run_id string")
BATCH_KEY = ("page_id", "entry_index")
BATCH_PARTITIONS = ("resource_name", "extraction_date")
BATCH_SCHEMA = ("page_id bigint, entry_index int, page_number bigint, id string, api_url string, "
                "source_file string, extraction_timestamp timestamp, load_timestamp timestamp, "
                "row_hash string, resource_name string, extraction_date string")


# Notes on written folders, one small set per run or day; readers of the archive skip names with an underscore.
FOLDER_NOTES = "_folders"


def _folder(spark: SparkSession, **values) -> str:
    """The folder that Spark gives to rows with these partition values."""
    name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return "/".join(name(column, str(value)) for column, value in values.items())


def _unstored(rows: DataFrame, root: str, schema: str, key: tuple[str, ...], partitions: tuple[str, ...],
              group: str) -> DataFrame:
    """``rows`` minus those whose key is stored in a folder of the same ``group`` (a run or a day).

    Notes beside the data name the folders of each group, so neither the
    archive nor other groups are listed, however large they grow.  The new
    folders are noted before anything is written into them.
    """
    spark = rows.sparkSession
    target = {}
    for row in rows.select(*partitions).distinct().collect():
        target.setdefault(row[group], set()).add(_folder(spark, **{c: row[c] for c in partitions}))
    noted = {value: f"{root}/{FOLDER_NOTES}/{_folder(spark, **{group: value})}" for value in target}
    read = [path for path in noted.values() if path_exists(spark, path)]
    known = {r.folder for r in spark.read.schema("folder string").parquet(*read).collect()} if read else set()
    if new := [(value, folder) for value, folders in target.items() for folder in sorted(folders - known)]:
        (spark.createDataFrame([(str(value), folder) for value, folder in new], f"{group} string, folder string").coalesce(1)
         .write.mode("append").partitionBy(group).parquet(f"{root}/{FOLDER_NOTES}"))
    stored = [f"{root}/{folder}" for folder in sorted(known) if path_exists(spark, f"{root}/{folder}")]
    if not stored:
        return rows
    keys = spark.read.option("basePath", root).schema(schema).parquet(*stored).select(*key).distinct()
    return rows.join(keys, list(key), "left_anti")


def write_raw_archive(pages: DataFrame, root: str) -> None:
    """Archive pages verbatim, partitioned by resource, UTC extraction date and run.

    Copies of a page are written once, and pages already archived are
    skipped, so rewriting the same pages leaves the archive unchanged; the
    run in the folder path keeps reruns on one day apart.  Only the run
    folders being written are read to find stored pages.
    """
    # Keys and ids alone decide which copy stays, so no page body is sorted for it.
    chosen = pages.groupBy(*ARCHIVE_KEY).agg(F.min("page_id").alias("page_id"))
    one_per_page = (pages.join(chosen, [*ARCHIVE_KEY, "page_id"], "left_semi")
                    .select(*ARCHIVE_KEY, "page_id", "source_file", "fetched_at", "request_params", "body"))
    out = one_per_page.withColumn(
        "extraction_date", naming.utc_date_text(F.col("fetched_at")).cast("date"))
    out = _unstored(out, root, ARCHIVE_SCHEMA, ARCHIVE_KEY, ARCHIVE_PARTITIONS, "run_id")
    # Rebalance (not repartition) by the folder columns: AQE packs small folders
    # into few files and splits a hot run's folder across several tasks.
    (out.hint("rebalance", *ARCHIVE_PARTITIONS)
     .write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(root))


def read_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root)


def write_batches(rows: DataFrame, root: str) -> None:
    """Bronze rows as Parquet partitioned by resource and extraction date.

    The page number stays a column, so a day's pages share files instead of
    making one tiny file per page; pages without entries write nothing, and
    entries already stored are skipped.
    """
    rows = _unstored(rows, root, BATCH_SCHEMA, BATCH_KEY, BATCH_PARTITIONS, "extraction_date")
    (rows.hint("rebalance", *BATCH_PARTITIONS)
     .write.mode("append").partitionBy(*BATCH_PARTITIONS).parquet(root))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)
