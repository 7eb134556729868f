"""Read input tables stored as Parquet, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def bronze_table(spark: SparkSession, source_dir: str, resource: str) -> DataFrame:
    return read_table(spark, source_dir, f"bronze_{resource.lower()}")
