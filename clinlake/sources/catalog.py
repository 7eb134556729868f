"""Read layer tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, table: str, namespace: str = "bronze") -> DataFrame:
    """Rows of ``namespace.table`` unchanged; an unknown name raises, never returns empty."""
    return spark.table(f"`{namespace}`.`{table}`")
