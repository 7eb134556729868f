"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinlake.context import shared_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read back, so that later steps neither compute it again nor depend on lost tasks."""
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
