"""Keep every record version that a live server delivers, exactly once, as a restartable stream.

The stream's checkpoint says which answers were read.  A batch that is repeated after a
failure, a window that is asked for twice and an answer that is recorded twice add
nothing, because only versions that the table lacks are appended.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.context import INITIAL_LOAD_DATE, RESOURCES
from clinlake.operators import versions as V
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.paged_api import stream_changes

TABLE = "record_versions"


def keep_versions(answers: DataFrame, lake: Lakehouse, table: str = TABLE) -> None:
    """Append the versions on a batch of answers that are not stored yet."""
    found = V.delivered_versions(answers).checkpoint(eager=True)
    if lake.exists("bronze", table):
        # Update times bound the stored versions to compare with; Parquet statistics skip the rest.
        span = found.agg(F.min("last_updated").alias("low"), F.max("last_updated").alias("high")).first()
        updated = F.col("last_updated")
        near = updated.isNull() if span.low is None else updated.isNull() | updated.between(F.lit(span.low), F.lit(span.high))
        found = V.undelivered(found, lake.read("bronze", table).where(near)).checkpoint(eager=True)
    if not found.isEmpty():
        lake.append(found, "bronze", table)


def follow(answers: DataFrame, lake: Lakehouse, checkpoint: str, table: str = TABLE) -> None:
    """Store the versions of all answers that the stream holds and ``checkpoint`` lacks, then stop."""
    query = (answers.writeStream.foreachBatch(lambda batch, _id: keep_versions(batch, lake, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def follow_server(spark: SparkSession, base_url: str, lake: Lakehouse, checkpoint: str, initial: datetime = INITIAL_LOAD_DATE,
                  resources: tuple[str, ...] = RESOURCES, **options) -> None:
    """Ask a live server for all changes since the last call with this ``checkpoint``, and store them."""
    pages = stream_changes(spark, base_url, resources, initial, **options)
    follow(pages.select("resource", F.xxhash64("url", "fetched_at").alias("answer_id"), F.col("fetched_at").alias("requested_at"),
                        "body"), lake, checkpoint)
