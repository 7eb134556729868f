"""Merge new versions into stored rows so that only the parts of a table that change are written.

Silver tables are cut into buckets by a hash of the business key.  Fresh rows are
compared with the stored rows of their own buckets; buckets in which no fresh row is
newer stay as they are.  Merging the same rows again changes nothing, so a stopped
run can simply be repeated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.operators.silver import ORDER_INSTANT, silver_table

BUCKET = "key_bucket"
# What orders the versions of a key, most significant first; NULL comes before any value.
VERSION = (ORDER_INSTANT, "load_timestamp", "row_hash")

# Parts of a stored history: versions that may still change, and those closed by one batch.
PART = "history_part"
OPEN = "open"


def silver_versions(bronze: DataFrame, spec: specs.EntitySpec, run_ts: datetime, buckets: int,
                    tie_break: str = "row_hash") -> DataFrame:
    """Silver rows with the instant that orders their versions and the bucket of their key."""
    rows = silver_table(bronze, spec, run_ts, tie_break, keep_order=True)
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(spec.key), F.lit(buckets)).cast("int"))


def newer_rows(stored: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Fresh rows whose key is not stored, or only in an earlier version; both sides have one row per key."""
    old = stored.select(F.col(key).alias("_key"), F.struct(*VERSION).alias("_old"))
    newer = F.col("_old").isNull() | (F.struct(*VERSION) > F.col("_old"))
    return fresh.join(old, F.col(key) == F.col("_key"), "left").where(newer).drop("_key", "_old")


def replaced(stored: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Stored rows with those of ``newer`` in place of the same keys."""
    return stored.join(newer.select(key), key, "left_anti").unionByName(newer)


def in_parts(history: DataFrame, closed: str) -> DataFrame:
    """Versions with the part of the table that keeps them: current ones are open, all others go to ``closed``."""
    current = F.coalesce(F.col("is_current"), F.lit(False))
    return history.withColumn(PART, F.when(current, OPEN).otherwise(closed))
