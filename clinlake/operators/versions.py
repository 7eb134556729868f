"""Record versions as a live server delivers them, each kept once however often it is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import bundle as B
from clinlake.functions import clean_trim, parse_instant
from clinlake.operators.bundles import ENTRY, explode_entries, loadable, parse_pages

# What tells versions apart; NULL equals NULL.
VERSION = ("resource", "record_id", "version_id", "last_updated")
# Where a version was delivered first.
DELIVERY = ("requested_at", "answer_id")


def delivered_versions(answers: DataFrame) -> DataFrame:
    """Versions on answered pages (resource, answer_id, requested_at, body), one row each: its earliest delivery.

    Pages that are no valid Bundle and entries without a record id give nothing.
    """
    entry = F.col(ENTRY)
    entries = explode_entries(loadable(parse_pages(answers)), "resource", *DELIVERY)
    versions = entries.select(
        "resource", clean_trim(B.entry_text(entry, "$.resource.id")).alias("record_id"),
        B.entry_text(entry, "$.resource.meta.versionId").alias("version_id"),
        parse_instant(B.entry_text(entry, "$.resource.meta.lastUpdated")).alias("last_updated"),
        F.struct(*DELIVERY, B.canonical_json(B.resource_of(entry)).alias("record")).alias("_first"))
    return _earliest(versions.where(F.col("record_id").isNotNull()))


def _earliest(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*VERSION).agg(F.min("_first").alias("_first")).select(*VERSION, "_first.*")


def undelivered(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Versions that are not stored, or only with a later delivery."""
    new, old = versions.alias("new"), stored.select(*VERSION, *DELIVERY).alias("old")
    same = F.struct(*(F.col(f"old.{c}") for c in DELIVERY)) <= F.struct(*(F.col(f"new.{c}") for c in DELIVERY))
    for column in VERSION:
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    return new.join(old, same, "left_anti")


def with_current(stored: DataFrame) -> DataFrame:
    """Stored versions with their earliest delivery, and whether each is its record's latest.

    The latest lastUpdated instant wins, then the greatest version id as text.
    """
    versions = _earliest(stored.select(*VERSION, F.struct(*DELIVERY, "record").alias("_first")))
    newest = Window.partitionBy("resource", "record_id").orderBy(F.desc_nulls_last("last_updated"), F.desc_nulls_last("version_id"))
    return versions.withColumn("is_current", F.row_number().over(newest) == 1)
