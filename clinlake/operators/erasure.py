"""Removes every record of given patients from archived pages and stored tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import bundle as B
from clinlake.functions import clean_trim
from clinlake.operators import bundles

ERASED = "_erased"


def refers_to(reference: Column, ids: Sequence[str]) -> Column:
    """Whether a reference names one of the patients: absolute, versioned and padded ones count, longer ids don't."""
    return F.coalesce(reference.rlike(f"Patient/(?:{'|'.join(map(re.escape, ids))})(?![\\p{{L}}\\p{{N}}.-])"), F.lit(False))


def is_patient(record_id: Column, ids: Sequence[str]) -> Column:
    return F.coalesce(clean_trim(record_id).isin(*ids), F.lit(False))


def erase_rows(df: DataFrame, hit: Column) -> DataFrame:
    """Every row with ``_deleted``, ``_changed`` and ``_erased``: what erasing does to it."""
    return df.select("*", hit.alias("_deleted"), F.lit(False).alias("_changed"), hit.cast("bigint").alias(ERASED))


def erase_entries(pages: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every page without the patients' entries, marked as by :func:`erase_rows`.

    Pages without such entries keep their text; all else on a page stays equal as
    JSON.  A page that is no JSON is deleted if it contains one of the ids anywhere.
    """
    def belongs(e: Column) -> Column:
        own = (B.entry_text(e, "$.resource.resourceType") == "Patient") & is_patient(B.entry_text(e, "$.resource.id"), ids)
        return F.coalesce(own, F.lit(False)) | refers_to(B.entry_text(e, "$.resource.subject.reference"), ids)

    page, entries = F.col(bundles.PAGE), F.col("_entries")
    named = F.coalesce(F.greatest(*(F.col("body").contains(i) for i in ids), F.lit(False)), F.lit(False))
    left = bundles.parse_pages(pages).withColumn("_entries", B.entry_array(page)).withColumn("_left", F.filter(entries, lambda e: ~belongs(e)))
    counted = left.withColumn(ERASED, F.coalesce(F.size(entries) - F.size("_left"), F.lit(0)).cast("bigint"))
    others = F.map_filter(F.try_variant_get(page, "$", "map<string,variant>"), lambda k, _: k != "entry")
    body = F.to_json(F.to_variant_object(F.map_concat(others, F.create_map(F.lit("entry"), F.to_variant_object("_left")))))
    changed = page.isNotNull() & (F.col(ERASED) > 0)
    return counted.select(*(F.when(changed, body).otherwise(F.col("body")).alias("body") if c == "body" else c for c in pages.columns),
                          (page.isNull() & named).alias("_deleted"), changed.alias("_changed"), F.when(changed, F.col(ERASED)).otherwise(0).alias(ERASED))
