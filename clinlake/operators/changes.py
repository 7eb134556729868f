"""What changed in records: values between versions, and versions that bronze lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from clinlake import specs
from clinlake.functions import bundle as B
from clinlake.functions import clean_trim, parse_instant
from clinlake.operators import bundles, silver

# Silver columns that describe the record rather than the patient or event.
NOT_ATTRIBUTES = ("resourceType", "address")


def attributes(spec: specs.EntitySpec) -> list[specs.ColumnSpec]:
    """The silver columns whose values are worth an audit trail."""
    return [c for c in spec.columns if c.target not in (spec.key, *NOT_ATTRIBUTES)]


def _text(c: Column, df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return c.cast("string")


def attribute_changes(bronze: DataFrame, spec: specs.EntitySpec) -> DataFrame:
    """One row per record, attribute and version whose cleaned value differs from the version before.

    Versions are the distinct readable lastUpdated instants of a trimmed id.
    Repeats of one instant are cut to one row before the shuffle, so a record that
    is reloaded with every run stays small.
    """
    mapped = silver.filter_null_key(silver.map_columns(bronze, spec, keep_order=True), spec.key)
    at = silver.ORDER_INSTANT
    versions = silver.latest_per_key(mapped.where(F.col(at).isNotNull()), [spec.key, at])
    clean = silver.clean_columns(versions, spec, at)
    names = [c.target for c in attributes(spec)]
    before = F.lag(F.struct(*names)).over(Window.partitionBy(spec.key).orderBy(at))
    pairs = clean.withColumn("_before", before).where(F.col("_before").isNotNull())
    values = F.array(*(F.struct(
        F.lit(n).alias("attribute"), _text(F.col("_before")[n], clean, n).alias("old_value"), _text(F.col(n), clean, n).alias("new_value"),
        (~F.col(n).eqNullSafe(F.col("_before")[n])).alias("differs")) for n in names))
    return (pairs.select(F.lit(spec.resource).alias("resource"), F.col(spec.key).alias("record_id"), F.col(at).alias("changed_at"),
                         F.inline(values)).where("differs")
            .select("resource", "record_id", "attribute", "changed_at", "old_value", "new_value"))


def archived_versions(pages: DataFrame) -> DataFrame:
    """Per record of the archive: its latest version and the first page that holds it."""
    e = F.col(bundles.ENTRY)
    seen = bundles.explode_entries(bundles.parse_pages(pages), "resource", "page_id", "fetched_at").select(
        "resource", "page_id", "fetched_at", clean_trim(B.entry_text(e, "$.resource.id")).alias("record_id"),
        parse_instant(B.entry_text(e, "$.resource.meta.lastUpdated")).alias("archive_updated"))
    # the least of these has the latest version (none comes last), then the first page
    newest_first = F.coalesce(-F.unix_micros("archive_updated"), F.lit(2**63 - 1))
    first = F.min(F.struct(newest_first.alias("order"), "fetched_at", "page_id", "archive_updated"))
    return (seen.where(F.col("record_id").isNotNull()).groupBy("resource", "record_id").agg(first.alias("_first"))
            .select("resource", "record_id", "_first.archive_updated", "_first.page_id"))


def stored_versions(bronze: DataFrame, resource: str) -> DataFrame:
    """Per record of a bronze table: its latest readable version."""
    return (bronze.where(F.col("id").isNotNull()).groupBy(clean_trim(F.col("id")).alias("record_id"))
            .agg(F.max(parse_instant(F.col("meta.lastUpdated"))).alias("lake_updated"))
            .select(F.lit(resource).alias("resource"), "record_id", "lake_updated"))


def archive_gaps(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Archived records that bronze lacks (``missing``) or holds in an earlier version only (``outdated``)."""
    both = archived.join(stored.withColumn("_stored", F.lit(True)), ["resource", "record_id"], "left")
    behind = F.col("archive_updated").isNotNull() & F.coalesce(F.col("lake_updated") < F.col("archive_updated"), F.lit(True))
    return (both.where(F.col("_stored").isNull() | behind)
            .select("resource", "record_id", F.when(F.col("_stored").isNull(), "missing").otherwise("outdated").alias("reason"),
                    "archive_updated", "lake_updated", "page_id"))


def gap_rows(parsed: DataFrame, gaps: DataFrame, resource: str) -> DataFrame:
    """Bronze rows that close the gaps of one resource, from the pages that ``gaps`` names."""
    rows = bundles.typed_bronze_rows(parsed, resource, specs.resource_schema(resource))
    wanted = gaps.where(F.col("resource") == resource).select("record_id", F.col("page_id").alias("_page"), "archive_updated")
    same = ((F.col("page_id") == F.col("_page")) & (clean_trim(F.col("id")) == F.col("record_id"))
            & parse_instant(F.col("meta.lastUpdated")).eqNullSafe(F.col("archive_updated")))
    return rows.join(wanted, same, "left_semi")
