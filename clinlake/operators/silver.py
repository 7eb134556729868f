"""Silver layer: map bronze rows onto declared columns, clean them, keep one per key."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.functions import (
    blank_to_null,
    clean_trim,
    coerce_boolean,
    extract_path,
    parse_date,
    parse_instant,
    standardize_gender,
)
from clinlake.functions.text import UNKNOWN_GENDER

# Hidden column carrying the version order of a bronze row.
ORDER_INSTANT = "_last_updated_instant"


def map_columns(bronze: DataFrame, spec: specs.EntitySpec, keep_order: bool = False) -> DataFrame:
    """Audit columns, then each configured target read from its source path, as stored.

    A path through a NULL struct or absent from the schema gives NULL.  With
    ``keep_order`` the parsed ``meta.lastUpdated`` instant is carried along for
    :func:`latest_per_key`.
    """
    schema = bronze.schema
    cols = [extract_path(schema, a).alias(a) for a in spec.audit]
    cols += [extract_path(schema, c.path).alias(c.target) for c in spec.columns]
    if keep_order:
        cols.append(parse_instant(extract_path(schema, "meta.lastUpdated")).alias(ORDER_INSTANT))
    return bronze.select(*cols)


def filter_null_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose business key is NULL, then trim it (U+0020 only); '' stays.

    Testing the untrimmed column lets the NULL test reach the Parquet scan.
    """
    return df.where(F.col(key).isNotNull()).withColumn(key, clean_trim(F.col(key)))


def version_order(*, instant: str = ORDER_INSTANT, load: str = "load_timestamp",
                  digest: str = "row_hash") -> list[Column]:
    """Newest first: latest lastUpdated instant, then load time, then greatest digest, NULLs last."""
    return [F.col(instant).desc_nulls_last(), F.col(load).desc_nulls_last(), F.col(digest).desc_nulls_last()]


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key: the first in ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a group limit on
    both sides of the shuffle, so a hot key is cut to one row per map
    partition before it is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*(order or version_order()))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def apply_rule(c: Column, rule: str) -> Column:
    if rule == specs.COPY:
        return c
    if rule == specs.TRIM:
        return clean_trim(c)
    if rule == specs.TRIM_BLANK_NULL:
        return blank_to_null(c)
    if rule == specs.GENDER:
        return standardize_gender(c)
    if rule == specs.FLAG:
        return coerce_boolean(c)
    if rule == specs.DATE:
        return parse_date(c)
    if rule == specs.INSTANT:
        return parse_instant(c)
    raise ValueError(f"unknown cleaning rule {rule!r}")


def clean_columns(mapped: DataFrame, spec: specs.EntitySpec, *carry: str) -> DataFrame:
    """Apply each column's cleaning rule, keeping audit columns first and carried ones last."""
    cols = [F.col(a) for a in spec.audit]
    cols += [apply_rule(F.col(c.target), c.rule).alias(c.target) for c in spec.columns]
    return mapped.select(*cols, *carry)


def open_version(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Stamp rows as newly opened current versions at ``run_ts``."""
    return df.withColumns({
        "effective_from": F.lit(run_ts).cast("timestamp"),
        "effective_to": F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    })


def latest_bronze(bronze: DataFrame, spec: specs.EntitySpec, tie_break: str = "row_hash", keep_order: bool = False) -> DataFrame:
    """Mapped rows, one per trimmed non-NULL key, newest version winning.

    Versions are ordered by lastUpdated instant, then load time, then the
    greatest ``tie_break`` column (the digest by default).  With ``keep_order``
    the lastUpdated instant stays.
    """
    audit = spec.audit if tie_break in spec.audit else (*spec.audit, tie_break)
    spec = replace(spec, audit=audit)
    mapped = map_columns(bronze, spec, keep_order=True)
    keyed = filter_null_key(mapped, spec.key)
    latest = latest_per_key(keyed, spec.key, version_order(digest=tie_break))
    return latest if keep_order else latest.drop(ORDER_INSTANT)


def silver_table(bronze: DataFrame, spec: specs.EntitySpec, run_ts: datetime | None = None,
                 tie_break: str = "row_hash", keep_order: bool = False) -> DataFrame:
    """Map, clean and deduplicate one bronze table into its silver shape.

    Versioned entities (patients) get validity columns opened at ``run_ts``.
    With ``keep_order`` the lastUpdated instant stays, so that later versions can
    be merged in.
    """
    carry = (ORDER_INSTANT,) if keep_order else ()
    out = clean_columns(latest_bronze(bronze, spec, tie_break, keep_order), spec, *carry)
    if spec.versioned:
        if run_ts is None:
            raise ValueError(f"{spec.resource} rows are versioned: pass run_ts")
        out = open_version(out, run_ts)
    return out


def cleaning_losses(latest: DataFrame, spec: specs.EntitySpec) -> DataFrame:
    """Per typed column of ``latest`` (uncleaned, one row per key): values missing, lost to cleaning, and kept.

    A NULL or blank text is missing.  It is lost when its rule leaves only the
    value that stands for "nothing usable" and the text did not say just that.
    """
    nothing = {specs.DATE: (None, None), specs.INSTANT: (None, None),
               specs.GENDER: (UNKNOWN_GENDER, "unknown"), specs.FLAG: (False, "false")}
    typed = [c for c in spec.columns if c.rule in nothing]
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for c in typed:
        source = F.lower(clean_trim(F.col(c.target)))
        value, meant = nothing[c.rule]
        missing = F.coalesce(source == "", F.lit(True))
        lost = ~missing & apply_rule(F.col(c.target), c.rule).eqNullSafe(F.lit(value))
        if meant is not None:
            lost = lost & (source != meant)
        aggregates += [F.count_if(missing).alias(f"{c.target}_missing"), F.count_if(lost).alias(f"{c.target}_lost")]
    counts = F.array(*(F.struct(F.lit(c.target).alias("silver_column"), F.col(f"{c.target}_missing").alias("missing"),
                                F.col(f"{c.target}_lost").alias("lost")) for c in typed))
    return (latest.agg(*aggregates).select("rows", F.inline(counts))
            .select(F.lit(spec.resource).alias("resource"), "silver_column", "rows", "missing", "lost",
                    (F.col("rows") - F.col("missing") - F.col("lost")).alias("kept")))
