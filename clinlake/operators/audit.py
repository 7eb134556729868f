"""Data-quality audits over bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import fingerprint as fp
from clinlake.functions import parse_instant


def table_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count and an order-insensitive content fingerprint."""
    parts = []
    for name, df in tables.items():
        agg = df.select(fp.row_digest(df).alias("_d")).agg(
            F.count(F.lit(1)).alias("rows"), *fp.fingerprint_aggs(F.col("_d")))
        lanes = [F.col(f"lane{i}") for i in range(fp.LANES)]
        parts.append(agg.select(F.lit(name).alias("resource"), F.col("rows").cast("bigint"),
                                fp.fingerprint_text(F.col("rows"), lanes).alias("fingerprint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and load: rows, repeats within the load, reloads of earlier loads, new rows.

    Rows are first reduced to (hash, load, copies), so the per-hash window
    sees at most one row per load however often an entry was repeated.
    """
    parts = []
    for name, df in tables.items():
        per_load = (df.groupBy("row_hash", "load_timestamp")
                    .agg(F.count(F.lit(1)).alias("_copies")))
        first = per_load.withColumn("_first_load", F.min("load_timestamp").over(Window.partitionBy("row_hash")))
        parts.append(first.groupBy("load_timestamp").agg(
            F.sum("_copies").alias("rows"),
            F.sum(F.col("_copies") - 1).alias("repeated_rows"),
            F.count_if(F.col("load_timestamp") > F.col("_first_load")).alias("reloaded_rows"),
            F.count_if(F.col("load_timestamp") == F.col("_first_load")).alias("new_rows"),
        ).select(F.lit(name).alias("resource"), "load_timestamp",
                 *[F.col(c).cast("bigint").alias(c) for c in ("rows", "repeated_rows", "reloaded_rows", "new_rows")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and load: rows whose lastUpdated precedes the previous load.

    An incremental fetch asks only for records updated after the previous
    run, so such rows show how much a pure ``_lastUpdated`` window would
    miss.  Loads are numbered over the distinct load times (one row per
    load), and the row side is aggregated per load after the join.
    """
    parts = []
    for name, df in tables.items():
        rows = df.select("load_timestamp", parse_instant(F.col("meta.lastUpdated")).alias("_lu"))
        loads = (rows.select("load_timestamp").distinct()
                 .withColumn("previous_load", F.lag("load_timestamp").over(Window.orderBy("load_timestamp"))))
        late = F.col("_lu") < F.col("previous_load")
        lateness = (F.unix_micros(F.col("previous_load")) - F.unix_micros(F.col("_lu"))) / F.lit(3.6e9)
        parts.append(rows.join(loads, "load_timestamp").groupBy("load_timestamp", "previous_load").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(late).cast("bigint").alias("late_rows"),
            F.max(F.when(late, lateness)).alias("max_late_hours"),
        ).select(F.lit(name).alias("resource"), "load_timestamp", "previous_load", "rows", "late_rows",
                 "max_late_hours"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
