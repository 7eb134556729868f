"""Time windows that hold about equal numbers of records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _middle(low: Column, high: Column) -> Column:
    return F.floor((low + high) / 2).cast("long")


def _divisible(window: Column) -> Column:
    return window["high"] - window["low"] > 1


def _half_around(window: Column) -> Column:
    """The half of a window that holds ``second``."""
    middle = _middle(window["low"], window["high"])
    earlier = F.col("second") <= middle
    return F.struct(F.when(earlier, window["low"]).otherwise(middle).alias("low"), F.when(earlier, middle).otherwise(window["high"]).alias("high"))


def _cut_windows(counts: DataFrame, sizes: int, most: int) -> DataFrame:
    """Both halves of every window with more than ``most`` records, each with its own records.

    ``counts`` has ``n`` records at a ``second``.  Looked at are windows of so many
    ``sizes``, from the one between ``outer_low`` and ``outer_high`` down.  Each is
    counted with its earlier half, so no count has to be looked up.
    """
    def inward(windows: Column, _size: Column) -> Column:
        around = F.element_at(windows, -1)
        return F.when(_divisible(around), F.concat(windows, F.array(_half_around(around)))).otherwise(windows)

    w, outer = F.col("w"), F.struct(F.col("outer_low").alias("low"), F.col("outer_high").alias("high"))
    held = (counts.withColumn("w", F.explode(F.reduce(F.sequence(F.lit(2), F.lit(sizes)), F.array(outer), inward))).where(_divisible(w))
            .groupBy("resource", "outer_high", w["low"].alias("low"), w["high"].alias("high"))
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("second") <= _middle(w["low"], w["high"]), F.col("n")).otherwise(0)).alias("earlier")))
    middle = _middle(F.col("low"), F.col("high"))
    halves = F.array(F.struct("low", middle.alias("high"), F.col("earlier").alias("records")),
                     F.struct(middle.alias("low"), "high", (F.col("n") - F.col("earlier")).alias("records")))
    return held.where(F.col("n") > most).select("resource", F.inline(halves))


def even_slices(updates: DataFrame, resources: tuple[str, ...], start: datetime, end: datetime, most: int) -> DataFrame:
    """Windows from ``start`` to ``end`` per resource, halved while they hold more than ``most`` records.

    ``updates`` has one row per record: resource and updated.  A window excludes
    its start and includes its end, only the first includes both; it is cut at whole
    seconds and never below one.  Empty windows are kept, so the windows meet.

    Halving always cuts at the same places, so a record's windows of all sizes are
    known beforehand.  Records are first counted in the windows that half of all cuts
    leave.  From these counts follow those of longer windows; shorter ones are counted
    only where too many records lie, and without moving them again.
    """
    spark = updates.sparkSession
    first, last = int(start.timestamp()), int(end.timestamp())
    cuts = max(2, -(-max(1, last - first).bit_length() // 2))
    whole = F.struct(F.lit(first).cast("long").alias("low"), F.lit(last).cast("long").alias("high"))
    second = F.greatest(F.ceil(F.unix_micros("updated") / 1_000_000), F.lit(first + 1)).cast("long")
    counts = (updates.where(F.col("updated").between(F.lit(start), F.lit(end))).groupBy("resource", second.alias("second"))
              .agg(F.count(F.lit(1)).alias("n")))

    middling = F.reduce(F.sequence(F.lit(1), F.lit(cuts)), whole, lambda w, _: F.when(_divisible(w), _half_around(w)).otherwise(w))
    placed = counts.withColumn("w", middling).select("resource", "second", "n", F.col("w.low").alias("outer_low"), F.col("w.high").alias("outer_high"))
    totals = (placed.groupBy("resource", F.col("outer_high").alias("second")).agg(F.sum("n").alias("n"))
              .withColumns({"outer_low": F.lit(first).cast("long"), "outer_high": F.lit(last).cast("long")}))
    crowded = placed.withColumn("_held", F.sum("n").over(Window.partitionBy("resource", "outer_high"))).where(F.col("_held") > most)

    none = spark.createDataFrame([(r, 0) for r in resources], "resource string, n long")
    roots = (totals.select("resource", "n").unionByName(none).groupBy("resource").agg(F.sum("n").alias("records"))
             .select("resource", F.lit(first).cast("long").alias("low"), F.lit(last).cast("long").alias("high"), "records"))
    windows = roots.unionByName(_cut_windows(totals, cuts, most)).unionByName(_cut_windows(crowded, cuts, most))
    plan = windows.where((F.col("records") <= most) | (F.col("high") - F.col("low") <= 1))
    return plan.select("resource", F.row_number().over(Window.partitionBy("resource").orderBy("low")).cast("long").alias("slice_number"),
                       F.timestamp_seconds("low").alias("from_time"), F.timestamp_seconds("high").alias("to_time"), "records")
