"""Type 2 slowly changing dimension history as pure DataFrame transforms.

A history row is a version ``[effective_from, effective_to)`` of a key's
attributes; ``effective_to`` is NULL and ``is_current`` true while it is open.
Applying a batch inserts new keys, closes and reopens keys whose digest
changed, and leaves unchanged and absent keys alone (there are no deletes).

All operators are joins, aggregations and per-key windows; the windows only
ever see one row per key and batch, so a key's work is bounded by the number
of batches, not by how many rows reference it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "patient_id"
DIGEST = "row_hash"
ATTRIBUTES = ("active", "gender", "country", "birth_date")
VALIDITY = ("effective_from", "effective_to", "is_current")
HISTORY_COLUMNS = (KEY, DIGEST, *ATTRIBUTES, *VALIDITY)

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def _ts(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def current_versions(history: DataFrame) -> DataFrame:
    """Rows whose ``is_current`` is true, as stored (repeats and double-current keys kept)."""
    return history.where(F.col("is_current"))


def classify(incoming: DataFrame, history: DataFrame, key: str = KEY, digest: str = DIGEST) -> DataFrame:
    """Incoming rows with ``change`` = new, changed or unchanged against current versions.

    new: no current version for the key.  changed: current versions exist and
    none has the incoming digest.  A NULL digest on either side counts as
    unchanged.  One left join and one aggregation; no row is collected.
    """
    cur = (current_versions(history)
           .select(F.col(key).alias("_ckey"), F.col(digest).alias("_cdigest")))
    joined = incoming.join(cur, incoming[key] == cur["_ckey"], "left")
    match = F.col("_cdigest").isNull() | F.col(digest).isNull() | (F.col("_cdigest") == F.col(digest))
    cols = incoming.columns
    agg = joined.groupBy(key).agg(
        F.any_value(F.struct(*[F.col(c) for c in cols if c != key])).alias("_in"),
        F.count("_ckey").alias("_current"),
        F.bool_or(F.col("_ckey").isNotNull() & match).alias("_same"),
    )
    change = (F.when(F.col("_current") == 0, F.lit(NEW))
              .when(F.coalesce(F.col("_same"), F.lit(False)), F.lit(UNCHANGED))
              .otherwise(F.lit(CHANGED)))
    return agg.select(key, *[F.col(f"_in.{c}").alias(c) for c in cols if c != key], change.alias("change"))


def new_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("change") == NEW).drop("change")


def changed_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("change") == CHANGED).drop("change")


def distinct_changed_keys(classified: DataFrame, key: str = KEY) -> DataFrame:
    return changed_records(classified).select(key).distinct()


def change_counts(classified: DataFrame) -> DataFrame:
    """One row: how many incoming rows are new, changed and unchanged."""
    return classified.agg(*[F.count_if(F.col("change") == c).cast("bigint").alias(f"{c}_records")
                            for c in (NEW, CHANGED, UNCHANGED)])


def open_versions(rows: DataFrame, batch_ts: datetime | Column) -> DataFrame:
    return rows.withColumns({
        "effective_from": _ts(batch_ts),
        "effective_to": F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    })


def insert_set(classified: DataFrame, batch_ts: datetime) -> DataFrame:
    """Changed and new rows united by name, each opened as a current version at ``batch_ts``."""
    rows = changed_records(classified).unionByName(new_records(classified))
    return open_versions(rows, batch_ts)


def expire(history: DataFrame, changed_keys: DataFrame, batch_ts: datetime, key: str = KEY) -> DataFrame:
    """Close current versions of changed keys at ``batch_ts``; every other row is unchanged."""
    flagged = changed_keys.select(F.col(key).alias("_chg")).distinct()
    j = history.join(flagged, history[key] == flagged["_chg"], "left")
    closing = F.col("_chg").isNotNull() & F.col("is_current")
    return j.withColumns({
        "effective_to": F.when(closing, _ts(batch_ts)).otherwise(F.col("effective_to")),
        "is_current": F.when(closing, F.lit(False)).otherwise(F.col("is_current")),
    }).drop("_chg")


def apply_batch(history: DataFrame, incoming: DataFrame, batch_ts: datetime,
                key: str = KEY, columns=HISTORY_COLUMNS) -> DataFrame:
    """The whole history after merging one batch at ``batch_ts``.

    Identical stored rows count once.  Applying the same batch twice changes
    nothing, because the second time every key is unchanged.
    """
    stored = history.select(*columns).distinct()
    classified = classify(incoming, stored, key)
    changed_keys = classified.where(F.col("change") == CHANGED).select(key)
    inserted = open_versions(classified.where(F.col("change").isin(NEW, CHANGED)).drop("change"), batch_ts)
    return expire(stored, changed_keys, batch_ts, key).unionByName(inserted.select(*columns))


def apply_batches(history: DataFrame, batches: DataFrame, key: str = KEY, digest: str = DIGEST,
                  batch_col: str = "batch_ts", columns=HISTORY_COLUMNS) -> DataFrame:
    """The whole history after applying many batches in ``batch_col`` order, set-based.

    ``batches`` holds at most one row per key and batch.  Folding the batches
    one by one is equivalent to: for each key, the first batch whose digest
    is not among the stored current digests opens a version and closes the
    stored current rows; every later batch opens a version when its digest
    differs from the key's previous batch.  Each new version ends where the
    key's next version starts.
    """
    stored = history.select(*columns).distinct()
    cur = (current_versions(stored).select(F.col(key).alias("_k"), F.col(digest).alias("_d")).distinct())
    b = batches.join(cur, (batches[key] == cur["_k"]) & (batches[digest] == cur["_d"]), "left")
    b = b.withColumn("_known", F.col("_k").isNotNull()).drop("_k", "_d")
    per_key = Window.partitionBy(key)
    in_order = per_key.orderBy(batch_col)
    b = b.withColumns({
        "_first_change": F.min(F.when(~F.col("_known"), F.col(batch_col))).over(per_key),
        "_prev": F.lag(digest).over(in_order),
    })
    opens = (F.col(batch_col) == F.col("_first_change")) | (
        (F.col(batch_col) > F.col("_first_change")) & ~F.col(digest).eqNullSafe(F.col("_prev")))
    kept = b.where(opens)
    versions = kept.withColumn("effective_to", F.lead(batch_col).over(in_order)).select(
        key, digest, *[c for c in columns if c not in (key, digest, *VALIDITY)],
        F.col(batch_col).alias("effective_from"), "effective_to",
        F.col("effective_to").isNull().alias("is_current"))
    first_change = kept.groupBy(key).agg(F.min(batch_col).alias("_close_at"))
    closed = stored.join(first_change, key, "left")
    closing = F.col("_close_at").isNotNull() & F.col("is_current")
    closed = closed.withColumns({
        "effective_to": F.when(closing, F.col("_close_at")).otherwise(F.col("effective_to")),
        "is_current": F.when(closing, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*columns)
    return closed.unionByName(versions.select(*columns))


def as_of(history: DataFrame, instant: datetime, key: str = KEY, digest: str = DIGEST) -> DataFrame:
    """Each key's version valid at ``instant`` (``is_current`` ignored).

    If several versions are valid (a fault), the latest ``effective_from``
    wins, then the greatest digest.
    """
    a = _ts(instant)
    valid = history.distinct().where((F.col("effective_from") <= a)
                                     & (F.col("effective_to").isNull() | (a < F.col("effective_to"))))
    # Further attributes only break ties the rules leave open, so the pick is deterministic.
    w = Window.partitionBy(key).orderBy(
        F.col("effective_from").desc(), F.col(digest).desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in ("birth_date", "country", "gender", "active")],
        F.col("effective_to").desc_nulls_first())
    return valid.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "is_current")


def history_faults(history: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: current rows, repeated rows, overlapping version pairs and bad flags.

    Overlapping pairs are counted without listing pairs: all pairs minus
    disjoint ones, where the disjoint pairs are found by sweeping each key's
    start and end instants in time order.
    """
    raw = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_current")).alias("current_rows"))
    rows = history.distinct()
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("is_current") != F.col("effective_to").isNull()).alias("bad_flags"),
        F.count_if(F.col("effective_to") == F.col("effective_from")).alias("_empty"))
    empties = (rows.where(F.col("effective_to") == F.col("effective_from"))
               .groupBy(key, "effective_from").agg(F.count(F.lit(1)).alias("_e"))
               .groupBy(key).agg(F.sum(F.col("_e") * (F.col("_e") - 1) / 2).alias("_empty_pairs")))
    events = (rows.where(F.col("effective_to").isNotNull())
              .select(key, F.col("effective_to").alias("_t"), F.lit(0).alias("_kind"))
              .unionByName(rows.select(key, F.col("effective_from").alias("_t"), F.lit(1).alias("_kind"))))
    w = (Window.partitionBy(key).orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = events.withColumn("_ends", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(w))
    disjoint = (swept.where(F.col("_kind") == 1).groupBy(key)
                .agg(F.sum("_ends").alias("_disjoint_ordered")))
    out = (raw.join(per_key, key).join(disjoint, key, "left").join(empties, key, "left")
           .fillna(0, subset=["_disjoint_ordered", "_empty_pairs"]))
    n = F.col("_distinct")
    disjoint_pairs = F.col("_disjoint_ordered") - F.col("_empty") - F.col("_empty_pairs")
    overlaps = (n * (n - 1) / 2 - disjoint_pairs).cast("bigint")
    out = out.select(key, F.col("current_rows").cast("bigint"),
                     (F.col("_rows") - n).cast("bigint").alias("repeated_rows"),
                     overlaps.alias("overlaps"), F.col("bad_flags").cast("bigint"))
    return out.where((F.col("current_rows") > 1) | (F.col("repeated_rows") > 0)
                     | (F.col("overlaps") > 0) | (F.col("bad_flags") > 0))
