"""Gold layer: per-patient reference counts and the patient summary.

Counts are aggregated before any join (one row per patient id), so joining
them to patients never multiplies rows, and a patient referenced by a third
of all rows is reduced by partial aggregation on the map side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import fill_zero, reference_to_id

COUNT_COLUMNS = ("encounter_count", "observation_count", "condition_count")


def count_by_patient(silver: DataFrame, count_name: str,
                     reference: str = "patient_reference") -> DataFrame:
    """``count(*)`` per stripped patient reference; NULL is its own group."""
    return (silver.select(reference_to_id(F.col(reference)).alias("patient_id"))
            .groupBy("patient_id").agg(F.count(F.lit(1)).alias(count_name)))


def join_patient_metrics(patients: DataFrame, encounter_counts: DataFrame,
                         observation_counts: DataFrame, condition_counts: DataFrame,
                         key: str = "patient_id") -> DataFrame:
    """Left-join the three count tables to patients on exact key equality.

    Every patient stays once; counts of unmatched or NULL references drop out.
    Spark (with AQE) chooses the join strategy from runtime sizes: the count
    tables grow with the patients, so no broadcast is forced.
    """
    out = patients
    for counts in (encounter_counts, observation_counts, condition_counts):
        out = out.join(counts.withColumnRenamed("patient_id", key), on=key, how="left")
    return out


def fill_zero_counts(df: DataFrame, columns=COUNT_COLUMNS) -> DataFrame:
    return df.withColumns({c: fill_zero(F.col(c)) for c in columns})


def patient_summary(patients: DataFrame, encounters: DataFrame, observations: DataFrame,
                    conditions: DataFrame, load_ts: datetime,
                    attributes=("gender", "birth_date", "country"),
                    key: str = "patient_id",
                    reference: str = "patient_reference") -> DataFrame:
    """Per patient: attributes, encounter/observation/condition counts and load time."""
    joined = join_patient_metrics(
        patients.select(key, *attributes),
        count_by_patient(encounters, "encounter_count", reference),
        count_by_patient(observations, "observation_count", reference),
        count_by_patient(conditions, "condition_count", reference),
        key=key,
    )
    return _summary_columns(joined, load_ts, attributes, key)


def tallied_summary(patients: DataFrame, tally: DataFrame, load_ts: datetime,
                    attributes=("gender", "birth_date", "country"), key: str = "patient_id") -> DataFrame:
    """The same summary from stored counts per patient, without reading the records."""
    joined = patients.select(key, *attributes).join(tally.select(key, *COUNT_COLUMNS), key, "left")
    return _summary_columns(joined, load_ts, attributes, key)


def _summary_columns(joined: DataFrame, load_ts: datetime, attributes, key: str) -> DataFrame:
    return (fill_zero_counts(joined)
            .withColumn("load_timestamp", F.lit(load_ts).cast("timestamp"))
            .select(key, *attributes, *COUNT_COLUMNS, "load_timestamp"))


def reference_matches(targets: DataFrame, rows_by_resource: dict[str, DataFrame], reference: str,
                      prefix: str, target_key: str) -> DataFrame:
    """Rows per resource whose reference is NULL, matches no target, or matches one.

    The referencing rows are first aggregated to (target, count), so the join
    with the targets sees one row per distinct target, never the raw rows.
    """
    ids = targets.select(F.col(target_key).alias("_pid")).distinct()
    parts = []
    for resource, rows in rows_by_resource.items():
        refs = (rows.select(reference_to_id(F.col(reference), prefix).alias("_target"))
                .groupBy("_target").agg(F.count(F.lit(1)).alias("_n")))
        parts.append(refs.join(ids, refs["_target"] == ids["_pid"], "left")
                     .select(F.lit(resource).alias("resource"),
                             F.when(F.col("_target").isNull(), "null")
                             .when(F.col("_pid").isNull(), "unmatched")
                             .otherwise("matched").alias("reason"),
                             "_n"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("resource", "reason").agg(F.sum("_n").cast("bigint").alias("rows"))


def unmatched_references(patients: DataFrame, rows_by_resource: dict[str, DataFrame],
                         reference: str = "patient_reference") -> DataFrame:
    """Rows per resource whose patient reference is NULL, matches no patient, or matches one."""
    return reference_matches(patients, rows_by_resource, reference, "Patient/", "patient_id")


def encounter_links(encounters: DataFrame, rows_by_resource: dict[str, DataFrame],
                    reference: str = "encounter_reference") -> DataFrame:
    """Rows per resource whose encounter reference is NULL, matches no encounter, or matches one."""
    return reference_matches(encounters, rows_by_resource, reference, "Encounter/", "encounter_id")


def encounter_summary(encounters: DataFrame, patients: DataFrame, observations: DataFrame,
                      conditions: DataFrame, load_ts: datetime) -> DataFrame:
    """Per encounter: its known patient, class, status, dates and what was recorded during it.

    Observations and conditions are counted per encounter before they are joined.
    """
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select(reference_to_id(F.col("encounter_reference"), "Encounter/").alias("encounter_id"))
                .where(F.col("encounter_id").isNotNull())
                .groupBy("encounter_id").agg(F.count(F.lit(1)).alias(name)))

    visits = encounters.withColumn("_patient", reference_to_id(F.col("patient_reference")))
    known = patients.select("patient_id")
    return (visits.join(known, visits["_patient"] == known["patient_id"], "left")
            .join(counts(observations, "observation_count"), "encounter_id", "left")
            .join(counts(conditions, "condition_count"), "encounter_id", "left")
            .select("encounter_id", "patient_id", "status", "class", "start_date", "end_date",
                    fill_zero(F.col("observation_count")).alias("observation_count"),
                    fill_zero(F.col("condition_count")).alias("condition_count"),
                    F.lit(load_ts).cast("timestamp").alias("load_timestamp")))


def measurement_summary(patients: DataFrame, observations: DataFrame, load_ts: datetime) -> DataFrame:
    """Per known patient, code and unit: number, range and mean of measured values, and the latest two.

    The latest are found by rank, which Spark limits before the shuffle, so a
    group of any size is never gathered.
    """
    group = ["patient_id", "code", "unit"]
    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    measured = (observations.where(finite)
                .select(reference_to_id(F.col("patient_reference")).alias("patient_id"), F.lower("observation_code").alias("code"),
                        "unit", "value", "effective_datetime", "observation_id")
                .join(patients.select("patient_id"), "patient_id", "left_semi"))
    newest = Window.partitionBy(*group).orderBy(F.desc("effective_datetime"), F.desc("observation_id"))
    recent = (measured.where(F.col("effective_datetime").isNotNull()).withColumn("_rank", F.row_number().over(newest)).where("_rank <= 2")
              .groupBy(*(F.col(c).alias(f"_{c}") for c in group))
              .agg(F.max(F.when(F.col("_rank") == 1, value)).alias("latest_value"), F.max("effective_datetime").alias("latest_at"),
                   F.max(F.when(F.col("_rank") == 2, value)).alias("previous_value")))
    totals = measured.groupBy(*group).agg(F.count("value").alias("measurements"), F.min("value").alias("lowest"),
                                          F.max("value").alias("highest"), F.avg("value").alias("mean"))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (totals.join(recent, same, "left")
            .select(*group, "measurements", "lowest", "highest", "mean", "latest_value", "latest_at", "previous_value",
                    F.lit(load_ts).cast("timestamp").alias("load_timestamp")))


def _winners(rows: DataFrame, key: str, *values: str) -> DataFrame:
    """``values`` of each key's newest version as known at every load that brought the key.

    ``rows`` carry the version order (``instant``, ``load_timestamp``, ``row_hash``).  They are first
    reduced to one row per key and load, so a key stored very often does not fill a window.  Digests only
    decide within a load; the reduced rows go on without them.
    """
    by_load = rows.groupBy(key, "load_timestamp").agg(F.max(F.struct("instant", "row_hash", *values)).alias("_newest"))
    version = F.struct("_newest.instant", "load_timestamp", *(f"_newest.{v}" for v in values))
    so_far = Window.partitionBy(key).orderBy("load_timestamp")
    return (by_load.select(key, "load_timestamp", version.alias("_newest")).withColumn("_newest", F.max("_newest").over(so_far))
            .select(key, "load_timestamp", *(F.col(f"_newest.{v}").alias(v) for v in values)))


def _count_changes(rows: DataFrame, key: str, count_name: str) -> DataFrame:
    """How much each load adds to or takes from the number of records that refer to a patient."""
    history = Window.partitionBy(key).orderBy("load_timestamp")
    moved = (_winners(rows, key, "patient_id").withColumn("_before", F.lag("patient_id").over(history))
             .where(~F.col("patient_id").eqNullSafe(F.col("_before"))))
    steps = F.array(F.struct(F.col("patient_id").alias("patient_id"), F.lit(1).alias("_step")),
                    F.struct(F.col("_before").alias("patient_id"), F.lit(-1).alias("_step")))
    return (moved.select("load_timestamp", F.inline(steps)).where(F.col("patient_id").isNotNull())
            .groupBy("patient_id", "load_timestamp").agg(F.sum("_step").alias(count_name)))


def summary_history(patients: DataFrame, records: dict[str, tuple[DataFrame, str]],
                    attributes=("gender", "birth_date", "country")) -> DataFrame:
    """Every state of the per-patient summary with the loads between which it held.

    ``patients`` and each of ``records`` (count column: rows and their key) are all stored versions with their
    version order; records name their ``patient_id``.  Loads are never replayed: each record yields a step up or
    down only where its patient changes, and running sums of these steps are the counts.
    """
    known = (_winners(patients, "patient_id", *attributes)
             .select("patient_id", "load_timestamp", F.struct(*attributes).alias("_known")))
    events = known
    for name, (rows, key) in records.items():
        events = events.unionByName(_count_changes(rows, key, name), allowMissingColumns=True)
    # Few events are left per patient and load, so they are brought together once for all that follows.
    loads = events.repartition("patient_id").groupBy("patient_id", "load_timestamp").agg(
        F.max("_known").alias("_known"), *(F.sum(n).alias(n) for n in records))
    timeline = Window.partitionBy("patient_id").orderBy("load_timestamp")
    states = (loads.select("patient_id", F.col("load_timestamp").alias("valid_from"),
                           F.last("_known", ignorenulls=True).over(timeline).alias("_known"),
                           *(fill_zero(F.sum(n).over(timeline)).alias(n) for n in records))
              .where(F.col("_known").isNotNull())
              .select("patient_id", "valid_from", F.struct("_known.*", *records).alias("_state")))
    timeline = Window.partitionBy("patient_id").orderBy("valid_from")
    return (states.withColumn("_before", F.lag("_state").over(timeline))
            .where(~F.col("_state").eqNullSafe(F.col("_before")))
            .select("patient_id", "_state.*", "valid_from", F.lead("valid_from").over(timeline).alias("valid_to")))
