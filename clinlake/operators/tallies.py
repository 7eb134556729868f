"""Keep the number of records per patient up to date by differences instead of recounting.

A tally has one row per patient id that records refer to, known patient or not, so
that a patient who arrives after their records gets the right counts.  Merging a
batch adds one for each record that is new or has moved to a patient, and takes one
from the patient whom it has left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions import reference_to_id
from clinlake.operators.gold import COUNT_COLUMNS
from clinlake.operators.merge import BUCKET

KEY = "patient_id"


def steps(rows: DataFrame, count_name: str, step: int = 1, reference: str = "patient_reference") -> DataFrame:
    """``step`` times the number of rows that refer to each patient, with 0 in the other count columns."""
    patient = reference_to_id(F.col(reference)).alias(KEY)
    counted = rows.select(patient).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(KEY, *(F.when(F.lit(c == count_name), F.col("_n") * step).otherwise(0).alias(c) for c in COUNT_COLUMNS))


def changes(stored: DataFrame, newer: DataFrame, key: str, count_name: str) -> DataFrame:
    """What ``newer`` rows change in the tally when they replace the ``stored`` rows of the same keys."""
    gone = stored.join(newer.select(key), key, "left_semi")
    return steps(newer, count_name).unionByName(steps(gone, count_name, -1))


def summed(parts: list[DataFrame], buckets: int) -> DataFrame:
    """One row per patient id with its counts or changes added up, and the bucket of its id."""
    total = reduce(DataFrame.unionByName, parts).groupBy(KEY).agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))
    return total.withColumn(BUCKET, F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int"))


def moved(changed: DataFrame) -> DataFrame:
    """The rows of summed changes in which a count really changes."""
    return changed.where(reduce(lambda a, b: a | b, (F.col(c) != 0 for c in COUNT_COLUMNS)))
