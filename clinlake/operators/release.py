"""Clinical events without identities, for research."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import reference_to_id

# Dates move back by 1 to this many days, the same number for all events of a patient.
MAX_SHIFT = 365


def pseudonym(secret: str, resource: str | Column, record_id: Column) -> Column:
    """A key that only holders of ``secret`` can link to the id."""
    kind = F.lit(resource) if isinstance(resource, str) else resource
    return F.sha2(F.concat_ws("|", F.lit(secret), kind, record_id), 256)


def released_patients(patients: DataFrame, secret: str, k: int) -> DataFrame:
    """Patients with pseudonym, date shift, and gender and birth decade where at least ``k`` patients share both."""
    year = F.year("birth_date")
    known = patients.select("patient_id", "gender", (year - year % 10).cast("int").alias("birth_decade"))
    common = (known.groupBy("gender", "birth_decade").count().where(F.col("count") >= k)
              .select(F.col("gender").alias("_gender"), F.col("birth_decade").alias("_decade"), F.lit(True).alias("_common")))
    match = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("birth_decade").eqNullSafe(F.col("_decade"))
    key = pseudonym(secret, "Patient", F.col("patient_id"))
    return (known.join(common, match, "left").withColumn("patient_key", key)
            .select("patient_id", "patient_key", *(F.when(F.col("_common"), F.col(c)).alias(c) for c in ("gender", "birth_decade")),
                    (1 + F.conv(F.substring("patient_key", 1, 8), 16, 10).cast("bigint") % MAX_SHIFT).cast("int").alias("_shift")))


def release(events: DataFrame, patients: DataFrame, secret: str, k: int) -> DataFrame:
    """``events`` (resource, record_id, patient_reference, event_date, label) of known patients, without original ids."""
    owner = reference_to_id(F.col("patient_reference")).alias("patient_id")
    return (events.select("resource", "record_id", "event_date", "label", owner).join(released_patients(patients, secret, k), "patient_id")
            .select("resource", pseudonym(secret, F.col("resource"), F.col("record_id")).alias("record_key"), "patient_key", "gender",
                    "birth_decade", F.date_sub("event_date", F.col("_shift")).alias("event_date"), "label"))
