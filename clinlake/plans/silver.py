"""Silver jobs: typed, cleaned, one-row-per-key tables built from bronze."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clinlake import specs
from clinlake.context import use_utc
from clinlake.operators import silver
from clinlake.plans import DEFAULT_RUN_TS, sqlref
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table


def build(spark: SparkSession, source_dir: str, spec: specs.EntitySpec,
          run_ts: datetime | None = None) -> DataFrame:
    """The silver rows of one entity, computed from its bronze table."""
    use_utc(spark)
    return silver.silver_table(bronze_table(spark, source_dir, spec.resource), spec, run_ts)


def publish(spark: SparkSession, source_dir: str, spec: specs.EntitySpec,
            run_ts: datetime | None = None, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write the silver table of one entity and return it as read back from the table."""
    lake = lakehouse or Lakehouse.isolated(spark, "silver")
    lake.overwrite(build(spark, source_dir, spec, run_ts), "silver", spec.table)
    return lake.read("silver", spec.table)


def patients(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cleaned patients, one per trimmed id, each opened as a current version at ``run_ts``."""
    return publish(spark, source_dir, specs.PATIENT, run_ts)


def encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned encounters, one per trimmed id."""
    return publish(spark, source_dir, specs.ENCOUNTER)


def observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned observations, one per trimmed id."""
    return publish(spark, source_dir, specs.OBSERVATION)


def conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned conditions, one per trimmed id."""
    return publish(spark, source_dir, specs.CONDITION)


def patient_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned patients with the first address's city and state, without validity columns."""
    return build(spark, source_dir, specs.PATIENT_ADDRESS)


def condition_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned conditions with snake-case clinical status and the verification status."""
    return build(spark, source_dir, specs.CONDITION_STATUS)


def cleaning_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed silver column: source values that are missing, lost to cleaning, or kept.

    A rising loss points at a feed that changed its format or a rule that is too strict.
    """
    use_utc(spark)
    parts = [silver.cleaning_losses(silver.latest_bronze(bronze_table(spark, source_dir, s.resource), s), s)
             for s in specs.SPECS.values()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) stating what each job returns, over the bronze tables.
SILVER_PATIENT_SQL = f"""WITH {sqlref.silver_ctes()}
SELECT sp.*, {sqlref.RUN_TS} AS effective_from, NULL::TIMESTAMPTZ AS effective_to, true AS is_current FROM sp"""

SILVER_ENCOUNTER_SQL = f"WITH {sqlref.silver_ctes()} SELECT * FROM se"

SILVER_OBSERVATION_SQL = f"WITH {sqlref.silver_ctes()} SELECT * FROM so"

SILVER_CONDITION_SQL = f"WITH {sqlref.silver_ctes()} SELECT * FROM sc"

SILVER_PATIENT_ADDRESS_SQL = f"""WITH {sqlref.silver_ctes()}
SELECT row_hash, api_url, load_timestamp, k AS patient_id, {sqlref.flag('active')} AS active,
       {sqlref.gender('gender')} AS gender, {sqlref.blank_null('address[1].country')} AS country,
       {sqlref.blank_null('address[1].city')} AS city, {sqlref.blank_null('address[1].state')} AS state,
       {sqlref.date('birthDate')} AS birth_date, resourceType
FROM sp0"""

SILVER_CONDITION_STATUS_SQL = f"""WITH {sqlref.silver_ctes()}
SELECT row_hash, api_url, load_timestamp, k AS condition_id, subject.reference AS patient_reference,
       encounter.reference AS encounter_reference, {sqlref.trim('code.text')} AS condition,
       {sqlref.instant('onsetDateTime')} AS onset_datetime,
       {sqlref.trim('clinicalStatus.text')} AS clinical_status,
       {sqlref.trim('verificationStatus.text')} AS verification_status, resourceType
FROM sc0"""

CLEANING_LOSS_SQL = f"""WITH {sqlref.silver_ctes()},
v AS (SELECT 'Patient' AS resource, 'gender' AS silver_column, gender AS t,
             {sqlref.gender('gender')} = 'Unknown' AND lower(trim(gender, ' ')) <> 'unknown' AS gone FROM sp0
      UNION ALL SELECT 'Patient', 'active', active,
             NOT {sqlref.flag('active')} AND lower(trim(active, ' ')) <> 'false' FROM sp0
      UNION ALL SELECT 'Patient', 'birth_date', birthDate, ({sqlref.date('birthDate')}) IS NULL FROM sp0
      UNION ALL SELECT 'Encounter', 'start_date', period.start, ({sqlref.date('period.start')}) IS NULL FROM se0
      UNION ALL SELECT 'Encounter', 'end_date', period."end", ({sqlref.date('period."end"')}) IS NULL FROM se0
      UNION ALL SELECT 'Observation', 'effective_datetime', effectiveDateTime,
             ({sqlref.instant('effectiveDateTime')}) IS NULL FROM so0
      UNION ALL SELECT 'Condition', 'onset_datetime', onsetDateTime,
             ({sqlref.instant('onsetDateTime')}) IS NULL FROM sc0),
m AS (SELECT *, coalesce(trim(t, ' ') = '', true) AS missing FROM v)
SELECT resource, silver_column, count(*)::BIGINT AS rows, count_if(missing)::BIGINT AS missing,
       count_if(NOT missing AND gone)::BIGINT AS lost, count_if(NOT missing AND NOT gone)::BIGINT AS kept
FROM m GROUP BY 1, 2"""
