"""Gold jobs: per-patient reference counts and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.context import use_utc
from clinlake.functions import reference_to_id, standardize_gender
from clinlake.operators import gold
from clinlake.operators.silver import (
    ORDER_INSTANT,
    apply_rule,
    filter_null_key,
    latest_bronze,
    map_columns,
    silver_table,
)
from clinlake.plans import DEFAULT_RUN_TS, sqlref
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table

GOLD_TABLE = "patient_summary"
ENCOUNTER_TABLE = "encounter_summary"
MEASUREMENT_TABLE = "measurement_summary"


def _silver(spark: SparkSession, source_dir: str, spec: specs.EntitySpec,
            run_ts: datetime | None = None, published: Lakehouse | None = None) -> DataFrame:
    """Silver rows of one entity: the table in ``published`` if given, else built from bronze."""
    use_utc(spark)
    if published:
        return published.read("silver", spec.table)
    return silver_table(bronze_table(spark, source_dir, spec.resource), spec, run_ts)


def _referencing(spark: SparkSession, source_dir: str, published: Lakehouse | None = None) -> dict[str, DataFrame]:
    """Silver encounters, observations and conditions, reduced to their references."""
    return {s.resource: _silver(spark, source_dir, s, published=published).select("patient_reference")
            for s in (specs.ENCOUNTER, specs.OBSERVATION, specs.CONDITION)}


def observation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned observations counted per stripped patient reference (NULL is a group)."""
    return gold.count_by_patient(_silver(spark, source_dir, specs.OBSERVATION), "observation_count")


def patient_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned patient with its three counts, NULL where nothing references it."""
    refs = _referencing(spark, source_dir)
    return gold.join_patient_metrics(
        _silver(spark, source_dir, specs.PATIENT, DEFAULT_RUN_TS).select("patient_id"),
        gold.count_by_patient(refs["Encounter"], "encounter_count"),
        gold.count_by_patient(refs["Observation"], "observation_count"),
        gold.count_by_patient(refs["Condition"], "condition_count"),
    )


def patient_metrics_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-patient counts with missing counts turned into zero."""
    return gold.fill_zero_counts(patient_metrics(spark, source_dir))


def summary(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
            published: Lakehouse | None = None) -> DataFrame:
    """Per current patient: gender, birth date, country and the three reference counts.

    A caller that has just published the silver tables of ``source_dir`` passes their
    lakehouse as ``published``, so that bronze isn't mapped and deduplicated again.
    """
    refs = _referencing(spark, source_dir, published)
    return gold.patient_summary(_silver(spark, source_dir, specs.PATIENT, run_ts, published),
                                refs["Encounter"], refs["Observation"], refs["Condition"], run_ts)


def publish_summary(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                    lakehouse: Lakehouse | None = None, published: Lakehouse | None = None) -> DataFrame:
    """Overwrite the gold table with the summary and return the table's rows; ``published`` as in :func:`summary`."""
    lake = lakehouse or Lakehouse.isolated(spark, "gold")
    lake.overwrite(summary(spark, source_dir, run_ts, published), "gold", GOLD_TABLE)
    return lake.read("gold", GOLD_TABLE)


def summary_overwritten(spark: SparkSession, source_dir: str,
                        first_ts: datetime = datetime(2026, 8, 5, 12, tzinfo=DEFAULT_RUN_TS.tzinfo),
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the summary twice (two load times) and return what the gold table holds."""
    lake = Lakehouse.isolated(spark, "gold")
    lake.overwrite(summary(spark, source_dir, first_ts), "gold", GOLD_TABLE)
    lake.overwrite(summary(spark, source_dir, run_ts), "gold", GOLD_TABLE)
    return lake.read("gold", GOLD_TABLE)


def address_summary(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per patient: gender, whole address list and counts, from bronze-shaped columns."""
    use_utc(spark)
    pat = latest_bronze(bronze_table(spark, source_dir, "Patient"), specs.PATIENT)
    pat = pat.withColumn("gender", standardize_gender(F.col("gender")))
    refs = {}
    for spec in (specs.ENCOUNTER, specs.OBSERVATION, specs.CONDITION):
        refs[spec.resource] = latest_bronze(bronze_table(spark, source_dir, spec.resource), spec)
    return gold.patient_summary(pat, refs["Encounter"], refs["Observation"], refs["Condition"],
                                run_ts, attributes=("gender", "address"))


def unmatched_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resource: cleaned rows whose patient reference is NULL, unmatched or matched."""
    return gold.unmatched_references(_silver(spark, source_dir, specs.PATIENT, DEFAULT_RUN_TS),
                                     _referencing(spark, source_dir))


# Reference SQL (DuckDB) stating what each job returns, over the bronze tables.
_COUNTS = f"""{sqlref.silver_ctes()},
e AS (SELECT {sqlref.strip_patient('patient_reference')} AS patient_id, count(*) AS n FROM se GROUP BY 1),
o AS (SELECT {sqlref.strip_patient('patient_reference')} AS patient_id, count(*) AS n FROM so GROUP BY 1),
c AS (SELECT {sqlref.strip_patient('patient_reference')} AS patient_id, count(*) AS n FROM sc GROUP BY 1)"""

OBSERVATION_COUNTS_SQL = f"""WITH {sqlref.silver_ctes()}
SELECT {sqlref.strip_patient('patient_reference')} AS patient_id, count(*)::BIGINT AS observation_count
FROM so GROUP BY 1"""

PATIENT_METRICS_SQL = f"""WITH {_COUNTS}
SELECT sp.patient_id, e.n::BIGINT AS encounter_count, o.n::BIGINT AS observation_count,
       c.n::BIGINT AS condition_count
FROM sp LEFT JOIN e USING (patient_id) LEFT JOIN o USING (patient_id) LEFT JOIN c USING (patient_id)"""

PATIENT_METRICS_FILLED_SQL = f"""WITH {_COUNTS}
SELECT sp.patient_id, coalesce(e.n, 0)::BIGINT AS encounter_count,
       coalesce(o.n, 0)::BIGINT AS observation_count, coalesce(c.n, 0)::BIGINT AS condition_count
FROM sp LEFT JOIN e USING (patient_id) LEFT JOIN o USING (patient_id) LEFT JOIN c USING (patient_id)"""

PATIENT_SUMMARY_SQL = f"""WITH {_COUNTS}
SELECT sp.patient_id, sp.gender, sp.birth_date, sp.country,
       coalesce(e.n, 0)::BIGINT AS encounter_count, coalesce(o.n, 0)::BIGINT AS observation_count,
       coalesce(c.n, 0)::BIGINT AS condition_count, {sqlref.RUN_TS} AS load_timestamp
FROM sp LEFT JOIN e USING (patient_id) LEFT JOIN o USING (patient_id) LEFT JOIN c USING (patient_id)"""

ADDRESS_SUMMARY_SQL = f"""WITH {_COUNTS}
SELECT sp.patient_id, sp.gender, sp.address,
       coalesce(e.n, 0)::BIGINT AS encounter_count, coalesce(o.n, 0)::BIGINT AS observation_count,
       coalesce(c.n, 0)::BIGINT AS condition_count, {sqlref.RUN_TS} AS load_timestamp
FROM sp LEFT JOIN e USING (patient_id) LEFT JOIN o USING (patient_id) LEFT JOIN c USING (patient_id)"""

UNMATCHED_REPORT_SQL = f"""WITH {sqlref.silver_ctes()},
refs AS (SELECT 'Encounter' AS resource, patient_reference AS r FROM se
         UNION ALL SELECT 'Observation', patient_reference FROM so
         UNION ALL SELECT 'Condition', patient_reference FROM sc),
ids AS (SELECT DISTINCT patient_id FROM sp)
SELECT resource,
       CASE WHEN r IS NULL THEN 'null' WHEN ids.patient_id IS NULL THEN 'unmatched' ELSE 'matched' END AS reason,
       count(*)::BIGINT AS rows
FROM refs LEFT JOIN ids ON {sqlref.strip_patient('r')} = ids.patient_id
GROUP BY 1, 2"""


def encounter_link_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resource: cleaned observations and conditions whose encounter reference resolves or not."""
    rows = {s.resource: _silver(spark, source_dir, s).select("encounter_reference")
            for s in (specs.OBSERVATION, specs.CONDITION)}
    return gold.encounter_links(_silver(spark, source_dir, specs.ENCOUNTER), rows)


ENCOUNTER_LINK_SQL = f"""WITH {sqlref.silver_ctes()},
refs AS (SELECT 'Observation' AS resource, encounter_reference AS r FROM so
         UNION ALL SELECT 'Condition', encounter_reference FROM sc),
ids AS (SELECT DISTINCT encounter_id FROM se)
SELECT resource,
       CASE WHEN r IS NULL THEN 'null' WHEN ids.encounter_id IS NULL THEN 'unmatched' ELSE 'matched' END AS reason,
       count(*)::BIGINT AS rows
FROM refs LEFT JOIN ids ON replace(r, 'Encounter/', '') = ids.encounter_id
GROUP BY 1, 2"""


def publish_encounters(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                       lakehouse: Lakehouse | None = None) -> DataFrame:
    """Overwrite the gold table of visits and return its rows: patient, class, status, dates and record counts."""
    visits = gold.encounter_summary(*(_silver(spark, source_dir, s, run_ts if s.versioned else None) for s in
                                      (specs.ENCOUNTER, specs.PATIENT, specs.OBSERVATION, specs.CONDITION)), run_ts)
    lake = lakehouse or Lakehouse.isolated(spark, "gold")
    lake.overwrite(visits, "gold", ENCOUNTER_TABLE)
    return lake.read("gold", ENCOUNTER_TABLE)


def publish_measurements(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                         lakehouse: Lakehouse | None = None) -> DataFrame:
    """Overwrite the gold table of measured values per patient, code and unit, and return its rows."""
    rows = gold.measurement_summary(_silver(spark, source_dir, specs.PATIENT, run_ts), _silver(spark, source_dir, specs.MEASUREMENT), run_ts)
    lake = lakehouse or Lakehouse.isolated(spark, "gold")
    lake.overwrite(rows, "gold", MEASUREMENT_TABLE)
    return lake.read("gold", MEASUREMENT_TABLE)


MEASUREMENT_SUMMARY_SQL = f"""WITH {sqlref.silver_ctes()},
m AS (SELECT {sqlref.strip_patient('subject.reference')} AS patient_id, lower({sqlref.trim('code.text')}) AS code,
             valueQuantity.unit AS unit, valueQuantity.value AS v, {sqlref.instant('effectiveDateTime')} AS t, k
      FROM so0 WHERE isfinite(valueQuantity.value)),
r AS (SELECT *, CASE WHEN t IS NOT NULL THEN row_number() OVER (
                     PARTITION BY patient_id, code, unit ORDER BY t DESC NULLS LAST, k DESC) END AS n
      FROM m WHERE patient_id IN (SELECT patient_id FROM sp))
SELECT patient_id, code, unit, count(*)::BIGINT AS measurements, min(v) AS lowest, max(v) AS highest, avg(v) AS mean,
       max(v) FILTER (WHERE n = 1) AS latest_value, max(t) AS latest_at, max(v) FILTER (WHERE n = 2) AS previous_value,
       {sqlref.RUN_TS} AS load_timestamp
FROM r GROUP BY patient_id, code, unit"""


ENCOUNTER_SUMMARY_SQL = f"""WITH {sqlref.silver_ctes()},
o AS (SELECT replace(encounter_reference, 'Encounter/', '') AS encounter_id, count(*) AS n FROM so GROUP BY 1),
c AS (SELECT replace(encounter_reference, 'Encounter/', '') AS encounter_id, count(*) AS n FROM sc GROUP BY 1)
SELECT se.encounter_id, sp.patient_id, se.status, se."class", se.start_date, se.end_date,
       coalesce(o.n, 0)::BIGINT AS observation_count, coalesce(c.n, 0)::BIGINT AS condition_count,
       {sqlref.RUN_TS} AS load_timestamp
FROM se LEFT JOIN sp ON {sqlref.strip_patient('se.patient_reference')} = sp.patient_id
LEFT JOIN o ON o.encounter_id = se.encounter_id LEFT JOIN c ON c.encounter_id = se.encounter_id"""


def summary_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of the per-patient summary, load by load, so that past reports can be reproduced."""
    use_utc(spark)

    def versions(spec: specs.EntitySpec) -> DataFrame:
        mapped = map_columns(bronze_table(spark, source_dir, spec.resource), spec, keep_order=True)
        return filter_null_key(mapped, spec.key).withColumnRenamed(ORDER_INSTANT, "instant")

    rules = {c.target: c.rule for c in specs.PATIENT.columns}
    patients = versions(specs.PATIENT).withColumns(
        {a: apply_rule(F.col(a), rules[a]) for a in ("gender", "birth_date", "country")})
    records = {f"{s.table}_count": (versions(s).withColumn("patient_id", reference_to_id(F.col("patient_reference"))),
                                    s.key)
               for s in (specs.ENCOUNTER, specs.OBSERVATION, specs.CONDITION)}
    return gold.summary_history(patients, records)


def _at_each_load(table: str) -> str:
    """The version of every key of ``table`` that was newest at each load."""
    return (f"SELECT * FROM loads JOIN {table} ON {table}.load_timestamp <= loads.l QUALIFY row_number() OVER ("
            f"PARTITION BY l, k ORDER BY lu DESC NULLS LAST, load_timestamp DESC, row_hash DESC NULLS LAST) = 1")


def _counts_at_each_load(table: str) -> str:
    return (f"SELECT l, {sqlref.strip_patient('subject.reference')} AS patient_id, count(*) AS n "
            f"FROM ({_at_each_load(table)}) GROUP BY 1, 2")


# The whole summary at every load, then only the rows that differ from the load before.
SUMMARY_HISTORY_SQL = f"""WITH {sqlref.silver_ctes()},
loads AS (SELECT load_timestamp AS l FROM bronze_patient UNION SELECT load_timestamp FROM bronze_encounter
          UNION SELECT load_timestamp FROM bronze_observation UNION SELECT load_timestamp FROM bronze_condition),
p AS ({_at_each_load('bp')}), e AS ({_counts_at_each_load('be')}),
o AS ({_counts_at_each_load('bo')}), c AS ({_counts_at_each_load('bc')}),
s AS (SELECT p.l, p.k AS patient_id, {{'gender': {sqlref.gender('gender')}, 'birth_date': {sqlref.date('birthDate')},
             'country': {sqlref.blank_null('address[1].country')}, 'encounter_count': coalesce(e.n, 0)::BIGINT,
             'observation_count': coalesce(o.n, 0)::BIGINT, 'condition_count': coalesce(c.n, 0)::BIGINT}} AS v
      FROM p LEFT JOIN e ON e.l = p.l AND e.patient_id = p.k LEFT JOIN o ON o.l = p.l AND o.patient_id = p.k
      LEFT JOIN c ON c.l = p.l AND c.patient_id = p.k),
d AS (SELECT * FROM s QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY patient_id ORDER BY l))
SELECT patient_id, v.gender AS gender, v.birth_date AS birth_date, v.country AS country,
       v.encounter_count AS encounter_count, v.observation_count AS observation_count,
       v.condition_count AS condition_count, l AS valid_from,
       lead(l) OVER (PARTITION BY patient_id ORDER BY l) AS valid_to
FROM d"""
