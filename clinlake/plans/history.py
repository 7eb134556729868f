"""Jobs over the stored patient history (type 2) and incoming cleaned patients."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.context import use_utc
from clinlake.operators import history as H
from clinlake.operators import merge as M
from clinlake.operators import silver
from clinlake.plans import DEFAULT_RUN_TS, sqlref
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table, read_table

HISTORY_TABLE = "patient_history"
APPLIED_LOADS_TABLE = "patient_history_loads"

# Instant at which the history is read when no other instant is given.
DEFAULT_AS_OF = datetime(2026, 7, 20, tzinfo=timezone.utc)


def stored_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored patient history, as stored."""
    use_utc(spark)
    return read_table(spark, source_dir, HISTORY_TABLE)


def incoming_patients(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cleaned patients of the current bronze state (one per key), as a merge source."""
    use_utc(spark)
    rows = silver.silver_table(bronze_table(spark, source_dir, "Patient"), specs.PATIENT, run_ts)
    return rows.select(H.KEY, H.DIGEST, *H.ATTRIBUTES)


def entity_batches(bronze: DataFrame, spec: specs.EntitySpec, attributes: tuple[str, ...]) -> DataFrame:
    """One cleaned row per key and bronze load: each load is a batch at its load time.

    Within a load the row with the latest lastUpdated instant wins, then the
    greatest digest.
    """
    mapped = silver.filter_null_key(silver.map_columns(bronze, spec, keep_order=True), spec.key)
    order = [F.col(silver.ORDER_INSTANT).desc_nulls_last(), F.col("row_hash").desc_nulls_last()]
    latest = silver.latest_per_key(mapped, [spec.key, "load_timestamp"], order)
    cleaned = silver.clean_columns(latest, spec)
    return cleaned.select(spec.key, H.DIGEST, *attributes, F.col("load_timestamp").alias("batch_ts"))


def patient_batches(bronze_patients: DataFrame) -> DataFrame:
    """One cleaned row per patient and bronze load."""
    return entity_batches(bronze_patients, specs.PATIENT, H.ATTRIBUTES)


def entity_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history of every entity (patients, encounters, observations, conditions).

    Each entity's bronze loads are applied as batches in load order, so every
    business entity keeps its complete history, not only patients.  The
    versions of all four are returned in one shape, keyed by resource and id.
    """
    use_utc(spark)
    out = None
    for spec in (specs.PATIENT, specs.ENCOUNTER, specs.OBSERVATION, specs.CONDITION):
        batches = entity_batches(bronze_table(spark, source_dir, spec.resource), spec, ())
        columns = (spec.key, H.DIGEST, *H.VALIDITY)
        empty = spark.createDataFrame([], f"{spec.key} string, row_hash string, effective_from timestamp, "
                                          "effective_to timestamp, is_current boolean")
        versions = H.apply_batches(empty, batches, key=spec.key, columns=columns).select(
            F.lit(spec.resource).alias("resource"), F.col(spec.key).alias("entity_id"), H.DIGEST, *H.VALIDITY)
        out = versions if out is None else out.unionByName(versions)
    return out


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = stored_history(spark, source_dir).distinct()
    return H.classify(incoming_patients(spark, source_dir), hist)


def current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active versions of the stored history, as stored."""
    return H.current_versions(stored_history(spark, source_dir))


def new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming patients whose key has no current version."""
    return H.new_records(_classified(spark, source_dir)).select(H.KEY, H.DIGEST)


def changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming patients whose current version has different content."""
    return H.changed_records(_classified(spark, source_dir)).select(
        H.KEY, H.DIGEST, "gender", "birth_date", "country")


def changed_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keys of changed patients: the unique merge source."""
    return H.distinct_changed_keys(_classified(spark, source_dir))


def counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many incoming patients are new, changed and unchanged."""
    return H.change_counts(_classified(spark, source_dir))


def opened(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cleaned patients stamped as current versions opened at ``run_ts``."""
    return H.open_versions(incoming_patients(spark, source_dir).select(H.KEY, H.DIGEST), run_ts)


def inserts(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows a merge at ``run_ts`` inserts: changed and new patients as current versions."""
    return H.insert_set(_classified(spark, source_dir), run_ts).select(
        H.KEY, H.DIGEST, "effective_from", "effective_to", "is_current")


def expired(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stored history with the current versions of changed patients closed at ``run_ts``."""
    hist = stored_history(spark, source_dir).select(*H.HISTORY_COLUMNS).distinct()
    keys = H.distinct_changed_keys(H.classify(incoming_patients(spark, source_dir), hist))
    return H.expire(hist, keys, run_ts)


def extend_history(lake: Lakehouse, seed: DataFrame, merge: Callable[[DataFrame], DataFrame], table: str = HISTORY_TABLE,
                   columns=H.HISTORY_COLUMNS) -> DataFrame:
    """Merge new versions into a stored history and return all of it; ``seed`` is the history of a missing table.

    ``merge`` gets the open versions and returns them as they are afterwards,
    with the new ones.  Open versions are written anew and closed ones added;
    versions that were closed before are neither read nor written.
    """
    if not lake.exists("silver", table):
        lake.replace_parts(M.in_parts(merge(seed.select(*columns).distinct()), "closed"), "silver", table, M.PART)
    else:
        # Named after the open versions that it comes from: a merge that was lost halfway writes the same part again.
        closed = f"closed-{lake.part_version('silver', table, M.PART, M.OPEN)}"
        current = lake.read("silver", table).where(F.col(M.PART) == M.OPEN).select(*columns)
        lake.replace_parts(M.in_parts(merge(current), closed), "silver", table, M.PART)
    return lake.read("silver", table).select(*columns)


def merged(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
           lakehouse: Lakehouse | None = None) -> DataFrame:
    """Whole history after merging the cleaned patients at ``run_ts``; a lakehouse's own history is continued."""
    incoming = incoming_patients(spark, source_dir)
    return extend_history(lakehouse or Lakehouse.isolated(spark, "history"), stored_history(spark, source_dir),
                          lambda current: H.apply_batch(current, incoming, run_ts))


def replayed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full version history from applying every bronze load in order to an empty history."""
    use_utc(spark)
    batches = patient_batches(bronze_table(spark, source_dir, "Patient"))
    empty = spark.createDataFrame([], stored_schema())
    return H.apply_batches(empty, batches)


def stored_schema() -> str:
    return ("patient_id string, row_hash string, active boolean, gender string, country string, "
            "birth_date date, effective_from timestamp, effective_to timestamp, is_current boolean")


def incremental(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Apply only the bronze loads that the patient history has not absorbed yet; return the whole history.

    The lakehouse's own history is continued once it exists; the stored one
    seeds it.  Applied loads are recorded in a table next to it, after the
    history: a run that is lost in between applies its loads again, which
    changes nothing.  Without pending loads nothing is written.
    """
    stored = stored_history(spark, source_dir)
    lake = lakehouse or Lakehouse.isolated(spark, "history")
    started = lake.exists("silver", HISTORY_TABLE)
    hist = (lake.read("silver", HISTORY_TABLE) if started else stored).select(*H.HISTORY_COLUMNS).distinct()
    absorbed = hist.select("effective_from")
    if lake.exists("silver", APPLIED_LOADS_TABLE):
        absorbed = absorbed.union(lake.read("silver", APPLIED_LOADS_TABLE).select("load_timestamp"))
    last = absorbed.agg(F.max(F.unix_micros("effective_from")).alias("last")).first().last
    pending = bronze_table(spark, source_dir, "Patient")
    if last is not None:
        pending = pending.where(F.col("load_timestamp") > F.timestamp_micros(F.lit(last)))
    loads = pending.select("load_timestamp").distinct()
    if not (started and loads.isEmpty()):
        extend_history(lake, stored, lambda current: H.apply_batches(current, patient_batches(pending)))
        lake.append(loads, "silver", APPLIED_LOADS_TABLE)
    return lake.read("silver", HISTORY_TABLE).select(*H.HISTORY_COLUMNS)


def as_of(spark: SparkSession, source_dir: str, instant: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each patient's attributes as the stored history held them at ``instant``."""
    return H.as_of(stored_history(spark, source_dir).select(*H.HISTORY_COLUMNS), instant)


def faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose stored versions break the history's rules."""
    return H.history_faults(stored_history(spark, source_dir).select(*H.HISTORY_COLUMNS))


# Reference SQL (DuckDB) stating what each job returns, over patient_history and bronze_patient.
_CLASSIFIED = f"""{sqlref.silver_ctes()},
inc AS (SELECT patient_id, row_hash, active, gender, country, birth_date FROM sp),
hist AS (SELECT DISTINCT * FROM patient_history),
cur AS (SELECT patient_id, row_hash FROM hist WHERE is_current),
cls AS (SELECT inc.*,
               CASE WHEN NOT EXISTS (SELECT 1 FROM cur WHERE cur.patient_id = inc.patient_id) THEN 'new'
                    WHEN EXISTS (SELECT 1 FROM cur WHERE cur.patient_id = inc.patient_id
                                 AND (cur.row_hash IS NULL OR inc.row_hash IS NULL OR cur.row_hash = inc.row_hash))
                    THEN 'unchanged' ELSE 'changed' END AS change
        FROM inc)"""

CURRENT_SQL = "SELECT * FROM patient_history WHERE is_current"

NEW_KEYS_SQL = f"WITH {_CLASSIFIED} SELECT patient_id, row_hash FROM cls WHERE change = 'new'"

CHANGED_SQL = f"""WITH {_CLASSIFIED}
SELECT patient_id, row_hash, gender, birth_date, country FROM cls WHERE change = 'changed'"""

CHANGED_KEYS_SQL = f"WITH {_CLASSIFIED} SELECT DISTINCT patient_id FROM cls WHERE change = 'changed'"

COUNTS_SQL = f"""WITH {_CLASSIFIED}
SELECT (count(*) FILTER (WHERE change = 'new'))::BIGINT AS new_records,
       (count(*) FILTER (WHERE change = 'changed'))::BIGINT AS changed_records,
       (count(*) FILTER (WHERE change = 'unchanged'))::BIGINT AS unchanged_records
FROM cls"""

OPENED_SQL = f"""WITH {sqlref.silver_ctes()}
SELECT patient_id, row_hash, {sqlref.RUN_TS} AS effective_from, NULL::TIMESTAMPTZ AS effective_to,
       true AS is_current
FROM sp"""

INSERTS_SQL = f"""WITH {_CLASSIFIED}
SELECT patient_id, row_hash, {sqlref.RUN_TS} AS effective_from, NULL::TIMESTAMPTZ AS effective_to,
       true AS is_current
FROM cls WHERE change IN ('new', 'changed')"""

_EXPIRED = f"""SELECT patient_id, row_hash, active, gender, country, birth_date, effective_from,
       CASE WHEN is_current AND patient_id IN (SELECT patient_id FROM cls WHERE change = 'changed')
            THEN {sqlref.RUN_TS} ELSE effective_to END AS effective_to,
       CASE WHEN is_current AND patient_id IN (SELECT patient_id FROM cls WHERE change = 'changed')
            THEN false ELSE is_current END AS is_current
FROM hist"""

EXPIRED_SQL = f"WITH {_CLASSIFIED} {_EXPIRED}"

MERGED_SQL = f"""WITH {_CLASSIFIED}
{_EXPIRED}
UNION ALL
SELECT patient_id, row_hash, active, gender, country, birth_date, {sqlref.RUN_TS}, NULL::TIMESTAMPTZ, true
FROM cls WHERE change IN ('new', 'changed')"""

_BATCHES = f"""bp AS ({sqlref.keyed('bronze_patient')}),
b AS (SELECT * FROM bp QUALIFY row_number() OVER (PARTITION BY k, load_timestamp
                                                   ORDER BY lu DESC NULLS LAST, row_hash DESC NULLS LAST) = 1),
c AS (SELECT k AS patient_id, row_hash, {sqlref.flag('active')} AS active, {sqlref.gender('gender')} AS gender,
             {sqlref.blank_null('address[1].country')} AS country, {sqlref.date('birthDate')} AS birth_date,
             load_timestamp AS t
      FROM b)"""

REPLAYED_SQL = f"""WITH {_BATCHES},
l AS (SELECT *, lag(row_hash) OVER (PARTITION BY patient_id ORDER BY t) AS prev FROM c),
kept AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM row_hash)
SELECT patient_id, row_hash, active, gender, country, birth_date, t AS effective_from,
       lead(t) OVER (PARTITION BY patient_id ORDER BY t) AS effective_to,
       lead(t) OVER (PARTITION BY patient_id ORDER BY t) IS NULL AS is_current
FROM kept"""

INCREMENTAL_SQL = f"""WITH {_BATCHES},
hist AS (SELECT DISTINCT * FROM patient_history),
pend AS (SELECT * FROM c WHERE (SELECT max(effective_from) FROM hist) IS NULL
                             OR t > (SELECT max(effective_from) FROM hist)),
k AS (SELECT pend.*, EXISTS (SELECT 1 FROM hist h WHERE h.is_current AND h.patient_id = pend.patient_id
                                                    AND h.row_hash = pend.row_hash) AS known
      FROM pend),
fc AS (SELECT *, min(CASE WHEN NOT known THEN t END) OVER (PARTITION BY patient_id) AS first_change,
              lag(row_hash) OVER (PARTITION BY patient_id ORDER BY t) AS prev
       FROM k),
kept AS (SELECT * FROM fc WHERE t = first_change OR (t > first_change AND row_hash IS DISTINCT FROM prev)),
close_at AS (SELECT patient_id, min(t) AS close_at FROM kept GROUP BY 1)
SELECT h.patient_id, h.row_hash, h.active, h.gender, h.country, h.birth_date, h.effective_from,
       CASE WHEN h.is_current AND ca.close_at IS NOT NULL THEN ca.close_at ELSE h.effective_to END AS effective_to,
       CASE WHEN h.is_current AND ca.close_at IS NOT NULL THEN false ELSE h.is_current END AS is_current
FROM hist h LEFT JOIN close_at ca USING (patient_id)
UNION ALL
SELECT patient_id, row_hash, active, gender, country, birth_date, t,
       lead(t) OVER (PARTITION BY patient_id ORDER BY t),
       lead(t) OVER (PARTITION BY patient_id ORDER BY t) IS NULL
FROM kept"""

AS_OF_SQL = """SELECT patient_id, row_hash, active, gender, country, birth_date, effective_from, effective_to
FROM (SELECT DISTINCT * FROM patient_history)
WHERE effective_from <= TIMESTAMPTZ '2026-07-20 00:00:00+00'
  AND (effective_to IS NULL OR TIMESTAMPTZ '2026-07-20 00:00:00+00' < effective_to)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY effective_from DESC, row_hash DESC NULLS LAST,
    birth_date DESC NULLS LAST, country DESC NULLS LAST, gender DESC NULLS LAST, active DESC NULLS LAST,
    effective_to DESC NULLS FIRST) = 1"""

FAULTS_SQL = """WITH raw AS (SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE is_current) AS current_rows
             FROM patient_history GROUP BY 1),
d AS (SELECT DISTINCT * FROM patient_history),
dn AS (SELECT patient_id, count(*) AS nd,
              count(*) FILTER (WHERE is_current <> (effective_to IS NULL)) AS bad_flags
       FROM d GROUP BY 1),
d2 AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY effective_from, row_hash, effective_to,
                                    is_current, active, gender, country, birth_date) AS rn FROM d),
ov AS (SELECT a.patient_id, count(*) AS n_overlaps
       FROM d2 a JOIN d2 b ON a.patient_id = b.patient_id AND a.rn < b.rn
       WHERE a.effective_from < coalesce(b.effective_to, 'infinity'::TIMESTAMPTZ)
         AND b.effective_from < coalesce(a.effective_to, 'infinity'::TIMESTAMPTZ)
       GROUP BY 1)
SELECT raw.patient_id, current_rows::BIGINT AS current_rows, (n - nd)::BIGINT AS repeated_rows,
       coalesce(n_overlaps, 0)::BIGINT AS "overlaps", bad_flags::BIGINT AS bad_flags
FROM raw JOIN dn USING (patient_id) LEFT JOIN ov USING (patient_id)
WHERE current_rows > 1 OR n - nd > 0 OR coalesce(n_overlaps, 0) > 0 OR bad_flags > 0"""

ENTITY_HISTORY_SQL = " UNION ALL ".join(f"""(WITH b0 AS ({sqlref.keyed('bronze_' + r.lower())}),
b AS (SELECT * FROM b0 QUALIFY row_number() OVER (PARTITION BY k, load_timestamp
                                                   ORDER BY lu DESC NULLS LAST, row_hash DESC NULLS LAST) = 1),
l AS (SELECT k, row_hash, load_timestamp AS t, lag(row_hash) OVER (PARTITION BY k ORDER BY load_timestamp) AS prev
      FROM b),
kept AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM row_hash)
SELECT '{r}' AS resource, k AS entity_id, row_hash, t AS effective_from,
       lead(t) OVER (PARTITION BY k ORDER BY t) AS effective_to,
       lead(t) OVER (PARTITION BY k ORDER BY t) IS NULL AS is_current
FROM kept)""" for r in ("Patient", "Encounter", "Observation", "Condition"))
