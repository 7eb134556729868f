"""Fragments of reference SQL (DuckDB dialect) that state what the jobs return.

The jobs themselves are DataFrame code; these fragments let each job's
module carry an independent SQL statement of its result, which the tests
run on DuckDB over the same Parquet tables and compare row for row.
"""

from __future__ import annotations

# Nominal run time of the jobs, as SQL.
RUN_TS = "TIMESTAMPTZ '2026-08-06 00:00:00+00'"

INSTANT_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
DATE_TEXT = r"(?s)^[0-9]{4}(-[0-9]{2}(-[0-9]{2}.*)?)?$"


def trim(x: str) -> str:
    return f"trim({x}, ' ')"


def blank_null(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def instant(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{INSTANT_TEXT}') THEN try_cast("
            f"CASE WHEN regexp_full_match({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {x} || 'T00:00:00Z' "
            f"WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {x} ELSE {x} || 'Z' END "
            f"AS TIMESTAMPTZ) END")


def date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{DATE_TEXT}') "
            f"THEN try_cast(substr({x} || '-01-01', 1, 10) AS DATE) END")


def gender(x: str) -> str:
    return (f"CASE lower(trim({x}, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' "
            f"ELSE 'Unknown' END")


def flag(x: str) -> str:
    return f"coalesce(lower({x}) = 'true', false)"


def strip_patient(x: str) -> str:
    return f"replace({x}, 'Patient/', '')"


def latest(table: str, key: str = "k", tie: str = "row_hash") -> str:
    """Rows of ``table`` (with trimmed id ``k`` and instant ``lu``), one per key, newest first."""
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY lu DESC NULLS LAST, load_timestamp DESC NULLS LAST, {tie} DESC NULLS LAST) = 1")


def keyed(table: str) -> str:
    """Bronze rows with their trimmed key ``k`` and version instant ``lu``; NULL ids dropped."""
    return (f"SELECT *, trim(id, ' ') AS k, {instant('meta.lastUpdated')} AS lu "
            f"FROM {table} WHERE id IS NOT NULL")


def silver_ctes(prefix: str = "") -> str:
    """CTEs ``sp``, ``se``, ``so``, ``sc``: the four silver tables over the bronze tables."""
    return f"""{prefix}
bp AS ({keyed('bronze_patient')}), sp0 AS ({latest('bp')}),
sp AS (SELECT row_hash, api_url, load_timestamp, k AS patient_id, {flag('active')} AS active,
              {gender('gender')} AS gender, address, {blank_null('address[1].country')} AS country,
              {date('birthDate')} AS birth_date, resourceType
       FROM sp0),
be AS ({keyed('bronze_encounter')}), se0 AS ({latest('be')}),
se AS (SELECT row_hash, api_url, load_timestamp, k AS encounter_id, {blank_null('status')} AS status,
              {trim('class.code')} AS "class", {date('period.start')} AS start_date,
              {date('period."end"')} AS end_date, subject.reference AS patient_reference, resourceType
       FROM se0),
bo AS ({keyed('bronze_observation')}), so0 AS ({latest('bo')}),
so AS (SELECT row_hash, api_url, load_timestamp, k AS observation_id, {trim('status')} AS status,
              {trim('code.text')} AS observation_code, {instant('effectiveDateTime')} AS effective_datetime,
              subject.reference AS patient_reference, encounter.reference AS encounter_reference, resourceType
       FROM so0),
bc AS ({keyed('bronze_condition')}), sc0 AS ({latest('bc')}),
sc AS (SELECT row_hash, api_url, load_timestamp, k AS condition_id, subject.reference AS patient_reference,
              encounter.reference AS encounter_reference, {trim('code.text')} AS condition,
              {instant('onsetDateTime')} AS onset_datetime, {trim('clinicalStatus.text')} AS clinicalStatus,
              resourceType
       FROM sc0)"""


def pages_json() -> str:
    """CTEs ``pj`` (pages with parsed ``j``, NULL when invalid) and ``ent`` (one row per entry)."""
    return """pj AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM bundle_pages),
ent AS (SELECT pj.*, unnest(CAST(j->'entry' AS JSON[])) AS e,
               generate_subscripts(CAST(j->'entry' AS JSON[]), 1) - 1 AS entry_index
        FROM pj WHERE j IS NOT NULL)"""


def is_bundle(j: str = "j") -> str:
    return f"coalesce(json_extract_string({j}, '$.resourceType') = 'Bundle', false)"


def entry_count(j: str = "j") -> str:
    return (f"coalesce(CASE WHEN json_type({j}, '$.entry') = 'ARRAY' "
            f"THEN json_array_length({j}, '$.entry') END, 0)::BIGINT")


def link_url(relation: str, j: str = "j") -> str:
    return (f"list_filter(CAST(json_extract({j}, '$.link') AS JSON[]), "
            f"lambda l: json_extract_string(l, '$.relation') = '{relation}')[1] ->> 'url'")
