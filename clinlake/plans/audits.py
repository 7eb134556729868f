"""Jobs that account for changes: audit trails, archive gaps, effects of a load, and releases without identities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.context import RESOURCES, use_utc
from clinlake.operators import bundles, changes, digest_tree, silver
from clinlake.operators.release import release
from clinlake.plans import sqlref
from clinlake.plans.silver import build
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table, read_table

# Date and label of an event, by resource.
EVENTS = {"Encounter": ("start_date", "class"), "Observation": ("effective_datetime", "observation_code"),
          "Condition": ("onset_datetime", "condition")}


def attribute_changes(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write the audit trail of every record's attributes, and return it: what changed when, from what to what."""
    use_utc(spark)
    lake = lakehouse or Lakehouse.isolated(spark, "attribute-changes")
    trail = reduce(DataFrame.unionByName, [changes.attribute_changes(bronze_table(spark, source_dir, s.resource), s) for s in specs.SPECS.values()])
    lake.overwrite(trail, "silver", "attribute_changes")
    return lake.read("silver", "attribute_changes")


def close_archive_gaps(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Append to bronze what the archive holds and bronze lacks, and return the list of these records.

    Bronze is the stored table together with the rows that the lakehouse has
    appended to it, so a second run on the same lakehouse finds nothing.
    """
    use_utc(spark)
    lake = lakehouse or Lakehouse.isolated(spark, "archive-gaps")
    pages = read_table(spark, source_dir, "bundle_pages")
    stored = []
    for resource in RESOURCES:
        rows = bronze_table(spark, source_dir, resource).select("id", "meta")
        table = specs.spec_for(resource).table
        if lake.exists("bronze", table):
            rows = rows.unionByName(lake.read("bronze", table).select("id", "meta"))
        stored.append(changes.stored_versions(rows, resource))
    known = pages.where(F.col("resource").isin(*RESOURCES))
    lake.overwrite(changes.archive_gaps(changes.archived_versions(known), reduce(DataFrame.unionByName, stored)), "raw", "archive_gaps")
    gaps = lake.read("raw", "archive_gaps")
    parsed = bundles.parse_pages(pages)
    for row in gaps.select("resource").distinct().collect():  # four resources at most
        lake.append(changes.gap_rows(parsed, gaps, row.resource), "bronze", specs.spec_for(row.resource).table)
    return gaps


def load_effects(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Records whose cleaned values the latest load of their bronze table added or changed.

    The silver tables before and after the load are summed up as digest trees;
    records are compared only where these differ.
    """
    use_utc(spark)
    lake = lakehouse or Lakehouse.isolated(spark, "load-effects")
    parts = []
    for spec in specs.SPECS.values():
        bronze = bronze_table(spark, source_dir, spec.resource)
        latest = bronze.agg(F.max("load_timestamp")).first()[0]
        values = [c.target for c in spec.columns]
        sides, trees = [], []
        for side, rows in (("before", bronze.where(F.col("load_timestamp") < F.lit(latest))), ("after", bronze)):
            rows = silver.clean_columns(silver.latest_bronze(rows, spec), spec).select(*values)
            lake.overwrite(rows, "silver", f"{spec.table}_{side}")
            sides.append(lake.read("silver", f"{spec.table}_{side}"))
            lake.overwrite(digest_tree.digest_tree(sides[-1], spec.key), "silver", f"{spec.table}_{side}_tree")
            trees.append(lake.read("silver", f"{spec.table}_{side}_tree"))
        leaves = digest_tree.differing_nodes(*trees)[-1]
        parts.append(digest_tree.changed_keys(*sides, spec.key, leaves)
                     .select(F.lit(spec.resource).alias("resource"), F.col(spec.key).alias("record_id"), "change"))
    return reduce(DataFrame.unionByName, parts)


def release_events(spark: SparkSession, source_dir: str, secret: str = "release-1", k: int = 5,
                   lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write clinical events with pseudonyms, shifted dates and no rare patient attributes, and return them.

    Whoever knows ``secret`` can link pseudonyms to ids: pass one of your own and keep it.
    """
    use_utc(spark)
    lake = lakehouse or Lakehouse.isolated(spark, "release")
    events = []
    for resource, (date, label) in EVENTS.items():
        spec = specs.spec_for(resource)
        events.append(build(spark, source_dir, spec).select(
            F.lit(resource).alias("resource"), F.col(spec.key).alias("record_id"), "patient_reference",
            F.to_date(date).alias("event_date"), F.col(label).alias("label")))
    patients = build(spark, source_dir, specs.PATIENT_ADDRESS)
    lake.overwrite(release(reduce(DataFrame.unionByName, events), patients, secret, k), "gold", "released_events")
    return lake.read("gold", "released_events")


# Reference SQL (DuckDB) stating what each job returns.
_RULES = {specs.COPY: str, specs.TRIM: sqlref.trim, specs.TRIM_BLANK_NULL: sqlref.blank_null, specs.GENDER: sqlref.gender,
          specs.FLAG: sqlref.flag, specs.DATE: sqlref.date, specs.INSTANT: sqlref.instant}


def _changes_sql(spec: specs.EntitySpec) -> str:
    """Changed values of one entity, attribute by attribute."""
    versions = (f"SELECT * FROM ({sqlref.keyed('bronze_' + spec.resource.lower())}) WHERE lu IS NOT NULL QUALIFY row_number() OVER "
                "(PARTITION BY k, lu ORDER BY load_timestamp DESC NULLS LAST, row_hash DESC NULLS LAST) = 1")
    parts = []
    for c in changes.attributes(spec):
        path = c.path.replace("[0]", "[1]").replace(".end", '."end"')
        text = "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')" if c.rule == specs.INSTANT else "{}::VARCHAR"
        parts.append(f"""SELECT '{spec.resource}' AS resource, k AS record_id, '{c.target}' AS attribute, lu AS changed_at,
       {text.format('old')} AS old_value, {text.format('v')} AS new_value
FROM (SELECT k, lu, v, lag(v) OVER w AS old, row_number() OVER w AS n FROM (SELECT k, lu, {_RULES[c.rule](path)} AS v FROM ({versions}))
      WINDOW w AS (PARTITION BY k ORDER BY lu)) WHERE n > 1 AND v IS DISTINCT FROM old""")
    return " UNION ALL ".join(parts)


ATTRIBUTE_CHANGES_SQL = " UNION ALL ".join(map(_changes_sql, specs.SPECS.values()))

ARCHIVE_GAPS_SQL = f"""WITH {sqlref.pages_json()},
a AS (SELECT resource, page_id, fetched_at, trim(e -> 'resource' ->> 'id', ' ') AS record_id,
             e -> 'resource' -> 'meta' ->> 'lastUpdated' AS t FROM ent),
n AS (SELECT *, {sqlref.instant('t')} AS v FROM a WHERE record_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY resource, record_id ORDER BY v DESC NULLS LAST, fetched_at, page_id) = 1),
l AS ({" UNION ALL ".join(f"SELECT '{r}' AS resource, k AS record_id, max(lu) AS v FROM ({sqlref.keyed('bronze_' + r.lower())}) GROUP BY ALL"
                          for r in RESOURCES)})
SELECT n.resource, n.record_id, CASE WHEN l.resource IS NULL THEN 'missing' ELSE 'outdated' END AS reason,
       n.v AS archive_updated, l.v AS lake_updated, page_id
FROM n LEFT JOIN l ON l.resource = n.resource AND l.record_id = n.record_id
WHERE n.resource IN {RESOURCES} AND (l.resource IS NULL OR (n.v IS NOT NULL AND (l.v IS NULL OR l.v < n.v)))"""


def _effects_sql(spec: specs.EntitySpec, silver_name: str) -> str:
    """Silver rows of one entity after its latest load that differ from those before, or are new."""
    earlier = [f"bronze_{r.lower()} AS (SELECT * FROM memory.main.bronze_{r.lower()} WHERE load_timestamp < "
               f"(SELECT max(load_timestamp) FROM memory.main.bronze_{r.lower()}))" for r in RESOURCES]
    values = ", ".join(f'"{c.target}"' for c in spec.columns)
    old = f"(WITH {', '.join(earlier)}, {sqlref.silver_ctes()} SELECT {spec.key} AS k, ROW({values}) AS v FROM {silver_name})"
    new = f"(WITH {sqlref.silver_ctes()} SELECT {spec.key} AS k, ROW({values}) AS v FROM {silver_name})"
    return f"""SELECT '{spec.resource}' AS resource, n.k AS record_id, CASE WHEN o.k IS NULL THEN 'added' ELSE 'changed' END AS change
FROM {new} n LEFT JOIN {old} o ON o.k = n.k WHERE o.k IS NULL OR o.v IS DISTINCT FROM n.v"""


LOAD_EFFECTS_SQL = " UNION ALL ".join(_effects_sql(s, t) for s, t in zip(specs.SPECS.values(), ("sp", "se", "so", "sc"), strict=True))

RELEASED_EVENTS_SQL = f"""WITH {sqlref.silver_ctes()},
e AS (SELECT 'Encounter' AS resource, encounter_id AS id, patient_reference AS p, start_date AS d, "class" AS label FROM se
      UNION ALL SELECT 'Observation', observation_id, patient_reference, (effective_datetime AT TIME ZONE 'UTC')::DATE, observation_code FROM so
      UNION ALL SELECT 'Condition', condition_id, patient_reference, (onset_datetime AT TIME ZONE 'UTC')::DATE, condition FROM sc),
p AS (SELECT patient_id, gender, (year(birth_date) // 10 * 10)::INT AS decade, sha256('release-1|Patient|' || patient_id) AS pk,
             count(*) OVER (PARTITION BY gender, year(birth_date) // 10) AS n FROM sp)
SELECT resource, sha256('release-1|' || resource || '|' || id) AS record_key, pk AS patient_key,
       CASE WHEN n >= 5 THEN gender END AS gender, CASE WHEN n >= 5 THEN decade END AS birth_decade,
       (d - (1 + ('0x' || substr(pk, 1, 8))::BIGINT % 365)::INT)::DATE AS event_date, label
FROM e JOIN p ON p.patient_id = {sqlref.strip_patient('e.p')}"""
