"""Erasure of patients from every stored layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.context import RESOURCES, shared_work_dir, use_utc
from clinlake.operators import erasure
from clinlake.plans import DEFAULT_RUN_TS, gold, silver, sqlref
from clinlake.sinks.tables import Lakehouse
from clinlake.sources.tables import bronze_table, read_table


def erase_patients(spark: SparkSession, source_dir: str, ids: Sequence[str] = ("100000000",), target_dir: str | None = None,
                   lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write all tables without the given patients, rebuild silver and gold from them, and return what was removed.

    The tables go to ``target_dir``, by default a new shared folder, under their own
    names; delete the old folder once nothing reads it.  Each table is read once:
    its figures are counted while it is written.
    """
    use_utc(spark)
    target = target_dir or shared_work_dir(spark, "erased")
    lake = lakehouse or Lakehouse.isolated(spark, "erased-layers")
    marked = {"bundle_pages": erasure.erase_entries(read_table(spark, source_dir, "bundle_pages"), ids)}
    for resource in RESOURCES:
        hit = erasure.is_patient(F.col("id"), ids) if resource == "Patient" else erasure.refers_to(F.col("subject.reference"), ids)
        marked[f"bronze_{resource.lower()}"] = erasure.erase_rows(bronze_table(spark, source_dir, resource), hit)
    history = read_table(spark, source_dir, "patient_history")
    marked["patient_history"] = erasure.erase_rows(history, F.coalesce(F.col("patient_id").isin(*ids), F.lit(False)))

    rows = []
    for name, table in marked.items():
        seen = Observation(f"erased {name}")
        counted = table.observe(seen, F.count(F.lit(1)).alias("before"), F.count_if("_deleted").alias("deleted"),
                                F.count_if("_changed").alias("changed"), F.coalesce(F.sum(erasure.ERASED), F.lit(0)).alias("erased"))
        counted.where(~F.col("_deleted")).drop("_deleted", "_changed", erasure.ERASED).write.parquet(f"{target}/{name}.parquet")
        rows.append((name, *(seen.get[c] for c in ("before", "deleted", "changed", "erased"))))
    for spec in specs.SPECS.values():
        silver.publish(spark, target, spec, DEFAULT_RUN_TS if spec.versioned else None, lake)
    gold.publish_summary(spark, target, lakehouse=lake, published=lake)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_changed bigint, records_erased bigint")


# Reference SQL (DuckDB) stating what the job returns.
_NAMED = "coalesce(regexp_matches({}, 'Patient/100000000([^\\pL\\pN.-]|$)'), false)"
_OWN = "coalesce(trim({}, ' ') = '100000000', false)"
_TABLES = {"bronze_patient": _OWN.format("id"), **{f"bronze_{r.lower()}": _NAMED.format("subject.reference") for r in RESOURCES[1:]},
           "patient_history": "coalesce(patient_id = '100000000', false)"}
ERASED_PATIENTS_SQL = f"""WITH {sqlref.pages_json()},
p AS (SELECT j IS NULL AND coalesce(contains(body, '100000000'), false) AS gone,
             coalesce(len(list_filter(CAST(j -> 'entry' AS JSON[]), lambda e:
                 (coalesce((e -> 'resource' ->> 'resourceType') = 'Patient', false) AND {_OWN.format("(e -> 'resource' ->> 'id')")})
                 OR {_NAMED.format("(e -> 'resource' -> 'subject' ->> 'reference')")})), 0) AS n FROM pj)
SELECT 'bundle_pages' AS table_name, count(*)::BIGINT AS rows_before, count_if(gone)::BIGINT AS rows_deleted,
       count_if(n > 0)::BIGINT AS rows_changed, coalesce(sum(n), 0)::BIGINT AS records_erased FROM p
""" + "".join(f"UNION ALL SELECT '{t}', count(*)::BIGINT, count_if({hit})::BIGINT, 0::BIGINT, count_if({hit})::BIGINT FROM {t}\n"
              for t, hit in _TABLES.items())
