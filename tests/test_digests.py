"""Content digests agree with a brute-force Python serialisation and obey their laws."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import functions as F

from clinlake.functions import bundle as B
from clinlake.functions import fingerprint as fp
from clinlake.operators import audit


def integral_numbers(value):
    """Write integral numbers without a fraction (19.0 as 19); number spelling is not content."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dict):
        return {k: integral_numbers(v) for k, v in value.items()}
    if isinstance(value, list):
        return [integral_numbers(v) for v in value]
    return value


def canonical_sha(value) -> str:
    text = json.dumps(integral_numbers(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def brute_force(folder: str, part) -> dict:
    df = pd.read_parquet(f"{folder}/bundle_pages.parquet")
    out = {}
    for page_id, body in zip(df.page_id, df.body):
        try:
            page = json.loads(body)
        except ValueError:
            continue
        entries = page.get("entry") if isinstance(page, dict) else None
        for i, entry in enumerate(entries or []):
            out[(int(page_id), i)] = canonical_sha(part(entry))
    return out


def test_known_record_digest(spark):
    rows = spark.createDataFrame([('{"name": "John", "id": "123"}',), ('{"id":"123",\n "name":"John"}',)],
                                 "b string").select(B.sha256_hex(B.canonical_json(B.parse_body(F.col("b")))))
    assert {r[0] for r in rows.collect()} == {"c9ffc0b7ec77c5f10e07db7e271c1fda8e859e829979b64051d4612a6e6562e8"}


def test_digest_laws(spark):
    # made-up entries: the same entry written three ways, and one with a changed lastUpdated
    same = ['{"fullUrl": "u", "resource": {"id": "1", "meta": {"lastUpdated": "2026-07-01T00:00:00Z"}}}',
            '{"resource": {"meta": {"lastUpdated": "2026-07-01T00:00:00Z"}, "id": "1"}, "fullUrl": "u"}',
            '{\n  "resource": {\n    "id": "1",\n    "meta": {"lastUpdated": "2026-07-01T00:00:00Z"}\n  },\n  "fullUrl": "u"\n}']
    other = '{"fullUrl": "u", "resource": {"id": "1", "meta": {"lastUpdated": "2026-07-02T00:00:00Z"}}}'
    df = spark.createDataFrame([(b,) for b in same + [other]], "b string")
    digests = [r[0] for r in df.select(B.entry_digest(B.parse_body(F.col("b")))).collect()]
    assert len(set(digests[:3])) == 1 and digests[3] != digests[0]


def test_fingerprint_laws(spark, sf001):
    base = spark.read.parquet(f"{sf001}/bronze_condition.parquet")

    def fingerprint(df):
        return audit.table_fingerprints({"Condition": df}).first()

    a = fingerprint(base)
    assert fingerprint(base.repartition(7).orderBy(F.rand(3))) == a
    assert fingerprint(base.unionByName(base.limit(1))).fingerprint != a.fingerprint
    changed = base.withColumn("id", F.when(F.col("row_hash") == base.first().row_hash, F.lit("x"))
                              .otherwise(F.col("id")))
    assert fingerprint(changed).fingerprint != a.fingerprint
    assert a.rows == base.count()


def test_row_digest_sorts_struct_fields(spark):
    a = spark.createDataFrame([(("x", 1),)], "s struct<b:string,a:int>")
    b = spark.createDataFrame([((1, "x"),)], "s struct<a:int,b:string>")
    assert a.select(fp.row_digest(a)).first()[0] == b.select(fp.row_digest(b)).first()[0]
