"""Shared fixtures: one local Spark session, input folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import sys
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clinlake-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a value from either engine."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def spark_rows(df) -> Counter:
    return Counter(norm(tuple(r)) for r in df.collect())


def sql_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(norm(tuple(r)) for r in cur.fetchall())


def assert_matches_sql(df, folder: str, sql: str):
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}")


BRONZE = ("id string, meta struct<lastUpdated:string>, load_timestamp timestamp, row_hash string, subject struct<reference:string>, "
          "gender string")


def write_bronze(spark, folder, **rows) -> str:
    """Write made-up bronze tables: (id, lastUpdated, day of the load, digest, patient reference, gender) per resource."""
    for resource in ("patient", "encounter", "observation", "condition"):
        made = [(i, (updated,), day and dt.datetime(2026, 7, day), digest, (reference,), gender)
                for i, updated, day, digest, reference, gender in rows.get(resource, [])]
        spark.createDataFrame(made, BRONZE).write.parquet(f"{folder}/bronze_{resource}.parquet")
    return str(folder)
