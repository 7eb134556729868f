"""Reproducible shuffle of a table into shards by a keyed permutation of row numbers.

Rows are numbered from 0 without gaps, by content alone, so the numbers depend
neither on partitioning nor on which tasks ran. A Feistel network permutes the
numbers; the permuted number gives shard and slot by division, so a row's place
can be computed without looking at any other row. Only ids, sizes and checksums
are shuffled, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that one numbering task sorts, on average.
ROWS_PER_BUCKET = 200_000
ROUNDS = 8


def feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """Permutes 0 .. left * right - 1: each round shifts one half by a hash of the other."""
    def one_round(state, key):
        return F.when(
            key % 2 == 0,
            F.struct(((state.l + F.pmod(F.xxhash64(state.r, key), F.lit(left))) % left).alias("l"), state.r.alias("r")),
        ).otherwise(
            F.struct(state.l.alias("l"), ((state.r + F.pmod(F.xxhash64(state.l, key), F.lit(right))) % right).alias("r")))

    keys = F.array(*[F.lit(seed * 2 * ROUNDS + k) for k in range(ROUNDS)])
    halves = F.struct(F.floor(number / right).cast("long").alias("l"), (number % right).alias("r"))
    return F.aggregate(keys, halves, one_round, lambda state: state.l * right + state.r)


def permuted(spark: SparkSession, number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` in a shuffle of 0 .. n - 1.

    The network permutes the smallest rectangle of at least n numbers. Results
    of n or more walk on along their cycle until they fall below n. The few
    numbers outside (fewer than the root of n, plus one) are walked first, to
    learn how many steps the longest walk takes.
    """
    if n < 2:
        return F.lit(0).cast("long")
    left = math.isqrt(n - 1) + 1
    right = -(-n // left)
    steps, outside, left_over = 1, spark.range(n, left * right), left * right - n
    while left_over:
        outside = outside.select(feistel(F.col("id"), left, right, seed).alias("id")).filter(F.col("id") >= n)
        found = [r.id for r in outside.collect()]  # fewer than the root of n
        if len(found) == left_over:
            break  # what is left runs in circles outside, where no row number leads
        steps, outside, left_over = steps + 1, spark.createDataFrame([(x,) for x in found], "id long"), len(found)
    return F.aggregate(F.sequence(F.lit(0), F.lit(steps)), number,
                       lambda at, step: F.when((step == 0) | (at >= n), feistel(at, left, right, seed)).otherwise(at))


def numbered(df: DataFrame, keys: list[str], n: int, name: str = "row_number") -> DataFrame:
    """``df`` with gapless row numbers from 0: buckets by hash of the first key, sorted by all keys within one."""
    bucket = F.pmod(F.xxhash64(keys[0]), F.lit(max(1, -(-n // ROWS_PER_BUCKET)))).alias("bucket")
    counts = df.select(bucket).groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    starts = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(*keys)) - 1
    return (df.withColumn("bucket", bucket).withColumn("within", within).join(starts, "bucket")
            .withColumn(name, F.col("start") + F.col("within")).drop("bucket", "within", "start"))


def shards(df: DataFrame, count: int, id_column: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Shard and slot of every row: ``id_column``, size, text_crc32, shard, slot.

    Shard sizes differ by one row at most, and slots run from 0 without gaps.
    size is the UTF-8 length of the text plus 16, for an index entry. A null text
    counts as empty; null ids are ordinary ids; repeated rows get places of
    their own; an empty table gives no rows. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(id_column, (F.octet_length(body) + 16).cast("long").alias("size"),
                     F.crc32(body.cast("binary")).alias("text_crc32"))
    n = df.count()
    place = permuted(df.sparkSession, F.col("row_number"), n, seed)
    return (numbered(rows, [id_column, "text_crc32", "size"], n).withColumn("place", place)
            .select(id_column, "size", "text_crc32", (F.col("place") % count).cast("int").alias("shard"),
                    F.floor(F.col("place") / count).cast("long").alias("slot")))


def document_shards(spark: SparkSession, source_dir: str, count: int = 40) -> DataFrame:
    """All documents dealt to shards of equal row counts; grown_shard is null, as this law moves rows when shards are added."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return (shards(docs, count).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard")))
