"""Draws the documents that are most like a target collection.

Word n-grams are hashed into buckets. A bucket that is commoner among the target's
features than among all documents' raises the weight of the texts that hold it. Adding
Gumbel noise to the weights turns the highest scores into a draw without replacement
with chances in proportion to the texts' importance.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.batches import append_columns, slices, texts
from clinlake.llm.storage import stored

#: Text bytes joined at once.
SLICE = 2 << 20
#: Rows that one ranking task sorts, on average.
ROWS_PER_PART = 500_000

_BREAK = b"\0"
#: Folds A-Z. A zero byte divides words, so it can stand between texts.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\0", b"abcdefghijklmnopqrstuvwxyz ")
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|\x00")


def features(docs: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and for each n-gram of up to ``longest`` words its text's number and its bucket.

    The texts are joined, and one pass finds the words of all. An n-gram that
    reaches across a break between texts is left out.
    """
    found = _WORD.findall(_BREAK.join([*(t.translate(_LOWER) for t in docs), b""]))
    coded = pa.array(found, pa.binary()).dictionary_encode()
    ids, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    breaks = np.flatnonzero(ids == names.index(_BREAK)) if names else np.empty(0, np.int64)
    place = np.arange(len(ids))
    text = np.searchsorted(breaks, place)
    word = np.ones(len(ids), bool)
    word[breaks] = False
    sums = np.array([zlib.crc32(name) for name in names], np.int64)
    grams, all_texts, all_buckets = ids, [text[word]], [sums[ids[word]] % buckets]
    for n in range(2, longest + 1):
        # a longer n-gram is a shorter one and the word after it
        follow = ids[n - 1 :]
        inside = word[: len(follow)] & (text[: len(follow)] == text[n - 1 :]) & word[n - 1 :]
        pairs, code = np.unique(np.where(inside, grams[: len(follow)] * len(names) + follow, -1), return_inverse=True)
        sums = np.array([zlib.crc32(b" " + names[p % len(names)], int(sums[p // len(names)])) if p >= 0 else 0
                         for p in pairs.tolist()], np.int64)
        grams = code.astype(np.int64)
        all_texts.append(text[: len(follow)][inside])
        all_buckets.append(sums[grams[inside]] % buckets)
    return np.bincount(text[word], minlength=len(docs)), np.concatenate(all_texts), np.concatenate(all_buckets)


def bucket_counts(df: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up before the shuffle."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, text, SLICE):
            total += np.bincount(features(texts(part, text), longest, buckets)[2], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    rows = df.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)  # one number per bucket, whatever the number of texts
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and source, rounded down."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(df: DataFrame, target: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``df`` plus n_words, n_features and weight, the sum of its features' gains.

    Two passes over ``df``: one counts its buckets, one adds up the gains. A null
    or empty text has no features and weight 0; equal texts weigh the same.
    Columns of ``df`` with these names are replaced.
    """
    gains = df.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(df, text, longest, buckets), bucket_counts(target, text, longest, buckets)))  # one number per bucket
    result = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])

    def compute(batch):
        docs = texts(batch, text)
        words, owner, bucket = features(docs, longest, buckets)
        sums = np.append(0, np.cumsum(gains.value[bucket[order := np.argsort(owner, kind="stable")]]))
        ends = np.searchsorted(owner[order], np.arange(len(docs) + 1))
        return [pa.array(words, pa.int64()), pa.array(np.diff(ends), pa.int64()), pa.array(np.diff(sums[ends]), pa.int64())]

    return append_columns(df, text, result, compute, SLICE)


def noisy(weight: Column, id_column: str, seed: int) -> Column:
    """The weight plus Gumbel noise in thousandths; the noise follows from seed and id, so a draw can be repeated."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return weight + F.floor(-1000 * F.log(-F.log(share)))


def ranked(df: DataFrame, order: list[Column], rows: int) -> DataFrame:
    """``df`` plus ``place``, from 1 by ``order``: sorted ranges of about equal size, each starting after those before it.

    ``rows`` is the number of rows. Only rows that are equal in ``order`` must lie in one range.
    """
    parts = stored(df.repartitionByRange(max(1, -(-rows // ROWS_PER_PART)), *order)
                   .withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (parts.withColumn("_within", within).join(starts, "_part")
            .withColumn("place", F.col("_start") + F.col("_within")).drop("_part", "_within", "_start"))


def sample(df: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
           id_column: str = "doc_id", text: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Id, n_features, weight, score and rank of every row; ``percent`` of those with ``least_words`` words get a rank.

    Ranks run from 1 by falling score, ties by smaller id. The draw rounds down.
    Null ids share their noise and come first among ties; repeated rows are drawn
    on their own; without a target text, weights still favour rare features.
    An empty table gives no rows.
    """
    scored = stored(weighed(df.select(id_column, text), target.select(text), text, longest, buckets).drop(text)
                    .withColumn("score", noisy(F.col("weight"), id_column, seed)), "scores")
    fit = F.col("n_words") >= least_words
    rows, candidates = scored.agg(F.count("*"), F.count_if(fit)).first()
    place = ranked(scored.withColumn("_fit", fit), [F.desc("_fit"), F.desc("score"), F.asc(id_column)], rows)
    return place.select(id_column, "n_features", "weight", "score",
                        F.when(F.col("place") <= candidates * percent // 100, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    return sample(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
