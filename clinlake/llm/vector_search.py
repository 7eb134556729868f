"""Exact top-k search by inner product over a pivot-distance index.

Each vector is filed under its nearest pivot by its distance from it, so a stretch
of the sorted index is a ring (annulus) around a pivot. By the triangle inequality a
ring's vectors are at least ``gap`` away from a query, and as 2 q.x = |q|^2 + |x|^2 -
|q - x|^2, that bounds their scores. Every pivot bounds a ring in this way, and the
tightest bound counts. Each query starts with the k-th best score of a sample, takes its
most promising ring first, and skips rings whose bound is below the k best scores found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.storage import stored

#: Vectors with the least hashed ids serve as pivots; which ones affects speed only.
PIVOTS = 64
RING_ROWS = 1024
#: Queries that tasks hold at once; more take more passes over the index.
QUERIES = 4096
SCALE = 1024
#: Vectors, with the least hashed ids again, that give queries a first lower bound for their k-th best score.
FIRST_LOOK = 4096

FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.LongType())])


def whole_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", scale: int = SCALE,
                  length: int | None = None) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component, for vectors of one length, by default the most frequent one.

    Null ids and vectors, empty ones and those with null or non-finite components
    take no part. Scores are exact while they stay below 2^53.
    """
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    rows = _finite(df, id_column, vector)
    if length is None:
        most = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        length = most.length if most else 0
    return rows.filter(F.size(vector) == length).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))


def _finite(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    return df.filter(F.col(id_column).isNotNull() & (F.size(vector) > 0) & good)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def pivot_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with nearest pivot and distance, sorted by them over all partitions; equal vectors spread by id."""
    def assign(batches):
        for batch in batches:
            if len(batch):
                v = _matrix(batch.column("v"))
                far = np.sqrt(np.maximum((v * v).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * v @ pivots.T, 0))
                near = far.argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(v)), near])],
                                                 names=["vec_id", "v", "pivot", "distance"])

    keyed = vectors.mapInArrow(assign, "vec_id long, v array<double>, pivot int, distance double")
    return keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")


class Best:
    """The k best (score, id) found so far for each query, none below its floor; ties go to the smaller id."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.least = k, floors.copy()
        self.query, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.least[queries]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        at, row = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
        query = np.concatenate([self.query, queries[at]])
        score, vec = np.concatenate([self.score, scores[at, row]]), np.concatenate([self.id, ids[row]])
        order = np.lexsort((vec, -score, query))
        query, score, vec = query[order], score[order], vec[order]
        begins = np.flatnonzero(np.diff(query, prepend=-1))
        place = np.arange(len(query)) - np.repeat(begins, np.diff([*begins, len(query)]))
        kept = place < self.k
        self.query, self.score, self.id = query[kept], score[kept], vec[kept]
        full = place == self.k - 1
        self.least[query[full]] = score[full]


def _distances(norm: np.ndarray, v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(norm[:, None] + (pivots * pivots).sum(1) - 2 * v @ pivots.T, 0))


def ring_bounds(norm: np.ndarray, reach: np.ndarray, size: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of each query (row) in each ring (column).

    ``norm`` and ``reach``: squared lengths of queries and their distances to all
    pivots; ``size``, ``inner`` and ``outer``: for each ring the greatest squared
    length, and the least and greatest distance to each pivot.
    """
    gap = np.zeros((len(norm), len(size)))
    for pivot in range(reach.shape[1]):
        away = reach[:, pivot, None]
        apart = np.maximum(inner[:, pivot] - away, away - outer[:, pivot]) - 1e-6 * (1 + away)  # room for rounding
        np.maximum(gap, apart, out=gap)
    return (norm[:, None] + size - gap**2) / 2 * (1 + 1e-12) + 1


def _search(batches, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, pivots: np.ndarray, k: int, scored=None):
    best = Best(floors, k)
    norm = (queries * queries).sum(1)
    reach = _distances(norm, queries, pivots)
    pairs = 0
    for batch in batches:
        if not len(batch):
            continue
        v, own = _matrix(batch.column("v")), batch.column("vec_id").to_numpy()
        cuts = np.union1d(np.arange(0, len(v), RING_ROWS), np.flatnonzero(np.diff(batch.column("pivot").to_numpy())) + 1)
        ends = np.append(cuts[1:], len(v))
        length = (v * v).sum(1)
        far = _distances(length, v, pivots)
        bound = ring_bounds(norm, reach, np.maximum.reduceat(length, cuts), np.minimum.reduceat(far, cuts), np.maximum.reduceat(far, cuts))

        nearest = bound.argmax(1)
        turns = [(ring, np.flatnonzero(nearest == ring)) for ring in np.unique(nearest)]
        turns += [(ring, np.flatnonzero(nearest != ring)) for ring in np.argsort(-bound.mean(0), kind="stable")]
        for ring, asking in turns:
            live = asking[bound[asking, ring] >= best.least[asking]]
            if len(live):
                rows = slice(cuts[ring], ends[ring])
                scores = queries[live] @ v[rows].T
                scores[ids[live][:, None] == own[rows]] = -np.inf
                best.offer(live, own[rows], scores)
                pairs += scores.size
    if scored is not None:
        scored.add(pairs)
    yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.id), pa.array(best.score.astype(np.int64))], names=FOUND.names)


def with_floors(queries: DataFrame, ids: np.ndarray, sample: np.ndarray, k: int) -> DataFrame:
    """``queries`` with ``floor``: the k-th best score among the sampled vectors, minus infinity if there are fewer."""
    sent = queries.sparkSession.sparkContext.broadcast((ids, sample))

    def run(batches):
        names, others = sent.value
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                scores = _matrix(part.column("v")) @ others.T
                scores[part.column("vec_id").to_numpy()[:, None] == names] = -np.inf
                floor = np.partition(scores, -k, axis=1)[:, -k] if len(names) >= k else np.full(len(part), -np.inf)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(floor)], names=["vec_id", "v", "floor"])

    return queries.select("vec_id", "v").mapInArrow(run, "vec_id long, v array<double>, floor double")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scored=None) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to the smaller id.

    Both tables come from ``whole_vectors``. A query's own id is no candidate;
    queries that share an id count once. All are returned if there are fewer than k.
    ``scored``, an accumulator, receives the number of scores computed; repeated
    tasks count again.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIRST_LOOK).collect()
    seen = np.array([r.v for r in sample]) if sample else np.zeros((1, 1))
    pivots = seen[:PIVOTS]
    index = stored(pivot_index(vectors, pivots), "pivot-index")
    queries = stored(with_floors(queries.dropDuplicates(["vec_id"]), np.array([r.vec_id for r in sample], np.int64), seen, k), "queries")
    passes = max(1, -(-queries.count() * 5 // (4 * QUERIES)))
    found = None
    for number in range(passes):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).collect()  # about QUERIES at most
        if rows:
            sent = spark.sparkContext.broadcast((np.array([r.vec_id for r in rows]), np.array([r.v for r in rows]),
                                                 np.array([r.floor for r in rows]), pivots))
            part = index.mapInArrow(lambda batches, sent=sent: _search(batches, *sent.value, k, scored), FOUND)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str, every: int = 100) -> DataFrame:
    """For each embedding whose id is divisible by ``every``: the ten others of its length with the highest inner products."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    asked = F.col("vec_id") % every == 0
    lengths = (_finite(table, "vec_id", "embedding").groupBy(F.size("embedding").alias("length"))
               .agg(F.count("*").alias("n"), F.count_if(asked).alias("asked")).filter("n > 1 and asked > 0").orderBy("length").collect())
    found = None
    for row in lengths:
        vectors = whole_vectors(table, length=row.length)
        part = top_k(vectors, vectors.filter(asked))
        found = part if found is None else found.unionByName(part)
    return found if found is not None else top_k(none := whole_vectors(table, length=0), none)
