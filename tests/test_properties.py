"""Laws the jobs must keep, checked on the sf0.01 tables and on random small batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinlake import specs
from clinlake.operators import history as H
from clinlake.operators import silver as S
from clinlake.plans import gold, history
from clinlake.sources.tables import bronze_table

SCHEMA = ("patient_id string, row_hash string, active boolean, gender string, country string, "
          "birth_date date, effective_from timestamp, effective_to timestamp, is_current boolean")


def test_replayed_versions_meet_and_one_is_current(spark, sf001):
    out = history.replayed(spark, sf001)
    w = Window.partitionBy("patient_id").orderBy("effective_from")
    gaps = out.withColumn("_next", F.lead("effective_from").over(w)).where(
        F.col("_next").isNotNull() & ~F.col("effective_to").eqNullSafe(F.col("_next")))
    assert gaps.isEmpty()
    current = out.groupBy("patient_id").agg(F.count_if("is_current").alias("n"))
    assert current.where("n != 1").isEmpty()
    assert out.where(F.col("is_current") != F.col("effective_to").isNull()).isEmpty()


def test_gold_counts_reconcile_with_silver_totals(spark, sf001):
    summary = gold.summary(spark, sf001).agg(*[F.sum(c).alias(c) for c in
                                               ("encounter_count", "observation_count", "condition_count")]).first()
    report = {(r.resource, r.reason): r.rows for r in gold.unmatched_report(spark, sf001).collect()}
    for resource, column in (("Encounter", "encounter_count"), ("Observation", "observation_count"),
                             ("Condition", "condition_count")):
        total = S.silver_table(bronze_table(spark, sf001, resource), specs.spec_for(resource)).count()
        assert summary[column] == report.get((resource, "matched"), 0)
        assert sum(v for (r, _), v in report.items() if r == resource) == total


def test_silver_does_not_depend_on_partitioning(spark, sf001):
    bronze = bronze_table(spark, sf001, "Observation")
    a = S.silver_table(bronze, specs.OBSERVATION)
    b = S.silver_table(bronze.repartition(17).orderBy(F.rand(7)), specs.OBSERVATION)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


KEYS = st.sampled_from(["a", "b", "c"])
DIGESTS = st.sampled_from(["h1", "h2", "h3"])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=st.lists(st.tuples(KEYS, DIGESTS, st.booleans()), max_size=4),
       batches=st.lists(st.dictionaries(KEYS, DIGESTS, min_size=1), min_size=1, max_size=3))
@example(stored=[("a", "h1", False), ("a", "h1", True)], batches=[{"a": "h1"}, {"a": "h2"}])
def test_many_batches_equal_folding(spark, stored, batches):
    t0 = dt.datetime(2026, 6, 1)
    hist = spark.createDataFrame(
        [(k, h, True, None, None, None, t0, None if cur else t0 + dt.timedelta(hours=1), cur)
         for k, h, cur in stored], SCHEMA)
    stamps = [dt.datetime(2026, 7, 1 + i) for i in range(len(batches))]
    rows = [(k, h, True, None, None, None, t) for batch, t in zip(batches, stamps) for k, h in batch.items()]
    incoming = spark.createDataFrame(rows, "patient_id string, row_hash string, active boolean, gender string, "
                                           "country string, birth_date date, batch_ts timestamp")
    folded = hist
    for t in stamps:
        batch = incoming.where(F.col("batch_ts") == F.lit(t)).drop("batch_ts")
        # tiny generated rows: materialise each step so the fold's plan stays short
        folded = spark.createDataFrame(H.apply_batch(folded, batch, t).collect(), SCHEMA)

    def key(df):
        return Counter(tuple(r) for r in df.select("patient_id", "row_hash", "effective_from", "effective_to",
                                                   "is_current").collect())
    assert key(H.apply_batches(hist, incoming)) == key(folded)
