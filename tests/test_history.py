"""Type 2 history rules on small hand-made histories and batches."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from clinlake.operators import history as H

T1 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
T3 = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("patient_id string, row_hash string, active boolean, gender string, country string, "
          "birth_date date, effective_from timestamp, effective_to timestamp, is_current boolean")
INCOMING = "patient_id string, row_hash string, active boolean, gender string, country string, birth_date date"


def version(key, digest, start, end=None):
    return (key, digest, True, "Female", "US", None, start, end, end is None)


def history_rows(df):
    return sorted((r.patient_id, r.row_hash, r.effective_from, r.effective_to, r.is_current)
                  for r in df.collect())


def naive(ts):
    return ts.replace(tzinfo=None) if ts else None


def test_apply_batch_cases(spark):
    hist = spark.createDataFrame([
        version("a", "h1", T0), version("b", "h1", T0), version("c", "h1", T0),
        version("e", "h1", T0, T1), version("f", "h1", T0, T1), version("f", "h2", T1),
    ], SCHEMA)
    incoming = spark.createDataFrame([(k, h, True, "Female", "US", None) for k, h in
                                      [("a", "h1"), ("b", "h2"), ("d", "h1"), ("e", "h1"), ("f", "h1")]],
                                     INCOMING)
    out = H.apply_batch(hist, incoming, T2)
    n = naive
    assert history_rows(out) == sorted([
        ("a", "h1", n(T0), None, True),
        ("b", "h1", n(T0), n(T2), False), ("b", "h2", n(T2), None, True),
        ("c", "h1", n(T0), None, True),
        ("d", "h1", n(T2), None, True),
        ("e", "h1", n(T0), n(T1), False), ("e", "h1", n(T2), None, True),
        ("f", "h1", n(T0), n(T1), False), ("f", "h2", n(T1), n(T2), False), ("f", "h1", n(T2), None, True),
    ])
    again = H.apply_batch(out, incoming, T3)
    assert history_rows(again) == history_rows(out)
    counts = H.change_counts(H.classify(incoming, hist)).first()
    assert (counts.new_records, counts.changed_records, counts.unchanged_records) == (2, 2, 1)


def test_null_digest_counts_as_unchanged(spark):
    hist = spark.createDataFrame([version("a", None, T0), version("b", "h1", T0)], SCHEMA)
    incoming = spark.createDataFrame([("a", "h9", None, None, None, None), ("b", None, None, None, None, None)],
                                     INCOMING)
    assert {r.change for r in H.classify(incoming, hist).collect()} == {"unchanged"}


def test_many_batches_equal_folding_one_at_a_time(spark):
    stored = spark.createDataFrame([
        version("a", "h1", T0), version("b", "h1", T0, T1), version("b", "h2", T1),
        version("c", "h1", T0), version("c", "h7", T0),  # a faulty key with two current rows
    ], SCHEMA)
    stamps = [dt.datetime(2026, 7, d, tzinfo=dt.timezone.utc) for d in (5, 6, 7, 8)]
    seq = {"a": ["h1", "h2", "h2", "h1"], "b": ["h2", "h1", "h3", "h3"], "c": ["h7", "h7", "h2", "h7"],
           "d": [None, "h1", "h1", "h2"]}
    rows = [(k, h, True, "Female", "US", None, t) for k, hs in seq.items() for h, t in zip(hs, stamps)
            if h is not None]
    batches = spark.createDataFrame(rows, INCOMING + ", batch_ts timestamp")
    folded = stored
    for t in stamps:
        batch = batches.where(F.col("batch_ts") == F.lit(t)).drop("batch_ts")
        # small hand-made rows: materialise each step so the fold's plan stays short
        folded = spark.createDataFrame(H.apply_batch(folded, batch, t).collect(), SCHEMA)
    assert history_rows(H.apply_batches(stored, batches)) == history_rows(folded)


def brute_overlaps(intervals):
    def meet(a, b):
        end_a = a[1] or dt.datetime.max
        end_b = b[1] or dt.datetime.max
        return a[0] < end_b and b[0] < end_a
    return sum(1 for a, b in itertools.combinations(intervals, 2) if meet(a, b))


def test_history_faults_against_brute_force(spark):
    d = [dt.datetime(2026, 7, i) for i in range(1, 9)]
    rows = [
        ("ok", "h1", d[0], d[2], False), ("ok", "h2", d[2], None, True),
        ("dup", "h1", d[0], None, True), ("dup", "h1", d[0], None, True),
        ("two", "h1", d[0], None, True), ("two", "h2", d[3], None, True),
        ("flag", "h1", d[0], d[1], True),
        ("nest", "h1", d[0], d[7], False), ("nest", "h2", d[1], d[2], False), ("nest", "h3", d[2], d[3], False),
        ("nest", "h4", d[4], d[4], False), ("nest", "h5", d[4], d[4], False),
        ("closed", "h1", d[0], d[1], False),
    ]
    df = spark.createDataFrame([(k, h, True, "Male", None, None, f, t, c) for k, h, f, t, c in rows], SCHEMA)
    got = {r.patient_id: (r.current_rows, r.repeated_rows, r.overlaps, r.bad_flags)
           for r in H.history_faults(df).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == key]
        distinct = sorted(set(mine), key=str)
        current = sum(1 for r in mine if r[4])
        repeated = len(mine) - len(distinct)
        overlaps = brute_overlaps([(r[2], r[3]) for r in distinct])
        bad = sum(1 for r in distinct if r[4] != (r[3] is None))
        if current > 1 or repeated or overlaps or bad:
            expected[key] = (current, repeated, overlaps, bad)
    assert got == expected
