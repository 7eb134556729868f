"""Cleaning and parsing rules on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinlake.functions import (
    blank_to_null,
    clean_trim,
    coerce_boolean,
    extract_path,
    parse_date,
    parse_instant,
    reference_to_id,
    standardize_gender,
)
from clinlake.functions import bundle as B

UTC = dt.timezone.utc


def values(spark, data, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in data], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_strips_spaces_only(spark):
    assert values(spark, [" a ", "\ta ", "a ", "   ", None, " in side "], clean_trim) == \
        ["a", "\ta", "a ", "", None, "in side"]


def test_blank_to_null(spark):
    assert values(spark, [" US ", "  ", None, "us"], blank_to_null) == ["US", None, None, "us"]


def test_standardize_gender(spark):
    assert values(spark, [" MALE ", "female", "other", "", None, "Female", "unknown"], standardize_gender) == \
        ["Male", "Female", "Unknown", "Unknown", "Unknown", "Female", "Unknown"]


def test_coerce_boolean(spark):
    assert values(spark, ["true", "TRUE", " true", "yes", "1", "false", None], coerce_boolean) == \
        [True, True, False, False, False, False, False]


def test_parse_date(spark):
    got = values(spark, ["1980", "1980-05", "2024-02-30", "2024-03-01T23:30:00-05:00", "17/05/1980",
                         "", None, "1983-06-07"], parse_date)
    assert got == [dt.date(1980, 1, 1), dt.date(1980, 5, 1), None, dt.date(2024, 3, 1), None, None, None,
                   dt.date(1983, 6, 7)]


def test_parse_instant_applies_offsets_and_reads_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v,) for v in [
            "2024-03-01T23:30:00-05:00", "1980-05-17", "junk", "2024-03-01T10:00:00",
            "2024-03-01T10:00:00.123456Z", "yesterday", "", None, "2024-02-30T10:00:00Z"]], "v string")
        got = [r[0] for r in df.select(F.date_format(parse_instant(F.col("v")), "yyyy-MM-dd HH:mm:ss.SSSSSS XXX")
                                       .alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # rendered in New York time: the instants themselves do not depend on the session zone
    assert got == ["2024-03-01 23:30:00.000000 -05:00", "1980-05-16 20:00:00.000000 -04:00", None,
                   "2024-03-01 05:00:00.000000 -05:00", "2024-03-01 05:00:00.123456 -05:00", None, None,
                   None, None]


def test_reference_to_id(spark):
    assert values(spark, ["Patient/1", "1", "Group/1", "https://x/Patient/1", "Patient/1/_history/2",
                          " Patient/1", None, "patient/1"], reference_to_id) == \
        ["1", "1", "Group/1", "https://x/1", "1/_history/2", " 1", None, "patient/1"]


def test_extract_path_never_fails(spark):
    schema = "address array<struct<city:string,country:string,line:array<string>>>, code struct<text:string>"
    df = spark.createDataFrame([([("A", "US", ["l1", "l2"])], ("x",)), ([], None), (None, (None,))], schema)
    s = df.schema
    rows = df.select(extract_path(s, "address[0].country"), extract_path(s, "address[0].line[0]"),
                     extract_path(s, "address[3].city"), extract_path(s, "code.text"),
                     extract_path(s, "not.there"), extract_path(s, "address[0].missing")).collect()
    assert [tuple(r) for r in rows] == [("US", "l1", None, "x", None, None),
                                        (None, None, None, None, None, None),
                                        (None, None, None, None, None, None)]


def test_bundle_links_and_counts(spark):
    # made-up page bodies for the test: no link, only self, two next links, broken JSON, null entry
    bodies = [
        '{"resourceType": "Bundle", "entry": []}',
        '{"resourceType": "Bundle", "link": [{"relation": "self", "url": "s"}], "entry": [{}, {}]}',
        '{"resourceType": "Bundle", "link": [{"relation": "next", "url": "n1"}, {"relation": "next", "url": "n2"}]}',
        '{"resourceType": "Bundle", "entry": [{"fullUrl": "u"',
        '{"resourceType": "Bundle", "entry": null, "link": [{"relation": "NEXT", "url": "x"}]}',
        '{"resourceType": "OperationOutcome", "issue": []}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(B.parse_body(F.col("body")).alias("p"))
    rows = df.select(B.next_link(F.col("p")), B.entry_count(F.col("p")), B.is_bundle(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [
        (None, 0, True), (None, 2, True), ("n1", 0, True), (None, 0, False), (None, 0, True), (None, 0, False)]
