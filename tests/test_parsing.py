"""Parsing of export text: measures and wall-clock timestamps, including malformed text."""

from __future__ import annotations

import datetime as dt

from gridmarket.functions.parsing import is_padded, parse_measure, parse_number, parse_timestamp


def test_measures(spark):
    cases = [("18,643.00", 18643.0), ("  7,524.27 ", 7524.27), ("-12.5", -12.5), ("0.00", 0.0),
             ("1234", 1234.0), ("1,234,567.5", 1234567.5), ("-", None), ("n/e", None), ("N/A", None),
             ("—", None), ("1.234,50", None), ("12,34", None), ("", None), (None, None), ("1.", None)]
    df = spark.createDataFrame(cases, "raw string, want double")
    rows = df.select("raw", "want", parse_number("raw").alias("num"), parse_measure("raw").alias("m"),
                     is_padded("raw").alias("pad")).collect()
    for r in rows:
        assert r["num"] == r["want"], r
        assert r["m"] == (r["want"] if r["want"] is not None else 0.0), r
    assert [r["pad"] for r in rows][:2] == [False, True]


def test_timestamps(spark):
    cases = [("Oct 25, 2020 1:00 PM", dt.datetime(2020, 10, 25, 13)),
             ("Oct 25, 2020 12:00 AM", dt.datetime(2020, 10, 25, 0)),
             ("Mar 29, 2020 2:00 AM", dt.datetime(2020, 3, 29, 2)),
             ("Dec 5, 2023 12:30 PM", dt.datetime(2023, 12, 5, 12, 30)),
             ("Jan 1, 2020", dt.datetime(2020, 1, 1)),
             ("Foo 1, 2020 1:00 PM", None), ("Oct 25, 2020 13:00 PM", None), ("garbage", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r[0] for r in df.select(parse_timestamp("raw")).collect()]
    assert got == [w for _, w in cases]


def test_a_timestamp_is_parsed_once(spark):
    plan = spark.createDataFrame([("Oct 25, 2020 1:00 PM",)], "raw string").select(parse_timestamp("raw").alias("ts"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("MMM d, yyyy") == 1


def test_a_measure_needs_one_pattern(spark):
    plan = spark.createDataFrame([("18,643.00",)], "raw string").select(parse_measure("raw").alias("m"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in text and text.count("RLIKE") == 1
