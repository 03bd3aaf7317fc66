"""Cleaning of hourly exports on hand-built lines: copies, leap days, clock changes and late lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridmarket.operators import clean, quality
from gridmarket.sources.tables import SCHEMAS


def _gen(spark, rows):
    # Made-up export lines for the test: (zone, line_no, start_date, offshore, onshore, solar).
    full = [("M", z, "f.csv" if z == "A" else "g.csv", n, s, s, off, on, pv) for z, n, s, off, on, pv in rows]
    return spark.createDataFrame(full, SCHEMAS["gen_export"])


def test_hour_numbering_and_values(spark):
    rows = [
        ("A", 2, "Oct 25, 2020 1:00 AM", "1.00", "10", "0.00"),
        ("A", 3, "Oct 25, 2020 2:00 AM", "2.00", " 1,000.50 ", "-"),
        ("A", 4, "Oct 25, 2020 2:00 AM", "3.00", "n/e", None),  # repeated autumn hour
        ("A", 4, "Oct 25, 2020 2:00 AM", "3.00", "n/e", None),  # delivered twice
        ("A", 9, "Oct 25, 2020 3:00 AM", "4.00", "1.234,50", "5"),  # late line, earlier by time
        ("A", 5, "Oct 25, 2020 4:00 AM", "5.00", "-3", "7"),
        ("A", 6, "Feb 29, 2020 4:00 AM", "9.00", "9", "9"),  # leap day, dropped
        ("A", 7, "Jan 1, 2021 12:00 AM", None, "1", "1"),  # new calendar year restarts the count
        ("B", 2, "Oct 25, 2020 1:00 AM", None, "4", "4"),
    ]
    out = clean.clean_generation(_gen(spark, rows)).orderBy("zone", "year", "hour_of_year").collect()
    got = [(r.zone, r.year, r.hour_of_year, r.start_ts.hour, r.offshore_mwh, r.onshore_mwh, r.solar_mwh)
           for r in out]
    assert got == [
        ("A", 2020, 1, 1, 1.0, 10.0, 0.0),
        ("A", 2020, 2, 2, 2.0, 1000.5, 0.0),
        ("A", 2020, 3, 2, 3.0, 0.0, 0.0),
        ("A", 2020, 4, 3, 4.0, 0.0, 5.0),
        ("A", 2020, 5, 4, 5.0, -3.0, 7.0),
        ("A", 2021, 1, 0, 0.0, 1.0, 1.0),
        ("B", 2020, 1, 1, 0.0, 4.0, 4.0),
    ]


def test_capacity_later_line_wins(spark):
    def line(n, zone, date, on):
        return ("M", zone, "cap.csv", n, date, date, *["1"] * 3, on, *["1"] * 8)

    # Made-up capacity lines: zone A has two distinct lines for 2020 and one copy.
    rows = [line(2, "A", "Jan 1, 2020", "100"), line(5, "A", "Jan 1, 2020", "150"),
            line(5, "A", "Jan 1, 2020", "150"), line(3, "A", "Jan 1, 2021", "-"), line(4, "B", "Jan 1, 2020", "0.00")]
    df = spark.createDataFrame(rows, SCHEMAS["capacity_export"])
    got = {(r.zone, r.year): r.onshore_mw for r in clean.clean_capacity(df).collect()}
    assert got == {("A", 2020): 150.0, ("A", 2021): 0.0, ("B", 2020): 0.0}


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(clean, "TASK_LINES", 1)
    rows = [(f"Z{i}", 2, "Jan 1, 2021 12:00 AM", None, "1", "1") for i in range(300)]
    tasks = clean.clean_generation(_gen(spark, rows)).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 100 and max(t["count"] for t in tasks) < 10


def test_findings_of_exports_without_shuffling_their_values(spark):
    # Made-up export lines with a dash, a padded, a malformed and a missing value; line 2 is delivered twice.
    rows = [("A", 2, "Jan 1, 2021 12:00 AM", "-", " 1 ", "n/e"), ("A", 2, "Jan 1, 2021 12:00 AM", "-", " 1 ", "n/e"),
            ("A", 3, "Jan 1, 2021 1:00 AM", "1.00", "2", None), ("B", 2, "Jan 1, 2021 12:00 AM", None, "1", "1")]
    found = quality.validate_exports({"gen_export": _gen(spark, rows)})
    assert sorted(tuple(r) for r in found.collect()) == [
        ("f.csv", "*", 2, 0, 0, 0, 0, 1), ("f.csv", "photovoltaics", 2, 0, 1, 1, 0, 0),
        ("f.csv", "wind_offshore", 2, 1, 0, 0, 0, 0), ("f.csv", "wind_onshore", 2, 0, 0, 0, 1, 0)]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
