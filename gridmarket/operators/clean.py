"""Cleaning of the raw hourly and yearly exports into typed, indexed series.

Each hourly export is deduplicated on ``(file_name, line_no)`` (delivered copies
are identical), parsed, stripped of 29 February, and numbered 1, 2, ... within
each series and calendar year by ``(start_ts, line_no)``. The clock-change hour
that appears twice keeps both lines (told apart by ``line_no``), and a late line
takes its place by time.

Scale: the series-year is the unit of work. Rows are hash-partitioned once on
``(series, year)``; the deduplication, the hour numbering and the completeness
count all reuse that partitioning, so each export costs one shuffle. A
series-year holds at most a few thousand lines however large the data grows.
The number of tasks follows the number of lines: these lines compress so well that
tasks sized by their shuffled bytes would each have to sort many millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.parsing import is_leap_day_text, parse_measure, parse_timestamp

HOURS_PER_YEAR = 8760
# Lines that one task sorts, about.
TASK_LINES = 1 << 18


def line_tasks(export: DataFrame) -> int:
    """Tasks for the lines of ``export``: a power of two, so that exports of like length stay joinable as they lie."""
    wanted = export.count() // TASK_LINES
    return max(export.sparkSession.sparkContext.defaultParallelism, 1 << wanted.bit_length())


def hourly_lines(export: DataFrame, series: str, measures: dict[str, str]) -> DataFrame:
    """Parsed, deduplicated lines without 29 February, partitioned by (series, year).

    ``measures`` maps output column to raw export column. Columns: series,
    file_name, line_no, start_ts, year, month, day and the measures.
    """
    lines = export.where(~is_leap_day_text("start_date")).select(
        series, "file_name", "line_no",
        parse_timestamp("start_date").alias("start_ts"),
        *[parse_measure(raw).alias(out) for out, raw in measures.items()],
    )
    parsed = lines.select(
        "*",
        F.year("start_ts").alias("year"),
        F.month("start_ts").alias("month"),
        F.dayofmonth("start_ts").alias("day"),
    )
    # One shuffle on the series-year; the dedup key contains it, so it reuses it.
    # Unparsable dates (null year) are dropped after the shuffle.
    return (parsed.repartition(line_tasks(export), series, "year")
            .dropDuplicates([series, "year", "file_name", "line_no"])
            .where(F.col("start_ts").isNotNull()))


def number_hours(lines: DataFrame, series: str) -> DataFrame:
    """Add ``hour_of_year``: row number within (series, year) by (start_ts, line_no)."""
    w = Window.partitionBy(series, "year").orderBy("start_ts", "line_no")
    return lines.withColumn("hour_of_year", F.row_number().over(w))


def clean_generation(gen_export: DataFrame) -> DataFrame:
    """Hourly offshore, onshore and solar MWh per zone, indexed by hour of year."""
    lines = hourly_lines(gen_export, "zone", {
        "offshore_mwh": "wind_offshore", "onshore_mwh": "wind_onshore", "solar_mwh": "photovoltaics"})
    return number_hours(lines, "zone").select(
        "zone", "year", "hour_of_year", "start_ts", "month", "day",
        "offshore_mwh", "onshore_mwh", "solar_mwh")


def clean_load(load_export: DataFrame) -> DataFrame:
    """Hourly grid load per zone, indexed by hour of year; zero load is kept."""
    lines = hourly_lines(load_export, "zone", {"load_mwh": "grid_load"})
    return number_hours(lines, "zone").select(
        "zone", "year", "hour_of_year", "start_ts", "month", "day", "load_mwh")


def clean_prices(price_export: DataFrame) -> DataFrame:
    """Hourly day-ahead price per market, indexed by hour of year; values unchanged."""
    lines = hourly_lines(price_export, "market", {"price": "price"})
    return number_hours(lines, "market").select("market", "year", "hour_of_year", "start_ts", "price")


def clean_capacity(capacity_export: DataFrame) -> DataFrame:
    """Installed offshore, onshore and solar MW per zone and year.

    The year is that of ``start_date``. When distinct lines give the same zone
    and year, the one with the larger ``line_no`` wins (``max_by`` aggregates
    map-side, so no window is needed).
    """
    parsed = capacity_export.select(
        "zone", "line_no",
        F.year(parse_timestamp("start_date")).alias("year"),
        parse_measure("wind_offshore").alias("offshore_mw"),
        parse_measure("wind_onshore").alias("onshore_mw"),
        parse_measure("photovoltaics").alias("solar_mw"),
    ).where(F.col("year").isNotNull())
    best = parsed.groupBy("zone", "year").agg(
        F.max_by(F.struct("offshore_mw", "onshore_mw", "solar_mw"), F.col("line_no")).alias("v"))
    return best.select("zone", "year", "v.offshore_mw", "v.onshore_mw", "v.solar_mw")


def series_hour_counts(lines: DataFrame, series: str) -> DataFrame:
    """Remaining line count per series and year (after dedup and leap-day removal)."""
    return lines.groupBy(series, "year").agg(F.count(F.lit(1)).alias("n_hours"))
