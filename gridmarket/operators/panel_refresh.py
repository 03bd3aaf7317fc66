"""Keeps a stored hourly panel up to date, zone-year by zone-year.

Beside the panel's rows lies a small record with one line per zone and year: a
digest of the export lines it was built from, and its load if it is in the
panel. A new delivery is first compared with that record; only zone-years whose
lines differ are cleaned and joined again, and only those with other values are
written.

Scale: the digests are sums, combined before their shuffle, so an unchanged
history costs one scan. Rows are partitioned by year and zone, and Spark
replaces just the partitions that it is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.parsing import parse_timestamp
from gridmarket.operators.clean import clean_capacity, clean_generation, clean_load, clean_prices
from gridmarket.operators.panel import DEFAULT_ELASTICITY, PANEL_COLUMNS, assemble_panel
from gridmarket.sources.store import publish, read_written, staging_path, write_table

_RECORD = "zone string, year int, inputs string, load_mwh double"
_KEY = ["zone", "year"]
_HOUR = ["zone", "year", "hour_of_year"]


def _digest(export: DataFrame, series: str, name: str) -> DataFrame:
    """(series, year, name): number and summed hashes of the series-year's lines, in any order."""
    lines = F.sum(F.xxhash64(*sorted(export.columns)).cast("decimal(38,0)"))
    return (export.groupBy(series, F.year(parse_timestamp("start_date")).alias("year"))
            .agg(F.concat_ws(":", F.count(F.lit(1)), lines).alias(name)).where("year is not null"))


def input_digests(tables, elasticity: float = DEFAULT_ELASTICITY) -> DataFrame:
    """(zone, year, inputs) for every zone-year of the exports; equal lines give equal ``inputs``."""
    own = [_digest(tables.gen_export, "zone", "gen"), _digest(tables.load_export, "zone", "load"),
           _digest(tables.capacity_export, "zone", "capacity")]
    prices = _digest(tables.price_export, "market", "prices")
    found = (reduce(lambda a, b: a.join(b, _KEY, "full"), own)
             .join(tables.zone_registry.select("zone", "market"), "zone", "left").join(prices, ["market", "year"], "left"))
    parts = [F.coalesce(c, F.lit("-")) for c in ("gen", "load", "capacity", "market", "prices")]
    return found.select("zone", "year", F.concat_ws("|", F.lit(str(elasticity)), *parts).alias("inputs"))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The panel that ``refresh_panel`` keeps in ``path``."""
    current = read_written(spark, f"{path}/record/rows", _RECORD).where("load_mwh is not null")
    rows = spark.read.schema(_panel_schema(spark)).parquet(f"{path}/rows")
    return rows.join(current.select(*_KEY), _KEY, "left_semi").select(*PANEL_COLUMNS)


def _panel_schema(spark: SparkSession) -> str:
    kinds = {"zone": "string", "year": "int", "hour_of_year": "int", "start_ts": "timestamp_ntz", "month": "int", "day": "int"}
    return ", ".join(f"{c} {kinds.get(c, 'double')}" for c in PANEL_COLUMNS)


def refresh_panel(spark: SparkSession, tables, path: str, elasticity: float = DEFAULT_ELASTICITY) -> DataFrame:
    """Bring the panel in ``path`` up to date with the exports in ``tables``.

    The first call builds the panel. Returns one row per zone and year in the
    old or new panel: ``status`` (added, removed, changed or unchanged), the
    number of hours with another value, and the year's load in the new panel.

    The record is replaced last. If a refresh is broken off, the next one
    compares the same zone-years again and completes it. Zone-years that left
    the panel are taken off the record, which hides their rows from readers.
    """
    run = staging_path(f"{path}/refresh")

    def keep(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    old = read_written(spark, f"{path}/record/rows", _RECORD)
    compared = keep(input_digests(tables, elasticity).join(
        old.select(*_KEY, F.col("inputs").alias("old_inputs"), F.col("load_mwh").alias("old_load")), _KEY, "full"), "compared")
    touched = compared.where(~F.col("inputs").eqNullSafe(F.col("old_inputs")))
    zone_years = touched.select(*_KEY)
    market_years = zone_years.join(tables.zone_registry, "zone").select("market", "year").distinct()

    def lines(export: DataFrame, wanted: DataFrame) -> DataFrame:
        series = wanted.columns[0]
        named = wanted.select(F.col(series).alias("wanted_series"), F.col("year").alias("wanted_year"))
        return export.join(named, (F.col(series) == F.col("wanted_series"))
                           & (F.year(parse_timestamp("start_date")) == F.col("wanted_year")), "left_semi")

    rows = keep(assemble_panel(
        clean_generation(lines(tables.gen_export, zone_years)), clean_load(lines(tables.load_export, zone_years)),
        clean_prices(lines(tables.price_export, market_years)), clean_capacity(lines(tables.capacity_export, zone_years)),
        tables.zone_registry, elasticity)[0], "rows")

    values = F.struct(*[c for c in PANEL_COLUMNS if c not in _HOUR])
    was_stored = touched.where("old_load is not null").select(*_KEY)
    stored = read_written(spark, f"{path}/rows", _panel_schema(spark)).join(was_stored, _KEY, "left_semi")
    changes = keep(
        rows.select(*_HOUR, values.alias("new"), "load_mwh")
        .join(stored.select(*_HOUR, values.alias("old")), _HOUR, "full").groupBy(*_KEY)
        .agg(F.count_if(~F.col("new").eqNullSafe(F.col("old"))).alias("changed_hours"), F.sum("load_mwh").alias("new_load")), "changes")
    rewritten = changes.where("changed_hours > 0 and new_load is not null").select(*_KEY)
    write_table(rows.join(rewritten, _KEY, "left_semi").repartition(*_KEY), f"{path}/rows", ["year", "zone"], dynamic=True)

    judged = compared.join(changes, _KEY, "left").withColumn(
        "load_mwh", F.when(F.col("inputs").eqNullSafe(F.col("old_inputs")), F.col("old_load")).otherwise(F.col("new_load")))
    record = staging_path(f"{path}/record")
    write_table(judged.where("inputs is not null").select(*_KEY, "inputs", "load_mwh"), f"{record}/rows")
    publish(spark, record, f"{path}/record", replace=True)
    status = (F.when(F.col("old_load").isNull(), "added").when(F.col("load_mwh").isNull(), "removed")
              .when(F.col("changed_hours") > 0, "changed").otherwise("unchanged"))
    return judged.where("old_load is not null or load_mwh is not null").select(
        *_KEY, status.alias("status"), F.coalesce("changed_hours", F.lit(0)).cast("bigint").alias("changed_hours"), "load_mwh")
