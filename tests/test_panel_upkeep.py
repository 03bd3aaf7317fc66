"""Panels brought up to date by zone-year, and the storage that long lulls call for."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridmarket.operators.lulls import storage_need
from gridmarket.operators.panel import build_panel_frame
from gridmarket.operators.panel_refresh import read_panel, refresh_panel
from gridmarket.sources.tables import Tables

NAMES = ["gen_export", "load_export", "price_export", "capacity_export", "zone_registry"]


def hourly(spark, rows):
    """A panel of (zone, year, hour, load, output) rows."""
    return spark.createDataFrame(rows, "zone string, year int, hour_of_year int, load_mwh double, solar_mwh double").withColumns(
        {"offshore_mwh": F.lit(0.0), "onshore_mwh": F.lit(0.0)})


def test_storage_need_of_a_worked_lull(spark):
    rows = [("A", 2001, h, 10.0, o) for h, o in enumerate([20.0, 5.0, 5.0, 10.0], 1)]
    rows += [("B", 2001, 1, 5.0, 0.0), ("B", 2003, 1, 5.0, 1.0)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in storage_need(hourly(spark, rows)).collect()}
    assert found == {("A", 2001): (2001, 1.0, 10.0, 2001, 2, 2001, 3), ("B", 2001): (2001, *[None] * 6),
                     ("B", 2003): (2003, 5.0, 0.0, 2003, 1, 2003, 1)}


def test_storage_need_equals_trying_every_lull(spark):
    chance = random.Random(6)
    rows = [(f"Z{z}", year, h, float(chance.randrange(1, 9)), float(chance.randrange(9)))
            for z in range(12) for year in (2001, 2002, 2003) for h in range(1, 9)]
    found = {r.zone: r for r in storage_need(hourly(spark, rows)).collect()}
    scaled = {r.zone: r for r in storage_need(hourly(spark, [(*r[:4], 7 * r[4]) for r in rows])).collect()}
    for zone, r in found.items():
        hours = [x for x in rows if x[0] == zone]
        factor = sum(x[3] for x in hours) / sum(x[4] for x in hours)
        short = [x[3] - factor * x[4] for x in hours]
        _, i, j = min((-round(sum(short[i:j + 1]), 5), i, j) for i in range(24) for j in range(i, 24))
        assert (r.first_year, r.last_year) == (2001, 2003) and r.factor == pytest.approx(factor)
        assert r.need_mwh == pytest.approx(sum(short[i:j + 1]), abs=1e-5) == pytest.approx(scaled[zone].need_mwh, abs=1e-5)
        assert (r.start_year, r.start_hour, r.end_year, r.end_hour) == (*hours[i][1:3], *hours[j][1:3])


def written_files(path):
    return {str(p): p.stat().st_mtime_ns for p in (path / "rows").rglob("*.parquet")}


def test_refresh_writes_only_what_changed(spark, small_dir, tmp_path):
    given = Tables(spark, small_dir)
    full = build_panel_frame(given)[0].select("zone", "year").distinct().orderBy("zone", "year").collect()
    assert len(full) > 2
    one, gone = full[0], full[-1]
    changed = {n: getattr(given, n) for n in NAMES}
    first_line = changed["load_export"].where(F.col("zone") == one.zone).where(
        F.col("start_date").contains(f"Mar 3, {one.year} ")).agg(F.min("line_no")).first()[0]
    changed["load_export"] = changed["load_export"].withColumn("grid_load", F.when(
        (F.col("zone") == one.zone) & (F.col("line_no") == first_line) & F.col("start_date").contains(str(one.year)), "7.00")
        .otherwise(F.col("grid_load")))
    changed["capacity_export"] = changed["capacity_export"].where(
        ~((F.col("zone") == gone.zone) & F.col("start_date").contains(str(gone.year))))

    path = str(tmp_path)
    assert {r.status for r in refresh_panel(spark, given, path).collect()} == {"added"}
    before = written_files(tmp_path)
    found = {(r.zone, r.year): r for r in refresh_panel(spark, SimpleNamespace(**changed), path).collect()}
    after = written_files(tmp_path)
    assert {k: r.status for k, r in found.items() if r.status != "unchanged"} == {tuple(one): "changed", tuple(gone): "removed"}
    assert len(found) == len(full) and found[tuple(one)].changed_hours == 1
    assert found[tuple(gone)].changed_hours == 8760 and found[tuple(gone)].load_mwh is None
    assert {p.split("/rows/")[1].rsplit("/", 1)[0] for p in after.keys() - before.keys()} == {f"year={one.year}/zone={one.zone}"}

    digest = lambda panel: panel.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    assert digest(read_panel(spark, path)) == digest(build_panel_frame(SimpleNamespace(**changed))[0])
    again = refresh_panel(spark, SimpleNamespace(**changed), path).collect()
    assert {r.status for r in again} == {"unchanged"} and len(again) == len(full) - 1 and written_files(tmp_path) == after
