"""Profit, adequacy, price value, typical days and limited links on small hand-built rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from gridmarket import jobs
from gridmarket.operators import price_value, quality, solved_runs, typical_days
from gridmarket.sources.tables import SCHEMAS

TECH = [("Wind onshore", "generation", 25, 1000.0, None, None, None, 2.0, None, None),
        ("Unpriced", "generation", 25, 1000.0, None, None, None, None, None, None),
        ("Battery", "storage", 15, None, 200.0, 30.0, 40.0, None, 0.9, 0.9)]


def test_null_counts(spark):
    rows = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a int, b string")
    assert {tuple(r) for r in quality.check_not_null(rows).collect()} == {("a", 3, 1, False), ("b", 3, 2, False)}
    assert {tuple(r) for r in quality.check_not_null(rows.limit(0)).collect()} == {("a", 0, 0, True), ("b", 0, 0, True)}


def test_capture_price(spark):
    rows = [("Z", 2020, p, 0.0, q, 5.0) for p, q in ((80.0, 10.0), (40.0, 30.0))]
    panel = spark.createDataFrame(rows, "zone string, year int, price double, offshore_mwh double, onshore_mwh double, solar_mwh double")
    found = {r.source: r for r in price_value.capture_prices(panel).collect()}
    assert tuple(found["onshore"])[3:] == (40.0, 2000.0, 50.0, 60.0, 50.0 / 60.0, 0.0)
    assert found["solar"].value_factor == 1.0
    assert (found["offshore"].capture_price, found["offshore"].value_factor) == (None, None)


def test_arbitrage_worked_example():
    assert price_value.best_cycle(np.tile([9.0, 100.0], 4380), 0.9, 0.9, 4.0) == pytest.approx(4380 * 80)


@pytest.mark.parametrize("energy", [0.5, 1.0, 1.5, 2.0])
def test_arbitrage_against_brute_force(energy):
    rng = np.random.default_rng(4)
    levels = np.arange(0, energy + 0.25, 0.5)
    for _ in range(10):
        prices = rng.integers(-30, 60, 5).astype(float)
        best = 0.0
        for path in itertools.product(levels, repeat=len(prices)):
            total = 0.0
            for price, before, after in zip(prices, (path[-1], *path[:-1]), path):
                options = [(x, x - (after - before)) for x in (0.0, 0.5, 1.0)]
                gains = [price * (out * 0.8 - x / 0.9) for x, out in options if 0 <= out <= 1]
                total += max(gains, default=-np.inf)
            best = max(best, total)
        assert price_value.best_cycle(prices, 0.9, 0.8, energy) == pytest.approx(best)


def test_chosen_days_allow_no_better_exchange():
    days = np.random.default_rng(2).random((40, 6))
    days[5] = days[6]
    distance = typical_days.day_distances(days)
    chosen = set(typical_days.choose_days(distance, 5))
    total = lambda picked: distance[:, sorted(picked)].min(axis=1).sum()
    assert len(chosen) == 5
    assert all(total(chosen - {a} | {b}) >= total(chosen) - 1e-6 for a in chosen for b in set(range(40)) - chosen)


def test_representative_days_of_a_year(spark, small_dir):
    for _, days in jobs.representative_days(spark, small_dir, k=3).toPandas().groupby(["system_id", "year"]):
        chosen = days[days["weight"] > 0]
        assert (len(days), days["weight"].sum(), len(chosen)) == (365, 365, 3)
        assert (chosen["representative"] == chosen["day"]).all() and (chosen["distance"] == 0).all()


def test_firm_profit(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    runs = frame("model_runs", [(1, "welfare", 7, 1, 2020, False, None), (2, "stochastic", 7, 1, 2020, False, None),
                                (3, "cournot", 8, 1, 2020, False, None)])
    trade = frame("model_trade", [(r, "A", "A", to, 1, mwh, sold) for r in (1, 2, 3) for to, mwh, sold in
                                  (("A", 5.0, 5.0), ("B", 3.0, 2.0), ("C", None, 4.0))] + [(1, "B", "B", "B", 1, 1.0, 1.0)])
    market = frame("model_market", [(r, z, 1, 0.0, p, 0.0) for r in (1, 2, 3) for z, p in (("A", 10.0), ("B", 20.0))])
    units = frame("model_units", [(1, "A", "Wind onshore", "A", 1, 8.0, None, None, None),
                                  (1, "A", "Battery", "A", 1, None, 1.0, 1.0, 0.0),
                                  (1, "B", "Unpriced", "B", 1, 1.0, None, None, None)])
    summary = spark.createDataFrame([(7, "A", "generation", "Wind onshore", 2.0)],
                                    "plan_id bigint, zone string, capacity_kind string, technology string, amount double")
    found = {(r.run_id, r.firm): r for r in solved_runs.firm_profit(
        runs, trade, market, units, summary, frame("tech_params", TECH), rate=0.0).collect()}
    assert set(found) == {(1, "A"), (1, "B"), (3, "A")}
    assert tuple(found[1, "A"])[2:] == (11.0, 90.0, 16.0, 3.0, 80.0, -9.0)
    assert (found[1, "B"].generation_cost, found[1, "B"].investment_cost, found[1, "B"].profit) == (None, 0.0, None)
    assert (found[3, "A"].investment_cost, found[3, "A"].profit) == (None, None)


def test_supply_adequacy(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    runs = frame("model_runs", [(r, "stochastic", 7, 1, year, True, None) for r, year in ((1, 2020), (2, 2021), (3, 2021))]
                 + [(4, "welfare", 7, 1, 2022, True, None)])
    market = frame("model_market", [(r, "A", h, 100.0, 0.0, shed) for r, h, shed in
                                    ((1, 1, 6.0), (1, 2, 0.0), (2, 1, 8.0), (2, 2, 0.0), (3, 1, 0.0), (3, 2, 0.0), (4, 1, 99.0))])
    units = frame("model_units", [(2, "A", "Loss of Load", "A", h, mwh, None, None, None) for h, mwh in ((1, 1.0), (2, 3.0))])
    (row,) = solved_runs.supply_adequacy(runs, market, units).collect()
    # Runs 2 and 3 share a year: 2 and 0 short hours, 12 and 0 MWh, so both years lack 6 MWh.
    assert tuple(row) == (7, True, "A", 2, 1.0, 6.0, 0.03, 9.0, 2020)


def _least_cost(load, size, costs, limit, tau, penalty):
    """Least cost over all whole-numbered flows, each zone then filling its need in cost order."""
    zones = range(len(load))
    links = [(a, b) for a in zones for b in zones if a != b]
    best = np.inf
    for flows in itertools.product(range(limit + 1), repeat=len(links)):
        total = tau * sum(flows)
        for z in zones:
            need = load[z] + sum(f if a == z else -f if b == z else 0 for f, (a, b) in zip(flows, links))
            for cost, room in sorted([*zip(costs, size[z]), (penalty, np.inf)]):
                take = min(max(need, 0), room)
                total, need = total + cost * take, need - take
        best = min(best, total)
    return best


def test_wide_links_cost_as_much_as_free_trade(spark, small_dir):
    key = ["plan_id", "year", "hour_of_year"]
    wide = jobs.link_limited_dispatch(spark, small_dir, limit=1e9).select(*key, "system_cost").distinct()
    free = jobs.dispatch_coupled(spark, small_dir).select(*key, "system_cost").distinct().withColumnRenamed("system_cost", "free")
    both = wide.join(free, key)
    assert both.count() == wide.count() > 0
    assert both.where("abs(system_cost - free) > 1e-6 * greatest(free, 1)").count() == 0


def test_sensitivity_laws(spark, small_dir):
    rows = jobs.plan_sensitivity(spark, small_dir, share=0.5).toPandas()
    assert (rows["change"] >= -1e-6 * rows["objective"].abs()).all()
    total = rows[rows["cost_kind"] == "investment"].groupby(["plan_id", "year", "isolated"])["change"].sum().reset_index()
    cost = jobs.investment_cost(spark, small_dir).toPandas().set_index("plan_id")["investment_cost"]
    assert total["change"].to_numpy() == pytest.approx(0.5 * cost[total["plan_id"]].to_numpy(), rel=1e-5)


def test_export_files(spark, tmp_path):
    # Made-up export files: one without offshore wind, one with its columns in another order.
    (tmp_path / "Actual_generation_2020_Hour_North.csv").write_text(
        "\ufeffStart date;End date;Photovoltaics [MWh] Calculated resolutions;Wind onshore [MWh] Calculated resolutions\n"
        'Jan 1, 2020 12:00 AM;Jan 1, 2020 1:00 AM;-;"1,000.50"\nJan 1, 2020 1:00 AM;Jan 1, 2020 2:00 AM;;2.00\n', "utf-8")
    (tmp_path / "Actual_generation_2020_Hour_South.csv").write_text(
        "\ufeffStart date;End date;Wind offshore [MWh];Wind onshore [MWh];Photovoltaics [MWh]\nJan 1, 2020 12:00 AM;x;1;2;3\n", "utf-8")
    (tmp_path / "Actual_consumption_2020_Hour_North.csv").write_text("\ufeffStart date;End date;grid load [MWh]\na;b;7\n", "utf-8")
    (tmp_path / "Day-ahead_prices_2020_Hour_M-1.csv").write_text("\ufeffStart date;End date;M-1 [€/MWh]\na;b;-3.5\n", "utf-8")
    (tmp_path / "Installed_generation_capacity_2020_Year_North.csv").write_text(
        "\ufeffStart date;End date;" + "Other [MW];" * 80 + "Hydro pumped storage [MW]\na;b;" + ";" * 80 + "9\n", "utf-8")
    zones = spark.createDataFrame([("North", 1, "M-1", "x"), ("South", 1, "M-1", "x")], SCHEMAS["zone_registry"])
    out = tmp_path / "tables"
    found = {(r.source, r.series, r.column): (r.n_lines, r.n_values, r.total)
             for r in jobs.read_market_csv(spark, str(tmp_path), zones, str(out)).collect()}
    assert len(found) == 2 * 3 + 1 + 1 + 12
    assert found["generation", "North", "wind_onshore"] == (2, 2, 1002.5)
    assert found["generation", "North", "photovoltaics"] == (2, 1, 0.0)
    assert found["generation", "North", "wind_offshore"] == (2, 0, 0.0)
    assert found["price", "M-1", "price"] == (1, 1, -3.5)
    assert found["capacity", "North", "pumped_storage"] == (1, 1, 9.0)
    south = spark.read.parquet(f"{out}/gen_export.parquet").where("zone = 'South'").first()
    assert tuple(south) == ("M-1", "South", "Actual_generation_2020_Hour_South.csv", 2, "Jan 1, 2020 12:00 AM", "x", "1", "2", "3")
