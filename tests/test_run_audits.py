"""Audits and reports of solved runs on hand-made rows, each with a planted fault."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmarket.operators import audits, schedules
from gridmarket.operators.panel import dimension_values, inspection_series

RUNS = "run_id long, model string, plan_id long, system_id long, year int, isolated boolean"


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([("A", 1), ("B", 1), ("C", 2)], "zone string, system_id long")


def test_firms_act_only_where_they_may(spark, zones):
    runs = spark.createDataFrame([(1, "welfare", 1, 1, 2020, False), (2, "least_cost", 1, 1, 2020, False)], RUNS)
    made = spark.createDataFrame([(1, "A", "A", 5.0), (1, "A", "B", 2.0), (1, "A", "B", 3.0), (1, "C", "C", 1.0), (1, "B", "A", 0.0),
                                  (2, "system", "A", 1.0), (2, "A", "A", 4.0)], "run_id long, firm string, zone string, mwh double")
    stored = spark.createDataFrame([(1, "B", "B", 1.0, 0.0, 1.0), (1, "B", "A", 1.0, -2.0, 0.5)],
                                   "run_id long, firm string, zone string, injection_mwh double, extraction_mwh double, level_mwh double")
    sent = spark.createDataFrame([(1, "A", "A", 1.0), (1, "A", "B", 7.0)], "run_id long, firm string, from_zone string, mwh double")
    found = {tuple(r) for r in audits.audit_ownership(made, stored, sent, runs, zones).collect()}
    assert found == {(1, "sched_generation", "A", "B", 2, 5.0), (1, "sched_generation", "C", "C", 1, 1.0),
                     (1, "sched_storage", "B", "A", 1, 3.5), (1, "sched_flow", "A", "B", 1, 7.0), (2, "sched_generation", "A", "A", 1, 4.0)}


def test_sales_follow_from_the_firms_balance(spark):
    runs = spark.createDataFrame([(1, "cournot", 1, 1, 2020, True), (2, "least_cost", 1, 1, 2020, True)], RUNS)
    rows = [(1, "A", "A", 1, 8.0), (1, "A", "A", 2, -1.0), (1, "A", "B", 3, 2.0), (1, "B", "B", 3, 5.0), (1, "B", "B", 4, 5.0), (2, "system", "A", 1, -9.0)]
    positions = spark.createDataFrame(rows, "run_id long, firm string, zone string, hour_of_year int, position_mwh double").withColumns(
        {c: F.lit(0.0) for c in ("generation_mwh", "storage_net_mwh", "net_shipment_mwh")})
    market = spark.createDataFrame([(1, "A", 1, 8.0), (1, "A", 2, -1.0), (1, "B", 3, 7.0), (1, "B", 4, 6.0)],
                                   "run_id long, zone string, hour_of_year int, demand_mwh double")
    found = {(r.firm, r.hour_of_year): (r.negative_sales, r.not_allowed, r.unbalanced, r.violated)
             for r in audits.audit_firm_balance(positions, runs, market).collect()}
    assert found == {("A", 1): (False, False, False, False), ("A", 2): (True, False, False, True), ("A", 3): (False, True, False, True),
                     ("B", 3): (False, False, False, False), ("B", 4): (False, False, True, True)}


def test_stochastic_runs_share_one_plan(spark):
    stochastic = [(1, 1, 1, 2020, False), (2, 1, 1, 2021, False), (3, 2, 1, 2020, True), (4, 2, 1, 2020, True), (5, 3, 1, 2020, False), (6, 4, 2, 2020, False)]
    runs = spark.createDataFrame([(r[0], "stochastic", *r[1:]) for r in stochastic] + [(7, "welfare", 9, 1, 2020, False)], RUNS)
    plans = spark.createDataFrame([(1, 1, "A", 5.0), (1, 1, "A", 5.0), (2, 1, "A", 5.0), (3, 1, "A", 5.0), (3, 1, "A", 6.0), (4, 1, "A", 1.0)],
                                  "plan_id long, system_id long, zone string, amount double").withColumns(
        {"technology": F.lit("Photovoltaics"), "capacity_kind": F.lit("generation")})
    found = {r.plan_id: (r.n_runs, r.n_years, r.n_conflicts, r.ok) for r in audits.audit_shared_plan(runs, plans).collect()}
    # Plan 2 repeats a year, plan 3 has two amounts for one capacity, plan 4 belongs to another system.
    assert found == {1: (2, 2, 0, True), 2: (2, 1, 0, False), 3: (1, 1, 1, False), 4: (1, 1, 0, False)}


def test_panel_choices_for_charts(spark):
    rows = [("B", 2021, 745, 2, 5.0), ("A", 2020, 2, 1, 4.0), ("A", 2020, 1, 1, 3.0), ("A", 2020, 745, 2, 2.0), ("B", 2020, 1, 1, 1.0)]
    panel = spark.createDataFrame(rows, "zone string, year int, hour_of_year int, month int, price double").withColumn("start_ts", F.lit(None).cast("timestamp_ntz"))
    assert [tuple(r) for r in inspection_series(panel, "A", 2020, 1, ["price"]).collect()] == [(1, None, 3.0), (2, None, 4.0)]
    with pytest.raises(ValueError):
        inspection_series(panel, "A", 2020, 1, ["zone"])
    runs = spark.createDataFrame([(1, "welfare", 1, 1, y, False) for y in (2030, 2020, 2030)], RUNS)
    found = sorted(tuple(r) for r in dimension_values(panel, runs).collect())
    assert found == [("month", "1", 1), ("month", "2", 2), ("run_year", "2020", 1), ("run_year", "2030", 2),
                     ("year", "2020", 1), ("year", "2021", 2), ("zone", "A", 1), ("zone", "B", 2)]


def test_market_price_lies_on_the_demand_curve(spark):
    runs = spark.createDataFrame([(1, "welfare", 1, 1, 2020, False)], RUNS)
    market = spark.createDataFrame([(1, "A", 1, 10.0, 80.0, 0.0), (1, "A", 2, 20.0, 0.0, 0.0)],
                                   "run_id long, zone string, hour_of_year int, demand_mwh double, price double, shed_mwh double")
    panel = spark.createDataFrame([("A", 2020, 1, 100.0, -2.0), ("A", 2021, 2, 1.0, -1.0)],
                                  "zone string, year int, hour_of_year int, demand_intercept double, demand_slope double")
    found = [(r.hour_of_year, r.curve_price, r.price_gap) for r in schedules.market_price(market, runs, panel).orderBy("hour_of_year").collect()]
    assert found == [(1, 80.0, 0.0), (2, None, None)]  # the other curve is of another year


def test_price_series_of_one_run(spark):
    market = spark.createDataFrame([(1, "A", 2, 6.0), (1, "A", 1, 2.0), (1, "B", 1, 5.0), (2, "A", 1, 99.0)], "run_id long, zone string, hour_of_year int, price double")
    assert [tuple(r) for r in schedules.price_series(market, 1).collect()] == [
        ("A", 1, 2.0, 4.0, 2.0, 6.0), ("A", 2, 6.0, 4.0, 2.0, 6.0), ("B", 1, 5.0, 5.0, 5.0, 5.0)]
