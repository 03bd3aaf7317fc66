"""Rankings, replays, comparisons and audits on hand-built hours, with worked values and planted faults."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmarket import jobs
from gridmarket.operators import audits, quality
from gridmarket.plans import comparisons
from gridmarket.plans import evaluation as ev
from gridmarket.plans.supply import Step
from gridmarket.plans.system_hours import SOLVED_CELLS, _blocks, hours_together
from gridmarket.sources.tables import SCHEMAS

STEPS = [Step("Loss of Load", 1000.0, 0), Step("Wind onshore", 1.0, 1)]


@pytest.fixture(scope="module")
def inputs(spark):
    """Two zones over years 2020 and 2021 (one hour each); plan 1 has wind only in A, plan 2 costs more but covers both."""
    hours = [("A", 2020, 1, 60.0, 300.0, -2.5, 1.0), ("B", 2020, 1, 50.0, 300.0, -2.5, 1.0),
             ("A", 2021, 1, 60.0, 300.0, -2.5, 0.5), ("B", 2021, 1, 50.0, 300.0, -2.5, 0.5)]
    panel = spark.createDataFrame(hours, "zone string, year int, hour_of_year int, load_mwh double, demand_intercept double, "
                                         "demand_slope double, onshore_availability double").withColumns(
        {"offshore_availability": F.lit(0.0), "solar_availability": F.lit(0.0)})
    amounts = [(1, "A", "Wind onshore", 200.0), (1, "B", "Loss of Load", 100.0), (2, "A", "Wind onshore", 200.0),
               (2, "B", "Wind onshore", 200.0)]
    summary = spark.createDataFrame([(p, z, "generation", t, a) for p, z, t, a in amounts],
                                    "plan_id bigint, zone string, capacity_kind string, technology string, amount double")
    scenarios = spark.createDataFrame([(p, y, i, 9) for p in (1, 2) for y in (2020, 2021) for i in (True, False)],
                                      "plan_id bigint, year int, isolated boolean, system_id bigint")
    investment = spark.createDataFrame([(1, 100.0), (2, 1000.0)], "plan_id bigint, investment_cost double")
    long = panel.select("zone", "year", "hour_of_year", F.lit("Wind onshore").alias("technology"),
                        F.col("onshore_availability").alias("availability"))
    return ev.PlanInputs(panel, summary, scenarios, investment, STEPS, long)


def test_rankings_and_replay(inputs):
    ranked = {(r.year, r.isolated, r.rank): (r.plan_id, r.objective) for r in ev.rank_plans(inputs, "least_cost", k=2).collect()}
    # Alone, plan 1 burns 50 at 1,000 in B; with trade A sends 50 for 1 more each, in 2021 only 40 are left.
    assert ranked[2020, True, 1] == (2, 1110.0) and ranked[2020, True, 2] == (1, 100 + 60 + 50_000)
    assert ranked[2020, False, 1] == (1, 100 + 60 + 100) and ranked[2020, False, 2] == (2, 1110.0)
    assert ranked[2021, False, 2] == (1, 100 + 60 + 80 + 10_000)
    (best,) = ev.rank_plans_expected(inputs, isolated=False, k=1).collect()
    assert (best.plan_id, best.n_years, best.expected_cost) == (2, 2, 1110.0)
    replay = {(r.year, r.zone): (r.price, r.zone_cost) for r in ev.replay_plan(inputs, 1, True).collect()}
    assert replay == {(y, z): v for y in (2020, 2021) for z, v in (("A", (1.0, 60.0)), ("B", (1000.0, 50_000.0)))}


def test_capacity_value(spark, inputs):
    tech = spark.createDataFrame([("Wind onshore", "generation", 1, 100.0, None, None, None, 1.0, None, None)], SCHEMAS["tech_params"])
    values = {r.zone: r for r in ev.capacity_value(inputs, tech, 1, True, rate=0.1).collect()}
    assert values["A"].value_per_mw == 0.0 and values["B"].value_per_mw == pytest.approx(999 * (1 + 0.5) / 2)
    assert values["B"].annual_cost_per_mw == pytest.approx(110.0) and values["B"].n_years == 2


def test_weather_regret(inputs):
    rows = {(r.isolated, r.chosen_for, r.weather_year): r for r in comparisons.weather_regret(inputs).collect()}
    assert {k[1] for k in rows} == {"2020", "2021", "all"} and len(rows) == 12
    wrong = rows[False, "2020", 2021]
    assert (wrong.plan_id, wrong.cost, wrong.best_cost, wrong.regret) == (1, 10_240.0, 1110.0, 9130.0)
    assert rows[False, "all", 2020].plan_id == 2 and rows[False, "all", 2020].regret == 1110 - 260
    assert all(r.regret >= 0 and (r.regret == 0 or key[1] != str(key[2])) for key, r in rows.items())


def test_trade_winners(inputs):
    rows = {(r.plan_id, r.year, r.zone): r for r in comparisons.trade_winners(inputs).collect()}
    a, b = rows[1, 2020, "A"], rows[1, 2020, "B"]
    assert (a.consumer_gain, a.producer_gain, b.consumer_gain) == pytest.approx((-5330.15, 9700.0, 12450.05))
    assert (a.isolated_price, b.isolated_price, a.coupled_price, b.coupled_price) == pytest.approx((1.0, 300.0, 49.5, 50.5))
    assert a.n_hours == 1 and b.total_gain == pytest.approx(b.consumer_gain + b.producer_gain)


def test_storage_schedule_value(spark, inputs):
    tech = spark.createDataFrame([("Battery", "storage", 1, None, 1.0, 1.0, 1.0, None, 0.5, 0.5),
                                  ("Tank", "storage", 1, None, 1.0, 1.0, 1.0, None, None, 0.5)], SCHEMAS["tech_params"])
    runs = spark.createDataFrame([(5, "stochastic", 1, 9, 2020, True, None), (6, "stochastic", 1, 9, 2020, False, None),
                                  (7, "welfare", 1, 9, 2020, True, None), (8, "stochastic", 4, 9, 2020, True, None)], SCHEMAS["model_runs"])
    units = spark.createDataFrame([(5, "f", "Battery", "B", 1, None, None, 20.0, 0.0), (5, "g", "Tank", "B", 1, None, 9.0, 9.0, 0.0),
                                   (5, "f", "Battery", "A", 1, None, 101.0, None, 0.0)], SCHEMAS["model_units"])
    rows = {(r.run_id, r.zone): tuple(r)[2:] for r in comparisons.storage_schedule_value(inputs, runs, units, tech).collect()}
    # B gets 10 from its store; A takes 202 in, more than its wind of 200, and sheds what is missing.
    assert rows == {(5, "B"): (50_000.0, 40_000.0, 10_000.0, 0.0, 0), (5, "A"): (60.0, 200 + 62e6, 60 - 200 - 62e6, 0.0, 1)}


def test_compared_tables_find_each_kind_of_difference(spark):
    make = lambda rows: spark.createDataFrame(rows, "k int, same double, off double, gap double")
    left, right = make([(1, 3.0, 3.0, 1.0), (2, 4.0, 4.0, 1.0)]), make([(1, 3.0, 3.0, 1.0), (2, 4.0, 4.1, None)])
    found = {r.column: r for r in quality.compare_tables(left, right, ["k"]).collect()}
    assert {c: r.passed for c, r in found.items()} == {"same": True, "off": False, "gap": False}
    assert found["off"].norm_diff == pytest.approx(0.1) and found["off"].n_matched == 2
    (alone, *_) = quality.compare_tables(left, right.where("k = 1"), ["k"]).collect()
    assert (alone.n_matched, alone.n_left_only, alone.n_right_only, alone.passed) == (1, 1, 0, False)


def test_compared_objectives(spark):
    schema = "model string, plan_id bigint, year int, isolated boolean, kind string, value double"
    left = spark.createDataFrame([("m", i, 2020, True, "cost", 1000.0) for i in (1, 2, 3, 4)], schema)
    right = spark.createDataFrame([("m", 1, 2020, True, "cost", 1000.9), ("m", 2, 2020, True, "cost", 1002.0),
                                   ("m", 3, 2020, True, "welfare", 1000.0), ("m", 5, 2020, True, "cost", 1.0)], schema)
    assert {r.plan_id: r.passed for r in quality.compare_objectives(left, right).collect()} == {
        1: True, 2: False, 3: False, 4: False, 5: False}


def test_generation_and_storage_audits_find_planted_faults(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    runs = make("sched_runs", [(1, "welfare", 7, 9, 2020, True, None)])
    summary = spark.createDataFrame([(7, "A", "Wind onshore", "generation", 10.0), (7, "A", "Battery", "injection", 2.0),
                                     (7, "A", "Battery", "extraction", 3.0), (7, "A", "Battery", "energy", 4.0)],
                                    "plan_id bigint, zone string, technology string, capacity_kind string, amount double")
    available = spark.createDataFrame([("A", 2020, h, "Wind onshore", 0.5) for h in (1, 2)],
                                      "zone string, year int, hour_of_year int, technology string, availability double")
    generation = make("sched_generation", [(1, f, "Wind onshore", "A", h, mwh) for f, h, mwh in
                                           (("A", 1, 2.0), ("B", 1, 1.0), ("A", 2, 4.0), ("B", 2, 1.5))])
    rows = audits.audit_generation(generation, runs, available, summary)
    assert {r.hour_of_year: (r.lhs, r.rhs, r.slack, r.violated) for r in rows.collect()} == {
        1: (3.0, 5.0, 2.0, False), 2: (5.5, 5.0, -0.5, True)}
    (lost,) = audits.curtailment_summary(rows).collect()
    assert (lost.available_mwh, lost.curtailed_mwh, lost.curtailed_share, lost.violated_hours) == (10.0, 2.0, 0.2, 1)
    storage = make("sched_storage", [(1, "A", "Battery", "A", 1, 2.0, 3.5, 4.0)])
    assert {r.limit: r.violated for r in audits.audit_storage_limits(storage, runs, summary).collect()} == {
        "injection": False, "extraction": True, "level": False}


def test_missing_and_foreign_result_rows_are_counted(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    runs = make("sched_runs", [(1, "least_cost", 7, 9, 2020, False, None)])
    zones = make("zone_registry", [("A", 9, "M", None), ("B", 9, "M", None), ("C", 8, "M", None)])
    tech = make("tech_params", [("Wind onshore", "generation", 1, *[None] * 7), ("Battery", "storage", 1, *[None] * 7)])
    market = make("sched_market", [(1, z, h, 1.0, 1.0, 0.0) for z, h in (("A", 1), ("A", 2), ("B", 1), ("C", 1), ("B", 3))])
    generation = make("sched_generation", [(1, "system", "Wind onshore", z, h, 1.0) for z in "AB" for h in (1, 2)]
                      + [(1, "A", "Wind onshore", "A", 1, 1.0)])
    storage = make("sched_storage", [(1, "system", "Battery", "A", 1, 0.0, 0.0, 0.0)])
    flow = make("sched_flow", [(1, "system", "A", "B", 1, 1.0), (1, "system", "A", "A", 1, 1.0)])
    found = audits.check_results(runs, generation, storage, flow, market, zones, tech, hours=2).collect()
    assert {r.table: (r.n_expected, r.n_missing, r.n_extra) for r in found} == {
        "market": (4, 1, 2), "generation": (4, 0, 1), "storage": (4, 3, 0), "flow": (4, 3, 1)}


def test_congestion_stores_only_the_prices_of_solved_hours(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "_plan_inputs", lambda *_: inputs)
    assert jobs.link_congestion(spark, "", 50.0, str(tmp_path)).count() == 8
    assert spark.read.parquet(f"{tmp_path}/hours").columns == ["plan_id", "year", "hour_of_year", "zones", "price"]
    assert spark.read.parquet(f"{tmp_path}/prices").count() == 8


@pytest.mark.parametrize("plans", [1, 100, 1000, 8000])
def test_copies_of_plans_are_no_more_than_the_hours(plans):
    blocks = -(-8760 // hours_together(plans, plans * 36, 168))
    assert blocks * plans <= 8760 + plans


def test_results_of_many_plans_leave_a_group_in_parts():
    """A system with more plan-hours than are solved side by side gives one row for each."""
    rows = pa.table({"zone": ["A", "B"] * 500, "hour_of_year": np.repeat(np.arange(1, 501), 2), "av0": np.ones(1000)})
    plans = pa.table({"zone": ["A", "B"] * 90, "plan_id": np.repeat(np.arange(90), 2), "cap0": np.arange(180.0)})
    blocks = list(_blocks(rows, plans, [Step("Wind offshore", 1.0, 0)]))
    assert len(blocks) > 1 and max(b.load.size for b in blocks) <= SOLVED_CELLS
    found = {(p, h): tuple(s) for b in blocks for p, h, s in zip(b.plan_id, b.hour, b.size[:, :, 0])}
    assert found == {(p, h): (2.0 * p, 2.0 * p + 1) for p in range(90) for h in range(1, 501)}


@pytest.mark.parametrize("report", [comparisons.trade_winners, ev.market_power_gap])
def test_two_results_of_the_same_hours_need_no_join(inputs, report):
    plan = report(inputs)._jdf.queryExecution().executedPlan().toString()
    assert "hour_of_year" not in " ".join(line for line in plan.splitlines() if "Join" in line)
