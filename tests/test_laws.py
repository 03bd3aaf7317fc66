"""Laws that hold for any data, checked on the smallest table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridmarket import jobs


def _rel(col: str) -> F.Column:
    return F.lit(1e-6) * F.greatest(F.abs(F.col(col)), F.lit(1.0))


def test_trade_never_costs_more(spark, small_dir):
    tb = jobs.trade_benefit(spark, small_dir)
    assert tb.count() > 0
    assert tb.where(F.col("benefit") < -_rel("isolated_cost")).count() == 0


def test_monopoly_never_beats_competition(spark, small_dir):
    gap = jobs.market_power_gap(spark, small_dir)
    assert gap.where(F.col("gap") < -_rel("competitive_welfare")).count() == 0


def test_trade_never_lowers_welfare_and_balances(spark, small_dir):
    coupled = jobs.clear_competitive_coupled(spark, small_dir)
    isolated = jobs.clear_competitive_isolated(spark, small_dir)
    key = ["plan_id", "year", "hour_of_year"]
    iso = isolated.groupBy(*key).agg(F.sum("welfare").alias("iw"))
    sysw = coupled.groupBy(*key).agg(F.first("system_welfare").alias("sw"), F.sum("net_export_mwh").alias("nx"))
    j = sysw.join(iso, key)
    assert j.where(F.col("sw") < F.col("iw") - _rel("iw")).count() == 0
    assert j.where(F.abs("nx") > 1e-6).count() == 0


def test_demand_curve_passes_through_observed_point(spark, small_dir):
    panel = jobs.build_panel(spark, small_dir)
    p = F.when(F.col("price") <= 0, 1.0).otherwise(F.col("price"))
    off = F.abs(F.col("demand_intercept") + F.col("demand_slope") * F.col("load_mwh") - p)
    assert panel.where((F.col("load_mwh") != 0) & (off > 1e-9 * F.greatest(F.abs(p), F.lit(1.0)))).count() == 0


def test_capacitated_cournot_converges(spark, small_dir):
    assert jobs.clear_cournot_capacitated(spark, small_dir).where("not_converged").count() == 0
