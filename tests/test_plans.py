"""Annuities and plan validation on hand-built parameter and plan rows."""

from __future__ import annotations

from gridmarket.operators import capacity_plans
from gridmarket.sources.tables import SCHEMAS


def _tech(spark):
    rows = [("Wind onshore", "generation", 30, 1000.0, None, None, None, 5.0, None, None),
            ("Photovoltaics", "generation", 15, 500.0, None, None, None, 2.0, None, None),
            ("Loss of Load", "generation", 1, 0.0, None, None, None, 1_000_000.0, None, None),
            ("Battery", "storage", 15, None, 200.0, 30.0, 40.0, None, 0.9, 0.9)]
    return spark.createDataFrame(rows, SCHEMAS["tech_params"])


def test_annuity_worked_values(spark):
    got = {r.technology: r for r in capacity_plans.annuity_factors(_tech(spark)).collect()}
    assert abs(got["Wind onshore"].annuity - 0.06505143508) < 1e-10
    assert abs(got["Photovoltaics"].annuity - 0.09634228761) < 1e-10
    assert abs(got["Battery"].annual_per_mwh - 200.0 * 0.09634228761) < 1e-7
    assert got["Battery"].annual_per_mw is None
    zero = {r.technology: r.annuity for r in capacity_plans.annuity_factors(_tech(spark), 0.0).collect()}
    assert abs(zero["Wind onshore"] - 1 / 30) < 1e-12
