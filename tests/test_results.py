"""Stored market results: flows carry each zone's net export, and stopped runs go on where they stopped."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from gridmarket import jobs


@pytest.mark.parametrize("model", ["least_cost", "welfare", "cournot"])
def test_stored_objectives_equal_scenario_objectives(spark, small_dir, tmp_path, model):
    from gridmarket import jobs
    from gridmarket.plans import evaluation

    stored = {(r.plan_id, r.year, r.isolated): r.value
              for r in jobs.clear_scenarios(spark, small_dir, model, out_path=str(tmp_path)).collect()}
    direct = {(r.plan_id, r.year, r.isolated): r.objective
              for r in evaluation.scenario_objectives(jobs._plan_inputs(spark, small_dir), model).collect()}
    assert stored.keys() == direct.keys() and stored
    for k, v in direct.items():
        assert stored[k] == pytest.approx(v, rel=1e-9)


def test_run_audit_leaves_out_plans(spark, small_dir, tmp_path):
    summary = {r.run_id: r for r in jobs.audit_run(spark, small_dir, out_path=str(tmp_path / "audits")).collect()}
    expected = defaultdict(int)
    for r in jobs.audit_bounds(spark, small_dir).where("table != 'plan_capacity'").collect():
        expected[r.run_id] += r.n_negative
    assert summary and all(r.negatives == expected[i] for i, r in summary.items())
