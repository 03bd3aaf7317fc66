"""Hourly supply steps of a capacity plan: the input of every clearing rule.

For each scenario (plan, weather year, regime) and zone-hour, each generation
technology is a supply step with cost ``c`` = its marginal cost and size
``u`` = availability × the plan's capacity. Steps are kept wide (one column
per technology): the technology list is the fixed-size parameter table, so
the merit order becomes plain column arithmetic inside whole-stage codegen,
with no window or sort per zone-hour.

Scale: the only wide join multiplies panel hours by the plans cleared in
them. The plan side (plans × zones × years) is broadcast when its counted
size is small; past the bound adaptive execution splits zones with many plans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.formulas import clamp
from gridmarket.operators.joins import bounded_broadcast
from gridmarket.operators.panel import AVAILABILITY_OF, LOSS_OF_LOAD

# Output column of each generation technology in dispatch tables.
OUTPUT_COLUMN = {"Wind offshore": "offshore_mwh", "Wind onshore": "onshore_mwh",
                 "Photovoltaics": "solar_mwh", "Loss of Load": "loss_of_load_mwh"}


@dataclass(frozen=True)
class Step:
    technology: str
    cost: float
    index: int

    @property
    def u(self) -> str:
        return f"u{self.index}"

    @property
    def cap(self) -> str:
        return f"cap{self.index}"

    @property
    def out(self) -> str:
        return OUTPUT_COLUMN.get(self.technology) or re.sub(r"\W+", "_", self.technology.lower()) + "_mwh"


def generation_steps(tech_params: DataFrame) -> list[Step]:
    """Generation technologies and marginal costs (the parameter table has fixed size)."""
    rows = (tech_params.where(F.col("kind") == "generation")
            .select("technology", "marginal_cost").orderBy("technology").collect())
    return [Step(r["technology"], float(r["marginal_cost"] or 0.0), i) for i, r in enumerate(rows)]


def plan_generation_wide(summary: DataFrame, steps: list[Step]) -> DataFrame:
    """(plan_id, zone, cap<i>) generation capacity of each plan and zone, one column per step."""
    gen = summary.where(F.col("capacity_kind") == "generation")
    return gen.groupBy("plan_id", "zone").agg(
        *[F.coalesce(F.sum(F.when(F.col("technology") == s.technology, F.col("amount"))), F.lit(0.0)).alias(s.cap)
          for s in steps])


def _availability(step: Step) -> Column:
    if step.technology == LOSS_OF_LOAD:
        return F.lit(1.0)
    col = AVAILABILITY_OF.get(step.technology)
    return F.coalesce(F.col(col), F.lit(0.0)) if col else F.lit(0.0)


def scenario_capacities(summary: DataFrame, scenarios: DataFrame, steps: list[Step], isolated: bool) -> DataFrame:
    """(plan_id, zone, cap<i>, year, system_id) of every scenario of one regime."""
    scen = scenarios.where(F.col("isolated") == F.lit(isolated)).select("plan_id", "year", "system_id")
    return plan_generation_wide(summary, steps).join(scen, "plan_id")


def available_hours(panel: DataFrame, steps: list[Step]) -> DataFrame:
    """Load, demand curve and availability of each step (av<i>) per zone-hour."""
    return panel.select("zone", "year", "hour_of_year", "load_mwh",
                        F.col("demand_intercept").alias("a"), F.col("demand_slope").alias("b"),
                        *[_availability(s).alias(f"av{s.index}") for s in steps])


def hourly_steps(panel: DataFrame, summary: DataFrame, scenarios: DataFrame, steps: list[Step],
                 isolated: bool) -> DataFrame:
    """Zone-hours of every scenario of one regime with their step sizes.

    Columns: plan_id, year, system_id, zone, hour_of_year, load_mwh, a, b, u<i>.
    """
    # Capacities meet their weather years first, so that hours are multiplied only by
    # the plans cleared in them and each row already has its scenario.
    plans = bounded_broadcast(scenario_capacities(summary, scenarios, steps, isolated))
    joined = available_hours(panel, steps).join(plans, ["zone", "year"])
    return joined.select("plan_id", "year", "system_id", "zone", "hour_of_year", "load_mwh", "a", "b",
                         *[(F.col(f"av{s.index}") * F.col(s.cap)).alias(s.u) for s in steps])


def cheaper(steps: list[Step], step: Step) -> Column:
    """B: total size of steps strictly cheaper than ``step``."""
    return sum((F.col(s.u) for s in steps if s.cost < step.cost), F.lit(0.0))


def same_cost(steps: list[Step], step: Step) -> Column:
    """Size of the group of steps with the same cost as ``step``."""
    return sum((F.col(s.u) for s in steps if s.cost == step.cost), F.lit(0.0))


def merit_order(steps: list[Step], target) -> dict[str, Column]:
    """Output per step when the cheapest steps are filled up to ``target(step)``.

    Steps of equal cost form one group: group output = clamp(target - B, 0,
    group size), shared in proportion to each step's size (0 for an empty
    group). ``target`` maps a step to a column (load, or a demand-curve
    quantity at the step's cost).
    """
    out = {}
    for s in steps:
        g = same_cost(steps, s)
        group_out = clamp(target(s) - cheaper(steps, s), F.lit(0.0), g)
        out[s.out] = F.when(g > 0, group_out * F.col(s.u) / g).otherwise(F.lit(0.0))
    return out


def total(cols) -> Column:
    return sum(cols, F.lit(0.0))


def merit_cost(steps: list[Step], quantity: Column) -> Column:
    """Cost of producing ``quantity`` from the steps in merit order."""
    outputs = merit_order(steps, lambda s: quantity)
    return total(F.lit(s.cost) * outputs[s.out] for s in steps)
