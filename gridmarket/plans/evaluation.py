"""Plan evaluation: objectives of cleared scenarios, rankings, replays and comparisons.

Scenarios are rows, never driver loops: every valid plan × weather year ×
regime is cleared in one plan, objectives are map-side aggregates per
scenario, and rankings are a window over the plans of one system, year and
regime.

The objectives are those of the given candidate plans. For cost they bound
the optimum of a joint investment-and-dispatch model from above (when nothing
is shed); for welfare and the Cournot potential, from below.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.operators import capacity_plans as cp
from gridmarket.operators.joins import bounded_broadcast
from gridmarket.operators.schedules import DEFAULT_SHED_PENALTY, DEFAULT_TRANSPORT_COST
from gridmarket.plans import clearing as cl
from gridmarket.plans.supply import Step, available_hours, generation_steps, hourly_steps, scenario_capacities
from gridmarket.plans.system_hours import SystemHours
from gridmarket.sources.store import shared_dir


@dataclass
class PlanInputs:
    """Everything the clearing rules need, as lazy DataFrames."""
    panel: DataFrame
    summary: DataFrame
    scenarios: DataFrame
    investment: DataFrame
    steps: list[Step]
    avail_long: DataFrame

    def hourly(self, isolated: bool) -> DataFrame:
        return hourly_steps(self.panel, self.summary, self.scenarios, self.steps, isolated)

    def systems(self) -> SystemHours:
        """Hours and plans of the trading scenarios, for rules that clear whole systems."""
        plans = scenario_capacities(self.summary, self.scenarios, self.steps, False)
        zones = plans.select("zone", "year", "system_id").distinct()
        return SystemHours(available_hours(self.panel, self.steps).join(bounded_broadcast(zones), ["zone", "year"]), plans)


def plan_inputs(panel: DataFrame, plan_capacity: DataFrame, zone_registry: DataFrame,
                tech_params: DataFrame, avail_long: DataFrame, rate: float = cp.DEFAULT_RATE) -> PlanInputs:
    # The plan side (valid plans, their capacities, scenarios and investment) is
    # small next to the hours but feeds every branch of a clearing plan. It is
    # checkpointed once to the shared folder, so each branch reads a short
    # lineage instead of re-planning the validation.
    shared_dir(panel.sparkSession)
    plans = cp.valid_plans(plan_capacity, zone_registry, tech_params)
    summary = cp.capacity_summary(plan_capacity, zone_registry, tech_params, plans).checkpoint()
    scenarios = cp.scenario_grid(plans, cp.complete_system_years(panel, zone_registry)).checkpoint()
    inv = cp.investment_cost(summary, tech_params, rate).checkpoint()
    return PlanInputs(panel, summary, scenarios, inv, generation_steps(tech_params), avail_long)


SCEN_KEY = ["plan_id", "year", "isolated"]


def operating_value(model: str, isolated: bool, cleared: DataFrame) -> DataFrame:
    """(plan_id, year, op): the yearly operating part of a model's objective from its clearing.

    ``cleared`` is the output of the model's clearing rule for one regime:
    dispatch (least cost), competitive clearing (welfare), or monopoly /
    capacitated Cournot clearing (cournot).
    """
    if model == "least_cost" and isolated:
        return cleared.groupBy("plan_id", "year").agg(F.sum("operating_cost").alias("op"))
    if model == "least_cost":
        return cleared.groupBy("plan_id", "year").agg(F.sum("hour_cost").alias("op"))
    if model == "welfare" and isolated:
        return cleared.groupBy("plan_id", "year").agg(F.sum("welfare").alias("op"))
    if model == "welfare":
        return cleared.groupBy("plan_id", "year").agg(F.sum("hour_welfare").alias("op"))
    if model == "cournot" and isolated:
        return cleared.groupBy("plan_id", "year").agg(
            F.sum(F.col("welfare") + F.lit(0.5) * F.col("b") * F.col("sales_mwh") * F.col("sales_mwh")).alias("op"))
    if model == "cournot":
        return cleared.groupBy("plan_id", "year").agg(F.sum("potential_term").alias("op"))
    raise ValueError(f"unknown model {model!r}")


def objectives_from(inp: PlanInputs, model: str, ops: DataFrame) -> DataFrame:
    """Objective per scenario from (plan_id, year, isolated, op): investment added or subtracted."""
    out = inp.scenarios.join(ops, SCEN_KEY).join(inp.investment.select("plan_id", "investment_cost"), "plan_id")
    value = (F.col("investment_cost") + F.col("op") if model == "least_cost"
             else F.col("op") - F.col("investment_cost"))
    return out.select("plan_id", "year", "isolated", "system_id", F.lit(cp.MODEL_KINDS[model]).alias("kind"),
                      "investment_cost", F.col("op").alias("operating_value"), value.alias("objective"))


def cleared(inp: PlanInputs, model: str, isolated: bool, tau: float = DEFAULT_TRANSPORT_COST,
            penalty: float = DEFAULT_SHED_PENALTY) -> DataFrame:
    """The clearing rule of ``model`` applied to one regime's scenarios."""
    hourly = inp.hourly(True) if isolated else inp.systems()
    if model == "least_cost":
        return (cl.dispatch_isolated(hourly, inp.steps, penalty) if isolated
                else cl.dispatch_coupled(hourly, inp.steps, tau, penalty))
    if model == "welfare":
        return (cl.clear_competitive_isolated(hourly, inp.steps) if isolated
                else cl.clear_competitive_coupled(hourly, inp.steps, tau))
    if model == "cournot":
        from gridmarket.plans.cournot import clear_cournot_capacitated
        return (cl.clear_monopoly(hourly, inp.steps) if isolated
                else clear_cournot_capacitated(hourly, inp.steps, tau))
    raise ValueError(f"unknown model {model!r}")


def scenario_objectives(inp: PlanInputs, model: str, tau: float = DEFAULT_TRANSPORT_COST,
                        penalty: float = DEFAULT_SHED_PENALTY) -> DataFrame:
    """Objective per scenario (plan_id, year, isolated) of one model: kind, investment, value."""
    ops = (operating_value(model, True, cleared(inp, model, True, tau, penalty)).withColumn("isolated", F.lit(True))
           .unionByName(operating_value(model, False, cleared(inp, model, False, tau, penalty))
                        .withColumn("isolated", F.lit(False))))
    return objectives_from(inp, model, ops)


def rank_plans(inp: PlanInputs, model: str = "least_cost", k: int = 5) -> DataFrame:
    """Best k plans per system, year and regime by the model's objective; ties by plan_id."""
    obj = scenario_objectives(inp, model)
    order = F.col("objective").asc() if model == "least_cost" else F.col("objective").desc()
    w = Window.partitionBy("system_id", "year", "isolated").orderBy(order, F.col("plan_id"))
    ranked = obj.where(F.col("objective").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("system_id", "year", "isolated", "rank", "plan_id", "kind",
                                                   "investment_cost", "objective")


def replay_plan(inp: PlanInputs, plan_id: int, isolated: bool) -> DataFrame:
    """One plan dispatched against every qualifying weather year, with shedding."""
    scen = inp.scenarios.where(F.col("plan_id") == F.lit(plan_id))
    one = PlanInputs(inp.panel, inp.summary, scen, inp.investment, inp.steps, inp.avail_long)
    if isolated:
        d = cl.dispatch_isolated(one.hourly(True), inp.steps)
        return d.select("year", "zone", "hour_of_year", "load_mwh", "shed_mwh", "price",
                        F.col("operating_cost").alias("zone_cost"))
    d = cl.dispatch_coupled(one.systems(), inp.steps)
    return d.select("year", "zone", "hour_of_year", "load_mwh", "shed_mwh", "price",
                    F.lit(None).cast("double").alias("zone_cost"))


def yearly_operating_cost(inp: PlanInputs, isolated: bool) -> DataFrame:
    """Least-cost operating cost per (plan_id, year) of one regime."""
    if isolated:
        return cl.dispatch_isolated(inp.hourly(True), inp.steps).groupBy("plan_id", "year").agg(
            F.sum("operating_cost").alias("operating_cost"))
    return cl.dispatch_coupled(inp.systems(), inp.steps).groupBy("plan_id", "year").agg(
        F.sum("hour_cost").alias("operating_cost"))


def rank_plans_expected(inp: PlanInputs, isolated: bool = True, k: int = 5) -> DataFrame:
    """Best k plans per system when the weather year is unknown: investment + mean yearly cost."""
    yearly = yearly_operating_cost(inp, isolated)
    per_plan = yearly.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n_years"),
                                             F.avg("operating_cost").alias("mean_operating_cost"))
    systems = inp.scenarios.select("plan_id", "system_id").distinct()
    out = per_plan.join(systems, "plan_id").join(inp.investment.select("plan_id", "investment_cost"), "plan_id")
    out = out.withColumn("expected_cost", F.col("investment_cost") + F.col("mean_operating_cost"))
    w = Window.partitionBy("system_id").orderBy(F.col("expected_cost").asc(), F.col("plan_id"))
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("system_id", "rank", "plan_id", F.col("n_years").cast("long"), "investment_cost",
                         "mean_operating_cost", "expected_cost")


def capacity_value(inp: PlanInputs, tech_params: DataFrame, plan_id: int, isolated: bool = True,
                   rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Expected yearly saving per extra MW of each generation technology in each zone."""
    prices = replay_plan(inp, plan_id, isolated).select("year", "zone", "hour_of_year", "price")
    gen_tech = F.broadcast(tech_params.where(F.col("kind") == "generation").select("technology", "marginal_cost"))
    av = inp.avail_long.select("zone", "year", "hour_of_year", "technology", "availability").join(gen_tech, "technology")
    j = prices.join(av, ["zone", "year", "hour_of_year"])
    saving = F.coalesce(F.col("availability"), F.lit(0.0)) * F.greatest(F.col("price") - F.col("marginal_cost"),
                                                                        F.lit(0.0))
    per_year = j.groupBy("zone", "technology", "year").agg(F.sum(saving).alias("v"))
    per_tech = per_year.groupBy("zone", "technology").agg(F.count(F.lit(1)).alias("n_years"),
                                                         F.avg("v").alias("value_per_mw"))
    ann = F.broadcast(cp.annuity_factors(tech_params, rate).select("technology",
                                                                   F.col("annual_per_mw").alias("annual_cost_per_mw")))
    out = per_tech.join(ann, "technology", "left")
    return out.select("zone", "technology", F.col("n_years").cast("long"), "value_per_mw", "annual_cost_per_mw",
                      (F.col("value_per_mw") - F.col("annual_cost_per_mw")).alias("net_per_mw"))


def trade_benefit(inp: PlanInputs) -> DataFrame:
    """Operating cost saved per plan and year by letting the system's zones trade."""
    iso = cl.dispatch_isolated(inp.hourly(True), inp.steps).groupBy("plan_id", "year").agg(
        F.sum("operating_cost").alias("isolated_cost"), F.sum("shed_mwh").alias("shed_isolated_mwh"))
    cpl = cl.dispatch_coupled(inp.systems(), inp.steps).groupBy("plan_id", "year").agg(
        F.sum("hour_cost").alias("coupled_cost"), F.sum("shed_mwh").alias("shed_coupled_mwh"))
    out = iso.join(cpl, ["plan_id", "year"])
    return out.select("plan_id", "year", "isolated_cost", "coupled_cost",
                      (F.col("isolated_cost") - F.col("coupled_cost")).alias("benefit"),
                      "shed_isolated_mwh", "shed_coupled_mwh")


def market_power_gap(inp: PlanInputs) -> DataFrame:
    """Welfare lost and price markup per plan, year and isolated zone under monopoly."""
    comp = cl.clear_competitive_isolated(inp.hourly(True), inp.steps).select(
        *cl.ZONE_HOUR, "a", "b", *[s.u for s in inp.steps], F.col("welfare").alias("cw"), F.col("price").alias("cp"))
    # The monopoly clears the same rows, so the two results need no join.
    j = cl.clear_monopoly(comp, inp.steps, ["cw", "cp"]).withColumnsRenamed({"welfare": "mw", "price": "mp"}).where(
        F.col("cw").isNotNull() & F.col("mw").isNotNull())
    out = j.groupBy("plan_id", "year", "zone").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("cw").alias("competitive_welfare"),
        F.sum("mw").alias("monopoly_welfare"), F.avg(F.col("mp") - F.col("cp")).alias("mean_markup"))
    return out.select("plan_id", "year", "zone", F.col("n_hours").cast("long"), "competitive_welfare",
                      "monopoly_welfare", (F.col("competitive_welfare") - F.col("monopoly_welfare")).alias("gap"),
                      "mean_markup")


def plan_sensitivity(inp: PlanInputs, tech_params: DataFrame, share: float = 0.1, model: str = "least_cost",
                     rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Change of each scenario's objective when one cost of one technology moves by ``share``.

    A changed marginal cost clears the market anew, once per generation
    technology of the fixed-size parameter table; costs of 0 stay 0 and need no
    clearing. A changed investment cost only moves the plan's own investment.
    """
    base = scenario_objectives(inp, model).select(*SCEN_KEY, "kind", "objective").checkpoint()
    known = {r.technology for r in tech_params.where("kind = 'generation' and marginal_cost is not null").collect()}
    changed = []
    for step in (s for s in inp.steps if s.technology in known):
        objectives = base.select(*SCEN_KEY, "objective")
        if step.cost * share:
            steps = [replace(s, cost=s.cost * (1 + share)) if s == step else s for s in inp.steps]
            objectives = scenario_objectives(replace(inp, steps=steps), model).select(*SCEN_KEY, "objective").checkpoint()
        changed.append(base.join(objectives.withColumnRenamed("objective", "changed_objective"), SCEN_KEY).select(
            *SCEN_KEY, F.lit(step.technology).alias("technology"), F.lit("marginal").alias("cost_kind"), "kind",
            "objective", "changed_objective"))
    paid = cp.investment_cost(inp.summary, tech_params, rate, ["plan_id", "technology"])
    sign = 1.0 if cp.MODEL_KINDS[model] == "cost" else -1.0
    changed.append(base.join(paid, "plan_id").select(
        *SCEN_KEY, "technology", F.lit("investment").alias("cost_kind"), "kind", "objective",
        (F.col("objective") + F.lit(sign * share) * F.col("investment_cost")).alias("changed_objective")))
    return reduce(DataFrame.unionByName, changed).withColumn("change", F.col("changed_objective") - F.col("objective"))
