"""What a choice is worth: a storage schedule, trade between zones, or a plan made for other weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.operators.schedules import DEFAULT_SHED_PENALTY
from gridmarket.plans import clearing as cl
from gridmarket.plans.evaluation import PlanInputs, scenario_objectives
from gridmarket.plans.supply import Step, merit_cost, total


def _isolated_cost(steps: list[Step], load: Column, penalty: float) -> Column:
    """Least cost of serving ``load`` in a zone-hour without trade."""
    return merit_cost(steps, load) + F.lit(penalty) * F.greatest(load - total(F.col(s.u) for s in steps), F.lit(0.0))


def scheduled_withdrawal(units: DataFrame, tech_params: DataFrame) -> DataFrame:
    """(run_id, zone, hour_of_year, withdrawal): what scheduled storage takes from the grid less what it delivers.

    Technologies without two positive efficiencies are left out; missing amounts count 0.
    """
    stores = F.broadcast(tech_params.where("kind = 'storage' and efficiency_in > 0 and efficiency_out > 0").select(
        "technology", "efficiency_in", "efficiency_out"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    net = amount("injection_mwh") / F.col("efficiency_in") - amount("extraction_mwh") * F.col("efficiency_out")
    return units.join(stores, "technology").groupBy("run_id", "zone", "hour_of_year").agg(F.sum(net).alias("withdrawal"))


def storage_schedule_value(inp: PlanInputs, runs: DataFrame, units: DataFrame, tech_params: DataFrame,
                           penalty: float = DEFAULT_SHED_PENALTY) -> DataFrame:
    """Yearly dispatch cost of each run and zone with idle storage and with the run's storage schedule.

    Only runs without trade whose plan and year can be cleared take part. The schedule shifts
    each hour's load; both dispatches are costed in one pass over the hours.
    """
    kept = runs.where("isolated and model = 'stochastic'").select("run_id", "plan_id", "year")
    hours = inp.hourly(True).join(F.broadcast(kept), ["plan_id", "year"]).join(
        scheduled_withdrawal(units, tech_params), ["run_id", "zone", "hour_of_year"], "left")
    load, shift = F.col("load_mwh"), F.coalesce("withdrawal", F.lit(0.0))
    sums = hours.groupBy("run_id", "zone").agg(
        F.sum(_isolated_cost(inp.steps, load, penalty)).alias("idle_cost"),
        F.sum(_isolated_cost(inp.steps, F.greatest(load + shift, F.lit(0.0)), penalty)).alias("scheduled_cost"),
        F.sum(F.greatest(-(load + shift), F.lit(0.0))).alias("spilled_mwh"),
        F.count_if(shift > total(F.col(s.u) for s in inp.steps) + 1e-6).alias("infeasible_hours"))
    return sums.select("run_id", "zone", "idle_cost", "scheduled_cost", (F.col("idle_cost") - F.col("scheduled_cost")).alias("saving"),
                       "spilled_mwh", "infeasible_hours")


def trade_winners(inp: PlanInputs) -> DataFrame:
    """Yearly gain of each zone's consumers and producers when the zones of its system may trade.

    System-hours in which a zone has no falling demand curve are left out for all its zones.
    """
    trading = cl.clear_competitive_coupled(inp.systems(), inp.steps, with_inputs=True).where("all_curved")
    # The same rows are cleared without trade, so the two results need no join.
    hours = cl.clear_competitive_isolated(
        trading.withColumnsRenamed({"sales_mwh": "trade_sales", "price": "trade_price"}), inp.steps,
        ["trade_sales", "trade_price"]).withColumnsRenamed({"sales_mwh": "own_sales", "price": "own_price"})
    consumers = lambda q: F.lit(-0.5) * F.col("b") * F.col(q) * F.col(q)
    producers = lambda p: total(F.col(s.u) * F.greatest(F.col(p) - F.lit(s.cost), F.lit(0.0)) for s in inp.steps)
    gains = hours.groupBy("plan_id", "year", "zone").agg(
        F.count("*").alias("n_hours"), F.sum(consumers("trade_sales") - consumers("own_sales")).alias("consumer_gain"),
        F.sum(producers("trade_price") - producers("own_price")).alias("producer_gain"),
        F.avg("own_price").alias("isolated_price"), F.avg("trade_price").alias("coupled_price"))
    return gains.select("plan_id", "year", "zone", "n_hours", "consumer_gain", "producer_gain",
                        (F.col("consumer_gain") + F.col("producer_gain")).alias("total_gain"), "isolated_price", "coupled_price")


def regrets(objectives: DataFrame) -> DataFrame:
    """Cost of each system's chosen plans in every weather year, against the year's best plan.

    ``objectives`` has each valid plan's ``investment_cost``, ``operating_value`` and ``objective``
    per system, regime and year. A plan is chosen for each year, and one for all years by its mean
    cost; ties go to the lower ``plan_id``.
    """
    system = ["system_id", "isolated"]
    cheapest = lambda df, cost, *keys: df.groupBy(*keys).agg(F.min(F.struct(cost, "plan_id")).alias("best"))
    by_year = cheapest(objectives, "objective", *system, "year")
    mean = objectives.groupBy(*system, "plan_id").agg(
        (F.first("investment_cost") + F.avg("operating_value")).alias("expected_cost"))
    chosen = (by_year.select(*system, F.lpad(F.col("year").cast("string"), 4, "0").alias("chosen_for"), "best.plan_id")
              .unionByName(cheapest(mean, "expected_cost", *system).select(*system, F.lit("all").alias("chosen_for"), "best.plan_id")))
    best = by_year.select(*system, "year", F.col("best.objective").alias("best_cost"))
    return (chosen.join(objectives.select(*system, "plan_id", "year", F.col("objective").alias("cost")), [*system, "plan_id"])
            .join(best, [*system, "year"])
            .select(*system, "chosen_for", F.col("year").alias("weather_year"), "plan_id", "cost", "best_cost",
                    (F.col("cost") - F.col("best_cost")).alias("regret")))


def weather_regret(inp: PlanInputs) -> DataFrame:
    """``regrets`` of the least-cost plans; every scenario is cleared once."""
    return regrets(scenario_objectives(inp, "least_cost").checkpoint())
