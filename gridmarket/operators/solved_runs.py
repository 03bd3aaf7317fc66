"""Yearly reports over solved market runs: what firms earn and where demand goes unserved.

Hourly rows shrink to one per run and firm (or zone) before anything is joined
to plans or compared across years, so only small tables cross the cluster twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.operators import capacity_plans as cp
from gridmarket.operators.joins import bounded_broadcast
from gridmarket.operators.panel import LOSS_OF_LOAD
from gridmarket.operators.schedules import DEFAULT_TRANSPORT_COST


def _or_zero(name: str):
    return F.coalesce(F.col(name), F.lit(0.0))


def firm_profit(runs: DataFrame, trade: DataFrame, market: DataFrame, units: DataFrame, summary: DataFrame,
                tech_params: DataFrame, rate: float = cp.DEFAULT_RATE,
                transport_cost: float = DEFAULT_TRANSPORT_COST) -> DataFrame:
    """Yearly sales, revenue, costs and profit of each firm in welfare and Cournot runs.

    A sale without a price earns nothing. A firm that generates from a
    technology of unknown marginal cost has a null generation cost, and one
    whose run has no valid plan a null investment cost; its profit is then null.
    """
    firm_runs = bounded_broadcast(runs.where(F.col("model").isin(*cp.FIRM_MODELS)).select("run_id", "plan_id"))
    firm = ["run_id", "firm"]
    prices = market.select("run_id", F.col("zone").alias("to_zone"), "hour_of_year", "price")
    sales = (trade.join(firm_runs, "run_id").join(prices, ["run_id", "to_zone", "hour_of_year"], "left")
             .groupBy("plan_id", *firm).agg(
                 F.sum(_or_zero("sold_mwh")).alias("sold_mwh"),
                 F.sum(_or_zero("sold_mwh") * _or_zero("price")).alias("revenue"),
                 F.sum(F.when(F.col("from_zone") != F.col("to_zone"), _or_zero("mwh")).otherwise(0.0)).alias("moved")))
    costs = F.broadcast(tech_params.select("technology", "marginal_cost"))
    output = units.where(F.col("mwh").isNotNull()).groupBy(*firm, "technology").agg(F.sum("mwh").alias("mwh"))
    generation = (output.join(costs, "technology", "left").groupBy(*firm).agg(
        F.sum(F.col("mwh") * F.col("marginal_cost")).alias("known_cost"),
        F.bool_or(F.col("marginal_cost").isNull()).alias("unknown")))
    homes = (cp.investment_cost(summary, tech_params, rate, ["plan_id", "zone"])
             .select("plan_id", F.col("zone").alias("firm"), F.col("investment_cost").alias("home_cost")))
    valid = summary.select("plan_id").distinct().withColumn("valid", F.lit(True))
    joined = (sales.join(generation, firm, "left").join(homes, ["plan_id", "firm"], "left")
              .join(valid, "plan_id", "left"))
    return joined.select(
        *firm, "sold_mwh", "revenue",
        F.when(~F.coalesce("unknown", F.lit(False)), _or_zero("known_cost")).alias("generation_cost"),
        (F.lit(transport_cost) * F.col("moved")).alias("transport_cost"),
        F.when(F.col("valid"), _or_zero("home_cost")).alias("investment_cost"),
    ).withColumn("profit", F.col("revenue") - F.col("generation_cost") - F.col("transport_cost")
                 - F.col("investment_cost"))


def supply_adequacy(runs: DataFrame, market: DataFrame, units: DataFrame) -> DataFrame:
    """Unserved demand per plan, regime and zone over the equally likely weather years of stochastic runs.

    Energy from the 'Loss of Load' technology counts as unserved like shed
    energy. Runs of one plan, regime and year are averaged before years are
    compared. ``worst_year`` is the earliest of the years with most unserved energy.
    """
    chosen = bounded_broadcast(runs.where("model = 'stochastic'").select("run_id", "plan_id", "isolated", "year"))
    key = ["run_id", "zone", "hour_of_year"]
    lost = (units.where(F.col("technology") == LOSS_OF_LOAD).join(chosen.select("run_id"), "run_id")
            .groupBy(*key).agg(F.sum("mwh").alias("lost_mwh")))
    unserved = F.col("unserved")
    per_run = (market.join(chosen, "run_id").join(lost, key, "left")
               .withColumn("unserved", _or_zero("shed_mwh") + _or_zero("lost_mwh"))
               .groupBy("plan_id", "isolated", "zone", "year", "run_id").agg(
                   F.count_if(unserved > 0).alias("short_hours"), F.sum(unserved).alias("unserved_mwh"),
                   F.sum("demand_mwh").alias("demand_mwh"), F.max(unserved).alias("peak")))
    per_year = per_run.groupBy("plan_id", "isolated", "zone", "year").agg(
        *[F.avg(c).alias(c) for c in ("short_hours", "unserved_mwh", "demand_mwh")], F.max("peak").alias("peak"))
    return per_year.groupBy("plan_id", "isolated", "zone").agg(
        F.count("*").alias("n_years"), F.avg("short_hours").alias("mean_short_hours"),
        F.avg("unserved_mwh").alias("mean_unserved_mwh"),
        F.try_divide(F.avg("unserved_mwh"), F.avg("demand_mwh")).alias("unserved_share"),
        F.max("peak").alias("peak_unserved_mwh"),
        F.max_by("year", F.struct("unserved_mwh", -F.col("year"))).alias("worst_year"))
