"""Technology parameters, candidate capacity plans and the scenario space.

Plans arrive as long rows ``(plan_id, system_id, zone, technology,
capacity_kind, amount)``. They are validated first; only valid plans enter the
capacity summary, investment cost and scenario grid. Technology parameters are
a fixed-size table (one row per technology), so it is the one table broadcast
without a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.formulas import annuity
from gridmarket.operators.joins import bounded_broadcast

# Capacity kinds of storage technologies; generation technologies have 'generation'.
STORAGE_KINDS = ["energy", "injection", "extraction"]
# Market models and the objective kind each one optimises.
MODEL_KINDS = {"least_cost": "cost", "welfare": "welfare", "cournot": "potential", "stochastic": "cost"}
FIRM_MODELS = ("welfare", "cournot")
ACTIVITIES = ["generate", "store", "ship", "sell"]
DEFAULT_LINK_LIMIT = 100_000.0
DEFAULT_RATE = 0.05


def annuity_factors(tech_params: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Annuity factor and annualised cost per unit of each capacity kind per technology."""
    a = annuity(rate, F.col("lifetime_years"))
    return tech_params.select(
        "technology", "kind", "lifetime_years", a.alias("annuity"),
        (a * F.col("invest_per_mw")).alias("annual_per_mw"),
        (a * F.col("invest_per_mwh")).alias("annual_per_mwh"),
        (a * F.col("invest_per_mw_in")).alias("annual_per_mw_in"),
        (a * F.col("invest_per_mw_out")).alias("annual_per_mw_out"))


def fitting_kinds(tech_params: DataFrame) -> DataFrame:
    """(technology, capacity_kind) pairs that fit: generation kinds and the three storage kinds."""
    kinds = F.when(F.col("kind") == "generation", F.array(F.lit("generation"))).when(
        F.col("kind") == "storage", F.array(*[F.lit(k) for k in STORAGE_KINDS]))
    return tech_params.select("technology", "kind", F.explode(kinds).alias("capacity_kind"))


def fitting_pairs(tech_params: DataFrame) -> list[tuple[str, str]]:
    """(capacity_kind, technology) pairs, collected: the parameter table has fixed size."""
    rows = fitting_kinds(tech_params).orderBy("technology", "capacity_kind").collect()
    return [(r["capacity_kind"], r["technology"]) for r in rows]


def validate_plans(plan_capacity: DataFrame, zone_registry: DataFrame, tech_params: DataFrame) -> DataFrame:
    """One row per plan with counts of each defect and the ``valid`` flag."""
    key = ["plan_id", "zone", "technology", "capacity_kind"]
    base = plan_capacity.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("amount").isNull()).alias("n_null"),
        F.count_if(F.col("amount") < 0).alias("n_negative"),
        F.count_distinct("system_id").alias("n_systems"),
        F.min("system_id").alias("system_id"))
    dups = (plan_capacity.groupBy(*plan_capacity.columns).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("plan_id").agg(F.sum(F.col("n") - 1).alias("n_duplicates")))
    conflicts = (plan_capacity.groupBy(*key).agg(
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("n_values"))
        .groupBy("plan_id").agg(F.count_if(F.col("n_values") >= 2).alias("n_conflicts")))
    reg = bounded_broadcast(zone_registry.select("zone", F.col("system_id").alias("zone_system")))
    foreign = (plan_capacity.select("plan_id", "zone", "system_id").distinct()
               .join(reg, "zone", "left")
               .where(F.col("zone_system").isNull() | (F.col("zone_system") != F.col("system_id")))
               .groupBy("plan_id").agg(F.count_distinct("zone").alias("n_foreign_zone")))
    fits = F.broadcast(fitting_kinds(tech_params).select("technology", "capacity_kind",
                                                         F.lit(True).alias("fits")))
    bad = (plan_capacity.join(fits, ["technology", "capacity_kind"], "left")
           .groupBy("plan_id").agg(F.count_if(F.col("fits").isNull()).alias("n_bad_technology")))
    out = (base.join(dups, "plan_id", "left").join(conflicts, "plan_id", "left")
           .join(foreign, "plan_id", "left").join(bad, "plan_id", "left"))
    counts = ["n_rows", "n_duplicates", "n_null", "n_negative", "n_conflicts", "n_foreign_zone",
              "n_bad_technology", "n_systems"]
    out = out.select("plan_id", "system_id",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    valid = ((F.col("n_null") == 0) & (F.col("n_negative") == 0) & (F.col("n_conflicts") == 0)
             & (F.col("n_foreign_zone") == 0) & (F.col("n_bad_technology") == 0) & (F.col("n_systems") == 1))
    return out.withColumn("valid", valid)


def valid_plans(plan_capacity: DataFrame, zone_registry: DataFrame, tech_params: DataFrame) -> DataFrame:
    """``(plan_id, system_id)`` of plans that pass ``validate_plans``."""
    return (validate_plans(plan_capacity, zone_registry, tech_params)
            .where("valid").select("plan_id", "system_id"))


def capacity_summary(plan_capacity: DataFrame, zone_registry: DataFrame, tech_params: DataFrame,
                     plans: DataFrame | None = None) -> DataFrame:
    """Capacity of each valid plan per zone of its system and fitting (kind, technology), 0 filled."""
    plans = plans if plans is not None else valid_plans(plan_capacity, zone_registry, tech_params)
    zones = plans.join(bounded_broadcast(zone_registry.select("zone", "system_id")), "system_id")
    pairs = [F.struct(F.lit(k).alias("capacity_kind"), F.lit(t).alias("technology"))
             for k, t in fitting_pairs(tech_params)]
    grid = zones.select("*", F.explode(F.array(*pairs)).alias("p")).select(
        "plan_id", "system_id", "zone", "p.capacity_kind", "p.technology")
    entries = plan_capacity.select("plan_id", "zone", "technology", "capacity_kind", "amount").distinct()
    return grid.join(entries, ["plan_id", "zone", "technology", "capacity_kind"], "left").select(
        "plan_id", "zone", "capacity_kind", "technology",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"))


def unused_storage(summary: DataFrame) -> DataFrame:
    """Per valid plan, zone and storage kind: largest capacity over storage technologies."""
    storage = summary.where(F.col("capacity_kind").isin(STORAGE_KINDS))
    return storage.groupBy("plan_id", "zone", "capacity_kind").agg(
        F.coalesce(F.max("amount"), F.lit(0.0)).alias("max_amount")
    ).withColumn("unused", F.col("max_amount") == 0)


def investment_cost(summary: DataFrame, tech_params: DataFrame, rate: float = DEFAULT_RATE,
                    by: Sequence[str] = ("plan_id",)) -> DataFrame:
    """Annualised investment cost per valid plan (or finer, by ``by``), by capacity kind and in total."""
    unit = F.broadcast(annuity_factors(tech_params, rate))
    priced = summary.join(unit, "technology", "left")
    kind = F.col("capacity_kind")
    cost = (F.when(kind == "generation", F.col("annual_per_mw"))
            .when(kind == "energy", F.col("annual_per_mwh"))
            .when(kind == "injection", F.col("annual_per_mw_in"))
            .when(kind == "extraction", F.col("annual_per_mw_out"))) * F.col("amount")
    parts = {"generation": "generation_cost", "energy": "energy_cost",
             "injection": "injection_cost", "extraction": "extraction_cost"}
    out = priced.groupBy(*by).agg(
        *[F.coalesce(F.sum(F.when(kind == k, cost)), F.lit(0.0)).alias(v) for k, v in parts.items()])
    return out.withColumn("investment_cost", sum((F.col(v) for v in parts.values()), F.lit(0.0)))


def complete_system_years(panel: DataFrame, zone_registry: DataFrame,
                          hours: int = 8760) -> DataFrame:
    """``(system_id, year)`` where every zone of the system has all hours in the panel."""
    zy = panel.groupBy("zone", "year").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == hours)
    reg = bounded_broadcast(zone_registry.select("zone", "system_id"))
    sizes = zone_registry.groupBy("system_id").agg(F.count(F.lit(1)).alias("n_zones"))
    have = zy.join(reg, "zone").groupBy("system_id", "year").agg(F.count(F.lit(1)).alias("n_complete"))
    return have.join(sizes, "system_id").where(F.col("n_complete") == F.col("n_zones")).select(
        "system_id", "year")


def scenario_grid(plans: DataFrame, system_years: DataFrame) -> DataFrame:
    """Each valid plan with each qualifying weather year and both trade regimes."""
    regimes = F.explode(F.array(F.lit(True), F.lit(False))).alias("isolated")
    return plans.join(system_years, "system_id").select("plan_id", "year", regimes, "system_id")


def zone_links(zone_registry: DataFrame, limit: float = DEFAULT_LINK_LIMIT) -> DataFrame:
    """Directed links between distinct zones of each system, per trade regime."""
    a = zone_registry.select(F.col("zone").alias("from_zone"), "system_id")
    b = zone_registry.select(F.col("zone").alias("to_zone"), "system_id")
    pairs = a.join(b, "system_id").where(F.col("from_zone") != F.col("to_zone"))
    return pairs.select("from_zone", "to_zone", F.explode(F.array(F.lit(True), F.lit(False))).alias("isolated"),
                        "system_id").withColumn(
        "limit_mwh", F.when(F.col("isolated"), F.lit(0.0)).otherwise(F.lit(float(limit))))


def firm_rights(zone_registry: DataFrame) -> DataFrame:
    """Allowed (system, model, regime, firm, activity, zone) rows.

    least_cost and stochastic: one firm 'system', everything everywhere.
    welfare: generate, store and ship at home; sell everywhere.
    cournot: generate at home; store and ship everywhere; sell everywhere when
    trading, only at home when isolated.
    """
    reg = zone_registry.select("zone", "system_id")
    regimes = F.explode(F.array(F.lit(True), F.lit(False))).alias("isolated")
    system_firm = (reg.select("system_id", "zone",
                              F.explode(F.array(F.lit("least_cost"), F.lit("stochastic"))).alias("model"))
                   .select("*", regimes)
                   .select("system_id", "model", "isolated", F.lit("system").alias("firm"),
                           F.explode(F.array(*[F.lit(a) for a in ACTIVITIES])).alias("activity"), "zone"))
    firms = reg.select("system_id", F.col("zone").alias("firm"))
    pairs = firms.join(reg, "system_id")  # firm x zone within each system
    home = F.col("firm") == F.col("zone")
    models = pairs.select("*", F.explode(F.array(*[F.lit(m) for m in FIRM_MODELS])).alias("model")) \
        .select("*", regimes) \
        .select("*", F.explode(F.array(*[F.lit(a) for a in ACTIVITIES])).alias("activity"))
    welfare_ok = F.when(F.col("activity") == "sell", F.lit(True)).otherwise(home)
    cournot_ok = (F.when(F.col("activity") == "generate", home)
                  .when(F.col("activity") == "sell", ~F.col("isolated") | home)
                  .otherwise(F.lit(True)))
    allowed = F.when(F.col("model") == "welfare", welfare_ok).otherwise(cournot_ok)
    firm_rows = models.where(allowed).select("system_id", "model", "isolated", "firm", "activity", "zone")
    return system_firm.unionByName(firm_rows)
