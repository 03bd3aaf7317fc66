"""Audits of imported schedules against the market model's rules.

Each audit returns ``(keys, lhs, rhs, slack, violated)`` rows for a tolerance,
one per checked schedule row, so a planted fault always shows up as a row with
``violated = true`` rather than as a missing row. Firm rights are evaluated as
rules over (model, regime, firm, zone) with zone-registry lookups, never by
materialising every firm-zone pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.operators.capacity_plans import DEFAULT_LINK_LIMIT, FIRM_MODELS
from gridmarket.operators.joins import bounded_broadcast
from gridmarket.operators.schedules import STORE_KEY, storage_grid_terms, trade_terms

DEFAULT_TOL = 1e-6
HOURS = 8760


def _runs(runs: DataFrame, *cols: str) -> DataFrame:
    return bounded_broadcast(runs.select("run_id", *cols))


def audit_generation(generation: DataFrame, runs: DataFrame, avail_long: DataFrame,
                     summary: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """Generation summed over firms against availability × plan capacity (slack = curtailment)."""
    g = generation.groupBy("run_id", "technology", "zone", "hour_of_year").agg(F.sum("mwh").alias("lhs"))
    av = avail_long.select("zone", "year", "hour_of_year", "technology", "availability")
    cap = summary.where(F.col("capacity_kind") == "generation").select(
        "plan_id", "zone", "technology", F.col("amount").alias("capacity"))
    j = (g.join(_runs(runs, "year", "plan_id"), "run_id", "left")
         .join(av, ["zone", "year", "hour_of_year", "technology"], "left")
         .join(cap, ["plan_id", "zone", "technology"], "left"))
    rhs = F.col("availability") * F.col("capacity")
    return j.select("run_id", "technology", "zone", "hour_of_year", "lhs", rhs.alias("rhs"),
                    (rhs - F.col("lhs")).alias("slack"),
                    F.coalesce(F.col("lhs") > rhs + F.lit(tol), F.lit(True)).alias("violated"))


# Storage quantity checked against each plan capacity kind.
STORAGE_LIMITS = {"injection": ("injection_mwh", "injection"), "extraction": ("extraction_mwh", "extraction"),
                  "level": ("level_mwh", "energy")}


def audit_storage_limits(storage: DataFrame, runs: DataFrame, summary: DataFrame,
                         tol: float = DEFAULT_TOL) -> DataFrame:
    """Injection, extraction and level summed over firms against the plan's storage capacities."""
    s = storage.groupBy("run_id", "technology", "zone", "hour_of_year").agg(
        *[F.sum(col).alias(limit) for limit, (col, _) in STORAGE_LIMITS.items()])
    long = s.unpivot(["run_id", "technology", "zone", "hour_of_year"], list(STORAGE_LIMITS), "limit", "lhs")
    kind_of = F.create_map(*[x for limit, (_, kind) in STORAGE_LIMITS.items() for x in (F.lit(limit), F.lit(kind))])
    long = long.withColumn("capacity_kind", kind_of[F.col("limit")])
    cap = summary.select("plan_id", "zone", "technology", "capacity_kind", F.col("amount").alias("rhs"))
    j = long.join(_runs(runs, "plan_id"), "run_id", "left").join(
        cap, ["plan_id", "zone", "technology", "capacity_kind"], "left")
    return j.select("run_id", "technology", "zone", "hour_of_year", "limit", "lhs", "rhs",
                    (F.col("rhs") - F.col("lhs")).alias("slack"),
                    F.coalesce(F.col("lhs") > F.col("rhs") + F.lit(tol), F.lit(True)).alias("violated"))


def audit_storage_balance(storage: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """Level = previous level + injection - extraction, cyclic over the year, per store.

    The previous hour of hour 1 is the store's last hour; other hours look back
    exactly one hour, so a gap gives a null right-hand side and a violation.
    One window per store-year, bounded by the hours of a year.
    """
    w = Window.partitionBy(*STORE_KEY).orderBy("hour_of_year")
    whole = Window.partitionBy(*STORE_KEY)
    s = storage.select(
        *STORE_KEY, "hour_of_year", "injection_mwh", "extraction_mwh", "level_mwh",
        F.lag("hour_of_year").over(w).alias("p_hour"), F.lag("level_mwh").over(w).alias("p_level"),
        F.max("hour_of_year").over(whole).alias("last_hour"),
        F.max_by("level_mwh", "hour_of_year").over(whole).alias("last_level"))
    h = F.col("hour_of_year")
    prev_level = (F.when(h == 1, F.col("last_level"))
                  .when(F.col("p_hour") == h - 1, F.col("p_level")))
    rhs = prev_level + F.col("injection_mwh") - F.col("extraction_mwh")
    slack = rhs - F.col("level_mwh")
    return s.select(*STORE_KEY, "hour_of_year", F.col("level_mwh").alias("lhs"), rhs.alias("rhs"),
                    slack.alias("slack"), F.coalesce(F.abs(slack) > F.lit(tol), F.lit(True)).alias("violated"))


def zone_balance_terms(generation: DataFrame, storage: DataFrame, flow: DataFrame,
                       tech_params: DataFrame) -> DataFrame:
    """Per (run, zone, hour): Σ generation, delivered, drawn, imports, exports over firms."""
    key = ["run_id", "zone", "hour_of_year"]
    z = F.lit(0.0)
    g = generation.select(*key, F.col("mwh").alias("gen"), z.alias("dlv"), z.alias("drw"),
                          z.alias("imp"), z.alias("exp"))
    st = storage_grid_terms(storage, tech_params).select(
        *key, z.alias("gen"), F.col("delivered_mwh").alias("dlv"), F.col("drawn_mwh").alias("drw"),
        z.alias("imp"), z.alias("exp"))
    tt = trade_terms(flow).select(*key, z.alias("gen"), z.alias("dlv"), z.alias("drw"),
                                  F.col("imports").alias("imp"), F.col("exports").alias("exp"))
    return reduce(DataFrame.unionByName, [g, st, tt]).groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in ["gen", "dlv", "drw", "imp", "exp"]])


def audit_zone_balance(market: DataFrame, terms: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """Supply + storage output + imports + shedding ≥ demand + storage intake + exports."""
    key = ["run_id", "zone", "hour_of_year"]
    j = market.join(terms, key, "left")
    c = {k: F.coalesce(F.col(k), F.lit(0.0)) for k in ["gen", "dlv", "drw", "imp", "exp"]}
    lhs = c["gen"] + c["dlv"] + c["imp"] + F.col("shed_mwh")
    rhs = F.col("demand_mwh") + c["drw"] + c["exp"]
    return j.select(*key, lhs.alias("lhs"), rhs.alias("rhs"), (lhs - rhs).alias("slack"),
                    F.coalesce(lhs < rhs - F.lit(tol), F.lit(True)).alias("violated"))


def audit_firm_balance(positions: DataFrame, runs: DataFrame, market: DataFrame,
                       tol: float = DEFAULT_TOL) -> DataFrame:
    """Per firm and zone-hour of welfare and Cournot runs: the firm's sales implied by its
    balance (generation + storage net + net shipments) must be non-negative, sold only
    where the firm may sell, and the firms' sales must add up to the zone's demand.

    One row per firm position: sales_mwh, zone_sales_mwh (sum over firms),
    demand_mwh, and the flags.
    """
    r = _runs(runs, "model", "isolated").where(F.col("model").isin(*FIRM_MODELS))
    p = positions.join(r, "run_id")
    zone_total = p.groupBy("run_id", "zone", "hour_of_year").agg(F.sum("position_mwh").alias("zone_sales_mwh"))
    j = p.join(zone_total, ["run_id", "zone", "hour_of_year"]).join(
        market.select("run_id", "zone", "hour_of_year", "demand_mwh"), ["run_id", "zone", "hour_of_year"], "left")
    may_sell = ~(F.col("isolated") & (F.col("model") == "cournot")) | (F.col("firm") == F.col("zone"))
    negative = F.col("position_mwh") < -F.lit(tol)
    not_allowed = ~may_sell & (F.abs(F.col("position_mwh")) > F.lit(tol))
    unbalanced = F.coalesce(F.abs(F.col("zone_sales_mwh") - F.col("demand_mwh")) > F.lit(tol), F.lit(True))
    return j.select("run_id", "firm", "zone", "hour_of_year", "generation_mwh", "storage_net_mwh",
                    "net_shipment_mwh", F.col("position_mwh").alias("sales_mwh"), "zone_sales_mwh",
                    "demand_mwh", negative.alias("negative_sales"), not_allowed.alias("not_allowed"),
                    unbalanced.alias("unbalanced"), (negative | not_allowed | unbalanced).alias("violated"))


def audit_flows(flow: DataFrame, runs: DataFrame, zone_registry: DataFrame,
                limit: float = DEFAULT_LINK_LIMIT, tol: float = DEFAULT_TOL) -> DataFrame:
    """No flow to self, none when isolated or across systems, at most the limit otherwise."""
    reg = bounded_broadcast(zone_registry.select("zone", "system_id"))
    j = (flow.join(_runs(runs, "isolated", "system_id"), "run_id", "left")
         .join(reg.select(F.col("zone").alias("from_zone"), F.col("system_id").alias("from_sys")), "from_zone", "left")
         .join(reg.select(F.col("zone").alias("to_zone"), F.col("system_id").alias("to_sys")), "to_zone", "left"))
    in_system = F.coalesce((F.col("from_sys") == F.col("system_id")) & (F.col("to_sys") == F.col("system_id")),
                           F.lit(False))
    rhs = F.when((F.col("from_zone") == F.col("to_zone")) | F.coalesce(F.col("isolated"), F.lit(True)) | ~in_system,
                 F.lit(0.0)).otherwise(F.lit(float(limit)))
    return j.select("run_id", "firm", "from_zone", "to_zone", "hour_of_year", F.col("mwh").alias("lhs"),
                    rhs.alias("rhs"), (rhs - F.col("mwh")).alias("slack"),
                    (F.col("mwh") > rhs + F.lit(tol)).alias("violated"))


def audit_bounds(generation: DataFrame, storage: DataFrame, flow: DataFrame, market: DataFrame,
                 plan_capacity: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """Negative quantities per run (or plan), table and column: count and minimum."""
    def neg(df: DataFrame, table: str, id_col: str, cols: list[str]) -> DataFrame:
        long = df.select(F.col(id_col).alias("run_id"), *cols).unpivot(["run_id"], cols, "column", "v")
        return long.where(F.col("v") < -F.lit(tol)).select("run_id", F.lit(table).alias("table"), "column", "v")
    parts = [neg(generation, "sched_generation", "run_id", ["mwh"]),
             neg(storage, "sched_storage", "run_id", ["injection_mwh", "extraction_mwh", "level_mwh"]),
             neg(flow, "sched_flow", "run_id", ["mwh"]),
             neg(market, "sched_market", "run_id", ["demand_mwh", "shed_mwh"]),
             neg(plan_capacity.distinct(), "plan_capacity", "plan_id", ["amount"])]
    return reduce(DataFrame.unionByName, parts).groupBy("run_id", "table", "column").agg(
        F.count(F.lit(1)).alias("n_negative"), F.min("v").alias("min_value"))


def _rights_rule(activity: str) -> F.Column:
    """Whether (model, isolated, firm, zone) may do ``activity``; firm_sys is the firm's
    system when the firm is a zone. Zone membership of the run's system is checked apart."""
    model, firm, zone = F.col("model"), F.col("firm"), F.col("zone")
    system_firm = firm == "system"
    firm_in_system = F.coalesce(F.col("firm_sys") == F.col("system_id"), F.lit(False))
    home = firm == zone
    if activity == "generate":
        firm_rule = home
    elif activity in ("store", "ship"):
        firm_rule = F.when(model == "welfare", home).otherwise(firm_in_system)
    else:
        firm_rule = F.when(model == "welfare", firm_in_system).otherwise(
            firm_in_system & (~F.col("isolated") | home))
    return F.when(model.isin(*FIRM_MODELS), firm_rule & firm_in_system).otherwise(system_firm)


def audit_ownership(generation: DataFrame, storage: DataFrame, flow: DataFrame, runs: DataFrame,
                    zone_registry: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """Activity a firm is not allowed in a zone under the run's model and regime."""
    g = generation.select("run_id", "firm", "zone", F.lit("sched_generation").alias("table"),
                          F.lit("generate").alias("activity"), F.abs("mwh").alias("abs_mwh"),
                          (F.abs("mwh") > tol).alias("active"))
    s_abs = F.abs("injection_mwh") + F.abs("extraction_mwh") + F.abs("level_mwh")
    s = storage.select("run_id", "firm", "zone", F.lit("sched_storage").alias("table"),
                       F.lit("store").alias("activity"), s_abs.alias("abs_mwh"),
                       ((F.abs("injection_mwh") > tol) | (F.abs("extraction_mwh") > tol)
                        | (F.abs("level_mwh") > tol)).alias("active"))
    f = flow.select("run_id", "firm", F.col("from_zone").alias("zone"), F.lit("sched_flow").alias("table"),
                    F.lit("ship").alias("activity"), F.abs("mwh").alias("abs_mwh"), (F.abs("mwh") > tol).alias("active"))
    rows = reduce(DataFrame.unionByName, [g, s, f]).where("active")
    reg = bounded_broadcast(zone_registry.select("zone", "system_id"))
    j = (rows.join(_runs(runs, "model", "isolated", "system_id"), "run_id", "left")
         .join(reg.select("zone", F.col("system_id").alias("zone_sys")), "zone", "left")
         .join(reg.select(F.col("zone").alias("firm"), F.col("system_id").alias("firm_sys")), "firm", "left"))
    zone_ok = F.coalesce(F.col("zone_sys") == F.col("system_id"), F.lit(False))
    allowed = F.when(F.col("activity") == "generate", _rights_rule("generate")) \
        .when(F.col("activity") == "store", _rights_rule("store")).otherwise(_rights_rule("ship"))
    outside = j.where(~F.coalesce(zone_ok & allowed, F.lit(False)))
    return outside.groupBy("run_id", "table", "firm", "zone").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("abs_mwh").alias("abs_mwh"))


def plan_conflicts(plan_capacity: DataFrame) -> DataFrame:
    """Per plan: keys with more than one distinct amount (null counts as a value)."""
    k = plan_capacity.groupBy("plan_id", "zone", "technology", "capacity_kind").agg(
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("n"))
    return k.groupBy("plan_id").agg(F.count_if(F.col("n") >= 2).alias("n_conflicts"))


def audit_shared_plan(runs: DataFrame, plan_capacity: DataFrame) -> DataFrame:
    """Stochastic runs of one plan and regime: one plan, one system, distinct weather years."""
    st = runs.where(F.col("model") == "stochastic")
    g = st.groupBy("plan_id", "isolated").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_distinct("year").alias("n_years"),
        F.count_distinct("system_id").alias("n_systems"), F.min("system_id").alias("run_system"))
    ps = plan_capacity.groupBy("plan_id").agg(F.count_distinct("system_id").alias("plan_systems"),
                                              F.min("system_id").alias("plan_system"))
    j = g.join(ps, "plan_id", "left").join(plan_conflicts(plan_capacity), "plan_id", "left")
    ps_n = F.coalesce(F.col("plan_systems"), F.lit(0)).cast("long")
    nc = F.coalesce(F.col("n_conflicts"), F.lit(0)).cast("long")
    ok = ((F.col("n_runs") == F.col("n_years")) & (F.col("n_systems") == 1) & (ps_n == 1)
          & F.coalesce(F.col("run_system") == F.col("plan_system"), F.lit(False)) & (nc == 0))
    return j.select("plan_id", "isolated", F.col("n_runs").cast("long"), F.col("n_years").cast("long"),
                    F.col("n_systems").cast("long"), ps_n.alias("plan_systems"), nc.alias("n_conflicts"),
                    ok.alias("ok"))


def curtailment_summary(gen_audit: DataFrame) -> DataFrame:
    """Curtailed renewable energy and its share of available energy per run, zone, technology."""
    ren = gen_audit.where(F.col("technology").isin("Wind offshore", "Wind onshore", "Photovoltaics")
                          & F.col("rhs").isNotNull())
    out = ren.groupBy("run_id", "zone", "technology").agg(
        F.sum("rhs").alias("available_mwh"), F.sum("lhs").alias("generated_mwh"),
        F.sum(F.greatest(F.col("slack"), F.lit(0.0))).alias("curtailed_mwh"),
        F.count_if("violated").alias("violated_hours"))
    return out.select("run_id", "zone", "technology", "available_mwh", "generated_mwh", "curtailed_mwh",
                      F.try_divide(F.col("curtailed_mwh"), F.col("available_mwh")).alias("curtailed_share"),
                      F.col("violated_hours").cast("long"))


def check_results(runs: DataFrame, generation: DataFrame, storage: DataFrame, flow: DataFrame,
                  market: DataFrame, zone_registry: DataFrame, tech_params: DataFrame,
                  hours: int = HOURS) -> DataFrame:
    """Completeness of each run's result tables: expected, missing and extra keys.

    Expected counts are computed arithmetically from the number of zones and
    technologies (never by generating the expected keys); present rows are
    classified as expected or extra by lookups against the registry.
    """
    reg = bounded_broadcast(zone_registry.select("zone", "system_id"))
    n_zones = zone_registry.groupBy("system_id").agg(F.count(F.lit(1)).alias("nz"))
    kinds = [row["kind"] for row in tech_params.select("kind").collect()]  # fixed-size table
    ng, ns = kinds.count("generation"), kinds.count("storage")
    r = runs.select("run_id", "model", "system_id").join(n_zones, "system_id", "left")
    nz = F.coalesce(F.col("nz"), F.lit(0)).cast("long")
    expected = r.select("run_id", F.explode(F.array(
        F.struct(F.lit("market").alias("table"), (nz * hours).alias("n_expected")),
        F.struct(F.lit("generation").alias("table"), (nz * ng * hours).alias("n_expected")),
        F.struct(F.lit("storage").alias("table"), (nz * ns * hours).alias("n_expected")),
        F.struct(F.lit("flow").alias("table"), (nz * (nz - 1) * hours).alias("n_expected")),
    )).alias("e")).select("run_id", "e.table", F.col("e.n_expected").cast("long").alias("n_expected"))
    tp = F.broadcast(tech_params.select("technology", "kind"))
    rr = _runs(runs, "model", "system_id")
    hour_ok = (F.col("hour_of_year") >= 1) & (F.col("hour_of_year") <= hours)
    firm_models = F.col("model").isin(*FIRM_MODELS)

    def zone_ok(col: str, sys_alias: str) -> F.Column:
        return F.coalesce(F.col(sys_alias) == F.col("system_id"), F.lit(False))

    def classify(df: DataFrame, table: str, kind: str | None) -> DataFrame:
        j = df.join(rr, "run_id", "left").join(reg.select("zone", F.col("system_id").alias("zs")), "zone", "left")
        ok = zone_ok("zone", "zs") & hour_ok
        if kind is not None:
            j = j.join(tp, "technology", "left")
            firm_ok = F.when(firm_models, F.col("firm") == F.col("zone")).otherwise(F.col("firm") == "system")
            ok = ok & F.coalesce(F.col("kind") == kind, F.lit(False)) & firm_ok
        ok = F.coalesce(ok & F.col("model").isNotNull(), F.lit(False))
        return j.groupBy("run_id").agg(F.count_if(ok).alias("n_ok"), F.count_if(~ok).alias("n_extra")) \
            .select("run_id", F.lit(table).alias("table"), "n_ok", "n_extra")

    m = classify(market, "market", None)
    g = classify(generation, "generation", "generation")
    s = classify(storage, "storage", "storage")
    fj = (flow.join(rr, "run_id", "left")
          .join(reg.select(F.col("zone").alias("from_zone"), F.col("system_id").alias("fs")), "from_zone", "left")
          .join(reg.select(F.col("zone").alias("to_zone"), F.col("system_id").alias("ts")), "to_zone", "left"))
    key_ok = F.coalesce(zone_ok("from_zone", "fs") & zone_ok("to_zone", "ts")
                        & (F.col("from_zone") != F.col("to_zone")) & hour_ok & F.col("model").isNotNull(),
                        F.lit(False))
    firm_ok = F.when(firm_models, F.col("firm") == F.col("from_zone")).otherwise(F.col("firm") == "system")
    row_ok = key_ok & F.coalesce(firm_ok, F.lit(False))
    f_extra = fj.groupBy("run_id").agg(F.count_if(~row_ok).alias("n_extra"))
    f_keys = (fj.where(key_ok).select("run_id", "from_zone", "to_zone", "hour_of_year").distinct()
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_ok")))
    f = f_keys.join(f_extra, "run_id", "full").select(
        "run_id", F.lit("flow").alias("table"), F.coalesce(F.col("n_ok"), F.lit(0)).alias("n_ok"),
        F.coalesce(F.col("n_extra"), F.lit(0)).alias("n_extra"))
    present = reduce(DataFrame.unionByName, [m, g, s, f])
    out = expected.join(present, ["run_id", "table"], "full")
    n_exp = F.coalesce(F.col("n_expected"), F.lit(0)).cast("long")
    return out.select("run_id", "table", n_exp.alias("n_expected"),
                      F.greatest(n_exp - F.coalesce(F.col("n_ok"), F.lit(0)), F.lit(0)).cast("long").alias("n_missing"),
                      F.coalesce(F.col("n_extra"), F.lit(0)).cast("long").alias("n_extra"))
