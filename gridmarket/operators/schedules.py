"""Reports over imported hourly schedules of solved market runs.

Schedules are long tables keyed by run, firm, technology or zone pair, zone and
hour. Every report here aggregates with ``groupBy`` on its output grain, so
Spark combines map-side before the shuffle; dimension tables (runs, technology
parameters) are joined with a checked broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.operators.joins import bounded_broadcast

DEFAULT_TRANSPORT_COST = 1.0
DEFAULT_SHED_PENALTY = 1_000_000.0
HOUR_KEY = ["run_id", "zone", "hour_of_year"]


def sum_over_firms(generation: DataFrame, storage: DataFrame) -> DataFrame:
    """Generation and storage quantities with the firm axis summed away."""
    g = generation.select("run_id", F.lit("generation").alias("quantity"), "technology", "zone",
                          "hour_of_year", "mwh")
    s = storage.select("run_id", "technology", "zone", "hour_of_year",
                       F.col("injection_mwh").alias("injection"), F.col("extraction_mwh").alias("extraction"),
                       F.col("level_mwh").alias("level")).unpivot(
        ["run_id", "technology", "zone", "hour_of_year"], ["injection", "extraction", "level"], "quantity", "mwh")
    return g.unionByName(s).groupBy("run_id", "quantity", "technology", "zone", "hour_of_year").agg(
        F.sum("mwh").alias("mwh"))


def trade_terms(flow: DataFrame) -> DataFrame:
    """Each cross-zone flow at both ends: (run_id, zone, hour_of_year, imports, exports)."""
    cross = flow.where(F.col("from_zone") != F.col("to_zone"))
    ends = F.explode(F.array(
        F.struct(F.col("to_zone").alias("zone"), F.col("mwh").alias("imports"), F.lit(0.0).alias("exports")),
        F.struct(F.col("from_zone").alias("zone"), F.lit(0.0).alias("imports"), F.col("mwh").alias("exports")),
    )).alias("e")
    return cross.select("run_id", "hour_of_year", ends).select("run_id", "e.zone", "hour_of_year",
                                                                "e.imports", "e.exports")


def zone_trade(flow: DataFrame, market: DataFrame) -> DataFrame:
    """Gross imports and exports per run, zone and hour of the market table."""
    totals = trade_terms(flow).groupBy(*HOUR_KEY).agg(F.sum("imports").alias("imports_mwh"),
                                                      F.sum("exports").alias("exports_mwh"))
    out = market.select(*HOUR_KEY).join(totals, HOUR_KEY, "left")
    imp = F.coalesce(F.col("imports_mwh"), F.lit(0.0))
    exp = F.coalesce(F.col("exports_mwh"), F.lit(0.0))
    return out.select(*HOUR_KEY, imp.alias("imports_mwh"), exp.alias("exports_mwh"),
                      (imp - exp).alias("net_import_mwh"))


def storage_grid_terms(storage: DataFrame, tech_params: DataFrame) -> DataFrame:
    """Storage flows seen from the grid: delivered = extraction × efficiency_out,
    drawn = injection / efficiency_in, per storage row."""
    eff = F.broadcast(tech_params.select("technology", "efficiency_in", "efficiency_out"))
    return storage.join(eff, "technology", "left").select(
        "run_id", "firm", "technology", "zone", "hour_of_year",
        (F.col("extraction_mwh") * F.col("efficiency_out")).alias("delivered_mwh"),
        F.try_divide(F.col("injection_mwh"), F.col("efficiency_in")).alias("drawn_mwh"))


def market_price(market: DataFrame, runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Price on the zone-hour's demand curve at the sold quantity, beside the reported one."""
    r = bounded_broadcast(runs.select("run_id", "year"))
    curves = panel.select("zone", "year", "hour_of_year", "demand_intercept", "demand_slope")
    m = market.join(r, "run_id", "left").join(curves, ["zone", "year", "hour_of_year"], "left")
    curve = F.col("demand_intercept") + F.col("demand_slope") * F.col("demand_mwh")
    return m.select(*HOUR_KEY, "demand_mwh", curve.alias("curve_price"),
                    F.col("price").alias("reported_price"), (F.col("price") - curve).alias("price_gap"))


def operating_cost(runs: DataFrame, generation: DataFrame, flow: DataFrame, market: DataFrame,
                   tech_params: DataFrame, transport_cost: float = DEFAULT_TRANSPORT_COST,
                   shed_penalty: float = DEFAULT_SHED_PENALTY) -> DataFrame:
    """Operating cost per run: generation, transport and load-shedding components."""
    cost = F.broadcast(tech_params.select("technology", "marginal_cost"))
    g = generation.join(cost, "technology", "left").groupBy("run_id").agg(
        F.sum(F.col("marginal_cost") * F.col("mwh")).alias("g"),
        F.count_if(F.col("marginal_cost").isNull()).alias("n_unpriced"))
    t = flow.where(F.col("from_zone") != F.col("to_zone")).groupBy("run_id").agg(F.sum("mwh").alias("t"))
    s = market.groupBy("run_id").agg(F.sum("shed_mwh").alias("s"))
    out = runs.select("run_id").join(g, "run_id", "left").join(t, "run_id", "left").join(s, "run_id", "left")
    gen_cost = F.when(F.coalesce(F.col("n_unpriced"), F.lit(0)) > 0, F.lit(None).cast("double")) \
        .otherwise(F.coalesce(F.col("g"), F.lit(0.0)))
    trans = F.lit(transport_cost) * F.coalesce(F.col("t"), F.lit(0.0))
    shed = F.lit(shed_penalty) * F.coalesce(F.col("s"), F.lit(0.0))
    return out.select("run_id", gen_cost.alias("generation_cost"), trans.alias("transport_cost"),
                      shed.alias("shedding_cost"), (gen_cost + trans + shed).alias("operating_cost"))


def system_cost(runs: DataFrame, op_cost: DataFrame, inv_cost: DataFrame) -> DataFrame:
    """Least-cost objective per run: its plan's annualised investment plus operating cost."""
    inv = inv_cost.select("plan_id", "investment_cost")
    out = runs.select("run_id", "plan_id").join(inv, "plan_id", "left").join(
        op_cost.select("run_id", "operating_cost"), "run_id", "left")
    return out.select("run_id", F.lit("cost").alias("kind"), "investment_cost", "operating_cost",
                      (F.col("investment_cost") + F.col("operating_cost")).alias("value"))


def gross_value(market: DataFrame, runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Σ (a·Q + ½·b·Q²) per run over its zone-hours; null if any zone-hour lacks a curve."""
    r = bounded_broadcast(runs.select("run_id", "year"))
    curves = panel.select("zone", "year", "hour_of_year", "demand_intercept", "demand_slope")
    m = market.join(r, "run_id").join(curves, ["zone", "year", "hour_of_year"], "left")
    q = F.col("demand_mwh")
    v = F.col("demand_intercept") * q + F.lit(0.5) * F.col("demand_slope") * q * q
    agg = m.groupBy("run_id").agg(F.sum(v).alias("gv"), F.count_if(v.isNull()).alias("n_missing"))
    return agg.select("run_id", F.when(F.col("n_missing") == 0, F.col("gv")).alias("gross_value"))


def welfare(runs: DataFrame, gross: DataFrame, sys_cost: DataFrame) -> DataFrame:
    """Social welfare per run: gross consumer value minus system cost."""
    out = runs.select("run_id").join(gross, "run_id", "left").join(
        sys_cost.select("run_id", F.col("value").alias("system_cost")), "run_id", "left")
    return out.select("run_id", F.lit("welfare").alias("kind"), "gross_value", "system_cost",
                      (F.col("gross_value") - F.col("system_cost")).alias("value"))


def firm_positions(generation: DataFrame, storage: DataFrame, flow: DataFrame,
                   tech_params: DataFrame) -> DataFrame:
    """What each firm brings to each zone-hour: generation + delivered - drawn + net shipments.

    In a Cournot run this is the firm's sales in the zone (its balance holds
    with equality). Columns: run_id, firm, zone, hour_of_year, generation_mwh,
    storage_net_mwh, net_shipment_mwh, position_mwh.
    """
    key = ["run_id", "firm", "zone", "hour_of_year"]
    g = generation.select(*key, F.col("mwh").alias("g"), F.lit(0.0).alias("s"), F.lit(0.0).alias("f"))
    st = storage_grid_terms(storage, tech_params).select(
        *key, F.lit(0.0).alias("g"), (F.col("delivered_mwh") - F.col("drawn_mwh")).alias("s"), F.lit(0.0).alias("f"))
    cross = flow.where(F.col("from_zone") != F.col("to_zone"))
    ends = F.explode(F.array(F.struct(F.col("to_zone").alias("zone"), F.col("mwh").alias("f")),
                             F.struct(F.col("from_zone").alias("zone"), (-F.col("mwh")).alias("f")))).alias("e")
    fl = cross.select("run_id", "firm", "hour_of_year", ends).select(
        "run_id", "firm", "e.zone", "hour_of_year", F.lit(0.0).alias("g"), F.lit(0.0).alias("s"), "e.f")
    terms = g.unionByName(st).unionByName(fl)
    agg = terms.groupBy(*key).agg(F.sum("g").alias("generation_mwh"), F.sum("s").alias("storage_net_mwh"),
                                  F.sum("f").alias("net_shipment_mwh"))
    return agg.withColumn("position_mwh",
                          F.col("generation_mwh") + F.col("storage_net_mwh") + F.col("net_shipment_mwh"))


def cournot_potential(runs: DataFrame, welfare_df: DataFrame, positions: DataFrame,
                      market: DataFrame, panel: DataFrame) -> DataFrame:
    """Cournot potential per run: welfare + Σ ½·b·q² over each firm's zone-hour sales q.

    Firm sales come from the firm balance (``firm_positions``); runs without
    firms count the whole zone demand as one seller's sales.
    """
    r = bounded_broadcast(runs.select("run_id", "year", "model"))
    curves = panel.select("zone", "year", "hour_of_year", "demand_slope")
    firm_q = positions.join(r.where(F.col("model").isin("welfare", "cournot")), "run_id").select(
        "run_id", "zone", "hour_of_year", "year", F.col("position_mwh").alias("q"))
    single_q = market.join(r.where(~F.col("model").isin("welfare", "cournot")), "run_id").select(
        "run_id", "zone", "hour_of_year", "year", F.col("demand_mwh").alias("q"))
    q = firm_q.unionByName(single_q).join(curves, ["zone", "year", "hour_of_year"], "left")
    term = F.lit(0.5) * F.col("demand_slope") * F.col("q") * F.col("q")
    extra = q.groupBy("run_id").agg(F.sum(term).alias("extra"), F.count_if(term.isNull()).alias("n_missing"))
    out = welfare_df.select("run_id", F.col("value").alias("welfare")).join(extra, "run_id", "left")
    extra_v = F.when(F.coalesce(F.col("n_missing"), F.lit(0)) == 0, F.coalesce(F.col("extra"), F.lit(0.0)))
    return out.select("run_id", F.lit("potential").alias("kind"), "welfare",
                      extra_v.alias("sales_term"), (F.col("welfare") + extra_v).alias("value"))


def expected_cost(runs: DataFrame, op_cost: DataFrame, inv_cost: DataFrame) -> DataFrame:
    """Investment plus mean operating cost over distinct weather years of stochastic runs."""
    st = runs.where(F.col("model") == "stochastic").select("run_id", "plan_id", "isolated", "year")
    per_year = st.join(op_cost.select("run_id", "operating_cost"), "run_id", "left").groupBy(
        "plan_id", "isolated", "year").agg(F.avg("operating_cost").alias("oc"))
    per_plan = per_year.groupBy("plan_id", "isolated").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("oc").alias("mean_operating_cost"))
    out = per_plan.join(inv_cost.select("plan_id", "investment_cost"), "plan_id", "left")
    return out.select("plan_id", "isolated", F.col("n_years").cast("long"), "investment_cost",
                      "mean_operating_cost",
                      (F.col("investment_cost") + F.col("mean_operating_cost")).alias("value"))


# Layers of the dispatch chart, bottom up, as (label, source, technology).
SUPPLY_LAYERS = [
    ("Generation - Wind offshore", "generation", "Wind offshore"),
    ("Generation - Wind onshore", "generation", "Wind onshore"),
    ("Generation - Photovoltaics", "generation", "Photovoltaics"),
    ("Generation - Loss of Load", "generation", "Loss of Load"),
    ("Storage Extraction - Battery", "delivered", "Battery"),
    ("Storage Extraction - Hydrogen", "delivered", "Hydrogen"),
    ("Imports", "imports", None),
]
WITHDRAWAL_LAYERS = [
    ("Storage Injection - Battery", "drawn", "Battery"),
    ("Storage Injection - Hydrogen", "drawn", "Hydrogen"),
    ("Exports", "exports", None),
]


def zone_hour_terms(generation: DataFrame, storage: DataFrame, flow: DataFrame,
                    tech_params: DataFrame) -> DataFrame:
    """Signed energy terms per (run, zone, hour): (source, technology, mwh), firms included."""
    g = generation.select(*HOUR_KEY, F.lit("generation").alias("source"), "technology", "mwh")
    st = storage_grid_terms(storage, tech_params)
    d = st.select(*HOUR_KEY, F.lit("delivered").alias("source"), "technology", F.col("delivered_mwh").alias("mwh"))
    w = st.select(*HOUR_KEY, F.lit("drawn").alias("source"), "technology", F.col("drawn_mwh").alias("mwh"))
    tt = trade_terms(flow)
    i = tt.select(*HOUR_KEY, F.lit("imports").alias("source"), F.lit(None).cast("string").alias("technology"),
                  F.col("imports").alias("mwh"))
    e = tt.select(*HOUR_KEY, F.lit("exports").alias("source"), F.lit(None).cast("string").alias("technology"),
                  F.col("exports").alias("mwh"))
    return reduce(DataFrame.unionByName, [g, d, w, i, e])


def _layer_match(source: str, tech: str | None):
    cond = F.col("source") == source
    return cond & (F.col("technology") == tech) if tech is not None else cond


def _stack(market: DataFrame, terms: DataFrame, layers, downward: bool) -> DataFrame:
    wide = terms.groupBy(*HOUR_KEY).agg(
        *[F.sum(F.when(_layer_match(src, tech), F.col("mwh"))).alias(f"v{i}")
          for i, (_, src, tech) in enumerate(layers)])
    m = market.select(*HOUR_KEY).join(wide, HOUR_KEY, "left")
    vals = [F.coalesce(F.col(f"v{i}"), F.lit(0.0)) for i in range(len(layers))]
    structs = []
    running = F.lit(0.0)
    for i, (label, _, _) in enumerate(layers):
        if downward:
            upper = -running
            structs.append(F.struct(F.lit(label).alias("layer"), F.lit(i + 1).alias("layer_rank"),
                                    vals[i].alias("value"), (upper - vals[i]).alias("lower"), upper.alias("upper")))
        else:
            structs.append(F.struct(F.lit(label).alias("layer"), F.lit(i + 1).alias("layer_rank"),
                                    vals[i].alias("value"), running.alias("lower"), (running + vals[i]).alias("upper")))
        running = running + vals[i]
    return m.select(*HOUR_KEY, F.explode(F.array(*structs)).alias("s")).select(
        *HOUR_KEY, "s.layer", "s.layer_rank", "s.value", "s.lower", "s.upper")


def supply_stack(market: DataFrame, terms: DataFrame) -> DataFrame:
    """Stacked supply layers per run, zone and hour with lower and upper bounds."""
    return _stack(market, terms, SUPPLY_LAYERS, downward=False)


def withdrawal_stack(market: DataFrame, terms: DataFrame) -> DataFrame:
    """Stacked withdrawal layers below zero per run, zone and hour."""
    return _stack(market, terms, WITHDRAWAL_LAYERS, downward=True)


def price_series(market: DataFrame, run_id: int) -> DataFrame:
    """One run's hourly prices per zone in hour order, with the zone's mean, min and max."""
    m = market.where(F.col("run_id") == run_id)
    stats = m.groupBy("zone").agg(F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
                                  F.max("price").alias("max_price"))
    return m.select("zone", "hour_of_year", "price").join(stats, "zone").orderBy("zone", "hour_of_year")


def zone_energy_balance(market: DataFrame, terms: DataFrame) -> DataFrame:
    """Yearly energy balance per run and zone, summed over hours and firms."""
    key = ["run_id", "zone"]
    cols = {"offshore_mwh": ("generation", "Wind offshore"), "onshore_mwh": ("generation", "Wind onshore"),
            "solar_mwh": ("generation", "Photovoltaics"), "loss_of_load_mwh": ("generation", "Loss of Load"),
            "delivered_mwh": ("delivered", None), "drawn_mwh": ("drawn", None),
            "imports_mwh": ("imports", None), "exports_mwh": ("exports", None)}
    t = terms.groupBy(*key).agg(*[F.sum(F.when(_layer_match(s, tech), F.col("mwh"))).alias(c)
                                  for c, (s, tech) in cols.items()])
    m = market.groupBy(*key).agg(
        F.sum("demand_mwh").alias("demand_mwh"), F.sum("shed_mwh").alias("shed_mwh"),
        F.avg("price").alias("mean_price"), F.sum(F.col("price") * F.col("demand_mwh")).alias("pd"))
    out = m.join(t, key, "left")
    return out.select(*key, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols],
                      "demand_mwh", "shed_mwh", "mean_price",
                      F.when(F.col("demand_mwh") != 0, F.col("pd") / F.col("demand_mwh")).alias(
                          "demand_weighted_price"))


STORE_KEY = ["run_id", "firm", "technology", "zone"]


def storage_levels(storage: DataFrame) -> DataFrame:
    """Hourly levels implied by a cyclic schedule: running net injection minus its minimum.

    One window per store and year (at most 8,760 rows), ordered by hour.
    """
    w = Window.partitionBy(*STORE_KEY).orderBy("hour_of_year").rowsBetween(Window.unboundedPreceding, 0)
    running = storage.select(*STORE_KEY, "hour_of_year", "injection_mwh", "extraction_mwh",
                             F.sum(F.col("injection_mwh") - F.col("extraction_mwh")).over(w).alias("running"))
    whole = Window.partitionBy(*STORE_KEY)
    return running.select(*STORE_KEY, "hour_of_year", "injection_mwh", "extraction_mwh",
                          (F.col("running") - F.min("running").over(whole)).alias("level_mwh"))


def size_storage(levels: DataFrame) -> DataFrame:
    """Smallest capacities a schedule needs: peak level, injection and extraction."""
    out = levels.groupBy(*STORE_KEY).agg(
        F.max("level_mwh").alias("energy_mwh"), F.max("injection_mwh").alias("injection_mw"),
        F.max("extraction_mwh").alias("extraction_mw"),
        (F.sum("injection_mwh") - F.sum("extraction_mwh")).alias("net_mwh"))
    return out.withColumn("cyclic", F.abs(F.col("net_mwh")) <= 1e-6)
