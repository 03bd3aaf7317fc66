"""Runnable jobs: each takes a Spark session and the folder of input tables.

Every function here reads the tables it needs from ``data_dir`` (one Parquet
table per name, see ``gridmarket.sources.tables``), runs its operators as one
lazy plan and returns the result DataFrame. Jobs that keep a table (the panel,
stored market results, audit findings) write it under the session's shared
checkpoint folder unless a path is given.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.formulas import demand_intercept, demand_slope
from gridmarket.operators import audits as au
from gridmarket.operators import capacity_plans as cp
from gridmarket.operators import clean, panel as pn, quality
from gridmarket.operators import lulls, price_value, solved_runs, typical_days
from gridmarket.operators import schedules as sc
from gridmarket.plans import clearing as cl
from gridmarket.plans import comparisons
from gridmarket.plans import cournot as cn
from gridmarket.plans import evaluation as ev
from gridmarket.plans import network
from gridmarket.plans import results as rs
from gridmarket.plans import storage as st
from gridmarket.plans.supply import OUTPUT_COLUMN, generation_steps, hourly_steps
from gridmarket.sources import market_csv
from gridmarket.sources.store import (inputs_fingerprint, is_complete, publish, staging_path, table_path,
                                      write_table)
from gridmarket.sources.tables import Tables

# ---------------------------------------------------------------- ingest


def clean_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly renewable output per zone, cleaned and indexed by hour of year."""
    return clean.clean_generation(Tables(spark, data_dir).gen_export)


def clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly grid load per zone, cleaned and indexed by hour of year."""
    return clean.clean_load(Tables(spark, data_dir).load_export)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly day-ahead price per market, cleaned and indexed by hour of year."""
    return clean.clean_prices(Tables(spark, data_dir).price_export)


def clean_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed offshore, onshore and solar capacity per zone and year."""
    return clean.clean_capacity(Tables(spark, data_dir).capacity_export)


def read_market_csv(spark: SparkSession, folder: str, zone_registry: DataFrame,
                    out_path: str | None = None) -> DataFrame:
    """Load the market's export files in ``folder`` into the four export tables.

    The tables are written under ``out_path`` (or the shared folder) in the form
    every other job reads. Returns lines, values and totals per file and measure.
    """
    out = out_path or table_path(spark, "exports", folder)
    for kind in market_csv.KINDS:
        write_table(market_csv.read_export_files(spark, folder, kind, zone_registry), f"{out}/{kind.table}.parquet")
    t = Tables(spark, out)
    return market_csv.summarise_exports({kind.table: getattr(t, kind.table) for kind in market_csv.KINDS})


def _exports(t: Tables) -> dict[str, DataFrame]:
    return {"gen_export": t.gen_export, "load_export": t.load_export,
            "price_export": t.price_export, "capacity_export": t.capacity_export}


def validate_exports(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Missing, malformed, padded and repeated values per export file and column."""
    findings = quality.validate_exports(_exports(Tables(spark, data_dir)))
    return quality.raise_if_findings(findings, "validate_exports") if fail_fast else findings


def check_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose timestamp goes back in time, in line order per file."""
    t = Tables(spark, data_dir)
    return quality.check_sorted([t.gen_export, t.load_export, t.price_export])


def check_complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and years whose cleaned hour count differs from 8,760."""
    t = Tables(spark, data_dir)
    return quality.check_complete_years(t.gen_export, t.load_export, t.price_export)


PANEL_TABLE = "panel"


def _panel_inputs(data_dir: str) -> list[str]:
    names = ["gen_export", "load_export", "price_export", "capacity_export", "zone_registry"]
    return [f"{data_dir.rstrip('/')}/{n}.parquet" for n in names]


def stored_panel_path(spark: SparkSession, data_dir: str, elasticity: float = pn.DEFAULT_ELASTICITY) -> str:
    """Where the panel of these inputs is kept: tagged by the inputs' fingerprint."""
    tag = inputs_fingerprint(spark, _panel_inputs(data_dir))
    return table_path(spark, PANEL_TABLE, data_dir, str(elasticity), tag)


def panel_frame(spark: SparkSession, data_dir: str, elasticity: float = pn.DEFAULT_ELASTICITY,
                panel_path: str | None = None) -> DataFrame:
    """The panel of ``data_dir``, written once and then read back.

    The panel is kept under the shared folder, tagged with a fingerprint of
    the exports it was built from; later jobs on unchanged inputs read it
    instead of rebuilding it, and the written table cuts their lineage.
    """
    if panel_path:
        return spark.read.parquet(panel_path).select(*pn.PANEL_COLUMNS)
    out = stored_panel_path(spark, data_dir, elasticity)
    if not is_complete(spark, f"{out}/rows"):
        staged = staging_path(out)
        _write_panel(spark, Tables(spark, data_dir), elasticity, staged, fail_fast=False)
        out = publish(spark, staged, out)
    return spark.read.parquet(f"{out}/rows").select(*pn.PANEL_COLUMNS)


def _write_panel(spark: SparkSession, t: Tables, elasticity: float, out: str, fail_fast: bool) -> None:
    findings = quality.validate_exports(_exports(t))
    write_table(findings, f"{out}/findings")
    if fail_fast:
        quality.raise_if_findings(spark.read.parquet(f"{out}/findings"), "validate_exports")
    # The quarantine and the panel both read the cleaned series: each is cleaned
    # once and kept (memory, then disk) until both are written. A lost block
    # is recomputed from the exports.
    series = [clean.clean_generation(t.gen_export).persist(), clean.clean_load(t.load_export).persist(),
              clean.clean_prices(t.price_export).persist(), clean.clean_capacity(t.capacity_export).persist()]
    panel, quarantine = pn.assemble_panel(*series, t.zone_registry, elasticity)
    write_table(quarantine, f"{out}/quarantine")
    write_table(panel, f"{out}/rows", partition_by=["year"])
    for df in series:
        df.unpersist()


def build_panel(spark: SparkSession, data_dir: str, elasticity: float = pn.DEFAULT_ELASTICITY,
                out_path: str | None = None, fail_fast: bool = False) -> DataFrame:
    """Build the hourly zone panel and write it, partitioned by year.

    Next to the panel it writes the export findings (``findings``) and the
    zone-years left out with their reasons (``quarantine``). A rerun replaces
    all three once the new ones are complete. With ``fail_fast`` any export finding stops the job before the
    panel is written. Returns the written panel, read back.
    """
    out = out_path or stored_panel_path(spark, data_dir, elasticity)
    staged = staging_path(out)
    _write_panel(spark, Tables(spark, data_dir), elasticity, staged, fail_fast)
    out = publish(spark, staged, out, replace=True)
    return spark.read.parquet(f"{out}/rows").select(*pn.PANEL_COLUMNS)


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of installed capacity producing per zone-hour and source."""
    return pn.availability(panel_frame(spark, data_dir))


def inverse_demand(spark: SparkSession, data_dir: str,
                   elasticity: float = pn.DEFAULT_ELASTICITY) -> DataFrame:
    """Linear inverse demand curve through each zone-hour's load and price."""
    panel = panel_frame(spark, data_dir)
    if elasticity != pn.DEFAULT_ELASTICITY:  # the stored load and price give any curve
        panel = panel.withColumns({"demand_intercept": demand_intercept(F.col("price"), elasticity),
                                   "demand_slope": demand_slope(F.col("price"), F.col("load_mwh"), elasticity)})
    return pn.inverse_demand(panel)


def availability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean availability and demand-curve parameters per zone and weather year."""
    return pn.availability_summary(panel_frame(spark, data_dir))


def availability_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability per zone and generation technology, long form."""
    return pn.availability_long(panel_frame(spark, data_dir))


def inspection_series(spark: SparkSession, data_dir: str, zone: str | None = None,
                      year: int | None = None, month: int = 1,
                      columns: list[str] | None = None) -> DataFrame:
    """Chosen panel columns by hour for one zone, year and month.

    Without a zone or year, the first zone (by name) and its first year are
    shown, as an inspection chart opens.
    """
    panel = panel_frame(spark, data_dir)
    if zone is None or year is None:
        shown = panel if zone is None else panel.where(F.col("zone") == zone)
        shown = shown if year is None else shown.where(F.col("year") == year)
        first = shown.groupBy("zone").agg({"year": "min"}).orderBy("zone").limit(1).collect()
        if not first:
            return pn.inspection_series(panel, "", 0, month, columns)
        zone = first[0][0] if zone is None else zone
        year = first[0][1] if year is None else year
    return pn.inspection_series(panel, zone, year, month, columns)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct zones, years and months of the panel and weather years of runs."""
    return pn.dimension_values(panel_frame(spark, data_dir), Tables(spark, data_dir).sched_runs)


def renewable_surplus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and energy where renewables exceed or fall short of load per zone-year."""
    return pn.renewable_surplus_summary(panel_frame(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Missing values in each column of the panel; with ``fail_fast`` any of them stops the job."""
    counts = quality.check_not_null(panel_frame(spark, data_dir))
    if fail_fast:
        quality.raise_if_findings(counts.where(~F.col("complete")), "check_not_null")
    return counts


def capture_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each zone's wind and solar output earned per MWh, against the year's mean price."""
    return price_value.capture_prices(panel_frame(spark, data_dir))


def storage_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each zone would have to store to live on its own wind and sun, and the lull that decides it."""
    return lulls.storage_need(panel_frame(spark, data_dir))


def storage_arbitrage(spark: SparkSession, data_dir: str, energy_hours: float = 4.0,
                      rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Greatest yearly profit of a small store on each market's historic prices, and its cost."""
    t = Tables(spark, data_dir)
    return price_value.storage_arbitrage(clean.clean_prices(t.price_export), t.tech_params, energy_hours, rate)


def representative_days(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The ``k`` real days that stand for each system's weather year, with their weights."""
    return typical_days.representative_days(panel_frame(spark, data_dir), Tables(spark, data_dir).zone_registry, k)


def compare_tables(spark: SparkSession, data_dir: str, golden_path: str | None = None,
                   rtol: float = 1e-3) -> DataFrame:
    """Compare a freshly built panel with a stored golden panel column by column.

    Without ``golden_path`` the golden is the panel kept for this data folder
    (written now when absent) and the left side is rebuilt from the exports.
    """
    left = pn.build_panel_frame(Tables(spark, data_dir))[0]
    if golden_path is None:
        golden_path = stored_panel_path(spark, data_dir) + "/rows"
        panel_frame(spark, data_dir)
    right = spark.read.parquet(golden_path).select(*pn.PANEL_COLUMNS)
    return quality.compare_tables(left, right, rtol=rtol)


# ---------------------------------------------------------------- plans


def annuity_factors(spark: SparkSession, data_dir: str, rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Technology parameters with annuity factors and annualised unit costs."""
    return cp.annuity_factors(Tables(spark, data_dir).tech_params, rate)


def validate_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts and validity of every candidate capacity plan."""
    t = Tables(spark, data_dir)
    return cp.validate_plans(t.plan_capacity, t.zone_registry, t.tech_params)


def _summary(t: Tables) -> DataFrame:
    return cp.capacity_summary(t.plan_capacity, t.zone_registry, t.tech_params)


def capacity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity of each valid plan by zone, kind and technology, zero entries filled in."""
    return _summary(Tables(spark, data_dir))


def unused_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones of each valid plan where no storage technology has capacity of a kind."""
    return cp.unused_storage(_summary(Tables(spark, data_dir)))


def investment_cost(spark: SparkSession, data_dir: str, rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Annualised investment cost of each valid plan by capacity kind and in total."""
    t = Tables(spark, data_dir)
    return cp.investment_cost(_summary(t), t.tech_params, rate)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid plan with every complete weather year of its system and both regimes."""
    t = Tables(spark, data_dir)
    plans = cp.valid_plans(t.plan_capacity, t.zone_registry, t.tech_params)
    years = cp.complete_system_years(panel_frame(spark, data_dir), t.zone_registry)
    return cp.scenario_grid(plans, years)


def zone_links(spark: SparkSession, data_dir: str, limit: float = cp.DEFAULT_LINK_LIMIT) -> DataFrame:
    """Directed links between the zones of each system with the limit per regime."""
    return cp.zone_links(Tables(spark, data_dir).zone_registry, limit)


def firm_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each firm may generate, store, ship from and sell, per model and regime."""
    return cp.firm_rights(Tables(spark, data_dir).zone_registry)


# ---------------------------------------------------------------- imported schedules



def sum_over_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported generation and storage schedules with the firm axis summed away."""
    t = Tables(spark, data_dir)
    return sc.sum_over_firms(t.sched_generation, t.sched_storage)


def zone_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross imports and exports per run, zone and hour, without self-flows."""
    t = Tables(spark, data_dir)
    return sc.zone_trade(t.sched_flow, t.sched_market)


def market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-curve price at each run's sold quantity beside the reported price."""
    t = Tables(spark, data_dir)
    return sc.market_price(t.sched_market, t.sched_runs, panel_frame(spark, data_dir))


def _operating(t: Tables) -> DataFrame:
    return sc.operating_cost(t.sched_runs, t.sched_generation, t.sched_flow, t.sched_market, t.tech_params)


def _investment(t: Tables, rate: float = cp.DEFAULT_RATE) -> DataFrame:
    return cp.investment_cost(_summary(t), t.tech_params, rate)


def operating_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating cost of each imported run: generation, transport and shedding."""
    return _operating(Tables(spark, data_dir))


def system_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-cost objective of each imported run: investment plus operating cost."""
    t = Tables(spark, data_dir)
    return sc.system_cost(t.sched_runs, _operating(t), _investment(t))


def _welfare(spark: SparkSession, t: Tables, panel: DataFrame) -> DataFrame:
    gross = sc.gross_value(t.sched_market, t.sched_runs, panel)
    return sc.welfare(t.sched_runs, gross, sc.system_cost(t.sched_runs, _operating(t), _investment(t)))


def welfare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social welfare of each imported run: consumer value minus system cost."""
    t = Tables(spark, data_dir)
    return _welfare(spark, t, panel_frame(spark, data_dir))


def cournot_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cournot potential of each imported run: welfare plus ½·b·q² over firm sales."""
    t = Tables(spark, data_dir)
    panel = panel_frame(spark, data_dir)
    positions = sc.firm_positions(t.sched_generation, t.sched_storage, t.sched_flow, t.tech_params)
    return sc.cournot_potential(t.sched_runs, _welfare(spark, t, panel), positions, t.sched_market, panel)


def expected_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investment plus mean operating cost over weather years of stochastic runs."""
    t = Tables(spark, data_dir)
    return sc.expected_cost(t.sched_runs, _operating(t), _investment(t))


def _terms(t: Tables) -> DataFrame:
    return sc.zone_hour_terms(t.sched_generation, t.sched_storage, t.sched_flow, t.tech_params)


def supply_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked supply layers per imported run, zone and hour, for dispatch charts."""
    t = Tables(spark, data_dir)
    return sc.supply_stack(t.sched_market, _terms(t))


def withdrawal_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked withdrawal layers below zero per imported run, zone and hour."""
    t = Tables(spark, data_dir)
    return sc.withdrawal_stack(t.sched_market, _terms(t))


def price_series(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """One imported run's hourly prices per zone with yearly mean, min and max.

    Without ``run_id`` the run solved last is shown.
    """
    t = Tables(spark, data_dir)
    if run_id is None:
        last = t.sched_runs.orderBy(F.col("solved_at").desc(), F.col("run_id").desc()).limit(1).collect()
        run_id = last[0]["run_id"] if last else -1
    return sc.price_series(t.sched_market, run_id)


def zone_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly energy balance per imported run and zone."""
    t = Tables(spark, data_dir)
    return sc.zone_energy_balance(t.sched_market, _terms(t))


def size_storage(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Smallest storage capacities each imported injection/extraction schedule needs.

    The hourly levels are written as a table (``levels``) next to the result.
    """
    t = Tables(spark, data_dir)
    out = out_path or table_path(spark, "storage_levels", data_dir)
    levels = sc.storage_levels(t.sched_storage)
    write_table(levels, out, partition_by=["run_id"])
    return sc.size_storage(spark.read.schema(levels.schema).parquet(out))


def audit_generation(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Imported hourly generation against available capacity; slack is curtailment."""
    t = Tables(spark, data_dir)
    avail = pn.availability_long(panel_frame(spark, data_dir))
    return au.audit_generation(t.sched_generation, t.sched_runs, avail, _summary(t), tol)


def audit_storage_limits(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Imported storage quantities against the plan's storage capacities."""
    t = Tables(spark, data_dir)
    return au.audit_storage_limits(t.sched_storage, t.sched_runs, _summary(t), tol)


def audit_storage_balance(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Cyclic storage level balance of each imported store."""
    return au.audit_storage_balance(Tables(spark, data_dir).sched_storage, tol)


def audit_zone_balance(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Energy balance of each zone-hour of the imported runs."""
    t = Tables(spark, data_dir)
    terms = au.zone_balance_terms(t.sched_generation, t.sched_storage, t.sched_flow, t.tech_params)
    return au.audit_zone_balance(t.sched_market, terms, tol)


def audit_firm_balance(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Per firm and zone-hour of firm runs: implied sales, their rights and the zone total."""
    t = Tables(spark, data_dir)
    positions = sc.firm_positions(t.sched_generation, t.sched_storage, t.sched_flow, t.tech_params)
    return au.audit_firm_balance(positions, t.sched_runs, t.sched_market, tol)


def audit_flows(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Imported flows against self, regime, system and link-limit rules."""
    t = Tables(spark, data_dir)
    return au.audit_flows(t.sched_flow, t.sched_runs, t.zone_registry, tol=tol)


def audit_bounds(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Negative quantities in imported schedules and candidate plans."""
    t = Tables(spark, data_dir)
    return au.audit_bounds(t.sched_generation, t.sched_storage, t.sched_flow, t.sched_market,
                           t.plan_capacity, tol)


def audit_ownership(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL) -> DataFrame:
    """Activity a firm is not allowed in a zone under its run's model and regime."""
    t = Tables(spark, data_dir)
    return au.audit_ownership(t.sched_generation, t.sched_storage, t.sched_flow, t.sched_runs,
                              t.zone_registry, tol)


def audit_shared_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic runs of one plan and regime share one plan and system."""
    t = Tables(spark, data_dir)
    return au.audit_shared_plan(t.sched_runs, t.plan_capacity)


def check_results(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Completeness of every imported run's result tables."""
    t = Tables(spark, data_dir)
    out = au.check_results(t.sched_runs, t.sched_generation, t.sched_storage, t.sched_flow,
                           t.sched_market, t.zone_registry, t.tech_params)
    if fail_fast:
        quality.raise_if_findings(out.where((F.col("n_missing") > 0) | (F.col("n_extra") > 0)), "check_results")
    return out


def curtailment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailed renewable energy per imported run, zone and technology."""
    return au.curtailment_summary(audit_generation(spark, data_dir))


def audit_run(spark: SparkSession, data_dir: str, tol: float = au.DEFAULT_TOL,
              out_path: str | None = None) -> DataFrame:
    """One audit summary per imported run; every audit's findings are written as tables."""
    t = Tables(spark, data_dir)
    out = out_path or table_path(spark, "audits", data_dir, str(tol))
    audits = {
        "generation": audit_generation(spark, data_dir, tol),
        "storage_limits": audit_storage_limits(spark, data_dir, tol),
        "storage_balance": audit_storage_balance(spark, data_dir, tol),
        "zone_balance": audit_zone_balance(spark, data_dir, tol),
        "flows": audit_flows(spark, data_dir, tol),
    }
    writes = {name: df.where("violated") for name, df in audits.items()}
    writes.update(bounds=audit_bounds(spark, data_dir, tol), ownership=audit_ownership(spark, data_dir, tol),
                  completeness=check_results(spark, data_dir))
    # The findings tables are independent small jobs: submitted from a few
    # threads, Spark runs them side by side instead of leaving cores idle.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(write_table, df, f"{out}/{name}") for name, df in writes.items()]:
            done.result()
    counts = [spark.read.parquet(f"{out}/{name}").groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
              for name in audits]
    # Bounds also lists plans, whose ids are no run ids.
    neg = spark.read.parquet(f"{out}/bounds").where("table != 'plan_capacity'").groupBy("run_id").agg(F.sum("n_negative").alias("negatives"))
    own = spark.read.parquet(f"{out}/ownership").groupBy("run_id").agg(F.sum("n_rows").alias("ownership"))
    inc = spark.read.parquet(f"{out}/completeness").groupBy("run_id").agg(
        F.sum(F.col("n_missing") + F.col("n_extra")).alias("incomplete"))
    res = t.sched_runs.select("run_id")
    for df in [*counts, neg, own, inc]:
        res = res.join(df, "run_id", "left")
    names = [*audits, "negatives", "ownership", "incomplete"]
    res = res.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])
    return res.withColumn("passed", sum((F.col(c) for c in names), F.lit(0)) == 0)


def firm_profit(spark: SparkSession, data_dir: str, rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Yearly revenue, costs and profit of each firm in solved welfare and Cournot runs."""
    t = Tables(spark, data_dir)
    return solved_runs.firm_profit(t.model_runs, t.model_trade, t.model_market, t.model_units, _summary(t),
                                   t.tech_params, rate)


def supply_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much demand goes unserved per plan, regime and zone over all weather years."""
    t = Tables(spark, data_dir)
    return solved_runs.supply_adequacy(t.model_runs, t.model_market, t.model_units)


# ---------------------------------------------------------------- clearing and planning



def _plan_inputs(spark: SparkSession, data_dir: str, panel_path: str | None = None,
                 rate: float = cp.DEFAULT_RATE) -> ev.PlanInputs:
    t = Tables(spark, data_dir)
    panel = panel_frame(spark, data_dir, panel_path=panel_path)
    return ev.plan_inputs(panel, t.plan_capacity, t.zone_registry, t.tech_params, pn.availability_long(panel), rate)


def _step_columns(inp: ev.PlanInputs) -> list[str]:
    """Output columns of the steps: offshore, onshore, solar, loss of load, then any others."""
    order = list(OUTPUT_COLUMN.values())
    return sorted((s.out for s in inp.steps),
                  key=lambda c: (order.index(c) if c in order else len(order), c))


def dispatch_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-cost hourly dispatch of each plan and year without trade."""
    inp = _plan_inputs(spark, data_dir)
    d = cl.dispatch_isolated(inp.hourly(True), inp.steps)
    return d.select("plan_id", "year", "zone", "hour_of_year", "load_mwh", *_step_columns(inp),
                    "shed_mwh", "price", "operating_cost")


def dispatch_coupled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-cost hourly dispatch of each plan and year with trade in its system."""
    inp = _plan_inputs(spark, data_dir)
    return cl.dispatch_coupled(inp.systems(), inp.steps).drop("hour_cost")


def link_congestion(spark: SparkSession, data_dir: str, limit: float = network.DEFAULT_LIMIT,
                    out_path: str | None = None) -> DataFrame:
    """Which links are worth reinforcing: congested hours, income and price gap of every link.

    The hourly zone prices are written as a table (``prices``). Of the solved
    hours only the prices are kept, as flows and outputs take many times their space.
    """
    out = out_path or table_path(spark, "link_congestion", data_dir, str(limit), _clearing_inputs(spark, data_dir))
    inp = _plan_inputs(spark, data_dir)
    write_table(network.dispatch_limited(inp.systems(), inp.steps, limit)
                .select("plan_id", "year", "hour_of_year", "zones", "price"), f"{out}/hours")
    solved = spark.read.parquet(f"{out}/hours")
    write_table(network.zone_prices(solved), f"{out}/prices")
    return network.link_congestion(solved, limit)


def link_limited_clearing(spark: SparkSession, data_dir: str, limit: float = network.DEFAULT_LIMIT,
                          out_path: str | None = None) -> DataFrame:
    """Welfare-maximising clearing when links carry at most ``limit`` MWh, with zone prices and congestion income.

    The cleared hours and the flow on every link (``flow``) are written as tables.
    """
    inp = _plan_inputs(spark, data_dir)
    out = out_path or table_path(spark, "limited_clearing", data_dir, str(limit), _clearing_inputs(spark, data_dir))
    write_table(network.clear_limited(inp.systems(), inp.steps, limit), f"{out}/hours")
    cleared = spark.read.parquet(f"{out}/hours")
    write_table(network.link_flows(cleared.withColumnRenamed("system_welfare", "system_cost")).drop("system_cost"), f"{out}/flow")
    return network.limited_zone_hours(cleared, limit)


def link_limited_dispatch(spark: SparkSession, data_dir: str, limit: float = network.DEFAULT_LIMIT,
                          out_path: str | None = None) -> DataFrame:
    """Least-cost dispatch with trade when links carry at most ``limit`` MWh: the flow on every link.

    Each zone-hour's output by technology and shedding are written as a table
    (``zones``) next to the solved hours.
    """
    inp = _plan_inputs(spark, data_dir)
    out = out_path or table_path(spark, "limited_dispatch", data_dir, str(limit), _clearing_inputs(spark, data_dir))
    write_table(network.dispatch_limited(inp.systems(), inp.steps, limit), f"{out}/hours")
    solved = spark.read.parquet(f"{out}/hours")
    write_table(network.zone_dispatch(solved, inp.steps), f"{out}/zones")
    return network.link_flows(solved)


def storage_dispatch(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Least-cost dispatch of each plan and year with storage scheduled over the whole year, with and without trade.

    The storage schedules and the dispatch around them are written as tables.
    Where a schedule saves nothing, storage stays idle.
    """
    inp, stores = _plan_inputs(spark, data_dir), st.storage_technologies(Tables(spark, data_dir).tech_params)
    out = out_path or table_path(spark, "storage_dispatch", data_dir, _clearing_inputs(spark, data_dir))
    results = []
    for isolated in (True, False):
        folder, hourly = f"{out}/{'isolated' if isolated else 'coupled'}", inp.hourly(isolated)
        write_table(st.schedule_storage(hourly, inp.summary, inp.steps, stores, isolated), f"{folder}/schedule")
        schedule = spark.read.parquet(f"{folder}/schedule")
        write_table(st.dispatch_with_storage(hourly, schedule, inp.steps, stores, isolated), f"{folder}/dispatch")
        found = spark.read.parquet(f"{folder}/dispatch")
        idle = ev.yearly_operating_cost(inp, isolated).withColumnRenamed("operating_cost", "idle_cost")
        worse = (found.groupBy("plan_id", "year").agg(F.first("operating_cost").alias("cost")).join(idle, ["plan_id", "year"])
                 .where("cost > idle_cost").select("plan_id", "year").checkpoint())
        at_rest = schedule.join(worse, ["plan_id", "year"]).select(
            *cl.ZONE_HOUR, *[F.lit(0.0).alias(s.column(q)) for s in stores for q in st.QUANTITIES])
        results.append(found.join(worse, ["plan_id", "year"], "left_anti")
                       .unionByName(st.dispatch_with_storage(hourly, at_rest, inp.steps, stores, isolated))
                       .withColumn("isolated", F.lit(isolated)))
    return results[0].unionByName(results[1]).select(
        "plan_id", "year", "isolated", "zone", "hour_of_year", "load_mwh", *_step_columns(inp),
        *[s.column(q) for s in stores for q in st.QUANTITIES], "net_import_mwh", "shed_mwh", "operating_cost")


def optimal_capacities(spark: SparkSession, data_dir: str, joint: bool = False, rate: float = cp.DEFAULT_RATE,
                       out_path: str | None = None) -> DataFrame:
    """Cheapest generation and storage capacities of each system, weather year and regime, chosen freely.

    With ``joint`` one set of capacities serves all weather years of a system
    and ``year`` is null. The hourly dispatch (``dispatch``) and the flows
    between zones (``flow``) are written as tables.
    """
    t = Tables(spark, data_dir)
    panel = panel_frame(spark, data_dir)
    steps, stores = generation_steps(t.tech_params), st.storage_technologies(t.tech_params)
    prices = st.capacity_prices(t.tech_params, steps, stores, rate)
    years = cp.complete_system_years(panel, t.zone_registry).select(F.col("system_id").alias("plan_id"), "year", "system_id")
    units = t.zone_registry.join(years.select("system_id").distinct(), "system_id").select(
        F.col("system_id").alias("plan_id"), "zone", F.lit("generation").alias("capacity_kind"), F.lit(1.0).alias("amount"),
        F.explode(F.array(*[F.lit(s.technology) for s in steps])).alias("technology")).checkpoint()
    per = [] if joint else ["year"]
    out = out_path or table_path(spark, "optimal_capacities", data_dir, str(joint), str(rate), _clearing_inputs(spark, data_dir))
    results = []
    for isolated in (True, False):
        folder = f"{out}/{'isolated' if isolated else 'coupled'}"
        hourly = hourly_steps(panel, units, years.withColumn("isolated", F.lit(isolated)), steps, isolated)
        write_table(st.free_capacities(hourly, steps, stores, prices, isolated, joint), f"{folder}/schedule")
        chosen = spark.read.parquet(f"{folder}/schedule")
        built = hourly.join(chosen.select(*cl.ZONE_HOUR, *[s.cap for s in steps]), cl.ZONE_HOUR).withColumns(
            {s.u: F.col(s.u) * F.col(s.cap) for s in steps})
        schedule = chosen.drop("lower_bound", *[s.cap for s in steps])
        write_table(st.dispatch_with_storage(built, schedule, steps, stores, isolated), f"{folder}/dispatch")
        dispatch = spark.read.parquet(f"{folder}/dispatch")
        write_table(rs.matched_flows(dispatch.withColumn("net_export_mwh", -F.col("net_import_mwh")), "net_export_mwh"),
                    f"{folder}/flow")
        amounts = st.chosen_amounts(chosen, steps, stores, per)
        yearly = dispatch.groupBy("plan_id", "year").agg(F.first("operating_cost").alias("operating_cost"))
        costs = yearly.groupBy("plan_id", *per).agg(F.avg("operating_cost").alias("operating_cost")).join(
            cp.investment_cost(amounts, t.tech_params, rate, ["plan_id", *per]), ["plan_id", *per])
        bound = amounts.select("plan_id", *per, "zone", "lower_bound").distinct().groupBy("plan_id", *per).agg(
            (F.sum if isolated else F.first)("lower_bound").alias("lower_bound"))
        results.append(amounts.drop("lower_bound").join(costs, ["plan_id", *per]).join(bound, ["plan_id", *per]).select(
            F.col("plan_id").alias("system_id"), (F.lit(None).cast("int") if joint else F.col("year")).alias("year"),
            F.lit(isolated).alias("isolated"), "zone", "capacity_kind", "technology", "amount",
            (F.col("investment_cost") + F.col("operating_cost")).alias("total_cost"), "lower_bound"))
    return results[0].unionByName(results[1])


def clear_competitive_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welfare-maximising hourly clearing of each plan and year without trade."""
    inp = _plan_inputs(spark, data_dir)
    c = cl.clear_competitive_isolated(inp.hourly(True), inp.steps)
    return c.select("plan_id", "year", "zone", "hour_of_year", *_step_columns(inp), "sales_mwh", "price",
                    "welfare")


def clear_competitive_coupled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welfare-maximising hourly clearing of each plan and year with trade."""
    inp = _plan_inputs(spark, data_dir)
    c = cl.clear_competitive_coupled(inp.systems(), inp.steps)
    return c.select("plan_id", "year", "zone", "hour_of_year", "sales_mwh", "generation_mwh",
                    "net_export_mwh", "price", "system_welfare")


def clear_monopoly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cournot clearing without trade: one firm per zone withholds output."""
    inp = _plan_inputs(spark, data_dir)
    c = cl.clear_monopoly(inp.hourly(True), inp.steps)
    return c.select("plan_id", "year", "zone", "hour_of_year", "sales_mwh", "price", "profit", "welfare")


def clear_cournot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cournot equilibrium with trade at constant firm unit costs."""
    inp = _plan_inputs(spark, data_dir)
    return cl.clear_cournot(inp.systems(), inp.steps)


def clear_cournot_capacitated(spark: SparkSession, data_dir: str, sweeps: int = 50,
                              tol: float = 1e-6) -> DataFrame:
    """Cournot equilibrium with trade and limited supply steps, with a residual per hour."""
    inp = _plan_inputs(spark, data_dir)
    c = cn.clear_cournot_capacitated(inp.systems(), inp.steps, sweeps=sweeps, tol=tol)
    return c.select("plan_id", "year", "zone", "hour_of_year", "firm", "sales_mwh", "price", "residual",
                    "not_converged")


def rank_plans(spark: SparkSession, data_dir: str, model: str = "least_cost", k: int = 5,
               rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Best k candidate plans per system, weather year and regime by the model's objective."""
    return ev.rank_plans(_plan_inputs(spark, data_dir, rate=rate), model, k)


def _first_valid_plan(inp: ev.PlanInputs) -> int | None:
    first = inp.scenarios.agg(F.min("plan_id")).collect()
    return first[0][0] if first else None


def replay_plan(spark: SparkSession, data_dir: str, plan_id: int | None = None,
                isolated: bool = True) -> DataFrame:
    """One plan dispatched against every weather year, with shedding (first valid plan by default)."""
    inp = _plan_inputs(spark, data_dir)
    pid = plan_id if plan_id is not None else _first_valid_plan(inp)
    return ev.replay_plan(inp, -1 if pid is None else pid, isolated)


def rank_plans_expected(spark: SparkSession, data_dir: str, isolated: bool = True, k: int = 5,
                        rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Best k plans per system and regime by investment plus mean yearly operating cost."""
    return ev.rank_plans_expected(_plan_inputs(spark, data_dir, rate=rate), isolated, k)


def capacity_value(spark: SparkSession, data_dir: str, plan_id: int | None = None,
                   isolated: bool = True, rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Expected yearly saving per extra MW by zone and technology for one plan."""
    inp = _plan_inputs(spark, data_dir)
    pid = plan_id if plan_id is not None else _first_valid_plan(inp)
    return ev.capacity_value(inp, Tables(spark, data_dir).tech_params, -1 if pid is None else pid, isolated, rate)


def plan_sensitivity(spark: SparkSession, data_dir: str, share: float = 0.1, model: str = "least_cost",
                     rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """Change of each scenario's objective when one technology's marginal or investment cost moves by ``share``."""
    return ev.plan_sensitivity(_plan_inputs(spark, data_dir, rate=rate), Tables(spark, data_dir).tech_params,
                               share, model, rate)


def trade_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating cost saved per plan and year by trade between the system's zones."""
    return ev.trade_benefit(_plan_inputs(spark, data_dir))


def market_power_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welfare lost and price markup under monopoly per plan, year and isolated zone."""
    return ev.market_power_gap(_plan_inputs(spark, data_dir))


def storage_schedule_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the storage schedule of each solved run saves in zones that can't trade."""
    t = Tables(spark, data_dir)
    return comparisons.storage_schedule_value(_plan_inputs(spark, data_dir), t.model_runs, t.model_units, t.tech_params)


def trade_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who gains and who loses when the zones of a system may trade."""
    return comparisons.trade_winners(_plan_inputs(spark, data_dir))


def weather_regret(spark: SparkSession, data_dir: str, rate: float = cp.DEFAULT_RATE) -> DataFrame:
    """What it costs to have planned for the wrong weather year."""
    return comparisons.weather_regret(_plan_inputs(spark, data_dir, rate=rate))


RESULTS_TABLE = "results"


def _results_path(spark: SparkSession, data_dir: str, out_path: str | None) -> str:
    return out_path or table_path(spark, RESULTS_TABLE, data_dir, _clearing_inputs(spark, data_dir))


def _clearing_inputs(spark: SparkSession, data_dir: str) -> str:
    """Digest of every table that a clearing reads."""
    names = ["plan_capacity", "tech_params"]
    return inputs_fingerprint(spark, [*_panel_inputs(data_dir), *(f"{data_dir.rstrip('/')}/{n}.parquet" for n in names)])


def clear_scenarios(spark: SparkSession, data_dir: str, model: str = "least_cost",
                    out_path: str | None = None, resume: bool = False, rate: float = cp.DEFAULT_RATE,
                    tau: float = cl.DEFAULT_TRANSPORT_COST) -> DataFrame:
    """Clear every scenario of every valid plan under one model and store the result tables.

    The clearing reads the written panel of the data folder. With ``resume``,
    partitions finished from the same inputs and parameters are not redone,
    also after a restart in another session. ``rate`` is the interest rate of
    investments and ``tau`` the cost of sending one MWh to another zone, which
    must lie well below that of shed load. Returns the stored objective table of the model.
    """
    inp = _plan_inputs(spark, data_dir, rate=rate)
    return rs.clear_and_store(spark, inp, model, _results_path(spark, data_dir, out_path), resume,
                              inputs=f"{_clearing_inputs(spark, data_dir)}|{rate}|{tau}", tau=tau)


def select_scenario(spark: SparkSession, data_dir: str, model: str = "least_cost",
                    plan_id: int | None = None, year: int | None = None, isolated: bool = True,
                    out_path: str | None = None) -> DataFrame:
    """Stored market results of one model, plan, year and regime in zone and hour order.

    Without a plan or year, the first stored scenario of the model is shown; the
    model's results are cleared and stored first when none exist.
    """
    out = _results_path(spark, data_dir, out_path)
    objectives = rs.read_results(spark, out, "objective").where(F.col("model") == model)
    if objectives.limit(1).count() == 0:
        objectives = clear_scenarios(spark, data_dir, model, out_path=out)
    if plan_id is None or year is None:
        shown = objectives.where(F.col("isolated") == isolated)
        shown = shown if plan_id is None else shown.where(F.col("plan_id") == plan_id)
        shown = shown if year is None else shown.where(F.col("year") == year)
        first = (shown.orderBy("plan_id", "year")
                 .select("plan_id", "year").limit(1).collect())
        if not first:
            return rs.select_scenario(spark, out, model, -1, -1, isolated)
        plan_id = first[0]["plan_id"] if plan_id is None else plan_id
        year = first[0]["year"] if year is None else year
    return rs.select_scenario(spark, out, model, plan_id, year, isolated)


def compare_objectives(spark: SparkSession, data_dir: str, left_path: str | None = None,
                       right_path: str | None = None, rtol: float = 1e-3) -> DataFrame:
    """Compare the objectives of two stored result sets per scenario.

    Without paths, the least-cost objectives stored by ``clear_scenarios`` are
    compared with a fresh clearing written to a second result set.
    """
    kept = F.lit(True)
    if left_path is None or right_path is None:
        left_out = _results_path(spark, data_dir, None)
        right_out = table_path(spark, RESULTS_TABLE, data_dir, "recheck", _clearing_inputs(spark, data_dir))
        clear_scenarios(spark, data_dir, "least_cost", out_path=left_out, resume=True)
        clear_scenarios(spark, data_dir, "least_cost", out_path=right_out)
        left_path, right_path = left_out, right_out
        kept = F.col("model") == "least_cost"  # other models may be stored beside it
    left = rs.read_results(spark, left_path, "objective").where(kept)
    right = rs.read_results(spark, right_path, "objective").where(kept)
    return quality.compare_objectives(left, right, rtol)


def _best_plan_capacities(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    inp = _plan_inputs(spark, data_dir)
    best = ev.rank_plans(inp, model, k=1).drop("rank")
    return best.join(inp.summary, "plan_id").select(
        "system_id", "year", "isolated", "plan_id", "kind", "investment_cost", "objective",
        "zone", "capacity_kind", "technology", "amount")


def plan_least_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacities of the least-cost candidate plan per system, weather year and regime.

    The choice is among the given candidate plans, each cleared hour by hour;
    its cost bounds a joint capacity optimum from above when nothing is shed.
    """
    return _best_plan_capacities(spark, data_dir, "least_cost")


def plan_welfare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacities of the welfare-maximising candidate plan per system, year and regime."""
    return _best_plan_capacities(spark, data_dir, "welfare")


def plan_cournot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacities of the candidate plan with the highest Cournot potential per system, year, regime."""
    return _best_plan_capacities(spark, data_dir, "cournot")


def plan_stochastic(spark: SparkSession, data_dir: str, isolated: bool = True) -> DataFrame:
    """One plan per system for all weather years (lowest expected cost), replayed per year.

    One row per system, chosen plan and weather year: its expected cost and
    the year's operating cost and shed energy.
    """
    inp = _plan_inputs(spark, data_dir)
    # The choice clears every plan, so it is made once for all that reads it below.
    best = ev.rank_plans_expected(inp, isolated, k=1).select("system_id", "plan_id", "expected_cost").checkpoint()
    scen = inp.scenarios.join(best.select("plan_id"), "plan_id")
    chosen = ev.PlanInputs(inp.panel, inp.summary, scen, inp.investment, inp.steps, inp.avail_long)
    if isolated:
        d = cl.dispatch_isolated(chosen.hourly(True), inp.steps)
        yearly = d.groupBy("plan_id", "year").agg(F.sum("operating_cost").alias("operating_cost"),
                                                  F.sum("shed_mwh").alias("shed_mwh"))
    else:
        yearly = ev.yearly_operating_cost(chosen, False).join(
            cl.dispatch_coupled(chosen.systems(), inp.steps).groupBy("plan_id", "year").agg(
                F.sum("shed_mwh").alias("shed_mwh")), ["plan_id", "year"])
    return best.join(yearly, "plan_id").select("system_id", "plan_id", "year", F.lit(isolated).alias("isolated"),
                                               "expected_cost", "operating_cost", "shed_mwh")
