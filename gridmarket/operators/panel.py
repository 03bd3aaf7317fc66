"""The hourly zone panel and the views derived from it.

One row per zone, weather year and hour of year with load, renewable output,
the zone's market price, installed capacity, availability (output over
capacity) and the linear inverse demand curve through the observed point.

Scale: generation and load are each partitioned by ``(zone, year)`` by the
cleaning step and joined on ``(zone, year, hour_of_year)``; prices join on the
zone's ``(market, year, hour_of_year)``. Capacity (one row per zone-year) and
the zone registry (one row per zone) are far smaller than the hourly rows and
are left to adaptive execution, which broadcasts them only when their measured
size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.formulas import demand_intercept, demand_slope, safe_ratio
from gridmarket.operators.clean import (HOURS_PER_YEAR, clean_capacity, clean_generation,
                                        clean_load, clean_prices)

DEFAULT_ELASTICITY = -0.2

PANEL_COLUMNS = ["zone", "year", "hour_of_year", "start_ts", "month", "day", "load_mwh",
                 "offshore_mwh", "onshore_mwh", "solar_mwh", "price", "offshore_mw", "onshore_mw",
                 "solar_mw", "offshore_availability", "onshore_availability", "solar_availability",
                 "demand_intercept", "demand_slope"]

# Panel columns a caller may pick for inspection charts.
INSPECTABLE = [c for c in PANEL_COLUMNS if c not in ("zone", "year", "hour_of_year", "start_ts")]


def _with_hours(df: DataFrame, series: str) -> DataFrame:
    """Add the series-year's hour count; reuses the (series, year) partitioning."""
    return df.withColumn("n_hours", F.count(F.lit(1)).over(Window.partitionBy(series, "year")))


def assemble_panel(gen: DataFrame, load: DataFrame, prices: DataFrame, capacity: DataFrame,
                   registry: DataFrame, elasticity: float = DEFAULT_ELASTICITY,
                   hours: int = HOURS_PER_YEAR) -> tuple[DataFrame, DataFrame]:
    """Join cleaned series into the panel; returns ``(panel, quarantine)``.

    A zone-year enters only when its generation, load and market price series
    each have ``hours`` hours and a capacity row exists. ``quarantine`` lists
    the other zone-years present in any input, with the reasons.
    """
    g = _with_hours(gen, "zone").withColumnRenamed("n_hours", "gen_hours")
    l = _with_hours(load, "zone").select("zone", "year", "hour_of_year", "load_mwh",
                                         F.col("n_hours").alias("load_hours"))
    p = _with_hours(prices, "market").select("market", "year", "hour_of_year", "price",
                                             F.col("n_hours").alias("price_hours"))
    # One market can hold most zones: dealing its prices out by hour as well keeps
    # the join from gathering all its hours of a year in one task.
    p = p.where(F.col("price_hours") == hours).repartition("market", "year", "hour_of_year")
    zones = registry.select("zone", "market")
    cap = capacity.select("zone", "year", "offshore_mw", "onshore_mw", "solar_mw")
    joined = (g.where(F.col("gen_hours") == hours)
              .join(l.where(F.col("load_hours") == hours), ["zone", "year", "hour_of_year"])
              .join(zones, "zone")
              .join(p, ["market", "year", "hour_of_year"])
              .join(cap, ["zone", "year"]))
    panel = joined.select(
        "zone", "year", "hour_of_year", "start_ts", "month", "day", "load_mwh",
        "offshore_mwh", "onshore_mwh", "solar_mwh", "price", "offshore_mw", "onshore_mw", "solar_mw",
        safe_ratio(F.col("offshore_mwh"), F.col("offshore_mw")).alias("offshore_availability"),
        safe_ratio(F.col("onshore_mwh"), F.col("onshore_mw")).alias("onshore_availability"),
        safe_ratio(F.col("solar_mwh"), F.col("solar_mw")).alias("solar_availability"),
        demand_intercept(F.col("price"), elasticity).alias("demand_intercept"),
        demand_slope(F.col("price"), F.col("load_mwh"), elasticity).alias("demand_slope"),
    )
    quarantine = _quarantine(gen, load, prices, capacity, registry, hours)
    return panel, quarantine


def _quarantine(gen: DataFrame, load: DataFrame, prices: DataFrame, capacity: DataFrame,
                registry: DataFrame, hours: int) -> DataFrame:
    """Zone-years left out of the panel, with every reason that applies."""
    g = gen.groupBy("zone", "year").agg(F.count(F.lit(1)).alias("gen_hours"))
    l = load.groupBy("zone", "year").agg(F.count(F.lit(1)).alias("load_hours"))
    p = prices.groupBy("market", "year").agg(F.count(F.lit(1)).alias("price_hours"))
    c = capacity.select("zone", "year", F.lit(True).alias("has_capacity"))
    zy = g.join(l, ["zone", "year"], "full").join(c, ["zone", "year"], "full")
    zy = zy.join(registry.select("zone", "market"), "zone", "left").join(p, ["market", "year"], "left")
    reasons = F.concat_ws("; ", F.array_compact(F.array(
        F.when(F.coalesce(F.col("gen_hours"), F.lit(0)) != hours,
               F.format_string("generation has %d hours", F.coalesce(F.col("gen_hours"), F.lit(0)))),
        F.when(F.coalesce(F.col("load_hours"), F.lit(0)) != hours,
               F.format_string("load has %d hours", F.coalesce(F.col("load_hours"), F.lit(0)))),
        F.when(F.col("market").isNull(), F.lit("zone not in registry")),
        F.when(F.col("market").isNotNull() & (F.coalesce(F.col("price_hours"), F.lit(0)) != hours),
               F.format_string("market price has %d hours", F.coalesce(F.col("price_hours"), F.lit(0)))),
        F.when(F.col("has_capacity").isNull(), F.lit("no capacity row")),
    )))
    return zy.select("zone", "year", reasons.alias("reason")).where(F.col("reason") != "")


def build_panel_frame(tables, elasticity: float = DEFAULT_ELASTICITY) -> tuple[DataFrame, DataFrame]:
    """Panel and quarantine straight from the raw exports of ``tables`` (lazy)."""
    return assemble_panel(
        clean_generation(tables.gen_export), clean_load(tables.load_export),
        clean_prices(tables.price_export), clean_capacity(tables.capacity_export),
        tables.zone_registry, elasticity)


def availability(panel: DataFrame) -> DataFrame:
    """Share of installed capacity producing per zone-hour and source."""
    return panel.select("zone", "year", "hour_of_year", "offshore_availability",
                        "onshore_availability", "solar_availability")


def inverse_demand(panel: DataFrame) -> DataFrame:
    """Demand curve P = a + bQ per zone-hour (computed with the panel's elasticity)."""
    return panel.select("zone", "year", "hour_of_year", "demand_intercept", "demand_slope")


def availability_summary(panel: DataFrame) -> DataFrame:
    """Mean availabilities and curve parameters, total load and null-availability hours."""
    any_null = (F.col("offshore_availability").isNull() | F.col("onshore_availability").isNull()
                | F.col("solar_availability").isNull())
    return panel.groupBy("zone", "year").agg(
        F.avg("offshore_availability").alias("mean_offshore_availability"),
        F.avg("onshore_availability").alias("mean_onshore_availability"),
        F.avg("solar_availability").alias("mean_solar_availability"),
        F.avg("demand_intercept").alias("mean_demand_intercept"),
        F.avg("demand_slope").alias("mean_demand_slope"),
        F.sum("load_mwh").alias("load_mwh"),
        F.count_if(any_null).cast("long").alias("n_null_availability"))


# Panel availability column of each generation technology; Loss of Load is always available.
AVAILABILITY_OF = {"Wind offshore": "offshore_availability", "Wind onshore": "onshore_availability",
                   "Photovoltaics": "solar_availability"}
LOSS_OF_LOAD = "Loss of Load"


def availability_long(panel: DataFrame) -> DataFrame:
    """Availability per zone-hour and generation technology, Loss of Load at 1.0."""
    wide = panel.select("zone", "year", "hour_of_year", "load_mwh", "demand_intercept",
                        "demand_slope",
                        *[F.col(c).alias(t) for t, c in AVAILABILITY_OF.items()],
                        F.lit(1.0).alias(LOSS_OF_LOAD))
    techs = [*AVAILABILITY_OF, LOSS_OF_LOAD]
    long = wide.unpivot(["zone", "year", "hour_of_year", "load_mwh", "demand_intercept", "demand_slope"],
                        techs, "technology", "availability")
    return long.select("zone", "year", "hour_of_year", "technology", "availability", "load_mwh",
                       "demand_intercept", "demand_slope")


DEFAULT_INSPECTION = ["load_mwh", "onshore_mwh", "solar_mwh", "price"]


def inspection_series(panel: DataFrame, zone: str, year: int, month: int,
                      columns: list[str] | None = None) -> DataFrame:
    """Chosen panel columns by hour for one zone, year and month, in hour order."""
    cols = list(columns or DEFAULT_INSPECTION)
    unknown = [c for c in cols if c not in INSPECTABLE]
    if unknown:
        raise ValueError(f"unknown panel columns: {unknown}")
    return (panel.where((F.col("zone") == zone) & (F.col("year") == year) & (F.col("month") == month))
            .select("hour_of_year", "start_ts", *cols).orderBy("hour_of_year"))


def dimension_values(panel: DataFrame, runs: DataFrame) -> DataFrame:
    """Sorted distinct zones, years, months of the panel and weather years of runs."""
    def dim(df: DataFrame, name: str, col: str, numeric: bool) -> DataFrame:
        return df.select(F.lit(name).alias("dimension"), F.col(col).cast("string").alias("value"),
                         (F.col(col).cast("long") if numeric else F.lit(None).cast("long")).alias("num")).distinct()
    dims = (dim(panel, "zone", "zone", False).unionByName(dim(panel, "year", "year", True))
            .unionByName(dim(panel, "month", "month", True)).unionByName(dim(runs, "run_year", "year", True)))
    # Few distinct values per dimension, so this window is tiny.
    w = Window.partitionBy("dimension").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return dims.where(F.col("value").isNotNull()).select(
        "dimension", "value", F.row_number().over(w).alias("rank"))


def renewable_surplus_summary(panel: DataFrame) -> DataFrame:
    """Hours and energy of renewable surplus and shortfall against load per zone-year."""
    ren = F.col("offshore_mwh") + F.col("onshore_mwh") + F.col("solar_mwh")
    load = F.col("load_mwh")
    return panel.groupBy("zone", "year").agg(
        F.count_if(ren > load).cast("long").alias("surplus_hours"),
        F.count_if(ren < load).cast("long").alias("deficit_hours"),
        F.coalesce(F.sum(F.when(ren > load, ren - load)), F.lit(0.0)).alias("surplus_mwh"),
        F.coalesce(F.sum(F.when(load > ren, load - ren)), F.lit(0.0)).alias("deficit_mwh"),
        F.count_if(F.col("price") <= 0).cast("long").alias("nonpositive_price_hours"),
        F.sum(load).alias("load_mwh"),
        F.sum(ren).alias("renewable_mwh"))
