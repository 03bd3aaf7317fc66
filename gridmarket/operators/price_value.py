"""What output and storage are worth at historic day-ahead prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.operators import capacity_plans as cp
from gridmarket.operators.clean import HOURS_PER_YEAR

SOURCES = ("offshore", "onshore", "solar")


def capture_prices(panel: DataFrame) -> DataFrame:
    """Revenue per MWh of each zone's renewable sources, beside the year's mean price.

    One aggregate over the panel gives all sources. ``value_factor`` is null
    without output or at a mean price of 0.
    """
    price = F.col("price")
    sums = [c for s in SOURCES for c in (
        F.sum(f"{s}_mwh").alias(f"{s}_energy"), F.sum(F.col(f"{s}_mwh") * price).alias(f"{s}_revenue"),
        F.coalesce(F.sum(F.when(price < 0, F.col(f"{s}_mwh"))), F.lit(0.0)).alias(f"{s}_negative"))]
    by_source = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"{s}_energy").alias("energy_mwh"),
                                   F.col(f"{s}_revenue").alias("revenue"), F.col(f"{s}_negative").alias("negative_price_mwh"))
                          for s in SOURCES])
    rows = (panel.groupBy("zone", "year").agg(F.avg(price).alias("mean_price"), *sums)
            .select("zone", "year", "mean_price", F.inline(by_source))
            .withColumn("capture_price", F.try_divide("revenue", "energy_mwh")))
    return rows.select("zone", "year", "source", "energy_mwh", "revenue", "capture_price", "mean_price",
                       F.try_divide("capture_price", "mean_price").alias("value_factor"), "negative_price_mwh")


def hourly_gain(prices: np.ndarray, change: np.ndarray, efficiency_in: float, efficiency_out: float) -> np.ndarray:
    """Greatest income of each hour (first axis) for each change of the store's level within -1 and 1.

    Charging and discharging at once changes no level; it is done as far as it pays.
    """
    price, change = prices[:, None], change[None, :]
    least_in, least_out = np.maximum(change, 0), np.maximum(-change, 0)
    both = (1 - np.abs(change)) * np.maximum(price * (efficiency_out - 1 / efficiency_in), 0)
    return price * (least_out * efficiency_out - least_in / efficiency_in) + both


def best_cycle(prices: np.ndarray, efficiency_in: float, efficiency_out: float, energy: float) -> float:
    """Greatest profit of a store of 1 MW and ``energy`` MWh over a year that ends at the level it began with.

    An optimal schedule only visits levels a whole number of MWh from empty or
    full. Each hour is a table of the best gain between two such levels; tables
    of neighbouring hours are merged in pairs until one covers the year.
    """
    whole = np.arange(int(np.floor(energy)) + 1, dtype=float)
    levels = np.unique(np.round(np.concatenate([whole, energy - whole]), 9))
    change = levels[None, :] - levels[:, None]
    gain = hourly_gain(prices, np.clip(change, -1, 1).ravel(), efficiency_in, efficiency_out)
    gain = np.where(np.abs(change) <= 1 + 1e-9, gain.reshape(-1, *change.shape), -np.inf)
    while len(gain) > 1:
        odd = gain[len(gain) // 2 * 2:]
        first, second = gain[0:len(gain) // 2 * 2:2], gain[1::2]
        merged = np.full_like(first, -np.inf)
        for middle in range(len(levels)):
            np.maximum(merged, first[:, :, middle, None] + second[:, None, middle, :], out=merged)
        gain = np.concatenate([merged, odd])
    return float(np.diagonal(gain[0]).max())


def storage_arbitrage(prices: DataFrame, tech_params: DataFrame, energy_hours: float = 4.0,
                      rate: float = cp.DEFAULT_RATE, hours: int = HOURS_PER_YEAR) -> DataFrame:
    """Greatest yearly profit of a 1 MW store per market, complete year and storage technology.

    The store doesn't move prices. Each market-year is one small task; the
    technologies come from the fixed-size parameter table.
    """
    stores = tech_params.where("kind = 'storage' and efficiency_in > 0 and efficiency_out > 0").select(
        "technology", "efficiency_in", "efficiency_out").collect()
    known = [(s.technology, s.efficiency_in, s.efficiency_out) for s in stores]

    def value(year: pd.DataFrame) -> pd.DataFrame:
        ordered = year.sort_values("hour_of_year")["price"].to_numpy(float)
        rows = [(year["market"].iloc[0], year["year"].iloc[0], name, best_cycle(ordered, e_in, e_out, energy_hours))
                for name, e_in, e_out in known] if len(ordered) == hours else []
        return pd.DataFrame(rows, columns=["market", "year", "technology", "profit"])

    profits = prices.select("market", "year", "hour_of_year", "price").groupBy("market", "year").applyInPandas(
        value, "market string, year int, technology string, profit double")
    cost = F.col("annual_per_mw_in") + F.col("annual_per_mw_out") + F.lit(float(energy_hours)) * F.col("annual_per_mwh")
    unit = cp.annuity_factors(tech_params, rate).select("technology", cost.alias("annual_cost"))
    return profits.join(F.broadcast(unit), "technology").select(
        "market", "year", "technology", "profit", "annual_cost", (F.col("profit") - F.col("annual_cost")).alias("net"))
