"""Representative days: a few real days with weights that stand for a weather year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.operators.capacity_plans import complete_system_years
from gridmarket.operators.joins import bounded_broadcast

HOURS_PER_DAY = 24
FEATURES = ["load_mwh", "offshore_availability", "onshore_availability", "solar_availability"]


def day_distances(days: np.ndarray) -> np.ndarray:
    """Euclidean distance between every two rows."""
    return np.stack([np.sqrt(((days - day) ** 2).sum(axis=1)) for day in days])


def choose_days(distance: np.ndarray, k: int, least_gain: float = 1e-6) -> np.ndarray:
    """``k`` days that no single exchange improves by more than ``least_gain`` of total distance.

    Days are first added one by one where they help most; then the best
    exchange of a chosen day for another is made until none helps.
    """
    nearest = np.full(len(distance), np.inf)
    chosen: list[int] = []
    for _ in range(k):
        totals = np.minimum(nearest[:, None], distance).sum(axis=0)
        totals[chosen] = np.inf
        chosen.append(int(totals.argmin()))
        nearest = np.minimum(nearest, distance[:, chosen[-1]])
    while True:
        best, change = nearest.sum() - least_gain, None
        for place in range(k):
            others = chosen[:place] + chosen[place + 1:]
            without = distance[:, others].min(axis=1) if others else np.full(len(distance), np.inf)
            totals = np.minimum(without[:, None], distance).sum(axis=0)
            totals[chosen] = np.inf
            if totals.min() < best:
                best, change = totals.min(), (place, int(totals.argmin()))
        if change is None:
            return np.array(sorted(chosen))
        chosen[change[0]] = change[1]
        nearest = distance[:, chosen].min(axis=1)


def representative_days(panel: DataFrame, zone_registry: DataFrame, k: int = 12) -> DataFrame:
    """Each day of each system's complete weather years with the chosen day that stands for it.

    Days are compared by every zone's hourly load, as a share of its largest of
    the year, and availabilities (null counts 0). A system-year is one task: its
    days are a table of a few hundred rows whatever the number of systems.
    """
    if not 1 <= k <= 365:
        raise ValueError("k must be between 1 and 365")
    systems = bounded_broadcast(zone_registry.select("zone", "system_id"))
    years = bounded_broadcast(complete_system_years(panel, zone_registry))
    hours = (panel.join(systems, "zone").join(years, ["system_id", "year"])
             .select("system_id", "year", "zone", "hour_of_year", *FEATURES))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["zone", "hour_of_year"])
        zones = rows["zone"].nunique()
        values = rows[FEATURES].fillna(0.0).to_numpy(float).reshape(zones, -1, HOURS_PER_DAY, len(FEATURES)).copy()
        peak = values[..., 0].max(axis=(1, 2))[:, None, None]
        values[..., 0] = np.divide(values[..., 0], peak, out=np.zeros_like(values[..., 0]), where=peak != 0)
        distance = day_distances(values.transpose(1, 0, 2, 3).reshape(values.shape[1], -1))
        chosen = choose_days(distance, k)
        stands = chosen[distance[:, chosen].argmin(axis=1)]
        stands[chosen] = chosen
        gap = distance[np.arange(len(stands)), stands]
        return pd.DataFrame({
            "system_id": rows["system_id"].iloc[0], "year": rows["year"].iloc[0], "day": np.arange(1, len(stands) + 1),
            "representative": stands + 1, "distance": gap, "weight": np.bincount(stands, minlength=len(stands)),
            "total_distance": gap.sum()})

    return hours.groupBy("system_id", "year").applyInPandas(
        choose, "system_id bigint, year int, day int, representative int, distance double, weight bigint, "
                "total_distance double")
