"""Storage sizing and schedule totals on hand-built schedules."""

from __future__ import annotations

import random

import pandas as pd

from gridmarket.operators import schedules
from gridmarket.sources.tables import SCHEMAS


def test_storage_worked_example(spark):
    inj, ext = [10.0, 0.0, 0.0, 5.0], [0.0, 12.0, 3.0, 0.0]
    rows = [(1, "system", "Battery", "Z", h + 1, i, e, 99.0) for h, (i, e) in enumerate(zip(inj, ext))]
    df = spark.createDataFrame(rows, SCHEMAS["sched_storage"])
    levels = schedules.storage_levels(df).orderBy("hour_of_year").collect()
    assert [r.level_mwh for r in levels] == [15.0, 3.0, 0.0, 5.0]
    (r,) = schedules.size_storage(schedules.storage_levels(df)).collect()
    assert (r.energy_mwh, r.injection_mw, r.extraction_mw, r.net_mwh, r.cyclic) == (15.0, 10.0, 12.0, 0.0, True)


def test_storage_sizes_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for store in range(5):
        for h in range(1, 49):
            rows.append((store % 2, f"F{store}", "Hydrogen", "Z", h, rng.choice([0.0, rng.uniform(0, 9)]),
                         rng.choice([0.0, rng.uniform(0, 9)]), 0.0))
    df = spark.createDataFrame(rows, SCHEMAS["sched_storage"])
    got = {(r.run_id, r.firm): r for r in schedules.size_storage(schedules.storage_levels(df)).collect()}
    pdf = pd.DataFrame(rows, columns=SCHEMAS["sched_storage"].fieldNames())
    for (run, firm), g in pdf.groupby(["run_id", "firm"]):
        g = g.sort_values("hour_of_year")
        net = (g.injection_mwh - g.extraction_mwh).cumsum()
        r = got[(run, firm)]
        assert abs(r.energy_mwh - (net - net.min()).max()) < 1e-9
        assert abs(r.net_mwh - net.iloc[-1]) < 1e-9
        assert r.cyclic == (abs(net.iloc[-1]) <= 1e-6)
