"""Hourly clearing rules on hand-built zone-hours: worked examples and brute-force optima."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from gridmarket.plans import clearing
from gridmarket.plans.supply import Step

PENALTY = 1_000_000.0


def _steps(costs: list[float]) -> list[Step]:
    names = ["Wind offshore", "Wind onshore", "Photovoltaics", "Loss of Load"]
    return [Step(names[i], c, i) for i, c in enumerate(costs)]


def _hourly(spark, rows, n_steps: int):
    """rows: (plan_id, year, system_id, zone, hour, load, a, b, u0, u1, ...)."""
    fields = [("plan_id", T.LongType()), ("year", T.IntegerType()), ("system_id", T.LongType()),
              ("zone", T.StringType()), ("hour_of_year", T.IntegerType()), ("load_mwh", T.DoubleType()),
              ("a", T.DoubleType()), ("b", T.DoubleType())] + [(f"u{i}", T.DoubleType()) for i in range(n_steps)]
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    return spark.createDataFrame([tuple(float(v) if i >= 5 and v is not None else v for i, v in enumerate(r))
                                  for r in rows], schema)


def test_isolated_worked_example(spark):
    steps = _steps([1.0, 1000.0])
    df = _hourly(spark, [(1, 2020, 1, "Z", 1, 50, None, None, 20, 100)], 2)
    (r,) = clearing.dispatch_isolated(df, steps).collect()
    assert (r.offshore_mwh, r.onshore_mwh, r.shed_mwh, r.price) == (20.0, 30.0, 0.0, 1000.0)
    assert r.operating_cost == 20.0 + 30.0 * 1000.0


def _merit(load, us, costs):
    """Brute-force isolated dispatch: groups of equal cost filled cheapest first, pro rata inside."""
    out = [0.0] * len(us)
    rest = load
    for c in sorted(set(costs)):
        idx = [i for i, ci in enumerate(costs) if ci == c]
        size = sum(us[i] for i in idx)
        take = min(max(rest, 0.0), size)
        for i in idx:
            out[i] = take * us[i] / size if size > 0 else 0.0
        rest -= take
    shed = max(0.0, load - sum(us))
    used = [costs[i] for i in range(len(us)) if out[i] > 0]
    price = PENALTY if shed > 0 else (max(used) if used else 0.0)
    return out, shed, price, sum(c * o for c, o in zip(costs, out)) + PENALTY * shed


def test_isolated_against_brute_force(spark):
    rng = random.Random(3)
    costs = [0.0, 5.0, 5.0, PENALTY]
    steps = _steps(costs)
    rows = []
    for h in range(1, 201):
        us = [rng.choice([0.0, rng.uniform(0, 60)]) for _ in costs]
        rows.append((1, 2020, 1, "Z", h, rng.choice([0.0, rng.uniform(0, 200)]), None, None, *us))
    got = {r.hour_of_year: r for r in clearing.dispatch_isolated(_hourly(spark, rows, 4), steps).collect()}
    for row in rows:
        out, shed, price, cost = _merit(row[5], list(row[8:]), costs)
        r = got[row[4]]
        for s, o in zip(steps, out):
            assert r[s.out] == pytest.approx(o, abs=1e-9)
        assert r.shed_mwh == pytest.approx(shed, abs=1e-9)
        assert r.price == price
        assert r.operating_cost == pytest.approx(cost, rel=1e-12, abs=1e-6)


def test_coupled_worked_example(spark):
    steps = _steps([1.0, 1000.0])
    df = _hourly(spark, [(1, 2020, 1, "A", 1, 60, None, None, 100, 0),
                         (1, 2020, 1, "B", 1, 50, None, None, 20, 100)], 2)
    got = {r.zone: r for r in clearing.dispatch_coupled(df, steps).collect()}
    assert (got["A"].price, got["B"].price) == (1.0, 2.0)
    assert got["A"].system_cost == pytest.approx(140.0) and got["B"].system_cost == pytest.approx(140.0)


def _min_cost_flow(loads, supplies, tau):
    """Exact least cost with trade by unit augmentation on a residual graph (integer data).

    Nodes: source, one per step (zone, cost, size), one per zone, sink. A step
    serves its own zone at cost c, any other at c + tau; unmet load is shed.
    """
    zones = sorted(loads)
    steps = [(z, c, u) for z, lst in supplies.items() for c, u in lst]
    n = 2 + len(steps) + len(zones)
    src, sink = 0, n - 1
    cap, cost, adj = {}, {}, [[] for _ in range(n)]

    def edge(a, b, c, w):
        for x, y, cc, ww in ((a, b, c, w), (b, a, 0, -w)):
            if (x, y) not in cap:
                adj[x].append(y)
                cap[(x, y)], cost[(x, y)] = 0, ww
            cap[(x, y)] += cc

    for i, (z, c, u) in enumerate(steps):
        edge(src, 1 + i, u, 0.0)
        for j, zz in enumerate(zones):
            edge(1 + i, 1 + len(steps) + j, u, c + (0.0 if zz == z else tau))
    for j, zz in enumerate(zones):
        edge(1 + len(steps) + j, sink, loads[zz], 0.0)
    total = 0.0
    served = 0
    while True:
        dist = [float("inf")] * n
        prev = [None] * n
        dist[src] = 0.0
        for _ in range(n):
            changed = False
            for x in range(n):
                if dist[x] == float("inf"):
                    continue
                for y in adj[x]:
                    if cap[(x, y)] > 0 and dist[x] + cost[(x, y)] < dist[y] - 1e-12:
                        dist[y], prev[y], changed = dist[x] + cost[(x, y)], x, True
            if not changed:
                break
        if dist[sink] == float("inf") or dist[sink] >= PENALTY:
            break
        y = sink
        while y != src:
            x = prev[y]
            cap[(x, y)] -= 1
            cap[(y, x)] += 1
            y = x
        total += dist[sink]
        served += 1
    return total + PENALTY * (sum(loads.values()) - served)


def test_coupled_cost_against_min_cost_flow(spark):
    rng = random.Random(11)
    costs = [0.0, 3.0, 40.0]
    steps = _steps(costs)
    rows, cases = [], {}
    for h in range(1, 41):
        zones = ["A", "B", "C"][: rng.choice([2, 3])]
        loads = {z: rng.randint(0, 30) for z in zones}
        supplies = {z: [(c, rng.choice([0, rng.randint(0, 25)])) for c in costs] for z in zones}
        cases[h] = (loads, supplies)
        for z in zones:
            rows.append((1, 2020, 1, z, h, loads[z], None, None, *[u for _, u in supplies[z]]))
    got = {(r.hour_of_year, r.zone): r for r in clearing.dispatch_coupled(_hourly(spark, rows, 3), steps).collect()}
    for h, (loads, supplies) in cases.items():
        want = _min_cost_flow(loads, supplies, 1.0)
        for z in loads:
            assert got[(h, z)].system_cost == pytest.approx(want, rel=1e-9, abs=1e-6), (h, loads, supplies)


def test_cournot_worked_example(spark):
    steps = _steps([1.0])
    rows = [(1, 2020, 1, z, 1, 0, 300, -2.5, 1e9) for z in "ABCD"]
    got = {(r.zone, r.firm): r for r in clearing.clear_cournot(_hourly(spark, rows, 1), steps).collect()}
    assert got[("A", "A")].price == pytest.approx(61.4)
    assert got[("A", "A")].sales_mwh == pytest.approx(24.16)
    assert got[("A", "B")].sales_mwh == pytest.approx(23.76)


def test_competitive_isolated_worked_example(spark):
    steps = _steps([1.0])
    df = _hourly(spark, [(1, 2020, 1, "Z", 1, 0, 300, -2.5, 200), (1, 2020, 1, "Z", 2, 0, 300, -2.5, 80),
                         (1, 2020, 1, "Z", 3, 0, None, None, 80)], 1)
    got = {r.hour_of_year: r for r in clearing.clear_competitive_isolated(df, steps).collect()}
    assert got[1].sales_mwh == pytest.approx(119.6) and got[1].price == pytest.approx(1.0)
    assert got[1].welfare == pytest.approx(17880.2)
    assert got[2].sales_mwh == pytest.approx(80.0) and got[2].price == pytest.approx(100.0)
    assert got[3].sales_mwh is None


def test_competitive_coupled_worked_example(spark):
    steps = _steps([1.0])
    df = _hourly(spark, [(1, 2020, 1, "A", 1, 0, 300, -2.5, 200), (1, 2020, 1, "B", 1, 0, 300, -2.5, 0)], 1)
    got = {r.zone: r for r in clearing.clear_competitive_coupled(df, steps).collect()}
    assert (got["A"].price, got["B"].price) == (pytest.approx(49.5), pytest.approx(50.5))
    assert got["A"].net_export_mwh == pytest.approx(99.8)


def _argmax_concave(f, lo, hi, iters=200):
    for _ in range(iters):
        m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        if f(m1) < f(m2):
            lo = m1
        else:
            hi = m2
    return f(0.5 * (lo + hi))


def _zone_welfare(a, b, steps, x):
    """Best a·Q + ½·b·Q² - merit cost(Q + x) of one zone exporting x."""
    cap = sum(u for _, u in steps)

    def cost(g):
        total, rest = 0.0, g
        for c, u in sorted(steps):
            take = min(rest, u)
            total += c * take
            rest -= take
        return total

    lo, hi = max(0.0, -x), cap - x
    if hi < lo - 1e-12:
        return float("-inf")
    return _argmax_concave(lambda q: a * q + 0.5 * b * q * q - cost(q + x), lo, max(lo, hi))


def test_competitive_coupled_welfare_against_brute_force(spark):
    rng = random.Random(19)
    costs = [0.0, 20.0, 60.0]
    steps = _steps(costs)
    rows, cases = [], {}
    for h in range(1, 41):
        zones = {}
        for z in "AB":
            a, b = rng.uniform(60, 300), -rng.uniform(0.3, 3.0)
            zones[z] = (a, b, [(c, rng.choice([0.0, rng.uniform(0, 120)])) for c in costs])
            rows.append((1, 2020, 1, z, h, 0, a, b, *[u for _, u in zones[z][2]]))
        cases[h] = zones
    got = {(r.hour_of_year, r.zone): r for r in
           clearing.clear_competitive_coupled(_hourly(spark, rows, 3), steps).collect()}
    for h, zones in cases.items():
        (aa, ba, sa), (ab, bb, sb) = zones["A"], zones["B"]
        lo, hi = -sum(u for _, u in sb), sum(u for _, u in sa)
        best = _argmax_concave(lambda x: _zone_welfare(aa, ba, sa, x) + _zone_welfare(ab, bb, sb, -x) - abs(x),
                               lo, hi)
        w = got[(h, "A")].system_welfare
        assert w == pytest.approx(best, rel=1e-6, abs=1e-3), (h, zones)
        assert w >= got[(h, "A")].iso_welfare + got[(h, "B")].iso_welfare - 1e-6


def test_competitive_coupled_never_below_isolated(spark):
    rng = random.Random(23)
    costs = [0.0, 10.0, 10.0, 45.0]
    steps = _steps(costs)
    rows = []
    for h in range(1, 121):
        for z in "ABC":
            rows.append((1, 2020, 1, z, h, 0, rng.uniform(20, 300), -rng.uniform(0.2, 4.0),
                         *[rng.choice([0.0, 0.0, rng.uniform(0, 90)]) for _ in costs]))
    out = clearing.clear_competitive_coupled(_hourly(spark, rows, 4), steps).collect()
    by_hour = {}
    for r in out:
        by_hour.setdefault(r.hour_of_year, []).append(r)
    for h, rs in by_hour.items():
        assert abs(sum(r.net_export_mwh for r in rs)) < 1e-6, h
        assert rs[0].system_welfare >= sum(r.iso_welfare for r in rs) - 1e-6, h


def test_monopoly_worked_example_and_profit_maximum(spark):
    steps = _steps([1.0, 30.0, 90.0])
    rng = random.Random(29)
    rows = [(1, 2020, 1, "Z", 1, 0, 300, -2.5, 200, 0, 0)]
    for h in range(2, 61):
        rows.append((1, 2020, 1, "Z", h, 0, rng.uniform(20, 300), -rng.uniform(0.2, 4.0),
                     *[rng.choice([0.0, rng.uniform(0, 120)]) for _ in range(3)]))
    got = {r.hour_of_year: r for r in clearing.clear_monopoly(_hourly(spark, rows, 3), steps).collect()}
    assert got[1].sales_mwh == pytest.approx(59.8) and got[1].price == pytest.approx(150.5)
    for row in rows:
        a, b, us = row[6], row[7], list(zip([1.0, 30.0, 90.0], row[8:]))

        def profit(q):
            cost, rest = 0.0, q
            for c, u in us:
                take = min(rest, u)
                cost += c * take
                rest -= take
            return (a + b * q) * q - cost

        best = _argmax_concave(profit, 0.0, sum(u for _, u in us))
        r = got[row[4]]
        assert r.profit == pytest.approx(best, rel=1e-7, abs=1e-4)
        assert r.welfare == pytest.approx(a * r.sales_mwh + 0.5 * b * r.sales_mwh ** 2 - (r.price * r.sales_mwh - r.profit),
                                          rel=1e-9, abs=1e-6)


def test_coupled_welfare_without_a_curve_and_with_fractional_costs(spark):
    """Net exports add up to 0 and welfare is best for costs that τ rounds, also when a zone has no demand curve."""
    rng = random.Random(37)
    costs = [0.5, 0.9, 60.1]
    rows, cases = [], {}
    for h in range(1, 41):
        zones = {z: (rng.uniform(2, 300), -rng.uniform(0.3, 3.0), [(c, rng.choice([0.0, rng.uniform(0, 120)])) for c in costs])
                 for z in "AB"}
        zones["C"] = (None, None, [(c, rng.choice([0.0, rng.uniform(0, 50)])) for c in costs])
        cases[h] = zones
        rows += [(1, 2020, 1, z, h, 0, a, b, *[u for _, u in us]) for z, (a, b, us) in zones.items()]
    got = {}
    for r in clearing.clear_competitive_coupled(_hourly(spark, rows, 3), _steps(costs)).collect():
        got.setdefault(r.hour_of_year, {})[r.zone] = r
    for h, zones in cases.items():
        assert abs(sum(r.net_export_mwh for r in got[h].values())) < 1e-6, h
        assert got[h]["C"].sales_mwh == 0 and got[h]["C"].price is None

        def best_with(supplied):
            """Welfare of A and B when C sends ``supplied`` to A or B, whichever uses it better."""
            (aa, ba, sa), (ab, bb, sb), (_, _, sc) = (zones[z] for z in "ABC")
            cost, rest = 0.0, supplied
            for c, u in sorted(sc):
                cost += c * min(rest, u)
                rest -= min(rest, u)
            own = lambda x: _zone_welfare(aa, ba, sa, x) + _zone_welfare(ab, bb, sb, -x - supplied)
            # A's net export x runs from taking all of C and B to sending all it has.
            flows = lambda x: max(x, 0.0) + max(-x - supplied, 0.0) + supplied
            return _argmax_concave(lambda x: own(x) - flows(x), -supplied - sum(u for _, u in sb), sum(u for _, u in sa), 40) - cost

        best = _argmax_concave(best_with, 0.0, sum(u for _, u in zones["C"][2]), 30) if h <= 2 else None
        if best is not None:
            assert got[h]["A"].system_welfare == pytest.approx(best, rel=1e-4, abs=0.5), h
