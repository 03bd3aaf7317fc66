"""Hourly market clearing of a fixed capacity plan.

Hours are linked only by capacities and storage levels; with the plan given
and storage idle, every zone-hour (isolated) or system-hour (trading) clears
on its own. Isolated rules are column arithmetic on the wide step columns.
Trading rules find the system price of each hour from a few totals per cost
level. They work on arrays of many hours and plans at once (see
``system_hours``), so hours multiplied by plans are never shuffled.

Prices of trading regimes assume that the link limit does not bind (the
network is complete and lossless with one transport cost); audit the flows
when it might.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.formulas import clamp
from gridmarket.operators.schedules import DEFAULT_SHED_PENALTY, DEFAULT_TRANSPORT_COST
from gridmarket.plans.supply import Step, merit_order, total
from gridmarket.plans.system_hours import ZONE_KEYS, Block, SystemHours, once_per_hour, pair_rows, solve_systems, zone_rows

SCEN = ["plan_id", "year"]
SYSTEM_HOUR = ["plan_id", "year", "hour_of_year"]
# Net exports of less than this many MWh are rounding.
BALANCED = 1e-7
ZONE_HOUR = ["plan_id", "year", "zone", "hour_of_year"]


def _highest_cost_used(steps: list[Step], outputs: dict[str, Column]) -> Column:
    used = [F.when(outputs[s.out] > 0, F.lit(s.cost)) for s in steps]
    return F.coalesce(F.greatest(*used) if len(used) > 1 else used[0], F.lit(0.0)) if used else F.lit(0.0)


def dispatch_isolated(hourly: DataFrame, steps: list[Step], penalty: float = DEFAULT_SHED_PENALTY,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Least-cost dispatch per zone-hour without trade: merit order, shed the rest. Columns in ``keep`` are passed on."""
    outs = merit_order(steps, lambda s: F.col("load_mwh"))
    supply = total(F.col(s.u) for s in steps)
    shed = F.greatest(F.col("load_mwh") - supply, F.lit(0.0))
    df = hourly.select(*ZONE_HOUR, "system_id", *keep, "load_mwh", *[F.col(s.u) for s in steps],
                       *[c.alias(n) for n, c in outs.items()], shed.alias("shed_mwh"))
    o = {s.out: F.col(s.out) for s in steps}
    price = F.when(F.col("shed_mwh") > 0, F.lit(penalty)).otherwise(_highest_cost_used(steps, o))
    cost = total(F.lit(s.cost) * F.col(s.out) for s in steps) + F.lit(penalty) * F.col("shed_mwh")
    return df.select("*", price.alias("price"), cost.alias("operating_cost"))


def _merit_levels(size: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Output per cost level (last axis, cheapest first) when levels are filled up to ``target``."""
    # Sums up to the level before, not up to the level less its own size, which would leave rounding behind.
    cheaper = np.concatenate([np.zeros_like(size[..., :1]), np.cumsum(size, axis=-1)[..., :-1]], axis=-1)
    return np.minimum(np.maximum(target - cheaper, 0.0), size)


def _cost_levels(steps: list[Step], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct step costs in rising order, and the total size of the steps at each."""
    costs, level = np.unique([s.cost for s in steps], return_inverse=True)
    return costs, np.stack([size[:, :, level == i].sum(axis=2) for i in range(len(costs))], axis=2)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(np.broadcast(part, whole).shape), where=whole > 0)


def dispatch_coupled(hourly: DataFrame | SystemHours, steps: list[Step], tau: float = DEFAULT_TRANSPORT_COST,
                     penalty: float = DEFAULT_SHED_PENALTY, with_inputs: bool = False) -> DataFrame:
    """Least-cost dispatch per system-hour with free trade.

    Each step splits into what the isolated dispatch uses at home (cost c) and
    the rest (cost c + τ, since it must be shipped). Total load is filled from
    the pooled levels in cost order; λ is the dearest level used and a zone's
    price is its isolated price clamped to [λ - τ, λ]. A partly used level is
    shared pro rata, and shedding goes to zones in proportion to their deficit.
    ``hour_cost`` is the system's cost on one row of each system-hour and 0 on the others.
    ``with_inputs`` adds each row's u<i>.
    """
    def solve(block: Block) -> dict[str, np.ndarray]:
        load, (costs, size) = block.load, _cost_levels(steps, block.size)
        home = _merit_levels(size, load[:, :, None])
        own_price = np.where(load > size.sum(axis=2), penalty, np.where(home > 0, costs, 0.0).max(axis=2))
        levels = np.unique([*costs, *(costs + tau)])
        amount = np.zeros((*load.shape, len(levels)))
        amount[:, :, np.searchsorted(levels, costs)] += home
        amount[:, :, np.searchsorted(levels, costs + tau)] += size - home
        pooled, total_load = amount.sum(axis=1), load.sum(axis=1, keepdims=True)
        used = _merit_levels(pooled, total_load)
        lacking = np.maximum(total_load - pooled.sum(axis=1, keepdims=True), 0.0)
        dearest = np.where(used > 0, levels, 0.0).max(axis=1, keepdims=True)
        cost = (used * levels).sum(axis=1, keepdims=True) + penalty * lacking
        generation = (amount * _share(used, pooled)[:, None, :]).sum(axis=2)
        deficit = np.maximum(load - generation, 0.0)
        shed = lacking * _share(deficit, deficit.sum(axis=1, keepdims=True))
        return zone_rows(block, {
            "load_mwh": load, "generation_mwh": generation, "net_import_mwh": load - generation - shed, "shed_mwh": shed,
            "price": np.minimum(np.maximum(own_price, dearest - tau), dearest), "system_cost": cost,
            "hour_cost": once_per_hour(cost, load.shape),
            **({s.u: block.size[:, :, i] for i, s in enumerate(steps)} if with_inputs else {})})

    schema = (f"{ZONE_KEYS}, load_mwh double, generation_mwh double, net_import_mwh double, shed_mwh double, price double, "
              "system_cost double, hour_cost double")
    if with_inputs:
        schema += "".join(f", {s.u} double" for s in steps)
    return solve_systems(hourly, steps, solve, schema)


def _curve_target(slope_factor: float):
    """Quantity at which the demand curve (or marginal revenue) meets a step's cost."""
    return lambda s: F.greatest((F.lit(s.cost) - F.col("a")) / (F.lit(slope_factor) * F.col("b")), F.lit(0.0))


def _welfare(q: Column, gen_cost: Column) -> Column:
    return F.col("a") * q + F.lit(0.5) * F.col("b") * q * q - gen_cost


def clear_competitive_isolated(hourly: DataFrame, steps: list[Step], keep: Sequence[str] = ()) -> DataFrame:
    """Welfare optimum per zone-hour without trade against P = a + bQ.

    Group output = clamp(max(0, (c - a)/b) - B, 0, size): every step cheaper
    than the price runs. Null curves give null outputs. Columns in ``keep`` are passed on.
    """
    has_curve = F.col("b").isNotNull() & F.col("a").isNotNull()
    outs = {n: F.when(has_curve, c) for n, c in merit_order(steps, _curve_target(1.0)).items()}
    df = hourly.select(*ZONE_HOUR, *keep, "a", "b", *[F.col(s.u) for s in steps],
                       *[c.alias(n) for n, c in outs.items()])
    q = total(F.col(s.out) for s in steps)
    cost = total(F.lit(s.cost) * F.col(s.out) for s in steps)
    df = df.select("*", q.alias("sales_mwh"), cost.alias("gen_cost"))
    return df.select("*", (F.col("a") + F.col("b") * F.col("sales_mwh")).alias("price"),
                     _welfare(F.col("sales_mwh"), F.col("gen_cost")).alias("welfare"))


def clear_monopoly(hourly: DataFrame, steps: list[Step], keep: Sequence[str] = ()) -> DataFrame:
    """Cournot without trade: the zone's one firm produces where marginal revenue
    a + 2bQ meets cost, so group output uses (c - a)/(2b); price stays a + bQ.
    Columns in ``keep`` are passed on."""
    has_curve = F.col("b").isNotNull() & F.col("a").isNotNull()
    outs = {n: F.when(has_curve, c) for n, c in merit_order(steps, _curve_target(2.0)).items()}
    df = hourly.select(*ZONE_HOUR, *keep, "a", "b", *[c.alias(n) for n, c in outs.items()])
    q = total(F.col(s.out) for s in steps)
    cost = total(F.lit(s.cost) * F.col(s.out) for s in steps)
    df = df.select("*", q.alias("sales_mwh"), cost.alias("gen_cost"))
    price = F.col("a") + F.col("b") * F.col("sales_mwh")
    return df.select(*ZONE_HOUR, *keep, *[s.out for s in steps], "a", "b", "sales_mwh", price.alias("price"),
                     (price * F.col("sales_mwh") - F.col("gen_cost")).alias("profit"),
                     _welfare(F.col("sales_mwh"), F.col("gen_cost")).alias("welfare"))


def _supply_below(costs: np.ndarray, size: np.ndarray, price: np.ndarray, strict: bool) -> np.ndarray:
    """Total size of levels with cost < price (strict) or <= price."""
    runs = costs < price[:, :, None] if strict else costs <= price[:, :, None]
    return np.where(runs, size, 0.0).sum(axis=2)


def _snap_to_costs(price: np.ndarray, costs: np.ndarray, rel: float = 1e-9) -> np.ndarray:
    """``price`` replaced by a step cost that it equals up to rounding.

    An isolated price a + bQ on a partly used step equals that step's cost
    only up to rounding; a price a hair above the cost would count the step
    as cheaper than the price and break the monotone net-export curve.
    """
    for c in costs:
        price = np.where(np.abs(price - c) <= rel * max(1.0, abs(c)), c, price)
    return price


def _trading_price(a: np.ndarray, b: np.ndarray, p0: np.ndarray, costs: np.ndarray, size: np.ndarray, tau: float) -> np.ndarray:
    """λ of each system-hour: where the zones' net exports sum to 0 (see ``clear_competitive_coupled``)."""
    bought = np.maximum((p0 - a) / b, 0.0)
    own = p0[:, :, None]
    none = np.zeros_like(size)
    # (place, jump, slope change) of each zone's breakpoints.
    points = [
        (np.where(costs < own, costs, costs + tau), np.where(costs == own, 0.0, size), none),
        (own, (bought - _supply_below(costs, size, p0, True))[:, :, None], (1 / b)[:, :, None]),
        (own + tau, (_supply_below(costs, size, p0, False) - bought)[:, :, None], np.where(p0 < a, -1 / b, 0.0)[:, :, None]),
        (np.where(a > p0, a, p0)[:, :, None] + tau, none[:, :, :1], np.where(a > p0, 1 / b, 0.0)[:, :, None])]
    x, jump, bend = (np.concatenate([p[i] for p in points], axis=2).reshape(len(a), -1) for i in range(3))
    order = np.argsort(x, axis=1, kind="stable")
    x, jump, bend = (np.take_along_axis(v, order, axis=1) for v in (x, jump, bend))
    # With all zones importing (λ → -∞), net exports are Σ a/b + λ Σ -1/b.
    start, slope = (a / b).sum(axis=1, keepdims=True), (-1 / b).sum(axis=1, keepdims=True)
    jumps, bends = np.cumsum(jump, axis=1), np.cumsum(bend, axis=1)
    exports = start + slope * x + jumps + x * bends - np.cumsum(bend * x, axis=1)
    # Breakpoints at one place count together.
    new = np.concatenate([np.ones((len(x), 1), bool), x[:, 1:] != x[:, :-1]], axis=1)
    first = np.maximum.accumulate(np.where(new, np.arange(x.shape[1]), 0), axis=1)
    reached = (exports >= -BALANCED) & np.concatenate([new[:, 1:], np.ones((len(x), 1), bool)], axis=1)
    rows, k = np.arange(len(x)), np.where(reached.any(axis=1), reached.argmax(axis=1), x.shape[1] - 1)
    f = first[rows, k]
    before = exports[rows, k] - (jumps[rows, k] - jumps[rows, f] + jump[rows, f])
    slope_before = slope[:, 0] + bends[rows, f] - bend[rows, f]
    slope_after = slope[:, 0] + bends[rows, k]
    found = reached.any(axis=1)
    excess = np.where(found, np.maximum(before, 0.0), np.minimum(exports[rows, k], 0.0))
    return x[rows, k] - _share(excess, np.where(found, slope_before, slope_after))


def clear_competitive_coupled(hourly: DataFrame | SystemHours, steps: list[Step],
                              tau: float = DEFAULT_TRANSPORT_COST, with_inputs: bool = False) -> DataFrame:
    """Welfare optimum per system-hour with trade at transport cost τ.

    A zone with isolated price p0 imports at price λ when λ < p0, exports at
    λ - τ when λ > p0 + τ, and stays on its own in between, so its price is
    clamp(p0, λ - τ, λ). The system's net exports F(λ) are monotone and
    piecewise linear with jumps at supply steps. Each zone contributes a few
    breakpoints (jump, slope change); a running sum over the sorted
    breakpoints of the system-hour gives F at each one, and λ is its root.
    Zones at a jump share the remaining balance pro rata.

    A zone without a demand curve buys nothing and has a null price, but its
    steps still supply the other zones. ``hour_welfare`` is the system's
    welfare on one row of each system-hour and 0 on the others. ``with_inputs``
    adds each row's a, b and u<i>, and whether all zones of its system-hour have a falling curve.
    """
    def inputs(block: Block) -> dict[str, np.ndarray]:
        falling = (np.isfinite(block.a) & (block.b < 0)).all(axis=1, keepdims=True)
        return {"a": block.a, "b": block.b, "all_curved": falling, **{s.u: block.size[:, :, i] for i, s in enumerate(steps)}}

    def solve(block: Block) -> dict[str, np.ndarray]:
        costs, size = _cost_levels(steps, block.size)
        curved = np.isfinite(block.a) & np.isfinite(block.b)
        # Without a curve, demand ends just below the cheapest step: it never meets a supply.
        a, b = np.where(curved, block.a, costs.min() - 1.0), np.where(curved, block.b, -1.0)
        value = lambda q, cost: a * q + 0.5 * b * q * q - cost
        own = _merit_levels(size, np.maximum((costs - a[:, :, None]) / b[:, :, None], 0.0))
        q0 = own.sum(axis=2)
        p0 = _snap_to_costs(a + b * q0, costs)
        lam = _trading_price(a, b, p0, costs, size, tau)[:, None]
        # (cost + τ) - τ can round off the cost, which would leave the step at the margin out.
        price = _snap_to_costs(np.minimum(np.maximum(p0, lam - tau), lam), costs)
        sales = np.maximum((price - a) / b, 0.0)
        low = np.where((lam <= p0) | (lam > p0 + tau), _supply_below(costs, size, price, True) - sales, 0.0)
        high = np.where((lam < p0) | (lam >= p0 + tau), _supply_below(costs, size, price, False) - sales, 0.0)
        theta = np.minimum(np.maximum(_share(-low.sum(axis=1), (high - low).sum(axis=1)), 0.0), 1.0)[:, None]
        sent = low + theta * (high - low)
        made = sales + sent
        paid = (_merit_levels(size, made[:, :, None]) * costs).sum(axis=2) + tau * np.maximum(sent, 0.0)
        welfare = value(sales, paid).sum(axis=1, keepdims=True)
        return zone_rows(block, {
            "sales_mwh": sales, "generation_mwh": made, "net_export_mwh": sent, "price": np.where(curved, price, np.nan),
            "system_welfare": welfare, "iso_welfare": value(q0, (own * costs).sum(axis=2)),
            "hour_welfare": once_per_hour(welfare, sales.shape), **(inputs(block) if with_inputs else {})})

    schema = (f"{ZONE_KEYS}, sales_mwh double, generation_mwh double, net_export_mwh double, price double, "
              "system_welfare double, iso_welfare double, hour_welfare double")
    if with_inputs:
        schema += ", a double, b double, all_curved boolean" + "".join(f", {s.u} double" for s in steps)
    return solve_systems(hourly, steps, solve, schema)


def clear_cournot(hourly: DataFrame | SystemHours, steps: list[Step], tau: float = DEFAULT_TRANSPORT_COST) -> DataFrame:
    """Cournot equilibrium with trade at constant firm costs, per system-hour.

    Firms are the zones; a firm's unit cost is the lowest cost among its steps
    with size > 0, and its delivered cost to another zone is that plus τ.
    P_z = min over k ≥ 0 of (a + sum of the k lowest delivered costs)/(k + 1).
    One row per zone and firm.
    """
    costs = np.array([s.cost for s in steps], float)

    def solve(block: Block) -> dict[str, np.ndarray]:
        unit, zones = np.where(block.size > 0, costs, np.inf).min(axis=2), len(block.zones)
        delivered = unit[:, :, None] + tau * ~np.eye(zones, dtype=bool)  # (hour, firm, zone)
        a = np.where(np.isnan(block.b), np.nan, block.a)
        sums = a[:, None, :] + np.cumsum(np.sort(delivered, axis=1), axis=1)
        price = np.minimum(a, (sums / np.arange(2, zones + 2)[:, None]).min(axis=1))[:, None, :]
        return pair_rows(block, {"sales_mwh": np.maximum((price - delivered) / -block.b[:, None, :], 0.0), "price": price})

    return solve_systems(hourly, steps, solve, f"{ZONE_KEYS}, firm string, sales_mwh double, price double")
