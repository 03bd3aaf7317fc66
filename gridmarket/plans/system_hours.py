"""System-hours solved as arrays, for many plans at once.

The zones of a trading system must be cleared together. Multiplying their
hours by all candidate plans gives far more rows than the tables hold, so these
rows are never shuffled: hours and plans are dealt out by system, year and a
block of hours, and meet inside a task. There NumPy clears many hours and plans
side by side, and the results leave the task as they are found.

Each block of hours gets its own copy of the system's plans. A block has at least
as many hours as the system has plans, so there are never more copies than hours.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmarket.operators.clean import HOURS_PER_YEAR
from gridmarket.operators.joins import MOST_TASKS
from gridmarket.plans.supply import Step

# Functions are shipped to the Python workers by value, with the helpers of
# this package they call, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

# Hours dealt out together, at most.
BLOCK_HOURS = 168
# Rows that hours solved side by side may yield, and their zone-hours.
SOLVED_ROWS = 1 << 20
SOLVED_CELLS = 1 << 15
# Zone-hours of all plans for one task.
TASK_CELLS = 1 << 22

ZONE_KEYS = "plan_id bigint, year int, zone string, hour_of_year int"


@dataclass
class SystemHours:
    """Hours of each system's zones and the plans cleared in them, kept apart.

    ``hours`` has system_id, year, hour_of_year, zone, load_mwh, a, b and av<i>;
    ``plans`` has plan_id, system_id, year, zone and cap<i>.
    """
    hours: DataFrame
    plans: DataFrame


@dataclass
class Block:
    """Plan-hours (first axis) of a system's zones (second axis), with a size per supply step (third axis)."""
    plan_id: np.ndarray
    hour: np.ndarray
    zones: np.ndarray
    load: np.ndarray
    a: np.ndarray
    b: np.ndarray
    size: np.ndarray


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct texts and each row's place among them."""
    coded = column.combine_chunks().dictionary_encode()
    texts = np.array(coded.dictionary.to_pylist(), object)
    order = np.argsort(texts)
    return texts[order], np.argsort(order)[coded.indices.to_numpy(zero_copy_only=False)]


def _grid(rows: pa.Table, name: str, at: tuple[np.ndarray, ...], shape: tuple[int, ...], missing: float) -> np.ndarray:
    values = np.full(shape, missing)
    if name in rows.column_names:
        found = rows[name].to_numpy().astype(float)
        values[at] = np.where(np.isnan(found), missing, found)
    return values


def _blocks(rows: pa.Table, plans: pa.Table | None, steps: list[Step]) -> Iterator[Block]:
    """``rows`` of one system as dense blocks; hours that lack a zone come in blocks of their own."""
    zones, zone = _codes(rows["zone"])
    hours, hour = np.unique(rows["hour_of_year"].to_numpy(), return_inverse=True)
    at, shape = (hour, zone), (len(hours), len(zones))
    load, a, b = (_grid(rows, c, at, shape, missing) for c, missing in (("load_mwh", 0.0), ("a", np.nan), ("b", np.nan)))
    share = np.stack([_grid(rows, s.u if plans is None else f"av{s.index}", at, shape, 0.0) for s in steps], axis=2)
    there = np.zeros(shape, bool)
    there[at] = True
    if plans is None:
        ids, sizes, built = rows["plan_id"].to_numpy()[:1], np.ones((1, len(zones), len(steps))), np.ones((1, len(zones)), bool)
    else:
        ids, plan = np.unique(plans["plan_id"].to_numpy(), return_inverse=True)
        place = pc.index_in(plans["zone"], value_set=pa.array(zones, plans["zone"].type)).to_numpy()
        known = ~np.isnan(place.astype(float))
        to = plan[known], place[known].astype(int)
        plans = plans.filter(pa.array(known))
        sizes = np.stack([_grid(plans, s.cap, to, (len(ids), len(zones)), 0.0) for s in steps], axis=2)
        built = np.zeros((len(ids), len(zones)), bool)
        built[to] = True
    # A result may have a row for every firm and zone.
    most = max(1, min(SOLVED_CELLS // len(zones), SOLVED_ROWS // len(zones) ** 2))
    for group in np.unique(built, axis=0):
        members = np.flatnonzero((built == group).all(axis=1))
        for pattern in np.unique(there & group, axis=0):
            alike, z = np.flatnonzero(((there & group) == pattern).all(axis=1)), np.flatnonzero(pattern)
            for start in range(0, len(alike) if len(z) else 0, most):
                h = alike[start:start + most]
                each = max(1, most // len(h))
                for first in range(0, len(members), each):
                    p = members[first:first + each]
                    cut = lambda grid: np.tile(grid[np.ix_(h, z)], (len(p), 1))
                    size = share[np.ix_(h, z)][None] * sizes[np.ix_(p, z)][:, None]
                    yield Block(np.repeat(ids[p], len(h)), np.tile(hours[h], len(p)), zones[z], cut(load), cut(a), cut(b),
                                size.reshape(-1, len(z), len(steps)))


def zone_rows(block: Block, found: dict[str, np.ndarray]) -> dict[str, pa.Array | np.ndarray]:
    """One row per plan-hour and zone; a value of the whole system is repeated for each zone."""
    shape = block.load.shape
    zone = np.tile(np.arange(shape[1], dtype=np.int32), shape[0])
    return {"plan_id": np.repeat(block.plan_id, shape[1]), "zone": pa.array(block.zones, pa.string()).take(pa.array(zone)),
            "hour_of_year": np.repeat(block.hour, shape[1]),
            **{name: np.broadcast_to(values, shape).ravel() for name, values in found.items()}}


def pair_rows(block: Block, found: dict[str, np.ndarray]) -> dict[str, pa.Array | np.ndarray]:
    """One row per plan-hour, firm and zone; ``found`` has these three axes, and each zone has its firm."""
    hours, zones = block.load.shape
    names, one = pa.array(block.zones, pa.string()), np.arange(zones, dtype=np.int32)
    return {"plan_id": np.repeat(block.plan_id, zones * zones), "hour_of_year": np.repeat(block.hour, zones * zones),
            "firm": names.take(pa.array(np.tile(np.repeat(one, zones), hours))),
            "zone": names.take(pa.array(np.tile(one, hours * zones))),
            **{name: np.broadcast_to(values, (hours, zones, zones)).ravel() for name, values in found.items()}}


def nested(values: np.ndarray) -> pa.Array:
    """A column of arrays, one for each entry of the first axis."""
    column = pa.array(np.ascontiguousarray(values).ravel())
    for size in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(pa.array(np.arange(0, len(column) + 1, size, dtype=np.int32)), column)
    return column


def zone_names(block: Block) -> pa.Array:
    """The block's zones, once for each plan-hour."""
    hours, zones = block.load.shape
    names = pa.array(block.zones, pa.string()).take(pa.array(np.tile(np.arange(zones, dtype=np.int32), hours)))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, hours * zones + 1, zones, dtype=np.int32)), names)


def once_per_hour(values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """``values`` (plan-hour, 1) in the first zone and 0 in the others, so that sums count them once."""
    return values * (np.arange(shape[1]) == 0)


def _packed(rows: pa.Table) -> bytes:
    """``rows`` as Arrow's stream format, so that they fit in a single value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def hours_together(plans: int, rows: int, hours: int) -> int:
    """Hours in one block of a system with ``plans`` plans and up to ``rows`` result rows an hour.

    About ``hours``, fewer where an hour has many results, but no fewer than there are plans.
    """
    return min(HOURS_PER_YEAR, max(1, min(hours, SOLVED_ROWS // max(1, rows)), plans))


def solve_systems(hourly: DataFrame | SystemHours, steps: list[Step], solve: Callable[[Block], dict], schema: str,
                  hours: int = BLOCK_HOURS) -> DataFrame:
    """Rows of ``solve`` for every plan and system-hour.

    ``hourly`` holds the zone-hours of each plan with their step sizes, or hours
    and plans that are still apart. ``solve`` returns the columns of ``schema`` but for ``year``.
    About ``hours`` hours are dealt out together (see ``hours_together``).
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def solved(rows: pa.Table, plans: pa.Table | None = None) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows or (plans is not None and not plans.num_rows):
            return
        year = rows["year"][0].as_py()
        for block in _blocks(rows, plans, steps):
            found = solve(block)
            found["year"] = np.full(len(found["plan_id"]), year)
            columns = [found[f.name] for f in arrow]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type, from_pandas=True) for c, f in zip(columns, arrow)],
                schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from solved(pa.Table.from_batches(batches))

    def meet(rows: pa.Table, plans: pa.Table) -> pa.Table:
        return pa.table({"hours": [_packed(rows)], "plans": [_packed(plans)]}, pa.schema({"hours": pa.binary(), "plans": pa.binary()}))

    def run_met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, plans in zip(*batch.columns):
                yield from solved(*(pa.ipc.open_stream(side.as_buffer()).read_all() for side in (rows, plans)))

    block = lambda size: F.floor((F.col("hour_of_year") - 1) / F.lit(size)).cast("int").alias("block")
    if not isinstance(hourly, SystemHours):
        columns = [c for c in ("load_mwh", "a", "b") if c in hourly.columns]
        rows = hourly.select("plan_id", "year", "zone", "hour_of_year", *columns, *[s.u for s in steps], block(hours))
        return rows.groupBy("plan_id", "year", "block").applyInArrow(run, schema)
    sizes = hourly.plans.groupBy("system_id", "year").agg(
        F.count("*").alias("n"), F.count_distinct("zone").alias("zones"), F.count_distinct("plan_id").alias("plans"))
    # A result may have a row for every firm and zone.
    most_plans, pairs, zone_years = sizes.agg(F.max("plans"), F.max(F.col("n") * F.col("zones")), F.sum("n")).first()
    each = hours_together(most_plans or 0, pairs or 0, hours)
    # Few rows go in and many come out, so the number of tasks follows the results.
    tasks = max(hourly.hours.sparkSession.sparkContext.defaultParallelism,
                min(MOST_TASKS, (zone_years or 0) * HOURS_PER_YEAR // TASK_CELLS))
    blocks = F.explode(F.sequence(F.lit(0), F.lit((HOURS_PER_YEAR - 1) // each))).alias("block")
    keys = ["system_id", "year", "block"]
    # Hours may derive from the plans; columns of the same origin can't be told apart unless renamed.
    plans = hourly.plans.select(*[F.col(c).alias(c) for c in hourly.plans.columns], blocks)
    # A block's results may exceed memory, so hours and plans only meet in the group and are solved bit by bit after it.
    return (hourly.hours.select("*", block(each)).repartition(tasks, *keys).groupBy(*keys)
            .cogroup(plans.repartition(tasks, *keys).groupBy(*keys))
            .applyInArrow(lambda rows, plans: meet(rows, plans), "hours binary, plans binary").mapInArrow(run_met, schema))
