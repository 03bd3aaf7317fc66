"""Compact codes of vectors: each part of a vector is replaced by its nearest codebook entry.

Nearest entries are found exactly, with few distances computed. A few fixed
pivots are chosen per part position, and every part's distance to them is
computed once. In each round the entries' distances to the pivots give, by the
triangle inequality, a lower bound for the distance of any part and entry.
Entries are tried in the order of their bounds, and those whose bound lies
above the best distance so far are never evaluated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch

# Pivots per part position, and vectors whose bounds a task holds at once.
PIVOTS, BLOCK_ROWS = 4, 1024
# Largest whole-number component either way; squared distances of parts stay exact.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebook:
    """``entries`` (part, entry, component) of whole numbers and the fixed ``pivots`` (part, pivot, component)."""
    entries: np.ndarray
    pivots: np.ndarray


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """(row, part, pivot) distances of ``parts`` (row, part, component)."""
    return np.sqrt(_squared(parts[:, :, None, :] - pivots[None]))


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray, int]:
    """(index of the nearest entry, its squared distance, number of distances computed); ties go to the lower index."""
    entry_pivots = np.sqrt(_squared(book.entries[:, :, None, :] - book.pivots[:, None]))  # part, entry, pivot
    bound = np.zeros((*parts.shape[:2], book.entries.shape[1]))
    for k in range(book.pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, :, None, k] - entry_pivots[None, :, :, k]), out=bound)
    # Distances are rounded; a bound must stay one all the same.
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    rows, positions = np.indices(parts.shape[:2])
    index = bound.argmin(axis=2)
    best = _squared(parts - book.entries[positions, index])
    bound[rows, positions, index] = np.inf
    computed = best.size
    while True:
        entry = bound.argmin(axis=2)
        row, position = np.nonzero(bound[rows, positions, entry] <= best)
        if not len(row):
            return index, best, computed
        tried = entry[row, position]
        distance = _squared(parts[row, position] - book.entries[position, tried])
        bound[row, position, tried] = np.inf
        computed += len(row)
        better = (distance < best[row, position]) | ((distance == best[row, position]) & (tried < index[row, position]))
        best[row[better], position[better]] = distance[better]
        index[row[better], position[better]] = tried[better]


def _whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, parts, distances to the pivots) in blocks of bounded size."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            values = block.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            distances = block.column("to_pivots").flatten().to_numpy(zero_copy_only=False)
            yield block, values.reshape(len(block), parts, -1), distances.reshape(len(block), parts, -1)


def _improved(vectors: DataFrame, book: Codebook) -> Codebook:
    """Each entry replaced by the rounded-down mean of its parts; entries without parts stay."""
    positions, entries, width = book.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((positions * entries, width), np.int64), np.zeros(positions * entries, np.int64)
        for _, parts, to_pivots in _blocks(batches, positions):
            index, _, _ = nearest_entries(parts, to_pivots, book)
            flat = (index + np.arange(positions) * entries).ravel()
            np.add.at(total, flat, parts.reshape(-1, width))
            count += np.bincount(flat, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), *[pa.array(c) for c in total[used].T]],
            names=["entry", "n", *[f"s{i}" for i in range(width)]])

    columns = [f"s{i}" for i in range(width)]
    schema = ", ".join(f"{c} bigint" for c in ["entry", "n", *columns])
    # One row per entry, however many vectors there are.
    totals = vectors.select("vector", "to_pivots").mapInArrow(sums, schema).groupBy("entry").agg(
        F.sum(F.col("n").cast("decimal(38,0)")).alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns])
    new = book.entries.reshape(-1, width).copy()
    for row in totals.collect():
        new[row.entry] = [int(row[c]) // int(row.n) for c in columns]
    return Codebook(new.reshape(book.entries.shape), book.pivots)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256, pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """((id_column, label_column, codes, error), codebooks) of the given vectors.

    Components become the whole numbers floor(``scale`` * x); vectors are cut
    into ``parts`` equal parts. Each part position has a codebook of
    ``entries`` parts, at first those of the smallest ids, which ``rounds``
    rounds of assignment and averaging improve. ``codes`` holds the index of
    each part's nearest entry (squared Euclidean distance, ties to the lower
    index) and ``error`` the sum of these distances. ``codebooks`` is an array
    (part, entry, component).

    Vectors that are null or hold null or non-finite components are left out,
    as are vectors of another length than the smallest id's and rows without
    an id. Whole numbers beyond 2**26 either way count as that bound. Rows that
    share an id are ordered by their components. With fewer vectors than
    ``entries`` the codebooks are shorter. Other columns are ignored; without
    vectors the result is empty.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vector-codes")
    vector = F.col(vector_column).cast("array<double>")
    usable = vectors.where(F.col(id_column).isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    usable = usable.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"))
    first = usable.orderBy("id", "vector").select("vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    same = [r.vector for r in usable.orderBy("id", "vector").select("vector").limit(entries).collect()]
    start = _whole_numbers(pa.array(same, pa.list_(pa.float64())), scale).reshape(len(same), parts, length // parts)
    start = np.ascontiguousarray(start.transpose(1, 0, 2))
    # The first entries spread evenly over the codebook serve as pivots of every round.
    chosen = np.linspace(0, max(len(same) - 1, 0), min(pivots, len(same))).astype(int)
    book = Codebook(start, start[:, chosen])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                whole = _whole_numbers(block.column("vector"), scale).reshape(len(block), -1)
                distances = pivot_distances(whole.reshape(len(block), parts, -1), book.pivots).reshape(len(block), -1)
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * v.shape[1]), pa.array(v.ravel()))
                         for v in (whole.astype(np.int32), distances)]
                yield pa.RecordBatch.from_arrays([block.column("id"), block.column("label"), *lists],
                                                 names=["id", "label", "vector", "to_pivots"])

    kinds = [f"{c} {usable.schema[c].dataType.simpleString()}" for c in ("id", "label")]
    points = scratch.keep(usable.mapInArrow(measured, f"{', '.join(kinds)}, vector array<int>, to_pivots array<double>"), "points")
    for _ in range(rounds if same else 0):
        book = _improved(points, book)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, values, to_pivots in _blocks(batches, parts):
            index, distance, _ = nearest_entries(values, to_pivots, book)
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * parts), pa.array(index.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("label"), codes, pa.array(distance.sum(axis=1))],
                                             names=["id", "label", "codes", "error"])

    codes = scratch.keep(points.mapInArrow(coded, f"{', '.join(kinds)}, codes array<int>, error bigint"), "codes")
    scratch.drop("points")
    return codes.select(F.col("id").alias(id_column), F.col("label").alias(label_column), "codes", "error"), book.entries
