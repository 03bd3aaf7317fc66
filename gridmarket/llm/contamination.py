"""Benchmark items that stand in documents, exactly or with a bounded number of edits."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
# Text of the items that one pass over the documents looks for.
BLOCK_CHARACTERS = 4_000_000


class Hit(NamedTuple):
    """An item found in a text: its number, the edits, and the passage's code points, the end exclusive."""

    item: int
    distance: int
    start: int
    end: int


def normal_form(text: str) -> str:
    """Words of letters and digits in lower case, one space between them."""
    return " ".join(_WORD.findall(text)).lower()


def _distances(pattern: str, text: str) -> Iterator[int]:
    """For each end in ``text``, the least edits between ``pattern`` and a passage that ends there.

    Myers's bit-parallel method: one column of the edit table is two numbers
    whose bits tell where it rises and falls.
    """
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        places[char] |= 1 << i
    rises, falls, score = full, 0, len(pattern)
    for char in text:
        equal = places.get(char, 0)
        across = ((((equal & rises) + rises) ^ rises) | equal) & full
        up, down = falls | (full & ~(across | rises)), rises & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        down_or_equal = equal | falls
        rises, falls = down | (full & ~(down_or_equal | up)), up & down_or_equal
        yield score


class ItemMatcher:
    """Finds items with at most ``error_rate`` edits per character, short ones only unchanged and as whole words.

    An item with a budget of k edits is split into k + 1 pieces. Edits can't
    touch all of them, so every true match holds one piece unchanged; pieces
    are found together by one automaton and the text around each is verified.
    """

    def __init__(self, items: Sequence[str], error_rate: float, short: int = 0):
        self.items, self._short = items, short
        self.budgets = [0 if len(t) < short else math.floor(len(t) * error_rate) for t in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (text, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for low, high in zip(cuts, cuts[1:]):
                pieces[text[low:high]].append((number, high))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        if pieces:
            self._pieces.make_automaton()

    def _windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, start, end) of the text to verify; overlapping windows of an item are one."""
        starts: dict[int, set[int]] = defaultdict(set)
        for last, places in self._pieces.iter(text):
            for number, high in places:
                start = last + 1 - high
                if len(self.items[number]) >= self._short or (text[max(start - 1, 0):start] + text[last + 1:last + 2]).strip() == "":
                    starts[number].add(start)
        for number, found in starts.items():
            size, budget = len(self.items[number]), self.budgets[number]
            low = high = None
            for start in sorted(found):
                if high is not None and start - budget <= high:
                    high = start + size + budget
                    continue
                if high is not None:
                    yield number, low, high
                low, high = max(0, start - budget), start + size + budget
            yield number, low, high

    def find(self, text: str, first_only: bool = False) -> list[Hit]:
        """All hits in a text, by item and place; an item's hits don't overlap."""
        if not self.items or not text:
            return []
        normal, hits = normal_form(text), []
        words: list[re.Match[str]] = []
        for number, low, high in self._windows(normal):
            item, budget = self.items[number], self.budgets[number]
            best: tuple[int, int] | None = None
            for end, distance in enumerate([*_distances(item, normal[low:high]), budget + 1], low + 1):
                if best and (distance > budget or end - best[1] > budget):
                    if first_only:
                        return [Hit(number, best[0], 0, 0)]
                    back = [*_distances(item[::-1], normal[max(0, best[1] - len(item) - budget):best[1]][::-1])]
                    start = best[1] - 1 - min(range(len(back)), key=back.__getitem__)
                    words = words or [*_WORD.finditer(text)]
                    a, b = (normal.count(" ", 0, place) for place in (start + (normal[start] == " "), best[1] - 1))
                    hits.append(Hit(number, best[0], words[a].start(), words[b].end()))
                    taken, best = best[1], None
                    if distance <= budget and end - taken >= len(item) - budget:
                        best = (distance, end)
                elif distance <= budget and (best is None or distance < best[0]):
                    if best or not hits or hits[-1].item != number or end - taken >= len(item) - budget:
                        best = (distance, end)
        return sorted(hits)


def _blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, list[str]]]:
    """The items in blocks whose text fits a task: their ids and normal forms."""
    known = items.where(F.length(text_column) > 0).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    total = known.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARACTERS))
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        found = [(r.id, n) for r in rows if (n := normal_form(r.text))]
        if found or block == 0:
            yield [i for i, _ in found], [n for _, n in found]


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_id_column: str = "item_id", item_text_column: str = "text", error_rate: float = 0.05,
                         short: int = 40) -> DataFrame:
    """(id_column, item_id_column, distance, start, end), one row per passage of a document that holds an item.

    Case, punctuation and white space don't count. A passage may differ from
    the item by ``error_rate`` edits per character. ``start`` and ``end`` are
    code points of the whole text. Items of fewer than ``short`` characters are
    found only as whole words without any edit, since little else tells them
    from chance. Items without a word, null ones included, are left out. Larger
    item tables are searched in several passes. Documents without hits, null
    and empty ones included, have no rows.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, id_column), (items, item_id_column))]
    item_type = pa.schema(items.select(item_id_column).limit(0).toArrow().schema).types[0]
    schema = f"id {kinds[0]}, item {kinds[1]}, distance int, start bigint, end bigint"
    out = None
    for ids, texts in _blocks(items, item_id_column, item_text_column):
        def search(batches: Iterator[pa.RecordBatch], ids: list = ids, texts: list[str] = texts) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(texts, error_rate, short)
            for batch in batches:
                found = [(row, h) for row, text in enumerate(batch.column(1).to_pylist()) for h in matcher.find(text or "")]
                rows = pa.array([row for row, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array([ids[h.item] for _, h in found], item_type),
                     *(pa.array([h[i] for _, h in found], t) for i, t in ((1, pa.int32()), (2, pa.int64()), (3, pa.int64())))],
                    names=["id", "item", "distance", "start", "end"])
        hits = source.mapInArrow(search, schema)
        out = hits if out is None else out.unionByName(hits)
    return out.select(F.col("id").alias(id_column), F.col("item").alias(item_id_column), "distance", "start", "end")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id_column: str = "item_id",
                      item_text_column: str = "text", error_rate: float = 0.05, short: int = 40) -> DataFrame:
    """The rows of ``docs`` that hold no item of the benchmark, by the rules of ``find_benchmark_items``.

    All columns are kept and texts stay where they lie.
    """
    def clean(text: Column, texts: list[str]) -> Column:
        @F.pandas_udf("boolean")
        def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = ItemMatcher(texts, error_rate, short)
            for batch in batches:
                yield pd.Series([not matcher.find(t or "", first_only=True) for t in batch], dtype=bool)
        return udf(text)

    for _, texts in _blocks(items, item_id_column, item_text_column):
        docs = docs.where(clean(F.col(text_column), texts))
    return docs
