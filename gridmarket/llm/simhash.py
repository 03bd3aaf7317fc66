"""Near-duplicate groups by SimHash fingerprints and an index of their byte positions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch, free_name
from gridmarket.llm.components import connected_components

# Fingerprints compared with each other at once; postings above it are dealt out in blocks.
BLOCK_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 values
    (seed 42). A text with fewer words than a shingle is one shingle.
    """
    return _fingerprint_bytes((text or "").encode("utf-8", "replace"), shingle_words)


def _fingerprint_bytes(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    # Sums of up to 255 rows fit a byte, which numpy adds many at a time.
    whole = len(bits) // 255 * 255
    ones = bits[whole:].sum(axis=0, dtype=np.uint8).astype(np.int64)
    if whole:
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint, text_hash) of each row, the fingerprint as a signed 64-bit number.

    Texts are taken from their batch one at a time, as the bytes that they are
    stored as, so a task holds no second copy of the batch.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((_fingerprint_bytes(t.as_py() or b"", shingle_words) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints), batch.column("text_hash")],
                                             names=["id", "fingerprint", "text_hash"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
            .mapInArrow(hashed, f"id {kind}, fingerprint bigint, text_hash bigint"))


def index_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that every near pair agrees on all bytes of one set.

    Fingerprints within ``max_distance`` bits differ in at most that many of
    their 8 bytes. Sets are dropped while every choice of the bytes that must
    agree still contains one.
    """
    shared = 8 - max_distance
    if not 1 <= shared <= 8:
        raise ValueError("max_distance must be between 0 and 7")
    choices = [set(c) for c in combinations(range(8), shared)]
    kept = list(combinations(range(8), min(3, shared)))
    for s in list(kept):
        rest = [k for k in kept if k != s]
        if all(any(c.issuperset(k) for k in rest) for c in choices):
            kept = rest
    return kept


def _near_pairs(cell: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the near pairs within runs of equal ``cell``."""
    rows = prints.view(np.uint8).reshape(-1, 8)
    left, right, step = [], [], 1
    at = np.arange(len(cell))
    while len(at):
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        other = at + step
        tally = (rows[at] == rows[other]).sum(axis=1)
        hit = tally >= 8 - max_distance
        a, b = at[hit], other[hit]
        near = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= max_distance
        left.append(a[near])
        right.append(b[near])
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (at, at)


def _stars(prints: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link per row to the first row of its group instead of all pairs of the group."""
    first = np.arange(len(prints))
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == first).all():
            break
        first = new
    moved = first != np.arange(len(prints))
    return prints[moved], prints[first[moved]]


def near_links(prints: DataFrame, scratch: Scratch, max_distance: int = 4) -> DataFrame:
    """(a, b) links that join all distinct ``fingerprint`` values within ``max_distance`` bits.

    Every fingerprint is posted under its bytes at each set of
    ``index_positions``. Within a posting, the equal positional bytes of a
    pair are tallied; pairs that reach the guaranteed minimum are verified by
    their differing bits. A posting above ``BLOCK_ROWS`` is dealt out as pairs
    of blocks, so no task holds it whole, and a group of near fingerprints
    yields one link per member rather than all its pairs.
    """
    byte = lambda p: F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))
    keys = []
    for i, positions in enumerate(index_positions(max_distance)):
        key = F.lit(i).cast("bigint")
        for p in positions:
            key = key * 256 + byte(p)
        keys.append(key)
    postings = prints.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))
    large = scratch.keep(
        postings.groupBy("posting").count().where(F.col("count") > BLOCK_ROWS)
        .select("posting", F.ceil(F.col("count") / BLOCK_ROWS).cast("bigint").alias("blocks")), "large-postings")
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
                    lambda j: F.least(block, j) * F.col("blocks") + F.greatest(block, j)))
    dealt = (postings.join(large, "posting", "left")
             .select("fingerprint", "posting", F.explode(cells).alias("cell"))
             .select("fingerprint", F.xxhash64("posting", "cell").alias("cell")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, values = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(cell: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = _stars(values, *_near_pairs(cell, values, max_distance))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            cell = np.concatenate([cell, batch.column("cell").to_numpy(zero_copy_only=False)])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy(zero_copy_only=False)])
            if len(cell):  # the last cell may go on in the next batch
                done = np.searchsorted(cell, cell[-1])
                yield found(cell[:done], values[:done])
                cell, values = cell[done:], values[done:]
        yield found(cell, values)

    return (dealt.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(id_column, fingerprint, component_id, root, text_hash), one row per input row.

    ``fingerprint`` is the signed 64-bit SimHash of the whole text.
    Fingerprints within ``max_distance`` bits are linked. ``root`` names the
    component: the smallest fingerprint that can be reached. ``component_id``
    is the smallest id in it, the row's own included. ``text_hash`` tells rows
    of the same id apart. Null and empty texts have the fingerprint 0 and are
    linked like any other. Null ids are ignored when the smallest id is taken,
    so a component of null ids alone has a null ``component_id``. Other columns
    are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.keep(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = scratch.keep(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    roots = connected_components(near_links(distinct, scratch, max_distance), scratch, "a", "b")
    rooted = scratch.keep(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("root")), "rooted")
    # Written, so that the join below can split the rows of a large component.
    smallest = scratch.keep(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "smallest")
    groups = scratch.keep(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "groups")
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id", "root", "text_hash")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    The row of the smallest id stays, and only one of its repeated rows. All
    columns are kept. A group whose ids are all null keeps one row.
    """
    scratch = Scratch(docs.sparkSession, "drop-near-duplicates")
    id_key, text_key = free_name(docs, "id_key"), free_name(docs, "text_key")
    candidates = (near_duplicate_groups(docs, id_column, text_column, shingle_words, max_distance)
                  .where(F.col(id_column).eqNullSafe(F.col("component_id")))
                  .groupBy("root", F.xxhash64(id_column).alias(id_key), F.col("text_hash").alias(text_key))
                  .agg(F.count("*").alias("copies")))
    kept = scratch.keep(candidates.groupBy("root").agg(F.min(F.struct(id_key, text_key, "copies")).alias("first"))
                        .select("first.*"), "kept")
    # Most rows occur once: they stream past the keys without being sorted. Only repeated rows are gathered.
    once = scratch.keep(kept.where("copies = 1").select(id_key, text_key), "once")
    repeated = scratch.keep(kept.where("copies > 1").select(id_key, text_key), "repeated")
    keyed = docs.withColumns({id_key: F.xxhash64(id_column), text_key: F.xxhash64(text_column)})
    keys = [id_key, text_key]
    return (keyed.join(once.hint("shuffle_hash"), keys)
            .unionByName(keyed.join(repeated, keys).dropDuplicates(keys)).select(*docs.columns))
