"""Merkle manifest of a dataset: one tree per source, and one over the sources.

Leaves are cut into blocks that span whole subtrees. Each block hashes its own
subtree. Then blocks swap roots round by round, as in a butterfly network: in
each round a block meets one partner from every sibling subtree, notes their
roots as the next step of its proof, and hashes the common parent itself. Every
block does this redundantly, so after the last round each one knows its path to
the root, and nothing has to be handed down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch

FANOUT = 16
# Levels of the tree that one block spans.
BLOCK_LEVELS = 3
STEP = "struct<before:string,after:string>"


def field(column: str) -> Column:
    """A value with its length in UTF-8 bytes, so that neighbouring fields can't be confused; null is ``-``."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """Digest of a record's fields, each made by ``field``."""
    return F.sha2(F.concat(*values), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each tree's rows within the partition; rows arrive sorted by tree."""
    task, tree, seen = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not len(batch):
            continue
        trees = batch.column("tree").dictionary_encode()
        codes, names = trees.indices.to_numpy(zero_copy_only=False), trees.dictionary.to_pylist()
        starts = np.append(0, np.flatnonzero(codes[1:] != codes[:-1]) + 1)
        size = np.diff(starts, append=len(codes))
        before = np.arange(len(codes)) - np.repeat(starts, size)
        if names[codes[0]] == tree:
            before[:size[0]] += seen
        tree, seen = names[codes[-1]], int(before[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(codes), task, np.int32)), pa.array(before)],
                                         names=[*batch.schema.names, "task", "before"])


def _placed(nodes: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``nodes`` with ``position`` (from 0, in ``order``) and ``size`` of their tree.

    Rows are sorted across the cluster; one count per task and tree gives each task its offset.
    """
    keys = ["tree", *order, "digest"]
    ordered = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    schema = ordered.schema.simpleString()[len("struct<"):-1]
    placed = scratch.keep(ordered.mapInArrow(_positions, f"{schema},task:int,before:bigint"), f"{name}-placed")
    tasks = Window.partitionBy("tree").orderBy("task")
    everything = Window.partitionBy("tree")
    counts = placed.groupBy("tree", "task").agg(F.count("*").alias("n"))
    offsets = scratch.keep(counts.select(
        "tree", "task", (F.sum("n").over(tasks) - F.col("n")).alias("offset"), F.sum("n").over(everything).alias("size")),
        f"{name}-offsets")
    return placed.join(offsets, ["tree", "task"]).select(
        *nodes.columns, (F.col("offset") + F.col("before")).alias("position"), "size")


def _block_steps(digests: list[str], size: int, fanout: int, levels: int) -> tuple[list[list[tuple[str, str]]], str]:
    """(each leaf's steps within the block, root of the block) for a block of a tree of ``size`` leaves."""
    steps: list[list[tuple[str, str]]] = [[] for _ in digests]
    nodes, span = digests, 1
    for _ in range(levels):
        if size <= span:
            break
        parents = []
        for start in range(0, len(nodes), fanout):
            run = "".join(nodes[start:start + fanout])
            parents.append(sha256(run.encode()).hexdigest())
            for k in range(len(run) // 64):
                step = run[:64 * k], run[64 * (k + 1):]
                first = (start + k) * span
                for leaf in steps[first:first + span]:
                    leaf.append(step)
        nodes, span = parents, span * fanout
    return steps, nodes[0]


def _own_steps(leaves: DataFrame, columns: list[str], fanout: int, levels: int) -> DataFrame:
    """Each leaf with ``steps``, its proof within its block."""
    schema = leaves.select(*columns).schema.simpleString()[len("struct<"):-1]

    def prove(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        steps, _ = _block_steps(block.column("digest").to_pylist(), block.column("size")[0].as_py(), fanout, levels)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        as_rows = [[{"before": b, "after": a} for b, a in leaf] for leaf in steps]
        return block.select(columns).append_column("steps", pa.array(as_rows, kind))

    return leaves.groupBy("tree", "block").applyInArrow(prove, f"{schema},steps:array<{STEP}>")


def _block_roots(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(tree, block, size, digest): the root of each block's own subtree."""

    def hashed(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        _, root = _block_steps(block.column("digest").to_pylist(), block.column("size")[0].as_py(), fanout, levels)
        return block.slice(0, 1).select(["tree", "block", "size"]).append_column("digest", pa.array([root]))

    return leaves.select("tree", "block", "position", "size", "digest").groupBy("tree", "block").applyInArrow(
        hashed, "tree string, block bigint, size bigint, digest string")


def _swap_roots(blocks: DataFrame, scratch: Scratch, name: str, fanout: int, levels: int) -> DataFrame:
    """(tree, block, steps, root): each block's proof above its own subtree.

    In the round that joins subtrees of ``span`` blocks, a block meets the
    blocks of the sibling subtrees that stand at its own place. Where the last
    subtree of a tree has fewer blocks, these stand in for the missing ones.
    """
    per_block = fanout ** levels
    state = scratch.keep(blocks.select(
        "tree", "block", F.ceil(F.col("size") / per_block).cast("bigint").alias("blocks"), "digest",
        F.lit(None).cast(f"array<{STEP}>").alias("steps")), f"{name}-round-0")
    most = state.agg(F.max("blocks")).first()[0] or 0
    span, turn = 1, 0
    while span < most:
        turn += 1
        node, place = F.floor(F.col("block") / span).cast("bigint"), F.col("block") % span
        here = state.withColumns({"node": node, "place": place, "parent": F.floor(node / fanout).cast("bigint")})
        members = F.least(F.lit(span), F.col("blocks") - F.col("node") * span)
        # Only the last subtree can lack members, and only siblings need stand-ins.
        alone = F.col("node") % fanout == 0
        places = F.when(alone | (members == span), F.array("place")).otherwise(
            F.sequence("place", F.lit(span - 1).cast("bigint"), members))
        sent = here.where(F.col("blocks") > span).select(
            "tree", "parent", F.explode(places).alias("place"), F.struct("node", "digest").alias("root"))
        met = sent.groupBy("tree", "parent", "place").agg(F.array_sort(F.collect_list("root")).alias("roots"))
        joined = here.join(met, ["tree", "parent", "place"], "left")
        side = lambda keep: F.array_join(F.transform(F.filter("roots", keep), lambda r: r["digest"]), "")
        step = F.struct(side(lambda r: r["node"] < F.col("node")).alias("before"),
                        side(lambda r: r["node"] > F.col("node")).alias("after"))
        rising = F.col("roots").isNotNull()
        state = scratch.keep(joined.select(
            "tree", "block", "blocks",
            F.when(rising, F.sha2(side(lambda r: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(rising, F.concat(F.coalesce("steps", F.array().cast(f"array<{STEP}>")), F.array(step)))
            .otherwise(F.col("steps")).alias("steps")), f"{name}-round-{turn}")
        scratch.drop(f"{name}-round-{turn - 1}")
        span *= fanout
    return state.select("tree", "block", F.coalesce("steps", F.array().cast(f"array<{STEP}>")).alias("above"),
                        F.col("digest").alias("root"))


def merkle_trees(nodes: DataFrame, order: list[str], scratch: Scratch, name: str, fanout: int = FANOUT,
                 levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """(leaves, blocks) of one tree for each value of ``tree``.

    ``nodes`` holds ``tree``, the ``order`` columns, ``digest`` and any others.
    Leaves keep their columns and get ``block`` and ``steps``, their proof
    within the block; blocks have the proof ``above`` them and the ``root``.
    """
    columns = [*nodes.columns, "block"]
    leaves = scratch.keep(_placed(nodes, order, scratch, name).withColumn(
        "block", F.floor(F.col("position") / fanout ** levels).cast("bigint")), f"{name}-leaves")
    scratch.drop(f"{name}-placed", f"{name}-offsets")
    return _own_steps(leaves, columns, fanout, levels), _swap_roots(
        _block_roots(leaves, fanout, levels), scratch, name, fanout, levels)


def dataset_manifest(records: DataFrame, source_column: str = "source", id_column: str = "id",
                     fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``proof``, one row per input row.

    ``records`` has a source, an id and the leaf's ``digest`` (64 hex digits);
    further columns are kept. A source's leaves are ordered by id, null first,
    then by digest; equal rows are interchangeable. Every ``fanout``
    neighbouring nodes, the last run being shorter, become one parent until a
    single node is left: a lone leaf is its own root. The roots of all sources,
    the null source first and the others by their bytes, are joined likewise.

    ``proof`` lists, from the leaf to the root, the digests that stand
    ``before`` and ``after`` the node in its run. ``fold`` leads from a leaf
    and its proof to the root. An empty table gives an empty result.
    """
    scratch = Scratch(records.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("+"), F.col(source_column)), F.lit(""))
    keys = {c: f"c{i}" for i, c in enumerate(records.columns) if c != "digest"}
    # Written, so that records are hashed once and not again to sample their order.
    nodes = scratch.keep(records.select(tree.alias("tree"), *[F.col(c).alias(k) for c, k in keys.items()], "digest"), "records")
    leaves, blocks = merkle_trees(nodes, [keys[id_column]], scratch, "sources", fanout, levels)
    blocks = scratch.keep(blocks, "source-blocks")
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    top, top_blocks = merkle_trees(subroots, ["of"], scratch, "dataset", fanout, levels)
    roots = scratch.keep(top.join(top_blocks, ["tree", "block"]).select(
        F.col("of").alias("tree"), F.concat("steps", "above").alias("top"), F.col("root").alias("dataset_root")), "roots")
    paths = scratch.keep(blocks.join(roots, "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.concat("above", "top").alias("above"), "dataset_root"), "paths")
    return leaves.join(paths, ["tree", "block"]).select(
        *[F.col(k).alias(c) for c, k in keys.items()], "digest", "subroot", F.col("dataset_root").alias("root"),
        F.concat("steps", "above").alias("proof"))
