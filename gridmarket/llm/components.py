"""Distributed connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """(node, hub): each node's smallest neighbour, or itself if it is smaller."""
    return (edges.groupBy("node").agg(F.min("other").alias("hub"))
            .select("node", F.least("node", "hub").alias("hub")))


def connected_components(edges: DataFrame, scratch: Scratch, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node that can be reached. Links with a null
    end, links of a node to itself and repeated links change nothing; without
    links the result is empty.

    Each turn links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise. Links shrink to one star per component in
    a logarithmic number of turns. Neighbour lists are never gathered: a turn
    takes a minimum (combined before the shuffle) and joins it back from
    written tables, so adaptive execution can split the links of a hub.
    """
    links = scratch.keep(
        edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct(),
        "links-0")
    state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    turn = 0
    while state[0]:
        turn += 1
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hubs = scratch.keep(_smallest_neighbour(both), f"hubs-{turn}")
        larger = scratch.keep(
            both.where("other > node").join(hubs, "node").where("other != hub")
            .select(F.col("other").alias("node"), F.col("hub").alias("other")).distinct(), f"larger-{turn}")
        roots = scratch.keep(_smallest_neighbour(larger), f"roots-{turn}")
        smaller = larger.join(roots, "node").where("other != hub").select(
            F.col("other").alias("node"), F.col("hub").alias("other"))
        new = scratch.keep(
            smaller.unionByName(roots.select("node", F.col("hub").alias("other"))).distinct(), f"links-{turn}")
        scratch.drop(f"hubs-{turn}", f"larger-{turn}", f"roots-{turn}", f"links-{turn - 1}")
        links, before = new, state
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return (links.select("node", F.col("other").alias("component"))
            .unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
