"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table, in bytes, that is shipped whole to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Tasks that long-running groups are spread over at most.
MOST_TASKS = 20_000


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its values take at most ``max_bytes``, else ``df`` unchanged.

    One aggregate over ``df`` (a dimension table) adds up 16 bytes per value and
    the length of texts; past the bound the join falls back to a shuffle join
    that adaptive execution can still split on skew.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    size = df.agg(F.sum(sum(texts, F.lit(16 * len(df.columns))).cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def spread(rows: DataFrame, keys: list[str], sample: DataFrame, groups_each: int = 1) -> DataFrame:
    """``rows`` dealt out by ``keys``, so that long-running groups of few rows don't share a task.

    ``sample`` holds rows of every group, or of every ``groups_each`` of them.
    """
    known = [k for k in keys if k in sample.columns]
    groups = sample.select(*known).distinct().count() * groups_each
    return rows.repartition(max(1, min(2 * groups, MOST_TASKS)), *keys)
