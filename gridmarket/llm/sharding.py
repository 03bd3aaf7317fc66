"""Contiguous shards of near equal byte size from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition's number and the rows and bytes that stand before each row in it."""
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        size = batch.column("size").to_numpy(zero_copy_only=False)
        ends = total + np.cumsum(size)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(size), part, np.int32)),
             pa.array(np.arange(rows, rows + len(size), dtype=np.int64)), pa.array(ends - size)],
            names=[*batch.schema.names, "part", "rows_before", "bytes_before"])
        rows, total = rows + len(size), int(ends[-1]) if len(size) else total


def shard_of(bytes_before: Column, size: Column, total: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, in which a row's middle byte falls.

    Whole numbers throughout: a quotient with decimals would round the end of a large table up to one shard more.
    """
    middle = (2 * bytes_before + size).cast("decimal(38,0)")
    return F.call_function("div", middle * shards, (2 * total).cast("decimal(38,0)")).cast("int")


def shards_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, size, text_crc32, shard, slot), one row per input row.

    ``size`` is the text's UTF-8 bytes plus 1, ``text_crc32`` its CRC-32 (of
    the empty text for null). Rows are ordered by id, then checksum and size;
    null ids come first. The bytes are cut at equal targets, each row going
    where its middle byte falls, so a shard is off its target by at most half
    a row at either end. ``slot`` counts a shard's rows from 0 without gaps.
    Equal rows are interchangeable. An empty table gives an empty result; with
    fewer rows than shards some shards stay empty.

    Texts are read once and never moved: only ids, sizes and checksums are
    sorted. One total per partition crosses the cluster to give each partition
    its offset.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_column), F.lit(""))
    sizes = scratch.keep(
        docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    # The last key deals out the repeats of one id, should it hold a large share of the rows.
    order = ["id", "text_crc32", "size", "row"]
    ordered = (sizes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
               .sortWithinPartitions(*order).drop("row"))
    schema = ordered.schema.simpleString()[len("struct<"):-1]
    placed = scratch.keep(
        ordered.mapInArrow(_running_totals, f"{schema},part:int,rows_before:bigint,bytes_before:bigint"), "placed")
    scratch.drop("sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (placed.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_offset"),
                       F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_offset"),
                       F.sum("bytes").over(everything).alias("total")))
    cut = placed.join(F.broadcast(offsets), "part").select(
        "id", "size", "text_crc32", (F.col("rows_offset") + F.col("rows_before")).alias("position"),
        shard_of(F.col("bytes_offset") + F.col("bytes_before"), F.col("size"), F.col("total"), shards).alias("shard"))
    starts = cut.groupBy("shard").agg(F.min("position").alias("start"))
    return cut.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot"))
