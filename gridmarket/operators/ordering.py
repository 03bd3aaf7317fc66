"""Ordered look-back that scales to series of any length.

A plain ``lag`` over ``Window.partitionBy(series)`` sends a whole series to one
task; one export file may hold a third of all lines. ``previous_in_order``
splits each series into fixed-size blocks of the ordering key, takes the lag
inside each block, and fills the first row of a block from the last row of the
nearest earlier block. That last-row table has one row per block, so the only
series-wide window runs over a table thousands of times smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, series: list[str], order: str, values: list[str],
                      block_size: int = 65536, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<value>`` columns: the row with the next smaller
    ``order`` value in the same series (null for the first row of a series).

    ``order`` must be an integral column whose values are unique within a series.
    """
    blk = "__block"
    with_block = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    in_block = Window.partitionBy(*series, blk).orderBy(order)
    lagged = with_block.select(
        "*",
        *[F.lag(c).over(in_block).alias(prefix + c) for c in [order, *values]],
    )
    # Last row of every block, then the last row of the nearest earlier block.
    last = (with_block.groupBy(*series, blk)
            .agg(F.max_by(F.struct(order, *values), F.col(order)).alias("__last")))
    block_order = Window.partitionBy(*series).orderBy(blk)
    carried = last.select(*series, blk, F.lag("__last").over(block_order).alias("__carry"))
    joined = lagged.join(carried, [*series, blk], "left")
    first_in_block = F.col(prefix + order).isNull()
    return joined.select(
        *[c for c in df.columns],
        *[F.when(first_in_block, F.col("__carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in [order, *values]],
    )
