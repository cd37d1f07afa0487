"""Consecutive numbering and running sums that never put a whole group in one task.

A window ordered over an entire group runs in one task per group, and one
unpartitioned window runs in one task for the whole table. Here every group is
split into blocks by ``block_cols``, expressions that never decrease along the
sort order (for example a range of ``booking_seq``). Rows are numbered inside
their block, blocks are counted and their counts prefix-summed over the small
block table, and the offset is added back. Hot groups are therefore spread over
many blocks, and the result is deterministic whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobook.sources.sinks import materialize

# Width of a booking_seq range forming one numbering block.
SEQ_BLOCK = 1 << 20


def seq_block(col: str | Column, width: int = SEQ_BLOCK) -> Column:
    """Block index of an increasing integer column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width))


def in_stretches(df: DataFrame, order_cols: Sequence[str], name: str = "stretch") -> DataFrame:
    """Store ``df`` in ranges of ``order_cols`` of even size and number the ranges in ``name``.

    The number never decreases along the order, so it serves as the block column of
    ``number_within``. A hot group is spread over as many ranges as it fills, even
    where all its rows agree in every column but the last.
    """
    return materialize(df.repartitionByRange(*order_cols).withColumn(name, F.spark_partition_id()))


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_cols: Sequence[Column],
    weight_col: str | None = None,
    pos_name: str = "pos",
    cum_name: str | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add 1-based ``pos_name`` per group in ``order_cols`` order.

    ``order_cols`` must give every row of a group a distinct position (end with
    a unique column). With ``weight_col``, ``cum_name`` receives the inclusive
    running sum of the weight and ``total_name`` the group's total weight.
    Group keys must not be null.
    """
    group_cols = list(group_cols)
    bnames = [f"_nb{i}" for i in range(len(block_cols))]
    keys = group_cols + bnames
    weight = F.col(weight_col) if weight_col else F.lit(1)

    d = df.withColumns({n: e for n, e in zip(bnames, block_cols)})
    local = Window.partitionBy(*keys).orderBy(*order_cols)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_nlpos", F.row_number().over(local))
    d = d.withColumn("_nlcum", F.sum(weight).over(running))

    # One row per block, counted from the input with map-side partial counts
    # (the window above then runs once), and numbered across the group in block order.
    blocks = (
        df.withColumns({n: e for n, e in zip(bnames, block_cols)})
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_nbn"), F.sum(weight).alias("_nbw"))
    )
    across = Window.partitionBy(*group_cols).orderBy(*bnames) if group_cols else Window.orderBy(*bnames)
    across_running = across.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumns(
        {
            "_nbpos0": F.sum("_nbn").over(across_running) - F.col("_nbn"),
            "_nbcum0": F.sum("_nbw").over(across_running) - F.col("_nbw"),
            "_nbtot": F.sum("_nbw").over(
                Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
            ),
        }
    ).drop("_nbn", "_nbw")

    out = d.join(blocks, keys, "inner")
    cols = {pos_name: (F.col("_nbpos0") + F.col("_nlpos")).cast("bigint")}
    if cum_name:
        cols[cum_name] = (F.col("_nbcum0") + F.col("_nlcum")).cast("bigint")
    if total_name:
        cols[total_name] = F.col("_nbtot").cast("bigint")
    out = out.withColumns(cols)
    return out.drop(*bnames, "_nlpos", "_nlcum", "_nbpos0", "_nbcum0", "_nbtot")


def running_max_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], block_cols: Sequence[Column], value_col: str, name: str
) -> DataFrame:
    """Add the largest ``value_col`` of a row and all rows before it in its group, block by block like ``number_within``."""
    bnames = [f"_mb{i}" for i in range(len(block_cols))]
    keys = [*group_cols, *bnames]
    d = df.withColumns(dict(zip(bnames, block_cols)))
    earlier = Window.partitionBy(*group_cols).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    blocks = d.groupBy(*keys).agg(F.max(value_col).alias("_mbv")).withColumn("_mb", F.max("_mbv").over(earlier)).drop("_mbv")
    inside = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_mi", F.max(value_col).over(inside)).join(blocks, keys)
    return d.withColumn(name, F.greatest("_mi", "_mb")).drop(*bnames, "_mi", "_mb")
