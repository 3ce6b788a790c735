"""Numbering the rows of groups in order, and windows over them, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.session import stored

#: Rows of a group that one task slides windows over.
BLOCK_ROWS = 100_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "number") -> DataFrame:
    """``rows`` with their place in their ``group`` by ``order``, from 1, as column ``name``.

    Rows are dealt to partitions by ranges of group and order, so a large group fills many
    partitions. Rows are counted in each; the counts of those before complete the numbers.
    A NULL group is a group. The order should be total, or equal rows trade places.
    """
    # Stored, so that a task that runs again finds the ranges as they were.
    dealt = stored(rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "order-dealt")
    counts = dealt.groupBy(F.col("_part").alias("_p"), F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "order-counts")
    here = Window.partitionBy("_part", group).orderBy(*order)
    return (
        dealt.withColumn("_here", F.row_number().over(here))
        .join(counts, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
        .select(*rows.columns, (F.col("_before") + F.col("_here")).alias(name))
    )


def in_overlapping_blocks(rows: DataFrame, window: int, number: str = "number", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Numbered rows dealt to blocks in which each window of ``window`` rows that begins there lies whole.

    Adds ``block`` and ``begins``: whether the row is in the block where its own window
    begins. The first rows of a block, one fewer than a window has, also end the one before.
    """
    at = F.col(number) - 1
    block = F.floor(at / block_rows)
    shared = (at % block_rows < window - 1) & (block > 0)
    if window > block_rows:
        raise ValueError("a window must fit a block")
    blocks = F.when(shared, F.array(block, block - 1)).otherwise(F.array(block))
    return rows.withColumn("block", F.explode(blocks)).withColumn("begins", F.col("block") == F.floor((F.col(number) - 1) / block_rows))
