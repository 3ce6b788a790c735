"""Contiguous shards of equal bytes, from prefix sums over the whole collection.

Documents are put in the order of their ids and dealt to partitions by ranges. The
partitions' totals give each the bytes and rows before it, and running sums within
partitions complete them. The order is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.session import stored


def contiguous_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot``), one row per input row.

    Size is the UTF-8 bytes of the text and 1 for its end; a NULL text has none. A document
    belongs to the shard that its middle byte falls in, so sizes of shards differ by one
    document at most. Slots count from 0 in the order of ids, NULL first; rows with equal
    ids are in the order of size and checksum.
    """
    order = ["id", "size", "text_crc32"]
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that a task that runs again finds the ranges as they were.
    dealt = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "shards-dealt")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy(F.lit(1))
    totals = stored(
        totals.select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(total).alias("all_bytes"),
        ),
        "shards-totals",
    )
    within = Window.partitionBy("part").orderBy(*order)
    placed = dealt.join(F.broadcast(totals), "part").select(
        *order,
        (F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2).alias("middle"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("number"), "all_bytes",
    )
    placed = placed.withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
    placed = stored(placed.drop("middle", "all_bytes"), "shards-placed")
    # At most one row per shard.
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
