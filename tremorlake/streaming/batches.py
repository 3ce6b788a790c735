"""Idempotent micro-batch sinks for Structured Streaming ``foreachBatch`` jobs.

Each micro-batch writes its contribution into its own ``batch_id=K``
partition with dynamic partition overwrite. A replayed batch (after a
failure between the write and the checkpoint commit) rewrites the same
partition with the same rows, so restarts neither lose nor double a batch.
State that later batches need ("seen before K") is read from partitions
``batch_id < K`` only, which a replay of K sees unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.operators.tables import clustered, path_exists


def write_batch_part(df: DataFrame, root: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def read_parts(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all batch partitions (or those before batch ``before``), without ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.drop("batch_id")


def run_stream(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], name: str
) -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    q = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def land_in_waves(df: DataFrame, landing: str, split_col: str, waves: int = 2):
    """Split ``df`` by ``split_col`` into ``waves`` consecutive ranges and yield a lander per wave.

    Each yielded callable appends its range to ``landing`` as Parquet
    partitioned by ``split_col``: data that lands while a stream runs from
    the same checkpoint, as it would in production.
    """
    r = df.agg(F.min(split_col).alias("a"), F.max(split_col).alias("b")).first()
    if r["a"] is None:
        return
    a, b = r["a"], r["b"]
    span = (b - a).days + 1 if hasattr(b - a, "days") else int(b - a) + 1
    step = max(1, -(-span // waves))
    import datetime as dt

    for i in range(waves):
        lo = a + dt.timedelta(days=i * step)
        hi = a + dt.timedelta(days=(i + 1) * step - 1)

        def land(lo=lo, hi=hi):
            part = df.where(F.col(split_col).between(F.lit(lo), F.lit(hi)))
            # A stream reads so many files at a time: a file from every task for each day would make ever more batches.
            clustered(part, [split_col]).write.mode("append").partitionBy(split_col).parquet(landing)

        yield land
