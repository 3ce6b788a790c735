"""The full revision history of events as dated versions, in a table that grows by load days.

An event's state on a load day is the magnitude, depth and status of its best revision so
far. The table has a partition for each load day, with the events whose best revision
changed on it, and nothing in it is ever rewritten: versions, their numbers and their ends
follow from the order of the days. So adding a day reads and writes only what the day
touches, and days added one by one give the same history as all at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.operators.revisions import current_choice, with_times
from tremorlake.operators.tables import path_exists, read_table, replace_partitions

STATE = ("mag", "depth", "status")


def _revision_schema(raw: DataFrame) -> T.StructType:
    best = with_times(raw).select(current_choice(raw).alias("best")).schema["best"].dataType
    return T.StructType([T.StructField("valid_from", T.DateType()), T.StructField("id", T.StringType()), T.StructField("best", best)])


def add_load_days(spark: SparkSession, raw: DataFrame, path: str, days: Iterable) -> None:
    """Add the raw rows of ``days`` to the history at ``path``.

    Days must not lie before one that the history holds, since what came later was judged
    without them; the last day may be added again and replaces itself. Events without an id
    have no history.
    """
    days = sorted(set(days))
    if not days:
        return
    schema = _revision_schema(raw)
    before = read_table(spark, path, schema)
    if path_exists(spark, path):
        last = before.agg(F.max("valid_from")).first()[0]
        if last is not None and days[0] < last:
            raise ValueError(f"the history already holds {last}, so {days[0]} can't be added")
    new = with_times(raw.where(F.col("ds").isin(days) & F.col("id").isNotNull()))
    new = new.groupBy(F.col("ds").alias("valid_from"), "id").agg(F.max(current_choice(new)).alias("best"))
    # The best of all earlier days stands before the new ones; only events that come again need it.
    known = before.where(F.col("valid_from") < F.lit(days[0])).join(new.select("id").distinct(), "id", "left_semi")
    known = known.groupBy("id").agg(F.max("best").alias("best")).select(F.lit(None).cast("date").alias("valid_from"), "id", "best")
    so_far = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    best = known.unionByName(new).withColumn("best", F.max("best").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    changed = best.withColumn("was", F.lag("best").over(so_far)).where(F.col("valid_from").isNotNull() & ~F.col("best").eqNullSafe(F.col("was")))
    replace_partitions(spark, changed.select(*schema.names), path, ("valid_from",), days)


def versions(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """The history's versions: ``id``, ``version_no`` from 1, ``valid_from``, ``valid_to``, ``mag``, ``depth``, ``status``.

    A new version begins when the state differs from the one before it; a state that
    returns later is a new version. ``valid_to`` is the day the next one begins, NULL for
    the last. Each event's own revisions are all that a task needs together.
    """
    in_order = Window.partitionBy("id").orderBy("valid_from")
    state = F.struct(*[F.col(f"best.{c}").alias(c) for c in STATE])
    rows = read_table(spark, path, _revision_schema(raw)).select("id", "valid_from", state.alias("state"))
    changed = rows.withColumn("was", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("was")))
    return changed.select(
        "id", F.row_number().over(in_order).cast("long").alias("version_no"), "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), *[f"state.{c}" for c in STATE],
    )


def as_of(history: DataFrame, day) -> DataFrame:
    """The versions that were valid on ``day``: the catalogue as it stood then."""
    day = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
