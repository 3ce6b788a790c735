"""Magnitudes in nested lists and in time: offsets between magnitude types, and the b value over sliding windows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.place import region_key
from tremorlake.operators.activity import magnitude_bin
from tremorlake.operators.order import BLOCK_ROWS, in_overlapping_blocks, numbered
from tremorlake.operators.revisions import with_times


def by_type(magnitudes: Column) -> Column:
    """A report's magnitudes as one (``t``, ``mag``) per type, in the order of types: trimmed, in lower case, values averaged."""
    named = F.transform(magnitudes, lambda m: F.struct(F.lower(F.trim(m["mag_type"])).alias("t"), m["mag"].alias("mag")))
    known = F.filter(named, lambda m: (m["t"] != "") & m["mag"].isNotNull())

    def mean(t: Column) -> Column:
        own = F.filter(known, lambda m: m["t"] == t)
        return F.aggregate(own, F.lit(0.0), lambda total, m: total + m["mag"]) / F.size(own)

    types = F.array_sort(F.array_distinct(F.transform(known, lambda m: m["t"])))
    return F.transform(types, lambda t: F.struct(t.alias("t"), mean(t).alias("mag")))


def type_offsets(reports: DataFrame) -> DataFrame:
    """Per network and two magnitude types: what to add to the first to get the second.

    The mean difference over the reports with both has the least squared error; its
    standard error is NULL with one report. Types are paired inside each report's list,
    so only one row per report and pair reaches the aggregation.
    """
    values = reports.select("net", by_type(F.col("magnitudes")).alias("v"))
    pairs = F.flatten(F.transform("v", lambda a: F.transform(
        F.filter("v", lambda b: b["t"] > a["t"]),
        lambda b: F.struct(a["t"].alias("type_a"), b["t"].alias("type_b"), (b["mag"] - a["mag"]).alias("gap")),
    )))
    n = F.count(F.lit(1))
    return values.select("net", F.inline(pairs)).groupBy("net", "type_a", "type_b").agg(
        n.alias("n_events"), F.avg("gap").alias("mag_offset"), (F.stddev_samp("gap") / F.sqrt(n)).alias("offset_error")
    )


def located_in_regions(raw: DataFrame) -> DataFrame:
    """The best revision of each event that has a time and a magnitude: ``region_key``, ``id``, ``time_ts``, ``mag``, ``bin``."""
    choice = F.struct("updated_ts", "ds", "mag", "depth", "status", "time_ts", "place")
    best = with_times(raw).where(F.col("id").isNotNull()).groupBy("id").agg(F.max(choice).alias("b")).select("id", "b.time_ts", "b.mag", "b.place")
    best = best.where(F.col("time_ts").isNotNull() & F.col("mag").isNotNull())
    return best.select(region_key(F.col("place")).alias("region_key"), "id", "time_ts", "mag", magnitude_bin(F.col("mag")).alias("bin"))


def b_value_series(events: DataFrame, n: int = 50, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The Gutenberg-Richter b value of each region over every ``n`` consecutive events at or above its completeness.

    ``events`` are as ``located_in_regions`` gives them. Completeness is the magnitude bin
    with most events, the lowest of equal ones. Events are numbered by time and id across
    tasks, and windows slide over blocks of them, so one region may hold most events.
    """
    if n < 2:
        raise ValueError("a window needs two events")
    per_bin = events.groupBy("region_key", "bin").agg(F.count(F.lit(1)).alias("k"))
    complete = per_bin.groupBy(F.col("region_key").alias("_region")).agg((-F.max(F.struct("k", (-F.col("bin")).alias("low")))["low"]).cast("decimal(4,1)").alias("mc"))
    above = events.join(complete, F.col("region_key").eqNullSafe(F.col("_region"))).where(F.col("bin") >= F.col("mc"))
    placed = numbered(above.select("region_key", "id", "time_ts", "mag", "mc"), "region_key", ["time_ts", "id"], "window_no")
    window = Window.partitionBy("region_key", "block").orderBy("window_no").rowsBetween(0, n - 1)
    series = in_overlapping_blocks(placed, n, "window_no", block_rows).select(
        "region_key", "window_no", "begins", F.col("time_ts").alias("start_ts"), F.max("time_ts").over(window).alias("end_ts"), "mc",
        F.avg("mag").over(window).alias("mean_mag"), F.var_samp("mag").over(window).alias("spread"), F.count("mag").over(window).alias("held"),
    ).where(F.col("begins") & (F.col("held") == n))
    b = F.try_divide(F.lit(math.log10(math.e)), F.col("mean_mag") - (F.col("mc").cast("double") - 0.05))
    return series.select(
        "region_key", "window_no", "start_ts", "end_ts", "mc", "mean_mag", b.alias("b_value"),
        (2.3 * b * b * F.sqrt(F.col("spread") / n)).alias("b_error"),
    )
