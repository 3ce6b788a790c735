"""Approximate aggregates for cheap monitoring of the fact table at scale.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per group, combined map-side), so a date or network holding a third
of all rows costs one small summary per input partition, never a sort of
the whole group. Counts next to them are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.activity import dated, with_region

# percentile_approx accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10000
DEPTH_QUANTILES = (0.5, 0.9, 0.99)
MAG_QUANTILES = (0.05, 0.5, 0.95)
TOP_REGIONS = 20


def approx_depth_quantiles(facts: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per fact date with a depth: median, 90th and 99th percentile depth and the exact count."""
    d = dated(facts).where(F.col("depth").isNotNull())
    qs = F.percentile_approx("depth", list(DEPTH_QUANTILES), accuracy)
    g = d.groupBy("date").agg(F.count(F.lit(1)).alias("n_depths"), qs.alias("q"))
    return g.select(
        "date",
        "n_depths",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_magnitude_quantiles_by_network(facts: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per network (NULL is a network): 5th, 50th and 95th percentile magnitude over all facts."""
    d = dated(facts).where(F.col("mag").isNotNull())
    qs = F.percentile_approx("mag", list(MAG_QUANTILES), accuracy)
    g = d.groupBy("net").agg(F.count(F.lit(1)).alias("n_mags"), qs.alias("q"))
    return g.select(
        "net",
        "n_mags",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def approx_top_regions(facts: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """The ``k`` most active region keys by fact count.

    The counts are exact: a partial (map-side) count per region key leaves
    one row per key and input partition before the shuffle, which is as
    cheap as a frequency sketch while the region vocabulary stays far below
    the row count, and needs no error bound. ``orderBy().limit()`` becomes a
    per-partition top-k merged in one small final step.
    """
    r = with_region(facts).where(F.col("region_key").isNotNull())
    counts = r.groupBy("region_key").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("region_key")).limit(k)
