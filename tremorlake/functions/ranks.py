"""Exact order statistics per group without sorting a whole group in one task.

``kth_smallest`` finds the k-th smallest value of every group in three
distributed steps:

1. per group, ``count`` gives n and ``percentile_approx`` over a fixed grid
   of fractions (rank error at most n / accuracy) brackets the wanted rank;
2. rows below the bracket are only counted; rows inside it, about
   4 n / accuracy of them, are kept;
3. a per-group window ranks just the kept rows and picks the wanted one.

A group whose bracket misses the rank (the sketch guarantee failed) falls
back to an unbounded bracket, so the answer is always exact. Steps 1 and 2
are map-side combined aggregations, so a group holding a third of all rows
costs one small partial row per input partition until step 3, which sees
only the bracket's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 20000
# Fractions 0, 1/GRID, ..., 1 at which each group is sketched.
GRID = 1000


def kth_smallest(
    df: DataFrame, keys: Sequence[str], value: str, k_of_n, out: str, accuracy: int = ACCURACY
) -> DataFrame:
    """Per group of ``keys``: the ``k_of_n(n)``-th smallest non-NULL ``value`` (1-based).

    ``k_of_n`` maps the group's count column to the wanted rank, e.g.
    ``lambda n: F.ceil(n / 2)`` for the lower median.
    """
    keys = list(keys)
    # One struct key, so that NULL key values group and join as one value.
    vals = df.where(F.col(value).isNotNull()).select(
        F.struct(*keys).alias("_g"), F.col(value).alias("_v")
    )
    n = F.count(F.lit(1))
    stats = vals.groupBy("_g").agg(n.alias("_n"), k_of_n(n).cast("long").alias("_k"))
    found = _exact_from_band(vals, stats, ["_g"], accuracy, out)
    return found.select(*[F.col("_g")[k].alias(k) for k in keys], out)


def _exact_from_band(vals: DataFrame, stats: DataFrame, keys: list[str], accuracy: int, out: str) -> DataFrame:
    grid = [i / GRID for i in range(GRID + 1)]
    sketch = vals.groupBy(*keys).agg(F.percentile_approx("_v", grid, accuracy).alias("_qs"))
    s = stats.join(sketch, keys, "inner")
    n_grid = len(grid)
    step = grid[1] - grid[0]
    # Index of the grid quantile just below/above the wanted fraction, widened by two steps.
    lo_i = F.greatest(F.floor((F.col("_k") / F.col("_n")) / F.lit(step)) - 2, F.lit(0)).cast("int")
    hi_i = F.least(F.ceil((F.col("_k") / F.col("_n")) / F.lit(step)) + 2, F.lit(n_grid - 1)).cast("int")
    s = s.select(
        *keys,
        "_n",
        "_k",
        F.when(lo_i > 0, F.element_at("_qs", lo_i + 1)).alias("_lo"),
        F.when(hi_i < n_grid - 1, F.element_at("_qs", hi_i + 1)).alias("_hi"),
    )
    j = vals.join(s, keys, "inner")
    below = F.col("_lo").isNotNull() & (F.col("_v") < F.col("_lo"))
    above = F.col("_hi").isNotNull() & (F.col("_v") > F.col("_hi"))
    counts = j.groupBy(*keys).agg(
        F.count_if(below).alias("_below"),
        F.count_if(~below & ~above).alias("_inside"),
        F.first("_k").alias("_kk"),
    )
    ok = (F.col("_below") < F.col("_kk")) & (F.col("_kk") <= F.col("_below") + F.col("_inside"))
    counts = counts.select(*keys, F.when(ok, F.col("_below")).alias("_below"))
    # Groups whose band missed the rank take every row (always exact).
    kept = j.join(counts, keys, "inner").where(
        F.col("_below").isNull() | (~below & ~above)
    )
    w = Window.partitionBy(*keys).orderBy("_v")
    ranked = kept.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == F.col("_k") - F.coalesce("_below", F.lit(0))).select(
        *keys, F.col("_v").alias(out)
    )


def lower_median_rank(n: Column) -> Column:
    return F.ceil(n / F.lit(2))
