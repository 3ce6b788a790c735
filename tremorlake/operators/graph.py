"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tremorlake.session import discard, only_results_stay, stored, tables_read


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. Alternating
    large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) run until a round changes nothing; they need
    O(log n) rounds. Every step is a combined minimum followed by a join of two
    stored tables, so a vertex with very many neighbours is split by the
    adaptive skew join and never gathered. Whether a round changed anything
    shows in a count and a checksum taken while its result is written.
    Returns (``vertex``, ``component``) for vertices with an edge to another one.
    """
    spark = edges.sparkSession
    e, before = _edge_table(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    while before["n"]:
        last, kept = tables_read(e), []
        with only_results_stay(spark, kept):
            large = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
            e, _ = _edge_table(_to_lowest(large, larger_only=True))
            e, after = _edge_table(_to_lowest(e, larger_only=False))
            kept.append(e)
        discard(spark, last)
        if after == before:
            break
        before = after
    roots = e.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return e.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)


def _to_lowest(e: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of every ``u`` to the lowest vertex among ``u`` and its neighbours.

    With ``larger_only`` just the neighbours above ``u`` are moved (large star);
    otherwise ``e`` holds only lower neighbours, and ``u`` moves along (small star).
    """
    lowest = stored(e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "graph-lowest")
    moved = (e.where(F.col("v") > F.col("u")) if larger_only else e).join(lowest, "u")
    linked = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked if larger_only else linked.unionByName(lowest.select("u", F.col("m").alias("v")))


def _edge_table(e: DataFrame) -> tuple[DataFrame, dict]:
    """Distinct edges, higher vertex first, without loops; stored, with their count and checksum."""
    seen = Observation()
    out = (
        e.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum"))
    )
    return stored(out, "graph-edges"), seen.get
