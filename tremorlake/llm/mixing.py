"""Mixing sources to target weights by the cube method of balanced sampling.

Every source has a target size. A document of the source should come into the mix
``target / source size`` times on average: the whole part of that is taken, and the
fraction is the probability of one more copy. The cube method (Deville and Tillé,
2004) settles these fractions. It moves the probabilities of three documents at a
time along the direction that changes neither their expected words nor their
expected number, until one of them is 0 or 1. So each source's words and documents
stay at their expectation until a few are left open; all ways to close those are tried.

Documents are settled in small blocks, so a source of any size is worked on by many
tasks; what a block leaves open goes to the next round with that of other blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.columns import words
from tremorlake.session import stored

BLOCK = 512
SEED = 7
#: Documents that the last step of a source chooses among freely.
LANDING = 12
_SURE = 1e-9


def word_count(text: Column) -> Column:
    """Words (runs without ASCII white space) of a text; 0 for NULL."""
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(``source``, ``source_size``, ``target``) for ``sizes`` of (``source``, ``size``).

    ``weights`` repeat over the sources in code point order, NULL last. Targets share
    ``share`` times all sizes by weight. None exceeds ``most`` times its source's
    size; what is cut off is shared again by weight. That is one common level
    ``target = min(most * size, weight * level)``, found from running sums over the
    sources in the order in which they reach their limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    number = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    limited = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), number + 1)).withColumn(
        "limit", F.lit(float(most)) * F.col("source_size")
    )
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    all_rows = Window.partitionBy(F.lit(1))
    # If all before a source are at their limit, this is the level for it and those after it.
    level = (
        F.lit(float(share)) * F.sum("source_size").over(all_rows)
        - F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(all_rows))
        .select(
            "source", "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def settle(p: np.ndarray, size: np.ndarray, random: np.random.Generator, last: bool = False) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping the sums of ``p`` and of ``p * size``.

    At most two stay open. With ``last`` they are closed too, together with a few
    documents of all sizes held back for this: of all ways to close them, the one with
    the sum of sizes nearest to what was expected is taken.
    """
    p, opened = p.astype(float).copy(), []
    waiting = [i for i in np.argsort(size, kind="stable").tolist() if _SURE < p[i] < 1 - _SURE]  # taken from the end
    held = [waiting[i] for i in np.linspace(0, len(waiting) - 1, min(LANDING, len(waiting))).astype(int)] if last else []
    waiting = [i for i in waiting if i not in held]
    while True:
        while waiting and len(opened) < 3:
            opened.append(waiting.pop())
        if len(opened) == 3:
            a, b, c = (float(size[i]) for i in opened)
            way = [b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0]
        else:
            break
        up = min(((1 - p[i]) if w > 0 else p[i]) / abs(w) for i, w in zip(opened, way) if w)
        down = min((p[i] if w > 0 else (1 - p[i])) / abs(w) for i, w in zip(opened, way) if w)
        step = up if random.random() * (up + down) < down else -down
        for i, w in zip(opened, way):
            p[i] += step * w
        opened = [i for i in opened if _SURE < p[i] < 1 - _SURE]
    if last and held + opened:
        rest = np.array(held + opened)
        ways = np.arange(1 << len(rest))[:, None] >> np.arange(len(rest)) & 1
        p[rest] = ways[np.argmin(np.abs((ways - p[rest]) @ size[rest].astype(float)))]
    settled = np.abs(p - np.round(p)) <= _SURE
    p[settled] = np.round(p[settled])
    return p


def _round(units: DataFrame, blocks: Column, number: int, last: bool) -> DataFrame:
    """One round: every block of a source settles its documents."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("size", "ascending")])
        random = np.random.default_rng([SEED, number, group["source_no"][0].as_py(), group["block"][0].as_py()])
        p = settle(group["p"].to_numpy(), group["size"].to_numpy(), random, last)
        return group.drop_columns(["block", "p"]).append_column("p", pa.array(p))

    dealt = units.withColumn("block", F.pmod(F.xxhash64("id", F.lit(number)), blocks))
    return dealt.groupBy("source_no", "block").applyInArrow(run, units.drop("p").schema.add("p", "double"))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often each document comes into a mix in which sources have their target sizes.

    Returns (``id_col``, ``source_col``, ``size``, ``source_size``, ``target``,
    ``copies``), one row per input row. Size is the number of words, 0 for a NULL
    text. A NULL source is a source of its own. A source without words has target 0
    and gives no copies. Rows that repeat an id within a source are taken equally
    often. The same rows give the same mix.
    """
    rows = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mix-sizes",
    )
    by_number = Window.orderBy(F.col("source").isNull(), "source")
    targets = stored(
        source_targets(rows, weights, share, most).withColumn("source_no", F.row_number().over(by_number)), "mix-targets"
    )
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (
        rows.groupBy("id", "source").agg(F.sum("size").alias("size"))
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select("id", "source_no", "size", F.floor(wanted).cast("int").alias("whole"), (wanted - F.floor(wanted)).alias("p"))
    )
    settled, number = [], 0
    most_units = units.groupBy("source_no").count().agg(F.max("count")).first()[0] or 0
    while True:
        last = most_units <= BLOCK
        blocks = max(1, -(-most_units // BLOCK))
        after = stored(_round(units, F.lit(blocks), number, last), "mix-round")
        is_open = (F.col("p") > 0) & (F.col("p") < 1)
        settled.append(after.where(~is_open))
        if last:
            break
        units, number, most_units = after.where(is_open), number + 1, 2 * blocks
    chosen = settled[0]
    for more in settled[1:]:
        chosen = chosen.unionByName(more)
    chosen = chosen.select(F.col("id").alias("_id"), F.col("source_no").alias("_no"), (F.col("whole") + F.col("p").cast("int")).alias("copies"))
    named = rows.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    return named.join(chosen, F.col("id").eqNullSafe(F.col("_id")) & (F.col("source_no") == F.col("_no"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies"
    )
