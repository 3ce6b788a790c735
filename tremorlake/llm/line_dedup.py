"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line's tokens are its runs of five words (a shorter line is one token). Two lines
match if the Jaccard similarity of their token sets reaches the threshold, and the
later one goes. The join is exact: whatever order tokens are put in, matching lines
share a token among the first ``size - ceil(threshold * size) + 1`` of each.

1. Equal lines are one line from here on.
2. Most tokens are as rare as can be: no other line has them. Lines whose prefix
   holds only such tokens match nothing and leave. This needs no table of all tokens,
   only counts of those in prefixes by hash.
3. The tokens of the lines left are ordered by how often they come, as far as a fixed
   number of counters tells, which many tokens share; frequent ones come last. Lines that
   share a prefix token are compared if their lengths, the token's positions and a sketch of
   their tokens still allow the threshold: first with the earliest line that has the
   token, which settles most copies in a crowd, then, if still unmatched, with all.
4. Their whole sets are compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.columns import has_word, let, windows, words
from tremorlake.session import discard, only_results_stay, stored, tables_read

TOKEN_WORDS = 5
#: Tables of hashes up to so many rows (16 MB) are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Counters that tokens share by their hashes; a power of two.
COUNTERS = 1 << 17
#: Columns of 64 bits each that sketch a line's tokens.
SKETCH = ("bits0", "bits1", "bits2", "bits3")


def line_tokens(line: Column, n: int = TOKEN_WORDS) -> Column:
    """The set of a line's tokens as hashes, in the order of the hashes."""
    def tokens(w: Column) -> Column:
        return F.when(F.size(w) < n, F.array(F.xxhash64(w))).otherwise(F.array_distinct(windows(w, n)))

    return F.sort_array(let(words(line), tokens))


def prefix_size(size: Column, threshold: float) -> Column:
    """How many first tokens of a set suffice to find every match."""
    return (size - F.ceil(size * F.lit(threshold) - F.lit(1e-9)) + 1).cast("int")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with a word: (``id``, ``pos`` from 0, ``line``, ``key``)."""
    return (
        docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
        .where(has_word(F.col("line")))
        .withColumn("key", F.xxhash64("line"))
    )


def kept_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``kept``): the places of each document's lines that repeat no earlier line, in the order of ids and places."""
    lines = _lines(docs, id_col, text_col)
    tokens = line_tokens(F.col("line"))
    first = F.min(F.struct("id", "pos")).alias("at")
    result: list[DataFrame] = []
    with only_results_stay(docs.sparkSession, result):
        distinct = stored(
            lines.withColumn("prefix", let(tokens, lambda t: F.slice(t, 1, prefix_size(F.size(t), threshold))))
            .groupBy("key").agg(first, F.any_value("prefix").alias("prefix")),
            "line-dedup-distinct",
        )
        in_prefix = distinct.select("key", "at", F.explode("prefix").alias("token"))
        shared = stored(in_prefix.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token"), "line-dedup-shared")
        suspects = stored(in_prefix.join(_small(shared), "token", "left_semi").select("key", "at").distinct(), "line-dedup-suspects")
        places = stored(distinct.select("key", "at"), "line-dedup-places")
        discard(docs.sparkSession, tables_read(distinct, shared))
        sets = stored(
            lines.join(_small(suspects), "key").where(F.struct("id", "pos").eqNullSafe(F.col("at"))).select("key", "at", tokens.alias("tokens")),
            "line-dedup-sets",
        )
        repeats = stored(_later_matches(sets, threshold), "line-dedup-repeats")
        kept = places.join(repeats, "key", "left_anti").groupBy(F.col("at.id").alias("id")).agg(F.collect_set("at.pos").alias("kept"))
        result.append(stored(kept, "line-dedup-kept"))
    return result[0]


def _later_matches(sets: DataFrame, threshold: float) -> DataFrame:
    """Keys of the lines in ``sets`` (``key``, ``at``, ``tokens``) that match one with a lower ``at``."""
    heads = stored(_heads(sets, threshold), "line-dedup-heads")
    tokens = heads.select("key", F.posexplode("prefix").alias("i", "token"))
    shared = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token"), "line-dedup-crowds")
    prefix = stored(tokens.join(_small(shared), "token", "left_semi").join(heads.drop("prefix"), "key"), "line-dedup-prefixes")
    discard(sets.sparkSession, tables_read(heads, shared))
    # Most copies in a crowd match the first line that has one of their tokens; only the others meet the whole crowd.
    first = prefix.groupBy("token").agg(F.min(F.struct("at", *[c for c in prefix.columns if c not in ("at", "token")])).alias("f")).select("token", "f.*")
    early = stored(_matching(first, prefix, sets, threshold), "line-dedup-early")
    rest = stored(prefix.join(_small(early), "key", "left_anti"), "line-dedup-rest")
    return early.unionByName(_matching(prefix, rest, sets, threshold))


def _heads(sets: DataFrame, threshold: float) -> DataFrame:
    """(``key``, ``at``, ``size``, ``prefix``, sketch): each line's first tokens, those in the least filled counters first.

    A line is put in order where it lies. The sketch has one of 256 bits set for every
    token, so each bit in which two lines differ stands for a token that only one of them has.
    """
    found = (
        sets.select(F.explode("tokens").alias("token")).groupBy(F.col("token").bitwiseAND(COUNTERS - 1).alias("at"))
        .agg(F.count(F.lit(1)).alias("n")).toArrow()
    )
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    # Two bytes for each counter, which compare as the counts do.
    ranks = F.lit(bytearray(np.minimum(np.unique(counts, return_inverse=True)[1], 65535).astype(">u2").tobytes()))

    def ranked(t: Column) -> Column:
        return F.struct(F.substring(ranks, (t.bitwiseAND(COUNTERS - 1) * 2 + 1).cast("int"), 2).alias("rank"), t.alias("token"))

    def sketch(k: int) -> Column:
        def add(bits: Column, t: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))
            return F.when(F.shiftright(t, 6).bitwiseAND(len(SKETCH) - 1) == k, bits.bitwiseOR(bit)).otherwise(bits)

        return F.aggregate("tokens", F.lit(0).cast("long"), add)

    size = F.size("tokens")
    first = F.slice(F.sort_array(F.transform("tokens", ranked)), 1, prefix_size(size, threshold))
    return sets.select("key", "at", size.alias("size"), first.getField("token").alias("prefix"), *[sketch(k).alias(c) for k, c in enumerate(SKETCH)])


def _matching(earlier: DataFrame, later: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keys of lines in ``later`` that match one with a lower ``at`` in ``earlier``; both hold prefix tokens."""
    a, b, t = earlier.alias("a"), later.alias("b"), F.lit(threshold)
    needed = (F.col("a.size") + F.col("b.size")) * t / (1 + t) - 1e-9
    possible = F.least("a.i", "b.i") + F.least(F.col("a.size") - F.col("a.i"), F.col("b.size") - F.col("b.i"))
    differing = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH), F.lit(0))
    pairs = stored(
        a.join(b, F.col("a.token") == F.col("b.token"))
        .where(F.col("a.at") < F.col("b.at"))
        .where((F.col("a.size") >= F.col("b.size") * t - 1e-9) & (F.col("b.size") >= F.col("a.size") * t - 1e-9))
        .where((possible >= needed) & (F.col("a.size") + F.col("b.size") - differing >= 2 * needed))
        .select(F.col("a.key").alias("earlier"), F.col("b.key").alias("later"))
        .distinct(),
        "line-dedup-pairs",
    )
    # Few lines are in a pair; only their sets are moved.
    paired = stored(pairs.select(F.explode(F.array("earlier", "later")).alias("key")).distinct(), "line-dedup-paired")
    compared = sets.join(_small(paired), "key", "left_semi")
    by_earlier = compared.select(F.col("key").alias("earlier"), F.col("tokens").alias("x"))
    by_later = compared.select(F.col("key").alias("later"), F.col("tokens").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(by_earlier, "earlier").join(by_later, "later")
        .where(both >= (F.size("x") + F.size("y") - both) * t - 1e-9)
        .select(F.col("later").alias("key")).distinct()
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the lines taken out of ``text_col`` that nearly repeat an earlier line of any document.

    Documents are in the order of their ids, NULL first. Adds ``n_lines`` and
    ``n_removed``, the numbers of lines with a word before, and taken out. Lines without
    a word stay. A document may be left empty but is never dropped. A NULL text stays
    NULL. Columns of ``docs`` named like the added ones are replaced. Rows that share an id count as one document and keep the same positions.
    """
    docs = docs.drop("n_lines", "n_removed")
    kept = kept_lines(docs, threshold, id_col, text_col).toDF("_id", "_kept")
    lines = F.split(text_col, "\n")
    blank = F.filter(F.transform(lines, lambda x, i: F.when(~has_word(x), i)), lambda i: i.isNotNull())
    stay = F.array_sort(F.concat(F.coalesce("_kept", F.array().cast("array<int>")), blank))
    rebuilt = let(lines, lambda x: F.array_join(F.transform(F.filter(stay, lambda p: p < F.size(x)), lambda p: F.get(x, p)), "\n"))
    n_lines = F.when(F.col(text_col).isNull(), 0).otherwise(F.size(F.filter(lines, has_word)))
    # Places grow with the documents, so they are never sent to every executor.
    out = docs.join(kept.hint("merge"), F.col(id_col).eqNullSafe(F.col("_id")), "left").withColumn("_lines", n_lines)
    n_removed = F.greatest(F.col("_lines") - F.coalesce(F.size("_kept"), F.lit(0)), F.lit(0))
    return out.select(
        *[F.when(n_removed > 0, rebuilt).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns],
        F.col("_lines").alias("n_lines"),
        n_removed.alias("n_removed"),
    )
