"""Quality rules for documents: word and symbol counts, and lines that too many documents of a host share.

Menus, notices and other furniture of a site recur in many of its documents. Lines are
hashed without white space and in lower case, and counted by distinct documents per
host, copies of a document counting once. Lines that reach the limit are taken out,
however large the host is. What is left decides: a document that consisted mostly of
them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.columns import BLANKS, has_word, let, windows, without, words
from tremorlake.session import stored

SYMBOLS = "#*$%&|<>"
#: A line is furniture if at least so many distinct documents of a host have it.
LINE_DOCUMENTS = 10
#: A document is depleted if less than this share of its word characters is left.
LEFT_SHARE = 0.3


def line_key(line: Column) -> Column:
    """A hash that lines share if they differ in white space and case only."""
    return F.xxhash64(F.lower(without(line, BLANKS)))


def _lines(text: Column) -> Column:
    """Lines that have a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), has_word)


def repeated_words(text_words: Column, n: int = 3) -> Column:
    """How many words lie in a run of ``n`` words that comes twice or more, all occurrences included."""
    def covered(keyed: Column) -> Column:
        def starts(s: Column) -> Column:
            same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
            return F.filter(
                F.transform(s, lambda x, k: F.when(same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)), x["i"])),
                lambda i: i.isNotNull(),
            )

        at = F.array_sort(let(F.array_sort(keyed), starts))
        begin = F.struct(F.lit(0).alias("n"), F.lit(-n).alias("last"))
        return F.aggregate(
            at, begin, lambda a, i: F.struct((a["n"] + F.least(F.lit(n), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"]
        )

    return let(
        windows(text_words, n),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            covered(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        ),
    )


def text_stats(text: Column) -> dict[str, Column]:
    """Counts that describe a text; all 0 for NULL."""
    full = F.coalesce(text, F.lit(""))
    lines = _lines(text)
    counted = let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    found = {
        "_words": counted,
        "word_chars": F.length(without(full, BLANKS)),
        "n_symbols": F.length(full) - F.length(without(full, SYMBOLS)),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    return {k: v if k == "_words" else v.cast("long") for k, v in found.items()}


def furniture(docs: DataFrame, host_col: str = "source", text_col: str = "text", least: int = LINE_DOCUMENTS) -> DataFrame:
    """(``host``, ``doc``, ``spots``): where distinct texts have lines that too many documents of their host share.

    ``doc`` is the text's hash. A spot is a line's place in the text, from 0, and its number of word characters.
    """
    text = F.col(text_col)
    texts = docs.select(F.col(host_col).alias("host"), F.xxhash64(text).alias("doc"), F.split(text, "\n").alias("lines"))
    lines = texts.select("host", "doc", F.posexplode("lines").alias("at", "line")).where(has_word(F.col("line")))
    keyed = lines.select("host", "doc", "at", line_key(F.col("line")).alias("key"), F.length(without(F.col("line"), BLANKS)).alias("chars"))
    shared = keyed.select("host", "doc", "key").distinct().groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
    common = stored(shared.where(F.col("n") >= least).select(F.col("host").alias("_host"), F.col("key").alias("_key")), "line-rules-common")
    found = keyed.join(common, (F.col("key") == F.col("_key")) & F.col("host").eqNullSafe(F.col("_host")))
    # Copies of a text have the same spots, which a set holds once.
    return found.groupBy("host", "doc").agg(F.collect_set(F.struct("at", "chars")).alias("spots"))


def judge(docs: DataFrame, host_col: str = "source", text_col: str = "text", clean: bool = False) -> DataFrame:
    """``docs`` with counts, ``base_failed`` and ``kept``.

    A text fails the base rules with under 50 words, or if over half of its words lie in
    repeated runs of three. Otherwise it is kept unless furniture made up most of it. With ``clean``,
    furniture lines are taken out of the texts. NULL texts count as empty; NULL hosts are one host. Every
    input row gives one row, and no rows give none. Columns of ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("n_words", "n_repeat_words", "word_chars", "n_symbols", "n_dup_lines", "base_failed", "kept")
    spots = stored(furniture(docs, host_col, text_col).toDF("_host", "_text", "_spots"), "line-rules-furniture")
    text = F.col(text_col)
    # Counted before the join, so that texts are moved only if they are to be cleaned.
    judged = docs.select("*", F.xxhash64(text).alias("_doc"), *[v.alias(k) for k, v in text_stats(text).items()])
    n_words, repeats = F.col("_words.n_words").cast("long"), F.col("_words.n_repeat_words").cast("long")
    judged = judged.withColumns({"n_words": n_words, "n_repeat_words": repeats}).drop("_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    judged = judged.join(spots, (F.col("_doc") == F.col("_text")) & F.col(host_col).eqNullSafe(F.col("_host")), "left")
    lost = F.coalesce(F.aggregate("_spots", F.lit(0), lambda n, x: n + x["chars"]), F.lit(0))
    judged = judged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("word_chars") - lost >= F.col("word_chars") * F.lit(LEFT_SHARE))
    )
    if clean:
        def left(lines: Column) -> Column:
            places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_spots.at"))
            return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

        cleaned = F.when(F.col("_spots").isNotNull(), let(F.split(text, "\n"), left)).otherwise(text)
        judged = judged.withColumn(text_col, cleaned)
    return judged.drop("_doc", "_host", "_text", "_spots")
