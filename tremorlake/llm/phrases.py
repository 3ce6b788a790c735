"""Phrases whose words come together more often than chance has them, mined by SON partitioning.

A phrase that comes ``support`` times in a language comes at least its share of that in
one of any shards the texts are dealt to (Savasere, Omiecinski and Navathe, 1995). So:

1. Every shard is mined completely at its lowered support. A shard is as large as the
   collection makes it and is counted by many tasks. It is mined level by level: a phrase
   is counted only if its first and its last words, one fewer each, were frequent.
2. The locally frequent phrases of all shards are the candidates.
3. All candidates are counted in all texts, by their words, which gives exact numbers.

Candidates travel to the tasks as bit sets of at most 16 MB, however many they are. A
phrase that hits the bits of others is counted in vain and dropped by its exact number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.tokenizer import Remembered
from tremorlake.session import stored

#: Shards that are mined by themselves. More of them mean lower supports and more candidates.
SHARDS = 8
#: The largest bit set, in bits, and how many bits each of its phrases should have to itself.
MOST_BITS, BITS_EACH = 1 << 27, 24
#: Words that a task works on at once, and phrases whose numbers it keeps before it hands them on.
WORDS_AT_ONCE, PHRASES_HELD = 1 << 18, 1 << 18
#: Ends a piece of text. No UTF-8 text has this byte.
_END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\f\r", b"\n" * 10)
_MIX, _NEXT = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)

_word_hash = Remembered(lambda w: 0 if w == _END else zlib.crc32(w) or 1)


def text_words(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z lowered, with a mark after every piece that punctuation or a line end closes."""
    return (text or b"").lower().translate(_PIECES).replace(b"\n", b" " + _END + b" ").split() + [_END]


class Bits:
    """Some phrases' keys as a set of bits; also holds a few others."""

    def __init__(self, words: np.ndarray):
        self.words, self.mask = words, np.uint64(64 * len(words) - 1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for shift in (0, 32):
            bit = keys >> np.uint64(shift) & self.mask
            found &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def bit_set(keys: DataFrame) -> Bits:
    """The bits of a table's ``key`` column, set by the executors; at most ``MOST_BITS`` come to the driver."""
    n = keys.count()
    bits = min(MOST_BITS, max(64, 1 << (BITS_EACH * n).bit_length()))
    places = keys.select(F.explode(F.array(*(F.shiftrightunsigned("key", s).bitwiseAND(bits - 1) for s in (0, 32)))).alias("bit"))
    at = F.shiftright("bit", 6)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int"))
    found = places.groupBy(at.alias("at")).agg(F.bit_or(one).alias("word")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[found["at"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
    return Bits(words)


def phrase_keys(words: np.ndarray, languages: np.ndarray, length: int, frequent: list[Bits]) -> Iterator[np.ndarray]:
    """For each length from 1 on, the keys of the phrases that begin at each word; 0 where there is none to count.

    ``words`` are hashes with 0 after each piece, ``languages`` a hash for each word.
    ``frequent`` holds the known phrases of the lengths from 1 on; a longer one is made
    only of two that are known.
    """
    key = np.where(words > 0, _mixed(words ^ languages), np.uint64(0))
    for n in range(1, length + 1):
        if n > 1:
            here = np.zeros(len(key), np.uint64)
            both = np.flatnonzero((key[:-1] > 0) & (key[1:] > 0))
            here[both] = _mixed(key[both] * _NEXT + words[both + n - 1])
            key = here
        if n <= len(frequent):
            some = np.flatnonzero(key)
            key[some[~frequent[n - 1].has(key[some])]] = 0
        yield key


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX
    x = (x ^ x >> np.uint64(29)) * _NEXT
    return np.maximum(x ^ x >> np.uint64(32), np.uint64(1))


def _language_hash(lang: str) -> int:
    return zlib.crc32(lang.encode("utf-8", "surrogatepass")) << 32


def _in_parts(lengths: list[int]) -> Iterator[slice]:
    """Runs of rows with about ``WORDS_AT_ONCE`` words, at least one row each."""
    begin = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > WORDS_AT_ONCE:
            yield slice(begin, i)
            begin, total = i, 0
        total += n
    if begin < len(lengths):
        yield slice(begin, len(lengths))


def _encoded(docs: DataFrame) -> DataFrame:
    """(``lang``, ``shard``, ``n``, ``words``): the texts' words as hashes, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [np.fromiter(map(_word_hash.__getitem__, w), np.uint32, len(w)) for w in map(text_words, b.column(2).to_pylist())]
            ends = pa.array(np.cumsum([0] + [len(r) for r in rows]), pa.int32())
            words = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*rows, np.empty(0, np.uint32)]).view(np.int32)))
            n = pa.array([int(np.count_nonzero(r)) for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), n, words], ["lang", "shard", "n", "words"])

    rows = docs.select("lang", (F.spark_partition_id() % SHARDS).alias("shard"), "text")
    return rows.mapInArrow(run, "lang string, shard int, n long, words array<int>")


def _locally_frequent(encoded: DataFrame, cells: DataFrame, length: int, frequent: list[Bits]) -> DataFrame:
    """Keys of the phrases of ``length`` words that reach some shard's lowered support in their language."""
    shared = encoded.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            flat = b.column(2).flatten().to_numpy().view(np.uint32)
            lengths = b.column(2).value_lengths().to_numpy()
            cell, language, ends = b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64), np.r_[0, np.cumsum(lengths)]
            for rows in _in_parts(lengths.tolist()):
                part = flat[ends[rows.start] : ends[rows.stop]].astype(np.uint64)
                *_, key = phrase_keys(part, np.repeat(language[rows], lengths[rows]), length, shared.value)
                at = np.flatnonzero(key)
                cells_at = np.repeat(cell[rows], lengths[rows])[at]
                for c in np.unique(cells_at):
                    found, n = np.unique(key[at[cells_at == c]], return_counts=True)
                    columns = [np.full(len(found), c), found.view(np.int64), n]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["cell", "key", "n"])

    counted = encoded.select("cell", "language", "words").mapInArrow(run, "cell long, key long, n long")
    total = counted.groupBy("cell", "key").agg(F.sum("n").alias("n"))
    return total.join(cells.select("cell", "least"), "cell").where(F.col("n") >= F.col("least")).select("key").distinct()


def _counted(docs: DataFrame, candidates: list[Bits], support: int) -> DataFrame:
    """(``lang``, ``phrase``, ``words``, ``n``): the candidates with ``support``, counted by their words in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def count(lang: str, texts: list[bytes | None], total: Counter) -> None:
        words = [w for t in texts for w in text_words(t)]
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        own = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        hashes = np.fromiter(map(_word_hash.__getitem__, number), np.uint64, len(number))[own]
        code, language = np.zeros(len(words), np.int64), np.full(len(words), _language_hash(lang), np.uint64)
        for size, key in enumerate(phrase_keys(hashes, language, len(shared.value), shared.value), 1):
            at = np.flatnonzero(key)
            # A phrase is told by the number of the one without its last word, and by that word.
            pairs = code[at] * len(number) + own[at + size - 1]
            _, first, same, n = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
            code[at] = same
            for i, times in zip(at[first].tolist(), n.tolist()):
                total[lang, size, b" ".join(words[i : i + size])] += times

    def told(total: Counter) -> pa.RecordBatch:
        langs, sizes, phrases = zip(*total) if total else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(total.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for b in batches:
            langs, texts = b.column(0).to_pylist(), b.column(1).to_pylist()
            for lang in sorted(set(langs)):
                own = [t for t, x in zip(texts, langs) if x == lang]
                for rows in _in_parts([len(t or b"") // 4 + 1 for t in own]):
                    count(lang, own[rows], total)
                    if len(total) > PHRASES_HELD:
                        yield told(total)
                        total.clear()
        yield told(total)

    found = docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def frequent_phrases(
    docs: DataFrame, support: int = 100, most_words: int = 5, lang_col: str = "lang", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Every phrase of 1 to ``most_words`` words that comes ``support`` times or more in its language.

    Returns (``lang``, ``phrase``, ``words``, ``n``) and (``lang``, ``n``), the number of
    words of each language. Words are runs without blanks and tabs, A-Z lowered; phrases
    don't reach over ``.,;:!?`` or line ends, and their overlapping occurrences all count.
    A NULL language is ``und``, a NULL text is empty. Other columns are not read.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    encoded = stored(_encoded(rows), "phrases-encoded")
    per_cell = encoded.groupBy("lang", "shard").agg(F.sum("n").alias("n"))
    in_lang = Window.partitionBy("lang")
    cells = stored(
        per_cell.withColumn("all", F.sum("n").over(in_lang)).select(
            "lang", "shard", F.xxhash64("lang", "shard").alias("cell"), "n",
            # As the tasks that count the candidates make it.
            F.call_function("shiftleft", F.crc32(F.col("lang").cast("binary")), F.lit(32)).alias("language"),
            F.greatest(F.ceil(F.lit(support) * F.col("n") / F.greatest("all", F.lit(1))), F.lit(1)).alias("least"),
        ),
        "phrases-cells",
    )
    placed = encoded.join(cells.select("lang", "shard", "cell", "language"), ["lang", "shard"])
    candidates: list[Bits] = []
    for length in range(1, most_words + 1):
        candidates.append(bit_set(stored(_locally_frequent(placed, cells, length, candidates), "phrases-frequent")))
    return stored(_counted(rows, candidates, support), "phrases-counted"), cells.groupBy("lang").agg(F.sum("n").alias("n"))


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, support: int = 100, most_words: int = 5, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Each language's ``top`` phrases of two words and more by how much more often they come than their parts suggest.

    A phrase that comes ``a`` times, cut into parts that come ``l`` and ``r`` times among
    ``n`` words, scores ``floor(1000 * a * n / (l * r))``; the cut with the lowest score
    counts, of equal ones the first. A phrase is left out if a longer frequent one that
    holds it comes as often. Returns (``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``,
    ``r``, ``n``, ``score``); equal scores are ranked by ``a``, then by the phrase. No
    rows, or none frequent enough, give no rows.
    """
    counted, totals = frequent_phrases(docs, support, most_words, lang_col, text_col)
    words = F.split("phrase", " ")
    longer = counted.where("words > 1")
    parts = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _joined(F.col("w"), 1, F.col("k")).alias("left"), _joined(F.col("w"), F.col("k") + 1, F.size("w")).alias("right")
    )
    cuts = (
        cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals, "lang")
    )
    whole = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", whole["a"] * whole["n"] * F.lit(1000).cast("decimal(4,0)"), whole["l"] * whole["r"])
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The shorter phrases in each frequent one.
    spans = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: _joined(words, i, n)),
    ))
    inside = longer.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inside, ["lang", "phrase"], "left").where(F.col("within").isNull() | (F.col("within") < F.col("a")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
