"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its runs of five words, each with the number of times it comes.
Every one of 64 samples draws one member of the set together with a level of its weight,
by gamma-distributed values that depend on the member alone (Ioffe, 2010). Two texts draw
the same with a probability equal to the generalised Jaccard similarity of their sets, the
sum of the lesser weights over the sum of the greater ones. So the share of equal samples
in two fingerprints estimates how alike the texts are, without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.tokenizer import Remembered

SHINGLE_WORDS, SAMPLES = 5, 64
#: Members drawn from at once, which bounds the memory that a long text needs.
AT_ONCE = 1 << 10
_MIX, _NEXT = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
_WIDE = np.uint64(32)


def _gamma_quantiles() -> np.ndarray:
    """The 65,536 mid-quantiles of the gamma distribution of shape 2, whose share below x is 1 - (1 + x) exp(-x)."""
    x = np.concatenate([[0.0], np.geomspace(1e-4, 40, 400_000)])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)
#: An odd factor for each sample, which gives every member other random bits there.
_FACTORS = np.array([xxhash.xxh64_intdigest(b"sample", k) | 1 for k in range(SAMPLES)], np.uint64)

_word_hash = Remembered(xxhash.xxh64_intdigest)


def weighted_set(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's runs of five words as hashes, and how often each comes.

    Words are runs without ASCII white space, with A-Z lowered. A text with fewer words is one run.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0)
    h = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(h))
    runs = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        runs = (runs ^ h[k : k + len(runs)]) * _NEXT
        runs ^= runs >> _WIDE
    members, weights = np.unique(runs, return_counts=True)
    return members, weights


def samples(members: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each sample draws from a weighted set, as 16 bits; 0 from an empty set."""
    if not len(members):
        return np.zeros(SAMPLES, np.uint16)
    least = np.full(SAMPLES, np.inf, np.float32)
    drawn = np.zeros(SAMPLES, np.uint64)
    every = np.arange(SAMPLES)
    for at in range(0, len(members), AT_ONCE):
        h, w = members[at : at + AT_ONCE], weights[at : at + AT_ONCE]
        bits = h[:, None] * _FACTORS
        bits ^= bits >> np.uint64(29)
        bits *= _MIX
        parts = bits.view(np.uint16).reshape(len(h), SAMPLES, 4)
        r = _GAMMA.take(parts[..., 1])
        shift = parts[..., 2] * np.float32(1 / (1 << 16))
        # A weight of 1 is always on level 0; only others need the logarithm.
        level = np.zeros(1, np.float32)
        if w.max() > 1:
            level = np.floor(np.log(w).astype(np.float32)[:, None] / r + shift)
        value = _LOG_GAMMA.take(parts[..., 3]) - r * (level - shift + 1)
        first = value.argmin(axis=0)
        here = value[first, every]
        better = here < least
        on = np.broadcast_to(level, value.shape)[first, every].astype(np.int64).astype(np.uint64)
        least = np.where(better, here, least)
        drawn = np.where(better, (h[first] ^ (on + np.uint64(1)) * _NEXT) * _MIX, drawn)
    return (drawn >> np.uint64(48)).astype(np.uint16)


def fingerprint(text: str | None) -> np.ndarray:
    """A text's samples. Texts without words share the one of the empty text."""
    return samples(*weighted_set(text))


def written(fp: np.ndarray) -> str:
    """A fingerprint as 256 hexadecimal digits."""
    return fp.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated similarity of two texts, from 0 to 1."""
    return float(np.mean(a == b))


def with_edits(docs: DataFrame, share: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts, and how they hold when a text's end is overwritten from the next document.

    The last quarter (one part in ``share``, rounded down) of a text's characters is
    replaced by as many first characters of the next document, or by all it has. The next
    document is the one with the next id, NULL first and texts deciding between equal ids;
    the last one is followed by the first. Returns one row per input row: ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited and the next text. NULL
    counts as an empty text. No rows give no rows.

    Documents are dealt to partitions by ranges of ids, and each range also gets the
    first document of the one after it. Ids must be whole numbers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx("id", [k / parts for k in range(1, parts)])).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))
    part = _range_of(F.col("id"), cuts.tolist())
    # One row per range: the range before it (for the first, the last) needs its first document too.
    firsts = sorted((r.part, r.id) for r in rows.groupBy(part.alias("part")).agg(F.min_by("id", F.coalesce("id", F.lit(-(1 << 63)))).alias("id")).collect())
    before = [firsts[i - 1][0] for i in range(len(firsts))]
    guests = spark.createDataFrame([(i, b) for (_, i), b in zip(firsts, before)], "first long, guest_of int")
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    as_guest = F.struct(F.col("guest_of").alias("part"), F.lit(True).alias("guest"))
    sent = rows.join(F.broadcast(guests), F.col("id").eqNullSafe(F.col("first")), "left").select(
        "id", "text", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, as_guest))).alias("to")
    )
    ordered = sent.select("to.part", "to.guest", "id", "text").repartitionById(parts, "part").sortWithinPartitions("part", "guest", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for b in batches:
            out = []
            for part, guest, id_, text in zip(*(c.to_pylist() for c in b.columns)):
                if last and last[0] == part and last[1]:
                    continue  # Of several documents with a range's first id, one is the next.
                now = (part, guest, id_, text, fingerprint(text))
                if last and last[0] == part:
                    out.append(_edited(*last[2:], *now[3:], share))
                last = now
            yield pa.RecordBatch.from_pylist(out, _EDITED)

    return ordered.mapInArrow(run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                              "near_edited double, near_next double").withColumnRenamed("id", id_col)


_EDITED = pa.schema([
    ("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _edited(id_: int, text: str, fp: np.ndarray, next_text: str, next_fp: np.ndarray, share: int) -> dict:
    """The result for one document, given the next one."""
    cut = len(text) // share
    edited = text[: len(text) - cut] + next_text[:cut]
    edited_fp = fingerprint(edited)
    return {
        "id": id_, "n_chars": len(text), "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": written(fp), "edited_fingerprint": written(edited_fp),
        "near_edited": likeness(fp, edited_fp), "near_next": likeness(fp, next_fp),
    }


def _range_of(value: Column, cuts: list[int]) -> Column:
    """The number of ``cuts`` at or below a value, found by halving steps; 0 for NULL."""
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    if not steps:
        return F.lit(0)
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.get(F.lit(cuts), at + step - 1) <= value, at + step).otherwise(at),
    )
