"""Near-duplicate documents by SimHash fingerprints, matched by meet-in-the-middle ball hashing.

Two 64-bit fingerprints differ in at most ``d`` bits exactly when some value
lies within ``d // 2`` bits of one and ``d - d // 2`` bits of the other. So every
fingerprint emits all variants within half the radius, variants meet in a
shuffle, and fingerprints that share a variant are linked.

For 4 bits that is 2,081 variants per fingerprint, so variants are not shipped one
by one. They are dealt by their leading bits: a fingerprint goes once to every
prefix that one of its variants can have, and the receiving task makes the
variants that carry the prefix. The variants and the links are the same, with a
few dozen shuffled rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.graph import connected_components
from tremorlake.session import only_results_stay, stored

BITS = 64
HASH_SEED = 42
#: Variants that one prefix should hold on average, and at most at once in memory.
VARIANTS_PER_PREFIX = 1 << 17
VARIANTS_AT_ONCE = 1 << 22
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a whole text: a bit is set if over half of the shingle hashes have it.

    Words are runs without ASCII white space, with A-Z lowered. A text with fewer
    words than a shingle is hashed as one sequence; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        a, b = starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist()
        hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in zip(a, b)), np.uint64, len(a))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(starts)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``fp``) of every document, the 64 bits held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in b.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fp long")


def ball_size(bits: int, radius: int) -> int:
    """How many values lie within ``radius`` bits of one."""
    return len(_flips(bits, radius))


def _flips(bits: int, radius: int) -> list[int]:
    return [sum(1 << i for i in c) for k in range(radius + 1) for c in combinations(range(bits), k)]


def near_fingerprints(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links between distinct fingerprints at most ``max_bits`` apart: (``src``, ``dst``) of their ids.

    ``fps`` has one row (``id``, ``fp``) per distinct fingerprint. Fingerprints that
    meet at a variant are all linked to the one of lowest id there, never in
    pairs, so the links connect the same groups as all pairs would, while their
    number stays in proportion to the variants.
    """
    radius, inner = max_bits - max_bits // 2, max_bits // 2
    n = fps.count()
    prefix_bits = min(32, max(1, int(np.ceil(np.log2(max(2, n * ball_size(BITS, radius) / VARIANTS_PER_PREFIX))))))
    flips = F.array(*map(F.lit, _flips(prefix_bits, radius)))
    dealt = fps.select(
        "id", "fp", F.explode(flips).alias("flip"), F.shiftrightunsigned("fp", BITS - prefix_bits).alias("own")
    ).select("id", "fp", F.col("own").bitwiseXOR(F.col("flip")).alias("prefix"))

    def run(group: pa.Table) -> pa.Table:
        fp = group["fp"].to_numpy().view(np.uint64)
        ids = group["id"].to_numpy()
        prefix = np.uint64(group["prefix"][0].as_py())
        spent = np.bitwise_count((fp >> np.uint64(BITS - prefix_bits)) ^ prefix).astype(np.int64)
        found = [x for x in _meetings(fp, ids, spent, BITS - prefix_bits, radius, inner, max_bits)]
        links = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)
        return pa.table({"src": links[:, 0], "dst": links[:, 1]})

    return dealt.groupBy("prefix").applyInArrow(run, "src long, dst long").distinct()


def _meetings(fp, ids, spent, bits: int, radius: int, inner: int, max_bits: int) -> Iterator[np.ndarray]:
    """Links among fingerprints whose variants agree on all but the lowest ``bits`` bits.

    ``spent`` is how many bits each has flipped above those. If the variants are
    too many to hold at once, they are parted by their next bits.
    """
    if len(fp) < 2:
        return
    flips = [np.array(_flips(bits, r), np.uint64) for r in range(radius + 1)]
    if len(fp) * len(flips[radius]) > VARIANTS_AT_ONCE and bits > 8:
        step = 4
        following = (fp >> np.uint64(bits - step)) & np.uint64((1 << step) - 1)
        for part in range(1 << step):
            now = spent + np.bitwise_count(following ^ np.uint64(part))
            near = now <= radius
            yield from _meetings(fp[near], ids[near], now[near], bits - step, radius, inner, max_bits)
        return
    low = fp & np.uint64((1 << bits) - 1)
    values, owners = [], []
    for s in range(radius + 1):
        who = np.flatnonzero(spent == s)
        values.append((low[who, None] ^ flips[radius - s][None, :]).ravel())
        owners.append(np.repeat(who, len(flips[radius - s])))
    value = np.concatenate(values)
    ordered = np.sort(value)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.searchsorted(shared, value)
    met = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == value)
    key, who = at[met], np.concatenate(owners)[met]
    flipped = spent[who] + np.bitwise_count(value[met] ^ low[who])
    # Those within the inner radius of a variant are all near each other: the lowest is the centre.
    order = np.lexsort((ids[who], flipped > inner, key))
    key, who, flipped = key[order], who[order], flipped[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    centre = np.repeat(who[first], np.diff(np.r_[first, len(key)]))
    close = np.bitwise_count(fp[who] ^ fp[centre]) <= max_bits
    keep = close & (who != centre) & (np.repeat(flipped[first], np.diff(np.r_[first, len(key)])) <= inner)
    yield np.unique(np.stack([ids[who[keep]], ids[centre[keep]]], axis=1), axis=0)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents connected by fingerprints at most ``max_bits`` apart.

    Returns (``id_col``, ``fp`` long, ``component_id``), one row per input row; the
    component is named by its smallest id. NULL and empty texts have fingerprint
    0, which links like any other. Rows that repeat an id are returned as often
    as they come. Other columns are not read.
    """
    fps = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    result: list[DataFrame] = []
    with only_results_stay(docs.sparkSession, result):
        distinct = stored(fps.groupBy("fp").agg(F.min("id").alias("id")), "simhash-distinct")
        links = stored(near_fingerprints(distinct, max_bits), "simhash-links")
        found = connected_components(links)
        named = distinct.join(found, distinct["id"] == found["vertex"], "left").select("fp", F.coalesce("component", "id").alias("component_id"))
        result.append(stored(named, "simhash-components"))
    return fps.join(result[0], "fp").select(F.col("id").alias(id_col), "fp", "component_id")
