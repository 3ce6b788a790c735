"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents of one token length are interchangeable, so the whole problem is a table
of how many pieces have which length: at most as many rows as a sequence has
tokens, whatever the corpus size. That table is planned on the driver in two
steps. First the dominance criterion of Martello and Toth fixes sequences that no
solution can improve on, which shrinks the problem; then the rest is packed by
best fit, longest pieces first. Executors then number the pieces of every length
and look up their places in the plan.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.tokenizer import SPACE, Remembered, shipped, word_encoder
from tremorlake.session import stored

_WORD = re.compile(f"[^{SPACE}]+")
#: Pieces of one length are numbered in parts: so many at least, each of about so many pieces at most.
LEAST_PARTS, PIECES_PER_PART = 64, 100_000


@lru_cache(maxsize=2)
def _word_ids(file_text: str) -> Remembered:
    encode = word_encoder(file_text)
    return Remembered(lambda w: np.array(encode(w), "<u4").tobytes())


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
    text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Token ids of every document and ``end_id``, cut into pieces of ``capacity`` ids where longer.

    ``tokenizer_file`` is a file of the `tokenizers` library that drops white space
    and lets no word depend on its neighbours. Returns (``id_col``, ``piece``,
    ``start``, ``length``, ``ids_crc32``), with the ids as little-endian unsigned
    32-bit numbers in ``ids`` if asked for. A NULL or empty text is ``end_id`` alone.
    """
    file_text = shipped(docs.sparkSession, tokenizer_file)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, step = _word_ids(file_text.value).__getitem__, np.array([end_id], "<u4").tobytes(), 4 * capacity
        for b in batches:
            owner, cut = [], []
            for i, text in enumerate(b.column(1).to_pylist()):
                ids = b"".join(map(ids_of, _WORD.findall(text or ""))) + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    owner.append(i)
                    cut.append((k, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*cut)) or [()] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            made = [pa.array(c, t) for c, t in zip(columns[: len(names) - 1], kinds)]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(owner, pa.int64())), *made], names)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths of their pieces, how many such sequences), for ``counts`` pieces by length."""
    left = {n: c for n, c in counts.items() if c}
    fixed = _dominating(left, capacity)
    return fixed + _best_fit(left, capacity)


def _dominating(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that belong to some best solution; their pieces are taken out of ``left``.

    For the piece ``n`` under consideration, a set of partners dominates if every
    other set that fits could be exchanged for it: no partner, if none fits; one
    that fills the sequence; or the longest that fits, if no two others fit, or
    if none that do are longer together and no three fit.
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for n in sorted(left, reverse=True):
            while left.get(n):
                free = capacity - n
                others = {k: c - (k == n) for k, c in left.items() if k <= free and c > (k == n)}
                if not others:
                    partner = None
                else:
                    partner = max(others)
                    if partner < free and not _single_is_best(others, partner, free):
                        break
                times = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
                fixed.append(((n,) if partner is None else (n, partner), times))
                for k in fixed[-1][0]:
                    left[k] -= times
                for k in {*fixed[-1][0]}:
                    if not left[k]:
                        del left[k]
                changed = True
    return fixed


def _single_is_best(others: dict[int, int], partner: int, free: int) -> bool:
    """Whether no two of ``others`` fit ``free``, or none that do are longer than ``partner`` and no three fit."""
    lengths = sorted(others)
    smallest = [k for k in lengths[:3] for _ in range(min(3, others[k]))][:3]
    if len(smallest) < 2 or sum(smallest[:2]) > free:
        return True
    if len(smallest) == 3 and sum(smallest) <= free:
        return False
    longest = 0
    for k in lengths:
        at = bisect_right(lengths, free - k) - 1
        if at >= 0 and lengths[at] == k and others[k] < 2:
            at -= 1
        if at >= 0:
            longest = max(longest, k + lengths[at])
    return longest <= partner


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit in decreasing order, taking pieces of one length and equal sequences together."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], times: int, room: int) -> None:
        if times:
            open_by_room.setdefault(room, []).append((lengths, times))

    for n in sorted(left, reverse=True):
        c = left[n]
        while c:
            room = min((r for r in open_by_room if r >= n), default=None)
            if room is None:
                each = min(c, capacity // n)
                put((n,) * each, c // each, capacity - n * each)
                c %= each
                continue
            lengths, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
            each = min(c, room // n)
            used = min(times, c // each)
            put(lengths, times - used, room)
            put(lengths + (n,) * each, used, room - n * each)
            c -= used * each
    return [x for xs in open_by_room.values() for x in xs]


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their sequence, and their place there without gaps.

    Needs ``length`` from 1 to ``capacity``; all other columns pass through. Rows that
    are equal in ``order`` may swap their places. An empty table stays empty.
    """
    pieces = stored(pieces, "packing-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs: dict[int, list[tuple[int, int, int]]] = {n: [] for n in counts}
    taken, sequences = dict.fromkeys(counts, 0), 0
    for lengths, times in plan_sequences(counts, capacity):
        at = 0
        for n in lengths:
            runs[n].append((taken[n], sequences, at))
            taken[n] += times
            at += n
        sequences += times
    parts = LEAST_PARTS + sum(counts.values()) // PIECES_PER_PART
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = (
        dealt.groupBy("length", "_part").count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count"))
        .drop("count")
    )
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    ranked = dealt.withColumn("_number", number).join(before, ["length", "_part"]).withColumn(
        "_rank", F.col("_before") + F.col("_number")
    ).select(*pieces.columns, "_rank")
    starts = {n: np.array([r[0] for r in rs], np.int64) for n, rs in runs.items()}
    places = {n: np.array([r[1:] for r in rs], np.int64) for n, rs in runs.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("_rank").to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for n in np.unique(length).tolist():
                rows = np.flatnonzero(length == n)
                at = np.searchsorted(starts[n], rank[rows], side="right") - 1
                sequence[rows] = places[n][at, 0] + rank[rows] - starts[n][at]
                offset[rows] = places[n][at, 1]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(sequence), pa.array(offset)], [*b.schema.names[:-1], "sequence_id", "offset"]
            )

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(run, schema)
