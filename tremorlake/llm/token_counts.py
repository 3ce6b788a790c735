"""Token counts of whole texts, however long, by overlap resynchronisation.

A huge text is encoded in overlapping chunks with offsets. Where two chunks
overlap, a place at which both begin a new word is a stable boundary: the
tokenizer reads left to right and keeps no state between words, so from there on
both read the same. The first chunk starts where the text starts, so its
boundaries are the text's own, and each splice passes that on to the next chunk.
The last words of a chunk may depend on text that it does not see; they are never
spliced at. If an overlap has no common boundary, it is doubled.

Memory stays in proportion to a chunk, not to the text. Texts below the chunk
length are counted word by word, remembering words met before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.tokenizer import SPACE, Remembered, shipped, special_strings, tokenizer

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
#: A chunk's last words and characters that the text after it could still change.
UNSTABLE_WORDS, UNSTABLE_CHARS = 3, 32

#: A word with the blank before it; white space before that; white space that joins no word.
_PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


@lru_cache(maxsize=2)
def _piece_counts(file_text: str) -> tuple[Remembered, list[str]]:
    encode = tokenizer(file_text).encode
    return Remembered(lambda piece: len(encode(piece, add_special_tokens=False).ids)), special_strings(file_text)


def _word_starts(enc, at: int) -> dict[int, int]:
    """Positions in the text where a chunk that begins at ``at`` starts a word, with the tokens before it.

    The first word is left out: the chunk may begin inside it.
    """
    words, offsets, starts, last = enc.word_ids, enc.offsets, {}, None
    for i, w in enumerate(words):
        if i and (w is None or w != last):
            starts[at + offsets[i][0]] = i
        last = w
    return starts


def count_long(text: str, encode, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, encoded in chunks of ``chunk`` characters that overlap.

    ``encode`` gives a chunk's encoding with offsets and word numbers.
    """
    total, begin, end = 0, 0, min(len(text), chunk)
    now = encode(text[begin:end])
    starts, counted = _word_starts(now, begin), 0
    while end < len(text):
        known = [p for p in starts if p <= end - UNSTABLE_CHARS and starts[p] >= counted][:-UNSTABLE_WORDS]
        lap = overlap
        while True:
            nxt_begin = max(begin, end - lap)
            nxt_end = min(len(text), nxt_begin + max(chunk, 2 * lap))
            nxt = encode(text[nxt_begin:nxt_end])
            nxt_starts = _word_starts(nxt, nxt_begin)
            splice = next((p for p in known if p in nxt_starts), None)
            if splice is not None or nxt_begin == begin:
                break
            lap *= 2
        if splice is None:
            # No boundary in the whole chunk: take it again with twice the text.
            chunk_now = 2 * (end - begin)
            end = min(len(text), begin + chunk_now)
            from_start = next((p for p, n in starts.items() if n == counted), None) if counted else None
            now = encode(text[begin:end])
            starts = _word_starts(now, begin)
            counted = starts.get(from_start, 0) if from_start is not None else 0
            continue
        total += starts[splice] - counted
        begin, end, now, starts, counted = nxt_begin, nxt_end, nxt, nxt_starts, nxt_starts[splice]
    return total + len(now.ids) - counted


def count_tokens(text: str | None, file_text: str, chunk: int = CHUNK_CHARS) -> int:
    """Tokens of a whole text (NULL: 0), without tokens that the tokenizer would add around it."""
    if not text:
        return 0
    counts, special = _piece_counts(file_text)
    # White space before a special string is cut as at the end of a text, so pieces would differ.
    if len(text) > chunk or any(s in text for s in special):
        made = tokenizer(file_text)
        return count_long(text, lambda t: made.encode(t, add_special_tokens=False), chunk)
    return sum(map(counts.__getitem__, _PIECE.findall(text)))


def token_counts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """(``id_col``, ``n_bytes``, ``n_tokens``), one row per input row.

    ``tokenizer_file`` is a byte-level BPE file of the `tokenizers` library that
    splits words at white space. Special tokens written out in a text count as the
    library takes them by default. A NULL text has 0 bytes and 0 tokens. Rows that
    repeat an id are counted each; other columns are not read.
    """
    file_text = shipped(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = [count_tokens(t, file_text.value, chunk_chars) for t in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
