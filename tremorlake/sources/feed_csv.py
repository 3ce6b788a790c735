"""Reading the event feed's CSV answers into typed raw rows.

Feed answers arrive as whole CSV texts, one per HTTP request (the
``feed_responses`` table). Choosing which answer counts is a Spark
aggregation; splitting a text into records is a small Arrow-batched Python
helper (quoted fields may span lines, which no line-based reader handles);
mapping header names to columns, typing and rejection are Spark expressions.

Rejected records and bodies are kept, with a reason, rather than dropped.
"""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import json
import operator
import re
import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.schemas import FEED_NAMES, FEED_NUMERIC, RAW_NAMES, RAW_SCHEMA
from tremorlake.session import ROWS_TO_PYTHON, setting, stored

_FEED_SET = frozenset(FEED_NAMES)
_LONE_CR = re.compile(r"\r(?!\n)")
_BOM = "﻿"

# One output row per header and per data record of each answer.
TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("is_header", T.BooleanType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("n_header", T.IntegerType()),
        T.StructField("missing", T.ArrayType(T.StringType())),
        T.StructField("extra", T.StringType()),
    ]
    + [T.StructField("f_" + n, T.StringType()) for n in FEED_NAMES]
)


def _split_records(text: str) -> list[tuple[int, list[str]]]:
    """CSV records of a text with the physical line each starts on (1-based).

    A leading byte-order mark is dropped, LF and CRLF both end lines, quoted
    fields may hold commas, line breaks and doubled quotes. An empty last line
    is no record; an empty line elsewhere is a record of one empty field. A
    lone CR is part of its field, and fields may have any length.

    A line that was cut inside a quoted field would swallow the lines after it
    up to the next quote. A record that spans lines without having the header's
    number of fields is therefore taken back: its first line alone is a
    record, and reading goes on with the second.
    """
    csv.field_size_limit(sys.maxsize)
    text = text.removeprefix(_BOM)
    # A lone CR ends lines for the csv module; there, a character that the text doesn't have stands in for it.
    mark = next(c for c in map(chr, range(0xE000, sys.maxunicode)) if c not in text) if _LONE_CR.search(text) else ""
    text = _LONE_CR.sub(mark, text)
    lines = text.split("\n")
    if lines[-1] == "":
        lines.pop()
    out: list[tuple[int, list[str]]] = []
    at = 0
    while at < len(lines):
        begin = at
        reader = csv.reader(lines[k] + "\n" for k in range(begin, len(lines)))
        for rec in reader:
            end = begin + reader.line_num
            taken_back = end > at + 1 and out and len(rec) != len(out[0][1])
            if taken_back:
                rec, end = lines[at].removesuffix("\r").split(","), at + 1
            if mark:
                rec = [f.replace(mark, "\r") for f in rec]
            out.append((at + 1, rec or [""]))
            at = end
            if taken_back:
                break
    if out and out[-1][1] == [""]:
        out.pop()
    return out


#: No more rows than these leave a task together, and no more answers go to its Python process together.
ROWS_AT_ONCE, ANSWERS_AT_ONCE = 2000, 32

_TOKENS = pa.schema(
    [
        ("chunk_id", pa.int64()), ("request_id", pa.int64()), ("ds", pa.date32()), ("is_header", pa.bool_()), ("line_no", pa.int32()),
        ("n_fields", pa.int32()), ("n_header", pa.int32()), ("missing", pa.list_(pa.string())), ("extra", pa.string()),
    ]
    + [("f_" + n, pa.string()) for n in FEED_NAMES]
)


def _answer_tokens(cid: int, rid: int, ds: dt.date, body: str | None) -> Iterator[tuple]:
    """The header row and the record rows of one answer."""
    records = _split_records(body) if body is not None else []
    header = records[0][1] if records else []
    if records and header == [""]:
        header = []
    pos = {}
    for i, name in enumerate(header):
        pos.setdefault(name, i)
    missing = [n for n in FEED_NAMES if n not in pos]
    extra_idx = [i for i, n in enumerate(header) if n not in _FEED_SET]
    nothing = (None,) * len(FEED_NAMES)
    in_order = None if missing else operator.itemgetter(*(pos[n] for n in FEED_NAMES))
    yield (cid, rid, ds, True, 1, len(header), len(header), missing, None) + nothing
    for line_no, rec in records[1:]:
        vals, extra = nothing, None
        if in_order and len(rec) == len(header):
            vals = in_order(rec)
            if extra_idx:
                extra = json.dumps({header[i]: rec[i] for i in extra_idx}, ensure_ascii=False)
        yield (cid, rid, ds, False, line_no, len(rec), len(header), missing, extra) + vals


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the answers, one answer after the other, so that a task holds the records of few answers at a time."""

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _TOKENS)], schema=_TOKENS)

    for answers in batches:
        for i in range(answers.num_rows):
            tokens = _answer_tokens(*(column[i].as_py() for column in answers.columns))
            while rows := list(itertools.islice(tokens, ROWS_AT_ONCE)):
                yield batch(rows)


def tokenize_answers(answers: DataFrame) -> DataFrame:
    """Split answer bodies (chunk_id, request_id, ds, body) into header and record rows; best written ``few_at_once``."""
    return answers.select("chunk_id", "request_id", "ds", "body").mapInArrow(_tokenize, TOKEN_SCHEMA)


def few_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """While split answers are written inside the block, a Python process holds few bodies, however many a task has."""
    return setting(spark, ROWS_TO_PYTHON, str(ANSWERS_AT_ONCE))


#: How the feed writes numbers.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _text(name: str) -> Column:
    c = F.col("f_" + name)
    return F.when(c != "", c)


def _reject_reason() -> Column:
    """First rule a data record breaks, or NULL for a good record."""
    reason = (
        F.when(F.size("missing") > 0, F.concat(F.lit("missing_column:"), F.array_join("missing", ",")))
        .when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
    )
    for name in FEED_NUMERIC:
        t = _text(name)
        reason = reason.when(
            t.isNotNull() & ~t.rlike(NUMBER), F.lit("not_a_number:" + name)
        )
    return reason


def typed_records(tokens: DataFrame) -> DataFrame:
    """Header and data records with the 22 feed columns typed; data records that break a rule have a ``reject_reason``."""
    cols = [F.col("ds")]
    for name, field in zip(RAW_NAMES[1:], RAW_SCHEMA.fields[1:]):
        t = _text(name)
        if isinstance(field.dataType, T.DoubleType):
            t = t.try_cast("double")
        cols.append(t.alias(name))
    return tokens.select(
        "chunk_id", "request_id", "is_header", "line_no", "missing",
        F.when(~F.col("is_header"), _reject_reason()).alias("reject_reason"), "extra", *cols,
    )


def answer_records(answers: DataFrame) -> DataFrame:
    """``typed_records`` of answers (chunk_id, request_id, ds, body); best written ``few_at_once``."""
    return typed_records(tokenize_answers(answers))


def latest_answers(responses: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Per chunk, the latest status 200 answer (latest requested_at, then request_id).

    The choice is an aggregation with map-side combine, so at most one body per
    chunk and input partition is shuffled.
    """
    ok = responses.where(F.col("status_code") == 200)
    if first_day is not None:
        ok = ok.where(F.col("ds") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        ok = ok.where(F.col("ds") <= F.lit(last_day).cast("date"))
    chosen = ok.groupBy("chunk_id").agg(
        F.max_by(
            F.struct("request_id", "ds", "body"), F.struct("requested_at", "request_id")
        ).alias("a")
    )
    return chosen.select("chunk_id", "a.request_id", "a.ds", "a.body")


@dataclass
class FeedScan:
    """Result of reading feed answers: good rows and what was set aside."""

    rows: DataFrame  # ds + 22 typed feed columns + extra (JSON text of extra columns) + chunk_id
    rejected_records: DataFrame  # request_id, ds, line_no, reason
    rejected_bodies: DataFrame  # request_id, ds, missing


def scan_records(records: DataFrame) -> FeedScan:
    """Good rows and quarantines of ``answer_records``. Each reads ``records`` anew, so a caller of several stores them."""
    is_header = F.col("is_header")
    rows = records.where(~is_header & F.col("reject_reason").isNull()).select(*RAW_NAMES, "extra", "chunk_id")
    rejected = records.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "ds", "line_no", F.col("reject_reason").alias("reason")
    )
    bodies = records.where(is_header & (F.size("missing") > 0)).select("request_id", "ds", "missing")
    return FeedScan(rows, rejected, bodies)


def feed_window_scan(responses: DataFrame, first_day, last_day) -> FeedScan:
    """Typed feed rows for the window days ``first_day`` .. ``last_day`` (inclusive)."""
    return scan_records(answer_records(latest_answers(responses, first_day, last_day)))


def _unquote(x: Column) -> Column:
    inner = F.substr(x, F.lit(2), F.length(x) - 2)
    return F.when(x.rlike('^".*"$') & (F.length(x) >= 2), F.regexp_replace(inner, '""', '"')).otherwise(x)


def header_names(body: Column) -> Column:
    """Names of a body's first line: BOM and final CR dropped, split on commas, unquoted."""
    first = F.substring_index(F.coalesce(body, F.lit("")), "\n", 1)
    first = F.regexp_replace(F.regexp_replace(first, "^\ufeff", ""), "\r$", "")
    return F.when(first == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(first, ",", -1), _unquote)
    )


def feed_schema_drift(responses: DataFrame) -> DataFrame:
    """Per status 200 answer: feed names its header lacks, extra names, and order breaks.

    Built from the header line alone with array functions; bodies are never
    tokenized here.
    """
    feed = F.array(*[F.lit(n) for n in FEED_NAMES])
    h = header_names(F.col("body"))
    ok = responses.where(F.col("status_code") == 200).select("request_id", "ds", h.alias("h"))
    known = F.filter("h", lambda x: F.array_contains(feed, x))
    missing = F.filter(feed, lambda x: ~F.array_contains(F.col("h"), x))
    extra = F.filter("h", lambda x: ~F.array_contains(feed, x))
    out = ok.select(
        "request_id",
        "ds",
        missing.alias("missing"),
        extra.alias("extra"),
        (((F.size(missing) == 0) & (known != feed)) | (F.size(known) > F.size(F.array_distinct(known)))).alias("reordered"),
    )
    return out.withColumn(
        "header_ok", (F.size("missing") == 0) & (F.size("extra") == 0) & ~F.col("reordered")
    )


def feed_fetch_status(responses: DataFrame) -> DataFrame:
    """Per chunk: attempts, first request time, last status, success, and records delivered."""
    latest = F.struct("requested_at", "request_id", "status_code")
    per = responses.groupBy("chunk_id").agg(
        F.min("ds").alias("ds"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("requested_at").alias("first_requested_at"),
        F.max(latest).alias("last"),
        F.count_if(F.col("status_code") == 200).alias("n_ok"),
    )
    tokens = tokenize_answers(latest_answers(responses))
    records = tokens.groupBy("chunk_id").agg(F.count_if(~F.col("is_header")).alias("data_records"))
    with few_at_once(responses.sparkSession):
        records = stored(records, "feed-record-counts")
    return per.join(records, "chunk_id", "left").select(
        "chunk_id",
        "ds",
        "attempts",
        "first_requested_at",
        F.col("last.status_code").alias("last_status"),
        (F.col("n_ok") > 0).alias("succeeded"),
        F.when(F.col("n_ok") > 0, F.coalesce("data_records", F.lit(0))).cast("bigint").alias("data_records"),
    )
