"""Fetching the event feed over HTTP as a Spark data source, one partition per day.

The feed answers a window ``[starttime, endtime)`` with CSV. Each load day
is one input partition, fetched on an executor, so a backfill of N days
is N parallel requests and no answer passes through the driver. Every try
is a row in the shape of the ``feed_responses`` table (failed tries
included, with their status), so the same answer choice, CSV reading and
quarantine apply as for recorded answers.

The URL is a template with ``{start}`` and ``{end}`` (ISO dates), e.g.
``https://host/fdsnws/event/1/query?format=csv&starttime={start}&endtime={end}``;
any scheme ``urllib`` opens works, ``file://`` included.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tremorlake.schemas import FEED_RESPONSE_SCHEMA, RAW_NAMES
from tremorlake.session import stored
from tremorlake.sources import feed_csv

SOURCE_NAME = "tremorlake_feed"
# Tries per day and seconds between them; a failed try is still recorded.
TRIES = 3
BACKOFF_S = 2.0
TIMEOUT_S = 60.0


class _Day(InputPartition):
    def __init__(self, day: dt.date):
        super().__init__(day.isoformat())
        self.day = day


def _fetch(url: str, timeout: float) -> tuple[int, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            status = getattr(r, "status", None) or 200
            return status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
        return e.code, body
    except (urllib.error.URLError, OSError) as e:
        return 599, str(e)


class _FeedReader(DataSourceReader):
    def __init__(self, options):
        self.template = options["url"]
        self.first = dt.date.fromisoformat(options["first"])
        self.last = dt.date.fromisoformat(options["last"])
        self.tries = int(options.get("tries", TRIES))
        self.backoff = float(options.get("backoff", BACKOFF_S))
        self.timeout = float(options.get("timeout", TIMEOUT_S))

    def partitions(self):
        n = (self.last - self.first).days + 1
        return [_Day(self.first + dt.timedelta(days=i)) for i in range(max(n, 0))]

    def read(self, partition):
        day = partition.day
        url = self.template.format(start=day.isoformat(), end=(day + dt.timedelta(days=1)).isoformat())
        chunk = day.toordinal()
        for attempt in range(1, self.tries + 1):
            at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, body = _fetch(url, self.timeout)
            yield (chunk * 100 + attempt, day, chunk, attempt, url, at, status, body)
            if status == 200:
                return
            if attempt < self.tries:
                time.sleep(self.backoff * attempt)


class FeedSource(DataSource):
    """``spark.read.format("tremorlake_feed")`` with options url, first, last (and tries, backoff, timeout)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return FEED_RESPONSE_SCHEMA

    def reader(self, schema):
        return _FeedReader(self.options)


def fetch_answers(spark: SparkSession, url_template: str, first, last, **options) -> DataFrame:
    """Every try of every day in ``[first, last]``, as rows of ``feed_responses``."""
    spark.dataSource.register(FeedSource)
    reader = spark.read.format(SOURCE_NAME).option("url", url_template)
    reader = reader.option("first", str(first)).option("last", str(last))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def fetch_window(spark: SparkSession, url_template: str, first, last, **options) -> feed_csv.FeedScan:
    """Typed feed rows and quarantines of the days fetched live."""
    answers = fetch_answers(spark, url_template, first, last, **options)
    return feed_csv.feed_window_scan(answers, first, last)


# Several addresses a day

TRY_SCHEMA = "ds date, chunk_id long, url string, try_number int, status int, body string"
_TRY = pa.schema([
    ("ds", pa.date32()), ("chunk_id", pa.int64()), ("url", pa.string()), ("try_number", pa.int32()), ("status", pa.int32()), ("body", pa.string()),
])


def day_addresses(spark: SparkSession, pattern: str, first, last) -> DataFrame:
    """(``ds``, ``chunk_id``, ``url``): one address per window day, ``{start}`` that day and ``{end}`` the next."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))).alias("ds"))
    url = F.replace(F.lit(pattern), F.lit("{start}"), F.col("ds").cast("string"))
    url = F.replace(url, F.lit("{end}"), F.date_add("ds", 1).cast("string"))
    return days.select("ds", F.datediff("ds", F.lit("1970-01-01").cast("date")).cast("long").alias("chunk_id"), url.alias("url"))


def ask_url(address: dict, try_number: int) -> tuple[int, str | None]:
    """Status and body of an address' answer."""
    return _fetch(address["url"], TIMEOUT_S)


def fetch_addresses(
    addresses: DataFrame, ask: Callable[[dict, int], tuple[int, str | None]] = ask_url, tries: int = 4, backoff: float = BACKOFF_S
) -> DataFrame:
    """Every try for every address: ``ds``, ``chunk_id``, ``url``, ``try_number`` from 1, ``status``, ``body``.

    ``addresses`` have a ``ds``, a ``chunk_id`` of their own and a ``url``; ``ask`` gets
    the whole row and the number of the try. An address is asked until it answers with
    status 200, ``tries`` times at most, with a longer pause each time. Whatever goes wrong
    with one is a failed try (status 599) and stops no other. Each day is a partition.
    """
    days = addresses.agg(F.min("ds").alias("a"), F.max("ds").alias("b")).first()
    n = 1 if days["a"] is None else (days["b"] - days["a"]).days + 1
    by_day = addresses.repartitionById(n, F.datediff("ds", F.lit(days["a"])).cast("int") if days["a"] else F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                address = b.slice(i, 1).to_pylist()[0]
                for k in range(1, tries + 1):
                    try:
                        status, body = ask(address, k)
                    except Exception as e:  # an answer that breaks its protocol must not stop the other addresses
                        status, body = 599, str(e)
                    row = {c: address[c] for c in ("ds", "chunk_id", "url")} | {"try_number": k, "status": status, "body": body}
                    yield pa.RecordBatch.from_pylist([row], _TRY)
                    if status == 200:
                        break
                    if k < tries:
                        time.sleep(backoff * k)

    return by_day.mapInArrow(run, TRY_SCHEMA)


@dataclass
class Fetched:
    """What came of fetching some addresses."""

    rows: DataFrame  # ds, chunk_id, try_number, the 22 feed columns
    failed_tries: DataFrame  # ds, chunk_id, url, try_number, status
    unanswered: DataFrame  # ds, chunk_id, url of addresses that never answered
    rejected_records: DataFrame
    rejected_bodies: DataFrame


def fetch_feed(addresses: DataFrame, **how) -> Fetched:
    """Fetch ``addresses`` once (``how``: see ``fetch_addresses``) and read their answers into typed feed rows."""
    found = stored(fetch_addresses(addresses, **how), "feed-tries")
    good = found.where("status = 200")
    answers = good.select("chunk_id", F.col("chunk_id").alias("request_id"), "ds", "body")
    scan = feed_csv.scan_records(stored(feed_csv.answer_records(answers), "feed-records"))
    rows = scan.rows.join(good.select("chunk_id", "try_number"), "chunk_id").select("ds", "chunk_id", "try_number", *RAW_NAMES[1:])
    never = found.select("ds", "chunk_id", "url").distinct().join(good.select("chunk_id"), "chunk_id", "left_anti")
    return Fetched(rows, found.where("status <> 200 OR status IS NULL").drop("body"), never, scan.rejected_records, scan.rejected_bodies)
