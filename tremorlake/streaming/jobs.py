"""Streaming jobs: landed raw days and feed answers read with ``readStream``.

Every job reads a landing folder as a file stream (a bounded number of
bytes per micro-batch), handles each batch with ``foreachBatch`` into
idempotent batch partitions or day-keyed tables, and keeps its progress in
a checkpoint, so it can stop and restart at any batch. Results are
independent of how the input is split into batches: each job's state is an
associative combination of per-batch parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.operators import marts as M
from tremorlake.operators import revisions as R
from tremorlake.operators.tables import (
    Lake,
    path_exists,
    read_facts,
    read_ledger,
    read_table,
    record_commits,
    replace_partitions,
)
from tremorlake.plans import loads
from tremorlake.plans.marts import seeded_lake
from tremorlake.plans.refresh import refresh_marts_on
from tremorlake.schemas import FACT_SCHEMA, FEED_RESPONSE_SCHEMA, RAW_NAMES, RAW_SCHEMA
from tremorlake.session import new_run_root, stored, use_utc
from tremorlake.sources import feed_csv, snapshots
from tremorlake.streaming.batches import land_in_waves, read_parts, run_stream, write_batch_part

#: What a micro-batch reads at most. Its fixed costs, and days that go on in the next one, weigh little against so much.
BYTES_PER_BATCH = 4 << 30
WAVES = 2


def _stream(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(landing)


def _run_waves(spark, source: DataFrame, split_col: str, root: str, schema, handle, name: str | None = None) -> None:
    """Land the source in waves; after each, run the stream from the same checkpoint."""
    landing = f"{root}/landing"
    for land in land_in_waves(source, landing, split_col, WAVES):
        land()
        run_stream(_stream(spark, landing, schema), f"{root}/checkpoint", handle, name or root.rsplit("/", 2)[-2 if root.endswith("/stream") else -1].split("-")[0])


# Incremental refresh of facts and marts


def _dates(df: DataFrame) -> set[dt.date]:
    return {r[0] for r in df.where(F.col("time").isNotNull()).select("time").distinct().collect()}


_LOADED = T.StructType([T.StructField("file", T.StringType())])


def _day_file(path: Column) -> Column:
    """A landed file's folder and name: one task's files have the same name in every day."""
    return F.regexp_extract(path, "[^/]+/[^/]+$", 0)


def refresh_new_files(spark: SparkSession, lake: Lake, landing: str, files: DataFrame, batch_id: int, loaded_root: str) -> None:
    """``refresh_batch`` for the days of the landed ``files`` (ds, file) that no earlier batch has loaded.

    A day is loaded with all that has landed of it. Later batches that bring the rest of
    those files leave it alone, so a day of many files is loaded once and not with every batch.
    """
    files = files.distinct().select("ds", _day_file(F.col("file")).alias("file"))
    fresh = files.join(read_parts(spark, loaded_root, _LOADED, batch_id), "file", "left_anti")
    days = stored(fresh.select("ds").distinct(), "landed-days")
    landed = refresh_batch(spark, lake, landing, days)
    if landed:
        names = spark.createDataFrame([(f,) for f in landed], _LOADED)
        write_batch_part(names.select(_day_file(F.col("file")).alias("file")), loaded_root, batch_id)


def refresh_batch(spark: SparkSession, lake: Lake, landing: str, batch: DataFrame) -> list[str]:
    """Load the batch's load days as facts and recompute every mart row they can change. Returns the files of these days.

    Affected rows: the run days of the batch, the dates of the days' old and
    new facts (late rows reach back), and any days by which the processed
    range grew. Both come from ledger entries that a crash cannot spoil: the
    processed range from those written once both marts are, and the dates of
    facts about to be replaced from those written before the load. So a batch
    that is replayed after a crash anywhere in between repeats all of its work.
    """
    days = sorted(r[0] for r in batch.select("ds").distinct().collect())
    if not days:
        return []
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger = read_ledger(spark, lake)
    done = ledger.where(F.col("layer") == "marts").agg(F.min("ds"), F.max("ds"), F.max("ended_at")).first()
    prev = None if done[0] is None else (done[0], done[1])
    record_commits(spark, lake, "replacing", dict.fromkeys(_dates(read_facts(spark, lake).where(F.col("ds").isin(days))), 0), started)
    unfinished = read_ledger(spark, lake).where(F.col("layer") == "replacing")
    if done[2] is not None:
        unfinished = unfinished.where(F.col("ended_at") > F.lit(done[2]))
    old = {r[0] for r in unfinished.select("ds").distinct().collect()}
    raw = spark.read.schema(RAW_SCHEMA).parquet(landing).where(F.col("ds").isin(days))
    loads.load_fact_days(spark, lake, raw, days, "replace")
    facts = read_facts(spark, lake)
    new = _dates(facts.where(F.col("ds").isin(days)))
    a = min([days[0]] + ([prev[0]] if prev else []))
    b = max([days[-1]] + ([prev[1]] if prev else []))
    one = dt.timedelta(days=1)

    def span(x, y):
        return {x + one * i for i in range((y - x).days + 1)} if x <= y else set()

    grown = span(a, b) if prev is None else span(a, prev[0] - one) | span(prev[1] + one, b)
    touched = old | new
    run_days = {d for d in ({e + one for e in touched} | set(days) | grown) if a <= d <= b}
    depth_dates = {d for d in (touched | set(days) | grown) if a <= d <= b}
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    refresh_marts_on(spark, lake, facts, sorted(run_days), sorted(depth_dates), now)
    record_commits(spark, lake, "marts", dict.fromkeys(days, 0), started)
    folders = {f"ds={d}" for d in days}
    return [f for f in raw.inputFiles() if f.rsplit("/", 2)[-2] in folders]


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both marts by date after streaming every landed raw day of ``quake_feed``."""
    use_utc(spark)
    lake = seeded_lake(spark, tables_dir, "incremental_refresh")
    root = f"{lake.root}/stream"
    landing = f"{root}/landing"

    def handle(batch, batch_id):
        refresh_new_files(spark, lake, landing, batch, batch_id, f"{root}/loaded")

    for land in land_in_waves(snapshots.raw_feed(spark, tables_dir), landing, "ds", WAVES):
        land()
        # Rows are read when their days are loaded; the stream only tells which files have come.
        files = _stream(spark, landing, RAW_SCHEMA).select("ds", F.col("_metadata.file_path").alias("file"))
        run_stream(files, f"{root}/checkpoint", handle, "incremental_refresh")
    from tremorlake.operators.tables import read_depth, read_summary

    return M.marts_by_date(read_summary(spark, lake), read_depth(spark, lake))


# Event-time daily counts with a lateness bound

LATE_DAYS = 3
_DAY_PART = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("n_counted", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("strong", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("max_ds", T.DateType()),
    ]
)


def _day_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("date").agg(
        F.sum("n_counted").alias("n_counted"),
        F.sum("total").alias("total_events_24h"),
        F.sum("strong").alias("strong_events_24h_ge_5_0"),
        F.sum("dropped").alias("late_dropped"),
    )


def streaming_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: counts of rows loaded at most three days after it, and rows dropped as late.

    A date is emitted to the ``emitted`` sink once, in the first batch after
    which a load day beyond date + 3 has been read. Rows dropped as late may still
    come after that, so only the final counts are emitted.
    """
    use_utc(spark)
    root = new_run_root(spark, "streaming_daily_summary")
    parts_root, emitted_root = f"{root}/parts", f"{root}/emitted"

    def handle(batch, batch_id):
        b = batch.where(F.col("time").isNotNull())
        counted = F.datediff("ds", "time") <= LATE_DAYS
        part = b.groupBy(F.col("time").alias("date")).agg(
            F.count_if(counted).alias("n_counted"),
            F.count_if(counted & F.col("id").isNotNull()).alias("total"),
            F.count_if(counted & (F.col("mag") >= F.lit(M.STRONG_MAG))).alias("strong"),
            F.count_if(~counted).alias("dropped"),
            F.max("ds").alias("max_ds"),
        )
        write_batch_part(part.select(*_DAY_PART.names), parts_root, batch_id)
        upto = read_parts(spark, parts_root, _DAY_PART)
        seen = upto.agg(F.max("max_ds")).first()[0]
        if seen is None:
            return
        before = read_parts(spark, emitted_root, T.StructType([T.StructField("date", T.DateType())]), batch_id)
        final = _day_totals(upto).where((F.col("n_counted") > 0) & (F.date_add("date", LATE_DAYS) < F.lit(seen)))
        fresh = final.join(before, "date", "left_anti")
        write_batch_part(fresh.select("date", "total_events_24h", "strong_events_24h_ge_5_0"), emitted_root, batch_id)

    _run_waves(spark, snapshots.facts(spark, tables_dir), "ds", root, FACT_SCHEMA, handle, None)
    return _day_totals(read_parts(spark, parts_root, _DAY_PART)).where(F.col("n_counted") > 0).select(
        "date", "total_events_24h", "strong_events_24h_ge_5_0", "late_dropped"
    )


# Running network counts

_NET_PART = T.StructType(
    [T.StructField("net", T.StringType()), T.StructField("n_rows", T.LongType()), T.StructField("last_ds", T.DateType())]
)
_NEW_IDS = T.StructType([T.StructField("net", T.StringType()), T.StructField("n_ids", T.LongType())])


def count_by_network(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Per network: rows, distinct ids and latest load day of all that has landed, continued from the last call.

    Which ids a network has had is kept in the stream's own keyed state, so a batch
    looks up its ids there and reads nothing of earlier ones. A batch that is replayed
    after a crash meets the state as it was before it and gives the same numbers.
    """
    raw = _stream(spark, landing, RAW_SCHEMA)

    def rows(batch, batch_id):
        part = batch.groupBy("net").agg(F.count(F.lit(1)).alias("n_rows"), F.max("ds").alias("last_ds"))
        write_batch_part(part, f"{root}/rows", batch_id)

    def new_ids(batch, batch_id):
        write_batch_part(batch.groupBy("net").agg(F.count(F.lit(1)).alias("n_ids")), f"{root}/ids", batch_id)

    run_stream(raw.select("net", "ds"), f"{root}/checkpoint-rows", rows, "network_rows")
    first_seen = raw.where(F.col("id").isNotNull()).select("net", "id").dropDuplicates(["net", "id"])
    run_stream(first_seen, f"{root}/checkpoint-ids", new_ids, "network_ids")
    counts = read_parts(spark, f"{root}/rows", _NET_PART).groupBy("net").agg(F.sum("n_rows").alias("n_rows"), F.max("last_ds").alias("last_ds"))
    ids = read_parts(spark, f"{root}/ids", _NEW_IDS).groupBy("net").agg(F.sum("n_ids").alias("n_ids"))
    return counts.join(ids, counts["net"].eqNullSafe(ids["net"]), "left").select(
        counts["net"], "n_rows", F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids"), "last_ds"
    )


def streaming_network_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network: rows, distinct ids and latest load day over the streamed raw feed."""
    use_utc(spark)
    root = new_run_root(spark, "streaming_network_counts")
    counts = spark.createDataFrame([], "net string, n_rows long, n_ids long, last_ds date")
    for land in land_in_waves(snapshots.raw_feed(spark, tables_dir), f"{root}/landing", "ds", WAVES):
        land()
        counts = count_by_network(spark, f"{root}/landing", root)
    return counts


# Strong-event alerts, one per event

_STRONG_PART = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("max_mag", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)
_ALERT = T.StructType([T.StructField("id", T.StringType()), T.StructField("first_ds", T.DateType()), T.StructField("first_mag", T.DoubleType())])


def _first_strong(parts: DataFrame) -> DataFrame:
    per_day = parts.groupBy("id", "ds").agg(F.max("max_mag").alias("m"), F.sum("n").alias("n"))
    return per_day.groupBy("id").agg(
        F.min(F.struct("ds", (-F.col("m")).alias("neg"))).alias("f"), F.sum("n").alias("n_strong_rows")
    ).select("id", F.col("f.ds").alias("first_ds"), (-F.col("f.neg")).alias("first_mag"), "n_strong_rows")


def streaming_strong_event_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per id the first time it is seen at magnitude 5.0 or more."""
    use_utc(spark)
    root = new_run_root(spark, "streaming_strong_event_alerts")
    parts_root, alerts_root = f"{root}/parts", f"{root}/alerts"

    def handle(batch, batch_id):
        strong = batch.where(F.col("id").isNotNull() & (F.col("mag") >= F.lit(M.STRONG_MAG)))
        part = strong.groupBy("id", "ds").agg(F.max("mag").alias("max_mag"), F.count(F.lit(1)).alias("n"))
        write_batch_part(part, parts_root, batch_id)
        alerted = read_parts(spark, alerts_root, _ALERT, batch_id).select("id")
        fresh = _first_strong(part).join(alerted, "id", "left_anti").select("id", "first_ds", "first_mag")
        write_batch_part(fresh, alerts_root, batch_id)

    _run_waves(spark, snapshots.raw_feed(spark, tables_dir), "ds", root, RAW_SCHEMA, handle, None)
    return _first_strong(read_parts(spark, parts_root, _STRONG_PART))


# Current events, merged batch by batch

#: After so many batches the table is written whole, so that readers merge no more than these.
COMPACT_EVERY = 16


def merge_events(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Upsert a raw batch into the current-events table at ``root``, keyed by id.

    Only the batch's own events are written; readers merge them. Rows without an id are
    set aside in ``unkeyed``. A replayed batch writes the same parts again.
    """
    write_batch_part(R.current_partials(batch), f"{root}/changes", batch_id)
    write_batch_part(R.null_id_rows(batch), f"{root}/unkeyed", batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_batch_part(_merged(spark, root, batch_id), f"{root}/whole", batch_id)


def _merged(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """One row per id: the last whole table before ``batch_id`` and what came after it."""
    changes = spark.read.parquet(f"{root}/changes")
    if path_exists(spark, f"{root}/whole"):
        whole = spark.read.parquet(f"{root}/whole")
        if batch_id is not None:
            whole = whole.where(F.col("batch_id") < batch_id)
        last = whole.agg(F.max("batch_id")).first()[0]
        if last is not None:
            changes = whole.where(F.col("batch_id") == last).unionByName(changes.where(F.col("batch_id") > last))
    return R.merge_current_partials(changes)


def current_events_table(spark: SparkSession, root: str) -> DataFrame:
    """The current-events table that ``merge_events`` keeps at ``root``."""
    return R.expand_current(_merged(spark, root))


def streaming_current_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-events table after merging every streamed raw batch into it by id."""
    use_utc(spark)
    root = new_run_root(spark, "streaming_current_events")
    _run_waves(spark, snapshots.raw_feed(spark, tables_dir), "ds", root, RAW_SCHEMA, lambda batch, i: merge_events(spark, root, batch, i), None)
    return current_events_table(spark, root)


def current_events_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-events table after one merge of all raw days into it by id."""
    root = new_run_root(spark, "current_events_merge")
    merge_events(spark, root, snapshots.raw_feed(spark, tables_dir), 0)
    return current_events_table(spark, root)


# Raw ingest of feed answers as they arrive

_CHUNK = T.StructType(
    [T.StructField("chunk_id", T.LongType()), T.StructField("requested_at", T.TimestampType()), T.StructField("request_id", T.LongType())]
)
RAW_CHUNK_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("extra", T.StringType()), T.StructField("chunk_id", T.LongType())])


def ingest_answer_batch(spark: SparkSession, lake: Lake, batch: DataFrame, batch_id: int, ledger_root: str) -> None:
    """Replace each chunk's rows with its newest successful answer in the batch, if newer than landed.

    The days of those answers are rewritten whole, so a day keeps few files however
    many chunks it has. A replayed batch takes the same answers and leaves the same days.
    """
    ok = batch.where((F.col("status_code") == 200) & F.col("ds").isNotNull())
    newest = ok.groupBy("chunk_id").agg(
        F.max(F.struct("requested_at", "request_id", "ds", "body")).alias("a")
    ).select("chunk_id", "a.requested_at", "a.request_id", "a.ds", "a.body")
    landed = read_parts(spark, ledger_root, _CHUNK, batch_id).groupBy("chunk_id").agg(
        F.max(F.struct("requested_at", "request_id")).alias("l")
    )
    take = stored(newest.join(landed, "chunk_id", "left").where(
        F.col("l").isNull() | (F.struct("requested_at", "request_id") > F.col("l"))
    ).drop("l"), "feed-answers")
    days = sorted(r["ds"] for r in take.select("ds").distinct().collect())
    with feed_csv.few_at_once(take.sparkSession):
        scan = feed_csv.scan_records(stored(feed_csv.answer_records(take), "feed-records"))
    write_batch_part(scan.rejected_records, lake.quarantine("feed_records"), batch_id)
    write_batch_part(scan.rejected_bodies, lake.quarantine("feed_bodies"), batch_id)
    kept = read_table(spark, lake.raw, RAW_CHUNK_SCHEMA).where(F.col("ds").isin(days)).join(take.select("chunk_id"), "chunk_id", "left_anti")
    rows = scan.rows.select(*RAW_CHUNK_SCHEMA.names).unionByName(kept)
    replace_partitions(spark, rows, lake.raw, loads.RAW_PARTITIONS, days, loads.RAW_CODEC)
    write_batch_part(take.select("chunk_id", "requested_at", "request_id"), ledger_root, batch_id)


def streaming_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw layer after streaming every feed answer, newest successful answer per chunk."""
    use_utc(spark)
    lake = Lake(new_run_root(spark, "streaming_raw_ingest"))
    root = f"{lake.root}/stream"
    ledger_root = f"{root}/chunks"

    def handle(batch, batch_id):
        ingest_answer_batch(spark, lake, batch, batch_id, ledger_root)

    responses = snapshots.read_snapshot(spark, tables_dir, "feed_responses")
    _run_waves(spark, responses, "ds", root, FEED_RESPONSE_SCHEMA, handle, None)
    return read_table(spark, lake.raw, RAW_CHUNK_SCHEMA).select(*RAW_NAMES)
