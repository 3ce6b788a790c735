"""Loading jobs: feed answers to the raw layer, raw days to the fact table.

Writes go through ``replace_partitions`` (exactly the requested days change
places with new ones, emptied days included) or a plain append. Every commit is recorded in the lake's run ledger after the data is
in place, so a reader of the ledger never sees a day before its rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import revisions as R
from tremorlake.operators.normalize import normalize_events, require_feed_columns
from tremorlake.operators.tables import (
    RAW_STORED_SCHEMA,
    TABLES,
    Lake,
    clustered,
    ensure_tables,
    path_exists,
    read_facts,
    read_raw,
    read_table,
    record_commits,
    replace_partitions,
)
from tremorlake.plans.duckdb_sql import parsed_time as _pt
from tremorlake.plans.duckdb_sql import utc_date as _ud
from tremorlake.schemas import FACT_NAMES, FACT_SCHEMA, FACT_TABLE_NAMES, RAW_NAMES, RAW_SCHEMA
from tremorlake.session import new_run_root, use_utc
from tremorlake.sources import feed_csv, snapshots

RAW_CODEC = "lz4_raw"
RAW_PARTITIONS = ("ds",)
FACT_PARTITIONS = ("ds", "time")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_dates(days) -> list[dt.date]:
    from tremorlake.operators.marts import as_date

    return sorted({as_date(d) for d in days})


# Raw layer


def write_quarantine(spark: SparkSession, scan: feed_csv.FeedScan, lake: Lake, days) -> None:
    """Replace what the lake's side tables hold for ``days`` with the rejected records and bodies, and why."""
    for name, rejected in (("feed_records", scan.rejected_records), ("feed_bodies", scan.rejected_bodies)):
        replace_partitions(spark, rejected, lake.quarantine(name), RAW_PARTITIONS, days)


def scan_feed_days(spark: SparkSession, lake: Lake, responses: DataFrame, days) -> feed_csv.FeedScan:
    """The feed rows of ``days``; rejected records and bodies go to the lake's side tables.

    Answers are split once, into a working table with a partition for each day.
    """
    path = f"{lake.root}/_staging/feed-{uuid.uuid4().hex[:8]}"
    answers = feed_csv.latest_answers(responses.where(F.col("ds").isin(days)))
    records = feed_csv.answer_records(answers)
    with feed_csv.few_at_once(spark):
        clustered(records, RAW_PARTITIONS).write.partitionBy(*RAW_PARTITIONS).parquet(path)
    scan = feed_csv.scan_records(spark.read.schema(records.schema).parquet(path))
    write_quarantine(spark, scan, lake, days)
    return scan


def land_raw_days(spark: SparkSession, lake: Lake, responses: DataFrame, days) -> dict:
    """Replace each load day in ``days`` with its feed rows, quarantining what is rejected.

    Days whose answers give no usable line end up empty. Extra feed columns
    are kept as JSON text in ``extra``. Returns the new row count per day.
    """
    use_utc(spark)
    days = as_dates(days)
    started = _now()
    counts = _replace_raw(spark, lake, scan_feed_days(spark, lake, responses, days).rows, days)
    record_commits(spark, lake, "raw", counts, started)
    return counts


def _replace_raw(spark, lake, rows, days) -> dict:
    return replace_partitions(
        spark, rows.select(*RAW_STORED_SCHEMA.names), lake.raw, RAW_PARTITIONS, days, RAW_CODEC
    )


def seed_raw(spark: SparkSession, lake: Lake, raw: DataFrame) -> None:
    """Start the lake's raw layer from existing raw rows (one Parquet partition per day)."""
    (
        clustered(raw.select(*RAW_NAMES, F.lit(None).cast("string").alias("extra")), RAW_PARTITIONS)
        .write.option("compression", RAW_CODEC)
        .partitionBy(*RAW_PARTITIONS)
        .parquet(lake.raw)
    )


def seed_facts(spark: SparkSession, lake: Lake, facts: DataFrame) -> None:
    clustered(facts.select(*FACT_TABLE_NAMES), FACT_PARTITIONS).write.partitionBy(*FACT_PARTITIONS).parquet(
        lake.facts
    )


def raw_day(spark: SparkSession, lake: Lake, ds) -> DataFrame:
    """One load day of the raw layer (partition pruned), fixed schema."""
    from tremorlake.operators.marts import as_date

    return read_raw(spark, lake).where(F.col("ds") == F.lit(as_date(ds)))


# Fact table


def load_fact_days(spark: SparkSession, lake: Lake, raw: DataFrame, days, mode: str = "replace") -> dict:
    """Normalize the raw rows of ``days`` into the fact table.

    ``replace`` swaps each load day (emptied ones included) so reruns are
    safe; ``append`` adds the rows again, as a plain insert would. A raw
    input lacking a feed column fails before anything is written.
    """
    use_utc(spark)
    require_feed_columns(raw)
    days = as_dates(days)
    started = _now()
    new = normalize_events(raw.where(F.col("ds").isin(days))).select(*FACT_TABLE_NAMES)
    if mode == "replace":
        counts = replace_partitions(spark, new, lake.facts, FACT_PARTITIONS, days)
    elif mode == "append":
        clustered(new, FACT_PARTITIONS).write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(lake.facts)
        counts = {r["ds"]: r["n"] for r in new.groupBy("ds").agg(F.count(F.lit(1)).alias("n")).collect()}
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    record_commits(spark, lake, "ods", counts, started)
    return counts


def export_facts_jdbc(
    spark: SparkSession, facts: DataFrame, url: str, table: str, properties: dict, batchsize: int = 10000,
    num_partitions: int = 8,
) -> None:
    """Append the 22 fact columns to a relational table over JDBC in batches.

    ``properties`` carries the driver and credentials from configuration;
    nothing secret is ever spliced into SQL text.
    """
    (
        facts.select(*FACT_NAMES)
        .coalesce(num_partitions)
        .write.option("batchsize", batchsize)
        .option("numPartitions", num_partitions)
        .jdbc(url, table, mode="append", properties=properties)
    )


def jdbc_properties(spark: SparkSession) -> dict:
    """JDBC driver and credentials from the session's ``spark.tremorlake.jdbc.*`` settings."""
    props = {"driver": spark.conf.get("spark.tremorlake.jdbc.driver", "org.apache.derby.jdbc.EmbeddedDriver")}
    for k in ("user", "password"):
        v = spark.conf.get(f"spark.tremorlake.jdbc.{k}", None)
        if v:
            props[k] = v
    return props


# Repairs and quarantine


def dedup_fact_days(spark: SparkSession, lake: Lake) -> list[dt.date]:
    """Drop exact copies within each load day, rewriting only the days that held copies."""
    facts = read_facts(spark, lake)
    dup_days = [
        r["ds"]
        for r in facts.groupBy(*FACT_TABLE_NAMES)
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .select("ds")
        .distinct()
        .collect()
    ]
    if dup_days:
        fixed = facts.where(F.col("ds").isin(dup_days)).distinct()
        replace_partitions(spark, fixed, lake.facts, FACT_PARTITIONS, dup_days)
    return sorted(dup_days)


def quarantine_raw(spark: SparkSession, lake: Lake, raw: DataFrame) -> DataFrame:
    """Load loadable raw rows as facts; write the others, with reasons, to a side table.

    The classification is written once as a table, and both writes read it,
    so the two sides always partition the same rows.
    """
    classified_path = lake.quarantine("classified")
    R.classify_rows(raw).write.partitionBy("ds").parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    good = classified.where(F.col("reason").isNull()).select(*RAW_NAMES)
    normalize_events(good).select(*FACT_TABLE_NAMES).write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(
        lake.facts
    )
    classified.where(F.col("reason").isNotNull()).write.mode("append").partitionBy("ds").parquet(
        lake.quarantine("facts")
    )
    return classified.select("ds", "id", "time", "reason")


# Jobs over snapshot tables


def _responses(spark, tables_dir):
    return snapshots.read_snapshot(spark, tables_dir, "feed_responses")


def answered_days(responses: DataFrame) -> list[dt.date]:
    """Window days that have at least one successful answer (bounded by the calendar)."""
    ok = responses.where((F.col("status_code") == 200) & F.col("ds").isNotNull()).select("ds").distinct()
    return sorted(r["ds"] for r in ok.collect())


def feed_window_scan(spark: SparkSession, tables_dir: str, first=None, last=None, lake: Lake | None = None) -> DataFrame:
    """Typed feed rows of the window (default: every answered day).

    What is rejected goes to the side tables of ``lake`` (default: a new one).
    """
    responses = _responses(spark, tables_dir)
    if first is not None:
        responses = responses.where(F.col("ds") >= F.lit(first).cast("date"))
    if last is not None:
        responses = responses.where(F.col("ds") <= F.lit(last).cast("date"))
    lake = lake or Lake(new_run_root(spark, "feed_window_scan"))
    return scan_feed_days(spark, lake, responses, answered_days(responses)).rows.select(*RAW_NAMES)


def raw_day_scan(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """One load day of the raw layer (default: its last day)."""
    raw = snapshots.raw_feed(spark, tables_dir)
    if ds is None:
        ds = raw.agg(F.max("ds")).first()[0]
    from tremorlake.operators.marts import as_date

    return raw.where(F.col("ds") == F.lit(as_date(ds)))


def _raw_lake(spark, tables_dir, job) -> Lake:
    lake = Lake(new_run_root(spark, job))
    seed_raw(spark, lake, snapshots.raw_feed(spark, tables_dir))
    return lake


def ingest_raw_day(spark: SparkSession, tables_dir: str, ds=None, lake: Lake | None = None) -> DataFrame:
    """Raw layer after landing load day ``ds`` (default: the last answered day).

    Only that day is written in ``lake``; without one, a new lake starts from the snapshot of the raw layer.
    """
    responses = _responses(spark, tables_dir)
    if ds is None:
        ds = answered_days(responses)[-1]
    lake = lake or _raw_lake(spark, tables_dir, "ingest_raw_day")
    land_raw_days(spark, lake, responses, [ds])
    return read_raw(spark, lake)


def raw_replace_days(spark: SparkSession, tables_dir: str, days=None, lake: Lake | None = None) -> DataFrame:
    """Raw layer after re-landing every day in ``days`` (default: all answered days); ``lake`` as in ``ingest_raw_day``."""
    responses = _responses(spark, tables_dir)
    if days is None:
        days = answered_days(responses)
    lake = lake or _raw_lake(spark, tables_dir, "raw_replace_days")
    land_raw_days(spark, lake, responses, days)
    return read_raw(spark, lake)


def _fact_lake(spark, tables_dir, job) -> Lake:
    lake = Lake(new_run_root(spark, job))
    seed_facts(spark, lake, snapshots.facts(spark, tables_dir))
    return lake


def _last_raw_day(raw: DataFrame):
    return raw.agg(F.max("ds")).first()[0]


def _load_day(spark: SparkSession, tables_dir: str, ds, mode: str, lake: Lake | None) -> DataFrame:
    raw = snapshots.read_snapshot(spark, tables_dir, "quake_feed", check=False)
    day = as_dates([ds or _last_raw_day(raw)])
    snapshots.require_in_every_file(raw.where(F.col("ds").isin(day)), RAW_SCHEMA)
    lake = lake or _fact_lake(spark, tables_dir, f"load_facts_{mode}")
    load_fact_days(spark, lake, raw, day, mode)
    return read_facts(spark, lake)


def load_facts_day(spark: SparkSession, tables_dir: str, ds=None, lake: Lake | None = None) -> DataFrame:
    """Fact table after loading raw day ``ds`` (default: the raw layer's last day) in replace mode.

    Only that day is written in ``lake``; without one, a new lake starts from the snapshot of the facts.
    """
    return _load_day(spark, tables_dir, ds, "replace", lake)


def load_facts_append(spark: SparkSession, tables_dir: str, ds=None, lake: Lake | None = None) -> DataFrame:
    """Fact table after appending raw day ``ds`` (default: the raw layer's last day); ``lake`` as in ``load_facts_day``."""
    return _load_day(spark, tables_dir, ds, "append", lake)


def fact_jdbc_export(spark: SparkSession, tables_dir: str, ds=None, url: str | None = None) -> DataFrame:
    """Rows of the remote fact table after exporting load day ``ds`` into it, read back.

    Without a URL the rows go to a fresh in-memory Derby database of this
    process (embedded, no server), which only this JVM can see.
    """
    raw = snapshots.raw_feed(spark, tables_dir)
    ds = ds or _last_raw_day(raw)
    from tremorlake.operators.marts import as_date

    facts = normalize_events(raw.where(F.col("ds") == F.lit(as_date(ds))))
    url = url or f"jdbc:derby:memory:facts_{uuid.uuid4().hex[:10]};create=true"
    props = jdbc_properties(spark)
    table = "QUAKE_FACTS"
    export_facts_jdbc(spark, facts, url, table, props)
    back = spark.read.jdbc(url, table, properties=props)
    return back.select(*[F.col(n.upper()).cast(FACT_SCHEMA[n].dataType).alias(n) for n in FACT_NAMES])


def ensure_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create namespaces and tables over a lake seeded from the snapshots, twice; report them."""
    tag = uuid.uuid4().hex[:8]
    lake = Lake(new_run_root(spark, "ensure_tables"), f"ods_{tag}", f"dm_{tag}", register=True)
    seed_facts(spark, lake, snapshots.facts(spark, tables_dir))
    snapshots.read_snapshot(spark, tables_dir, "summary_mart").write.partitionBy("calculation_date").parquet(lake.summary)
    snapshots.read_snapshot(spark, tables_dir, "depth_mart").write.partitionBy("activity_date").parquet(lake.depth)
    ensure_tables(spark, lake)
    ensure_tables(spark, lake)
    rows = []
    for name, (attr, schema, parts, ns_attr) in TABLES.items():
        t = spark.table(f"`{getattr(lake, ns_attr)}`.`{name}`") if path_exists(spark, getattr(lake, attr)) else None
        if t is not None:
            spark.sql(f"REFRESH TABLE `{getattr(lake, ns_attr)}`.`{name}`")
            spark.sql(f"MSCK REPAIR TABLE `{getattr(lake, ns_attr)}`.`{name}`")
            t = spark.table(f"`{getattr(lake, ns_attr)}`.`{name}`")
        df = t if t is not None else read_table(spark, getattr(lake, attr), schema)
        rows.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"), "row_count"
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def fact_dedup_repair(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Fact table after exact copies of rows were dropped within each load day; ``lake`` as in ``load_facts_day``."""
    lake = lake or _fact_lake(spark, tables_dir, "fact_dedup_repair")
    dedup_fact_days(spark, lake)
    return read_facts(spark, lake)


def fact_quality_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(new_run_root(spark, "fact_quality_quarantine"))
    return quarantine_raw(spark, lake, snapshots.raw_feed(spark, tables_dir))


def normalized_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row projected onto ``ds`` and the 22 typed fact columns."""
    return normalize_events(snapshots.raw_feed(spark, tables_dir))


# Check SQL (DuckDB, tables as views) for the default parameters above.


def _small(c: str) -> str:
    return f"CAST(trunc({c}) AS SMALLINT)"


_NORMALIZED_COLS = (
    f"{_ud(_pt('time'))} AS time, latitude, longitude, depth, mag, magType AS mag_type, {_small('nst')} AS nst, "
    f"{_small('gap')} AS gap, dmin, rms, net, id, {_ud(_pt('updated'))} AS updated, place, type, "
    f"horizontalError AS horizontal_error, depthError AS depth_error, magError AS mag_error, "
    f"{_small('magNst')} AS mag_nst, status, locationSource AS location_source, magSource AS mag_source"
)
_LAST_RAW = "(SELECT max(ds) FROM quake_feed)"

NORMALIZE_EVENTS_SQL = f"SELECT ds, {_NORMALIZED_COLS} FROM quake_feed"
RAW_DAY_SCAN_SQL = f"SELECT * FROM quake_feed WHERE ds = {_LAST_RAW}"
LOAD_FACTS_DAY_SQL = (
    f"SELECT * FROM quake_facts WHERE ds <> {_LAST_RAW} "
    f"UNION ALL SELECT ds, {_NORMALIZED_COLS} FROM quake_feed WHERE ds = {_LAST_RAW}"
)
LOAD_FACTS_APPEND_SQL = (
    f"SELECT * FROM quake_facts UNION ALL SELECT ds, {_NORMALIZED_COLS} FROM quake_feed WHERE ds = {_LAST_RAW}"
)
FACT_JDBC_EXPORT_SQL = f"SELECT {_NORMALIZED_COLS} FROM quake_feed WHERE ds = {_LAST_RAW}"
FACT_DEDUP_REPAIR_SQL = "SELECT DISTINCT * FROM quake_facts"
FACT_QUALITY_QUARANTINE_SQL = f"""
SELECT ds, id, time, CASE WHEN {_pt('time')} IS NULL THEN 'missing_time' WHEN id IS NULL THEN 'missing_id'
  WHEN latitude IS NULL OR latitude < -90 OR latitude > 90 OR longitude IS NULL OR longitude < -180
       OR longitude > 180 THEN 'bad_position' END AS reason
FROM quake_feed
"""
ENSURE_TABLES_SQL = """
SELECT 'quake_facts' AS table_name, 23 AS column_count, (SELECT count(*) FROM quake_facts) AS row_count
UNION ALL SELECT 'summary_mart', 4, (SELECT count(*) FROM summary_mart)
UNION ALL SELECT 'depth_mart', 2, (SELECT count(*) FROM depth_mart)
"""
