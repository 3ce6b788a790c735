"""Daily mart jobs: one run day, or a backfill over a range of run days.

Each job ensures the mart exists (keeping its rows), computes the new rows
with ``tremorlake.operators.marts``, checks their keys and counts, and
upserts them by date key. The marts are partitioned by their date key, so
an upsert is a dynamic partition overwrite of exactly the new dates: the
target is never read and never rewritten as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import marts as M
from tremorlake.operators.tables import (
    Lake,
    ensure_tables,
    read_depth,
    read_summary,
    upsert_by_date_key,
)
from tremorlake.schemas import DEPTH_KEY, SUMMARY_COUNTS, SUMMARY_KEY
from tremorlake.session import new_run_root, use_utc
from tremorlake.sources import snapshots


def run_daily_summary(spark: SparkSession, facts: DataFrame, lake: Lake, ds, now=None) -> DataFrame:
    """Upsert the summary row of ``ds - 1`` into the lake's summary mart; return the mart."""
    return run_backfill_summary(spark, facts, lake, ds, ds, now)


def run_backfill_summary(
    spark: SparkSession, facts: DataFrame, lake: Lake, first, last, now=None
) -> DataFrame:
    """Upsert one summary row per run day of the range, in one write; return the mart."""
    use_utc(spark)
    ensure_tables(spark, lake)
    rows = M.summary_rows(spark, facts, first, last, now)
    upsert_by_date_key(rows, lake.summary, SUMMARY_KEY, SUMMARY_COUNTS)
    return read_summary(spark, lake)


def run_daily_avg_depth(spark: SparkSession, facts: DataFrame, lake: Lake, ds) -> DataFrame:
    """Upsert the depth row of ``ds`` when that date has facts; return the mart."""
    return run_backfill_depth(spark, facts, lake, ds, ds)


def run_backfill_depth(spark: SparkSession, facts: DataFrame, lake: Lake, first, last) -> DataFrame:
    """Upsert a depth row for each date of the range that has facts, in one write."""
    use_utc(spark)
    ensure_tables(spark, lake)
    rows = M.depth_rows(facts, first, last)
    upsert_by_date_key(rows, lake.depth, DEPTH_KEY)
    return read_depth(spark, lake)


def load_day_bounds(df: DataFrame) -> tuple:
    """First and last load day of a table (two scalars)."""
    r = df.agg(F.min("ds").alias("a"), F.max("ds").alias("b")).first()
    return r["a"], r["b"]


def seeded_lake(spark: SparkSession, tables_dir: str, job: str, tables=("summary", "depth")) -> Lake:
    """A fresh lake whose marts start as the snapshot tables under ``tables_dir``."""
    lake = Lake(new_run_root(spark, job))
    if "summary" in tables:
        snapshots.read_snapshot(spark, tables_dir, "summary_mart").write.partitionBy(
            SUMMARY_KEY
        ).parquet(lake.summary)
    if "depth" in tables:
        snapshots.read_snapshot(spark, tables_dir, "depth_mart").write.partitionBy(
            DEPTH_KEY
        ).parquet(lake.depth)
    return lake


def daily_summary(spark: SparkSession, tables_dir: str, ds=None, now=None) -> DataFrame:
    """Summary mart after the run for ``ds`` (default: the facts' last load day)."""
    facts = snapshots.facts(spark, tables_dir)
    if ds is None:
        ds = load_day_bounds(facts)[1]
    lake = seeded_lake(spark, tables_dir, "daily_summary", ("summary",))
    return run_daily_summary(spark, facts, lake, ds, now or M.scheduled_stamp(ds))


def daily_avg_depth(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Depth mart after the run for ``ds`` (default: the facts' last load day)."""
    facts = snapshots.facts(spark, tables_dir)
    if ds is None:
        ds = load_day_bounds(facts)[1]
    lake = seeded_lake(spark, tables_dir, "daily_avg_depth", ("depth",))
    return run_daily_avg_depth(spark, facts, lake, ds)


def backfill_daily_summary(spark: SparkSession, tables_dir: str, first=None, last=None, now=None) -> DataFrame:
    """Summary mart after one run per day of the range (default: all load days of the facts)."""
    facts = snapshots.facts(spark, tables_dir)
    if first is None or last is None:
        a, b = load_day_bounds(facts)
        first, last = first or a, last or b
    lake = seeded_lake(spark, tables_dir, "backfill_daily_summary", ("summary",))
    return run_backfill_summary(spark, facts, lake, first, last, now or M.scheduled_stamp(last))


def backfill_daily_avg_depth(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Depth mart after one run per day of the range (default: all load days of the facts)."""
    facts = snapshots.facts(spark, tables_dir)
    if first is None or last is None:
        a, b = load_day_bounds(facts)
        first, last = first or a, last or b
    lake = seeded_lake(spark, tables_dir, "backfill_daily_avg_depth", ("depth",))
    return run_backfill_depth(spark, facts, lake, first, last)


# Check SQL (DuckDB, tables as views) for the default parameters above: the
# facts' last load day, or all their load days, stamped at the scheduled time.
_NEW_SUMMARY_SQL = """
n AS (SELECT c.d AS calculation_date, count(f.id) AS total_events_24h,
             count(*) FILTER (WHERE f.mag >= 5.0) AS strong_events_24h_ge_5_0,
             CAST(c.b + 1 AS TIMESTAMP) + INTERVAL 3 HOUR AS created_at
      FROM (SELECT CAST(unnest(generate_series(a - 1, b - 1, INTERVAL 1 DAY)) AS DATE) AS d, b FROM p) c
      LEFT JOIN quake_facts f ON f.time = c.d GROUP BY c.d, c.b)
SELECT * FROM summary_mart WHERE calculation_date NOT IN (SELECT calculation_date FROM n)
UNION ALL SELECT * FROM n
"""
DAILY_SUMMARY_SQL = "WITH p AS (SELECT max(ds) AS a, max(ds) AS b FROM quake_facts), " + _NEW_SUMMARY_SQL
BACKFILL_DAILY_SUMMARY_SQL = "WITH p AS (SELECT min(ds) AS a, max(ds) AS b FROM quake_facts), " + _NEW_SUMMARY_SQL

_NEW_DEPTH_SQL = """
n AS (SELECT time AS activity_date, avg(CASE WHEN mag >= 4.0 THEN depth END) AS avg_depth_km
      FROM quake_facts, p WHERE time BETWEEN p.a AND p.b GROUP BY time)
SELECT * FROM depth_mart WHERE activity_date NOT IN (SELECT activity_date FROM n)
UNION ALL SELECT * FROM n
"""
DAILY_AVG_DEPTH_SQL = "WITH p AS (SELECT max(ds) AS a, max(ds) AS b FROM quake_facts), " + _NEW_DEPTH_SQL
BACKFILL_DAILY_AVG_DEPTH_SQL = "WITH p AS (SELECT min(ds) AS a, max(ds) AS b FROM quake_facts), " + _NEW_DEPTH_SQL
