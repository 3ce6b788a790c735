"""End-to-end refresh of a range of days: feed answers, raw layer, facts, both marts.

All days of the range move through each layer in one job per layer, and
each layer only takes the days whose upstream commit is in the run ledger: a
run day without a successful feed answer lands nothing and writes no mart row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import marts as M
from tremorlake.operators.ledger import committed_days
from tremorlake.operators.tables import (
    Lake,
    ensure_tables,
    read_depth,
    read_facts,
    read_ledger,
    read_raw,
    read_summary,
    record_commits,
    upsert_by_date_key,
)
from tremorlake.plans import loads
from tremorlake.plans.marts import seeded_lake
from tremorlake.schemas import DEPTH_KEY, SUMMARY_COUNTS, SUMMARY_KEY
from tremorlake.session import use_utc
from tremorlake.sources import snapshots


def refresh_marts_on(
    spark: SparkSession, lake: Lake, facts: DataFrame, summary_run_days, depth_dates, now=None
) -> None:
    """Upsert summary rows for ``summary_run_days`` and depth rows for ``depth_dates``."""
    ensure_tables(spark, lake)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if summary_run_days:
        rows = M.summary_rows_on(spark, facts, summary_run_days, now)
        upsert_by_date_key(rows, lake.summary, SUMMARY_KEY, SUMMARY_COUNTS)
        record_commits(spark, lake, "daily_summary", {d: 1 for d in summary_run_days}, started)
    if depth_dates:
        upsert_by_date_key(M.depth_rows_on(facts, depth_dates), lake.depth, DEPTH_KEY)
        record_commits(spark, lake, "daily_avg_depth", {d: 1 for d in depth_dates}, started)


def _committed(spark: SparkSession, lake: Lake, layer: str, days) -> list[dt.date]:
    """Those of ``days`` whose load into ``layer`` is committed."""
    done = committed_days(read_ledger(spark, lake), layer).where(F.col("ds").isin(days))
    return sorted(r["ds"] for r in done.collect())


def refresh_from_raw(spark: SparkSession, lake: Lake, days, now=None) -> None:
    """Load the committed raw days among ``days`` as facts, and of these the committed ones into both marts."""
    landed = _committed(spark, lake, "raw", days)
    if landed:
        loads.load_fact_days(spark, lake, read_raw(spark, lake), landed, "replace")
    loaded = _committed(spark, lake, "ods", landed)
    refresh_marts_on(spark, lake, read_facts(spark, lake), loaded, loaded, now)


def run_layered_refresh(spark: SparkSession, lake: Lake, responses: DataFrame, first, last, now=None) -> DataFrame:
    """Raw, facts and marts for the committed run days of the range; returns both marts by date."""
    use_utc(spark)
    a, b = M.check_range(first, last)
    in_range = responses.where(F.col("ds").between(F.lit(a), F.lit(b)))
    answered = loads.answered_days(in_range)
    if answered:
        loads.land_raw_days(spark, lake, responses, answered)
        refresh_from_raw(spark, lake, answered, now)
    return M.marts_by_date(read_summary(spark, lake), read_depth(spark, lake))


def layered_refresh(spark: SparkSession, tables_dir: str, first=None, last=None, now=None) -> DataFrame:
    """Both marts by date after refreshing the range (default: every day the feed was asked for)."""
    responses = snapshots.read_snapshot(spark, tables_dir, "feed_responses")
    if first is None or last is None:
        r = responses.agg(F.min("ds").alias("a"), F.max("ds").alias("b")).first()
        first, last = first or r["a"], last or r["b"]
    lake = seeded_lake(spark, tables_dir, "layered_refresh")
    return run_layered_refresh(spark, lake, responses, first, last, now or M.scheduled_stamp(last))
