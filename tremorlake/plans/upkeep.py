"""Keeping the marts complete: filling missing dates, and running what daily runs have left undone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import marts as M
from tremorlake.operators.ledger import committed_days
from tremorlake.operators.tables import Lake, ensure_tables, insert_new_keys, read_depth, read_ledger, read_summary, table_name
from tremorlake.plans.marts import seeded_lake
from tremorlake.plans.refresh import refresh_marts_on
from tremorlake.schemas import SUMMARY_COUNTS, SUMMARY_KEY
from tremorlake.session import new_run_root, use_utc
from tremorlake.sources import snapshots

#: Daily mart job -> how many days before its run day the row lies that it writes.
ROW_OFFSET = {"daily_summary": 1, "daily_avg_depth": 0}


def fill_summary_gaps(spark: SparkSession, lake: Lake, facts: DataFrame, first=None, last=None) -> DataFrame:
    """Insert a summary row for every date of the range that has none (default: all dates that facts carry).

    Only dates and counts are inserted; the table's own default stamps them. Rows that are there stay as they are.
    """
    use_utc(spark)
    ensure_tables(spark, lake)
    if first is None or last is None:
        found = facts.agg(F.min("time").alias("a"), F.max("time").alias("b")).first()
        first, last = first or found["a"], last or found["b"]
    if first is not None:
        missing = M.calendar(spark, first, last, SUMMARY_KEY).join(read_summary(spark, lake), SUMMARY_KEY, "left_anti")
        counts = M.summary_counts(facts, first, last)
        rows = missing.join(counts, SUMMARY_KEY, "left").select(SUMMARY_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in SUMMARY_COUNTS])
        insert_new_keys(spark, rows, table_name(lake, "summary_mart"), SUMMARY_KEY, SUMMARY_COUNTS)
    return read_summary(spark, lake)


def outstanding_runs(spark: SparkSession, lake: Lake, first, last) -> DataFrame:
    """(``layer``, ``ds``, ``blocked``): daily mart runs of the range that haven't succeeded or whose row is missing.

    A run is blocked while the fact load of its day has not succeeded. All tables here have a row per day and layer.
    """
    runs = read_ledger(spark, lake)
    loaded = committed_days(runs, "ods").withColumn("loaded", F.lit(True))
    found = []
    for layer, table, key in (("daily_summary", read_summary(spark, lake), SUMMARY_KEY), ("daily_avg_depth", read_depth(spark, lake), "activity_date")):
        days = M.calendar(spark, first, last, "ds")
        there = table.select(F.date_add(key, ROW_OFFSET[layer]).alias("ds"))
        complete = committed_days(runs, layer).join(there, "ds", "left_semi")
        left = days.join(complete, "ds", "left_anti").join(loaded, "ds", "left")
        found.append(left.select(F.lit(layer).alias("layer"), "ds", F.col("loaded").isNull().alias("blocked")))
    return found[0].unionByName(found[1])


def catch_up(spark: SparkSession, lake: Lake, facts: DataFrame, first, last, now=None) -> DataFrame:
    """Run every outstanding mart job of the range whose facts are loaded; returns the runs that stay blocked.

    Each run is recorded in the run history. A second catch-up leaves both marts as they are.
    """
    use_utc(spark)
    plan = outstanding_runs(spark, lake, first, last).collect()  # bounded by the calendar
    ready = {layer: sorted(r.ds for r in plan if r.layer == layer and not r.blocked) for layer in ROW_OFFSET}
    refresh_marts_on(spark, lake, facts, ready["daily_summary"], ready["daily_avg_depth"], now)
    return spark.createDataFrame([(r.layer, r.ds) for r in plan if r.blocked], "layer string, ds date")


def summary_gap_fill(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Summary mart after every missing date of the facts' range was inserted."""
    root = new_run_root(spark, "summary_gap_fill")
    lake = Lake(root, dm_namespace="dm_" + root[-12:], ods_namespace="ods_" + root[-12:], register=True)
    snapshots.read_snapshot(spark, tables_dir, "summary_mart").write.partitionBy(SUMMARY_KEY).parquet(lake.summary)
    return fill_summary_gaps(spark, lake, snapshots.facts(spark, tables_dir), first, last)


def mart_catch_up(spark: SparkSession, tables_dir: str, first="2025-10-01", last=None, now=None) -> DataFrame:
    """Both marts by date after all outstanding runs (default: up to the run history's last day, stamped at its schedule)."""
    runs = snapshots.read_snapshot(spark, tables_dir, "load_runs")
    last = last or runs.agg(F.max("ds")).first()[0]
    lake = seeded_lake(spark, tables_dir, "mart_catch_up")
    runs.write.parquet(lake.ledger)
    if last is not None and M.as_date(first) <= M.as_date(last):
        catch_up(spark, lake, snapshots.facts(spark, tables_dir), first, last, now or M.scheduled_stamp(last))
    return M.marts_by_date(read_summary(spark, lake), read_depth(spark, lake))


MART_CATCH_UP_SQL = """
WITH p AS (SELECT max(ds) AS b FROM load_runs),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-10-01', b, INTERVAL 1 DAY)) AS DATE) AS ds, b FROM p),
ok AS (SELECT DISTINCT layer, ds FROM load_runs WHERE state = 'success'),
ready AS (SELECT d.* FROM d JOIN ok ON ok.layer = 'ods' AND ok.ds = d.ds),
s AS (SELECT r.ds - 1 AS date, (SELECT count(id) FROM quake_facts f WHERE f.time = r.ds - 1) AS total,
        (SELECT count(*) FROM quake_facts f WHERE f.time = r.ds - 1 AND f.mag >= 5.0) AS strong,
        CAST(r.b + 1 AS TIMESTAMP) + INTERVAL 3 HOUR AS created_at
      FROM ready r WHERE r.ds NOT IN (SELECT ds FROM ok WHERE layer = 'daily_summary')
        OR r.ds - 1 NOT IN (SELECT calculation_date FROM summary_mart)),
e AS (SELECT r.ds AS date, avg(CASE WHEN f.mag >= 4.0 THEN f.depth END) AS avg_depth_km
      FROM ready r JOIN quake_facts f ON f.time = r.ds WHERE r.ds NOT IN (SELECT ds FROM ok WHERE layer = 'daily_avg_depth')
        OR r.ds NOT IN (SELECT activity_date FROM depth_mart) GROUP BY r.ds),
ns AS (SELECT * FROM s UNION ALL SELECT * FROM summary_mart WHERE calculation_date NOT IN (SELECT date FROM s)),
nd AS (SELECT * FROM e UNION ALL SELECT * FROM depth_mart WHERE activity_date NOT IN (SELECT date FROM e))
SELECT coalesce(ns.date, nd.date) AS date, total, strong, created_at, avg_depth_km, nd.date IS NOT NULL AS has_depth
FROM ns FULL JOIN nd ON ns.date = nd.date
"""
