"""Streaming jobs, run in waves from one checkpoint, end where the batch answer does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import TABLES, assert_same_rows, duckdb_rows, sorted_rows
from tremorlake.plans import loads
from tremorlake.streaming import batches, jobs

NETWORK_COUNTS_SQL = """
SELECT net, count(*) AS n_rows, count(DISTINCT id) AS n_ids, max(ds) AS last_ds FROM quake_feed GROUP BY net
"""

STRONG_ALERTS_SQL = """
WITH s AS (SELECT id, ds, mag FROM quake_feed WHERE id IS NOT NULL AND mag >= 5.0),
f AS (SELECT id, min(ds) AS first_ds, count(*) AS n_strong_rows FROM s GROUP BY id)
SELECT f.id, f.first_ds, max(s.mag) AS first_mag, f.n_strong_rows
FROM f JOIN s ON s.id = f.id AND s.ds = f.first_ds GROUP BY f.id, f.first_ds, f.n_strong_rows
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_network_counts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = sorted_rows(jobs.streaming_network_counts(spark, d).collect())
    assert_same_rows(got, duckdb_rows(d, NETWORK_COUNTS_SQL, TABLES))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strong_event_alerts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = sorted_rows(jobs.streaming_strong_event_alerts(spark, d).collect())
    assert_same_rows(got, duckdb_rows(d, STRONG_ALERTS_SQL, TABLES))


def test_raw_ingest_equals_window_scan(spark, data_root):
    d = f"{data_root}/sf0.001"
    streamed = jobs.streaming_raw_ingest(spark, d)
    batch = loads.feed_window_scan(spark, d)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_landed_files_dont_grow_with_the_tasks(spark, scratch):
    rows = spark.range(4_000).select("id", F.date_add(F.lit("2025-10-01").cast("date"), (F.col("id") % 6).cast("int")).alias("ds"))
    landing = f"{scratch}/landed-by-many-tasks"
    for land in batches.land_in_waves(rows.repartition(20), landing, "ds"):
        land()
    landed = spark.read.parquet(landing)
    assert landed.count() == 4_000 and len(landed.inputFiles()) == 6
