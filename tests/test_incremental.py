"""Incremental refresh from a stream ends where the batch path does.

The batch path loads every load day of the raw feed into empty facts, then
backfills both marts (seeded from the snapshot marts) from the first to the
last load day. Audit times are left out of the comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tremorlake.operators import marts as M
from tremorlake.operators.tables import Lake, read_depth, read_facts, read_ledger, read_summary
from tremorlake.plans import loads
from tremorlake.plans.marts import run_backfill_depth, run_backfill_summary, seeded_lake
from tremorlake.schemas import RAW_SCHEMA
from tremorlake.sources import snapshots
from tremorlake.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.drop("created_at").collect())


def test_incremental_equals_batch(spark, data_root):
    d = f"{data_root}/odd"
    raw = snapshots.raw_feed(spark, d)
    days = sorted(r[0] for r in raw.select("ds").distinct().collect())
    lake = seeded_lake(spark, d, "batch_refresh")
    loads.load_fact_days(spark, lake, raw, days, "replace")
    facts = read_facts(spark, lake)
    run_backfill_summary(spark, facts, lake, days[0], days[-1])
    run_backfill_depth(spark, facts, lake, days[0], days[-1])
    batch = M.marts_by_date(read_summary(spark, lake), read_depth(spark, lake))
    streamed = jobs.incremental_refresh(spark, d)
    assert streamed.where(F.col("date").isNull()).count() == 0
    assert _rows(streamed) == _rows(batch)


def test_a_day_of_many_files_is_loaded_once(spark, scratch):
    lake, landing = Lake(f"{scratch}/many-files"), f"{scratch}/many-files-landing"
    day = dt.date(2025, 10, 1)
    events = spark.range(60).select(F.lit(day).alias("ds"), F.lit("2025-10-01T05:00:00.000Z").alias("time"), F.col("id").cast("string").alias("id"))
    raw = events.select(*[(F.col(f.name) if f.name in events.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])

    def arrive(batch_id, names):
        files = spark.createDataFrame([(day, f) for f in names], "ds date, file string")
        jobs.refresh_new_files(spark, lake, landing, files, batch_id, f"{scratch}/many-files-loaded")
        return read_ledger(spark, lake).where("layer = 'ods'").count(), read_facts(spark, lake).count()

    raw.repartition(6).write.partitionBy("ds").parquet(landing)
    first = spark.read.parquet(landing).inputFiles()
    assert len(first) == 6
    assert arrive(0, first[:2]) == (1, 60)
    assert arrive(1, first[2:]) == (1, 60)
    # More of the day lands later, and a batch is replayed: the day is loaded anew, and no row counts twice.
    raw.coalesce(1).write.mode("append").partitionBy("ds").parquet(landing)
    later = sorted(set(spark.read.parquet(landing).inputFiles()) - set(first))
    assert arrive(2, later) == (2, 120)
    assert arrive(2, later) == (3, 120)
