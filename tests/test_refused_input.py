"""Loads that must not go through, and a stream that stops halfway. All rows are made up or copied from the tables."""

from __future__ import annotations

import pytest

from tremorlake.plans import loads
from tremorlake.streaming import jobs


@pytest.mark.parametrize("load", [loads.load_facts_day, loads.load_facts_append])
def test_a_raw_table_without_a_feed_column_is_refused(spark, data_root, scratch, load):
    tables = f"{scratch}/lacking-{load.__name__}"
    small = f"{data_root}/sf0.001"
    spark.read.parquet(f"{small}/quake_feed.parquet").drop("magNst").write.parquet(f"{tables}/quake_feed.parquet")
    spark.read.parquet(f"{small}/quake_facts.parquet").write.parquet(f"{tables}/quake_facts.parquet")
    with pytest.raises(ValueError, match="magNst"):
        load(spark, tables)


def test_existing_tables_keep_their_rows(spark, data_root):
    small = f"{data_root}/sf0.001"
    got = {r.table_name: (r.column_count, r.row_count) for r in loads.ensure_tables_report(spark, small).collect()}
    for name, columns in (("quake_facts", 23), ("summary_mart", 4), ("depth_mart", 2)):
        assert got[name] == (columns, spark.read.parquet(f"{small}/{name}.parquet").count())


@pytest.fixture(scope="module")
def few_days(spark, data_root, scratch):
    """Four load days of the raw table with a gap between them, and small marts to start from."""
    small, tables = f"{data_root}/sf0.001", f"{scratch}/few-days"
    days = "('2025-10-01', '2025-10-02', '2025-10-05', '2025-10-06')"
    for name, rows in {
        "quake_feed": f"ds IN {days}", "quake_facts": "ds = '2025-10-01'",
        "summary_mart": "calculation_date < '2025-08-25'", "depth_mart": "activity_date < '2025-08-25'",
    }.items():
        spark.read.parquet(f"{small}/{name}.parquet").where(rows).coalesce(1).write.parquet(f"{tables}/{name}.parquet")
    return tables


def test_a_refresh_stopped_between_facts_and_marts_is_made_up_for(spark, few_days, monkeypatch):
    want = jobs.incremental_refresh(spark, few_days).drop("created_at").collect()
    refresh, batch, calls = jobs.refresh_marts_on, jobs.refresh_batch, []

    def stops_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped between facts and marts")
        return refresh(*args)

    def replayed(*args):
        try:
            batch(*args)
        except RuntimeError:
            batch(*args)

    monkeypatch.setattr(jobs, "refresh_marts_on", stops_once)
    monkeypatch.setattr(jobs, "refresh_batch", replayed)
    got = jobs.incremental_refresh(spark, few_days).drop("created_at").collect()
    assert len(calls) > 2
    assert sorted(map(str, got)) == sorted(map(str, want))
