"""Filling and catching up the marts, refused writes and the write time, on facts made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tremorlake.operators import marts as M
from tremorlake.operators.tables import (
    ConstraintViolation, Lake, ensure_tables, insert_new_keys, read_depth, read_ledger, read_summary, table_name, upsert_by_date_key,
)
from tremorlake.plans import loads, upkeep
from tremorlake.schemas import FACT_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA, SUMMARY_COUNTS, SUMMARY_KEY, SUMMARY_SCHEMA
from tremorlake.session import new_run_root, use_utc

D = [dt.date(2025, 10, d) for d in range(1, 9)]
ROW = {"time": D[2], "id": "a", "mag": 5.0, "depth": 7.0}


def _facts(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in FACT_SCHEMA.names) for r in rows], FACT_SCHEMA)


@pytest.fixture
def lake(spark):
    use_utc(spark)
    root = new_run_root(spark, "test-upkeep")
    lake = Lake(root, "ods_" + root[-12:], "dm_" + root[-12:], register=True)
    spark.createDataFrame([(D[1], 9, 9, None)], SUMMARY_SCHEMA).write.partitionBy(SUMMARY_KEY).parquet(lake.summary)
    ensure_tables(spark, lake)
    return lake


def _summary(spark, lake):
    return {r[0]: tuple(r[1:]) for r in read_summary(spark, lake).collect()}


def test_missing_dates_are_inserted_once_and_stamped_by_the_table(spark, lake):
    facts = _facts(spark, [ROW, ROW | {"id": None}, ROW | {"time": D[4], "mag": 1.0}, ROW | {"time": None}])
    began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    upkeep.fill_summary_gaps(spark, lake, facts, D[0], D[4])
    rows = _summary(spark, lake)
    assert {d: r[:2] for d, r in rows.items()} == {D[0]: (0, 0), D[1]: (9, 9), D[2]: (1, 2), D[3]: (0, 0), D[4]: (1, 0)}
    assert rows[D[1]][2] is None
    assert all(began <= r[2] <= began + dt.timedelta(minutes=5) for d, r in rows.items() if d != D[1])
    upkeep.fill_summary_gaps(spark, lake, facts, D[0], D[4])
    assert _summary(spark, lake) == rows


@pytest.mark.parametrize("row", [(None, 1, 1), (D[3], None, 1), (D[3], 1, None), (D[1], 1, 1)])
def test_refused_inserts_leave_the_table_as_it_was(spark, lake, row):
    before = _summary(spark, lake)
    new = spark.createDataFrame([(D[6], 1, 1), row], "calculation_date date, total_events_24h long, strong_events_24h_ge_5_0 long")
    with pytest.raises(ConstraintViolation):
        insert_new_keys(spark, new, table_name(lake, "summary_mart"), SUMMARY_KEY, SUMMARY_COUNTS)
    assert _summary(spark, lake) == before


@pytest.mark.parametrize("rows", [[(None, 1, 1, None)], [(D[3], None, 1, None)], [(D[3], 1, 1, None)] * 2])
def test_refused_upserts_leave_the_table_as_it_was(spark, lake, rows):
    before = _summary(spark, lake)
    with pytest.raises(ConstraintViolation):
        upsert_by_date_key(spark.createDataFrame(rows, SUMMARY_SCHEMA), lake.summary, SUMMARY_KEY, SUMMARY_COUNTS)
    assert _summary(spark, lake) == before


def test_rows_without_a_clock_value_carry_the_write_time(spark):
    use_utc(spark)
    began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (row,) = M.summary_rows(spark, _facts(spark, [ROW]), D[3], D[3]).collect()
    assert began <= row.created_at <= began + dt.timedelta(minutes=5)


def test_catch_up_runs_what_is_outstanding_and_lists_what_is_blocked(spark, lake):
    def run(i, layer, day, state):
        return (i, layer, day, 1, state, dt.datetime(2025, 10, 9), None, None)

    runs = [run(1, "ods", D[2], "success"), run(2, "ods", D[3], "failed"), run(3, "ods", D[4], "success"), run(4, "ods", D[5], "success"),
            run(5, "daily_summary", D[2], "success"), run(6, "daily_summary", D[4], "failed"), run(7, "daily_summary", D[5], "success")]
    spark.createDataFrame(runs, LEDGER_SCHEMA).write.parquet(lake.ledger)
    facts = _facts(spark, [ROW, ROW | {"time": D[3]}, ROW | {"time": D[4], "mag": 1.0}])
    blocked = upkeep.catch_up(spark, lake, facts, D[2], D[5])
    assert sorted(map(tuple, blocked.collect())) == [("daily_avg_depth", D[3]), ("daily_summary", D[3])]
    # The run of D[2] is done and its row is there; that of D[5] is done, but its row is missing.
    assert {d: r[:2] for d, r in _summary(spark, lake).items()} == {D[1]: (9, 9), D[3]: (1, 1), D[4]: (1, 0)}
    assert {r[0]: r[1] for r in read_depth(spark, lake).collect()} == {D[2]: 7.0, D[4]: None}
    recorded = {(r.layer, r.ds) for r in read_ledger(spark, lake).where("run_id > 100 AND state = 'success'").collect()}
    assert {("daily_summary", D[4]), ("daily_summary", D[5]), ("daily_avg_depth", D[2])} <= recorded
    before = _summary(spark, lake), read_depth(spark, lake).collect()
    upkeep.catch_up(spark, lake, facts, D[2], D[5])
    assert before == (_summary(spark, lake), read_depth(spark, lake).collect())


def test_a_load_fails_if_one_of_the_days_files_lacks_a_column(spark):
    home = new_run_root(spark, "test-drift")
    rows = [(D[0],) + (None,) * 22, (D[1],) + (None,) * 22]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    raw.where(f"ds = '{D[0]}'").write.parquet(f"{home}/quake_feed.parquet")
    raw.where(f"ds = '{D[1]}'").drop("magNst").write.mode("append").parquet(f"{home}/quake_feed.parquet")
    lake = Lake(f"{home}/lake")
    _facts(spark, [ROW | {"ds": D[1]}]).write.partitionBy("ds", "time").parquet(lake.facts)
    with pytest.raises(ValueError, match="magNst"):
        loads.load_facts_day(spark, home, D[1], lake)
    assert [r.id for r in spark.read.parquet(lake.facts).collect()] == ["a"]
    assert loads.load_facts_day(spark, home, D[0], lake).count() == 2
