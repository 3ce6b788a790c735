"""Layers wait for each other's commits, and rejected feed answers leave a trace. All answers are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tremorlake.operators.tables import Lake, read_depth, read_facts, read_ledger, read_raw, read_summary
from tremorlake.plans import loads, refresh
from tremorlake.schemas import FEED_NAMES, FEED_RESPONSE_SCHEMA
from tremorlake.session import new_run_root
from tremorlake.streaming import jobs

DAYS = [dt.date(2025, 10, d) for d in (1, 2, 3)]


def _body(day: dt.date, mags: list[str], without: str = "") -> str:
    names = [n for n in FEED_NAMES if n != without]
    lines = [",".join(names)]
    for i, mag in enumerate(mags):
        event = {"time": f"{day}T05:00:00.000Z", "id": f"{day.day}-{i}", "mag": mag, "depth": "10"}
        lines.append(",".join(event.get(n, "") for n in names))
    return "\n".join(lines) + "\n"


def _answer(request_id: int, chunk_id: int, day: dt.date, hour: int, status: int, body: str | None) -> tuple:
    values = {"request_id": request_id, "chunk_id": chunk_id, "ds": day, "status_code": status, "body": body,
              "requested_at": dt.datetime(2025, 10, 4, hour)}
    return tuple(values.get(f.name, {"string": "u", "int": 1, "bigint": 1}.get(f.dataType.simpleString())) for f in FEED_RESPONSE_SCHEMA)


@pytest.fixture(scope="module")
def answers(spark):
    return spark.createDataFrame(
        [
            _answer(1, 1, DAYS[0], 1, 200, _body(DAYS[0], ["5.5", "2.0", "many"])),
            _answer(2, 2, DAYS[1], 1, 200, _body(DAYS[1], ["1.0"])),
            _answer(3, 2, DAYS[1], 2, 200, _body(DAYS[1], ["6.0", "6.1"])),
            _answer(4, 3, DAYS[1], 2, 200, _body(DAYS[1], ["3.0"], without="magNst")),
            _answer(5, 4, DAYS[2], 2, 504, None),
        ],
        FEED_RESPONSE_SCHEMA,
    )


def _marts(spark, lake):
    return sorted(tuple(r) for r in read_summary(spark, lake).drop("created_at").collect()), sorted(
        tuple(r) for r in read_depth(spark, lake).collect()
    )


def test_refresh_moves_answered_days_through_all_layers(spark, answers):
    lake = Lake(new_run_root(spark, "refresh"))
    refresh.run_layered_refresh(spark, lake, answers, DAYS[0], DAYS[2])
    assert sorted(r.id for r in read_facts(spark, lake).collect()) == ["1-0", "1-1", "2-0", "2-1"]
    once = _marts(spark, lake)
    assert [r[0] for r in once[1]] == DAYS[:2]
    assert {r.ds for r in read_ledger(spark, lake).collect()} == set(DAYS[:2])
    refresh.run_layered_refresh(spark, lake, answers, DAYS[0], DAYS[2])
    assert _marts(spark, lake) == once
    # The second run sets the rejected records and the rejected body aside anew, not twice.
    assert [spark.read.parquet(lake.quarantine(n)).count() for n in ("feed_records", "feed_bodies")] == [2, 1]


def test_a_day_without_a_raw_commit_goes_no_further(spark, answers):
    whole, lake = Lake(new_run_root(spark, "whole")), Lake(new_run_root(spark, "gate"))
    loads.land_raw_days(spark, whole, answers, DAYS[:2])
    # Both days' rows are there, but no load of them was committed.
    loads.seed_raw(spark, lake, read_raw(spark, whole))
    refresh.refresh_from_raw(spark, lake, DAYS[:2])
    assert read_facts(spark, lake).isEmpty() and _marts(spark, lake) == ([], [])
    # One of them is loaded properly, and that one alone goes on.
    loads.land_raw_days(spark, lake, answers, DAYS[:1])
    refresh.refresh_from_raw(spark, lake, DAYS[:2])
    assert {r.ds for r in read_facts(spark, lake).select("ds").collect()} == {DAYS[0]}
    assert [r[0] for r in _marts(spark, lake)[1]] == [DAYS[0]]


def test_answers_in_batches_replace_their_chunks_and_replays_change_nothing(spark, answers):
    lake = Lake(new_run_root(spark, "arrivals"))
    first, second = (answers.where(F.hour("requested_at") == h) for h in (1, 2))
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        jobs.ingest_answer_batch(spark, lake, batch, batch_id, f"{lake.root}/chunks")
        ids = sorted(r.id for r in read_raw(spark, lake).collect())
        assert ids == (["1-0", "1-1", "2-0"] if batch_id == 0 else ["1-0", "1-1", "2-0", "2-1"])
    records = spark.read.parquet(lake.quarantine("feed_records")).collect()
    assert sorted((r.request_id, r.reason) for r in records) == [(1, "not_a_number:mag"), (4, "missing_column:magNst")]
    bodies = spark.read.parquet(lake.quarantine("feed_bodies")).collect()
    assert [(r.request_id, list(r.missing)) for r in bodies] == [(4, ["magNst"])]
