"""Replacing days that is stopped at any step: every day is old or new, and the work can be finished or undone."""

from __future__ import annotations

import datetime as dt

import pytest

from tremorlake.operators import swap
from tremorlake.operators.tables import read_table, replace_partitions
from tremorlake.session import new_run_root

DAYS = [dt.date(2025, 10, d) for d in (1, 2, 3, 4)]
OLD = {(DAYS[0], DAYS[0], 1), (DAYS[0], None, 2), (DAYS[1], DAYS[1], 3), (DAYS[2], DAYS[2], 4)}
# The first day is filled anew, the second emptied, the fourth is new; the third is left alone.
NEW = {(DAYS[0], DAYS[3], 10), (DAYS[3], DAYS[3], 11), (DAYS[2], DAYS[2], 4)}
REPLACED = [DAYS[0], DAYS[1], DAYS[3]]


class Stopped(Exception):
    """Stands for a killed process."""


@pytest.fixture
def table(spark):
    path = new_run_root(spark, "test-swap")
    old = spark.createDataFrame(sorted(OLD, key=str), "ds date, time date, n int")
    old.write.partitionBy("ds", "time").parquet(path)
    return path, old.schema


def _replace(spark, path):
    rows = spark.createDataFrame(sorted(NEW), "ds date, time date, n int")
    return replace_partitions(spark, rows, path, ("ds", "time"), REPLACED)


def _rows(spark, path, schema):
    return {tuple(r) for r in read_table(spark, path, schema).collect()}


def _stop_after(monkeypatch, steps):
    move, left = swap.Folders.move, [steps]

    def moving(self, source, target):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        move(self, source, target)

    monkeypatch.setattr(swap.Folders, "move", moving)


def test_replaced_days_are_new_and_others_stay(spark, table):
    path, schema = table
    assert _replace(spark, path) == {DAYS[0]: 1, DAYS[1]: 0, DAYS[3]: 1}
    assert _rows(spark, path, schema) == NEW
    assert swap.undo_swap(spark, path) and _rows(spark, path, schema) == OLD


@pytest.mark.parametrize("steps", range(6))
@pytest.mark.parametrize("then", ["finish", "undo", "write"])
def test_a_stopped_replacement_leaves_each_day_old_or_new(spark, table, monkeypatch, steps, then):
    path, schema = table
    with monkeypatch.context() as patched:
        _stop_after(patched, steps)
        with pytest.raises(Stopped):
            _replace(spark, path)
    seen = _rows(spark, path, schema)
    for day in DAYS:
        one = {r for r in seen if r[0] == day}
        assert one in ({r for r in OLD if r[0] == day}, {r for r in NEW if r[0] == day})
    if then == "finish":
        swap.finish_swap(spark, path)
        assert _rows(spark, path, schema) == (NEW if steps else OLD)
    elif then == "undo":
        assert swap.undo_swap(spark, path) == bool(steps)
        assert _rows(spark, path, schema) == OLD
    else:
        _replace(spark, path)
        assert _rows(spark, path, schema) == NEW


def test_rows_may_come_from_the_days_they_replace(spark, table):
    path, schema = table
    kept = read_table(spark, path, schema).where("n = 1")
    replace_partitions(spark, kept, path, ("ds", "time"), [DAYS[0]])
    assert _rows(spark, path, schema) == OLD - {(DAYS[0], None, 2)}
