"""Importing an old lake of one file per day; files and the words in their number columns are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tremorlake.operators.tables import Lake, read_ledger, read_raw
from tremorlake.plans.takeover import import_old_lake
from tremorlake.schemas import FEED_NAMES
from tremorlake.session import new_run_root

D = [dt.date(2025, 3, d) for d in range(1, 5)]


def _old_lake(scratch):
    root = tempfile.mkdtemp(dir=scratch)
    time = dt.datetime(2025, 3, 3, 1, 2, 3, 40_000)
    files = {
        D[0]: {"id": ["a", "a", None], "mag": [1.5, 1.5, None], "nst": [3, 3, None], "place": ["x\r\ny", "", " z "]},
        D[1]: {"id": ["b", "c", "d", "e"], "mag": ["2.50", "n/a", None, ""], "nst": ["1e1", "4", "-7", "8"]},
        D[2]: {"id": ["f"], "mag": [2], "nst": [1.0], "time": [time]},
        D[3]: {"id": ["g"], "mag": [1.0]},
    }
    for day, known in files.items():
        names = [n for n in FEED_NAMES[::-1] if day != D[3] or n != "gap"]
        n = len(known["id"])
        os.mkdir(f"{root}/{day}")
        table = pa.table({c: pa.array(known[c]) if c in known else pa.array([None] * n, pa.int32()) for c in names})
        pq.write_table(table, f"{root}/{day}/{day}_00-00-00.parquet")
    return root


def _rows(spark, lake):
    return sorted((tuple(r) for r in read_raw(spark, lake).select("ds", "id", "mag", "nst", "place", "time").collect()), key=str)


def test_days_of_any_types_become_one_typed_layer_in_any_order(spark, scratch):
    root = _old_lake(scratch)
    lake = Lake(new_run_root(spark, "test-takeover"))
    report = {r.ds: tuple(r[2:]) for r in import_old_lake(spark, root, lake).collect()}
    assert report == {D[0]: ([], 3, 3, 0), D[1]: ([], 4, 3, 1), D[2]: ([], 1, 1, 0), D[3]: (["gap"], None, None, None)}
    want = [
        (D[0], "a", 1.5, 3.0, "", None), (D[0], "a", 1.5, 3.0, "x\r\ny", None), (D[0], None, None, None, " z ", None),
        (D[1], "b", 2.5, 10.0, None, None), (D[1], "d", None, -7.0, None, None), (D[1], "e", None, 8.0, None, None),
        (D[2], "f", 2.0, 1.0, None, "2025-03-03T01:02:03.040Z"),
    ]
    assert _rows(spark, lake) == sorted(want, key=str)
    (bad,) = spark.read.parquet(lake.quarantine("old_lake")).collect()
    assert bad.reason == "not_a_number:mag" and '"id":"c"' in bad.record
    assert {(r.ds, r.row_count) for r in read_ledger(spark, lake).collect()} == {(D[0], 3), (D[1], 3), (D[2], 1)}
    one_by_one = Lake(new_run_root(spark, "test-takeover"))
    for day in (D[2], D[0], D[1], D[0]):
        import_old_lake(spark, root, one_by_one, [day])
    assert _rows(spark, one_by_one) == _rows(spark, lake)
