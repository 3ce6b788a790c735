"""The archive of earlier years and the star schema, on facts made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.rows import duckdb_rows, sorted_rows
from tremorlake.operators import star
from tremorlake.operators.tables import Lake, read_depth, read_facts, read_ledger, read_summary
from tremorlake.plans import archive, dashboards, loads
from tremorlake.schemas import FACT_SCHEMA, NETWORK_REPORT_SCHEMA
from tremorlake.session import new_run_root

D = [dt.date(2025, 9, d) for d in range(25, 31)] + [dt.date(2025, 10, 1)]


def _facts(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in FACT_SCHEMA.names) for r in rows], FACT_SCHEMA)


def test_the_archive_replaces_earlier_days_and_fills_both_marts(spark):
    lake, noon = Lake(new_run_root(spark, "test-archive")), dt.time(12, tzinfo=dt.timezone.utc)
    old = [{"ds": D[1], "time": D[1], "id": "gone"}, {"ds": D[6], "time": D[3], "id": "late", "mag": 5.5, "depth": 9.0}, {"ds": D[6], "time": D[6], "id": "new"}]
    loads.seed_facts(spark, lake, _facts(spark, old))
    rows = [(i, "n", dt.datetime.combine(day, noon), 1.0, 2.0, 3.0, float(i), mag, "ml", None) for i, day, mag in ((1, D[2], 4.0), (2, D[4], None), (3, D[6], 9.0))]
    reports = spark.createDataFrame(rows, NETWORK_REPORT_SCHEMA)
    events = reports.withColumnRenamed("report_id", "event_id").selectExpr("event_id", "event_id AS preferred_id", "origin_time", "latitude", "longitude", "depth", "mag", "mag_type")
    now, seen = dt.datetime(2025, 10, 2), []
    for _ in range(2):
        archive.load_archive(spark, lake, archive.archive_facts(events, reports, D[6]), D[6], now)
        facts = {r.id: (r.ds, r.time, r.net, r.horizontal_error, r.nst) for r in read_facts(spark, lake).collect()}
        seen.append((facts, sorted(map(tuple, read_summary(spark, lake).collect())), sorted(map(tuple, read_depth(spark, lake).collect()), key=str)))
    assert seen[0] == seen[1]
    assert seen[0][0] == {
        "archive-1": (D[2], D[2], "n", 1.0, None), "archive-2": (D[4], D[4], "n", 2.0, None),
        "late": (D[6], D[3], None, None, None), "new": (D[6], D[6], None, None, None),
    }
    assert seen[0][1:] == ([(D[2], 1, 0, now), (D[3], 1, 1, now), (D[4], 1, 0, now)], [(D[2], 3.0), (D[3], 9.0), (D[4], None)])
    assert {(r.ds, r.row_count) for r in read_ledger(spark, lake).where("layer = 'ods'").collect()} == {(D[2], 1), (D[4], 1)}


def test_later_loads_keep_keys_and_give_the_same_members(spark):
    rows = [
        {"ds": D[0], "time": D[0], "id": "a", "net": "x", "place": "1 km N of A, Land", "type": "quake"},
        {"ds": D[0], "time": D[0], "id": "a", "net": "x", "place": "1 km N of A, Land", "type": "quake"},
        {"ds": D[1], "time": D[3], "id": "b", "net": "X", "place": "LAND", "type": None},
        {"ds": D[2], "time": None, "id": None, "net": None, "place": None, "type": ""},
        {"ds": D[2], "time": D[2], "id": "c", "net": "a", "place": "Sea", "type": "quake", "mag": 2.0},
    ]
    facts, root = _facts(spark, rows), new_run_root(spark, "test-star")
    known = {}
    for day in (D[1], D[0], D[2], D[1]):
        star.load_star(spark, root, facts.where(facts["ds"] == day))
        found = {(r.dimension, r.member): r.member_key for r in star.members(spark, root).collect()}
        assert found.items() >= known.items() and len(found) == len({(d, k) for (d, _), k in found.items()})
        known = found
    got = {(r.dimension, r.member): r.n_facts for r in star.member_counts(spark, root, facts).collect()}
    whole = new_run_root(spark, "test-star")
    star.load_star(spark, whole, facts)
    assert got == {(r.dimension, r.member): r.n_facts for r in star.member_counts(spark, whole, facts).collect()}
    assert {m: n for (d, m), n in got.items() if d == "region"} == {"land": 3, "sea": 1, None: 1}
    assert {m: n for (d, m), n in got.items() if d == "network"} == {"x": 2, "X": 1, "a": 1, None: 1}
    back = spark.read.parquet(f"{root}/star_facts").join(spark.read.parquet(f"{root}/dim_network").toDF("network_key", "net"), "network_key")
    assert sorted_rows(back.select("ds", "time", "id", "mag", "net").collect()) == sorted_rows(facts.select("ds", "time", "id", "mag", "net").collect())
    assert [r.date for r in spark.read.parquet(f"{root}/dim_date").orderBy("date").collect()] == D[:4]


def test_members_of_the_snapshot(spark, data_root):
    got = dashboards.bi_star_schema(spark, f"{data_root}/odd").where("dimension <> 'region'").select("dimension", "member", "n_facts")
    assert sorted_rows(got.collect()) == duckdb_rows(f"{data_root}/odd", dashboards.BI_STAR_SCHEMA_MEMBERS_SQL, ["quake_facts"])
