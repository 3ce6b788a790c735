"""Reading feed answers: quoting, line endings, header order, retries and rejections.

Every answer below is made up for the test, dirt included.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from tremorlake.operators.tables import Lake
from tremorlake.plans import loads
from tremorlake.schemas import FEED_NAMES, FEED_RESPONSE_SCHEMA
from tremorlake.sources import feed_csv

D1, D2 = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
HEADER = ",".join(FEED_NAMES)


def _line(**over) -> str:
    vals = {n: "" for n in FEED_NAMES}
    vals.update({"time": "2025-10-01T01:02:03.000Z", "mag": "1.5", "net": "aa", "id": "aa1"})
    vals.update(over)
    return ",".join(vals[n] for n in FEED_NAMES)


def _at(h: int) -> dt.datetime:
    return dt.datetime(2025, 10, 3, h, 0, 0)


@pytest.fixture(scope="module")
def answers(spark):
    reordered = list(reversed(FEED_NAMES)) + ["magRegion"]
    rev_vals = {n: "" for n in FEED_NAMES} | {"id": "bb1", "mag": "2.0", "place": '"5 km N of X, Y"'}
    body_reordered = ",".join(reordered) + "\n" + ",".join([rev_vals[n] for n in reversed(FEED_NAMES)] + ["r"]) + "\n"
    no_magnst = [n for n in FEED_NAMES if n != "magNst"]
    body_missing = ",".join(no_magnst) + "\n" + ",".join("" for _ in no_magnst) + "\n"
    body_main = (
        "﻿" + HEADER + "\r\n"
        + _line(id="aa1", place='"10 km E of ""Quoted"", Somewhere"') + "\r\n"
        + _line(id="aa2", place='"line one\nline two"') + "\r\n"
        + _line(id="aa3", mag="abc") + "\r\n"
        + "cut,short\r\n"
        + _line(id="aa4")
    )
    rows = [
        # chunk 1: a failed try, then the answer that counts
        (1, D1, 1, 1, "u", _at(1), 503, "Service Unavailable"),
        (2, D1, 1, 2, "u", _at(2), 200, body_main),
        # chunk 2: an older success replaced by a newer one
        (3, D1, 2, 1, "u", _at(1), 200, HEADER + "\n" + _line(id="old") + "\n"),
        (4, D1, 2, 2, "u", _at(3), 200, body_reordered),
        # chunk 3: a body lacking a feed column; chunk 4: header only; chunk 5: 504 with no body
        (5, D2, 3, 1, "u", _at(1), 200, body_missing),
        (6, D2, 4, 1, "u", _at(1), 200, HEADER),
        (7, D2, 5, 1, "u", _at(1), 504, None),
    ]
    return spark.createDataFrame(rows, FEED_RESPONSE_SCHEMA)


@pytest.fixture(scope="module")
def scan(answers):
    return feed_csv.feed_window_scan(answers, D1, D2)


def test_rows_kept(scan):
    got = {r.id: r for r in scan.rows.collect()}
    assert set(got) == {"aa1", "aa2", "aa4", "bb1"}
    assert got["aa1"].place == '10 km E of "Quoted", Somewhere'
    assert got["aa2"].place == "line one\nline two"
    assert got["aa4"].mag == 1.5 and got["aa4"].ds == D1
    assert got["bb1"].place == "5 km N of X, Y" and got["bb1"].mag == 2.0
    assert got["aa1"].depth is None and got["aa1"].magType is None


def test_rejections_have_reasons(scan):
    recs = {(r.request_id, r.line_no): r.reason for r in scan.rejected_records.collect()}
    # Line numbers count physical lines: the quoted line break of aa2 takes two.
    assert recs == {(2, 5): "not_a_number:mag", (2, 6): "field_count", (5, 2): "missing_column:magNst"}
    bodies = scan.rejected_bodies.collect()
    assert [(b.request_id, list(b.missing)) for b in bodies] == [(5, ["magNst"])]


def test_window_bounds(spark, scan):
    one_day = feed_csv.feed_window_scan(scan.rows.sparkSession.createDataFrame([], FEED_RESPONSE_SCHEMA), D1, D1)
    assert one_day.rows.count() == 0


def test_fetch_status_per_chunk(answers):
    got = {r.chunk_id: (r.ds, r.attempts, r.last_status, r.succeeded, r.data_records)
           for r in feed_csv.feed_fetch_status(answers).collect()}
    assert got == {
        1: (D1, 2, 200, True, 5),  # rejected records count, the header does not
        2: (D1, 2, 200, True, 1),
        3: (D2, 1, 200, True, 1),
        4: (D2, 1, 200, True, 0),
        5: (D2, 1, 504, False, None),
    }


def test_schema_drift(answers):
    got = {r.request_id: (list(r.missing), list(r.extra), r.reordered, r.header_ok)
           for r in feed_csv.feed_schema_drift(answers).collect()}
    assert got[2] == ([], [], False, True)
    assert got[3] == ([], [], False, True)
    assert got[4] == ([], ["magRegion"], True, False)
    assert got[5] == (["magNst"], [], False, False)
    assert set(got) == {2, 3, 4, 5, 6}


def test_place_parse_laws(spark):
    from tremorlake.operators import revisions as R

    # Made-up places: case, decomposed letters, extra blanks and bare regions.
    places = [
        "12 km NNE of Río Grande, Chile",
        "12 KM nne OF Rió Grande,  Chile ",
        "  Off the coast of Somewhere ",
        "Fiji region, Fiji",
        "7 km W of A, B, C",
        "5 km S of X, Me\u0301xico",
        "5 km s of x,   MÉXICO ",
    ]
    raw = spark.createDataFrame([(D1, f"p{i}", p) for i, p in enumerate(places)], "ds date, id string, place string")
    got = {r.id: r for r in R.place_parse(raw).collect()}
    assert (got["p0"].distance_km, got["p0"].direction, got["p0"].locality, got["p0"].region) == (12, "NNE", "Río Grande", "Chile")
    assert got["p1"].direction == "NNE" and got["p1"].region_key == got["p0"].region_key == "chile"
    assert got["p2"].distance_km is None and got["p2"].region == "Off the coast of Somewhere"
    assert got["p3"].locality is None and got["p3"].region == "Fiji"
    assert (got["p4"].locality, got["p4"].region) == ("A", "B, C")
    assert got["p5"].region_key == got["p6"].region_key == "méxico"


def test_only_line_feeds_end_records_and_fields_have_no_limit():
    long = "x" * 200_000
    body = f"{HEADER}\r\n" + _line(place=long) + "\r\n" + _line(id="cr", place="left\rright") + "\n"
    records = feed_csv._split_records(body)
    assert [len(r) for _, r in records] == [len(FEED_NAMES)] * 3
    place = FEED_NAMES.index("place")
    assert records[1][1][place] == long
    assert records[2][1][place] == "left\rright"


def test_a_line_cut_inside_quotes_costs_only_itself():
    good = [_line(id=f"e{i}", place='"5 km N of X, Y"') for i in range(5000)]
    lines = [HEADER, *good[:10], _line()[:30] + ',"12 km W of', *good[10:]]
    records = feed_csv._split_records("\n".join(lines))
    kept = [r for _, r in records[1:] if len(r) == len(FEED_NAMES)]
    assert len(kept) == 5000
    assert len(records) == 5002


def test_a_repeated_header_name_counts_as_reordered(spark):
    names = [n for n in FEED_NAMES if n != "magNst"] + ["mag"]
    rows = [(1, D1, 1, 1, "u", _at(1), 200, ",".join(names) + "\n")]
    r = feed_csv.feed_schema_drift(spark.createDataFrame(rows, FEED_RESPONSE_SCHEMA)).first()
    assert (r.missing, r.reordered, r.header_ok) == (["magNst"], True, False)


def test_private_use_characters_and_lone_carriage_returns_are_kept():
    text = 'a,b\r\n\uf8ff\ue000,"x\ry"\r\nz\rz,\uf8ff'
    assert [r for _, r in feed_csv._split_records(text)] == [["a", "b"], ["\uf8ff\ue000", "x\ry"], ["z\rz", "\uf8ff"]]


def test_a_task_holds_the_records_of_few_answers():
    body = HEADER + "\n" + "\n".join(_line(id=f"aa{i}") for i in range(900)) + "\n"
    answers = pa.RecordBatch.from_pylist([{"chunk_id": i, "request_id": i, "ds": D1, "body": body} for i in range(6)])
    sizes = [batch.num_rows for batch in feed_csv._tokenize(iter([answers]))]
    assert sum(sizes) == 6 * 901 and max(sizes) <= 2000


def test_a_python_process_gets_few_answers_together(spark, scratch, monkeypatch):
    body = HEADER + "\n" + _line() + "\n"
    rows = [(i, D1, i, 1, "u", _at(1), 200, body) for i in range(500)]
    answers = spark.createDataFrame(rows, FEED_RESPONSE_SCHEMA).coalesce(1)
    tokenize, most = feed_csv._tokenize, feed_csv.ANSWERS_AT_ONCE

    def watched(batches):
        for batch in batches:
            if batch.num_rows > most:
                raise MemoryError(f"{batch.num_rows} answers at once")
            yield from tokenize(iter([batch]))

    monkeypatch.setattr(feed_csv, "_tokenize", watched)
    monkeypatch.setattr(feed_csv, "latest_answers", lambda responses, *days: responses.select("chunk_id", "request_id", "ds", "body"))
    assert {r.data_records for r in feed_csv.feed_fetch_status(answers).collect()} == {1}
    assert loads.scan_feed_days(spark, Lake(f"{scratch}/few-answers"), answers, [D1]).rows.count() == 500


def test_one_reader_goes_through_an_answer(monkeypatch):
    made, reader = [], feed_csv.csv.reader
    monkeypatch.setattr(feed_csv.csv, "reader", lambda lines: made.append(1) or reader(lines))
    assert len(feed_csv._split_records("\n".join([HEADER, *[_line(id=f"aa{i}") for i in range(900)]]))) == 901
    assert len(made) == 1


def test_landed_records_are_checked_once(spark, scratch, answers, scan, capsys):
    landed = loads.scan_feed_days(spark, Lake(f"{scratch}/checked-once"), answers, [D1, D2])
    assert sorted(r.id for r in landed.rows.collect()) == sorted(r.id for r in scan.rows.collect())
    for part in (landed.rows, landed.rejected_records):
        part.explain()
        assert "RLIKE" not in capsys.readouterr().out
    scan.rows.explain()
    assert "RLIKE" in capsys.readouterr().out
