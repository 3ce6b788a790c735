"""The live feed source: one partition per day, failed tries recorded, rows as the CSV reader makes them.

The answers are files written by the test (made-up feed lines); a day
without a file stands for a failing request.
"""

from __future__ import annotations

import datetime as dt
import os

from tremorlake.schemas import FEED_NAMES
from tremorlake.sources import feed_http


def _body(ids: list[str]) -> str:
    lines = [",".join(FEED_NAMES)]
    for i in ids:
        vals = {n: "" for n in FEED_NAMES} | {"id": i, "mag": "3.1", "time": "2025-10-01T00:00:00.000Z"}
        lines.append(",".join(vals[n] for n in FEED_NAMES))
    return "\n".join(lines) + "\n"


def test_fetch_window_from_files(spark, scratch):
    folder = os.path.join(scratch, "feed-files")
    os.makedirs(folder, exist_ok=True)
    for day, ids in (("2025-10-01", ["a1", "a2"]), ("2025-10-02", ["b1"])):
        with open(os.path.join(folder, f"{day}.csv"), "w") as f:
            f.write(_body(ids))
    template = "file://" + folder + "/{start}.csv"
    first, last = dt.date(2025, 10, 1), dt.date(2025, 10, 3)
    answers = feed_http.fetch_answers(spark, template, first, last, tries=2, backoff=0)
    assert answers.rdd.getNumPartitions() == 3
    tries = sorted((r.ds, r.attempt, r.status_code == 200) for r in answers.collect())
    assert tries == [(first, 1, True), (dt.date(2025, 10, 2), 1, True), (last, 1, False), (last, 2, False)]
    scan = feed_http.fetch_window(spark, template, first, last, tries=1, backoff=0)
    assert sorted((r.ds, r.id) for r in scan.rows.collect()) == [
        (first, "a1"), (first, "a2"), (dt.date(2025, 10, 2), "b1")
    ]


def test_an_address_that_never_answers_is_listed_and_stops_no_other(spark):
    days = [dt.date(2025, 10, 1), dt.date(2025, 10, 2)]
    # What each address answers, request by request; the last one breaks the protocol.
    answers = {1: [(503, "busy"), (200, _body(["a1", "a1"]))], 2: [(500, None)] * 9, 3: [(200, _body(["b1"]))], 4: [None]}
    rows = [(days[i // 3], i, f"feed/{i}") for i in answers]

    def ask(address, k):
        status, body = answers[address["chunk_id"]][k - 1]
        return status, body

    got = feed_http.fetch_feed(spark.createDataFrame(rows, "ds date, chunk_id long, url string"), ask=ask, tries=3, backoff=0)
    assert sorted((r.ds, r.chunk_id, r.try_number, r.id) for r in got.rows.collect()) == [(days[0], 1, 2, "a1")] * 2 + [(days[1], 3, 1, "b1")]
    assert sorted((r.chunk_id, r.try_number, r.status) for r in got.failed_tries.collect()) == [
        (1, 1, 503), (2, 1, 500), (2, 2, 500), (2, 3, 500), (4, 1, 599), (4, 2, 599), (4, 3, 599)
    ]
    assert sorted(r.url for r in got.unanswered.collect()) == ["feed/2", "feed/4"]


def test_day_addresses_name_the_day_and_the_next(spark):
    got = feed_http.day_addresses(spark, "http://feed/?from={start}&to={end}", "2025-12-31", "2026-01-01").collect()
    assert [r.url for r in got] == ["http://feed/?from=2025-12-31&to=2026-01-01", "http://feed/?from=2026-01-01&to=2026-01-02"]
