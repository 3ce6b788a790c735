"""Revision histories grown day by day, and b values over sliding windows, against plain loops over made-up events."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tremorlake.operators import history, magnitudes
from tremorlake.schemas import RAW_NAMES, RAW_SCHEMA
from tremorlake.session import new_run_root

FIRST = dt.date(2025, 10, 1)


def _raw(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in RAW_NAMES) for r in rows], RAW_SCHEMA)


def _revisions(n=400):
    pick = random.Random(8)
    rows = [
        {"ds": FIRST + dt.timedelta(days=pick.randint(0, 6)), "id": pick.choice([None, *"abcdefghijklmnop"]), "mag": pick.choice([None, 1.0, 2.0]),
         "status": pick.choice(["automatic", "reviewed", None]), "updated": f"2025-10-{pick.randint(1, 9):02d}T00:00:00Z"}
        for _ in range(n)
    ]
    return rows + rows[:20]


def test_days_added_one_by_one_give_the_same_history_as_all_at_once(spark):
    rows = _revisions()
    raw, days = _raw(spark, rows), sorted({r["ds"] for r in rows})
    whole, grown = new_run_root(spark, "test-history"), new_run_root(spark, "test-history")
    history.add_load_days(spark, raw, whole, days)
    for day in days:
        history.add_load_days(spark, raw, grown, [day])
    history.add_load_days(spark, raw, grown, [days[-1]])  # the last day again
    got = sorted(map(tuple, history.versions(spark, raw, whole).collect()))
    assert got == sorted(map(tuple, history.versions(spark, raw, grown).collect()))
    lowest = lambda v: (v is not None, v or 0 if not isinstance(v, str) else v)
    want = []
    for event in sorted({r["id"] for r in rows} - {None}):
        states = []
        for day in sorted({r["ds"] for r in rows if r["id"] == event}):
            best = max((r for r in rows if r["id"] == event and r["ds"] <= day), key=lambda r: (r["updated"], r["ds"], lowest(r["mag"]), (r["status"] is not None, r["status"] or "")))
            if not states or states[-1][1:] != (best["mag"], best["status"]):
                states.append((day, best["mag"], best["status"]))
        ends = [s[0] for s in states[1:]] + [None]
        want += [(event, k, s[0], end, s[1], None, s[2]) for k, (s, end) in enumerate(zip(states, ends), 1)]
    assert got == want
    day = days[3]
    assert {r.id for r in history.as_of(history.versions(spark, raw, whole), day).collect()} == {r["id"] for r in rows if r["ds"] <= day} - {None}
    with pytest.raises(ValueError, match="already holds"):
        history.add_load_days(spark, raw, grown, [days[0]])


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_b_values_of_sliding_windows_match_a_plain_loop(spark, block_rows):
    pick, n = random.Random(3), 7
    rows = []
    for i in range(300):  # one region has most events
        at = dt.datetime(2025, 10, 1) + dt.timedelta(minutes=pick.randint(0, 150))
        place = pick.choice(["5 km N of Alder, Testland", "9 km S of Birch, Testland", "Testland", "TESTLAND", "Farland", None])
        rows.append({"ds": FIRST, "id": f"e{i:03d}", "time": at.isoformat() + "Z", "mag": round(pick.gauss(2, 0.3), 2), "place": place, "updated": "2025-10-02T00:00:00Z"})
    rows += [{"ds": FIRST, "id": "x", "time": "not-a-time", "mag": 2.0}, {"ds": FIRST, "id": None, "mag": 2.0}]
    got = magnitudes.b_value_series(magnitudes.located_in_regions(_raw(spark, rows)), n, block_rows).collect()
    want = {}
    for region in ("testland", "farland", None):
        own = [r for r in rows[:300] if (r["place"] and r["place"].rsplit(", ", 1)[-1].lower()) == region]
        bins = [math.floor(round(r["mag"] * 100) / 10) for r in own]
        mc = min(set(bins), key=lambda b: (-bins.count(b), b))
        above = sorted((r["time"], r["id"], r["mag"]) for r, b in zip(own, bins) if b >= mc)
        for k in range(len(above) - n + 1):
            mags = [m for *_, m in above[k : k + n]]
            b = math.log10(math.e) / (statistics.mean(mags) - (mc / 10 - 0.05))
            error = 2.3 * b * b * math.sqrt(statistics.variance(mags) / n)
            want[region, k + 1] = (above[k][0], above[k + n - 1][0], mc, b, error)
    assert len(got) == len(want) > 100
    for r in got:
        start, end, mc, b, error = want[r.region_key, r.window_no]
        assert (r.start_ts.isoformat() + "Z", r.end_ts.isoformat() + "Z", int(r.mc * 10)) == (start, end, mc)
        assert r.b_value == pytest.approx(b, rel=1e-9) and r.b_error == pytest.approx(error, rel=1e-6, abs=1e-9)
