"""Matches between networks, the unified catalogue, magnitude types and aftershock decay on reports made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
import time

import numpy as np
import pytest
from tremorlake.operators import aftershocks, magnitudes, matching
from tremorlake.schemas import NETWORK_REPORT_SCHEMA

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SPOTS = [(0.0, 179.99), (0.0, -179.99), (89.95, 10.0), (35.0, 139.0), (-90.0, 0.0), (4.99, 5.0)]


def _reports(n, seed, spread_s, nets="abcd", spots=SPOTS):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        lat, lon = pick.choice(spots)
        lat = max(-90.0, min(90.0, lat + pick.choice([0.0, pick.uniform(-0.2, 0.2)])))
        lon = (lon + pick.choice([0.0, pick.uniform(-0.2, 0.2)]) + 180) % 360 - 180
        at = T0 + dt.timedelta(seconds=pick.choice([0.0, round(pick.uniform(0, spread_s), 1)]))
        mag = pick.choice([None, round(pick.uniform(1, 7), 1)])
        place = (None, lon) if i % 41 == 0 else (lat, lon)
        rows.append((i * 7 % n, pick.choice(nets), at, *place, pick.choice([None, 10.0, 33.3]), pick.choice([None, 1.0, 2.5]), mag, "ml", None))
    return rows


def test_a_crowd_at_one_spot_is_searched_and_not_paired():
    """60,000 reports of two networks within a minute, 900 million pairs, take seconds."""
    pick, n = np.random.default_rng(5), 30_000
    there = {"us": np.sort(pick.integers(0, 60_000_000, n)), "latitude": pick.uniform(0, 0.05, n), "longitude": pick.uniform(0, 0.05, n), "report_id": np.arange(n)}
    us = np.sort(pick.integers(0, 60_000_000, n))
    began = time.perf_counter()
    found = matching.nearest(us, pick.uniform(0, 0.05, n), pick.uniform(0, 0.05, n), there, 60_000_000, 20.0)
    assert time.perf_counter() - began < 10
    some = pick.integers(0, n, 300)
    assert (np.abs(there["us"][found[some]] - us[some]) == np.abs(there["us"][None, :] - us[some, None]).min(axis=1)).all()


def test_every_report_is_in_one_event_of_the_unified_catalogue(spark):
    rows = _reports(250, 9, 300)
    reports = spark.createDataFrame(rows, NETWORK_REPORT_SCHEMA)
    matches = matching.network_matches(reports)
    got = {r.event_id: r for r in matching.unified_catalogue(reports, matches).collect()}
    group = {r[0]: r[0] for r in rows}
    links = [(m.report_a, m.report_b) for m in matches.collect()]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert got.keys() == set(group.values()) and sum(r.n_reports for r in got.values()) == len(rows)
    for event, r in got.items():
        own = [x for x in rows if group[x[0]] == event]
        best = min(own, key=lambda x: (x[6] is None, x[6] or 0, x[0]))
        assert (r.n_reports, r.n_nets, r.preferred_id, r.latitude, r.mag) == (len(own), len({x[1] for x in own}), best[0], best[3], best[7])


def test_no_reports_give_no_results(spark):
    none = spark.createDataFrame([], NETWORK_REPORT_SCHEMA)
    assert matching.network_matches(none).count() == magnitudes.type_offsets(none).count() == aftershocks.omori_decay(none).count() == 0


def test_magnitude_offsets_do_not_depend_on_the_order_of_entries(spark):
    lists = [[("ML", 3.0), ("mb ", 3.5), ("ml ", 3.2), None, ("", 1.0), (None, 2.0), ("mw", None)], [("mb", 4.0), ("ml", 4.0)], [("md", 1.0)], [], None]
    rows = [(i, "a", T0, None, None, None, None, 9.9, "xx", m) for i, m in enumerate(lists)]
    turned = [(*r[:9], r[9] and r[9][::-1]) for r in rows]
    for given in (rows, turned):
        (r,) = magnitudes.type_offsets(spark.createDataFrame(given, NETWORK_REPORT_SCHEMA)).collect()
        assert (r.net, r.type_a, r.type_b, r.n_events) == ("a", "mb", "ml", 2)
        assert r.mag_offset == pytest.approx((-0.4 + 0.0) / 2) and r.offset_error == pytest.approx(0.4 / math.sqrt(2) / math.sqrt(2))


def _likelihood(t, c, p, days):
    """The greatest log-likelihood over k, by summing over all aftershocks."""
    area = math.log((days + c) / c) if p == 1 else ((days + c) ** (1 - p) - c ** (1 - p)) / (1 - p)
    return len(t) * math.log(len(t) / area) - p * np.log(t + c).sum() - len(t)


@pytest.mark.parametrize("n, c, p", [(20, 0.05, 1.1), (400, 0.3, 0.8), (5000, 0.02, 1.4), (300, 0.0001, 0.3)])
def test_no_grid_point_is_likelier_than_the_fitted_decay(n, c, p):
    days, pick = 30.0, np.random.default_rng(n)
    u = pick.random(n)
    t = ((c ** (1 - p) + u * ((days + c) ** (1 - p) - c ** (1 - p))) ** (1 / (1 - p))) - c
    sums = np.array([np.log(t + x).sum() for x in np.exp(aftershocks._nodes())])
    k, fit_c, fit_p, found = aftershocks.fit_decay(n, sums, days)
    assert k > 0 and 0.001 <= fit_c * (1 + 1e-12) and fit_c <= 1 + 1e-12 and 0.5 <= fit_p <= 2
    assert found == pytest.approx(_likelihood(t, fit_c, fit_p, days), abs=1e-6)
    finest = max(_likelihood(t, x, y, days) for x in np.geomspace(0.001, 1, 120) for y in np.linspace(0.5, 2, 151))
    assert found >= finest - 1e-6


def test_mainshocks_and_their_aftershocks(spark):
    def report(i, hours, mag, lat=10.0, net="a"):
        return (i, net, T0 + dt.timedelta(hours=hours), lat, 20.0, None, None, mag, None, None)

    rows = [report(1, 0, 6.5), report(2, 5, 6.5), report(3, 6, None), report(4, 7, 2.0, net="b"), report(5, 8, 7.0, lat=40.0), report(6, 24 * 31, 6.1, lat=40.1), report(7, -1, 3.0)]
    rows += [report(100 + i, 9 + i, 1.0, lat=40.0) for i in range(25)]
    got = {r.report_id: r for r in aftershocks.omori_decay(spark.createDataFrame(rows, NETWORK_REPORT_SCHEMA)).collect()}
    assert {i: r.n_aftershocks for i, r in got.items()} == {1: 2, 5: 25, 6: 0}
    assert got[1].k is None and got[1].log_likelihood is None and got[5].log_likelihood is not None
