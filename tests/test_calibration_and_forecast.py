"""A common magnitude scale and the seismicity forecast, on events made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from tremorlake.operators import calibration, forecast

REPORTS = "event_id long, net string, magnitudes array<struct<mag_type: string, mag: double>>"


def _made_up_reports():
    pick, rows = random.Random(4), []
    for event in range(120):
        nets = ("a", "b", "c") if event % 3 else ("x", "y")
        for net in pick.sample(nets, pick.randint(1, len(nets))):
            for _ in range(pick.randint(1, 2)):
                rows.append((event, net, [(pick.choice(["ML", "ml ", "mb"]), round(pick.uniform(2, 6), 1)) for _ in range(pick.randint(0, 3))]))
    return rows + [(500, "alone", [("md", 3.0), None, (None, 4.0), (" ", 4.0), ("mw", None), ("mw", math.nan)]), (501, "a", None)]


def _by_least_squares(rows):
    """Corrections from one equation for each value, with a row for each group's sum."""
    lists = {}
    for event, net, magnitudes in rows:
        for m in magnitudes or []:
            if m and m[0] and m[0].strip() and m[1] is not None and not math.isnan(m[1]):
                lists.setdefault(event, {}).setdefault((net, m[0].strip().lower()), []).append(m[1])
    events = [{s: sum(v) / len(v) for s, v in e.items()} for e in lists.values()]
    scales = sorted({s for e in events for s in e})
    group = {s: "/".join(s) for s in scales}
    for _ in scales:
        for e in events:
            group |= dict.fromkeys(e, min(group[s] for s in e))
    left, right = [], []
    for e in events:
        for s in e:
            left.append([(t == s) - (t in e) / len(e) for t in scales])
            right.append(sum(e.values()) / len(e) - e[s])
    for g in set(group.values()):
        left.append([float(group[s] == g) for s in scales])
        right.append(0.0)
    found = np.linalg.lstsq(np.array(left, float), np.array(right), rcond=None)[0]
    return {s: (sum(s in e for e in events), sum(s in e and len(e) > 1 for e in events), group[s], found[i]) for i, s in enumerate(scales)}


def test_corrections_are_the_least_squares_solution_in_any_order(spark):
    rows = _made_up_reports()
    want = _by_least_squares(rows)
    turned = [(e, n, m and m[::-1]) for e, n, m in rows[::-1]]
    for given in (rows, turned):
        values = calibration.scale_values(spark.createDataFrame(given, REPORTS))
        corrections = calibration.scale_corrections(values)
        got = {(r.net, r.mag_type): tuple(r[2:]) for r in corrections.collect()}
        assert got.keys() == want.keys() and len({g[2] for g in got.values()}) == 3
        for scale, row in got.items():
            assert row[:3] == want[scale][:3] and row[3] == pytest.approx(want[scale][3], abs=1e-8)


def test_networks_that_differ_by_a_constant_agree_once_corrected(spark):
    rows = [(e, net, [("ml", 2.0 + e / 10 + shift)]) for e in range(20) for net, shift in (("a", 0.0), ("b", 0.3), ("c", -0.6)) if (e + len(net)) % 5]
    values = calibration.scale_values(spark.createDataFrame(rows, REPORTS))
    corrections = calibration.scale_corrections(values)
    assert {r.net: round(r.correction, 9) for r in corrections.collect()} == {"a": -0.1, "b": -0.4, "c": 0.5}
    for r in calibration.common_magnitudes(values, corrections).collect():
        assert r.common_mag == pytest.approx(1.9 + r.event_id / 10) and r.n_values == 3


def test_no_values_give_no_corrections(spark):
    assert calibration.scale_corrections(calibration.scale_values(spark.createDataFrame([], REPORTS))).count() == 0


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
US0 = int(T0.timestamp()) * 1_000_000
DAY = 86_400_000_000
EVENTS = "origin_time timestamp, latitude double, longitude double"


def test_logarithms_of_factorials(spark):
    n = spark.range(0, 200)
    for r in n.select("id", forecast._log_factorial(n["id"]).alias("f")).collect():
        assert r.f == pytest.approx(math.lgamma(r.id + 1), abs=1e-9)


def test_without_past_events_nothing_is_expected(spark):
    cells = forecast.forecast(spark.createDataFrame([], EVENTS), 0, 0, 0)
    assert cells.where("expected_n = 0 and observed_n = 0").count() == 64_800
    assert forecast.likelihoods(cells).first().log_likelihood is None
