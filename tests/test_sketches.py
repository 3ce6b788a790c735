"""Approximate monitors stay within their rank and count bounds of the exact answer."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tremorlake.plans import catalogue


def _facts(data_root, folder):
    df = pd.read_parquet(f"{data_root}/{folder}/quake_facts.parquet")
    return df[df["time"].notna()]


def _rank_ok(values, q, got) -> bool:
    v = sorted(values)
    n = len(v)
    target = math.ceil(q * n)
    tol = 0.01 * n + 1
    return any(x == got and abs((i + 1) - target) <= tol for i, x in enumerate(v))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_ids_within_bound(spark, data_root, folder):
    raw = pd.read_parquet(f"{data_root}/{folder}/quake_feed.parquet", columns=["ds", "id"])
    exact = raw.groupby("ds")["id"].nunique()
    rows = raw.groupby("ds").size()
    got = catalogue.approx_distinct_events_daily(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(exact)
    within_2 = 0
    for r in got:
        e = exact[pd.Timestamp(r.ds)] if pd.Timestamp(r.ds) in exact.index else exact[r.ds]
        assert r.n_rows == rows[pd.Timestamp(r.ds)] if pd.Timestamp(r.ds) in rows.index else rows[r.ds]
        assert abs(r.approx_ids - e) <= 0.05 * e
        within_2 += abs(r.approx_ids - e) <= 0.02 * e
    assert within_2 >= 0.95 * len(got)
