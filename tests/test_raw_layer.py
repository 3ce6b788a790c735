"""Re-landing raw days: the raw layer is the untouched days plus each day's fresh scan, and reruns change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tremorlake.operators.tables import Lake, read_raw
from tremorlake.plans import loads
from tremorlake.schemas import RAW_NAMES
from tremorlake.session import new_run_root
from tremorlake.sources import feed_csv, snapshots


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replace_days_round_trip(spark, data_root):
    d = f"{data_root}/sf0.001"
    responses = snapshots.read_snapshot(spark, d, "feed_responses")
    raw = snapshots.raw_feed(spark, d)
    answered = loads.answered_days(responses)
    landed = sorted(r[0] for r in raw.select("ds").distinct().collect())
    unanswered = [x for x in landed if x not in set(answered)]
    days = sorted({answered[0], answered[len(answered) // 2], *unanswered[:1]})

    lake = Lake(new_run_root(spark, "raw_round_trip"))
    loads.seed_raw(spark, lake, raw)
    loads.land_raw_days(spark, lake, responses, days)
    first = read_raw(spark, lake).select(*RAW_NAMES).cache()

    fresh = None
    for day in days:
        part = feed_csv.feed_window_scan(responses, day, day).rows.select(*RAW_NAMES)
        fresh = part if fresh is None else fresh.unionByName(part)
    want = raw.where(~F.col("ds").isin(days)).select(*RAW_NAMES).unionByName(fresh)
    assert _same(first, want)
    for day in unanswered[:1]:
        assert first.where(F.col("ds") == day).count() == 0

    # A rerun of the same days leaves the same layer.
    loads.land_raw_days(spark, lake, responses, days)
    assert _same(read_raw(spark, lake).select(*RAW_NAMES), first)
