"""The two daily marts as DataFrame transforms over the fact table.

A daily run for day ``ds`` writes the summary row of ``ds - 1`` (event and
strong-event counts) and the depth row of ``ds`` (mean depth of events of
magnitude 4.0 or more). A range of run days is one range scan of the facts
and one ``groupBy`` on the event date: partial aggregates are combined on
the map side, so only one small row per date and input partition is
shuffled, however skewed the days are.

Rules kept on purpose:

- the total counts rows with an id, the strong count every row at or above
  the threshold, so strong can exceed total;
- the summary row exists for every run day, zero-filled on a quiet day,
  while the depth row exists only for a date that has facts;
- a date with facts but none at 4.0 or more gets a NULL mean; the
  threshold lives inside the aggregate, never in the ``where``;
- rows with a NULL event date reach neither mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STRONG_MAG = 5.0
DEPTH_MIN_MAG = 4.0
# The daily jobs are scheduled at 06:00 Moscow time (03:00 UTC) on the day after the run day.
SCHEDULE_UTC = dt.time(3, 0)


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def check_range(first, last) -> tuple[dt.date, dt.date]:
    """Both ends as dates; a range whose first day is after its last is an error."""
    a, b = as_date(first), as_date(last)
    if a > b:
        raise ValueError(f"first run day {a} is after last run day {b}")
    return a, b


def scheduled_stamp(last_run_day) -> dt.datetime:
    """A run's scheduled start, on the day after its run day: a clock value that is the same for every try."""
    return dt.datetime.combine(as_date(last_run_day) + dt.timedelta(days=1), SCHEDULE_UTC)


def stamp_column(now) -> Column:
    """The audit stamp: ``now``, or the time of the write if it is None."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def calendar(spark: SparkSession, first, last, name: str) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive, in column ``name``."""
    a, b = check_range(first, last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(a), F.lit(b))).alias(name)
    )


def summary_counts(facts: DataFrame, first_date, last_date, strong_mag: float = STRONG_MAG) -> DataFrame:
    """Per event date in the range that has facts: the total and strong counts."""
    a, b = check_range(first_date, last_date)
    return (
        facts.where(F.col("time").between(F.lit(a), F.lit(b)))
        .groupBy(F.col("time").alias("calculation_date"))
        .agg(
            F.count("id").alias("total_events_24h"),
            F.count_if(F.col("mag") >= F.lit(strong_mag)).alias("strong_events_24h_ge_5_0"),
        )
    )


def summary_rows(
    spark: SparkSession,
    facts: DataFrame,
    first_run_day,
    last_run_day,
    now=None,
    strong_mag: float = STRONG_MAG,
) -> DataFrame:
    """Summary rows for every run day of the range: date ``ds - 1``, zero-filled counts, stamp.

    The calendar holds one row per run day, so the join's small side is
    bounded by the range length, not by the data.
    """
    a, b = check_range(first_run_day, last_run_day)
    one = dt.timedelta(days=1)
    days = calendar(spark, a - one, b - one, "calculation_date")
    counts = summary_counts(facts, a - one, b - one, strong_mag)
    return (
        F.broadcast(days)
        .join(counts, "calculation_date", "left")
        .select(
            "calculation_date",
            F.coalesce("total_events_24h", F.lit(0)).cast("bigint").alias("total_events_24h"),
            F.coalesce("strong_events_24h_ge_5_0", F.lit(0))
            .cast("bigint")
            .alias("strong_events_24h_ge_5_0"),
            stamp_column(now).alias("created_at"),
        )
    )


def depth_rows(facts: DataFrame, first_day, last_day, min_mag: float = DEPTH_MIN_MAG) -> DataFrame:
    """Depth rows for the dates of the range that have facts; NULL mean when none qualifies."""
    a, b = check_range(first_day, last_day)
    return (
        facts.where(F.col("time").between(F.lit(a), F.lit(b)))
        .groupBy(F.col("time").alias("activity_date"))
        .agg(
            F.avg(F.when(F.col("mag") >= F.lit(min_mag), F.col("depth"))).alias("avg_depth_km")
        )
    )


def merge_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Old rows whose key the new rows do not carry, plus all new rows (the new row wins)."""
    return old.join(new.select(key), key, "left_anti").unionByName(new)


def summary_rows_on(
    spark: SparkSession, facts: DataFrame, run_days, now=None, strong_mag: float = STRONG_MAG
) -> DataFrame:
    """Summary rows for an explicit set of run days (e.g. only committed ones), zero-filled."""
    days = sorted({as_date(d) for d in run_days})
    if not days:
        return spark.createDataFrame([], "calculation_date date, total_events_24h bigint, "
                                     "strong_events_24h_ge_5_0 bigint, created_at timestamp_ntz")
    one = dt.timedelta(days=1)
    dates = [d - one for d in days]
    cal = spark.createDataFrame([(d,) for d in dates], "calculation_date date")
    counts = (
        facts.where(F.col("time").isin(dates))
        .groupBy(F.col("time").alias("calculation_date"))
        .agg(
            F.count("id").alias("total_events_24h"),
            F.count_if(F.col("mag") >= F.lit(strong_mag)).alias("strong_events_24h_ge_5_0"),
        )
    )
    return F.broadcast(cal).join(counts, "calculation_date", "left").select(
        "calculation_date",
        F.coalesce("total_events_24h", F.lit(0)).cast("bigint").alias("total_events_24h"),
        F.coalesce("strong_events_24h_ge_5_0", F.lit(0)).cast("bigint").alias("strong_events_24h_ge_5_0"),
        stamp_column(now).alias("created_at"),
    )


def depth_rows_on(facts: DataFrame, dates, min_mag: float = DEPTH_MIN_MAG) -> DataFrame:
    """Depth rows for those of ``dates`` that have facts."""
    dates = sorted({as_date(d) for d in dates})
    return (
        facts.where(F.col("time").isin(dates))
        .groupBy(F.col("time").alias("activity_date"))
        .agg(F.avg(F.when(F.col("mag") >= F.lit(min_mag), F.col("depth"))).alias("avg_depth_km"))
    )


def marts_by_date(summary: DataFrame, depth: DataFrame) -> DataFrame:
    """Both marts side by side, one row per date present in either."""
    s = summary.withColumnRenamed("calculation_date", "date")
    d = depth.select(F.col("activity_date").alias("date"), "avg_depth_km", F.lit(True).alias("has_depth"))
    return s.join(d, "date", "full").select(
        "date",
        "total_events_24h",
        "strong_events_24h_ge_5_0",
        "created_at",
        "avg_depth_km",
        F.coalesce("has_depth", F.lit(False)).alias("has_depth"),
    )
