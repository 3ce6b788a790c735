"""Raw-layer views of events: times, places, revisions, repeats and lateness.

The raw layer keeps every fetched line, so one event id can appear on
several load days (revisions), twice on one boundary (midnight doubles) or
as an exact repeat. These operators take raw rows (``ds`` plus the 22 feed
columns) and return DataFrames.

Choosing one row per id is an aggregation of an ordering ``struct`` with
``max`` or ``min``: associative, map-side combined, and the same whatever
order or batches the rows come in, which is what lets the streaming merge
reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.place import place_parts
from tremorlake.functions.ranks import kth_smallest, lower_median_rank
from tremorlake.functions.times import parse_event_time, utc_date
from tremorlake.operators.normalize import event_times
from tremorlake.schemas import FEED_NAMES, RAW_NAMES

CURRENT_COLUMNS = [
    "id", "ds", "time_ts", "net", "latitude", "longitude", "mag", "depth", "type", "status",
    "updated_ts", "n_rows",
]


def with_times(raw: DataFrame) -> DataFrame:
    """Raw rows with ``time_ts``, ``time_date``, ``updated_ts`` added."""
    t = parse_event_time(F.col("time"))
    return raw.withColumns(
        {"time_ts": t, "time_date": utc_date(t), "updated_ts": parse_event_time(F.col("updated"))}
    )


def parse_event_times(raw: DataFrame) -> DataFrame:
    return event_times(raw)


def current_choice(df: DataFrame, extra: tuple[str, ...] = ()) -> Column:
    """The ordering struct whose ``max`` is an id's latest revision.

    Latest updated_ts, then ds, mag, depth and status, NULL lowest in each
    (Spark orders a NULL struct field first); the remaining fields carry the
    chosen row's values. ``extra`` feed columns ride along at the end, so they
    only break ties the other fields leave.
    """
    return F.struct(
        "updated_ts", "ds", "mag", "depth", "status", "time_ts", "net", "latitude", "longitude", "type", *extra
    )


def current_partials(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per non-NULL id: the best revision struct ``best`` and row count ``n_rows``."""
    r = with_times(raw).where(F.col("id").isNotNull())
    return r.groupBy("id").agg(
        F.max(current_choice(r, extra)).alias("best"), F.count(F.lit(1)).alias("n_rows")
    )


def merge_current_partials(partials: DataFrame) -> DataFrame:
    """Combine partial (id, best, n_rows) rows, e.g. an existing table and a new batch."""
    return partials.groupBy("id").agg(F.max("best").alias("best"), F.sum("n_rows").alias("n_rows"))


def expand_current(partials: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    b = "best."
    return partials.select(
        "id",
        F.col(b + "ds").alias("ds"),
        F.col(b + "time_ts").alias("time_ts"),
        F.col(b + "net").alias("net"),
        F.col(b + "latitude").alias("latitude"),
        F.col(b + "longitude").alias("longitude"),
        F.col(b + "mag").alias("mag"),
        F.col(b + "depth").alias("depth"),
        F.col(b + "type").alias("type"),
        F.col(b + "status").alias("status"),
        F.col(b + "updated_ts").alias("updated_ts"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        *[F.col(b + c).alias(c) for c in extra],
    )


def current_events(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL id: its latest revision and how many raw rows it has.

    ``extra`` names further feed columns to carry from the chosen row.
    """
    return expand_current(current_partials(raw, extra), extra)


def null_id_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be keyed, set aside by the merge."""
    return raw.where(F.col("id").isNull())


def revision_magnitude_shift(raw: DataFrame) -> DataFrame:
    """First landed against latest version, for ids seen on two or more load days."""
    r = with_times(raw).where(F.col("id").isNotNull())
    first = F.struct(
        F.col("ds"),
        F.col("updated_ts").isNull().alias("u_null"),
        F.col("updated_ts"),
        F.col("mag"),
        F.col("depth").isNull().alias("d_null"),
        F.col("depth"),
        F.col("status"),
    )
    g = r.groupBy("id").agg(
        F.min(first).alias("first"),
        F.max(current_choice(r)).alias("last"),
        F.countDistinct("ds").alias("n_ds"),
    )
    return g.where(F.col("n_ds") >= 2).select(
        "id",
        F.col("first.ds").alias("first_ds"),
        F.col("last.ds").alias("last_ds"),
        F.col("first.mag").alias("mag_first"),
        F.col("last.mag").alias("mag_last"),
        (F.col("last.mag") - F.col("first.mag")).alias("mag_delta"),
        F.col("first.status").alias("status_first"),
        F.col("last.status").alias("status_last"),
    )


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Ids on two or more raw rows, with load-day span, versions and midnight doubles.

    Three aggregations keyed by id (rows, versions, same time text on
    different days) joined on id; NULL ids never take part, so no key is hot.
    """
    keyed = raw.where(F.col("id").isNotNull())
    per_id = keyed.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("ds").alias("n_load_days"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    ).where(F.col("n_rows") >= 2)
    versions = keyed.select(*FEED_NAMES).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_versions"))
    midnight = (
        keyed.where(F.col("time").isNotNull())
        .groupBy("id", "time")
        .agg(F.countDistinct("ds").alias("k"))
        .where(F.col("k") >= 2)
        .select("id")
        .distinct()
        .withColumn("midnight_double", F.lit(True))
    )
    return (
        per_id.join(versions, "id", "left")
        .join(midnight, "id", "left")
        .select(
            "id",
            "n_rows",
            "n_load_days",
            "first_ds",
            "last_ds",
            "n_versions",
            F.coalesce("midnight_double", F.lit(False)).alias("midnight_double"),
        )
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    r = with_times(raw).where(F.col("time_date").isNotNull())
    return r.groupBy(F.datediff("ds", "time_date").cast("int").alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.countDistinct("net").alias("n_nets"),
    )


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Per load day: rows, missing ids, unusable times, late and early rows, repeats, distinct ids."""
    r = with_times(raw)
    per_day = r.groupBy("ds").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("time_ts").isNull()).alias("bad_times"),
        F.count_if(F.col("time_date") < F.col("ds")).alias("late_rows"),
        F.count_if(F.col("time_date") > F.col("ds")).alias("early_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count_if(F.col("mag").isNull()).alias("null_mags"),
        F.count_if(F.col("depth").isNull()).alias("null_depths"),
    )
    repeats = (
        raw.groupBy(*RAW_NAMES)
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("ds")
        .agg(F.sum(F.col("c") - 1).alias("exact_repeats"))
    )
    return per_day.join(repeats, "ds", "left").select(
        "ds",
        "n_rows",
        "null_ids",
        "bad_times",
        "late_rows",
        "early_rows",
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        "distinct_ids",
        "null_mags",
        "null_depths",
    )


def hourly_activity_profile(raw: DataFrame) -> DataFrame:
    r = with_times(raw).where(F.col("time_ts").isNotNull())
    per = r.groupBy("type", F.hour("time_ts").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n_rows"))
    return per.withColumn("share_of_type", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("type")))


def review_latency_stats(raw: DataFrame) -> DataFrame:
    """Hours from origin to last update per (net, status), with an exact lower median."""
    r = with_times(raw).where(F.col("time_ts").isNotNull() & F.col("updated_ts").isNotNull())
    lat = r.select(
        "net",
        "status",
        ((F.unix_micros("updated_ts") - F.unix_micros("time_ts")) / F.lit(3.6e9)).alias("latency_h"),
    )
    g = lat.groupBy("net", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("latency_h").alias("mean_h"),
        F.min("latency_h").alias("min_h"),
        F.max("latency_h").alias("max_h"),
    )
    med = kth_smallest(lat, ["net", "status"], "latency_h", lower_median_rank, "median_h")
    on = g["net"].eqNullSafe(med["net"]) & g["status"].eqNullSafe(med["status"])
    return g.join(med, on, "left").select(
        g["net"], g["status"], "n_rows", "mean_h", "min_h", "max_h", "median_h"
    )


def place_parse(raw: DataFrame) -> DataFrame:
    r = raw.where(F.col("place").isNotNull())
    parts = place_parts(F.col("place"))
    return r.select(
        "ds",
        "id",
        "place",
        parts["distance_km"].alias("distance_km"),
        parts["direction"].alias("direction"),
        parts["locality"].alias("locality"),
        parts["region"].alias("region"),
        parts["region_key"].alias("region_key"),
    )


def quarantine_reason(raw: DataFrame) -> Column:
    t = parse_event_time(F.col("time"))
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_pos = lat.isNull() | (lat < -90) | (lat > 90) | lon.isNull() | (lon < -180) | (lon > 180)
    return (
        F.when(t.isNull(), "missing_time")
        .when(F.col("id").isNull(), "missing_id")
        .when(bad_pos, "bad_position")
    )


def classify_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first loading rule each breaks, NULL when loadable."""
    return raw.withColumn("reason", quarantine_reason(raw))


def approx_distinct_events_daily(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per load day, with the exact row count."""
    return raw.groupBy("ds").agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids"), F.count(F.lit(1)).alias("n_rows")
    )


def inter_event_time_stats(raw: DataFrame) -> DataFrame:
    """Waiting times between consecutive distinct events of each network.

    Neighbours are found inside (net, hour) buckets by a window, and across
    bucket edges from per-bucket first and last times, so no network's
    events are ever sorted in one task. The mean gap telescopes to
    (last - first) / (n - 1).
    """
    ev = current_events(raw).where(F.col("time_ts").isNotNull() & F.col("net").isNotNull())
    ev = ev.select("net", (F.unix_micros("time_ts") / F.lit(1e6)).alias("t"))
    ev = ev.withColumn("bucket", F.floor(F.col("t") / F.lit(3600.0)))
    w = Window.partitionBy("net", "bucket").orderBy("t")
    inner = ev.withColumn("gap", F.col("t") - F.lag("t").over(w)).where(F.col("gap").isNotNull())
    inner_g = inner.groupBy("net").agg(F.min("gap").alias("mn"), F.max("gap").alias("mx"))
    buckets = ev.groupBy("net", "bucket").agg(F.min("t").alias("t0"), F.max("t").alias("t1"), F.count(F.lit(1)).alias("c"))
    wb = Window.partitionBy("net").orderBy("bucket")
    edges = buckets.withColumn("gap", F.col("t0") - F.lag("t1").over(wb)).where(F.col("gap").isNotNull())
    edge_g = edges.groupBy("net").agg(F.min("gap").alias("emn"), F.max("gap").alias("emx"))
    tot = buckets.groupBy("net").agg(F.sum("c").alias("n_events"), F.min("t0").alias("first"), F.max("t1").alias("last"))
    j = tot.join(inner_g, "net", "left").join(edge_g, "net", "left")
    n_gaps = F.col("n_events") - 1
    return j.select(
        "net",
        F.col("n_events").cast("bigint").alias("n_events"),
        n_gaps.cast("bigint").alias("n_gaps"),
        F.when(n_gaps > 0, (F.col("last") - F.col("first")) / n_gaps).alias("mean_gap_s"),
        F.least("mn", "emn").alias("min_gap_s"),
        F.greatest("mx", "emx").alias("max_gap_s"),
    )
