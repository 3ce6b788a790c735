"""Catalogue statistics over the fact table.

Every function takes fact rows (``ds`` plus the 22 fact columns) and
returns a DataFrame. Facts count as stored, repeats included, the way the
marts count them; the event date is the fact's ``time`` and rows with a
NULL ``time`` are left out.

All grouping is ``groupBy`` with built-in aggregates, so partial results are
combined on the map side and a hot network or swarm day costs one small
partial row per input partition. Window functions only run over results
already aggregated to one row per day (or per group and day), whose size is
bounded by the calendar, never over raw fact rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import haversine_km
from tremorlake.functions.place import region_key

STRONG = 5.0
MODERATE = 4.0


def dated(facts: DataFrame) -> DataFrame:
    """Facts with an event date, with that date also as column ``date``."""
    return facts.where(F.col("time").isNotNull()).withColumn("date", F.col("time"))


def _ge(c: str, t: float) -> Column:
    return F.count_if(F.col(c) >= F.lit(t))


def daily_counts_by_network(facts: DataFrame) -> DataFrame:
    return (
        dated(facts)
        .groupBy("date", "net")
        .agg(
            F.count("id").alias("n_events"),
            _ge("mag", STRONG).alias("n_strong"),
            F.max("mag").alias("max_mag"),
            F.avg("depth").alias("mean_depth"),
        )
    )


def daily_counts_by_type(facts: DataFrame) -> DataFrame:
    return (
        dated(facts)
        .groupBy("date", "type")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("mag").alias("n_with_mag"),
            F.avg("mag").alias("mean_mag"),
        )
    )


def network_daily_share(facts: DataFrame) -> DataFrame:
    """Share and rank of each network per day; the window runs over (date, net) counts."""
    per = dated(facts).groupBy("date", "net").agg(F.count(F.lit(1)).alias("n_rows"))
    day = Window.partitionBy("date")
    order = day.orderBy(F.col("n_rows").desc(), F.col("net").asc_nulls_last())
    return per.select(
        "date",
        "net",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(day)).alias("share"),
        F.row_number().over(order).cast("int").alias("day_rank"),
    )


EXCEEDANCE_THRESHOLDS = (2, 3, 4, 5, 6, 7)


def magnitude_exceedance_daily(facts: DataFrame) -> DataFrame:
    return (
        dated(facts)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_all"),
            *[_ge("mag", float(t)).alias(f"n_ge_{t}") for t in EXCEEDANCE_THRESHOLDS],
        )
    )


def magnitude_bin(mag: Column) -> Column:
    """Largest multiple of 0.1 not above ``mag`` rounded to two decimals, as DECIMAL(4,1)."""
    two_places = mag.cast("decimal(10,2)")
    return (F.floor(two_places * F.lit(10)) / F.lit(10)).cast("decimal(4,1)")


def binned_magnitudes(facts: DataFrame) -> DataFrame:
    """Dated facts with a magnitude: net, mag and its 0.1 bin."""
    return dated(facts).where(F.col("mag").isNotNull()).select(
        "net", "mag", magnitude_bin(F.col("mag")).alias("bin")
    )


def frequency_magnitude_distribution(facts: DataFrame) -> DataFrame:
    """Counts per (net, bin), incremental and cumulative from the top bin down.

    The cumulative sum is a window over the (net, bin) counts, a few hundred
    rows per network at most.
    """
    per = binned_magnitudes(facts).groupBy("net", "bin").agg(F.count(F.lit(1)).alias("n_in_bin"))
    down = (
        Window.partitionBy("net")
        .orderBy(F.col("bin").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.select("net", "bin", "n_in_bin", F.sum("n_in_bin").over(down).alias("n_at_or_above"))


def magnitude_of_completeness(facts: DataFrame) -> DataFrame:
    """Maximum-curvature completeness magnitude per network."""
    fmd = frequency_magnitude_distribution(facts)
    best = fmd.groupBy("net").agg(
        F.max(F.struct(F.col("n_in_bin"), (-F.col("bin")).alias("neg_bin"), F.col("n_at_or_above"))).alias("b"),
        F.sum("n_in_bin").alias("n_total"),
    )
    return best.select(
        "net",
        (-F.col("b.neg_bin")).cast("decimal(4,1)").alias("mc"),
        F.col("b.n_in_bin").alias("n_at_mc"),
        F.col("b.n_at_or_above").alias("n_above"),
        "n_total",
    )


LOG10_E = math.log10(math.e)
B_VALUE_MIN_EVENTS = 50
# Aki's maximum-likelihood estimate corrects mc by half a bin width (0.1).
HALF_BIN = 0.05


def gutenberg_richter_b_value(facts: DataFrame) -> DataFrame:
    """Maximum-likelihood b value (Aki) with Shi and Bolt's error, per network above its mc.

    The completeness table has one row per network; it is joined back to
    the binned facts by network; Spark picks the join by its size.
    """
    mc = magnitude_of_completeness(facts).select(F.col("net").alias("mc_net"), "mc")
    binned = binned_magnitudes(facts)
    above = (
        binned.join(mc, binned["net"].eqNullSafe(mc["mc_net"]), "inner")
        .drop("mc_net")
        .where(F.col("bin") >= F.col("mc"))
    )
    g = above.groupBy("net", "mc").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mag").alias("m"),
        F.var_samp("mag").alias("v"),
    )
    denom = F.col("m") - (F.col("mc").cast("double") - F.lit(HALF_BIN))
    ok = (F.col("n") >= B_VALUE_MIN_EVENTS) & (denom > 0)
    b = F.lit(LOG10_E) / denom
    return g.select(
        "net",
        "mc",
        "n",
        F.when(ok, b).alias("b_value"),
        F.when(ok, F.log10(F.col("n").cast("double")) + b * F.col("mc").cast("double")).alias("a_value"),
        # sum((mag - m)^2) / (n (n - 1)) is the sample variance over n.
        F.when(ok, F.lit(2.3) * b * b * F.sqrt(F.col("v") / F.col("n"))).alias("b_error"),
    )


def depth_band(depth: Column) -> Column:
    return (
        F.when(depth.isNull(), "unknown")
        .when(depth < 0, "above_datum")
        .when(depth < 70, "shallow")
        .when(depth < 300, "intermediate")
        .otherwise("deep")
    )


def depth_band_distribution(facts: DataFrame) -> DataFrame:
    return (
        dated(facts)
        .groupBy("date", depth_band(F.col("depth")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_rows"), _ge("mag", MODERATE).alias("n_ge_4"))
    )


def seismic_energy_daily(facts: DataFrame) -> DataFrame:
    """Radiated energy per day from the Gutenberg-Richter energy relation log10 E = 1.5 M + 4.8."""
    e = F.pow(F.lit(10.0), F.lit(1.5) * F.col("mag") + F.lit(4.8))
    return (
        dated(facts)
        .where(F.col("mag").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(e).alias("energy_j"), F.max(e).alias("max_energy_j"))
        .withColumn("log10_energy", F.log10("energy_j"))
    )


def seismicity_rollup(facts: DataFrame) -> DataFrame:
    """All eight grouping sets of (month, net, type) in one ``cube`` with grouping ids."""
    base = dated(facts).withColumn("month", F.trunc("date", "month"))
    return base.cube("month", "net", "type").agg(
        F.grouping_id("month", "net", "type").cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_rows"),
        _ge("mag", STRONG).alias("n_strong"),
        F.avg("mag").alias("mean_mag"),
    ).select("month", "net", "type", "level", "n_rows", "n_strong", "mean_mag")


def location_uncertainty_by_network(facts: DataFrame) -> DataFrame:
    return (
        dated(facts)
        .groupBy("net")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("horizontal_error").alias("mean_horizontal_error"),
            F.avg("depth_error").alias("mean_depth_error"),
            F.avg("mag_error").alias("mean_mag_error"),
            F.avg("rms").alias("mean_rms"),
            F.try_divide(F.count_if(F.col("gap") > 180), F.count("gap")).alias("share_gap_over_180"),
        )
    )


def depth_magnitude_correlation(facts: DataFrame) -> DataFrame:
    """Pearson r per network from its moments; NULL under three pairs or with no variance."""
    both = F.col("depth").isNotNull() & F.col("mag").isNotNull()
    d = F.when(both, F.col("depth"))
    m = F.when(both, F.col("mag"))
    g = (
        dated(facts)
        .groupBy("net")
        .agg(
            F.count_if(both).alias("n"),
            F.corr(d, m).alias("r0"),
            F.var_pop(d).alias("vd"),
            F.var_pop(m).alias("vm"),
        )
    )
    return g.select(
        "net",
        "n",
        F.when((F.col("n") >= 3) & (F.col("vd") > 0) & (F.col("vm") > 0), F.col("r0")).alias("r"),
    )


def status_mix_daily(facts: DataFrame) -> DataFrame:
    s = F.col("status")
    g = (
        dated(facts)
        .groupBy("date")
        .agg(
            F.count_if(s == "reviewed").alias("n_reviewed"),
            F.count_if(s == "automatic").alias("n_automatic"),
            F.count(F.lit(1)).alias("n_all"),
        )
    )
    return g.select(
        "date",
        "n_reviewed",
        "n_automatic",
        (F.col("n_all") - F.col("n_reviewed") - F.col("n_automatic")).alias("n_other"),
        (F.col("n_reviewed") / F.col("n_all")).alias("share_reviewed"),
    )


def with_region(facts: DataFrame) -> DataFrame:
    return dated(facts).withColumn("region_key", region_key(F.col("place")))


def region_daily_counts(facts: DataFrame) -> DataFrame:
    return (
        with_region(facts)
        .groupBy("date", "region_key")
        .agg(F.count(F.lit(1)).alias("n_rows"), _ge("mag", MODERATE).alias("n_ge_4"), F.max("mag").alias("max_mag"))
    )


def strongest_events_topk(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest magnitudes of each day.

    ``row_number() <= k`` over a per-day window lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each input partition sends at
    most k rows per day: a swarm day never sorts all its rows in one task.
    """
    w = Window.partitionBy("date").orderBy(
        F.col("mag").desc(), F.col("id").asc_nulls_last(), F.col("depth").asc_nulls_last()
    )
    return (
        dated(facts)
        .where(F.col("mag").isNotNull())
        .select("date", "id", "mag", "depth", "net", "place", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int"), "id", "mag", "depth", "net", "place")
    )


def grid_cell_seismicity(facts: DataFrame) -> DataFrame:
    return (
        dated(facts)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(
            F.floor("latitude").cast("int").alias("cell_lat"),
            F.floor("longitude").cast("int").alias("cell_lon"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _ge("mag", MODERATE).alias("n_ge_4"),
            F.max("mag").alias("max_mag"),
            F.avg("depth").alias("mean_depth"),
        )
    )


def events_near_point(facts: DataFrame, lat: float, lon: float, radius_km: float, first, last) -> DataFrame:
    """Facts of the date range within ``radius_km`` of a point.

    A latitude band (radius over the length of a degree) is a plain range
    predicate that prunes before the distance is computed.
    """
    from tremorlake.functions.geo import KM_PER_DEGREE

    band = radius_km / KM_PER_DEGREE
    near = (
        dated(facts)
        .where(F.col("date").between(F.lit(first), F.lit(last)))
        .where(F.col("latitude").between(lat - band, lat + band) & F.col("longitude").isNotNull())
        .withColumn("distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.lit(lat), F.lit(lon)))
    )
    return near.where(F.col("distance_km") <= radius_km).select(
        "date", "id", "latitude", "longitude", "mag", "depth", "distance_km"
    )


def fact_calendar(facts: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last event date of the facts (two scalars), or None without facts."""
    r = dated(facts).agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    return None if r["a"] is None else (r["a"], r["b"])


def _calendar_frame(facts: DataFrame) -> DataFrame:
    spark = facts.sparkSession
    bounds = fact_calendar(facts)
    if bounds is None:
        return spark.createDataFrame([], "date date")
    a, b = bounds
    return spark.range(1).select(F.explode(F.sequence(F.lit(a), F.lit(b))).alias("date"))


def rolling_seven_day_counts(facts: DataFrame) -> DataFrame:
    """Daily counts on a gap-free calendar with trailing seven-day sums.

    The calendar has one row per day; the trailing window runs over those
    day rows only (its single partition is as large as the calendar).
    """
    per = dated(facts).groupBy("date").agg(
        F.count("id").alias("n_day"), _ge("mag", STRONG).alias("strong_day")
    )
    days = F.broadcast(_calendar_frame(facts)).join(per, "date", "left").na.fill(0, ["n_day", "strong_day"])
    w = Window.orderBy("date").rowsBetween(-6, 0)
    return days.select(
        "date",
        "n_day",
        "strong_day",
        F.sum("n_day").over(w).alias("n_7d"),
        F.sum("strong_day").over(w).alias("strong_7d"),
    )


def rolling_mean_depth_30d(facts: DataFrame) -> DataFrame:
    used = F.col("mag") >= F.lit(MODERATE)
    per = dated(facts).groupBy("date").agg(
        F.count_if(used & F.col("depth").isNotNull()).alias("n"),
        F.sum(F.when(used, F.col("depth"))).alias("s"),
    )
    days = F.broadcast(_calendar_frame(facts)).join(per, "date", "left").na.fill(0, ["n"])
    w = Window.orderBy("date").rowsBetween(-29, 0)
    n = F.sum("n").over(w)
    return days.select(
        "date",
        n.alias("n_used"),
        F.when(n > 0, F.sum("s").over(w) / n).alias("mean_depth_30d"),
    )


BASELINE_DAYS = 28


def rate_anomaly_days(facts: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Network-days at least ``z_min`` population deviations above the previous 28 days."""
    bounds = fact_calendar(facts)
    spark = facts.sparkSession
    if bounds is None:
        return spark.createDataFrame(
            [], "net string, date date, n_day bigint, baseline_mean double, baseline_sd double, z double"
        )
    a, b = bounds
    base = dated(facts).where(F.col("net").isNotNull())
    per = base.groupBy("net", "date").agg(F.count(F.lit(1)).alias("n_day"))
    grid = (
        base.select("net")
        .distinct()
        .select("net", F.explode(F.sequence(F.lit(a), F.lit(b))).alias("date"))
    )
    full = grid.join(per, ["net", "date"], "left").na.fill(0, ["n_day"])
    w = Window.partitionBy("net").orderBy("date").rowsBetween(-BASELINE_DAYS, -1)
    scored = full.select(
        "net",
        "date",
        "n_day",
        F.avg("n_day").over(w).alias("baseline_mean"),
        F.stddev_pop("n_day").over(w).alias("baseline_sd"),
        F.count(F.lit(1)).over(w).alias("n_base"),
    )
    return (
        scored.where((F.col("n_base") == BASELINE_DAYS) & (F.col("baseline_sd") > 0))
        .withColumn("z", (F.col("n_day") - F.col("baseline_mean")) / F.col("baseline_sd"))
        .where(F.col("z") >= z_min)
        .select("net", "date", "n_day", "baseline_mean", "baseline_sd", "z")
    )


def strong_event_streaks(facts: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive active days per region (gaps and islands on day rows)."""
    active = (
        with_region(facts)
        .where(F.col("region_key").isNotNull() & (F.col("mag") >= F.lit(MODERATE)))
        .groupBy("region_key", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("region_key").orderBy("date")
    islands = active.withColumn("grp", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("region_key", "grp").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum("n").alias("n_events"),
    )
    return runs.where(F.col("n_days") >= min_days).select(
        "region_key", "start_date", "end_date", "n_days", "n_events"
    )


def largest_event_per_region_month(facts: DataFrame) -> DataFrame:
    """Largest event per (region, month) by a ``min`` over an ordering struct (map-side combined)."""
    base = with_region(facts).withColumn("month", F.trunc("date", "month"))
    order = F.struct(
        (-F.col("mag")).alias("neg_mag"),
        F.col("id").isNull().alias("id_null"),
        F.col("id").alias("id"),
        F.col("depth").isNull().alias("depth_null"),
        F.col("depth").alias("depth"),
        F.col("date").alias("date"),
        F.col("mag").alias("mag"),
    )
    g = base.groupBy("region_key", "month").agg(
        F.min(F.when(F.col("mag").isNotNull(), order)).alias("best"),
        F.count(F.lit(1)).alias("n_in_month"),
    )
    return g.where(F.col("best").isNotNull()).select(
        "region_key",
        "month",
        F.col("best.id").alias("id"),
        F.col("best.mag").alias("mag"),
        F.col("best.depth").alias("depth"),
        F.col("best.date").alias("date"),
        "n_in_month",
    )
