"""Jobs over the networks' own reports: matches between networks, one catalogue of all, magnitude types, aftershocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import aftershocks, calibration, matching
from tremorlake.operators import forecast as forecasts
from tremorlake.operators.magnitudes import type_offsets
from tremorlake.session import new_run_root, stored
from tremorlake.sources.snapshots import read_snapshot


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshot(spark, tables_dir, "network_reports")


def network_cross_match(spark: SparkSession, tables_dir: str, max_seconds: float = 60.0, max_km: float = 20.0) -> DataFrame:
    """Reports of different networks that describe one event, with the origin they agree on."""
    return matching.network_matches(_reports(spark, tables_dir), max_seconds, max_km)


def _matches(reports: DataFrame) -> DataFrame:
    return stored(matching.network_matches(reports).select("report_a", "report_b"), "network-matches")


def unified_network_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per physical event, with the best located of its reports."""
    reports = _reports(spark, tables_dir)
    return matching.unified_catalogue(reports, _matches(reports))


def network_magnitude_calibration(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What to add to each network's magnitudes of each type to put all on one scale.

    Writes every event's magnitude on that scale to the folder ``target`` (default: ``common_magnitudes`` in a new run folder).
    """
    reports = _reports(spark, tables_dir)
    values = stored(calibration.scale_values(matching.with_event(reports, _matches(reports))), "scale-values")
    corrections = stored(calibration.scale_corrections(values), "scale-corrections")
    target = target or new_run_root(spark, "network_magnitude_calibration") + "/common_magnitudes"
    calibration.common_magnitudes(values, corrections).write.parquet(target)
    return corrections


def seismicity_forecast(
    spark: SparkSession, tables_dir: str, split=None, min_mag: float = 4.0, target: str | None = None
) -> DataFrame:
    """Expected and observed numbers of earthquakes after ``split`` in each one-degree cell, from those before it.

    By default, the split is three quarters of the way through the reports' time. How likely
    the observed numbers were is written to the folder ``target`` (default: ``likelihoods`` in a new run folder).
    """
    times = _reports(spark, tables_dir).agg(
        F.unix_micros(F.min("origin_time")).alias("begin"), F.unix_micros(F.max("origin_time")).alias("end"),
        F.unix_micros(F.lit(split).cast("timestamp")).alias("split"),
    ).first()
    begin, end = times["begin"] or 0, times["end"] or 0
    split_us = begin + (end - begin) * 3 // 4 if times["split"] is None else times["split"]
    events = stored(unified_network_catalogue(spark, tables_dir).where(F.col("mag") >= min_mag), "forecast-events")
    cells = stored(forecasts.forecast(events, begin, split_us, end), "forecast-cells")
    forecasts.likelihoods(cells).write.parquet(target or new_run_root(spark, "seismicity_forecast") + "/likelihoods")
    return cells


def magnitude_type_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network, the offset between each two magnitude types that it gives for the same events."""
    return type_offsets(_reports(spark, tables_dir))


def omori_decay_fit(
    spark: SparkSession, tables_dir: str, min_mag: float = 6.0, max_km: float = 50.0, max_days: float = 30.0
) -> DataFrame:
    """How fast the aftershocks of each large mainshock die down."""
    return aftershocks.omori_decay(_reports(spark, tables_dir), min_mag, max_km, max_days)


NETWORK_CROSS_MATCH_SQL = """
WITH r AS (SELECT *, radians(latitude) AS p, radians(longitude) AS l FROM network_reports
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT a.report_id AS a, b.report_id AS b, a.net AS net_a, b.net AS net_b,
        abs(epoch_us(a.origin_time) - epoch_us(b.origin_time)) / 1e6 AS s,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((b.p - a.p) / 2), 2) + cos(a.p) * cos(b.p) * pow(sin((b.l - a.l) / 2), 2)))) AS km
      FROM r a JOIN r b ON a.net <> b.net AND b.origin_time BETWEEN a.origin_time - INTERVAL 60 SECOND AND a.origin_time + INTERVAL 60 SECOND),
n AS (SELECT * FROM c WHERE km <= 20 QUALIFY row_number() OVER (PARTITION BY a, net_b ORDER BY s, round(km, 9), b) = 1),
m AS (SELECT n.* FROM n JOIN n AS o ON n.a = o.b AND n.b = o.a WHERE n.a < n.b),
v AS (SELECT m.*, x.depth AS da, y.depth AS db, x.mag AS ma, y.mag AS mb, x.origin_time AS ta, y.origin_time AS tb,
        cos(x.p) * cos(x.l) + cos(y.p) * cos(y.l) AS vx, cos(x.p) * sin(x.l) + cos(y.p) * sin(y.l) AS vy, sin(x.p) + sin(y.p) AS vz
      FROM m JOIN r x ON x.report_id = m.a JOIN r y ON y.report_id = m.b)
SELECT a AS report_a, b AS report_b, net_a, net_b, s AS seconds_apart, km AS distance_km,
  make_timestamptz(epoch_us(ta) + CAST(floor((epoch_us(tb) - epoch_us(ta)) / 2) AS BIGINT)) AS origin_time,
  degrees(atan2(vz, sqrt(vx * vx + vy * vy))) AS latitude, degrees(atan2(vy, vx)) AS longitude,
  CASE WHEN da IS NULL THEN db WHEN db IS NULL THEN da ELSE (da + db) / 2 END AS depth, abs(ma - mb) AS mag_spread
FROM v
"""
MAGNITUDE_TYPE_CONVERSION_SQL = """
WITH e AS (SELECT report_id, net, unnest(magnitudes) AS m FROM network_reports),
v AS (SELECT report_id, net, lower(trim(m.mag_type)) AS t, avg(m.mag) AS mag FROM e
      WHERE m.mag IS NOT NULL AND trim(m.mag_type) <> '' GROUP BY ALL)
SELECT a.net, a.t AS type_a, b.t AS type_b, count(*) AS n_events, avg(b.mag - a.mag) AS mag_offset,
  stddev_samp(b.mag - a.mag) / sqrt(count(*)) AS offset_error
FROM v a JOIN v b ON a.report_id = b.report_id AND a.t < b.t GROUP BY ALL
"""
