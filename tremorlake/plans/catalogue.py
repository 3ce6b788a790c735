"""Catalogue statistics as jobs over the snapshot tables under a folder.

Each function takes ``(spark, tables_dir)`` (plus optional parameters) and
returns a DataFrame; nothing is collected. The ``*_SQL`` constants state the
same results in DuckDB SQL over the same tables (registered as views under
their names) and serve as cross-engine checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators import activity as A
from tremorlake.operators import revisions as R
from tremorlake.plans.duckdb_sql import parsed_time, utc_date
from tremorlake.sources import snapshots as S


def _facts(spark, tables_dir):
    return S.facts(spark, tables_dir)


def daily_counts_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_counts_by_network(_facts(spark, tables_dir))


DAILY_COUNTS_BY_NETWORK_SQL = """
SELECT time AS date, net, count(id) AS n_events, count(*) FILTER (WHERE mag >= 5.0) AS n_strong,
       max(mag) AS max_mag, avg(depth) AS mean_depth
FROM quake_facts WHERE time IS NOT NULL GROUP BY time, net
"""


def daily_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_counts_by_type(_facts(spark, tables_dir))


DAILY_COUNTS_BY_TYPE_SQL = """
SELECT time AS date, type, count(*) AS n_rows, count(mag) AS n_with_mag, avg(mag) AS mean_mag
FROM quake_facts WHERE time IS NOT NULL GROUP BY time, type
"""


def network_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.network_daily_share(_facts(spark, tables_dir))


NETWORK_DAILY_SHARE_SQL = """
WITH p AS (SELECT time AS date, net, count(*) AS n_rows FROM quake_facts WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT date, net, n_rows, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (PARTITION BY date) AS share,
       CAST(row_number() OVER (PARTITION BY date ORDER BY n_rows DESC, net ASC NULLS LAST) AS INTEGER) AS day_rank
FROM p
"""


def magnitude_exceedance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.magnitude_exceedance_daily(_facts(spark, tables_dir))


MAGNITUDE_EXCEEDANCE_DAILY_SQL = "SELECT time AS date, count(*) AS n_all, " + ", ".join(
    f"count(*) FILTER (WHERE mag >= {t}.0) AS n_ge_{t}" for t in A.EXCEEDANCE_THRESHOLDS
) + " FROM quake_facts WHERE time IS NOT NULL GROUP BY time"

_BINS_SQL = """
bins AS (SELECT net, mag, CAST(floor(CAST(mag AS DECIMAL(10,2)) * 10) / 10 AS DECIMAL(4,1)) AS bin
         FROM quake_facts WHERE time IS NOT NULL AND mag IS NOT NULL),
fmd AS (SELECT net, bin, count(*) AS n_in_bin FROM bins GROUP BY net, bin),
cum AS (SELECT net, bin, n_in_bin,
               CAST(sum(n_in_bin) OVER (PARTITION BY net ORDER BY bin DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_at_or_above FROM fmd),
mc AS (SELECT net, bin AS mc, n_in_bin AS n_at_mc, n_at_or_above AS n_above,
              CAST(sum(n_in_bin) OVER (PARTITION BY net) AS BIGINT) AS n_total,
              row_number() OVER (PARTITION BY net ORDER BY n_in_bin DESC, bin ASC) AS rn FROM cum)
"""


def frequency_magnitude_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.frequency_magnitude_distribution(_facts(spark, tables_dir))


FREQUENCY_MAGNITUDE_DISTRIBUTION_SQL = "WITH " + _BINS_SQL + " SELECT net, bin, n_in_bin, n_at_or_above FROM cum"


def magnitude_of_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.magnitude_of_completeness(_facts(spark, tables_dir))


MAGNITUDE_OF_COMPLETENESS_SQL = (
    "WITH " + _BINS_SQL + " SELECT net, mc, n_at_mc, n_above, n_total FROM mc WHERE rn = 1"
)


def gutenberg_richter_b_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.gutenberg_richter_b_value(_facts(spark, tables_dir))


GUTENBERG_RICHTER_B_VALUE_SQL = (
    "WITH "
    + _BINS_SQL
    + """,
g AS (SELECT b.net, m.mc, count(*) AS n, avg(b.mag) AS m, var_samp(b.mag) AS v
      FROM bins b JOIN mc m ON b.net IS NOT DISTINCT FROM m.net AND m.rn = 1
      WHERE b.bin >= m.mc GROUP BY b.net, m.mc),
h AS (SELECT *, m - (CAST(mc AS DOUBLE) - 0.05) AS den, n >= 50 AND m - (CAST(mc AS DOUBLE) - 0.05) > 0 AS ok FROM g)
SELECT net, mc, n,
       CASE WHEN ok THEN log10(exp(1)) / den END AS b_value,
       CASE WHEN ok THEN log10(n) + (log10(exp(1)) / den) * CAST(mc AS DOUBLE) END AS a_value,
       CASE WHEN ok THEN 2.3 * pow(log10(exp(1)) / den, 2) * sqrt(v / n) END AS b_error
FROM h
"""
)


def depth_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.depth_band_distribution(_facts(spark, tables_dir))


DEPTH_BAND_DISTRIBUTION_SQL = """
SELECT time AS date,
       CASE WHEN depth IS NULL THEN 'unknown' WHEN depth < 0 THEN 'above_datum' WHEN depth < 70 THEN 'shallow'
            WHEN depth < 300 THEN 'intermediate' ELSE 'deep' END AS band,
       count(*) AS n_rows, count(*) FILTER (WHERE mag >= 4.0) AS n_ge_4
FROM quake_facts WHERE time IS NOT NULL GROUP BY 1, 2
"""


def seismic_energy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seismic_energy_daily(_facts(spark, tables_dir))


SEISMIC_ENERGY_DAILY_SQL = """
SELECT time AS date, count(*) AS n_rows, sum(pow(10.0, 1.5 * mag + 4.8)) AS energy_j,
       max(pow(10.0, 1.5 * mag + 4.8)) AS max_energy_j, log10(sum(pow(10.0, 1.5 * mag + 4.8))) AS log10_energy
FROM quake_facts WHERE time IS NOT NULL AND mag IS NOT NULL GROUP BY time
"""


def seismicity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seismicity_rollup(_facts(spark, tables_dir))


SEISMICITY_ROLLUP_SQL = """
SELECT date_trunc('month', time)::DATE AS month, net, type,
       CAST(GROUPING(date_trunc('month', time)::DATE, net, type) AS INTEGER) AS level,
       count(*) AS n_rows, count(*) FILTER (WHERE mag >= 5.0) AS n_strong, avg(mag) AS mean_mag
FROM quake_facts WHERE time IS NOT NULL
GROUP BY CUBE (date_trunc('month', time)::DATE, net, type)
"""


def location_uncertainty_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.location_uncertainty_by_network(_facts(spark, tables_dir))


LOCATION_UNCERTAINTY_BY_NETWORK_SQL = """
SELECT net, count(*) AS n_rows, avg(horizontal_error) AS mean_horizontal_error, avg(depth_error) AS mean_depth_error,
       avg(mag_error) AS mean_mag_error, avg(rms) AS mean_rms,
       CASE WHEN count(gap) > 0 THEN CAST(count(*) FILTER (WHERE gap > 180) AS DOUBLE) / count(gap) END AS share_gap_over_180
FROM quake_facts WHERE time IS NOT NULL GROUP BY net
"""


def depth_magnitude_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.depth_magnitude_correlation(_facts(spark, tables_dir))


DEPTH_MAGNITUDE_CORRELATION_SQL = """
WITH b AS (SELECT net, CASE WHEN depth IS NOT NULL AND mag IS NOT NULL THEN depth END AS d,
                  CASE WHEN depth IS NOT NULL AND mag IS NOT NULL THEN mag END AS m
           FROM quake_facts WHERE time IS NOT NULL)
SELECT net, count(d) AS n,
       CASE WHEN count(d) >= 3 AND var_pop(d) > 0 AND var_pop(m) > 0 THEN corr(d, m) END AS r
FROM b GROUP BY net
"""


def status_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.status_mix_daily(_facts(spark, tables_dir))


STATUS_MIX_DAILY_SQL = """
SELECT time AS date, count(*) FILTER (WHERE status = 'reviewed') AS n_reviewed,
       count(*) FILTER (WHERE status = 'automatic') AS n_automatic,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('reviewed', 'automatic')) AS n_other,
       CAST(count(*) FILTER (WHERE status = 'reviewed') AS DOUBLE) / count(*) AS share_reviewed
FROM quake_facts WHERE time IS NOT NULL GROUP BY time
"""

# region_key of a place in DuckDB, following the place grammar.
_PLACE_RE = r"^(\d+) (?i:km) ((?i:[NESW]{1,3})) (?i:of) (.*?), (.*)$"


def region_key_sql(col: str) -> str:
    s = f"trim(regexp_replace(nfc_normalize({col}), '\\s+', ' ', 'g'))"
    return (
        f"lower(CASE WHEN regexp_matches({s}, '{_PLACE_RE}') THEN regexp_extract({s}, '{_PLACE_RE}', 4) "
        f"WHEN strpos({s}, ', ') > 0 THEN substr({s}, strpos({s}, ', ') + 2) ELSE {s} END)"
    )


def region_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.region_daily_counts(_facts(spark, tables_dir))


REGION_DAILY_COUNTS_SQL = f"""
SELECT time AS date, {region_key_sql('place')} AS region_key, count(*) AS n_rows,
       count(*) FILTER (WHERE mag >= 4.0) AS n_ge_4, max(mag) AS max_mag
FROM quake_facts WHERE time IS NOT NULL GROUP BY 1, 2
"""


def strongest_events_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.strongest_events_topk(_facts(spark, tables_dir), k)


STRONGEST_EVENTS_TOPK_SQL = """
SELECT date, rank, id, mag, depth, net, place FROM (
  SELECT time AS date, CAST(row_number() OVER (PARTITION BY time ORDER BY mag DESC, id ASC NULLS LAST,
         depth ASC NULLS LAST) AS INTEGER) AS rank, id, mag, depth, net, place
  FROM quake_facts WHERE time IS NOT NULL AND mag IS NOT NULL) WHERE rank <= 10
"""


def grid_cell_seismicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.grid_cell_seismicity(_facts(spark, tables_dir))


GRID_CELL_SEISMICITY_SQL = """
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS n_rows, count(*) FILTER (WHERE mag >= 4.0) AS n_ge_4, max(mag) AS max_mag, avg(depth) AS mean_depth
FROM quake_facts WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

NEAR_POINT = (-20.0, -40.0, 1000.0)


def events_near_point(
    spark: SparkSession, tables_dir: str, lat: float = NEAR_POINT[0], lon: float = NEAR_POINT[1],
    radius_km: float = NEAR_POINT[2], first=None, last=None,
) -> DataFrame:
    """Facts within ``radius_km`` of a point (default: the whole period)."""
    facts = _facts(spark, tables_dir)
    if first is None or last is None:
        bounds = A.fact_calendar(facts)
        if bounds is None:
            bounds = ("1970-01-01", "1970-01-01")
        first, last = first or bounds[0], last or bounds[1]
    return A.events_near_point(facts, lat, lon, radius_km, first, last)


EVENTS_NEAR_POINT_SQL = f"""
WITH f AS (SELECT time AS date, id, latitude, longitude, mag, depth,
  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians({NEAR_POINT[0]}) - radians(latitude)) / 2), 2)
    + cos(radians(latitude)) * cos(radians({NEAR_POINT[0]}))
      * pow(sin((radians({NEAR_POINT[1]}) - radians(longitude)) / 2), 2)))) AS distance_km
  FROM quake_facts WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT * FROM f WHERE distance_km <= {NEAR_POINT[2]}
"""

_CALENDAR_SQL = """
cal AS (SELECT CAST(unnest(generate_series(min(time), max(time), INTERVAL 1 DAY)) AS DATE) AS date
        FROM quake_facts WHERE time IS NOT NULL)
"""


def rolling_seven_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_seven_day_counts(_facts(spark, tables_dir))


ROLLING_SEVEN_DAY_COUNTS_SQL = (
    "WITH "
    + _CALENDAR_SQL
    + """,
p AS (SELECT time AS date, count(id) AS n, count(*) FILTER (WHERE mag >= 5.0) AS s
      FROM quake_facts WHERE time IS NOT NULL GROUP BY time),
d AS (SELECT cal.date, coalesce(p.n, 0) AS n_day, coalesce(p.s, 0) AS strong_day FROM cal LEFT JOIN p USING (date))
SELECT date, n_day, strong_day,
       CAST(sum(n_day) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d,
       CAST(sum(strong_day) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS strong_7d
FROM d
"""
)


def rolling_mean_depth_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_mean_depth_30d(_facts(spark, tables_dir))


ROLLING_MEAN_DEPTH_30D_SQL = (
    "WITH "
    + _CALENDAR_SQL
    + """,
p AS (SELECT time AS date, count(*) FILTER (WHERE mag >= 4.0 AND depth IS NOT NULL) AS n,
             sum(depth) FILTER (WHERE mag >= 4.0) AS s
      FROM quake_facts WHERE time IS NOT NULL GROUP BY time),
d AS (SELECT cal.date, coalesce(p.n, 0) AS n, p.s FROM cal LEFT JOIN p USING (date)),
w AS (SELECT date, CAST(sum(n) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_used,
             sum(s) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30 FROM d)
SELECT date, n_used, CASE WHEN n_used > 0 THEN s30 / n_used END AS mean_depth_30d FROM w
"""
)


def rate_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rate_anomaly_days(_facts(spark, tables_dir))


RATE_ANOMALY_DAYS_SQL = (
    "WITH "
    + _CALENDAR_SQL
    + """,
nets AS (SELECT DISTINCT net FROM quake_facts WHERE time IS NOT NULL AND net IS NOT NULL),
p AS (SELECT net, time AS date, count(*) AS n FROM quake_facts WHERE time IS NOT NULL AND net IS NOT NULL GROUP BY 1, 2),
g AS (SELECT nets.net, cal.date, coalesce(p.n, 0) AS n_day FROM nets CROSS JOIN cal
      LEFT JOIN p ON p.net = nets.net AND p.date = cal.date),
w AS (SELECT net, date, n_day,
        avg(n_day) OVER (PARTITION BY net ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
        stddev_pop(n_day) OVER (PARTITION BY net ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_sd,
        count(*) OVER (PARTITION BY net ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS nb FROM g)
SELECT net, date, n_day, baseline_mean, baseline_sd, (n_day - baseline_mean) / baseline_sd AS z
FROM w WHERE nb = 28 AND baseline_sd > 0 AND (n_day - baseline_mean) / baseline_sd >= 3
"""
)


def strong_event_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.strong_event_streaks(_facts(spark, tables_dir))


STRONG_EVENT_STREAKS_SQL = f"""
WITH a AS (SELECT {region_key_sql('place')} AS region_key, time AS date, count(*) AS n
           FROM quake_facts WHERE time IS NOT NULL AND mag >= 4.0 GROUP BY 1, 2),
b AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY region_key ORDER BY date) AS INTEGER) AS grp
      FROM a WHERE region_key IS NOT NULL)
SELECT region_key, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       CAST(sum(n) AS BIGINT) AS n_events
FROM b GROUP BY region_key, grp HAVING count(*) >= 2
"""


def largest_event_per_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.largest_event_per_region_month(_facts(spark, tables_dir))


LARGEST_EVENT_PER_REGION_MONTH_SQL = f"""
WITH f AS (SELECT {region_key_sql('place')} AS region_key, date_trunc('month', time)::DATE AS month,
                  id, mag, depth, time AS date FROM quake_facts WHERE time IS NOT NULL),
c AS (SELECT region_key, month, count(*) AS n_in_month FROM f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region_key, month
             ORDER BY mag DESC, id ASC NULLS LAST, depth ASC NULLS LAST) AS rn FROM f WHERE mag IS NOT NULL)
SELECT r.region_key, r.month, r.id, r.mag, r.depth, r.date, c.n_in_month
FROM r JOIN c ON r.region_key IS NOT DISTINCT FROM c.region_key AND r.month = c.month WHERE rn = 1
"""


# Raw-layer reports


def _raw(spark, tables_dir):
    return S.raw_feed(spark, tables_dir)


_T = parsed_time("time")
_U = parsed_time("updated")


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_event_times(_raw(spark, tables_dir))


PARSE_EVENT_TIMES_SQL = f"""
SELECT ds, id, time, {_T} AS time_ts, {utc_date(_T)} AS time_date,
       updated, {_U} AS updated_ts, {utc_date(_U)} AS updated_date
FROM quake_feed
"""


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_activity_profile(_raw(spark, tables_dir))


HOURLY_ACTIVITY_PROFILE_SQL = f"""
WITH t AS (SELECT type, CAST(hour(timezone('UTC', {_T})) AS INTEGER) AS hour FROM quake_feed WHERE {_T} IS NOT NULL),
p AS (SELECT type, hour, count(*) AS n_rows FROM t GROUP BY 1, 2)
SELECT type, hour, n_rows, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (PARTITION BY type) AS share_of_type FROM p
"""


def review_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_latency_stats(_raw(spark, tables_dir))


REVIEW_LATENCY_STATS_SQL = f"""
WITH l AS (SELECT net, status, (epoch_us({_U}) - epoch_us({_T})) / 3.6e9 AS h
           FROM quake_feed WHERE {_T} IS NOT NULL AND {_U} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY net, status ORDER BY h) AS rn,
             count(*) OVER (PARTITION BY net, status) AS n FROM l)
SELECT net, status, count(*) AS n_rows, avg(h) AS mean_h, min(h) AS min_h, max(h) AS max_h,
       max(h) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_h
FROM r GROUP BY net, status
"""


def place_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.place_parse(_raw(spark, tables_dir))


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.raw_quality_report(_raw(spark, tables_dir))


_ALL_RAW = (
    "ds, time, latitude, longitude, depth, mag, magType, nst, gap, dmin, rms, net, id, updated, place, type, "
    "horizontalError, depthError, magError, magNst, status, locationSource, magSource"
)

RAW_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT *, {_T} AS ts FROM quake_feed),
a AS (SELECT ds, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
        count(*) FILTER (WHERE ts IS NULL) AS bad_times,
        count(*) FILTER (WHERE {utc_date('ts')} < ds) AS late_rows,
        count(*) FILTER (WHERE {utc_date('ts')} > ds) AS early_rows,
        count(DISTINCT id) AS distinct_ids, count(*) FILTER (WHERE mag IS NULL) AS null_mags,
        count(*) FILTER (WHERE depth IS NULL) AS null_depths FROM t GROUP BY ds),
r AS (SELECT ds, CAST(sum(c - 1) AS BIGINT) AS exact_repeats FROM
        (SELECT {_ALL_RAW}, count(*) AS c FROM quake_feed GROUP BY ALL) GROUP BY ds)
SELECT a.ds, n_rows, null_ids, bad_times, late_rows, early_rows, coalesce(exact_repeats, 0) AS exact_repeats,
       distinct_ids, null_mags, null_depths FROM a LEFT JOIN r USING (ds)
"""


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_event_report(_raw(spark, tables_dir))


DUPLICATE_EVENT_REPORT_SQL = f"""
WITH k AS (SELECT * FROM quake_feed WHERE id IS NOT NULL),
a AS (SELECT id, count(*) AS n_rows, count(DISTINCT ds) AS n_load_days, min(ds) AS first_ds, max(ds) AS last_ds
      FROM k GROUP BY id HAVING count(*) >= 2),
v AS (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT {_ALL_RAW.replace('ds, ', '', 1)} FROM k) GROUP BY id),
m AS (SELECT DISTINCT id FROM (SELECT id, time FROM k WHERE time IS NOT NULL GROUP BY id, time
      HAVING count(DISTINCT ds) >= 2))
SELECT a.*, v.n_versions, m.id IS NOT NULL AS midnight_double
FROM a LEFT JOIN v USING (id) LEFT JOIN m ON m.id = a.id
"""


def current_events_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.current_events(_raw(spark, tables_dir))


_CURRENT_SQL = f"""
cur AS (SELECT id, ds, ts AS time_ts, net, latitude, longitude, mag, depth, type, status, us AS updated_ts,
          count(*) OVER (PARTITION BY id) AS n_rows,
          row_number() OVER (PARTITION BY id ORDER BY us DESC NULLS LAST, ds DESC NULLS LAST,
            mag DESC NULLS LAST, depth DESC NULLS LAST, status DESC NULLS LAST, ts DESC NULLS LAST,
            net DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, type DESC NULLS LAST) AS rn
        FROM (SELECT *, {_T} AS ts, {_U} AS us FROM quake_feed WHERE id IS NOT NULL))
"""

CURRENT_EVENTS_MERGE_SQL = (
    "WITH " + _CURRENT_SQL + " SELECT id, ds, time_ts, net, latitude, longitude, mag, depth, type, status, "
    "updated_ts, n_rows FROM cur WHERE rn = 1"
)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_arrival_report(_raw(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (SELECT ds, id, net, {utc_date(_T)} AS d FROM quake_feed)
SELECT CAST(ds - d AS INTEGER) AS lateness_days, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(DISTINCT net) AS n_nets
FROM t WHERE d IS NOT NULL GROUP BY 1
"""


def revision_magnitude_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revision_magnitude_shift(_raw(spark, tables_dir))


REVISION_MAGNITUDE_SHIFT_SQL = (
    "WITH "
    + _CURRENT_SQL
    + f""",
f AS (SELECT id, ds, mag, status, row_number() OVER (PARTITION BY id ORDER BY ds, us ASC NULLS LAST,
        mag ASC NULLS FIRST, depth ASC NULLS LAST, status ASC NULLS FIRST) AS rn
      FROM (SELECT *, {_U} AS us FROM quake_feed WHERE id IS NOT NULL)),
n AS (SELECT id FROM quake_feed WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT ds) >= 2)
SELECT n.id, f.ds AS first_ds, c.ds AS last_ds, f.mag AS mag_first, c.mag AS mag_last,
       c.mag - f.mag AS mag_delta, f.status AS status_first, c.status AS status_last
FROM n JOIN f ON f.id = n.id AND f.rn = 1 JOIN cur c ON c.id = n.id AND c.rn = 1
"""
)


def approx_distinct_events_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_events_daily(_raw(spark, tables_dir))


def inter_event_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.inter_event_time_stats(_raw(spark, tables_dir))


INTER_EVENT_TIME_STATS_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """,
e AS (SELECT net, epoch_us(time_ts) / 1e6 AS t FROM cur WHERE rn = 1 AND time_ts IS NOT NULL AND net IS NOT NULL),
g AS (SELECT net, t - lag(t) OVER (PARTITION BY net ORDER BY t) AS gap FROM e)
SELECT net, count(*) AS n_events, count(*) - 1 AS n_gaps,
       avg(gap) AS mean_gap_s,
       min(gap) AS min_gap_s, max(gap) AS max_gap_s
FROM g GROUP BY net
"""
)
