"""Check and report jobs over the snapshot tables: ledger, gates, keys, reconciliation, feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import ledger as L
from tremorlake.operators import marts as M
from tremorlake.sources import feed_csv
from tremorlake.sources import snapshots as S


def _t(spark, d, name):
    return S.read_snapshot(spark, d, name)


def _run_bounds(runs: DataFrame):
    r = runs.agg(F.min("ds").alias("a"), F.max("ds").alias("b")).first()
    return r["a"], r["b"]


def run_ledger_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_ledger_status(_t(spark, tables_dir, "load_runs"))


RUN_LEDGER_STATUS_SQL = """
SELECT layer, ds, count(*) AS n_tries,
       arg_max(state, (try_number, started_at, run_id)) AS final_state,
       bool_or(state = 'success') AS ever_succeeded, min(started_at) AS first_started_at,
       max(ended_at) AS last_ended_at, arg_max(row_count, (try_number, started_at, run_id)) AS reported_rows
FROM load_runs GROUP BY layer, ds
"""


def completed_day_gate(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    runs = _t(spark, tables_dir, "load_runs")
    if first is None or last is None:
        a, b = _run_bounds(runs)
        first, last = first or a, last or b
    return L.completed_day_gate(spark, runs, first, last)


COMPLETED_DAY_GATE_SQL = """
WITH cal AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM load_runs),
p AS (SELECT * FROM (VALUES ('ods', 'raw'), ('daily_summary', 'ods'), ('daily_avg_depth', 'ods')) t(layer, upstream_layer)),
u AS (SELECT layer, ds, bool_or(state = 'success') AS ok, arg_max(state, (try_number, started_at, run_id)) AS st
      FROM load_runs GROUP BY layer, ds)
SELECT p.layer, cal.ds, p.upstream_layer, coalesce(u.ok, false) AS ready, u.st AS last_state
FROM cal CROSS JOIN p LEFT JOIN u ON u.layer = p.upstream_layer AND u.ds = cal.ds
"""


def ledger_row_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_row_reconcile(
        _t(spark, tables_dir, "load_runs"), S.raw_feed(spark, tables_dir), S.facts(spark, tables_dir)
    )


LEDGER_ROW_RECONCILE_SQL = """
WITH present AS (SELECT 'raw' AS layer, ds, count(*) AS present_rows FROM quake_feed GROUP BY ds
                 UNION ALL SELECT 'ods', ds, count(*) FROM quake_facts GROUP BY ds),
rep AS (SELECT layer, ds, arg_max(row_count, (try_number, started_at, run_id)) FILTER (WHERE state = 'success') AS r
        FROM load_runs WHERE layer IN ('raw', 'ods') GROUP BY layer, ds)
SELECT coalesce(p.layer, r.layer) AS layer, coalesce(p.ds, r.ds) AS ds, coalesce(p.present_rows, 0) AS present_rows,
       r.r AS reported_rows, coalesce(r.r = coalesce(p.present_rows, 0), false) AS matches
FROM present p FULL JOIN rep r ON p.layer = r.layer AND p.ds = r.ds
"""


def summary_calendar_gaps(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    facts = S.facts(spark, tables_dir)
    if first is None or last is None:
        r = facts.agg(F.min("ds").alias("a"), F.max("ds").alias("b")).first()
        first, last = first or r["a"], last or r["b"]
    return L.summary_calendar_gaps(
        spark, facts, _t(spark, tables_dir, "summary_mart"), _t(spark, tables_dir, "depth_mart"),
        _t(spark, tables_dir, "load_runs"), first, last,
    )


SUMMARY_CALENDAR_GAPS_SQL = """
WITH cal AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM quake_facts)
SELECT cal.ds,
  EXISTS (SELECT 1 FROM summary_mart s WHERE s.calculation_date = cal.ds - 1) AS summary_present,
  EXISTS (SELECT 1 FROM depth_mart d WHERE d.activity_date = cal.ds) AS depth_present,
  EXISTS (SELECT 1 FROM load_runs r WHERE r.layer = 'ods' AND r.ds = cal.ds AND r.state = 'success') AS ods_committed,
  (SELECT count(*) FROM quake_facts f WHERE f.time = cal.ds) AS fact_rows
FROM cal
"""


def mart_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.mart_reconcile(
        S.facts(spark, tables_dir), _t(spark, tables_dir, "summary_mart"), _t(spark, tables_dir, "depth_mart")
    )


MART_RECONCILE_SQL = """
WITH per AS (SELECT time AS date, count(id) AS t, count(*) FILTER (WHERE mag >= 5.0) AS s,
                    avg(CASE WHEN mag >= 4.0 THEN depth END) AS d FROM quake_facts WHERE time IS NOT NULL GROUP BY time)
SELECT 'summary' AS mart, m.calculation_date AS date, m.total_events_24h AS stored_total,
       m.strong_events_24h_ge_5_0 AS stored_strong, CAST(NULL AS DOUBLE) AS stored_depth,
       coalesce(p.t, 0) AS new_total, coalesce(p.s, 0) AS new_strong, CAST(NULL AS DOUBLE) AS new_depth, 'differs' AS status
FROM summary_mart m LEFT JOIN per p ON p.date = m.calculation_date
WHERE m.total_events_24h <> coalesce(p.t, 0) OR m.strong_events_24h_ge_5_0 <> coalesce(p.s, 0)
UNION ALL
SELECT 'depth', m.activity_date, NULL, NULL, m.avg_depth_km, NULL, NULL,
       CASE WHEN p.date IS NOT NULL THEN p.d END, CASE WHEN p.date IS NULL THEN 'no_facts' ELSE 'differs' END
FROM depth_mart m LEFT JOIN per p ON p.date = m.activity_date
WHERE p.date IS NULL OR ((m.avg_depth_km IS NULL) <> (p.d IS NULL))
   OR abs(m.avg_depth_km - p.d) > 1e-9 * greatest(abs(m.avg_depth_km), abs(p.d))
"""


def fact_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.fact_key_violations(S.facts(spark, tables_dir))


_FACT_COLS = (
    "ds, time, latitude, longitude, depth, mag, mag_type, nst, gap, dmin, rms, net, id, updated, place, type, "
    "horizontal_error, depth_error, mag_error, mag_nst, status, location_source, mag_source"
)

FACT_KEY_VIOLATIONS_SQL = f"""
WITH per AS (SELECT ds, id, count(*) AS n_rows FROM quake_facts GROUP BY ds, id),
cp AS (SELECT ds, id, CAST(sum(c - 1) AS BIGINT) AS r FROM (SELECT {_FACT_COLS}, count(*) AS c FROM quake_facts GROUP BY ALL)
       GROUP BY ds, id)
SELECT per.ds, per.id, n_rows, coalesce(cp.r, 0) AS exact_repeats,
       CASE WHEN per.id IS NULL THEN 'missing_id' ELSE 'repeated_id' END AS reason
FROM per LEFT JOIN cp ON cp.ds = per.ds AND cp.id IS NOT DISTINCT FROM per.id
WHERE per.id IS NULL OR n_rows > 1
"""


def summary_candidate_check(spark: SparkSession, tables_dir: str, first=None, last=None, now=None) -> DataFrame:
    facts = S.facts(spark, tables_dir)
    if first is None or last is None:
        r = facts.agg(F.min("ds").alias("a"), F.max("ds").alias("b")).first()
        first, last = first or r["a"], last or r["b"]
    cand = M.summary_rows(spark, facts, first, last, now)
    return L.summary_candidate_check(cand, _t(spark, tables_dir, "summary_mart"))


SUMMARY_CANDIDATE_CHECK_SQL = """
SELECT calculation_date, count(*) AS n_rows,
       count(*) FILTER (WHERE total_events_24h IS NULL OR strong_events_24h_ge_5_0 IS NULL) AS null_counts
FROM summary_mart GROUP BY calculation_date
HAVING calculation_date IS NULL OR count(*) > 1
    OR count(*) FILTER (WHERE total_events_24h IS NULL OR strong_events_24h_ge_5_0 IS NULL) > 0
"""


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_csv.feed_schema_drift(_t(spark, tables_dir, "feed_responses"))


def feed_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_csv.feed_fetch_status(_t(spark, tables_dir, "feed_responses"))
