"""Run history, commit gates, reconciliation and key checks.

The run ledger has one row per try of a layer's daily run; it grows with
the calendar, not with the data. Per-day facts enter these checks only as
per-date aggregates, so every join here is between tables of one row per
(layer, day) or per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import marts as M
from tremorlake.operators.tables import key_violations
from tremorlake.schemas import FACT_TABLE_NAMES, SUMMARY_COUNTS, SUMMARY_KEY

# Downstream layer -> the layer whose commit it waits for.
UPSTREAM = {"ods": "raw", "daily_summary": "ods", "daily_avg_depth": "ods"}


def _latest(*payload: str):
    """Ordering struct whose max is the latest try: try_number, started_at, run_id."""
    return F.struct("try_number", "started_at", "run_id", *payload)


def run_ledger_status(runs: DataFrame) -> DataFrame:
    g = runs.groupBy("layer", "ds").agg(
        F.count(F.lit(1)).alias("n_tries"),
        F.max(_latest("state", "row_count")).alias("last"),
        F.count_if(F.col("state") == "success").alias("n_ok"),
        F.min("started_at").alias("first_started_at"),
        F.max("ended_at").alias("last_ended_at"),
    )
    return g.select(
        "layer",
        "ds",
        "n_tries",
        F.col("last.state").alias("final_state"),
        (F.col("n_ok") > 0).alias("ever_succeeded"),
        "first_started_at",
        "last_ended_at",
        F.col("last.row_count").alias("reported_rows"),
    )


def completed_day_gate(spark: SparkSession, runs: DataFrame, first, last) -> DataFrame:
    """Per downstream layer and run day: is the upstream load committed, and its last state."""
    days = M.calendar(spark, first, last, "ds")
    pairs = F.array(*[F.struct(F.lit(d).alias("layer"), F.lit(u).alias("upstream_layer")) for d, u in UPSTREAM.items()])
    grid = days.select("ds", F.explode(pairs).alias("p")).select("p.layer", "ds", "p.upstream_layer")
    up = runs.groupBy(F.col("layer").alias("upstream_layer"), "ds").agg(
        F.count_if(F.col("state") == "success").alias("n_ok"),
        F.max(_latest("state")).alias("last"),
    )
    return grid.join(up, ["upstream_layer", "ds"], "left").select(
        "layer",
        "ds",
        "upstream_layer",
        F.coalesce(F.col("n_ok") > 0, F.lit(False)).alias("ready"),
        F.col("last.state").alias("last_state"),
    )


def committed_days(runs: DataFrame, layer: str) -> DataFrame:
    """Days (column ``ds``) on which ``layer`` has a successful run."""
    return runs.where((F.col("layer") == layer) & (F.col("state") == "success")).select("ds").distinct()


def ledger_row_reconcile(runs: DataFrame, raw: DataFrame, facts: DataFrame) -> DataFrame:
    present = (
        raw.groupBy("ds").agg(F.count(F.lit(1)).alias("present_rows")).withColumn("layer", F.lit("raw"))
        .unionByName(
            facts.groupBy("ds").agg(F.count(F.lit(1)).alias("present_rows")).withColumn("layer", F.lit("ods"))
        )
    )
    layer_runs = runs.where(F.col("layer").isin("raw", "ods"))
    reported = layer_runs.groupBy("layer", "ds").agg(
        F.max(F.when(F.col("state") == "success", _latest("row_count"))).alias("ok")
    )
    j = present.join(reported, ["layer", "ds"], "full")
    rep = F.col("ok.row_count")
    pres = F.coalesce("present_rows", F.lit(0)).cast("bigint")
    return j.select(
        "layer",
        "ds",
        pres.alias("present_rows"),
        rep.alias("reported_rows"),
        F.coalesce(rep == pres, F.lit(False)).alias("matches"),
    )


def summary_calendar_gaps(
    spark: SparkSession, facts: DataFrame, summary: DataFrame, depth: DataFrame, runs: DataFrame, first, last
) -> DataFrame:
    a, b = M.check_range(first, last)
    days = M.calendar(spark, a, b, "ds")
    s = summary.select(F.date_add(SUMMARY_KEY, 1).alias("ds")).distinct().withColumn("summary_present", F.lit(True))
    d = depth.select(F.col("activity_date").alias("ds")).distinct().withColumn("depth_present", F.lit(True))
    o = committed_days(runs, "ods").withColumn("ods_committed", F.lit(True))
    n = (
        facts.where(F.col("time").between(F.lit(a), F.lit(b)))
        .groupBy(F.col("time").alias("ds"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    j = days.join(s, "ds", "left").join(d, "ds", "left").join(o, "ds", "left").join(n, "ds", "left")
    return j.select(
        "ds",
        F.coalesce("summary_present", F.lit(False)).alias("summary_present"),
        F.coalesce("depth_present", F.lit(False)).alias("depth_present"),
        F.coalesce("ods_committed", F.lit(False)).alias("ods_committed"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


REL_TOL = 1e-9


def mart_reconcile(facts: DataFrame, summary: DataFrame, depth: DataFrame) -> DataFrame:
    """Stored mart rows that a recomputation from the current facts disagrees with."""
    per = (
        facts.where(F.col("time").isNotNull())
        .groupBy(F.col("time").alias("date"))
        .agg(
            F.count("id").alias("new_total"),
            F.count_if(F.col("mag") >= F.lit(M.STRONG_MAG)).alias("new_strong"),
            F.avg(F.when(F.col("mag") >= F.lit(M.DEPTH_MIN_MAG), F.col("depth"))).alias("new_depth"),
            F.lit(True).alias("has_facts"),
        )
    )
    s = summary.select(
        F.col("calculation_date").alias("date"),
        F.col("total_events_24h").alias("stored_total"),
        F.col("strong_events_24h_ge_5_0").alias("stored_strong"),
    ).join(per, "date", "left")
    nt = F.coalesce("new_total", F.lit(0))
    ns = F.coalesce("new_strong", F.lit(0))
    s_bad = s.where((F.col("stored_total") != nt) | (F.col("stored_strong") != ns)).select(
        F.lit("summary").alias("mart"),
        "date",
        "stored_total",
        "stored_strong",
        F.lit(None).cast("double").alias("stored_depth"),
        nt.cast("bigint").alias("new_total"),
        ns.cast("bigint").alias("new_strong"),
        F.lit(None).cast("double").alias("new_depth"),
        F.lit("differs").alias("status"),
    )
    d = depth.select(F.col("activity_date").alias("date"), F.col("avg_depth_km").alias("stored_depth")).join(
        per, "date", "left"
    )
    a, b = F.col("stored_depth"), F.col("new_depth")
    differs = (a.isNull() != b.isNull()) | (
        a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(REL_TOL) * F.greatest(F.abs(a), F.abs(b)))
    )
    no_facts = F.col("has_facts").isNull()
    d_bad = d.where(no_facts | differs).select(
        F.lit("depth").alias("mart"),
        "date",
        F.lit(None).cast("bigint").alias("stored_total"),
        F.lit(None).cast("bigint").alias("stored_strong"),
        "stored_depth",
        F.lit(None).cast("bigint").alias("new_total"),
        F.lit(None).cast("bigint").alias("new_strong"),
        F.when(~no_facts, b).alias("new_depth"),
        F.when(no_facts, "no_facts").otherwise("differs").alias("status"),
    )
    return s_bad.unionByName(d_bad)


def fact_key_violations(facts: DataFrame) -> DataFrame:
    """(load day, id) pairs with a NULL id or more than one row, and their exact repeats."""
    per = facts.groupBy("ds", "id").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = per.where(F.col("id").isNull() | (F.col("n_rows") > 1))
    copies = (
        facts.groupBy(*FACT_TABLE_NAMES)
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .groupBy("ds", "id")
        .agg(F.sum(F.col("c") - 1).alias("exact_repeats"))
    )
    on = (bad["ds"] == copies["ds"]) & bad["id"].eqNullSafe(copies["id"])
    return bad.join(copies, on, "left").select(
        bad["ds"],
        bad["id"],
        "n_rows",
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.when(bad["id"].isNull(), "missing_id").otherwise("repeated_id").alias("reason"),
    )


def summary_candidate_check(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of the merged summary that would break the key or not-null rules."""
    merged = M.merge_by_key(stored.select(candidates.columns), candidates, SUMMARY_KEY)
    v = key_violations(merged, SUMMARY_KEY, SUMMARY_COUNTS)
    return v.select(SUMMARY_KEY, "n_rows", "null_counts")
