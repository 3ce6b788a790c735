"""Beginning the history before the feed does: facts and marts from the networks' archive of earlier years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import marts as M
from tremorlake.operators.tables import Lake, read_depth, read_facts, read_summary, record_commits, replace_partitions
from tremorlake.plans.loads import FACT_PARTITIONS, seed_facts
from tremorlake.plans.marts import run_backfill_depth, run_backfill_summary, seeded_lake
from tremorlake.plans.network_reports import unified_network_catalogue
from tremorlake.schemas import FACT_SCHEMA
from tremorlake.session import stored, use_utc
from tremorlake.sources import snapshots


def archive_facts(events: DataFrame, reports: DataFrame, first_day: dt.date) -> DataFrame:
    """One fact for each event of the unified catalogue before ``first_day``, loaded on the day it happened.

    The network and the horizontal error are those of the event's preferred report.
    """
    day = F.to_date("origin_time")
    preferred = reports.select(F.col("report_id").alias("preferred_id"), "net", "horizontal_error")
    known = events.where(day < F.lit(first_day)).join(preferred, "preferred_id").select(
        day.alias("ds"), day.alias("time"), "latitude", "longitude", "depth", "mag", "mag_type", "net", "horizontal_error",
        F.concat(F.lit("archive-"), "event_id").alias("id"),
    )
    return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA])


def load_archive(spark: SparkSession, lake: Lake, archived: DataFrame, first_day: dt.date, now=None) -> None:
    """Replace all load days before ``first_day`` with ``archived`` facts, then write both marts for their range of dates.

    Later load days stay as they are. Each loaded day is recorded in the run ledger. A second
    load with the same ``now`` changes nothing.
    """
    use_utc(spark)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    earlier = read_facts(spark, lake).select("ds").unionByName(archived.select("ds")).where(F.col("ds") < F.lit(first_day))
    days = [r["ds"] for r in earlier.distinct().collect()]  # bounded by the calendar
    counts = replace_partitions(spark, archived, lake.facts, FACT_PARTITIONS, days) if days else {}
    loaded = {day: n for day, n in counts.items() if n}
    record_commits(spark, lake, "ods", loaded, started)
    if loaded:
        first, last, one = min(loaded), max(loaded), dt.timedelta(days=1)
        # Both marts are checked and then written: four passes over what they need, not over all the days' small files.
        dated = read_facts(spark, lake).where(F.col("time").between(F.lit(first), F.lit(last)))
        facts = stored(dated.select("time", "id", "mag", "depth"), "archive-mart-facts")
        # The run of a day writes the summary of the day before.
        run_backfill_summary(spark, facts, lake, first + one, last + one, now)
        run_backfill_depth(spark, facts, lake, first, last)


def archive_history_load(spark: SparkSession, tables_dir: str, first_day="2025-10-01", now=None, lake: Lake | None = None) -> DataFrame:
    """Both marts by date after the archive was loaded (default: stamped at the scheduled run of ``first_day``).

    Without a ``lake``, a new one starts from the snapshots of the facts and the marts.
    """
    first_day = M.as_date(first_day)
    if lake is None:
        lake = seeded_lake(spark, tables_dir, "archive_history_load")
        seed_facts(spark, lake, snapshots.facts(spark, tables_dir))
    reports = snapshots.read_snapshot(spark, tables_dir, "network_reports")
    archived = stored(archive_facts(unified_network_catalogue(spark, tables_dir), reports, first_day), "archive-facts")
    load_archive(spark, lake, archived, first_day, now or M.scheduled_stamp(first_day))
    return M.marts_by_date(read_summary(spark, lake), read_depth(spark, lake))
