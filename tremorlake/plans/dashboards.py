"""Delivering the facts to dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators import star
from tremorlake.session import new_run_root
from tremorlake.sources import snapshots


def bi_star_schema(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Members of all dimensions with their keys and numbers of facts, after the facts were delivered as a star schema.

    The tables are under ``root`` (default: a new run folder). With tables there, keys stay and members are added.
    """
    facts = snapshots.facts(spark, tables_dir)
    root = root or new_run_root(spark, "bi_star_schema")
    star.load_star(spark, root, facts)
    return star.member_counts(spark, root, facts)


BI_STAR_SCHEMA_MEMBERS_SQL = """
SELECT 'network' AS dimension, net AS member, count(*) AS n_facts FROM quake_facts GROUP BY ALL
UNION ALL SELECT 'event_type', type, count(*) FROM quake_facts GROUP BY ALL
UNION ALL SELECT 'mag_type', mag_type, count(*) FROM quake_facts GROUP BY ALL
UNION ALL SELECT 'status', status, count(*) FROM quake_facts GROUP BY ALL
"""
