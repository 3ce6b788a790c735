"""Reading the lake's snapshot tables: one Parquet table per name under a folder.

The project's tables (``quake_feed``, ``quake_facts``, ``feed_responses``,
``load_runs``, ``summary_mart``, ``depth_mart``) are read with their fixed
schemas, so a file whose writer inferred other types, or that lacks a column,
fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.schemas import (
    DEPTH_SCHEMA,
    FACT_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    LEDGER_SCHEMA,
    NETWORK_REPORT_SCHEMA,
    RAW_SCHEMA,
    SUMMARY_SCHEMA,
)
from tremorlake.session import use_utc

SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "quake_feed": RAW_SCHEMA,
    "quake_facts": FACT_SCHEMA,
    "feed_responses": FEED_RESPONSE_SCHEMA,
    "network_reports": NETWORK_REPORT_SCHEMA,
    "load_runs": LEDGER_SCHEMA,
    "summary_mart": SUMMARY_SCHEMA,
    "depth_mart": DEPTH_SCHEMA,
}


def snapshot_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_snapshot(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """The table ``name`` under ``tables_dir``, with its fixed schema when it has one.

    ``check`` looks for its columns in one file; jobs that check the files they need leave it out.
    """
    use_utc(spark)
    reader = spark.read
    schema = SNAPSHOT_SCHEMAS.get(name)
    if schema is not None and check:
        found = spark.read.parquet(snapshot_path(tables_dir, name)).columns
        lacking = [c for c in schema.names if c not in found]
        if lacking:
            raise ValueError(f"{name} lacks column(s): {', '.join(lacking)}")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(snapshot_path(tables_dir, name))
    return df.select(*schema.names) if schema is not None else df


def require_in_every_file(rows: DataFrame, schema: T.StructType) -> None:
    """Fail if a file that ``rows`` come from lacks a column; read together with others it would give NULLs.

    For the rows of a few days this looks at the footers of those days' files only.
    """
    for file in rows.select(F.input_file_name().alias("f")).distinct().collect():
        found = rows.sparkSession.read.parquet(file["f"]).columns
        lacking = [c for c in schema.names if c not in found and f"/{c}=" not in file["f"]]
        if lacking:
            raise ValueError(f"{file['f']} lacks column(s): {', '.join(lacking)}")


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshot(spark, tables_dir, "quake_feed")


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshot(spark, tables_dir, "quake_facts")
