"""Tables of the lake: layout, creation, day replacement, keyed upserts, checks.

All writes go through Spark's Parquet writer. Replaced days are written beside
the table and change places with the old ones as whole folders
(``tremorlake.operators.swap``), so a run that is stopped leaves each day old or
new. Upserting keys uses dynamic partition overwrite: keyed marts are partitioned
by their date key, which makes an upsert an overwrite that never reads the target.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.operators.swap import moved_aside, staging, swap_in
from tremorlake.schemas import (
    DEPTH_KEY,
    DEPTH_SCHEMA,
    FACT_SCHEMA,
    FACT_TABLE_NAMES,
    LEDGER_SCHEMA,
    RAW_NAMES,
    RAW_SCHEMA,
    SUMMARY_COUNTS,
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
)
from tremorlake.session import stored

RAW_STORED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("extra", T.StringType())])


@dataclass(frozen=True)
class Lake:
    """Locations of the lake's tables under one root URI, and their catalog names."""

    root: str
    ods_namespace: str = "ods"
    dm_namespace: str = "dm"
    register: bool = False

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/quake_feed"

    @property
    def facts(self) -> str:
        return f"{self.root}/ods/quake_facts"

    @property
    def summary(self) -> str:
        return f"{self.root}/dm/summary_mart"

    @property
    def depth(self) -> str:
        return f"{self.root}/dm/depth_mart"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Hadoop path exists (any file system the cluster can reach)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a Parquet table with a fixed schema, columns in schema order.

    Where a stopped replacement has moved a day aside and not yet put in the new one, the old one is read.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path).select(*schema.names)
    for folder in moved_aside(spark, path):
        home = folder.rsplit("/", 1)[0]
        rows = rows.unionByName(spark.read.schema(schema).option("basePath", home).parquet(folder).select(*schema.names))
    return rows


def read_raw(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.raw, RAW_STORED_SCHEMA).select(*RAW_NAMES)


def read_facts(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.facts, FACT_SCHEMA)


def read_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.summary, SUMMARY_SCHEMA)


def read_depth(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.depth, DEPTH_SCHEMA)


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.ledger, LEDGER_SCHEMA)


# Table name -> (path attribute, schema, partition columns, namespace attribute)
TABLES: dict[str, tuple[str, T.StructType, tuple[str, ...], str]] = {
    "quake_facts": ("facts", FACT_SCHEMA, ("ds", "time"), "ods_namespace"),
    "summary_mart": ("summary", SUMMARY_SCHEMA, (SUMMARY_KEY,), "dm_namespace"),
    "depth_mart": ("depth", DEPTH_SCHEMA, (DEPTH_KEY,), "dm_namespace"),
}


def _ddl(schema: T.StructType) -> str:
    """Column definitions; the summary's counts are NOT NULL, and its audit stamp defaults to the write time."""
    rules = dict.fromkeys(SUMMARY_COUNTS, " NOT NULL") | {"created_at": " DEFAULT localtimestamp()"}
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{rules.get(f.name, '')}" for f in schema.fields)


def ensure_tables(spark: SparkSession, lake: Lake) -> None:
    """Create namespaces and the fact and mart tables when absent; never alter existing ones.

    A table that exists keeps its rows and schema. An absent one is created
    empty. When the lake is registered, its namespaces and tables are also
    created in the session catalog if absent.
    """
    if lake.register:
        for ns, sub in ((lake.ods_namespace, "ods"), (lake.dm_namespace, "dm")):
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{lake.root}/{sub}'")
    for name, (attr, schema, parts, ns_attr) in TABLES.items():
        path = getattr(lake, attr)
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(
                *parts
            ).parquet(path)
        if not lake.register:
            continue
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name(lake, name)} ({_ddl(schema)}) "
            f"USING parquet PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'"
        )
        # A table made over rows that were there learns of their partitions.
        spark.sql(f"MSCK REPAIR TABLE {table_name(lake, name)}")


def _partition_text(v) -> str:
    if v is None:
        return "__HIVE_DEFAULT_PARTITION__"
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return str(v)


def clustered(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """``rows`` gathered by their partition values before a partitioned write.

    The ``rebalance`` hint shuffles by the partition columns, so each
    partition folder gets few files instead of one per writing task; AQE
    coalesces small groups and splits a large one (a swarm day) into
    several tasks of the advisory size, so no folder lands in one task.
    """
    return rows.hint("rebalance", *partition_cols)


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    replace_values: Iterable,
    compression: str | None = None,
) -> dict:
    """Replace every partition whose first column is in ``replace_values`` with ``rows``.

    The new rows are written beside the table, so ``rows`` may read what they replace.
    Then whole folders of the first column change places; one without new rows ends up
    absent. Other partitions are untouched. A run that is stopped at any step leaves each
    folder old or new, and the next write finishes it. Returns the new row count per value.
    """
    first = partition_cols[0]
    replace_values = sorted(set(replace_values))
    staged = staging(path)
    writer = clustered(rows.where(F.col(first).isin(replace_values)), partition_cols).write
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy(*partition_cols).parquet(staged.new())
    written = read_table(spark, staged.new(), T.StructType([rows.schema[first]]))
    counts = dict.fromkeys(replace_values, 0) | {r[0]: r[1] for r in written.groupBy(first).count().collect()}
    swap_in(spark, staged, [f"{first}={_partition_text(v)}" for v in replace_values])
    return counts


def key_violations(rows: DataFrame, key: str, not_null: Sequence[str] = ()) -> DataFrame:
    """Keys that are NULL, repeat, or carry a NULL in a not-null column.

    One row per key value (NULL is one value): n_rows and null_counts.
    """
    null_any: Column = F.lit(False)
    for c in not_null:
        null_any = null_any | F.col(c).isNull()
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(null_any).alias("null_counts"))
        .where(F.col(key).isNull() | (F.col("n_rows") > 1) | (F.col("null_counts") > 0))
    )


class ConstraintViolation(ValueError):
    """A write was refused because its rows break a key or not-null rule."""


def check_keys(rows: DataFrame, key: str, not_null: Sequence[str] = ()) -> None:
    bad = key_violations(rows, key, not_null).limit(5).collect()
    if bad:
        raise ConstraintViolation(f"refusing write: key/not-null violations on {key}: {bad}")


def upsert_by_date_key(
    rows: DataFrame, path: str, key: str, not_null: Sequence[str] = ()
) -> None:
    """Upsert rows into a mart partitioned by its date key.

    The new row for a key replaces the old one, even when its values are
    NULL; other keys keep their rows. NULL or repeated keys, or NULLs in
    ``not_null`` columns, refuse the write and leave the table unchanged.
    """
    check_keys(rows, key, not_null)
    (
        clustered(rows, [key]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def table_name(lake: Lake, name: str) -> str:
    """A table's quoted name in the session catalog."""
    return f"`{getattr(lake, TABLES[name][3])}`.`{name}`"


def insert_new_keys(spark: SparkSession, rows: DataFrame, table: str, key: str, not_null: Sequence[str] = ()) -> None:
    """Insert rows into a catalog table, naming only their own columns; the table's defaults fill the others.

    NULL or repeated keys, NULLs in ``not_null`` columns and keys that the table already
    has refuse the insert and leave the table unchanged.
    """
    rows = stored(rows, "insert")
    check_keys(rows, key, not_null)
    known = rows.join(spark.table(table).select(key), key, "left_semi").limit(5).collect()
    if known:
        raise ConstraintViolation(f"refusing insert: {table} already has {known}")
    rows.createOrReplaceTempView("_new_rows")
    names = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM _new_rows")
    spark.catalog.dropTempView("_new_rows")


def seed_table(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write a snapshot of an existing table as the starting state of a lake table."""
    clustered(rows, partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)


def record_commits(
    spark: SparkSession, lake: Lake, layer: str, counts: dict, started_at: dt.datetime
) -> None:
    """Append one success row per committed day to the run ledger."""
    if not counts:
        return
    tries = {
        r["ds"]: r["n"]
        for r in read_ledger(spark, lake)
        .where((F.col("layer") == layer) & F.col("ds").isin(list(counts)))
        .groupBy("ds")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    base = time.time_ns() // 1000
    rows = [
        (base + i, layer, d, tries.get(d, 0) + 1, "success", started_at, ended, int(n))
        for i, (d, n) in enumerate(sorted(counts.items()))
    ]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(lake.ledger)


__all__ = [
    "FACT_TABLE_NAMES",
    "SUMMARY_COUNTS",
    "Lake",
    "ensure_tables",
    "replace_partitions",
    "upsert_by_date_key",
    "key_violations",
    "check_keys",
    "record_commits",
]
