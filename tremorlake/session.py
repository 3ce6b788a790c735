"""Session settings the jobs rely on, and where jobs keep their working tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import SparkSession


#: Spark's setting to delete an execution's shuffle files when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting to shuffle for a join again if rows were dealt by only some of its keys.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
#: Spark's setting for the most rows that go to a Python process together.
ROWS_TO_PYTHON = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def use_utc(spark: SparkSession) -> None:
    """Event dates are UTC calendar days; date cuts follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for working tables and reliable checkpoints.

    This is ``spark.checkpoint.dir`` as the session names it. Where the
    session names none, a folder under the session's warehouse directory
    (the catalog's shared table location) is taken and recorded as the
    checkpoint folder, so later jobs of the session agree on it.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/_tremorlake_shared"
        spark.conf.set("spark.checkpoint.dir", found)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(found.rstrip("/") + "/rdd")
    return found.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/tremorlake/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` materialized as a reliable checkpoint in the shared folder, cutting its lineage.

    It is persisted while the checkpoint is written, since writing the
    checkpoint files is a second job over the same plan; the returned
    DataFrame reads the checkpoint files, so the cache is dropped after.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


#: Tables that ``stored`` made in this process and that nobody has discarded.
_made: set[str] = set()


def stored(df, job: str):
    """``df`` written once as a Parquet table in the shared folder, and read back.

    Cuts the lineage and the plan: later steps read only the columns they
    use, and an executor lost afterwards costs nothing that was written. The
    shuffle files that led to the table are of no more use, and go at once.
    """
    spark, path = df.sparkSession, new_run_root(df.sparkSession, job)
    with setting(spark, CLEAN_SHUFFLES, "true"):
        df.write.parquet(path)
    _made.add(path)
    return spark.read.schema(df.schema).parquet(path)


def working_tables() -> set[str]:
    """The tables that ``stored`` has made so far and that are still there."""
    return set(_made)


def discard(spark: SparkSession, tables: Iterable[str]) -> None:
    """Delete tables of ``stored`` that nothing reads any more; anything else is left alone."""
    for path in set(tables) & _made:
        at = spark._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)
        _made.discard(path)


def tables_read(*dfs) -> set[str]:
    """Those of ``working_tables`` that the DataFrames read."""
    files = {file for df in dfs for file in df.inputFiles()}
    return {t for t in _made if any(f"{t.split('://')[-1].lstrip('/')}/" in file for file in files)}


@contextmanager
def only_results_stay(spark: SparkSession, results: list) -> Iterator[None]:
    """Discard what is stored inside the block, but for the tables that the DataFrames put into ``results`` read."""
    before = working_tables()
    yield
    discard(spark, working_tables() - before - tables_read(*results))
