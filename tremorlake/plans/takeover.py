"""Taking over a raw lake of one Parquet file per day, whose types were inferred day by day.

The files are ``<day>/<day>_00-00-00.parquet``. A column of numbers may be whole numbers in
one file, doubles in the next and text in a third. Files with the same types are read
together, so Spark reads them in as few scans as there are kinds of files.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.operators.swap import Folders
from tremorlake.operators.tables import RAW_STORED_SCHEMA, Lake, read_raw, record_commits, replace_partitions
from tremorlake.plans.loads import RAW_CODEC, RAW_PARTITIONS, as_dates
from tremorlake.schemas import FEED_COLUMNS, FEED_NAMES, FEED_NUMERIC
from tremorlake.session import new_run_root, use_utc
from tremorlake.sources.feed_csv import NUMBER

REPORT_SCHEMA = "ds date, file string, missing array<string>, file_rows long, imported long, quarantined long"
#: Kinds of files that one write reads at most, which keeps plans small.
KINDS_AT_ONCE = 40


def day_files(spark: SparkSession, old_root: str, days=None) -> dict[dt.date, str]:
    """The file of each day (default: all) that the old lake holds."""
    folders = Folders(spark, old_root)
    names = [d.isoformat() for d in as_dates(days)] if days is not None else folders.names(old_root)
    return {
        dt.date.fromisoformat(day): f"{old_root}/{day}/{day}_00-00-00.parquet"
        for day in names if folders.exists(f"{old_root}/{day}/{day}_00-00-00.parquet")
    }


def _number(name: str, found: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    if not isinstance(found, T.StringType):
        return c.cast("double")
    return F.when(c.rlike(NUMBER) | (c == "NaN"), c.try_cast("double"))


def _text(name: str, found: T.DataType) -> Column:
    """A column's text; times that were inferred from text become text in the feed's own form again."""
    c = F.col(f"`{name}`")
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'") if isinstance(found, (T.TimestampType, T.TimestampNTZType)) else c.cast("string")


def typed_rows(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Rows of files with the same types as the raw layer has them, and ``reason``: the first number column with a non-number."""
    found = {f.name: f.dataType for f in schema}
    words = [n for n in FEED_NUMERIC if isinstance(found[n], T.StringType)]
    broken = [F.when((F.col(f"`{n}`") != "") & ~F.col(f"`{n}`").rlike(NUMBER) & (F.col(f"`{n}`") != "NaN"), F.lit(f"not_a_number:{n}")) for n in words]
    record = F.to_json(F.struct(*[F.col(f"`{n}`") for n in FEED_NAMES])) if words else F.lit(None).cast("string")
    day = F.regexp_extract("_metadata.file_path", r"(\d{4}-\d{2}-\d{2})/[^/]+$", 1).cast("date")
    return spark.read.schema(schema).parquet(*files).select(
        day.alias("ds"),
        *[(_number if isinstance(t, T.DoubleType) else _text)(n, found[n]).alias(n) for n, t in FEED_COLUMNS],
        F.lit(None).cast("string").alias("extra"), F.coalesce(*broken, F.lit(None).cast("string")).alias("reason"), record.alias("record"),
    )


def _per_day(rows: DataFrame) -> dict[dt.date, int]:
    return {r["ds"]: r["count"] for r in rows.groupBy("ds").count().collect()}


def import_old_lake(spark: SparkSession, old_root: str, lake: Lake, days=None) -> DataFrame:
    """Bring the days (default: all) of an old lake into the typed raw layer, replacing them there; returns a report per day.

    The old files stay as they are. A file that lacks a feed column is left out, and the report
    names the column. Rows with a word in a column of numbers go to the side table ``old_lake``
    as JSON. A day is recorded in the run ledger if imported and quarantined rows together are as many as its file has.
    """
    use_utc(spark)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    files = day_files(spark, old_root, days)
    with ThreadPoolExecutor(16) as pool:
        schemas = dict(zip(files, pool.map(lambda file: spark.read.parquet(file).schema, files.values())))
    missing = {day: [n for n in FEED_NAMES if n not in schemas[day].names] for day in files}
    kinds = defaultdict(list)
    for day in files:
        if not missing[day]:
            kinds[tuple(schemas[day][n].dataType.simpleString() for n in FEED_NAMES)].append(day)
    imported, quarantined, in_file = {}, {}, {}
    alike = list(kinds.values())
    for start in range(0, len(alike), KINDS_AT_ONCE):
        groups = alike[start:start + KINDS_AT_ONCE]
        own = [day for group in groups for day in group]
        rows = reduce(DataFrame.unionByName, [
            typed_rows(spark, [files[d] for d in group], T.StructType([schemas[group[0]][n] for n in FEED_NAMES])) for group in groups
        ])
        good = rows.where(F.col("reason").isNull()).select(*RAW_STORED_SCHEMA.names)
        imported |= replace_partitions(spark, good, lake.raw, RAW_PARTITIONS, own, RAW_CODEC)
        bad = rows.where(F.col("reason").isNotNull()).select("ds", "reason", "record")
        quarantined |= replace_partitions(spark, bad, lake.quarantine("old_lake"), RAW_PARTITIONS, own)
        # Counted apart from the import: no column is read for this, only the files' own row counts.
        day = F.regexp_extract("_metadata.file_path", r"(\d{4}-\d{2}-\d{2})/[^/]+$", 1).cast("date").alias("ds")
        in_file |= _per_day(spark.read.schema("id string").parquet(*[files[d] for d in own]).select(day))
    complete = {d: n for d, n in imported.items() if n + quarantined[d] == in_file.get(d, 0)}
    record_commits(spark, lake, "raw", complete, started)
    report = [(d, files[d], missing[d], in_file.get(d), imported.get(d), quarantined.get(d)) for d in sorted(files)]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def imported_raw_layer(spark: SparkSession, old_root: str, lake: Lake | None = None) -> DataFrame:
    """The raw layer of ``lake`` (default: a new one) after all days of an old lake were imported."""
    lake = lake or Lake(new_run_root(spark, "old_lake_import"))
    import_old_lake(spark, old_root, lake)
    return read_raw(spark, lake)
