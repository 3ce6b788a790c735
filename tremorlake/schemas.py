"""Column names and types of the raw layer, the fact table and the marts.

This module is the single source of truth for names, order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of the event feed, in the order the feed publishes them,
# with the type the raw layer stores for each.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("time", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("depth", T.DoubleType()),
    ("mag", T.DoubleType()),
    ("magType", T.StringType()),
    ("nst", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("net", T.StringType()),
    ("id", T.StringType()),
    ("updated", T.StringType()),
    ("place", T.StringType()),
    ("type", T.StringType()),
    ("horizontalError", T.DoubleType()),
    ("depthError", T.DoubleType()),
    ("magError", T.DoubleType()),
    ("magNst", T.DoubleType()),
    ("status", T.StringType()),
    ("locationSource", T.StringType()),
    ("magSource", T.StringType()),
]
FEED_NAMES: list[str] = [n for n, _ in FEED_COLUMNS]
FEED_NUMERIC: list[str] = [n for n, t in FEED_COLUMNS if isinstance(t, T.DoubleType)]

# Raw layer: the load day, then the feed columns.
RAW_SCHEMA = T.StructType(
    [T.StructField("ds", T.DateType())] + [T.StructField(n, t) for n, t in FEED_COLUMNS]
)
RAW_NAMES: list[str] = ["ds"] + FEED_NAMES

# Feed names that the fact table renames to snake_case.
FACT_RENAMES: dict[str, str] = {
    "magType": "mag_type",
    "horizontalError": "horizontal_error",
    "depthError": "depth_error",
    "magError": "mag_error",
    "magNst": "mag_nst",
    "locationSource": "location_source",
    "magSource": "mag_source",
}
# Feed columns narrowed to 16-bit integers in the fact table.
FACT_SMALLINT_SOURCES: tuple[str, ...] = ("nst", "gap", "magNst")
# Feed columns that hold text timestamps and become dates in the fact table.
FACT_DATE_SOURCES: tuple[str, ...] = ("time", "updated")


def _fact_type(name: str, t: T.DataType) -> T.DataType:
    if name in FACT_DATE_SOURCES:
        return T.DateType()
    if name in FACT_SMALLINT_SOURCES:
        return T.ShortType()
    return t


FACT_COLUMNS: list[tuple[str, T.DataType]] = [
    (FACT_RENAMES.get(n, n), _fact_type(n, t)) for n, t in FEED_COLUMNS
]
FACT_NAMES: list[str] = [n for n, _ in FACT_COLUMNS]
# Stored fact table: the load day, then the 22 fact columns.
FACT_SCHEMA = T.StructType(
    [T.StructField("ds", T.DateType())] + [T.StructField(n, t) for n, t in FACT_COLUMNS]
)
FACT_TABLE_NAMES: list[str] = ["ds"] + FACT_NAMES
FACT_VIEW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FACT_COLUMNS])

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("calculation_date", T.DateType()),
        T.StructField("total_events_24h", T.LongType()),
        T.StructField("strong_events_24h_ge_5_0", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
SUMMARY_KEY = "calculation_date"
SUMMARY_COUNTS = ("total_events_24h", "strong_events_24h_ge_5_0")

DEPTH_SCHEMA = T.StructType(
    [
        T.StructField("activity_date", T.DateType()),
        T.StructField("avg_depth_km", T.DoubleType()),
    ]
)
DEPTH_KEY = "activity_date"

# Run history of the daily jobs; our own commits are appended in this shape.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
    ]
)

FEED_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("chunk_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# An archive of events as each network located them; ``magnitudes`` holds all that a network gave.
NETWORK_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("net", T.StringType()),
        T.StructField("origin_time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("horizontal_error", T.DoubleType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("mag_type", T.StringType()),
        T.StructField(
            "magnitudes",
            T.ArrayType(T.StructType([T.StructField("mag_type", T.StringType()), T.StructField("mag", T.DoubleType())])),
        ),
    ]
)
