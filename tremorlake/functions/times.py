"""Lenient parsing of the feed's origin and revision time texts.

Each accepted layout is guarded by a regular expression before it is parsed,
so text that only resembles a timestamp (a bare clock time, words) never
reaches Spark's permissive default parser. Every branch uses built-in
functions and stays inside whole-stage code generation. Results are UTC
instants; the session zone must be UTC (see ``tremorlake.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time with T or a blank, optional fraction, and Z, an offset or nothing.
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_EPOCH = r"^\d{9,10}$"
_COMPACT_TS = r"^\d{14}$"
_COMPACT_DATE = r"^\d{8}$"
_DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}$"
# RFC 1123: an English weekday, a comma, then dd MMM yyyy HH:mm:ss GMT.
_WEEKDAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*, "
_RFC1123 = _WEEKDAY_PREFIX + r"\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT$"


def parse_event_time(text: Column) -> Column:
    """UTC instant of a feed time text, or NULL when no accepted layout fits."""
    s = F.trim(text)
    return (
        F.when(s.rlike(_ISO), F.try_to_timestamp(s))
        .when(s.rlike(_DATE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
        .when(s.rlike(_EPOCH), F.timestamp_seconds(s.cast("long")))
        .when(s.rlike(_COMPACT_TS), F.try_to_timestamp(s, F.lit("yyyyMMddHHmmss")))
        .when(s.rlike(_COMPACT_DATE), F.try_to_timestamp(s, F.lit("yyyyMMdd")))
        .when(s.rlike(_DAY_FIRST), F.try_to_timestamp(s, F.lit("d/M/yyyy HH:mm:ss")))
        .when(
            s.rlike(_RFC1123),
            F.try_to_timestamp(
                F.regexp_replace(F.regexp_replace(s, _WEEKDAY_PREFIX, ""), " GMT$", ""),
                F.lit("dd MMM yyyy HH:mm:ss"),
            ),
        )
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant (session zone UTC)."""
    return F.to_date(ts)
