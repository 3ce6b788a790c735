"""DuckDB expressions that restate the lenient time parse, for cross-engine checks.

The check SQL beside each query reads the same Parquet tables in DuckDB and
must agree with the Spark result. Times are handled in UTC explicitly, so
the check does not depend on the DuckDB session's zone.
"""

from __future__ import annotations

_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
_ISO_PLAIN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def parsed_time(col: str) -> str:
    """DuckDB TIMESTAMPTZ of a feed time text, NULL when unusable."""
    s = f"trim({col})"
    utc = "timezone('UTC', {})"
    return f"""(CASE
  WHEN regexp_matches({s}, '{_ISO_ZONED}') THEN try_cast({s} AS TIMESTAMPTZ)
  WHEN regexp_matches({s}, '{_ISO_PLAIN}') THEN {utc.format(f"try_cast({s} AS TIMESTAMP)")}
  WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN {utc.format(f"try_strptime({s}, '%Y-%m-%d')")}
  WHEN regexp_matches({s}, '^\\d{{9,10}}$') THEN to_timestamp(CAST({s} AS BIGINT))
  WHEN regexp_matches({s}, '^\\d{{14}}$') THEN {utc.format(f"try_strptime({s}, '%Y%m%d%H%M%S')")}
  WHEN regexp_matches({s}, '^\\d{{8}}$') THEN {utc.format(f"try_strptime({s}, '%Y%m%d')")}
  WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
    THEN {utc.format(f"try_strptime({s}, '%d/%m/%Y %H:%M:%S')")}
  WHEN regexp_matches({s}, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*, \\d{{2}} [A-Z][a-z]{{2}} \\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} GMT$')
    THEN {utc.format(f"try_strptime(regexp_replace({s}, '^[A-Za-z]+, ', ''), '%d %b %Y %H:%M:%S GMT')")}
END)"""


def utc_date(ts_sql: str) -> str:
    """DuckDB UTC calendar day of a TIMESTAMPTZ expression."""
    return f"CAST(timezone('UTC', {ts_sql}) AS DATE)"
