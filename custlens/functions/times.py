"""Time handling for raw producer text.

Producers send times as text in several layouts: ``2024-03-05 14:07:33``,
unpadded ``2024-3-5 14:7:33``, with a fraction ``...:33.123456``, ISO style
``2024-03-05T14:07:33.123`` or a bare date ``2024-3-5`` (midnight).  Everything
else (``N/A``, ``yesterday``, ``2024-13-45``, ``03/05/2024 10:15``, a zone
suffix, empty text) is not a time.  All times are UTC wall-clock.

The parser is one ``rlike`` and one ``try_to_timestamp`` with a constant
pattern: it stays inside whole-stage codegen, never raises under ANSI mode, and
rejects impossible dates such as February 30 or second 60.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: year-month-day, optionally a space or 'T' and hour:minute:second,
# optionally a fraction of a second.  Month, day and time fields may be unpadded.
TIME_TEXT_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c: Column | str, keep_fraction: bool = False) -> Column:
    """Parse raw time text as a UTC ``TIMESTAMP``; NULL when it is not a time.

    The text is first checked against :data:`TIME_TEXT_PATTERN`, then parsed
    with one constant unpadded pattern (``y-M-d H:m:s``), which rejects
    impossible dates and times.  By default the fraction of a second is
    dropped, as the analysis jobs do; with ``keep_fraction=True`` it is kept to
    the microsecond (longer fractions are truncated).
    """
    text = _col(c)
    seconds_text = F.regexp_replace(F.substring_index(text, ".", 1), "T", " ")
    full = F.when(F.length(seconds_text) <= 10, F.concat(seconds_text, F.lit(" 0:0:0"))).otherwise(
        seconds_text
    )
    ts = F.try_to_timestamp(full, F.lit("y-M-d H:m:s"))
    if keep_fraction:
        frac = F.regexp_extract(text, r"\.(\d+)\z", 1)
        micros = F.when(frac != "", F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long")).otherwise(F.lit(0))
        ts = F.timestamp_micros(F.unix_micros(ts) + micros)
    return F.when(text.rlike(TIME_TEXT_PATTERN), ts)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(_col(c))


def day_label(c: Column | str) -> Column:
    """Day of a timestamp as text, ``yyyy-MM-dd 00:00:00``, as funnel reports print it."""
    return F.date_format(F.date_trunc("day", _col(c)), "yyyy-MM-dd HH:mm:ss")


def days_between(start: Column | str, as_of: Column | str) -> Column:
    """Calendar days from the date of ``start`` to ``as_of``; negative for later dates."""
    as_of_col = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    return F.datediff(as_of_col, F.to_date(_col(start))).cast("int")


def duckdb_time_sql(expr: str, keep_fraction: bool = False) -> str:
    """The same parsing rule in DuckDB SQL, used by the reference queries in tests."""
    pattern = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?)?$"
    body = (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN "
        f"try_strptime(CASE WHEN length({expr}) <= 10 THEN {expr} || ' 0:0:0' "
        f"ELSE regexp_replace(regexp_replace({expr}, 'T', ' '), '\\.\\d+$', '') END, "
        f"'%Y-%m-%d %H:%M:%S') END"
    )
    if not keep_fraction:
        return f"({body})"
    frac = (
        f"CASE WHEN regexp_matches({expr}, '\\.\\d+$') THEN "
        f"CAST(rpad(left(regexp_extract({expr}, '\\.(\\d+)$', 1), 6), 6, '0') AS BIGINT) ELSE 0 END"
    )
    return f"(({body}) + to_microseconds({frac}))"
