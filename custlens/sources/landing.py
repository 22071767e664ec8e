"""Landed JSON-Lines files: validate each line, quarantine the bad ones, type the good ones.

Lines come as ``file_name, line_no, line``.  The second path segment of the
file name tells the kind (``landing/events/...`` or ``landing/trades/...``).
A line is parsed once, as one strict JSON object whose values keep their JSON
types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.json import (
    json_double,
    json_field,
    json_is_integer,
    json_is_number,
    json_is_string,
    json_long,
    json_text,
    read_json,
)
from custlens.functions.times import parse_time_text

# Rejection reasons, in the order the checks run.
REASONS = ("not_json", "bad_id", "bad_user", "bad_field", "bad_time")


def line_kind(file_name: Column | str = "file_name") -> Column:
    """'events' or 'trades': the second segment of the landed file path."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.split(c, "/").getItem(1)


def _trimmed() -> Column:
    return F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")


def _checked(lines: DataFrame, field: str, field_ok, time_key: str) -> DataFrame:
    """Lines that aren't empty, with ``reason`` and the parsed ``fields``: id, user, value and time."""

    def check(doc: Column) -> Column:
        id_, user, value, time = (json_field(doc, name) for name in ("id", "userId", field, time_key))
        parsed = parse_time_text(json_text(time))
        reason = (
            F.when(~json_is_integer(id_), "bad_id")
            .when(~json_is_integer(user), "bad_user")
            .when(~field_ok(value), "bad_field")
            .when(parsed.isNull(), "bad_time")
            .otherwise("")
        )
        return F.struct(
            reason.alias("reason"), json_long(id_).alias("id"), json_long(user).alias("user"),
            value.alias("value"), parsed.alias("time"),
        )

    read = lines.select("file_name", "line_no", "line", _trimmed().alias("text")).where(F.col("text") != "")
    read = read.select("file_name", "line_no", "line", read_json("text", check).alias("fields"))
    return read.withColumn("reason", F.nullif(F.coalesce("fields.reason", F.lit("not_json")), F.lit("")))


def checked_event_lines(lines: DataFrame) -> DataFrame:
    """Non-empty event lines with ``reason`` (NULL when valid) and the parsed fields."""
    events = lines.where(F.col("file_name").startswith("landing/events/"))
    return _checked(events, "name", json_is_string, "eventTime")


def checked_trade_lines(lines: DataFrame) -> DataFrame:
    """Non-empty trade lines with ``reason`` (NULL when valid) and the parsed fields."""
    trades = lines.where(F.col("file_name").startswith("landing/trades/"))
    return _checked(trades, "amount", json_is_number, "payTime")


def _first_per_id(valid: DataFrame) -> DataFrame:
    """One row per id: the valid line with the smallest (file_name, line_no)."""
    firsts = valid.groupBy("_id").agg(F.min(F.struct("file_name", "line_no", "_row")).alias("_f"))
    return firsts.select("_f._row.*", F.col("_f.file_name"), F.col("_f.line_no"))


def typed_events(checked: DataFrame) -> DataFrame:
    """Valid event lines as typed events, one per id: event_id, name, user_id, event_time, file_name, line_no."""
    valid = checked.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        F.col("fields.id").alias("_id"),
        F.struct(
            F.col("fields.id").alias("event_id"),
            json_text(F.col("fields.value")).alias("name"),
            F.col("fields.user").alias("user_id"),
            F.col("fields.time").alias("event_time"),
        ).alias("_row"),
    )
    return _first_per_id(valid)


def typed_trades(checked: DataFrame) -> DataFrame:
    """Valid trade lines as typed trades, one per id: trade_id, user_id, pay_time, amount, file_name, line_no."""
    valid = checked.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        F.col("fields.id").alias("_id"),
        F.struct(
            F.col("fields.id").alias("trade_id"),
            F.col("fields.user").alias("user_id"),
            F.col("fields.time").alias("pay_time"),
            json_double(F.col("fields.value")).alias("amount"),
        ).alias("_row"),
    )
    return _first_per_id(valid)


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected lines with their reason: file_name, line_no, line (raw text), reason."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
