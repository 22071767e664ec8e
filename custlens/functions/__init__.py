"""Column expressions shared by the jobs: time text parsing, JSON reading, ratios."""

from custlens.functions.times import day_label, days_between, parse_time_text, utc_date
from custlens.functions.json import (
    json_is_integer,
    json_is_number,
    json_is_string,
    json_object,
    json_type,
)
from custlens.functions.ratios import ratio

__all__ = [
    "day_label",
    "days_between",
    "parse_time_text",
    "utc_date",
    "json_is_integer",
    "json_is_number",
    "json_is_string",
    "json_object",
    "json_type",
    "ratio",
]
