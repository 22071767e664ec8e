"""Keeping one row per key: latest correction, first arrival, re-sent copies.

All of these are grouped aggregations (``max_by`` / ``min_by`` over a struct of
the row), not windows: Spark combines partially on the map side, so a key that
repeats many times is reduced before the shuffle, and only one row per key and
partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value(s).

    Rows that tie on the key and the order columns must be copies of each other
    (the tables promise it), so the choice among them does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    ordering = F.struct(*[F.col(c) for c in orders]) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.max_by(_row(df, keys), ordering).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value(s)."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    ordering = F.struct(*[F.col(c) for c in orders]) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.min_by(_row(df, keys), ordering).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def first_arrival(events: DataFrame, key: str = "event_id", arrival: str = "ingest_time") -> DataFrame:
    """One row per event id: its earliest delivery."""
    return earliest_per_key(events, key, arrival)


def drop_resent_copies(
    events: DataFrame,
    content: Sequence[str] = ("user_id", "name", "event_time", "props"),
    key: str = "event_id",
) -> DataFrame:
    """Collapse re-sent copies: rows equal in ``content`` (NULL equal to NULL) keep the smallest ``key``.

    Grouping treats NULLs as equal, which is exactly the comparison wanted.
    """
    return earliest_per_key(events, list(content), key)


def dedupe_redelivered(events: DataFrame) -> DataFrame:
    """Remove redeliveries (same event id) and re-sent copies (same content, new id)."""
    return drop_resent_copies(first_arrival(events))
