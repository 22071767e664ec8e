"""Delivered app events: cleaning, step selection and one event per user and step.

Raw events carry the producer's time text, may be delivered more than once and
may lack a user.  :func:`clean_events` parses the time and drops rows that no
funnel can place; the other operators keep one row per (user, step) with
grouped ``min`` aggregates over structs, which Spark combines on the map side
before shuffling - so a very active user is reduced early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.json import json_field, json_object, json_text, read_json
from custlens.functions.times import day_label, parse_time_text

# Event names the app emits.  Anything else (other case, padding, look-alike
# letters, junk) is an unknown name.
KNOWN_EVENT_NAMES = (
    "register", "login", "view", "search", "add_cart", "checkout",
    "choose_payment", "click_pay", "pay", "play", "share", "logout",
)

# The project's funnel: register, then view, then pay.
DEFAULT_STEPS = ("register", "view", "pay")


def parsed_events(raw: DataFrame, keep_fraction: bool = False) -> DataFrame:
    """Raw events with ``event_time`` parsed to TIMESTAMP (NULL when not a time)."""
    return raw.select(
        "event_id",
        "name",
        "user_id",
        parse_time_text("event_time", keep_fraction).alias("event_time"),
        "props",
        "ingest_time",
    )


def clean_events(raw: DataFrame, keep_fraction: bool = False) -> DataFrame:
    """Events a funnel can place: a known user and a parseable time."""
    return parsed_events(raw, keep_fraction).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )


def filter_steps(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Keep events named as one of ``steps`` (exact, case-sensitive match; NULL names drop)."""
    return events.where(F.col("name").isin(list(steps)))


def filter_period(events: DataFrame, start: str, end: str, time_col: str = "event_time") -> DataFrame:
    """Keep events with ``start <= time < end``."""
    t = F.col(time_col)
    return events.where((t >= F.lit(start).cast("timestamp")) & (t < F.lit(end).cast("timestamp")))


def filter_event_attributes(events: DataFrame, predicate, props: str = "props", strict: bool = True) -> DataFrame:
    """Keep events whose JSON attributes satisfy ``predicate``.

    ``predicate`` receives the attributes as ``map<string, variant>`` (NULL when
    the text is not a JSON object) and returns a boolean Column; NULL drops.
    """
    return events.where(F.coalesce(predicate(json_object(props, strict=strict)), F.lit(False)))


def event_channel(props: str = "props") -> Column:
    """The channel named in an event's JSON attributes; NULL when they are unreadable or it is not text."""
    return read_json(props, lambda attributes: json_text(json_field(attributes, "channel")))


def filter_user_attributes(events: DataFrame, users: DataFrame, predicate, key: str = "user_id") -> DataFrame:
    """Keep events of users with any profile row matching ``predicate``.

    A semi join: several or repeated profile rows never multiply events.
    """
    return events.join(users.where(predicate).select(key), key, "left_semi")


def first_by_time(events: DataFrame) -> DataFrame:
    """Each user's earliest event of each name, ties broken by the smaller ``event_id``."""
    first = events.groupBy("user_id", "name").agg(
        F.min(F.struct("event_time", "event_id")).alias("_first")
    )
    return first.select("user_id", "name", "_first.event_id", "_first.event_time")


def first_by_arrival(events: DataFrame, arrival: str = "ingest_time") -> DataFrame:
    """Each user's first-arrived event of each name (smallest arrival, then ``event_id``)."""
    first = events.groupBy("user_id", "name").agg(
        F.min(F.struct(arrival, "event_id", "event_time")).alias("_first")
    )
    return first.select("user_id", "name", "_first.event_id", "_first.event_time")


def with_cohort_time(first_events: DataFrame) -> DataFrame:
    """Add ``cohort_time``: the user's earliest time over the given (one-per-step) events.

    The input has at most one row per user and step, so this window is over a
    handful of rows per user.
    """
    return first_events.withColumn(
        "cohort_time", F.min("event_time").over(Window.partitionBy("user_id"))
    )


def cohort_times(step_events: DataFrame) -> DataFrame:
    """One row per user: cohort time (earliest step event), its UTC day and the step name of that event."""
    first = step_events.groupBy("user_id").agg(
        F.min(F.struct("event_time", "event_id", "name")).alias("_first")
    )
    return first.select(
        "user_id",
        F.col("_first.event_time").alias("cohort_time"),
        F.to_date("_first.event_time").alias("cohort_day"),
        F.col("_first.name").alias("first_name"),
    )


def step_day_cube(kept: DataFrame, day_col: Column) -> DataFrame:
    """Count rows by (name, day) with subtotals per name, per day and overall.

    ``grouping_id`` tells a subtotal from a real NULL: 0 for (name, day),
    1 per name, 2 per day, 3 overall.  ``day`` is text ``yyyy-MM-dd 00:00:00``.
    """
    return (
        kept.select("name", day_label(day_col).alias("day"))
        .cube("name", "day")
        .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("users"))
    )


def order_report(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending by the given columns, NULL (subtotal) rows first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols])


def cube_counts(leaf: DataFrame, dims: Sequence[str], measure: str = "count") -> DataFrame:
    """Full cube over ``dims`` summing a leaf-level ``measure``; ``grouping_id`` marks summed-away columns.

    Takes leaf-level counts: cubing an already cubed table would count every
    row several times.
    """
    return leaf.cube(*dims).agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum(measure).alias(measure)
    )


def cohort_funnel(step_events: DataFrame) -> DataFrame:
    """The cohort funnel report: first event per user and step, counted by step and cohort day.

    Each user's kept events are restamped to the cohort time (the earliest of
    them), so later steps count on the day the user entered.  Ordered by name
    then day, subtotal rows first.  Order and time limits are not checked.
    """
    first = with_cohort_time(first_by_time(step_events))
    return order_report(step_day_cube(first, F.col("cohort_time")), "name", "day")
