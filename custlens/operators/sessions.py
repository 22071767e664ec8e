"""App sessions per user, computed in parallel even for very active accounts.

A session is a run of a user's events in which no two consecutive events are
more than ``gap`` apart; sessions are numbered from 0 in time order.

Partitioning by user alone would give a very active account's whole history to
one task.  Instead each user's timeline is cut into fixed slices of
``slice_width`` and events are shuffled once, by (user, slice):

1. Within a slice, a window over (user, slice) ordered by time marks the breaks
   and numbers the slice-local pieces of sessions.
2. Pieces are aggregated where they sit (same partitioning, no shuffle) and
   then summarised per slice: first time, last time and number of pieces.
3. Only those slice summaries - one row per user and active slice, bounded by
   the span of time covered, not by the number of events - are ordered per
   user to decide whether a slice's first piece continues the previous slice's
   last session and to give each slice its offset in the user's numbering.
4. Pieces take their global session index and are merged with a grouped
   ``min``/``max``/``sum`` (partial aggregation first, so a session spanning
   many slices is combined map-side).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = timedelta(minutes=30)
SLICE_WIDTH = timedelta(hours=1)


def _micros(delta: timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


def user_sessions(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    slice_width: timedelta = SLICE_WIDTH,
    user_col: str = "user_id",
    time_col: str = "event_time",
) -> DataFrame:
    """One row per session: ``user_id, session_index, session_start, session_end, events``.

    Rows with a NULL user or time are ignored.  Events at the same instant never
    split a session; a gap of exactly ``gap`` does not split one either.
    ``slice_width`` only changes how work is spread, never the result.
    """
    gap_us, width_us = _micros(gap), _micros(slice_width)
    if gap_us <= 0 or width_us <= 0:
        raise ValueError("gap and slice_width must be positive")
    t_us: Column = F.unix_micros(F.col(time_col))
    timeline = (
        events.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
        .select(F.col(user_col).alias("user_id"), t_us.alias("t"))
        .withColumn("slice", F.floor(F.col("t") / F.lit(width_us)))
    )

    in_slice = Window.partitionBy("user_id", "slice").orderBy("t")
    prev = F.lag("t").over(in_slice)
    brk = F.when((F.col("t") - prev) > F.lit(gap_us), 1).otherwise(0)
    marked = timeline.withColumn("brk", brk).withColumn(
        "piece", F.sum("brk").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    pieces = marked.groupBy("user_id", "slice", "piece").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("events")
    )

    slices = pieces.groupBy("user_id", "slice").agg(
        F.min("start").alias("slice_start"),
        F.max("end").alias("slice_end"),
        F.count(F.lit(1)).alias("pieces"),
    )
    by_user = Window.partitionBy("user_id").orderBy("slice")
    prev_end = F.lag("slice_end").over(by_user)
    opens = F.when(prev_end.isNull() | ((F.col("slice_start") - prev_end) > F.lit(gap_us)), 1).otherwise(0)
    # Sessions that start in a slice: its first piece only if it does not continue the previous slice.
    starts = F.col("opens") + F.col("pieces") - 1
    offsets = (
        slices.withColumn("opens", opens)
        .withColumn("starts", starts)
        .withColumn(
            "offset",
            F.coalesce(F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select("user_id", "slice", "opens", "offset")
    )

    indexed = pieces.join(offsets, ["user_id", "slice"]).withColumn(
        "session_index", (F.col("offset") + F.col("opens") + F.col("piece") - 1).cast("int")
    )
    return indexed.groupBy("user_id", "session_index").agg(
        F.timestamp_micros(F.min("start")).alias("session_start"),
        F.timestamp_micros(F.max("end")).alias("session_end"),
        F.sum("events").alias("events"),
    )
