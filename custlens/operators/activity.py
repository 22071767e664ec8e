"""What users do and when: rolling active users, the next event, payments credited to channels.

Events here are cleaned: a known user and a parsed time, one row per event id.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.ratios import ratio
from custlens.operators.rfm import money_sum
from custlens.operators.timeline import with_nearest

ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}
VISIT_GAP = timedelta(minutes=30)


def active_users(events: DataFrame, rolling: Mapping[str, int] = ROLLING_DAYS) -> DataFrame:
    """Distinct users per day and over rolling periods of days: ``day``, one column per period, ``new_users``.

    Exact, without counting anyone's days again for each period: an active day
    keeps its user active until the next active day or the period's end,
    whichever is first.  So each user is counted once at any time, and a
    running sum of beginnings and ends gives the distinct users.  Days without
    events have no row.
    """
    days = events.select("user_id", F.to_date("event_time").alias("day")).distinct()
    by_day = Window.partitionBy("user_id").orderBy("day")
    following, first = F.lead("day").over(by_day), F.lag("day").over(by_day).isNull()
    days = days.select("day", following.alias("following"), first.cast("int").alias("new_users"))

    def change(day, new_users, events_here, **counts):
        fields = {"at": day, "new_users": new_users, "events": events_here, **{p: F.lit(counts.get(p, 0)) for p in rolling}}
        return F.struct(*[v.alias(k) for k, v in fields.items()])

    begins = change(F.col("day"), F.col("new_users"), F.lit(1), **dict.fromkeys(rolling, 1))
    ends = [change(F.least("following", F.date_add("day", n)), F.lit(0), F.lit(0), **{p: -1}) for p, n in rolling.items()]
    changes = days.select(F.inline(F.array(begins, *ends))).groupBy("at").agg(
        *[F.sum(c).alias(c) for c in ("new_users", "events", *rolling)]
    )
    # One row per day from here on.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = changes.select(F.col("at").alias("day"), *[F.sum(p).over(so_far).alias(p) for p in rolling], "new_users", "events")
    return counts.where("events > 0").drop("events")


def next_events(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Add ``next_name``: the user's next event by (time, id), or NULL when it comes more than ``gap`` later or never."""
    following = with_nearest(events, "_next", F.struct("name"), ("event_time", "event_id"), after=True, within=gap)
    return following.withColumn("next_name", F.col("_next.name")).drop("_next")


def path_transitions(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """How often each event leads to which: ``name, next_name, transitions, users, share`` of all events of that name."""
    pairs = next_events(events, gap).groupBy("name", "next_name").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users")
    )
    of_name = F.sum("transitions").over(Window.partitionBy("name"))
    return pairs.withColumn("share", ratio(F.col("transitions"), of_name))


def channel_revenue(trades: DataFrame, events: DataFrame) -> DataFrame:
    """Payments credited to the channel of the payer's last event at or before them.

    ``events`` need a ``channel``; those without one are passed over.  Ties go
    to the greatest event id.  Payments without such an event are credited to
    the NULL channel.  Columns: ``channel, payments, payers, revenue``.
    """
    shown = events.where(F.col("channel").isNotNull()).select(
        "user_id", F.col("event_time").alias("time"), F.lit(False).alias("paid"), F.col("event_id").alias("id"), "channel", F.lit(None).cast("double").alias("amount")
    )
    paid = trades.select(
        "user_id", F.col("pay_time").alias("time"), F.lit(True).alias("paid"), F.col("trade_id").alias("id"), F.lit(None).cast("string").alias("channel"), "amount"
    )
    credited = with_nearest(shown.union(paid), "credit", F.col("channel"), ("time", "paid", "id")).where("paid")
    return credited.groupBy(F.col("credit").alias("channel")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("payers"), money_sum("amount").alias("revenue")
    )
