"""Weekly retention of registration cohorts.

A user's cohort is the week (Monday 00:00 UTC) of their earliest ``register``
event; they count as retained in week ``n`` when they have any event in the
``n``-th week after that one (week 0 is the cohort week itself).

Events are first reduced to each user's set of active weeks with a partial
aggregate before any shuffle, so a very active account shrinks to one set no
longer than the number of weeks the data spans.  The same aggregate finds the
cohort, so events are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COHORT_STEP = "register"


def _week(col: str):
    return F.to_date(F.date_trunc("week", F.col(col)))


def weekly_retention(events: DataFrame, step: str = COHORT_STEP) -> DataFrame:
    """``cohort_week, week_offset, cohort_users, active_users, retention`` per cohort and week since it.

    ``events`` are cleaned events (known user, parsed time).  Weeks before the
    cohort week are ignored; only weeks with at least one active user appear.
    """
    users = events.groupBy("user_id").agg(
        F.min(F.when(F.col("name") == step, F.col("event_time"))).alias("_first"), F.collect_set(_week("event_time")).alias("weeks")
    )
    users = users.where(F.col("_first").isNotNull()).select(_week("_first").alias("cohort_week"), "weeks")
    weeks = F.transform("weeks", lambda week: (F.datediff(week, F.col("cohort_week")) / 7).cast("int"))
    active = users.select("cohort_week", F.explode(weeks).alias("week_offset")).where("week_offset >= 0")
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active in the week they registered, so week 0 counts the cohort.
    cohort = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", cohort).select(
        "cohort_week", "week_offset", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
