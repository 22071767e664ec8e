"""Jobs built on the general helpers: SQL over named views, and caller logic per user."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from custlens.operators import events as ev
from custlens.operators import rfm
from custlens.operators.reports import UserFold, apply_per_user, query_views
from custlens.operators.sessions import SESSION_GAP, user_sessions
from custlens.functions.times import duckdb_time_sql
from custlens.plans.rfm_jobs import AS_OF, RFM_VALUE_GROUPS_SQL
from custlens.session import ensure_utc
from custlens.sources.tables import read_table

# Caller SQL for the view report: per value group, paying users, their app
# events and the share of those events that are payments.  Events are counted
# per user before the join, so a very active account reaches it as one row.
GROUP_ACTIVITY_SQL = """
SELECT g.group_id,
       count(DISTINCT g.user_id) AS users,
       coalesce(sum(e.events), 0) AS events,
       coalesce(sum(e.pay_events), 0) AS pay_events,
       try_divide(sum(e.pay_events), sum(e.events)) AS pay_share
FROM rfm_groups g
LEFT JOIN (
    SELECT user_id, count(event_id) AS events, count(CASE WHEN name = 'pay' THEN 1 END) AS pay_events
    FROM events GROUP BY user_id
) e ON e.user_id = g.user_id
GROUP BY g.group_id
"""


def sql_over_views(spark: SparkSession, root: str, sql: str = GROUP_ACTIVITY_SQL) -> DataFrame:
    """Register current trades, cleaned events and the value-group result as views and run ``sql``."""
    ensure_utc(spark)
    trades = rfm.current_trades(read_table(spark, root, "trades"))
    events = ev.clean_events(read_table(spark, root, "user_events"))
    groups = rfm.rfm_segments(rfm.rfm_metrics(trades.where("user_id IS NOT NULL"), AS_OF))
    return query_views(spark, sql, trades=trades, events=events, rfm_groups=groups)


SESSION_SCHEMA = "user_id BIGINT, session_index INT, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT"


class Sessions(UserFold):
    """Split a user's history into sessions: a gap over ``gap`` starts a new one; one row per session.

    Works chunk by chunk with NumPy; only the open session is carried between
    chunks.
    """

    def __init__(self, gap: timedelta = SESSION_GAP):
        self.gap = np.timedelta64(int(gap.total_seconds() * 1_000_000), "us")

    def start(self, user_id) -> None:
        self.user = int(user_id)
        self.index = 0
        self.first = self.last = None
        self.count = 0

    def add(self, chunk):
        t = chunk["event_time"].astype("datetime64[us]")
        prev = np.empty_like(t)
        prev[1:] = t[:-1]
        prev[0] = t[0] if self.last is None else self.last
        starts = np.flatnonzero((t - prev) > self.gap)
        closed = []
        if len(starts):
            # The carried session ends just before the first break, then whole sessions follow.
            end0 = t[starts[0] - 1] if starts[0] > 0 else self.last
            first0 = self.first if self.count else t[0]
            closed.append((self.user, self.index, first0, end0, self.count + int(starts[0])))
            bounds = np.concatenate((starts, [len(t)]))
            for i in range(len(starts) - 1):
                a, b = bounds[i], bounds[i + 1]
                closed.append((self.user, self.index + 1 + i, t[a], t[b - 1], int(b - a)))
            self.index += len(starts)
            self.first, self.count = t[starts[-1]], int(len(t) - starts[-1])
        else:
            if not self.count:
                self.first = t[0]
            self.count += len(t)
        self.last = t[-1]
        return [(u, k, _ts(a), _ts(b), n) for u, k, a, b, n in closed]

    def finish(self):
        if self.count == 0:
            return None
        return [(self.user, self.index, _ts(self.first), _ts(self.last), self.count)]


def _ts(v):
    return pd.Timestamp(v)


def per_user_custom_logic(spark: SparkSession, root: str) -> DataFrame:
    """Caller logic over each user's full time-ordered history: app sessions split at 30 idle minutes."""
    ensure_utc(spark)
    events = ev.clean_events(read_table(spark, root, "user_events")).select("user_id", "event_id", "event_time")
    return apply_per_user(events, Sessions, SESSION_SCHEMA)


def user_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    """App sessions split at 30 idle minutes, computed slice-parallel so a very active user spreads over tasks.

    Same rows as ``per_user_custom_logic``; built from window functions and
    grouped aggregates only, so no user's history goes to one task.
    """
    ensure_utc(spark)
    events = ev.clean_events(read_table(spark, root, "user_events")).select("user_id", "event_time")
    return user_sessions(events, SESSION_GAP)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PER_USER_SESSIONS_SQL = f"""
WITH c AS (
  SELECT user_id, event_id, {duckdb_time_sql('event_time')} AS t FROM user_events
), k AS (SELECT * FROM c WHERE user_id IS NOT NULL AND t IS NOT NULL),
d AS (SELECT DISTINCT user_id, t FROM k),
b AS (
  SELECT user_id, t, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM d
), s AS (
  SELECT user_id, t, sum(brk) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM b
)
SELECT k.user_id, CAST(s.sid AS INTEGER) AS session_index, min(k.t) AS session_start, max(k.t) AS session_end,
  count(*) AS events
FROM k JOIN s ON k.user_id = s.user_id AND k.t = s.t GROUP BY k.user_id, s.sid"""

SQL_OVER_VIEWS_SQL = f"""
WITH g AS ({RFM_VALUE_GROUPS_SQL}),
e AS (
  SELECT event_id, name, user_id, {duckdb_time_sql('event_time')} AS t FROM user_events
), ce AS (SELECT * FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL)
SELECT g.group_id, count(DISTINCT g.user_id) AS users, count(ce.event_id) AS events,
  count(CASE WHEN ce.name = 'pay' THEN 1 END) AS pay_events,
  CASE WHEN count(ce.event_id) = 0 THEN NULL ELSE count(CASE WHEN ce.name = 'pay' THEN 1 END) / count(ce.event_id) END AS pay_share
FROM g LEFT JOIN ce ON ce.user_id = g.user_id WHERE g.user_id IS NOT NULL GROUP BY g.group_id"""
