"""Activity reports over the event log: active users, what users do next, revenue by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.ratios import ratio
from custlens.functions.times import duckdb_time_sql, parse_time_text
from custlens.operators import activity, dedupe, rfm
from custlens.operators import events as ev
from custlens.session import ensure_utc
from custlens.sources.tables import read_table


def first_arrivals(spark: SparkSession, root: str, **columns) -> DataFrame:
    """One row per event id, its earliest arrival, with the user, parsed time and ``columns``; unplaceable ones dropped.

    Columns are computed before rows are shuffled by id, so long attribute texts stay where they are.
    """
    ensure_utc(spark)
    raw = read_table(spark, root, "user_events")
    rows = raw.select("event_id", "user_id", parse_time_text("event_time").alias("event_time"), "ingest_time", *[c.alias(n) for n, c in columns.items()])
    return dedupe.first_arrival(rows).where("user_id IS NOT NULL AND event_time IS NOT NULL").drop("ingest_time")


def active_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users, new users and stickiness for each day with events."""
    ensure_utc(spark)
    counts = activity.active_users(ev.clean_events(read_table(spark, root, "user_events")))
    return counts.select("day", "dau", "wau", "mau", "new_users", ratio("dau", "mau").alias("stickiness"))


def event_path_transitions(spark: SparkSession, root: str) -> DataFrame:
    """What users do next after each event within a visit, with counts, users and shares."""
    return activity.path_transitions(first_arrivals(spark, root, name=F.col("name")).where("name IS NOT NULL"))


def channel_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Payments, payers and revenue per channel, each payment credited to the payer's last event before it."""
    events = first_arrivals(spark, root, channel=ev.event_channel())
    trades = rfm.current_trades(read_table(spark, root, "trades")).where("user_id IS NOT NULL AND pay_time IS NOT NULL")
    return activity.channel_revenue(trades, events)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FIRST_ARRIVALS_SQL = f"""
SELECT * FROM (
  SELECT event_id, name, user_id, {duckdb_time_sql('event_time')} AS t, props,
    row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM user_events
) WHERE rn = 1 AND user_id IS NOT NULL AND t IS NOT NULL"""

ACTIVE_USERS_BY_DAY_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id, CAST({duckdb_time_sql('event_time')} AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL
), d AS (SELECT DISTINCT day FROM a WHERE day IS NOT NULL),
f AS (SELECT user_id, min(day) AS day FROM a GROUP BY user_id)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE a.day = d.day) AS dau,
  count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau,
  (SELECT count(*) FROM f WHERE f.day = d.day) AS new_users,
  count(DISTINCT user_id) FILTER (WHERE a.day = d.day) / count(DISTINCT user_id) AS stickiness
FROM d JOIN a ON a.day > d.day - 30 AND a.day <= d.day GROUP BY d.day"""

EVENT_PATH_TRANSITIONS_SQL = f"""
WITH e AS ({FIRST_ARRIVALS_SQL}), n AS (
  SELECT user_id, name, t, lead(t) OVER w AS nt, lead(name) OVER w AS nn FROM e WHERE name IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY t, event_id)
), p AS (SELECT user_id, name, CASE WHEN nt - t <= INTERVAL 30 MINUTE THEN nn END AS next_name FROM n)
SELECT name, next_name, count(*) AS transitions, count(DISTINCT user_id) AS users,
  count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM p GROUP BY name, next_name"""

CHANNEL_REVENUE_ATTRIBUTION_SQL = f"""
WITH e AS (
  SELECT user_id, t, event_id, json_extract_string(props, '$.channel') AS channel FROM ({FIRST_ARRIVALS_SQL})
  WHERE CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' AND json_type(props, '$.channel') = 'VARCHAR' END
), p AS (
  SELECT * FROM (
    SELECT trade_id, user_id, {duckdb_time_sql('pay_time')} AS t, amount,
      row_number() OVER (PARTITION BY trade_id ORDER BY ingest_time DESC) AS rn FROM trades
  ) WHERE rn = 1 AND user_id IS NOT NULL AND t IS NOT NULL
), c AS (
  SELECT p.trade_id, any_value(p.user_id) AS user_id, any_value(p.amount) AS amount, arg_max(channel, (e.t, e.event_id)) AS channel
  FROM p LEFT JOIN e ON e.user_id = p.user_id AND e.t <= p.t GROUP BY p.trade_id
)
SELECT channel, count(*) AS payments, count(DISTINCT user_id) AS payers, sum(amount) AS revenue FROM c GROUP BY channel"""
