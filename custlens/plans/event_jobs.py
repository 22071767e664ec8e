"""Event table jobs: conforming, deduplication, data-quality and lateness reports, exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.times import duckdb_time_sql
from custlens.operators import dedupe
from custlens.operators import events as ev
from custlens.session import ensure_utc, job_dir
from custlens.sources.json_lines import read_json_lines, write_json_lines
from custlens.sources.tables import read_table

EXPORT_SCHEMA = "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP"


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "user_events")


def conformed_events(
    raw: DataFrame, keep_fraction: bool = False, columns: Sequence[str] = ("name", "user_id", "event_time", "props")
) -> DataFrame:
    """Typed events: known user, parsed time, one row per event_id (its earliest arrival).

    Whole rows are shuffled to find the earliest, so name only the ``columns``
    you need; the id and the arrival time are always there.
    """
    return dedupe.first_arrival(ev.clean_events(raw, keep_fraction).select("event_id", *columns, "ingest_time"))


def write_event_table(events: DataFrame, path: str) -> None:
    """Write the typed event table partitioned by UTC event day.

    Rows are range-partitioned on (event_day, event_id) first, so each task
    writes a narrow run of days (few files) and a heavy day is split over
    several tasks, instead of every task writing a file for every day.
    """
    dated = events.withColumn("event_day", F.to_date("event_time"))
    dated.repartitionByRange("event_day", "event_id").write.mode("overwrite").partitionBy("event_day").parquet(path)


def conform_user_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn raw delivered events into the typed event table the funnel jobs read; returns the table."""
    path = out or job_dir(spark, "events")
    write_event_table(conformed_events(raw_events(spark, root)), path)
    return spark.read.parquet(path).drop("event_day")


def dedupe_redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per real event: redeliveries and re-sent copies removed, columns unchanged."""
    return dedupe.dedupe_redelivered(raw_events(spark, root))


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily (by arrival day) counts: rows, missing users, bad times, unknown names, redeliveries.

    A day's redeliveries are its rows less the events that first arrived on it.
    """
    raw = raw_events(spark, root)
    flags = {
        "null_user": F.col("user_id").isNull(),
        "bad_time": ev.parse_time_text("event_time").isNull(),
        "unknown_name": ~F.coalesce(F.col("name").isin(list(ev.KNOWN_EVENT_NAMES)), F.lit(False)),
    }
    counts = raw.groupBy(F.to_date("ingest_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in flags.items()]
    )
    firsts = raw.groupBy("event_id").agg(F.min("ingest_time").alias("at")).groupBy(F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("firsts"))
    again = F.col("rows") - F.coalesce("firsts", F.lit(0))
    return counts.join(firsts, "day", "left").select("day", "rows", *flags, again.alias("redelivered"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC event day: events, how many arrived over 1 hour, 1 day and 7 days late, and the worst lateness."""
    parsed = ev.parsed_events(raw_events(spark, root), keep_fraction=True).where(F.col("event_time").isNotNull())
    late_us = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    hour = 3600 * 1_000_000
    rows = parsed.select(F.to_date("event_time").alias("day"), late_us.alias("late"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("late") > hour, 1)).alias("late_1h"),
        F.count(F.when(F.col("late") > 24 * hour, 1)).alias("late_1d"),
        F.count(F.when(F.col("late") > 7 * 24 * hour, 1)).alias("late_7d"),
        F.floor(F.max("late") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"),
    )


def export_events_json_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save cleaned events (times to the microsecond) as JSON Lines and read them back with a declared schema."""
    path = out or job_dir(spark, "events_json")
    events = conformed_events(raw_events(spark, root), keep_fraction=True, columns=("name", "user_id", "event_time"))
    write_json_lines(events.drop("ingest_time"), path)
    return read_json_lines(spark, path, EXPORT_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FIRST_ARRIVAL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM {src}) WHERE rn = 1)"""

CONFORM_USER_EVENTS_SQL = f"""
WITH c AS (
  SELECT event_id, name, user_id, {duckdb_time_sql('event_time')} AS event_time, props, ingest_time FROM user_events
), k AS (SELECT * FROM c WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT event_id, name, user_id, event_time, props, timezone('UTC', ingest_time) AS ingest_time
FROM {_FIRST_ARRIVAL.format(src='k')}"""

DEDUPE_REDELIVERED_EVENTS_SQL = f"""
WITH f AS {_FIRST_ARRIVAL.format(src='user_events')},
g AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, name, event_time, props ORDER BY event_id) AS rn2 FROM f
)
SELECT event_id, name, user_id, event_time, props, timezone('UTC', ingest_time) AS ingest_time FROM g WHERE rn2 = 1"""

EVENT_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS day, user_id, name, {duckdb_time_sql('event_time')} AS t,
    row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn
  FROM user_events
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_user,
  count(*) FILTER (WHERE t IS NULL) AS bad_time,
  count(*) FILTER (WHERE name IS NULL OR name NOT IN ('register', 'login', 'view', 'search', 'add_cart', 'checkout',
    'choose_payment', 'click_pay', 'pay', 'play', 'share', 'logout')) AS unknown_name,
  count(*) FILTER (WHERE rn > 1) AS redelivered
FROM r GROUP BY day"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT {duckdb_time_sql('event_time', keep_fraction=True)} AS t, timezone('UTC', ingest_time) AS it FROM user_events
), l AS (SELECT CAST(t AS DATE) AS day, epoch_us(it) - epoch_us(t) AS late FROM r WHERE t IS NOT NULL)
SELECT day, count(*) AS events,
  count(*) FILTER (WHERE late > 3600000000) AS late_1h,
  count(*) FILTER (WHERE late > 86400000000) AS late_1d,
  count(*) FILTER (WHERE late > 604800000000) AS late_7d,
  CAST(floor(max(late) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY day"""

EXPORT_EVENTS_JSON_LINES_SQL = f"""
WITH c AS (
  SELECT event_id, name, user_id, {duckdb_time_sql('event_time', keep_fraction=True)} AS event_time, ingest_time
  FROM user_events
), k AS (SELECT * FROM c WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT event_id, name, user_id, event_time FROM {_FIRST_ARRIVAL.format(src='k')}"""
