"""Refresh jobs: each streams one input table through :mod:`custlens.streaming.refresh` and returns the current result.

With the default ``available_now`` trigger a job consumes everything the
input holds and stops; its checkpoint and state folders live under the
session's shared checkpoint root, so a rerun with the same folders resumes
where the previous run stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import events as ev
from custlens.functions.times import duckdb_time_sql
from custlens.plans.activity_jobs import FIRST_ARRIVALS_SQL
from custlens.plans.rfm_jobs import AS_OF, RFM_VALUE_GROUPS_SQL
from custlens.session import ensure_utc, job_dir
from custlens.sources.tables import read_table
from custlens.streaming import refresh as rf
from custlens.streaming import scheduled

ONE_DAY = timedelta(days=1)


def _input(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    ensure_utc(spark)
    schema = read_table(spark, root, name).schema
    return rf.stream_table(spark, root, f"{name}.parquet", schema, max_files)


def collection_summary_refresh(
    spark: SparkSession, root: str, base: str | None = None, trigger: str = "available_now"
) -> DataFrame:
    """The document job kept fresh: collection count and first matching document."""
    base = base or job_dir(spark, "collection_summary_refresh")
    log, ck = rf.state_dirs(base, "changes", "checkpoint")
    rf.run(_input(spark, root, "doc_store"), rf.collection_summary_handler(spark, log), ck, trigger)
    return rf.read_collection_summary(spark, log)


def rfm_refresh_stream(
    spark: SparkSession, root: str, base: str | None = None, trigger: str = "available_now"
) -> DataFrame:
    """RFM value groups kept current as trades (including corrections and late records) arrive."""
    base = base or job_dir(spark, "rfm_refresh")
    log, ck = rf.state_dirs(base, "trade_versions", "checkpoint")
    rf.run(_input(spark, root, "trades"), rf.rfm_handler(spark, log), ck, trigger)
    return rf.read_rfm_segments(spark, log, AS_OF)


def cohort_funnel_refresh_stream(
    spark: SparkSession, root: str, base: str | None = None, trigger: str = "available_now"
) -> DataFrame:
    """The cohort funnel report kept current as events arrive, late ones included."""
    base = base or job_dir(spark, "cohort_funnel_refresh")
    firsts, ck = rf.state_dirs(base, "first_events", "checkpoint")
    rf.run(_input(spark, root, "user_events"), rf.cohort_funnel_handler(spark, firsts), ck, trigger)
    return rf.read_cohort_funnel(spark, firsts)


def event_file_ingest_stream(
    spark: SparkSession, root: str, base: str | None = None, trigger: str = "available_now"
) -> DataFrame:
    """Landed event lines ingested continuously, with quarantine; returns the typed event table."""
    base = base or job_dir(spark, "event_ingest_stream")
    log, quarantine, ck = rf.state_dirs(base, "events", "quarantine", "checkpoint")
    rf.run(_input(spark, root, "landing_lines"), rf.event_ingest_handler(spark, log, quarantine), ck, trigger)
    return rf.read_ingested_events(spark, log)


def step_day_counts_stream(
    spark: SparkSession, root: str, base: str | None = None, trigger: str = "available_now"
) -> DataFrame:
    """Live event and user counts per event name and day, corrected for redeliveries and late arrivals."""
    base = base or job_dir(spark, "step_day_counts")
    table, ck = rf.state_dirs(base, "first_arrivals", "checkpoint")
    rf.run(_input(spark, root, "user_events"), rf.step_day_handler(spark, table), ck, trigger)
    return rf.read_step_day_counts(spark, table)


def unpaid_checkout_stream(
    spark: SparkSession, root: str, base: str | None = None, trigger: str = "available_now"
) -> DataFrame:
    """Checkouts that no payment followed within a day, kept current as events arrive, late payments included."""
    base = base or job_dir(spark, "unpaid_checkouts")
    log, ck = rf.state_dirs(base, "first_arrivals", "checkpoint")
    rf.run(_input(spark, root, "user_events"), rf.checkout_handler(spark, log), ck, trigger)
    return rf.read_unpaid_checkouts(spark, log)


def ordered_funnel_refresh_stream(
    spark: SparkSession, root: str, base: str | None = None, trigger: str = "available_now"
) -> DataFrame:
    """Per-user ordered funnel depth kept current, including out-of-order events."""
    base = base or job_dir(spark, "ordered_funnel_refresh")
    events, depth, ck = rf.state_dirs(base, "step_events", "depth", "checkpoint")
    handler = rf.ordered_depth_handler(spark, events, depth, ev.DEFAULT_STEPS, ONE_DAY)
    rf.run(_input(spark, root, "user_events"), handler, ck, trigger)
    return rf.read_depth(spark, depth, ev.DEFAULT_STEPS)


def scheduled_document_runs(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    output: str | None = None,
    interval: timedelta = timedelta(minutes=1),
    trigger: str = "available_now",
) -> DataFrame:
    """The document job run every minute: what each run found, one logged row per run.

    ``base`` holds the job's state: a later start with the same folder reads
    only new documents.  ``output`` is the run log's folder (default: inside ``base``).
    """
    base = base or job_dir(spark, "document_runs")
    state, ck, log = rf.state_dirs(base, "runs", "checkpoint", "log")
    output = output or log
    rf.run(_input(spark, root, "doc_store"), scheduled.document_run_handler(spark, state, output, interval), ck, trigger)
    return scheduled.read_document_runs(spark, output)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of the refresh jobs.

STEP_DAY_COUNTS_SQL = f"""
WITH p AS (
  SELECT event_id, name, user_id, CAST({duckdb_time_sql('event_time')} AS DATE) AS day, ingest_time FROM user_events
), k AS (SELECT * FROM p WHERE day IS NOT NULL AND name IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM k) WHERE rn = 1)
SELECT name, day, count(*) AS events, count(DISTINCT user_id) AS users FROM f GROUP BY ALL"""

UNPAID_CHECKOUTS_SQL = f"""
WITH e AS ({FIRST_ARRIVALS_SQL})
SELECT event_id, user_id, t AS checkout_time FROM e c
WHERE name = 'checkout' AND NOT EXISTS (
  SELECT 1 FROM e p WHERE p.name = 'pay' AND p.user_id = c.user_id
    AND (p.t, p.event_id) > (c.t, c.event_id) AND p.t <= c.t + INTERVAL 1 DAY)"""

RFM_REFRESH_SQL = f"""
WITH g AS ({RFM_VALUE_GROUPS_SQL})
SELECT user_id, recency, frequency, monetary, first_order_time, last_order_time, group_id FROM g"""
