"""Current-state tables kept by upsert: trades by trade id, profiles by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators.merge import merge_latest
from custlens.session import ensure_utc, job_dir
from custlens.sources.snapshots import commit_snapshot, read_current
from custlens.sources.tables import read_table


def upsert_table(spark: SparkSession, incoming: DataFrame, table: str, key: str, order: str, versions_col=None) -> DataFrame:
    """Merge ``incoming`` into the stored table at ``table`` and return the new current rows."""
    merged = merge_latest(read_current(spark, table), incoming, key, order, versions_col)
    snap = commit_snapshot(merged, table)
    return spark.read.parquet(snap).drop(f"{versions_col}_taken")


def trades_upsert_latest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge trade records into the current-trades table: each trade_id holds its latest arrival."""
    ensure_utc(spark)
    path = table or job_dir(spark, "current_trades")
    incoming = read_table(spark, root, "trades").select("trade_id", "user_id", "pay_time", "amount", "ingest_time")
    return upsert_table(spark, incoming, path, "trade_id", "ingest_time", "versions")


def profiles_upsert_latest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Keep the current user table: one profile per user, the most recently updated version."""
    ensure_utc(spark)
    path = table or job_dir(spark, "current_users")
    incoming = read_table(spark, root, "user_profiles").select("user_id", "name", "age", "gender", "updated_at")
    return upsert_table(spark, incoming, path, "user_id", "updated_at")


TRADES_UPSERT_LATEST_SQL = """
SELECT trade_id, user_id, pay_time, amount, timezone('UTC', ingest_time) AS ingest_time, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_time DESC) AS rn,
    count(*) OVER (PARTITION BY trade_id) AS versions FROM trades
) WHERE rn = 1"""

PROFILES_UPSERT_LATEST_SQL = """
SELECT user_id, name, age, gender, timezone('UTC', updated_at) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM user_profiles
) WHERE rn = 1"""
