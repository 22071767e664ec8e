"""Ingestion of landed JSON-Lines files into typed event and trade tables, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.times import duckdb_time_sql
from custlens.session import ensure_utc, job_dir
from custlens.sources import landing
from custlens.sources.tables import read_table, stored


def lines_of(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "landing_lines")


def ingest_event_lines(lines: DataFrame, table: str, quarantine_path: str) -> None:
    """Validate event lines, write rejects to quarantine and the typed table by event day."""
    # Both outputs come from one validation pass, which is stored: it outlives lost executors.
    checked = stored(landing.checked_event_lines(lines), "checked_events")
    landing.quarantine(checked).write.mode("overwrite").parquet(quarantine_path)
    dated = landing.typed_events(checked).withColumn("event_day", F.to_date("event_time"))
    dated.repartitionByRange("event_day", "event_id").write.mode("overwrite").partitionBy("event_day").parquet(table)


def ingest_trade_lines(lines: DataFrame, table: str, quarantine_path: str) -> None:
    """Validate trade lines, write rejects to quarantine and the typed trade table."""
    checked = stored(landing.checked_trade_lines(lines), "checked_trades")
    landing.quarantine(checked).write.mode("overwrite").parquet(quarantine_path)
    landing.typed_trades(checked).write.mode("overwrite").parquet(table)


def ingest_event_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest landed event files; returns the typed event table as written."""
    base = out or job_dir(spark, "ingest_events")
    ingest_event_lines(lines_of(spark, root), f"{base}/events", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/events").drop("event_day")


def ingest_trade_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest landed trade files; returns the typed trade table as written."""
    base = out or job_dir(spark, "ingest_trades")
    ingest_trade_lines(lines_of(spark, root), f"{base}/trades", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/trades")


def landing_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landed lines per kind of file and reason."""
    lines = lines_of(spark, root)
    rejected = landing.quarantine(landing.checked_event_lines(lines)).unionByName(
        landing.quarantine(landing.checked_trade_lines(lines))
    )
    return rejected.groupBy(landing.line_kind().alias("kind"), "reason").agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _checked_sql(kind: str) -> str:
    is_events = kind == "events"
    field = "name" if is_events else "amount"
    field_ok = (
        "json_type(j, '$.name') = 'VARCHAR'"
        if is_events
        else "json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    )
    tkey = "eventTime" if is_events else "payTime"
    tx = "json_extract_string(j, '$." + tkey + "')"
    return f"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS raw
  FROM landing_lines WHERE file_name LIKE 'landing/{kind}/%'
), g AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM l
), c AS (
  SELECT *, CASE
    WHEN NOT coalesce(json_valid(j) AND json_type(j) = 'OBJECT', false) THEN 'not_json'
    WHEN coalesce(json_type(j, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'bad_id'
    WHEN coalesce(json_type(j, '$.userId') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'bad_user'
    WHEN NOT coalesce({field_ok}, false) THEN 'bad_field'
    WHEN json_type(j, '$.{tkey}') IS DISTINCT FROM 'VARCHAR' OR {duckdb_time_sql(tx)} IS NULL THEN 'bad_time'
  END AS reason
  FROM g WHERE raw <> ''
)"""


INGEST_EVENT_FILES_SQL = _checked_sql("events") + f"""
SELECT event_id, name, user_id, event_time, file_name, line_no FROM (
  SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS event_id, json_extract_string(j, '$.name') AS name,
    CAST(json_extract(j, '$.userId') AS BIGINT) AS user_id,
    {duckdb_time_sql("json_extract_string(j, '$.eventTime')")} AS event_time, file_name, line_no,
    row_number() OVER (PARTITION BY CAST(json_extract(j, '$.id') AS BIGINT) ORDER BY file_name, line_no) AS rn
  FROM c WHERE reason IS NULL
) WHERE rn = 1"""

INGEST_TRADE_FILES_SQL = _checked_sql("trades") + f"""
SELECT trade_id, user_id, pay_time, amount, file_name, line_no FROM (
  SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS trade_id, CAST(json_extract(j, '$.userId') AS BIGINT) AS user_id,
    {duckdb_time_sql("json_extract_string(j, '$.payTime')")} AS pay_time,
    CAST(json_extract(j, '$.amount') AS DOUBLE) AS amount, file_name, line_no,
    row_number() OVER (PARTITION BY CAST(json_extract(j, '$.id') AS BIGINT) ORDER BY file_name, line_no) AS rn
  FROM c WHERE reason IS NULL
) WHERE rn = 1"""

def _quarantine_report_sql() -> str:
    parts = []
    for kind in ("events", "trades"):
        parts.append(
            f"SELECT '{kind}' AS kind, reason, count(*) AS lines "
            f"FROM ({_checked_sql(kind)} SELECT * FROM c) WHERE reason IS NOT NULL GROUP BY reason"
        )
    return "\nUNION ALL\n".join(parts)


LANDING_QUARANTINE_REPORT_SQL = _quarantine_report_sql()
