"""RFM jobs over the ``trades`` (and ``user_profiles``) tables.

Every job starts from :func:`custlens.operators.rfm.current_trades`: the latest
arrival of each trade, with the raw pay time parsed.  The as-of date of the
reports is fixed (2024-04-01) so results are reproducible.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.ratios import ratio
from custlens.functions.times import duckdb_time_sql
from custlens.operators import rfm, segments
from custlens.operators.profiles import current_profiles, gender_code
from custlens.session import ensure_utc, job_dir
from custlens.sources.tables import read_table, stored

AS_OF = "2024-04-01"
LOOKBACK_DAYS = 30
FORECAST_MONTH = "2024-03-01"
RFM_MEASURES = ("recency", "frequency", "monetary")


def month_starts(first: str, last: str) -> tuple[str, ...]:
    """First days of the months from ``first`` to ``last`` (both month starts, inclusive)."""
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y}-{m:02d}-01" <= last:
        out.append(f"{y}-{m:02d}-01")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return tuple(out)


# Month starts replayed by the monthly snapshot report.
MONTHLY_SNAPSHOTS = month_starts("2023-02-01", "2024-04-01")
# Snapshot dates of the value-group transition report.
TRANSITION_DATES = ("2024-01-01", "2024-04-01")


def trades_of(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return rfm.current_trades(read_table(spark, root, "trades"))


def rfm_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-user recency, frequency, monetary value, average spend, first and last order."""
    return rfm.rfm_metrics(trades_of(spark, root), AS_OF)


def rfm_value_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per-user RFM metrics labelled with the eight value groups."""
    return rfm.rfm_segments(rfm.rfm_metrics(trades_of(spark, root), AS_OF))


def write_segment_table(segments: DataFrame, path: str) -> None:
    """Write the segment table, replacing the previous run's."""
    segments.write.mode("overwrite").parquet(path)


def rfm_segment_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The RFM job: current trades -> metrics -> value groups, written as a table.

    Returns the table as written.
    """
    path = out or job_dir(spark, "rfm_segments")
    write_segment_table(rfm_value_groups(spark, root), path)
    return spark.read.parquet(path)


def rfm_scores_report(spark: SparkSession, root: str) -> DataFrame:
    """RFM metrics with 1..5 scores from the fixed bands."""
    m = rfm.rfm_metrics(trades_of(spark, root), AS_OF)
    return rfm.rfm_scores(m).select(
        "user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def rfm_score_thresholds_report(spark: SparkSession, root: str) -> DataFrame:
    """The RS, FS, MS thresholds: mean score per metric over all users."""
    return rfm.rfm_score_thresholds(rfm.rfm_scores(rfm.rfm_metrics(trades_of(spark, root), AS_OF)))


def rfm_score_segments_report(spark: SparkSession, root: str) -> DataFrame:
    """The eight customer classes from each score against the score means."""
    scores = rfm.rfm_scores(rfm.rfm_metrics(trades_of(spark, root), AS_OF))
    return rfm.rfm_score_segments(scores).select("user_id", "r_score", "f_score", "m_score", "segment")


def rfm_recent_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """RFM metrics with frequency and monetary over the last 30 days."""
    return rfm.rfm_recent_metrics(trades_of(spark, root), AS_OF, LOOKBACK_DAYS)


def rfm_recent_segments_report(spark: SparkSession, root: str) -> DataFrame:
    """Value groups from the recent-period metrics."""
    m = rfm.rfm_recent_metrics(trades_of(spark, root), AS_OF, LOOKBACK_DAYS)
    return rfm.rfm_segments(m).select("user_id", "recency", "frequency", "monetary", "group_id")


def rfm_segment_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Users and spend per value group, with each group's share of users."""
    groups = rfm_value_groups(spark, root)
    counts = groups.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("users"), rfm.money_sum("monetary").alias("monetary")
    )
    # At most nine groups: the total is a window over a handful of rows.
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("group_id", "users", "monetary", ratio(F.col("users"), total).alias("user_share"))


def rfm_segment_transitions_report(spark: SparkSession, root: str) -> DataFrame:
    """How users moved between value groups from 2024-01-01 to 2024-04-01.

    One grouped pass computes both snapshots per user with conditional
    aggregates; 'none' marks a user with no trade before a date.
    """
    trades = trades_of(spark, root).where(F.col("pay_time").isNotNull() & F.col("user_id").isNotNull())
    day = F.to_date("pay_time")
    aggs = []
    for i, d in enumerate(TRANSITION_DATES):
        before = day < F.lit(d).cast("date")
        aggs += [
            F.max(F.when(before, day)).alias(f"last{i}"),
            F.count(F.when(before, 1)).alias(f"freq{i}"),
            rfm.money_sum(F.when(before, F.col("amount"))).alias(f"mon{i}"),
        ]
    per_user = trades.groupBy("user_id").agg(*aggs)

    def group_at(i: int, d: str):
        recency = F.datediff(F.lit(d).cast("date"), F.col(f"last{i}"))
        g = rfm.value_group(recency, F.col(f"freq{i}"), F.col(f"mon{i}"))
        return F.when(F.col(f"freq{i}") == 0, F.lit("none")).otherwise(g)

    labelled = per_user.where(
        sum((F.col(f"freq{i}") for i in range(len(TRANSITION_DATES))), F.lit(0)) > 0
    ).select(
        group_at(0, TRANSITION_DATES[0]).alias("from_group"),
        group_at(1, TRANSITION_DATES[1]).alias("to_group"),
    )
    return labelled.groupBy("from_group", "to_group").agg(F.count(F.lit(1)).alias("users"))


def rfm_monthly_snapshots_report(spark: SparkSession, root: str) -> DataFrame:
    """Users per value group at each month start, replaying history as of each date."""
    snaps = rfm.snapshot_metrics(trades_of(spark, root), MONTHLY_SNAPSHOTS)
    return (
        snaps.withColumn("group_id", rfm.value_group())
        .groupBy("as_of", "group_id")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def rfm_segment_by_gender_report(spark: SparkSession, root: str) -> DataFrame:
    """Value groups broken down by the profile gender (F, M or U)."""
    groups = rfm_value_groups(spark, root).where(F.col("user_id").isNotNull()).select("user_id", "group_id")
    profiles = current_profiles(read_table(spark, root, "user_profiles")).select("user_id", "gender")
    joined = groups.join(profiles, "user_id", "left")
    return (
        joined.select("group_id", gender_code("gender").alias("gender"))
        .groupBy("group_id", "gender")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def rfm_quintile_scores_report(spark: SparkSession, root: str) -> DataFrame:
    """Data-driven 1..5 scores from approximate quintiles of each metric."""
    return rfm.rfm_quintile_scores(rfm.rfm_metrics(trades_of(spark, root), AS_OF))


def segment_revenue_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Each value group's March 2024 revenue and its share of the total."""
    trades = trades_of(spark, root)
    day = F.to_date("pay_time")
    in_march = (day >= F.lit("2024-03-01").cast("date")) & (day < F.lit("2024-04-01").cast("date"))
    per_user = trades.groupBy("user_id").agg(
        F.max("pay_time").alias("last_order_time"),
        F.count(F.lit(1)).alias("frequency"),
        rfm.money_sum("amount").alias("monetary"),
        F.sum(F.when(in_march, F.col("amount").cast(rfm.MONEY))).alias("march"),
    )
    labelled = per_user.select(
        rfm.value_group(
            F.datediff(F.lit(AS_OF).cast("date"), F.to_date("last_order_time")), "frequency", "monetary"
        ).alias("group_id"),
        "march",
    )
    per_group = labelled.groupBy("group_id").agg(
        F.coalesce(F.sum("march"), F.lit(0)).cast("double").alias("revenue")
    )
    # At most nine groups: the total is a window over a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_group.select("group_id", "revenue", ratio(F.col("revenue"), total).alias("share"))


def trade_users_without_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Paying users with no profile row at all, with their trade count, spend and last arrival."""
    trades = trades_of(spark, root).where(F.col("user_id").isNotNull())
    per_user = trades.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trades"),
        rfm.money_sum("amount").alias("monetary"),
        F.max("ingest_time").alias("last_ingest_time"),
    )
    profiled = read_table(spark, root, "user_profiles").select("user_id")
    return per_user.join(profiled, "user_id", "left_anti")


def rfm_learned_segments(spark: SparkSession, root: str) -> DataFrame:
    """Eight customer segments found in the recency, frequency and monetary values themselves, biggest spenders first."""
    payments = trades_of(spark, root).where("user_id IS NOT NULL AND pay_time IS NOT NULL")
    metrics = rfm.rfm_metrics(payments, AS_OF).where("monetary IS NOT NULL").select("user_id", *RFM_MEASURES)
    return segments.learned_segments(stored(metrics, "rfm_metrics"), RFM_MEASURES, by="monetary")


def payments_known_at(raw: DataFrame, moment: str | None = None) -> DataFrame:
    """Payments as the trades table told them before ``moment``: later corrections and late records don't count yet."""
    if moment:
        raw = raw.where(F.col("ingest_time") < F.lit(moment).cast("timestamp"))
    return rfm.current_trades(raw).where("user_id IS NOT NULL AND pay_time IS NOT NULL")


def purchase_forecast_job(spark: SparkSession, root: str, month: str = FORECAST_MONTH) -> DataFrame:
    """Each earlier customer's chance to pay in ``month`` (its first day), and whether they did.

    The forecast knows only what had arrived when the month began.  It learns
    from the month before: how customers who then paid had behaved until then.
    """
    ensure_utc(spark)
    raw = read_table(spark, root, "trades")
    begins = date.fromisoformat(month)
    before, after = (str((begins + timedelta(days=d)).replace(day=1)) for d in (-1, 31))
    known = payments_known_at(raw, month)
    earlier = segments.payment_habits(payments_known_at(raw, before), before)
    past = earlier.join(segments.paid_between(known, before, month), "user_id", "left").na.fill({"paid": False})
    chances = segments.purchase_chances(stored(past, "past_payers"), segments.payment_habits(known, month))
    paid = segments.paid_between(payments_known_at(raw), month, after)
    return chances.join(paid, "user_id", "left").na.fill({"paid": False})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for tests: the same reports written independently.

_CURRENT_TRADES_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_time DESC) AS rn FROM trades
  ) WHERE rn = 1
), t AS (
  SELECT trade_id, user_id, {duckdb_time_sql('pay_time')} AS pay_ts, amount, ingest_time FROM latest
)"""

_METRICS_SQL = _CURRENT_TRADES_SQL + """,
m AS (
  SELECT user_id,
         CAST(date_diff('day', CAST(max(pay_ts) AS DATE), DATE '2024-04-01') AS INTEGER) AS recency,
         count(*) AS frequency,
         CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
         CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_monetary,
         min(pay_ts) AS first_order_time, max(pay_ts) AS last_order_time
  FROM t GROUP BY user_id
)"""

# Value groups by how many of recent (1), frequent (2) and high spend (4) hold.
GROUP_SQL = (
    "['TypeH', 'TypeF', 'TypeE', 'TypeG', 'TypeD', 'TypeC', 'TypeB', 'TypeA']"
    "[1 + CAST({r} <= 10 AS INT) + 2 * CAST({f} >= 2 AS INT) + 4 * CAST({m} >= 1000 AS INT)]"
)

RFM_METRICS_SQL = _METRICS_SQL + "\nSELECT * FROM m"

RFM_VALUE_GROUPS_SQL = _METRICS_SQL + f"""
SELECT *, {GROUP_SQL.format(r='recency', f='frequency', m='monetary')} AS group_id FROM m"""

_SCORES_SQL = _METRICS_SQL + """,
s AS (
  SELECT user_id, recency, frequency, monetary,
    CAST(CASE WHEN recency IS NULL THEN NULL WHEN recency < 5 THEN 5 WHEN recency < 10 THEN 4
         WHEN recency < 15 THEN 3 WHEN recency < 20 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency IS NULL THEN NULL WHEN frequency < 2 THEN 1 WHEN frequency < 3 THEN 2
         WHEN frequency < 4 THEN 3 WHEN frequency < 5 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(CASE WHEN monetary IS NULL THEN NULL WHEN monetary < 200 THEN 1 WHEN monetary < 500 THEN 2
         WHEN monetary < 1000 THEN 3 WHEN monetary < 2000 THEN 4 ELSE 5 END AS INTEGER) AS m_score
  FROM m
)"""

RFM_SCORES_SQL = _SCORES_SQL + "\nSELECT * FROM s"

RFM_SCORE_THRESHOLDS_SQL = _SCORES_SQL + """
SELECT avg(r_score)::DOUBLE AS rs, avg(f_score)::DOUBLE AS fs, avg(m_score)::DOUBLE AS ms FROM s"""

RFM_SCORE_SEGMENTS_SQL = _SCORES_SQL + """,
t2 AS (SELECT avg(r_score) AS rs, avg(f_score) AS fs, avg(m_score) AS ms FROM s)
SELECT user_id, r_score, f_score, m_score,
  CASE
    WHEN r_score >= rs AND f_score >= fs AND m_score >= ms THEN 'high_value'
    WHEN r_score < rs AND f_score >= fs AND m_score >= ms THEN 'key_retain'
    WHEN r_score >= rs AND f_score < fs AND m_score >= ms THEN 'key_develop'
    WHEN r_score < rs AND f_score < fs AND m_score >= ms THEN 'key_win_back'
    WHEN r_score >= rs AND f_score >= fs AND m_score < ms THEN 'general_value'
    WHEN r_score < rs AND f_score >= fs AND m_score < ms THEN 'general_retain'
    WHEN r_score >= rs AND f_score < fs AND m_score < ms THEN 'general_develop'
    WHEN r_score < rs AND f_score < fs AND m_score < ms THEN 'potential'
  END AS segment
FROM s, t2"""

_RECENT_SQL = _CURRENT_TRADES_SQL + """,
k AS (SELECT * FROM t WHERE pay_ts IS NULL OR CAST(pay_ts AS DATE) <= DATE '2024-04-01'),
r AS (
  SELECT user_id,
    CAST(date_diff('day', CAST(max(pay_ts) AS DATE), DATE '2024-04-01') AS INTEGER) AS recency,
    count(*) FILTER (WHERE CAST(pay_ts AS DATE) > DATE '2024-03-02') AS frequency,
    coalesce(CAST(sum(CAST(amount AS DECIMAL(38,10))) FILTER (WHERE CAST(pay_ts AS DATE) > DATE '2024-03-02') AS DOUBLE), 0.0) AS monetary,
    min(pay_ts) AS first_order_time, max(pay_ts) AS last_order_time
  FROM k GROUP BY user_id
)"""

RFM_RECENT_METRICS_SQL = _RECENT_SQL + """
SELECT user_id, recency, frequency, monetary,
  CASE WHEN frequency = 0 THEN NULL ELSE monetary / frequency END AS avg_monetary,
  first_order_time, last_order_time FROM r"""

RFM_RECENT_SEGMENTS_SQL = _RECENT_SQL + f"""
SELECT user_id, recency, frequency, monetary,
  {GROUP_SQL.format(r='recency', f='frequency', m='monetary')} AS group_id FROM r"""

RFM_SEGMENT_COUNTS_SQL = f"""WITH g AS ({RFM_VALUE_GROUPS_SQL})
SELECT group_id, count(*) AS users, CAST(sum(CAST(monetary AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
  count(*) / sum(count(*)) OVER () AS user_share
FROM g GROUP BY group_id"""

RFM_SEGMENT_TRANSITIONS_SQL = _CURRENT_TRADES_SQL + f""",
v AS (SELECT user_id, CAST(pay_ts AS DATE) AS d, amount FROM t WHERE pay_ts IS NOT NULL AND user_id IS NOT NULL),
s1 AS (
  SELECT user_id, date_diff('day', max(d), DATE '2024-01-01') AS r, count(*) AS f,
         sum(CAST(amount AS DECIMAL(38,10))) AS m
  FROM v WHERE d < DATE '2024-01-01' GROUP BY user_id),
s2 AS (
  SELECT user_id, date_diff('day', max(d), DATE '2024-04-01') AS r, count(*) AS f,
         sum(CAST(amount AS DECIMAL(38,10))) AS m
  FROM v WHERE d < DATE '2024-04-01' GROUP BY user_id),
j AS (
  SELECT CASE WHEN s1.user_id IS NULL THEN 'none' ELSE {GROUP_SQL.format(r='s1.r', f='s1.f', m='s1.m')} END AS from_group,
         CASE WHEN s2.user_id IS NULL THEN 'none' ELSE {GROUP_SQL.format(r='s2.r', f='s2.f', m='s2.m')} END AS to_group
  FROM s1 FULL OUTER JOIN s2 ON s1.user_id = s2.user_id)
SELECT from_group, to_group, count(*) AS users FROM j GROUP BY 1, 2"""

RFM_MONTHLY_SNAPSHOTS_SQL = _CURRENT_TRADES_SQL + f""",
v AS (SELECT user_id, CAST(pay_ts AS DATE) AS d, amount FROM t WHERE pay_ts IS NOT NULL AND user_id IS NOT NULL),
dates AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2024-04-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
s AS (
  SELECT as_of, user_id, date_diff('day', max(d), as_of) AS r, count(*) AS f,
         sum(CAST(amount AS DECIMAL(38,10))) AS m
  FROM v JOIN dates ON v.d < dates.as_of GROUP BY as_of, user_id)
SELECT as_of, {GROUP_SQL.format(r='r', f='f', m='m')} AS group_id, count(*) AS users FROM s GROUP BY 1, 2"""

RFM_SEGMENT_BY_GENDER_SQL = f"""WITH g AS ({RFM_VALUE_GROUPS_SQL}),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM user_profiles) WHERE rn = 1)
SELECT group_id,
  CASE WHEN upper(trim(p.gender)) LIKE 'F%' THEN 'F' WHEN upper(trim(p.gender)) LIKE 'M%' THEN 'M' ELSE 'U' END AS gender,
  count(*) AS users
FROM g LEFT JOIN p ON g.user_id = p.user_id WHERE g.user_id IS NOT NULL GROUP BY 1, 2"""

SEGMENT_REVENUE_SHARE_SQL = _METRICS_SQL + f""",
rev AS (
  SELECT user_id, sum(CAST(amount AS DECIMAL(38,10))) FILTER (
    WHERE CAST(pay_ts AS DATE) >= DATE '2024-03-01' AND CAST(pay_ts AS DATE) < DATE '2024-04-01') AS march
  FROM t GROUP BY user_id),
g AS (SELECT {GROUP_SQL.format(r='m.recency', f='m.frequency', m='m.monetary')} AS group_id, rev.march
      FROM m JOIN rev ON m.user_id IS NOT DISTINCT FROM rev.user_id)
SELECT group_id, CAST(coalesce(sum(march), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(sum(march), 0) AS DOUBLE) / nullif(CAST(sum(sum(march)) OVER () AS DOUBLE), 0) AS share
FROM g GROUP BY group_id"""

TRADE_USERS_WITHOUT_PROFILE_SQL = _CURRENT_TRADES_SQL + """
SELECT user_id, count(*) AS trades, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
  timezone('UTC', max(ingest_time)) AS last_ingest_time
FROM t WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL)
GROUP BY user_id"""
