"""RFM (recency, frequency, monetary) metrics, value groups and scores.

Input to every operator is a *trade* frame with columns ``user_id``,
``pay_time`` (TIMESTAMP, may be NULL) and ``amount`` (DOUBLE, may be NULL),
one row per trade (see :func:`current_trades`).

Money is summed as an exact decimal and returned as DOUBLE, so a total does
not depend on how Spark partitions the trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.ratios import ratio
from custlens.functions.times import days_between, parse_time_text
from custlens.operators.dedupe import latest_per_key

# Exact type used to add up money before returning it as DOUBLE.
MONEY = "decimal(38,10)"

# Default thresholds of the value-group job: recent within 10 days, frequent
# from 2 trades, high spend from 1000.
RECENCY_DAYS = 10
FREQUENT_TRADES = 2
HIGH_SPEND = 1000

# The eight value groups, keyed by (recent, frequent, high spend).  The letters
# E, F and G are not in truth-table order; they are the labels the value-group
# table has always carried, so reports stay comparable.
VALUE_GROUPS = {
    (True, True, True): "TypeA",
    (False, True, True): "TypeB",
    (True, False, True): "TypeC",
    (False, False, True): "TypeD",
    (True, True, False): "TypeG",
    (False, True, False): "TypeE",
    (True, False, False): "TypeF",
    (False, False, False): "TypeH",
}

# The eight score classes, keyed by (R high, F high, M high) against the means.
SCORE_SEGMENTS = {
    (True, True, True): "high_value",
    (False, True, True): "key_retain",
    (True, False, True): "key_develop",
    (False, False, True): "key_win_back",
    (True, True, False): "general_value",
    (False, True, False): "general_retain",
    (True, False, False): "general_develop",
    (False, False, False): "potential",
}

# Default score bands.  Recency edges score 5 down to 1; frequency and
# monetary edges score 1 up to 5.  Bands are [low, high).
RECENCY_EDGES = (5, 10, 15, 20)
FREQUENCY_EDGES = (2, 3, 4, 5)
MONETARY_EDGES = (200, 500, 1000, 2000)


def current_trades(raw: DataFrame) -> DataFrame:
    """Raw trade records to one current row per trade.

    Keeps the latest arrival (``ingest_time``) of each ``trade_id`` - a later
    record is a correction - and parses the raw ``pay_time`` text (fraction of a
    second dropped; unparseable text becomes NULL).
    """
    latest = latest_per_key(
        raw.select("trade_id", "user_id", "pay_time", "amount", "ingest_time"),
        "trade_id",
        "ingest_time",
    )
    return latest.select(
        "trade_id",
        "user_id",
        parse_time_text("pay_time").alias("pay_time"),
        "amount",
        "ingest_time",
    )


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount column, returned as DOUBLE (NULL when all are NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY)).cast("double")


def rfm_metrics(trades: DataFrame, as_of: str) -> DataFrame:
    """One row per user: recency, frequency, monetary, avg_monetary, first and last order time.

    * recency: calendar days from the last order's date to ``as_of``.
    * frequency: trades, including those with a NULL amount or time.
    * monetary: sum of non-NULL amounts; avg_monetary = monetary / frequency.

    A NULL ``user_id`` forms its own row, as in SQL grouping.
    """
    agg = trades.groupBy("user_id").agg(
        F.max("pay_time").alias("last_order_time"),
        F.min("pay_time").alias("first_order_time"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("amount").alias("monetary"),
    )
    return agg.select(
        "user_id",
        days_between("last_order_time", as_of).alias("recency"),
        "frequency",
        "monetary",
        ratio("monetary", "frequency").alias("avg_monetary"),
        "first_order_time",
        "last_order_time",
    )


def value_group(
    recency: Column | str = "recency",
    frequency: Column | str = "frequency",
    monetary: Column | str = "monetary",
    recency_days: int = RECENCY_DAYS,
    frequent_trades: int = FREQUENT_TRADES,
    high_spend: float = HIGH_SPEND,
) -> Column:
    """The value group (TypeA..TypeH) from fixed thresholds; NULL when a metric is NULL."""
    r = (F.col(recency) if isinstance(recency, str) else recency) <= recency_days
    f = (F.col(frequency) if isinstance(frequency, str) else frequency) >= frequent_trades
    m = (F.col(monetary) if isinstance(monetary, str) else monetary) >= high_spend
    return _classify((r, f, m), VALUE_GROUPS)


def _classify(flags: tuple[Column, Column, Column], labels: dict) -> Column:
    a, b, c = flags
    expr = None
    for (ka, kb, kc), label in labels.items():
        cond = (a if ka else ~a) & (b if kb else ~b) & (c if kc else ~c)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rfm_segments(metrics: DataFrame, **thresholds) -> DataFrame:
    """Add ``group_id`` (TypeA..TypeH) to an RFM metrics frame."""
    return metrics.withColumn("group_id", value_group(**thresholds))


def band_score(value: Column | str, edges: Sequence[float], descending: bool = False) -> Column:
    """Score 1..len(edges)+1 by ``[low, high)`` bands; reversed when ``descending``. NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    above = sum((F.when(v >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(1))
    score = (F.lit(len(edges) + 2) - above) if descending else above
    return F.when(v.isNotNull(), score.cast("int"))


def rfm_scores(
    metrics: DataFrame,
    r_edges: Sequence[float] = RECENCY_EDGES,
    f_edges: Sequence[float] = FREQUENCY_EDGES,
    m_edges: Sequence[float] = MONETARY_EDGES,
) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score`` from fixed bands."""
    return metrics.withColumns(
        {
            "r_score": band_score("recency", r_edges, descending=True),
            "f_score": band_score("frequency", f_edges),
            "m_score": band_score("monetary", m_edges),
        }
    )


def rfm_score_thresholds(scores: DataFrame) -> DataFrame:
    """One row: ``rs``, ``fs``, ``ms``, the means of the non-NULL scores."""
    return scores.agg(
        F.avg("r_score").cast("double").alias("rs"),
        F.avg("f_score").cast("double").alias("fs"),
        F.avg("m_score").cast("double").alias("ms"),
    )


def rfm_score_segments(scores: DataFrame) -> DataFrame:
    """Add ``segment``: each score against its mean (equal counts as high), eight classes.

    The means are one aggregated row, broadcast to every partition.
    """
    means = F.broadcast(rfm_score_thresholds(scores))
    joined = scores.crossJoin(means)
    flags = (
        F.col("r_score") >= F.col("rs"),
        F.col("f_score") >= F.col("fs"),
        F.col("m_score") >= F.col("ms"),
    )
    return joined.withColumn("segment", _classify(flags, SCORE_SEGMENTS)).drop("rs", "fs", "ms")


def rfm_recent_metrics(trades: DataFrame, as_of: str, lookback_days: int = 30) -> DataFrame:
    """RFM metrics whose frequency and monetary count only ``(as_of - lookback, as_of]``.

    Trades dated after ``as_of`` are ignored; recency and first/last order times
    use all earlier history.  Users with no trade in the period get frequency 0,
    monetary 0 and a NULL average.
    """
    day = F.to_date("pay_time")
    as_of_date = F.lit(as_of).cast("date")
    kept = trades.where(day.isNull() | (day <= as_of_date))
    in_period = (day > F.date_sub(as_of_date, lookback_days)) & (day <= as_of_date)
    agg = kept.groupBy("user_id").agg(
        F.max("pay_time").alias("last_order_time"),
        F.min("pay_time").alias("first_order_time"),
        F.count(F.when(in_period, 1)).alias("frequency"),
        F.coalesce(money_sum(F.when(in_period, F.col("amount"))), F.lit(0.0)).alias("monetary"),
    )
    return agg.select(
        "user_id",
        days_between("last_order_time", as_of).alias("recency"),
        "frequency",
        "monetary",
        ratio("monetary", "frequency").alias("avg_monetary"),
        "first_order_time",
        "last_order_time",
    )


def rfm_quintile_scores(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Score each metric 1..5 by its quintiles over all users (approximate).

    A metric's score is ``1 + #{quintile edges strictly below the value}``;
    recency is reversed.  The edges come from one ``percentile_approx``
    aggregate (a mergeable sketch, so no data is sorted globally) and travel to
    every partition as a one-row broadcast.  Equal values always get equal
    scores.
    """
    qs = [0.2, 0.4, 0.6, 0.8]
    edges = metrics.agg(
        F.percentile_approx("recency", qs, accuracy).alias("_re"),
        F.percentile_approx("frequency", qs, accuracy).alias("_fe"),
        F.percentile_approx(F.col("monetary"), qs, accuracy).alias("_me"),
    )

    def score(value: str, edge_col: str) -> Column:
        v = F.col(value)
        above = F.aggregate(
            F.col(edge_col), F.lit(1), lambda acc, e: acc + F.when(v > e, 1).otherwise(0)
        )
        return F.when(v.isNotNull(), above)

    scored = metrics.crossJoin(F.broadcast(edges)).select(
        "user_id",
        (F.lit(6) - score("recency", "_re")).cast("int").alias("r_score"),
        score("frequency", "_fe").cast("int").alias("f_score"),
        score("monetary", "_me").cast("int").alias("m_score"),
    )
    return scored


def snapshot_metrics(trades: DataFrame, snapshot_dates: Sequence[str]) -> DataFrame:
    """RFM metrics replayed as of several dates: one row per (as_of, user) with a trade before it.

    Each trade falls in the interval between two consecutive snapshot dates.
    Trades are first reduced to one row per user and interval (partial
    aggregation), and each cell is then copied to the snapshot dates after it,
    so the copy factor applies to user-intervals, not to trades.  Trades with a
    NULL time or user are left out.
    """
    dates = [F.lit(d).cast("date") for d in sorted(snapshot_dates)]
    day = F.to_date("pay_time")
    # Number of snapshot dates on or before the trade's day: the trade counts
    # for every snapshot from that position on.
    slot = sum((F.when(d <= day, 1).otherwise(0) for d in dates), F.lit(0))
    cells = (
        trades.where(F.col("pay_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", slot.alias("slot"))
        .agg(
            F.max(day).alias("last_day"),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("amount").cast(MONEY)).alias("m"),
        )
        .where(F.col("slot") < len(dates))
    )
    all_dates = F.array(*dates)
    exploded = cells.withColumn(
        "as_of", F.explode(F.slice(all_dates, F.col("slot") + 1, F.lit(len(dates)) - F.col("slot")))
    )
    per_user = exploded.groupBy("as_of", "user_id").agg(
        F.max("last_day").alias("last_day"),
        F.sum("n").alias("frequency"),
        F.sum("m").cast("double").alias("monetary"),
    )
    return per_user.select(
        "as_of",
        "user_id",
        F.datediff("as_of", "last_day").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )
