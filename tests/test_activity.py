"""Activity reports against SQL and brute force, and one very active user spread over tasks."""

import os
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from custlens.operators import activity
from custlens.operators.timeline import with_nearest
from custlens.plans import activity_jobs as jobs
from tests.conftest import assert_same_rows, duck_query

REPORTS = [
    (jobs.active_users_by_day, jobs.ACTIVE_USERS_BY_DAY_SQL),
    (jobs.event_path_transitions, jobs.EVENT_PATH_TRANSITIONS_SQL),
    (jobs.channel_revenue_attribution, jobs.CHANNEL_REVENUE_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_reports_equal_sql(spark, data_dir, tables, job, sql):
    root = os.path.join(data_dir, tables)
    assert_same_rows(job(spark, root), duck_query(root, sql))


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("hours", [1, 24, 100_000])
def test_nearest_equals_a_search(spark, after, hours):
    """Made-up rows over a month, some at the same moment, a third without a value."""
    rng = random.Random(hours)
    rows = [
        (rng.choice([1, 1, 2, 3]), datetime(2024, 1, 1) + timedelta(hours=rng.randint(0, 700)), i, rng.choice([None, "a", "b"]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "user_id BIGINT, at TIMESTAMP, id INT, word STRING")
    out = with_nearest(df, "near", F.col("word"), ("at", "id"), after=after, slice_width=timedelta(hours=hours)).collect()
    assert len(out) == len(rows)
    for r in out:
        others = [x for x in rows if x[0] == r.user_id and x[3] and ((x[1:3] > (r.at, r.id)) if after else (x[1:3] < (r.at, r.id)))]
        nearest = (min if after else max)(others, key=lambda x: x[1:3], default=(None,) * 4)
        assert r.near == nearest[3]


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("hours,reach", [(1, 5), (24, 5), (24, 24), (24, 0), (100_000, 5)])
def test_nearest_within_a_limit_equals_a_search(spark, after, hours, reach):
    """Made-up rows over ten days, some at the same moment, exactly at the limit or beyond it, a third without a value."""
    rng = random.Random(hours + reach)
    rows = [(rng.choice([1, 1, 2, 3]), datetime(2024, 1, 1) + timedelta(hours=rng.randint(0, 240)), i, rng.choice([None, "a", "b"])) for i in range(200)]
    df = spark.createDataFrame([*rows, (None, datetime(2024, 1, 1), -1, "a")], "user_id BIGINT, at TIMESTAMP, id INT, word STRING")
    limit = timedelta(hours=reach)
    out = with_nearest(df, "near", F.col("word"), ("at", "id"), after=after, slice_width=timedelta(hours=hours), within=limit).collect()
    assert sorted(r.id for r in out) == list(range(len(rows)))
    for r in out:
        others = [x for x in rows if x[0] == r.user_id and x[3] and ((x[1:3] > (r.at, r.id)) if after else (x[1:3] < (r.at, r.id)))]
        nearest = (min if after else max)(others, key=lambda x: x[1:3], default=None)
        assert r.near == (nearest[3] if nearest and abs(nearest[1] - r.at) <= limit else None)


def test_next_event_over_midnight_and_without_a_name(spark):
    """A nameless event is still the next one; events without a user lead nowhere and are left out."""
    day = datetime(2024, 1, 2)
    rows = [(1, 1, "view", day - timedelta(minutes=20)), (2, 1, "pay", day + timedelta(minutes=10)), (3, 1, None, day + timedelta(minutes=12)),
            (4, 1, "view", day + timedelta(minutes=42)), (5, 1, "view", day + timedelta(minutes=72, microseconds=1)), (6, None, "view", day)]
    out = activity.next_events(spark.createDataFrame(rows, "event_id BIGINT, user_id BIGINT, name STRING, event_time TIMESTAMP"))
    assert {r.event_id: r.next_name for r in out.collect()} == {1: "pay", 2: None, 3: "view", 4: None, 5: None}
    assert out.columns == ["user_id", "event_id", "name", "event_time", "next_name"]


def test_a_long_limit_copies_no_rows(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS user_id", "timestamp_seconds(id * 600) AS at", "id")
    for days, copied in ((1, True), (365, False)):
        near = with_nearest(rows, "near", F.col("id"), ("at", "id"), within=timedelta(days=days))
        assert ("explode" in near._jdf.queryExecution().optimizedPlan().toString()) == copied


def test_next_events_take_one_shuffle(spark):
    events = spark.range(1000).selectExpr("id AS event_id", "id % 7 AS user_id", "'view' AS name", "timestamp_seconds(id * 600) AS event_time")
    plan = activity.next_events(events)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange \w+", plan)) == 1 and "Join" not in plan


def test_rolling_users_equal_a_count(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 12), datetime(2024, 1, 1) + timedelta(days=rng.choice([0, 1, 2, 9, 16, 17, 40, 75]), hours=rng.randint(0, 23))) for _ in range(60)]
    got = {r.day: r for r in activity.active_users(spark.createDataFrame(rows, "user_id INT, event_time TIMESTAMP")).collect()}
    assert set(got) == {t.date() for _, t in rows}
    for day, row in got.items():
        for name, days in activity.ROLLING_DAYS.items():
            assert row[name] == len({u for u, t in rows if timedelta(0) <= day - t.date() < timedelta(days=days)})
        assert row.new_users == sum(min(t.date() for v, t in rows if v == u) == day for u in {u for u, _ in rows})


def test_one_very_active_user_is_spread(spark):
    """Only the summaries of slices, one row each, are ordered per user."""
    rows = spark.range(5000).selectExpr("id % 1 AS user_id", "timestamp_seconds(id * 3600) AS at", "id")
    plan = with_nearest(rows, "near", F.col("id"), ("at", "id"))._jdf.queryExecution().optimizedPlan().toString()
    over = re.findall(r"Window .*, \[(user_id[^\]]*)\], \[.*\n[^\w]*(\w+)", plan)
    assert sorted(("_slice" in keys, below) for keys, below in over) == [(False, "Aggregate"), (True, "Project")]


def test_payments_and_events_are_shuffled_by_day_once(spark):
    events = spark.range(1000).selectExpr("id AS event_id", "id % 7 AS user_id", "'app' AS channel", "timestamp_seconds(id * 6000) AS event_time")
    trades = spark.range(100).selectExpr("id AS trade_id", "id % 7 AS user_id", "timestamp_seconds(id * 60000) AS pay_time", "double(id) AS amount")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = activity.channel_revenue(trades, events)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"- Exchange hashpartitioning\(user_id#\d+L?, _slice", plan)) == 1, plan


def test_payments_without_a_user_event_or_amount(spark):
    """Payments without a user are left out; a later event, or one without a channel, gets no credit."""
    day = datetime(2024, 1, 1)
    events = [(1, 1, "app", day), (2, 1, None, day + timedelta(days=2)), (3, 1, "web", day + timedelta(days=9)), (4, None, "web", day), (5, 1, "ad", day)]
    trades = [(1, 1, day, 5.0), (2, 1, day + timedelta(days=3), None), (3, 2, day, 7.0), (4, None, day, 9.0), (5, 1, day - timedelta(1), 1.0), (6, 1, day + timedelta(days=9), 2.0)]
    out = activity.channel_revenue(
        spark.createDataFrame(trades, "trade_id BIGINT, user_id BIGINT, pay_time TIMESTAMP, amount DOUBLE"),
        spark.createDataFrame(events, "event_id BIGINT, user_id BIGINT, channel STRING, event_time TIMESTAMP"),
    )
    assert {tuple(r) for r in out.collect()} == {("ad", 2, 1, 5.0), (None, 2, 2, 8.0), ("web", 1, 1, 2.0)}


def test_no_events(spark):
    none = spark.createDataFrame([], "event_id BIGINT, user_id BIGINT, name STRING, event_time TIMESTAMP, channel STRING")
    trades = spark.createDataFrame([(1, 5, datetime(2024, 1, 1), None)], "trade_id BIGINT, user_id BIGINT, pay_time TIMESTAMP, amount DOUBLE")
    assert activity.active_users(none).count() == activity.path_transitions(none).count() == 0
    assert [tuple(r) for r in activity.channel_revenue(trades, none).collect()] == [(None, 1, 1, None)]
