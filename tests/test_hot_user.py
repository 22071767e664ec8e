"""One account holding most events: the ordered funnel splits it over time buckets and stays exact."""

import datetime as dt
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from custlens.operators import funnel as fn

STEPS = ("A", "B", "C")


def scan(events, window):
    """Per-user sequential scan, no bucketing: depth, full chain ids, partial chain ids."""
    out = {}
    for user in sorted({e[2] for e in events}):
        evs = sorted((e for e in events if e[2] == user), key=lambda e: (e[3], e[0]))
        last = {}
        best_full = best_part = None
        depth = 0
        for eid, name, _, t in evs:
            if name not in STEPS:
                continue
            k = STEPS.index(name) + 1
            if k == 1:
                chain = [(eid, t)]
            else:
                prev = last.get(k - 1)
                if prev is None or (window is not None and t - prev[0][1] > window):
                    continue
                chain = prev + [(eid, t)]
            last[k] = chain
            if k > depth:
                depth, best_part = k, chain
            if k == len(STEPS):
                key = (chain[-1][1] - chain[0][1], chain[-1][1], chain[-1][0])
                if best_full is None or key < best_full[0]:
                    best_full = (key, chain)
        if depth:
            out[user] = (depth, [c[0] for c in best_full[1]] if best_full else None, [c[0] for c in best_part])
    return out


@pytest.mark.parametrize(
    "window,bucket",
    [(timedelta(hours=6), None), (timedelta(days=1), None), (timedelta(days=1), timedelta(hours=5))],
)
def test_hot_account_matches_sequential_scan(spark, window, bucket):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows, eid = [], 1
    # Made-up activity: user 1 is a very busy automated account over 40 days.
    for user, n in ((1, 3000), (2, 40), (3, 25)):
        for _ in range(n):
            t = base + timedelta(seconds=rng.randrange(0, 40 * 86400))
            rows.append((eid, rng.choice(["A", "B", "C", "X"]), user, t))
            eid += 1
    df = spark.createDataFrame(rows, "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP")
    got = {r.user_id: r for r in fn.funnel_users(df, STEPS, window, bucket).collect()}
    want = scan(rows, window)
    assert got.keys() == want.keys()
    for user, (depth, full, part) in want.items():
        r = got[user]
        assert r.depth == depth
        if full is not None:
            assert [e.event_id for e in r.full_chain] == full
        else:
            assert [e.event_id for e in r.partial_chain] == part


def test_hot_account_spreads_over_buckets(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, "A", 1, base + timedelta(minutes=17 * i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP")
    day = int(timedelta(days=1).total_seconds() * 1_000_000)
    staged, parts = fn._staged(df, STEPS, day)
    assert parts == ["user_id", "_bucket"]
    per_bucket = staged.groupBy("_bucket").count().agg(F.count("*").alias("n"), F.max("count").alias("m")).first()
    # About 60 days of activity: one user becomes ~60 partitions of at most two days each.
    assert per_bucket.n >= 55
    assert per_bucket.m <= 2 * 24 * 60 // 17 + 2


def test_narrower_buckets_split_further(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, "A", 1, base + timedelta(minutes=17 * i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP")
    day = int(timedelta(days=1).total_seconds() * 1_000_000)
    staged, _ = fn._staged(df, STEPS, day, day // 4)
    stats = staged.groupBy("_bucket").count().agg(F.count("*").alias("n"), F.max("count").alias("m")).first()
    assert stats.n >= 4 * 55
    assert stats.m <= 5 * (6 * 60 // 17 + 1)


@pytest.mark.parametrize("hours", [2, 24, 5000])
def test_unlimited_depth_looks_at_slices_only(spark, hours):
    """Made-up activity, most of it one account's; only slices' first events meet on the user alone."""
    rng = random.Random(hours)
    base = dt.datetime(2024, 1, 1)
    rows = [
        (i, rng.choice("AAXXXXXBC"), rng.choice([1] * 9 + list(range(2, 40))), base + timedelta(minutes=10 * rng.randrange(5000)))
        for i in range(900)
    ]
    df = spark.createDataFrame(rows, "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP")
    out = fn.funnel_depth_unlimited(df, STEPS, slice_width=timedelta(hours=hours))
    assert {r.user_id: r.depth for r in out.collect()} == {u: d for u, (d, *_) in scan(rows, None).items()}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    searched = [on for on in re.findall(r"Join Inner, (.*)", plan) if "_key" in on]
    assert searched and all("_slice" in on for on in searched)
