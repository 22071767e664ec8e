"""The per-user fold sees each user's events in time order, across Arrow batch boundaries."""

from datetime import datetime, timedelta

from custlens.operators.reports import apply_per_user
from custlens.plans.misc_jobs import SESSION_SCHEMA, Sessions


def _brute_force(rows, gap=timedelta(minutes=30)):
    out = {}
    for user in sorted({r[0] for r in rows}):
        times = sorted((t, i) for u, i, t in rows if u == user)
        sessions, start, last, n = [], None, None, 0
        for t, _ in times:
            if last is not None and t - last > gap:
                sessions.append((start, last, n))
                start, n = None, 0
            start = start or t
            last, n = t, n + 1
        sessions.append((start, last, n))
        for k, (a, b, c) in enumerate(sessions):
            out[(user, k)] = (a, b, c)
    return out


def test_sessions_match_brute_force_with_small_batches(spark):
    base = datetime(2024, 1, 1)
    rows = []
    # Two users with gaps of every size, including exactly 30 minutes, and a tie in time.
    minutes = [0, 5, 40, 70, 100, 100, 131, 300, 301, 330, 361, 1000]
    for u in (1, 2):
        for i, m in enumerate(minutes):
            rows.append((u, u * 100 + i, base + timedelta(minutes=m + u)))
    df = spark.createDataFrame(rows, "user_id BIGINT, event_id BIGINT, event_time TIMESTAMP")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = apply_per_user(df, Sessions, SESSION_SCHEMA, partitions=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _brute_force(rows)
    assert {(r.user_id, r.session_index): (r.session_start, r.session_end, r.events) for r in got} == want
