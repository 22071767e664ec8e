"""Worked examples: the 16-event funnel, the 12-trade RFM table and the chain rules."""

import datetime as dt
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from custlens.operators import events as ev
from custlens.operators import funnel as fn
from custlens.operators import rfm

STEPS = ("register", "view", "pay")

# (id, name, user, time text): the sample events of the worked example.
SAMPLE_EVENTS = [
    (1, "register", 1, "2020-1-1"), (2, "register", 2, "2020-1-1"), (3, "register", 3, "2020-1-2"),
    (4, "register", 4, "2020-1-2"), (5, "register", 5, "2020-1-2"), (6, "register", 6, "2020-1-3"),
    (7, "register", 7, "2020-1-4"), (8, "view", 1, "2020-1-1"), (9, "view", 2, "2020-1-2"),
    (10, "view", 3, "2020-1-2"), (11, "view", 4, "2020-1-3"), (12, "pay", 1, "2020-1-1"),
    (13, "pay", 2, "2020-1-3"), (14, "pay", 3, "2020-1-2"), (15, "play", 3, "2020-1-2"),
    (16, "view", 2, "2020-1-2"),
]


@pytest.fixture()
def sample(spark):
    rows = [(i, n, u, t, None, dt.datetime(2020, 1, 5)) for i, n, u, t in SAMPLE_EVENTS]
    raw = spark.createDataFrame(
        rows, "event_id BIGINT, name STRING, user_id BIGINT, event_time STRING, props STRING, ingest_time TIMESTAMP"
    )
    return ev.filter_steps(ev.clean_events(raw), STEPS)


def _cube(df):
    return {(r.name, r.day[5:10] if r.day else None): r.users for r in df.collect()}


def test_first_by_time_keeps_fourteen(sample):
    assert sorted(r.event_id for r in ev.first_by_time(sample).collect()) == list(range(1, 15))


def test_event_day_cube_has_eighteen_rows(sample):
    got = _cube(ev.step_day_cube(ev.first_by_time(sample), F.col("event_time")))
    assert len(got) == 18
    assert got[(None, None)] == 14
    assert [got[(None, d)] for d in ("01-01", "01-02", "01-03", "01-04")] == [4, 6, 3, 1]
    assert [got[("register", d)] for d in ("01-01", "01-02", "01-03", "01-04")] == [2, 3, 1, 1]
    assert [got[("pay", d)] for d in ("01-01", "01-02", "01-03")] == [1, 1, 1]


def test_cohort_cube_restamps_to_cohort_day(sample):
    first = ev.with_cohort_time(ev.first_by_time(sample))
    got = _cube(ev.step_day_cube(first, F.col("cohort_time")))
    assert len(got) == 16
    assert [got[(None, d)] for d in ("01-01", "01-02", "01-03", "01-04")] == [6, 6, 1, 1]
    assert [got[("pay", d)] for d in ("01-01", "01-02")] == [2, 1]
    assert [got[("view", d)] for d in ("01-01", "01-02")] == [2, 2]


@pytest.mark.parametrize(
    "window,users,rates",
    [
        (None, [7, 4, 3], [None, 4 / 7, 3 / 4]),
        (timedelta(days=2), [7, 4, 3], [None, 4 / 7, 3 / 4]),
        (timedelta(days=1), [7, 4, 2], [None, 4 / 7, 2 / 4]),
        (timedelta(0), [7, 2, 2], [None, 2 / 7, 2 / 2]),
    ],
)
def test_ordered_funnel_rates(sample, window, users, rates):
    rows = fn.ordered_funnel(sample, STEPS, window).orderBy("step_index").collect()
    assert [r.users for r in rows] == users
    assert rows[0].step_rate is None
    assert [r.step_rate for r in rows[1:]] == pytest.approx(rates[1:])


def test_unordered_funnel_rates(sample):
    rows = fn.unordered_funnel(sample, STEPS).orderBy("step_index").collect()
    assert [r.users for r in rows] == [7, 4, 3]
    assert rows[0].step_rate is None and rows[0].dropped is None
    assert rows[2].overall_rate == pytest.approx(3 / 7)


# One user; the n-th event has id n and happens at hour n.  (events, window hours, chosen ids)
CHAIN_RULES = [
    ("A X B X C", 24, [1, 3, 5]),
    ("A B A B C", 24, [3, 4, 5]),
    ("A B A B", 24, [1, 2]),
    ("A A B B", 24, [2, 3]),
    ("A B C A B C", 24, [1, 2, 3]),
    ("A X B C A B C", 24, [5, 6, 7]),
    ("A X X A B C", 2, [4, 5, 6]),
    ("A B X C", 2, [1, 2]),
    ("A B B C", 24, [1, 3, 4]),
    ("C B A", 24, [3]),
    ("B C", 24, []),
    ("A A", 24, [1]),
]


@pytest.mark.parametrize("seq,hours,chosen", CHAIN_RULES)
def test_chain_rules(spark, seq, hours, chosen):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, n, 1, base + timedelta(hours=i)) for i, n in enumerate(seq.split(), start=1)]
    df = spark.createDataFrame(rows, "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP")
    users = fn.funnel_users(df, ("A", "B", "C"), timedelta(hours=hours)).collect()
    if not chosen:
        assert users == []
        return
    (u,) = users
    chain = u.full_chain if u.converted else u.partial_chain
    assert [e.event_id for e in chain] == chosen


def test_rfm_worked_table(spark):
    trades = [
        (1, 1, "2020-1-1", 100), (2, 2, "2020-1-1", 100), (3, 3, "2020-1-1", 100), (5, 5, "2020-1-1", 1000),
        (6, 6, "2020-1-1", 1000), (7, 7, "2020-1-1", 1000), (9, 1, "2020-1-10", 100), (12, 6, "2020-1-10", 1000),
        (13, 3, "2020-7-15", 100), (14, 4, "2020-7-15", 100), (15, 7, "2020-7-15", 1000), (16, 8, "2020-7-15", 1000),
    ]
    raw = spark.createDataFrame(
        [(i, u, t, float(a), dt.datetime(2020, 7, 16)) for i, u, t, a in trades],
        "trade_id BIGINT, user_id BIGINT, pay_time STRING, amount DOUBLE, ingest_time TIMESTAMP",
    )
    out = rfm.rfm_segments(rfm.rfm_metrics(rfm.current_trades(raw), "2020-07-15"))
    got = {r.user_id: (r.recency, r.frequency, r.monetary, r.group_id) for r in out.collect()}
    assert got == {
        1: (187, 2, 200.0, "TypeE"), 2: (196, 1, 100.0, "TypeH"), 3: (0, 2, 200.0, "TypeG"),
        4: (0, 1, 100.0, "TypeF"), 5: (196, 1, 1000.0, "TypeD"), 6: (187, 2, 2000.0, "TypeB"),
        7: (0, 2, 2000.0, "TypeA"), 8: (0, 1, 1000.0, "TypeC"),
    }
    scores = rfm.rfm_scores(rfm.rfm_metrics(rfm.current_trades(raw), "2020-07-15"), m_edges=(200, 500, 1000, 2000))
    means = rfm.rfm_score_thresholds(scores).first()
    assert (means.rs, means.fs, means.ms) == (3.0, 1.5, 3.0)
    seg = {r.user_id: r.segment for r in rfm.rfm_score_segments(scores).collect()}
    assert seg == {
        1: "general_retain", 2: "potential", 3: "general_value", 4: "general_develop",
        5: "key_win_back", 6: "key_retain", 7: "high_value", 8: "key_develop",
    }
    recent = {r.user_id: (r.frequency, r.monetary) for r in rfm.rfm_recent_metrics(rfm.current_trades(raw), "2020-07-15", 30).collect()}
    assert recent[3] == (1, 100.0) and recent[7] == (1, 1000.0) and recent[1] == (0, 0.0)


def test_rfm_edge_rows(spark):
    # Made-up trades: a NULL amount, a correction that replaces an amount, a trade after the as-of date.
    rows = [
        (1, 10, "2024-3-30", 100.0, dt.datetime(2024, 3, 30)),
        (2, 10, "2024-3-31", None, dt.datetime(2024, 3, 31)),
        (3, 11, "2024-3-01", 5.0, dt.datetime(2024, 3, 1)),
        (3, 11, "2024-3-01", 999.99, dt.datetime(2024, 3, 2)),
        (4, 12, "2024-4-3", 50.0, dt.datetime(2024, 4, 3)),
        (5, 13, "junk", None, dt.datetime(2024, 4, 3)),
    ]
    raw = spark.createDataFrame(rows, "trade_id BIGINT, user_id BIGINT, pay_time STRING, amount DOUBLE, ingest_time TIMESTAMP")
    got = {r.user_id: r for r in rfm.rfm_segments(rfm.rfm_metrics(rfm.current_trades(raw), "2024-04-01")).collect()}
    assert (got[10].frequency, got[10].monetary, got[10].avg_monetary) == (2, 100.0, 50.0)
    assert got[11].monetary == 999.99 and got[11].frequency == 1
    assert got[12].recency == -2
    assert got[13].recency is None and got[13].monetary is None and got[13].group_id is None


def test_step_latency_from_chains(spark, data_dir):
    from custlens.plans import funnel_jobs

    root = f"{data_dir}/sf0.01"
    got = {r.from_index: r for r in funnel_jobs.funnel_step_latency(spark, root).collect()}
    users = funnel_jobs.funnel_users_of(spark, root).collect()
    for k in (1, 2):
        secs = sorted(
            (c[k].event_time - c[k - 1].event_time).total_seconds()
            for u in users
            for c in [u.full_chain if u.converted else u.partial_chain]
            if len(c) > k
        )
        r = got[k]
        assert r.users == len(secs)
        assert r.avg_seconds == pytest.approx(sum(secs) / len(secs))
        rank = secs.index(r.p50_seconds) if r.p50_seconds in secs else -1
        assert rank >= 0 and abs(rank + 1 - len(secs) * 0.5) <= 0.01 * len(secs) + 1
