"""Slice-parallel sessions equal a plain one-pass split of each user's history."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from custlens.operators.sessions import user_sessions
from tests.test_sessions_fold import _brute_force

SCHEMA = "user_id BIGINT, event_id BIGINT, event_time TIMESTAMP"
BASE = datetime(2024, 1, 1)


def _collect(df):
    return {(r.user_id, r.session_index): (r.session_start, r.session_end, r.events) for r in df.collect()}


def _rows(minutes_by_user):
    rows, eid = [], 0
    for u, minutes in minutes_by_user.items():
        for m in minutes:
            eid += 1
            rows.append((u, eid, BASE + timedelta(minutes=m)))
    return rows


@pytest.mark.parametrize("width", [timedelta(minutes=7), timedelta(minutes=30), timedelta(hours=1), timedelta(days=2)])
def test_matches_brute_force_for_any_slice_width(spark, width):
    # Gaps of every size, exactly 30 minutes, ties, and a session running across many slices.
    minutes = {
        1: [0, 5, 40, 70, 100, 100, 131, 300, 301, 330, 361, 1000],
        2: list(range(0, 600, 29)) + [1000, 1030, 1061],
        3: [59, 60, 61, 89, 121],
    }
    rows = _rows(minutes)
    df = spark.createDataFrame(rows, SCHEMA)
    assert _collect(user_sessions(df, slice_width=width)) == _brute_force(rows)


def test_nulls_and_repeated_rows(spark):
    rows = _rows({1: [0, 0, 10, 50], 2: [5]})
    rows.append(rows[0])
    df = spark.createDataFrame(rows + [(None, 99, BASE), (1, 98, None)], SCHEMA)
    got = _collect(user_sessions(df))
    assert got == _brute_force(rows)
    assert got[(1, 0)][2] == 4


def test_hot_user_spreads_over_tasks(spark):
    # One user holds most rows; the first shuffle is keyed by user and slice, not by user alone.
    hot = [i * 0.5 for i in range(4000)] + [3000 + i for i in range(0, 600, 45)]
    rows = _rows({7: hot, 8: [0, 100]})
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = user_sessions(df, slice_width=timedelta(minutes=20))
    assert _collect(out) == _brute_force(rows)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id#" in plan and "slice#" in plan
    by_slice = (
        df.where("user_id = 7")
        .selectExpr("floor(unix_micros(event_time) / 1200000000) AS slice")
        .distinct()
        .count()
    )
    assert by_slice > 50


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(
        st.integers(1, 4),
        st.lists(st.integers(0, 400), min_size=1, max_size=25),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([1, 13, 30, 31, 120]),
    st.sampled_from([5, 30, 45]),
)
def test_property_equals_brute_force(spark, minutes_by_user, width_min, gap_min):
    rows = _rows(minutes_by_user)
    df = spark.createDataFrame(rows, SCHEMA)
    gap = timedelta(minutes=gap_min)
    got = _collect(user_sessions(df, gap=gap, slice_width=timedelta(minutes=width_min)))
    assert got == _brute_force(rows, gap)


def test_rejects_non_positive_sizes(spark):
    df = spark.createDataFrame(_rows({1: [0]}), SCHEMA)
    with pytest.raises(ValueError):
        user_sessions(df, slice_width=timedelta(0))
