"""Weekly registration-cohort retention: hand-checked rows and the reference SQL over the tables."""

import re
from datetime import date, datetime

import pytest

from custlens.operators.retention import weekly_retention
from custlens.plans import funnel_jobs as f
from tests.conftest import assert_same_rows, duck_query

SCHEMA = "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP"


def test_hand_checked_cohorts(spark):
    rows = [
        # User 1 registers on Sunday 2024-03-10, so the cohort week starts Monday 2024-03-04.
        (1, "view", 1, datetime(2024, 3, 1, 9)),  # before the cohort week: ignored
        (2, "register", 1, datetime(2024, 3, 10, 23, 59)),
        (3, "view", 1, datetime(2024, 3, 11, 0, 0)),  # Monday: week 1
        (4, "pay", 1, datetime(2024, 3, 11, 5)),  # same week again
        (4, "pay", 1, datetime(2024, 3, 11, 5)),  # delivered twice
        (5, "logout", 1, datetime(2024, 3, 25)),  # week 3
        # User 2 registers twice; the earlier one sets the cohort.
        (6, "register", 2, datetime(2024, 3, 12)),
        (7, "register", 2, datetime(2024, 3, 5)),
        (8, None, 2, datetime(2024, 3, 19)),  # any event counts, week 2
        # User 3 never registers: in no cohort.
        (9, "view", 3, datetime(2024, 3, 6)),
        # User 4 registers with a differently cased name: not a register event.
        (10, "Register", 4, datetime(2024, 3, 6)),
    ]
    got = {
        (r.cohort_week, r.week_offset): (r.cohort_users, r.active_users, r.retention)
        for r in weekly_retention(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    wk = date(2024, 3, 4)
    assert got == {
        (wk, 0): (2, 2, 1.0),
        (wk, 1): (2, 2, 1.0),
        (wk, 2): (2, 1, 0.5),
        (wk, 3): (2, 1, 0.5),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(f.user_retention_weeks(spark, root), duck_query(root, f.USER_RETENTION_WEEKS_SQL))


def test_events_are_shuffled_once(spark, sf001):
    plan = f.user_retention_weeks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Week sets are merged map-side, then shuffled by user; cohorts come from the same aggregate.
    assert "partial_collect_set" in plan and "Join" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L?, \d+\)", plan)) == 1
