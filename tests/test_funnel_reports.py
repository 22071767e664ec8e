"""Funnel reports agree with independent DuckDB SQL (self-joins for the ordered funnel)."""

import pytest

from custlens.plans import funnel_jobs as j
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (j.first_event_per_step, j.FIRST_EVENT_PER_STEP_SQL),
    (j.user_cohort_times, j.USER_COHORT_TIMES_SQL),
    (j.cohort_funnel_job, j.COHORT_FUNNEL_JOB_SQL),
    (j.event_day_funnel_cube, j.EVENT_DAY_FUNNEL_CUBE_SQL),
    (j.arrival_funnel_cube, j.ARRIVAL_FUNNEL_CUBE_SQL),
    (j.cube_counts_leaf, j.CUBE_COUNTS_LEAF_SQL),
    (j.step_users_by_day_approx, j.STEP_USERS_BY_DAY_EXACT_SQL),
    (j.funnel_conversion_rates, j.FUNNEL_CONVERSION_RATES_SQL),
    (j.funnel_in_period, j.FUNNEL_IN_PERIOD_SQL),
    (j.funnel_by_event_attribute, j.FUNNEL_BY_EVENT_ATTRIBUTE_SQL),
    (j.funnel_by_user_attribute, j.FUNNEL_BY_USER_ATTRIBUTE_SQL),
    (j.ordered_funnel_depth, j.ORDERED_FUNNEL_DEPTH_SQL),
    (j.ordered_funnel_conversion_rates, j.ORDERED_FUNNEL_CONVERSION_RATES_SQL),
    (j.ordered_funnel_event_filter, j.ORDERED_FUNNEL_EVENT_FILTER_SQL),
    (j.funnel_drop_off_users, j.FUNNEL_DROP_OFF_USERS_SQL),
    (j.ordered_funnel_by_cohort_day, j.ORDERED_FUNNEL_BY_COHORT_DAY_SQL),
    (j.ordered_funnel_by_age_band, j.ORDERED_FUNNEL_BY_AGE_BAND_SQL),
    (j.shortest_conversion_chain, j.SHORTEST_CONVERSION_CHAIN_SQL),
    (j.converted_user_profiles, j.CONVERTED_USER_PROFILES_SQL),
    (j.best_partial_chain, j.BEST_PARTIAL_CHAIN_SQL),
    (j.ordered_funnel_window_sweep, j.ORDERED_FUNNEL_WINDOW_SWEEP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root), duck_query(root, sql))


@pytest.mark.parametrize("query", [j.cohort_funnel_job, j.event_day_funnel_cube, j.arrival_funnel_cube], ids=lambda q: q.__name__)
def test_cubes_come_in_report_order(spark, data_dir, query):
    rows = [(r.name or "", r.day or "") for r in query(spark, f"{data_dir}/sf0.01").collect()]
    assert rows == sorted(rows)
