"""RFM reports agree with independent DuckDB SQL over the same tables."""

import pytest

from custlens.plans import rfm_jobs as j
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (j.rfm_metrics_report, j.RFM_METRICS_SQL),
    (j.rfm_value_groups, j.RFM_VALUE_GROUPS_SQL),
    (j.rfm_scores_report, j.RFM_SCORES_SQL),
    (j.rfm_score_thresholds_report, j.RFM_SCORE_THRESHOLDS_SQL),
    (j.rfm_score_segments_report, j.RFM_SCORE_SEGMENTS_SQL),
    (j.rfm_recent_metrics_report, j.RFM_RECENT_METRICS_SQL),
    (j.rfm_recent_segments_report, j.RFM_RECENT_SEGMENTS_SQL),
    (j.rfm_segment_counts_report, j.RFM_SEGMENT_COUNTS_SQL),
    (j.rfm_segment_transitions_report, j.RFM_SEGMENT_TRANSITIONS_SQL),
    (j.rfm_monthly_snapshots_report, j.RFM_MONTHLY_SNAPSHOTS_SQL),
    (j.rfm_segment_by_gender_report, j.RFM_SEGMENT_BY_GENDER_SQL),
    (j.segment_revenue_share_report, j.SEGMENT_REVENUE_SHARE_SQL),
    (j.trade_users_without_profile_report, j.TRADE_USERS_WITHOUT_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root), duck_query(root, sql))
