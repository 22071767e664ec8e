"""Remaining reports: exact ones against reference SQL, approximate ones within their stated error."""

import math

import pytest

from custlens.plans import document_jobs as d
from custlens.plans import funnel_jobs as f
from custlens.plans import misc_jobs as m
from custlens.plans import rfm_jobs as r
from tests.conftest import assert_same_rows, duck_query

EXACT = [
    (m.sql_over_views, m.SQL_OVER_VIEWS_SQL),
    (m.per_user_custom_logic, m.PER_USER_SESSIONS_SQL),
    (m.user_sessions_report, m.PER_USER_SESSIONS_SQL),
    (f.checkout_funnel_six_steps, f.CHECKOUT_FUNNEL_SIX_STEPS_SQL),
    (f.segment_funnel_conversion, f.SEGMENT_FUNNEL_CONVERSION_SQL),
    (d.collection_json_export, d.COLLECTION_JSON_EXPORT_SQL),
    (d.copy_matching_documents, d.COPY_MATCHING_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root), duck_query(root, sql))


def test_copy_appends_on_rerun(spark, sf001, tmp_path):
    target = str(tmp_path / "spark_matched")
    once = d.copy_matching_documents(spark, sf001, target).count()
    assert d.copy_matching_documents(spark, sf001, target).count() == 2 * once


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_users(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = duck_query(root, f.STEP_USERS_BY_DAY_EXACT_SQL)
    want = {(a, b.date() if hasattr(b, "date") else b): c for a, b, c in exact[["name", "day", "users"]].itertuples(index=False)}
    got = {(x.name, x.day): x.users for x in f.step_users_by_day_approx(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.1 * n


def _exact_quintile(values):
    present = sorted(v for v in values if v is not None)
    n = len(present)

    def allowed(v, reverse):
        if v is None:
            return {None}
        smaller = sum(1 for x in present if x < v)
        p = smaller / n
        out = set()
        for q in (p - 0.01, p, p + 0.01):
            q = min(max(q, 0.0), 1.0)
            s = min(5, 1 + math.floor(5 * q))
            out.add(6 - s if reverse else s)
        return out

    return allowed


def test_quintile_scores_within_stated_error(spark, sf001):
    metrics = {x.user_id: x for x in r.rfm_metrics_report(spark, sf001).collect()}
    scores = {x.user_id: x for x in r.rfm_quintile_scores_report(spark, sf001).collect()}
    assert scores.keys() == metrics.keys()
    for metric, score, reverse in (("recency", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False)):
        allowed = _exact_quintile([getattr(v, metric) for v in metrics.values()])
        by_value = {}
        for uid, mrow in metrics.items():
            value, s = getattr(mrow, metric), getattr(scores[uid], score)
            assert s in allowed(value, reverse), (metric, value, s)
            assert by_value.setdefault(value, s) == s


def test_time_to_convert_quantiles_within_one_percent(spark, sf001):
    durations = sorted(
        (u.full_chain[-1].event_time - u.full_chain[0].event_time).total_seconds()
        for u in f.funnel_users_of(spark, sf001).where("converted").collect()
    )
    n = len(durations)
    row = f.time_to_convert_quantiles(spark, sf001).first()
    assert row.converted_users == n
    for q, value in ((0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)):
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(durations) if x == value]
        assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
