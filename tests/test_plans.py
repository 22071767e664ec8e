"""Physical plans: filters and column pruning reach the scan; shuffles are where they should be."""

import contextlib
import io

import pytest

from custlens.plans import document_jobs, funnel_jobs, ingest_jobs, rfm_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _shuffles(text: str) -> int:
    return text.count("Arguments: hashpartitioning") + text.count("Arguments: rangepartitioning")


def test_step_filter_and_pruning_reach_the_scan(spark, sf001, static_plans):
    text = plan_text(funnel_jobs.funnel_conversion_rates(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), In(name, [pay,register,view])" in text
    assert "ReadSchema: struct<name:string,user_id:bigint,event_time:string>" in text


def test_ordered_funnel_spreads_users_over_time_buckets(spark, sf001, static_plans):
    text = plan_text(funnel_jobs.ordered_funnel_depth(spark, sf001))
    assert "Arguments: hashpartitioning(user_id#" in text and "_bucket#" in text
    # One shuffle to (user, bucket) for the windows, one to user for the final reduction.
    assert _shuffles(text) == 2
    assert text.count(" Sort (") == 1


def test_rfm_reads_only_trade_columns_and_shuffles_twice(spark, sf001, static_plans):
    text = plan_text(rfm_jobs.rfm_metrics_report(spark, sf001))
    assert "ReadSchema: struct<trade_id:bigint,user_id:bigint,pay_time:string,amount:double,ingest_time:timestamp>" in text
    # By trade id (latest arrival), then by user (partial aggregation first).
    assert _shuffles(text) == 2
    assert "partial_max_by" in text or "partial_max" in text


def test_cube_runs_over_leaf_cells(spark, sf001, static_plans):
    text = plan_text(funnel_jobs.cube_counts_leaf(spark, sf001))
    # The expand for the eight groupings sits above the leaf aggregation.
    assert text.index("Expand") < text.rindex("HashAggregate")
    assert _shuffles(text) == 2


@pytest.mark.parametrize("job,most", [(funnel_jobs.cube_counts_leaf, 1), (ingest_jobs.landing_quarantine_report, 4), (document_jobs.match_documents, 2)])
def test_each_json_text_is_parsed_once(spark, sf001, job, most):
    """A filter may parse once more than the columns it is pushed below; two kinds of lines are two scans."""
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("from_json") <= most
