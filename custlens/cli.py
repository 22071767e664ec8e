"""Command line: run one job over a folder of input tables and write its result.

    python -m custlens rfm_segment_counts /data/tables /data/out/rfm_counts
    python -m custlens --list

The result is written as Parquet (``--format`` picks another Spark format).

A refresh job resumes where its last run stopped if it gets the same state
folder again, and then reads only what is new:

    python -m custlens scheduled_document_runs /data/tables /data/out/runs --state /data/state/runs --interval 60
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import timedelta

from custlens.plans import (
    activity_jobs,
    document_jobs,
    event_jobs,
    funnel_jobs,
    ingest_jobs,
    misc_jobs,
    rfm_jobs,
    stream_jobs,
    table_jobs,
)
from custlens.session import build_session

JOBS = {
    "rfm_segment_job": rfm_jobs.rfm_segment_job,
    "rfm_metrics": rfm_jobs.rfm_metrics_report,
    "rfm_scores": rfm_jobs.rfm_scores_report,
    "rfm_score_thresholds": rfm_jobs.rfm_score_thresholds_report,
    "rfm_score_segments": rfm_jobs.rfm_score_segments_report,
    "rfm_recent_metrics": rfm_jobs.rfm_recent_metrics_report,
    "rfm_recent_segments": rfm_jobs.rfm_recent_segments_report,
    "rfm_segment_counts": rfm_jobs.rfm_segment_counts_report,
    "rfm_segment_transitions": rfm_jobs.rfm_segment_transitions_report,
    "rfm_monthly_snapshots": rfm_jobs.rfm_monthly_snapshots_report,
    "rfm_segment_by_gender": rfm_jobs.rfm_segment_by_gender_report,
    "rfm_learned_segments": rfm_jobs.rfm_learned_segments,
    "purchase_forecast_job": rfm_jobs.purchase_forecast_job,
    "rfm_quintile_scores": rfm_jobs.rfm_quintile_scores_report,
    "segment_revenue_share": rfm_jobs.segment_revenue_share_report,
    "trade_users_without_profile": rfm_jobs.trade_users_without_profile_report,
    "cohort_funnel_job": funnel_jobs.cohort_funnel_job,
    "event_day_funnel_cube": funnel_jobs.event_day_funnel_cube,
    "arrival_funnel_cube": funnel_jobs.arrival_funnel_cube,
    "first_event_per_step": funnel_jobs.first_event_per_step,
    "user_cohort_times": funnel_jobs.user_cohort_times,
    "funnel_conversion_rates": funnel_jobs.funnel_conversion_rates,
    "funnel_in_period": funnel_jobs.funnel_in_period,
    "funnel_by_event_attribute": funnel_jobs.funnel_by_event_attribute,
    "funnel_by_user_attribute": funnel_jobs.funnel_by_user_attribute,
    "cube_counts_leaf": funnel_jobs.cube_counts_leaf,
    "step_users_by_day_approx": funnel_jobs.step_users_by_day_approx,
    "ordered_funnel_depth": funnel_jobs.ordered_funnel_depth,
    "shortest_conversion_chain": funnel_jobs.shortest_conversion_chain,
    "best_partial_chain": funnel_jobs.best_partial_chain,
    "ordered_funnel_conversion_rates": funnel_jobs.ordered_funnel_conversion_rates,
    "ordered_funnel_event_filter": funnel_jobs.ordered_funnel_event_filter,
    "ordered_funnel_window_sweep": funnel_jobs.ordered_funnel_window_sweep,
    "ordered_funnel_by_cohort_day": funnel_jobs.ordered_funnel_by_cohort_day,
    "checkout_funnel_six_steps": funnel_jobs.checkout_funnel_six_steps,
    "funnel_drop_off_users": funnel_jobs.funnel_drop_off_users,
    "converted_user_profiles": funnel_jobs.converted_user_profiles,
    "time_to_convert_quantiles": funnel_jobs.time_to_convert_quantiles,
    "segment_funnel_conversion": funnel_jobs.segment_funnel_conversion,
    "ordered_funnel_by_age_band": funnel_jobs.ordered_funnel_by_age_band,
    "funnel_step_latency": funnel_jobs.funnel_step_latency,
    "user_retention_weeks": funnel_jobs.user_retention_weeks,
    "active_users_by_day": activity_jobs.active_users_by_day,
    "event_path_transitions": activity_jobs.event_path_transitions,
    "channel_revenue_attribution": activity_jobs.channel_revenue_attribution,
    "conform_user_events": event_jobs.conform_user_events,
    "dedupe_redelivered_events": event_jobs.dedupe_redelivered_events,
    "event_quality_report": event_jobs.event_quality_report,
    "late_arrival_report": event_jobs.late_arrival_report,
    "export_events_json_lines": event_jobs.export_events_json_lines,
    "trades_upsert_latest": table_jobs.trades_upsert_latest,
    "profiles_upsert_latest": table_jobs.profiles_upsert_latest,
    "collection_summary_job": document_jobs.collection_summary_job,
    "count_documents": document_jobs.count_documents,
    "match_documents": document_jobs.match_documents,
    "load_collection_with_stages": document_jobs.load_collection_with_stages,
    "typed_customer_load": document_jobs.typed_customer_load,
    "typed_record_load": document_jobs.typed_record_load,
    "collection_json_export": document_jobs.collection_json_export,
    "copy_matching_documents": document_jobs.copy_matching_documents,
    "collection_schema_inference": document_jobs.collection_schema_inference,
    "ingest_event_files": ingest_jobs.ingest_event_files,
    "ingest_trade_files": ingest_jobs.ingest_trade_files,
    "landing_quarantine_report": ingest_jobs.landing_quarantine_report,
    "sql_over_views": misc_jobs.sql_over_views,
    "per_user_custom_logic": misc_jobs.per_user_custom_logic,
    "user_sessions": misc_jobs.user_sessions_report,
    "collection_summary_refresh": stream_jobs.collection_summary_refresh,
    "scheduled_document_runs": stream_jobs.scheduled_document_runs,
    "rfm_refresh_stream": stream_jobs.rfm_refresh_stream,
    "cohort_funnel_refresh_stream": stream_jobs.cohort_funnel_refresh_stream,
    "event_file_ingest_stream": stream_jobs.event_file_ingest_stream,
    "step_day_counts_stream": stream_jobs.step_day_counts_stream,
    "ordered_funnel_refresh_stream": stream_jobs.ordered_funnel_refresh_stream,
    "unpaid_checkout_stream": stream_jobs.unpaid_checkout_stream,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="custlens", description="Run one customer-analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--state", help="folder where a refresh job keeps its progress (default: a new one per run)")
    parser.add_argument("--interval", type=float, help="seconds between the runs of a scheduled job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, func in JOBS.items():
            print(f"{name:34s} {(func.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.root and args.out):
        parser.error("job, root and out are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = JOBS[args.job]
    takes = inspect.signature(job).parameters
    options = {}
    for name, given in (("base", args.state), ("interval", args.interval and timedelta(seconds=args.interval))):
        if given:
            if name not in takes:
                parser.error(f"{args.job} takes no {'--state' if name == 'base' else '--interval'}")
            options[name] = given
    spark = build_session(app_name=f"custlens-{args.job}")
    if "output" in takes:
        # The job keeps its own result, replacing only what has changed.
        job(spark, args.root, output=args.out, **options)
    else:
        job(spark, args.root, **options).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
