"""Event-table, document and landing jobs agree with independent DuckDB SQL."""

import re
from datetime import datetime

import pytest

from custlens.plans import document_jobs as d
from custlens.plans import event_jobs as e
from custlens.plans import ingest_jobs as i
from custlens.plans import table_jobs as t
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (e.conform_user_events, e.CONFORM_USER_EVENTS_SQL, None),
    (e.dedupe_redelivered_events, e.DEDUPE_REDELIVERED_EVENTS_SQL, None),
    (e.event_quality_report, e.EVENT_QUALITY_REPORT_SQL, None),
    (e.late_arrival_report, e.LATE_ARRIVAL_REPORT_SQL, None),
    (e.export_events_json_lines, e.EXPORT_EVENTS_JSON_LINES_SQL, None),
    (t.trades_upsert_latest, t.TRADES_UPSERT_LATEST_SQL, None),
    (t.profiles_upsert_latest, t.PROFILES_UPSERT_LATEST_SQL, None),
    (d.match_documents, d.MATCH_DOCUMENTS_SQL, None),
    (d.collection_summary_job, d.COLLECTION_SUMMARY_SQL, ["total", "matched", "first_doc_id"]),
    (d.load_collection_with_stages, d.LOAD_COLLECTION_WITH_STAGES_SQL, None),
    (d.count_documents, d.COUNT_DOCUMENTS_SQL, None),
    (d.typed_customer_load, d.TYPED_CUSTOMER_LOAD_SQL, None),
    (i.ingest_event_files, i.INGEST_EVENT_FILES_SQL, None),
    (i.ingest_trade_files, i.INGEST_TRADE_FILES_SQL, None),
    (i.landing_quarantine_report, i.LANDING_QUARANTINE_REPORT_SQL, None),
]


@pytest.mark.parametrize("query,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, query, sql, cols):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root), duck_query(root, sql), columns=cols)


def test_export_leaves_attributes_unread(spark, tmp_path, monkeypatch):
    """Made-up deliveries: the earliest usable one counts, and long attribute texts are neither read nor shuffled."""
    day = datetime(2024, 1, 1)
    rows = [
        (1, "view", 5, "2024-1-1 0:0:1.123456", "{}", day.replace(hour=2)),
        (1, "pay", 5, "2024-1-1 0:0:2", "{}", day.replace(hour=3)),
        (1, "pay", 5, "no time", "{}", day),
        (2, None, 6, "2024-1-1", None, day),
        (2, None, 6, "2024-1-1", None, day),
        (3, "view", None, "2024-1-1", "{}", day),
    ]
    columns = "event_id BIGINT, name STRING, user_id BIGINT, event_time STRING, props STRING, ingest_time TIMESTAMP"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "user_events.parquet"))
    plans = []

    def write(df, path, real=e.write_json_lines):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        real(df, path)

    monkeypatch.setattr(e, "write_json_lines", write)
    out = e.export_events_json_lines(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, out.collect())) == [(1, "view", 5, day.replace(second=1, microsecond=123456)), (2, None, 6, day)]
    kept = re.findall(r"min_by\((.*)", plans[0])
    assert len(kept) == 1 and "name" in kept[0] and "props" not in kept[0]
