"""The scheduled document job: every run's row, whatever the starts, replays and late documents."""

import os
from datetime import datetime, timedelta

import pytest

from custlens import cli
from custlens.plans import document_jobs, stream_jobs
from custlens.streaming import refresh as rf
from custlens.streaming import scheduled
from tests.conftest import assert_same_rows, duck_query

STORE = "doc_id STRING, collection STRING, body STRING, written_at TIMESTAMP"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_runs_equal_sql(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    assert_same_rows(stream_jobs.scheduled_document_runs(spark, root), duck_query(root, document_jobs.SCHEDULED_DOCUMENT_RUNS_SQL))


def at(minute, second=0, day=1):
    return datetime(2024, 1, day, 10, minute, second)


# Made-up documents in the order of their arrival; the last two are late.
ARRIVALS = [
    [("d1", "spark", "{test: 9}", at(0, 30)), ("d2", "spark", "{test: 1}", at(1)), ("d3", "other", "{test: 8}", at(1))],
    [("d4", "spark", "{test: 7}", at(5, 59)), ("d5", "spark", "broken", at(6)), ("d6", "spark", "{test: 6}", at(3, day=2))],
    [("d7", "spark", "{test: 6}", at(2)), ("d8", "spark", None, at(0, 10))],
]


def expected(docs, minutes=1):
    step = timedelta(minutes=minutes)
    runs = {}
    for doc_id, collection, body, written in docs:
        if collection == "spark":
            run = written - (written - datetime(1970, 1, 1)) % step + step
            runs.setdefault(run, []).append((doc_id, int(body[7]) if body and body[0] == "{" else 0))
    known, out = [], []
    for run in sorted(runs):
        known += runs[run]
        match = sorted((test, doc_id) for doc_id, test in known if test > 5)
        out.append((run, len(runs[run]), len(known), len(match), match[0][1] if match else None))
    return out


def log_of(spark, folder):
    return sorted(map(tuple, spark.read.parquet(folder).select(*scheduled.RUN_COLUMNS).collect()))


def test_starts_resume_and_late_documents_correct_later_runs(spark, tmp_path):
    root, state, out = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "out")
    for n in range(len(ARRIVALS)):
        part = spark.createDataFrame(ARRIVALS[n], STORE)
        part.coalesce(1).write.mode("append").parquet(f"{root}/doc_store.parquet")
        assert cli.main(["scheduled_document_runs", root, out, "--state", state]) == 0
        assert log_of(spark, out) == expected(sum(ARRIVALS[: n + 1], []))
    # Nothing new: nothing is read, nothing changes.
    before = {f: os.path.getmtime(f"{out}/{f}") for f in os.listdir(out) if f.startswith("run_day")}
    cli.main(["scheduled_document_runs", root, out, "--state", state])
    assert before == {f: os.path.getmtime(f"{out}/{f}") for f in before}


def test_a_repeated_batch_replaces_its_rows(spark, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    handle = scheduled.document_run_handler(spark, state, out, timedelta(minutes=5))
    for batch in (0, 1, 1, 0, 2, 2):
        handle(spark.createDataFrame(ARRIVALS[batch], STORE), batch)
    assert log_of(spark, out) == expected(sum(ARRIVALS, []), minutes=5)


def test_no_documents(spark, tmp_path):
    assert scheduled.read_document_runs(spark, str(tmp_path / "none")).count() == 0


def test_jobs_without_state_refuse_one(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["rfm_metrics", "in", "out", "--state", str(tmp_path)])
