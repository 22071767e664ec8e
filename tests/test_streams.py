"""Refresh streams: fed in several arrival-ordered files, stopped and restarted, they end equal to batch."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custlens.functions.times import duckdb_time_sql
from custlens.operators import events as ev
from custlens.plans import document_jobs, funnel_jobs, ingest_jobs, rfm_jobs, stream_jobs
from custlens.sources import landing
from custlens.streaming import refresh as rf
from tests.conftest import assert_same_rows, duck_query

STEP_DAY_SQL = f"""
WITH p AS (
  SELECT event_id, name, user_id, CAST({duckdb_time_sql('event_time')} AS DATE) AS day, ingest_time FROM user_events
), k AS (SELECT * FROM p WHERE day IS NOT NULL AND name IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM k) WHERE rn = 1)
SELECT name, day, count(*) AS events, count(DISTINCT user_id) AS users FROM f GROUP BY ALL"""


def _split(spark, root, name, order_col, parts=4):
    """Write the table as ``parts`` files, each holding one arrival-ordered slice."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df = spark.read.parquet(f"{root}/{name}.parquet")
    bucketed = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        bucketed.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/part-{p}")
    return folder, df.schema


def _feed(spark, folder, schema, parts_order, handler_factory, base):
    """Run the refresh once per slice, each in a new query on the same checkpoint (a stop and restart)."""
    feed = os.path.join(base, "feed")
    os.makedirs(feed, exist_ok=True)
    ck = os.path.join(base, "checkpoint")
    for p in parts_order:
        src = f"{folder}/part-{p}"
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(feed, f"p{p}-{f}"))
        stream = rf.stream_table(spark, feed, "*.parquet", schema)
        rf.run(stream, handler_factory(), ck)
    # A final restart with no new input must change nothing.
    rf.run(rf.stream_table(spark, feed, "*.parquet", schema), handler_factory(), ck)


ORDERS = [[1, 2, 3, 4], [4, 2, 1, 3]]


@pytest.mark.parametrize("order", ORDERS)
def test_collection_summary_refresh(spark, sf001, order):
    folder, schema = _split(spark, sf001, "doc_store", "written_at")
    base = tempfile.mkdtemp()
    log = os.path.join(base, "log")
    _feed(spark, folder, schema, order, lambda: rf.collection_summary_handler(spark, log), base)
    got = rf.read_collection_summary(spark, log)
    want = document_jobs.collection_summary_job(spark, sf001).select("total", "matched", "first_doc_id")
    assert got.collect() == want.collect()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("order", ORDERS)
def test_rfm_refresh_stream(spark, data_dir, folder_name, order):
    sf001 = f"{data_dir}/{folder_name}"
    folder, schema = _split(spark, sf001, "trades", "ingest_time")
    base = tempfile.mkdtemp()
    log = os.path.join(base, "t")
    _feed(spark, folder, schema, order, lambda: rf.rfm_handler(spark, log), base)
    want = rfm_jobs.rfm_value_groups(spark, sf001).drop("avg_monetary")
    assert_same_rows(rf.read_rfm_segments(spark, log, rfm_jobs.AS_OF), want.toPandas())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("order", ORDERS)
def test_cohort_funnel_refresh(spark, data_dir, folder_name, order):
    sf001 = f"{data_dir}/{folder_name}"
    folder, schema = _split(spark, sf001, "user_events", "ingest_time")
    base = tempfile.mkdtemp()
    log = os.path.join(base, "firsts")
    _feed(spark, folder, schema, order, lambda: rf.cohort_funnel_handler(spark, log), base)
    assert_same_rows(rf.read_cohort_funnel(spark, log), funnel_jobs.cohort_funnel_job(spark, sf001).toPandas())


def test_step_day_counts_stream(spark, sf001):
    folder, schema = _split(spark, sf001, "user_events", "ingest_time")
    base = tempfile.mkdtemp()
    log = os.path.join(base, "firsts")
    _feed(spark, folder, schema, [1, 2, 3, 4], lambda: rf.step_day_handler(spark, log), base)
    assert_same_rows(rf.read_step_day_counts(spark, log), duck_query(sf001, STEP_DAY_SQL))


def test_ordered_funnel_refresh(spark, sf001):
    folder, schema = _split(spark, sf001, "user_events", "ingest_time")
    base = tempfile.mkdtemp()
    ev_log, depth_log = os.path.join(base, "e"), os.path.join(base, "d")
    _feed(
        spark, folder, schema, [3, 1, 4, 2],
        lambda: rf.ordered_depth_handler(spark, ev_log, depth_log, funnel_jobs.STEPS, funnel_jobs.ONE_DAY), base,
    )
    assert_same_rows(rf.read_depth(spark, depth_log), funnel_jobs.ordered_funnel_depth(spark, sf001).toPandas())


def test_event_file_ingest_stream(spark, sf001):
    folder, schema = _split(spark, sf001, "landing_lines", "file_name")
    base = tempfile.mkdtemp()
    log, quarantine = os.path.join(base, "events"), os.path.join(base, "q")
    _feed(spark, folder, schema, [1, 2, 3, 4], lambda: rf.event_ingest_handler(spark, log, quarantine), base)
    want = ingest_jobs.ingest_event_files(spark, sf001)
    assert_same_rows(rf.read_ingested_events(spark, log), want.toPandas())
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    assert spark.read.parquet(quarantine).count() == landing.quarantine(landing.checked_event_lines(lines)).count()


def test_replayed_batch_overwrites_its_changes(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    base = tempfile.mkdtemp()
    log, quarantine = os.path.join(base, "events"), os.path.join(base, "q")
    handler = rf.event_ingest_handler(spark, log, quarantine)
    handler(lines, 0)
    first = rf.read_ingested_events(spark, log).count(), spark.read.parquet(quarantine).count()
    handler(lines, 0)
    assert (rf.read_ingested_events(spark, log).count(), spark.read.parquet(quarantine).count()) == first


def test_compact_keeps_the_reduced_state(spark, sf001):
    folder, schema = _split(spark, sf001, "user_events", "ingest_time")
    base = tempfile.mkdtemp()
    log = os.path.join(base, "firsts")
    _feed(spark, folder, schema, [1, 2, 3, 4], lambda: rf.cohort_funnel_handler(spark, log), base)
    compacted = os.path.join(base, "compacted")
    rf.compact(spark, log, ev.first_by_time, compacted)
    assert len(os.listdir(compacted)) <= 2
    assert_same_rows(rf.read_cohort_funnel(spark, compacted), rf.read_cohort_funnel(spark, log).toPandas())


def test_batches_without_step_events(spark, tmp_path):
    # Made-up events: the first batch has no funnel step at all.
    rows1 = [(1, "login", 7, "2024-1-1 10:00:00", None)]
    rows2 = [(2, "register", 7, "2024-1-1 10:05:00", None), (3, "view", 7, "2024-1-1 10:06:00", None)]
    schema = "event_id BIGINT, name STRING, user_id BIGINT, event_time STRING, props STRING"
    ev_log, depth_log = str(tmp_path / "e"), str(tmp_path / "d")
    handler = rf.ordered_depth_handler(spark, ev_log, depth_log, funnel_jobs.STEPS, funnel_jobs.ONE_DAY)
    handler(spark.createDataFrame(rows1, schema).withColumn("ingest_time", F.current_timestamp()), 0)
    assert rf.read_depth(spark, depth_log).count() == 0
    handler(spark.createDataFrame(rows2, schema).withColumn("ingest_time", F.current_timestamp()), 1)
    assert [(r.user_id, r.depth, r.converted) for r in rf.read_depth(spark, depth_log).collect()] == [(7, 2, False)]


@pytest.mark.parametrize("order", ORDERS)
def test_unpaid_checkouts_whatever_the_order(spark, sf001, order):
    folder, schema = _split(spark, sf001, "user_events", "ingest_time")
    base = tempfile.mkdtemp()
    log = os.path.join(base, "log")
    _feed(spark, folder, schema, order, lambda: rf.checkout_handler(spark, log), base)
    assert_same_rows(rf.read_unpaid_checkouts(spark, log), duck_query(sf001, stream_jobs.UNPAID_CHECKOUTS_SQL))


def test_a_late_payment_withdraws_a_checkout(spark, tmp_path):
    """Made-up events of two users; the second checkout of the first is paid exactly a day later."""
    event = "event_id BIGINT, name STRING, user_id BIGINT, event_time STRING, props STRING, ingest_time TIMESTAMP"
    arrived = datetime(2024, 1, 5)
    batches = [
        [(1, "checkout", 7, "2024-1-1 9:0:0", None, arrived), (2, "checkout", 8, "2024-1-1 9:0:0", None, arrived), (3, "checkout", 7, "2024-1-2 8:0:0", None, arrived)],
        [(4, "pay", 7, "2024-1-3 8:0:0", None, arrived), (5, "pay", 8, "2024-1-1 8:59:59", None, arrived)],
        [(6, "pay", 8, "2024-1-1 10:0:0", None, arrived), (1, "share", 7, "2024-1-1 9:0:0", None, datetime(2024, 1, 4))],
    ]
    log = str(tmp_path / "log")
    handle, left = rf.checkout_handler(spark, log), []
    for n, rows in enumerate(batches):
        handle(spark.createDataFrame(rows, event), n)
        left.append(sorted(r.event_id for r in rf.read_unpaid_checkouts(spark, log).collect()))
    assert left == [[1, 2, 3], [1, 2], []]
    handle(spark.createDataFrame([(9, "checkout", 9, "2024-1-9 9:0:0", None, arrived)], event), 3)
    assert rf.read_unpaid_checkouts(spark, log, over_by="2024-01-10 09:00:00").count() == 0
    assert rf.read_unpaid_checkouts(spark, log, over_by="2024-01-10 09:00:01").count() == 1
