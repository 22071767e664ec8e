"""Upserts: a rerun changes nothing, and merging in arrival-ordered slices equals one merge."""

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from custlens.plans import table_jobs
from tests.conftest import rows_of


def _rows(df):
    return rows_of(df.toPandas(), sorted(df.columns))


def test_trades_rerun_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "trades")
    first = _rows(table_jobs.trades_upsert_latest(spark, sf001, table))
    assert _rows(table_jobs.trades_upsert_latest(spark, sf001, table)) == first


def test_trades_merged_in_slices_equals_one_merge(spark, sf001, tmp_path):
    trades = spark.read.parquet(f"{sf001}/trades.parquet").select("trade_id", "user_id", "pay_time", "amount", "ingest_time")
    sliced = trades.withColumn("_s", F.ntile(3).over(Window.orderBy("ingest_time")))
    table = str(tmp_path / "sliced")
    for s in (1, 2, 3):
        out = table_jobs.upsert_table(spark, sliced.where(F.col("_s") == s).drop("_s"), table, "trade_id", "ingest_time", "versions")
    whole = table_jobs.trades_upsert_latest(spark, sf001, str(tmp_path / "whole"))
    assert _rows(out) == _rows(whole)


def test_profiles_keep_latest_version(spark, sf001, tmp_path):
    table = str(tmp_path / "users")
    out = table_jobs.profiles_upsert_latest(spark, sf001, table)
    assert out.count() == out.select("user_id").distinct().count()
    assert _rows(table_jobs.profiles_upsert_latest(spark, sf001, table)) == _rows(out)


def test_versions_do_not_depend_on_the_order_of_merges(spark, tmp_path):
    """Made-up trades in four parts, merged in every order and some of them again."""
    at = lambda day: datetime(2024, 1, day)
    parts = [[(1, "old", at(1)), (2, "only", at(2)), (2, "only", at(2))], [(1, "new", at(9))], [(1, "mid", at(5)), (3, "x", at(3))], []]
    frames = [spark.createDataFrame(p, "trade_id INT, note STRING, ingest_time TIMESTAMP") for p in parts]
    for n, order in enumerate([(0, 1, 2, 3), (1, 2, 0), (2, 1, 3, 0, 1), (3, 1, 0, 0, 2, 1)]):
        for part in order:
            out = table_jobs.upsert_table(spark, frames[part], str(tmp_path / str(n)), "trade_id", "ingest_time", "versions")
        assert sorted((r.trade_id, r.note, r.versions) for r in out.collect()) == [(1, "new", 3), (2, "only", 2), (3, "x", 1)]
