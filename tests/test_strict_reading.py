"""Strict JSON and time text, and tables stored as folders of files."""

import shutil

import pytest

from custlens.functions.json import json_object, one_json_object
from custlens.functions.times import parse_time_text
from custlens.plans import document_jobs, stream_jobs
from tests.conftest import rows_of
from pyspark.sql import functions as F


def test_text_beside_a_json_object_is_rejected(spark):
    good = ['{"a":1}', "{}", ' {"a":{"b":[1]}} ']
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1}]', "[1]", '{"a":1', "", None, '{"a":1},"end":0', "{a:1}"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    read = [r[0] for r in df.select(one_json_object(F.col("t"))).collect()]
    assert read == [True] * len(good) + [False] * len(bad)
    assert df.where(json_object("t").isNotNull()).count() == len(good)


def test_time_text_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("2024-03-05 14:07:33.123",), ("2024-03-05 14:07:33.123\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_time_text("t")).collect()] == [False, True]


@pytest.mark.parametrize("job,table", [("collection_summary_refresh", "doc_store"), ("rfm_refresh_stream", "trades"), ("step_day_counts_stream", "user_events")])
def test_refresh_reads_one_file_and_folders_alike(spark, sf0001, tmp_path, job, table):
    shutil.copy(f"{sf0001}/{table}.parquet", tmp_path / "one.parquet")
    spark.read.parquet(str(tmp_path / "one.parquet")).repartition(3).write.parquet(str(tmp_path / "many" / f"{table}.parquet"))
    run = getattr(stream_jobs, job)
    one, many = run(spark, sf0001), run(spark, str(tmp_path / "many"))
    assert one.count() > 0
    assert rows_of(one.toPandas(), one.columns) == rows_of(many.toPandas(), many.columns)


def test_first_document_is_real_json(spark, sf0001):
    import json

    first = document_jobs.collection_summary_job(spark, sf0001).first().first_json
    assert json.loads(first)["test"] > 5
