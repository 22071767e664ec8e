"""Document collections: write, read back, match, first document, appends and typed loads."""

import os
import tempfile

from pyspark.sql import functions as F

from custlens.operators.reports import count_rows, first_document
from custlens.sources import collections as col


def test_round_trip_match_and_append(spark):
    folder = os.path.join(tempfile.mkdtemp(), "spark")
    docs = col.generate_documents(spark, 10)
    col.save_collection(docs.select(F.col("body").alias("value")), folder, fmt="text")
    loaded = col.read_collection(spark, folder, schema="test INT")
    assert count_rows(loaded).first()["count"] == 10
    matched = loaded.where(F.col("test") > 5)
    assert sorted(r.test for r in matched.collect()) == [6, 7, 8, 9, 10]
    first = first_document(matched.select(F.to_json(F.struct("test")).alias("json"), "test"), "test").first()
    assert first.json == '{"test":6}'
    col.save_collection(docs.select(F.col("body").alias("value")), folder, fmt="text")
    assert col.read_collection(spark, folder, schema="test INT").count() == 20


def test_unquoted_keys_and_inference(spark):
    folder = os.path.join(tempfile.mkdtemp(), "docs")
    # Made-up documents in the stored layouts, one with unquoted keys.
    lines = ['{test: 1}', '{"test": 7, "extra": "x"}', '{"other": true}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    inferred = col.read_collection(spark, folder)
    assert set(inferred.columns) == {"test", "extra", "other"}
    assert sorted(r.test for r in inferred.where("test IS NOT NULL").collect()) == [1, 7]


def test_stages_and_typed_users(spark):
    # Made-up store rows: readable, unquoted, string age, broken and missing bodies.
    rows = [
        ("a", "customer", '{"id": 1, "name": "Ana", "age": 31}'),
        ("b", "customer", '{id: 2, name: "Bo", age: "40"}'),
        ("c", "customer", '{"id": 3, "name": "Cy", "age": 4.5, "address": {"city": "X"}}'),
        ("d", "customer", '{"id": 4, "name": "Di"'),
        ("e", "customer", None),
        ("f", "spark", '{"test": 12}'),
        ("g", "spark", '{"test": "12"}'),
    ]
    store = spark.createDataFrame([(i, c, b, None) for i, c, b in rows], "doc_id string, collection string, body string, written_at timestamp")
    users = {r.doc_id: (r.id, r.name, r.age) for r in col.typed_users(col.load_collection(store, "customer")).collect()}
    assert users == {"a": (1, "Ana", 31), "b": (2, "Bo", 40), "c": (3, "Cy", None)}
    stages = [col.match_stage("test", lambda v: v > 5), col.add_field_stage("bucket", lambda: F.floor(col.number_field("test") / 10))]
    staged = col.load_with_stages(col.load_collection(store, "spark"), stages).collect()
    assert [(r.doc_id, r.bucket) for r in staged] == [("f", 1)]
    assert col.load_with_stages(col.load_collection(store, "spark"), []).count() == 2
    schema = {r.collection: r.inferred_schema for r in col.infer_schema(store, ["collection"]).collect()}
    assert "test" in schema["spark"] and "address" in schema["customer"]
