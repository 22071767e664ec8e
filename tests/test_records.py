"""Typed reads of records: every field on its own, the same function for every type."""

from datetime import datetime

import pytest
from pyspark.sql import types as T

from custlens.plans import document_jobs
from custlens.schemas import AUDIT_ENTRY, EVENT, TRADE, USER
from custlens.sources.records import load_records
from tests.conftest import duck_query


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_log_equals_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    wanted = duck_query(root, f"SELECT doc_id, action, user.id AS id, user.ip AS ip, user IS NULL AS none, detail FROM ({document_jobs.TYPED_RECORD_LOAD_SQL})")
    clean = lambda v: None if v != v or v is None else v
    wanted = {r.doc_id: tuple(map(clean, (r.action, r.id, r.ip, r.none, r.detail))) for r in wanted.itertuples()}
    got = document_jobs.typed_record_load(spark, root).collect()
    assert {r.doc_id: (r.action, r.user and r.user.id, r.user and r.user.ip, r.user is None, r.detail) for r in got} == wanted


# Made-up bodies, most with one bad field.
BODIES = [
    ('{"action": "a", "user": {"id": 1, "ip": "x", "more": 2}, "detail": ""}', ("a", (1, "x"), "")),
    ('{action: "a", user: {id: "1", ip: "x"}}', ("a", (None, "x"), None)),
    ('{"action": 5, "user": [1], "detail": null}', (None, None, None)),
    ('{"Action": "a", "user": {}}', (None, (None, None), None)),
    ('{"user": {"id": 99999999999999999999, "ip": {}}}', (None, (None, None), None)),
    ('{"user": null}', (None, None, None)),
    ("{}", (None, None, None)),
]


def test_one_bad_field_leaves_the_others(spark):
    unreadable = [None, "", "[1]", '{"action": "a"', "{'action': 'a'}", '{"action": "a"} more', "7"]
    rows = [(i, b) for i, (b, _) in enumerate(BODIES)] + [(100, b) for b in unreadable]
    got = load_records(spark.createDataFrame(rows, "n INT, body STRING"), AUDIT_ENTRY, body="body", keep=("n",)).collect()
    assert {r.n: (r.action, r.user and tuple(r.user), r.detail) for r in got} == {i: want for i, (_, want) in enumerate(BODIES)}


def test_all_kinds_of_fields(spark):
    record = T.StructType.fromDDL(
        "i INT, s SMALLINT, f DOUBLE, d DECIMAL(5,1), b BOOLEAN, t TIMESTAMP, day DATE, l ARRAY<STRUCT<x: BIGINT>>, m MAP<STRING, INT>"
    )
    body = '{"i": 7, "s": 70000, "f": 1, "d": 2.25, "b": true, "t": "2024-3-5T14:7:33.5", "day": "2024-3-5", "l": [{"x": 1}, 2], "m": {"k": 3, "z": "4"}}'
    row = load_records(spark.createDataFrame([(body,)], "body STRING"), record, body="body").first()
    assert (row.i, row.s, row.f, float(row.d), row.b) == (7, None, 1.0, 2.3, True)
    assert (row.t, row.day) == (datetime(2024, 3, 5, 14, 7, 33), datetime(2024, 3, 5).date())
    assert row.l == [(1,), None] and row.m == {"k": 3, "z": None}


def test_events_trades_and_users_load_the_same_way(spark, sf0001):
    for table, record, names in (
        ("user_events", EVENT, {}), ("trades", TRADE, {}), ("user_profiles", USER, {"user_id": "id"}),
    ):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet").withColumnsRenamed(names)
        loaded = load_records(rows, record)
        assert loaded.schema.simpleString() == record.simpleString() and loaded.count() == rows.count()
    stored = load_records(spark.read.parquet(f"{sf0001}/doc_store.parquet").where("collection = 'customer'"), USER, body="body")
    assert stored.where("id IS NOT NULL").count() > 0
