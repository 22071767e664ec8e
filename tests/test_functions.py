"""Column helpers: time text parsing, JSON typing, ratios, band scores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custlens.functions.json import json_double, json_is_integer, json_object
from custlens.functions.ratios import ratio
from custlens.functions.times import day_label, days_between, parse_time_text
from custlens.operators.rfm import band_score

D = dt.datetime

TIME_CASES = [
    ("2024-03-05 14:07:33", D(2024, 3, 5, 14, 7, 33), D(2024, 3, 5, 14, 7, 33)),
    ("2024-3-5 14:7:33", D(2024, 3, 5, 14, 7, 33), D(2024, 3, 5, 14, 7, 33)),
    ("2024-03-05 14:07:33.123456", D(2024, 3, 5, 14, 7, 33), D(2024, 3, 5, 14, 7, 33, 123456)),
    ("2024-03-05T14:07:33.123", D(2024, 3, 5, 14, 7, 33), D(2024, 3, 5, 14, 7, 33, 123000)),
    ("2024-03-05 14:07:33.1234567", D(2024, 3, 5, 14, 7, 33), D(2024, 3, 5, 14, 7, 33, 123456)),
    ("2024-3-5", D(2024, 3, 5), D(2024, 3, 5)),
    ("2020-1-1", D(2020, 1, 1), D(2020, 1, 1)),
    ("2024-02-30", None, None),
    ("2024-13-45", None, None),
    ("2024-1-1 24:00:00", None, None),
    ("2024-1-1 10:10:60", None, None),
    ("0000-00-00", None, None),
    ("03/05/2024 10:15", None, None),
    ("1970-01-01 00:00:00 PST", None, None),
    ("2024-03-05 14:07", None, None),
    ("N/A", None, None),
    ("yesterday", None, None),
    ("", None, None),
    ("  ", None, None),
    ("junk", None, None),
    (None, None, None),
]


def test_parse_time_text(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIME_CASES], "t string")
    got = df.select(
        parse_time_text("t").alias("a"), parse_time_text("t", keep_fraction=True).alias("b")
    ).collect()
    for (text, want_a, want_b), row in zip(TIME_CASES, got):
        assert (row.a, row.b) == (want_a, want_b), text


def test_day_label_and_days_between(spark):
    df = spark.createDataFrame([(D(2020, 1, 10, 13, 5),)], "t timestamp")
    row = df.select(day_label("t").alias("d"), days_between("t", "2020-07-15").alias("r")).first()
    assert row.d == "2020-01-10 00:00:00"
    assert row.r == 187


# Made-up document bodies covering each JSON shape the readers must tell apart.
JSON_CASES = [
    ("{test: 7}", True, 7.0, True),
    ('{"test": 7}', True, 7.0, True),
    ('{"test": "7"}', True, None, False),
    ('{"test": 7.5}', True, 7.5, False),
    ('{"x": 1}', True, None, False),
    ('{"test": 7', False, None, False),
    ("[1,2]", False, None, False),
    ("7", False, None, False),
    ("{'test': 7}", False, None, False),
    ('{"test": null}', True, None, False),
    ('{"test": true}', True, None, False),
    ('{"test": "NaN"}', True, None, False),
    (None, False, None, False),
]


def test_json_object_types(spark):
    df = spark.createDataFrame([(b,) for b, *_ in JSON_CASES], "b string")
    doc = json_object("b", strict=False)
    got = df.select(
        doc.isNotNull().alias("readable"),
        json_double(doc["test"]).alias("num"),
        json_is_integer(doc["test"]).alias("int"),
    ).collect()
    for (body, readable, num, is_int), row in zip(JSON_CASES, got):
        assert (row.readable, row.num, row.int) == (readable, num, is_int), body


def test_strict_json_rejects_unquoted_keys(spark):
    df = spark.createDataFrame([("{k: 1}",), ('{"k": 1}',)], "b string")
    assert [r.ok for r in df.select(json_object("b", strict=True).isNotNull().alias("ok")).collect()] == [False, True]


@pytest.mark.parametrize("num,den,want", [(1, 2, 0.5), (1, 0, None), (None, 2, None), (3, None, None)])
def test_ratio(spark, num, den, want):
    df = spark.createDataFrame([(num, den)], "n int, d int")
    assert df.select(ratio("n", "d").alias("r")).first().r == want


def test_band_score_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0, 4, 5, 10, 15, 20, 21, None)], "v int")
    got = [r.s for r in df.select(band_score("v", (5, 10, 15, 20), descending=True).alias("s")).collect()]
    assert got == [5, 5, 4, 3, 2, 1, 1, None]
    got = [r.s for r in df.select(band_score(F.col("v"), (2, 3, 4, 5)).alias("s")).collect()]
    assert got == [1, 4, 5, 5, 5, 5, 5, None]


def test_conform_parses_and_rejects_missing(spark):
    from custlens.schemas import EVENT, conform

    df = spark.createDataFrame([("7", "view", 3, "2024-1-2 3:4:5")], "event_id string, name string, user_id int, event_time string")
    row = conform(df, EVENT).first()
    assert (row.event_id, row.user_id, row.event_time) == (7, 3, D(2024, 1, 2, 3, 4, 5))
    with pytest.raises(ValueError):
        conform(df.drop("name"), EVENT)


def test_filter_event_attributes(spark):
    from custlens.functions.json import json_double
    from custlens.operators.events import filter_event_attributes

    # Made-up attribute texts, one unreadable.
    df = spark.createDataFrame([('{"k": 57}',), ('{"k": 3}',), ("{k: 99",)], "props string")
    kept = filter_event_attributes(df, lambda a: json_double(a["k"]) > 50).collect()
    assert [r.props for r in kept] == ['{"k": 57}']
