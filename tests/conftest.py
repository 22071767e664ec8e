"""Shared fixtures: one local Spark session, the test-data folders, a DuckDB runner."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Row, SparkSession

TABLES = ("user_events", "trades", "user_profiles", "doc_store", "landing_lines")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="custlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("custlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def duck_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None, rel=1e-6):
    cols = columns or spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a == b, (g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                if hasattr(a, "to_pydatetime"):
                    a = a.to_pydatetime()
                if hasattr(b, "to_pydatetime"):
                    b = b.to_pydatetime()
                assert a == b, (g, e)
