"""A stored table kept as immutable snapshots with a pointer to the current one.

Without a transactional table format, a merge cannot rewrite the folder it
reads from.  Each merge writes a new snapshot folder and then adds a numbered
line naming it to a pointer dataset; readers follow the highest number.
Nothing is replaced, so a merge stopped at any point leaves the previous
snapshot current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_POINTER = "_current"


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    """Path of the table's current snapshot, or None when the table does not exist yet."""
    try:
        last = spark.read.text(f"{table}/{_POINTER}").agg(F.max("value")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last.partition(" ")[2] if last else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's current rows, or None when it does not exist yet."""
    snap = current_snapshot(spark, table)
    return spark.read.parquet(snap) if snap else None


def commit_snapshot(df: DataFrame, table: str) -> str:
    """Write ``df`` as a new snapshot and make it current."""
    spark = df.sparkSession
    snap = f"{table}/snapshot-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(snap)
    pointer = f"{table}/{_POINTER}"
    number = 0 if current_snapshot(spark, table) is None else spark.read.text(pointer).count()
    spark.createDataFrame([(f"{number:012d} {snap}",)], "value string").coalesce(1).write.mode("append").text(pointer)
    return snap
