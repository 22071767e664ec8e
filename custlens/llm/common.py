"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custlens.session import job_dir, ship_package

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()

# Folders of the tables stored in this process.
_made: list[str] = []


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later steps then start from stored files: they don't repeat the work, they
    survive lost executors, and Spark knows the real size of the table.  The
    shuffle files behind it are freed once it is written.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``make`` returns, then remove the tables it stored on the way."""
    first = len(_made)
    table = materialize(make(), name)
    jvm = table.sparkSession.sparkContext._jvm
    for path in _made[first:-1]:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _made[first:-1]
    return table


def map_texts(
    df: DataFrame,
    keep: Sequence[str],
    text: str,
    compute: Callable[[list[str | None]], dict[str, list]],
    schema: str,
) -> DataFrame:
    """Add columns computed from one text column, batch by batch.

    ``compute`` gets the texts of an Arrow batch and returns the columns that
    ``schema`` declares.  The columns in ``keep`` pass through untouched.
    """
    ship_package(df.sparkSession)
    source = df.select(*keep, *([] if text in keep else [text]))
    at = source.columns.index(text)
    added = StructType.fromDDL(schema)
    target = StructType([source.schema[c] for c in keep] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(target)
        for batch in batches:
            made = compute(batch.column(at).to_pylist())
            columns = [batch.column(i) for i in range(len(keep))]
            columns += [pa.array(made[f.name], arrow.field(f.name).type) for f in added.fields]
            yield pa.RecordBatch.from_arrays(columns, names=target.names)

    return source.mapInArrow(run, target)


def number_list(values: Sequence[int]) -> Column:
    """A constant array of integers, built in one call however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def range_of(df: DataFrame, key: str, bounds: Sequence[int], name: str) -> DataFrame:
    """Add ``name``: how many of the sorted ``bounds`` are at or below ``key`` (null: 0).

    A binary search unrolled into column expressions, so it stays inside
    Spark's generated code; ``bounds`` holds a few thousand values at most.
    """
    df = df.withColumn(name, F.lit(0))
    if not bounds:
        return df
    step = 1 << (len(bounds).bit_length() - 1)
    table = number_list(list(bounds) + [(1 << 63) - 1] * (2 * step - len(bounds)))
    while step:
        at = F.element_at(table, F.col(name) + step)
        df = df.withColumn(name, F.col(name) + F.when(at <= F.col(key), step).otherwise(0))
        step >>= 1
    return df.withColumn(name, F.least(F.col(name), F.lit(len(bounds))))


def lookup(values: Sequence[int], position: Column) -> Column:
    """The value at a zero-based ``position`` of a short driver-side list."""
    return F.element_at(number_list(values), position + 1)
