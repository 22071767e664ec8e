"""JSON Lines files: read with a declared schema, write with full-precision times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Full microsecond precision; Spark's default layout would drop microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON Lines keeping microseconds; NULL fields are omitted."""
    (
        df.write.mode(mode)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON Lines; with ``schema`` no inference pass runs and times keep microseconds."""
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT).option(
        "timestampNTZFormat", TIMESTAMP_NTZ_FORMAT
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
