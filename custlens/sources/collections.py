"""Document collections.

A document store is a table of ``doc_id, collection, body`` (JSON text) and
``written_at``.  A collection is the rows of one ``collection`` value; the
filter reaches the Parquet scan.  Bodies are read as JSON objects with
unquoted keys allowed (``{test: 7}``), anything else strict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.functions.json import json_double, json_is_integer, json_is_string, json_long, json_object, json_text

# A load stage takes the loaded documents and returns documents.
Stage = Callable[[DataFrame], DataFrame]

# The user record stored in the customer collection.
USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)


def load_collection(store: DataFrame, name: str) -> DataFrame:
    """Documents of collection ``name``, untyped: ``doc_id, body, written_at`` plus ``doc``.

    ``doc`` is the body read as ``map<string, variant>``; NULL when the body
    is missing, broken or not a JSON object.
    """
    return store.where(F.col("collection") == F.lit(name)).select(
        "doc_id", "body", "written_at", json_object("body", strict=False).alias("doc")
    )


def read_collection(
    spark: SparkSession, path: str, fmt: str = "json", schema: T.StructType | str | None = None, **options: str
) -> DataFrame:
    """Read a collection stored as a folder of files (JSON Lines by default).

    Without ``schema`` the schema is inferred from the documents; per-call
    ``options`` are passed to the reader.  JSON documents may use unquoted keys.
    """
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.option("allowUnquotedFieldNames", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(path)


def load_with_stages(docs: DataFrame, stages: Iterable[Stage] | None = None) -> DataFrame:
    """Apply an ordered list of stages at load; a missing or empty list changes nothing."""
    for stage in stages or ():
        docs = stage(docs)
    return docs


def field(name: str) -> Column:
    """A top-level field of the loaded document (variant, NULL when absent)."""
    return F.col("doc")[name]


def number_field(name: str) -> Column:
    """A top-level field as DOUBLE when it is a JSON number; NULL for strings, booleans, NULL or absence."""
    return json_double(field(name))


def match_stage(name: str, predicate: Callable[[Column], Column]) -> Stage:
    """A stage keeping documents whose numeric field ``name`` satisfies ``predicate``."""

    def stage(docs: DataFrame) -> DataFrame:
        return docs.where(F.coalesce(predicate(number_field(name)), F.lit(False)))

    return stage


def add_field_stage(name: str, expr: Callable[[], Column]) -> Stage:
    """A stage adding a derived column."""

    def stage(docs: DataFrame) -> DataFrame:
        return docs.withColumn(name, expr())

    return stage


def readable(docs: DataFrame) -> DataFrame:
    """Documents whose body is a readable JSON object."""
    return docs.where(F.col("doc").isNotNull())


def integer_or_integer_text(v: Column) -> Column:
    """A JSON integer, or a JSON string holding only an integer, as INT; otherwise NULL."""
    text = json_text(v)
    from_text = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))
    return F.when(json_is_integer(v), json_long(v).try_cast("int")).otherwise(from_text)


def typed_users(docs: DataFrame) -> DataFrame:
    """Readable documents as user records: ``doc_id, id, name, age``.

    ``id`` must be a JSON integer; ``name`` a JSON string (text as stored);
    ``age`` a JSON integer or an integer string.  Anything else is NULL and
    other fields are ignored.
    """
    return readable(docs).select(
        "doc_id",
        json_long(field("id")).alias("id"),
        F.when(json_is_string(field("name")), json_text(field("name"))).alias("name"),
        integer_or_integer_text(field("age")).alias("age"),
    )


def documents_to_json(*cols: str) -> Column:
    """Record to compact JSON text in the given key order; NULL fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def save_collection(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet") -> None:
    """Write documents to a collection folder (append by default)."""
    df.write.mode(mode).format(fmt).save(path)


def generate_documents(spark: SparkSession, n: int, name: str = "test") -> DataFrame:
    """``{name: i}`` documents for i = 1..n, built in parallel."""
    return spark.range(1, n + 1).select(F.to_json(F.struct(F.col("id").alias(name))).alias("body"))


def infer_schema(docs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Schema of the readable documents, merged over all of them (a distributed aggregate)."""
    options = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "false"}
    as_variant = F.from_json(F.col("body"), "variant", options)
    objects = docs.select(*group_cols, as_variant.alias("_v")).where(
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    )
    return objects.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("readable"), F.schema_of_variant_agg("_v").alias("inferred_schema")
    )
