"""Document collection jobs over the ``doc_store`` table.

The ``spark`` collection holds numeric test documents (``{test: 7}``); the
``customer`` collection holds user records.  Bodies are read as JSON objects
with unquoted keys allowed; a document matches the test job when its
top-level ``test`` is a JSON number greater than 5 (a string such as "7"
never matches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlens.functions.json import one_json_object
from custlens.schemas import AUDIT_ENTRY
from custlens.session import ensure_utc, job_dir
from custlens.sources import collections as col
from custlens.sources.records import load_records
from custlens.sources.tables import read_table

TEST_COLLECTION = "spark"
CUSTOMER_COLLECTION = "customer"
AUDIT_COLLECTION = "audit_log"
MATCHED_COLLECTION = "spark_matched"
TEST_THRESHOLD = 5


def store_of(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "doc_store")


def _test_matches() -> col.Stage:
    return col.match_stage("test", lambda v: v > TEST_THRESHOLD)


def collection_summary(docs: DataFrame) -> DataFrame:
    """One row: total documents, matching documents and the first match (smallest test, then doc_id)."""
    test = col.number_field("test")
    matched = F.coalesce(test > TEST_THRESHOLD, F.lit(False))
    order = F.when(matched, F.struct(test.alias("t"), F.col("doc_id")))
    first = F.min_by(F.struct("doc_id", F.to_json("doc").alias("json")), order)
    return docs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(matched, 1)).alias("matched"),
        first.alias("_first"),
    ).select("total", "matched", F.col("_first.doc_id").alias("first_doc_id"), F.col("_first.json").alias("first_json"))


def collection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The document job: count the test collection and return its first document with test > 5."""
    return collection_summary(col.load_collection(store_of(spark, root), TEST_COLLECTION))


def count_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents per collection, and how many bodies are not readable JSON objects."""
    store = store_of(spark, root)
    readable = one_json_object("body", strict=False)
    return store.groupBy("collection").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(~readable, 1)).alias("bodies_unreadable"),
    )


def match_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the test collection whose numeric test field is greater than 5."""
    docs = col.load_with_stages(col.load_collection(store_of(spark, root), TEST_COLLECTION), [_test_matches()])
    return docs.select("doc_id", col.number_field("test").alias("test"))


def load_collection_with_stages(spark: SparkSession, root: str) -> DataFrame:
    """The test collection loaded with two stages: match test > 5, then add bucket = floor(test / 10)."""
    stages = [
        _test_matches(),
        col.add_field_stage("bucket", lambda: F.floor(col.number_field("test") / 10).cast("long")),
    ]
    docs = col.load_with_stages(col.readable(col.load_collection(store_of(spark, root), TEST_COLLECTION)), stages)
    return docs.select("doc_id", col.number_field("test").alias("test"), "bucket")


def typed_customer_load(spark: SparkSession, root: str) -> DataFrame:
    """The customer collection as typed user records: doc_id, id, name, age."""
    return col.typed_users(col.load_collection(store_of(spark, root), CUSTOMER_COLLECTION))


def typed_record_load(
    spark: SparkSession, root: str, collection: str = AUDIT_COLLECTION, record: StructType = AUDIT_ENTRY
) -> DataFrame:
    """A collection as records of a declared type, by default the audit log with its nested users."""
    documents = store_of(spark, root).where(F.col("collection") == collection)
    return load_records(documents, record, body="body", keep=("doc_id",))


def export_customers_json(users: DataFrame, path: str) -> DataFrame:
    """Write typed users as compact JSON Lines (keys id, name, age; NULL fields omitted)."""
    exported = users.select("doc_id", col.documents_to_json("id", "name", "age").alias("json"))
    exported.select("json").write.mode("overwrite").text(path)
    return exported


def collection_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the customer collection as typed JSON Lines documents in a folder; returns what was written."""
    path = out or job_dir(spark, "customer_json")
    return export_customers_json(typed_customer_load(spark, root), path)


def copy_matching_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the test documents with test > 5 to another collection; returns that collection."""
    path = target or job_dir(spark, MATCHED_COLLECTION)
    docs = col.load_with_stages(col.load_collection(store_of(spark, root), TEST_COLLECTION), [_test_matches()])
    col.save_collection(docs.select("doc_id", "body"), path, mode="append")
    return spark.read.parquet(path)


def collection_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """Per collection, the schema inferred from the readable documents themselves."""
    return col.infer_schema(store_of(spark, root), ["collection"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Unquoted keys are quoted first, since DuckDB's JSON
# reader is strict.

_QUOTED = """regexp_replace(body, '([{{,]\\s*)([A-Za-z_][A-Za-z0-9_]*)\\s*:', '\\1"\\2":', 'g')"""
_GUARD = f"CASE WHEN json_valid({_QUOTED.format()}) THEN {_QUOTED.format()} END"
_READ = f"""
WITH d AS (
  SELECT doc_id, collection, body, written_at, {_GUARD} AS j FROM doc_store
), r AS (
  SELECT *, coalesce(json_valid(j) AND json_type(j) = 'OBJECT', false) AS ok FROM d
), t AS (
  SELECT *, CASE WHEN ok AND json_type(j, '$.test') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CAST(json_extract(j, '$.test') AS DOUBLE) END AS test
  FROM r WHERE collection = 'spark'
)"""

MATCH_DOCUMENTS_SQL = _READ + "\nSELECT doc_id, test FROM t WHERE test > 5"

COLLECTION_SUMMARY_SQL = _READ + """
SELECT count(*) AS total, count(*) FILTER (WHERE test > 5) AS matched,
  arg_min(doc_id, (test, doc_id)) FILTER (WHERE test > 5) AS first_doc_id,
  CAST(json(regexp_replace(arg_min(body, (test, doc_id)) FILTER (WHERE test > 5),
    '([{,]\\s*)([A-Za-z_]\\w*)\\s*:', '\\1"\\2":', 'g')) AS VARCHAR) AS first_json
FROM t"""

COLLECTION_SUMMARY_REFRESH_SQL = _READ + """
SELECT count(*) AS total, count(*) FILTER (WHERE test > 5) AS matched,
  arg_min(doc_id, (test, doc_id)) FILTER (WHERE test > 5) AS first_doc_id
FROM t"""

SCHEDULED_DOCUMENT_RUNS_SQL = _READ + """
, r2 AS (
  SELECT date_trunc('minute', written_at) + INTERVAL 1 MINUTE AS run_time, count(*) AS new_documents,
    count(*) FILTER (WHERE test > 5) AS found, min((test, doc_id)) FILTER (WHERE test > 5) AS first
  FROM t GROUP BY ALL
)
SELECT run_time, new_documents, sum(new_documents) OVER w AS total, sum(found) OVER w AS matched,
  (min(first) OVER w)[2] AS first_doc_id
FROM r2 WINDOW w AS (ORDER BY run_time)"""

COPY_MATCHING_DOCUMENTS_SQL = _READ + "\nSELECT doc_id, body FROM t WHERE test > 5"

LOAD_COLLECTION_WITH_STAGES_SQL = _READ + "\nSELECT doc_id, test, CAST(floor(test / 10) AS BIGINT) AS bucket FROM t WHERE test > 5"

COUNT_DOCUMENTS_SQL = f"""
WITH d AS (SELECT collection, {_GUARD} AS j FROM doc_store)
SELECT collection, count(*) AS documents,
  count(*) FILTER (WHERE NOT coalesce(json_valid(j) AND json_type(j) = 'OBJECT', false)) AS bodies_unreadable
FROM d GROUP BY collection"""

TYPED_CUSTOMER_LOAD_SQL = f"""
WITH d AS (SELECT doc_id, {_GUARD} AS j FROM doc_store WHERE collection = 'customer'),
r AS (SELECT * FROM d WHERE coalesce(json_valid(j) AND json_type(j) = 'OBJECT', false))
SELECT doc_id,
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
  CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.age') AS INTEGER)
       WHEN json_type(j, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.age'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age
FROM r"""

TYPED_RECORD_LOAD_SQL = f"""
WITH d AS (SELECT doc_id, {_GUARD} AS j FROM doc_store WHERE collection = 'audit_log'),
r AS (SELECT * FROM d WHERE coalesce(json_valid(j) AND json_type(j) = 'OBJECT', false))
SELECT doc_id,
  CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END AS action,
  CASE WHEN json_type(j, '$.user') = 'OBJECT' THEN {{
    'id': CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) END,
    'ip': CASE WHEN json_type(j, '$.user.ip') = 'VARCHAR' THEN json_extract_string(j, '$.user.ip') END}} END AS user,
  CASE WHEN json_type(j, '$.detail') = 'VARCHAR' THEN json_extract_string(j, '$.detail') END AS detail
FROM r"""

COLLECTION_JSON_EXPORT_SQL = f"""
WITH u AS ({TYPED_CUSTOMER_LOAD_SQL})
SELECT doc_id, '{{' || concat_ws(',',
    CASE WHEN id IS NOT NULL THEN '"id":' || id END,
    CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
    CASE WHEN age IS NOT NULL THEN '"age":' || age END) || '}}' AS json
FROM u"""
