"""The document job on a schedule: one logged row per run, resumed where the last run stopped.

A run happens at every full interval and knows the documents written before
it.  Documents are streamed in; each batch is reduced to one row per run that
first knows some of its documents.  These rows are the job's state, kept in
one folder per day.  From them the run log is written, also in one folder per
day: a repeated run, or one that late documents change, replaces its own row.

A batch reads the state of the days from its first document on, which is
today's for a job that keeps up, however long it has been running.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from custlens.sources import collections as col
from custlens.streaming.refresh import BatchHandler, read_days, replace_parts

RUN_COLUMNS = ("run_time", "new_documents", "total", "matched", "first_doc_id")


def first_run_after(written: Column | str, interval: timedelta) -> Column:
    """When the first run after ``written`` happens; runs are whole intervals apart, counted from 1970."""
    micros = F.lit(interval // timedelta(microseconds=1))
    at = F.unix_micros(F.col(written) if isinstance(written, str) else written)
    return F.timestamp_micros((F.floor(at / micros) + 1).cast("long") * micros)


def _logged_days(spark: SparkSession, output: str) -> list[date]:
    """The days that the run log has rows for."""
    try:
        return sorted(r.run_day for r in spark.read.parquet(output).select("run_day").distinct().collect())
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []


def document_run_handler(
    spark: SparkSession,
    state: str,
    output: str,
    interval: timedelta = timedelta(minutes=1),
    collection: str = "spark",
    threshold: float = 5,
) -> BatchHandler:
    """Per batch: log every run that first knows some of its documents, and correct the runs after them.

    A document matches when its ``test`` field is a number above ``threshold``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        test = col.number_field("test")
        matches = F.coalesce(test > threshold, F.lit(False))
        found = (
            col.load_collection(batch, collection)
            .groupBy(first_run_after("written_at", interval).alias("run_time"))
            .agg(
                F.count(F.lit(1)).alias("new_documents"),
                F.count_if(matches).alias("new_matched"),
                F.min(F.when(matches, F.struct(test.alias("test"), "doc_id"))).alias("new_first"),
            )
            .withColumns({"run_day": F.to_date("run_time"), "batch": F.lit(batch_id)})
        )
        # A list of days, which the job's age bounds.
        touched = [r.run_day for r in found.select("run_day").distinct().collect()]
        if touched:
            replace_parts(found, state, "run_day", "batch")
            logged = _logged_days(spark, output)
            later = [d for d in logged if d > min(touched)]
            _log_runs(spark, state, output, sorted({*touched, *later}), [d for d in logged if d < min(touched)])

    return handle


def _log_runs(spark: SparkSession, state: str, output: str, days: list[date], before: list[date]) -> None:
    """Write the log of ``days`` from their state and from the last run of the days ``before``."""
    known = (0, 0, None)
    if before:
        last = read_days(spark, output, "run_day", before[-1:]).agg(F.max_by(F.struct("total", "matched", "first"), "run_time").alias("last"))
        known = tuple(last.first().last)
    runs = read_days(spark, state, "run_day", days).groupBy("run_time", "run_day").agg(
        F.sum("new_documents").alias("new_documents"), F.sum("new_matched").alias("new_matched"), F.min("new_first").alias("new_first")
    )
    # One small row per run, so a single ordered window is enough.
    so_far = Window.orderBy("run_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.struct(F.lit(known[2][0]).alias("test"), F.lit(known[2][1]).alias("doc_id")) if known[2] else F.lit(None)
    log = runs.select(
        "run_time",
        "new_documents",
        (F.sum("new_documents").over(so_far) + known[0]).alias("total"),
        (F.sum("new_matched").over(so_far) + known[1]).alias("matched"),
        F.least(F.min("new_first").over(so_far), first).alias("first") if known[2] else F.min("new_first").over(so_far).alias("first"),
        "run_day",
    )
    replace_parts(log.withColumn("first_doc_id", F.col("first.doc_id")), output, "run_day")


def read_document_runs(spark: SparkSession, output: str) -> DataFrame:
    """The run log: what each run found new, and what it knew in total."""
    if not _logged_days(spark, output):
        return spark.createDataFrame([], "run_time TIMESTAMP, new_documents BIGINT, total BIGINT, matched BIGINT, first_doc_id STRING")
    return spark.read.parquet(output).select(*RUN_COLUMNS)
