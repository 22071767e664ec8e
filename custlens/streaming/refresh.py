"""Incremental refresh of the batch jobs with Structured Streaming.

Every refresh reads its input with ``readStream`` and handles each
micro-batch in ``foreachBatch``: it reduces the batch with the same mergeable
rule the batch job uses (earliest event per user and step, latest version per
trade, first arrival per event id, ...) and writes only that reduction to a
change log, one folder per batch id (``<log>/batch_id=N``).  Readers reduce
the whole log with the same rule, which is associative and commutative, so
the result does not depend on how input was split into batches or in which
order it arrived.

* **Exactly once**: the stream checkpoint records consumed input; a batch
  replayed after a failure overwrites its own folder.
* **Late data**: no watermark is set, nothing is dropped for lateness.
* **Cost**: each batch writes in proportion to its own size; reads are one
  grouped reduction over the log.  :func:`compact` folds a log into one
  reduced batch to keep the number of files small.

``trigger="available_now"`` processes everything available and stops (as a
scheduled job would); ``trigger="1 minute"`` keeps the query running on that
cadence.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from custlens.operators import dedupe, rfm
from custlens.operators import events as ev
from custlens.operators import funnel as fn
from custlens.operators.timeline import with_nearest
from custlens.sources import collections as col
from custlens.sources import landing

BatchHandler = Callable[[DataFrame, int], None]


def stream_table(
    spark: SparkSession, folder: str, pattern: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet tables under ``folder`` whose names match ``pattern``, with a declared schema.

    A table may be one file or a folder of files.
    """
    # A pattern, even one that fits a single name, makes Spark list what it fits, files and folders alike.
    pattern = pattern if set("*?[{") & set(pattern) else f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def start(stream: DataFrame, handler: BatchHandler, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Start a micro-batch query running ``handler`` per batch, with progress in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run(stream: DataFrame, handler: BatchHandler, checkpoint: str, trigger: str = "available_now") -> None:
    """Run a refresh; with ``available_now`` this returns when all available input is processed."""
    query = start(stream, handler, checkpoint, trigger)
    if trigger == "available_now":
        query.awaitTermination()


# --- change logs ----------------------------------------------------------------


def write_change(df: DataFrame, log: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's reduced changes; a replayed batch overwrites its own folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{log}/batch_id={batch_id}")


def read_log(spark: SparkSession, log: str) -> DataFrame | None:
    """All changes written so far (with their ``batch_id``), or None before the first batch."""
    try:
        return spark.read.parquet(log)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def replace_parts(df: DataFrame, folder: str, *parts: str) -> None:
    """Write rows in folders by ``parts``, replacing exactly the folders they fall into."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(folder)


def read_days(spark: SparkSession, folder: str, part: str, days: Iterable[date | str]) -> DataFrame:
    """Read those of the given days that a folder partitioned by ``part`` has; at least one must exist."""
    pattern = ",".join(sorted(map(str, days)))
    return spark.read.option("basePath", folder).parquet(f"{folder}/{part}={{{pattern}}}")


def compact(spark: SparkSession, log: str, reduce: Callable[[DataFrame], DataFrame], into: str) -> None:
    """Fold a change log into one reduced batch written at ``into`` (a new log holding batch 0)."""
    changes = read_log(spark, log)
    if changes is not None:
        write_change(reduce(changes.drop("batch_id")), into, 0)


# --- the document job: count and first match ------------------------------------


def collection_summary_handler(
    spark: SparkSession, log: str, collection: str = "spark", threshold: float = 5
) -> BatchHandler:
    """Per batch: the batch's document count, match count and first match."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.where(F.col("collection") == collection).select(
            "doc_id", col.json_object("body", strict=False).alias("doc")
        )
        test = col.number_field("test")
        matched = F.coalesce(test > threshold, F.lit(False))
        part = docs.agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(matched, 1)).alias("matched"),
            F.min(F.when(matched, F.struct(test.alias("test"), F.col("doc_id")))).alias("first"),
        )
        write_change(part.coalesce(1), log, batch_id)

    return handle


def read_collection_summary(spark: SparkSession, log: str) -> DataFrame:
    """The current summary: total, matched, first_doc_id."""
    changes = read_log(spark, log)
    if changes is None:
        return spark.createDataFrame([(0, 0, None)], "total BIGINT, matched BIGINT, first_doc_id STRING")
    return changes.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum("matched"), F.lit(0)).cast("long").alias("matched"),
        F.min("first").getField("doc_id").alias("first_doc_id"),
    )


# --- RFM: latest version per trade ------------------------------------------------

_TRADE_COLUMNS = ("trade_id", "user_id", "pay_time", "amount", "ingest_time")


def rfm_handler(spark: SparkSession, log: str) -> BatchHandler:
    """Per batch: the latest arrival of each trade id in the batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_change(dedupe.latest_per_key(batch.select(*_TRADE_COLUMNS), "trade_id", "ingest_time"), log, batch_id)

    return handle


def read_rfm_segments(spark: SparkSession, log: str, as_of: str) -> DataFrame:
    """Current value groups: latest version per trade over the log, then the RFM job."""
    trades = read_log(spark, log).select(*_TRADE_COLUMNS)
    metrics = rfm.rfm_segments(rfm.rfm_metrics(rfm.current_trades(trades), as_of))
    return metrics.select(
        "user_id", "recency", "frequency", "monetary", "first_order_time", "last_order_time", "group_id"
    )


# --- cohort funnel: first event per user and step ----------------------------------


def cohort_funnel_handler(spark: SparkSession, log: str, steps: Sequence[str] = ev.DEFAULT_STEPS) -> BatchHandler:
    """Per batch: each (user, step)'s earliest event in the batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_change(ev.first_by_time(ev.filter_steps(ev.clean_events(batch), steps)), log, batch_id)

    return handle


def read_cohort_funnel(spark: SparkSession, log: str) -> DataFrame:
    """The cohort funnel report from the earliest event per (user, step) over the log."""
    return ev.cohort_funnel(read_log(spark, log).drop("batch_id"))


# --- landed event files -----------------------------------------------------------


def event_ingest_handler(spark: SparkSession, log: str, quarantine: str) -> BatchHandler:
    """Per batch: quarantine rejects; the batch's valid events, one per id (smallest file, line)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = landing.checked_event_lines(batch)
        write_change(landing.quarantine(checked), quarantine, batch_id)
        write_change(landing.typed_events(checked), log, batch_id)

    return handle


def read_ingested_events(spark: SparkSession, log: str) -> DataFrame:
    """The typed event table: per event id, the valid line with the smallest (file_name, line_no)."""
    return dedupe.earliest_per_key(read_log(spark, log).drop("batch_id"), "event_id", ["file_name", "line_no"])


# --- live step/day counts -----------------------------------------------------------


def step_day_handler(spark: SparkSession, log: str) -> BatchHandler:
    """Per batch: the first arrival of each event id in the batch (name, day, user)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ev.parsed_events(batch).where(F.col("event_time").isNotNull() & F.col("name").isNotNull())
        rows = parsed.select("event_id", "name", F.to_date("event_time").alias("day"), "user_id", "ingest_time")
        write_change(dedupe.first_arrival(rows), log, batch_id)

    return handle


def read_step_day_counts(spark: SparkSession, log: str) -> DataFrame:
    """Events (first arrival per id) and distinct users per name and day."""
    firsts = dedupe.first_arrival(read_log(spark, log).drop("batch_id"))
    return firsts.groupBy("name", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


# --- checkouts without a payment -------------------------------------------------------


def checkout_handler(spark: SparkSession, log: str, names: tuple[str, str] = ("checkout", "pay")) -> BatchHandler:
    """Per batch: the first arrival of each event id, with its name only if it is a checkout or a payment.

    Other events count too: an earlier arrival may show that what looked like
    a checkout is another event.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = F.when(F.col("name").isin(*names), F.col("name")).alias("name")
        rows = ev.parsed_events(batch).select("event_id", name, "user_id", "event_time", "ingest_time")
        write_change(dedupe.first_arrival(rows), log, batch_id)

    return handle


def read_unpaid_checkouts(
    spark: SparkSession,
    log: str,
    names: tuple[str, str] = ("checkout", "pay"),
    within: timedelta = timedelta(days=1),
    over_by: str | None = None,
) -> DataFrame:
    """Checkouts that no payment of the same user followed ``within`` a day, as known now.

    A payment that arrives late withdraws the checkouts it settles: they are
    missing from the next read.  ``over_by`` keeps only checkouts whose day was
    over by that time, to remind no one too early; by default every day counts as over.
    """
    changes = read_log(spark, log)
    if changes is None:
        return spark.createDataFrame([], "event_id BIGINT, user_id BIGINT, checkout_time TIMESTAMP")
    events = dedupe.first_arrival(changes.drop("batch_id")).where("user_id IS NOT NULL AND event_time IS NOT NULL AND name IS NOT NULL")
    payment = F.when(F.col("name") == names[1], F.col("event_time"))
    followed = with_nearest(events, "paid_at", payment, ("event_time", "event_id"), after=True, within=within)
    limit = F.col("event_time") + F.lit(within)
    unpaid = followed.where((F.col("name") == names[0]) & ~F.coalesce(F.col("paid_at") <= limit, F.lit(False)))
    if over_by:
        unpaid = unpaid.where(limit < F.lit(over_by).cast("timestamp"))
    return unpaid.select("event_id", "user_id", F.col("event_time").alias("checkout_time"))


# --- ordered funnel depth -------------------------------------------------------------


def ordered_depth_handler(
    spark: SparkSession, events_log: str, depth_log: str, steps: Sequence[str], window: timedelta | None
) -> BatchHandler:
    """Per batch: log the step events, then recompute depth for the users the batch touched.

    A chain that a new event completes lies within the window around it, so
    only the batch's days and their neighbours are read again: for a stream
    that keeps up, the last days, however long its history.  Depth only grows as
    events arrive, so readers take each user's largest logged depth.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        step_rows = ev.filter_steps(ev.clean_events(batch), steps).select(
            "user_id", "event_id", "event_time", "name", F.to_date("event_time").alias("event_day"), F.lit(batch_id).alias("batch")
        )
        # Days as text: producers' junk years may be beyond Python's dates.
        reach = -(-(window or timedelta(0)) // fn.DAY)
        around = F.transform(F.sequence(F.date_sub("event_day", reach), F.date_add("event_day", reach)), lambda day: day.cast("string"))
        days = [r.day for r in step_rows.select("event_day").distinct().select(F.explode(around).alias("day")).distinct().collect()]
        if not days:
            return
        replace_parts(step_rows, events_log, "event_day", "batch")
        if window is None:
            history = spark.read.parquet(events_log)
        else:
            history = read_days(spark, events_log, "event_day", days)
        history = history.where(F.col("batch") <= batch_id)
        users = history.where(F.col("batch") == batch_id).select("user_id").distinct()
        touched = history.join(users, "user_id", "left_semi").drop("batch", "event_day")
        write_change(fn.funnel_depth(touched, steps, window).select("user_id", "depth"), depth_log, batch_id)

    return handle


def read_depth(spark: SparkSession, depth_log: str, steps: Sequence[str] = ev.DEFAULT_STEPS) -> DataFrame:
    """Current depth per user: the largest depth logged for them."""
    changes = read_log(spark, depth_log)
    if changes is None:
        return spark.createDataFrame([], "user_id BIGINT, depth INT, converted BOOLEAN")
    depth = changes.groupBy("user_id").agg(F.max("depth").cast("int").alias("depth"))
    return depth.withColumn("converted", F.col("depth") == F.lit(len(steps)))


def state_dirs(base: str, *names: str) -> list[str]:
    return [os.path.join(base, n) for n in names]
