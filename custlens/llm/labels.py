"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.common import materialize

SAMPLE_ROWS = 20_000


def sample_labels(labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their ids: ``doc_id``, ``label``, ``part``.

    ``part`` (0 to 9) splits them for fitting and calibration.  Null labels
    don't count; of contradicting labels for one id, 1 does.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return materialize(chosen.withColumn("part", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(10)).cast("int")), "label_sample")
