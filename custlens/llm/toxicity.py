"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlens.llm.common import materialize
from custlens.llm.decontamination import WORD_BYTES
from custlens.llm.labels import SAMPLE_ROWS, sample_labels
from custlens.session import ship_package
from custlens.sources.tables import read_table

ORDER = 5  # bytes in an n-gram
DISCOUNT = 0.75
PASSAGE = 8  # bytes in the most toxic passage
GROUP_BYTES = 16_000_000  # text whose n-grams are looked up together
CHUNK = 4_000_000


def byte_grams(text: str | None) -> np.ndarray:
    """Every run of five bytes as a number; lower-cased words with one space between them."""
    words = text.encode().translate(WORD_BYTES).split() if text else []
    data = np.frombuffer(b" " * (ORDER - 1) + b" ".join(words) + b" ", dtype=np.uint8)
    grams = np.zeros(len(data) - ORDER + 1, dtype=np.int64)
    for i in range(ORDER):
        grams = (grams << 8) | data[i : len(grams) + i]
    return grams


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in all documents, in toxic and in ordinary ones.

    ``docs`` has ``text`` and ``label`` (1, 0 or null).  Each task sends one
    row for each n-gram and label, however long its texts are.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[tuple[np.ndarray, np.ndarray]] = []
        waiting, size = [], 0

        def settle() -> None:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            totals.append((keys, counts))
            if len(totals) > 8:
                totals[:] = [sum_by_key(*(np.concatenate(x) for x in zip(*totals, strict=True)))]

        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                waiting.append(byte_grams(text) * 4 + (2 if label is None else label))
                size += len(waiting[-1])
                if size > CHUNK:
                    settle()
                    waiting, size = [], 0
        if waiting:
            settle()
        if totals:
            keys, counts = sum_by_key(*(np.concatenate(x) for x in zip(*totals, strict=True)))
            for i in range(0, len(keys), 100_000):
                part = keys[i : i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(part >> 2), pa.array(part & 3), pa.array(counts[i : i + 100_000])], ["gram", "label", "n"])

    rows = docs.select("text", "label").mapInArrow(run, "gram BIGINT, label BIGINT, n BIGINT")
    of = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    return rows.groupBy("gram").agg(F.sum("n").alias("seen"), of(1).alias("toxic"), of(0).alias("ordinary"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """Add ``ratio``: how much likelier a byte is after its context in toxic text than in ordinary text.

    Both models discount their own counts and back off to one shared model of
    the shorter context, made from the number of different n-grams in which
    it occurs across all documents.
    """
    context = Window.partitionBy(F.shiftright("gram", 8))
    ending = F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    shared = F.count("*").over(Window.partitionBy(ending)) / F.count("*").over(Window.partitionBy(F.shiftright(ending, 8)))

    def likelihood(count: str) -> Column:
        total = F.sum(count).over(context)
        kinds = F.sum(F.when(F.col(count) > 0, 1).otherwise(0)).over(context)
        smoothed = (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * F.col("shared")) / total
        return F.when(total > 0, smoothed).otherwise(F.col("shared"))

    return counts.withColumn("shared", shared).withColumn("ratio", F.log(likelihood("toxic") / likelihood("ordinary")))


def compare_models(docs: DataFrame, ratios: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id`` and the mean log-likelihood ratio for each byte, of the whole text and of its most toxic passage.

    ``ratios`` has ``gram``, ``seen`` and ``ratio`` for every n-gram in
    ``docs``.  Documents are put into groups of about ``group_bytes``.  Each
    group fetches the ratios of its different n-grams by a join, so no task
    holds the whole model.
    """
    ship_package(docs.sparkSession)
    groups = (ratios.agg(F.sum("seen")).first()[0] or 0) // group_bytes + 1
    grouped = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part")).repartition("part")

    def different(rows: pa.Table) -> pa.Table:
        grams = np.unique(np.concatenate([np.unique(byte_grams(t.as_py())) for t in rows["text"]]))
        return pa.table({"part": pa.repeat(rows["part"][0], len(grams)), "gram": grams})

    def compute(rows: pa.Table, known: pa.Table) -> pa.Table:
        grams, values = known["gram"].to_numpy(), known["ratio"].to_numpy()
        order = np.argsort(grams)
        grams, values = grams[order], values[order]
        whole, passage = [], []
        for text in rows["text"]:
            upto = np.concatenate(([0.0], np.cumsum(values[np.searchsorted(grams, byte_grams(text.as_py()))])))
            width = min(PASSAGE, len(upto) - 1)
            whole.append(upto[-1] / (len(upto) - 1))
            passage.append((upto[width:] - upto[:-width]).max() / PASSAGE)
        return pa.table({"doc_id": rows["doc_id"], "whole": pa.array(whole, pa.float64()), "passage": pa.array(passage, pa.float64())})

    wanted = grouped.groupBy("part").applyInArrow(different, "part BIGINT, gram BIGINT")
    known = wanted.join(ratios.select("gram", "ratio"), "gram")
    target = StructType([docs.schema["doc_id"], *StructType.fromDDL("whole DOUBLE, passage DOUBLE").fields])
    return grouped.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(compute, target)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last one constant) of a ridge logistic regression, by Newton steps."""
    if not len(labels) or labels.min() == labels.max():
        return np.array([0.0] * features.shape[1] + [-5.0 if not len(labels) or labels.max() == 0 else 5.0])
    inputs = np.column_stack((features, np.ones(len(features))))
    weights, penalty = np.zeros(inputs.shape[1]), np.diag([ridge] * features.shape[1] + [1e-6])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + penalty @ weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, threshold: float = 0.3) -> DataFrame:
    """Score each document's toxicity: ``doc_id``, ``whole``, ``passage``, ``score`` (0 to 1), ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic``.  Up to ``rows`` labelled
    documents are used: most to count n-grams by class, the others to turn
    log-likelihoods into a score.  The shared backoff counts come from all
    documents.  Texts are compared whole, in every language.

    Null and empty texts score like a blank one; repeated rows are each
    scored; an empty table gives an empty result; other columns are ignored.
    Without labels of both kinds, all scores are near the one kind there is.
    """
    sample = F.broadcast(sample_labels(labels, "toxic", rows))  # bounded by ``rows``
    texts = docs.select("doc_id", "text")
    counted = texts.join(sample, "doc_id", "left").withColumn("label", F.when(F.col("part") < 7, F.col("label")))
    counts = materialize(count_grams(counted), "gram_counts")
    ratios = materialize(log_ratios(counts).select("gram", "seen", "ratio"), "gram_ratios")
    compared = materialize(compare_models(texts, ratios), "compared_models")

    known = compared.join(sample.where("part >= 7"), "doc_id").select("whole", "passage", "label").toArrow()
    features = np.column_stack((known["whole"].to_numpy(), known["passage"].to_numpy()))
    weights = [float(w) for w in fit_logistic(features, known["label"].to_numpy())]
    level = weights[0] * F.col("whole") + weights[1] * F.col("passage") + weights[2]
    scored = compared.withColumn("score", 1 / (1 + F.exp(-level)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
