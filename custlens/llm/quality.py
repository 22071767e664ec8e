"""A quality classifier: random-indexing word vectors under a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import map_texts
from custlens.llm.labels import SAMPLE_ROWS, sample_labels
from custlens.session import ship_package
from custlens.sources.tables import read_table

SIZE = 32
MARKS = 4  # non-zero entries of a word's index vector
VOCABULARY = 50_000  # words of the labelled documents whose contexts are learned
BLOCK_BYTES = 2_000_000  # text read at once
INPUTS = 2 * SIZE + 3

BLANK, SYMBOL, LETTER = range(3)
KINDS = np.full(256, SYMBOL, dtype=np.uint8)
KINDS[:33] = BLANK
KINDS[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = LETTER


@dataclass(frozen=True)
class Words:
    """Words in reading order: a 64-bit number for each, the text it is from, and whether it is made of symbols."""

    numbers: np.ndarray
    texts: np.ndarray
    symbols: np.ndarray

    def neighbours(self) -> np.ndarray:
        """Whether each word but the last is followed by one of the same text."""
        return self.texts[1:] == self.texts[:-1]


def number_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in a block of bytes, and their numbers.

    A word is a run of letters and digits, or a run of symbols: ``well-known``
    has three.  Its number is a polynomial of its bytes, stirred, so that
    equal words get equal numbers in every task.
    """
    kinds = KINDS[data]
    starts = np.flatnonzero(np.diff(kinds, prepend=255))
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, dtype=np.uint64))
    places = np.arange(len(data)) - np.repeat(starts, lengths)
    numbers = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[places], starts)
    for shift in (31, 29):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers ^= numbers >> np.uint64(32)
    filled = kinds[starts] != BLANK
    return starts[filled], numbers[filled].view(np.int64)


def read_words(texts: list[str | None]) -> Iterator[Words]:
    """The words of whole texts, in blocks of bounded size; longer texts continue in the next block."""
    waiting: list[tuple[int, bytes]] = []
    size = 0

    def block() -> Words:
        data = np.frombuffer(b"".join(part + b" " for _, part in waiting), dtype=np.uint8)
        ends = np.cumsum([len(part) + 1 for _, part in waiting])
        starts, numbers = number_words(data)
        owners = np.array([i for i, _ in waiting])[np.searchsorted(ends, starts, side="right")]
        return Words(numbers, owners, KINDS[data[starts]] == SYMBOL)

    for i, text in enumerate(texts):
        left = text.encode() if text else b""
        while left:
            cut = len(left)
            if cut > BLOCK_BYTES:
                cut = left.rfind(b" ", 0, BLOCK_BYTES) + 1 or BLOCK_BYTES
            waiting.append((i, left[:cut]))
            left, size = left[cut:], size + cut
            if size >= BLOCK_BYTES:
                yield block()
                waiting, size = [], 0
    if waiting:
        yield block()


def index_marks(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's own sparse random vector, drawn from its number: places and signs of the non-zero entries."""
    bits = numbers.view(np.uint64)[:, None] >> (np.arange(MARKS, dtype=np.uint64) * np.uint64(8))
    return (bits % np.uint64(SIZE)).astype(np.int64), np.where(bits & np.uint64(128), 1.0, -1.0)


def index_vectors(numbers: np.ndarray) -> np.ndarray:
    places, signs = index_marks(numbers)
    vectors = np.zeros((len(numbers), SIZE))
    for mark in range(MARKS):
        vectors[np.arange(len(numbers)), places[:, mark]] += signs[:, mark]
    return vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)).astype(np.float32)


def find(numbers: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in a sorted vocabulary, and whether they are in it."""
    if not len(vocabulary):
        return np.zeros(len(numbers), dtype=np.int64), np.zeros(len(numbers), dtype=bool)
    places = np.minimum(np.searchsorted(vocabulary, numbers), len(vocabulary) - 1)
    return places, vocabulary[places] == numbers


def choose_vocabulary(labelled: DataFrame, size: int = VOCABULARY) -> np.ndarray:
    """Sorted numbers of the ``size`` words that most labelled documents have, of those that at least two have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(0).to_pylist()):
                order = np.lexsort((words.texts, words.numbers))
                numbers, texts = words.numbers[order], words.texts[order]
                first = np.append(True, (numbers[1:] != numbers[:-1]) | (texts[1:] != texts[:-1]))
                numbers, counts = np.unique(numbers[first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts)], ["word", "n"])

    counts = labelled.select("text").mapInArrow(run, "word BIGINT, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
    chosen = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(size)
    return np.sort(chosen.select("word").toArrow()["word"].to_numpy())


def learn_contexts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """A unit vector for each word of the vocabulary: its index vector plus the mean of its neighbours' in all documents.

    Every task adds up its contexts in a table of fixed size; Spark sums the tables.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        sums, counts = np.zeros(len(vocabulary) * SIZE), np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for words in read_words(batch.column(0).to_pylist()):
                places, known = find(words.numbers, vocabulary)
                counts += np.bincount(places[known], minlength=len(counts))
                pairs = words.neighbours()
                for own, other in ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None))):
                    rows = np.flatnonzero(pairs & known[own])
                    marks, signs = index_marks(words.numbers[other][rows])
                    cells = places[own][rows, None] * SIZE + marks
                    sums += np.bincount(cells.ravel(), signs.ravel(), minlength=len(sums))
        used = np.flatnonzero(counts)
        context = pa.FixedSizeListArray.from_arrays(pa.array(sums.reshape(-1, SIZE)[used].ravel().astype(np.int32)), SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), context.cast(pa.list_(pa.int32()))], ["place", "n", "context"])

    vectors = index_vectors(vocabulary)
    if len(vocabulary):
        parts = docs.select("text").mapInArrow(run, "place BIGINT, n BIGINT, context ARRAY<INT>")
        sums = [F.sum(F.col("context")[i]).alias(f"c{i}") for i in range(SIZE)]
        total = parts.groupBy("place").agg(F.sum("n").alias("n"), *sums).toArrow()
        context = np.column_stack([total[f"c{i}"].to_numpy() for i in range(SIZE)])
        vectors[total["place"].to_numpy()] += context / total["n"].to_numpy()[:, None]
    return unit(vectors)


def pool(texts: list[str | None], vocabulary: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A row for each text: mean and spread of its word vectors, how alike words are, and the shares of repeated words and of symbols.

    A word outside the vocabulary has its own index vector.
    """
    sums = np.zeros((len(texts), 2 * SIZE + 3))
    for words in read_words(texts):
        if not len(words.numbers):
            continue
        different, which = np.unique(words.numbers, return_inverse=True)
        places, known = find(different, vocabulary)
        table = unit(index_vectors(different))
        table[known] = vectors[places[known]]
        own = table[which]
        repeated = np.append(False, words.neighbours() & (words.numbers[1:] == words.numbers[:-1]))
        starts = np.flatnonzero(np.diff(words.texts, prepend=-1))
        parts = (own, own * own, np.column_stack((repeated, words.symbols, np.ones(len(which)))))
        sums[words.texts[starts]] += np.hstack([np.add.reduceat(p, starts, axis=0) for p in parts])
    means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    mean, square, shares = np.split(means, [SIZE, 2 * SIZE], axis=1)
    spread = np.sqrt(np.maximum(square - mean * mean, 0))
    return np.column_stack((mean, spread, (mean * mean).sum(axis=1), shares))


@dataclass(frozen=True)
class Network:
    """Two layers over standardised inputs; the temperature makes its probabilities honest."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def level(self, inputs: np.ndarray) -> np.ndarray:
        active = np.maximum((inputs - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0)
        return active @ self.out + self.out_bias

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.level(inputs) / self.temperature, -30, 30)))


def train_network(inputs: np.ndarray, labels: np.ndarray, apart: np.ndarray, units: int = 32, epochs: int = 30) -> Network:
    """Fit by Adam on the rows not set ``apart``; those choose the temperature."""
    random = np.random.default_rng(7)
    fitting = np.flatnonzero(~apart)
    if not len(fitting) or labels[fitting].min() == labels[fitting].max():
        only = 5.0 if len(fitting) and labels[fitting][0] else -5.0
        zeros = np.zeros(inputs.shape[1])
        return Network(zeros, zeros + 1, np.zeros((len(zeros), 1)), np.zeros(1), np.zeros(1), only)
    centre, scale = inputs[fitting].mean(axis=0), inputs[fitting].std(axis=0) + 1e-6
    scaled = (inputs - centre) / scale
    weights = [random.normal(0, scaled.shape[1] ** -0.5, (scaled.shape[1], units)), np.zeros(units), random.normal(0, 0.2, units), np.zeros(1)]
    mean, square, step = [w * 0 for w in weights], [w * 0 for w in weights], 0
    for _ in range(epochs):
        random.shuffle(fitting)
        for i in range(0, len(fitting), 256):
            rows = fitting[i : i + 256]
            active = np.maximum(scaled[rows] @ weights[0] + weights[1], 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30)))
            error = (chance - labels[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (active > 0)
            slopes = [scaled[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), active.T @ error, np.array([error.sum()])]
            step += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                pace = 3e-3 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] = weights[k] - pace * mean[k] / (np.sqrt(square[k]) + 1e-8)
    fitted = Network(centre, scale, *weights[:3], float(weights[3][0]))
    if not apart.any():
        return fitted
    level, truth = fitted.level(inputs[apart]), labels[apart]
    loss = lambda t: np.logaddexp(0, np.where(truth == 1, -level, level) / t).mean()
    return Network(centre, scale, *weights[:3], float(weights[3][0]), min(np.geomspace(0.5, 8, 60), key=loss))


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1; high: good) and ``predicted`` (1 from ``threshold`` on) to documents.

    ``labels`` has ``doc_id`` and ``quality``.  The classifier learns from up
    to ``rows`` labelled documents: they give the network its examples and the
    word vectors their vocabulary, whose contexts come from the text of all
    documents.  Texts are scored whole.  Columns with the new names are
    replaced, others stay.

    Null and empty texts score like each other; repeated rows are each
    scored; an empty table gives an empty result.  Without labels of both
    kinds, all scores are near the one kind there is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = F.broadcast(sample_labels(labels, "quality", rows))  # bounded by ``rows``
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    vocabulary = choose_vocabulary(labelled)
    model = spark.sparkContext.broadcast((vocabulary, learn_contexts(docs, vocabulary)))

    known = map_texts(labelled, ["label", "part"], "text", lambda t: {"inputs": list(pool(t, *model.value))}, "inputs ARRAY<DOUBLE>").toArrow()
    inputs = np.array(known["inputs"].to_pylist(), dtype=np.float64).reshape(known.num_rows, INPUTS)
    network = train_network(inputs, known["label"].to_numpy(), known["part"].to_numpy() >= 8)

    docs = docs.drop("score", "predicted")
    scored = map_texts(docs, docs.columns, "text", lambda t: {"score": network.score(pool(t, *model.value))}, "score DOUBLE")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with a fifth of the labels held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = score_quality(read_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
