"""Finding benchmark passages in training documents with an FM-index for each shard of text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custlens.session import ship_package
from custlens.sources.tables import read_table

WINDOW = 10
SHARD_WORDS = 1 << 20
PHRASE_BLOCK_BYTES = 16 << 20
SAMPLE_EVERY = 4

# A-Z become lower-case; every other ASCII byte that is no digit or letter becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class WaveletMatrix:
    """Symbol counts in any prefix of a sequence, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift) & 1
            counts = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((shift, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before ``end``."""
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            high = (symbol >> shift) & 1 == 1
            start = np.where(high, zeros + ones[start], start - ones[start])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """A full-text index over word numbers (from 1; 0 ends a run of words)."""

    def __init__(self, symbols: np.ndarray, size: int):
        bits = max(1, int(size).bit_length())
        order = suffix_order(symbols, bits)
        self.bwt = symbols[order - 1]
        self.tree = WaveletMatrix(self.bwt, bits)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size + 1))))
        sampled = (order % SAMPLE_EVERY == 0) | (self.bwt == 0)
        self.sample_at = np.concatenate(([0], np.cumsum(sampled)))
        self.samples = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each row of ``phrases`` (padded in front with -1), by backward search."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.bwt), dtype=np.int64)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column >= 0) & (low < high))
            symbol = column[live]
            low[live] = self.before[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled one and add the steps."""
        steps = np.zeros(len(rows), dtype=np.int64)
        rows = rows.copy()
        while len(walking := np.flatnonzero(self.sample_at[rows + 1] == self.sample_at[rows])):
            at = rows[walking]
            symbol = self.bwt[at]
            rows[walking] = self.before[symbol] + self.tree.rank(symbol, at)
            steps[walking] += 1
        return self.samples[self.sample_at[rows]] + steps


def suffix_order(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Positions in the order of their suffixes, where each 0 ends a suffix and equal ones keep text order.

    Sorts by as many symbols as fit into 62 bits, then doubles the sorted
    length; each round sorts only suffixes that are still tied.
    """
    n = len(symbols)
    length = 62 // bits
    ends = np.flatnonzero(symbols == 0)
    # Distance to the run's end: symbols beyond it don't count.
    reach = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
    key = np.zeros(n, dtype=np.int64)
    for i in range(length):
        shifted = np.zeros(n, dtype=np.int64)
        shifted[: n - i] = symbols[i:]
        key = (key << bits) | np.where(reach >= i, shifted, 0)
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    ordered = key[order]
    starts = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    while True:
        # Tied suffixes that reach their run's end are equal: they keep text order.
        sizes = np.diff(np.append(np.flatnonzero(starts), n))
        tied = np.repeat(sizes > 1, sizes) & (reach[order] >= length)
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        at = order[places]
        following = rank[at + length]
        resorted = np.lexsort((at, following, rank[at]))
        at, following = at[resorted], following[resorted]
        order[places] = at
        group = rank[at]
        fresh = np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])))
        rank[at] = np.maximum.accumulate(np.where(fresh, places, 0))
        starts[places] = fresh
        length *= 2


class Phrases(NamedTuple):
    """Distinct test phrases as word numbers, and the items that hold each."""

    numbers: dict[bytes, int]
    table: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def build_phrases(items: list[tuple[object, str | None]], window: int) -> Phrases:
    """Cut items into windows of ``window`` words; a shorter item is one window, one without words none."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        coded = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for i in range(max(1, len(coded) - window + 1)) if coded else ():
            owners.setdefault(tuple(coded[i : i + window]), set()).update(() if item is None else (str(item),))
    table = np.full((len(owners), window), -1, dtype=np.int64)
    for row, phrase in zip(table, owners, strict=True):
        row[window - len(phrase) :] = phrase
    return Phrases(numbers, table, (table >= 0).sum(axis=1), [sorted(o) for o in owners.values()])


def search_shard(texts: list[str | None], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """For each text its word count, the merged spans of phrase occurrences, and the items found.

    Words that no phrase has end a run.  Runs shorter than every phrase can't
    hold one, so the index leaves them out.
    """
    number = phrases.numbers.get
    coded = [np.fromiter((number(w, 0) for w in words_of(t)), dtype=np.int64) for t in texts]
    counts = np.array([len(c) for c in coded])
    results = [(int(n), [], set()) for n in counts]
    if not len(phrases.items):
        return results
    # Text ends are unknown words too, so that no phrase runs into the next text.
    joined = np.concatenate([np.append(c, 0) for c in coded])
    ends = np.flatnonzero(joined == 0)
    runs = np.diff(ends, prepend=-1)
    kept_runs = runs > phrases.lengths.min()
    places = np.flatnonzero(np.repeat(kept_runs, runs))
    if not len(places):
        return results
    index = FMIndex(joined[places], len(phrases.numbers))
    low, high = index.search(phrases.table)
    found = np.flatnonzero(low < high)
    which = np.repeat(found, (high - low)[found])
    offsets = np.arange(len(which)) - np.repeat(np.cumsum((high - low)[found]) - (high - low)[found], (high - low)[found])
    begin = places[index.locate(low[which] + offsets)]
    first_word = np.concatenate(([0], np.cumsum(counts + 1)))
    owner = np.searchsorted(first_word, begin, side="right") - 1
    for i in np.argsort(begin, kind="stable"):
        _, spans, items = results[owner[i]]
        start = int(begin[i] - first_word[owner[i]])
        stop = start + int(phrases.lengths[which[i]])
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
        items.update(phrases.items[which[i]])
    return results


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document where it repeats passages of a benchmark.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Adds ``n_words``, ``spans`` (word ranges to remove: start, end), and
    ``items`` (sorted ids of the items found); columns with these names are
    replaced.  A passage is any ``window`` consecutive words of an item, or
    all words of a shorter item.  Null and empty texts have no words; an item
    without an id marks words but isn't listed; repeated rows are kept.

    Tasks index their documents in shards of about a million words.  The
    benchmark is searched in blocks of at most 16 MB, so what a task holds is
    bounded however large it grows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // PHRASE_BLOCK_BYTES
    docs = docs.drop("n_words", "spans", "items")
    added = "n_words BIGINT, spans ARRAY<STRUCT<start: INT, stop: INT>>, items ARRAY<STRING>"
    target = StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases = spark.sparkContext.broadcast(build_phrases([tuple(r) for r in own.select("item_id", "text").collect()], window))
        docs = docs.mapInArrow(_searcher(phrases, target), target)
    return docs


def _searcher(phrases, target: StructType):
    """A pass over documents that adds one block's findings to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(target)
        text_at = target.names.index("text")
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            earlier = None
            if batch.num_columns == len(target):
                earlier = [c.to_pylist() for c in batch.columns[-2:]]
            found, shard, size = [], [], 0
            for text in texts:
                shard.append(text)
                size += len(text or "") // 6
                if size >= SHARD_WORDS:
                    found += search_shard(shard, phrases.value)
                    shard, size = [], 0
            if shard:
                found += search_shard(shard, phrases.value)
            spans, items = [f[1] for f in found], [f[2] for f in found]
            if earlier:
                spans = [merge_spans([(s["start"], s["stop"]) for s in e] + f) for e, f in zip(earlier[0], spans, strict=True)]
                items = [f.union(e) for e, f in zip(earlier[1], items, strict=True)]
            columns = [
                pa.array([f[0] for f in found], schema.field("n_words").type),
                pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans], schema.field("spans").type),
                pa.array([sorted(i) for i in items], schema.field("items").type),
            ]
            kept = batch.columns[: len(target) - 3]
            yield pa.RecordBatch.from_arrays([*kept, *columns], schema=schema)

    return run


# What lies between words, as ``words_of`` sees them, and each word with what precedes it (or the text's end).
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
PIECE = rf"{GAP}*+[^{GAP[1:]}++|{GAP}++"


def cut_words(text: str, spans: str) -> Column:
    """The text without the given ranges of words, and without what lies between those words."""
    stops = F.col(spans)["stop"]

    def cut(pieces: Column) -> Column:
        def kept_before(span: Column, i: Column) -> Column:
            begin = F.when(i > 0, F.get(stops, i - 1)).otherwise(0)
            whole = F.array_join(F.slice(pieces, begin + 1, span["start"] - begin), "")
            return F.concat(whole, F.regexp_extract(F.get(pieces, span["start"]), f"^{GAP}*+", 0))

        last = F.element_at(stops, -1)
        rest = F.array_join(F.slice(pieces, last + 1, F.size(pieces) - last), "")
        return F.concat(F.array_join(F.transform(spans, kept_before), ""), rest)

    # A list of one, so that the text is taken apart once.
    pieces = F.array(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)))
    return F.when(F.size(spans) > 0, F.transform(pieces, cut)[0]).otherwise(F.col(text))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut benchmark passages out of the texts; columns stay as they are.

    Documents without such passages stay untouched; one of which no word is
    left goes.  ``n_chars``, if there is such a column, follows the new text.
    """
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["stop"] - s["start"])
    found = find_contamination(docs, benchmark, window).where((F.size("spans") == 0) | (hit < F.col("n_words")))
    cleaned = found.withColumn("text", cut_words("text", "spans"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("spans") > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items it repeats."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
