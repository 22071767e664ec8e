"""Splitting documents into shards of equal bytes at sampled splitters."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm.common import lookup, materialize, range_of
from custlens.sources.tables import read_table

RANGES_PER_SHARD = 64
DRAWS_PER_RANGE = 64
TEXT_BITS = 32  # upper half of a key: the text; lower half: the document


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its row; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_key(text: Column, *identity: Column) -> Column:
    """A sort key that puts equal texts side by side and still tells their documents apart."""
    upper = F.shiftleft(F.shiftright(F.xxhash64(text), 64 - TEXT_BITS), TEXT_BITS)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.lit(1), *identity), TEXT_BITS))


@dataclass(frozen=True)
class ShardPlan:
    """Key ranges (by their splitters), and each range's shard and first slot."""

    splitters: list[int]
    shards: list[int]
    first_slots: list[int]

    def assign(self, keyed: DataFrame) -> DataFrame:
        """Add ``shard`` and ``shard_range`` from ``shard_key``, row by row."""
        ranged = range_of(keyed, "shard_key", self.splitters, "shard_range")
        return ranged.withColumn("shard", lookup(self.shards, F.col("shard_range")).cast("int"))


def choose_splitters(keyed: DataFrame, ranges: int) -> list[int]:
    """Quantiles of a key sample in which each row counts by its size.

    The sample has about ``DRAWS_PER_RANGE`` draws for each range, whatever
    the size of the table.  A text whose copies fill several ranges gets
    splitters inside its group; any other group stays within one range.
    """
    total = keyed.agg(F.sum("size")).first()[0]
    if not total:
        return []
    expected = F.col("size") * (ranges * DRAWS_PER_RANGE / total)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(2), "shard_key"), 11) / float(1 << 53)
    sample = keyed.select("shard_key", F.floor(expected + chance).alias("draws")).where("draws > 0")
    running = sample.withColumn("upto", F.sum("draws").over(Window.orderBy("shard_key")))
    marks = running.groupBy(F.floor(F.col("upto") / DRAWS_PER_RANGE).alias("mark")).agg(F.min("shard_key").alias("key"))
    keys = sorted(r.key for r in marks.where("mark > 0").collect())
    starts = [k >> TEXT_BITS << TEXT_BITS for k in keys]
    crowded = {s for s, t in zip(starts, starts[1:], strict=False) if s == t}
    return sorted({k for k, s in zip(keys, starts, strict=True) if s in crowded} | set(starts))


def plan_shards(keyed: DataFrame, shards: int) -> ShardPlan:
    """Deal key ranges to shards so that the shards' sizes are nearly equal.

    ``keyed`` has ``size`` and ``shard_key``.  The exact size of each range is
    measured; the largest go first, each to the shard with the least so far.
    Ranges inside one group of copies stay together unless the group is larger
    than a shard: such a group is subdivided.
    """
    splitters = choose_splitters(keyed, shards * RANGES_PER_SHARD)
    measured = range_of(keyed, "shard_key", splitters, "shard_range").groupBy("shard_range")
    sizes = {r[0]: (r[1], r[2]) for r in measured.agg(F.sum("size"), F.count("*")).collect()}
    share = sum(size for size, _ in sizes.values()) / shards

    units: dict[int, list[int]] = {}
    for i in sizes:
        units.setdefault(splitters[i - 1] >> TEXT_BITS if i else -1 << 63, []).append(i)
    bundles = []
    for members in units.values():
        whole = sum(sizes[i][0] for i in members) <= share
        bundles += [members] if whole else [[i] for i in members]
    bundles.sort(key=lambda b: (-sum(sizes[i][0] for i in b), b))
    owner, first, rows = [0] * (len(splitters) + 1), [0] * (len(splitters) + 1), [0] * shards
    heap = [(0, s) for s in range(shards)]
    for bundle in bundles:
        filled, shard = heapq.heappop(heap)
        for i in bundle:
            owner[i], first[i] = shard, rows[shard]
            rows[shard] += sizes[i][1]
            filled += sizes[i][0]
        heapq.heappush(heap, (filled, shard))
    return ShardPlan(splitters, owner, first)


def shard_documents(docs: DataFrame, shards: int = 16, slots: bool = True) -> DataFrame:
    """Add ``size``, ``shard`` and, if asked for, ``slot`` to documents.

    Shards have nearly equal bytes.  Equal texts share a shard unless they
    alone are more than a shard holds.  Slots number each shard's rows from 0
    without gaps; they are counted in small key ranges, so no task sorts a
    shard.  Columns with these names are replaced.  Null texts have size 1,
    repeated rows get slots of their own, and an empty table stays empty.
    """
    keyed = docs.withColumns({"size": byte_size(F.col("text")), "shard_key": shard_key(F.col("text"), F.col("doc_id"))})
    measured = materialize(keyed.select("size", "shard_key"), "shard_keys")
    plan = plan_shards(measured, shards)
    placed = plan.assign(keyed)
    if slots:
        order = Window.partitionBy("shard_range").orderBy("shard_key")
        first = lookup(plan.first_slots, F.col("shard_range"))
        placed = placed.withColumn("slot", first + F.row_number().over(order) - 1)
    return placed.drop("shard_key", "shard_range")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with sixteen shards of equal bytes."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
