"""Mixing document sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm.common import materialize
from custlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
UNIFORM_BITS = 52
FRACTION_BITS = 37  # of a sampling key's logarithm
TIE_BITS = 15  # below them: a hash of the row
CELL_BITS = 8  # keys are summed in cells of 2^-8 of a logarithm's unit before any sorting


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, words: Column) -> Column:
    """A quality weight from 0 to 1: highest when words are about six characters long, as in prose."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.coalesce(1 / (1 + F.abs(mean - 6) / 6), F.lit(1.0))


def sampling_key(identity: Sequence[Column], weight: Column, seed: int) -> Column:
    """The logarithm of an exponential key divided by ``weight``, as a positive integer.

    With u uniform in (0, 1) and fixed by the row, taking rows by growing
    -ln(u) / weight samples them without replacement in proportion to weight.
    On a logarithmic scale, a weight only shifts the keys: they stay as far
    apart for the smallest weight, and no cell gets more than 0.15 % of a
    source's rows on average, whatever their weights.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 64 - UNIFORM_BITS)
    uniform = (bits + 0.5) / float(1 << UNIFORM_BITS)
    level = F.log(-F.log(uniform)) - F.log(weight) + 1024  # between 0 and 2048 for every positive weight
    tie = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("tie"), *identity), 64 - TIE_BITS)
    return F.shiftleft(F.floor(level * float(1 << FRACTION_BITS)).cast("long"), TIE_BITS).bitwiseOR(tie)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Add ``target`` to a table with one row for each source (``source``, ``source_size``).

    Sources in code-point order, null last, take the repeating ``weights`` and
    divide ``share`` times all words.  No target passes ``limit`` times its
    source; what is cut is shared among the others by weight.  The windows
    below see one short row for each source, never documents.
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit / weight as the common level rises.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "n")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    filled = (
        ranked.withColumn("weight", weight)
        .withColumn("cap", limit * F.col("source_size"))
        .withColumn("all", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("all") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("left", F.col("all") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0)))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    )
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("left") * F.col("weight") / F.col("open"))
    return filled.select("source", "source_size", F.least(target, F.col("cap")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """Decide how often a training mix takes each document.

    Returns the columns of ``docs`` (``doc_id``, ``text``, ``source`` and any
    others) with ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (= copies x size); columns that have these names already are
    replaced.  A source is first taken whole as often as its target allows;
    the rest goes to documents in the order of their sampling keys until their
    running size reaches the target, which favours a high ``quality`` (a
    positive weight; by default from mean word length).  Reruns agree.

    Null sources form a source of their own, null texts have size 0, and
    repeated rows are taken together.  An empty table gives an empty result.

    No source is sorted whole: sizes are summed in cells of the key range, and
    only the one cell of each source in which its target falls is ordered.
    """
    # Plain, never-null join key for sources.
    group = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    size = word_count(F.col("text"))
    weight = prose_weight(F.col("text"), size) if quality is None else quality
    key = sampling_key([F.col("doc_id"), F.xxhash64("text")], weight, seed)
    names = {"size": size, "mix_group": group, "mix_key": key}
    keyed = docs.drop("source_size", "target", "copies", "taken").withColumns(names)

    slim = materialize(keyed.select("source", "mix_group", "size", "mix_key"), "mix_keys")
    cell = F.shiftright("mix_key", FRACTION_BITS + TIE_BITS - CELL_BITS).alias("cell")
    cells = slim.groupBy("mix_group", "source", cell).agg(F.sum("size").alias("cell_size"))
    sources = cells.groupBy("mix_group", "source").agg(F.sum("cell_size").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, limit)
    budget = (
        targets.withColumn("mix_group", group)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .drop("source")
    )
    in_source = Window.partitionBy("mix_group").orderBy("cell")
    border = (
        cells.withColumn("before", F.sum("cell_size").over(in_source) - F.col("cell_size"))
        .join(budget.select("mix_group", "rest"), "mix_group")
        .where("before <= rest AND rest < before + cell_size")
        .select("mix_group", "cell", "before", "rest")
    )
    in_cell = Window.partitionBy("mix_group", "cell").orderBy("mix_key")
    cut = (
        slim.select("mix_group", cell, "size", "mix_key")
        .join(border, ["mix_group", "cell"])
        .withColumn("middle", F.col("before") + F.sum("size").over(in_cell) - F.col("size") / 2)
        .groupBy("mix_group")
        .agg(
            F.max(F.when(F.col("middle") <= F.col("rest"), F.col("mix_key"))).alias("last_key"),
            F.min("mix_key").alias("first_key"),
        )
        .select("mix_group", F.coalesce("last_key", F.col("first_key") - 1).alias("cut"))
    )
    # One row for each source; stored, so that Spark broadcasts it only if it is small.
    plan = materialize(budget.join(cut, "mix_group", "left").drop("rest"), "mix_plan")
    copies = F.col("epochs") + F.when(F.col("mix_key") <= F.col("cut"), 1).otherwise(0)
    return (
        keyed.join(plan, "mix_group")
        .withColumn("copies", copies.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("mix_group", "mix_key", "epochs", "cut")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
