"""Document fingerprints: Merkle trees over sections and paragraphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm.common import lookup, range_of
from custlens.sources.tables import read_table

PARAGRAPHS_PER_SECTION = 16
# A paragraph's leaves: its sentences, and parts of at most 40 characters of long ones.
LEAF = r"[^.!?]{1,40}[.!?]*|[.!?]+"
RANGE_BYTES = 32 << 20


def tree_leaves(text: Column) -> Column:
    """Leaf hashes by paragraph (one for each line); together the leaves hold every character."""
    leaves = lambda p: F.transform(F.regexp_extract_all(p, F.lit(LEAF), F.lit(0)), lambda x: F.xxhash64(x))
    return F.transform(F.split(text, "\n"), leaves)


def tree_sections(leaves: Column) -> Column:
    """Section hashes, each over the hashes of sixteen paragraphs in a row."""
    paragraphs = F.transform(leaves, lambda p: F.xxhash64(F.size(p), p))
    count = F.ceil(F.size(leaves) / PARAGRAPHS_PER_SECTION).cast("int")
    return F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.xxhash64(F.slice(paragraphs, i * PARAGRAPHS_PER_SECTION + 1, PARAGRAPHS_PER_SECTION)),
    )


def tree_root(sections: Column) -> Column:
    """The root as hex text: equal for equal texts only."""
    return F.sha2(F.array_join(F.transform(sections, lambda s: F.hex(s)), ","), 256)


def changed_sections(left: Column, right: Column) -> Column:
    """Numbers (from 0) of the sections in which two trees differ."""
    pairs = F.arrays_zip(left.alias("a"), right.alias("b"))
    marked = F.transform(pairs, lambda p, i: F.when(~p["a"].eqNullSafe(p["b"]), i))
    return F.array_compact(marked)


def likeness(left: Column, right: Column) -> Column:
    """Share of leaves that two trees have in common, from 0 to 1 (two empty trees: 1).

    ``left`` and ``right`` are arrays of distinct leaf hashes.
    """
    both = F.size(left) + F.size(right)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / both)


def add_fingerprint(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add ``<prefix>fingerprint``, ``<prefix>sections`` and ``<prefix>leaves`` (distinct) of a never-null text."""
    tree, sections = f"{prefix}tree", f"{prefix}sections"
    return (
        df.withColumn(tree, tree_leaves(F.col(text)))
        .withColumn(sections, tree_sections(F.col(tree)))
        .withColumn(f"{prefix}leaves", F.array_distinct(F.flatten(tree)))
        .withColumn(f"{prefix}fingerprint", tree_root(F.col(sections)))
        .drop(tree)
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the document with the next lower id (after the last: of the first).

    ``docs`` has ``doc_id`` and ``text``.  The ids are cut into ranges of
    about 32 MB of text, each ordered by itself.  Only the first document of a
    range is copied, to the range before it.  Null ids come last; rows with
    equal ids are ordered by their texts' hashes.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(min(4096, max(64, size // RANGE_BYTES)))
    quantiles = F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 20 * ranges)
    bounds = sorted(set(docs.agg(quantiles).first()[0] or []))
    keyed = range_of(keyed, "doc_id", bounds, "id_range")

    first = F.max(F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "text_hash")).alias("first")
    firsts = {r.id_range: r.first for r in keyed.groupBy("id_range").agg(first).collect()}
    if not firsts:
        return docs.withColumn("next_text", F.lit(None).cast("string"))
    used = sorted(firsts)
    before = {r: used[(i + 1) % len(used)] for i, r in enumerate(used)}
    every = range(len(bounds) + 1)
    top_id = lookup([firsts[r].id if r in firsts else 0 for r in every], F.col("id_range"))
    top_hash = lookup([firsts[r].text_hash if r in firsts else 0 for r in every], F.col("id_range"))
    copy_to = lookup([before.get(r, 0) for r in every], F.col("id_range"))
    is_first = (F.coalesce("doc_id", F.lit(-(1 << 63))) == top_id) & (F.col("text_hash") == top_hash)
    own = F.struct(F.col("id_range").alias("place"), F.lit(False).alias("copied"))
    copied = F.struct(copy_to.alias("place"), F.lit(True).alias("copied"))
    placed = keyed.select(
        "doc_id", "text", "text_hash", F.inline(F.when(is_first, F.array(own, copied)).otherwise(F.array(own)))
    )
    order = Window.partitionBy("place").orderBy("copied", F.col("doc_id").desc_nulls_last(), F.col("text_hash").desc())
    return (
        placed.withColumn("next_text", F.lead("text").over(order)).where("NOT copied").select("doc_id", "text", "next_text")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited form of it, and its neighbour.

    The edited text has the last half of the characters replaced by the
    beginning of the next document.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness of the fingerprints, 0 to 1)
    and ``changed_sections`` (where the edit lies).

    Null texts count as empty ones; an empty table gives an empty result;
    repeated rows are kept; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    kept = F.substring("text", F.lit(1), n - half)
    pairs = with_next_text(texts).withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), half)))
    trees = add_fingerprint(add_fingerprint(add_fingerprint(pairs, "text"), "edited", "edited_"), "next_text", "next_")
    return trees.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"),
        changed_sections(F.col("sections"), F.col("edited_sections")).alias("changed_sections"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_edits(read_table(spark, root, "documents"))
