"""Joining documents by the Jaccard similarity of their word shingles, with PartEnum signatures."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm.common import ASCII_LOWER, ASCII_UPPER, map_texts, materialize, materialize_alone
from custlens.session import ship_package
from custlens.sources.tables import read_table

TO_LOWER = bytes.maketrans(ASCII_UPPER.encode(), ASCII_LOWER.encode())
BITMAP_BITS = 1 << 26
SIGNATURES_AT_ONCE = 100_000  # in a batch handed to Spark
MANY_PARTS = 16
SMALL_GROUP = 8  # so many sets that share a signature are all compared with each other
PROFILE_BITS = 1024  # at least; long sets have about as many bits as elements
ROW = "_near_duplicate_row"
SKETCH = ("sketch0", "sketch1", "sketch2", "sketch3")
MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """64-bit hashes of words, remembered; emptied when it holds a hundred thousand."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words (of all words if there are fewer)."""
    words = text.encode().translate(TO_LOWER).split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    coded = np.fromiter((hashes[w] for w in words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * MIX + coded[i : len(coded) - width + 1 + i]
    return np.unique(scramble(rolled))


class Signatures:
    """PartEnum signatures for sets of which at least ``percent`` % of the union is shared.

    Set sizes fall into bands such that similar sets lie in one band or in
    neighbouring ones; each set is signed for its band and the next.  Within
    a band, similar sets differ in at most k elements, so when the domain of
    hashes is cut into k // 2 + 1 parts, some part has one difference at most.
    That part is cut again into ``pieces``; of the subsets that leave out one
    piece, one has no difference, and its sum is a signature both sets share.

    A subset in which a set has no elements tells nothing about it, yet long
    sets have some and would all meet there.  So unless ``exact``, such subsets
    are left out where there are at least ``MANY_PARTS``.  Similar sets share
    dozens of other signatures then, not just the one that is certain; losing
    all of them is about as likely as two hashes being equal.
    """

    def __init__(self, percent: int, pieces: int, exact: bool = True):
        self.percent, self.pieces, self.exact = percent, pieces, exact
        self.starts, self.ends = [1], [100 // percent]
        while self.ends[-1] < 1 << 40:
            self.starts.append(self.ends[-1] + 1)
            self.ends.append(self.starts[-1] * 100 // percent)

    def sign(self, hashes: np.ndarray) -> np.ndarray:
        if not len(hashes):
            return hashes
        band = bisect_right(self.starts, len(hashes)) - 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scramble(hashes + MIX))))
        signed = []
        for tag in (band, band + 1):
            most = 2 * self.ends[tag] * (100 - self.percent) // (100 + self.percent)
            if not most:
                continue  # similar sets are equal
            parts = most // 2 + 1
            cells = parts * self.pieces
            edges = np.arange(1, cells, dtype=np.uint64) * np.uint64((1 << 64) // cells)
            at = np.concatenate(([0], np.searchsorted(hashes, edges), [len(hashes)]))
            pieces = (sums[at[1:]] - sums[at[:-1]]).reshape(parts, self.pieces)
            subsets = pieces.sum(axis=1, keepdims=True, dtype=np.uint64) - pieces
            label = np.arange(cells, dtype=np.uint64).reshape(parts, self.pieces) + np.uint64(tag << 40)
            made = scramble(scramble(subsets) + label * MIX)
            if parts >= MANY_PARTS and not self.exact:
                counts = np.diff(at).reshape(parts, self.pieces)
                made = made[counts.sum(axis=1, keepdims=True) > counts]
            signed.append(made.ravel())
        return np.concatenate(signed) if signed else hashes[:0]


def parity_sketch(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A bit for each remainder of the hashes; those in which two sketches differ are never more than the elements in which the sets differ."""
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_digest(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a whole set; 0 for the empty one."""
    return int.from_bytes(xxhash.xxh3_64_digest(hashes.tobytes()), "big", signed=True) if len(hashes) else 0


def described_sets(docs: DataFrame, width: int) -> DataFrame:
    """For each document (``doc_id``, ``row_id``): set size, digest and sketches."""

    def compute(texts: list[str | None]) -> dict[str, list]:
        hashes = WordHashes()
        made: dict[str, list] = {c: [] for c in ("n_shingles", "digest", *SKETCH, "profile")}
        for text in texts:
            shingles = shingle_set(text, width, hashes)
            made["n_shingles"].append(len(shingles))
            made["digest"].append(set_digest(shingles))
            for column, value in zip(SKETCH, parity_sketch(shingles, 256), strict=True):
                made[column].append(value)
            made["profile"].append(parity_sketch(shingles, max(PROFILE_BITS, 1 << len(shingles).bit_length() >> 1)))
        return made

    schema = f"n_shingles BIGINT, digest BIGINT, {', '.join(f'{s} BIGINT' for s in SKETCH)}, profile ARRAY<BIGINT>"
    return map_texts(docs, ["doc_id", "row_id"], "text", compute, schema)


def signatures_of(docs: DataFrame, width: int, percent: int, pieces: int, exact: bool) -> DataFrame:
    """The signatures of every shingle set: rows of ``digest`` and ``signature``.

    They are by far the largest output of the join, so they go straight into
    the shuffle that groups them and are never stored.
    """
    ship_package(docs.sparkSession)
    signatures = Signatures(percent, pieces, exact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def flat(digests: list[int], signed: list[np.ndarray]) -> pa.RecordBatch:
            repeated = np.repeat(np.array(digests, dtype=np.int64), [len(s) for s in signed])
            return pa.RecordBatch.from_arrays([pa.array(repeated), pa.array(np.concatenate(signed))], ["digest", "signature"])

        for batch in batches:
            seen, digests, signed, waiting = set(), [], [], 0
            for text in batch.column(0).to_pylist():
                shingles = shingle_set(text, width, hashes)
                digest = set_digest(shingles)
                if digest in seen:
                    continue  # copies share a digest; within a batch one of them speaks for all
                seen.add(digest)
                digests.append(digest)
                signed.append(signatures.sign(shingles).view(np.int64))
                waiting += len(signed[-1])
                if waiting > SIGNATURES_AT_ONCE:
                    yield flat(digests, signed)
                    digests, signed, waiting = [], [], 0
            if signed:
                yield flat(digests, signed)

    return docs.select("text").mapInArrow(run, "digest BIGINT, signature BIGINT")


def shingles_of(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The shingle sets (``digest``, ``shingles``) of the ``chosen`` documents (``row_id``, ``digest``).

    Tasks pick documents by a bitmap of fixed size, so that texts needn't be
    shuffled; the join then drops those that only share a bit.
    """
    ship_package(docs.sparkSession)
    bits = chosen.select(F.pmod("row_id", F.lit(BITMAP_BITS)).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    found = bits.agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toArrow()
    words = np.zeros(BITMAP_BITS >> 6, dtype=np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    bitmap = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            bit = batch.column(0).to_numpy() % BITMAP_BITS
            batch = batch.filter(pa.array((bitmap.value[bit >> 6] >> (bit & 63)) & 1 == 1))
            shingles = [shingle_set(t, width, hashes).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shingles, pa.list_(pa.int64()))], ["row_id", "shingles"])

    picked = docs.select("row_id", "text").mapInArrow(run, "row_id BIGINT, shingles ARRAY<BIGINT>")
    return picked.join(chosen, "row_id").dropDuplicates(["digest"]).select("digest", "shingles")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set (``digest``, ``shingle``), so many that similar sets have one of them in common.

    A set shares at least ``percent`` % of its own shingles with a similar one.
    So if all sets order their shingles alike, the first that two have in
    common comes before the last ``percent`` % of each.  Rare ones come first,
    and those that no other set has needn't be returned: sets that only have
    common phrases in common don't meet.
    """
    each = sets.select("digest", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = each.join(counts, "shingle").groupBy("digest", "size").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    spare = F.size("shared") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    return shared.where(spare > 0).select("digest", F.explode(F.slice("shared", F.lit(1), spare)["shingle"]).alias("shingle"))


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes or sketches rule out the similarity."""
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH[1:]), F.bit_count(
        F.col(f"{a}.{SKETCH[0]}").bitwiseXOR(F.col(f"{b}.{SKETCH[0]}"))))
    low = F.least(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"))
    high = F.greatest(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"))
    return (apart * (100 + percent) <= both * (100 - percent)) & (low * 100 >= high * percent)


def folded(profile: str, length: Column) -> Column:
    """A sketch at ``length``, which is its own length or half of it."""
    halves = F.zip_with(F.slice(profile, 1, length), F.slice(profile, length + 1, length), lambda p, q: p.bitwiseXOR(q))
    return F.when(F.size(profile) > length, halves).otherwise(F.col(profile))


def connected(edges: DataFrame) -> DataFrame:
    """Components of a graph with edges (``a``, ``b``): one row (``digest``, ``root``) for each node.

    Each round merges every node into its least neighbour and drops edges
    within what has merged.  Nodes are hashes, so their order is random and
    the rounds grow with the logarithm of the longest chain.
    """
    labels = materialize(edges.select(F.explode(F.array("a", "b")).alias("digest")).distinct().withColumn("root", F.col("digest")), "labels")
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("to"))
        step = materialize(least, "component_steps")
        moved = (
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        edges = materialize(moved, "component_edges")
        merged = labels.join(step.withColumnRenamed("node", "root"), "root", "left")
        labels = materialize(merged.select("digest", F.coalesce("to", "root").alias("root")), "labels")
    return labels


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, pieces: int = 3, exact: bool = True) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    Two documents link when their sets of distinct ``width``-word shingles
    share at least ``percent`` % of their union.  Returns ``doc_id``,
    ``row_id`` (a hash of id and text), ``n_shingles``, ``component_id`` (the
    lowest id that links reach, itself included) and ``component_row`` (the
    ``row_id`` of that document).  All links count, none are sampled.

    Documents with fewer words have one shingle, their whole sequence.  Null
    and empty texts have none and link with nothing.  Null ids come after all
    others in a group; repeated rows share a group; other columns are ignored.

    Equal sets are one node however many documents have them.  Similar sets
    meet in signature groups.  Each group first compares its members with one
    of them only; what that leaves in different components is then compared
    as far as sketches allow a link, in larger groups only where two sets also
    share a rare shingle, as all similar ones do.  So neither near copies nor
    unlike documents with a phrase in common are expanded into all pairs.

    ``pieces`` changes the cost, not the result.  A signature covers about
    (1 - 1 / pieces) * (100 + percent) / (100 - percent) shingles.  Below six,
    many unlike sets meet by chance, and one more piece pays off.  Without
    ``exact``, fewer long sets meet by chance (see :class:`Signatures`).
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    described = materialize(described_sets(keyed, width), "described_sets")
    sets = described.drop("profile")

    holders = signatures_of(docs, width, percent, pieces, exact)
    group = Window.partitionBy("signature")
    met = (
        holders.withColumns({"low": F.min("digest").over(group), "high": F.max("digest").over(group)})
        .where("low != high")
        .select("signature", "digest")
        .distinct()
    )
    met = materialize(met, "signature_groups")
    nodes = sets.groupBy("digest").agg(*[F.first(c).alias(c) for c in ("n_shingles", *SKETCH)])
    nodes = nodes.join(met.groupBy("digest").agg(F.count("*").alias("shared")), "digest")
    # The hub of a group is the member that shares most signatures: the least changed of its near copies.
    hub = F.max(F.struct("shared", "digest")).over(group)["digest"]
    members = met.join(nodes, "digest").withColumns({"hub": hub, "group_size": F.count("*").over(group)})
    members = materialize(members, "signature_members")

    def links(pairs: DataFrame) -> DataFrame:
        """Of candidate pairs, those that are similar indeed.

        A longer sketch rules most others out before any set is fetched.
        """
        ends = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        ends = materialize(ends.distinct(), "candidate_pairs")
        nodes = ends.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
        profiles = described.select("digest", "row_id", "n_shingles", "profile").join(nodes, "digest").dropDuplicates(["digest"])
        profiles = materialize(profiles, "profiles")
        length = F.least(F.size("x.profile"), F.size("y.profile"))
        apart = F.aggregate(
            F.zip_with(folded("x.profile", length), folded("y.profile", length), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
            F.lit(0),
            lambda n, c: n + c,
        )
        close = apart * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)
        left = materialize(
            ends.join(profiles.alias("x"), F.col("a") == F.col("x.digest"))
            .join(profiles.alias("y"), F.col("b") == F.col("y.digest"))
            .where(close)
            .select("a", "b"),
            "close_pairs",
        )
        chosen = left.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
        compared = materialize(shingles_of(keyed, profiles.select("row_id", "digest").join(chosen, "digest"), width), "shingle_sets")
        common = F.size(F.array_intersect("x.shingles", "y.shingles"))
        both = F.size("x.shingles") + F.size("y.shingles")
        return (
            left.join(compared.alias("x"), F.col("a") == F.col("x.digest"))
            .join(compared.alias("y"), F.col("b") == F.col("y.digest"))
            .where(common * (100 + percent) >= both * percent)
            .select("a", "b")
        )

    similar = may_be_similar("x", "y", percent)
    hubs = members.where("digest = hub")
    stars = hubs.alias("x").join(members.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.digest") != F.col("y.digest")) & similar)
    first = materialize(links(stars.select("x.digest", "y.digest").toDF("x", "y")), "links")
    labels = connected(first)

    def labelled(column: str, name: str) -> DataFrame:
        return labels.select(F.col("digest").alias(column), F.col("root").alias(name))

    placed = materialize(
        members.join(labelled("digest", "root"), "digest", "left")
        .join(labelled("hub", "hub_root"), "hub", "left")
        .withColumns({"root": F.coalesce("root", "digest"), "hub_root": F.coalesce("hub_root", "hub")}),
        "placed_members",
    )
    apart = placed.where("root != hub_root")
    unlinked = (F.col("x.root") != F.col("y.root")) & similar
    small = apart.where(F.col("group_size") <= SMALL_GROUP)
    rest = small.alias("x").join(placed.alias("y"), (F.col("x.signature") == F.col("y.signature")) & unlinked)
    large = apart.where(F.col("group_size") > SMALL_GROUP).select("signature").distinct()
    crowd = materialize(placed.join(large, "signature").select("digest", "root", "n_shingles", *SKETCH).distinct(), "crowded_sets")
    rows = described.select("row_id", "digest").join(crowd.select("digest"), "digest").dropDuplicates(["digest"])
    rare = rare_shingles(materialize(shingles_of(keyed, materialize(rows, "crowded_rows"), width), "crowded_shingles"), percent)
    rare = materialize(crowd.join(rare, "digest"), "rare_shingles")
    close = rare.alias("x").join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & unlinked)
    second = materialize(links(rest.select("x.digest", "y.digest").union(close.select("x.digest", "y.digest")).toDF("x", "y")), "links")
    labels = connected(first.union(second))

    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("lowest")
    by_set = sets.where("n_shingles > 0").groupBy("digest").agg(lowest).join(labels, "digest", "left")
    by_set = materialize(by_set.withColumn("root", F.coalesce("root", "digest")), "set_components")
    by_root = by_set.groupBy("root").agg(F.min("lowest").alias("top"))
    component = by_set.join(by_root, "root").select("digest", "top")
    return sets.join(component, "digest", "left").select(
        "doc_id",
        "row_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("top.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("top.row_id")).otherwise(F.col("row_id")).alias("component_row"),
    )


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    linked = link_documents(read_table(spark, root, "documents"), width=3, percent=90, pieces=2)
    return linked.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, pieces: int = 3) -> DataFrame:
    """Keep one document of each linked group, the one with the lowest id; columns stay as they are.

    Repeated rows count as one document.  Documents without words link with
    nothing and stay.  An empty table stays empty.
    """
    groups = lambda: link_documents(docs, width, percent, pieces, exact=False).where("row_id = component_row")
    kept = materialize_alone(lambda: groups().select(F.col("row_id").alias(ROW)).distinct(), "kept_documents")
    keyed = docs.withColumn(ROW, F.xxhash64("doc_id", "text"))
    return keyed.join(kept, ROW).dropDuplicates([ROW]).select(docs.columns)
