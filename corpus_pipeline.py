"""From raw documents to sharded training text.

Each stage takes the documents that the one before it kept.  Between stages
the documents are stored, so a lost executor costs one stage at most.

Documents have ``doc_id``, ``text`` and ``source``; their other columns pass
through untouched, whatever their names (the last stage replaces ``size``,
``shard`` and ``slot``).  Null and empty texts are treated as the operators
say; repeated rows count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import materialize
from custlens.llm.decontamination import remove_passages
from custlens.llm.mixing import mix_sources
from custlens.llm.quality import score_quality
from custlens.llm.sharding import shard_documents
from custlens.llm.similarity_join import drop_near_duplicates
from custlens.sources.tables import read_table


READ = ("doc_id", "text", "source")
OTHERS = "_other_columns"


def set_apart(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all others packed into one, so that no names clash with theirs."""
    others = [c for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(0).alias(OTHERS), *others).alias(OTHERS))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Unpack what :func:`set_apart` packed."""
    return docs.select(*READ, f"{OTHERS}.*").select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(set_apart(docs), read_table(spark, root, "labels"))
    return put_back(scored.where("predicted = 1"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out what repeats the benchmark."""
    return put_back(remove_passages(set_apart(docs), read_table(spark, root, "benchmark")), docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, in rows of its own."""
    mixed = mix_sources(set_apart(docs)).where("copies > 0")
    return put_back(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each row's shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing sources to target weights", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
