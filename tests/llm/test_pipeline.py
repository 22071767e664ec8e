"""The whole pipeline over small tables made up for the test, odd rows and clashing names included."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id BIGINT, text STRING, source STRING, items STRING, size STRING, score STRING, copy STRING, row_id STRING"


def write_tables(spark, root, docs, labels, benchmark):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id STRING, text STRING").write.parquet(f"{root}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    good = lambda n: " ".join(word() for _ in range(n)) + "."
    junk = lambda: " ".join(rng.choice(["###", "$$$ 1", "%%%"]) for _ in range(60))
    own = ["own items", "own size", "own score", "own copy", "own row"]
    question = good(14)
    docs = [(i, good(80) if i % 4 else junk(), "ab"[i % 2], *own) for i in range(160)]
    first = docs[1][1]
    docs += [(200, first, "a", *own), (201, first.replace(first.split()[40], "changed", 1), None, *own), docs[2], docs[2]]
    docs += [(300, f"{good(30)} {question} {good(30)}", "a", *own), (301, None, None, *[None] * 5), (302, "", "b", *own)]
    write_tables(spark, tmp_path, docs, [(i, int(i % 4 > 0), 0) for i in range(0, 120)] + [(5, None, None)], [("q", question), (None, None)])

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in out}
    assert not kept & {i for i in range(160) if i % 4 == 0}
    assert not kept & {200, 201}
    assert all(question not in (r.text or "") for r in out)
    # The mix asks for 150 % of all words, so most documents come at least once.
    assert len(kept & {i for i in range(160) if i % 4}) > 80 and len(out) > len(kept)
    assert all((r["items"], r.score, r.copy, r.row_id) == ("own items", "own score", "own copy", "own row") for r in out if r.doc_id < 301)
    assert {r.shard for r in out} <= set(range(16))


def test_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
