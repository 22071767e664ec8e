"""The quality classifier on small texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlens.llm import quality


def numbers_of(text):
    return [n for words in quality.read_words([text]) for n in words.numbers.tolist()]


def test_every_word_has_its_own_number():
    river, comma, stone, same = numbers_of("river, stone,")
    assert comma == same and len({river, comma, stone}) == 3
    assert numbers_of('"river"')[1] == river
    assert set(numbers_of("(well-known)")) != set(numbers_of("(half-baked)"))
    assert numbers_of(None) == numbers_of("") == numbers_of(" \n\t ") == []
    words = [f"w{i}" for i in range(50_000)]
    assert len(set(numbers_of(" ".join(words)))) == len(words)


def test_blocks_read_the_whole_text(monkeypatch):
    texts = ["one two three, four five six", None, "字" * 30, "seven eight"]
    whole = {i: numbers_of(t) for i, t in enumerate(texts) if i != 2}
    monkeypatch.setattr(quality, "BLOCK_BYTES", 10)
    blocks = list(quality.read_words(texts))
    assert len(blocks) > 5
    for i, numbers in whole.items():
        assert [n for b in blocks for n, t in zip(b.numbers.tolist(), b.texts.tolist(), strict=True) if t == i] == numbers


def test_contexts_and_pooling_equal_a_plain_loop(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "ij!", "kl"]) for _ in range(rng.randint(1, 30))) for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text STRING").repartition(3)
    vocabulary = quality.choose_vocabulary(docs, 4)
    assert len(vocabulary) == 4
    vectors = quality.learn_contexts(docs, vocabulary)

    own = lambda n: quality.index_vectors(np.array([n]))[0]
    learned = {}
    for n in vocabulary.tolist():
        near, count = np.zeros(quality.SIZE), 0
        for words in map(numbers_of, texts):
            for i, word in enumerate(words):
                if word == n:
                    count += 1
                    near += sum((own(words[j]) for j in (i - 1, i + 1) if 0 <= j < len(words)), np.zeros(quality.SIZE))
        learned[n] = own(n) + near / count
    length = lambda v: v / np.linalg.norm(v)
    assert vectors == pytest.approx(np.array([length(learned[n]) for n in vocabulary.tolist()]), abs=1e-5)

    pooled = quality.pool(texts, vocabulary, vectors)
    for text, row in zip(texts, pooled, strict=True):
        words = [length(learned.get(n, own(n))) for n in numbers_of(text)]
        expected = np.concatenate((np.mean(words, axis=0), np.std(words, axis=0))) if words else np.zeros(2 * quality.SIZE)
        assert row[: 2 * quality.SIZE] == pytest.approx(expected, abs=1e-3)


def test_words_decide_not_their_punctuation(spark):
    """Both kinds of text have the same marks and lengths; only the words in them differ."""
    rng = random.Random(6)
    kinds = (["river", "stone", "green", "walk", "north"], ["cheap", "click", "bonus", "prize", "offer"])
    text = lambda kind: " ".join(rng.choice(['"{}",', "({}-{})", "{}."]).format(*rng.choices(kinds[kind] + ["the", "and"], k=2)) for _ in range(40))
    rows = [(i, text(i % 2), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, bad INT")
    out = quality.score_quality(docs, docs.where("doc_id < 300").selectExpr("doc_id", "1 - bad AS quality")).where("doc_id >= 300")
    assert out.where(F.col("predicted") == 1 - F.col("bad")).count() >= 98
