"""Byte-level BPE against plain merging and whole-text encoding, on made-up texts."""

import os
import random

import numpy as np
import pytest
import regex

from custlens.llm import byte_tokens as bt


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], bt.RANK_FILE)


def odd_text(rng, n):
    parts = ["word", "b ", " ", "  ", "\n", "'s", "字", "12", "　", "\x1c", "!", "'", "é", "<|endoftext|>", "🙂"]
    return "".join(rng.choice(parts) for _ in range(n))


def merge_bytes(word, ranks):
    """Merge the neighbours of the lowest rank until none is in the vocabulary."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_ids_equal_plain_merging(spark, ranks):
    rng = random.Random(5)
    texts = [odd_text(rng, rng.randint(0, 60)) for _ in range(80)] + [None, "", "same", "same"]
    rows = spark.createDataFrame([(i % 80, t, "own column") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, tokens STRING")
    table = {t: i for i in range(50_256) for t in [bt.load_encoding(ranks).decode_single_token_bytes(i)]}
    wanted = sorted((i % 80, t or "", [x for w in regex.findall(bt.SPLIT_PATTERN, t or "") for x in merge_bytes(w.encode(), table)]) for i, t in enumerate(texts))
    out = bt.decode_tokens(bt.encode_texts(rows, "doc_id", ranks), ranks).collect()
    assert sorted((r.doc_id, r.decoded.decode(), np.frombuffer(r.tokens, "<u4").tolist()) for r in out) == wanted


def test_long_texts_encode_as_a_whole(ranks, monkeypatch):
    rng = random.Random(6)
    plain = bt.load_encoding(ranks)
    for size in (1, 3, 17):
        for _ in range(60):
            text = odd_text(rng, 200)
            assert [x for c in bt.safe_chunks(text, size) for x in plain.encode_ordinary(c)] == plain.encode_ordinary(text)
    monkeypatch.setattr(bt, "CHUNK_CHARS", 500)
    for text in ("a" + " " * 20_000 + "b" + "\n" * 12_000 + " c", " " * 15_000, "x" * 30_000, odd_text(rng, 9_000)):
        assert bt.encode(text, ranks).tolist() == plain.encode_ordinary(text)


def test_runs_of_millions_of_spaces(ranks):
    text = "a" + "\n" * 2_000_000 + "b"
    assert bt.load_encoding(ranks).decode_bytes(bt.encode(text, ranks).tolist()) == text.encode()


def test_no_texts(spark, ranks):
    assert bt.encode_texts(spark.createDataFrame([], "doc_id BIGINT, text STRING"), "doc_id", ranks).count() == 0
