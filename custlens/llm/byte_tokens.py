"""Byte-level BPE: texts to packed token ids and back, with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import map_texts
from custlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer cuts a text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 100_000
LONG_RUN = 10_000
TOKEN = np.dtype("<u4")

# White space as the split pattern's engine understands it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match of the split pattern reaches across the place before a word's own last space.
_SAFE_CUT = re.compile(f"(?=[{_SPACE}][^{_SPACE}])")
# A long run of white space up to there is one match, but the pattern's engine would run out of stack.
_SPACE_RUN = re.compile(f"[{_SPACE}]{{{LONG_RUN},}}(?=[{_SPACE}][^{_SPACE}]|\\Z)")


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: one line per token, its bytes in base64 and its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters that encode as they do in the whole text.

    A piece is longer only where the text offers no safe place for longer.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, path: str) -> np.ndarray:
    """The token ids of a whole text of any length."""
    words = load_encoding(path)
    if len(text) <= LONG_RUN:
        return words.encode_to_numpy(text, disallowed_special=())
    found, start = [], 0
    for run in _SPACE_RUN.finditer(text):
        found += [words.encode_to_numpy(c, disallowed_special=()) for c in safe_chunks(text[start : run.start()])]
        found.append(load_encoding(path, r"(?s:.+)").encode_to_numpy(run[0], disallowed_special=()))
        start = run.end()
    found += [words.encode_to_numpy(c, disallowed_special=()) for c in safe_chunks(text[start:])]
    return np.concatenate(found)


def send_ranks(spark: SparkSession, path: str) -> str:
    """Send the rank file to all executors; returns the name to look it up by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(texts: DataFrame, key: str, ranks: str, text: str = "text") -> DataFrame:
    """Encode each whole text: ``key`` and ``tokens``, its ids packed as little-endian unsigned 32-bit integers.

    ``numpy.frombuffer(tokens, "<u4")`` reads them.  ``ranks`` is the path of a
    tiktoken rank file.  No special tokens are made: their strings are ordinary
    text.  Null texts are encoded as empty ones, without tokens; repeated rows
    are each encoded; an empty table gives an empty table; other columns are
    ignored.
    """
    name = send_ranks(texts.sparkSession, ranks)

    def compute(batch: list[str | None]) -> dict[str, list]:
        path = SparkFiles.get(name)
        return {"tokens": [encode(t or "", path).astype(TOKEN, copy=False).tobytes() for t in batch]}

    return map_texts(texts.select(F.col(key), F.col(text).alias("text")), [key], "text", compute, "tokens BINARY")


def decode_tokens(encoded: DataFrame, ranks: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that each row's packed tokens stand for.

    Tokens may cut a character in two, so these are bytes and not text.  Null
    tokens give no bytes; all other columns pass through.
    """
    name = send_ranks(encoded.sparkSession, ranks)

    def compute(batch: list[bytes | None]) -> dict[str, list]:
        encoding = load_encoding(SparkFiles.get(name))
        return {"decoded": [encoding.decode_bytes(np.frombuffer(t or b"", TOKEN).tolist()) for t in batch]}

    return map_texts(encoded, encoded.columns, tokens, compute, "decoded BINARY")


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the bytes decoded from them.

    ``tokenizers`` is the folder of rank files (default: ``TOKENIZER_DIR`` of the environment).
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_texts(read_table(spark, root, "documents"), "doc_id", ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
