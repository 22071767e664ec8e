"""URL filtering against a rule list held as a sorted array of 64-bit digests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from custlens.llm.common import ASCII_LOWER, ASCII_UPPER
from custlens.session import ship_package
from custlens.sources.tables import read_table


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


class DigestArray:
    """Rules as parallel arrays sorted by digest, read from a memory-mapped folder of files.

    A probe is a binary search over the digests; the stored text then confirms
    the hit, so two texts with one digest are never mistaken for each other.
    """

    PARTS = ("digests", "ends", "text", "hosts", "blocks")

    def __init__(self, open_part):
        self.digests, self.ends, self.text, self.hosts, self.blocks = (open_part(p) for p in self.PARTS)

    @classmethod
    def save(cls, rules: Sequence[Rule], folder: str, prefix: str) -> list[str]:
        """Write the arrays of ``rules`` into ``folder``; of equal rules the last counts."""
        unique = {(r.host, r.path): r for r in rules}.values()
        ordered = sorted(unique, key=lambda r: xxhash.xxh64_intdigest(r.host + r.path))
        texts = [(r.host + r.path).encode() for r in ordered]
        arrays = {
            "digests": np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64),
            "ends": np.cumsum([0] + [len(t) for t in texts], dtype=np.int64),
            "text": np.frombuffer(b"".join(texts) or b"\0", dtype=np.uint8),
            "hosts": np.array([len(r.host.encode()) for r in ordered], dtype=np.int32),
            "blocks": np.array([r.verdict == "block" for r in ordered], dtype=bool),
        }
        paths = []
        for part in cls.PARTS:
            paths.append(os.path.join(folder, f"{prefix}-{part}.npy"))
            np.save(paths[-1], arrays[part])
        return paths

    def find(self, hosts: list[bytes], paths: list[bytes]) -> np.ndarray:
        """The position of each (host, path) rule, or -1."""
        keys = [h + p for h, p in zip(hosts, paths, strict=True)]
        digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], dtype=np.uint64)
        found = np.full(len(keys), -1, dtype=np.int64)
        first = np.searchsorted(self.digests, digests, side="left")
        last = np.searchsorted(self.digests, digests, side="right")
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):
                stored = self.text[self.ends[at] : self.ends[at + 1]].tobytes()
                if stored == keys[i] and self.hosts[at] == len(hosts[i]):
                    found[i] = at
        return found


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to the query or fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    urls: DataFrame, key: str, url: str = "url", rules: Sequence[Rule] = SITE_RULES, default: str = "allow"
) -> DataFrame:
    """Judge each URL by the longest rule that fits it.

    Returns ``key``, ``host``, ``path``, ``rule`` (the rule's host and path;
    null if none fits) and ``verdict``.  A rule fits its host and all
    subdomains when the path starts with the rule's path.  URLs without a
    fitting rule get ``default``.  Null or malformed URLs have an empty host
    and path and so fit no rule; repeated rows are each judged; other columns
    are ignored.

    The rule list is built on the driver, sent to each executor once as files,
    and memory-mapped there, so its workers share one copy.
    """
    spark = urls.sparkSession
    ship_package(spark)
    prefix = f"rules-{uuid.uuid4().hex}"
    for path in DigestArray.save(rules, tempfile.mkdtemp(prefix="url-rules-"), prefix):
        spark.sparkContext.addFile(path)
    # Only probes that some rule could answer: hosts by label count, paths by length.
    labels = sorted({r.host.count(".") + 1 for r in rules})
    lengths = sorted({len(r.path) for r in rules})

    source = urls.select(key, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    target = StructType([*source.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(lambda part: np.load(SparkFiles.get(f"{prefix}-{part}.npy"), mmap_mode="r"))
        for batch in batches:
            owners, hosts, paths = [], [], []
            for i, (host, path) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                parts = host.rsplit(".", labels[-1]) if labels else []
                for n in labels:
                    if n > host.count(".") + 1:
                        break
                    domain = ".".join(parts[-n:]).encode()
                    for length in lengths:
                        if length > len(path):
                            break
                        owners.append(i)
                        hosts.append(domain)
                        paths.append(path[:length].encode())
            best: dict[int, tuple[int, int, int]] = {}
            found = array.find(hosts, paths)
            for j in np.flatnonzero(found >= 0):
                size = (len(hosts[j]) + len(paths[j]), len(hosts[j]), int(j))
                best[owners[j]] = max(size, best.get(owners[j], size))
            rule, verdict = [None] * batch.num_rows, [default] * batch.num_rows
            for i, (_, _, j) in best.items():
                rule[i] = (hosts[j] + paths[j]).decode()
                verdict[i] = "block" if array.blocks[found[j]] else "allow"
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                schema=to_arrow_schema(target),
            )

    return source.mapInArrow(run, target)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"), "page_id")
