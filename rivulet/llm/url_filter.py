"""URL allow and block lists as a sorted array of digests.

A rule is a host and the beginning of a path.  The rules' 64-bit xxhash keys lie sorted in a
file that Spark copies once to every executor, where all Python workers memory-map it: the
list takes disk space there, not memory of each worker.  A URL asks for every rule that could fit
it, each parent domain with each path length in use.  All questions of many URLs are answered by one
vectorised binary search, and a hit counts only if the stored rule is the same text.

Long lists are split by key into several files, so the driver holds one part at a time.
"""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import map_slices
from rivulet.session import new_work_folder

#: Rules per file, on average.
PART_RULES = 2_000_000
#: Seed of Spark's own ``xxhash64``, which computes the rules' keys.
_SEED = 42
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> list:
    """Columns ``host`` (after the first ``://``, A-Z in lower case) and ``path`` of a URL; empty without one."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, shape, i), F.lit("")) for i in (1, 2))
    return [F.translate(host, _CAPITALS, _SMALL).alias("host"), path.alias("path")]


class DigestArray:
    """Sorted keys with their texts and verdicts, laid out one after the other in a buffer."""

    def __init__(self, data: np.ndarray):
        n = int(data[:8].view(np.int64)[0])
        self.keys = data[8:8 * (n + 1)].view(np.int64)
        self.ends = data[8 * (n + 1):8 * (2 * n + 1)].view(np.int64)
        self.blocks = data[8 * (2 * n + 1):8 * (2 * n + 1) + n]
        self.texts = data[8 * (2 * n + 1) + n:]

    @staticmethod
    def layout(keys: list[int], texts: list[str], blocks: list[bool]) -> bytes:
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        stored = [texts[i].encode() for i in order]
        numbers = np.concatenate([[len(keys)], np.array(keys, np.int64)[order], np.cumsum([len(t) for t in stored])])
        return numbers.astype(np.int64).tobytes() + np.array(blocks, bool)[order].tobytes() + b"".join(stored)

    def text(self, place: int) -> bytes:
        return self.texts[self.ends[place - 1] if place else 0:self.ends[place]].tobytes()

    def find(self, keys: np.ndarray, texts: list[str]) -> np.ndarray:
        """The place of each text, or -1."""
        found = np.full(len(keys), -1)
        first, past = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        for i in np.flatnonzero(first < past):
            wanted = texts[i].encode()
            found[i] = next((p for p in range(first[i], past[i]) if self.text(p) == wanted), -1)
        return found


def questions(host: str, path: str, lengths: list[int]) -> list[str]:
    """All rules that would fit, the more specific first: longer text, then longer host."""
    out, start = [], 0
    while host and start >= 0:
        name = host[start:]
        out.extend((len(name) + cut, len(name), name + path[:cut]) for cut in lengths if cut <= len(path))
        dot = host.find(".", start)
        start = dot + 1 if dot >= 0 else -1
    return [text for _, _, text in sorted(out, reverse=True)]


def _ship(spark: SparkSession, data: bytes) -> str:
    """Write a file to the shared folder and have Spark copy it to the executors; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    target = f"{new_work_folder(spark, 'url-rules')}/{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(data), 1 << 23):
        out.write(data[start:start + (1 << 23)])
    out.close()
    spark.sparkContext.addFile(target)
    return name


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id") -> DataFrame:
    """Per page: its id, host, path, the longest fitting rule (or null) and the verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits its host and all
    subdomains if the path starts with the rule's.  Without one the verdict is ``default``.  A rule listed
    with both verdicts blocks; null hosts or paths count as empty, and an empty host fits nothing.  Null URLs and text
    without ``://`` have an empty host.  Other columns are ignored; repeated pages are judged alike.
    """
    spark = pages.sparkSession
    host = F.translate(F.coalesce("host", F.lit("")), _CAPITALS, _SMALL)
    path = F.coalesce("path", F.lit(""))
    listed = (rules.where("host <> ''").groupBy(F.concat(host, path).alias("rule"), F.length(path).alias("cut"))
              .agg(F.max(F.col("verdict") == "block").alias("blocks")).withColumn("key", F.xxhash64("rule")))
    lengths = sorted(r.cut for r in listed.select("cut").distinct().collect())
    parts = listed.count() // PART_RULES + 1
    names = []
    for part in range(parts):
        rows = listed.where(F.pmod("key", F.lit(parts)) == part).select("key", "rule", "blocks").toArrow().to_pydict()
        names.append(_ship(spark, DigestArray.layout(rows["key"], rows["rule"], rows["blocks"])))

    def begin():
        arrays = [DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r")) for name in names]

        def work(batch):
            texts, owners = [], []
            for row, (host, path) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                asked = questions(host, path, lengths)
                texts.extend(asked)
                owners.extend([row] * len(asked))
            keys = np.array([xxhash.xxh64_intdigest(t, _SEED) for t in texts], np.uint64).view(np.int64)
            listed = np.full(len(texts), -1)
            for array in arrays:
                places = array.find(keys, texts)
                listed[places >= 0] = array.blocks[places[places >= 0]]
            rule, verdict = [None] * batch.num_rows, [default] * batch.num_rows
            for i in np.flatnonzero(listed >= 0):
                if rule[owners[i]] is None:  # a page asks for the most specific rule first
                    rule[owners[i]], verdict[owners[i]] = texts[i], "block" if listed[i] else "allow"
            return {"id": batch.column(0), "host": batch.column(1), "path": batch.column(2), "rule": rule, "verdict": verdict}
        return work

    kind = pages.schema[id_column].dataType.simpleString()
    judged = map_slices(pages.select(F.col(id_column).alias("id"), *host_and_path()), begin,
                        f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)
