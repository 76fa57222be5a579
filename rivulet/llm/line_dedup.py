"""Line de-duplication with levelled sorted runs of line hashes.

The index of lines seen so far is a set of runs: tables of (line key, owner), sorted by
key, where the owner is the smallest document id holding the line.  A batch of documents
is anti-joined with the runs, and the keys that are new form a run of their own.  When a
level has gathered ``fan_in`` runs they are merged into one run of the next level, so a
key is rewritten once per level and a batch never meets more than a few runs per level.
Batches arrive in order of document id, hence a key's first owner is its smallest.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import map_slices, stored
from rivulet.session import read_export

#: Shorter lines (after trimming) are never dropped.
MIN_CHARS = 10
BATCHES = 4
_BLANKS = " \t\n\v\f\r"
_LOWER = {c: c + 32 for c in range(65, 91)}


def line_key(line: str) -> bytes | None:
    """The first half of the SHA-256 of the trimmed line with A-Z in lower case; None if short."""
    line = line.strip(_BLANKS)
    if len(line) < MIN_CHARS:
        return None
    line = line.lower() if line.isascii() else line.translate(_LOWER)
    return hashlib.sha256(line.encode("utf-8")).digest()[:16]


class LineIndex:
    """Levelled runs of (key, owner); every key is in exactly one run."""

    def __init__(self, fan_in: int = 2):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def entries(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return _union(runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (key, doc_id) lines; its ids must not precede earlier batches."""
        fresh = lines.groupBy("key").agg(F.min("doc_id").alias("owner"))
        known = self.entries()
        if known is not None:
            fresh = fresh.join(known, "key", "left_anti")
        self._place(_sorted_run(fresh), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fan_in:
            merged = _sorted_run(_union(self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)


def _union(runs: list[DataFrame]) -> DataFrame:
    out = runs[0]
    for run in runs[1:]:
        out = out.union(run)
    return out


def _sorted_run(entries: DataFrame) -> DataFrame:
    return stored(entries.repartition("key").sortWithinPartitions("key"), "line-run")


def _document_lines(docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, key) pairs of each row."""
    def begin():
        def work(batch):
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {line_key(line) for line in text.split("\n")} - {None}
                ids.extend([doc_id] * len(own))
                keys.extend(own)
            return {"doc_id": ids, "key": keys}
        return work
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    return map_slices(rows, begin, "doc_id long, key binary")


def repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, keys): the lines each document loses because a smaller id holds them."""
    lines = _document_lines(docs)
    cuts = (docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000))
            .first()[0] if batches > 1 else None) or []
    batch = sum((F.col("doc_id") > F.lit(cut)).cast("int") for cut in cuts) if cuts else F.lit(0)
    lines = stored(lines.withColumn("batch", batch), "document-lines")
    index = LineIndex()
    for number in range(len(cuts) + 1):
        index.add(lines.where(F.col("batch") == number))
    return (lines.join(index.entries(), "key").where("owner < doc_id")
                 .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Per document: doc_id, text (the lines that stay), n_lines, n_dropped.

    A line of ten or more characters, compared without surrounding blanks and with A-Z in
    lower case, stays only in the smallest doc_id holding it, where all its repeats stay
    too.  A null or empty text is one empty line.  A null doc_id owns nothing and loses
    nothing.  Repeated rows share their id and are treated alike.
    """
    def begin():
        def work(batch):
            out = {"doc_id": batch.column(0), "text": [], "n_lines": [], "n_dropped": []}
            for text, keys in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = (text or "").split("\n")
                gone = set(keys or ())
                stay = [x for x in lines if line_key(x) not in gone] if gone else lines
                out["text"].append("\n".join(stay))
                out["n_lines"].append(len(lines))
                out["n_dropped"].append(len(lines) - len(stay))
            return out
        return work

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = docs.join(repeated_lines(docs, batches), "doc_id", "left").select("doc_id", "text", "keys")
    return map_slices(marked, begin, "doc_id long, text string, n_lines long, n_dropped long")


def document_lines_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses to earlier documents, and the digest of what stays."""
    kept = drop_repeated_lines(read_export(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
