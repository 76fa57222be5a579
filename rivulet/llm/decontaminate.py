"""Benchmark passages inside documents, by Wu-Manber search over words.

Every run of ten consecutive words of a benchmark item is a pattern.  The search looks
at the last two words of the current position: a shift table says how far the next
possible match must lie, so text unrelated to the benchmark is crossed in steps of nine
words.  Where the shift is zero, the two words select a bucket of patterns, and only a
direct comparison of all words confirms an occurrence.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import filter_slices, free_name, map_slices, stored
from rivulet.session import read_export

WINDOW_WORDS = 10
#: Words an item needs for its text alone to mark a document for removal; shorter ones are everyday phrases.
TELLING_WORDS = 8
#: Benchmark words searched for in one pass; bounds what a task holds in memory.
BLOCK_WORDS = 500_000

#: Bytes of UTF-8 text: A-Z become lower case, other ASCII except 0-9 and a-z separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class PassageSearch:
    """Finds every window of the given items of ``least`` or more words in lists of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS, least: int = 1):
        by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            length = min(size, len(words))
            for i in range(len(words) - length + 1 if len(words) >= least else 0):
                by_length[length][tuple(words[i:i + length])].add(item_id)
        self.tables = [self._table(length, windows) for length, windows in sorted(by_length.items())]

    @staticmethod
    def _table(length: int, windows: dict[tuple, set]):
        block = min(2, length)
        shifts: dict[bytes, int] = {}
        buckets: dict[bytes, dict[tuple, set]] = defaultdict(dict)
        for window, ids in windows.items():
            for end in range(block, length + 1):
                key = b" ".join(window[end - block:end])
                shifts[key] = min(length - end, shifts.get(key, length))
            buckets[b" ".join(window[-block:])][window] = ids
        return length, block, shifts, dict(buckets)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged [start, end) word ranges inside occurrences, and the items they belong to."""
        ranges, items, total = [], set(), len(words)
        for length, block, shifts, buckets in self.tables:
            skip, end = length - block + 1, length
            while end <= total:
                key = words[end - 2] + b" " + words[end - 1] if block == 2 else words[end - 1]
                shift = shifts.get(key, skip)
                if shift:
                    end += shift
                    continue
                ids = buckets[key].get(tuple(words[end - length:end]))
                if ids:
                    items |= ids
                    ranges.append((end - length, end))
                end += 1
        return merge_ranges(ranges), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[int, Iterator[Broadcast]]:
    """The benchmark's distinct items in blocks of about ``block_words`` words each, and how many.

    The benchmark is measured first; a larger one takes more passes, not more memory.  Each
    block is collected when it is asked for; destroy it before asking for the next.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(total // (6 * block_words))
    of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    context = benchmark.sparkSession.sparkContext
    return blocks, (context.broadcast([tuple(r) for r in items.where(of == b).distinct().collect()])
                    for b in range(blocks))


def _search_block(docs: DataFrame, shared: Broadcast) -> DataFrame:
    def begin():
        search = PassageSearch(shared.value)

        def work(batch):
            out = {"doc_id": batch.column(0), "text_key": batch.column(2),
                   "n_words": [], "ranges": [], "items": []}
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                ranges, items = search.find(words)
                out["n_words"].append(len(words))
                out["ranges"].append([x for r in ranges for x in r])
                out["items"].append(sorted(str(i) for i in items if i is not None))
            return out
        return work

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, begin, f"doc_id {id_type}, text_key long, n_words long, "
                                   "ranges array<int>, items array<string>")


def _summarised(found: DataFrame) -> DataFrame:
    def begin():
        def work(batch):
            out = {"doc_id": batch.column(0), "n_words": batch.column(1),
                   "n_hit": [], "n_items": [], "items_sha256": [], "contaminated": []}
            for flat, items in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                hit = sum(e - s for s, e in merge_ranges(list(zip(flat[::2], flat[1::2]))))
                items = sorted(set(items))
                out["n_hit"].append(hit)
                out["n_items"].append(len(items))
                out["items_sha256"].append(hashlib.sha256(",".join(items).encode()).hexdigest())
                out["contaminated"].append(hit > 0)
            return out
        return work

    id_type = found.schema["doc_id"].dataType.simpleString()
    return map_slices(found.select("doc_id", "n_words", "ranges", "items"), begin,
                      f"doc_id {id_type}, n_words long, n_hit long, n_items long, "
                      "items_sha256 string, contaminated boolean")


def find_passages(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark window and
    ``n_items`` the items such windows come from.  Items of fewer than ten words count as
    one window.  Null and empty texts have no words, on either side; an item without an id
    marks words but is not counted.  Repeated rows each get their result.
    """
    count, blocks = benchmark_blocks(benchmark, block_words)
    if count == 1:
        return _summarised(_search_block(docs, next(blocks)))
    parts = []
    for block in blocks:
        parts.append(stored(_search_block(docs, block), "benchmark-hits"))
        block.destroy()
    hits = parts[0].where(F.size("ranges") > 0)
    for part in parts[1:]:
        hits = hits.union(part.where(F.size("ranges") > 0))
    hits = hits.groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_set("ranges")).alias("ranges"),
        F.flatten(F.collect_set("items")).alias("items")).alias("h")
    rows = parts[0].select("doc_id", "text_key", "n_words").alias("r")
    same = (F.col("r.doc_id").eqNullSafe(F.col("h.doc_id"))
            & F.col("r.text_key").eqNullSafe(F.col("h.text_key")))
    empty = F.array()
    return _summarised(rows.join(hits, same, "left").select(
        "r.doc_id", "r.n_words", F.coalesce("h.ranges", empty.cast("array<int>")).alias("ranges"),
        F.coalesce("h.items", empty.cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS,
                      telling_words: int = TELLING_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Items of fewer than ``telling_words`` words do not count: a name or a common phrase
    also stands in documents that never saw the benchmark.  With 1 all items count.
    """
    def holding(rows: DataFrame, shared: Broadcast, wanted: bool) -> DataFrame:
        def begin():
            search = PassageSearch(shared.value, least=telling_words)
            return lambda texts: [bool(search.find(words_of(text))[0]) == wanted for text in texts]
        return filter_slices(rows, "text", begin)

    count, blocks = benchmark_blocks(benchmark, block_words)
    if count == 1:
        return holding(docs, next(blocks), False)
    key, its_id, its_key = (free_name(docs, name) for name in ("key", "its_id", "its_key"))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    for block in blocks:
        found = holding(keyed.select("doc_id", "text", key), block, True)
        hits = stored(found.select(F.col("doc_id").alias(its_id), F.col(key).alias(its_key)).distinct(), "benchmark-hits")
        block.destroy()
        keyed = keyed.join(hits, keyed["doc_id"].eqNullSafe(hits[its_id]) & (keyed[key] == hits[its_key]), "left_anti")
    return keyed.select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return find_passages(read_export(spark, tables_dir, "documents"),
                         read_export(spark, tables_dir, "benchmark"))
