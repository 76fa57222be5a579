"""Phrase collocations, counted losslessly in mergeable quotient filters.

Tasks cut texts into slices and give the words of a slice local numbers.  The frequent
words of all slices are numbered once for the whole corpus, and each slice gets back the
numbers of its own words, so no task ever holds the whole vocabulary.  A phrase is then up
to three word numbers packed into one key.  A reversible permutation turns the key into a
quotient, whose values are spread evenly, and a remainder that is kept in full: the filter
is a table of remainders and counts sorted by quotient, from which every phrase can be read
back.  Each slice counts its phrases in such a filter, and filters of the same quotient
range are merged across slices in sorted order.

A phrase that occurs often enough consists of words that do, so rarer words only part
phrases from each other.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivulet.llm.common import stored
from rivulet.operators.scan import number_rows
from rivulet.session import read_export

#: Characters of text that share one local word numbering.
SLICE_CHARS = 8_000_000
#: Longer texts are cut into words part by part.
PART_CHARS = 1_000_000
#: Phrases per quotient range, on average at most.
RANGE_PHRASES = 1_000_000

_BREAKS = re.compile("[.,;:!?\n-\r]+")
_CAPITALS = re.compile("[A-Z]+")
_BLANK = re.compile("[ \t]")
_SLICES = ("slice string, lang string, n_words long, n_tokens long, tokens binary, "
           "words array<string>, counts array<long>")
_MIX = np.uint64(0x9E3779B97F4A7C15)


# -- words of a slice ---------------------------------------------------------------------

class _Slice:
    """Texts of one language as local word numbers; 0 parts pieces."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.parted, self.empty = self.numbers["\n"], self.numbers[""]
        self.tokens = []

    def add(self, text: str) -> None:
        start = 0
        while start < len(text):
            cut = _BLANK.search(text, start + PART_CHARS)
            end = cut.start() if cut else len(text)
            part = _CAPITALS.sub(lambda m: m[0].lower(), text[start:end])
            words = _BREAKS.sub(" \n ", part).replace("\t", " ").split(" ")
            found = np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words))
            self.tokens.append(found[found != self.empty])
            start = end
        self.tokens.append(np.zeros(1, np.uint32))

    def row(self, lang: str) -> dict:
        tokens = np.concatenate(self.tokens)
        counts = np.bincount(tokens, minlength=len(self.numbers))[2:]
        return {"slice": uuid.uuid4().hex, "lang": lang, "n_words": int(counts.sum()),
                "n_tokens": len(tokens), "tokens": _packed([tokens]),
                "words": list(self.numbers)[2:], "counts": counts}


def _packed(columns: list[np.ndarray]) -> bytes:
    """Arrays stored byte by byte of their values, where equal high bytes compress well."""
    planes = [c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpacked(data: bytes, rows: int, kind, columns: int = 1) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, rows * size * columns, codec="zstd", asbytes=True), np.uint8)
    return [np.ascontiguousarray(part.T).view(kind).ravel() for part in raw.reshape(columns, size, rows)]


def word_slices(docs: DataFrame) -> DataFrame:
    """Texts as slices of word numbers, with the words and their counts, per language."""
    arrow = to_arrow_schema(StructType.fromDDL(_SLICES))

    def run(batches):
        slices, chars = defaultdict(_Slice), 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                slices[lang.as_py()].add(text)
                chars += len(text)
                if chars >= SLICE_CHARS:
                    yield from _rows(slices, arrow)
                    slices, chars = defaultdict(_Slice), 0
        yield from _rows(slices, arrow)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.where("text <> ''").select(lang.alias("lang"), "text").mapInArrow(run, _SLICES)


def _rows(slices: dict[str, _Slice], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for lang, part in slices.items():
        yield pa.RecordBatch.from_pylist([part.row(lang)], schema=schema)


# -- counting quotient filters ------------------------------------------------------------

class PhraseKeys:
    """Phrases of two or three word numbers below ``2 ** bits`` as quotient and remainder.

    The remainder holds the last two words; the quotient is the first word (0 in a pair)
    shifted by a hash of the remainder, so that subtracting the hash gives it back.
    """

    def __init__(self, bits: int):
        if bits > 32:
            raise ValueError("more than 4 billion frequent words")
        self.bits = bits
        self.mask = np.uint64((1 << bits) - 1)

    def _shift(self, remainder: np.ndarray) -> np.ndarray:
        mixed = remainder * _MIX
        return ((mixed ^ (mixed >> np.uint64(29))) * _MIX) >> np.uint64(64 - self.bits)

    def split(self, first: np.ndarray, second: np.ndarray, third: np.ndarray):
        remainder = (second << np.uint64(self.bits)) | third
        return (first + self._shift(remainder)) & self.mask, remainder

    def words(self, quotient: np.ndarray, remainder: np.ndarray):
        return ((quotient - self._shift(remainder)) & self.mask,
                remainder >> np.uint64(self.bits), remainder & self.mask)

    def summed(self, quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray):
        """Entries sorted by (quotient, remainder), the counts of equal ones added up."""
        if not len(quotient):
            return quotient, remainder, counts
        if self.bits * 3 <= 64:  # both fit into one number, which sorts faster
            order = np.argsort((quotient << np.uint64(2 * self.bits)) | remainder, kind="stable")
        else:
            order = np.lexsort((remainder, quotient))
        quotient, remainder = quotient[order], remainder[order]
        new = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        return quotient[starts], remainder[starts], np.add.reduceat(counts[order], starts)

    def of_tokens(self, tokens: np.ndarray):
        """The filter of all pairs and triples of neighbouring words; 0 parts them."""
        a, b, c = tokens[:-1], tokens[1:], np.append(tokens[2:], np.uint64(0))
        pair = (a > 0) & (b > 0)
        triple = pair & (c > 0)
        quotient, remainder = self.split(
            np.concatenate([np.zeros(pair.sum(), np.uint64), a[triple]]),
            np.concatenate([a[pair], b[triple]]), np.concatenate([b[pair], c[triple]]))
        return self.summed(quotient, remainder, np.ones(len(quotient), np.uint64))


def phrase_counts(slices: DataFrame, vocabulary: DataFrame, min_count: int) -> DataFrame:
    """(w1, w2, w3, f): how often each phrase occurs, w1 being 0 in pairs; rarer ones are left out."""
    size, tokens = vocabulary.agg(F.max("id")).first()[0] or 0, slices.agg(F.sum("n_tokens")).first()[0] or 0
    keys = PhraseKeys(max(1, int(size).bit_length()))
    partitions = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = min(keys.bits, max(4 * partitions, 2 * tokens // RANGE_PHRASES).bit_length())

    def filters(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                n = batch.column(1)[row].as_py()
                local, = _unpacked(batch.column(0)[row].as_py(), n, np.uint32)
                own = batch.column(2)[row].values
                numbers = np.zeros(int(local.max()) + 1, np.uint64)
                numbers[own.field(0).to_numpy() + 2] = own.field(1).to_numpy()
                quotient, remainder, counts = keys.of_tokens(numbers[local])
                home = quotient >> np.uint64(keys.bits - range_bits)
                ranges, starts = np.unique(home, return_index=True)
                ends = np.append(starts[1:], len(home))
                yield pa.RecordBatch.from_pydict({
                    "range": ranges.astype(np.int64), "entries": ends - starts,
                    "filter": [_packed([quotient[s:e], remainder[s:e], counts[s:e]])
                               for s, e in zip(starts, ends)]}, schema=filter_schema)

    def merged(batches):
        current, parts, waiting = None, [], 0

        def merge():
            return keys.summed(*(np.concatenate(column) for column in zip(*parts)))

        def frequent():
            quotient, remainder, counts = merge()
            often = counts >= min_count
            w1, w2, w3 = keys.words(quotient[often], remainder[often])
            return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (w1, w2, w3, counts[often])],
                                              schema=count_schema)

        for batch in batches:
            for home, n, data in zip(*(column.to_pylist() for column in batch.columns)):
                if home != current:
                    if parts:
                        yield frequent()
                    current, parts, waiting = home, [], 0
                parts.append(_unpacked(data, n, np.uint64, 3))
                waiting += n
                if waiting > 2 * RANGE_PHRASES and len(parts) > 1:
                    parts, waiting = [merge()], 0
        if parts:
            yield frequent()

    filter_ddl, count_ddl = "range long, entries long, filter binary", "w1 long, w2 long, w3 long, f long"
    filter_schema, count_schema = (to_arrow_schema(StructType.fromDDL(x)) for x in (filter_ddl, count_ddl))
    own_words = (_slice_words(slices).join(vocabulary.select("lang", "word", "id"), ["lang", "word"])
                 .groupBy("slice").agg(F.collect_list(F.struct("pos", "id")).alias("own")))
    numbered = slices.select("slice", "tokens", "n_tokens").join(own_words, "slice").select("tokens", "n_tokens", "own")
    return (numbered.mapInArrow(filters, filter_ddl)
            .repartition("range").sortWithinPartitions("range").mapInArrow(merged, count_ddl))


def _slice_words(slices: DataFrame) -> DataFrame:
    return (slices.select("slice", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("pos", "entry"))
                  .select("slice", "lang", "pos", F.col("entry.words").alias("word"),
                          F.col("entry.counts").alias("count")))


# -- scores -------------------------------------------------------------------------------

def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exact for counts below 10 ** 15."""
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, min_count: int = 10, absorbed_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words per language whose words attract each other most.

    Texts are compared with A-Z in lower case; sentence marks and line breaks part
    phrases.  A phrase of ``a`` occurrences scores ``floor(1000000 a a / (l r))`` at the cut
    into a first part of ``l`` and a rest of ``r`` occurrences where that is least.  Pairs are
    left out when a frequent triple around them has ``absorbed_percent`` of their occurrences.

    Returns lang, rank, phrase, a, l, r, n (words in the language) and score.  A null ``lang`` counts
    as ``und``; null and empty texts have no words; repeated rows count each time; ties go to the
    more frequent phrase, then in byte order.  Other columns are ignored, and an empty table
    gives no rows.
    """
    slices = stored(word_slices(docs), "word-slices")
    frequent = _slice_words(slices).groupBy("lang", "word").agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(number_rows(frequent, ["lang", "word"], "id"), "frequent-words")
    phrases = stored(phrase_counts(slices, vocabulary, min_count), "phrase-counts")

    first, second = (vocabulary.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("n").alias(f"n{i}"),
                                       *(["lang"] if i == 1 else [])) for i in (1, 2))
    pairs = stored(phrases.where("w1 = 0").select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "f")
                   .join(first, "w1").join(second, "w2"), "frequent-pairs")
    triples = phrases.where("w1 > 0").withColumnRenamed("f", "a")

    around = (triples.select("a", F.explode(F.array(F.struct("w1", "w2"),
                                                    F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair"))
              .groupBy("pair.w1", "pair.w2").agg(F.max("a").alias("longest")))
    of_two = (pairs.join(around, ["w1", "w2"], "left")
              .where(F.coalesce(100 * F.col("longest") < absorbed_percent * F.col("f"), F.lit(True)))
              .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), F.col("f").alias("a"),
                      F.col("n1").alias("l"), F.col("n2").alias("r"))
              .withColumn("score", _score("a", "l", "r")))

    head = pairs.select("w1", "w2", "lang", F.col("n1").alias("l1"), F.col("f").alias("l2"), "t1", "t2")
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("r1"),
                        F.col("n2").alias("r2"), F.col("t2").alias("t3"))
    cuts = [F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("cut"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    of_three = (triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])
                .select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.least(*cuts).alias("worst"))
                .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score"))

    words = slices.groupBy("lang").agg(F.sum("n_words").alias("n"))
    best = _top(of_two.unionByName(of_three), top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _top(scored: DataFrame, top: int) -> DataFrame:
    """The best phrases per language; shares of a language are cut first, so none is ranked in one task."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    shares = scored.withColumn("share", share)
    place = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
    kept = shares.withColumn("place", place).where(F.col("place") <= top).drop("place", "share")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return kept.withColumn("rank", rank).where(F.col("rank") <= top)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of every language among the documents."""
    return collocations(read_export(spark, tables_dir, "documents"))
