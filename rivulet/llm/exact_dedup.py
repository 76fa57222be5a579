"""Exact duplicates by a tree merge of sorted digest runs.

Every partition first reduces its texts to a run of digests with one entry each.
The runs then meet in rounds: a run's slot number is read as digits to the base
``fan_in``, and in round r every run hands each entry to the slot whose r-th digit is
that of the entry's digest.  A slot so merges at most ``fan_in`` runs per round, and
each merge keeps one entry per digest: the preferred row and the number of copies.
After the last round a digest lies in exactly one slot.  However many copies a text
has, no merge sees more than ``fan_in`` entries of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import free_name, stored
from rivulet.session import read_export


def _digit(number: Column, round_no: int, fan_in: int) -> Column:
    return F.floor(number / F.lit(fan_in ** round_no)).cast("long") % fan_in


def merge_runs(entries: DataFrame, fan_in: int = 8) -> DataFrame:
    """Merge (digest, bytes, best, copies) entries into one entry per distinct text.

    ``best`` is any orderable value; the greatest wins.  Entries are the same text when
    SHA-256 digest and length in bytes both agree, which every merge verifies anew.
    """
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = 1
    while fan_in ** rounds < partitions:
        rounds += 1
    slots = fan_in ** rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(slots))

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("slot", "digest", "bytes").agg(F.max("best").alias("best"),
                                                           F.sum("copies").alias("copies"))

    runs = entries.withColumn("slot", F.spark_partition_id().cast("long") % slots)
    for r in range(rounds):
        step = (_digit(home, r, fan_in) - _digit(F.col("slot"), r, fan_in)) * fan_in ** r
        runs = merged(runs.withColumn("slot", F.col("slot") + step))
    return runs.drop("slot")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     fan_in: int = 8) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical byte for byte; a null text counts as empty.  Of equal
    texts the row with the largest id stays (null ids come last); where that id repeats,
    exactly one of its rows stays.  Other columns are ignored.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(docs.select(F.col(id_column).alias("doc_id"),
                              F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                              F.octet_length(text).cast("long").alias("bytes"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    entries = rows.select(F.unhex("text_sha256").alias("digest"), "bytes",
                          F.struct("doc_id", "row").alias("best"), F.lit(1).cast("long").alias("copies"))
    groups = merge_runs(entries, fan_in).select(
        F.lower(F.hex("digest")).alias("text_sha256"), "bytes",
        F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"),
        F.col("copies").alias("group_size"))
    return rows.join(groups, ["text_sha256", "bytes"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; a repeated row stays once."""
    sha, keep_id, keep_sha = (free_name(docs, name) for name in ("sha", "keep_id", "keep_sha"))
    keep = (exact_duplicates(docs).where("kept")
            .select(F.col("doc_id").alias(keep_id), F.col("text_sha256").alias(keep_sha)))
    marked = docs.withColumn(sha, F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    same = marked["doc_id"].eqNullSafe(keep[keep_id]) & (marked[sha] == keep[keep_sha])
    return marked.join(keep, same, "left_semi").dropDuplicates(["doc_id", sha]).select(*docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return exact_duplicates(read_export(spark, tables_dir, "documents"))
