"""Keyed tables that accept upserts: batches are appended, readers take each key's newest row.

Appending never touches rows already written, so a failed batch loses nothing, and a batch
written twice changes nothing that readers see.  A job ends with ``compact``, which rewrites
the table with one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from rivulet.operators.latest import latest_by_key
from rivulet.sinks.tables import TableTarget, append_table, replace_table


def upsert(path: str, updates: DataFrame, key: str, order: str | Column) -> None:
    """Add ``updates`` to the keyed table at ``path``; the greatest ``order`` wins per key.

    Batches may be replayed or arrive in any order.  An empty batch creates an empty table.
    """
    append_table(latest_by_key(updates, key, order), TableTarget(path=path))


def read_keyed(spark: SparkSession, path: str, key: str, order: str | Column) -> DataFrame:
    """The newest row of every key."""
    return latest_by_key(spark.read.parquet(path), key, order)


def compact(spark: SparkSession, path: str, key: str, order: str | Column, replaced_share: float = 0.0) -> DataFrame:
    """Leave only the newest row of every key, if more than ``replaced_share`` of the rows are replaced ones.

    No upsert may run meanwhile.  Large tables with small batches take a share above 0, so
    that they are not rewritten each time.  Returns the newest row of every key; a table just
    rewritten is read as it stands, without comparing its rows again.
    """
    rows = spark.read.parquet(path)
    total, keys = rows.count(), rows.select(key).distinct().count()
    if total - keys > replaced_share * total:
        replace_table(read_keyed(spark, path, key, order), TableTarget(path=path))
        return spark.read.parquet(path)
    return read_keyed(spark, path, key, order)
