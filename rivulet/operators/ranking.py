"""Top-k reports with ties at the cut included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import shared_folder


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``; rank = 1 + rows with a strictly greater ``value``.

    The cut value is the k-th greatest ``value`` (a bounded top-k, merged from
    per-partition top-k lists).  Kept rows carry at most ``k`` distinct values, so
    ranks are computed over those values alone -- a table of at most ``k`` rows,
    broadcast back -- however many rows tie at the cut.  ``df``, often counts over a large
    table, is computed once and stored in the shared checkpoint folder.
    """
    shared_folder(df.sparkSession)
    df = df.checkpoint()
    cut = df.select(value).orderBy(F.col(value).desc()).limit(k).select(F.min(value))
    kept = df.where(F.col(value) >= cut.scalar())
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    greater = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        F.col(value).alias("_value"),
        (F.lit(1) + F.coalesce(F.sum("_rows").over(greater), F.lit(0))).cast("int").alias(rank_name))
    return (kept.join(F.broadcast(ranks), F.col(value) == F.col("_value"))
                .drop("_value"))
