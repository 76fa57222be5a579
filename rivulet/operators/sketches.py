"""Frequent items in bounded memory (mergeable Misra-Gries summaries).

Each task folds its words into a summary of at most ``k`` counters: after adding a
batch's counts, the (k+1)-th largest counter is subtracted from all and
non-positive counters are dropped.  Summaries are merged the same way after a
shuffle by word.  Every estimate is at most the true count and at least
true count - N/(k+1), where N is the number of words, whatever the order of the
input and however it is split (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(k: int):
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            batch = pdf["item"].dropna().value_counts()
            total += int(batch.sum())
            summary = _reduce(summary.add(batch, fill_value=0).astype("int64"), k)
        # The task's word count travels with its summary, under a null item.
        yield pd.DataFrame({"item": list(summary.index.astype(str)) + [None],
                            "count": list(summary.values.astype("int64")) + [total]})
    return summarize


def frequent_items(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose frequency may reach ``support`` with counts within ``error``.

    Every item with true count >= support*N is returned, none with true count
    < (support - error)*N, and each ``estimated_count`` is within error*N below the
    true count.  The input is read once; the merged summaries (at most k counters
    per task) are checkpointed before the final cut.  Returns (item, estimated_count).
    """
    k = math.ceil(1.0 / error)  # N/(k+1) < error*N
    words = items.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    summed = (words.mapInPandas(_summaries(k), "item string, count long")
                   .groupBy("item").agg(F.sum("count").alias("count"))
                   .checkpoint())
    total = summed.where(F.col("item").isNull()).select(F.sum("count")).first()[0] or 0
    counters = summed.where(F.col("item").isNotNull())
    # Merge step: subtract the (k+1)-th largest summed counter (0 if there are <= k).
    top = counters.orderBy(F.col("count").desc()).limit(k + 1)
    kept, smallest = top.agg(F.count(F.lit(1)), F.min("count")).first()
    cut = smallest if kept > k else 0
    estimated = counters.select("item", (F.col("count") - F.lit(cut)).alias("estimated_count"))
    return estimated.where((F.col("estimated_count") >= F.lit((support - error) * total))
                           & (F.col("estimated_count") > 0))
