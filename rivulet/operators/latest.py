"""Latest version per business key.

Collections re-insert a key with fresh content; the newest document (greatest
``_id``) is the current one.  This is an aggregate, not a window: ``max_by`` is
combined map-side before the shuffle, so a key that holds a third of all documents
still reaches the reducer as one partial row per input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order: str | Column = "_id",
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` value is greatest.

    ``order`` may be a struct to order by several columns.  ``extra`` adds further
    aggregates over all of the key's rows (for example a version count).
    """
    keys = _names(keys)
    others = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    aggs = [F.max_by(F.struct(*others), order_col).alias("_latest")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return (df.groupBy(*keys).agg(*aggs)
              .select(*keys, "_latest.*", *(extra or {}).keys()))


def merge_latest(existing: DataFrame, updates: DataFrame, keys: str | Sequence[str],
                 order: str | Column = "_id") -> DataFrame:
    """Upsert ``updates`` into ``existing`` by key; the greater ``order`` wins.

    The result does not depend on the order or grouping in which batches are merged,
    and merging the same batch twice changes nothing.
    """
    return latest_by_key(existing.unionByName(updates, allowMissingColumns=True), keys, order)
