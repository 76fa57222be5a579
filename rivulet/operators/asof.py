"""As-of lookup: the latest earlier row of other tables, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import running_aggregates

_KEY, _AT, _SIDE, _ROW = "_asof_key", "_asof_at", "_asof_side", "_asof_row"


def latest_before(rows: DataFrame, key: str, at: str, histories: dict[str, DataFrame]) -> DataFrame:
    """Add, for every history, its latest row of the same key at or before the row's time.

    A history has columns ``key`` and ``at`` and further ones, whose order breaks ties: of
    rows at the same time the greatest wins.  The found row arrives as a struct of ``at`` and
    the further columns under the history's name, null where there is none.  A null key or
    time matches nothing.

    All tables are merged into one order of (key, time) and scanned once, so however many
    rows a key has they are spread over tasks and no pair of rows is ever made.
    """
    merged = rows.select(F.col(key).alias(_KEY), F.col(at).alias(_AT), F.lit(1).alias(_SIDE),
                         F.struct(*rows.columns).alias(_ROW))
    for name, history in histories.items():
        found = F.struct(at, *[c for c in history.columns if c not in (key, at)])
        merged = merged.unionByName(
            history.where(F.col(key).isNotNull() & F.col(at).isNotNull())
            .select(F.col(key).alias(_KEY), F.col(at).alias(_AT), F.lit(0).alias(_SIDE), found.alias(name)),
            allowMissingColumns=True)
    latest = {f"_latest_{name}": (F.col(name), "max") for name in histories}
    scanned = running_aggregates(merged, [_KEY], [_AT, _SIDE], latest)
    return scanned.where(F.col(_SIDE) == 1).select(
        f"{_ROW}.*", *[F.col(f"_latest_{name}").alias(name) for name in histories])
