"""Exact order statistics per group without gathering a group in one place.

Rows are first reduced to (group, value, count) -- map-side, so a huge group
shrinks to its distinct values -- and a range-partitioned running count over
those finds the first value whose cumulative count reaches the wanted rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import running_aggregate


def exact_lower_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float,
                         out: str) -> DataFrame:
    """Per group, the value at place ceil(q*n) of its n non-null values in ascending order."""
    groups = list(groups)
    values = df.where(F.col(value).isNotNull())
    counts = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*groups).agg(F.sum("_n").alias("_total"))
    cumulative = running_aggregate(counts, groups, [value], F.col("_n"), "sum", "_cum",
                                   inclusive=True)
    cond = F.lit(True)
    for g in groups:
        cond = cond & cumulative[g].eqNullSafe(sizes[g])
    reached = (cumulative.join(sizes, cond)
               .where(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(q)))
               .select(*[cumulative[g] for g in groups], cumulative[value]))
    return reached.groupBy(*groups).agg(F.min(value).alias(out))
