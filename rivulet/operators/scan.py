"""Ordered scans that stay distributed when one key is huge.

A running aggregate over an order (row numbers, a watermark, a session counter)
is usually written as a window partitioned by the key.  That sends every row of a
key to one task -- a bot account or one global order would then run on a single
core.  Instead the rows are range-partitioned on (key, order), so a hot key spans
many consecutive partitions; each partition computes its local running values, and
a small table of per-(partition, key) totals supplies what earlier partitions
carried in.  The carry table has one row per key per partition it touches, and for
a scan without a key at most one row per partition, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import shared_folder

_PART = "_scan_part"
_VALUE = "_scan_value"
_LOCAL = "_scan_local"
_TOTAL = "_scan_total"
_CARRY = "_scan_carry"

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def scan_partitions(df: DataFrame) -> int:
    """Range partitions for an ordered scan: the session's shuffle partition count.

    That is the setting clusters size to their data volume.  (Asking the input for
    its own partition count is not free: with adaptive execution it runs the
    input's shuffle stages just to learn the count.)
    """
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_aggregates(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column],
                       aggregates: dict[str, tuple[Column, str]], inclusive: bool = False,
                       num_partitions: int | None = None) -> DataFrame:
    """Add one column per ``aggregates`` entry ``out: (value, how)`` in a single scan.

    Each ``out`` is ``how`` (sum, max or min) of its ``value`` over the rows before
    each row, among rows with equal ``partition_by`` keys, in ``order_by`` order, which
    must be a total order (add a unique tie-breaker).  With ``inclusive`` the row
    itself is included.  An exclusive sum is 0 for a key's first row; an exclusive
    max or min is null there.
    """
    spark = df.sparkSession
    n = num_partitions or scan_partitions(df)
    keys = list(partition_by)
    order = _cols(order_by)
    names = list(aggregates)
    value_cols = {out: f"{_VALUE}_{i}" for i, out in enumerate(names)}

    # Range bounds come from sampling, so two evaluations of the same range exchange
    # may split rows differently.  The partitioned rows are therefore written once to
    # the shared checkpoint folder; local values and totals both read that copy, and
    # a lost executor re-reads it instead of re-sampling.
    shared_folder(spark)
    staged = (df.withColumns({value_cols[out]: value for out, (value, _) in aggregates.items()})
                .repartitionByRange(n, *[F.col(k) for k in keys], *order)
                .withColumn(_PART, F.spark_partition_id())
                .checkpoint(eager=True))

    frame_end = Window.currentRow if inclusive else -1
    local_window = (Window.partitionBy(_PART, *keys).orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, frame_end))
    local = staged.withColumns({f"{_LOCAL}_{out}": _AGGS[how](value_cols[out]).over(local_window)
                                for out, (_, how) in aggregates.items()})

    totals = staged.groupBy(_PART, *keys).agg(*[
        _AGGS[how](value_cols[out]).alias(f"{_TOTAL}_{out}") for out, (_, how) in aggregates.items()])
    carry_window = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0)))
    carry_window = carry_window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumns({f"{_CARRY}_{out}": _AGGS[how](f"{_TOTAL}_{out}").over(carry_window)
                                  for out, (_, how) in aggregates.items()})
    any_carry = F.lit(False)
    for out in names:
        any_carry = any_carry | F.col(f"{_CARRY}_{out}").isNotNull()
    carry = (carried.where(any_carry)
                    .select(F.col(_PART).alias("_c" + _PART),
                            *[F.col(k).alias("_c_" + k) for k in keys],
                            *[f"{_CARRY}_{out}" for out in names]))
    # Only a partition's first key can continue from an earlier partition, so after
    # the filter the carry table has at most one row per range partition.
    carry = F.broadcast(carry)

    cond = F.col(_PART) == F.col("_c" + _PART)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_c_" + k))
    joined = local.join(carry, cond, "left")

    combined = {}
    for out, (_, how) in aggregates.items():
        here, before = F.col(f"{_LOCAL}_{out}"), F.col(f"{_CARRY}_{out}")
        if how == "sum":
            combined[out] = F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))
        elif how == "max":
            combined[out] = F.greatest(here, before)
        else:
            combined[out] = F.least(here, before)
    drop = ([_PART, "_c" + _PART] + ["_c_" + k for k in keys] + list(value_cols.values())
            + [f"{prefix}_{out}" for prefix in (_LOCAL, _CARRY) for out in names])
    return joined.withColumns(combined).drop(*drop)


def running_aggregate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column],
                      value: Column, how: str, out: str, inclusive: bool = False,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``how`` (sum, max or min) of ``value`` over the rows before each row.

    See :func:`running_aggregates`, which computes several of these in one scan.
    """
    return running_aggregates(df, partition_by, order_by, {out: (value, how)}, inclusive,
                              num_partitions)


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str = "rn",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add gap-free numbers ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must be a total order.  Rows are range-partitioned and sorted within
    their partition, then written once to the checkpoint folder; there a row's
    position follows from its partition index and place (``monotonically_increasing_id``),
    so no second shuffle is needed.  Only per-partition row counts -- one row per
    partition -- are summed into offsets and broadcast back.
    """
    spark = df.sparkSession
    n = num_partitions or scan_partitions(df)
    order = _cols(order_by)
    shared_folder(spark)
    staged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = staged.withColumn("_scan_id", F.monotonically_increasing_id())
    part = F.shiftright("_scan_id", 33)
    place = F.col("_scan_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = positioned.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_TOTAL))
    offsets = counts.select(
        F.col(_PART).alias("_c" + _PART),
        F.coalesce(F.sum(_TOTAL).over(Window.partitionBy(F.lit(0)).orderBy(_PART)
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias(_CARRY))
    numbered = positioned.join(F.broadcast(offsets), part == F.col("_c" + _PART), "left")
    return numbered.withColumn(name, (F.col(_CARRY) + place + F.lit(start)).cast("long")) \
        .drop("_scan_id", "_c" + _PART, _CARRY)
