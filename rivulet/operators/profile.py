"""What the columns of untyped text hold: their types, and how full and varied they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _readings(value: Column) -> dict[str, Column]:
    """A text read as each type, the narrowest first; null where it is none of that type."""
    def read(pattern: str, kind: str) -> Column:
        return F.when(value.rlike(pattern), value.try_cast(kind))

    return {"boolean": F.when(value.isin("true", "false"), value == "true"),
            "bigint": read("^[+-]?[0-9]+$", "bigint"), "double": read(_NUMBER, "double"),
            "date": read("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "date"), "string": value}


def profile_columns(text: DataFrame) -> DataFrame:
    """One row per column of a table of texts, as read from a headed file without a schema.

    ``data_type`` is the first of boolean, bigint, double, date and string that fits every value
    of the column; null and empty cells are no values.  ``least`` and ``greatest`` are its extreme
    values in the order of that type, as written.  A column without values is string.

    Equal cells are counted before they are moved, so all columns are profiled in one pass and
    no column, however uniform, lands in one task.
    """
    cells = F.array(*[F.struct(F.lit(at).alias("position"), F.nullif(F.col(f"`{name}`"), F.lit("")).alias("value"))
                      for at, name in enumerate(text.columns, 1)])
    values = (text.select(F.explode(cells).alias("cell")).select("cell.*")
              .groupBy("position", "value").agg(F.count(F.lit(1)).alias("cells")))
    readings = _readings(F.col("value"))
    extremes = [side(F.when(read.isNotNull(), F.struct(read.alias("order"), "value"))).alias(f"{name}_{kind}")
                for kind, read in readings.items() for name, side in (("least", F.min), ("greatest", F.max))]
    found = values.groupBy("position").agg(
        F.sum("cells").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("cells"))).alias("filled"),
        F.count("value").alias("distinct_values"), *extremes,
        *[F.count(read).alias(f"fitting_{kind}") for kind, read in readings.items()])

    def of_type(pick) -> Column:
        """``pick(kind)`` for the first type that fits all values."""
        return F.coalesce(*[F.when(F.col(f"fitting_{kind}") == F.col("distinct_values"), pick(kind)) for kind in readings])

    columns = text.sparkSession.createDataFrame(list(enumerate(text.columns, 1)), "position int, column_name string")
    has_values = F.col("distinct_values") > 0
    zero = F.lit(0).cast("long")
    return columns.join(found, "position", "left").select(
        "position", "column_name", F.when(has_values, of_type(F.lit)).otherwise("string").alias("data_type"),
        F.coalesce("rows", zero).alias("rows"), F.coalesce("filled", zero).alias("filled"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        *[F.when(has_values, of_type(lambda kind, name=name: F.col(f"{name}_{kind}.value"))).alias(name)
          for name in ("least", "greatest")])
