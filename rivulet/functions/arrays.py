"""List helpers with explicit null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_size(c) -> Column:
    """Entries of a list; 0 for a null list (whatever the session's size-of-null setting)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def distinct_present(c) -> Column:
    """The list's distinct non-null elements; an empty list for a null list."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_distinct(F.filter(F.coalesce(c, F.array()), lambda x: x.isNotNull()))
