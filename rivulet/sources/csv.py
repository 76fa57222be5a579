"""Comma-separated files.

One dialect is used for reading and writing so that text survives a round trip:
quotes are doubled (RFC 4180), outer spaces are kept, fields may span lines and hold
carriage returns, an unquoted empty field is null and a quoted empty field ``""`` is the
empty string.  A field spanning lines keeps a file in one reading task, so the writer
bounds the rows of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer options of the shared dialect.
WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "maxRecordsPerFile": "1000000",
}

# Reader options of the shared dialect.  The null marker is a character that never
# occurs in text, so only an unquoted empty field reads as null.
READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = False, sep: str = ",", infer: bool = False,
             na_values: list[str] | None = None, line_sep: str | None = "\n") -> DataFrame:
    """Read CSV bound by position to ``schema``; cells that do not parse become null.

    With ``header`` the first line of each file is skipped.  Without a schema, column
    types are inferred when ``infer`` is set, else everything is text.  Text cells
    equal to one of ``na_values`` (for example ``NA`` or ``N/A``) become null.

    Records end in ``line_sep``; any other line break inside a field is text.  Pass None
    for files from elsewhere that may end lines with a carriage return as well.
    """
    reader = spark.read.options(**{**READ_OPTIONS, "sep": sep}).option("header", str(header).lower())
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if schema is not None:
        # Bind by position: ignore header names, never drop a row for a bad cell.
        reader = reader.schema(schema).option("enforceSchema", "true")
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if not na_values:
        return df
    return df.select(*[
        F.when(F.col(f"`{f.name}`").isin(*na_values), F.lit(None)).otherwise(F.col(f"`{f.name}`"))
         .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])
