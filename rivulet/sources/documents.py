"""Document collections and exported tables.

A collection is read from any Spark source that yields one row per document:
a document-store connector (``format="mongodb"`` with its options), JSON lines, or
Parquet exports.  A declared schema is the default; leaving it out asks the
source to infer one (the union of keys, absent keys null, nested values nested).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_documents(spark: SparkSession, path: str | None, schema: T.StructType | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Every document of a collection, nested values included."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def stream_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """New export files of a collection as a stream (a folder or a glob of files)."""
    return (spark.readStream.format(fmt).schema(schema).options(**(options or {}))
            .load(stream_glob(path)))


def stream_glob(path: str) -> str:
    """A path a file stream can watch: folders and globs as given, a single file as a glob.

    File streams treat their path as the base folder, so a single exported file is
    watched through a glob that matches it.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    return path.rstrip("/") + "*"
