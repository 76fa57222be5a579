"""Writers: replicas, staging tables, CSV snapshots and text files.

A table target is a path in a file format (Parquet by default) or a JDBC table.
Relational targets cannot hold nested values, so arrays and structs are written
there as JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.csv import WRITE_OPTIONS


@dataclass(frozen=True)
class TableTarget:
    """Where a table lives: ``path`` in ``fmt``, or a JDBC ``table`` with ``options``."""
    path: str | None = None
    fmt: str = "parquet"
    table: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.fmt == "jdbc"


def nested_as_json(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, for targets without nested types."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested)
                       else F.col(f.name) for f in df.schema.fields])


def _write(df: DataFrame, target: TableTarget, mode: str) -> None:
    if target.is_jdbc:
        (nested_as_json(df).write.format("jdbc").options(**target.options)
         .option("dbtable", target.table).mode(mode).save())
    else:
        df.write.format(target.fmt).options(**target.options).mode(mode).save(target.path)


def replace_table(df: DataFrame, target: TableTarget) -> None:
    """Replace the whole table, so reruns do not duplicate and deletes propagate.

    A table of files is first written beside the old one, to ``<path>.previous``, and then
    changes places with it: a failed run leaves the old table in place, and one replaced
    version stays for rollback until the next refresh overwrites it.
    """
    if target.is_jdbc:
        _write(df, target, "overwrite")
        return
    spark, path = df.sparkSession, target.path.rstrip("/")
    finish_replacement(spark, path)
    _write(df, replace(target, path=f"{path}.previous"), "overwrite")
    if path_exists(spark, path):
        _rename(spark, path, f"{path}.leaving")
        finish_replacement(spark, path)
    else:
        _rename(spark, f"{path}.previous", path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a switch of versions that a crash interrupted; does nothing otherwise.

    A version is only ever moved aside once its successor is complete.
    """
    if path_exists(spark, f"{path}.leaving"):
        if not path_exists(spark, path):
            _rename(spark, f"{path}.previous", path)
        _rename(spark, f"{path}.leaving", f"{path}.previous")


def append_table(df: DataFrame, target: TableTarget) -> None:
    """Append rows; running twice adds them twice."""
    _write(df, target, "append")


def read_table(spark: SparkSession, target: TableTarget, schema: T.StructType | None = None) -> DataFrame:
    """Read a table target back."""
    if target.is_jdbc:
        return (spark.read.format("jdbc").options(**target.options)
                .option("dbtable", target.table).load())
    reader = spark.read.format(target.fmt).options(**target.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target.path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """CSV part files plus a success marker in the shared dialect.

    The default mode fails when the folder exists, without writing.
    """
    df.write.options(**WRITE_OPTIONS).option("header", str(header).lower()).mode(mode).csv(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row of a single string column; fails if the folder exists."""
    df.write.mode(mode).text(path)


def append_documents(df: DataFrame, path: str, fmt: str = "json",
                     options: dict[str, str] | None = None) -> None:
    """Bulk-append documents to a collection; reruns add duplicates."""
    df.write.format(fmt).options(**(options or {})).mode("append").save(path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target)]
    fs = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(*paths):
        raise OSError(f"could not rename {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def jdbc_target(url: str, table: str, user: str | None = None, password: str | None = None,
                driver: str | None = None, partition_column: str | None = None,
                lower_bound: int | None = None, upper_bound: int | None = None,
                num_partitions: int | None = None, batch_size: int = 10_000) -> TableTarget:
    """A JDBC table as a target or source.

    Reads split into ``num_partitions`` range queries over ``partition_column``
    between the bounds (so a large table is read in parallel), writes go in batches
    of ``batch_size`` rows, and zone-less timestamps are read back as such.
    Credentials come from the caller.
    """
    options = {"url": url, "batchsize": str(batch_size), "preferTimestampNTZ": "true"}
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            options[key] = value
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                        "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return TableTarget(fmt="jdbc", table=table, options=options)
