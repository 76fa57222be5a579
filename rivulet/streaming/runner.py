"""Running streams until caught up, and idempotent micro-batch sinks.

``run_until_caught_up`` processes everything available when it starts and then
stops (``availableNow``).  With a kept checkpoint a later run continues where the
last one stopped; without one a fresh checkpoint replays from the start.

``epoch_folder_writer`` lands each micro-batch in its own folder, overwritten if
the batch is replayed after a failure, so the landed table never holds a batch
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

EPOCH_COLUMN = "epoch"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start with ``availableNow``, wait for the end, and raise if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def epoch_folder_writer(root: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing batch ``e`` to ``root/epoch=e``, replacing a replay."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(f"{root}/{EPOCH_COLUMN}={epoch_id}")
    return write


def stream_to_view(stream: DataFrame, name: str, checkpoint: str, path: str,
                   fmt: str = "parquet") -> DataFrame:
    """Run ``stream`` until caught up and expose what it appended as view ``name``.

    The rows land in files below ``path``, exactly once, and the view reads them.
    Returns ``SELECT * FROM name``.
    """
    spark = stream.sparkSession
    run_until_caught_up(stream.writeStream.format(fmt).option("path", path), checkpoint)
    spark.read.format(fmt).load(path).createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")
