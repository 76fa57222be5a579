"""Publishing rows to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sources.topic import TopicEndpoint


def publish(df: DataFrame, endpoint: TopicEndpoint, partitions: int = 6) -> None:
    """Publish the ``value`` column, one message per row, with no message key.

    Kafka assigns partitions and offsets itself.  A file-backed topic gets the same
    record columns: a partition from a hash of the value, an offset unique within the
    topic, and the append time.  Delivery is at least once: a retried task may
    publish its rows again.
    """
    values = df.select(F.col("value").cast("binary").alias("value"))
    if endpoint.is_kafka:
        (values.write.format("kafka").options(**endpoint.options)
         .option("topic", endpoint.topic).save())
        return
    records = values.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(endpoint.topic).alias("topic"),
        F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.format(endpoint.fmt).options(**endpoint.options).mode("append").save(endpoint.path)
