"""Message topics.

An endpoint is a Spark source format plus options.  For Kafka, hosts, topic and
credentials (for example SASL_SSL with SCRAM-SHA-512) come from the caller as
``kafka.*`` options.  Any other format is read as files that carry Kafka's record
columns (key, value, topic, partition, offset, timestamp, timestampType) -- a
topic landed to storage, or a stand-in where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import TOPIC_RECORD
from rivulet.sources.documents import stream_glob


@dataclass(frozen=True)
class TopicEndpoint:
    topic: str
    fmt: str = "kafka"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.fmt == "kafka"


def kafka_options(bootstrap_servers: str, username: str | None = None, password: str | None = None,
                  mechanism: str = "SCRAM-SHA-512", protocol: str = "SASL_SSL") -> dict[str, str]:
    """Client options for an authenticated Kafka cluster; credentials come from the caller."""
    options = {"kafka.bootstrap.servers": bootstrap_servers}
    if username is not None:
        module = ("org.apache.kafka.common.security.scram.ScramLoginModule"
                  if mechanism.startswith("SCRAM") else
                  "org.apache.kafka.common.security.plain.PlainLoginModule")
        options.update({
            "kafka.security.protocol": protocol,
            "kafka.sasl.mechanism": mechanism,
            "kafka.sasl.jaas.config": f'{module} required username="{username}" password="{password}";',
        })
    return options


def read_topic(spark: SparkSession, endpoint: TopicEndpoint) -> DataFrame:
    """All records of the topic as a batch, from the earliest offset."""
    if endpoint.is_kafka:
        return (spark.read.format("kafka").options(**endpoint.options)
                .option("subscribe", endpoint.topic)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return spark.read.format(endpoint.fmt).schema(TOPIC_RECORD).options(**endpoint.options).load(endpoint.path)


def subscribe(spark: SparkSession, endpoint: TopicEndpoint, starting: str = "earliest") -> DataFrame:
    """The topic as a stream, starting at ``starting`` when there is no checkpoint."""
    if endpoint.is_kafka:
        return (spark.readStream.format("kafka").options(**endpoint.options)
                .option("subscribe", endpoint.topic).option("startingOffsets", starting).load())
    return (spark.readStream.format(endpoint.fmt).schema(TOPIC_RECORD).options(**endpoint.options)
            .load(stream_glob(endpoint.path)))
