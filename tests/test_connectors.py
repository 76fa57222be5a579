"""Connector options are built as the Kafka and JDBC sources expect (no endpoint is used)."""

import pytest

from rivulet.sinks.tables import jdbc_target, nested_as_json
from rivulet.sources.topic import TopicEndpoint, kafka_options


def test_kafka_options_carry_scram_credentials():
    # Made-up host and credentials for the test.
    options = kafka_options("broker-1:9091", username="etl", password="secret")
    assert options["kafka.bootstrap.servers"] == "broker-1:9091"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert "ScramLoginModule required" in options["kafka.sasl.jaas.config"]
    assert 'username="etl"' in options["kafka.sasl.jaas.config"]
    assert TopicEndpoint("t", options=options).is_kafka
    assert kafka_options("plain:9092") == {"kafka.bootstrap.servers": "plain:9092"}


def test_jdbc_target_partitions_reads():
    # Made-up connection details for the test.
    target = jdbc_target("jdbc:postgresql://db/shop", "event_logs", user="etl", password="secret",
                         partition_column="event_id", lower_bound=0, upper_bound=1_000_000,
                         num_partitions=64)
    assert target.is_jdbc and target.table == "event_logs"
    assert target.options["numPartitions"] == "64" and target.options["preferTimestampNTZ"] == "true"
    with pytest.raises(ValueError):
        jdbc_target("jdbc:postgresql://db/shop", "t", partition_column="id")


def test_nested_columns_become_json_for_relational_targets(spark):
    df = spark.createDataFrame([(1, [1, 2], (3.5, "2025-01-01T00:00:00"))],
                               "id int, pages array<bigint>, change struct<price:double,dttm:string>")
    row = nested_as_json(df).first()
    assert row.pages == "[1,2]" and row.change == '{"price":3.5,"dttm":"2025-01-01T00:00:00"}'
