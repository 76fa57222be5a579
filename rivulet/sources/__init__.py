"""Readers: document collections, CSV files and message topics."""

from rivulet.sources.csv import READ_OPTIONS, WRITE_OPTIONS, read_csv
from rivulet.sources.documents import read_documents, stream_documents, stream_glob
from rivulet.sources.topic import TopicEndpoint, kafka_options, read_topic, subscribe

__all__ = ["READ_OPTIONS", "WRITE_OPTIONS", "read_csv", "read_documents", "stream_documents",
           "stream_glob", "TopicEndpoint", "kafka_options", "read_topic", "subscribe"]
