"""Streams: restarts from a checkpoint neither repeat nor skip records."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from rivulet.plans import events, topic
from rivulet.schemas import EVENT_LOGS, TOPIC_RECORD
from rivulet.sinks.topic import publish
from rivulet.sources.documents import stream_documents
from rivulet.sources.topic import TopicEndpoint, read_topic
from rivulet.streaming import stream_to_view


def _publish(spark, endpoint, values):
    publish(spark.createDataFrame([(v,) for v in values], "value string"), endpoint)


def test_drain_restart_adds_only_new_records(spark, scratch):
    endpoint = TopicEndpoint("t", fmt="parquet", path=f"{scratch}/topic")
    _publish(spark, endpoint, ['{"id":1}', "", '{"id":1}'])
    out, ckpt = f"{scratch}/landed", f"{scratch}/ckpt"
    first = sorted(r.value for r in topic.drain_topic(spark, endpoint, out, ckpt).collect())
    assert first == ["", '{"id":1}', '{"id":1}']
    again = sorted(r.value for r in topic.drain_topic(spark, endpoint, out, ckpt).collect())
    assert again == first
    _publish(spark, endpoint, ['{"id":2}'])
    after = sorted(r.value for r in topic.drain_topic(spark, endpoint, out, ckpt).collect())
    assert after == first + ['{"id":2}']


def test_drain_skips_null_payloads(spark, scratch):
    # Made-up topic records for the test: a payload, a null one and an empty one.
    rows = [(None, b"a", "t", 0, 0, dt.datetime(2025, 1, 1), 0),
            (None, None, "t", 0, 1, dt.datetime(2025, 1, 1), 0),
            (None, b"", "t", 1, 0, dt.datetime(2025, 1, 1), 0)]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{scratch}/topic")
    endpoint = TopicEndpoint("t", fmt="parquet", path=f"{scratch}/topic")
    landed = topic.drain_topic(spark, endpoint, f"{scratch}/out", f"{scratch}/ckpt", view="v_null")
    assert sorted(r.value for r in landed.collect()) == ["", "a"]


def _record(value, partition, offset, minute):
    return (None, value.encode() if value is not None else None, "survey_answers", partition, offset,
            dt.datetime(2025, 1, 1, 0, minute), 0)


def test_latest_per_id_is_order_independent(spark, scratch):
    # Made-up topic records for the test: two versions of id 1, one of id 2, junk.
    records = [_record('{"id":1,"gender":"Male"}', 0, 0, 1),
               _record('{"id":1,"gender":"Female"}', 1, 0, 5),
               _record('{"id":2,"gender":"Female"}', 0, 1, 2),
               _record('{"id":', 0, 2, 3), _record(None, 0, 3, 3)]
    for name, order in (("forward", records), ("backward", list(reversed(records)))):
        root = f"{scratch}/{name}"
        for i, record in enumerate(order):   # one export file per record, arriving in this order
            spark.createDataFrame([record], TOPIC_RECORD).write.mode("append").parquet(f"{root}/topic")
        endpoint = TopicEndpoint("survey_answers", fmt="parquet", path=f"{root}/topic",
                                 options={"maxFilesPerTrigger": "1"})
        table = topic.upsert_latest_per_id(spark, endpoint, f"{root}/table", f"{root}/ckpt")
        assert sorted((r.id, r.gender, r.partition) for r in table.collect()) == [(1, "Female", 1),
                                                                                 (2, "Female", 0)]


def test_distinct_drain_over_two_runs_equals_one(spark, scratch):
    endpoint = TopicEndpoint("t", fmt="parquet", path=f"{scratch}/topic")
    _publish(spark, endpoint, ["a", "b", "a"])
    first = topic.drain_distinct(spark, endpoint, f"{scratch}/d", f"{scratch}/ckpt")
    assert sorted((r.value, r.deliveries) for r in first.collect()) == [("a", 2), ("b", 1)]
    _publish(spark, endpoint, ["a", "c"])
    second = topic.drain_distinct(spark, endpoint, f"{scratch}/d", f"{scratch}/ckpt")
    assert sorted((r.value, r.deliveries) for r in second.collect()) == [("a", 3), ("b", 1), ("c", 1)]


def test_published_topic_has_record_columns(spark, scratch):
    endpoint = TopicEndpoint("t", fmt="parquet", path=f"{scratch}/topic")
    _publish(spark, endpoint, ["a", "b"])
    records = read_topic(spark, endpoint)
    assert records.columns == [f.name for f in TOPIC_RECORD.fields]
    assert records.where(F.col("key").isNull()).count() == 2


def test_window_counts_hold_on_time_rows_when_the_watermark_moves(spark, scratch):
    # Made-up events arriving in four export files; some arrive late.
    base = dt.datetime(2025, 3, 1)
    batches = [
        [(0, 10), (1, 50), (2, 70)],            # minutes after base, per event
        [(3, 200), (4, 30)],                    # 30: late by 170 minutes (> 2 hours)
        [(5, 400), (6, 290), (7, 100)],         # 290 within allowance of 400? yes (110 < 120)
        [(8, 600), (9, 480)],                   # 480 exactly 120 behind 600: on time
    ]
    rows_seen, on_time = [], []
    newest = None
    for number, batch in enumerate(batches):
        rows = [(f"e{i}", i, (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S"), "Login ", "")
                for i, m in batch]
        spark.createDataFrame(rows, "_id string, event_id long, timestamp string, event_type string, "
                                    "details string").coalesce(1).write.parquet(f"{scratch}/export/f{number}")
        for i, m in batch:
            t = base + dt.timedelta(minutes=m)
            rows_seen.append(t)
            if newest is None or t >= newest - dt.timedelta(hours=2):
                on_time.append(t)
            newest = t if newest is None else max(newest, t)
    windows = events.stream_window_counts(spark, f"{scratch}/export/*", f"{scratch}/windows",
                                          f"{scratch}/ckpt", max_files_per_trigger=1).collect()
    got = {r.window_start: r.events for r in windows}
    assert {r.event_type for r in windows} == {"login"}
    all_counts = Counter(t.replace(minute=0) for t in rows_seen)
    on_counts = Counter(t.replace(minute=0) for t in on_time)
    for window, on in on_counts.items():
        assert on <= got[window] <= all_counts[window]
    again = events.stream_window_counts(spark, f"{scratch}/export/*", f"{scratch}/windows", f"{scratch}/ckpt")
    assert sorted(again.collect()) == sorted(windows)  # a restart without new data repeats no window


def test_stream_to_view(spark, scratch):
    rows = [("a", 1, "2025-01-01T00:00:00", "login", "x"), ("b", 2, None, "logout", "y")]
    spark.createDataFrame(rows, EVENT_LOGS).write.parquet(f"{scratch}/export/p1")
    source = f"{scratch}/export/*"
    landed = stream_to_view(stream_documents(spark, source, EVENT_LOGS), "events_landed",
                            f"{scratch}/ckpt1", path=f"{scratch}/landed")
    assert sorted(r._id for r in landed.collect()) == ["a", "b"]


def test_only_whole_objects_are_typed_and_records_keep_their_bounds(spark, scratch):
    # Deliberately corrupted payloads, made up for the test.
    payloads = [b'{"id":1,"country":"x"}', b'{"id":2} trailing', b'{"id":3}{"id":4}', b'{"id":5,"country":"\xff"}',
                b'[1]', b'{"id":6},"end":1,"v":{}', b'{"id":6},"x":1', b'{\n"id":7}', b'']
    rows = [(None, p, "t", 0, i, dt.datetime(2025, 1, 1), 0) for i, p in enumerate(payloads)]
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/topic")
    endpoint = TopicEndpoint("t", fmt="parquet", path=f"{scratch}/topic")
    typed = topic.parse_payloads(spark, endpoint, f"{scratch}/rows", f"{scratch}/bad", f"{scratch}/c1")
    assert sorted(r.id for r in typed.collect()) == [1, 7]
    assert spark.read.parquet(f"{scratch}/bad").count() == 7
    landed = topic.drain_topic(spark, endpoint, f"{scratch}/landed", f"{scratch}/c2", view="v_bounds")
    assert landed.count() == len(payloads)
    assert spark.read.text(f"{scratch}/landed").count() == len(payloads) + 1
