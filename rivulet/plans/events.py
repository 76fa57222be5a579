"""Event log reports: hourly counts, late arrivals, and streaming windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import label
from rivulet.functions.times import iso_text, iso_time, ntz_from_micros, ntz_hour, ntz_micros
from rivulet.operators.scan import running_aggregate
from rivulet.plans.common import current, current_sql, documents, iso_sql, label_sql
from rivulet.schemas import EVENT_LOGS
from rivulet.session import new_work_folder, table_path
from rivulet.sinks.tables import path_exists
from rivulet.sources.documents import stream_documents, stream_glob
from rivulet.streaming.runner import run_until_caught_up


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (hour, event type) from documents with a valid time."""
    events = current(spark, tables_dir, "event_logs", ["timestamp", "event_type"])
    return (events.select(ntz_hour(iso_time("timestamp")).alias("hour"),
                          label("event_type").alias("event_type"))
                  .where(F.col("hour").isNotNull())
                  .groupBy("hour", "event_type").agg(F.count(F.lit(1)).alias("events"))
                  .select("hour", "event_type", "events"))


def late_events(events: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    """Documents whose time is more than the allowance behind the newest time seen before them.

    Arrival order is (event_id, _id).  The watermark is a running maximum over that
    global order, computed by an ordered scan that never puts all rows in one task.
    """
    timed = (events.select("_id", "event_id", iso_time("timestamp").alias("event_time"))
                   .where(F.col("event_time").isNotNull())
                   .withColumn("us", ntz_micros("event_time")))
    scanned = running_aggregate(timed, [], ["event_id", "_id"], F.col("us"), "max", "watermark_us")
    late = scanned.where(F.col("us") < F.col("watermark_us") - F.lit(allowance_seconds * 1_000_000))
    return late.select(
        "_id", "event_id", "event_time",
        ntz_from_micros("watermark_us").alias("watermark"),
        F.floor((F.col("watermark_us") - F.col("us")) / 1_000_000).cast("long").alias("lateness_seconds"))


def late_event_report(spark: SparkSession, tables_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    """Late-arriving event documents with their watermark and lateness."""
    return late_events(documents(spark, tables_dir, "event_logs"), allowance_seconds)


def windowed_event_counts(events: DataFrame, lateness: str = "2 hours",
                          window: str = "1 hour") -> DataFrame:
    """Streaming counts per (window, event type) with a watermark for late arrivals.

    Windows need instants; zone-less times are read as UTC, so the session zone has no say.
    """
    timed = (events.select(F.timestamp_micros(ntz_micros(iso_time("timestamp"))).alias("ts"),
                           label("event_type").alias("event_type"))
                   .where(F.col("ts").isNotNull())
                   .withWatermark("ts", lateness))
    return (timed.groupBy(F.window("ts", window).alias("w"), "event_type")
                 .agg(F.count(F.lit(1)).alias("events"))
                 .select(ntz_from_micros(F.unix_micros("w.start")).alias("window_start"),
                         ntz_from_micros(F.unix_micros("w.end")).alias("window_end"),
                         "event_type", "events"))


def stream_window_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         lateness: str = "2 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the windowed count over newly exported event files until caught up.

    The stream emits each window once, in append mode, after the watermark (the
    newest event time seen minus ``lateness``) has passed its end; rows behind the
    watermark are dropped and closed windows leave the state, so state stays
    bounded.  The file sink and the checkpoint make emission exactly once across
    restarts.

    A bounded run ends before the last windows close.  The result therefore adds,
    as provisional counts, the windows still open at the final watermark, counted
    in batch from the same export; they are replaced by the stream's own emission
    once later data moves the watermark past them.  The watermark is kept beside the output,
    since a run without new data does not report it again.
    """
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    events = stream_documents(spark, source, EVENT_LOGS, options=options)
    writer = (windowed_event_counts(events, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", output))
    query = run_until_caught_up(writer, checkpoint)
    watermark = _keep_watermark(spark, f"{output}.watermark", query)
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, events bigint"
    closed = (spark.read.parquet(output) if path_exists(spark, f"{output}/_spark_metadata")
              else spark.createDataFrame([], schema))
    exported = spark.read.schema(EVENT_LOGS).parquet(stream_glob(source))
    passed = F.lit(watermark).cast("timestamp_ntz")
    # Valid times compare as text, which lets the reader skip files of windows long closed.
    recent = exported.where(F.col("timestamp") >= iso_text(passed - F.expr("INTERVAL 1 HOUR")))
    still_open = windowed_event_counts(recent, lateness).where(F.col("window_end") > passed)
    return closed.unionByName(still_open)


def _keep_watermark(spark: SparkSession, path: str, query) -> str:
    """The greatest event-time watermark of this run and earlier ones, as zone-less ISO text."""
    reported = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark", "1970-01-01T00:00:00.000Z")
    reported = reported.removesuffix("Z")
    kept = spark.read.text(path).first().value if path_exists(spark, f"{path}/_SUCCESS") else ""
    if reported > kept:
        spark.createDataFrame([(reported,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return max(reported, kept)


def event_window_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windowed event counts computed by a stream over the exported event log."""
    work = new_work_folder(spark, "event-windows")
    return stream_window_counts(spark, table_path(tables_dir, "event_logs"), f"{work}/windows",
                                f"{work}/checkpoint")


HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', {iso_sql('timestamp')}) AS hour, {label_sql('event_type')} AS event_type,
       count(*) AS events
FROM {current_sql('event_logs')} WHERE {iso_sql('timestamp')} IS NOT NULL GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
WITH t AS (SELECT _id, event_id, {iso_sql('timestamp')} AS event_time FROM event_logs),
w AS (SELECT _id, event_id, event_time,
             max(event_time) OVER (ORDER BY event_id, _id ROWS BETWEEN UNBOUNDED PRECEDING
                                   AND 1 PRECEDING) AS watermark
      FROM t WHERE event_time IS NOT NULL)
SELECT _id, event_id, event_time, watermark,
       CAST(floor((epoch_us(watermark) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM w WHERE event_time < watermark - INTERVAL 1 HOUR
"""
