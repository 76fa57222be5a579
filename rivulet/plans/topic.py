"""The survey message topic: publish staged rows, land them again, and stream from them.

Streams read the topic from the earliest offset, process what is available and
stop (``availableNow``); their checkpoints make a restart neither repeat nor skip
records.  Micro-batch outputs land in per-batch folders so a replayed batch
replaces itself instead of adding rows twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.payloads import decode_value, encode_survey_row, parse_object, survey_fields
from rivulet.functions.scoring import FLAGSHIP_COHORT, RISK_SCORECARD, cohort_filter
from rivulet.operators.latest import latest_by_key
from rivulet.plans.survey import RISK_SCORE_SQL, export_snapshot, read_snapshot
from rivulet.schemas import STAGED_COLUMNS, STAGED_SURVEY, TOPIC_KEYS
from rivulet.session import new_work_folder, read_export, table_path
from rivulet.sinks.keyed import compact, read_keyed, upsert
from rivulet.sinks.tables import path_exists, write_text
from rivulet.sinks.topic import publish
from rivulet.sources.topic import TopicEndpoint, read_topic, subscribe
from rivulet.streaming.runner import EPOCH_COLUMN, epoch_folder_writer, run_until_caught_up

SURVEY_TOPIC = "survey_answers"


def _messages_endpoint(tables_dir: str) -> TopicEndpoint:
    """The exported survey topic, read as files carrying Kafka's record columns."""
    return TopicEndpoint(SURVEY_TOPIC, fmt="parquet", path=table_path(tables_dir, "survey_messages"))


# -- publishing --------------------------------------------------------------------------

def survey_values(staged: DataFrame) -> DataFrame:
    """One JSON ``value`` per staged row, null fields left out, published key spellings."""
    return staged.select(encode_survey_row().alias("value"))


def publish_snapshot(spark: SparkSession, snapshot: str, endpoint: TopicEndpoint) -> None:
    """Read a dated snapshot by position and publish every row, unfiltered and unscored."""
    publish(survey_values(read_snapshot(spark, snapshot)), endpoint)


def publish_survey_topic(spark: SparkSession, tables_dir: str,
                         run_date: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """Snapshot the staging table, publish it to a fresh topic, return the published values."""
    work = new_work_folder(spark, "publish")
    snapshot = export_snapshot(read_export(spark, tables_dir, "survey_export"), f"{work}/snapshots", run_date)
    endpoint = TopicEndpoint(SURVEY_TOPIC, fmt="parquet", path=f"{work}/topic")
    publish_snapshot(spark, snapshot, endpoint)
    return read_topic(spark, endpoint).select(decode_value(F.col("value")).alias("value"))


# -- draining ------------------------------------------------------------------------------

def drain_topic(spark: SparkSession, endpoint: TopicEndpoint, output: str, checkpoint: str,
                view: str = "received_messages") -> DataFrame:
    """Land the topic's non-null payloads, run until caught up.

    ``output`` holds them as text lines for export; an empty payload is an empty line.  A
    payload may itself span lines, so ``<output>.records`` also keeps one row per record.
    Those rows are exposed as a temporary view named ``view`` and returned from a SQL
    select over it.
    """
    values = (subscribe(spark, endpoint)
              .select(decode_value(F.col("value")).alias("value"))
              .where(F.col("value").isNotNull()))
    records = f"{output}.records"
    write_records = epoch_folder_writer(records)

    def land(batch: DataFrame, epoch_id: int) -> None:
        write_records(batch, epoch_id)
        landed = spark.read.parquet(f"{records}/{EPOCH_COLUMN}={epoch_id}")
        write_text(landed.select("value"), f"{output}/{EPOCH_COLUMN}={epoch_id}", mode="overwrite")

    run_until_caught_up(values.writeStream.foreachBatch(land), checkpoint)
    landed = (spark.read.parquet(records) if path_exists(spark, records)
              else spark.createDataFrame([], "value string"))
    landed.createOrReplaceTempView(view)
    return spark.sql(f"SELECT value FROM {view}")


def drain_survey_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the exported survey topic into a fresh folder with a new checkpoint."""
    work = new_work_folder(spark, "drain")
    return drain_topic(spark, _messages_endpoint(tables_dir), f"{work}/landed", f"{work}/checkpoint")


def publish_drain_roundtrip(spark: SparkSession, tables_dir: str,
                            run_date: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """Publish the staging table to a fresh topic, drain it, and compare value counts.

    Raises when a published value did not land at least as often as it was published.
    """
    work = new_work_folder(spark, "roundtrip")
    snapshot = export_snapshot(read_export(spark, tables_dir, "survey_export"), f"{work}/snapshots", run_date)
    endpoint = TopicEndpoint(SURVEY_TOPIC, fmt="parquet", path=f"{work}/topic")
    published_values = survey_values(read_snapshot(spark, snapshot))
    publish(published_values, endpoint)
    landed = drain_topic(spark, endpoint, f"{work}/landed", f"{work}/checkpoint", view="roundtrip_landed")
    published = published_values.groupBy("value").agg(F.count(F.lit(1)).alias("published"))
    landed_counts = landed.groupBy("value").agg(F.count(F.lit(1)).alias("landed"))
    report = (published.join(landed_counts, "value", "full")
              .select("value", F.coalesce("published", F.lit(0)).alias("published"),
                      F.coalesce("landed", F.lit(0)).alias("landed"))).checkpoint()
    missing = report.where(F.col("landed") < F.col("published")).limit(1).count()
    if missing:
        raise RuntimeError("published survey values did not land")
    return report


# -- streaming from the topic ------------------------------------------------------------

def parsed_records(records: DataFrame) -> DataFrame:
    """Topic records with partition, offset, append time, raw text and the parsed object."""
    text = decode_value(F.col("value"))
    return records.select("partition", "offset", "timestamp", text.alias("text"),
                          parse_object(text).alias("obj")).where(F.col("text").isNotNull())


def typed_rows(parsed: DataFrame) -> DataFrame:
    """The 18 staged columns read from each parsed object."""
    return parsed.select("partition", "offset", "timestamp", *survey_fields(F.col("obj")))


def parse_payloads(spark: SparkSession, endpoint: TopicEndpoint, output: str, quarantine: str,
                   checkpoint: str) -> DataFrame:
    """Stream the topic into typed survey rows; payloads that are not JSON objects go to
    ``quarantine`` with partition, offset and raw text.  Returns the typed rows."""
    def route(batch: DataFrame, epoch_id: int) -> None:
        parsed = parsed_records(batch).persist()   # written twice: rows and quarantine
        try:
            typed_rows(parsed.where(F.col("obj").isNotNull())).drop("timestamp").write \
                .mode("overwrite").parquet(f"{output}/{EPOCH_COLUMN}={epoch_id}")
            parsed.where(F.col("obj").isNull()).select("partition", "offset", "text").write \
                .mode("overwrite").parquet(f"{quarantine}/{EPOCH_COLUMN}={epoch_id}")
        finally:
            parsed.unpersist()

    run_until_caught_up(subscribe(spark, endpoint).writeStream.foreachBatch(route), checkpoint)
    return spark.read.parquet(output).drop(EPOCH_COLUMN)


def parse_topic_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed survey rows from the exported topic, unparsable payloads quarantined."""
    work = new_work_folder(spark, "parse")
    return parse_payloads(spark, _messages_endpoint(tables_dir), f"{work}/rows", f"{work}/quarantine",
                          f"{work}/checkpoint")


def upsert_latest_per_id(spark: SparkSession, endpoint: TopicEndpoint, table: str,
                         checkpoint: str) -> DataFrame:
    """Keep ``table`` holding the newest survey row per id as records stream in.

    Newest means greatest append time, then partition, then offset; merging is
    order-independent and idempotent, so replays and restarts cannot regress a row.
    """
    order = F.struct("timestamp", "partition", "offset")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rows = typed_rows(parsed_records(batch).where(F.col("obj").isNotNull())) \
            .where(F.col("id").isNotNull())
        upsert(table, rows, "id", order)

    run_until_caught_up(subscribe(spark, endpoint).writeStream.foreachBatch(merge), checkpoint)
    compact(spark, table, "id", order)
    return read_keyed(spark, table, "id", order).select("id", "partition", "offset", *STAGED_COLUMNS[1:])


def topic_latest_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest survey row per id from the exported topic."""
    work = new_work_folder(spark, "latest")
    return upsert_latest_per_id(spark, _messages_endpoint(tables_dir), f"{work}/table", f"{work}/checkpoint")


def drain_distinct(spark: SparkSession, endpoint: TopicEndpoint, output: str, checkpoint: str) -> DataFrame:
    """Land each distinct payload once with its delivery count and earliest record.

    A streaming aggregation keeps per-value state across batches and restarts; each
    batch emits the values it changed, and the newest emission of a value is final.
    """
    records = subscribe(spark, endpoint).where(F.col("value").isNotNull())
    distinct = records.groupBy(F.col("value").alias("raw")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
    writer = distinct.writeStream.outputMode("update").foreachBatch(epoch_folder_writer(output))
    run_until_caught_up(writer, checkpoint)
    emitted = latest_by_key(spark.read.parquet(output), "raw", EPOCH_COLUMN)
    return emitted.select(decode_value(F.col("raw")).alias("value"), "deliveries",
                          F.col("first.partition").alias("first_partition"),
                          F.col("first.offset").alias("first_offset"))


def drain_topic_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payloads of the exported topic with delivery counts."""
    work = new_work_folder(spark, "distinct")
    return drain_distinct(spark, _messages_endpoint(tables_dir), f"{work}/values", f"{work}/checkpoint")


def stream_scores(spark: SparkSession, endpoint: TopicEndpoint, output: str, checkpoint: str) -> DataFrame:
    """Score the flagship cohort continuously from topic records into ``output``."""
    rows = typed_rows(parsed_records(subscribe(spark, endpoint)).where(F.col("obj").isNotNull()))
    scored = rows.where(cohort_filter(FLAGSHIP_COHORT)).select(
        "partition", "offset", "id", "answer_date", "gender", "country", "occupation", "self_employed",
        RISK_SCORECARD.score().alias("predictive_score"))
    run_until_caught_up(scored.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)


def stream_score_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort scores streamed from the exported topic."""
    work = new_work_folder(spark, "stream-scores")
    return stream_scores(spark, _messages_endpoint(tables_dir), f"{work}/scores", f"{work}/checkpoint")


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, offset range, null and empty payloads, append-time span."""
    records = read_topic(spark, _messages_endpoint(tables_dir))
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.length("value") == 0, 1)).alias("empty_values"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


SURVEY_JSON_SQL = """'{' || concat_ws(',',
  CASE WHEN id IS NOT NULL THEN '"id":' || id END,
  CASE WHEN answer_date IS NOT NULL THEN '"answer_date":"' || strftime(answer_date, '%Y-%m-%d') || '"' END,
  CASE WHEN gender IS NOT NULL THEN '"gender":' || to_json(gender) END,
  CASE WHEN country IS NOT NULL THEN '"country":' || to_json(country) END,
  CASE WHEN occupation IS NOT NULL THEN '"occupation":' || to_json(occupation) END,
  CASE WHEN self_employed IS NOT NULL THEN '"self_employeed":' || to_json(self_employed) END,
  CASE WHEN family_history IS NOT NULL THEN '"family_history":' || to_json(family_history) END,
  CASE WHEN treatment IS NOT NULL THEN '"treatment":' || to_json(treatment) END,
  CASE WHEN days_indoors IS NOT NULL THEN '"days_indoors":' || to_json(days_indoors) END,
  CASE WHEN growing_stress IS NOT NULL THEN '"growing_stress":' || to_json(growing_stress) END,
  CASE WHEN change_habits IS NOT NULL THEN '"change_habits":' || to_json(change_habits) END,
  CASE WHEN mental_health_history IS NOT NULL THEN '"mental_health_history":' || to_json(mental_health_history) END,
  CASE WHEN mood_swings IS NOT NULL THEN '"mood_swings":' || to_json(mood_swings) END,
  CASE WHEN coping_struggles IS NOT NULL THEN '"coping_struggles":' || to_json(coping_struggles) END,
  CASE WHEN work_interest IS NOT NULL THEN '"work_interest":' || to_json(work_interest) END,
  CASE WHEN social_weakness IS NOT NULL THEN '"social_weaknes":' || to_json(social_weakness) END,
  CASE WHEN mental_health_interview IS NOT NULL THEN '"mental_health_interview":' || to_json(mental_health_interview) END,
  CASE WHEN care_options IS NOT NULL THEN '"care_options":' || to_json(care_options) END
) || '}'"""

PUBLISHED_SURVEY_VALUES_SQL = f"SELECT {SURVEY_JSON_SQL} AS value FROM survey_export"

LANDED_SURVEY_VALUES_SQL = """
SELECT decode(value) AS value FROM survey_messages WHERE value IS NOT NULL
"""

ROUNDTRIP_COUNTS_SQL = f"""
SELECT value, count(*) AS published, count(*) AS landed
FROM ({PUBLISHED_SURVEY_VALUES_SQL}) GROUP BY value
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM survey_messages GROUP BY 1
"""


def _typed_field_sql(key: str, data_type: T.DataType) -> str:
    """DuckDB: one field of the parsed payload ``js``, null unless its JSON type fits."""
    kind = f"json_type(js, '$.{key}')"
    text = f"json_extract_string(js, '$.{key}')"
    if isinstance(data_type, T.StringType):
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END"
    if isinstance(data_type, T.BooleanType):
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN {text} = 'true' END"
    if isinstance(data_type, T.IntegerType):
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS INTEGER) END"
    return (f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN TRY_CAST({text} AS DATE) END")


_TOPIC_OBJECTS = """(SELECT "partition", "offset", "timestamp", js FROM (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS js
    FROM survey_messages WHERE value IS NOT NULL) WHERE json_type(js) = 'OBJECT')"""

_TOPIC_FIELDS = ", ".join(f'{_typed_field_sql(TOPIC_KEYS[f.name], f.dataType)} AS {f.name}'
                          for f in STAGED_SURVEY.fields)

TOPIC_ROWS_SQL = f"""
SELECT "partition", "offset", {_TOPIC_FIELDS} FROM {_TOPIC_OBJECTS}
"""

LATEST_TOPIC_ROW_PER_ID_SQL = f"""
SELECT id, "partition", "offset", {', '.join(STAGED_COLUMNS[1:])} FROM (
  SELECT "partition", "offset", "timestamp", {_TOPIC_FIELDS} FROM {_TOPIC_OBJECTS})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

DISTINCT_PAYLOADS_SQL = """
SELECT decode(value) AS value, count(*) AS deliveries,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM survey_messages WHERE value IS NOT NULL GROUP BY value
"""

STREAMED_COHORT_SCORES_SQL = f"""
SELECT "partition", "offset", id, answer_date, gender, country, occupation, self_employed,
       {RISK_SCORE_SQL} AS predictive_score
FROM ({TOPIC_ROWS_SQL}) WHERE gender = 'Female' AND country = 'United States'
"""
