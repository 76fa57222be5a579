"""The survey flow: prepare the raw answers, stage, snapshot, score the cohort.

1. ``prepare``: number the raw rows in file order, cap them, turn Yes/No flags into
   booleans and answer times into dates, and write a headed CSV.
2. ``import_csv``: bulk-load a headed CSV into the typed staging table, appending.
3. ``export_snapshot``: copy the staging table to ``root/yyyy/MM/dd/<table>.csv``.
4. ``score_snapshot``: read a snapshot by position, keep the cohort, replace eleven
   answers with one weighted risk score, and write headerless CSV parts.

Scoring is a filter and one projection: no shuffle, one code-generated stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.scoring import (FLAGSHIP_COHORT, RISK_SCORECARD, Scorecard, cohort_filter,
                                       to_flag)
from rivulet.functions.times import invalid_survey_time, survey_date
from rivulet.operators.profile import profile_columns
from rivulet.operators.scan import number_rows
from rivulet.schemas import (RAW_FLAG_COLUMNS, RAW_TO_STAGED, SCORED_COLUMNS, SCORED_SURVEY,
                             STAGED_COLUMNS, STAGED_SURVEY)
from rivulet.session import new_work_folder, read_export
from rivulet.sinks.tables import TableTarget, append_table, read_table as read_target, write_csv
from rivulet.sources.csv import read_csv

#: Rows the scheduled preparation keeps.
SCHEDULED_LIMIT = 100_000


# -- scoring -----------------------------------------------------------------------

def score_cohort(staged: DataFrame, cohort: dict[str, str] | None = None,
                 scorecard: Scorecard = RISK_SCORECARD) -> DataFrame:
    """Cohort rows with id, answer_date, gender, country, occupation, self_employed, score.

    Keeps rows matching every ``cohort`` equality exactly (null fails); duplicates
    stay duplicated.
    """
    cohort = FLAGSHIP_COHORT if cohort is None else cohort
    return (staged.where(cohort_filter(cohort))
                  .select(*SCORED_COLUMNS[:-1], scorecard.score().alias("predictive_score")))


# -- preparation ---------------------------------------------------------------------

def read_answer_files(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Raw answers from one or more headed CSV files, with ``line`` in file order.

    Files follow each other by name.
    """
    columns = [name for name, _ in RAW_TO_STAGED.items()]
    rows = read_csv(spark, path, header=True, line_sep=line_sep).select(
        "Timestamp", *columns, F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
    return number_rows(rows, ["_file", "_block", "_row"], "line").drop("_file", "_block", "_row")


def prepare(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """The numbered 18-column prepared survey from raw answer rows.

    ``id`` ranks rows by ``line`` (file order) from 1 without gaps.  With a ``limit`` only
    the first rows are kept; the line they end at is found from the line numbers alone, so
    the rest of the file is neither read whole nor sorted.  Flags are true exactly for
    ``Yes``.
    """
    if limit is not None:
        last = raw.select("line").orderBy("line").limit(limit).agg(F.max("line")).first()[0]
        if last is not None:
            raw = raw.where((F.col("line") <= last) | F.col("line").isNull())
    numbered = number_rows(raw, ["line"], "id")
    if limit is not None:
        numbered = numbered.where(F.col("id") <= limit)
    flags = set(RAW_FLAG_COLUMNS)
    answers = [(to_flag(raw_name) if raw_name in flags else F.col(raw_name)).alias(staged)
               for raw_name, staged in RAW_TO_STAGED.items()]
    prepared = numbered.select(F.col("id").cast("int").alias("id"),
                               survey_date("Timestamp").alias("answer_date"), *answers)
    return prepared.select(*STAGED_COLUMNS)


def invalid_answer_times(raw: DataFrame) -> DataFrame:
    """Raw rows whose non-empty Timestamp text is not a readable answer time."""
    return raw.where(invalid_survey_time("Timestamp")).select("line", F.col("Timestamp").alias("text"))


@dataclass
class PreparedFile:
    """Where the prepared survey is and what became of the raw rows."""

    path: str
    read: int
    kept: int
    invalid_times: str

    @property
    def left_out(self) -> int:
        return self.read - self.kept


def prepare_file(spark: SparkSession, raw: DataFrame, target: str,
                 limit: int | None = None) -> PreparedFile:
    """Write the prepared survey as one headed CSV folder, overwriting, and report on it.

    Beside it, ``<target>.invalid_times`` lists unreadable answer times with line and text,
    and ``<target>.report`` holds the rows read, kept and left out.
    """
    prepared = prepare(raw, limit)
    write_csv(prepared, target, header=True, mode="overwrite")
    invalid = f"{target}.invalid_times"
    write_csv(invalid_answer_times(raw), invalid, header=True, mode="overwrite")
    result = PreparedFile(target, raw.count(), prepared.count(), invalid)
    report = spark.createDataFrame([(result.read, result.kept, result.left_out)],
                                   "rows_read long, rows_kept long, rows_left_out long")
    write_csv(report, f"{target}.report", header=True, mode="overwrite")
    return result


# -- staging and snapshots -----------------------------------------------------------

def profile_answer_file(spark: SparkSession, source: str) -> DataFrame:
    """Types, fill, variety and range of every column of a headed answer file, to judge it before it is staged."""
    return profile_columns(read_csv(spark, source, header=True))


def import_csv(spark: SparkSession, path: str, target: TableTarget, header: bool = True,
               sep: str = ",", line_sep: str | None = "\n") -> None:
    """Bulk-load CSV into the staging table: skip the header line, bind fields by
    position to the staging schema, keep rows whose cells fail to parse (as nulls),
    and append, so a rerun appends again."""
    append_table(read_csv(spark, path, STAGED_SURVEY, header=header, sep=sep, line_sep=line_sep), target)


def snapshot_path(root: str, run_date: dt.date, table: str = "survey_export") -> str:
    """``root/yyyy/MM/dd/<table>.csv`` for the run date."""
    return f"{root.rstrip('/')}/{run_date:%Y/%m/%d}/{table}.csv"


def export_snapshot(table: DataFrame, root: str, run_date: dt.date,
                    name: str = "survey_export") -> str:
    """Copy the whole table to its dated headerless CSV snapshot.

    Only that date's snapshot is replaced; other dates stay.
    """
    path = snapshot_path(root, run_date, name)
    write_csv(table, path, header=False, mode="overwrite")
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot bound by position to the typed staging schema."""
    return read_csv(spark, path, STAGED_SURVEY, header=False)


def score_snapshot(spark: SparkSession, snapshot: str, output: str,
                   cohort: dict[str, str] | None = None,
                   scorecard: Scorecard = RISK_SCORECARD) -> str:
    """Score one snapshot into headerless CSV parts with a success marker.

    Fails without writing when ``output`` exists.
    """
    write_csv(score_cohort(read_snapshot(spark, snapshot), cohort, scorecard), output,
              header=False, mode="errorifexists")
    return output


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scored CSV parts read back with their types."""
    return read_csv(spark, path, SCORED_SURVEY, header=False)


def daily_run(spark: SparkSession, staging: DataFrame, snapshot_root: str, output_root: str,
              run_date: dt.date, release: Callable[[], None] | None = None) -> str:
    """Scheduled daily run: snapshot the staging table for ``run_date``, then score that
    snapshot into ``output_root/yyyy/MM/dd`` (failing if it exists).  ``release`` is
    called even when the run fails, to give back compute."""
    try:
        snapshot = export_snapshot(staging, snapshot_root, run_date)
        return score_snapshot(spark, snapshot, f"{output_root.rstrip('/')}/{run_date:%Y/%m/%d}")
    finally:
        if release is not None:
            release()


# -- jobs over exported tables -------------------------------------------------------

def score_cohort_job(spark: SparkSession, tables_dir: str,
                     run_date: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """Flagship: score the female United States cohort from the staging table's dated snapshot.

    Returns the scores as written: headerless CSV parts with a success marker.
    """
    return daily_snapshot_and_score_job(spark, tables_dir, run_date)


def prepare_survey_job(spark: SparkSession, tables_dir: str, limit: int | None = SCHEDULED_LIMIT) -> DataFrame:
    """Prepare the raw answer file into a headed CSV and return it as written."""
    target = new_work_folder(spark, "prepared") + "/prepared_survey.csv"
    result = prepare_file(spark, read_export(spark, tables_dir, "survey_responses"), target, limit)
    return read_csv(spark, result.path, STAGED_SURVEY, header=True)


def prepare_answer_files(spark: SparkSession, path: str) -> DataFrame:
    """Prepare all rows of headed CSV answer files, in the order of their names, and return them as written.

    A report of the rows prepared lies beside the result.
    """
    target = new_work_folder(spark, "prepared") + "/prepared_survey.csv"
    result = prepare_file(spark, read_answer_files(spark, path), target)
    return read_csv(spark, result.path, STAGED_SURVEY, header=True)


def export_survey_snapshot_job(spark: SparkSession, tables_dir: str,
                               run_date: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """Snapshot the staging table for a run date and return the snapshot as read back."""
    root = new_work_folder(spark, "snapshots")
    path = export_snapshot(read_export(spark, tables_dir, "survey_export"), root, run_date)
    return read_snapshot(spark, path)


def daily_snapshot_and_score_job(spark: SparkSession, tables_dir: str,
                                 run_date: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """The daily run over the staging table, returning the dated scores as written."""
    work = new_work_folder(spark, "daily")
    output = daily_run(spark, read_export(spark, tables_dir, "survey_export"),
                       f"{work}/snapshots", f"{work}/scores", run_date)
    return read_scores(spark, output)


def survey_end_to_end_job(spark: SparkSession, tables_dir: str, limit: int | None = SCHEDULED_LIMIT,
                          run_date: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """Raw file -> prepared CSV -> staging table -> dated snapshot -> cohort scores."""
    work = new_work_folder(spark, "survey")
    prepared = prepare_file(spark, read_export(spark, tables_dir, "survey_responses"),
                            f"{work}/prepared/prepared_survey.csv", limit)
    staging = TableTarget(path=f"{work}/staging")
    import_csv(spark, prepared.path, staging)
    snapshot = export_snapshot(read_target(spark, staging), f"{work}/snapshots", run_date)
    return read_scores(spark, score_snapshot(spark, snapshot, f"{work}/scores"))


# DuckDB statements stating the expected results over the exported tables.
RISK_SCORE_SQL = """(
    CASE WHEN family_history THEN 5 ELSE 0 END
  + CASE WHEN treatment THEN 5 ELSE 0 END
  + CASE growing_stress WHEN 'Yes' THEN 10 WHEN 'Maybe' THEN 5 ELSE 0 END
  + CASE change_habits WHEN 'Yes' THEN 10 WHEN 'Maybe' THEN 5 ELSE 0 END
  + CASE mental_health_history WHEN 'Yes' THEN 10 WHEN 'Maybe' THEN 5 ELSE 0 END
  + CASE mood_swings WHEN 'High' THEN 10 WHEN 'Medium' THEN 5 ELSE 0 END
  + CASE WHEN coping_struggles THEN 5 ELSE 0 END
  + CASE work_interest WHEN 'Yes' THEN 10 WHEN 'Maybe' THEN 5 ELSE 0 END
  + CASE social_weakness WHEN 'Yes' THEN 10 WHEN 'Maybe' THEN 5 ELSE 0 END
  + CASE mental_health_interview WHEN 'Yes' THEN 10 WHEN 'Maybe' THEN 5 ELSE 0 END
  + CASE care_options WHEN 'Yes' THEN 10 WHEN 'Not sure' THEN 5 ELSE 0 END)::INTEGER"""

SCORED_COHORT_SQL = f"""
SELECT id, answer_date, gender, country, occupation, self_employed,
       {RISK_SCORE_SQL} AS predictive_score
FROM survey_export
WHERE gender = 'Female' AND country = 'United States'
"""

SURVEY_DATE_SQL = """CASE
  WHEN regexp_full_match("Timestamp", '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}')
    THEN CAST(try_strptime("Timestamp", '%m/%d/%Y %H:%M') AS DATE)
  WHEN regexp_full_match("Timestamp", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    THEN CAST(try_strptime("Timestamp", '%Y-%m-%d %H:%M:%S') AS DATE)
END"""

PREPARED_SURVEY_SQL_TEMPLATE = """
SELECT CAST(id AS INTEGER) AS id, {date} AS answer_date,
       "Gender" AS gender, "Country" AS country, "Occupation" AS occupation,
       coalesce(self_employed = 'Yes', false) AS self_employed,
       coalesce(family_history = 'Yes', false) AS family_history,
       coalesce(treatment = 'Yes', false) AS treatment,
       "Days_Indoors" AS days_indoors, "Growing_Stress" AS growing_stress,
       "Changes_Habits" AS change_habits, "Mental_Health_History" AS mental_health_history,
       "Mood_Swings" AS mood_swings,
       coalesce("Coping_Struggles" = 'Yes', false) AS coping_struggles,
       "Work_Interest" AS work_interest, "Social_Weakness" AS social_weakness,
       mental_health_interview, care_options
FROM (SELECT *, row_number() OVER (ORDER BY line) AS id FROM survey_responses)
WHERE id <= {limit}
"""
PREPARED_SURVEY_SQL = PREPARED_SURVEY_SQL_TEMPLATE.format(date=SURVEY_DATE_SQL, limit=SCHEDULED_LIMIT)

SCORED_PREPARED_COHORT_SQL = f"""
SELECT id, answer_date, gender, country, occupation, self_employed,
       {RISK_SCORE_SQL} AS predictive_score
FROM ({PREPARED_SURVEY_SQL})
WHERE gender = 'Female' AND country = 'United States'
"""

STAGED_TABLE_SQL = "SELECT * FROM survey_export"


def survey_invalid_answer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw survey rows whose non-empty answer time cannot be read, with line and text."""
    return invalid_answer_times(read_export(spark, tables_dir, "survey_responses"))


INVALID_ANSWER_TIMES_SQL = f"""
SELECT line, "Timestamp" AS text FROM survey_responses
WHERE "Timestamp" IS NOT NULL AND "Timestamp" <> '' AND ({SURVEY_DATE_SQL}) IS NULL
"""
