"""Survey monitoring reports over the raw answer file and the staging table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.scoring import RISK_SCORECARD
from rivulet.functions.times import survey_date, survey_time
from rivulet.plans.survey import RISK_SCORE_SQL, SURVEY_DATE_SQL, score_cohort
from rivulet.plans.topic import SURVEY_TOPIC, survey_values
from rivulet.schemas import RAW_CANONICAL, RAW_SURVEY_COLUMNS, STAGED_CANONICAL, STAGED_COLUMNS
from rivulet.session import new_work_folder, read_export, shared_folder
from rivulet.sinks.tables import TableTarget, read_table as read_target, replace_table, write_csv
from rivulet.sinks.topic import publish
from rivulet.sources.topic import TopicEndpoint

ANSWER_COLUMNS = STAGED_COLUMNS[2:]


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export(spark, tables_dir, "survey_export")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export(spark, tables_dir, "survey_responses")


def _as_text(name: str) -> Column:
    return F.col(name).cast("string")


def survey_answer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (answer column, value) of the staging table with its rows and share."""
    staged = _staged(spark, tables_dir)
    cells = staged.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in ANSWER_COLUMNS
    ])).alias("cell")).select("cell.*")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("rows") / total)


def treatment_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country as stored: respondents, answered, treated and the treated share."""
    return (_staged(spark, tables_dir).groupBy("country")
            .agg(F.count(F.lit(1)).alias("respondents"),
                 F.count("treatment").alias("answered"),
                 F.count(F.when(F.col("treatment"), 1)).alias("treated"))
            .withColumn("rate", F.when(F.col("answered") > 0, F.col("treated") / F.col("answered"))))


def score_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk scores of every staged respondent summarised per (country, gender)."""
    scored = _staged(spark, tables_dir).select("country", "gender", RISK_SCORECARD.score().alias("s"))
    return scored.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("respondents"), F.avg("s").alias("mean_score"),
        F.min("s").alias("min_score"), F.max("s").alias("max_score"),
        F.count(F.when(F.col("s") >= 60, 1)).alias("high_risk"))


def score_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile risk score per country (rank error n/accuracy)."""
    scored = _staged(spark, tables_dir).select("country", RISK_SCORECARD.score().alias("s"))
    q = F.percentile_approx("s", [0.5, 0.9], accuracy)
    return (scored.groupBy("country").agg(F.count(F.lit(1)).alias("respondents"), q.alias("q"))
                  .select("country", "respondents", F.col("q")[0].cast("int").alias("p50"),
                          F.col("q")[1].cast("int").alias("p90")))


def survey_daily_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw answers per answer date, with flagship-cohort and treated counts."""
    raw = _raw(spark, tables_dir)
    cohort = F.coalesce((F.col("Gender") == "Female") & (F.col("Country") == "United States"), F.lit(False))
    return raw.groupBy(survey_date("Timestamp").alias("answer_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(cohort, 1)).alias("cohort"),
        F.count(F.when(F.col("treatment") == "Yes", 1)).alias("treated"))


def _outside(column: str, allowed: list[str]) -> Column:
    """True when the cell is null or not exactly one of ``allowed``."""
    return ~F.coalesce(F.col(column).isin(*allowed), F.lit(False))


def quarantine_reasons(staged: DataFrame) -> DataFrame:
    """Staged rows with the list of reasons they are unfit for scoring or publishing."""
    id_counts = (staged.where(F.col("id").isNotNull()).groupBy("id")
                 .agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1))
    flagged = staged.join(id_counts, "id", "left")
    null_answer = F.lit(False)
    for c in ANSWER_COLUMNS:
        if c != "self_employed":
            null_answer = null_answer | F.col(c).isNull()
    unknown = F.lit(False)
    for c, allowed in STAGED_CANONICAL.items():
        unknown = unknown | (F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
    reasons = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("_copies").isNotNull(), F.lit("duplicate_id")),
        F.when(F.col("answer_date").isNull(), F.lit("null_date")),
        F.when(null_answer, F.lit("null_answer")),
        F.when(unknown, F.lit("unknown_value")))
    return flagged.select(*STAGED_COLUMNS, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def quarantine(staged: DataFrame, target: TableTarget) -> DataFrame:
    """Write the rows unfit for scoring or publishing, with reasons, to ``target`` and
    return the rows that pass; the reasons are computed once and checkpointed."""
    shared_folder(staged.sparkSession)
    checked = quarantine_reasons(staged).checkpoint()
    replace_table(checked.where(F.size("reasons") > 0), target)
    return checked.where(F.size("reasons") == 0).drop("reasons")


def staged_survey_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the staging table's unfit rows; only the others are scored and published.

    Returns the quarantine table.  The scores and the topic lie beside it.
    """
    work = new_work_folder(spark, "quarantine")
    target = TableTarget(path=f"{work}/quarantine")
    fit = quarantine(_staged(spark, tables_dir), target)
    write_csv(score_cohort(fit), f"{work}/scores")
    publish(survey_values(fit), TopicEndpoint(SURVEY_TOPIC, fmt="parquet", path=f"{work}/topic"))
    return read_target(spark, target)


def survey_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values outside their column's canonical set (null included), with row counts."""
    raw = _raw(spark, tables_dir)
    checks = [F.struct(F.lit("Timestamp").alias("column_name"), F.col("Timestamp").alias("value"),
                       survey_time("Timestamp").isNull().alias("bad"))]
    checks += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                        _outside(c, allowed).alias("bad"))
               for c, allowed in RAW_CANONICAL.items()]
    cells = raw.select(F.explode(F.array(*checks)).alias("cell")).select("cell.*").where("bad")
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def survey_duplicate_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw rows whose 17 answer fields are all equal, with their lines.

    Rows are grouped by the 17 fields (nulls equal); only groups of two or more are
    kept, each with its least line, size and ascending lines.  The lines array grows
    with its group; :func:`survey_duplicate_lines` gives the same groups as one row
    per line when groups can be very large.
    """
    raw = _raw(spark, tables_dir)
    groups = raw.groupBy(*RAW_SURVEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("line").alias("first_line"),
        F.collect_list("line").alias("lines"))
    return groups.where(F.col("copies") >= 2).select("first_line", "copies",
                                                     F.array_sort("lines").alias("lines"))


_STAGED_ANSWERS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM survey_export"
    for c in ANSWER_COLUMNS)

SURVEY_ANSWER_DISTRIBUTION_SQL = f"""
WITH cells AS ({_STAGED_ANSWERS})
SELECT column_name, value, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM cells GROUP BY column_name, value
"""

TREATMENT_RATE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS respondents, count(treatment) AS answered,
       count(*) FILTER (WHERE treatment) AS treated,
       CASE WHEN count(treatment) > 0 THEN (count(*) FILTER (WHERE treatment)) / count(treatment) END AS rate
FROM survey_export GROUP BY country
"""

SCORE_BY_SEGMENT_SQL = f"""
SELECT country, gender, count(*) AS respondents, avg(s) AS mean_score, min(s) AS min_score,
       max(s) AS max_score, count(*) FILTER (WHERE s >= 60) AS high_risk
FROM (SELECT country, gender, {RISK_SCORE_SQL} AS s FROM survey_export) GROUP BY country, gender
"""

SURVEY_DAILY_RESPONSES_SQL = f"""
SELECT {SURVEY_DATE_SQL} AS answer_date, count(*) AS rows,
       count(*) FILTER (WHERE "Gender" = 'Female' AND "Country" = 'United States') AS cohort,
       count(*) FILTER (WHERE treatment = 'Yes') AS treated
FROM survey_responses GROUP BY 1
"""

_STAGED_DUP = "(SELECT id FROM survey_export WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
_NULL_ANSWER = " OR ".join(f"{c} IS NULL" for c in ANSWER_COLUMNS if c != "self_employed")
_UNKNOWN = " OR ".join(
    f"({c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)}))"
    for c, allowed in STAGED_CANONICAL.items())

STAGED_SURVEY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN id IS NULL THEN 'null_id' END,
      CASE WHEN id IN {_STAGED_DUP} THEN 'duplicate_id' END,
      CASE WHEN answer_date IS NULL THEN 'null_date' END,
      CASE WHEN {_NULL_ANSWER} THEN 'null_answer' END,
      CASE WHEN {_UNKNOWN} THEN 'unknown_value' END], lambda r: r IS NOT NULL) AS reasons
  FROM survey_export)
WHERE len(reasons) > 0
"""

_RAW_CHECKS = " UNION ALL ".join(
    [f"""SELECT 'Timestamp' AS column_name, "Timestamp" AS value FROM survey_responses
         WHERE ({SURVEY_DATE_SQL}) IS NULL"""]
    + [f"""SELECT '{c}', "{c}" FROM survey_responses
           WHERE "{c}" IS NULL OR "{c}" NOT IN ({', '.join(repr(v) for v in allowed)})"""
       for c, allowed in RAW_CANONICAL.items()])

SURVEY_VALIDATION_REPORT_SQL = f"""
SELECT column_name, value, count(*) AS rows FROM ({_RAW_CHECKS}) GROUP BY column_name, value
"""

_RAW_COLS = ", ".join(f'"{c}"' for c in RAW_SURVEY_COLUMNS)

SURVEY_DUPLICATE_ANSWERS_SQL = f"""
SELECT min(line) AS first_line, count(*) AS copies, list_sort(list(line)) AS lines
FROM survey_responses GROUP BY {_RAW_COLS} HAVING count(*) >= 2
"""


def cohort_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship cohort rows per risk score, with the share and the running share of rows
    scoring at most that much; the scorecard's few values keep the window small."""
    counts =(score_cohort(_staged(spark, tables_dir)).groupBy("predictive_score")
              .agg(F.count(F.lit(1)).alias("rows")))
    everything = Window.partitionBy(F.lit(0))
    upto = everything.orderBy("predictive_score").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("predictive_score", "rows",
                         (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
                         (F.sum("rows").over(upto) / F.sum("rows").over(everything)).alias("cumulative_share"))


COHORT_SCORE_DISTRIBUTION_SQL = f"""
SELECT predictive_score, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY predictive_score) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT {RISK_SCORE_SQL} AS predictive_score FROM survey_export
      WHERE gender = 'Female' AND country = 'United States')
GROUP BY predictive_score
"""


def survey_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw line whose 17 answers repeat another line's exactly.

    The child-table form of the duplicate groups: (first_line, line, copies), where
    first_line names the group by its least line.  Groups are keyed by a SHA-256 of
    the 17 answers as JSON (nulls kept apart from empty text), so counting is a
    map-side aggregate and attaching each line to its group is a one-column join.
    Lines and groups both grow with the file, so neither is sent whole to every executor.
    """
    raw = _raw(spark, tables_dir)
    keyed = raw.select("line", F.sha2(F.to_json(F.struct(*[
        F.coalesce(F.concat(F.lit("v:"), F.col(c)), F.lit("null")).alias(c)
        for c in RAW_SURVEY_COLUMNS])), 256).alias("answers"))
    groups = (keyed.groupBy("answers")
              .agg(F.min("line").alias("first_line"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    # Joining by the digests' bytes deals both sides anew, so adaptive execution can split a huge group.
    digest = F.unhex("answers").alias("digest")
    return (keyed.select("line", digest).hint("merge").join(groups.select("first_line", "copies", digest), "digest")
            .select("first_line", "line", "copies"))


SURVEY_DUPLICATE_LINES_SQL = f"""
SELECT min(line) OVER g AS first_line, line, count(*) OVER g AS copies
FROM survey_responses
WINDOW g AS (PARTITION BY {_RAW_COLS})
QUALIFY count(*) OVER g >= 2
"""
