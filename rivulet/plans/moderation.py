"""Review moderation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import label
from rivulet.functions.times import iso_time
from rivulet.plans.common import current, current_sql, iso_sql, label_sql


def _reviews(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return current(spark, tables_dir, "moderation_queue", columns)


def product_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: published reviews with a rating, mean rating, share rated 5 or more."""
    reviews = _reviews(spark, tables_dir, ["product_id", "rating", "moderation_status"])
    counted = reviews.where((label("moderation_status") == "published")
                            & F.col("rating").isNotNull() & F.col("product_id").isNotNull())
    return counted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("rating") >= 5, 1.0).otherwise(0.0)).alias("share_high"))


def flag_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flag code: occurrences, reviews holding it, and how many of those were blocked."""
    reviews = _reviews(spark, tables_dir, ["flags", "moderation_status"])
    per_review = (reviews.select("review_id", (label("moderation_status") == "blocked").alias("blocked"),
                                 F.explode("flags").alias("flag"))
                         .where(F.col("flag").isNotNull())
                         .groupBy("flag", "review_id", "blocked").agg(F.count(F.lit(1)).alias("n")))
    return per_review.groupBy("flag").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked_reviews"))


def blocked_rate_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, blocked reviews and the blocked share per rating (null its own group)."""
    reviews = _reviews(spark, tables_dir, ["rating", "moderation_status"])
    return (reviews.groupBy("rating")
                   .agg(F.count(F.lit(1)).alias("reviews"),
                        F.count(F.when(label("moderation_status") == "blocked", 1)).alias("blocked"))
                   .withColumn("rate", F.col("blocked") / F.col("reviews")))


def moderation_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews submitted per day by moderation status (invalid times form a null day)."""
    reviews = _reviews(spark, tables_dir, ["submitted_at", "moderation_status"])
    status = label("moderation_status")
    return reviews.groupBy(F.to_date(iso_time("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count(F.when(status == "published", 1)).alias("published"),
        F.count(F.when(status == "in_work", 1)).alias("in_work"),
        F.count(F.when(status == "blocked", 1)).alias("blocked"),
        F.count(F.when(~F.coalesce(status.isin("published", "in_work", "blocked"), F.lit(False)), 1))
         .alias("other"))


_CURRENT = current_sql("moderation_queue")
_STATUS = label_sql("moderation_status")

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS reviews, avg(rating) AS mean_rating,
       avg(CASE WHEN rating >= 5 THEN 1.0 ELSE 0.0 END) AS share_high
FROM {_CURRENT}
WHERE {_STATUS} = 'published' AND rating IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
"""

FLAG_CODE_COUNTS_SQL = f"""
WITH f AS (SELECT review_id, {_STATUS} = 'blocked' AS blocked, UNNEST(flags) AS flag FROM {_CURRENT})
SELECT flag, count(*) AS occurrences, count(DISTINCT review_id) AS reviews,
       count(DISTINCT review_id) FILTER (WHERE blocked) AS blocked_reviews
FROM f WHERE flag IS NOT NULL GROUP BY flag
"""

BLOCKED_RATE_BY_RATING_SQL = f"""
SELECT rating, count(*) AS reviews,
       count(*) FILTER (WHERE {_STATUS} = 'blocked') AS blocked,
       count(*) FILTER (WHERE {_STATUS} = 'blocked') / count(*) AS rate
FROM {_CURRENT} GROUP BY rating
"""

MODERATION_BACKLOG_DAILY_SQL = f"""
SELECT CAST({iso_sql('submitted_at')} AS DATE) AS day, count(*) AS submitted,
       count(*) FILTER (WHERE {_STATUS} = 'published') AS published,
       count(*) FILTER (WHERE {_STATUS} = 'in_work') AS in_work,
       count(*) FILTER (WHERE {_STATUS} = 'blocked') AS blocked,
       count(*) FILTER (WHERE {_STATUS} IS NULL
                        OR {_STATUS} NOT IN ('published', 'in_work', 'blocked')) AS other
FROM {_CURRENT} GROUP BY 1
"""
