"""Search reports: zero-result rates, filter words, frequent terms, conversion, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import search_words
from rivulet.functions.times import iso_time, ntz_micros
from rivulet.operators.ranking import top_k_with_ties
from rivulet.operators.scan import running_aggregate, running_aggregates
from rivulet.operators.sketches import frequent_items
from rivulet.plans.common import current, current_sql, iso_sql

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
CONVERSION_WINDOW_MICROS = 60 * 60 * 1_000_000


def _searches(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return current(spark, tables_dir, "search_queries", columns)


def search_zero_result_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: searches, searches with a known result count, zero-result searches and rate."""
    searches = _searches(spark, tables_dir, ["timestamp", "results_count", "resulst_count"])
    result_count = F.coalesce("results_count", "resulst_count")
    daily = (searches.select(F.to_date(iso_time("timestamp")).alias("day"), result_count.alias("n"))
                     .where(F.col("day").isNotNull())
                     .groupBy("day").agg(F.count(F.lit(1)).alias("searches"),
                                         F.count("n").alias("known"),
                                         F.count(F.when(F.col("n") == 0, 1)).alias("zero")))
    return daily.withColumn("zero_rate", F.when(F.col("known") > 0, F.col("zero") / F.col("known")))


def top_search_filters(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most used filter words (trimmed, lower-cased), ties at the cut included."""
    searches = _searches(spark, tables_dir, ["filters"])
    words = (searches.select("query_id", F.explode("filters").alias("w"))
                     .select("query_id", F.lower(F.trim("w")).alias("word"))
                     .where(F.col("word").isNotNull() & (F.col("word") != "")))
    per_search = words.groupBy("word", "query_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_search.groupBy("word").agg(F.sum("n").alias("uses"),
                                            F.count(F.lit(1)).alias("searches"))
    return top_k_with_ties(counts, "uses", k)


def search_terms_heavy_hitters_approx(spark: SparkSession, tables_dir: str,
                                      support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words of search texts reaching ``support`` of all words, counted within ``error``.

    Uses mergeable bounded-memory summaries rather than an exact count per word.
    """
    searches = _searches(spark, tables_dir, ["query_text"])
    words = searches.select(F.explode(search_words("query_text")).alias("word"))
    return frequent_items(words, "word", support, error).select(
        F.col("item").alias("word"), F.col("estimated_count").cast("long"))


def search_then_buy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search day: searches, those followed within an hour by a buying session, rate.

    For every search the next buying session of the same user is found with an
    ordered scan over searches and buying sessions together, so no user's searches
    are paired with all of their sessions.
    """
    searches = (_searches(spark, tables_dir, ["user_id", "timestamp"])
                .select("user_id", iso_time("timestamp").alias("t"), F.lit(1).alias("kind"),
                        F.col("query_id").alias("id"))
                .where(F.col("user_id").isNotNull() & F.col("t").isNotNull()))
    sessions = current(spark, tables_dir, "user_sessions", ["user_id", "start_time", "actions"])
    buys = (sessions.where(F.coalesce(F.array_contains("actions", "buy"), F.lit(False)))
                    .select("user_id", iso_time("start_time").alias("t"), F.lit(0).alias("kind"),
                            F.col("session_id").alias("id"))
                    .where(F.col("user_id").isNotNull() & F.col("t").isNotNull()))
    events = searches.unionByName(buys)
    # Scanning from the latest time backwards, sessions before searches at equal times,
    # the least start seen so far is the first buying session at or after the search.
    scanned = running_aggregate(
        events, ["user_id"], [F.col("t").desc(), F.col("kind").asc(), F.col("id").asc()],
        F.when(F.col("kind") == 0, F.col("t")), "min", "next_buy")
    marked = (scanned.where(F.col("kind") == 1)
                     .select(F.to_date("t").alias("day"),
                             (F.col("next_buy").isNotNull()
                              & (ntz_micros("next_buy") - ntz_micros("t")
                                 <= CONVERSION_WINDOW_MICROS)).alias("converted")))
    return (marked.groupBy("day").agg(F.count(F.lit(1)).alias("searches"),
                                      F.count(F.when(F.col("converted"), 1)).alias("converted"))
                  .withColumn("rate", F.col("converted") / F.col("searches")))


def search_sessionization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: searches, search sessions (gaps over 30 minutes split), longest session.

    One ordered scan over all searches gives each search the previous search time
    and its position; a search starts a session after a gap of more than 30 minutes.
    A second, much smaller scan over only the session starts plus one end marker
    per user (at position = the user's search count) finds each start's successor,
    and the difference of positions is the session's length.
    """
    searches = (_searches(spark, tables_dir, ["user_id", "timestamp"])
                .select("user_id", "query_id", iso_time("timestamp").alias("t"))
                .where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
                .withColumn("us", ntz_micros("t")))
    scanned = running_aggregates(searches, ["user_id"], ["us", "query_id"], {
        "prev_us": (F.col("us"), "max"),
        "pos": (F.lit(1).cast("long"), "sum")})
    starts = (scanned.where(F.col("prev_us").isNull()
                            | (F.col("us") - F.col("prev_us") > SESSION_GAP_MICROS))
                     .select("user_id", "pos", F.lit(False).alias("end")))
    ends = (scanned.groupBy("user_id").agg(F.count(F.lit(1)).alias("pos"))
                   .select("user_id", "pos", F.lit(True).alias("end")))
    bounded = running_aggregate(starts.unionByName(ends), ["user_id"], [F.col("pos").desc()],
                                F.col("pos"), "min", "next_pos")
    return bounded.groupBy("user_id").agg(
        F.max(F.when(F.col("end"), F.col("pos"))).alias("searches"),
        F.count(F.when(~F.col("end"), 1)).alias("search_sessions"),
        F.max(F.when(~F.col("end"), F.col("next_pos") - F.col("pos"))).alias("longest"))


_CURRENT = current_sql("search_queries")
_CURRENT_SESSIONS = current_sql("user_sessions")

SEARCH_ZERO_RESULT_DAILY_SQL = f"""
SELECT day, count(*) AS searches, count(n) AS known, count(*) FILTER (WHERE n = 0) AS zero,
       CASE WHEN count(n) > 0 THEN (count(*) FILTER (WHERE n = 0)) / count(n) END AS zero_rate
FROM (SELECT CAST({iso_sql('timestamp')} AS DATE) AS day, coalesce(results_count, resulst_count) AS n
      FROM {_CURRENT})
WHERE day IS NOT NULL GROUP BY day
"""

TOP_SEARCH_FILTERS_SQL = f"""
WITH w AS (SELECT query_id, lower(trim(f)) AS word FROM {_CURRENT}, UNNEST(filters) AS u(f)),
c AS (SELECT word, count(*) AS uses, count(DISTINCT query_id) AS searches
      FROM w WHERE word IS NOT NULL AND word <> '' GROUP BY word)
SELECT word, uses, searches, CAST(rank() OVER (ORDER BY uses DESC) AS INTEGER) AS rank
FROM c QUALIFY rank() OVER (ORDER BY uses DESC) <= 50
"""

SEARCH_THEN_BUY_SQL = f"""
WITH s AS (SELECT query_id, user_id, {iso_sql('timestamp')} AS t FROM {_CURRENT}),
b AS (SELECT user_id, {iso_sql('start_time')} AS t FROM {_CURRENT_SESSIONS}
      WHERE list_contains(actions, 'buy')),
m AS (SELECT s.query_id, CAST(s.t AS DATE) AS day,
             EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.t >= s.t
                     AND b.t <= s.t + INTERVAL 60 MINUTE) AS converted
      FROM s WHERE s.user_id IS NOT NULL AND s.t IS NOT NULL)
SELECT day, count(*) AS searches, count(*) FILTER (WHERE converted) AS converted,
       (count(*) FILTER (WHERE converted)) / count(*) AS rate
FROM m GROUP BY day
"""

SEARCH_SESSIONIZATION_SQL = f"""
WITH s AS (SELECT user_id, query_id, {iso_sql('timestamp')} AS t FROM {_CURRENT}),
g AS (SELECT user_id, query_id, t,
             CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS starts
      FROM s WHERE user_id IS NOT NULL AND t IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY t, query_id)),
n AS (SELECT user_id, sum(starts) OVER (PARTITION BY user_id ORDER BY t, query_id
                                       ROWS UNBOUNDED PRECEDING) AS session_no FROM g),
c AS (SELECT user_id, session_no, count(*) AS n FROM n GROUP BY ALL)
SELECT user_id, sum(n)::BIGINT AS searches, count(*) AS search_sessions, max(n) AS longest
FROM c GROUP BY user_id
"""
