"""Session reports: daily activity, durations, funnels, page graphs, overlaps, retention."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import label
from rivulet.functions.times import iso_time, minutes_between, ntz_micros
from rivulet.operators.graph import pagerank
from rivulet.operators.paths import frequent_paths
from rivulet.operators.ranking import top_k_with_ties
from rivulet.operators.scan import running_aggregates
from rivulet.plans.common import current, current_sql, documents, iso_sql, label_sql, minutes_sql
from rivulet.session import new_work_folder

FUNNEL_STEPS = ["search", "to_product", "to_cart", "buy"]


def _sessions(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return current(spark, tables_dir, "user_sessions", columns)


def _length_minutes() -> Column:
    start, end = iso_time("start_time"), iso_time("end_time")
    return F.when(end >= start, minutes_between(start, end))


def sessions_by_device_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (day, device): sessions, distinct users, mean length of well-timed sessions."""
    sessions = _sessions(spark, tables_dir, ["user_id", "start_time", "end_time", "device"])
    timed = (sessions.select("user_id", F.to_date(iso_time("start_time")).alias("day"),
                             label("device").alias("device"), _length_minutes().alias("minutes"))
                     .where(F.col("day").isNotNull()))
    return timed.groupBy("day", "device").agg(F.count(F.lit(1)).alias("sessions"),
                                              F.countDistinct("user_id").alias("users"),
                                              F.avg("minutes").alias("mean_minutes"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: sessions with a valid start and exact distinct users."""
    sessions = _sessions(spark, tables_dir, ["user_id", "start_time"])
    return (sessions.select(F.to_date(iso_time("start_time")).alias("day"), "user_id")
                    .where(F.col("day").isNotNull())
                    .groupBy("day").agg(F.count(F.lit(1)).alias("sessions"),
                                        F.countDistinct("user_id").alias("users")))


def daily_active_users_approx(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Per day: exact sessions and a HyperLogLog sketch estimate of distinct users.

    Each day keeps one mergeable sketch of at most 2^``lg_k`` 4-bit registers (8 KB
    at the default); its relative standard error is about 1.04/sqrt(2^lg_k), 0.8%,
    and small days are counted exactly while the sketch is still a list of hashes.
    """
    sessions = _sessions(spark, tables_dir, ["user_id", "start_time"])
    return (sessions.select(F.to_date(iso_time("start_time")).alias("day"), "user_id")
                    .where(F.col("day").isNotNull())
                    .groupBy("day").agg(F.count(F.lit(1)).alias("sessions"),
                                        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
                    .select("day", "sessions",
                            F.hll_sketch_estimate("sketch").cast("double").alias("users_estimate")))


def session_duration_quantiles_approx(spark: SparkSession, tables_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Per device: sessions and approximate 50th, 90th, 99th percentile lengths in minutes.

    The quantile sketch's rank error is at most n/``accuracy`` per device.
    """
    sessions = _sessions(spark, tables_dir, ["start_time", "end_time", "device"])
    timed = sessions.select(label("device").alias("device"), _length_minutes().alias("minutes")) \
                    .where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (timed.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
                 .select("device", "sessions", F.col("q")[0].alias("p50"),
                         F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def funnel_depth(actions: Column, steps: list[str]) -> Column:
    """How many funnel steps the list reaches in order (a greedy subsequence match)."""
    step_list = F.array(*[F.lit(s) for s in steps])
    return F.aggregate(actions, F.lit(0), lambda depth, action: F.when(
        (depth < len(steps)) & F.coalesce(action == F.element_at(step_list, depth + 1), F.lit(False)),
        depth + 1).otherwise(depth))


def action_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching each ordered step: search, to_product, to_cart, buy."""
    sessions = _sessions(spark, tables_dir, ["actions"]).where(F.col("actions").isNotNull())
    depth = sessions.select(funnel_depth(F.col("actions"), FUNNEL_STEPS).alias("depth"))
    counts = depth.agg(F.count(F.lit(1)).alias("c0"),
                       *[F.count(F.when(F.col("depth") >= k, 1)).alias(f"c{k}")
                         for k in range(1, len(FUNNEL_STEPS) + 1)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(FUNNEL_STEPS[k - 1]).alias("action"),
                 F.col(f"c{k}").alias("sessions"),
                 F.try_divide(F.col(f"c{k}"), F.col(f"c{k - 1}")).alias("rate"))
        for k in range(1, len(FUNNEL_STEPS) + 1)]))
    return counts.select(rows.alias("r")).select("r.*")


def _marked(values: Column) -> Column:
    """(value, before) pairs of a sorted list: a value that differs from the one before it is the list's first of its kind."""
    return F.arrays_zip(values.alias("value"), F.concat(F.array(F.lit(None)), values).alias("before"))


#: Documents whose visits one task counts at once, so that its memory does not grow with the table.
_SESSIONS_PER_TASK = 200_000


def page_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: visits, sessions visiting it, distinct users of those sessions."""
    tasks = documents(spark, tables_dir, "user_sessions").count() // _SESSIONS_PER_TASK + 1
    sessions = _sessions(spark, tables_dir, ["user_id", "pages_visited"]).repartition(tasks, "session_id")
    visits = (sessions.select("user_id", F.sort_array("pages_visited").alias("pages"))
                      .select("user_id", F.explode(_marked(F.col("pages"))).alias("p"))
                      .where(F.col("p.value").isNotNull()))
    first = F.when(F.col("p.value").eqNullSafe(F.col("p.before")), 0).otherwise(1)
    per_user = visits.groupBy(F.col("p.value").alias("page"), "user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(first).alias("sessions"))
    return per_user.groupBy("page").agg(F.sum("visits").alias("visits"), F.sum("sessions").alias("sessions"),
                                        F.count("user_id").alias("users"))


def _moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(moves): every current session's page-to-page moves, those from or to null left out."""
    pages = F.col("pages_visited")
    n = F.size(pages)
    pairs = F.when(pages.isNotNull() & (n >= 2), F.arrays_zip(F.slice(pages, 1, n - 1).alias("from_page"),
                                                              F.slice(pages, 2, n - 1).alias("to_page")))
    return _sessions(spark, tables_dir, ["pages_visited"]).select(
        F.filter(pairs, lambda p: p.from_page.isNotNull() & p.to_page.isNotNull()).alias("moves"))


def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (from_page, to_page): consecutive moves and the sessions containing them."""
    moves = (_moves(spark, tables_dir).select(F.sort_array("moves").alias("moves"))
             .select(F.explode(_marked(F.col("moves"))).alias("m")).where(F.col("m.value").isNotNull()))
    first = F.when(F.col("m.value").eqNullSafe(F.col("m.before")), 0).otherwise(1)
    return moves.groupBy("m.value.from_page", "m.value.to_page").agg(F.count(F.lit(1)).alias("transitions"),
                                                                     F.sum(first).alias("sessions"))


def page_rank_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of pages over the weighted graph of page-to-page moves (damping 0.85)."""
    sessions = _sessions(spark, tables_dir, ["pages_visited"])
    nodes = (sessions.select(F.explode("pages_visited").alias("node"))
                     .where(F.col("node").isNotNull()).distinct())
    edges = (_moves(spark, tables_dir).select(F.inline("moves")).where(F.col("from_page") != F.col("to_page"))
             .groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return pagerank(nodes, edges).select(F.col("node").alias("page"), "rank")


def frequent_page_paths(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Page sequences, other pages in between allowed, that at least ``share`` of all sessions contain.

    Grown page by page: only frequent paths are ever extended, each within the sessions that contain them.
    """
    folder = new_work_folder(spark, "pages-visited")
    _sessions(spark, tables_dir, ["pages_visited"]).select("pages_visited").write.parquet(folder)
    visits = spark.read.schema("pages_visited array<bigint>").parquet(folder)
    sessions = visits.count()
    paths = frequent_paths(visits, max(2, math.ceil(round(share * sessions, 6))))
    return spark.createDataFrame([(pages, n, n / sessions) for pages, n in paths],
                                 "pages array<bigint>, sessions bigint, share double")


def heavy_users_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k users with the most sessions, ties at the cut included."""
    sessions = _sessions(spark, tables_dir, ["user_id"]).where(F.col("user_id").isNotNull())
    counts = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    return top_k_with_ties(counts, "sessions", k)


def overlapping_sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose sessions overlap in time, with the number of overlapping pairs.

    Pairs are counted, never listed: one ordered scan per user keeps the number of sessions
    under way, and each session overlaps as many earlier ones as are under way when it starts.  At equal
    times sessions end first.  Those without length come next, which never count as under way,
    and then others start.
    """
    sessions = _sessions(spark, tables_dir, ["user_id", "start_time", "end_time"])
    start, end = F.col("s"), F.col("e")
    steps = F.when(end > start, F.array(_step(end, 0, -1), _step(start, 2, 1))).otherwise(F.array(_step(start, 1, 0)))
    rows = (sessions.select("user_id", "session_id", ntz_micros(iso_time("start_time")).alias("s"),
                            ntz_micros(iso_time("end_time")).alias("e"))
            .where(F.col("user_id").isNotNull() & (end >= start))
            .select("user_id", "session_id", F.inline(steps)))
    scanned = running_aggregates(rows, ["user_id"], ["t", "kind", "session_id"], {"under_way": (F.col("change"), "sum")})
    return (scanned.where("kind > 0").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("under_way").alias("overlapping_pairs"))
            .where(F.col("overlapping_pairs") > 0))


def _step(time: Column, kind: int, change: int) -> Column:
    return F.struct(time.alias("t"), F.lit(kind).alias("kind"), F.lit(change).cast("long").alias("change"))


def user_monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts by month of first session, and active users in each later month."""
    sessions = _sessions(spark, tables_dir, ["user_id", "start_time"])
    months = (sessions.select("user_id", F.trunc(F.to_date(iso_time("start_time")), "month").alias("month"))
                      .where(F.col("user_id").isNotNull() & F.col("month").isNotNull())
                      .distinct())
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, "user_id")
                    .select("cohort_month",
                            F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
                    .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_month").select("cohort_month", "month_offset", "cohort_size",
                                                     "active_users")


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: sessions, buying sessions, searches, tickets, reviews, first and last seen."""
    def part(df: DataFrame, user: Column, time: Column, sessions=0, buys=None, searches=0,
             tickets=0, reviews=0) -> DataFrame:
        return df.select(user.alias("user_id"),
                         F.lit(sessions).cast("long").alias("sessions"),
                         (buys if buys is not None else F.lit(0)).cast("long").alias("buy_sessions"),
                         F.lit(searches).cast("long").alias("searches"),
                         F.lit(tickets).cast("long").alias("tickets"),
                         F.lit(reviews).cast("long").alias("reviews"),
                         time.alias("t")).where(F.col("user_id").isNotNull())

    sessions = _sessions(spark, tables_dir, ["user_id", "start_time", "actions"])
    searches = current(spark, tables_dir, "search_queries", ["user_id", "timestamp"])
    tickets = current(spark, tables_dir, "support_tickets", ["user_id", "created_at"])
    reviews = current(spark, tables_dir, "moderation_queue", ["user_id", "uder_id", "submitted_at"])
    buy = F.coalesce(F.array_contains("actions", "buy"), F.lit(False)).cast("long")
    parts = (part(sessions, F.col("user_id"), iso_time("start_time"), sessions=1, buys=buy)
             .unionByName(part(searches, F.col("user_id"), iso_time("timestamp"), searches=1))
             .unionByName(part(tickets, F.col("user_id"), iso_time("created_at"), tickets=1))
             .unionByName(part(reviews, F.coalesce("user_id", "uder_id"), iso_time("submitted_at"),
                               reviews=1)))
    return parts.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ["sessions", "buy_sessions", "searches", "tickets", "reviews"]],
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"))


_CURRENT = current_sql("user_sessions")
_START = iso_sql("start_time")
_END = iso_sql("end_time")
_LENGTH = f"CASE WHEN {_END} >= {_START} THEN {minutes_sql(_START, _END)} END"

SESSIONS_BY_DEVICE_DAILY_SQL = f"""
SELECT CAST({_START} AS DATE) AS day, {label_sql('device')} AS device, count(*) AS sessions,
       count(DISTINCT user_id) AS users, avg({_LENGTH}) AS mean_minutes
FROM {_CURRENT} WHERE {_START} IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({_START} AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS users
FROM {_CURRENT} WHERE {_START} IS NOT NULL GROUP BY 1
"""

ACTION_FUNNEL_SQL = f"""
WITH d AS (
  SELECT list_reduce(actions,
           lambda depth, a: CASE WHEN depth < 4 AND a IS NOT DISTINCT FROM
                                 ['search', 'to_product', 'to_cart', 'buy'][depth + 1]
                                 THEN depth + 1 ELSE depth END, 0) AS depth
  FROM {_CURRENT} WHERE actions IS NOT NULL
), c AS (
  SELECT count(*) AS c0, count(*) FILTER (WHERE depth >= 1) AS c1,
         count(*) FILTER (WHERE depth >= 2) AS c2, count(*) FILTER (WHERE depth >= 3) AS c3,
         count(*) FILTER (WHERE depth >= 4) AS c4 FROM d
)
SELECT 1 AS step, 'search' AS action, c1 AS sessions, c1 / c0 AS rate FROM c
UNION ALL SELECT 2, 'to_product', c2, c2 / c1 FROM c
UNION ALL SELECT 3, 'to_cart', c3, c3 / c2 FROM c
UNION ALL SELECT 4, 'buy', c4, c4 / c3 FROM c
"""

PAGE_VISIT_COUNTS_SQL = f"""
SELECT page, count(*) AS visits, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users
FROM (SELECT session_id, user_id, UNNEST(pages_visited) AS page FROM {_CURRENT})
WHERE page IS NOT NULL GROUP BY page
"""

PAGE_TRANSITION_COUNTS_SQL = f"""
WITH p AS (SELECT session_id, pages_visited AS l FROM {_CURRENT} WHERE len(pages_visited) >= 2),
t AS (SELECT session_id, l[i] AS from_page, l[i + 1] AS to_page
      FROM p, range(1, len(l)) AS r(i))
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM t WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY 1, 2
"""

HEAVY_USERS_TOP_SQL = f"""
SELECT user_id, count(*) AS sessions, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM {_CURRENT} WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 20
"""

OVERLAPPING_SESSIONS_SQL = f"""
WITH c AS (SELECT user_id, session_id, {_START} AS s, {_END} AS e FROM {_CURRENT}
           WHERE user_id IS NOT NULL AND {_START} IS NOT NULL AND {_END} IS NOT NULL
             AND {_END} >= {_START}),
p AS (SELECT a.user_id, count(*) AS pairs FROM c a JOIN c b
        ON a.user_id = b.user_id AND a.session_id < b.session_id AND a.s < b.e AND b.s < a.e
      GROUP BY a.user_id),
n AS (SELECT user_id, count(*) AS sessions FROM c GROUP BY user_id)
SELECT n.user_id, n.sessions, p.pairs AS overlapping_pairs FROM n JOIN p USING (user_id)
"""

USER_MONTHLY_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', CAST({_START} AS DATE)) AS month
           FROM {_CURRENT} WHERE user_id IS NOT NULL AND {_START} IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS month_offset,
       z.cohort_size, count(*) AS active_users
FROM m JOIN f USING (user_id) JOIN z USING (cohort_month) GROUP BY 1, 2, 3
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH parts AS (
  SELECT user_id, 1 AS sessions, CASE WHEN list_contains(actions, 'buy') THEN 1 ELSE 0 END AS buys,
         0 AS searches, 0 AS tickets, 0 AS reviews, {_START} AS t FROM {_CURRENT}
  UNION ALL SELECT user_id, 0, 0, 1, 0, 0, {iso_sql('timestamp')} FROM {current_sql('search_queries')}
  UNION ALL SELECT user_id, 0, 0, 0, 1, 0, {iso_sql('created_at')} FROM {current_sql('support_tickets')}
  UNION ALL SELECT coalesce(user_id, uder_id), 0, 0, 0, 0, 1, {iso_sql('submitted_at')}
            FROM {current_sql('moderation_queue')}
)
SELECT user_id, sum(sessions)::BIGINT AS sessions, sum(buys)::BIGINT AS buy_sessions,
       sum(searches)::BIGINT AS searches, sum(tickets)::BIGINT AS tickets,
       sum(reviews)::BIGINT AS reviews, min(t) AS first_seen, max(t) AS last_seen
FROM parts WHERE user_id IS NOT NULL GROUP BY user_id
"""

# PageRank as 200 power iterations over a transition table in which every dangling page
# links to every page; rows of weight 0 keep every page present in every iteration.
PAGE_RANK_SQL = f"""
WITH RECURSIVE
s AS (SELECT pages_visited AS l FROM {_CURRENT} WHERE pages_visited IS NOT NULL),
nodes AS (SELECT DISTINCT x AS node FROM s, UNNEST(l) AS t(x) WHERE x IS NOT NULL),
cnt AS (SELECT count(*) AS n FROM nodes),
moves AS (SELECT l[i] AS src, l[i + 1] AS dst FROM s, range(1, len(l)) AS r(i)),
w AS (SELECT src, dst, count(*) AS w FROM moves
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY src, dst),
outw AS (SELECT src, sum(w) AS total FROM w GROUP BY src),
tr AS (SELECT w.src, w.dst, w.w / outw.total AS p FROM w JOIN outw USING (src)
       UNION ALL
       SELECT d.node, a.node, 1.0 / cnt.n FROM nodes d, nodes a, cnt
       WHERE d.node NOT IN (SELECT src FROM outw)
       UNION ALL
       SELECT node, node, 0.0 FROM nodes),
pr(it, node, rank) AS (
  SELECT 0, node, 1.0 / (SELECT n FROM cnt) FROM nodes
  UNION ALL
  SELECT pr.it + 1, tr.dst, 0.15 / any_value(cnt.n) + 0.85 * sum(pr.rank * tr.p)
  FROM pr JOIN tr ON pr.node = tr.src, cnt
  WHERE pr.it < 200 GROUP BY pr.it, tr.dst)
SELECT node AS page, rank FROM pr WHERE it = 200
"""


def device_action_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (device, action): occurrences, sessions containing it, share of the device's actions.

    Current sessions only; device trimmed and lower-cased (null its own group); null
    action lists and null actions contribute nothing.  Counts combine map-side per
    (device, action, session) before the per-device totals.
    """
    sessions = _sessions(spark, tables_dir, ["device", "actions"])
    per_session = (sessions.select("session_id", label("device").alias("device"),
                                   F.explode("actions").alias("action"))
                           .where(F.col("action").isNotNull())
                           .groupBy("device", "action", "session_id").agg(F.count(F.lit(1)).alias("n")))
    counts = per_session.groupBy("device", "action").agg(F.sum("n").alias("occurrences"),
                                                         F.count(F.lit(1)).alias("sessions"))
    # One row per (device, action) here, so the per-device total is a small window.
    device_total = F.sum("occurrences").over(Window.partitionBy("device"))
    return counts.withColumn("share", F.col("occurrences") / device_total)


DEVICE_ACTION_MIX_SQL = f"""
WITH a AS (SELECT session_id, {label_sql('device')} AS device, x AS action
           FROM {_CURRENT}, UNNEST(actions) AS t(x) WHERE x IS NOT NULL),
c AS (SELECT device, action, count(*) AS occurrences, count(DISTINCT session_id) AS sessions
      FROM a GROUP BY device, action)
SELECT device, action, occurrences, sessions,
       occurrences / sum(occurrences) OVER (PARTITION BY device) AS share
FROM c
"""
