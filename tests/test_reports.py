"""Reports without a fixed SQL statement: brute-force checks and stated error bounds."""

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import duckdb_over
from rivulet.operators.latest import latest_by_key
from rivulet.plans import events, models, recommendations, search, sessions, survey, survey_reports
from rivulet.plans.common import current_sql, iso_sql
from rivulet.plans.survey import RISK_SCORE_SQL
from rivulet.schemas import USER_SESSIONS


def _write_sessions(spark, folder, rows):
    spark.createDataFrame(rows, USER_SESSIONS).write.parquet(f"{folder}/user_sessions.parquet")


def test_overlapping_pairs_match_brute_force(spark, scratch):
    # Made-up sessions for the test: touching, nested, zero-length and backwards spans.
    t = "2025-01-01T00:{:02d}:00"
    spans = [(0, 10), (5, 15), (10, 20), (10, 10), (10, 10), (3, 3), (30, 40), (30, 40), (50, 45)]
    rows = [(f"i{i}", i, 1, t.format(s), t.format(e), [1], "web", ["buy"]) for i, (s, e) in enumerate(spans)]
    rows += [("j0", 100, 2, t.format(0), t.format(10), [1], "web", []),
             ("j1", 101, 2, t.format(10), t.format(20), [1], "web", []),
             ("k0", 102, None, t.format(0), t.format(10), [1], "web", [])]
    _write_sessions(spark, scratch, rows)
    got = {r.user_id: (r.sessions, r.overlapping_pairs)
           for r in sessions.overlapping_sessions_per_user(spark, scratch).collect()}
    valid = [(s, e) for s, e in spans if e >= s]
    pairs = sum(1 for a, b in itertools.combinations(valid, 2) if a[0] < b[1] and b[0] < a[1])
    assert got == {1: (len(valid), pairs)}


def test_daily_active_users_estimate_within_five_percent(spark, tables_01):
    exact = {r.day: (r.sessions, r.users) for r in sessions.daily_active_users(spark, tables_01).collect()}
    approx = sessions.daily_active_users_approx(spark, tables_01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        sessions_exact, users_exact = exact[r.day]
        assert r.sessions == sessions_exact
        assert abs(r.users_estimate - users_exact) <= 0.05 * users_exact


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    return any(abs(i - q * n) <= 0.01 * n + 1 for i, x in enumerate(values, start=1) if x == v)


def test_session_quantiles_within_rank_error(spark, tables_01):
    con = duckdb_over(tables_01)
    start, end = iso_sql("start_time"), iso_sql("end_time")
    lengths = con.execute(f"""
        SELECT lower(trim(device)), (epoch_us({end}) - epoch_us({start})) / 60000000.0
        FROM {current_sql('user_sessions')} WHERE {start} IS NOT NULL AND {end} >= {start}""").fetchall()
    by_device = {}
    for device, minutes in lengths:
        by_device.setdefault(device, []).append(minutes)
    got = sessions.session_duration_quantiles_approx(spark, tables_01).collect()
    assert {r.device for r in got} == set(by_device)
    for r in got:
        values = by_device[r.device]
        assert r.sessions == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_score_quantiles_within_rank_error(spark, tables_01):
    con = duckdb_over(tables_01)
    scores = con.execute(f"SELECT country, {RISK_SCORE_SQL} FROM survey_export").fetchall()
    by_country = {}
    for country, s in scores:
        by_country.setdefault(country, []).append(s)
    for r in survey_reports.score_quantiles_approx(spark, tables_01).collect():
        values = by_country[r.country]
        assert r.respondents == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_search_heavy_hitters_bounds(spark, tables_01):
    words = [r.w for r in latest_by_key(
        spark.read.parquet(f"{tables_01}/search_queries.parquet").select("query_id", "_id", "query_text"),
        "query_id").select(F.explode(search.search_words("query_text")).alias("w")).collect()]
    truth, n = Counter(words), len(words)
    got = {r.word: r.estimated_count for r in search.search_terms_heavy_hitters_approx(spark, tables_01).collect()}
    for word, count in truth.items():
        if count >= 0.001 * n:
            assert word in got
        if count < 0.0009 * n:
            assert word not in got
    for word, estimate in got.items():
        assert abs(estimate - truth[word]) <= 0.0001 * n


def test_event_windows_between_on_time_and_all(spark, tables_01):
    con = duckdb_over(tables_01)
    ts = iso_sql("timestamp")
    rows = con.execute(f"""
        WITH e AS (SELECT event_id, _id, {ts} AS t, lower(trim(event_type)) AS k FROM event_logs),
        v AS (SELECT *, max(t) OVER (ORDER BY event_id, _id ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS seen FROM e WHERE t IS NOT NULL)
        SELECT date_trunc('hour', t) AS w, k, count(*) AS total,
               count(*) FILTER (WHERE seen IS NULL OR t >= seen - INTERVAL 2 HOUR) AS on_time
        FROM v GROUP BY 1, 2""").fetchall()
    got = {(r.window_start, r.event_type): r.events
           for r in events.event_window_counts_stream(spark, tables_01).collect()}
    for w, k, total, on_time in rows:
        if on_time > 0:
            assert on_time <= got[(w, k)] <= total
    for r in events.event_window_counts_stream(spark, tables_01).limit(5).collect():
        assert r.window_end - r.window_start == dt.timedelta(hours=1)


def test_components_cover_every_linked_user(spark, small_tables):
    comps = recommendations.user_product_components(spark, small_tables).collect()
    by_component = Counter(r.component for r in comps)
    for r in comps:
        assert r.component <= r.user_id
        assert r.users_in_component == by_component[r.component]


def test_page_rank_sums_to_one(spark, small_tables):
    ranks = [r.rank for r in sessions.page_rank_visits(spark, small_tables).collect()]
    assert ranks and all(r > 0 for r in ranks)
    assert math.isclose(sum(ranks), 1.0, rel_tol=1e-8)


def test_models_produce_held_out_predictions(spark, small_tables):
    blocked = models.review_block_classifier(spark, small_tables)
    assert blocked.columns == ["review_id", "blocked", "p_blocked", "predicted_blocked", "held_out",
                               "holdout_auc"]
    rows = blocked.collect()
    assert all(0 <= r.p_blocked <= 1 for r in rows)
    reviews = spark.read.parquet(f"{small_tables}/moderation_queue.parquet").select("review_id").distinct()
    assert len(rows) == reviews.count() and any(r.held_out for r in rows)
    clusters = models.kmeans_session_clusters(spark, small_tables, k=4)
    assert {r.cluster for r in clusters.collect()} <= set(range(4))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(0, 8)), min_size=1, max_size=25))
def test_overlapping_pairs_property(spark, tmp_path_factory, spans):
    folder = str(tmp_path_factory.mktemp("overlaps"))
    t = "2025-01-01T00:{:02d}:00"
    rows = [(f"s{i}", i, user, t.format(start), t.format(start + length), [1], "web", [])
            for i, (user, start, length) in enumerate(spans)]
    _write_sessions(spark, folder, rows)
    got = {r.user_id: (r.sessions, r.overlapping_pairs)
           for r in sessions.overlapping_sessions_per_user(spark, folder).collect()}
    expected = {}
    for user in {u for u, _, _ in spans}:
        mine = [(s, s + n) for u, s, n in spans if u == user]
        pairs = sum(1 for a, b in itertools.combinations(mine, 2) if a[0] < b[1] and b[0] < a[1])
        if pairs:
            expected[user] = (len(mine), pairs)
    assert got == expected


def test_session_clusters_are_nearest_centres(spark, small_tables):
    features = models.session_features(latest_by_key(
        spark.read.parquet(f"{small_tables}/user_sessions.parquet")
             .select("session_id", "_id", "start_time", "end_time", "pages_visited", "actions"),
        "session_id"))
    model = models.fit_session_clusters(features, k=4)
    centres = np.array([c for c in model.stages[-1].clusterCenters()])
    rows = model.transform(features).select("features", "cluster").collect()
    points = np.array([r.features.toArray() for r in rows])
    nearest = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == np.array([r.cluster for r in rows])).all()
    again = models.kmeans_session_clusters(spark, small_tables, k=4).orderBy("session_id").collect()
    first = models.kmeans_session_clusters(spark, small_tables, k=4).orderBy("session_id").collect()
    assert again == first


def test_block_probabilities_follow_the_logistic_model(spark, small_tables):
    reviews = latest_by_key(
        spark.read.parquet(f"{small_tables}/moderation_queue.parquet")
             .select("review_id", "_id", "review_text", "rating", "flags", "moderation_status"),
        "review_id")
    data = models.review_features(reviews)
    model = models.fit_block_classifier(data)
    lr = model.stages[-1]
    weights, intercept = lr.coefficients.toArray(), lr.intercept
    for r in model.transform(data).select("features", "probability").collect():
        expected = 1 / (1 + math.exp(-(float(r.features.dot(weights)) + intercept)))
        assert math.isclose(r.probability[1], expected, rel_tol=1e-9, abs_tol=1e-12)


def test_duplicate_lines_describe_the_same_groups(spark, odd_tables):
    groups = {r.first_line: (r.copies, list(r.lines))
              for r in survey_reports.survey_duplicate_answers(spark, odd_tables).collect()}
    lines = {}
    for r in survey_reports.survey_duplicate_lines(spark, odd_tables).collect():
        lines.setdefault(r.first_line, (r.copies, []))[1].append(r.line)
    assert {k: (c, sorted(v)) for k, (c, v) in lines.items()} == groups


def test_only_rows_without_a_reason_are_scored_and_published(spark, small_tables):
    unfit = survey_reports.staged_survey_quarantine(spark, small_tables)
    work = unfit.inputFiles()[0].rsplit("/", 2)[0]
    published = spark.read.parquet(f"{work}/topic").count()
    staged = spark.read.parquet(f"{small_tables}/survey_export.parquet")
    assert unfit.count() > 0 and published > 0 and published == staged.count() - unfit.count()
    unfit_ids = {r.id for r in unfit.collect()}
    scored = survey.read_scores(spark, f"{work}/scores").collect()
    assert scored and not unfit_ids & {r.id for r in scored}


def test_pages_and_moves_repeated_within_a_session_count_it_once(spark, scratch):
    t = "2025-01-01T00:00:00"
    lists = [(1, 1, [5, 7, 5, 7, None, 5]), (2, 1, [5, 5, 5]), (3, None, [7]), (4, 2, [None]), (5, 2, None), (6, 2, [])]
    _write_sessions(spark, scratch, [(f"i{s}", s, user, t, t, pages, "web", []) for s, user, pages in lists])
    assert {tuple(r) for r in sessions.page_visit_counts(spark, scratch).collect()} == {(5, 6, 2, 1), (7, 3, 2, 1)}
    assert {tuple(r) for r in sessions.page_transition_counts(spark, scratch).collect()} == {
        (5, 7, 2, 1), (7, 5, 1, 1), (5, 5, 2, 1)}
