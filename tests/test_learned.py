"""Learned jobs against independent computations, on small made-up rows and the exported tables."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rivulet.operators import paths
from rivulet.plans import models, recommender, sessions
from rivulet.schemas import USER_SESSIONS


def test_scorecard_weights_equal_an_independent_solver(spark, tables_01):
    staged = spark.read.parquet(f"{tables_01}/survey_followup.parquet")
    rows = staged.distinct().where("id % 5 <> 0 AND treatment IS NOT NULL").toPandas()
    x = np.column_stack([np.ones(len(rows))] + [
        (rows[c].eq(True) if value == "true" else rows[c].eq(value)).fillna(False).astype(float) for c, value in models.INDICATORS])
    y, penalty = rows["treatment"].astype(float).to_numpy(), np.diag([0.0] + [0.01] * 18)
    w = np.zeros(19)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ w)
    fit = models.fit_scorecard(staged)
    found = {(r.answer, r.value): r for r in fit.points.collect()}
    assert len(found) == 18
    for key, expected in zip(models.INDICATORS, w[1:]):
        assert abs(found[key].weight - expected) < 0.001
    assert max(abs(r.points) for r in found.values()) == 10
    held_out = staged.distinct().where("id % 5 = 0 AND treatment IS NOT NULL").toPandas()
    points = sum(((held_out[c].eq(True) if v == "true" else held_out[c].eq(v)).fillna(False).astype(int) * found[c, v].points
                  for c, v in models.INDICATORS))
    yes, no = (points[held_out["treatment"].astype(bool) == t].to_numpy() for t in (True, False))
    area = ((yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2)
    assert abs(fit.fitted_auc - area) < 1e-6 and fit.fitted_auc > 0.65 and 0 < fit.hand_set_auc < 1


def test_lists_hold_the_best_unrated_products(spark):
    random_numbers = np.random.default_rng(1)
    users, products = random_numbers.normal(size=(30, 3)), random_numbers.normal(size=(25, 3))
    rated = {(u, p) for u in range(30) for p in range(25) if random_numbers.random() < 0.3} | {(0, p) for p in range(22)}
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], f"{c} long, factors array<double>")
              for m, c in ((users, "u"), (products, "p"))]
    pairs = spark.createDataFrame(sorted(rated), "u long, p long")
    for size in (7, 100):  # several blocks of products, and one
        found = {}
        for r in recommender.best_products(*frames, pairs, count=10, block_products=size).collect():
            found.setdefault(r.u, {})[r.position] = r.p
        for u in range(30):
            order = sorted((p for p in range(25) if (u, p) not in rated), key=lambda p: -users[u] @ products[p])[:10]
            assert [found[u][i + 1] for i in range(len(order))] == order


def test_recommendations_beat_the_mean(spark, tables_01):
    given = recommender.user_ratings(spark.read.parquet(f"{tables_01}/moderated_reviews.parquet")).toPandas()
    out = recommender.recommend_products(spark, tables_01)
    rows = out.toPandas()
    assert not rows.duplicated(["user_id", "product_id"]).any() and rows["predicted_rating"].notna().all()
    judged = rows[rows["position"].isna()]
    assert len(judged) == given["held_out"].sum()
    error = np.sqrt(((judged["rating"] - judged["predicted_rating"]) ** 2).mean())
    assert error <= 0.8 * np.sqrt(((judged["rating"] - given[~given["held_out"]]["rating"].mean()) ** 2).mean())
    known = set(map(tuple, given[["user_id", "product_id"]].to_numpy()))
    lists = rows[rows["position"].notna()]
    assert not known & set(map(tuple, lists[["user_id", "product_id"]].to_numpy()))
    assert set(lists["user_id"]) == set(given["user_id"])
    one = lists[lists["user_id"] == lists["user_id"].iloc[0]].sort_values("position")
    document = (recommender.recommendation_documents(out, dt.datetime(2026, 1, 1))
                .where(F.col("user_id") == int(one["user_id"].iloc[0])).first())
    assert list(document.recommended_products) == one["product_id"].tolist()
    assert document.last_updated == "2026-01-01T00:00:00" and len(document._id) == 24


def test_recommendations_without_anything_to_learn(spark):
    ratings = "user_id long, product_id long, rating long, held_out boolean"
    assert recommender.recommend(spark.createDataFrame([], ratings)).count() == 0
    only = recommender.recommend(spark.createDataFrame([(2 ** 40, 3, 5, True)], ratings)).collect()
    assert [(r.user_id, r.product_id, r.rating, r.predicted_rating) for r in only] == [(2 ** 40, 3, 5, 0.0)]


def test_frequent_paths_equal_brute_force(spark, scratch):
    pick = random.Random(6)
    visits = [pick.choices([1, 2, 3, 4, None], k=pick.randint(0, 6)) for _ in range(60)] + [None] * 5
    rows = [(f"{i:024x}", i, 1, None, None, pages, "web", []) for i, pages in enumerate(visits)]
    rows.append((f"{99:024x}", 0, 1, None, None, [4, 4, 4, 4, 4, 4], "web", []))  # replaces session 0
    spark.createDataFrame(rows, USER_SESSIONS).write.parquet(f"{scratch}/user_sessions.parquet")
    visits[0] = [4] * 6
    expected = {}
    for pages in visits:
        present = [p for p in pages or [] if p is not None]
        for path in {c for size in range(2, 7) for c in itertools.combinations(present, size)}:
            expected[path] = expected.get(path, 0) + 1
    needed = max(2, math.ceil(0.1 * len(visits)))
    found = {tuple(r.pages): (r.sessions, r.share) for r in sessions.frequent_page_paths(spark, scratch, 0.1).collect()}
    assert found == {p: (n, n / len(visits)) for p, n in expected.items() if n >= needed}


def test_paths_counted_in_blocks_equal_brute_force(spark, monkeypatch):
    pick = random.Random(8)
    lists = [pick.choices([3, 5, 8, 2 ** 40, None], k=pick.randint(0, 6)) for _ in range(50)] + [None]
    expected = Counter(path for values in lists for path in {
        c for size in range(2, 7) for c in itertools.combinations([v for v in values or [] if v is not None], size)})
    monkeypatch.setattr(paths, "BLOCK_EXTENSIONS", 9)
    found = paths.frequent_paths(spark.createDataFrame([(v,) for v in lists], "pages array<bigint>"), 4)
    assert {tuple(path): n for path, n in found} == {path: n for path, n in expected.items() if n >= 4}
    assert len(found) == len({tuple(path) for path, _ in found})
