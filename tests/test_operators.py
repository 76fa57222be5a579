"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import math
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import (bipartite_components, frequent_items, latest_by_key, merge_latest,
                               number_rows, pagerank, running_aggregate, top_k_with_ties)
from rivulet.operators.graph import spread_edges
from rivulet.operators.quantiles import exact_lower_quantile


def test_number_rows_follow_order_across_files_and_splits(spark, scratch):
    rng = random.Random(7)
    lines = rng.sample(range(1, 50_000), 3_000)
    half = len(lines) // 2
    spark.createDataFrame([(x,) for x in lines[:half]], "line long").repartition(5) \
        .write.parquet(f"{scratch}/a")
    spark.createDataFrame([(x,) for x in lines[half:]], "line long").repartition(7) \
        .write.parquet(f"{scratch}/b")
    df = spark.read.parquet(f"{scratch}/a", f"{scratch}/b")
    for partitions in (1, 3, 16):
        got = {r.line: r.rn for r in number_rows(df, ["line"], "rn", num_partitions=partitions).collect()}
        expected = {line: i + 1 for i, line in enumerate(sorted(lines))}
        assert got == expected


def test_number_rows_start_and_empty(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    assert sorted((r.k, r.i) for r in number_rows(df, ["k"], "i", start=0).collect()) == [(1, 0), (2, 1), (3, 2)]
    empty = spark.createDataFrame([], "k int")
    assert number_rows(empty, ["k"], "i").count() == 0


def _brute_running(rows, how, inclusive):
    out = {}
    by_key = {}
    for key, order, value in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1])):
        seen = by_key.setdefault(key, [])
        window = seen + [value] if inclusive else list(seen)
        present = [v for v in window if v is not None]
        if how == "sum":
            out[(key, order)] = sum(present)
        elif how == "max":
            out[(key, order)] = max(present) if present else None
        else:
            out[(key, order)] = min(present) if present else None
        seen.append(value)
    return out


def test_running_aggregate_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(4_000):
        key = 7 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])   # one hot key, null keys
        value = None if rng.random() < 0.05 else rng.randint(-50, 50)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k int, o int, v int")
    for how in ("sum", "max", "min"):
        for inclusive in (False, True):
            got = running_aggregate(df, ["k"], ["o"], F.col("v"), how, "out", inclusive=inclusive,
                                    num_partitions=9).collect()
            expected = _brute_running(rows, how, inclusive)
            assert {(r.k, r.o): r.out for r in got} == expected


def test_latest_by_key_and_merge(spark):
    docs = spark.createDataFrame(
        [(1, "a1", "x"), (1, "a3", "z"), (1, "a2", "y"), (2, "b1", None), (3, "c1", "q")],
        "k int, _id string, v string")
    latest = {r.k: (r._id, r.v) for r in latest_by_key(docs, "k").collect()}
    assert latest == {1: ("a3", "z"), 2: ("b1", None), 3: ("c1", "q")}
    old = docs.where("_id in ('a1', 'b1')")
    new = docs.where("_id not in ('a1', 'b1')")
    once = {tuple(r) for r in merge_latest(old, new, "k").collect()}
    twice = {tuple(r) for r in merge_latest(merge_latest(old, new, "k"), new, "k").collect()}
    reversed_order = {tuple(r) for r in merge_latest(new, old, "k").collect()}
    assert once == twice == reversed_order == {tuple(r) for r in latest_by_key(docs, "k").collect()}


def test_top_k_with_ties_keeps_every_tie_at_the_cut(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 7), ("e", 1)], "w string, n int")
    got = sorted((r.w, r.rank) for r in top_k_with_ties(df, "n", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 2)]
    assert top_k_with_ties(df, "n", 50).count() == 5


def test_frequent_items_respects_its_error_bounds(spark):
    rng = np.random.default_rng(5)
    words = [f"w{int(x)}" for x in rng.zipf(1.3, 60_000) if x < 5_000]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    support, error = 0.01, 0.002
    got = {r.item: r.estimated_count for r in frequent_items(df, "word", support, error).collect()}
    truth = Counter(words)
    n = len(words)
    for word, count in truth.items():
        if count >= support * n:
            assert word in got
        if count < (support - error) * n:
            assert word not in got
    for word, estimate in got.items():
        assert truth[word] - error * n <= estimate <= truth[word]


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, p in edges:
        parent[find(("u", u))] = find(("p", p))
    groups = {}
    for u, _ in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    return {u: min(members) for members in groups.values() for u in members}


def test_bipartite_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(0, 300), rng.randint(0, 400)) for _ in range(350)]
    edges += [(500 + i, 900 + i // 2) for i in range(20)]   # a chain of pairs
    users, products = bipartite_components(spark.createDataFrame(edges, "u long, p long"), "u", "p")
    got = {r.u: r.label for r in users.collect()}
    assert got == _union_find_components(edges)
    assert products.count() == len({p for _, p in edges})


def test_pagerank_matches_dense_power_iteration(spark):
    rng = random.Random(2)
    nodes = list(range(30))
    edges = Counter()
    for _ in range(120):
        u, v = rng.choice(nodes), rng.choice(nodes)
        if u != v and u < 25:          # nodes 25..29 have no way out
            edges[(u, v)] += 1
    got = {r.node: r.rank for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame([(u, v, float(w)) for (u, v), w in edges.items()],
                              "src long, dst long, weight double")).collect()}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[v, u] += w
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        trans = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
        r = 0.15 / n + 0.85 * (trans @ r + dangling / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-8)
    for node in nodes:
        assert math.isclose(got[node], r[node], rel_tol=1e-6)


def test_exact_lower_quantile(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 40))) for _ in range(501)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_lower_quantile(df, ["g"], "v", 0.5, "m").collect()}
    for group in ("a", "b", None):
        values = sorted(v for g, v in rows if g == group)
        assert got[group] == values[math.ceil(len(values) / 2) - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(-5, 5)), min_size=0, max_size=60),
       st.integers(1, 6))
def test_running_sum_property(spark, rows, partitions):
    indexed = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "k int, o int, v int")
    got = running_aggregate(df, ["k"], ["o"], F.col("v"), "sum", "s", num_partitions=partitions).collect()
    assert {(r.k, r.o): r.s for r in got} == _brute_running(indexed, "sum", False)


def test_components_converge_on_a_long_chain(spark):
    # A path u0 - p0 - u1 - p1 - ... of 300 users: one component labelled 0.
    edges = [(i, i) for i in range(300)] + [(i + 1, i) for i in range(299)]
    users, _ = bipartite_components(spark.createDataFrame(edges, "u long, p long"), "u", "p",
                                    max_iterations=40)
    assert {r.label for r in users.collect()} == {0}


def test_hub_edges_are_spread_and_stay_in_place(spark):
    # Product 0 is linked to a third of all users.
    edges = [(u, 0 if u % 3 == 0 else u) for u in range(1, 3_000)]
    df = spark.createDataFrame(edges, "u long, p long")
    users, _ = bipartite_components(df, "u", "p", piece_edges=50)
    assert {r.u: r.label for r in users.collect()} == {u: 3 if p == 0 else u for u, p in edges}

    spread = spread_edges(df.checkpoint(), "p", "u", piece_edges=50)
    sizes = [r["count"] for r in spread.edges.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2.5 * len(edges) / 8
    values = df.select("p").distinct().withColumn("value", F.lit(1)).checkpoint()
    joined = spread.with_values(values)
    assert joined.count() == len(edges)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1   # the values move, the edges do not
