"""As-of lookup, daily refresh and price periods on small made-up rows."""

import datetime as dt
import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators.asof import latest_before
from rivulet.plans import prices
from rivulet.schemas import PRODUCT_PRICE_HISTORY


def test_latest_before_equals_brute_force(spark):
    pick = random.Random(4)
    keys = [7] * 6 + [1, 2, None]  # one key holds most rows
    rows = [(i, pick.choice(keys), pick.choice([None, *range(30)])) for i in range(120)]
    history = [(pick.choice(keys), pick.choice([None, *range(30)]), i, pick.choice("xyz")) for i in range(300)]
    left = spark.createDataFrame(rows, "id long, user long, at long")
    right = spark.createDataFrame(history, "user long, at long, tie long, value string")
    found = latest_before(left, "user", "at", {"seen": right, "none": right.where("false")})
    expected = {}
    for i, user, at in rows:
        fits = [h[1:] for h in history if None not in (user, at, h[0], h[1]) and h[0] == user and h[1] <= at]
        expected[i] = max(fits, default=None)
    assert {r.id: r.seen and tuple(r.seen) for r in found.collect()} == expected
    assert found.where("none IS NOT NULL").count() == 0


def files_below(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names}


times = st.sampled_from([f"2025-01-0{d}T00:00:00" for d in range(1, 6)] + ["2025-01-01T00:00:00.000", None, "2025-02-30T00:00:00"])
change_lists = st.lists(st.tuples(st.sampled_from([1.0, 2.0, 3.0, None]), times), max_size=8)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.none() | change_lists, min_size=20, max_size=40))
def test_price_periods_have_no_gaps_or_overlaps(spark, tmp_path_factory, products):
    folder = str(tmp_path_factory.mktemp("prices"))
    rows = [(f"{i:024x}", i, 1.0, c, "RUB") for i, c in enumerate(products)]
    spark.createDataFrame(rows, PRODUCT_PRICE_HISTORY).write.parquet(f"{folder}/product_price_history.parquet")
    periods = {}
    for r in prices.price_validity_periods(spark, folder).collect():
        periods.setdefault(r.product_id, []).append((r.valid_from, r.valid_to, r.price))
    for product, listed in enumerate(products):
        usable = sorted((dt.datetime.fromisoformat(t), p) for p, t in listed or []
                        if p is not None and t is not None and "02-30" not in t)
        found = sorted(periods.get(product, []))
        assert bool(usable) == bool(found)
        for this, following in zip(found, found[1:]):
            assert this[1] == following[0] and this[2] != following[2]
        if found:
            assert found[0][0] == usable[0][0] and found[-1][1] is None
        for at, _ in usable:
            in_force = [p for start, end, p in found if start <= at and (end is None or at < end)]
            assert in_force == [max(p for t, p in usable if t == at)]
