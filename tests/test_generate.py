"""Generated seed collections: declared shapes, value ranges, independence from partitioning."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rivulet.functions.times import iso_time
from rivulet.plans import generate
from rivulet.plans.common import KEYS, documents
from rivulet.schemas import COLLECTIONS


@pytest.mark.parametrize("name", sorted(generate.GENERATORS))
def test_same_rows_at_one_and_eight_partitions(spark, name):
    one = generate.GENERATORS[name](spark, 400, partitions=1)
    eight = generate.GENERATORS[name](spark, 400, partitions=8)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, eight.collect()))
    declared = {f.name for f in COLLECTIONS[name].fields}
    assert set(one.columns) <= declared
    assert one.select("_id").distinct().count() == 400


def test_session_values_stay_in_range(spark):
    s = generate.user_sessions(spark, 2000)
    rows = s.select("user_id", "pages_visited", "actions", "device",
                    iso_time("start_time").alias("a"), iso_time("end_time").alias("b")).collect()
    for r in rows:
        assert 0 <= r.user_id < 1000 and 1 <= len(r.pages_visited) <= 20
        assert all(1 <= p <= 100 for p in r.pages_visited) and 1 <= len(r.actions) <= 10
        assert set(r.actions) <= set(generate.ACTIONS) and r.device in generate.DEVICES
        assert dt.timedelta(minutes=1) <= r.b - r.a <= dt.timedelta(minutes=60)
        assert r.a.year == 2025


def test_only_the_elements_a_list_keeps_are_generated(spark):
    config, row = generate.GeneratorConfig(), F.col("id")
    size = generate._int(config, "tag#n", row, 0, 5)

    def element(position):
        return F.when(position <= size, position * 10).otherwise(F.raise_error(F.lit("past the end of the list")))

    rows = spark.range(200).select(size.alias("n"), generate._list(config, "tag", row, 0, 5, element).alias("made"))
    found = rows.collect()
    assert {r.n for r in found} == set(range(6))
    assert all(r.made == [10 * i for i in range(1, r.n + 1)] for r in found)


def test_same_seed_gives_the_known_sentences(spark):
    known = {0: "Lantern cedar timber pebble.",
             1: "Yarrow umber delta harbor saffron pebble lantern cedar basket saffron ember.",
             2: "Kettle fable harbor umber indigo."}
    assert {r.event_id: r.details for r in generate.event_logs(spark, 3).collect()} == known


def test_prices_filters_and_tickets(spark):
    for r in generate.product_price_history(spark, 500).collect():
        assert 100 <= r.current_price <= 100_000 and 1 <= len(r.price_changes) <= 5
        for change in r.price_changes:
            assert 0.6 * r.current_price - 0.01 <= change.price <= 1.5 * r.current_price + 0.01
            assert round(change.price, 2) == change.price
    sizes = {len(r.filters) for r in generate.search_queries(spark, 2000).collect()}
    assert sizes == set(range(6))
    tickets = generate.support_tickets(spark, 300).select(
        (F.unix_timestamp(iso_time("updated_at")) - F.unix_timestamp(iso_time("created_at"))).alias("d"))
    assert all(3600 <= r.d <= 72 * 3600 for r in tickets.collect())


def test_seed_appends(spark, scratch):
    counts = {"event_logs": 50, "moderation_queue": 20}
    generate.seed_collections(spark, scratch, counts)
    generate.seed_collections(spark, scratch, counts)
    assert spark.read.json(f"{scratch}/event_logs").count() == 100
    ratings = {r.rating for r in spark.read.json(f"{scratch}/moderation_queue").collect()}
    assert ratings <= set(range(1, 7))


def _lengths(documents, field):
    return {len(d[field]) for d in documents}


def test_collections_seeded_as_large_as_the_existing(spark, small_tables, scratch):
    rows = generate.seed_like_existing(spark, small_tables, scratch).collect()
    found = collections.defaultdict(dict)
    for row in rows:
        found[row.collection][row.key] = json.loads(row.document)
    sizes = {name: documents(spark, small_tables, name).count() for name in COLLECTIONS}
    assert len(rows) == sum(sizes.values())
    users, products = sizes["user_recommendations"], sizes["product_price_history"]
    misspelled = {"_id", "uder_id", "resulst_count"}
    for name, schema in COLLECTIONS.items():
        assert sorted(found[name]) == list(range(sizes[name]))
        for key, document in found[name].items():
            assert document[KEYS[name]] == key
            assert set(document) == set(schema.names) - misspelled
            assert 0 <= document.get("user_id", 0) < users and 0 <= document.get("product_id", 0) < products
            for field in set(document) & {"start_time", "end_time", "timestamp", "created_at", "updated_at",
                                          "last_updated", "submitted_at"}:
                assert dt.datetime.fromisoformat(document[field]).year == 2025

    sessions, searches = found["user_sessions"].values(), found["search_queries"].values()
    assert _lengths(sessions, "pages_visited") == set(range(1, 21))
    assert _lengths(sessions, "actions") == set(range(1, 11)) and _lengths(searches, "filters") == set(range(6))
    devices = collections.Counter(d["device"] for d in sessions)
    assert set(devices) == set(generate.DEVICES) and max(devices.values()) < 1.5 * min(devices.values())
    assert {d["results_count"] for d in searches} <= set(range(products + 1))
    assert all(set(d["recommended_products"]) <= set(range(products)) for d in found["user_recommendations"].values())

    # a second load adds the same documents under later ids
    again = generate.seed_like_existing(spark, small_tables, scratch).collect()
    assert collections.Counter(again) == collections.Counter(rows + rows)
    ids = spark.read.json(f"{scratch}/event_logs").select("_id").distinct().count()
    assert ids == 2 * sizes["event_logs"]


def test_seeding_from_empty_collections(spark, scratch):
    for name, schema in COLLECTIONS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert generate.seed_like_existing(spark, scratch, f"{scratch}/seeded").count() == 0
