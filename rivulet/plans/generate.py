"""Reproducible seed data for the seven shop collections, generated on executors.

Every value is a function of (seed, column, row id, list position) through an MD5
hash, so a table is identical however many partitions generate it, and any size
can be produced by ``spark.range``.  Times are written as zone-less ISO text, as
the collections store them.  ``seed_collections`` appends all seven to a store;
``seed_like_existing`` makes each as large as the shop's own, for load tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.scoring import scale_round
from rivulet.functions.times import iso_text
from rivulet.plans.common import KEYS
from rivulet.schemas import COLLECTIONS
from rivulet.session import new_work_folder, read_export
from rivulet.sinks.tables import append_documents
from rivulet.sources.documents import read_documents

DEVICES = ["phone", "tablet", "web-phone", "web-tablet", "web"]
ACTIONS = ["search", "to_product", "to_cart", "to_favorites", "buy", "account", "support"]
EVENT_TYPES = ["login", "logout", "add_to_cart", "add_to_favorites", "purchase"]
TICKET_STATUSES = ["open", "closed", "in_work"]
ISSUE_TYPES = ["account", "recommendations", "purchase", "random error"]
MODERATION_STATUSES = ["published", "in_work", "blocked"]
# Invented filler vocabulary for generated sentences.
WORDS = ["amber", "basket", "cedar", "delta", "ember", "fable", "garnet", "harbor", "indigo",
         "juniper", "kettle", "lantern", "meadow", "nickel", "orchard", "pebble", "quartz",
         "ribbon", "saffron", "timber", "umber", "velvet", "willow", "yarrow", "zephyr"]


#: Documents one task writes at most.
DOCUMENTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class GeneratorConfig:
    """What the documents refer to, and when they were made.

    User and product ids lie below ``users`` and ``products``.  All times lie in [start, end).
    ``loaded`` only enters ``_id``, which rises from one load to the next.
    """
    seed: int = 42
    users: int = 1000
    products: int = 3000
    start: dt.datetime = dt.datetime(2025, 1, 1)
    end: dt.datetime = dt.datetime(2026, 1, 1)
    loaded: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _h(config: GeneratorConfig, tag: str, row: Column, pos: Column | int = 0) -> Column:
    """A non-negative 32-bit hash of (seed, tag, row, position)."""
    text = F.concat_ws(":", F.lit(str(config.seed)), F.lit(tag), row.cast("string"),
                       (pos if isinstance(pos, Column) else F.lit(pos)).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _int(config, tag, row, low: int, high: int, pos: Column | int = 0) -> Column:
    """An integer in [low, high]."""
    return (F.lit(low) + F.pmod(_h(config, tag, row, pos), F.lit(high - low + 1))).cast("long")


def _choice(config, tag, row, values: list[str], pos: Column | int = 0) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.lit(1) + F.pmod(_h(config, tag, row, pos), F.lit(len(values)))).cast("int"))


def _time(config, tag, row, pos: Column | int = 0, before_end: dt.timedelta = dt.timedelta()) -> Column:
    """A zone-less timestamp in [start, end), to the second, at least ``before_end`` from the end."""
    seconds = int((config.end - config.start - before_end).total_seconds())
    base = F.lit(config.start).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.pmod(_h(config, tag, row, pos), F.lit(seconds)), base)


def _positions(most: int, size: Column) -> Column:
    """The positions 1..size of a list of up to ``most`` elements, so that only those kept are generated."""
    return F.slice(F.sequence(F.lit(1), F.lit(most)), 1, size)


def _list(config, tag, row, low: int, high: int, element) -> Column:
    """A list of low..high elements; ``element(pos)`` builds each."""
    return F.transform(_positions(max(high, 1), _int(config, f"{tag}#n", row, low, high)), element)


def _sentence(config, tag, row, pos: Column | int = 0) -> Column:
    """A capitalised sentence of 3-12 invented words ending with a full stop."""
    base = (pos if isinstance(pos, Column) else F.lit(pos)) * 100
    words = F.transform(_positions(12, _int(config, f"{tag}#len", row, 3, 12, pos)),
                        lambda j: _choice(config, f"{tag}#w", row, WORDS, base + j))
    text = F.array_join(words, " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1000), F.lit("."))


def _doc_id(config, collection: str, row: Column) -> Column:
    """24 hex digits: the second of the load, then a hash."""
    load = config.loaded.isoformat()
    text = F.concat_ws(":", F.lit(str(config.seed)), F.lit(collection), F.lit(load), row.cast("string"))
    return F.concat(F.lit(f"{int(config.loaded.timestamp()):08x}"), F.substring(F.md5(text), 1, 16))


def user_sessions(spark: SparkSession, n: int, config: GeneratorConfig = GeneratorConfig(),
                  partitions: int | None = None) -> DataFrame:
    """Sessions of 1-60 minutes: a user, a device, 1-20 pages (1-100) and 1-10 actions."""
    i = F.col("id")
    start = _time(config, "start", i, before_end=dt.timedelta(hours=1))
    end = F.timestamp_add("MINUTE", _int(config, "minutes", i, 1, 60), start)
    return spark.range(0, n, numPartitions=partitions).select(
        _doc_id(config, "user_sessions", i).alias("_id"), i.alias("session_id"),
        _int(config, "user", i, 0, config.users - 1).alias("user_id"),
        iso_text(start).alias("start_time"), iso_text(end).alias("end_time"),
        _list(config, "pages", i, 1, 20, lambda p: _int(config, "page", i, 1, 100, p)).alias("pages_visited"),
        _choice(config, "device", i, DEVICES).alias("device"),
        _list(config, "actions", i, 1, 10, lambda p: _choice(config, "action", i, ACTIONS, p)).alias("actions"))


def product_price_history(spark: SparkSession, n: int, config: GeneratorConfig = GeneratorConfig(),
                          partitions: int | None = None) -> DataFrame:
    """A price of 100-100,000 and 1-5 dated changes of 0.6-1.5 times it, two places."""
    i = F.col("id")
    current = (_int(config, "price", i, 10_000, 10_000_000) / 100).cast("double")

    def change(p: Column) -> Column:
        return F.struct(scale_round(current, _int(config, "factor", i, 60, 150, p) / 100).alias("price"),
                        iso_text(_time(config, "changed", i, p)).alias("dttm"))

    return spark.range(0, n, numPartitions=partitions).select(
        _doc_id(config, "product_price_history", i).alias("_id"), i.alias("product_id"),
        current.alias("current_price"), _list(config, "changes", i, 1, 5, change).alias("price_changes"),
        F.lit("RUB").alias("currency"))


def event_logs(spark: SparkSession, n: int, config: GeneratorConfig = GeneratorConfig(),
               partitions: int | None = None) -> DataFrame:
    """Timestamped events of five types, each with a sentence."""
    i = F.col("id")
    return spark.range(0, n, numPartitions=partitions).select(
        _doc_id(config, "event_logs", i).alias("_id"), i.alias("event_id"),
        iso_text(_time(config, "at", i)).alias("timestamp"),
        _choice(config, "type", i, EVENT_TYPES).alias("event_type"),
        _sentence(config, "details", i).alias("details"))


def support_tickets(spark: SparkSession, n: int, config: GeneratorConfig = GeneratorConfig(),
                    partitions: int | None = None) -> DataFrame:
    """Tickets with a status, an issue type, 1-10 messages, updated 1-72 hours after creation."""
    i = F.col("id")
    created = _time(config, "created", i, before_end=dt.timedelta(hours=72))
    return spark.range(0, n, numPartitions=partitions).select(
        _doc_id(config, "support_tickets", i).alias("_id"), i.alias("ticket_id"),
        _int(config, "user", i, 0, config.users - 1).alias("user_id"),
        _choice(config, "status", i, TICKET_STATUSES).alias("status"),
        _choice(config, "issue", i, ISSUE_TYPES).alias("issue_type"),
        _list(config, "messages", i, 1, 10, lambda p: _sentence(config, "message", i, p)).alias("messages"),
        iso_text(created).alias("created_at"),
        iso_text(F.timestamp_add("HOUR", _int(config, "hours", i, 1, 72), created)).alias("updated_at"))


def user_recommendations(spark: SparkSession, n: int, config: GeneratorConfig = GeneratorConfig(),
                         partitions: int | None = None) -> DataFrame:
    """One row per user with 1-10 recommended products, repeats allowed."""
    i = F.col("id")
    return spark.range(0, n, numPartitions=partitions).select(
        _doc_id(config, "user_recommendations", i).alias("_id"), i.alias("user_id"),
        _list(config, "recs", i, 1, 10,
              lambda p: _int(config, "product", i, 0, config.products - 1, p)).alias("recommended_products"),
        iso_text(_time(config, "updated", i)).alias("last_updated"))


def moderation_queue(spark: SparkSession, n: int, config: GeneratorConfig = GeneratorConfig(),
                     partitions: int | None = None) -> DataFrame:
    """Reviews with a rating of 1-6, a moderation status and 1-5 flag codes of 0-4."""
    i = F.col("id")
    return spark.range(0, n, numPartitions=partitions).select(
        _doc_id(config, "moderation_queue", i).alias("_id"), i.alias("review_id"),
        _int(config, "user", i, 0, config.users - 1).alias("user_id"),
        _int(config, "product", i, 0, config.products - 1).alias("product_id"),
        _sentence(config, "review", i).alias("review_text"),
        _int(config, "rating", i, 1, 6).alias("rating"),
        _choice(config, "status", i, MODERATION_STATUSES).alias("moderation_status"),
        _list(config, "flags", i, 1, 5, lambda p: _int(config, "flag", i, 0, 4, p)).alias("flags"),
        iso_text(_time(config, "submitted", i)).alias("submitted_at"))


def search_queries(spark: SparkSession, n: int, config: GeneratorConfig = GeneratorConfig(),
                   partitions: int | None = None) -> DataFrame:
    """Searches with text, 0-5 filter words (an empty list is normal) and up to as many results as products."""
    i = F.col("id")
    return spark.range(0, n, numPartitions=partitions).select(
        _doc_id(config, "search_queries", i).alias("_id"), i.alias("query_id"),
        _int(config, "user", i, 0, config.users - 1).alias("user_id"),
        _sentence(config, "text", i).alias("query_text"),
        iso_text(_time(config, "at", i)).alias("timestamp"),
        _list(config, "filters", i, 0, 5, lambda p: _choice(config, "filter", i, WORDS, p)).alias("filters"),
        _int(config, "results", i, 0, config.products).alias("results_count"))


GENERATORS = {
    "user_sessions": user_sessions,
    "product_price_history": product_price_history,
    "event_logs": event_logs,
    "support_tickets": support_tickets,
    "user_recommendations": user_recommendations,
    "moderation_queue": moderation_queue,
    "search_queries": search_queries,
}

DEFAULT_COUNTS = {"user_sessions": 5000, "product_price_history": 3000, "event_logs": 2000,
                  "support_tickets": 300, "user_recommendations": 1000, "moderation_queue": 500,
                  "search_queries": 5000}


def seed_collections(spark: SparkSession, target_root: str, counts: dict[str, int] | None = None,
                     config: GeneratorConfig = GeneratorConfig(), fmt: str = "json") -> None:
    """Generate and append every collection under ``target_root/<collection>``.

    Appending twice adds the documents twice, as a bulk insert would: equal but for their ``_id``.
    """
    config = replace(config, loaded=dt.datetime.now(dt.timezone.utc))
    for name, n in (counts or DEFAULT_COUNTS).items():
        tasks = max(spark.sparkContext.defaultParallelism, -(-n // DOCUMENTS_PER_TASK))
        append_documents(GENERATORS[name](spark, n, config, tasks), f"{target_root}/{name}", fmt)


def seeded_documents(spark: SparkSession, target_root: str) -> DataFrame:
    """All documents below ``target_root``: (collection, key, document).

    ``document`` is a JSON object without ``_id``; ``key`` is its business key.
    """
    parts = []
    for name, schema in COLLECTIONS.items():
        docs = read_documents(spark, f"{target_root}/{name}", schema, "json")
        fields = [c for c in docs.columns if c != "_id"]
        parts.append(docs.select(F.lit(name).alias("collection"), F.col(KEYS[name]).alias("key"),
                                 F.to_json(F.struct(*fields)).alias("document")))
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.unionByName(part)
    return everything


def seed_like_existing(spark: SparkSession, tables_dir: str, target_root: str | None = None,
                       seed: int = GeneratorConfig.seed) -> DataFrame:
    """Append as many fresh documents to each collection as the shop's own has, and list what is stored.

    User ids lie below the number of recommendation lists and product ids below that of price
    histories, so the documents refer to each other as real ones do; where those tables are empty,
    the only id is 0.  Without ``target_root`` the collections are new ones in the shared folder.
    """
    target_root = target_root or new_work_folder(spark, "seeded-collections")
    counts = {name: read_export(spark, tables_dir, name).count() for name in COLLECTIONS}
    config = GeneratorConfig(seed, max(1, counts["user_recommendations"]), max(1, counts["product_price_history"]))
    seed_collections(spark, target_root, counts, config)
    return seeded_documents(spark, target_root)
