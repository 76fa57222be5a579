"""Shared inputs of the shop reports.

Reports count each business key once, by its newest document (greatest ``_id``).
The SQL helpers build the DuckDB statements that state the same results over the
exported tables; they are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.latest import latest_by_key
from rivulet.schemas import COLLECTIONS
from rivulet.session import table_path
from rivulet.sources.documents import read_documents

KEYS = {
    "user_sessions": "session_id",
    "product_price_history": "product_id",
    "event_logs": "event_id",
    "support_tickets": "ticket_id",
    "user_recommendations": "user_id",
    "moderation_queue": "review_id",
    "search_queries": "query_id",
}


def documents(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    """Every document of an exported collection, read with its declared schema."""
    return read_documents(spark, table_path(tables_dir, collection), COLLECTIONS[collection])


def current(spark: SparkSession, tables_dir: str, collection: str,
            columns: list[str] | None = None) -> DataFrame:
    """The newest document per business key (only ``columns`` besides key and _id)."""
    docs = documents(spark, tables_dir, collection)
    key = KEYS[collection]
    if columns is not None:
        docs = docs.select(key, "_id", *[c for c in columns if c not in (key, "_id")])
    return latest_by_key(docs, key, "_id")


# -- DuckDB fragments ------------------------------------------------------------------

def iso_sql(column: str) -> str:
    """DuckDB: zone-less timestamp of valid ISO text, else NULL."""
    return ("CASE WHEN regexp_full_match(" + column
            + r", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST("
            + column + " AS TIMESTAMP) END")


def current_sql(collection: str) -> str:
    """DuckDB: the newest document per business key, as a subquery."""
    return (f"(SELECT * FROM {collection} QUALIFY row_number() OVER "
            f"(PARTITION BY {KEYS[collection]} ORDER BY _id DESC) = 1)")


def label_sql(column: str) -> str:
    """DuckDB: text trimmed of outer spaces and lower-cased."""
    return f"lower(trim({column}))"


def minutes_sql(start: str, end: str) -> str:
    """DuckDB: (end - start) in minutes as a double."""
    return f"((epoch_us({end}) - epoch_us({start})) / 60000000.0)"


def hours_sql(start: str, end: str) -> str:
    """DuckDB: (end - start) in hours as a double."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000.0)"
