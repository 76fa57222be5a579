"""Recommendation reports, and the user-product graph built from recommendations and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.arrays import distinct_present, list_size
from rivulet.functions.times import iso_time
from rivulet.operators.graph import bipartite_components
from rivulet.operators.latest import latest_by_key
from rivulet.plans.common import current, current_sql, documents, iso_sql


def _current_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir, "user_recommendations", ["recommended_products"])


def _recommended_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, product_id) for every distinct product in each user's current list."""
    return _current_lists(spark, tables_dir).select(
        "user_id", F.explode(distinct_present("recommended_products")).alias("product_id"))


def _reviewed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (author, product) of current reviews; the author is user_id, else uder_id."""
    reviews = current(spark, tables_dir, "moderation_queue", ["user_id", "uder_id", "product_id"])
    return (reviews.select(F.coalesce("user_id", "uder_id").alias("user_id"), "product_id")
                   .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
                   .distinct())


def latest_recommendations_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's newest recommendation document, with its number of versions."""
    docs = documents(spark, tables_dir, "user_recommendations")
    latest = latest_by_key(docs, "user_id", "_id", extra={"versions": F.count(F.lit(1))})
    return latest.select(
        "user_id", "_id", "recommended_products",
        list_size(distinct_present("recommended_products")).alias("distinct_products"),
        iso_time("last_updated").alias("last_updated"),
        F.col("versions").cast("int").alias("versions"))


def recommendation_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users currently recommended each product, and whether the catalogue has it."""
    users = _recommended_pairs(spark, tables_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("users"))
    catalog = (documents(spark, tables_dir, "product_price_history")
               .select("product_id").distinct().withColumn("in_catalog", F.lit(True)))
    return (users.join(catalog, "product_id", "left")
                 .select("product_id", "users", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: catalogue size, recommended products, their overlap, unknowns, coverage."""
    catalog = (documents(spark, tables_dir, "product_price_history")
               .select("product_id").distinct().withColumn("c", F.lit(1)))
    recommended = (_recommended_pairs(spark, tables_dir).select("product_id").distinct()
                   .withColumn("r", F.lit(1)))
    both = catalog.join(recommended, "product_id", "full")
    counts = both.agg(
        F.count("c").alias("catalog_products"),
        F.count("r").alias("recommended_products"),
        F.count(F.when(F.col("c").isNotNull() & F.col("r").isNotNull(), 1)).alias("covered"),
        F.count(F.when(F.col("c").isNull() & F.col("r").isNotNull(), 1)).alias("unknown"))
    return counts.withColumn("coverage", F.try_divide(F.col("covered"), F.col("catalog_products")))


def recommended_then_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with a current list: recommended, reviewed, and products in both."""
    lists = _current_lists(spark, tables_dir).where(F.col("recommended_products").isNotNull())
    users = lists.select("user_id", list_size(distinct_present("recommended_products")).cast("long")
                         .alias("recommended"))
    reviewed = _reviewed_pairs(spark, tables_dir)
    reviewed_counts = reviewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviewed"))
    hits = (_recommended_pairs(spark, tables_dir).join(reviewed, ["user_id", "product_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("hits")))
    return (users.join(reviewed_counts, "user_id", "left").join(hits, "user_id", "left")
                 .select("user_id", "recommended",
                         F.coalesce("reviewed", F.lit(0)).alias("reviewed"),
                         F.coalesce("hits", F.lit(0)).alias("hits")))


def user_product_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of users linked through reviewed or recommended products.

    Every user node gets the least user id of its component and the component's
    user and product counts.
    """
    edges = _reviewed_pairs(spark, tables_dir).unionByName(_recommended_pairs(spark, tables_dir))
    users, products = bipartite_components(edges, "user_id", "product_id")
    user_counts = users.groupBy("label").agg(F.count(F.lit(1)).alias("users_in_component"))
    product_counts = products.groupBy("label").agg(F.count(F.lit(1)).alias("products_in_component"))
    return (users.join(user_counts, "label").join(product_counts, "label", "left")
                 .select("user_id", F.col("label").alias("component"), "users_in_component",
                         F.coalesce("products_in_component", F.lit(0)).alias("products_in_component")))


_CURRENT_RECS = current_sql("user_recommendations")
_CURRENT_REVIEWS = current_sql("moderation_queue")
_RECOMMENDED_PAIRS = f"""(SELECT DISTINCT user_id, p AS product_id
   FROM {_CURRENT_RECS}, UNNEST(recommended_products) AS u(p) WHERE p IS NOT NULL)"""
_REVIEWED_PAIRS = f"""(SELECT DISTINCT coalesce(user_id, uder_id) AS user_id, product_id
   FROM {_CURRENT_REVIEWS}
   WHERE coalesce(user_id, uder_id) IS NOT NULL AND product_id IS NOT NULL)"""

LATEST_RECOMMENDATIONS_SQL = f"""
SELECT user_id, _id, recommended_products,
       CAST(coalesce(len(list_distinct(recommended_products)), 0) AS INTEGER) AS distinct_products,
       {iso_sql('last_updated')} AS last_updated,
       CAST(count(*) OVER (PARTITION BY user_id) AS INTEGER) AS versions
FROM user_recommendations
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _id DESC) = 1
"""

RECOMMENDED_PRODUCT_POPULARITY_SQL = f"""
SELECT r.product_id, count(*) AS users,
       r.product_id IN (SELECT product_id FROM product_price_history) AS in_catalog
FROM {_RECOMMENDED_PAIRS} r GROUP BY r.product_id
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH c AS (SELECT DISTINCT product_id FROM product_price_history),
r AS (SELECT DISTINCT product_id FROM {_RECOMMENDED_PAIRS})
SELECT (SELECT count(*) FROM c) AS catalog_products,
       (SELECT count(*) FROM r) AS recommended_products,
       (SELECT count(*) FROM r JOIN c USING (product_id)) AS covered,
       (SELECT count(*) FROM r WHERE product_id NOT IN (SELECT product_id FROM c)) AS unknown,
       (SELECT count(*) FROM r JOIN c USING (product_id)) / (SELECT count(*) FROM c) AS coverage
"""

RECOMMENDED_THEN_REVIEWED_SQL = f"""
WITH u AS (SELECT user_id, CAST(len(list_distinct(recommended_products)) AS BIGINT) AS recommended
           FROM {_CURRENT_RECS} WHERE recommended_products IS NOT NULL),
rv AS (SELECT user_id, count(*) AS reviewed FROM {_REVIEWED_PAIRS} GROUP BY user_id),
h AS (SELECT user_id, count(*) AS hits
      FROM {_RECOMMENDED_PAIRS} JOIN {_REVIEWED_PAIRS} USING (user_id, product_id) GROUP BY user_id)
SELECT u.user_id, u.recommended, coalesce(rv.reviewed, 0) AS reviewed, coalesce(h.hits, 0) AS hits
FROM u LEFT JOIN rv USING (user_id) LEFT JOIN h USING (user_id)
"""

USER_PRODUCT_COMPONENTS_SQL = f"""
WITH RECURSIVE
e AS (SELECT user_id AS u, product_id AS p FROM {_REVIEWED_PAIRS}
      UNION SELECT user_id AS u, product_id AS p FROM {_RECOMMENDED_PAIRS}),
uu AS (SELECT DISTINCT a.u AS u, b.u AS v FROM e a JOIN e b USING (p)),
reach(u, v) AS (SELECT u, v FROM uu UNION SELECT r.u, uu.v FROM reach r JOIN uu ON uu.u = r.v),
comp AS (SELECT u AS user_id, min(v) AS component FROM reach GROUP BY u),
sizes AS (SELECT component, count(*) AS users_in_component FROM comp GROUP BY component),
prods AS (SELECT c.component, count(DISTINCT e.p) AS products_in_component
          FROM comp c JOIN e ON e.u = c.user_id GROUP BY c.component)
SELECT c.user_id, c.component, s.users_in_component, p.products_in_component
FROM comp c JOIN sizes s USING (component) JOIN prods p USING (component)
"""
