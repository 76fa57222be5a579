"""Product price reports over the nested price-change lists.

Per-product figures are array expressions over one document -- no explode, no
shuffle beyond picking the current document per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.arrays import list_size
from rivulet.functions.times import iso_time
from rivulet.plans.common import current, current_sql, documents, iso_sql


def price_latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the most recent usable price change and its ratio to the current price.

    A change is usable when its price is present and its time text valid; the latest
    has the greatest time, ties going to the higher price.
    """
    products = current(spark, tables_dir, "product_price_history")
    usable = F.filter(
        F.transform("price_changes", lambda x: F.struct(iso_time(x["dttm"]).alias("at"),
                                                        x["price"].alias("price"))),
        lambda x: x["at"].isNotNull() & x["price"].isNotNull())
    latest = F.array_max(usable)
    return products.select(
        "product_id", "current_price",
        list_size(F.col("price_changes")).alias("changes"),
        latest["price"].alias("latest_price"),
        latest["at"].alias("latest_at"),
        F.when(F.col("current_price") != 0, latest["price"] / F.col("current_price")).alias("change_ratio"),
    )


def price_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: changes, priced changes, lowest, highest and mean price, spread."""
    products = current(spark, tables_dir, "product_price_history")
    prices = F.transform(F.filter("price_changes", lambda x: x["price"].isNotNull()),
                         lambda x: x["price"])
    priced = list_size(prices)
    total = F.aggregate(prices, F.lit(0.0), lambda acc, p: acc + p)
    low, high = F.array_min(prices), F.array_max(prices)
    return products.select(
        "product_id",
        F.upper(F.trim("currency")).alias("currency"),
        list_size(F.col("price_changes")).alias("changes"),
        priced.alias("priced"),
        F.when(priced > 0, low).alias("min_price"),
        F.when(priced > 0, high).alias("max_price"),
        F.when(priced > 0, total / priced).alias("mean_price"),
        F.when(priced > 0, F.try_divide(high, low)).alias("spread"),
    )


def flatten_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every document's price-change list, 1-based position."""
    docs = documents(spark, tables_dir, "product_price_history")
    exploded = docs.select("_id", "product_id", F.posexplode("price_changes").alias("pos", "change"))
    return exploded.select(
        "_id", (F.col("pos") + 1).cast("int").alias("position"), "product_id",
        F.col("change.price").alias("price"), F.col("change.dttm").alias("dttm_text"),
        iso_time(F.col("change.dttm")).alias("changed_at"),
    )


def price_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, from when to when each recorded price was in force.

    Periods follow each other without gap or overlap and the last one is open.  Of changes at the
    same time the highest price counts, and a change to the price in force starts no period.
    """
    changes = F.transform("price_changes", lambda x: F.struct(iso_time(x["dttm"]).alias("at"), x["price"].alias("price")))
    usable = F.array_sort(F.filter(changes, lambda x: x["at"].isNotNull() & x["price"].isNotNull()))

    def beside(name: str, neighbour: Column) -> Column:
        """Each change as ``this`` with the one before or after it as ``other``."""
        return F.arrays_zip(F.col(name).alias("this"), neighbour.alias("other"))

    def after(name: str) -> Column:
        return beside(name, F.slice(F.concat(F.col(name), F.array(F.lit(None))), F.lit(2), F.size(name)))

    highest = F.filter(after("usable"), lambda x: x["other"].isNull() | (x["other"]["at"] != x["this"]["at"]))
    before = beside("highest", F.slice(F.concat(F.array(F.lit(None)), F.col("highest")), F.lit(1), F.size("highest")))
    new_price = F.filter(before, lambda x: x["other"].isNull() | (x["other"]["price"] != x["this"]["price"]))
    products = current(spark, tables_dir, "product_price_history", ["price_changes"]).where("price_changes IS NOT NULL")
    return (products.select("product_id", usable.alias("usable"))
            .select("product_id", F.transform(highest, lambda x: x["this"]).alias("highest"))
            .select("product_id", F.transform(new_price, lambda x: x["this"]).alias("periods"))
            .select("product_id", F.explode(after("periods")).alias("period"))
            .select("product_id", F.col("period.this.price").alias("price"), F.col("period.this.at").alias("valid_from"),
                    F.col("period.other.at").alias("valid_to")))


_CURRENT = current_sql("product_price_history")

PRICE_VALIDITY_PERIODS_SQL = f"""
WITH ch AS (SELECT product_id, {iso_sql('c.dttm')} AS changed, c.price AS price FROM {_CURRENT} p, UNNEST(p.price_changes) AS u(c)),
one AS (SELECT product_id, changed, max(price) AS price FROM ch
        WHERE changed IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
new AS (SELECT * FROM one QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY changed) IS DISTINCT FROM price)
SELECT product_id, price, changed AS valid_from,
       lead(changed) OVER (PARTITION BY product_id ORDER BY changed) AS valid_to FROM new
"""

LATEST_PRICE_CHANGE_SQL = f"""
WITH p AS (SELECT * FROM {_CURRENT}),
ch AS (
  SELECT p.product_id, {iso_sql('c.dttm')} AS changed_at, c.price AS price
  FROM p, UNNEST(p.price_changes) AS u(c)
),
best AS (
  SELECT product_id, max(struct_pack(a := changed_at, p := price)).p AS latest_price, max(changed_at) AS latest_at
  FROM ch WHERE changed_at IS NOT NULL AND price IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, p.current_price,
       CAST(coalesce(len(p.price_changes), 0) AS INTEGER) AS changes,
       b.latest_price, b.latest_at,
       CASE WHEN p.current_price <> 0 THEN b.latest_price / p.current_price END AS change_ratio
FROM p LEFT JOIN best b USING (product_id)
"""

PRICE_CHANGE_SUMMARY_SQL = f"""
WITH p AS (SELECT * FROM {_CURRENT}),
ch AS (
  SELECT p.product_id, c.price AS price FROM p, UNNEST(p.price_changes) AS u(c)
  WHERE c.price IS NOT NULL
),
s AS (SELECT product_id, count(*) AS priced, min(price) AS mn, max(price) AS mx,
             sum(price) AS total FROM ch GROUP BY product_id)
SELECT p.product_id, upper(trim(p.currency)) AS currency,
       CAST(coalesce(len(p.price_changes), 0) AS INTEGER) AS changes,
       CAST(coalesce(s.priced, 0) AS INTEGER) AS priced,
       s.mn AS min_price, s.mx AS max_price, s.total / s.priced AS mean_price,
       CASE WHEN s.mn <> 0 THEN s.mx / s.mn END AS spread
FROM p LEFT JOIN s USING (product_id)
"""

FLATTENED_PRICE_CHANGES_SQL = f"""
SELECT _id, CAST(pos AS INTEGER) AS position, product_id, c.price AS price,
       c.dttm AS dttm_text, {iso_sql('c.dttm')} AS changed_at
FROM (SELECT _id, product_id, UNNEST(price_changes) AS c,
             generate_subscripts(price_changes, 1) AS pos
      FROM product_price_history)
"""
