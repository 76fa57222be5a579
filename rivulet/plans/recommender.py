"""Recommendation lists learned from past ratings.

A factor model of users and products (alternating least squares) is fit on ratings less
their mean.  A user without learning ratings gets the mean user's factors, a product without any
the mean rating.  Lists are made in blocks of products: each block's factors go to all tasks,
which score their users against it and keep the best, so no pair of user and product
outlives the task that scored it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivulet.functions.times import iso_text
from rivulet.operators.latest import latest_by_key
from rivulet.operators.scan import number_rows
from rivulet.session import new_work_folder, read_export, shared_folder
from rivulet.sinks.tables import append_documents

#: Products whose factors tasks hold at once.
BLOCK_PRODUCTS = 200_000
#: Scores a task computes at once.
_SCORES = 4_000_000


def user_ratings(reviews: DataFrame) -> DataFrame:
    """(user_id, product_id, rating, held_out): each user's newest rating of a product."""
    given = (latest_by_key(reviews.select("review_id", "_id", "user_id", "product_id", "rating"), "review_id", "_id")
             .where("user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL"))
    return latest_by_key(given, ["user_id", "product_id"], "_id").select(
        "user_id", "product_id", "rating", (F.pmod("review_id", F.lit(5)) == 0).alias("held_out"))


def best_products(users: DataFrame, products: DataFrame, rated: DataFrame, count: int = 10,
                  block_products: int | None = None) -> DataFrame:
    """(u, p, affinity, position): each user's ``count`` best products not among ``rated``.

    ``users`` has (u, factors), ``products`` (p, factors) with p numbered from 1 almost without
    gaps, and ``rated`` pairs (u, p).
    """
    size = block_products or BLOCK_PRODUCTS
    last = products.agg(F.max("p")).first()[0] or 0
    ddl = "u long, p long, affinity double"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    found = None
    for start in range(0, last + 1, size):
        inside = (F.col("p") >= start) & (F.col("p") < start + size)
        block = products.where(inside).toPandas()
        if block.empty:
            continue
        numbers, factors = block["p"].to_numpy(), np.stack(block["factors"]).astype(float)
        order = np.argsort(numbers)
        shared = users.sparkSession.sparkContext.broadcast((numbers[order], factors[order]))

        def score(batches, shared=shared):
            numbers, factors = shared.value
            kept, step = min(count, len(numbers)), max(1, _SCORES // len(numbers))
            for batch in batches:
                for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                    scores = np.array(part.column(1).to_pylist(), float) @ factors.T
                    for row, seen in enumerate(part.column(2).to_pylist()):
                        places = np.searchsorted(numbers, seen or [])
                        places = places[places < len(numbers)]
                        scores[row, places[np.isin(numbers[places], seen or [])]] = -np.inf
                    best = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
                    values = np.take_along_axis(scores, best, 1).ravel()
                    user = np.repeat(part.column(0).to_numpy(), kept)
                    new = np.isfinite(values)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(user[new]), pa.array(numbers[best.ravel()][new]), pa.array(values[new])], schema=schema)

        seen = rated.where(inside).groupBy("u").agg(F.collect_list("p").alias("seen"))
        part = users.select("u", "factors").join(seen, "u", "left").select("u", "factors", "seen").mapInArrow(score, ddl)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return users.sparkSession.createDataFrame([], ddl + ", position int")
    place = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("affinity"), "p"))
    return found.withColumn("position", place).where(F.col("position") <= count)


def recommend(ratings: DataFrame, count: int = 10, rank: int = 4, regularisation: float = 0.1) -> DataFrame:
    """Predicted ratings: of every held-out rating, and of every user's best unrated products.

    Returns user_id, product_id, position (null for held-out ratings), rating (null for
    recommendations) and predicted_rating.
    """
    spark = ratings.sparkSession
    shared_folder(spark)
    users = number_rows(ratings.select("user_id").distinct(), ["user_id"], "u")
    products = number_rows(ratings.select("product_id").distinct(), ["product_id"], "p")
    known = ratings.join(users, "user_id").join(products, "product_id").checkpoint()
    learning = known.where("NOT held_out")
    mean = learning.agg(F.avg("rating")).first()[0]
    if mean is None:
        mean, user_factors = 0.0, spark.createDataFrame([], "u long, factors array<double>")
        product_factors, typical = user_factors.withColumnRenamed("u", "p"), [0.0] * rank
    else:
        model = ALS(rank=rank, regParam=regularisation, maxIter=15, seed=7, userCol="u", itemCol="p", ratingCol="above").fit(
            learning.select(F.col("u").cast("int").alias("u"), F.col("p").cast("int").alias("p"), (F.col("rating") - mean).alias("above")))
        user_factors, product_factors = (f.select(F.col("id").cast("long").alias(name), F.col("features").cast("array<double>").alias("factors"))
                                         for f, name in ((model.userFactors, "u"), (model.itemFactors, "p")))
        typical = list(user_factors.agg(*[F.avg(F.col("factors")[i]) for i in range(rank)]).first())

    everyone = users.join(user_factors, "u", "left").select(
        "u", "user_id", F.coalesce("factors", F.array(*map(F.lit, typical))).alias("factors"))
    lists = (best_products(everyone, product_factors, known.select("u", "p"), count)
             .join(users, "u").join(products, "p")
             .select("user_id", "product_id", "position", F.lit(None).cast("long").alias("rating"),
                     (F.col("affinity") + mean).alias("predicted_rating")))
    products_of = product_factors.withColumnRenamed("factors", "product_factors")
    affinity = F.aggregate(F.zip_with("factors", "product_factors", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    held_out = (known.where("held_out").join(everyone.drop("user_id"), "u").join(products_of, "p", "left")
                .select("user_id", "product_id", F.lit(None).cast("int").alias("position"), "rating",
                        (F.coalesce(affinity, F.lit(0.0)) + mean).alias("predicted_rating")))
    return held_out.unionByName(lists)


def recommendation_documents(predictions: DataFrame, written_at: dt.datetime) -> DataFrame:
    """The lists as documents of the ``user_recommendations`` collection; later runs have greater ids."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("position", "product_id"))), lambda x: x["product_id"])
    seconds = int(written_at.replace(tzinfo=dt.timezone.utc).timestamp())
    return (predictions.where("position IS NOT NULL").groupBy("user_id").agg(ordered.alias("recommended_products"))
            .select(F.concat(F.lit(f"{seconds:08x}"), F.substring(F.md5(F.col("user_id").cast("string").cast("binary")), 1, 16)).alias("_id"),
                    "user_id", "recommended_products", iso_text(F.lit(written_at)).alias("last_updated")))


def recommend_products(spark: SparkSession, tables_dir: str, written_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild every user's recommendation list from rated reviews, and judge the model on held-out ratings.

    The lists are also written as documents that can be loaded into ``user_recommendations``.
    """
    work = new_work_folder(spark, "recommendations")
    recommend(user_ratings(read_export(spark, tables_dir, "moderated_reviews"))).write.parquet(f"{work}/predictions")
    predictions = spark.read.parquet(f"{work}/predictions")
    append_documents(recommendation_documents(predictions, written_at or dt.datetime.now().replace(microsecond=0)),
                     f"{work}/user_recommendations")
    return predictions
