"""Learned models over the survey and the shop collections.

* ``treatment_naive_bayes`` -- categorical naive Bayes written as grouped counts:
  training is one aggregate, scoring one join against the (small) likelihood table.
* ``scorecard_weights_fit`` -- logistic regression over the scorecard's answer values,
  turned into points, as a learned alternative to the hand-set weights.
* ``review_block_classifier`` -- text, rating and flag features to pre-screen reviews.
* ``kmeans_session_clusters`` -- behaviour clusters of sessions.

The last three use Spark ML estimators, which train on executors.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (HashingTF, IDF, OneHotEncoder, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.arrays import list_size
from rivulet.functions.scoring import RISK_SCORECARD
from rivulet.functions.text import label
from rivulet.functions.times import iso_time, minutes_between
from rivulet.plans.common import current
from rivulet.schemas import STAGED_COLUMNS
from rivulet.session import new_work_folder, read_export, shared_folder
from rivulet.sinks.tables import write_csv

LOG = logging.getLogger(__name__)

NB_FEATURES = ["family_history", "coping_struggles", "self_employed", "days_indoors",
               "growing_stress", "change_habits", "mental_health_history", "mood_swings",
               "work_interest", "social_weakness", "mental_health_interview", "care_options"]
NULL_VALUE = "null"


def _value_text(name: str) -> Column:
    """A cell as comparable text, null being a value of its own."""
    return F.coalesce(F.concat(F.lit("v:"), F.col(name).cast("string")), F.lit(NULL_VALUE))


def _long_format(df: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), _value_text(f).alias("value"))
                                for f in features]))
    return df.select(*keys, cells.alias("cell")).select(*keys, "cell.feature", "cell.value")


def naive_bayes_scores(staged: DataFrame, features: list[str] = NB_FEATURES) -> DataFrame:
    """Train on ids not divisible by 5, score one row per id divisible by 5.

    P(c) = n_c / n and P(x = v | c) = (n_cv + 1) / (n_c + K) with K the feature's
    distinct training values (null counted); p_treatment is P(true | row).
    """
    train = staged.where((F.pmod("id", F.lit(5)) != 0) & F.col("treatment").isNotNull()).distinct()
    test_rows = staged.where(F.pmod("id", F.lit(5)) == 0)
    order = F.struct(F.col("answer_date").isNull(), "answer_date",
                     *[F.col(c) for c in STAGED_COLUMNS if c not in ("id", "answer_date")])
    test = test_rows.groupBy("id").agg(F.min_by(F.struct(*features), order).alias("r")).select("id", "r.*")

    cells = _long_format(train, ["treatment"], features)
    n_cv = cells.groupBy("feature", "value").agg(
        F.count(F.when(F.col("treatment"), 1)).alias("n_true"),
        F.count(F.when(~F.col("treatment"), 1)).alias("n_false"))
    # One row per answer value; stored, so that the training rows are read only once.
    shared_folder(staged.sparkSession)
    n_cv = n_cv.checkpoint()
    k = n_cv.groupBy("feature").agg(F.count(F.lit(1)).alias("k"))
    # Every training row has one value of any feature, so its counts add up to the class sizes.
    c_true, c_false = n_cv.where(F.col("feature") == features[0]).agg(F.sum("n_true"), F.sum("n_false")).first()
    if not c_true or not c_false:
        raise ValueError("training rows need both treatment classes")

    likelihood = n_cv.join(k, "feature").select(
        "feature", "value",
        F.log((F.col("n_true") + 1) / (c_true + F.col("k"))).alias("lt"),
        F.log((F.col("n_false") + 1) / (c_false + F.col("k"))).alias("lf"))
    unseen = k.select("feature", F.log(1 / (c_true + F.col("k"))).alias("ut"),
                      F.log(1 / (c_false + F.col("k"))).alias("uf"))

    test_cells = _long_format(test, ["id"], features)
    scored = (test_cells.join(likelihood, ["feature", "value"], "left").join(unseen, "feature")
              .groupBy("id").agg(F.sum(F.coalesce("lt", "ut")).alias("st"),
                                 F.sum(F.coalesce("lf", "uf")).alias("sf")))
    log_true = F.col("st") + F.lit(math.log(c_true / (c_true + c_false)))
    log_false = F.col("sf") + F.lit(math.log(c_false / (c_true + c_false)))
    return scored.select("id", (1 / (1 + F.exp(log_false - log_true))).alias("p_treatment"))


def treatment_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of having sought treatment for held-out staged respondents."""
    return naive_bayes_scores(read_export(spark, tables_dir, "survey_export"))


def _equals(value):
    """An element predicate for array filters (one parameter, so no index is passed)."""
    return lambda element: element == F.lit(value)


def _holdout(column: str, folds: int = 5) -> Column:
    """A split that depends only on the key, not on partitioning or order."""
    return F.pmod(F.xxhash64(column), F.lit(folds)) == 0


#: The scorecard's answers besides treatment, each with a value that adds to the log-odds.
INDICATORS = [(rule.column, value) for rule in RISK_SCORECARD.rules if rule.column != "treatment"
              for value in (rule.labels or ["true"])]


@dataclass
class ScorecardFit:
    """Fitted points, and how well they and the hand-set ones rank held-out respondents.

    The areas under the ROC curve are None without held-out rows of both kinds.
    """

    points: DataFrame
    fitted_auc: float | None
    hand_set_auc: float | None


def fit_scorecard(staged: DataFrame, penalty: float = 0.005) -> ScorecardFit:
    """Weights of the scorecard's answers that best explain who sought treatment.

    Logistic regression over distinct rows whose id is not divisible by 5; ``penalty`` times
    the sum of squared weights keeps them small.  Points are weights scaled so that the
    strongest has 10.
    """
    spark = staged.sparkSession
    indicators = [F.coalesce((F.col(c).cast("string") == value), F.lit(False)).cast("double") for c, value in INDICATORS]
    hand_set = RISK_SCORECARD.score({"treatment": F.lit(False)}).cast("double")
    rows = (staged.distinct().where("id IS NOT NULL AND treatment IS NOT NULL")
            .select("id", F.col("treatment").cast("double").alias("label"), hand_set.alias("hand_set"),
                    F.array(*indicators).alias("set")))
    training = rows.where(F.pmod("id", F.lit(5)) != 0).select("label", array_to_vector("set").alias("features"))
    if training.select("label").distinct().count() < 2:
        raise ValueError("training rows need both treatment classes")
    model = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-8).fit(training)
    weights = [float(w) for w in model.coefficients]
    strongest = max(map(abs, weights)) or 1.0
    points = [math.floor(10 * abs(w) / strongest + 0.5) * (1 if w > 0 else -1) for w in weights]
    table = spark.createDataFrame([(c, value, w, p) for (c, value), w, p in zip(INDICATORS, weights, points)],
                                  "answer string, value string, weight double, points int")

    fitted = F.aggregate(F.zip_with("set", F.array(*[F.lit(float(p)) for p in points]), lambda x, p: x * p),
                         F.lit(0.0), lambda total, x: total + x)
    held_out = rows.where(F.pmod("id", F.lit(5)) == 0).select("label", "hand_set", fitted.alias("fitted"))
    both = held_out.select("label").distinct().count() == 2
    areas = [BinaryClassificationEvaluator(rawPredictionCol=c, numBins=0).evaluate(held_out) if both else None
             for c in ("fitted", "hand_set")]
    return ScorecardFit(table, *areas)


def scorecard_weights_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned points per answer value, as a replacement for the hand-set ones.

    The areas under the ROC curve of both are logged and written beside the weights.
    """
    fit = fit_scorecard(read_export(spark, tables_dir, "survey_followup"))
    LOG.info("held-out area under the ROC curve: %s fitted, %s hand-set", fit.fitted_auc, fit.hand_set_auc)
    work = new_work_folder(spark, "scorecard")
    report = spark.createDataFrame([("fitted", fit.fitted_auc), ("hand_set", fit.hand_set_auc)], "points string, holdout_auc double")
    write_csv(report, f"{work}/report", header=True)
    fit.points.write.parquet(f"{work}/points")
    return spark.read.parquet(f"{work}/points")


FLAG_CODES = list(range(5))


def review_features(reviews: DataFrame) -> DataFrame:
    """Label (blocked or not), text, rating as text (null its own value) and flag counts."""
    return reviews.select(
        "review_id",
        (F.coalesce(label("moderation_status") == "blocked", F.lit(False))).cast("double").alias("label"),
        F.coalesce("review_text", F.lit("")).alias("text"),
        F.coalesce(F.col("rating").cast("string"), F.lit(NULL_VALUE)).alias("rating_text"),
        list_size("flags").cast("double").alias("flag_count"),
        *[F.size(F.filter(F.coalesce("flags", F.array().cast("array<bigint>")),
                          _equals(code))).cast("double").alias(f"flag_{code}")
          for code in FLAG_CODES])


def fit_block_classifier(training: DataFrame):
    """TF-IDF of hashed words, one-hot rating and flag counts into a logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        StringIndexer(inputCol="rating_text", outputCol="rating_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rating_ix"], outputCols=["rating_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["tfidf", "rating_oh", "flag_count",
                                   *[f"flag_{c}" for c in FLAG_CODES]], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(training)


def review_block_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current review with the predicted chance of being blocked.

    Features: TF-IDF of the review text (hashed words), the rating one-hot encoded
    (null its own value), and how often each flag code occurs.  The model is a
    logistic regression trained outside a key-hashed holdout; ``held_out`` marks the
    reviews it did not see, on which the reported AUC is measured.
    """
    data = review_features(current(spark, tables_dir, "moderation_queue",
                                   ["review_text", "rating", "flags", "moderation_status"]))
    model = fit_block_classifier(data.where(~_holdout("review_id")))
    auc = BinaryClassificationEvaluator().evaluate(model.transform(data.where(_holdout("review_id"))))
    return model.transform(data).select(
        "review_id", (F.col("label") == 1.0).alias("blocked"),
        vector_to_array("probability")[1].alias("p_blocked"),
        (F.col("prediction") == 1.0).alias("predicted_blocked"),
        _holdout("review_id").alias("held_out"),
        F.lit(auc).alias("holdout_auc"))


SESSION_ACTIONS = ["search", "to_product", "to_cart", "to_favorites", "buy", "account", "support",
                   "checkout"]


def session_features(sessions: DataFrame) -> DataFrame:
    """Per session: length, pages, distinct pages, actions and the share of each action."""
    start, end = iso_time("start_time"), iso_time("end_time")
    length = F.when(end >= start, minutes_between(start, end))
    actions = F.coalesce("actions", F.array().cast("array<string>"))
    n_actions = F.size(actions)
    shares = [F.coalesce(F.try_divide(F.size(F.filter(actions, _equals(name))),
                                      n_actions), F.lit(0.0)).alias(f"share_{name}")
              for name in SESSION_ACTIONS]
    return sessions.select(
        "session_id",
        F.coalesce(length, F.lit(0.0)).alias("length_minutes"),
        length.isNull().cast("double").alias("length_missing"),
        list_size("pages_visited").cast("double").alias("pages"),
        F.size(F.array_distinct(F.filter(F.coalesce("pages_visited", F.array().cast("array<bigint>")),
                                         lambda p: p.isNotNull()))).cast("double").alias("distinct_pages"),
        n_actions.cast("double").alias("actions"),
        *shares)


def fit_session_clusters(features: DataFrame, k: int = 6, seed: int = 42):
    """A fitted pipeline: assemble the session features, standardise, k-means."""
    inputs = [c for c in features.columns if c != "session_id"]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(features)


def kmeans_session_clusters(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Behaviour cluster of every current session (k-means on standardised features).

    The features are computed once, since standardising, clustering and labelling all read them.
    """
    sessions = current(spark, tables_dir, "user_sessions",
                       ["start_time", "end_time", "pages_visited", "actions"])
    shared_folder(spark)
    features = session_features(sessions).checkpoint()
    clustered = fit_session_clusters(features, k, seed).transform(features)
    return clustered.select("session_id", F.col("cluster").cast("int").alias("cluster"),
                            "length_minutes", "pages", "actions")


def _nb_value_sql(name: str) -> str:
    return f"coalesce('v:' || CAST({name} AS VARCHAR), '{NULL_VALUE}')"


_NB_CELLS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {_nb_value_sql(f)} AS value, treatment FROM train" for f in NB_FEATURES)
_NB_TEST_CELLS = " UNION ALL ".join(
    f"SELECT id, '{f}' AS feature, {_nb_value_sql(f)} AS value FROM test" for f in NB_FEATURES)

TREATMENT_NAIVE_BAYES_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM survey_export WHERE id IS NOT NULL),
train AS (SELECT * FROM rows WHERE id % 5 <> 0 AND treatment IS NOT NULL),
test AS (SELECT * FROM rows WHERE id % 5 = 0
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY answer_date NULLS LAST) = 1),
pri AS (SELECT count(*) FILTER (WHERE treatment) AS ct, count(*) FILTER (WHERE NOT treatment) AS cf
        FROM train),
cells AS ({_NB_CELLS}),
ncv AS (SELECT feature, value, count(*) FILTER (WHERE treatment) AS nt,
               count(*) FILTER (WHERE NOT treatment) AS nf FROM cells GROUP BY ALL),
k AS (SELECT feature, count(*) AS k FROM ncv GROUP BY feature),
tc AS ({_NB_TEST_CELLS}),
s AS (SELECT tc.id,
             sum(ln((coalesce(ncv.nt, 0) + 1) / (pri.ct + k.k))) AS st,
             sum(ln((coalesce(ncv.nf, 0) + 1) / (pri.cf + k.k))) AS sf
      FROM tc JOIN k USING (feature) LEFT JOIN ncv USING (feature, value), pri
      GROUP BY tc.id)
SELECT CAST(id AS INTEGER) AS id,
       1 / (1 + exp((sf + ln(pri.cf / (pri.ct + pri.cf))) - (st + ln(pri.ct / (pri.ct + pri.cf)))))
         AS p_treatment
FROM s, pri
"""
