"""Machine-learning jobs over ``cars``, ``movie_reviews`` and ``ratings``.

Splits are seeded hashes of a row key, so the same input gives the same split on any
cluster layout; every feature step and model is fitted on training rows only.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import features as X
from tidewell.operators import models as M
from tidewell.operators import recommend as R
from tidewell.plans.common import fresh_result_folder, stored, tables

SEED = 42
# The car measurements used as features, in vector order, and the regression target.
CAR_FEATURES = ["displacement", "hp", "torque", "cratio", "raratio", "carb_barrels", "no_of_speed",
                "length", "width", "weight"]
CAR_TARGET = "mpg"
KEYWORDS = ["wonderful", "brilliant", "superb", "great"]  # stand-in positive keywords
TOP_RECS = 10
SUBSET = 3
TUNED_RANKS = [5, 10]
TUNED_REGULARISATIONS = [0.01, 0.1, 0.3]


def _cars(spark: SparkSession, base: str) -> DataFrame:
    (cars,) = tables(spark, base, "cars")
    return cars


def _complete_cars(spark: SparkSession, base: str) -> DataFrame:
    return X.complete_rows(_cars(spark, base), [CAR_TARGET, *CAR_FEATURES])


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    """One row per review id (delivered copies are identical)."""
    (reviews,) = tables(spark, base, "movie_reviews")
    return reviews.dropDuplicates(["review_id"])


def _split(df: DataFrame, keys: list[str], test_share: float) -> DataFrame:
    return X.keyed_split(df, keys, [1.0 - test_share, test_share], SEED)


# ------------------------------------------------------------------ features

def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """One feature vector per complete car row (no null or NaN in any measurement)."""
    rows = X.assemble(_complete_cars(spark, base), CAR_FEATURES)
    return rows.select("car_id", X.as_array("features").alias("features"), "mpg", "automatic")


_COMPLETE_CARS_SQL = """
complete AS (SELECT * FROM cars WHERE mpg IS NOT NULL AND NOT isnan(mpg)
  AND displacement IS NOT NULL AND NOT isnan(displacement) AND hp IS NOT NULL AND NOT isnan(hp)
  AND torque IS NOT NULL AND NOT isnan(torque) AND cratio IS NOT NULL AND NOT isnan(cratio)
  AND raratio IS NOT NULL AND NOT isnan(raratio) AND carb_barrels IS NOT NULL AND NOT isnan(carb_barrels)
  AND no_of_speed IS NOT NULL AND NOT isnan(no_of_speed) AND length IS NOT NULL AND NOT isnan(length)
  AND width IS NOT NULL AND NOT isnan(width) AND weight IS NOT NULL AND NOT isnan(weight))
"""

ASSEMBLE_FEATURES_SQL = "WITH " + _COMPLETE_CARS_SQL + """
SELECT car_id, [displacement, hp, torque, cratio, raratio, carb_barrels, no_of_speed, length, width, weight]
       AS features, mpg, automatic FROM complete
"""


def hash_features(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero entries of the 262,144-wide hashed vector of the ten numeric car columns."""
    return X.hashed_numeric_entries(_cars(spark, base), "car_id", CAR_FEATURES, X.HASHED_WIDTH)


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased review text split on every white-space character."""
    return X.tokenize(_reviews(spark, base)).select("review_id", "tokens")


TOKENIZE_SQL = """
SELECT review_id, CASE WHEN text IS NULL THEN NULL
       ELSE string_split_regex(rtrim(lower(text), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                               '[ \\t\\n\\x0B\\f\\r]') END AS tokens
FROM (SELECT DISTINCT ON (review_id) * FROM movie_reviews)
"""


def remove_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Review tokens without the default English stop words."""
    tokens = X.tokenize(_reviews(spark, base))
    return X.remove_stop_words(tokens.where(F.col("tokens").isNotNull())).select("review_id", "filtered")


def hashed_term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of each review folded into 20 hash buckets."""
    return X.hashed_term_frequencies(X.tokenize(_reviews(spark, base)), "review_id", width=20)


def tf_idf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF of every exact term of every review, idf = ln((N + 1) / (df + 1))."""
    docs = X.tokenize(_reviews(spark, base).where(F.col("text").isNotNull()))
    return X.tf_idf(docs, "review_id")


TF_IDF_SQL = """
WITH docs AS (SELECT review_id, string_split_regex(rtrim(lower(text), chr(32) || chr(9) || chr(10) || chr(11) ||
                     chr(12) || chr(13)), '[ \\t\\n\\x0B\\f\\r]') AS tokens
              FROM (SELECT DISTINCT ON (review_id) * FROM movie_reviews) WHERE text IS NOT NULL),
t AS (SELECT review_id, unnest(tokens) AS term FROM docs),
tf AS (SELECT review_id, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM docs)
SELECT review_id, term, tf, ln((n + 1.0) / (df + 1.0)) AS idf, tf * ln((n + 1.0) / (df + 1.0)) AS tfidf
FROM tf JOIN df USING (term), n
"""


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 70/30 split of reviews; copies of a review land together."""
    return _split(_reviews(spark, base), ["review_id"], 0.3).select("review_id", "split")


# ------------------------------------------------------------------ models

def logistic_tabular(spark: SparkSession, base: str) -> DataFrame:
    """Predict the automatic flag from hashed car features with elastic-net logistic
    regression fitted on the training split; one row per test car."""
    rows = _split(X.complete_rows(_cars(spark, base), CAR_FEATURES), ["car_id"], 0.3)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    model = M.hashed_logistic(train, CAR_FEATURES, "automatic")
    scored = model.transform(test)
    return scored.select("car_id", "automatic", F.col("prediction").cast("int").alias("prediction"),
                         M.positive_probability().alias("probability"))


def text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment classifier on TF-IDF of hashed review tokens, fitted on training reviews
    (every stage) and saved; one prediction per test review."""
    rows = _split(_reviews(spark, base).where(F.col("text").isNotNull()), ["review_id"], 0.3)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    model = M.text_classifier(train, "text", "label")
    model.write().save(fresh_result_folder(spark, base, "text_classifier_model"))
    scored = model.transform(test)
    return scored.select("review_id", "label", F.col("prediction").cast("int").alias("prediction"),
                         M.positive_probability().alias("probability"))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of keyword predictions against labels."""
    reviews = _reviews(spark, base)
    lowered = F.lower(F.col("text"))
    hit = F.lit(False)
    for word in KEYWORDS:
        hit = hit | F.coalesce(lowered.contains(word), F.lit(False))
    preds = reviews.select("label", F.when(hit, 1).otherwise(0).alias("prediction"))
    return M.classification_metrics(preds)


CLASSIFICATION_METRICS_SQL = """
WITH p AS (SELECT label, CASE WHEN coalesce(contains(lower(text), 'wonderful') OR contains(lower(text), 'brilliant')
                  OR contains(lower(text), 'superb') OR contains(lower(text), 'great'), false) THEN 1 ELSE 0 END AS pred
           FROM (SELECT DISTINCT ON (review_id) * FROM movie_reviews)),
s AS (SELECT label AS c, count(*) AS support, sum(CASE WHEN label = pred THEN 1 ELSE 0 END) AS tp FROM p GROUP BY 1),
q AS (SELECT pred AS c, count(*) AS predicted FROM p GROUP BY 1),
k AS (SELECT s.support, s.tp, CASE WHEN coalesce(q.predicted, 0) > 0 THEN s.tp / q.predicted ELSE 0 END AS pr,
             s.tp / s.support AS rc FROM s LEFT JOIN q USING (c)),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM k)
SELECT sum(tp) / sum(support) AS accuracy, sum(support * pr) / sum(support) AS weighted_precision,
       sum(support * rc) / sum(support) AS weighted_recall, sum(support * f1) / sum(support) AS f1 FROM f
"""


def linear_regression(spark: SparkSession, base: str) -> DataFrame:
    """Elastic-net least squares of mpg on the ten car measurements: coefficients and intercept."""
    model = M.linear_regression(_complete_cars(spark, base), CAR_FEATURES, CAR_TARGET)
    rows = [(name, float(c)) for name, c in zip(CAR_FEATURES, model.coefficients)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _mpg_regression(spark: SparkSession, base: str) -> tuple[LinearRegressionModel, DataFrame]:
    """The mpg model fitted on the training cars, and its predictions for all complete cars."""
    rows = _split(_complete_cars(spark, base), ["car_id"], 0.3)
    model = M.linear_regression(rows.where(F.col("split") == "train"), CAR_FEATURES, CAR_TARGET)
    return model, model.transform(X.assemble(rows, CAR_FEATURES))


def regression_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, RMSE and R² on the training and test splits of the mpg regression, and iterations."""
    model, scored = _mpg_regression(spark, base)
    iterations = int(model.summary.totalIterations)
    quality = M.regression_quality(scored, CAR_TARGET, by="split")
    return quality.select(F.col("split").alias("set"), "rows", "rmse", "r2", F.lit(iterations).alias("iterations"))


def regression_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Prediction and residual of the mpg regression for every complete car. The loss at the start and
    after each iteration is stored as table ``regression_objective``."""
    model, scored = _mpg_regression(spark, base)
    losses = [(i, float(loss)) for i, loss in enumerate(model.summary.objectiveHistory)]
    stored(spark, base, "regression_objective", spark.createDataFrame(losses, "iteration int, objective double"))
    return scored.select("car_id", F.col("split").alias("set"), CAR_TARGET, "prediction",
                         (F.col(CAR_TARGET) - F.col("prediction")).alias("residual"))


def kmeans_assign(spark: SparkSession, base: str) -> DataFrame:
    """Two clusters of complete car rows on unscaled features; one label per car."""
    rows = _complete_cars(spark, base)
    model = M.kmeans(rows, CAR_FEATURES, k=2, seed=1)
    return model.transform(X.assemble(rows, CAR_FEATURES)).select(
        "car_id", F.col("prediction").cast("int").alias("cluster"))


def kmeans_centers(spark: SparkSession, base: str) -> DataFrame:
    """Centre coordinates of the two car clusters, one row per cluster and feature."""
    model = M.kmeans(_complete_cars(spark, base), CAR_FEATURES, k=2, seed=1)
    rows = [(i, name, float(v)) for i, centre in enumerate(model.clusterCenters())
            for name, v in zip(CAR_FEATURES, centre)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def silhouette(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette of complete cars grouped by the automatic flag (squared Euclidean)."""
    return M.silhouette(_complete_cars(spark, base), CAR_FEATURES, "automatic")


SILHOUETTE_SQL = "WITH " + _COMPLETE_CARS_SQL + """,
p AS (SELECT car_id, automatic AS c, [displacement, hp, torque, cratio, raratio, carb_barrels, no_of_speed, length,
      width, weight] AS x FROM complete),
d AS (SELECT a.car_id, a.c, b.c AS bc,
             list_sum(list_transform(list_zip(a.x, b.x), lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS dist
      FROM p a JOIN p b ON a.car_id <> b.car_id),
m AS (SELECT car_id, c, bc, avg(dist) AS md FROM d GROUP BY ALL),
per AS (SELECT car_id, c, max(CASE WHEN bc = c THEN md END) AS a, min(CASE WHEN bc <> c THEN md END) AS b
        FROM m GROUP BY car_id, c)
SELECT avg(CASE WHEN a IS NULL THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette FROM per
"""


# ------------------------------------------------------------ recommendations

def _ratings(spark: SparkSession, base: str) -> DataFrame:
    (ratings,) = tables(spark, base, "ratings")
    return ratings.where(F.col("rating").isNotNull())


def als_predict(spark: SparkSession, base: str) -> DataFrame:
    """ALS (rank 5, 5 iterations, regularisation 0.01) on an 80/20 split; predictions for
    test ratings whose user and movie occur in training."""
    rows = _split(_ratings(spark, base), ["user_id", "movie_id", "rating", "rated_at"], 0.2)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    fact = R.fit_als(train)
    return R.predict(fact, test.select("user_id", "movie_id", "rating")).select(
        "user_id", "movie_id", "rating", F.col("prediction").cast("double").alias("prediction"))


def recommender_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Held-out error of the ratings factorisation for six pairs of rank and regularisation, all on one
    80/20 split. The model with the lowest error is saved below the job's output folder."""
    rows = _split(_ratings(spark, base), ["user_id", "movie_id", "rating", "rated_at"], 0.2)
    results, best = R.tune_als(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), TUNED_RANKS, TUNED_REGULARISATIONS)
    best.save(fresh_result_folder(spark, base, "recommender_tuning"))
    return results


def recommend_for_users(spark: SparkSession, base: str) -> DataFrame:
    """Ten highest-scored movies for every user from ALS on all ratings."""
    return R.recommend_items(R.fit_als(_ratings(spark, base)), TOP_RECS)


def recommend_for_items(spark: SparkSession, base: str) -> DataFrame:
    """Ten highest-scored users for every movie from ALS on all ratings."""
    return R.recommend_users(R.fit_als(_ratings(spark, base)), TOP_RECS)


def recommend_user_subset(spark: SparkSession, base: str) -> DataFrame:
    """Ten recommended movies for the three users with the smallest ids."""
    ratings = _ratings(spark, base)
    users = ratings.select("user_id").distinct().orderBy("user_id").limit(SUBSET)
    return R.recommend_items(R.fit_als(ratings), TOP_RECS, users)


def recommend_item_subset(spark: SparkSession, base: str) -> DataFrame:
    """Ten recommended users for the three movies with the smallest ids."""
    ratings = _ratings(spark, base)
    items = ratings.select("movie_id").distinct().orderBy("movie_id").limit(SUBSET)
    return R.recommend_users(R.fit_als(ratings), TOP_RECS, items)
