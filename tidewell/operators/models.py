"""Model fitting and evaluation with MLlib, and exact metrics as DataFrame aggregates.

Fitting is delegated to ``pyspark.ml`` (distributed gradient and normal-equation
solvers). Quality metrics are computed from predictions with grouped aggregates,
so they are exact and never gather predictions in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, FeatureHasher, HashingTF, StopWordsRemover, Tokenizer, VectorSlicer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.hashing import feature_bucket
from tidewell.operators.features import HASHED_WIDTH, assemble


def positive_probability(prediction: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(prediction))[1]


def hashed_logistic(train: DataFrame, inputs: Sequence[str], label: str, max_iter: int = 10,
                    reg: float = 0.3, elastic_net: float = 0.8, width: int = HASHED_WIDTH) -> PipelineModel:
    """Feature hashing of numeric columns followed by elastic-net logistic regression.

    A numeric column always lands in the bucket of its name, so only those buckets can be
    non-zero. The model is fitted on that slice of the hashed vector: coefficients of
    buckets that are zero in every row are zero either way, so the fit is the same as
    on the full width, without carrying a 262,144-wide gradient through every iteration.
    """
    occupied = sorted({feature_bucket(c, width) for c in inputs})
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(inputs), outputCol="hashed", numFeatures=width),
        VectorSlicer(inputCol="hashed", outputCol="features", indices=occupied),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
                           elasticNetParam=elastic_net),
    ]).fit(train)


def text_classifier(train: DataFrame, text: str, label: str, buckets: int = 20, max_iter: int = 1000,
                    reg: float = 0.3, elastic_net: float = 0.0, drop_stop_words: bool = False) -> PipelineModel:
    """Tokens (optionally without English stop words), hashed term counts, IDF and logistic
    regression, every stage fitted on ``train``."""
    terms = "filtered" if drop_stop_words else "tokens"
    cleaning = [StopWordsRemover(inputCol="tokens", outputCol="filtered")] if drop_stop_words else []
    return Pipeline(stages=[
        Tokenizer(inputCol=text, outputCol="tokens"),
        *cleaning,
        HashingTF(inputCol=terms, outputCol="tf", numFeatures=buckets),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
                           elasticNetParam=elastic_net),
    ]).fit(train)


def classification_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, label-share-weighted precision, recall and F1 (0 where undefined)."""
    # One pass builds the confusion table (classes x classes rows); both marginals read it.
    confusion = predictions.groupBy(F.col(label).cast("double").alias("t"), F.col(prediction).cast("double").alias("q")).agg(
        F.count(F.lit(1)).alias("n"))
    support = confusion.groupBy(F.col("t").alias("c")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("t") == F.col("q"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = confusion.groupBy(F.col("q").alias("c")).agg(F.sum("n").alias("predicted"))
    per_class = support.join(predicted, "c", "left").select(
        "support", "tp",
        F.when(F.coalesce("predicted", F.lit(0)) > 0, F.col("tp") / F.col("predicted")).otherwise(0.0).alias("p"),
        (F.col("tp") / F.col("support")).alias("r"))
    per_class = per_class.withColumn(
        "f1", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    total = F.sum("support")
    return per_class.agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("support") * F.col("p")) / total).alias("weighted_precision"),
        (F.sum(F.col("support") * F.col("r")) / total).alias("weighted_recall"),
        (F.sum(F.col("support") * F.col("f1")) / total).alias("f1"))


def linear_regression(train: DataFrame, inputs: Sequence[str], label: str, max_iter: int = 10,
                      reg: float = 0.3, elastic_net: float = 0.8) -> LinearRegressionModel:
    """Elastic-net least squares with an intercept on the assembled ``inputs``."""
    lr = LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
                          elasticNetParam=elastic_net)
    return lr.fit(assemble(train, inputs))


def regression_quality(predictions: DataFrame, label: str, prediction: str = "prediction",
                       by: str | None = None) -> DataFrame:
    """rows, RMSE and R² (around each set's own mean) from predictions, exactly; one row
    per value of ``by`` when given."""
    grouped = predictions.groupBy(by) if by else predictions.groupBy()
    stats = grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(label) - F.col(prediction)) ** 2).alias("sse"),
        F.sum(F.col(label)).alias("s"), F.sum(F.col(label) ** 2).alias("ss"))
    sst = F.col("ss") - F.col("s") * F.col("s") / F.col("rows")
    keys = [by] if by else []
    return stats.select(*keys, "rows", F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
                        (F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def kmeans(rows: DataFrame, inputs: Sequence[str], k: int = 2, seed: int = 1, max_iter: int = 300) -> KMeansModel:
    """k-means on unscaled features, iterated until the assignment is stable; raises if ``max_iter``
    rounds don't get there."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(assemble(rows, inputs))
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge in {max_iter} rounds")
    return model


def silhouette(rows: DataFrame, inputs: Sequence[str], cluster: str) -> DataFrame:
    """Mean silhouette with squared Euclidean distance, exactly, for a fixed assignment.

    Σ_j |x - y_j|² over a cluster equals n·|x|² - 2·x·S + Q, with S the cluster's
    coordinate sums and Q its sum of squared norms. One aggregation yields those
    totals per cluster (a handful of numbers per cluster, read on the driver); a
    second pass scores every point against them. No pair of points is ever formed.
    """
    cols = list(inputs)
    norm = sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0))
    stats = rows.groupBy(F.col(cluster).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(norm).alias("_Q"), *[F.sum(c).alias(f"_s_{c}") for c in cols]).collect()
    if not stats:
        return rows.sparkSession.createDataFrame([(None,)], "silhouette double")

    def mean_distance(st) -> Column:
        dot = sum((F.col(c) * F.lit(float(st[f"_s_{c}"])) for c in cols), F.lit(0.0))
        return (F.lit(float(st["_n"])) * norm - 2 * dot + F.lit(float(st["_Q"]))) / F.lit(float(st["_n"]))

    own_n = F.lit(None).cast("double")
    own_sum = F.lit(None).cast("double")
    nearest_other = F.lit(None).cast("double")
    for st in stats:
        is_own = F.col(cluster) == F.lit(st["_k"])
        dist = mean_distance(st)
        own_n = F.when(is_own, F.lit(float(st["_n"]))).otherwise(own_n)
        own_sum = F.when(is_own, dist * F.lit(float(st["_n"]))).otherwise(own_sum)
        other = F.when(~is_own, dist)
        nearest_other = F.least(nearest_other, other)
    a = own_sum / (own_n - 1)
    b = nearest_other
    s = F.when((own_n <= 1) | (F.greatest(a, b) == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return rows.agg(F.avg(s).alias("silhouette"))
