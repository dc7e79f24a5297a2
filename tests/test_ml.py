"""Machine-learning jobs: SQL where the answer is exact, and the stated laws elsewhere."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import FeatureHasher, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from tidewell.functions.hashing import feature_bucket
from tidewell.operators import features as X
from tidewell.operators import recommend as R
from tidewell.plans import ml as P
from comparison import assert_same, data_dir

CASES = [
    (P.assemble_features, P.ASSEMBLE_FEATURES_SQL),
    (P.tokenize, P.TOKENIZE_SQL),
    (P.tf_idf, P.TF_IDF_SQL),
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
    (P.silhouette, P.SILHOUETTE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hash_features_match_feature_hasher(spark, folder):
    base = data_dir(folder)
    got = {(r.car_id, r.bucket): r.value for r in P.hash_features(spark, base).collect()}
    cars = P._cars(spark, base)
    clean = cars.select("car_id", *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) for c in P.CAR_FEATURES])
    vec = FeatureHasher(inputCols=P.CAR_FEATURES, outputCol="v").transform(clean)
    expected = {}
    for r in vec.select("car_id", "v").collect():
        for i, v in zip(r.v.indices, r.v.values):
            if v != 0:
                expected[(r.car_id, int(i))] = v
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_term_buckets_match_hashing_tf(spark, sf001):
    got = P.hashed_term_frequency(spark, sf001)
    reviews = P._reviews(spark, sf001).where(F.col("text").isNotNull())
    toks = Tokenizer(inputCol="text", outputCol="t").transform(reviews)
    vec = HashingTF(inputCol="t", outputCol="v", numFeatures=20).transform(toks)
    expected = {}
    for r in vec.select("review_id", "t", vector_to_array("v").alias("a")).collect():
        for i, v in enumerate(r.a):
            if v:
                expected[(r.review_id, i)] = v
        assert sum(r.a) == len(r.t)
        for tok in set(r.t):
            assert r.a[feature_bucket(tok, 20)] >= 1
    assert {(r.review_id, r.bucket): r.tf for r in got.collect()} == expected


def test_split_share_and_independence(spark):
    ids = spark.range(20000).select(F.col("id").alias("review_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    doubled = ids.unionByName(ids)
    split = X.keyed_split(doubled, ["review_id"], [0.7, 0.3], 42)
    per_id = split.groupBy("review_id").agg(F.countDistinct("split").alias("n"), F.first("split").alias("s"),
                                             F.first("label").alias("label"))
    assert per_id.where("n > 1").count() == 0
    share = per_id.where("s = 'test'").count() / 20000
    assert abs(share - 0.3) <= 0.01
    pos_test = per_id.where("s = 'test'").agg(F.avg("label")).first()[0]
    pos_all = per_id.agg(F.avg("label")).first()[0]
    assert abs(pos_test - pos_all) <= 0.02
    again = X.keyed_split(ids.repartition(7), ["review_id"], [0.7, 0.3], 42)
    assert again.join(split.dropDuplicates(["review_id"]), ["review_id", "split"], "left_anti").count() == 0


def _accuracy_law(rows, label):
    n = len(rows)
    acc = sum(1 for r in rows if r[label] == r.prediction) / n
    pos = sum(1 for r in rows if r[label] == 1) / n
    return acc >= max(pos, 1 - pos) - 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_logistic_tabular_laws(spark, folder):
    rows = P.logistic_tabular(spark, data_dir(folder)).collect()
    assert rows
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in rows)
    assert _accuracy_law(rows, "automatic")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_text_classifier_laws(spark, folder):
    rows = P.text_classifier(spark, data_dir(folder)).collect()
    assert rows
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in rows)
    assert _accuracy_law(rows, "label")


def _car_matrix(spark, base):
    cars = P._complete_cars(spark, base).toPandas()
    return cars[P.CAR_FEATURES].to_numpy(), cars[P.CAR_TARGET].to_numpy(), cars


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linear_regression_laws(spark, folder):
    base = data_dir(folder)
    coef = {r.feature: r.coefficient for r in P.linear_regression(spark, base).collect()}
    x, y, _ = _car_matrix(spark, base)
    pred = x @ np.array([coef[f] for f in P.CAR_FEATURES]) + coef["intercept"]
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 >= 0.75 and coef["weight"] < 0


def test_regression_summary_laws(spark, sf001):
    rows = {r.set: r for r in P.regression_summary(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"].iterations == rows["test"].iterations <= 10
    assert rows["train"].r2 >= 0.75 and abs(rows["test"].r2 - rows["train"].r2) <= 0.05
    assert rows["train"].rows + rows["test"].rows == P._complete_cars(spark, sf001).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_laws(spark, folder):
    base = data_dir(folder)
    x, _, cars = _car_matrix(spark, base)
    assign = {r.car_id: r.cluster for r in P.kmeans_assign(spark, base).collect()}
    centres = {}
    for r in P.kmeans_centers(spark, base).collect():
        centres.setdefault(r.cluster, {})[r.feature] = r.value
    c = np.array([[centres[k][f] for f in P.CAR_FEATURES] for k in (0, 1)])
    labels = np.array([assign[i] for i in cars.car_id])
    assert set(labels) == {0, 1}
    nearest = np.argmin(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).all()
    for k in (0, 1):
        assert np.allclose(x[labels == k].mean(axis=0), c[k], rtol=1e-4)


def test_als_predict_law(spark, sf001):
    preds = P.als_predict(spark, sf001).toPandas()
    assert len(preds) > 0 and not preds.prediction.isna().any()
    rows = X.keyed_split(P._ratings(spark, sf001), ["user_id", "movie_id", "rating", "rated_at"], [0.8, 0.2], P.SEED)
    mean = rows.where("split = 'train'").agg(F.avg("rating")).first()[0]
    test = rows.where("split = 'test'").toPandas()
    baseline = math.sqrt(((test.rating - mean) ** 2).mean())
    rmse = math.sqrt(((preds.rating - preds.prediction) ** 2).mean())
    assert rmse <= 1.1 * baseline


def test_recommendation_laws(spark, sf001):
    recs = P.recommend_for_users(spark, sf001).toPandas()
    rated = P._ratings(spark, sf001).select("user_id").distinct().count()
    assert recs.user_id.nunique() == rated
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("position")
        assert list(g.position) == list(range(1, len(g) + 1))
        assert (np.diff(g.score.to_numpy()) <= 1e-6).all()
    subset = P.recommend_user_subset(spark, sf001).toPandas()
    assert sorted(subset.user_id.unique()) == sorted(recs.user_id.unique())[:3]
    items = P.recommend_item_subset(spark, sf001).toPandas()
    assert items.movie_id.nunique() == 3
    for _, g in items.groupby("movie_id"):
        assert (np.diff(g.sort_values("position").score.to_numpy()) <= 1e-6).all()


def test_text_classifier_without_stop_words(spark, sf001):
    from tidewell.operators import models as M
    reviews = P._reviews(spark, sf001).where(F.col("text").isNotNull())
    model = M.text_classifier(reviews, "text", "label", drop_stop_words=True)
    stages = [type(s).__name__ for s in model.stages]
    assert "StopWordsRemover" in stages
    scored = model.transform(reviews).select("prediction").collect()
    assert len(scored) == reviews.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_residuals_agree_with_the_summary(spark, folder):
    base = data_dir(folder)
    got = P.regression_residuals(spark, base).toPandas()
    x, _, cars = _car_matrix(spark, base)
    assert sorted(got.car_id) == sorted(cars.car_id)
    assert np.allclose(got.residual, got.mpg - got.prediction)
    for r in P.regression_summary(spark, base).collect():
        mine = got[got.set == r.set]
        assert len(mine) == r.rows and math.sqrt((mine.residual ** 2).mean()) == pytest.approx(r.rmse)
    assert abs(got[got.set == "train"].residual.mean()) < 1e-3
    design = np.column_stack([x, np.ones(len(x))])
    prediction = got.set_index("car_id").prediction[cars.car_id].to_numpy()
    assert np.allclose(design @ np.linalg.lstsq(design, prediction, rcond=None)[0], prediction)
    losses = [r.objective for r in spark.table("regression_objective").orderBy("iteration").collect()]
    assert 1 < len(losses) <= 11 and all(b <= a for a, b in zip(losses, losses[1:]))


def test_tuning_keeps_the_best_model(spark, sf001):
    got = P.recommender_tuning(spark, sf001).toPandas()
    assert sorted(zip(got["rank"], got.regularisation)) == [(r, g) for r in (5, 10) for g in (0.01, 0.1, 0.3)]
    assert got.test_rows.nunique() == 1 and not got.rmse.isna().any()
    assert got[got.chosen].rmse.tolist() == [got.rmse.min()]
    rows = X.keyed_split(P._ratings(spark, sf001), ["user_id", "movie_id", "rating", "rated_at"], [0.8, 0.2], P.SEED)
    mean = rows.where("split = 'train'").agg(F.avg("rating")).first()[0]
    test = rows.where("split = 'test'").toPandas()
    assert got.rmse.min() < math.sqrt(((test.rating - mean) ** 2).mean()) and got.test_rows[0] <= len(test)


def test_tuned_model_is_saved_with_its_ids(spark):
    """Ids beyond 32 bits are numbered; the numbering is saved next to the model."""
    rows = [(u + 2 ** 40, m + 2 ** 50, float(u % 3 + m % 2 + 1)) for u in range(12) for m in range(9)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    results, best = R.tune_als(ratings.where("movie_id % 4 != user_id % 4"), ratings.where("movie_id % 4 = user_id % 4"), [2], [0.01, 50.0])
    assert [r.chosen for r in results.orderBy("regularisation").collect()] == [True, False]
    path = tempfile.mkdtemp(prefix="tuned-") + "/best"
    best.save(path)
    loaded = R.Factorisation(ALSModel.load(f"{path}/model"), spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))
    scores = [{(r.user_id, r.movie_id): r.prediction for r in R.predict(f, ratings).collect()} for f in (best, loaded)]
    assert scores[0] == scores[1] and len(scores[0]) == len(rows)


def test_tuning_shuffles_little(spark, monkeypatch):
    """All fits share one numbering of the ids, and each spreads its factors over a share of the cores only."""
    numbered, number = [], R._id_table
    monkeypatch.setattr(R, "_id_table", lambda ids, col, name: numbered.append(name) or number(ids, col, name))
    rows = [(u + 2 ** 40, m + 2 ** 50, float(u % 3 + m % 2 + 1)) for u in range(40) for m in range(20)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    results, best = R.tune_als(ratings.where("movie_id % 4 != user_id % 4"), ratings.where("movie_id % 4 = user_id % 4"), [2, 3], [0.01, 0.1])
    assert numbered == ["_u", "_i"]
    assert best.model.userFactors.rdd.getNumPartitions() * 2 <= spark.sparkContext.defaultParallelism
    assert [(r["rank"], r.regularisation, r.test_rows) for r in results.collect()] == [(k, g, 200) for k in (2, 3) for g in (0.01, 0.1)]


def test_tuning_skips_unseen_ids_of_any_size(spark):
    """Test rows whose user or movie isn't in training don't count, even if their ids are beyond 32 bits."""
    train = spark.createDataFrame([(u, m, float(u % 3 + m % 2 + 1)) for u in range(12) for m in range(9)], "user_id long, movie_id long, rating double")
    test = spark.createDataFrame([(1, 2, 2.0), (2 ** 40, 2, 2.0), (1, 2 ** 40, 2.0)], train.schema)
    assert [r.test_rows for r in R.tune_als(train, test, [2], [0.01, 0.1])[0].collect()] == [1, 1]


def test_stop_words_are_dropped(spark, sf001):
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    tokens = {r.review_id: r.tokens for r in P.tokenize(spark, sf001).collect()}
    got = {r.review_id: r.filtered for r in P.remove_stop_words(spark, sf001).collect()}
    assert got == {i: [t for t in ts if t not in stop] for i, ts in tokens.items() if ts is not None}
    few = spark.createDataFrame([(1, ["the", "sea", "isn't", "The", "", "calm"]), (2, [])], "review_id long, tokens array<string>")
    assert [r.filtered for r in X.remove_stop_words(few).orderBy("review_id").collect()] == [["sea", "", "calm"], []]


def test_every_movie_gets_its_best_users(spark, sf001):
    got = P.recommend_for_items(spark, sf001).toPandas()
    assert got.movie_id.nunique() == P._ratings(spark, sf001).select("movie_id").distinct().count()
    for _, g in got.groupby("movie_id"):
        g = g.sort_values("position")
        assert list(g.position) == list(range(1, 11)) and (np.diff(g.score.to_numpy()) <= 1e-6).all()
