"""Explicit-feedback matrix factorisation (alternating least squares) and top-k recommendations.

MLlib's ALS keeps integer ids. When the data's ids fit in 32 bits they are used
as they are; otherwise every id is mapped to a dense integer through a distributed
numbering of the distinct ids and mapped back after scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.inner_products import best_products
from tidewell.operators.ordering import global_position
from tidewell.session import checkpoint_root

INT_MAX = 2**31 - 1
FITTED_AT_ONCE = 3  # models that tuning fits side by side: each holds all ratings while it sorts them into blocks
CORES_PER_BLOCK = 4  # of the cluster, for one factor block of such a model


@dataclass
class Factorisation:
    """A fitted model and, when ids were remapped, the user and item id tables."""

    model: ALSModel | None = None
    users: DataFrame | None = None
    items: DataFrame | None = None

    def encode(self, df: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
        """Add the model's integer ids ``_u`` and ``_i`` for the user and item columns present."""
        out = df
        if user in df.columns:
            out = out.join(self.users, user) if self.users is not None else out.withColumn("_u", F.col(user).cast("int"))
        if item in df.columns:
            out = out.join(self.items, item) if self.items is not None else out.withColumn("_i", F.col(item).cast("int"))
        return out

    def decode_users(self, df: DataFrame, user: str = "user_id") -> DataFrame:
        if self.users is None:
            return df.withColumn(user, F.col("_u").cast("bigint"))
        return df.join(self.users, "_u")

    def decode_items(self, df: DataFrame, item: str = "movie_id") -> DataFrame:
        if self.items is None:
            return df.withColumn(item, F.col("_i").cast("bigint"))
        return df.join(self.items, "_i")


    def save(self, path: str) -> None:
        """Save the model and its id tables to folders of the new folder ``path``."""
        self.model.save(f"{path}/model")
        for name, ids in (("users", self.users), ("items", self.items)):
            if ids is not None:
                ids.write.parquet(f"{path}/{name}")


def _id_table(ids: DataFrame, col: str, name: str) -> DataFrame:
    distinct = ids.select(col).distinct()
    return global_position(distinct, [F.col(col).asc()], name).withColumn(name, F.col(name) - 1)


def _number_ids(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> Factorisation:
    """A factorisation without a model yet, with id tables where the ids of ``ratings`` need them."""
    bounds = ratings.agg(F.min(user), F.max(user), F.min(item), F.max(item)).first()

    def fits(lo, hi) -> bool:
        return lo is not None and lo >= 0 and hi <= INT_MAX

    users = None if fits(bounds[0], bounds[1]) else _id_table(ratings, user, "_u")
    items = None if fits(bounds[2], bounds[3]) else _id_table(ratings, item, "_i")
    return Factorisation(users=users, items=items)


def _fit(encoded: DataFrame, rank: int, max_iter: int, reg: float, blocks: int, seed: int = 42,
         rating: str = "rating", storage: str = "MEMORY_AND_DISK") -> ALSModel:
    """The model of ratings with the integer ids ``_u`` and ``_i``; ``storage`` keeps their blocks between rounds."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="_u", itemCol="_i",
              ratingCol=rating, coldStartStrategy="drop", nonnegative=False,
              numUserBlocks=blocks, numItemBlocks=blocks, intermediateStorageLevel=storage)
    return als.fit(encoded.select("_u", "_i", rating))


def fit_als(ratings: DataFrame, rank: int = 5, max_iter: int = 5, reg: float = 0.01, seed: int = 42,
            user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> Factorisation:
    """Fit ALS on explicit ratings; unseen users or items are dropped when predicting."""
    fact = _number_ids(ratings, user, item)
    # One factor block per core of the cluster: enough parallelism, few tiny blocks.
    blocks = max(1, ratings.sparkSession.sparkContext.defaultParallelism)
    fact.model = _fit(fact.encode(ratings, user, item), rank, max_iter, reg, blocks, seed, rating)
    return fact


def _score(model: ALSModel, encoded: DataFrame) -> DataFrame:
    return model.transform(encoded).where(~F.isnan("prediction")).drop("_u", "_i")


def predict(fact: Factorisation, rows: DataFrame) -> DataFrame:
    """Predictions for rows whose user and item were both seen in training."""
    return _score(fact.model, fact.encode(rows))


def tune_als(train: DataFrame, test: DataFrame, ranks: Sequence[int], regularisations: Sequence[float],
             max_iter: int = 5) -> tuple[DataFrame, Factorisation]:
    """Fit ALS for every pair of settings and compare the errors on the same test rows: those whose user
    and movie both occur in training. Returns one row per pair, and the best model.

    Each round of a fit sends every factor to nearly every block, so what is shuffled grows with the
    number of blocks. A few models are therefore fitted at once, each in fewer blocks than one model alone
    would need to keep the cores busy; to spare memory, the blocks of ratings wait on disk between rounds.
    Ids are numbered once for all fits, and the ratings are laid out so that equal movies and ratings follow
    each other, which takes less room in the shuffles.

    Only the six or so models and errors pass the driver; of equal errors the first pair is chosen.
    """
    checkpoint_root(train.sparkSession)
    train = train.select("user_id", "movie_id", "rating").checkpoint()
    ids = _number_ids(train)
    order = ["_i", "rating", "_u"]
    encoded = (ids.encode(train).select("_u", "_i", F.col("rating").cast("float").alias("rating"))
               .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint())
    known = (test.join(train.select("user_id").distinct(), "user_id", "left_semi")
             .join(train.select("movie_id").distinct(), "movie_id", "left_semi"))
    known = ids.encode(known).select("_u", "_i", "rating").checkpoint()
    blocks = max(1, math.ceil(train.sparkSession.sparkContext.defaultParallelism / CORES_PER_BLOCK))
    error = F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))

    def attempt(setting: tuple[int, float]) -> tuple[ALSModel, int, float]:
        rank, reg = setting
        model = _fit(encoded, rank, max_iter, reg, blocks, storage="DISK_ONLY")
        return model, *_score(model, known).agg(F.count(F.lit(1)), error).first()

    settings = list(product(ranks, regularisations))
    with ThreadPool(FITTED_AT_ONCE) as pool:
        tried = pool.map(attempt, settings, chunksize=1)
    best = min(range(len(tried)), key=lambda i: tried[i][2])
    rows = [(*settings[i], n, rmse, i == best) for i, (_, n, rmse) in enumerate(tried)]
    results = train.sparkSession.createDataFrame(
        rows, "rank int, regularisation double, test_rows bigint, rmse double, chosen boolean")
    return results, Factorisation(tried[best][0], ids.users, ids.items)


def _explode_recs(recs: DataFrame, key: str, other: str) -> DataFrame:
    return recs.select(key, F.posexplode("recommendations").alias("pos", "rec")).select(
        key, (F.col("pos") + 1).cast("int").alias("position"), F.col(f"rec.{other}").alias(other),
        F.col("rec.rating").cast("double").alias("score"))


def recommend_items(fact: Factorisation, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """(user_id, position, movie_id, score): the k best-scored items per user (all users, or
    the given ``user_id`` set); already-rated items are not excluded."""
    if users is None:
        flat = best_products(fact.model.userFactors, fact.model.itemFactors, k).withColumnsRenamed({"query": "_u", "target": "_i"})
    else:
        recs = fact.model.recommendForUserSubset(fact.encode(users.select("user_id")).select("_u"), k)
        flat = _explode_recs(recs, "_u", "_i")
    return fact.decode_items(fact.decode_users(flat)).select("user_id", "position", "movie_id", "score")


def recommend_users(fact: Factorisation, k: int = 10, items: DataFrame | None = None) -> DataFrame:
    """(movie_id, position, user_id, score): the k best-scored users per item."""
    if items is None:
        flat = best_products(fact.model.itemFactors, fact.model.userFactors, k).withColumnsRenamed({"query": "_i", "target": "_u"})
    else:
        recs = fact.model.recommendForItemSubset(fact.encode(items.select("movie_id")).select("_i"), k)
        flat = _explode_recs(recs, "_i", "_u")
    return fact.decode_users(fact.decode_items(flat)).select("movie_id", "position", "user_id", "score")
