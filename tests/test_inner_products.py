"""The pruned search for the highest inner products against brute force."""

import numpy as np
import pytest

import tidewell.operators.inner_products as P
from tidewell.operators import recommend as R

SCHEMA = "id int, features array<float>"


def brute(queries: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    return -np.sort(-(queries.astype(float) @ targets.astype(float).T), axis=1)[:, :k]


@pytest.mark.parametrize("spread,parts", [(0.3, False), (5.0, False), (0.3, True)])
def test_finds_the_best_of_all(spark, monkeypatch, spread, parts):
    if parts:
        monkeypatch.setattr(P, "GROUP_QUERIES", 7)
        monkeypatch.setattr(P, "GROUP_TARGETS", 20)
    random = np.random.default_rng(3)
    queries, targets = ((1 + spread * random.standard_normal((n, 4))).astype("f4") for n in (400, 900))
    queries[5] = targets[7] = 0
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], SCHEMA) for m in (queries, targets)]
    got = P.best_products(*tables, 3).orderBy("query", "position").toPandas()
    assert got["query"].tolist() == [q for q in range(400) for _ in range(3)] and got.position.tolist() == [1, 2, 3] * 400
    assert np.allclose(got.score.to_numpy().reshape(-1, 3), brute(queries, targets, 3))
    assert np.allclose(got.score, (queries[got["query"]].astype(float) * targets[got.target]).sum(axis=1))


def test_fewer_targets_than_asked(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, -1.0])], SCHEMA)
    assert [tuple(r) for r in P.best_products(few, few, 5).orderBy("query", "position").collect()] == [
        (1, 1, 1, 1.0), (1, 2, 2, 0.0), (2, 1, 2, 1.0), (2, 2, 1, 0.0)]
    assert P.best_products(few.where("id > 2"), few, 5).count() == P.best_products(few, few.where("id > 2"), 5).count() == 0


def test_few_targets_are_candidates(spark):
    """Most targets are left out before any scoring, for users and for items."""
    random = np.random.default_rng(4)
    queries, targets = (1 + 0.3 * random.standard_normal((n, 4)) for n in (2_000, 4_000))
    axes = queries[:40] / np.linalg.norm(queries[:40], axis=1, keepdims=True)
    angles = np.full(40, 0.05)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(targets)], SCHEMA)
    reached = P._reached(table, axes, angles, 10)
    assert 400 <= P._candidates(table, np.arange(40), axes, angles, reached).count() < 40 * 400


class OnlyFactors:
    """A model that offers its factors but no scoring of every user with every item."""

    def __init__(self, users, items):
        self.userFactors, self.itemFactors = users, items


def test_items_for_all_users_need_no_full_scoring(spark):
    model = OnlyFactors(spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], SCHEMA),
                        spark.createDataFrame([(7, [3.0, 1.0]), (8, [1.0, 2.0])], SCHEMA))
    got = R.recommend_items(R.Factorisation(model), 1)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 7, 3.0), (2, 1, 8, 2.0)]
    got = R.recommend_users(R.Factorisation(model), 1)
    assert sorted(map(tuple, got.collect())) == [(7, 1, 1, 3.0), (8, 1, 2, 2.0)]


def test_scores_equal_those_of_single_users(spark):
    """The scores are those that the model gives when it is asked for chosen users."""
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(1, 13) for m in range(1, 10) if (u + m) % 4]
    fact = R.fit_als(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"))
    users = spark.createDataFrame([(u,) for u in range(1, 13)], "user_id long")
    assert sorted(map(tuple, R.recommend_items(fact, 3).collect())) == sorted(map(tuple, R.recommend_items(fact, 3, users).collect()))
