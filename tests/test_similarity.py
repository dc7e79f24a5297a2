"""Nearest items by cosine are found without a table of all pairs."""

from tidewell.operators import similarity


def test_nearest_items_need_no_table_of_pairs(spark, monkeypatch):
    def fail(*_):
        raise AssertionError("all pairs of items were built")

    monkeypatch.setattr(similarity, "shared_feature_pairs", fail)
    vectors = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0), (2, 1, 1.0), (3, 2, 2.0), (4, 9, 1.0)], "item long, feature long, weight double")
    got = similarity.nearest_by_cosine(vectors, 1, 2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 0.8, 1), (2, 1, 1, 0.6, 1), (3, 1, 1, 0.8, 1)]
