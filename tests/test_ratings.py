"""Ratings and tag jobs against their SQL statements, on clean and on messy tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewell.operators import ratings as ratings_operators
from tidewell.plans import ratings as P
from comparison import assert_same, data_dir, duck

CASES = [
    (P.best_rated_titles, P.BEST_RATED_TITLES_SQL),
    (P.most_rated_items, P.MOST_RATED_ITEMS_SQL),
    (P.least_rated_items, P.LEAST_RATED_ITEMS_SQL),
    (P.item_avg_rating, P.ITEM_AVG_RATING_SQL),
    (P.best_rated_items, P.BEST_RATED_ITEMS_SQL),
    (P.worst_rated_items, P.WORST_RATED_ITEMS_SQL),
    (P.top_titles, P.TOP_TITLES_SQL),
    (P.titles_with_tag, P.TITLES_WITH_TAG_SQL),
    (P.titles_with_tag_prefix, P.TITLES_WITH_TAG_PREFIX_SQL),
    (P.tagged_item_ratings, P.TAGGED_ITEM_RATINGS_SQL),
    (P.genre_item_ratings, P.GENRE_ITEM_RATINGS_SQL),
    (P.popular_tags, P.POPULAR_TAGS_SQL),
    (P.genre_rating_stats, P.GENRE_RATING_STATS_SQL),
    (P.latest_user_ratings, P.LATEST_USER_RATINGS_SQL),
    (P.ratings_distinct_rows, P.RATINGS_DISTINCT_ROWS_SQL),
    (P.user_rated_movies, P.USER_RATED_MOVIES_SQL),
    (P.regression_rmse, P.REGRESSION_RMSE_SQL),
    (P.user_retention, P.USER_RETENTION_SQL),
    (P.user_sessions, P.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


def test_global_position_is_consecutive(spark):
    from tidewell.operators.ordering import global_position
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003)
    out = global_position(df, [F.col("k").desc(), "id"], "pos", num_partitions=7)
    rows = out.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    ks = [r.k for r in rows]
    assert ks == sorted(ks, reverse=True)


def test_approx_distinct_raters_within_bounds(spark, sf001):
    got = {r.movie_id: r.raters for r in P.approx_distinct_raters(spark, sf001).collect()}
    exact = duck(sf001, "SELECT movie_id, count(DISTINCT user_id) AS n FROM ratings "
                        "WHERE rating IS NOT NULL GROUP BY movie_id")
    assert len(got) == len(exact)
    for movie_id, n in zip(exact.movie_id, exact.n):
        assert abs(got[movie_id] - n) <= 0.05 * n


def test_approx_median_rank_error(spark, sf001):
    got = {r.movie_id: r.median_rating for r in P.approx_rating_median(spark, sf001).collect()}
    pdf = duck(sf001, "SELECT movie_id, list_sort(list(rating)) AS rs FROM ratings "
                      "WHERE rating IS NOT NULL GROUP BY movie_id")
    import math
    for movie_id, rs in zip(pdf.movie_id, pdf.rs):
        rs = list(rs)
        n = len(rs)
        mid = math.ceil(n / 2)
        slack = max(1, int(0.01 * n))
        value = got[movie_id]
        ranks = [i + 1 for i, x in enumerate(rs) if x == value]
        assert ranks and min(abs(r - mid) for r in ranks) <= slack


def test_stored_table_is_replaced(spark, sf001, odd):
    first = P.best_rated_titles(spark, odd).count()
    again = P.best_rated_titles(spark, odd).count()
    assert first == again == spark.table("best_rated_titles").count()


def test_global_position_after_shuffled_input(spark):
    """Input arriving from a round-robin shuffle (row order varies between evaluations)."""
    from tidewell.operators.ordering import global_position
    df = (spark.range(0, 20000).repartition(13)
          .groupBy((F.col("id") % 4000).alias("k")).agg(F.count(F.lit(1)).alias("n")))
    out = global_position(df, [F.col("n").desc(), F.col("k")], "pos").toPandas()
    assert sorted(out.pos) == list(range(1, 4001))
    assert list(out.sort_values("pos").k) == sorted(out.k)


def test_few_raters_are_estimated_within_five_per_cent(spark):
    ratings = spark.range(30_000).selectExpr("cast(id % 2000 as int) movie_id", "cast(id * 7919 as int) user_id", "3.0D rating")
    raters = {r.raters for r in ratings_operators.approx_distinct_raters(ratings).collect()}
    assert raters == {15}


def test_late_files_merge_into_current_ratings(spark, tmp_path):
    """A second file holds older, newer and repeated ratings; made up for the test."""
    base, path = str(tmp_path), f"{tmp_path}/ratings.parquet"
    rows = [(1, 1, 3.0, 5), (1, 1, 4.0, 9), (2, 1, None, 7), (1, 2, 1.0, 1)], [(1, 1, 5.0, 7), (1, 2, 2.0, 3), (1, 2, 1.0, 1), (3, 3, 0.5, 2)]
    for part in rows:
        df = spark.createDataFrame(part, "user_id long, movie_id long, rating double, s long")
        df.select("user_id", "movie_id", "rating", F.timestamp_seconds("s").alias("rated_at")).write.mode("append").parquet(path)
        for _ in range(2):
            got = P.latest_user_ratings(spark, base).collect()
    assert sorted((r.user_id, r.movie_id, r.rating, r.versions) for r in got) == [(1, 1, 4.0, 3), (1, 2, 2.0, 3), (3, 3, 0.5, 1)]
