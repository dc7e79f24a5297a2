"""Ratings and tag jobs over the ``ratings``, ``movies`` and ``tags`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import ratings as R
from tidewell.plans.common import stored, tables
from tidewell.session import ensure_utc, progress_folder
from tidewell.sources.sinks import publish_table
from tidewell.sources.tables import read_table_stream
from tidewell.streaming.runner import latest_batch, latest_folder, run_complete, run_merge

MIN_RATINGS = 100          # "rated more than 100 times" (strict)
TOP_K = 10
EXACT_TAG = "mathematics"
TAG_PREFIX = "math"
AI_TAG = "artificial intelligence"
GENRE_NEEDLE = "Crim"


def best_rated_titles(spark: SparkSession, base: str) -> DataFrame:
    """The ten titles with the highest mean rating among those rated more than 100 times,
    stored as a named table (replacing any earlier one)."""
    ratings, movies = tables(spark, base, "ratings", "movies")
    return stored(spark, base, "best_rated_titles", R.top_rated_titles(ratings, movies, TOP_K, MIN_RATINGS))


BEST_RATED_TITLES_SQL = """
WITH s AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) > 100),
t AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rnk FROM s)
SELECT CAST(rnk AS INTEGER) AS rank, t.movie_id, m.title, avg_rating, num_ratings
FROM t LEFT JOIN movies m USING (movie_id) WHERE rnk <= 10
"""


def most_rated_items(spark: SparkSession, base: str) -> DataFrame:
    """Movies ranked by number of ratings, most rated first, with titles."""
    ratings, movies = tables(spark, base, "ratings", "movies")
    return R.rated_items_by_count(ratings, movies, most_first=True)


MOST_RATED_ITEMS_SQL = """
WITH c AS (SELECT movie_id, count(*) AS num_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, movie_id) AS INTEGER) AS rank,
       c.movie_id, m.title, num_ratings
FROM c LEFT JOIN movies m USING (movie_id)
"""


def least_rated_items(spark: SparkSession, base: str) -> DataFrame:
    """Movies ranked by number of ratings, least rated first; unrated movies are absent."""
    ratings, movies = tables(spark, base, "ratings", "movies")
    return R.rated_items_by_count(ratings, movies, most_first=False)


LEAST_RATED_ITEMS_SQL = """
WITH c AS (SELECT movie_id, count(*) AS num_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY num_ratings ASC, movie_id) AS INTEGER) AS rank,
       c.movie_id, m.title, num_ratings
FROM c LEFT JOIN movies m USING (movie_id)
"""


def item_avg_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and rating count per movie."""
    (ratings,) = tables(spark, base, "ratings")
    return R.item_rating_stats(ratings)


ITEM_AVG_RATING_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def best_rated_items(spark: SparkSession, base: str) -> DataFrame:
    """All rated movies by mean rating, highest first."""
    (ratings,) = tables(spark, base, "ratings")
    return R.rated_items_by_mean(ratings, best_first=True)


BEST_RATED_ITEMS_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating, num_ratings FROM s
"""


def worst_rated_items(spark: SparkSession, base: str) -> DataFrame:
    """All rated movies by mean rating, lowest first."""
    (ratings,) = tables(spark, base, "ratings")
    return R.rated_items_by_mean(ratings, best_first=False)


WORST_RATED_ITEMS_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY avg_rating ASC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating, num_ratings FROM s
"""


def top_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles of the ten movies with the highest mean rating, no minimum support."""
    ratings, movies = tables(spark, base, "ratings", "movies")
    return R.top_rated_titles(ratings, movies, TOP_K)


TOP_TITLES_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
t AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rnk FROM s)
SELECT CAST(rnk AS INTEGER) AS rank, t.movie_id, m.title, avg_rating, num_ratings
FROM t LEFT JOIN movies m USING (movie_id) WHERE rnk <= 10
"""


def titles_with_tag(spark: SparkSession, base: str) -> DataFrame:
    """Movies tagged exactly 'mathematics', with titles and the number of such tag rows."""
    tags, movies = tables(spark, base, "tags", "movies")
    return R.titles_with_tag(tags, movies, EXACT_TAG, "exact")


TITLES_WITH_TAG_SQL = """
SELECT t.movie_id, m.title, count(*) AS tag_uses
FROM tags t LEFT JOIN movies m USING (movie_id)
WHERE t.tag = 'mathematics' GROUP BY t.movie_id, m.title
"""


def titles_with_tag_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Movies with a tag starting with 'math', with titles and the number of such rows."""
    tags, movies = tables(spark, base, "tags", "movies")
    return R.titles_with_tag(tags, movies, TAG_PREFIX, "prefix")


TITLES_WITH_TAG_PREFIX_SQL = """
SELECT t.movie_id, m.title, count(*) AS tag_uses
FROM tags t LEFT JOIN movies m USING (movie_id)
WHERE starts_with(t.tag, 'math') GROUP BY t.movie_id, m.title
"""


def tagged_item_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating of each movie tagged exactly 'artificial intelligence'."""
    tags, ratings, movies = tables(spark, base, "tags", "ratings", "movies")
    return R.tagged_item_ratings(tags, ratings, movies, AI_TAG)


TAGGED_ITEM_RATINGS_SQL = """
SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS num_ratings
FROM ratings r LEFT JOIN movies m USING (movie_id)
WHERE r.rating IS NOT NULL
  AND r.movie_id IN (SELECT movie_id FROM tags WHERE tag = 'artificial intelligence')
GROUP BY r.movie_id, m.title
"""


def genre_item_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating of each movie whose genre text contains 'Crim'."""
    movies, ratings = tables(spark, base, "movies", "ratings")
    return R.genre_item_ratings(movies, ratings, GENRE_NEEDLE)


GENRE_ITEM_RATINGS_SQL = """
SELECT m.movie_id, m.title, m.genres, avg(r.rating) AS avg_rating, count(*) AS num_ratings
FROM movies m JOIN ratings r USING (movie_id)
WHERE r.rating IS NOT NULL AND contains(m.genres, 'Crim')
GROUP BY m.movie_id, m.title, m.genres
"""


def popular_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags by number of uses, most used first; case and spaces matter."""
    (tags,) = tables(spark, base, "tags")
    return R.popular_tags(tags)


POPULAR_TAGS_SQL = """
WITH c AS (SELECT tag, count(*) AS uses FROM tags GROUP BY tag)
SELECT tag, uses, CAST(row_number() OVER (ORDER BY uses DESC, tag) AS INTEGER) AS rank FROM c
"""


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per genre: number of movies, ratings and mean rating."""
    movies, ratings = tables(spark, base, "movies", "ratings")
    return R.genre_rating_stats(movies, ratings)


GENRE_RATING_STATS_SQL = """
WITH g AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> '(no genres listed)'),
r AS (SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL)
SELECT g.genre, count(DISTINCT g.movie_id) AS movies, count(r.rating) AS ratings, avg(r.rating) AS avg_rating
FROM g LEFT JOIN r USING (movie_id) GROUP BY g.genre
"""


def latest_user_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Current rating of every user for every movie; the latest rating wins, repeats collapse. Delivered files
    are merged into the stored table ``latest_user_ratings`` once each, so another run only reads new ones."""
    ensure_utc(spark)
    run = progress_folder(spark, "latest_user_ratings", base)
    run_merge(read_table_stream(spark, base, "ratings"), R.merge_user_ratings, f"{run}/current", f"{run}/checkpoint")
    current = latest_folder(spark, f"{run}/current")
    publish_table(spark, "latest_user_ratings", current)
    return spark.read.parquet(current)


LATEST_USER_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, versions FROM (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM ratings WHERE rating IS NOT NULL)
WHERE rn = 1
"""


def ratings_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rating rows with their number of copies, stored as the de-duplicated table."""
    (ratings,) = tables(spark, base, "ratings")
    return stored(spark, base, "ratings_distinct_rows", R.distinct_rating_rows(ratings))


RATINGS_DISTINCT_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM ratings GROUP BY user_id, movie_id, rating, rated_at
"""


def user_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the ascending list of rated movie ids, repeats included."""
    (ratings,) = tables(spark, base, "ratings")
    return R.user_rated_movies(ratings)


USER_RATED_MOVIES_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movies, count(*) AS num_ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def approx_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct raters per movie."""
    (ratings,) = tables(spark, base, "ratings")
    return R.approx_distinct_raters(ratings)


def approx_rating_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median rating per movie with bounded rank error."""
    (ratings,) = tables(spark, base, "ratings")
    return R.approx_rating_median(ratings)


def regression_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of predicting each rating by its movie's mean rating."""
    (ratings,) = tables(spark, base, "ratings")
    return R.movie_mean_rmse(ratings)


REGRESSION_RMSE_SQL = """
WITH r AS (SELECT rating, avg(rating) OVER (PARTITION BY movie_id) AS m FROM ratings WHERE rating IS NOT NULL)
SELECT count(*) AS rows, sqrt(avg((rating - m) * (rating - m))) AS rmse FROM r
"""


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """For each month of first activity, the users active again in every later month. Ratings and tags count."""
    ratings, tags = tables(spark, base, "ratings", "tags")
    return R.user_retention(ratings.selectExpr("user_id", "rated_at as at").union(tags.selectExpr("user_id", "tagged_at as at")))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', t) AS DATE) AS month
           FROM (SELECT user_id, rated_at AS t FROM ratings UNION ALL SELECT user_id, tagged_at FROM tags)),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
u AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS users FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT *, users / max(users) FILTER (months_since = 0) OVER (PARTITION BY cohort) AS share FROM u
"""


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Streaming job: sessions of rating activity per user, ended by 30 minutes without a rating. Late
    ratings count in their own session; another run goes on with new files."""
    ensure_utc(spark)
    run = progress_folder(spark, "user_sessions", base)
    run_complete(R.user_sessions(read_table_stream(spark, base, "ratings")), f"{run}/sessions", f"{run}/checkpoint")
    return latest_batch(spark, f"{run}/sessions")


USER_SESSIONS_SQL = """
WITH g AS (SELECT *, CASE WHEN rated_at < lag(rated_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM ratings WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY rated_at, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(DISTINCT movie_id) AS movies FROM s GROUP BY user_id, session
"""
