"""Film jobs: plot search, similar movies, catalogue, casts, co-stars and movie profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import films as L
from tidewell.operators import plots as T
from tidewell.operators.features import keyed_split
from tidewell.operators.ratings import NO_GENRE, attach_titles, latest_user_ratings
from tidewell.operators.search import build_index, search, text_terms
from tidewell.operators.similarity import nearest_by_cosine
from tidewell.plans.common import fresh_result_folder, stored, tables
from tidewell.session import pinned

TOP_K = 10
SEED = 42


def plot_search(spark: SparkSession, base: str) -> DataFrame:
    """Full-text search of plot summaries: the ten best-matching movies for every tag as a phrase."""
    summaries, tags, movies = tables(spark, base, "plot_summaries", "tags", "movies")
    phrases = (tags.select("tag").distinct().select(F.array_join(text_terms(F.col("tag")), " ").alias("phrase"))
               .where("phrase != ''").distinct())
    found = search(build_index(summaries, "movie_id", "summary"), phrases, TOP_K)
    return attach_titles(found.withColumnRenamed("doc", "movie_id"), movies).select(
        "phrase", "position", "movie_id", "title", "score")


PLOT_SEARCH_SQL = r"""
WITH tf AS (SELECT movie_id, term, count(*) AS n
            FROM (SELECT movie_id, unnest(regexp_extract_all(lower(summary), '[\p{L}\p{Nd}]+')) AS term FROM plot_summaries)
            GROUP BY ALL),
idf AS (SELECT term, ln(((SELECT count(*) FROM plot_summaries) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY term),
d AS (SELECT movie_id, term, n * idf AS w FROM tf JOIN idf USING (term)),
dn AS (SELECT movie_id, sqrt(sum(w * w)) AS norm FROM d GROUP BY movie_id),
phrases AS (SELECT DISTINCT array_to_string(regexp_extract_all(lower(tag), '[\p{L}\p{Nd}]+'), ' ') AS phrase FROM tags),
p AS (SELECT phrase, term, count(*) * any_value(idf) AS w
      FROM (SELECT phrase, unnest(string_split(phrase, ' ')) AS term FROM phrases WHERE phrase <> '') JOIN idf USING (term)
      GROUP BY phrase, term),
pn AS (SELECT phrase, sqrt(sum(w * w)) AS norm FROM p GROUP BY phrase),
s AS (SELECT phrase, movie_id, round(sum(p.w * d.w) / any_value(pn.norm * dn.norm), 6) AS score
      FROM p JOIN d USING (term) JOIN pn USING (phrase) JOIN dn USING (movie_id)
      WHERE pn.norm > 0 AND dn.norm > 0 GROUP BY phrase, movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, movie_id) AS position FROM s WHERE score > 0)
SELECT phrase, CAST(position AS INTEGER) AS position, movie_id, title, score
FROM r LEFT JOIN movies USING (movie_id) WHERE position <= 10
"""


def similar_movies(spark: SparkSession, base: str) -> DataFrame:
    """For every movie, the ten movies that the same users rated most alike."""
    (ratings,) = tables(spark, base, "ratings")
    current = latest_user_ratings(ratings.where(~F.isnan("rating")))
    vectors = current.select(F.col("movie_id").alias("item"), F.col("user_id").alias("feature"), F.col("rating").alias("weight"))
    return nearest_by_cosine(vectors, TOP_K).select(
        F.col("item").alias("movie_id"), "position", F.col("other").alias("similar_movie_id"), "similarity",
        F.col("shared").alias("common_users"))


SIMILAR_MOVIES_SQL = """
WITH v AS (SELECT user_id, movie_id, max(rating) FILTER (rated_at = last) AS rating
           FROM (SELECT *, max(rated_at) OVER (PARTITION BY user_id, movie_id) AS last
                 FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
           GROUP BY user_id, movie_id),
n AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM v GROUP BY movie_id HAVING norm > 0),
s AS (SELECT a.movie_id, b.movie_id AS other, sum(a.rating * b.rating) AS product, count(*) AS common_users
      FROM v a JOIN v b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL),
c AS (SELECT s.movie_id, other, round(product / (x.norm * y.norm), 6) AS similarity, common_users
      FROM s JOIN n x ON x.movie_id = s.movie_id JOIN n y ON y.movie_id = other),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other) AS position FROM c)
SELECT movie_id, CAST(position AS INTEGER) AS position, other AS similar_movie_id, similarity, common_users
FROM r WHERE position <= 10
"""


def film_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Typed film catalogue with id-to-name lists, stored as table ``film_catalog``; unreadable rows go
    to table ``film_catalog_quarantine`` as delivered."""
    (films,) = tables(spark, base, "film_metadata")
    typed, unreadable = L.catalogue(films)
    stored(spark, base, "film_catalog_quarantine", unreadable)
    return stored(spark, base, "film_catalog", typed)


_PAIRS_SQL = """CASE WHEN json_valid({0}) AND json_type({0}) = 'OBJECT'
     AND len(list_filter(json_keys({0}), lambda k: json_type({0}, '$."' || k || '"') <> 'VARCHAR')) = 0
     THEN list_transform(list_sort(json_keys({0})), lambda k: {{'id': k, 'name': json_extract_string({0}, '$."' || k || '"')}}) END"""

FILM_CATALOG_SQL = f"""
WITH c AS (SELECT movie_id, film_key, name, release_date, revenue, runtime, {_PAIRS_SQL.format('languages')} AS languages,
                  {_PAIRS_SQL.format('countries')} AS countries, {_PAIRS_SQL.format('genres')} AS genres FROM film_metadata)
SELECT movie_id, film_key, name,
       CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') THEN CAST(release_date[:4] AS INTEGER) END AS release_year,
       revenue, runtime, languages, countries, genres
FROM c WHERE languages IS NOT NULL AND countries IS NOT NULL AND genres IS NOT NULL
"""


def cast_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Per film genre: films, roles, share of women, and median age of actresses and actors."""
    films, roles = tables(spark, base, "film_metadata", "character_metadata")
    return L.cast_by_genre(films, roles)


CAST_BY_GENRE_SQL = f"""
WITH f AS (SELECT movie_id, unnest(list_distinct(list_transform({_PAIRS_SQL.format('genres')}, lambda p: p.name))) AS genre FROM film_metadata)
SELECT genre, count(DISTINCT movie_id) AS films, count(role_id) AS roles,
       count(*) FILTER (actor_gender = 'F') / nullif(count(*) FILTER (actor_gender IN ('F', 'M')), 0) AS women_share,
       median(actor_age) FILTER (actor_gender = 'F' AND actor_age >= 0) AS median_age_women,
       median(actor_age) FILTER (actor_gender = 'M' AND actor_age >= 0) AS median_age_men
FROM f LEFT JOIN character_metadata USING (movie_id) GROUP BY genre
"""


def costar_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Degrees of separation: the shortest chain of shared films from the most cast actor to every other."""
    (roles,) = tables(spark, base, "character_metadata")
    return L.costar_chains(roles)


COSTAR_DISTANCES_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT actor_id, movie_id FROM character_metadata WHERE actor_id IS NOT NULL),
first AS (SELECT actor_id FROM l GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1),
near AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM l a JOIN l b USING (movie_id)),
walk AS (SELECT actor_id, 0 AS d FROM first
         UNION SELECT dst, d + 1 FROM walk JOIN near ON src = walk.actor_id WHERE d < 12)
SELECT actor_id, min(d) AS degrees FROM (SELECT DISTINCT actor_id FROM l) LEFT JOIN walk USING (actor_id) GROUP BY actor_id
"""


def movie_profile(spark: SparkSession, base: str) -> DataFrame:
    """One overview row per movie: ratings, top tag, reviews, length of the plot summary and film facts."""
    names = ("movies", "ratings", "tags", "movie_reviews", "plot_summaries", "film_metadata")
    return L.movie_profiles(*tables(spark, base, *names))


MOVIE_PROFILE_SQL = """
WITH r AS (SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
u AS (SELECT movie_id, tag, count(DISTINCT user_id) AS users FROM tags GROUP BY movie_id, tag),
t AS (SELECT movie_id, tag AS top_tag FROM u QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY users DESC, tag) = 1),
v AS (SELECT movie_id, count(*) AS num_reviews, avg(CAST(label = 1 AS INTEGER)) AS positive_share
      FROM (SELECT DISTINCT movie_id, review_id, label FROM movie_reviews) GROUP BY movie_id),
p AS (SELECT movie_id, len(list_filter(string_split(summary, ' '), lambda w: w <> '')) AS plot_words FROM plot_summaries)
SELECT m.movie_id, m.title, coalesce(num_ratings, 0) AS num_ratings, avg_rating, top_tag, coalesce(num_reviews, 0) AS num_reviews,
       positive_share, plot_words, release_date, revenue, runtime
FROM movies m LEFT JOIN r USING (movie_id) LEFT JOIN t USING (movie_id) LEFT JOIN v USING (movie_id) LEFT JOIN p USING (movie_id)
     LEFT JOIN film_metadata f USING (movie_id)
"""


def character_mentions(spark: SparkSession, base: str) -> DataFrame:
    """How often each role's character is named in the plot summary of its film."""
    return L.character_mentions(*tables(spark, base, "character_metadata", "plot_summaries"))


CHARACTER_MENTIONS_SQL = r"""
WITH s AS (SELECT movie_id, regexp_extract_all(lower(summary), '[\p{L}\p{Nd}]+') AS t FROM plot_summaries),
r AS (SELECT role_id, movie_id, character_name, regexp_extract_all(lower(character_name), '[\p{L}\p{Nd}]+') AS c
      FROM character_metadata WHERE character_name IS NOT NULL),
m AS (SELECT role_id, movie_id, character_name, list_filter(range(1, len(t) - len(c) + 2), lambda i: t[i:i + len(c) - 1] = c) AS places
      FROM r JOIN s USING (movie_id) WHERE len(c) > 0)
SELECT role_id, movie_id, character_name, len(places) AS mentions, CAST(places[1] AS INTEGER) AS first_term FROM m
"""


def shared_character_names(spark: SparkSession, base: str) -> DataFrame:
    """Character names used in at least two different movies, with every role that bears them."""
    (roles,) = tables(spark, base, "character_metadata")
    return L.shared_character_names(roles)


SHARED_CHARACTER_NAMES_SQL = """
SELECT role_id, character_name, movie_id, movies FROM character_metadata
JOIN (SELECT character_name, count(DISTINCT movie_id) AS movies FROM character_metadata GROUP BY 1 HAVING movies > 1) USING (character_name)
"""


def plot_topics(spark: SparkSession, base: str) -> DataFrame:
    """Topics of plot summaries: each film's mixture, and the words that make up each topic."""
    (summaries,) = tables(spark, base, "plot_summaries")
    return T.plot_topics(summaries)


def genre_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Chance of every genre for films that the model hasn't seen, from the words of their summaries. A tenth
    of the films is held out; the fitted model is saved below the job's output folder."""
    movies, summaries = tables(spark, base, "movies", "plot_summaries")
    genres = F.array_distinct(F.split("genres", r"\|"))
    films = (movies.where(F.col("genres") != NO_GENRE).select("movie_id", genres.alias("genres"))
             .join(summaries.select("movie_id", text_terms(F.col("summary")).alias("terms")), "movie_id"))
    films = pinned(keyed_split(films, ["movie_id"], [0.9, 0.1], SEED))
    model = T.genre_model(films.where("split = 'train'"))
    model.save(fresh_result_folder(spark, base, "genre_prediction"))
    return T.genre_chances(model, films.where("split = 'test'"))
