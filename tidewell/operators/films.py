"""Film metadata: typed catalogue, casts by genre, chains of co-stars and one-row profiles of movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import words
from tidewell.operators.graph import membership_chains
from tidewell.operators.ratings import item_rating_stats
from tidewell.operators.search import text_terms
from tidewell.session import pinned

NAME_LISTS = ("languages", "countries", "genres")


def id_names(text: Column) -> Column:
    """The pairs of a JSON object ``{id: name}`` as an array of (id, name), by id in binary order.

    Null unless the whole text is one JSON object without repeated ids whose values are all text.
    """
    entries = F.map_entries(F.try_parse_json(text).try_cast("map<string,variant>"))
    whole = text.rlike(r"\}\s*\z") & F.forall(entries, lambda e: F.schema_of_variant(e["value"]) == "STRING")
    pair = F.transform(entries, lambda e: F.struct(e["key"].alias("id"), F.try_variant_get(e["value"], "$", "string").alias("name")))
    return F.when(whole, F.array_sort(pair))


def release_year(date: Column) -> Column:
    """The year of ``yyyy``, ``yyyy-mm`` or ``yyyy-mm-dd``, else null."""
    return F.when(date.rlike(r"^[0-9]{4}(-[0-9]{2}){0,2}\z"), F.substring(date, 1, 4).cast("int"))


def catalogue(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed films, and the rows of ``films`` whose lists of names can't be read."""
    lists = {f"_{c}": id_names(F.col(c)) for c in NAME_LISTS}
    read = films.withColumns(lists)
    readable = F.lit(True)
    for c in lists:
        readable &= F.col(c).isNotNull()
    typed = read.where(readable).select("movie_id", "film_key", "name", release_year(F.col("release_date")).alias("release_year"),
                                        "revenue", "runtime", *[F.col(f"_{c}").alias(c) for c in NAME_LISTS])
    return typed, read.where(~readable).select(*films.columns)


def cast_by_genre(films: DataFrame, roles: DataFrame) -> DataFrame:
    """Per genre name: films, roles, share of women and median age of actresses and actors.

    Roles shrink to one row per film, gender and age before they meet the genres, and the exact
    medians are taken from the number of roles of each age, so no genre is gathered anywhere.
    """
    names = F.explode(F.array_distinct(F.col("genres.name"))).alias("genre")
    genres = films.select("movie_id", id_names(F.col("genres")).alias("genres")).select("movie_id", names)
    cast = roles.groupBy("movie_id", "actor_gender", "actor_age").agg(F.count(F.lit(1)).alias("n"))
    ages = (genres.join(cast, "movie_id", "left").groupBy("genre", "actor_gender", "actor_age")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))

    def number(gender: str) -> Column:
        return F.sum(F.when(F.col("actor_gender") == gender, F.col("n")).otherwise(0))

    def median(gender: str) -> Column:
        return F.percentile(F.when((F.col("actor_gender") == gender) & (F.col("actor_age") >= 0), F.col("actor_age")), F.lit(0.5), F.col("n"))

    counted = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    women = F.try_divide(number("F"), number("F") + number("M"))
    return (ages.groupBy("genre").agg(F.sum("n").alias("roles"), women.cast("double").alias("women_share"),
                                      median("F").alias("median_age_women"), median("M").alias("median_age_men"))
            .join(counted, "genre").select("genre", "films", "roles", "women_share", "median_age_women", "median_age_men"))


def costar_chains(roles: DataFrame) -> DataFrame:
    """(actor_id, degrees, chain): the shortest chain of shared films from the actor with roles in the
    most films (ties: smallest id) to every actor; both are null where there is no chain."""
    links = roles.where("actor_id is not null").select(F.col("actor_id").alias("member"), F.col("movie_id").alias("group")).distinct()
    start = (links.groupBy("member").agg(F.count(F.lit(1)).alias("films"))
             .orderBy(F.col("films").desc(), F.col("member").asc()).limit(1))
    reached = membership_chains(links, start)
    return (links.select("member").distinct().join(reached, "member", "left")
            .select(F.col("member").alias("actor_id"), F.col("distance").alias("degrees"), "chain"))


def most_common_tag(tags: DataFrame) -> DataFrame:
    """(movie_id, top_tag): the tag given by the most distinct users; ties go to the smallest tag."""
    uses = (tags.select("movie_id", "tag", "user_id").distinct()
            .groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("users")))
    return uses.groupBy("movie_id").agg(F.min(F.struct((-F.col("users")).alias("users"), "tag")).alias("top")).select(
        "movie_id", F.col("top.tag").alias("top_tag"))


def review_stats(reviews: DataFrame) -> DataFrame:
    """(movie_id, num_reviews, positive_share); reviews delivered more than once count once."""
    once = reviews.groupBy("movie_id", "review_id").agg(F.max("label").alias("label"))
    return once.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_reviews"), F.avg((F.col("label") == 1).cast("int")).alias("positive_share"))


def movie_profiles(movies: DataFrame, ratings: DataFrame, tags: DataFrame, reviews: DataFrame, summaries: DataFrame,
                   films: DataFrame) -> DataFrame:
    """One row per movie with what the other tables say about it. Each of them is brought down to one
    row per movie first, so that no table multiplies the rows of another."""
    length = F.size(words(F.col("summary"), drop_empty=True)).cast("bigint")
    plots = summaries.groupBy("movie_id").agg(F.max(length).alias("plot_words"))
    facts = films.groupBy("movie_id").agg(F.min(F.struct("release_date", "revenue", "runtime")).alias("film")).select("movie_id", "film.*")
    profile = movies.select("movie_id", "title")
    for part in (item_rating_stats(ratings), most_common_tag(tags), review_stats(reviews), plots, facts):
        profile = profile.join(part, "movie_id", "left")
    return profile.select("movie_id", "title", F.coalesce("num_ratings", F.lit(0)).alias("num_ratings"), "avg_rating", "top_tag",
                          F.coalesce("num_reviews", F.lit(0)).alias("num_reviews"), "positive_share", "plot_words",
                          "release_date", "revenue", "runtime")


def character_mentions(roles: DataFrame, summaries: DataFrame) -> DataFrame:
    """How often each role's character is named in the summary of its film, and where first.

    A name stands at a place if its i-th term is the summary's term i places on, for every i: the terms
    of names and summaries are joined one by one and counted per place, so no summary is copied per role.
    """
    words = summaries.select("movie_id", F.posexplode(text_terms(F.col("summary"))).alias("at", "term"))
    roles = roles.select("role_id", "movie_id", "character_name", text_terms(F.col("character_name")).alias("name")).where("size(name) > 0")
    names = roles.select("movie_id", "name").distinct()
    parts = names.select("movie_id", "name", F.posexplode("name").alias("i", "term"))
    places = (parts.join(words, ["movie_id", "term"]).groupBy("movie_id", "name", (F.col("at") - F.col("i") + 1).alias("place"))
              .agg(F.count(F.lit(1)).alias("n")).where("n = size(name)"))
    found = pinned(places.groupBy("movie_id", "name").agg(F.count(F.lit(1)).alias("mentions"), F.min("place").alias("first_term")))
    return (roles.join(summaries.select("movie_id"), "movie_id", "left_semi").join(found, ["movie_id", "name"], "left")
            .select("role_id", "movie_id", "character_name", F.coalesce("mentions", F.lit(0)).alias("mentions"), "first_term"))


def shared_character_names(roles: DataFrame, least_movies: int = 2) -> DataFrame:
    """Roles whose character name occurs in at least ``least_movies`` different movies, with their number."""
    named = roles.where("character_name is not null").select("role_id", "character_name", "movie_id")
    movies = (named.select("character_name", "movie_id").distinct().groupBy("character_name")
              .agg(F.count(F.lit(1)).alias("movies")).where(F.col("movies") >= least_movies))
    return named.join(pinned(movies), "character_name").select("role_id", "character_name", "movie_id", "movies")
