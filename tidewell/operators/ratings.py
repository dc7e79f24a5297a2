"""Ratings and tag analytics over (user, movie, rating) events, movie titles and free-text tags.

Every per-movie statistic is aggregated before any join: Spark combines partial
sums map-side, so a movie holding a large share of all ratings costs no more
than any other, and later joins see one row per movie. Joins to titles happen
last and only for the rows that survive ordering or filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.ordering import global_position, top_k
from tidewell.session import pinned


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """A rating is a row with a rating value; delivered repeats each count."""
    return ratings.where(F.col("rating").isNotNull())


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: arithmetic mean rating and number of ratings."""
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings"))


def attach_titles(rows: DataFrame, movies: DataFrame, small: bool = False) -> DataFrame:
    """Left-join ``title`` by movie_id (null when the id is unknown).

    With ``small`` the rows are a bounded top-k set: movies are first reduced to
    those ids through a broadcast semi-join, so the big table is only scanned.
    """
    titles = movies.select("movie_id", "title")
    if small:
        rows = pinned(rows)  # read twice below
        titles = titles.join(F.broadcast(rows.select("movie_id")), "movie_id", "left_semi")
    return rows.join(titles, "movie_id", "left")


def rated_items_by_count(ratings: DataFrame, movies: DataFrame, most_first: bool = True) -> DataFrame:
    """Every rated movie ranked by number of ratings (ties by movie id), with its title."""
    counts = valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    order = [F.col("num_ratings").desc() if most_first else F.col("num_ratings").asc(), F.col("movie_id").asc()]
    # Titles join while the counts are still partitioned by movie_id; numbering comes last.
    titled = attach_titles(counts, movies)
    return global_position(titled, order, "rank").select(
        F.col("rank").cast("int"), "movie_id", "title", "num_ratings")


def rated_items_by_mean(ratings: DataFrame, best_first: bool = True) -> DataFrame:
    """Every rated movie ranked by mean rating (ties by movie id)."""
    stats = item_rating_stats(ratings)
    order = [F.col("avg_rating").desc() if best_first else F.col("avg_rating").asc(), F.col("movie_id").asc()]
    return global_position(stats, order, "rank").select(
        F.col("rank").cast("int"), "movie_id", "avg_rating", "num_ratings")


def top_rated_titles(ratings: DataFrame, movies: DataFrame, k: int = 10,
                     more_than: int | None = None) -> DataFrame:
    """The k movies with the highest mean rating, optionally only those with more than
    ``more_than`` ratings (strict), with titles."""
    stats = item_rating_stats(ratings)
    if more_than is not None:
        stats = stats.where(F.col("num_ratings") > F.lit(more_than))
    best = top_k(stats, [F.col("avg_rating").desc(), F.col("movie_id").asc()], k, "rank")
    return attach_titles(best, movies, small=True).select(
        "rank", "movie_id", "title", "avg_rating", "num_ratings")


def matching_tags(tags: DataFrame, tag: str, match: str = "exact") -> DataFrame:
    """Tag rows equal to ``tag`` (``match='exact'``) or starting with it (``'prefix'``), case-sensitive."""
    if match == "exact":
        cond = F.col("tag") == F.lit(tag)
    elif match == "prefix":
        cond = F.col("tag").startswith(tag)
    else:
        raise ValueError(f"match must be 'exact' or 'prefix', not {match!r}")
    return tags.where(cond)


def titles_with_tag(tags: DataFrame, movies: DataFrame, tag: str, match: str = "exact") -> DataFrame:
    """Movies with matching tag rows, their titles and the number of matching rows."""
    uses = matching_tags(tags, tag, match).groupBy("movie_id").agg(F.count(F.lit(1)).alias("tag_uses"))
    return attach_titles(uses, movies).select("movie_id", "title", "tag_uses")


def tagged_item_ratings(tags: DataFrame, ratings: DataFrame, movies: DataFrame, tag: str,
                        match: str = "exact") -> DataFrame:
    """Mean rating of each rated movie carrying the tag; several tag rows count once."""
    tagged = matching_tags(tags, tag, match).select("movie_id").distinct()
    stats = item_rating_stats(ratings).join(tagged, "movie_id", "left_semi")
    return attach_titles(stats, movies).select("movie_id", "title", "avg_rating", "num_ratings")


def genre_item_ratings(movies: DataFrame, ratings: DataFrame, needle: str) -> DataFrame:
    """Mean rating of each rated movie whose genre text contains ``needle`` (case-sensitive)."""
    chosen = movies.where(F.col("genres").contains(needle)).select("movie_id", "title", "genres")
    return chosen.join(item_rating_stats(ratings), "movie_id").select(
        "movie_id", "title", "genres", "avg_rating", "num_ratings")


def popular_tags(tags: DataFrame) -> DataFrame:
    """Tags exactly as stored, by number of uses (ties by tag in binary order)."""
    uses = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    return global_position(uses, [F.col("uses").desc(), F.col("tag").asc()], "rank").select(
        "tag", "uses", F.col("rank").cast("int"))


NO_GENRE = "(no genres listed)"


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for every genre of a movie's '|'-separated list; a listed genre counts once."""
    genres = F.array_distinct(F.split(F.col("genres"), r"\|"))
    return (movies.select("movie_id", F.explode(genres).alias("genre"))
            .where(F.col("genre") != F.lit(NO_GENRE)))


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies in it, ratings of those movies and their mean (null without ratings)."""
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    joined = movie_genres(movies).join(per_movie, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
    )


def latest_user_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, movie): latest rated_at wins, then the greater rating;
    ``versions`` counts the pair's rows, repeats included."""
    winner = F.max(F.struct("rated_at", "rating"))
    return (valid_ratings(ratings).groupBy("user_id", "movie_id")
            .agg(winner.alias("_w"), F.count(F.lit(1)).alias("versions"))
            .select("user_id", "movie_id", F.col("_w.rating").alias("rating"),
                    F.col("_w.rated_at").alias("rated_at"), "versions"))


def merge_user_ratings(current: DataFrame | None, ratings: DataFrame) -> DataFrame:
    """``current``, a result of ``latest_user_ratings``, brought up to date with more rows, in whatever order they come."""
    new = latest_user_ratings(ratings)
    if current is None:
        return new
    return (current.select(*new.columns).union(new).groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("rated_at", "rating")).alias("_w"), F.sum("versions").alias("versions"))
            .select("user_id", "movie_id", "_w.rating", "_w.rated_at", "versions"))


def distinct_rating_rows(ratings: DataFrame) -> DataFrame:
    """Each distinct rating row (nulls equal to nulls) with the number of its copies."""
    return ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("copies"))


def user_rated_movies(ratings: DataFrame) -> DataFrame:
    """Per user: ascending movie ids of all their ratings, repeats kept, and the count."""
    return valid_ratings(ratings).groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movies"),
        F.count(F.lit(1)).alias("num_ratings"))


def approx_distinct_raters(ratings: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie (mergeable, combined map-side), from a
    sketch of 2^``log2_buckets`` buckets; few raters are counted almost exactly."""
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).alias("raters"))


def approx_rating_median(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie, a stored rating whose rank is within count/accuracy of the middle rank."""
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))


def movie_mean_rmse(ratings: DataFrame) -> DataFrame:
    """RMSE of predicting each rating by its movie's mean.

    Uses sum of squares per movie, Σ(r − mean)² = Σr² − (Σr)²/n, so no rating is
    joined back to its movie and no movie's rows meet in one task.
    """
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("ss"))
    return per_movie.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sqrt(F.greatest(F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n")), F.lit(0.0)) / F.sum("n")).alias("rmse"),
    )


def user_retention(activities: DataFrame) -> DataFrame:
    """Per month of first activity and number of months since: users active again, and their share.

    ``activities``: user_id and ``at``, one row per activity. Users shrink to one row per active month first."""
    months = activities.select("user_id", F.trunc("at", "month").alias("month")).distinct()
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))  # a user has few months
    since = (F.months_between("month", "cohort")).cast("int")
    users = first.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("users"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return users.select("cohort", "months_since", "users", (F.col("users") / whole).alias("share"))


def user_sessions(ratings: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each user (a stream or a table): first and last rating and the number of movies. A rating
    ``gap`` or more after the one before starts a new session; a late one may join two sessions."""
    sessions = ratings.groupBy("user_id", F.session_window("rated_at", gap).alias("session")).agg(F.collect_set("movie_id").alias("movies"))
    return sessions.select("user_id", F.col("session.start").alias("session_start"),
                           (F.col("session.end") - F.expr(f"INTERVAL {gap}")).alias("session_end"), F.size("movies").cast("bigint").alias("movies"))
