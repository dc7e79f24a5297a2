"""Declared schemas of the project's tables and a reader that applies them.

Reading with a declared schema skips inference, fixes the column types jobs rely
on, and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "tags": "user_id bigint, movie_id bigint, tag string, tagged_at timestamp",
    "plot_summaries": "movie_id bigint, summary string",
    "movie_reviews": "review_id bigint, movie_id bigint, user_id bigint, text string, label int",
    "news_feed": "msg_offset bigint, fetch_id bigint, fetched_at timestamp, value binary",
    "listings": (
        "_id string, name string, property_type string, bed_type string, description string, "
        "price decimal(10,2), amenities array<string>, "
        "address struct<street:string, country:string, country_code:string, market:string, "
        "location:struct<type:string, coordinates:array<double>>>, "
        "reviews array<struct<_id:string, date:timestamp, reviewer_id:string, "
        "reviewer_name:string, comments:string>>, "
        "review_scores struct<review_scores_rating:int>"
    ),
    "restaurants": (
        "restaurant_id string, name string, cuisine string, borough string, "
        "address struct<building:string, street:string, zipcode:string, coord:array<double>>, "
        "grades array<struct<date:timestamp, grade:string, score:int>>"
    ),
    "cell_puts": (
        "put_seq bigint, row_key string, family string, qualifier string, ts timestamp, value string"
    ),
    "keyed_writes": (
        "write_id bigint, race_year int, race_name string, rank int, cyclist_id string, "
        "cyclist_name string, points int, written_at timestamp, ttl_seconds bigint"
    ),
    "flights": (
        "flight_id bigint, fl_date date, carrier string, origin_airport_id bigint, origin string, "
        "origin_state string, dest_airport_id bigint, dest string, dest_state string, "
        "dep_delay double, distance double"
    ),
    "cars": (
        "car_id bigint, mpg double, displacement double, hp double, torque double, cratio double, "
        "raratio double, carb_barrels double, no_of_speed double, length double, width double, "
        "weight double, automatic int"
    ),
    "film_metadata": (
        "movie_id bigint, film_key string, name string, release_date string, revenue bigint, runtime double, "
        "languages string, countries string, genres string"
    ),
    "character_metadata": (
        "role_id bigint, movie_id bigint, character_name string, actor_birth_date string, actor_gender string, "
        "actor_height double, actor_name string, actor_age int, actor_id string"
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream; new files in its folder become new micro-batches.

    A single-file table is addressed through a one-file glob, which the file source
    accepts without treating the file itself as a base folder.
    """
    path = table_path(base, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
