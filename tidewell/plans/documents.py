"""Nested-document jobs over ``listings`` and ``restaurants``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import documents as D
from tidewell.operators.places import nearest_in_group, on_globe
from tidewell.plans.common import stored, tables

BEDBUG = "bedbug"
# Whole words or phrases, in any case.
LISTING_PATTERN = r"(^|[^\p{L}])(bedbugs?|kitchen|new york city)([^\p{L}]|$)"


def _bedbug_reviews() -> object:
    # Addressing the comments array (not whole review structs) lets the scan read only that field.
    return D.any_element("reviews.comments", lambda c: D.contains_ignore_case(c, BEDBUG))


def doc_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of listings."""
    (listings,) = tables(spark, base, "listings")
    return listings.agg(F.count(F.lit(1)).alias("count"))


DOC_COUNT_SQL = "SELECT count(*) AS count FROM listings"


def doc_find_one(spark: SparkSession, base: str) -> DataFrame:
    """The first listing, all fields, taking listings in _id order."""
    (listings,) = tables(spark, base, "listings")
    return listings.orderBy("_id").limit(1)


DOC_FIND_ONE_SQL = "SELECT * FROM listings ORDER BY _id LIMIT 1"


def doc_find_house(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose property type is House."""
    (listings,) = tables(spark, base, "listings")
    return D.find_equal(listings, {"property_type": "House"})


DOC_FIND_HOUSE_SQL = "SELECT _id FROM listings WHERE property_type = 'House'"


def doc_find_equal(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose property type is House and bed type is Real Bed."""
    (listings,) = tables(spark, base, "listings")
    return D.find_equal(listings, {"property_type": "House", "bed_type": "Real Bed"})


DOC_FIND_EQUAL_SQL = "SELECT _id FROM listings WHERE property_type = 'House' AND bed_type = 'Real Bed'"


def doc_find_nested(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose nested address country is United States."""
    (listings,) = tables(spark, base, "listings")
    return D.find_equal(listings, {"address.country": "United States"})


DOC_FIND_NESTED_SQL = "SELECT _id FROM listings WHERE address.country = 'United States'"


def doc_find_range(spark: SparkSession, base: str) -> DataFrame:
    """Listings in the New York market priced below 500."""
    (listings,) = tables(spark, base, "listings")
    cond = (F.col("address.market") == "New York") & (F.col("price") < F.lit(500))
    return D.find_where(listings, cond, ["_id", "price"])


DOC_FIND_RANGE_SQL = "SELECT _id, price FROM listings WHERE address.market = 'New York' AND price < 500"


def doc_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct address country values."""
    (listings,) = tables(spark, base, "listings")
    return D.distinct_values(listings, "address.country", "country")


DOC_DISTINCT_SQL = "SELECT DISTINCT address.country AS country FROM listings WHERE address.country IS NOT NULL"


def doc_find_any_regex(spark: SparkSession, base: str) -> DataFrame:
    """Listings where any review comment mentions 'bedbug', ignoring case; each once."""
    (listings,) = tables(spark, base, "listings")
    return D.find_where(listings, _bedbug_reviews())


DOC_FIND_ANY_REGEX_SQL = """
SELECT _id FROM listings
WHERE len(list_filter(reviews, lambda r: contains(lower(r.comments), 'bedbug'))) > 0
"""


def doc_project_paths(spark: SparkSession, base: str) -> DataFrame:
    """For listings with a 'bedbug' review: only review comments and address location,
    market and country, keeping nesting."""
    (listings,) = tables(spark, base, "listings")
    return D.review_and_place_projection(listings.where(_bedbug_reviews()))


DOC_PROJECT_PATHS_SQL = """
SELECT _id,
       list_transform(reviews, lambda r: {'comments': r.comments}) AS reviews,
       CASE WHEN address IS NULL THEN NULL ELSE
         {'location': address.location, 'market': address.market, 'country': address.country} END AS address
FROM listings
WHERE len(list_filter(reviews, lambda r: contains(lower(r.comments), 'bedbug'))) > 0
"""


def doc_group_count(spark: SparkSession, base: str) -> DataFrame:
    """Listings per address country; missing countries form one null group."""
    (listings,) = tables(spark, base, "listings")
    return D.group_count(listings, "address.country", "country")


DOC_GROUP_COUNT_SQL = "SELECT address.country AS country, count(*) AS count FROM listings GROUP BY 1"


def doc_group_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean review score rating per address country, skipping missing scores."""
    (listings,) = tables(spark, base, "listings")
    return D.group_avg(listings, "address.country", "country", "review_scores.review_scores_rating", "avg_rating")


DOC_GROUP_AVG_SQL = """
SELECT address.country AS country, avg(review_scores.review_scores_rating) AS avg_rating FROM listings GROUP BY 1
"""


def doc_match_group(spark: SparkSession, base: str) -> DataFrame:
    """Per property type, listings whose description mentions 'new york city' and whose
    amenities mention 'kitchen', ignoring case."""
    (listings,) = tables(spark, base, "listings")
    cond = (F.coalesce(D.contains_ignore_case(F.col("description"), "new york city"), F.lit(False))
            & D.any_element("amenities", lambda a: D.contains_ignore_case(a, "kitchen")))
    return D.group_count(listings.where(cond), "property_type", "property_type")


DOC_MATCH_GROUP_SQL = """
SELECT property_type, count(*) AS count FROM listings
WHERE contains(lower(description), 'new york city')
  AND len(list_filter(amenities, lambda a: contains(lower(a), 'kitchen'))) > 0
GROUP BY property_type
"""


def doc_map_reduce_sum(spark: SparkSession, base: str) -> DataFrame:
    """Total price per market of Apartment listings, stored as a result table of (_id, value)."""
    (listings,) = tables(spark, base, "listings")
    result = D.map_reduce_sum(listings, F.col("property_type") == "Apartment",
                              F.col("address.market"), F.col("price"))
    return stored(spark, base, "doc_map_reduce_sum", result)


DOC_MAP_REDUCE_SUM_SQL = """
SELECT address.market AS _id, CAST(sum(price) AS DECIMAL(20,2)) AS value FROM listings
WHERE property_type = 'Apartment' AND price IS NOT NULL GROUP BY 1
"""


def doc_map_reduce_count(spark: SparkSession, base: str) -> DataFrame:
    """Restaurants per cuisine in Manhattan, stored as a result table of (_id, value)."""
    (restaurants,) = tables(spark, base, "restaurants")
    result = D.map_reduce_count(restaurants, F.col("borough") == "Manhattan", F.col("cuisine"))
    return stored(spark, base, "doc_map_reduce_count", result)


DOC_MAP_REDUCE_COUNT_SQL = """
SELECT cuisine AS _id, count(*) AS value FROM restaurants WHERE borough = 'Manhattan' GROUP BY cuisine
"""


def listing_regex_search(spark: SparkSession, base: str, pattern: str = LISTING_PATTERN) -> DataFrame:
    """Listings that a case-insensitive regular expression finds in the description, an amenity or a comment."""
    (listings,) = tables(spark, base, "listings")
    return D.regex_search(listings, pattern)


LISTING_REGEX_SEARCH_SQL = f"""
WITH m AS (SELECT _id, coalesce(regexp_matches(description, '(?i){LISTING_PATTERN}'), false) AS in_description,
                  CAST(coalesce(len(list_filter(amenities, lambda a: regexp_matches(a, '(?i){LISTING_PATTERN}'))), 0) AS INTEGER) AS amenities,
                  CAST(coalesce(len(list_filter(reviews, lambda r: regexp_matches(r.comments, '(?i){LISTING_PATTERN}'))), 0) AS INTEGER) AS comments
           FROM listings)
SELECT * FROM m WHERE in_description OR amenities > 0 OR comments > 0
"""


def restaurant_grade_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Longest and current run of consecutive 'A' inspections of every restaurant."""
    (restaurants,) = tables(spark, base, "restaurants")
    return D.grade_streaks(restaurants)


RESTAURANT_GRADE_STREAKS_SQL = """
WITH g AS (SELECT restaurant_id, unnest(grades) AS g, generate_subscripts(grades, 1) AS i FROM restaurants),
o AS (SELECT restaurant_id, coalesce(g.grade = 'A', false) AS good, row_number() OVER w AS n, count(*) OVER (PARTITION BY restaurant_id) AS total
      FROM g WHERE g.date IS NOT NULL WINDOW w AS (PARTITION BY restaurant_id ORDER BY g.date, i)),
b AS (SELECT *, n - row_number() OVER (PARTITION BY restaurant_id, good ORDER BY n) AS run FROM o),
r AS (SELECT restaurant_id, total, good, count(*) AS length, max(n) = total AS latest FROM b GROUP BY restaurant_id, total, good, run)
SELECT restaurant_id, any_value(name) AS name, CAST(coalesce(max(total), 0) AS INTEGER) AS inspections,
       CAST(coalesce(max(length) FILTER (good), 0) AS INTEGER) AS longest_streak,
       CAST(coalesce(max(length) FILTER (good AND latest), 0) AS INTEGER) AS current_streak
FROM restaurants LEFT JOIN r USING (restaurant_id) GROUP BY restaurant_id
"""


def nearest_competitor(spark: SparkSession, base: str) -> DataFrame:
    """For every restaurant with a place on the map, the nearest other one of the same cuisine."""
    (restaurants,) = tables(spark, base, "restaurants")
    coord = F.col("address.coord")
    places = restaurants.where(on_globe(coord)).select(F.col("restaurant_id").alias("id"), F.trim("cuisine").alias("group"),
                                                       coord[0].alias("lon"), coord[1].alias("lat"))
    return nearest_in_group(places).select(F.col("id").alias("restaurant_id"), F.col("group").alias("cuisine"),
                                           F.col("nearest").alias("competitor_id"), "distance_m")


NEAREST_COMPETITOR_SQL = """
WITH r AS (SELECT restaurant_id, trim(cuisine, ' ') AS cuisine, radians(address.coord[1]) AS lon, radians(address.coord[2]) AS lat FROM restaurants
           WHERE len(address.coord) = 2 AND address.coord[1] BETWEEN -180 AND 180 AND address.coord[2] BETWEEN -90 AND 90),
d AS (SELECT a.restaurant_id, a.cuisine, b.restaurant_id AS competitor_id,
             CASE WHEN b.restaurant_id IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1,
        pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) END AS distance_m
      FROM r a LEFT JOIN r b ON a.cuisine = b.cuisine AND a.restaurant_id <> b.restaurant_id)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY distance_m, competitor_id) = 1
"""
