"""Queries over nested documents: dotted paths, any-element array predicates,
projections that keep nesting, grouped counts and map-reduce style sums.

A path through an array means "any element", expressed with ``exists`` so a
document is returned once however many elements match; nothing is exploded.
A missing field and a null field are the same here (typed schemas).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def contains_ignore_case(value: Column, needle: str) -> Column:
    """Substring test ignoring case (Unicode lower-casing on both sides)."""
    return F.lower(value).contains(needle.lower())


def matches_ignore_case(value: Column, pattern: str) -> Column:
    """Whether a regular expression matches anywhere in ``value``, ignoring case by Unicode rules; null doesn't match."""
    return F.coalesce(value.rlike(f"(?iu){pattern}"), F.lit(False))


def matching_elements(array_path: str, pattern: str) -> Column:
    """How many elements of an array match, see ``matches_ignore_case``; 0 for a missing array."""
    found = F.size(F.filter(F.col(array_path), lambda e: matches_ignore_case(e, pattern)))
    return F.when(F.col(array_path).isNotNull(), found).otherwise(0)


def find_equal(docs: DataFrame, equalities: Mapping[str, object], fields: Sequence[str] = ("_id",)) -> DataFrame:
    """Documents whose dotted paths equal the given values (AND); nulls never match."""
    cond = F.lit(True)
    for path, value in equalities.items():
        cond = cond & (F.col(path) == F.lit(value))
    return docs.where(cond).select(*fields)


def find_where(docs: DataFrame, cond: Column, fields: Sequence[str] = ("_id",)) -> DataFrame:
    """Documents satisfying an arbitrary predicate, projected to ``fields``."""
    return docs.where(cond).select(*fields)


def any_element(array_path: str, predicate) -> Column:
    """True when at least one element of the array satisfies ``predicate`` (null/empty: no match)."""
    return F.coalesce(F.exists(F.col(array_path), predicate), F.lit(False))


def distinct_values(docs: DataFrame, path: str, name: str) -> DataFrame:
    """Distinct non-null values at a dotted path."""
    return docs.select(F.col(path).alias(name)).where(F.col(name).isNotNull()).distinct()


def group_count(docs: DataFrame, path: str, name: str) -> DataFrame:
    """Documents per value at ``path``; missing values form one null group."""
    return docs.groupBy(F.col(path).alias(name)).agg(F.count(F.lit(1)).alias("count"))


def group_avg(docs: DataFrame, key_path: str, key_name: str, value_path: str, value_name: str) -> DataFrame:
    """Mean of ``value_path`` per key, skipping missing values (null when a group has none)."""
    return docs.groupBy(F.col(key_path).alias(key_name)).agg(F.avg(F.col(value_path)).alias(value_name))


def map_reduce_sum(docs: DataFrame, cond: Column, key: Column, value: Column) -> DataFrame:
    """Filter, emit (key, value) where the value exists, and sum per key as (_id, value)."""
    emitted = docs.where(cond).select(key.alias("_id"), value.alias("_v")).where(F.col("_v").isNotNull())
    return emitted.groupBy("_id").agg(F.sum("_v").alias("value"))


def map_reduce_count(docs: DataFrame, cond: Column, key: Column) -> DataFrame:
    """Filter and count per key as (_id, value)."""
    return docs.where(cond).groupBy(key.alias("_id")).agg(F.count(F.lit(1)).alias("value"))


def regex_search(listings: DataFrame, pattern: str) -> DataFrame:
    """Listings that match in the description, an amenity or a review comment, and how often in each."""
    found = listings.select("_id", matches_ignore_case(F.col("description"), pattern).alias("in_description"),
                            matching_elements("amenities", pattern).alias("amenities"),
                            matching_elements("reviews.comments", pattern).alias("comments"))
    return found.where("in_description or amenities > 0 or comments > 0")


def grade_streaks(restaurants: DataFrame, grade: str = "A") -> DataFrame:
    """Per restaurant: dated inspections, and its longest and latest unbroken run of ``grade``.

    The inspections are ordered and folded inside their array, so no row leaves its task.
    """
    placed = F.transform("grades", lambda g, i: F.struct(g["date"].alias("date"), i.alias("place"), g["grade"].alias("grade")))
    ordered = F.array_sort(F.filter(placed, lambda g: g["date"].isNotNull()))

    def extend(runs: Column, inspection: Column) -> Column:
        current = F.when(inspection["grade"] == grade, runs["current"] + 1).otherwise(0)
        return F.struct(F.greatest(runs["longest"], current).alias("longest"), current.alias("current"))

    runs = F.aggregate("ordered", F.struct(F.lit(0).alias("longest"), F.lit(0).alias("current")), extend)
    return (restaurants.select("restaurant_id", "name", F.coalesce(ordered, F.array()).alias("ordered"))
            .select("restaurant_id", "name", F.size("ordered").alias("inspections"), runs.alias("runs"))
            .select("restaurant_id", "name", "inspections", F.col("runs.longest").alias("longest_streak"),
                    F.col("runs.current").alias("current_streak")))


def review_and_place_projection(listings: DataFrame) -> DataFrame:
    """Keep only review comments and address location, market and country, with their nesting."""
    return listings.select(
        "_id",
        F.transform("reviews", lambda r: F.struct(r["comments"].alias("comments"))).alias("reviews"),
        F.when(F.col("address").isNotNull(), F.struct(
            F.col("address.location").alias("location"),
            F.col("address.market").alias("market"),
            F.col("address.country").alias("country"))).alias("address"),
    )
