"""Nested-document jobs against SQL, plus small documents built in the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewell.operators import documents as D
from tidewell.operators.places import nearest_in_group
from tidewell.plans import documents as P
from comparison import assert_same, data_dir

CASES = [
    (P.doc_count, P.DOC_COUNT_SQL),
    (P.doc_find_one, P.DOC_FIND_ONE_SQL),
    (P.doc_find_house, P.DOC_FIND_HOUSE_SQL),
    (P.doc_find_equal, P.DOC_FIND_EQUAL_SQL),
    (P.doc_find_nested, P.DOC_FIND_NESTED_SQL),
    (P.doc_find_range, P.DOC_FIND_RANGE_SQL),
    (P.doc_distinct, P.DOC_DISTINCT_SQL),
    (P.doc_find_any_regex, P.DOC_FIND_ANY_REGEX_SQL),
    (P.doc_project_paths, P.DOC_PROJECT_PATHS_SQL),
    (P.doc_group_count, P.DOC_GROUP_COUNT_SQL),
    (P.doc_group_avg, P.DOC_GROUP_AVG_SQL),
    (P.doc_match_group, P.DOC_MATCH_GROUP_SQL),
    (P.doc_map_reduce_sum, P.DOC_MAP_REDUCE_SUM_SQL),
    (P.doc_map_reduce_count, P.DOC_MAP_REDUCE_COUNT_SQL),
    (P.listing_regex_search, P.LISTING_REGEX_SEARCH_SQL),
    (P.restaurant_grade_streaks, P.RESTAURANT_GRADE_STREAKS_SQL),
    (P.nearest_competitor, P.NEAREST_COMPETITOR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


def test_order_documents_map_reduce(spark):
    orders = spark.createDataFrame(
        [("A123", 500, "A"), ("A123", 250, "A"), ("B212", 200, "A"), ("A123", 300, "D")],
        "cust_id string, amount long, status string")
    got = D.map_reduce_sum(orders, F.col("status") == "A", F.col("cust_id"), F.col("amount"))
    assert sorted(map(tuple, got.collect())) == [("A123", 750), ("B212", 200)]


def test_any_element_counts_document_once(spark):
    docs = spark.createDataFrame(
        [("1", ["Bedbugs!", "bedbug again"]), ("2", []), ("3", None), ("4", [None, "fine"])],
        "_id string, notes array<string>")
    got = D.find_where(docs, D.any_element("notes", lambda n: D.contains_ignore_case(n, "bedbug")))
    assert [r._id for r in got.collect()] == ["1"]


def test_match_pushes_filter_to_scan(spark, sf001):
    plan = P.doc_find_equal(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(property_type), IsNotNull(bed_type), EqualTo(property_type,House)" in plan


def test_regex_counts_elements_and_ignores_case(spark):
    docs = spark.createDataFrame(
        [("1", "Kitchenette", ["KITCHEN utensils", None, "kitchen, kitchen"], [("x",), (None,)]), ("2", None, None, None),
         ("3", "ÜBER uns", [], []), ("4", None, ["a"], [("The BedBugs!",), None])],
        "_id string, description string, amenities array<string>, reviews array<struct<comments:string>>")
    assert sorted(map(tuple, D.regex_search(docs, P.LISTING_PATTERN).collect())) == [("1", False, 2, 0), ("4", False, 0, 1)]
    assert [tuple(r) for r in D.regex_search(docs, "über").collect()] == [("3", True, 0, 0)]


def test_streaks_follow_dates_then_places(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    rows = [("a", [(day(3), "A"), (day(1), "A"), (day(2), "B"), (day(3), "A"), None, (None, "B")]), ("b", []), ("c", None),
            ("d", [(day(1), "A"), (day(2), "A"), (day(3), None)]), ("e", [(day(1), "a"), (day(1), "A")])]
    docs = spark.createDataFrame([(i, "n", g) for i, g in rows],
                                 "restaurant_id string, name string, grades array<struct<date:timestamp,grade:string>>")
    got = {r.restaurant_id: tuple(r)[2:] for r in D.grade_streaks(docs).collect()}
    assert got == {"a": (4, 2, 2), "b": (0, 0, 0), "c": (0, 0, 0), "d": (3, 2, 0), "e": (2, 1, 1)}


def test_nearest_places_across_the_date_line_and_poles(spark):
    """Far and near neighbours, equal places and one place alone in its group; made up for the test."""
    places = {"a": (179.99, 0.0), "b": (-179.99, 0.0), "c": (10.0, 89.9), "d": (-170.0, 89.9), "e": (5.0, 50.0), "f": (5.0, 50.0), "g": (5.0, 50.0)}
    rows = [(i, "x", *p) for i, p in places.items()] + [("h", "alone", 1.0, 1.0), ("i", "far", 0.0, 0.0), ("j", "far", 180.0, 0.0)]
    got = {r.id: (r.nearest, r.distance_m) for r in nearest_in_group(spark.createDataFrame(rows, "id string, group string, lon double, lat double")).collect()}
    assert {i: n for i, (n, _) in got.items()} == {"a": "b", "b": "a", "c": "d", "d": "c", "e": "f", "f": "e", "g": "e", "h": None, "i": "j", "j": "i"}
    metre = math.pi * 6_371_000 / 180
    assert [got[i][1] for i in "acei"] == pytest.approx([0.02 * metre, 0.2 * metre, 0, 180 * metre]) and got["h"][1] is None
