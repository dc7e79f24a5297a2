"""Physical-plan properties the jobs rely on at scale: group limits before shuffles,
filters and nested-field pruning at the scan, and no Python in the batch jobs' plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewell.operators.features import tf_idf
from tidewell.operators.graph import Graph, edge_weights
from tidewell.operators.keyed import KeySpec, with_position
from tidewell.plans import cells, documents, graph, keyed, news, ratings, words
from comparison import data_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job", [cells.cells_read_versions, cells.cells_retain_versions,
                                 keyed.keyed_per_partition_limit])
def test_group_limit_before_shuffle(spark, base, job):
    assert "WindowGroupLimit" in _plan(job(spark, base))


def test_prefix_filter_reaches_scan(spark, base):
    assert "StringStartsWith(tag,math)" in _plan(ratings.titles_with_tag_prefix(spark, base))


def test_range_filter_reaches_scan(spark, base):
    assert "GreaterThanOrEqual(row_key,t)" in _plan(cells.cells_scan_range(spark, base))


def test_only_review_comments_are_read(spark, base):
    plan = _plan(documents.doc_find_any_regex(spark, base))
    assert "ReadSchema: struct<_id:string,reviews:array<struct<comments:string>>>" in plan


def test_counting_reads_two_columns(spark, base):
    plan = _plan(ratings.item_avg_rating(spark, base))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


@pytest.mark.parametrize("job", [
    ratings.genre_rating_stats, ratings.popular_tags, words.long_word_counts_cased, words.avg_length_by_initial,
    documents.doc_project_paths, cells.cells_get_row_wide, keyed.ttl_remaining, graph.graph_edge_weights,
    graph.graph_triangle_count, news.entity_mentions, news.news_fetch_stats, news.top_entities_with_other,
], ids=lambda f: f.__name__)
def test_batch_jobs_stay_in_the_jvm(spark, base, job):
    plan = _plan(job(spark, base))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.fixture()
def small_partitions(spark):
    """Let a few hundred kilobytes count as a skewed partition, and broadcast nothing."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_hot_keys_are_split(spark, small_partitions):
    """One hub airport, term or race holds a third of all rows."""
    hub = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    rows = spark.range(0, 200_000, 1, 16)
    edges = rows.select(hub.alias("src"), F.xxhash64("id").alias("dst"))
    results = {
        "edge_weights": edge_weights(Graph(edges.select(F.col("src").alias("id")), edges)),
        "tf_idf": tf_idf(rows.select("id", F.array(hub.cast("string"), F.xxhash64("id").cast("string")).alias("tokens")), "id"),
        "with_position": with_position(rows.select(hub.alias("race"), F.xxhash64("id").alias("id")), KeySpec(("race",), ("id",))),
    }
    for df in results.values():
        df._jdf.queryExecution().toRdd().count()  # runs this very plan, so that it shows what was decided on the way
    plans = {name: df._jdf.queryExecution().executedPlan().toString() for name, df in results.items()}
    assert [name for name, plan in plans.items() if "skew=true" not in plan] == []


@pytest.mark.parametrize("job,table", [(ratings.top_titles, "rating"), (news.news_fetch_stats, "value")])
def test_large_table_is_not_read_again_for_the_result(spark, base, job, table):
    """What is left to do once the job has stored its intermediate rows reads none of the large table."""
    plan = _plan(job(spark, base))
    assert f"{table}:" not in plan
