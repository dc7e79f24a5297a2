"""News jobs against SQL, streaming against batch (across a restart), and decoding edge cases."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewell.functions.news import phrase_mentions
from tidewell.functions.recognizer import text_array_udf
from tidewell.operators import news as N
from tidewell.plans import news as P
from tidewell.sources.tables import SCHEMAS, read_table_stream
from tidewell.streaming import news as S
from comparison import assert_same, data_dir, duck

CASES = [
    (P.news_producer_publish, P.NEWS_PRODUCER_PUBLISH_SQL),
    (P.news_fetch_stats, P.NEWS_FETCH_STATS_SQL),
    (P.entity_mentions, P.ENTITY_MENTIONS_SQL),
    (P.news_phrase_counts_stream, P.NEWS_PHRASE_COUNTS_STREAM_SQL),
    (P.top_entities_with_other, P.TOP_ENTITIES_WITH_OTHER_SQL),
    (P.entity_daily_trend, P.ENTITY_DAILY_TREND_SQL),
    (P.entity_network, P.ENTITY_NETWORK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


def _feed(spark, items):
    rows = [(i, i // 2, f"2024-01-01 00:00:{i // 2:02d}", v.encode() if isinstance(v, str) else v)
            for i, v in enumerate(items)]
    return spark.createDataFrame(rows, "msg_offset long, fetch_id long, fetched_at string, value binary").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))


def test_decoding_distinguishes_absent_null_and_bad(spark):
    # Invented messages for the test, one per decoding case.
    items = [json.dumps({"id": 1, "headline": "Acme Corp wins", "summary": None}),
             json.dumps({"id": "2", "headline": "Str id"}),
             '{"id": 3, "headline": "cut sh',
             json.dumps([1, 2]),
             json.dumps({"id": 1, "headline": "Acme Corp wins", "summary": None, "source": ""})]
    got = {r.msg_offset: r for r in N.published_messages(_feed(spark, items)).collect()}
    assert set(got) == {0, 1}
    assert got[0].summary is None and got[0].source == "Unknown"
    assert got[1].id is None and got[1].summary == "No summary"
    quarantined = {r.msg_offset for r in N.quarantined_messages(_feed(spark, items)).collect()}
    assert quarantined == {2, 3}


def test_phrase_rule(spark):
    df = spark.createDataFrame([("Zuoxwil Labs. Ølsen Åsa met bob, Ø and SSasel Co",), (None,)], "text string")
    got = [r.m for r in df.select(phrase_mentions(F.col("text")).alias("m")).collect()]
    assert got == [["Zuoxwil Labs", "Ølsen Åsa", "SSasel Co"], []]


def test_fetch_stats_running_max(spark):
    # Invented fetches: fetch 0 has ids 5 and 7, fetch 1 repeats 7 and adds a null id.
    items = [json.dumps({"id": 5}), json.dumps({"id": 7}), json.dumps({"id": 7}), json.dumps({"headline": "x"}),
             "not json", json.dumps({"id": 2})]
    got = {r.fetch_id: (r.items, r.new_items, r.duplicates, r.last_id)
           for r in N.fetch_stats(_feed(spark, items)).collect()}
    assert got == {0: (2, 2, 0, 7), 1: (2, 1, 1, 7), 2: (1, 1, 0, 7)}


def test_stream_resumes_without_double_counting(spark, sf001):
    src = tempfile.mkdtemp(prefix="news-src-")
    out = tempfile.mkdtemp(prefix="news-out-")
    feed = spark.read.parquet(os.path.join(sf001, "news_feed.parquet"))
    first = feed.where("msg_offset < 450")
    second = feed.where("msg_offset >= 450")
    first.write.mode("append").parquet(src)
    S.run_entity_counts(spark.readStream.schema(SCHEMAS["news_feed"]).parquet(src), f"{out}/h", f"{out}/cp")
    second.write.mode("append").parquet(src)
    S.run_entity_counts(spark.readStream.schema(SCHEMAS["news_feed"]).parquet(src), f"{out}/h", f"{out}/cp")
    history = spark.read.parquet(f"{out}/h")
    assert history.select("batch_id").distinct().count() == 2
    got = S.latest_counts(history)
    expected = N.entity_counts(N.mentions(N.kept_texts(feed)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    sample = json.loads(history.select("value").first().value)
    assert set(sample) == {"entity", "count", "timestamp"}


def test_approx_distinct_entities_close(spark, sf001):
    row = P.approx_distinct_entities(spark, sf001).first()
    exact = duck(sf001, "WITH " + P._DECODED_SQL + "," + P._KEPT_SQL +
                 " SELECT count(DISTINCT entity) AS d, count(*) AS n FROM mentions")
    assert row.mentions == exact.n[0]
    assert abs(row.entities - exact.d[0]) <= 0.05 * exact.d[0]


def test_top_entities_rows_sum_to_mentions(spark, sf001):
    top = P.top_entities_with_other(spark, sf001)
    total = P.entity_mentions(spark, sf001).count()
    assert top.agg(F.sum("count")).first()[0] == total


def test_pluggable_extractor(spark):
    df = spark.createDataFrame([("alpha beta",), (None,)], "text string")
    upper = text_array_udf(lambda: (lambda t: [w.upper() for w in t.split()]))
    assert [r.e for r in df.select(upper(F.col("text")).alias("e")).collect()] == [["ALPHA", "BETA"], []]


def test_entity_history_and_recogniser_stream(spark, sf001):
    hist = P.entity_count_history(spark, sf001)
    assert set(hist.columns) == {"entity", "count", "timestamp", "batch_id"}
    counts = P.news_entity_counts_stream(spark, sf001)
    assert counts.where(F.col("count") <= 0).count() == 0 and counts.count() > 0


def test_history_batch_replay_leaves_one_copy(spark):
    out = tempfile.mkdtemp(prefix="history-")
    counts = spark.createDataFrame([("Acme Corp", 3), ("Zed", 1)], "entity string, count long")
    write = S._per_batch(f"{out}/h")
    write(counts, 4)
    write(counts, 4)  # the same micro-batch replayed after a failure
    write(counts.where("entity = 'Zed'").withColumn("count", F.lit(2).cast("long")), 5)
    history = spark.read.parquet(f"{out}/h")
    assert history.count() == 3
    assert {(r.entity, r["count"]) for r in S.latest_counts(history).collect()} == {("Acme Corp", 3), ("Zed", 2)}


def test_published_json_keeps_nulls(spark):
    # Invented message for the test.
    feed = _feed(spark, [json.dumps({"id": 9, "headline": None, "datetime": 5})])
    row = N.message_json(N.published_messages(feed)).first()
    assert row.key == "9"
    assert json.loads(row.value) == {"id": 9, "datetime": 5, "headline": None, "summary": "No summary",
                                     "source": "Unknown"}


def test_bounded_state_matches_exact_on_in_order_feed(spark, sf001):
    out = tempfile.mkdtemp(prefix="bounded-")
    feed = read_table_stream(spark, sf001, "news_feed")
    S.run_entity_counts(feed, f"{out}/h", f"{out}/cp", copies_delay="30 days")
    got = S.latest_counts(spark.read.parquet(f"{out}/h"))
    expected = N.entity_counts(N.mentions(N.kept_texts(spark.read.parquet(os.path.join(sf001, "news_feed.parquet")))))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_with_python_extractor_matches_batch(spark, sf001):
    """A user extractor (here: words of six or more letters) runs per Arrow batch in the stream."""
    def make():
        return lambda text: [w for w in text.split(" ") if len(w) >= 6 and w.isalpha()]

    extractor = text_array_udf(make)
    out = tempfile.mkdtemp(prefix="extractor-")
    S.run_entity_counts(read_table_stream(spark, sf001, "news_feed"), f"{out}/h", f"{out}/cp", extractor)
    got = S.latest_counts(spark.read.parquet(f"{out}/h"))
    feed = spark.read.parquet(os.path.join(sf001, "news_feed.parquet"))
    expected = N.entity_counts(N.mentions(N.kept_texts(feed), extractor))
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_fields_of_the_wrong_type_are_null(spark):
    # Invented messages for the test.
    items = [{"id": 1, "headline": 123, "summary": "Acme Corp"}, {"id": 2, "headline": "Acme", "summary": {"a": "Corp"}, "source": [1]},
             {"id": "3", "headline": "null", "datetime": 1.5}, {"id": 4, "headline": True, "datetime": "7"}]
    rows = N.kept_texts(_feed(spark, [json.dumps(i) for i in items])).collect()
    assert {r.msg_offset: (r.id, r.text) for r in rows} == {0: (1, None), 1: (2, "Acme"), 2: (None, "null"), 3: (4, None)}


LATER = [{"id": 5, "datetime": 172_800, "headline": "Acme Corp"}, {"headline": "Zed", "datetime": 9_007_199_254_740_993},
         {"headline": "Zed"}, {"id": 1, "datetime": 5, "headline": "Old Copy"}, {"id": 6, "datetime": -1, "headline": "Zed met Acme Corp"}]


@pytest.mark.parametrize("job,sql", [
    (P.news_producer_publish, P.NEWS_PRODUCER_PUBLISH_SQL),
    (P.news_phrase_counts_stream, P.NEWS_PHRASE_COUNTS_STREAM_SQL),
    (P.entity_daily_trend, P.ENTITY_DAILY_TREND_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_another_run_goes_on_with_new_files(spark, job, sql):
    """Large numbers next to missing ones, and items that arrive after later ones; invented for the test."""
    base = tempfile.mkdtemp(prefix="feed-")
    first = [{"id": 1, "datetime": 100_000, "headline": "Acme Corp"}, {"id": 2, "datetime": 200_000, "headline": "Zed"}]
    feed = _feed(spark, [json.dumps(i) for i in first + LATER]).coalesce(1)
    feed.where("msg_offset < 2").write.parquet(f"{base}/news_feed.parquet")
    assert job(spark, base).count() == 2
    feed.where("msg_offset >= 2").write.mode("append").parquet(f"{base}/news_feed.parquet")
    for _ in range(2):
        assert_same(job(spark, base), base, sql.replace("news_feed", f"read_parquet('{base}/news_feed.parquet/*.parquet')"))
