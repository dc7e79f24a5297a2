"""News-feed jobs over ``news_feed`` (raw JSON messages as polled, one row per item per fetch).

Streaming jobs keep progress, state and results per input folder below ``spark.checkpoint.dir``: after a
stop, or when files were added, another run goes on where the last one ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.news import phrase_mentions
from tidewell.functions.recognizer import recognizer_or_phrases
from tidewell.operators import news as N
from tidewell.operators.keyed import KeySpec, with_position
from tidewell.plans.common import tables
from tidewell.session import progress_folder
from tidewell.sources.tables import read_table_stream
from tidewell.streaming import news as S
from tidewell.streaming.runner import run_complete

TOP_ENTITIES = 10

_DECODED_SQL = """
raw AS (SELECT msg_offset, fetch_id, fetched_at, try(decode(value)) AS txt FROM news_feed),
parsed AS (SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS j FROM raw),
decoded AS (
  SELECT msg_offset, fetch_id, fetched_at, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.id' AS BIGINT) END AS id,
         CASE WHEN json_type(j, '$.datetime') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.datetime' AS BIGINT) END
           AS datetime,
         CASE WHEN json_type(j, '$.headline') = 'VARCHAR' THEN j->>'$.headline' END AS headline,
         CASE WHEN json_type(j, '$.summary') = 'VARCHAR' THEN j->>'$.summary' END AS summary,
         CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN j->>'$.source' END AS source,
         json_exists(j, '$.headline') AS has_headline, json_exists(j, '$.summary') AS has_summary,
         json_exists(j, '$.source') AS has_source
  FROM parsed)
"""

_KEPT_SQL = """
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset) AS rn FROM decoded
                 WHERE id IS NOT NULL) WHERE rn = 1
  UNION ALL BY NAME SELECT *, 1 AS rn FROM decoded WHERE id IS NULL),
texts AS (SELECT msg_offset, id, CASE WHEN summary IS NULL THEN headline ELSE headline || '. ' || summary END AS text
          FROM kept),
mentions AS (
  SELECT msg_offset, id, CAST(generate_subscripts(m, 1) AS INTEGER) AS ordinal, unnest(m) AS entity
  FROM (SELECT msg_offset, id, regexp_extract_all(text, '\\p{Lu}\\p{L}+(?: \\p{Lu}\\p{L}+)*') AS m FROM texts
        WHERE text IS NOT NULL))
"""


def _feed(spark: SparkSession, base: str) -> DataFrame:
    (feed,) = tables(spark, base, "news_feed")
    return feed


def news_producer_publish(spark: SparkSession, base: str) -> DataFrame:
    """Shape raw items into five-field messages with defaults and publish each id once;
    unreadable values go to quarantine. Runs as a checkpointed stream over the feed, so the
    seen ids survive restarts; returns the published messages."""
    run = progress_folder(spark, "news_producer_publish", base)
    S.run_publish(read_table_stream(spark, base, "news_feed"), f"{run}/out", f"{run}/checkpoint")
    out = spark.read.parquet(f"{run}/out")
    return out.where(F.col("kind") == "published").select(
        "msg_offset", "id", "datetime", "headline", "summary", "source")


NEWS_PRODUCER_PUBLISH_SQL = "WITH " + _DECODED_SQL + """,
objects AS (SELECT * FROM decoded WHERE is_object),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset) AS rn FROM objects
                          WHERE id IS NOT NULL) WHERE rn = 1
           UNION ALL BY NAME SELECT *, 1 AS rn FROM objects WHERE id IS NULL)
SELECT msg_offset, id, datetime,
       CASE WHEN has_headline THEN headline ELSE 'No headline' END AS headline,
       CASE WHEN has_summary THEN summary ELSE 'No summary' END AS summary,
       CASE WHEN has_source THEN source ELSE 'Unknown' END AS source
FROM firsts
"""


def news_fetch_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch: items received, new items, repeats and the highest id seen so far."""
    return N.fetch_stats(_feed(spark, base))


NEWS_FETCH_STATS_SQL = "WITH " + _DECODED_SQL + """,
items AS (SELECT * FROM decoded WHERE is_object),
firsts AS (SELECT msg_offset FROM (SELECT msg_offset, row_number() OVER (PARTITION BY id
                                   ORDER BY fetched_at, fetch_id, msg_offset) AS rn FROM items WHERE id IS NOT NULL)
           WHERE rn = 1),
fetches AS (SELECT fetch_id, min(fetched_at) AS fetched_at FROM news_feed GROUP BY fetch_id),
per AS (SELECT f.fetch_id, f.fetched_at, count(i.msg_offset) AS items,
               count(CASE WHEN i.msg_offset IS NOT NULL AND (i.id IS NULL OR i.msg_offset IN (SELECT msg_offset FROM firsts))
                          THEN 1 END) AS new_items,
               max(i.id) AS max_id
        FROM fetches f LEFT JOIN items i USING (fetch_id) GROUP BY f.fetch_id, f.fetched_at)
SELECT fetch_id, fetched_at, items, new_items, items - new_items AS duplicates,
       max(max_id) OVER (ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_id
FROM per
"""


def entity_mentions(spark: SparkSession, base: str) -> DataFrame:
    """One row per capitalised name phrase in each kept message, in text order."""
    return N.mentions(N.kept_texts(_feed(spark, base)))


ENTITY_MENTIONS_SQL = "WITH " + _DECODED_SQL + "," + _KEPT_SQL + " SELECT msg_offset, id, ordinal, entity FROM mentions"


def _stream_counts(spark: SparkSession, base: str, name: str, extractor) -> tuple[DataFrame, str]:
    run = progress_folder(spark, name, base)
    feed = read_table_stream(spark, base, "news_feed")
    S.run_entity_counts(feed, f"{run}/history", f"{run}/checkpoint", extractor)
    return spark.read.parquet(f"{run}/history"), run


def news_phrase_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming job: decode, drop repeated ids, extract capitalised phrases and keep running
    counts; every updated count is emitted as a JSON message. Returns the final counts."""
    history, _ = _stream_counts(spark, base, "news_phrase_counts_stream", phrase_mentions)
    return S.latest_counts(history)


NEWS_PHRASE_COUNTS_STREAM_SQL = ("WITH " + _DECODED_SQL + "," + _KEPT_SQL +
                                 " SELECT entity, count(*) AS count FROM mentions GROUP BY entity")


def news_entity_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming job: running counts of named entities from a pretrained recogniser when one
    is installed, else of capitalised name phrases. Returns the final counts."""
    history, _ = _stream_counts(spark, base, "news_entity_counts_stream", recognizer_or_phrases())
    return S.latest_counts(history)


def entity_count_history(spark: SparkSession, base: str) -> DataFrame:
    """Every emitted running count as a time-series entry (entity, count, timestamp, batch_id);
    a replayed micro-batch replaces its own entries."""
    history, _ = _stream_counts(spark, base, "entity_count_history", phrase_mentions)
    return history.select("entity", "count", "timestamp", "batch_id")


def top_entities_with_other(spark: SparkSession, base: str) -> DataFrame:
    """The ten most mentioned name phrases by final count, plus an 'Other' row for the rest."""
    counts = N.entity_counts(N.mentions(N.kept_texts(_feed(spark, base))))
    return N.top_with_other(counts, TOP_ENTITIES)


TOP_ENTITIES_WITH_OTHER_SQL = "WITH " + _DECODED_SQL + "," + _KEPT_SQL + """,
c AS (SELECT entity, count(*) AS count FROM mentions GROUP BY entity),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, entity) AS position FROM c)
SELECT CAST(position AS INTEGER) AS position, entity, count FROM r WHERE position <= 10
UNION ALL
SELECT 11, 'Other', CAST(sum(count) AS BIGINT) FROM r WHERE position > 10 HAVING count(*) > 0
"""


def approx_distinct_entities(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct name phrases and the exact number of mentions."""
    return N.approx_distinct_entities(N.mentions(N.kept_texts(_feed(spark, base))))


DAYS = KeySpec(partition=("day",), clustering=("mentions", "entity"), descending=("mentions",))


def entity_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Streaming job: mentions of every name phrase per day of the news item, and its place within the
    day. Late items count in their own day."""
    run = progress_folder(spark, "entity_daily_trend", base)
    counts = S.running_daily_counts(read_table_stream(spark, base, "news_feed"))
    run_complete(counts, f"{run}/counts", f"{run}/checkpoint", mode="update")
    latest = S.latest_counts(spark.read.parquet(f"{run}/counts"), ["day", "entity"], "mentions")
    return with_position(latest, DAYS).select("day", "entity", "mentions", "position")


ENTITY_DAILY_TREND_SQL = "WITH " + _DECODED_SQL + "," + _KEPT_SQL + """,
c AS (SELECT CAST(DATE '1970-01-01' + CAST(floor(datetime / 86400) AS INTEGER) AS DATE) AS day, entity, count(*) AS mentions
      FROM mentions JOIN kept USING (msg_offset) WHERE datetime BETWEEN -62135596800 AND 253402300799 GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, entity) AS INTEGER) AS position FROM c
"""


def entity_network(spark: SparkSession, base: str) -> DataFrame:
    """Name phrases that occur together in the news: every pair in the same message, with the strength of the tie."""
    return N.entity_ties(N.mentions(N.kept_texts(_feed(spark, base))))


ENTITY_NETWORK_SQL = "WITH " + _DECODED_SQL + "," + _KEPT_SQL + """,
p AS (SELECT DISTINCT msg_offset, entity FROM mentions),
n AS (SELECT entity, count(*) AS n FROM p GROUP BY entity),
t AS (SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS messages
      FROM p a JOIN p b ON a.msg_offset = b.msg_offset AND a.entity < b.entity GROUP BY ALL)
SELECT entity_a, entity_b, messages, messages / (x.n + y.n - messages) AS strength
FROM t JOIN n x ON x.entity = entity_a JOIN n y ON y.entity = entity_b
"""
