"""Streaming news jobs: publish each item once, and keep running name-phrase counts.

De-duplication across micro-batches and restarts uses Spark's state store: for
every id the first micro-batch that carries it emits its lowest-offset message
and records the id; later copies are dropped. Messages without an id bypass the
state. Running counts are a stateful ``groupBy(entity).count()`` in update mode,
and every updated count is emitted as a JSON message ``{entity, count, timestamp}``.
Outputs are written per micro-batch under ``batch_id=<n>`` and replaced on replay,
so a batch re-run after a failure leaves exactly one copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewell.functions.news import (TEXT_FIELDS, decode_messages, field_or_default, is_object, message_day, message_text,
                                     phrase_mentions)
from tidewell.operators.news import DEFAULTS, message_value


def first_copy_per_id(feed: DataFrame) -> DataFrame:
    """Decoded messages of a streaming feed, of every ``id`` only the one with the lowest ``msg_offset``
    in the first micro-batch that carries it. Messages without an id all pass, each as its own group.

    Only offset, id and raw text go through Python, which would round large numbers next to missing ones.
    """

    # Defined here so it travels to Python workers with its code, whatever their path.
    def first_copy(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None or pd.isna(key[0]):
            yield from batches
            return
        if state.exists:
            return
        best = None
        for rows in batches:
            if len(rows):
                pick = rows.iloc[[int(rows["msg_offset"].to_numpy().argmin())]]
                if best is None or pick["msg_offset"].iat[0] < best["msg_offset"].iat[0]:
                    best = pick
        if best is not None:
            state.update((True,))
            yield best

    own = F.when(F.col("id").isNull(), F.col("msg_offset")).alias("own")
    messages = decode_messages(feed).select("msg_offset", "id", own, "json")
    kept = messages.groupBy("id", "own").applyInPandasWithState(
        first_copy, messages.schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    return decode_messages(kept.select("msg_offset", "json"), "json")


def copies_within(messages: DataFrame, delay: str, time_col: str = "fetched_at") -> DataFrame:
    """Bounded-state de-duplication: an id's copies are dropped while they arrive within
    ``delay`` of its first copy (by ``time_col``), after which its state is released.

    State no longer grows with the whole history, at two costs: which copy of an id is kept
    within one micro-batch is not fixed, and a copy arriving later than ``delay`` counts
    again. Messages without an id all pass.
    """
    timed = messages.withWatermark(time_col, delay)
    with_id = timed.where(F.col("id").isNotNull()).dropDuplicatesWithinWatermark(["id"])
    return with_id.unionByName(timed.where(F.col("id").isNull()))


def kept_messages(feed: DataFrame, copies_delay: str | None = None) -> DataFrame:
    """De-duplicated, decoded messages of a streaming feed.

    By default de-duplication is exact (every id remembered); with ``copies_delay`` it uses
    bounded state (see ``copies_within``)."""
    return first_copy_per_id(feed) if copies_delay is None else copies_within(decode_messages(feed), copies_delay)


def running_entity_counts(feed: DataFrame, extractor: Callable[[Column], Column] = phrase_mentions,
                          copies_delay: str | None = None) -> DataFrame:
    """Running mentions per entity over de-duplicated messages (see ``kept_messages``)."""
    text = message_text(F.col("headline"), F.col("summary"))
    return (kept_messages(feed, copies_delay).select(F.explode(extractor(text)).alias("entity"))
            .groupBy("entity").agg(F.count(F.lit(1)).alias("count")))


def running_daily_counts(feed: DataFrame, extractor: Callable[[Column], Column] = phrase_mentions) -> DataFrame:
    """Running mentions per entity and day of the news item. Days stay open: an item counts in its own
    day however late it arrives."""
    text = message_text(F.col("headline"), F.col("summary"))
    return (kept_messages(feed).select(message_day().alias("day"), F.explode(extractor(text)).alias("entity"))
            .where("day is not null").groupBy("day", "entity").agg(F.count(F.lit(1)).alias("mentions")))


def count_messages(counts: DataFrame) -> DataFrame:
    """Stamp counts with the processing time and encode them as JSON messages."""
    stamped = counts.select("entity", "count", F.current_timestamp().alias("timestamp"))
    return stamped.withColumn("value", F.to_json(F.struct("entity", "count", "timestamp")))


def _per_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        count_messages(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_entity_counts(feed: DataFrame, history_path: str, checkpoint: str,
                      extractor: Callable[[Column], Column] = phrase_mentions, once: bool = True,
                      copies_delay: str | None = None) -> StreamingQuery:
    """Start the running entity count; each micro-batch's updated counts are appended to
    ``history_path`` as time-series entries (entity, count, timestamp, value)."""
    query = (running_entity_counts(feed, extractor, copies_delay).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(_per_batch(history_path)))
    if once:
        query = query.trigger(availableNow=True)
    started = query.start()
    if once:
        started.awaitTermination()
    return started


def latest_counts(history: DataFrame, keys: Sequence[str] = ("entity",), count: str = "count") -> DataFrame:
    """Final running count per entity: the entry of the latest micro-batch."""
    return history.groupBy(*keys).agg(F.max(F.struct("batch_id", count)).alias("_l")).select(*keys, F.col(f"_l.{count}").alias(count))


def publish_stream(feed: DataFrame) -> DataFrame:
    """Published five-field messages (kind 'published') and quarantined values (kind
    'quarantine') of a streaming feed, each id published once across restarts."""
    shaped = first_copy_per_id(feed).where(is_object()).select(
        "msg_offset", "id", "datetime", *[field_or_default(f, DEFAULTS[f]).alias(f) for f in TEXT_FIELDS])
    published = shaped.withColumn("kind", F.lit("published")).withColumn("value", message_value())
    quarantine = decode_messages(feed).where(~is_object()).select(
        "msg_offset", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("datetime"),
        F.lit(None).cast("string").alias("headline"), F.lit(None).cast("string").alias("summary"),
        F.lit(None).cast("string").alias("source"), F.lit("quarantine").alias("kind"), F.col("json").alias("value"))
    return published.unionByName(quarantine)


def run_publish(feed: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write published messages to ``out/published`` and unreadable ones to ``out/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/batch_id={batch_id}")

    query = (publish_stream(feed).writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint).foreachBatch(write))
    if once:
        query = query.trigger(availableNow=True)
    started = query.start()
    if once:
        started.awaitTermination()
    return started
