"""News-feed analytics: publishing each item once, fetch statistics, name-phrase mentions
and counts, and a dashboard table of the most mentioned phrases.

De-duplication keeps, for every non-null id, the message with the lowest offset
(``min`` over a struct, combined map-side); messages without an id are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.news import (MESSAGE_FIELDS, decode_messages, field_or_default, is_object,
                                     message_text, phrase_mentions)
from tidewell.operators.ordering import global_position
from tidewell.operators.similarity import shared_feature_pairs
from tidewell.session import pinned

DEFAULTS = {"headline": "No headline", "summary": "No summary", "source": "Unknown"}


def lowest_offset_per_id(messages: DataFrame, order: str = "msg_offset") -> DataFrame:
    """Keep the lowest-``order`` message of each non-null id and every message without an id.

    One grouped pass: copies of an id share the group (id, null); a message without an
    id is its own group (null, offset). Copies are combined map-side before the shuffle.
    """
    rest = [c for c in messages.columns if c not in ("id", order)]
    own = F.when(F.col("id").isNull(), F.col(order)).alias("_own")
    return (messages.groupBy(F.col("id"), own)
            .agg(F.min(F.struct(order, *rest)).alias("_m"))
            .select(F.col(f"_m.{order}").alias(order), "id", *[F.col(f"_m.{c}").alias(c) for c in rest]))


def published_messages(feed: DataFrame) -> DataFrame:
    """Five-field messages, each id once (lowest offset), absent keys filled with defaults.

    Values that are not JSON objects are left out (see ``quarantined_messages``)."""
    decoded = decode_messages(feed).where(is_object())
    shaped = decoded.select(
        "msg_offset", "id", "datetime",
        *[field_or_default(f, DEFAULTS[f]).alias(f) for f in ("headline", "summary", "source")])
    return lowest_offset_per_id(shaped)


def quarantined_messages(feed: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, with their offsets and raw text."""
    decoded = decode_messages(feed)
    return decoded.where(~is_object()).select("msg_offset", F.col("json").alias("value"))


def message_value() -> Column:
    """A published message as its JSON value: the five fields, nulls kept as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})


def message_json(messages: DataFrame) -> DataFrame:
    """Encode published messages as (msg_offset, key = id, value = JSON) for a message bus."""
    return messages.select("msg_offset", F.col("id").cast("string").alias("key"), message_value().alias("value"))


def kept_texts(feed: DataFrame) -> DataFrame:
    """(msg_offset, id, text) of de-duplicated messages; text is null without a headline."""
    decoded = decode_messages(feed).select("msg_offset", "id", "headline", "summary")
    kept = lowest_offset_per_id(decoded)
    return kept.select("msg_offset", "id", message_text(F.col("headline"), F.col("summary")).alias("text"))


def mentions(texts: DataFrame, extractor=phrase_mentions) -> DataFrame:
    """One row per mention: msg_offset, id, ordinal (1-based, text order), entity."""
    return texts.select("msg_offset", "id", F.posexplode(extractor(F.col("text"))).alias("pos", "entity")).select(
        "msg_offset", "id", (F.col("pos") + 1).cast("int").alias("ordinal"), "entity")


def entity_counts(mention_rows: DataFrame) -> DataFrame:
    """Mentions per exact entity text."""
    return mention_rows.groupBy("entity").agg(F.count(F.lit(1)).alias("count"))


def top_with_other(counts: DataFrame, k: int = 10, other: str = "Other") -> DataFrame:
    """The k most mentioned entities (ties by entity) and, when more exist, one ``other``
    row at position k + 1 summing the rest.

    Every entity is numbered once in the global order; rows past k fold into one group.
    """
    numbered = global_position(counts, [F.col("count").desc(), F.col("entity").asc()], "_pos")
    beyond = F.col("_pos") > k
    folded = numbered.select(F.when(beyond, F.lit(k + 1)).otherwise(F.col("_pos")).alias("position"),
                             F.when(beyond, F.lit(other)).otherwise(F.col("entity")).alias("entity"), "count")
    return folded.groupBy("position", "entity").agg(F.sum("count").cast("bigint").alias("count")).select(
        F.col("position").cast("int").alias("position"), "entity", "count")


def approx_distinct_entities(mention_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct mention texts and the exact number of mentions."""
    return mention_rows.agg(F.approx_count_distinct("entity", rsd).alias("entities"),
                            F.count(F.lit(1)).alias("mentions"))


def fetch_stats(feed: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Per fetch: parsed items, new items (null id, or id not seen in any earlier item),
    repeats, and the largest integer id seen up to and including this fetch.

    Fetches are ordered by (fetched_at, fetch_id) and messages within one by offset. The
    running maximum is computed per day of fetches and carried across days through a
    table with one row per day, so no single task holds the whole fetch history.
    """
    # The messages themselves are read and decoded once; what follows needs only these few columns.
    decoded = pinned(decode_messages(feed).select("msg_offset", "fetch_id", "fetched_at", "id", is_object().alias("item")))
    fetches = decoded.groupBy("fetch_id").agg(F.min("fetched_at").alias("fetched_at"))
    items = decoded.where("item")
    firsts = (items.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min(F.struct("fetched_at", "fetch_id", "msg_offset")).alias("_f"))
              .groupBy(F.col("_f.fetch_id").alias("fetch_id")).agg(F.count(F.lit(1)).alias("_first")))
    per_fetch = items.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("id").isNull(), F.lit(1))).alias("_null_ids"),
        F.max("id").alias("_max_id"))
    stats = (fetches.join(per_fetch, "fetch_id", "left").join(firsts, "fetch_id", "left")
             .select("fetch_id", "fetched_at",
                     F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                     (F.coalesce("_null_ids", F.lit(0)) + F.coalesce("_first", F.lit(0))).cast("bigint").alias("new_items"),
                     "_max_id"))
    day = bucket if bucket is not None else F.date_trunc("day", F.col("fetched_at"))
    stats = pinned(stats.withColumn("_day", day))
    within = Window.partitionBy("_day").orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, 0)
    stats = stats.withColumn("_run", F.max("_max_id").over(within))
    days = stats.groupBy("_day").agg(F.max("_max_id").alias("_day_max"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_day", F.max("_day_max").over(earlier).alias("_before"))
    return (stats.join(carried, "_day")
            .select("fetch_id", "fetched_at", "items", "new_items",
                    (F.col("items") - F.col("new_items")).alias("duplicates"),
                    F.greatest("_run", "_before").alias("last_id")))


def entity_ties(mention_rows: DataFrame) -> DataFrame:
    """Pairs of entities mentioned in the same message: in how many messages, and that number's share of
    the messages with either of them."""
    present = pinned(mention_rows.select(F.col("entity").alias("item"), F.col("msg_offset").alias("feature")).distinct()
                     .withColumn("weight", F.lit(1)))
    messages = pinned(present.groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    pairs = shared_feature_pairs(present)
    for side in ("low", "high"):
        pairs = pairs.join(messages.select(F.col("item").alias(side), F.col("n").alias(f"n_{side}")), side)
    return pairs.select(F.col("low").alias("entity_a"), F.col("high").alias("entity_b"), F.col("shared").alias("messages"),
                        (F.col("shared") / (F.col("n_low") + F.col("n_high") - F.col("shared"))).alias("strength"))
