"""Ordering helpers: global positions, top-k and newest-per-key selections.

``global_position`` numbers every row of a total order without funnelling the
table through one task: rows are range-partitioned and sorted, each partition
numbers its own rows, and a per-partition offset (one row per partition) turns
local numbers into global ones. ``top_k`` uses Spark's ordered-limit operator,
which keeps only k rows per task. ``newest_per_key`` and ``newest_n_per_key``
resolve "latest wins" logs with partial aggregation or a group limit so that a
hot key is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import checkpoint_root, pinned

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint) = 1-based position of each row in ``order`` (which must be a total order).

    The range-partitioned, sorted and numbered rows are checkpointed to reliable storage
    before the per-partition counts are taken. Range bounds come from a sample of the
    input, and input order after a shuffle varies between evaluations, so without one
    materialised copy the counts and the rows could disagree about partition contents.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = _as_columns(order)
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    numbered = (ranged.sortWithinPartitions(*cols)
                .withColumn("_tw_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftrightunsigned(F.col("_tw_mid"), _LOCAL_BITS)
    local = F.col("_tw_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    before = Window.orderBy("_tw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy(part.alias("_tw_part")).count()
        .withColumn("_tw_offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    # One row per partition: a size bound independent of the data.
    return (
        numbered.withColumn("_tw_part", part)
        .join(F.broadcast(offsets), "_tw_part")
        .withColumn(name, F.col("_tw_offset") + local + 1)
        .drop("_tw_part", "_tw_offset", "_tw_mid")
    )


def shared_position(df: DataFrame, within: Sequence[str], score: str, key: str, name: str = "position") -> DataFrame:
    """Add ``name`` (int) = 1 + the number of rows of the same ``within`` with a higher ``score``, so that
    equal scores share a position. ``key`` tells rows apart; it lets many equal scores spread over tasks."""
    order = [*[F.col(c).asc() for c in within], F.col(score).desc(), F.col(key).asc()]
    numbered = global_position(df, order, "_place")
    firsts = numbered.groupBy(*within, score).agg(F.min("_place").alias("_first"))
    starts = firsts.groupBy(*within).agg(F.min("_first").alias("_start"))
    places = pinned(firsts.join(starts, list(within)).select(
        *within, score, (F.col("_first") - F.col("_start") + 1).cast("int").alias(name)))
    return numbered.drop("_place").join(places, [*within, score])


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with ``name`` = 1..k (k rows reach one task at most)."""
    cols = _as_columns(order)
    limited = df.orderBy(*cols).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def newest_per_key(df: DataFrame, keys: Sequence[str], recency: Sequence[str],
                   values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key holding ``values`` of the row greatest in ``recency`` (compared in order).

    Implemented as ``max`` over a struct, an aggregate Spark combines map-side,
    so keys written millions of times shrink before the shuffle.
    """
    winner = F.max(F.struct(*[F.col(c) for c in recency], *[F.col(c).alias(f"_v_{c}") for c in values
                                                            if c not in recency]))
    aggs = [winner.alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"_w.{c}").alias(c) if c in recency else F.col(f"_w._v_{c}").alias(c) for c in values]
    extra = [count_as] if count_as else []
    return out.select(*keys, *picked, *extra)


def newest_n_per_key(df: DataFrame, keys: Sequence[str], recency: Sequence[Column], limit: Column | int,
                     max_limit: int, name: str = "version") -> DataFrame:
    """Rows ranked 1..limit per key by ``recency`` (descending columns expected).

    ``max_limit`` is a constant upper bound on ``limit``; it lets Spark apply a
    group limit before the shuffle, so each task forwards at most that many rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*recency)
    ranked = df.withColumn(name, F.row_number().over(w))
    limit_col = F.lit(limit) if isinstance(limit, int) else limit
    return ranked.where(F.col(name) <= F.lit(max_limit)).where(F.col(name) <= limit_col).withColumn(
        name, F.col(name).cast("int"))
