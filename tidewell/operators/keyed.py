"""A keyed table with partition key, clustering key and optional expiry, kept as a write log.

The current table holds, per primary key, the latest write (greatest write time,
then greatest write id), so replayed writes change nothing. Every read resolves
first and filters afterwards: a value that was overwritten can never match, and
an expired newest write does not bring an older one back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordering import global_position, newest_n_per_key, newest_per_key, shared_position
from tidewell.session import pinned


@dataclass(frozen=True)
class KeySpec:
    """Partition columns, clustering columns (ascending unless listed in ``descending``) and write order."""

    partition: Sequence[str]
    clustering: Sequence[str]
    descending: Sequence[str] = field(default_factory=tuple)
    write_order: Sequence[str] = ("written_at", "write_id")

    @property
    def primary(self) -> list[str]:
        return [*self.partition, *self.clustering]

    def clustering_order(self) -> list[Column]:
        return [F.col(c).desc() if c in self.descending else F.col(c).asc() for c in self.clustering]


def resolve(writes: DataFrame, spec: KeySpec, columns: Sequence[str]) -> DataFrame:
    """The current row of every primary key: the last write wins, nulls included."""
    return newest_per_key(writes, spec.primary, spec.write_order, list(columns)).select(*spec.primary, *columns)


def with_position(rows: DataFrame, spec: KeySpec, name: str = "position") -> DataFrame:
    """1-based place of each row in clustering order within its partition.

    Rows are numbered once in (partition key, clustering key) order with the distributed
    numbering, and each partition's first number is subtracted, so even a partition
    holding a large share of the table is split across tasks instead of sorted in one.
    """
    order = [*[F.col(c).asc() for c in spec.partition], *spec.clustering_order()]
    numbered = global_position(rows, order, "_g")
    starts = pinned(numbered.groupBy(*spec.partition).agg(F.min("_g").alias("_start")))
    return (numbered.join(starts, list(spec.partition))
            .withColumn(name, (F.col("_g") - F.col("_start") + 1).cast("int")).drop("_g", "_start"))


def clustered_layout(rows: DataFrame, spec: KeySpec) -> DataFrame:
    """Physical layout of a keyed table for writing: ranges of (partition key, clustering key),
    each sorted, so a partition's rows are stored in clustering order and a very large
    partition spans several files rather than one."""
    order = [*[F.col(c).asc() for c in spec.partition], *spec.clustering_order()]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def per_partition_limit(rows: DataFrame, spec: KeySpec, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of every partition in clustering order."""
    return newest_n_per_key(rows, spec.partition, spec.clustering_order(), n, n, name)


def alive_at(rows: DataFrame, as_of: Column, written_at: str = "written_at", ttl: str = "ttl_seconds") -> Column:
    """Row is alive at ``as_of``: no time to live, or written_at + ttl strictly later than as_of."""
    expires = F.unix_micros(F.col(written_at)) + F.col(ttl) * F.lit(1_000_000)
    return F.col(ttl).isNull() | (expires > F.unix_micros(as_of))


def live_rows(writes: DataFrame, spec: KeySpec, columns: Sequence[str], as_of: Column) -> DataFrame:
    """Current rows alive at ``as_of``; only writes made by then exist, and expiry is judged
    after resolving."""
    existing = writes.where(F.col("written_at") <= as_of)
    resolved = resolve(existing, spec, [*columns, "written_at", "ttl_seconds"])
    return resolved.where(alive_at(resolved, as_of))


def remaining_seconds(as_of: Column, written_at: str = "written_at", ttl: str = "ttl_seconds") -> Column:
    """Whole seconds of life left (rounded down); null without a time to live."""
    left = F.unix_micros(F.col(written_at)) + F.col(ttl) * F.lit(1_000_000) - F.unix_micros(as_of)
    return F.when(F.col(ttl).isNotNull(), F.floor(left / F.lit(1_000_000)).cast("bigint"))


def season_standings(results: DataFrame) -> DataFrame:
    """Points, races, wins and position of every rider in every year, from current race results.
    Riders with equal points share a position."""
    races = results.groupBy("race_year", "cyclist_id", "race_name").agg(
        F.sum(F.coalesce("points", F.lit(0))).alias("points"), F.count_if(F.col("rank") == 1).alias("wins"))
    riders = races.groupBy("race_year", "cyclist_id").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("races"), F.sum("wins").alias("wins"))
    return shared_position(riders, ["race_year"], "points", "cyclist_id").select(
        "race_year", "cyclist_id", "points", "races", "wins", "position")


def value_history(writes: DataFrame, spec: KeySpec, values: Sequence[str]) -> DataFrame:
    """Periods in which each key held the same ``values``: primary key, values, valid_from and valid_to.

    A write holds until the next one of its key or until it expires. Rows look at their neighbours by
    position in one order over the whole log, not in a window per key, so a key with very many writes
    spreads over all tasks like any other.
    """
    key = F.struct(*spec.primary)
    expiry = F.timestamp_micros(F.unix_micros("written_at") + F.col("ttl_seconds") * 1_000_000)
    order = [*spec.primary, *spec.write_order]
    log = pinned(global_position(writes.select(*order, *values, "ttl_seconds"), order, "n"))
    later = log.select((F.col("n") - 1).alias("n"), key.alias("next_key"), F.col("written_at").alias("next_at"))
    held = (log.join(later, "n", "left").drop("n")
            .withColumn("valid_to", F.least(F.when(F.col("next_key") == key, F.col("next_at")), expiry))
            .where("valid_to is null or valid_to > written_at").drop("next_key", "next_at", "ttl_seconds"))
    held = pinned(global_position(held, order, "n"))
    state = F.struct(*spec.primary, *values)
    earlier = held.select((F.col("n") + 1).alias("n"), state.alias("before"), F.col("valid_to").alias("until"))
    goes_on = F.coalesce((F.col("until") == F.col("written_at")) & F.col("before").eqNullSafe(state), F.lit(False))
    starts = pinned(global_position(held.join(earlier, "n", "left").where(~goes_on).drop("before", "until", "valid_to"), ["n"], "period"))
    ends = starts.select((F.col("period") - 1).alias("period"), (F.col("n") - 1).alias("last"))
    total = held.agg(F.max("n")).first()[0] or 0
    last = held.select(F.col("n").alias("last"), "valid_to")
    return (starts.join(ends, "period", "left").withColumn("last", F.coalesce("last", F.lit(total))).join(last, "last")
            .select(*spec.primary, *values, F.col("written_at").alias("valid_from"), "valid_to"))
