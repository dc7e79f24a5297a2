"""Keyed-table jobs over the ``keyed_writes`` log: race results keyed by
(race_year, race_name) partitions clustered by rank, with optional expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import keyed as K
from tidewell.plans.common import stored, tables

RACES = K.KeySpec(partition=("race_year", "race_name"), clustering=("rank",))
VALUES = ["cyclist_id", "cyclist_name", "points", "written_at", "ttl_seconds"]
AS_OF = dt.datetime(2024, 12, 30, tzinfo=dt.timezone.utc)
ROWS_PER_PARTITION = 2

_RESOLVED_SQL = """
resolved AS (
  SELECT race_year, race_name, rank, cyclist_id, cyclist_name, points, written_at, ttl_seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY race_year, race_name, rank
                                 ORDER BY written_at DESC, write_id DESC) AS rn
    FROM keyed_writes {where}) WHERE rn = 1)
"""
_FIRST_WRITE_SQL = "first_write AS (SELECT * FROM keyed_writes ORDER BY write_id LIMIT 1)"


def _resolved(spark: SparkSession, base: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The write log and its resolution, carrying only ``columns`` of the winning writes."""
    (writes,) = tables(spark, base, "keyed_writes")
    return writes, K.resolve(writes, RACES, columns or VALUES)


def _first_write(writes: DataFrame):
    """Default lookup parameters: the key of the earliest write in the log."""
    return writes.orderBy("write_id").select("race_year", "race_name", "rank", "cyclist_id").first()


def keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One current row per primary key, the last write winning; the resolved table is stored."""
    _, resolved = _resolved(spark, base)
    return stored(spark, base, "keyed_upsert", resolved)


KEYED_UPSERT_SQL = "WITH " + _RESOLVED_SQL.format(where="") + "SELECT * FROM resolved"


def keyed_clustered_layout(spark: SparkSession, base: str) -> DataFrame:
    """The resolved table stored in clustering layout: ranges of (race_year, race_name, rank),
    each file sorted, so a partition reads back in rank order. Returns the stored rows."""
    _, resolved = _resolved(spark, base)
    return stored(spark, base, "keyed_clustered_layout", K.clustered_layout(resolved, RACES))


KEYED_CLUSTERED_LAYOUT_SQL = KEYED_UPSERT_SQL


def keyed_lookup(spark: SparkSession, base: str, year: int | None = None, race: str | None = None,
                 rank: int | None = None) -> DataFrame:
    """cyclist_name and points of the current row with the given key (default: the key of
    the earliest write)."""
    writes, resolved = _resolved(spark, base, ["cyclist_name", "points"])
    if year is None or race is None or rank is None:
        first = _first_write(writes)
        year, race, rank = first.race_year, first.race_name, first.rank
    key = (F.col("race_year") == year) & (F.col("race_name") == race) & (F.col("rank") == rank)
    return resolved.where(key).select("cyclist_name", "points")


KEYED_LOOKUP_SQL = ("WITH " + _RESOLVED_SQL.format(where="") + ", " + _FIRST_WRITE_SQL +
                    " SELECT r.cyclist_name, r.points FROM resolved r JOIN first_write f"
                    " USING (race_year, race_name, rank)")


def keyed_clustered_scan(spark: SparkSession, base: str) -> DataFrame:
    """All current rows with their place in rank order within each race partition."""
    _, resolved = _resolved(spark, base, ["cyclist_name", "points"])
    return K.with_position(resolved, RACES).select(
        "race_year", "race_name", "rank", "position", "cyclist_name", "points")


KEYED_CLUSTERED_SCAN_SQL = ("WITH " + _RESOLVED_SQL.format(where="") +
                            " SELECT race_year, race_name, rank, CAST(row_number() OVER ("
                            "PARTITION BY race_year, race_name ORDER BY rank) AS INTEGER) AS position,"
                            " cyclist_name, points FROM resolved")


def keyed_partition_read(spark: SparkSession, base: str, year: int | None = None,
                         race: str | None = None) -> DataFrame:
    """The current rows of one race partition in rank order (default: the partition of the
    earliest write)."""
    writes, resolved = _resolved(spark, base, ["cyclist_name", "points"])
    if year is None or race is None:
        first = _first_write(writes)
        year, race = first.race_year, first.race_name
    part = resolved.where((F.col("race_year") == year) & (F.col("race_name") == race))
    return K.with_position(part, RACES).select("position", "rank", "cyclist_name", "points")


KEYED_PARTITION_READ_SQL = ("WITH " + _RESOLVED_SQL.format(where="") + ", " + _FIRST_WRITE_SQL +
                            " SELECT CAST(row_number() OVER (ORDER BY r.rank) AS INTEGER) AS position,"
                            " r.rank, r.cyclist_name, r.points FROM resolved r JOIN first_write f"
                            " USING (race_year, race_name)")


def keyed_per_partition_limit(spark: SparkSession, base: str) -> DataFrame:
    """The first two current rows of every race partition by rank."""
    _, resolved = _resolved(spark, base, ["cyclist_name", "points"])
    return K.per_partition_limit(resolved, RACES, ROWS_PER_PARTITION).select(
        "race_year", "race_name", "rank", "position", "cyclist_name", "points")


KEYED_PER_PARTITION_LIMIT_SQL = ("WITH " + _RESOLVED_SQL.format(where="") +
                                 " SELECT race_year, race_name, rank, CAST(position AS INTEGER) AS position,"
                                 " cyclist_name, points FROM (SELECT *, row_number() OVER (PARTITION BY"
                                 " race_year, race_name ORDER BY rank) AS position FROM resolved)"
                                 " WHERE position <= 2")


def keyed_filter_any_column(spark: SparkSession, base: str, cyclist_id: str | None = None) -> DataFrame:
    """Current rows whose cyclist_id equals the given id (default: the earliest write's),
    filtered after resolving."""
    writes, resolved = _resolved(spark, base, ["cyclist_id", "cyclist_name", "points"])
    if cyclist_id is None:
        cyclist_id = _first_write(writes).cyclist_id
    return resolved.where(F.col("cyclist_id") == cyclist_id).select(
        "race_year", "race_name", "rank", "cyclist_name", "points")


KEYED_FILTER_ANY_COLUMN_SQL = ("WITH " + _RESOLVED_SQL.format(where="") + ", " + _FIRST_WRITE_SQL +
                               " SELECT r.race_year, r.race_name, r.rank, r.cyclist_name, r.points"
                               " FROM resolved r WHERE r.cyclist_id = (SELECT cyclist_id FROM first_write)")


def keyed_secondary_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Current winners: rank-1 rows of every race partition (the rank filter reaches the scan)."""
    _, resolved = _resolved(spark, base, ["cyclist_id", "cyclist_name", "points"])
    return resolved.where(F.col("rank") == 1).select(
        "race_year", "race_name", "cyclist_id", "cyclist_name", "points")


KEYED_SECONDARY_LOOKUP_SQL = ("WITH " + _RESOLVED_SQL.format(where="") +
                              " SELECT race_year, race_name, cyclist_id, cyclist_name, points"
                              " FROM resolved WHERE rank = 1")


def ttl_live_rows(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Current rows still alive at ``as_of`` after expiry of writes made with a time to live."""
    (writes,) = tables(spark, base, "keyed_writes")
    live = K.live_rows(writes, RACES, ["cyclist_name", "points"], F.lit(as_of))
    return live.select("race_year", "race_name", "rank", "cyclist_name", "points", "written_at")


_LIVE_SQL = ("WITH " + _RESOLVED_SQL.format(where="WHERE written_at <= TIMESTAMPTZ '2024-12-30 00:00:00+00'") +
             ", live AS (SELECT * FROM resolved WHERE ttl_seconds IS NULL OR epoch_us(written_at) + "
             "ttl_seconds * 1000000 > epoch_us(TIMESTAMPTZ '2024-12-30 00:00:00+00'))")

TTL_LIVE_ROWS_SQL = _LIVE_SQL + " SELECT race_year, race_name, rank, cyclist_name, points, written_at FROM live"


def ttl_remaining(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Whole seconds of life left for each live row at ``as_of``; null without a time to live."""
    (writes,) = tables(spark, base, "keyed_writes")
    live = K.live_rows(writes, RACES, [], F.lit(as_of))
    return live.select("race_year", "race_name", "rank", K.remaining_seconds(F.lit(as_of)).alias("remaining"))


TTL_REMAINING_SQL = (_LIVE_SQL + " SELECT race_year, race_name, rank, CAST(floor((epoch_us(written_at) + "
                     "ttl_seconds * 1000000 - epoch_us(TIMESTAMPTZ '2024-12-30 00:00:00+00')) / 1000000) AS BIGINT)"
                     " AS remaining FROM live")


def season_standings(spark: SparkSession, base: str) -> DataFrame:
    """Season standings of all riders per year, from the current race results."""
    return K.season_standings(_resolved(spark, base, ["cyclist_id", "points"])[1])


SEASON_STANDINGS_SQL = "WITH " + _RESOLVED_SQL.format(where="") + """,
s AS (SELECT race_year, cyclist_id, CAST(sum(coalesce(points, 0)) AS BIGINT) AS points, count(DISTINCT race_name) AS races,
             count(*) FILTER (rank = 1) AS wins FROM resolved GROUP BY race_year, cyclist_id)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC) AS INTEGER) AS position FROM s
"""


def result_history(spark: SparkSession, base: str) -> DataFrame:
    """Who held each place of each race from when until when, after overwrites and expiry; stored as a table."""
    (writes,) = tables(spark, base, "keyed_writes")
    return stored(spark, base, "result_history", K.value_history(writes, RACES, ["cyclist_id", "cyclist_name", "points"]))


RESULT_HISTORY_SQL = """
WITH w AS (SELECT *, lead(written_at) OVER (PARTITION BY race_year, race_name, rank ORDER BY written_at, write_id) AS next_at FROM keyed_writes),
h AS (SELECT *, least(next_at, written_at + ttl_seconds * INTERVAL 1 SECOND) AS valid_to FROM w),
k AS (SELECT *, (cyclist_id, cyclist_name, points) AS v FROM h WHERE valid_to IS NULL OR valid_to > written_at),
f AS (SELECT *, CASE WHEN lag(valid_to) OVER o = written_at AND lag(v) OVER o IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS starts
      FROM k WINDOW o AS (PARTITION BY race_year, race_name, rank ORDER BY written_at, write_id)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY race_year, race_name, rank ORDER BY written_at, write_id) AS period FROM f)
SELECT race_year, race_name, rank, any_value(cyclist_id) AS cyclist_id, any_value(cyclist_name) AS cyclist_name, any_value(points) AS points,
       min(written_at) AS valid_from, CASE WHEN count(*) = count(valid_to) THEN max(valid_to) END AS valid_to
FROM p GROUP BY race_year, race_name, rank, period
"""
