"""A versioned wide-column store kept as a put log ``(row_key, family, qualifier, ts, put_seq, value)``.

A cell is (row_key, family, qualifier); a version is a cell at one timestamp.
Several puts to one version keep the highest ``put_seq``; the newest version of
a cell has the greatest ``ts`` (ties by ``put_seq``), so a late put with an old
stamp never replaces a newer value. Each family keeps a configurable number of
versions (one unless set). Single-version reads are ``max`` aggregates that Spark
combines map-side; multi-version reads rank versions behind a constant group limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.ordering import newest_per_key

CELL = ["row_key", "family", "qualifier"]


def put_cells(log: DataFrame, wide: DataFrame, row_key: str, columns: Mapping[str, tuple[str, str]],
              ts: Column, seq: Column) -> DataFrame:
    """Append puts from wide rows: each listed column becomes a (family, qualifier) cell;
    null columns are simply absent."""
    names = list(columns)
    unpivoted = wide.select(
        F.col(row_key).cast("string").alias("row_key"), ts.alias("ts"), seq.alias("put_seq"),
        F.explode(F.array(*[F.struct(F.lit(columns[c][0]).alias("family"), F.lit(columns[c][1]).alias("qualifier"),
                                     F.col(c).cast("string").alias("value")) for c in names])).alias("cell"))
    puts = unpivoted.select("put_seq", "row_key", "cell.family", "cell.qualifier", "ts", "cell.value").where(
        F.col("value").isNotNull())
    return log.unionByName(puts)


def resolve_versions(puts: DataFrame) -> DataFrame:
    """One row per (cell, ts): the value of the highest put_seq there."""
    return newest_per_key(puts, CELL + ["ts"], ["put_seq"], ["value", "put_seq"]).select(
        *CELL, "ts", "value", "put_seq")


def latest_cells(puts: DataFrame) -> DataFrame:
    """Newest value of every cell: greatest ts, then greatest put_seq."""
    return newest_per_key(puts, CELL, ["ts", "put_seq"], ["ts", "value"])


def family_limit(limits: Mapping[str, int], default: int = 1) -> Column:
    """Versions kept per family, as a column over ``family``."""
    expr = F.lit(default)
    for fam, n in limits.items():
        expr = F.when(F.col("family") == F.lit(fam), F.lit(n)).otherwise(expr)
    return expr


def retained_versions(puts: DataFrame, limits: Mapping[str, int], default: int = 1,
                      requested: int | None = None) -> DataFrame:
    """Versions each family keeps (newest first, ``version`` from 1), optionally capped by a request."""
    bound = max([default, *limits.values()])
    limit = family_limit(limits, default)
    if requested is not None:
        bound = min(bound, requested)
        limit = F.least(limit, F.lit(requested))
    # One window per cell, newest stamp first and the latest put first within a stamp:
    # dense_rank numbers the versions, and a put is the version's value when the row
    # before it has another stamp. The constant bound lets Spark keep only the newest
    # ``bound`` stamps of each cell per task before the shuffle.
    w = Window.partitionBy(*CELL).orderBy(F.col("ts").desc(), F.col("put_seq").desc())
    ranked = puts.select(*CELL, "ts", "put_seq", "value",
                         F.dense_rank().over(Window.partitionBy(*CELL).orderBy(F.col("ts").desc())).alias("version"))
    ranked = ranked.where(F.col("version") <= F.lit(bound))
    first_put = F.coalesce(F.lag("ts").over(w) != F.col("ts"), F.lit(True))
    kept = ranked.where(F.col("version") <= limit).withColumn("_first", first_put).where("_first")
    return kept.select(*CELL, "ts", F.col("version").cast("int").alias("version"), "value")


def select_columns(puts: DataFrame, families: Iterable[str] = (), columns: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Restrict to whole families and to single family:qualifier columns."""
    cond = F.lit(False)
    fams = list(families)
    if fams:
        cond = cond | F.col("family").isin(fams)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == F.lit(fam)) & (F.col("qualifier") == F.lit(qual)))
    return puts.where(cond)


def scan_from(puts: DataFrame, start_row: str) -> DataFrame:
    """Rows whose key sorts at or after ``start_row`` in byte order (a range, not a prefix)."""
    return puts.where(F.col("row_key") >= F.lit(start_row))


def scan_prefix(puts: DataFrame, prefix: str) -> DataFrame:
    """Rows whose key starts with ``prefix``."""
    return puts.where(F.col("row_key").startswith(prefix))


def get_rows(puts: DataFrame, row_keys: DataFrame | list[str]) -> DataFrame:
    """Current cells of the given rows (a list of keys or a DataFrame with ``row_key``)."""
    if isinstance(row_keys, list):
        chosen = puts.where(F.col("row_key").isin(row_keys))
    else:
        chosen = puts.join(row_keys.select("row_key").distinct(), "row_key", "left_semi")
    return latest_cells(chosen)


def wide_rows(puts: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Current cells as one wide row per row key, one column ``family_qualifier`` per listed cell."""
    latest = latest_cells(puts)
    names = [f"{fam}:{qual}" for fam, qual in columns]
    keyed = latest.select("row_key", F.concat_ws(":", "family", "qualifier").alias("_col"), "value")
    wide = keyed.groupBy("row_key").pivot("_col", names).agg(F.first("value"))
    return wide.select("row_key", *[F.col(f"`{n}`").alias(n.replace(":", "_")) for n in names])


def count_rows(puts: DataFrame) -> DataFrame:
    """Number of distinct row keys (not cells)."""
    return puts.agg(F.countDistinct("row_key").alias("rows"))
