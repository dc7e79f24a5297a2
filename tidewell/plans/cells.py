"""Versioned-cell jobs over the ``cell_puts`` write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import cells as C
from tidewell.plans.common import stored, tables

# Versions each family keeps; families not listed keep one.
FAMILY_VERSIONS = {"addr": 1, "order": 5, "activity": 1}
REQUESTED_VERSIONS = 4
START_ROW = "t"
# The cells shown as columns of the wide view, family and qualifier.
WIDE_COLUMNS = [("addr", "city"), ("addr", "state"), ("addr", "street"), ("order", "numb"),
                ("order", "amount"), ("activity", "url"), ("activity", "itemtype"), ("activity", "quantity")]

_LATEST_SQL = """
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, put_seq DESC) AS rn
  FROM cell_puts {where}) WHERE rn = 1
"""

_VERSIONS_SQL = """
WITH v AS (
  SELECT row_key, family, qualifier, ts, value, put_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY put_seq DESC) AS rn
    FROM cell_puts) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version,
             CASE family WHEN 'addr' THEN 1 WHEN 'order' THEN 5 WHEN 'activity' THEN 1 ELSE 1 END AS keep
      FROM v)
SELECT row_key, family, qualifier, ts, CAST(version AS INTEGER) AS version, value FROM r
WHERE version <= {cap}
"""


def cells_put(spark: SparkSession, base: str) -> DataFrame:
    """Apply the put log: one version per cell and timestamp, the later put winning;
    the resolved cell table is stored."""
    (puts,) = tables(spark, base, "cell_puts")
    return stored(spark, base, "cells_put", C.resolve_versions(puts))


CELLS_PUT_SQL = """
SELECT row_key, family, qualifier, ts, value, put_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY put_seq DESC) AS rn
  FROM cell_puts) WHERE rn = 1
"""


def cells_scan_latest(spark: SparkSession, base: str) -> DataFrame:
    """Newest value of every cell."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.latest_cells(puts)


CELLS_SCAN_LATEST_SQL = _LATEST_SQL.format(where="")


def cells_retain_versions(spark: SparkSession, base: str) -> DataFrame:
    """Newest versions each family keeps: addr 1, order 5, activity 1."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.retained_versions(puts, FAMILY_VERSIONS)


CELLS_RETAIN_VERSIONS_SQL = _VERSIONS_SQL.format(cap="keep")


def cells_read_versions(spark: SparkSession, base: str) -> DataFrame:
    """Up to four versions of every cell, newest first, capped by family retention."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.retained_versions(puts, FAMILY_VERSIONS, requested=REQUESTED_VERSIONS)


CELLS_READ_VERSIONS_SQL = _VERSIONS_SQL.format(cap="least(keep, 4)")


def cells_get_row(spark: SparkSession, base: str, row_key: str | None = None) -> DataFrame:
    """Current cells of one row (default: the row of the earliest put)."""
    (puts,) = tables(spark, base, "cell_puts")
    if row_key is None:
        row_key = puts.orderBy("put_seq").select("row_key").first().row_key
    return C.get_rows(puts, [row_key])


CELLS_GET_ROW_SQL = _LATEST_SQL.format(
    where="WHERE row_key = (SELECT row_key FROM cell_puts ORDER BY put_seq LIMIT 1)")


def cells_get_row_wide(spark: SparkSession, base: str) -> DataFrame:
    """Current cells of every row as one wide row, one column per known family:qualifier."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.wide_rows(puts, WIDE_COLUMNS)


CELLS_GET_ROW_WIDE_SQL = """
WITH l AS (SELECT row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, put_seq DESC) AS rn
  FROM cell_puts) WHERE rn = 1)
SELECT row_key,
  max(CASE WHEN family = 'addr' AND qualifier = 'city' THEN value END) AS addr_city,
  max(CASE WHEN family = 'addr' AND qualifier = 'state' THEN value END) AS addr_state,
  max(CASE WHEN family = 'addr' AND qualifier = 'street' THEN value END) AS addr_street,
  max(CASE WHEN family = 'order' AND qualifier = 'numb' THEN value END) AS order_numb,
  max(CASE WHEN family = 'order' AND qualifier = 'amount' THEN value END) AS order_amount,
  max(CASE WHEN family = 'activity' AND qualifier = 'url' THEN value END) AS activity_url,
  max(CASE WHEN family = 'activity' AND qualifier = 'itemtype' THEN value END) AS activity_itemtype,
  max(CASE WHEN family = 'activity' AND qualifier = 'quantity' THEN value END) AS activity_quantity
FROM l GROUP BY row_key
"""


def cells_select_columns(spark: SparkSession, base: str) -> DataFrame:
    """Newest values of the whole addr family and the single column order:numb."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.latest_cells(C.select_columns(puts, families=["addr"], columns=[("order", "numb")]))


CELLS_SELECT_COLUMNS_SQL = _LATEST_SQL.format(
    where="WHERE family = 'addr' OR (family = 'order' AND qualifier = 'numb')")


def cells_scan_range(spark: SparkSession, base: str) -> DataFrame:
    """Newest cells of all rows whose key sorts at or after 't' in byte order."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.latest_cells(C.scan_from(puts, START_ROW))


CELLS_SCAN_RANGE_SQL = _LATEST_SQL.format(where="WHERE row_key >= 't'")


def cells_scan_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Newest cells of rows whose key starts with 't' (a prefix, unlike the start-key range)."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.latest_cells(C.scan_prefix(puts, START_ROW))


CELLS_SCAN_PREFIX_SQL = _LATEST_SQL.format(where="WHERE starts_with(row_key, 't')")


def cells_count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct row keys."""
    (puts,) = tables(spark, base, "cell_puts")
    return C.count_rows(puts)


CELLS_COUNT_ROWS_SQL = "SELECT count(DISTINCT row_key) AS rows FROM cell_puts"
