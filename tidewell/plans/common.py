"""Shared pieces of the ready-made jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidewell.session import ensure_utc, output_root
from tidewell.sources.sinks import fresh_folder, store_named
from tidewell.sources.tables import read_table


def tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, base, n) for n in names]


def result_path(spark: SparkSession, base: str, name: str) -> str:
    """Stored-table location for job ``name`` over tables in ``base`` (one per input folder)."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{name}/{tag}"


def stored(spark: SparkSession, base: str, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` in a fresh folder, make it the catalog table ``name`` (replacing an
    earlier one by name only) and return the stored rows."""
    return store_named(df, name, result_path(spark, base, name))


def fresh_result_folder(spark: SparkSession, base: str, name: str) -> str:
    """A new folder for one run's output of job ``name`` (never an existing one)."""
    return fresh_folder(result_path(spark, base, name))
