"""Sinks: named result tables, text part files, appends.

Results are never written over existing files. Each run writes a fresh folder and
the table name is then pointed at it, so "replacing" a named table swaps catalog
metadata only; earlier runs' files stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fresh_folder(parent: str) -> str:
    """A new, unused folder name under ``parent`` for one run's output."""
    return f"{parent.rstrip('/')}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` (which must not exist) and return
    the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog table ``name`` at the Parquet folder ``path``.

    An earlier external table of that name is unregistered first (its files are left
    alone); a managed table or view of that name is never touched.
    """
    quoted = f"`{name}`"
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} already exists as a {kind.lower()} table")
        spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(name, path=path, source="parquet")


def store_named(df: DataFrame, name: str, parent: str) -> DataFrame:
    """Store ``df`` in a fresh folder under ``parent``, make it the table ``name`` and return
    the stored rows."""
    path = fresh_folder(parent)
    stored = write_table(df, path)
    publish_table(df.sparkSession, name, path)
    return stored


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``; columns are matched by name on read."""
    df.write.mode("append").option("mergeSchema", "true").parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, merging the schemas of appended parts."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _one_line(text: Column) -> Column:
    """``text`` without line breaks: these, and backslashes, are written with a backslash."""
    for char, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(char), F.lit(written))
    return text


def _as_it_was(line: Column) -> Column:
    """Undo ``_one_line``."""
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(line, r"\\\\"), breaks), "\\")


def write_text_lines(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write each row as one delimited text line (part files in the new folder ``path``). Line breaks
    inside values are written as ``\\n`` and ``\\r``, a backslash as two."""
    line = _one_line(F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])).alias("value")
    df.select(line).write.mode("errorifexists").text(path)


def read_text_pairs(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read (key, count) lines written by ``write_text_lines``; the count is the last field."""
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate(sep, F.reverse("value")) + 1
    return lines.select(_as_it_was(F.substring("value", F.lit(1), cut - 1)).alias("key"),
                        F.substring("value", cut + 1, 1 << 30).cast("bigint").alias("count"))
