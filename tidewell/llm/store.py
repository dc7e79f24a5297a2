"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewell.session import run_folder


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it from there, so that
    later steps don't compute it again and a lost executor costs only the tasks it held."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_and(rows: DataFrame, columns: str = "") -> StructType:
    """The schema of struct ``row`` in ``rows``, whatever its columns are called, and of ``columns`` (name type, ...)."""
    return StructType([rows.schema["row"], *(StructType.fromDDL(columns) if columns else [])])
