"""Combining values per key with a user's associative function.

Common functions map to Spark's own aggregates (sum, product, min, max), which run
inside the JVM and combine map-side. Any other associative, commutative function
runs in two phases: each partition folds its rows per key in one pandas pass
(``mapInPandas``), then the partial results — at most one per key and partition —
are folded per key (``applyInPandas``). A key holding a large share of the rows
therefore reaches the second phase as a handful of partials, not as all its rows.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NATIVE = {operator.add: F.sum, operator.mul: F.product, max: F.max, min: F.min}


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable, value_type: str,
                  name: str | None = None) -> DataFrame:
    """(key, ``name``) with ``fn`` folded over the non-null values of each key."""
    out = name or value
    native = _NATIVE.get(fn)
    if native is not None:
        return df.groupBy(key).agg(native(value).cast(value_type).alias(out))
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, `{out}` {value_type}"
    rows = df.select(key, F.col(value).alias(out)).where(F.col(out).isNotNull())

    def fold(values: pd.Series):
        return functools.reduce(fn, values.tolist())

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial: dict = {}
        for batch in batches:
            for k, vals in batch.groupby(key, sort=False, dropna=False)[out]:
                v = fold(vals)
                partial[k] = fn(partial[k], v) if k in partial else v
        if partial:
            yield pd.DataFrame({key: list(partial.keys()), out: list(partial.values())})

    def per_key(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [group[key].iloc[0]], out: [fold(group[out])]})

    partials = rows.mapInPandas(per_partition, schema)
    return partials.groupBy(key).applyInPandas(per_key, schema)
