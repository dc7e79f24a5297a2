"""Cosine similarity of sparse vectors that share features, such as movies rated by the same users.

Two items meet in every feature they share, so a feature of very many items would put all its
pairs into one task. Such features are cut into slices of about ``SLICE`` items and every two
slices are paired on their own: the work per join key is bounded and spreads over the cluster,
and each pair of items still meets exactly once per shared feature.

The nearest items of each need no table of all pairs: blocks of whole vectors are compared two by two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordering import newest_n_per_key
from tidewell.session import checkpoint_root, pinned

SLICE = 1_000
DIGITS = 6
BLOCK, SMALL_BLOCK = 4_000_000, 50_000  # rows of vectors in one block: at most about, and at least to use more tasks
PRODUCTS = 2_000_000  # products of weights held at once
ITEMS = 200_000  # items in one block, at most about


def _sliced(vectors: DataFrame, per_slice: int) -> DataFrame:
    """Add ``slices``, into how many parts the row's feature is cut, and ``slice``, the row's own."""
    large = (vectors.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > per_slice)
             .select("feature", F.ceil(F.col("n") / per_slice).alias("slices")).checkpoint())
    return (vectors.join(large, "feature", "left").withColumn("slices", F.coalesce("slices", F.lit(1)).cast("int"))
            .withColumn("slice", F.pmod(F.xxhash64("item"), F.col("slices")).cast("int")))


def shared_feature_pairs(vectors: DataFrame, per_slice: int = SLICE) -> DataFrame:
    """(low, high, product, shared) for every two items, low < high, with a feature in common:
    the sum of the products of their weights and the number of such features.

    ``vectors``: item, feature, weight, one row per item and feature."""
    checkpoint_root(vectors.sparkSession)
    rows = _sliced(vectors, per_slice).checkpoint()
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    left = rows.select("feature", F.col("slice").alias("a"), every.alias("b"), F.col("item").alias("low"), F.col("weight").alias("x"))
    right = rows.select("feature", every.alias("a"), F.col("slice").alias("b"), F.col("item").alias("high"), F.col("weight").alias("y"))
    return (left.join(right, ["feature", "a", "b"]).where("low < high").groupBy("low", "high")
            .agg(F.sum(F.col("x") * F.col("y")).alias("product"), F.count(F.lit(1)).alias("shared")))


PACKED = "items binary, lengths binary, starts binary, codes binary, weights binary, features binary, first binary, others binary, values binary"
KINDS = dict(items="i8", lengths="f8", starts="i8", codes="i4", weights="f8", features="i8", first="i8", others="i4", values="f8")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the vectors of a whole block, in the order of items and in that of features."""
    rows = pa.Table.from_batches(batches, pa.schema([("item", pa.int64()), ("feature", pa.int64()), ("weight", pa.float64())]))
    item, feature, weight = (rows[c].to_numpy() for c in rows.column_names)
    items, code = np.unique(item, return_inverse=True)
    some = np.bincount(code, weight * weight, len(items))[code] > 0
    item, feature, weight = item[some], feature[some], weight[some]
    if not len(item):
        return
    items, code = np.unique(item, return_inverse=True)
    features, shared = np.unique(feature, return_inverse=True)
    by_item, by_feature = np.argsort(code, kind="stable"), np.argsort(shared, kind="stable")
    block = dict(items=items, lengths=np.sqrt(np.bincount(code, weight * weight)), starts=np.append(0, np.bincount(code).cumsum()),
                 codes=shared[by_item], weights=weight[by_item], features=features, first=np.append(0, np.bincount(shared).cumsum()),
                 others=code[by_feature], values=weight[by_feature])
    yield pa.RecordBatch.from_arrays([pa.array([block[c].astype(t).tobytes()], pa.binary()) for c, t in KINDS.items()], list(KINDS))


def _nearest_in_block(a: dict[str, np.ndarray], b: dict[str, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` items of block ``b`` most similar to each item of block ``a``."""
    at = np.minimum(np.searchsorted(b["features"], a["features"]), len(b["features"]) - 1)
    begin, count = b["first"][at], np.where(b["features"][at] == a["features"], b["first"][at + 1] - b["first"][at], 0)
    begin, count = begin[a["codes"]], count[a["codes"]]
    products = np.append(0, count.cumsum())[a["starts"]]  # before each item
    low = 0
    while low < len(a["items"]):
        high = max(low + 1, int(np.searchsorted(products, products[low] + PRODUCTS, "right")) - 1)
        part = slice(a["starts"][low], a["starts"][high])
        n = count[part]
        entry = np.repeat(np.arange(len(n)), n)
        other = np.arange(len(entry)) + (begin[part] - n.cumsum() + n)[entry]
        item = np.repeat(np.arange(low, high), np.diff(a["starts"][low:high + 1]))[entry]
        pair, which, shared = np.unique(item * len(b["items"]) + b["others"][other], return_inverse=True, return_counts=True)
        product = np.bincount(which, a["weights"][part][entry] * b["values"][other], len(pair))
        item, other = np.divmod(pair, len(b["items"]))
        similarity = product / (a["lengths"][item] * b["lengths"][other])
        apart = np.flatnonzero(a["items"][item] != b["items"][other])
        order = apart[np.lexsort((other[apart], -np.round(similarity[apart], DIGITS), item[apart]))]
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        best = order[place < k]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a["items"][item[best]], b["items"][other[best]], similarity[best], shared[best])],
                                         ["item", "other", "similarity", "shared"])
        low = high


def nearest_by_cosine(vectors: DataFrame, k: int = 10, per_slice: int = ITEMS) -> DataFrame:
    """(item, position, other, similarity, shared): the ``k`` items most similar to each, by rounded
    cosine, then item. Items without any weight other than 0 are left out.

    Blocks hold about ``per_slice`` items at most. The pairs of items never leave the task that compares
    two blocks; only the best of each item do."""
    rows = pinned(vectors.select(F.col("item").cast("long"), F.col("feature").cast("long"), F.col("weight").cast("double")))
    count, items = rows.agg(F.count(F.lit(1)), F.countDistinct("item")).first()
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(count / BLOCK), math.ceil(items / per_slice), min(math.ceil(math.sqrt(3 * tasks)), count // SMALL_BLOCK))
    packed = pinned(rows.repartition(blocks, "item").mapInArrow(_pack, PACKED))

    def compare(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                a, b = ({c: np.frombuffer(batch[side + c][n].as_buffer(), t) for c, t in KINDS.items() if side + c in batch.schema.names}
                        for side in ("a_", "b_"))
                yield from _nearest_in_block(a, b, k)

    left = packed.select(*(F.col(c).alias("a_" + c) for c in ("items", "lengths", "starts", "codes", "weights", "features")))
    right = packed.select(*(F.col(c).alias("b_" + c) for c in ("items", "lengths", "features", "first", "others", "values")))
    near = (left.hint("shuffle_replicate_nl").crossJoin(right)
            .mapInArrow(compare, "item long, other long, similarity double, shared long").withColumn("similarity", F.round("similarity", DIGITS)))
    return newest_n_per_key(near, ["item"], [F.col("similarity").desc(), F.col("other").asc()], k, k, "position").select(
        "item", "position", "other", "similarity", "shared")
