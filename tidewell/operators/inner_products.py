"""The best-scored targets of every query vector, by inner product, without scoring every pair.

Queries that point the same way have the same few candidates. So the queries are put into narrow
cones of directions, and the geometry bounds what a target can score anywhere in a cone. A target
whose highest score in a cone is below what ``k`` others reach there at least is no candidate for any
query of the cone. All others are scored, so the result is exact, whatever the vectors are.

Only the cones pass the driver: at most ``CONES`` axes, each with a few widths.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordering import newest_n_per_key
from tidewell.session import pinned

CONES = 1_024
QUERIES_PER_CONE = 50  # fewer axes for few queries
WIDTHS = 16  # cones of one axis: each half as wide as the one before
GROUP_QUERIES, GROUP_TARGETS = 20_000, 200_000  # larger cones are scored in parts
CELLS = 4_000_000  # numbers in one intermediate matrix
BLOCK = 200, 1_000  # cones and targets that are compared at once
SLACK = 1e-6  # keeps rounding from excluding a target


def _matrix(vectors: pa.ChunkedArray | pa.Array, rank: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=float).reshape(-1, rank)


def _steps(rows: int, width: int) -> list[slice]:
    step = max(1, CELLS // max(1, width))
    return [slice(i, i + step) for i in range(0, rows, step)]


def _in_cones(queries: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add ``cone``, the nearest axis and a width class, and ``angle``, the query's own to the axis."""
    def place(batches):
        for batch in batches:
            vectors = _matrix(batch["features"], axes.shape[1])
            length = np.linalg.norm(vectors, axis=1, keepdims=True)
            units = np.divide(vectors, length, out=np.tile(axes[0], (len(vectors), 1)), where=length > 0)
            axis, angle = np.zeros(len(units), int), np.zeros(len(units))
            for part in _steps(len(units), len(axes)):
                cosines = units[part] @ axes.T
                axis[part] = cosines.argmax(1)
                angle[part] = np.arccos(np.clip(cosines.max(1), -1, 1))
            width = np.clip(-np.log2(np.maximum(angle, 1e-9) / np.pi), 0, WIDTHS - 1).astype(int)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["features"], pa.array(axis * WIDTHS + width), pa.array(angle)],
                                             ["id", "features", "cone", "angle"])

    return queries.mapInArrow(place, "id int, features array<float>, cone long, angle double")


def score_bounds(vectors: np.ndarray, axes: np.ndarray, angles: np.ndarray, highest: bool) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The highest or lowest inner product of each vector with any unit vector within ``angles`` of each axis.

    Comes in blocks that fit the processor's cache: (rows of ``axes``, rows of ``vectors``, their bounds)."""
    sign = 1 if highest else -1
    for i in range(0, len(axes), BLOCK[0]):
        cone = slice(i, i + BLOCK[0])
        cos, sin = np.cos(angles[cone])[:, None], np.sin(angles[cone])[:, None]
        for j in range(0, len(vectors), BLOCK[1]):
            some = slice(j, j + BLOCK[1])
            squares = (vectors[some] ** 2).sum(1)
            along = axes[cone] @ (sign * vectors[some]).T
            across = np.sqrt(np.maximum(squares - along * along, 0))
            bound = along * cos + across * sin
            np.copyto(bound, np.sqrt(squares), where=across * cos <= along * sin)  # the vector's own direction is in the cone
            yield cone, some, sign * bound


def _reached(targets: DataFrame, axes: np.ndarray, angles: np.ndarray, k: int) -> np.ndarray:
    """What at least ``k`` targets score everywhere in each cone."""
    def lowest(batches):
        best = np.full((len(axes), k), -np.inf)
        for batch in batches:
            for cone, _, scores in score_bounds(_matrix(batch["features"], axes.shape[1]), axes, angles, highest=False):
                better = np.flatnonzero((scores > best[cone, :1]).any(axis=1))
                both = np.hstack([best[cone][better], scores[better]])
                best[cone.start + better] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(axes))), pa.array(list(best))], ["n", "scores"])

    kth = F.sort_array(F.flatten(F.collect_list("scores")), False)[k - 1]
    reached = np.full(len(axes), -np.inf)
    for row in targets.mapInArrow(lowest, "n long, scores array<double>").groupBy("n").agg(kth.alias("score")).collect():
        reached[row.n] = row.score
    return reached


def _candidates(targets: DataFrame, cones: np.ndarray, axes: np.ndarray, angles: np.ndarray, reached: np.ndarray) -> DataFrame:
    """(cone, id, features) for every target that may be among the best of a query in the cone."""
    def select(batches):
        for batch in batches:
            for cone, some, scores in score_bounds(_matrix(batch["features"], axes.shape[1]), axes, angles, highest=True):
                n, row = np.nonzero(scores >= reached[cone, None])
                chosen = pa.array(row + some.start)
                yield pa.RecordBatch.from_arrays([pa.array(cones[cone][n]), batch["id"].take(chosen), batch["features"].take(chosen)],
                                                 ["cone", "id", "features"])

    return targets.mapInArrow(select, "cone long, id int, features array<float>")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each group, from batches in the order of ``group``."""
    held = []
    for batch in batches:
        group = batch["group"].to_numpy()
        for a, b in pairwise([*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(group)]):
            if held and held[-1]["group"][0].as_py() != group[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _score(rank: int, k: int):
    """Best targets of each query within its group; queries are the rows marked ``asks``."""
    def score(batches):
        for group in _groups(batches):
            asks, ids, vectors = group["asks"].to_numpy(), group["id"].to_numpy(), _matrix(group["features"], rank)
            names, rows, ids, vectors = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
            keep = min(k, len(ids))
            for part in _steps(len(rows) if keep else 0, len(ids)):
                scores = rows[part] @ vectors.T
                best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
                # Added up in single precision, as the factorisation model scores one user or item.
                single = np.zeros(best.shape, "f4")
                for n in range(rank):
                    single += rows[part, n, None].astype("f4") * vectors[best, n].astype("f4")
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names[part], keep)), pa.array(ids[best].ravel()),
                                                  pa.array(single.ravel().astype(float))], ["query", "target", "score"])
    return score


def best_products(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """(query, position, target, score): the ``k`` targets with the highest inner product for each query.

    Both tables have the columns ``id`` (int) and ``features`` (array of float, all of one length)."""
    spark = queries.sparkSession
    count = queries.count()
    sample = queries.orderBy(F.xxhash64("id")).limit(min(CONES, count // QUERIES_PER_CONE + 1)).collect()
    if not sample:
        return spark.createDataFrame([], "query int, position int, target int, score double")
    axes = np.array([r.features for r in sample], dtype=float)
    rank = axes.shape[1]
    axes = axes[np.linalg.norm(axes, axis=1) > 0] if axes.any() else np.eye(1, rank)
    axes /= np.linalg.norm(axes, axis=1, keepdims=True)

    placed = pinned(_in_cones(queries, axes))
    used = placed.groupBy("cone").agg(F.max("angle").alias("angle")).collect()
    cones = np.array([r.cone for r in used])
    bounds = axes[cones // WIDTHS], np.minimum(np.array([r.angle for r in used]) + SLACK, np.pi)
    reached = _reached(targets, *bounds, k)
    candidates = pinned(_candidates(targets, cones, *bounds, reached - SLACK * (1 + np.abs(reached))))

    sizes = candidates.groupBy("cone").agg(F.ceil(F.count(F.lit(1)) / GROUP_TARGETS).cast("int").alias("slices"))
    parts = placed.groupBy("cone").agg(F.ceil(F.count(F.lit(1)) / GROUP_QUERIES).cast("int").alias("parts"))
    split = F.broadcast(sizes.join(parts, "cone"))

    def own(number: str):
        return F.pmod(F.xxhash64("id"), F.col(number))

    def every(number: str):
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    group = (F.shiftleft("cone", 40) + F.shiftleft(F.col("part").cast("long"), 20) + F.col("slice")).alias("group")
    left = placed.join(split, "cone").select("cone", own("parts").alias("part"), every("slices").alias("slice"), "id", "features")
    right = candidates.join(split, "cone").select("cone", every("parts").alias("part"), own("slices").alias("slice"), "id", "features")
    rows = left.select(group, F.lit(True).alias("asks"), "id", "features").unionAll(right.select(group, F.lit(False).alias("asks"), "id", "features"))
    scored = rows.repartition("group").sortWithinPartitions("group").mapInArrow(_score(rank, k), "query int, target int, score double")
    return newest_n_per_key(scored, ["query"], [F.col("score").desc(), F.col("target").asc()], k, k, "position").select(
        "query", "position", "target", "score")
