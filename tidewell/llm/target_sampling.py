"""Draw documents that look like a target set, by importance resampling.

Features are runs of words, hashed into buckets. A bucket's gain is the log ratio of its
share in the target texts to its share in all documents, in thousandths; a document's weight
is the mean gain of its features. Adding Gumbel noise and taking the highest sums draws
without replacement, with chances in proportion to exp(weight). The noise comes from a hash
of the id, so that every run draws the same documents.

The gains fit one array of ``BUCKETS`` numbers, which every task gets. The lowest sum still
drawn is found without sorting all documents: a quantile sketch gives a bracket, documents
beyond it are counted exactly, the bracket is widened until it must hold the cutoff, and only
the documents inside it are sorted. The drawn ones are then numbered, across all tasks.

Missing text counts as empty and weighs 0. Ties go to the smaller id, a missing id first;
rows that agree in both are drawn in any order, never more than asked for. No documents give
no rows; without target texts all buckets have the same chance there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.llm.store import keep
from tidewell.llm.words import Texts, chunks
from tidewell.operators.ordering import global_position

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SKETCH_ACCURACY = 1_000

# Words consist of letters, digits and all characters beyond ASCII.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _features(texts: Texts, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``longest`` words, and which text it stands in."""
    words, text = texts.words(), np.repeat(np.arange(len(texts.n_words)), texts.n_words)
    found, where = [], []
    for n in range(1, min(longest, len(words)) + 1):
        last = len(words) - n + 1
        runs = words if n == 1 else pc.binary_join_element_wise(*(words.slice(i, last) for i in range(n)), pa.scalar(b" ", pa.large_binary()))
        distinct = runs.dictionary_encode()
        codes = np.fromiter(map(zlib.crc32, distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary)) % buckets
        inside = text[:last] == text[n - 1:]
        found.append(codes[distinct.indices.to_numpy()][inside])
        where.append(text[:last][inside])
    return (np.concatenate(found), np.concatenate(where)) if found else (np.zeros(0, np.int64), text)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in chunks(batches):
            total += np.bincount(_features(Texts(batch.column("text"), True, _BREAKS), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    size, s, t = len(documents), documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """The other columns of ``docs`` as struct ``row``, with ``n_words``, ``n_features`` and ``weight``."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    narrow = docs.select(others.alias("row"), F.col(f"`{text}`").alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = Texts(batch.column("text"), True, _BREAKS)
            buckets, where = _features(texts, longest, len(gains))
            n = np.bincount(where, minlength=batch.num_rows)
            total = np.bincount(where, gains[buckets], batch.num_rows).astype(np.int64)
            columns = [pa.array(c, pa.int64()) for c in (texts.n_words, n, total // np.maximum(n, 1))]
            yield pa.record_batch([batch.column("row"), *columns], ["row", "n_words", "n_features", "weight"])

    schema = StructType([narrow.schema["row"], *StructType.fromDDL("n_words long, n_features long, weight long")])
    return narrow.mapInArrow(weigh, schema)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Noise in thousandths, fixed by ``key`` and ``seed``."""
    code = F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256)
    share = (F.conv(F.substring(code, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0 ** 32)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def cutoff(rows: DataFrame, percent: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, tuple | None]:
    """How many rows are ``percent`` of all, rounded down, and the (score, id) of the last of them
    by highest ``score``, then smallest ``id``."""
    near = [min(1.0, max(0.0, 1 - percent / 100 + side / accuracy)) for side in (-1, 1)]
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("score", near, accuracy).alias("near")).first()
    wanted = found.n * percent // 100
    if not wanted:
        return 0, None
    low, high = found.near
    step = high - low + 1
    while True:
        above, reached = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            break
        low, high, step = low - step * (reached < wanted), high + step * (above >= wanted), step * 2
    bracket = rows.where(F.col("score").between(low, high)).select("score", "id")
    last = global_position(bracket, [F.col("score").desc(), F.col("id").asc()], "place").where(F.col("place") == wanted - above)
    return wanted, tuple(last.select("score", "id").first())


def draw(scored: DataFrame, least_words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """Add ``rank`` (1, 2, ... for drawn rows, else null) to stored rows with ``score``, ``id``, ``n_words``."""
    may = F.col("n_words") >= least_words
    wanted, last = cutoff(scored.where(may), percent)
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, key = last
    up_to = F.col("id").isNull() if key is None else F.coalesce(F.col("id") <= F.lit(key), F.lit(True))
    taken = may & ((F.col("score") > score) | ((F.col("score") == score) & up_to))
    ranked = global_position(scored.where(taken), [F.col("score").desc(), F.col("id").asc()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~taken).withColumn("rank", F.lit(None).cast("long")))


def score_documents(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` (without text, as struct ``row``) with ``id``, ``weight`` and ``score``, stored."""
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    key = F.col(f"row.`{doc_id}`")
    return keep(with_weights(docs, gains, text, longest).withColumn("id", key)
                .withColumn("score", F.col("weight") + gumbel_noise(key, seed)), "target-sampling")


def resample(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
             least_words: int = LEAST_WORDS, percent: int = PERCENT, **options) -> DataFrame:
    """The drawn documents, whole, as struct ``doc`` with ``rank`` and ``weight``."""
    whole = docs.select(F.struct("*").alias("doc"), F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    target = target.select(F.col(f"`{text}`").alias("text"))
    ranked = draw(score_documents(whole, target, "id", **options), least_words, percent)
    return ranked.where("rank is not null").select("row.doc", "rank", "weight")


def document_sample(spark: SparkSession, base: str) -> DataFrame:
    """Weight of every document towards the benchmark texts, and its rank among the drawn tenth."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{base}/benchmark.parquet")
    return draw(score_documents(docs, target)).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
