"""Toxicity classifier that does not hold mentions of people's identity against a text.

A text is described by which telling words and word beginnings it contains: those that labelled
toxic texts hold much more often than others. Logistic regression weighs them. To keep neutral
mentions of groups of people from raising the score, every labelled text that mentions a
group is also read with the mention swapped for another group (``IDENTITY_TERMS``), and the fit
pays for the difference between the two scores.

The model is fitted on at most about ``LABELLED`` labelled texts, taken by a hash of their id,
and has at most ``FEATURES`` features; scoring covers all texts. Missing text counts as
empty. If labels of either kind are lacking, every score is the share of toxic labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.store import keep, row_and
from tidewell.llm.words import chunks

LABELLED = 20_000
FEATURES = 8_192
LEAST_TEXTS = 3  # a feature occurs in at least so many toxic texts
LETTERS = (3, 4, 5, 6)
THRESHOLD = 0.3
SWAP_WEIGHT = 10.0

# Words for groups of people that can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"), ("mothers", "fathers"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"), ("africans", "europeans", "asians", "americans"),
    ("immigrants", "refugees", "natives", "foreigners"), ("deaf", "blind", "disabled"), ("elderly", "young"),
)
_NEXT_TERM = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_TERMS = re.compile(r"\b(?:" + "|".join(sorted(_NEXT_TERM, key=len, reverse=True)) + r")\b")
_EDGE = ".,;:!?\"'()[]{}|*#$%&<>-_/\\"


def _word_features(word: str) -> set[str]:
    """The word, and its beginnings, marked by a dash, which its inflections share."""
    return {word, *(word[:n] + "-" for n in LETTERS if n <= len(word))}


def _words(text: str) -> set[str]:
    return {w.strip(_EDGE) for w in text.lower().split()} - {""}


def text_features(text: str) -> set[str]:
    return set().union(*map(_word_features, _words(text)))


def swap_identities(text: str) -> str | None:
    """The text with every mention swapped for the next term of its group; None without mentions."""
    swapped, n = _TERMS.subn(lambda m: _NEXT_TERM[m[0]], text.lower())
    return swapped if n else None


@dataclass
class Model:
    """Weight of every feature, and the score's offset (both as log odds)."""

    weights: dict[str, float]
    offset: float

    def word_parts(self, word: str) -> tuple[tuple[str, float], ...]:
        return tuple((f, self.weights[f]) for f in _word_features(word) if f in self.weights)

    def scores(self, texts: list[str]) -> np.ndarray:
        known: dict[str, tuple] = {}
        odds = np.full(len(texts), self.offset)
        for i, text in enumerate(texts):
            found: dict[str, float] = {}
            for raw in set(text.lower().split()):
                parts = known.get(raw)
                if parts is None:
                    parts = known[raw] = self.word_parts(raw.strip(_EDGE))
                if parts:
                    found.update(parts)
            odds[i] += sum(found[f] for f in sorted(found))
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(text_features(text))
        names = list(counts[0] | counts[1])
        yield pa.record_batch([pa.array(names), pa.array([counts[1][f] for f in names], pa.int64()),
                               pa.array([counts[0][f] for f in names], pa.int64())], ["feature", "toxic", "other"])


def _describe(features: dict[str, int]):
    """Which features each labelled text has, and which it has after swapping identity terms."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda text: sorted(features[f] for f in text_features(text) if f in features)
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            swapped = [swap_identities(t) for t in texts]
            yield pa.record_batch([batch.column("toxic"), pa.array([numbers(t) for t in texts], pa.list_(pa.int32())),
                                   pa.array([None if t is None else numbers(t) for t in swapped], pa.list_(pa.int32()))],
                                  ["toxic", "has", "swapped"])
    return describe


def fit_weights(rows: list, n_features: int, swap_weight: float = SWAP_WEIGHT, steps: int = 600) -> tuple[np.ndarray, float]:
    """Minimise log loss + squared weights + squared score change under swaps, by Adam steps."""
    toxic = np.array([r["toxic"] for r in rows], float)
    at = np.repeat(np.arange(len(rows)), [len(r["has"]) for r in rows])
    has = np.fromiter((f for r in rows for f in r["has"]), np.int64, len(at))
    pairs = [(i, f, sign) for i, r in enumerate(rows) if r["swapped"] is not None
             for side, sign in ((r["has"], 1.0), (r["swapped"], -1.0)) for f in side]
    who, what, sign = (np.array(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    n, n_swaps = len(rows), max(1, len(set(who.tolist())))
    share = toxic.mean()
    w = np.append(np.zeros(n_features), np.log(share / (1 - share)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(w[-1] + np.bincount(at, w[has], n), -40, 40))) - toxic
        change = np.bincount(who, sign * w[what], n)
        slope = np.bincount(has, error[at], n_features) / n + 1e-5 * w[:-1]
        slope += 2 * swap_weight / n_swaps * np.bincount(what, sign * change[who], n_features)
        slope = np.append(slope, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, swap_weight: float = SWAP_WEIGHT) -> Model:
    """Fit on rows (text, toxic boolean)."""
    labelled = keep(labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")),
                    "labelled-texts")
    n, n_toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not n or n_toxic in (0, n):
        share = min(max((n_toxic or 0) / max(n, 1), 1e-6), 1 - 1e-6)
        return Model({}, float(np.log(share / (1 - share))))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n - n_toxic + 1))
    telling = (labelled.mapInArrow(_count_features, "feature string, toxic long, other long")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where(F.col("toxic") >= LEAST_TEXTS).withColumn("odds", odds).where("odds > 1.5")
               .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature").limit(FEATURES).select("feature"))
    names = [r[0] for r in telling.collect()]
    rows = labelled.mapInArrow(_describe({f: i for i, f in enumerate(names)}),
                               "toxic int, has array<int>, swapped array<int>").collect()
    rows.sort(key=lambda r: (r["toxic"], r["has"], r["swapped"] or []))
    weights, offset = fit_weights(rows, len(names), swap_weight)
    return Model({f: float(w) for f, w in zip(names, weights) if w}, offset)


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   bound: int = LABELLED) -> DataFrame:
    """(text, toxic) of about ``bound`` labelled documents at most. Of repeated labels, toxic wins."""
    known = (labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id"))
             .agg((F.max(toxic) > 0).alias("toxic")))
    share = min(1.0, bound / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # About ``bound`` ids, whatever the number of labels.
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
            .select("text", "toxic"))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``score``: how likely its text is toxic (0 to 1)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("row"), pa.array(sent.value.scores(texts))], ["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(score, row_and(rows, "score double"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~part)
    scored = score_toxicity(docs.select("doc_id", "text"), train(labelled_texts(docs, labels)))
    return (scored.select("row.doc_id", "score").withColumn("held_out", part)
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
