"""Language-model scores: prediction by partial matching over the bytes of texts.

The model is a trie of byte contexts. For every context of up to ``ORDER`` bytes, running across
words from the start of the text, it knows how often each byte followed in texts of the same
language (any column can take that part). A byte takes its probability from the longest context
in which it was seen; each shorter step costs the escape probability of the context left behind
(distinct followers / (occurrences + distinct followers)), and bytes seen in a longer context are
excluded below. A text's score is the log10 probability of its bytes and of its end.

All counts cover all training texts, and none is left out. They are gathered per distinct string
of ``ORDER`` bytes and the next; each of these gets its code length once, in groups that share
the last ``SHARED`` bytes of context and so have all longer contexts at hand. Texts add up the
code lengths of their strings. The ``COMMON`` most frequent ones are sent to all tasks, the others
meet their texts in a join. Words are counted, and meet their texts, in the same way.

Letters A-Z are lower-cased. Missing text counts as empty; its only token is the end. Equal
rows are scored alike and all returned. In a language without training texts, a missing one
included, every byte is equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.store import keep, row_and
from tidewell.llm.words import Texts, as_long, byte_codes, chunks, prefix_hashes, range_hashes

ORDER = 5
SHARED = 3
COMMON = 1 << 19
BUCKET = 1 << 18  # strings whose code lengths are found together, about
HELD = 1 << 21  # strings that a task counts before it passes them on
TEXT_END = 0xFF  # not a byte of UTF-8
GROUPS = 1 << 12  # languages are told apart by so many codes
_GROUP_BITS, _TRAINED = np.uint64(48), np.uint64(1 << 60)  # above the bytes of a context and its follower


def byte_strings(texts: Texts, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end of these texts: which text, and language, ``ORDER`` bytes of context
    and the byte packed into one number, the byte lowest. A text starts after ends."""
    lengths = np.diff(texts.offsets)
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    data = np.full(len(text), TEXT_END, np.uint64)
    data[np.arange(len(texts.data)) + np.repeat(np.arange(len(lengths)), lengths)] = texts.data
    place = np.arange(len(data)) - (texts.offsets[:-1] + np.arange(len(lengths)))[text]
    packed = data | group.astype(np.uint64)[text] << _GROUP_BITS
    for k in range(1, ORDER + 1):
        back = np.full(len(data), TEXT_END, np.uint64)
        back[k:] = data[:-k]
        back[place < k] = TEXT_END
        packed |= back << np.uint64(8 * k)
    return text, packed


def _mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1 | GROUPS - 1 << 48


def _cut(packed: np.ndarray, order: int) -> np.ndarray:
    """Language, the last ``order`` bytes of context, and the byte."""
    return packed & np.uint64(_mask(order))


def _add(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their numbers."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first)


def _counter(strings: Callable[[Texts, np.ndarray], tuple[np.ndarray, np.ndarray]], lower: bool):
    """Counts packed strings in batches (text, group, trained)."""
    def rows(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        known = np.where(keys & _TRAINED, n, 0)
        return pa.record_batch([pa.array(as_long(keys & ~_TRAINED)), pa.array(n), pa.array(known)], ["key", "n", "known"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chunks(batches):
            text, keys = strings(Texts(batch.column("text"), lower), batch.column("group").to_numpy())
            trained = batch.column("trained").to_numpy(zero_copy_only=False)
            held.append(np.unique(keys | np.where(trained, _TRAINED, np.uint64(0))[text], return_counts=True))
            size += len(held[-1][0])
            if size > HELD:
                held = [_add(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > HELD // 2:
                    yield rows(*held[0])
                    held, size = [], 0
        if held:
            yield rows(*_add(*map(np.concatenate, zip(*held))))
    return count


def _count(texts: DataFrame, strings: Callable, lower: bool, name: str) -> DataFrame:
    """(key, n, known): occurrences of every string in all texts, and in the trained ones."""
    return keep(texts.select("text", "group", "trained").mapInArrow(_counter(strings, lower), "key long, n long, known long")
                .groupBy("key").agg(F.sum("n").alias("n"), F.sum("known").alias("known")), name)


def word_keys(texts: Texts, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word and end of these texts: which text, and what the word is known by; 0 is the end."""
    n = len(texts.n_words)
    keys = np.concatenate([texts.word_hashes() & ~_TRAINED, np.zeros(n, np.uint64)])
    return np.concatenate([np.repeat(np.arange(n), texts.n_words), np.arange(n)]), keys


@dataclass
class Level:
    """Contexts of one length, sorted, and their followers.

    total, kinds: occurrences and distinct followers; below: occurrences of these followers after
    the context that is one byte shorter.
    """

    followers: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    below: np.ndarray


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each key, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def with_levels(levels: list[Level], packed: np.ndarray, n: np.ndarray, order: int) -> list[Level]:
    """The trie with its levels up to ``order``, out of strings and their occurrences in training."""
    levels = list(levels)
    for depth in range(len(levels), order + 1):
        keys, counts = _add(_cut(packed, depth), n)
        contexts, at, kinds = np.unique(keys >> np.uint64(8), return_inverse=True, return_counts=True)
        shorter = levels[-1].counts[_find(levels[-1].followers, _cut(keys, depth - 1))[0]] if depth and len(keys) else np.zeros(len(keys))
        levels.append(Level(keys, counts, contexts, np.bincount(at, counts, len(contexts)), kinds, np.bincount(at, shorter, len(contexts))))
    return levels


def log_probabilities(levels: list[Level], packed: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after its context (see ``byte_strings``)."""
    score = np.zeros(len(packed))
    left = np.arange(len(packed))  # not found yet
    gone_n, gone_kinds = np.zeros(len(packed)), np.zeros(len(packed))  # excluded at the next level
    for order in range(len(levels) - 1, -1, -1):
        level = levels[order]
        keys = _cut(packed[left], order)
        context, there = _find(level.contexts, keys >> np.uint64(8))
        now, keys, context = left[there], keys[there], context[there]
        kinds = level.kinds[context] - gone_kinds[now]
        whole = level.total[context] - gone_n[now] + kinds
        at, seen = _find(level.followers, keys)
        score[now[seen]] += np.log10(level.counts[at[seen]] / whole[seen])
        missed = ~seen & (whole > 0)
        score[now[missed]] += np.log10(kinds[missed] / whole[missed])
        gone_n[now], gone_kinds[now] = level.below[context], level.kinds[context]
        found = np.zeros(len(packed), bool)
        found[now[seen]] = True
        left = left[~found[left]]
    score[left] -= np.log10(256 - gone_kinds[left])
    return score


def string_scores(texts: DataFrame, lower: bool = True) -> DataFrame:
    """(key, n, score): log10 probability of every byte string in rows (text, group, trained), under
    a model of the trained rows of its group, and its occurrences in all rows."""
    counts = _count(texts, byte_strings, lower, "contexts")
    # The strings of SHARED bytes that languages have: few, whatever the corpus.
    short = (counts.where("known > 0").groupBy(F.col("key").bitwiseAND(F.lit(_mask(SHARED - 1))).alias("key"))
             .agg(F.sum("known").alias("known")).toPandas())
    sent = texts.sparkSession.sparkContext.broadcast(
        with_levels([], short["key"].to_numpy(np.int64).view(np.uint64), short["known"].to_numpy(np.int64), SHARED - 1))

    def score(table: pa.Table) -> pa.Table:
        keys, known = table.column("key").to_numpy().view(np.uint64), table.column("known").to_numpy()
        levels = with_levels(sent.value, keys[known > 0], known[known > 0], ORDER)
        return pa.table({"key": table.column("key"), "n": table.column("n"), "score": log_probabilities(levels, keys)})

    context = F.xxhash64(F.col("key").bitwiseAND(F.lit(_mask(SHARED) - 255)))
    buckets = max(256, counts.count() // BUCKET)
    return keep(counts.groupBy(F.pmod(context, F.lit(buckets)).alias("bucket")).applyInArrow(score, "key long, n long, score double"),
                "code-lengths")


def _most_common(table: DataFrame) -> dict[str, np.ndarray]:
    """The rows (key, n, ...) with the highest n, ``COMMON`` at most, sorted by key."""
    sizes = table.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().orderBy(F.desc("size")).collect()  # 64 rows at most
    total, least = 0, 64
    for r in sizes:
        total += r["count"]
        if total > COMMON:
            break
        least = r["size"]
    rows = table.where(F.floor(F.log2("n")) >= least).drop("n").toArrow()
    order = np.argsort(rows.column("key").to_numpy())
    return {c: rows.column(c).to_numpy()[order] for c in rows.column_names}


def add_up(texts: DataFrame, tables: list[tuple[Callable, DataFrame]], lower: bool = True) -> DataFrame:
    """Every row (row, text, group) with n_tokens and the sums of its strings' values.

    tables: how to get a text's strings, and their values (key, n, and columns to sum).
    """
    values = [c for _, table in tables for c in table.columns if c not in ("key", "n")]
    sent = texts.sparkSession.sparkContext.broadcast([_most_common(t) for _, t in tables])
    ways = [strings for strings, _ in tables]
    names = ["row", "code", "kind", "key", "times", "n_tokens", *values]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row for its common strings together, and one for each other string."""
        for batch in chunks(batches):
            texts, group = Texts(batch.column("text"), lower), batch.column("group").to_numpy()
            n_texts = len(texts.n_words)
            code = as_long(range_hashes(prefix_hashes(byte_codes(texts.data)), texts.offsets[:-1], texts.offsets[1:]))
            sums = {c: np.zeros(n_texts) for c in values}
            for way, (strings, common) in enumerate(zip(ways, sent.value)):
                text, keys = strings(texts, group)
                different, same = np.unique(as_long(keys), return_inverse=True)
                at, there = _find(common["key"], different)
                for c in common.keys() - {"key"} if there.any() else ():
                    sums[c] += np.bincount(text, np.where(there, common[c][at], 0)[same], n_texts)
                rare = ~there[same]
                of, which = text[rare], same[rare]
                pairs, times = np.unique(of * len(different) + which, return_counts=True)
                of, which = np.divmod(pairs, max(len(different), 1))
                none = pa.nulls(len(pairs))
                yield pa.record_batch(
                    [batch.column("row").take(pa.array(of)), pa.array(code[of]), pa.array(np.full(len(of), way, np.int32)),
                     pa.array(different[which]), pa.array(times), none.cast(pa.int64()), *[none.cast(pa.float64()) for _ in values]], names)
            yield pa.record_batch(
                [batch.column("row"), pa.array(code), pa.array(np.full(n_texts, -1, np.int32)), pa.array(code), pa.array(np.zeros(n_texts, np.int64)),
                 pa.array(texts.n_words + 1), *[pa.array(sums[c]) for c in values]], names)

    parts = texts.select("row", "text", "group").mapInArrow(
        add, row_and(texts, "code long, kind int, key long, times long, n_tokens long, " + ", ".join(f"{c} double" for c in values)))
    known = None
    for way, (_, table) in enumerate(tables):
        table = table.select(F.lit(way).alias("kind"), "key", *[F.col(c).alias(f"one_{c}") for c in values if c in table.columns])
        known = table if known is None else known.unionByName(table, allowMissingColumns=True)
    sums = parts.join(known, ["kind", "key"], "left").groupBy("row", "code").agg(
        F.count("n_tokens").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        *[F.sum(F.coalesce(c, F.col("times") * F.col(f"one_{c}"), F.lit(0.0))).alias(c) for c in values])
    return sums.select("row", *[(F.col(c) / F.col("copies")).alias(c) for c in ("n_tokens", *values)],
                       F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("col")


def score_texts(docs: DataFrame, trained: str, text: str = "text", language: str = "lang") -> DataFrame:
    """Score all rows with a model of those for which the SQL condition ``trained`` holds.

    Returns the other columns of ``docs`` as struct ``row`` with n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (words by their smoothed frequency) and score, both log10.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    texts = docs.select(others.alias("row"), F.col(text).alias("text"), F.coalesce(F.expr(trained), F.lit(False)).alias("trained"),
                        F.pmod(F.xxhash64(F.col(language)), F.lit(GROUPS)).cast("int").alias("group"))
    words = _count(texts, word_keys, True, "word-counts")
    total, size = words.agg(F.sum("known"), F.count_if(F.col("known") > 0)).first()
    total, size = total or 0, size or 0
    base = -math.log10(total + size + 1)
    of_words = words.select("key", "n", (F.col("known") > 0).cast("double").alias("n_known"),
                            F.log10(F.col("known") + 1).alias("base"))
    return add_up(texts, [(word_keys, of_words), (byte_strings, string_scores(texts))]).select(
        "row", F.col("n_tokens").cast("long"), F.round("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("n_tokens") * base).alias("base_score"), "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every document under a model of six sevenths of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = (spark.read.parquet(f"{base}/documents.parquet")
            .select("doc_id", "lang", F.coalesce(part, F.lit(False)).alias("held_out"), "text"))
    return score_texts(docs, "not held_out").select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens",
                                                    "base_score", "score")
