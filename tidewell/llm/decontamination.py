"""Benchmark decontamination by greedy string tiling.

Which documents and benchmark items to compare comes from a join on shared seeds (runs of
``SEED`` words). For each pair, matching runs of words are found by running Karp-Rabin: hashes of
all windows of one length are compared at once, the longest that match are marked, marked words
match no more, and shorter windows follow. So a passage is found whatever order its parts stand
in. A pair counts as a leak if the marked runs cover at least ``COVERAGE`` of the item's words.

Documents that share no seed with any item are set aside in the first pass: a bit map of the
items' seeds, of fixed size, goes to all tasks. It may let others pass, which the join then drops.

Words are compared without case (A-Z) and punctuation around them. Items of fewer than ``SEED``
words cannot leak; missing and empty texts match nothing. Repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.store import keep, row_and
from tidewell.llm.words import Texts, as_long, chunks, filter_bits, lists, may_hold, prefix_hashes, range_hashes, windows

SEED = 5
COVERAGE = 0.5
_EDGE = b".,;:!?\"'()[]{}"


def _word_codes(texts: Texts) -> np.ndarray:
    """Hashes of the words without the punctuation around them; a word of punctuation keeps it."""
    start, end = texts.start.copy(), texts.end.copy()
    edge = np.isin(np.arange(256), list(_EDGE))[texts.data]
    for _ in range(8):
        more = (end - start > 1) & edge[np.maximum(end - 1, 0)]
        end -= more
        less = (end - start > 1) & edge[start]
        start += less
        if not (more.any() or less.any()):
            break
    texts.start, texts.end = start, end
    return texts.word_hashes()


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = Texts(batch.column("text"), lower=True)
        hashes, begins = windows(_word_codes(texts), texts.first, SEED)
        of = np.repeat(np.arange(len(batch)), np.diff(begins))
        yield pa.record_batch([batch.column("item").take(pa.array(of)), pa.array(as_long(hashes))], ["item", "seed"])


def _matches(item: np.ndarray, text: np.ndarray, used: list[np.ndarray], sums: list[np.ndarray], size: int) -> list[tuple]:
    """Starts of equal unmarked runs of ``size`` words: (in the item, all in the text)."""
    starts, codes = [], []
    for words, marked, total in zip((item, text), used, sums):
        count = np.concatenate([[0], np.cumsum(marked)])
        start = np.arange(len(words) - size + 1)
        start = start[count[start + size] == count[start]]
        starts.append(start)
        codes.append(range_hashes(total, start, start + size))
    order = np.argsort(codes[1], kind="stable")
    at, end = (np.searchsorted(codes[1][order], codes[0], side) for side in ("left", "right"))
    return [(i, starts[1][order[a:b]]) for i, a, b in zip(starts[0].tolist(), at.tolist(), end.tolist()) if b > a]


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED) -> int:
    """Words of ``item`` covered by a greedy tiling with runs of ``text`` (arrays of word hashes)."""
    used = [np.zeros(len(item), bool), np.zeros(len(text), bool)]
    sums = [prefix_hashes(item), prefix_hashes(text)]
    longest = min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest  # the longest match is found by halving: shorter runs match where it does
        while low < high:
            size = (low + high + 1) // 2
            low, high = (size, high) if _matches(item, text, used, sums, size) else (low, size - 1)
        longest = low
        if longest < least:
            break
        for i, places in _matches(item, text, used, sums, longest):
            if used[0][i:i + longest].any():
                continue
            for j in places.tolist():
                if not used[1][j:j + longest].any() and (item[i:i + longest] == text[j:j + longest]).all():
                    used[0][i:i + longest] = used[1][j:j + longest] = True
                    break
        longest -= not _matches(item, text, used, sums, longest)
    return int(used[0].sum())


def _tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sides = []
        for column in ("item_text", "text"):
            texts = Texts(batch.column(column), lower=True)
            codes = _word_codes(texts)
            sides.append([codes[a:b] for a, b in zip(texts.first[:-1], texts.first[1:])])
        covered = [tile(item, _near(item, text)) for item, text in zip(*sides)]
        yield pa.record_batch([batch.column("number"), batch.column("item"), pa.array(covered, pa.int64()),
                               pa.array([len(i) for i in sides[0]], pa.int64())], ["number", "item", "covered", "item_words"])


def _near(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The text with every stretch that holds no seed of the item cut down to one word that matches nothing."""
    ends = np.array([0, len(text)])
    hashes = windows(text, ends, SEED)[0]
    shared = np.flatnonzero(np.isin(hashes, windows(item, np.array([0, len(item)]), SEED)[0]))
    inside = np.zeros(len(text) + 1, np.int64)
    np.add.at(inside, shared, 1)
    np.add.at(inside, shared + SEED, -1)
    use = np.cumsum(inside)[:-1] > 0
    border = ~use & np.concatenate([[False], use[:-1]])
    return np.where(use, text, np.uint64(0))[use | border]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", coverage: float = COVERAGE) -> tuple[DataFrame, DataFrame]:
    """Leaks and the documents they can be in.

    First: (number, item, covered, item_words), a row per leaking pair. Second: (number, row), the
    rows of ``docs`` that share a seed with the benchmark, as structs.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    kind = items.schema["item"].dataType.simpleString()
    seeds = keep(items.mapInArrow(_seeds, f"item {kind}, seed long").distinct(), "benchmark-seeds")
    sent = docs.sparkSession.sparkContext.broadcast(filter_bits(seeds.select("seed")))

    def with_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = Texts(batch.column("text"), lower=True)
            hashes, begins = windows(_word_codes(texts), texts.first, SEED)
            known = np.flatnonzero(may_hold(sent.value, hashes))
            begins = np.searchsorted(known, begins)
            rows = pa.record_batch([batch.column("row"), batch.column("text"), lists(as_long(hashes[known]), begins)],
                                   ["row", "text", "seeds"])
            yield rows.filter(pa.array(np.diff(begins) > 0))

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    near = keep(rows.mapInArrow(with_seeds, row_and(rows, "text string, seeds array<long>"))
                .withColumn("number", F.monotonically_increasing_id()), "seeded-documents")
    pairs = (near.select("number", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed")
             .select("number", "item").distinct())
    compared = (pairs.join(items.where("item is not null").withColumnRenamed("text", "item_text"), "item")
                .join(near.select("number", "text"), "number").select("number", "item", "item_text", "text"))
    leaks = (compared.mapInArrow(_tile_pairs, f"number long, item {kind}, covered long, item_words long")
             .where(F.col("covered") >= coverage * F.col("item_words")).distinct())
    return leaks, near.select("number", "row")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks, near = find_leaks(docs, benchmark, **options)
    text = options.get("text", "text")
    codes = lambda column: [F.xxhash64(column).alias("code"), F.length(column).alias("size")]
    leaking = near.join(leaks.select("number").distinct(), "number").select(*codes(F.col(f"row.`{text}`"))).distinct()
    rows = docs.select(F.struct("*").alias("row")).select("row", *codes(F.col(f"row.`{text}`")))
    return rows.join(leaking, ["code", "size"], "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's words they cover."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    leaks, near = find_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return (leaks.join(near.select("number", "row.doc_id"), "number")
            .select("doc_id", F.col("item").alias("item_id"), "covered", "item_words",
                    (F.col("covered") / F.col("item_words")).alias("coverage")))
