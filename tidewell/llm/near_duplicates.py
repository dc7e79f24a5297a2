"""Near-duplicate documents: a Jaccard join on five-word shingles with adaptive prefixes.

Two documents link when their shingle sets have a Jaccard similarity of at least
``SIMILARITY``. The shingles of every set are taken in one order for the whole corpus, rare
ones first. Sets that link must share at least L of their first
``size - ceil(SIMILARITY * size) + L`` shingles. Each document takes the L that promises the
least work: a longer prefix costs index rows, and a higher L spares comparisons when its
shingles are frequent. A pair is compared only if it shares as many prefix shingles as the
smaller L of the two asks for. Of these, the first L stand so early in both sets that enough
shingles for ``SIMILARITY`` can follow; shared shingles at later places don't count, which
keeps documents apart that have a common passage and little else.

The result is the component of every document, not all pairs. Groups with thousands of near
copies therefore never become pairs: at first each document is compared only with ``LEADERS``
others, those that lead most of its shared shingles. The first leader of a shingle is the document
that has the fewest rarer ones for its size: among edited copies, the original. The exact join
follows, for the pairs whose documents are still in different components.

Letters A-Z are lower-cased. A text of fewer than five words is one shingle. Missing texts
and texts without words have no shingles and link with nothing. Rows without an id get no
component. Rows that repeat an id are one document that has the links of all its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.store import keep
from tidewell.llm.words import Texts, as_long, chunks, filter_bits, lists, may_hold, windows
from tidewell.operators.graph import Graph, connected_components

SHINGLE = 5
SIMILARITY = 75  # per cent
MAX_SHARED = 8  # largest L
LEADERS = 2
CELLS = 1 << 20  # counters of the frequency estimate: 4 MB, whatever the corpus
CELL_BLOCKS = 16


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    texts = Texts(column, lower=True)
    words = texts.word_hashes()
    hashes, begins = windows(words, texts.first, size)
    sets = []
    for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
        if a == b and texts.n_words[i]:
            own = words[texts.first[i]:texts.first[i + 1]]
            sets.append(windows(own, np.array([0, len(own)]), len(own))[0])
        else:
            sets.append(np.unique(hashes[a:b]))
    return sets


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in chunks(batches):
        counts += np.bincount(_cell(Texts(batch.column(0), lower=True).window_hashes(SHINGLE)[0]), minlength=CELLS)
    for i, part in enumerate(counts.reshape(CELL_BLOCKS, -1)):
        yield pa.record_batch([pa.array([i], pa.int32()), pa.array([part.tobytes()])], ["block", "counts"])


def _add_cells(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int64) for x in table.column("counts"))
    return pa.table({"block": table.column("block")[:1], "counts": [total.tobytes()]})


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """About how often each shingle occurs: one counter per cell of hashes, over all texts."""
    schema = "block int, counts binary"
    parts = texts.mapInArrow(_count_cells, schema).groupBy("block").applyInArrow(_add_cells, schema).collect()
    cells = {p["block"]: np.frombuffer(p["counts"], np.int64) for p in parts}
    return np.concatenate([cells[i] for i in range(CELL_BLOCKS)]) if cells else np.zeros(CELLS, np.int64)


def _prefix(shingles: np.ndarray, cells: np.ndarray, mean: float) -> tuple[np.ndarray, int]:
    """The document's prefix and its L."""
    n = len(shingles)
    often = np.maximum(cells[_cell(shingles)] / (2 * mean + 16), 1)
    if (often > 1).any():
        order = np.argsort(np.log2(often).astype(np.int8), kind="stable")
        shingles, often = shingles[order], often[order]
    shortest = n - (SIMILARITY * n + 99) // 100 + 1
    lengths = np.arange(shortest, min(shortest + MAX_SHARED - 1, n) + 1)
    partners = np.cumsum((often - 1) * (2 * mean + 16))[lengths - 1]
    shared = np.arange(1, len(lengths) + 1)
    best = int(np.argmin(lengths + partners / shared))
    return shingles[:lengths[best]], best + 1


def _index(texts: DataFrame) -> DataFrame:
    """id, n_shingles, code (equal for equal sets), shared (the L) and prefix, in order, of every row (id, text)."""
    cells = shingle_frequencies(texts.select("text"))
    mean = float(cells.mean())
    sent = texts.sparkSession.sparkContext.broadcast(cells.astype(np.int32) if cells.max() < 2**31 else cells)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingle_sets(batch.column("text"))
            found = [_prefix(s, sent.value, mean) if len(s) else (s, 0) for s in sets]
            codes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            begins = np.concatenate([[0], np.cumsum([len(p) for p, _ in found])])
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch(
                [batch.column("id"), pa.array(sizes), pa.array(codes, pa.binary()), pa.array([k for _, k in found], pa.int32()),
                 lists(as_long(np.concatenate([p for p, _ in found])), begins)],
                ["id", "n_shingles", "code", "shared", "prefix"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(build, f"id {kind}, n_shingles long, code binary, shared int, prefix array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text_a"):
        # A text that is in many pairs is cut into shingles once.
        left, right = (batch.column(c).dictionary_encode() for c in ("text_a", "text_b"))
        sets_a, sets_b = shingle_sets(left.dictionary), shingle_sets(right.dictionary)
        pairs = ((sets_a[i], sets_b[j]) for i, j in zip(left.indices.to_numpy(), right.indices.to_numpy()))
        common = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in pairs]
        yield batch.select(["a", "b"]).filter(pa.array([100 * c >= SIMILARITY * (n - c) for c, n in common]))


def _texts_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts in these pairs, and few others: a bit map of fixed size spares moving the rest."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id"))
    sent = texts.sparkSession.sparkContext.broadcast(filter_bits(ids))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = may_hold(sent.value, batch.column("hash").to_numpy().view(np.uint64))
            yield batch.select(["id", "text"]).filter(pa.array(known))

    kind = texts.schema["id"].dataType.simpleString()
    return texts.withColumn("hash", F.xxhash64("id")).mapInArrow(choose, f"id {kind}, text string")


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts (id, text) are similar enough, by their whole shingle sets."""
    kind = texts.schema["id"].dataType.simpleString()
    pairs = keep(pairs.select("a", "b").distinct(), "pairs")
    texts = _texts_of(pairs, texts)
    both = (pairs
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_compare, f"a {kind}, b {kind}")


def _leader_pairs(index: DataFrame, turn: int) -> DataFrame:
    """For every document the one leader, of another component, that it shares most prefix shingles with."""
    rare = F.lit(0) if turn else F.round(F.col("place") / F.col("size"), 2)
    rank = F.struct(rare, F.xxhash64("component", F.lit(turn)), "component", "id")
    leaders = index.groupBy("shingle").agg(F.min(rank).alias("lead"))
    return (index.join(leaders, "shingle").where(F.col("component") != F.col("lead.component"))
            .groupBy(F.col("id").alias("a"), F.col("lead.id").alias("b")).count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))


def _exact_pairs(index: DataFrame) -> DataFrame:
    """All pairs from different components that share enough prefix shingles to be similar."""
    mixed = (index.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("shingle"))
    rows = index.join(mixed, "shingle")
    a, b = (rows.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "size", "shared", "place")])
            for side in "ab")
    # Similar sets have ``common`` shingles in common. Behind the L-th of them, common - L more must find room in both.
    common = f"ceil({SIMILARITY} * (size_a + size_b) / {100 + SIMILARITY})"
    room = f"least(size_a - place_a, size_b - place_b) >= {common} - least(shared_a, shared_b)"
    return (a.join(b, "shingle").where("component_a < component_b")
            .where(f"100 * size_a >= {SIMILARITY} * size_b and 100 * size_b >= {SIMILARITY} * size_a and {room}")
            .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.least("shared_a", "shared_b")).alias("least_shared"))
            .where("n >= least_shared"))


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component): one row per row of ``docs``; component is the smallest linked id."""
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sets = keep(_index(texts), "shingle-prefixes")
    # Equal sets link without a comparison; one of each goes on.
    same = sets.where("id is not null and code is not null").groupBy("code").agg(F.min("id").alias("component"))
    copies = sets.join(same, "code").select(F.col("id").alias("a"), F.col("component").alias("b"))
    firsts = same.select(F.col("component").alias("id")).distinct()
    of_shingle = Window.partitionBy("shingle")
    common = (sets.where("id is not null").join(firsts, "id", "left_semi")
              .select("id", F.col("n_shingles").cast("int").alias("size"), "shared", F.posexplode("prefix").alias("place", "shingle"))
              .withColumn("place", F.col("place") + 1)
              .withColumn("low", F.min("id").over(of_shingle)).withColumn("high", F.max("id").over(of_shingle)))
    index = keep(common.where("low != high").drop("low", "high"), "shared-shingles")
    alone = index.withColumn("component", F.col("id"))
    led = _leader_pairs(alone, 0)
    for turn in range(1, LEADERS):
        led = led.union(_leader_pairs(alone, turn))
    links = keep(linked(led, texts), "links")
    placed = index.join(_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = linked(_exact_pairs(placed), texts)
    components = _components(keep(links.union(more).union(copies), "links"))
    return (sets.join(components, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of the ids in links (a, b)."""
    vertices = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return connected_components(Graph(vertices, links.select(F.col("a").alias("src"), F.col("b").alias("dst"))))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.
    Of rows that repeat an id one stays; rows without an id all stay."""
    found = near_duplicate_components(docs, doc_id, text)
    dropped = found.where("component != id").select(F.col("id").alias(doc_id)).distinct()
    unnamed = docs.where(F.col(doc_id).isNull())
    return docs.where(F.col(doc_id).isNotNull()).join(dropped, doc_id, "left_anti").dropDuplicates([doc_id]).unionByName(unnamed)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct shingles of every document, and the smallest id among its near duplicates."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return near_duplicate_components(docs).select(F.col("id").alias("doc_id"), "n_shingles",
                                                  F.col("component").alias("component_id"))
