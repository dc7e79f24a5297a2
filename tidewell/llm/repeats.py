"""Remove long passages that occur more than once in the corpus, by a suffix sort.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the
same text or another. Sorting every suffix of a corpus would move it many times over, so only
some are sorted. Each stretch of ``LENGTH`` bytes has a mark, its ``MARK`` bytes of smallest hash,
which equal stretches have at the same place. Suffixes start at the mark and ``BEFORE`` bytes
earlier, so that every stretch holds the first ``GRAM`` bytes of one of them. Suffixes whose
first ``GRAM`` bytes occur once are dropped: short common lines lead to none.

The rest are sorted by merging. Two suffixes are compared by halving the length for which their
prefix hashes agree, then by the next byte. Equal strings are neighbours in the result. The
order of the suffixes that start one byte earlier follows by one stable sort on that byte, and
so on to the earliest string that contains the chosen place. What is found by hashes is verified
byte by byte.

Common strings would gather many suffixes in one task. Places in one text with the same bytes
around them, as in a line written a thousand times, are known to repeat, and one of them is sorted.
Where the first ``GRAM`` bytes start more than ``SORTED_TOGETHER`` suffixes of the corpus, the strings
around them are counted by their 128-bit digests instead.

Missing texts are empty. Texts that occur more than once are removed whole if they have
``LENGTH`` bytes; only one of them is sorted. Equal rows are all returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.store import keep
from tidewell.llm.words import Texts, as_long, byte_codes, chunks, prefix_hashes, range_hashes

LENGTH = 400
MARK = 64
BEFORE = (LENGTH - MARK) // 2  # bytes before a chosen place that can belong to a string with it
GRAM = LENGTH - BEFORE
SORTED_AT_ONCE = 2048
SORTED_TOGETHER = 16384

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
PLACES = pa.list_(pa.struct([("place", pa.int64()), ("gram", pa.int64()), ("often", pa.bool_())]))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, values.max(), values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[size - 1:size - 1 + n])


def chosen_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes to sort start, and the hashes of their first ``GRAM`` bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, sums = np.arange(len(data) - MARK + 1), prefix_hashes(byte_codes(data))
    hashes = range_hashes(sums, starts, starts + MARK) & np.uint64(0xFFFFFFFF << 32)
    places = _sliding_min(hashes | starts.astype(np.uint64), LENGTH - MARK + 1) & np.uint64(0xFFFFFFFF)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(places)] == text[LENGTH - 1:]
    marks = np.unique(places[whole].astype(np.int64))
    places = np.unique(np.concatenate([marks, marks - BEFORE]))
    places = places[(places >= 0) & (places + GRAM <= len(data))]
    places = places[text[places] == text[places + GRAM - 1]]
    return places, range_hashes(sums, places, places + GRAM)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = Texts(batch.column("text"))
        places, hashes = chosen_places(texts.data, texts.offsets)
        text = np.searchsorted(texts.offsets, places, "right") - 1
        yield pa.record_batch([batch.column("key").take(pa.array(text)), pa.array(places - texts.offsets[text]),
                               pa.array(as_long(hashes))], ["key", "place", "gram"])


def _common(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes the suffixes at a and b share, up to ``most``."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    for _ in range(most.bit_length()):
        middle = (low + high + 1) // 2
        same = range_hashes(sums, a, a + middle) == range_hashes(sums, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
    return low


def sort_suffixes(data: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Order of the suffixes by their first ``most`` bytes: a merge sort, all merges of a level at once."""
    sums, n = prefix_hashes(byte_codes(data)), len(starts)
    order, width, every = np.arange(n), 1, np.arange(n)
    ahead = np.concatenate([data, np.zeros(1, np.uint8)])
    while width < n:
        run = every // width
        low = np.minimum((run ^ 1) * width, n)  # where the run to merge with starts
        first, high = low.copy(), np.minimum(low + width, n)
        while (low < high).any():
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) // 2
            mine, other = starts[order[open_]], starts[order[middle]]
            shared = _common(sums, mine, other, most)
            a, b = ahead[mine + shared].astype(np.int16), ahead[other + shared].astype(np.int16)
            a[shared == most], b[shared == most] = 0, 0
            after = (b < a) | (b == a) & (run[open_] % 2 == 1)  # the left run goes first if equal
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        merged = np.empty(n, np.int64)
        merged[every - run * width + (low - first) + (run & ~1) * width] = order
        order, width = merged, 2 * width
    return order


def repeated_ranges(around: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the repeated strings around each chosen place start first and last, or -1.

    A row of ``around`` holds the bytes from ``BEFORE`` before the place on; those from ``first`` to
    ``end`` belong to the text, the others fill up."""
    n, width = around.shape
    data = around.ravel()
    base = np.arange(n) * width
    order = sort_suffixes(data, base + BEFORE, LENGTH)
    sums = prefix_hashes(byte_codes(data))
    found = np.full((n, 2), -1)
    for start in range(BEFORE, -1, -1):
        if start < BEFORE:
            order = order[np.argsort(around[order, start], kind="stable")]
        at = base[order] + start
        codes = range_hashes(sums, at, at + LENGTH)
        whole = (first[order] <= start) & (start + LENGTH <= end[order])
        same = np.flatnonzero((codes[1:] == codes[:-1]) & whole[1:] & whole[:-1])
        a, b = order[same], order[same + 1]
        new = (found[a, 1] < 0) | (found[b, 1] < 0) | (start == 0) | (found[a, 0] > start + 1) | (found[b, 0] > start + 1)
        checked = np.flatnonzero(new)
        wrong = checked[(around[a[checked], start:start + LENGTH] != around[b[checked], start:start + LENGTH]).any(axis=1)]
        rows = np.unique(np.concatenate([np.delete(a, wrong), np.delete(b, wrong)]))
        found[rows, 0] = start
        found[rows[found[rows, 1] < 0], 1] = start
    return found


def repeated_places(text: bytes, places: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Indexes of the places to go on with, one of those with the same bytes around them, and the spans
    that are known to repeat because of the others."""
    seen: dict[bytes, int] = {}
    left, spans = [], []
    for i, place in enumerate(places):
        start, end = max(place - BEFORE, 0), min(place + LENGTH, len(text))
        around = text[start:end]
        other = seen.setdefault(hashlib.blake2b(around, digest_size=16).digest(), place)
        shift = place - other
        if shift and start - shift == max(other - BEFORE, 0) and around == text[start - shift:end - shift]:
            if end - start >= LENGTH:
                spans += [(start, end), (start - shift, end - shift)]
        else:
            left.append(i)
    return left, spans


def _set_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the places still to sort and the spans known to repeat within the text."""
    for batch in chunks(batches):
        chosen, own = [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("chosen").to_pylist()):
            left, spans = repeated_places(text.encode(), [c["place"] for c in places])
            chosen.append([places[i] for i in left])
            own.append([{"start": a, "end": b} for a, b in sorted(set(spans))])
        yield pa.record_batch([batch.column("key"), batch.column("text"), pa.array(chosen, PLACES), pa.array(own, SPANS)],
                              ["key", "text", "chosen", "own"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around every place whose suffix is sorted."""
    for batch in chunks(batches):
        for key, text, chosen in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "chosen"))):
            body = text.encode()
            padded = bytes(BEFORE) + body + bytes(LENGTH)
            rare = [c for c in chosen if not c["often"]]
            for i in range(0, len(rare), SORTED_AT_ONCE):
                part = rare[i:i + SORTED_AT_ONCE]
                yield pa.record_batch(
                    [pa.array([key] * len(part), pa.binary()), pa.array([c["place"] for c in part], pa.int64()),
                     pa.array([c["gram"] for c in part], pa.int64()), pa.array([len(body)] * len(part), pa.int64()),
                     pa.array([padded[c["place"]:c["place"] + BEFORE + LENGTH] for c in part], pa.binary())],
                    ["key", "place", "gram", "size", "around"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all strings around the places whose suffixes are too many to sort."""
    for batch in chunks(batches):
        for key, text, chosen in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "chosen"))):
            body = text.encode()
            starts = sorted({s for c in chosen if c["often"]
                             for s in range(max(c["place"] - BEFORE, 0), min(c["place"], len(body) - LENGTH) + 1)})
            for i in range(0, len(starts), SORTED_TOGETHER):
                part = starts[i:i + SORTED_TOGETHER]
                digests = [hashlib.blake2b(body[s:s + LENGTH], digest_size=16).digest() for s in part]
                yield pa.record_batch([pa.array([key] * len(part), pa.binary()), pa.array(part, pa.int64()), pa.array(digests, pa.binary())],
                                      ["key", "start", "digest"])


def _counted_repeats(texts: DataFrame) -> DataFrame:
    """Spans (key, start, end) of the strings that occur twice around very common places."""
    strings = texts.where("exists(chosen, c -> c.often)").mapInArrow(_digests, "key binary, start long, digest binary")
    strings = keep(strings, "common-strings")
    at = F.struct("key", "start")
    twice = strings.groupBy("digest").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low != high").select("digest")
    return strings.join(twice, "digest").select("key", "start", (F.col("start") + LENGTH).alias("end"))


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove. Rows come sorted by gram; those with the same gram are handled together."""
    held: list[pa.RecordBatch] = []

    def spans(table: pa.Table) -> pa.RecordBatch:
        around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(len(table), -1)
        place = table.column("place").to_numpy() - BEFORE
        found = repeated_ranges(around, -place, table.column("size").to_numpy() - place)
        ok = found[:, 0] >= 0
        place = place[ok]
        keys = table.column("key").combine_chunks().filter(pa.array(ok))
        return pa.record_batch([keys, pa.array(place + found[ok, 0]), pa.array(place + found[ok, 1] + LENGTH)], ["key", "start", "end"])

    for batch in batches:
        for at in range(0, batch.num_rows, SORTED_AT_ONCE):
            held.append(batch.slice(at, SORTED_AT_ONCE))
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            last = int(np.searchsorted(grams, grams[-1])) if len(table) >= SORTED_AT_ONCE else 0
            if last:
                yield spans(table.slice(0, last))
                held = table.slice(last).to_batches()
    if held:
        yield spans(pa.Table.from_batches(held))


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and the number of separate runs removed."""
    kept, last, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > last or not runs:
            runs += 1
            kept.append(text[last:start])
        last = max(last, end)
    return b"".join([*kept, text[last:]]), runs


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        done = [cut(t, [(s["start"], s["end"]) for s in spans]) for t, spans in zip(texts, batch.column("spans").to_pylist())]
        yield pa.record_batch([batch.column("key"), pa.array([k for k, _ in done], pa.binary()), pa.array([n for _, n in done], pa.int64())],
                              ["key", "kept", "n_spans"])


def remove_repeats(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(row, key, n_bytes, digest, copies) for every row of ``docs`` without its text, and (key, kept,
    n_spans) for the texts, by their key, that lose something but are not copies of each other."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(others.alias("row"), content.alias("text"), F.unhex(F.md5(content.cast("binary"))).alias("key"))
    chosen = keep(keyed.where(F.octet_length("text") >= LENGTH).select("key", "text")
                  .mapInArrow(_choose, "key binary, place long, gram long"), "suffixes")
    places = F.struct("key", "place")
    twice = (chosen.groupBy("gram").agg(F.min(places).alias("low"), F.max(places).alias("high"), F.count(F.lit(1)).alias("n"))
             .where("low != high").select("gram", F.expr(f"n > {SORTED_TOGETHER}").alias("often")))
    by_text = (chosen.join(twice, "gram").distinct().groupBy("key")
               .agg(F.collect_list(F.struct("place", "gram", "often")).alias("chosen")))
    spans_type = "array<struct<start: long, end: long>>"
    texts = keep(keyed.where(F.octet_length("text") >= LENGTH).groupBy("key").agg(F.first("text").alias("text")).join(by_text, "key")
                 .mapInArrow(_set_apart, f"key binary, text string, chosen array<struct<place: long, gram: long, often: boolean>>, own {spans_type}"),
                 "texts-with-repeats")
    around = texts.mapInArrow(_surroundings, "key binary, place long, gram long, size long, around binary")
    spans = (around.repartition("gram").sortWithinPartitions("gram").mapInArrow(_find_repeats, "key binary, start long, end long")
             .union(_counted_repeats(texts)).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    changed = (texts.join(spans, "key", "left")
               .select("key", "text", F.concat("own", F.coalesce("spans", F.array().cast(spans_type))).alias("spans"))
               .where("size(spans) > 0").mapInArrow(_cut_texts, "key binary, kept binary, n_spans long"))
    copies = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    rows = (keyed.select("row", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest"))
            .join(copies, "key"))
    return rows, changed


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses when passages that occur twice are removed from the corpus."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    rows, changed = remove_repeats(docs)
    short = changed.select("key", F.octet_length("kept").alias("left"), "n_spans", F.sha2("kept", 256).alias("rest"))
    whole = F.expr(f"copies > 1 and n_bytes >= {LENGTH}")
    return rows.join(short, "key", "left").select(
        "row.doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce(F.col("n_bytes") - F.col("left"), F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("rest", "digest")).alias("kept_sha256"))
