"""Quality rules whose cutoffs are chosen under a bound on false rejection.

Every rule is a score per document; a document above a rule's cutoff is rejected. Cutoffs
come from documents with a known label. In each stratum (language) and for each rule, cutoffs
are tried from the mildest on: a cutoff is safe when, were the true share of good documents
it rejects as high as ``risk`` / number of rules, so few rejections among the labelled good ones would
have a chance of ``doubt`` / number of (stratum, rule) pairs at most, by the exact binomial
tail. The first unsafe cutoff ends the search, so this correction covers all cutoffs. Of the
safe ones, the cutoff that best separates bad from good is taken, or none. With probability
1 - ``doubt``, no stratum then loses more than ``risk`` of its good documents to the rules.

Missing text counts as empty, a missing language is a stratum of its own, and a stratum with
too few labels for any safe cutoff keeps what passes the fixed limits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.store import row_and
from tidewell.llm.words import Texts, chunks, window_starts
from tidewell.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
BINS = 200

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

# Scores in 0..1; the cutoffs tried are the steps of 1 / BINS.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 40",
    "few_words": "1 - least(n_words, 200) / 200",
}
FIXED_LIMITS = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(texts: Texts) -> np.ndarray:
    """Words of each text that stand in a word window found twice or more in it."""
    hashes, begins = texts.window_hashes(WINDOW)
    cover = np.zeros(len(texts.start) + 1, np.int64)
    if len(hashes):
        text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        order = np.lexsort((hashes, text))
        same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
        twice = np.zeros(len(hashes), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        at = window_starts(texts.first, begins)[twice]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW, -1)
    return _per_text(np.cumsum(cover)[:-1] > 0, texts.first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = Texts(batch.column("text"))
        inside = np.zeros(len(texts.data) + 1, np.int64)
        inside[texts.start] += 1
        inside[texts.end] -= 1
        points = (np.cumsum(inside)[:-1] > 0) & ((texts.data & 0xC0) != 0x80)
        raw, cut = texts.data.tobytes(), texts.offsets.tolist()
        lines = [[x for x in raw[a:b].split(b"\n") if x.split()] for a, b in zip(cut, cut[1:])]
        columns = [texts.n_words, _per_text(points, texts.offsets), _per_text(_IS_SYMBOL[texts.data], texts.offsets),
                   [len(x) - len(set(x)) for x in lines], _repeated(texts), [len(x) for x in lines]]
        names = [f.split()[0] for f in COUNTS.split(", ")]
        yield pa.record_batch([batch.column("row"), *(pa.array(c, pa.int64()) for c in columns)], ["row", *names])


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` as struct ``row``, with the counts the rules are made of."""
    keep = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    narrow = docs.select(keep.alias("row"), F.col(text).alias("text"))
    return narrow.mapInArrow(_count, row_and(narrow, COUNTS))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Chance of at most k successes in n trials of chance p."""
    i = np.arange(k + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    terms = log_factorial[n] - log_factorial[i] - log_factorial[n - i] + i * math.log(p) + (n - i) * math.log1p(-p)
    return float(min(1.0, np.exp(terms).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, doubt: float) -> int | None:
    """The bin from which on documents are rejected, or None. good, bad: labelled documents per bin."""
    n, best, found = int(good.sum()), 0.0, None
    for b in range(len(good) - 1, -1, -1):
        lost = int(good[b:].sum())
        if not n or binomial_tail(lost, n, risk) > doubt:
            break
        gain = bad[b:].sum() / max(bad.sum(), 1) - lost / n
        if gain > best:
            best, found = gain, b
    return found


def cutoffs(counts: DataFrame, stratum: str, risk: float, doubt: float) -> DataFrame:
    """(stratum, limits: map of rule to the bin it rejects from) out of rows with ``good`` true or false."""
    scores = F.explode(F.create_map(*[x for r in RULES for x in (F.lit(r), _bin(r))]))
    tested = (counts.where("good is not null").select(F.col(stratum).alias("stratum"), "good", scores.alias("rule", "bin"))
              .groupBy("stratum", "rule", "bin")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    pairs = max(1, counts.where("good is not null").select(stratum).distinct().count() * len(RULES))
    each, share = doubt / pairs, risk / len(RULES)

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(rows["bin"], rows[c], BINS + 1) for c in ("good", "bad"))
        return pd.DataFrame([{"stratum": key[0], "rule": key[1], "bin": choose_cutoff(good, bad, share, each)}])

    chosen = tested.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, bin double")
    return (chosen.where("bin is not null and not isnan(bin)").groupBy("stratum")
            .agg(F.map_from_entries(F.collect_list(F.struct("rule", F.col("bin").cast("int")))).alias("limits")))


def _bin(rule: str) -> Column:
    return F.least(F.floor(F.expr(RULES[rule]) * BINS), F.lit(BINS)).cast("int")


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", stratum: str = "lang",
                  quality: str = "quality", risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Rows of ``docs`` (without text, as struct ``row``) with their counts, ``base_failed`` (a fixed
    limit is broken) and ``kept``. ``labels``: ids with quality 1 (good) or 0; repeated ids count
    as bad if any row says so."""
    checkpoint_root(docs.sparkSession)
    counts = (text_counts(docs).withColumn("stratum", F.coalesce(F.concat(F.lit("s"), f"row.{stratum}"), F.lit("")))
              .withColumn("base_failed", F.expr(FIXED_LIMITS)).checkpoint())
    known = (labels.where(F.col(quality).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id"))
             .agg((F.min(quality) > 0).alias("good")))
    held_out = counts.where("not base_failed").withColumn("id", F.col(f"row.{doc_id}")).drop("row").join(known, "id")
    limits = cutoffs(held_out, "stratum", risk, doubt)
    above = F.lit(False)
    for rule in RULES:
        above |= F.coalesce(_bin(rule) >= F.try_element_at("limits", F.lit(rule)), F.lit(False))
    return counts.join(limits, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~above)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return judge_quality(docs, labels).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words", "base_failed", "kept")
