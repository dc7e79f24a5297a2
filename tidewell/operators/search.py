"""Full-text search over an inverted index with weighted postings.

A text's terms are its runs of letters and digits, lower-cased. A term weighs its occurrences
times ln((N + 1) / (df + 1)), N being the number of texts and df how many hold the term. The
score of a phrase and a text is the cosine of their term weights.

The index holds, for every term and text, the weight divided by the text's length as a vector
(``impact``). The best ``k`` texts of every phrase are found without scoring all texts that
share a term with it:

1. The k strongest texts of every term give, added up per phrase, lower bounds of scores. The
   k-th best bound of a phrase is a score that its result certainly reaches.
2. If all terms of a text were weaker, compared with the strongest text of the term, than that
   score is compared with the best conceivable one, the text could not reach it. So only
   postings of at least this relative strength give candidates. They are looked up by term and
   band of strength, which also spreads a term of very many texts over several tasks.
3. Only candidates are scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordering import newest_n_per_key
from tidewell.session import checkpoint_root

TERM = r"[\p{L}\p{Nd}]+"
BANDS = 24        # of relative strength; each spans a factor of the square root of 2, the last one all below
DIGITS = 6        # of scores
_SLACK = 1e-6     # scores that round to the same value must all be seen


@dataclass(frozen=True)
class TextIndex:
    """``postings`` (term, doc, impact) and ``terms`` (term, idf)."""

    postings: DataFrame
    terms: DataFrame


def text_terms(text: Column) -> Column:
    """The terms of a text in order, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def term_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term, n): occurrences of every term in the text of ``key``."""
    return (texts.select(key, F.explode(text_terms(F.col(text))).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("n")))


def build_index(texts: DataFrame, doc: str, text: str) -> TextIndex:
    """Index ``texts``, one row per document. Terms that occur in every text weigh nothing and are left out."""
    checkpoint_root(texts.sparkSession)
    counts = term_counts(texts, doc, text).withColumnRenamed(doc, "doc").checkpoint()
    idf = F.log((F.lit(texts.count()) + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    terms = (counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select("term", idf.alias("idf"))
             .where("idf > 0").checkpoint())
    weighted = counts.join(terms, "term").select("term", "doc", (F.col("n") * F.col("idf")).alias("weight"))
    lengths = weighted.groupBy("doc").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return TextIndex(weighted.join(lengths, "doc").select("term", "doc", (F.col("weight") / F.col("length")).alias("impact")), terms)


def _band(strength: Column) -> Column:
    return F.least(F.floor(F.lit(-2.0) * F.log2(strength)), F.lit(BANDS - 1)).cast("int")


def search(index: TextIndex, phrases: DataFrame, k: int = 10, phrase: str = "phrase") -> DataFrame:
    """(phrase, position, doc, score): the ``k`` best texts for every phrase, by score, then doc.

    ``phrases`` has one row per phrase. Terms that the index lacks are ignored; only scores that
    are above 0 after rounding count.
    """
    parts = term_counts(phrases, phrase, phrase).join(index.terms, "term").withColumn("weight", F.col("n") * F.col("idf"))
    lengths = parts.groupBy(phrase).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    parts = parts.join(lengths, phrase).select(phrase, "term", (F.col("weight") / F.col("length")).alias("share")).checkpoint()
    postings = index.postings.join(parts.select("term").distinct(), "term", "left_semi").checkpoint()

    strongest = newest_n_per_key(postings, ["term"], [F.col("impact").desc(), F.col("doc").asc()], k, k, "place").checkpoint()
    best = strongest.where("place = 1").select("term", F.col("impact").alias("best"))
    bounds = parts.join(strongest, "term").groupBy(phrase, "doc").agg(F.sum(F.col("share") * F.col("impact")).alias("bound"))
    reached = (newest_n_per_key(bounds, [phrase], [F.col("bound").desc()], k, k, "place")
               .where(F.col("place") == k).select(phrase, "bound"))
    most = parts.join(best, "term").groupBy(phrase).agg(F.sum(F.col("share") * F.col("best")).alias("most"))
    least = F.greatest(F.coalesce((F.col("bound") - _SLACK) / F.col("most"), F.lit(0.0)), F.lit(0.0))
    needed = most.join(reached, phrase, "left").select(phrase, least.alias("least"))

    band = F.explode(F.sequence(F.lit(0), F.when(F.col("least") > 0, _band(F.col("least"))).otherwise(BANDS - 1)))
    wanted = parts.join(needed, phrase).select(phrase, "term", "least", band.alias("band"))
    found = (postings.join(best, "term").withColumn("strength", F.col("impact") / F.col("best"))
             .select("term", "doc", "strength", _band(F.col("strength")).alias("band")))
    candidates = wanted.join(found, ["term", "band"]).where("strength >= least").select(phrase, "doc").distinct()
    scores = (candidates.join(parts, phrase).join(postings, ["term", "doc"]).groupBy(phrase, "doc")
              .agg(F.round(F.sum(F.col("share") * F.col("impact")), DIGITS).alias("score")).where("score > 0"))
    return newest_n_per_key(scores, [phrase], [F.col("score").desc(), F.col("doc").asc()], k, k, "position").select(
        phrase, "position", "doc", "score")
