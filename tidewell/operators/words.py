"""Word statistics over lines of text: long-word counts, vocabularies, lengths by initial."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import initial, starts_with_letter, words
from tidewell.operators.ordering import global_position


def word_occurrences(lines: DataFrame, text_col: str = "summary", lowercase: bool = False,
                     drop_empty: bool = False) -> DataFrame:
    """One row per token occurrence (``word``) of every non-null line."""
    return (lines.where(F.col(text_col).isNotNull())
            .select(F.explode(words(F.col(text_col), lowercase, drop_empty)).alias("word")))


def long_word_counts(lines: DataFrame, text_col: str = "summary", min_length: int = 6,
                     lowercase: bool = True) -> DataFrame:
    """(word, count) of tokens at least ``min_length`` code points long."""
    occ = word_occurrences(lines, text_col, lowercase)
    return (occ.where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def rank_word_counts(counts: DataFrame) -> DataFrame:
    """Add ``rank``: most frequent first, ties by word in binary order."""
    return global_position(counts, [F.col("count").desc(), F.col("word").asc()], "rank").select(
        "word", "count", F.col("rank").cast("int"))


def long_word_vocabulary(lines: DataFrame, text_col: str = "summary", min_length: int = 6) -> DataFrame:
    """Distinct case-sensitive tokens at least ``min_length`` code points long."""
    occ = word_occurrences(lines, text_col, lowercase=False)
    return occ.where(F.length("word") >= min_length).distinct()


def avg_length_for_initial(lines: DataFrame, letter: str, text_col: str = "summary") -> DataFrame:
    """Number and mean length of lower-cased occurrences starting with ``letter``."""
    occ = word_occurrences(lines, text_col, lowercase=True, drop_empty=True)
    return occ.where(F.col("word").startswith(letter)).agg(
        F.count(F.lit(1)).alias("num_words"), F.avg(F.length("word")).alias("avg_length"))


def avg_length_by_initial(lines: DataFrame, text_col: str = "summary") -> DataFrame:
    """Per initial letter: occurrences and mean length of lower-cased words, in binary order.

    The result has one row per distinct initial letter, a set bounded by the
    alphabet rather than by the data, so numbering it in one window is safe.
    """
    occ = word_occurrences(lines, text_col, lowercase=True, drop_empty=True)
    per_initial = (occ.where(starts_with_letter(F.col("word")))
                   .groupBy(initial(F.col("word")).alias("initial"))
                   .agg(F.count(F.lit(1)).alias("num_words"), F.avg(F.length("word")).alias("avg_length")))
    return per_initial.select(
        F.row_number().over(Window.orderBy("initial")).cast("int").alias("position"),
        "initial", "num_words", "avg_length")
