"""Word-statistics jobs over ``plot_summaries`` (one line of prose per movie)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import words as W
from tidewell.plans.common import fresh_result_folder, tables
from tidewell.session import progress_folder
from tidewell.sources.sinks import read_text_pairs, write_text_lines
from tidewell.sources.tables import read_table_stream
from tidewell.streaming.runner import latest_batch, run_complete
from tidewell.streaming.word_count import token_counts

LONG_WORD_MIN = 6  # "longer than five characters"
INITIAL_LETTER = "z"


def long_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased words longer than five characters by frequency; the (word, count)
    pairs are saved as tab-separated text part files and ranked from what was saved."""
    (summaries,) = tables(spark, base, "plot_summaries")
    counts = W.long_word_counts(summaries, min_length=LONG_WORD_MIN, lowercase=True)
    path = fresh_result_folder(spark, base, "long_word_counts")
    write_text_lines(counts.select("word", "count"), path, sep="\t")
    saved = read_text_pairs(spark, path, sep="\t").withColumnRenamed("key", "word")
    return W.rank_word_counts(saved)


LONG_WORD_COUNTS_SQL = """
WITH w AS (SELECT unnest(string_split(lower(summary), ' ')) AS word FROM plot_summaries WHERE summary IS NOT NULL),
c AS (SELECT word, count(*) AS count FROM w WHERE length(word) > 5 GROUP BY word)
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank FROM c
"""


def long_word_counts_cased(spark: SparkSession, base: str) -> DataFrame:
    """Case-sensitive words longer than five characters by frequency."""
    (summaries,) = tables(spark, base, "plot_summaries")
    return W.rank_word_counts(W.long_word_counts(summaries, min_length=LONG_WORD_MIN, lowercase=False))


LONG_WORD_COUNTS_CASED_SQL = """
WITH w AS (SELECT unnest(string_split(summary, ' ')) AS word FROM plot_summaries WHERE summary IS NOT NULL),
c AS (SELECT word, count(*) AS count FROM w WHERE length(word) > 5 GROUP BY word)
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank FROM c
"""


def long_word_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct case-sensitive words longer than five characters."""
    (summaries,) = tables(spark, base, "plot_summaries")
    return W.long_word_vocabulary(summaries, min_length=LONG_WORD_MIN)


LONG_WORD_VOCABULARY_SQL = """
SELECT DISTINCT word FROM (SELECT unnest(string_split(summary, ' ')) AS word FROM plot_summaries
                           WHERE summary IS NOT NULL) WHERE length(word) > 5
"""


def avg_length_for_initial(spark: SparkSession, base: str) -> DataFrame:
    """Mean length of lower-cased word occurrences beginning with 'z'."""
    (summaries,) = tables(spark, base, "plot_summaries")
    return W.avg_length_for_initial(summaries, INITIAL_LETTER)


AVG_LENGTH_FOR_INITIAL_SQL = """
WITH w AS (SELECT unnest(string_split(lower(summary), ' ')) AS word FROM plot_summaries WHERE summary IS NOT NULL)
SELECT count(*) AS num_words, avg(length(word)) AS avg_length FROM w WHERE word <> '' AND starts_with(word, 'z')
"""


def avg_length_by_initial(spark: SparkSession, base: str) -> DataFrame:
    """Mean length of lower-cased word occurrences per initial letter, in letter order."""
    (summaries,) = tables(spark, base, "plot_summaries")
    return W.avg_length_by_initial(summaries)


AVG_LENGTH_BY_INITIAL_SQL = """
WITH w AS (SELECT unnest(string_split(lower(summary), ' ')) AS word FROM plot_summaries WHERE summary IS NOT NULL),
c AS (SELECT substr(word, 1, 1) AS initial, count(*) AS num_words, avg(length(word)) AS avg_length
      FROM w WHERE regexp_matches(word, '^\\p{L}') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY initial) AS INTEGER) AS position, initial, num_words, avg_length FROM c
"""


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running token counts over plot summaries read as a file stream.

    The complete table is rewritten after each micro-batch. Progress is kept per input folder, so
    another run goes on with new files and counts none twice. Returns the final table.
    """
    run = progress_folder(spark, "stream_word_count", base)
    lines = read_table_stream(spark, base, "plot_summaries")
    output = f"{run}/counts"
    run_complete(token_counts(lines), output, f"{run}/checkpoint")
    return latest_batch(spark, output)


STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(summary, ' ')) AS word FROM plot_summaries WHERE summary IS NOT NULL)
GROUP BY word
"""
