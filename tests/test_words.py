"""Word statistics and the streaming word count against SQL and against each other."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewell.plans import words as P
from tidewell.streaming.word_count import token_counts
from tidewell.sources.sinks import read_text_pairs, write_text_lines
from comparison import assert_same, data_dir

CASES = [
    (P.long_word_counts, P.LONG_WORD_COUNTS_SQL),
    (P.long_word_counts_cased, P.LONG_WORD_COUNTS_CASED_SQL),
    (P.long_word_vocabulary, P.LONG_WORD_VOCABULARY_SQL),
    (P.avg_length_for_initial, P.AVG_LENGTH_FOR_INITIAL_SQL),
    (P.avg_length_by_initial, P.AVG_LENGTH_BY_INITIAL_SQL),
    (P.stream_word_count, P.STREAM_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


def test_tokens_keep_empties_and_case(spark):
    lines = spark.createDataFrame([(" Zephyr  zephyr, ",), (None,), ("",)], "summary string")
    got = {r.word: r["count"] for r in token_counts(lines).collect()}
    assert got == {"": 4, "Zephyr": 1, "zephyr,": 1}


def test_line_breaks_in_words_survive_text_files(spark, tmp_path):
    words = ["a\nb", "tab\tc", "\\n", "\\", "x\r\n\\\ny", "plain"]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, count long")
    write_text_lines(rows, f"{tmp_path}/lines", "\t")
    assert {r.key: r["count"] for r in read_text_pairs(spark, f"{tmp_path}/lines", "\t").collect()} == {w: i for i, w in enumerate(words)}
