"""Running word count over a stream of text lines.

Tokens are split on single spaces only; case, punctuation and empty tokens are
kept. The same transformation applied to a batch DataFrame gives the final
answer the stream converges to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import space_tokens


def token_counts(lines: DataFrame, text_col: str = "summary") -> DataFrame:
    """(word, count) over all lines; works on streaming and batch DataFrames alike."""
    tokens = lines.select(F.explode(space_tokens(F.col(text_col))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
