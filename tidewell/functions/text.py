"""Text helpers: token splitting and letter tests as native Spark expressions.

All tokenising here keeps punctuation attached to words, and lengths count
Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def space_tokens(text: Column) -> Column:
    """Split on every single U+0020 space; empty tokens (adjacent or edge spaces) are kept."""
    return F.split(text, SPACE, -1)


def words(text: Column, lowercase: bool = False, drop_empty: bool = False) -> Column:
    """Space tokens of ``text``, optionally lower-cased by Unicode rules and without empties."""
    tokens = space_tokens(F.lower(text) if lowercase else text)
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != F.lit(""))
    return tokens


def starts_with_letter(word: Column) -> Column:
    """True when the first code point is a Unicode letter (any ``\\p{L}`` category)."""
    return word.rlike(r"^\p{L}")


def initial(word: Column) -> Column:
    """First code point of a word."""
    return F.substring(word, 1, 1)
