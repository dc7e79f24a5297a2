"""News messages: decoding raw JSON values, building message text, finding name phrases.

A message value is UTF-8 JSON. Decoding applies a declared five-field schema;
a value that does not parse, or a field of the wrong type, yields nulls for
those fields while the rest survive. ``json_object_keys`` tells an absent key
from a key present with JSON null, and a non-object value from an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The message fields a news item carries into the pipeline, with their types.
# Text is read as a variant first: read as a string, a number or object would pass for text.
MESSAGE_SCHEMA = "id bigint, datetime bigint, headline variant, summary variant, source variant"
NUMBER_FIELDS = ["id", "datetime"]
TEXT_FIELDS = ["headline", "summary", "source"]
MESSAGE_FIELDS = [*NUMBER_FIELDS, *TEXT_FIELDS]

# A capitalised name phrase: one or more words, each an uppercase letter followed by
# letters, joined by single spaces. Unicode letter classes; punctuation ends a word.
PHRASE_PATTERN = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)*"


def _text_only(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_messages(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``json`` (value as text), ``keys`` (top-level keys, null unless a JSON object)
    and the typed message fields; columns of these names are replaced."""
    others = [c for c in feed.columns if c not in ("json", "keys", *MESSAGE_FIELDS)]
    parsed = feed.select(*others, F.col(value_col).cast("string").alias("json"))
    parsed = parsed.withColumns({"_m": F.from_json("json", MESSAGE_SCHEMA), "keys": F.json_object_keys("json")})
    return parsed.select(*others, "json", "keys", *[F.col(f"_m.{f}").alias(f) for f in NUMBER_FIELDS],
                         *[_text_only(F.col(f"_m.{f}")).alias(f) for f in TEXT_FIELDS])


def is_object() -> Column:
    """The value parsed as a JSON object."""
    return F.col("keys").isNotNull()


def field_or_default(field: str, default: str) -> Column:
    """The field's value when the key is present (JSON null stays null), else ``default``."""
    present = F.coalesce(F.array_contains(F.col("keys"), field), F.lit(False))
    return F.when(present, F.col(field)).otherwise(F.lit(default))


def message_text(headline: Column, summary: Column) -> Column:
    """headline, or headline + '. ' + summary when there is a summary; null without headline."""
    return F.when(summary.isNull(), headline).otherwise(F.concat(headline, F.lit(". "), summary))


def message_day() -> Column:
    """UTC date of the message's ``datetime``; null outside the years 1 to 9999."""
    seconds = F.col("datetime")
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799),
                  F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int")))


def phrase_mentions(text: Column) -> Column:
    """Leftmost-longest, non-overlapping capitalised phrases of ``text`` in order (empty if null)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(PHRASE_PATTERN), 0), F.array().cast("array<string>"))
