"""Pluggable entity extractors: a user's text-to-list function applied to a column.

``text_array_udf`` wraps any Python function ``str -> list[str]`` as an iterator
pandas UDF (Arrow batches), so an expensive model is loaded once per task, not
once per row. ``recognizer_or_phrases`` returns a pretrained statistical
recogniser when one is installed and falls back to the built-in capitalised
phrase rule, which runs entirely inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.news import phrase_mentions


def text_array_udf(make_extractor: Callable[[], Callable[[str], list[str]]]) -> Callable[[Column], Column]:
    """Column function applying ``make_extractor()`` (built once per task) to each text;
    null text gives an empty list."""

    @F.pandas_udf("array<string>")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = make_extractor()
        for texts in batches:
            yield texts.map(lambda t: [] if t is None or (isinstance(t, float) and pd.isna(t)) else list(fn(t)))

    return extract


def _spacy_entities(model: str = "en_core_web_sm") -> Callable[[], Callable[[str], list[str]]]:
    def make() -> Callable[[str], list[str]]:
        import spacy

        nlp = spacy.load(model, disable=["tagger", "parser", "lemmatizer"])
        return lambda text: [ent.text for ent in nlp(text).ents if any(ch.isalnum() for ch in ent.text)]

    return make


def recognizer_available(model: str = "en_core_web_sm") -> bool:
    try:
        import spacy

        spacy.load(model)
        return True
    except Exception:
        return False


def recognizer_or_phrases(model: str = "en_core_web_sm") -> Callable[[Column], Column]:
    """A statistical named-entity recogniser when ``model`` loads here, else the phrase rule."""
    if recognizer_available(model):
        return text_array_udf(_spacy_entities(model))
    return phrase_mentions
