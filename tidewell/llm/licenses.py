"""Find license notices in texts.

A text's words are cut into overlapping windows. Each window has ``BANDS`` min-hashes of its
word shingles, one per band; a notice is retrieved when it has one of them in common with the
window. A window that shares a third of the shingles misses a notice with a chance of about
(2/3) ** ``BANDS``, under 0.2 %, and a notice lies in several windows. What is retrieved is then
compared exactly: at least ``CONTAINED`` of the notice's shingles stand around the window.

Everything runs as Spark SQL expressions, in one pass over the texts; only windows that retrieve
something leave it. Words are compared without case and punctuation. Missing texts and texts
shorter than a shingle hold no notice. Equal rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 3
WINDOW = 8  # shingles
STEP = 4
BANDS = 16
CONTAINED = 0.8

# Notices by SPDX license identifier; a license can have several wordings: how people name it, the
# usual header of source files, and the sentence by which short licenses are known.
WORDINGS = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in WORDINGS.items()}


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` words, in their order; null if there is none."""
    runs = lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))
    return _given(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), runs)


def _bands(shingles: str) -> Column:
    """The min-hash of every band over a window's shingles, as rows of a struct ``k``, ``band``;
    each band orders the shingles by a hash function of its own."""
    return F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(k)))).alias("band"))
        for k in range(BANDS)]))


def _windows_with(shingles: Column, known: list[int], margin: int) -> Column:
    """Windows that hold one of the ``known`` shingles: place, shingles, and the shingles ``margin`` around."""
    places = F.filter(F.sequence(F.lit(0), F.size(shingles) - 1), lambda i: F.get(shingles, i).isin(known))
    last = lambda p: p - p % STEP
    starts = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(
        F.greatest(last(p) - (WINDOW - STEP), F.lit(0)), last(p), F.lit(STEP)))))
    return F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.slice(shingles, at + 1, WINDOW).alias("window"),
        F.slice(shingles, F.greatest(at - margin, F.lit(0)) + 1, WINDOW + 2 * margin).alias("around")))


def find_licenses(docs: DataFrame, text: str = "text", notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """(row, license, contained): the licenses each row of ``docs`` (as a struct, without its text)
    names, with the share of the notice found; one row per license for equal rows."""
    wordings = F.array(*[F.struct(F.lit(n).alias("license"), F.lit(t).alias("text")) for n, texts in notices.items() for t in texts])
    # The notices are constants of this module or arguments, not data.
    known = docs.sparkSession.range(1).select(F.inline(wordings)).select("license", _shingles(F.col("text")).alias("known"))
    shingles = [r[0] for r in known.select(F.explode("known")).distinct().collect()]
    longest = max(len(t.split()) for texts in notices.values() for t in texts)
    bands = (known.select("*", F.explode(F.sequence(F.lit(1), F.size("known"), F.lit(STEP))).alias("at"))
             .select("license", "known", _bands(F.slice("known", F.col("at"), WINDOW)).alias("b"))
             .select("license", "known", "b.k", "b.band").distinct())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    # A min-hash in common is a shingle in common, so windows without any of the notices' shingles need no bands.
    found = (docs.select(row.alias("row"), F.inline(_given(_shingles(F.col(f"`{text}`")), lambda s: _windows_with(s, shingles, longest))))
             .select("row", "at", "around", _bands("window").alias("b")).select("row", "at", "around", "b.k", "b.band"))
    return (found.join(F.broadcast(bands), ["k", "band"])
            .selectExpr("row", "at", "license", "size(known) as length",
                        "size(array_intersect(known, around)) / size(array_distinct(known)) as contained")
            .where(F.col("contained") >= CONTAINED)
            .groupBy("row", "at").agg(F.max(F.struct("contained", "length", "license")).alias("best"))
            .groupBy("row", F.col("best.license").alias("license")).agg(F.max("best.contained").alias("contained")))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licenses that documents name."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("row.doc_id", "license", "contained")
