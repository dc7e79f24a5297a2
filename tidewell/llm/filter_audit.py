"""How a set of document filters interact, for every order in which they could run.

Each document has a mask: which filters it would fail. Spark counts the documents of every
part (language, say) by mask; what is left, 2^filters rows a part at most, is analysed in one
small task a part. There the counts become a decision diagram with one level per filter:
every node knows how many documents reach it. All orders are visited so that each differs
from the one before by two neighbouring filters, which changes just two levels of the
diagram. Following the branch of passed filters from the top gives an order's steps.

A filter for repeated texts fails a document whose text is also that of a smaller id anywhere
in the table. All documents of one text share what they fail otherwise, so such groups are
counted, never joined or gathered, and may hold any share of the rows.

Missing text counts as empty, a missing part as the empty string, and a condition that is null
as passed. A row without an id comes after all rows with one; rows that repeat an id and its
text pass or fail together. Repeated labels of one id count if any of them says so. No
documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
COPY = "copy"  # stands for the filter of repeated texts

#: Failure conditions on ``text``, ``words`` (all of them, in order) and the rest of the row.
FILTERS = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
    "E": COPY,
}

Weight = tuple[int, ...]


def failure_masks(docs: DataFrame, filters: Mapping[str, str], text: str = "text", doc_id: str = "doc_id",
                  part: str = "lang") -> DataFrame:
    """(part, id, mask, code) of every document: bit i of ``mask`` says that it fails the i-th filter.

    ``filters`` maps names to SQL conditions, or to ``COPY``, whose bit ``count_masks`` adds.
    """
    rows = docs.withColumns({"text": F.coalesce(F.col(f"`{text}`"), F.lit("")), "part": F.coalesce(F.col(f"`{part}`"), F.lit("")),
                             "id": F.col(f"`{doc_id}`")}).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    fails = [F.when(F.expr(c), 1 << i).otherwise(0) for i, c in enumerate(filters.values()) if c != COPY]
    return rows.select("part", "id", reduce(Column.__add__, fails, F.lit(0)).alias("mask"), F.unhex(F.sha2("text", 256)).alias("code"))


def count_masks(masks: DataFrame, filters: Mapping[str, str], measures: Sequence[str] = ()) -> DataFrame:
    """(part, mask, n, and one count per measure). Measures are boolean columns added to ``masks``."""
    counts = ["n", *measures]
    rows = masks.withColumn("n", F.lit(True)).withColumns({c: F.when(F.col(c), 1).otherwise(0).cast("long") for c in counts})
    for i, condition in enumerate(filters.values()):
        if condition == COPY:
            rows = _mark_copies(rows, 1 << i, counts)
    return rows.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in counts])


def _mark_copies(rows: DataFrame, bit: int, counts: Sequence[str]) -> DataFrame:
    """Counts of rows by text, part and mask; ``bit`` is added for all but the smallest id of a text."""
    total = [F.sum(c).alias(c) for c in counts]
    ids = rows.groupBy("code", "part", "mask", "id").agg(*total)  # rows that repeat an id stay together
    groups = ids.groupBy("code", "part", "mask").agg(
        *total, F.min(F.struct(F.col("id").isNull().alias("last"), "id", *counts)).alias("first"))
    first = F.struct("first.last", "first.id")
    groups = groups.withColumn("leads", first.eqNullSafe(F.min(first).over(Window.partitionBy("code"))))  # few rows a text
    passed = {c: F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0) for c in counts}
    both = F.array(F.struct("mask", *[n.alias(c) for c, n in passed.items()]),
                   F.struct((F.col("mask") + bit).alias("mask"), *[(F.col(c) - n).alias(c) for c, n in passed.items()]))
    return groups.select("code", "part", F.explode(both).alias("row")).select("code", "part", "row.*")


class Diagram:
    """Counts by mask as a decision diagram.

    ``levels[i]`` lists the nodes of the i-th filter as (next node if passed, if failed), the
    numbers being places in the next level; equal nodes are one. ``weights[i]`` holds how many
    documents reach each node; the last level of weights has the groups of equal masks.
    """

    def __init__(self, counts: Mapping[int, Weight], filters: int):
        nothing = (0,) * len(next(iter(counts.values())))
        masks = [int(format(i, f"0{filters}b")[::-1], 2) for i in range(1 << filters)]
        leaves: dict[Weight, int] = {}
        row = [leaves.setdefault(counts.get(m, nothing), len(leaves)) for m in masks]
        self.order = list(range(filters))
        self.levels: list[list[tuple[int, int]]] = []
        self.weights = [list(leaves)]
        for _ in range(filters):
            nodes: dict[tuple[int, int], int] = {}
            row = [nodes.setdefault(pair, len(nodes)) for pair in zip(row[::2], row[1::2])]
            self.levels.insert(0, list(nodes))
            self.weights.insert(0, self._weigh(nodes, self.weights[0]))

    @staticmethod
    def _weigh(nodes: Iterator[tuple[int, int]], below: list[Weight]) -> list[Weight]:
        return [tuple(a + b for a, b in zip(below[p], below[f])) for p, f in nodes]

    def swap(self, i: int) -> None:
        """Exchange the filters of levels i and i + 1; no other level changes."""
        nodes: dict[tuple[int, int], int] = {}
        upper = []
        for passed, failed in self.levels[i]:
            columns = zip(self.levels[i + 1][passed], self.levels[i + 1][failed])
            upper.append(tuple(nodes.setdefault(pair, len(nodes)) for pair in columns))
        self.levels[i], self.levels[i + 1] = upper, list(nodes)
        self.weights[i + 1] = self._weigh(nodes, self.weights[i + 2])
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> list[tuple[int, Weight, Weight]]:
        """(filter, what it keeps, what it removes) along the branch of passed filters."""
        found, node = [], 0
        for i, name in enumerate(self.order):
            passed, failed = self.levels[i][node]
            found.append((name, self.weights[i + 1][passed], self.weights[i + 1][failed]))
            node = passed
        return found


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, so that n! - 1 swaps visit every order once."""
    if n < 2:
        return
    # The last item walks through the others, who make one swap of their own between two walks.
    inner, down = neighbour_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + down
        down = not down


def audit_orders(counts: DataFrame, names: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """For every part, order of the filters and step: documents ``kept`` and ``removed``; ``redundant``
    (fail this filter, removed earlier); ``unique_fails`` (fail only this filter); one column per
    measure (such documents removed here); ``shapley`` (removed by this filter, summed over all orders)."""
    columns = ["kept", "removed", "redundant", "unique_fails", *measures, "shapley"]

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        weights = rows[["n", *measures]].itertuples(index=False, name=None)
        diagram = Diagram(dict(zip(rows["mask"].tolist(), weights)), len(names))
        orders = [diagram.steps()]
        for place in neighbour_swaps(len(names)):
            diagram.swap(place)
            orders.append(diagram.steps())
        alone = {steps[0][0]: steps[0][2][0] for steps in orders}
        unique = {steps[-1][0]: steps[-1][2][0] for steps in orders}
        every = dict.fromkeys(range(len(names)), 0)
        for steps in orders:
            for f, _, removed in steps:
                every[f] += removed[0]
        return pd.DataFrame(
            [(key[0], "".join(names[f] for f, *_ in steps), i, kept[0], removed[0], alone[f] - removed[0], unique[f], *removed[1:], every[f])
             for steps in orders for i, (f, kept, removed) in enumerate(steps, 1)], columns=["part", "filter_order", "step", *columns])

    return counts.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """Effect of five filters on the documents of each language, in all 120 orders."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "text")
    labels = (spark.read.parquet(f"{base}/labels.parquet").groupBy(F.col("doc_id").alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost")))
    measures = ["good_lost", "toxic_lost"]
    counts = count_masks(failure_masks(docs, FILTERS).join(labels, "id", "left"), FILTERS, measures)
    return audit_orders(counts, list(FILTERS), measures)
