"""Mix sources to target weights by systematic sampling.

Each source has a share of all words to fill, by its weight, but never more than ``limit``
times what it holds; what a full source leaves over goes to the others by weight. Inside a
source every document expects the same number of copies. The expected copies are summed
along an order by document size, one random offset per source is added, and a document is
emitted once for every whole number that its step crosses: never more than the expectation
rounded up, and evenly over small and large documents.

Sources may hold any share of the rows: the running sum is taken in blocks (a source's
documents of similar size, dealt into ``SLICES`` parts) plus the sums of the earlier blocks.
Sums are whole numbers of 1/``UNIT`` copies, so every run gives the same result.

Missing text counts as empty (size 0), a missing source is a source of its own, the last in
order. Rows that are equal are documents of their own. No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 64
UNIT = 10_000_000
WEIGHTS = (1.0, 2.0, 3.0)
LIMIT = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources take the weights in turn, by code point, a missing one last. Sources are filled
    in order of how soon their limit is reached: those whose share is above it get the limit,
    the rest divide what remains by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("most", F.col("source_size") * limit)
            .withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def copies_of(docs: DataFrame, text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS,
              limit: int = LIMIT, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``size`` (words), ``source_size``, ``target``
    (words of its source in all, and to take) and ``copies`` (how often the mix takes the row)."""
    key = F.coalesce(F.concat(F.lit("s"), F.col(f"doc.{source}")), F.lit(""))
    size = F.coalesce(F.regexp_count(F.col(f"doc.{text}"), F.lit(WORD)), F.lit(0)).cast("long")
    plain = [f"doc.`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    rows = (docs.select(F.struct("*").alias("doc"))
            .select("doc", size.alias("size"), key.alias("key"), F.xxhash64(*plain).alias("code"))
            .withColumn("band", F.floor(F.log2(F.col("size") + 1) * 4).cast("int"))
            .withColumn("slice", F.pmod(F.col("code"), F.lit(SLICES)).cast("int")))
    block = ["key", "band", "slice"]
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    sources = source_targets(
        blocks.groupBy("key").agg(F.sum("words").alias("source_size"))
        .select(F.when(F.col("key") != "", F.col("key")).alias("source"), "source_size"), weights, limit)
    earlier = Window.partitionBy("key").orderBy("band", "slice").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(sources.withColumn("key", F.coalesce("source", F.lit(""))), "key")
              .withColumn("step", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT))
                          .otherwise(0).cast("long"))
              .select(*block, "before", "step", "source_size", "target"))
    within = Window.partitionBy(*block).orderBy("size", "code")
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(UNIT))
    return (rows.withColumn("place", F.row_number().over(within)).join(blocks, block)
            .withColumn("sum", (F.col("before") + F.col("place")) * F.col("step") + offset)
            .withColumn("copies", _whole(F.col("sum")) - _whole(F.col("sum") - F.col("step")))
            .select("doc", "size", "source_size", "target", "copies"))


def _whole(units: Column) -> Column:
    return (units - F.pmod(units, F.lit(UNIT))) / UNIT


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix: rows of ``docs``, each as often as it is taken."""
    taken = copies_of(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    return copies_of(docs).select("doc.doc_id", "size", "source_size", "target",
                                  (F.col("size") * F.col("copies")).cast("long").alias("taken"))
