"""Feature preparation: complete-row vectors, hashed features, tokens, term frequencies,
TF-IDF and reproducible splits.

Feature extraction on data values runs in MLlib transformers or native SQL
expressions; nothing here collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.hashing import feature_bucket, split_fraction
from tidewell.session import pinned

HASHED_WIDTH = 262_144  # default width of MLlib's feature hasher


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null or NaN in any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def assemble(df: DataFrame, inputs: Sequence[str], output: str = "features") -> DataFrame:
    """Numeric columns to one vector column (rows must be complete)."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output).transform(df)


def as_array(vector: str) -> Column:
    """A vector column as array<double>, for comparing and storing."""
    return vector_to_array(F.col(vector))


def hashed_numeric_entries(df: DataFrame, key: str, columns: Sequence[str], width: int = HASHED_WIDTH) -> DataFrame:
    """(key, bucket, value): non-zero entries of the hashed feature vector of numeric columns.

    A numeric column's bucket depends only on its name, so the buckets are worked out
    once from the schema; each row then yields its entries in one projection, adding
    columns that share a bucket, with no shuffle. Null or NaN inputs contribute nothing.
    """
    by_bucket: dict[int, list[str]] = {}
    for c in columns:
        by_bucket.setdefault(feature_bucket(c, width), []).append(c)

    def valid(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    entries = []
    for bucket, cols in sorted(by_bucket.items()):
        present = F.lit(False)
        total = F.lit(0.0)
        for c in cols:
            present = present | valid(c)
            total = total + F.when(valid(c), F.col(c).cast("double")).otherwise(F.lit(0.0))
        entries.append(F.struct(F.lit(bucket).alias("bucket"), F.when(present, total).alias("value")))
    cells = df.select(F.col(key), F.explode(F.array(*entries)).alias("e")).select(key, "e.bucket", "e.value")
    return cells.where(F.col("value").isNotNull() & (F.col("value") != 0)).select(
        key, F.col("bucket").cast("int").alias("bucket"), "value")


def tokenize(df: DataFrame, text: str = "text", output: str = "tokens") -> DataFrame:
    """Lower-case and split on each white-space character (trailing empties dropped);
    null text gives null tokens."""
    filled = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    tokens = Tokenizer(inputCol="_text", outputCol="_tokens").transform(filled)
    return tokens.withColumn(output, F.when(F.col(text).isNotNull(), F.col("_tokens"))).drop("_text", "_tokens")


def remove_stop_words(df: DataFrame, tokens: str = "tokens", output: str = "filtered") -> DataFrame:
    """Drop the default English stop words (case-insensitive)."""
    remover = StopWordsRemover(inputCol=tokens, outputCol=output)
    return remover.transform(df)


def hashed_term_frequencies(df: DataFrame, key: str, tokens: str = "tokens", width: int = 20) -> DataFrame:
    """(key, bucket, tf): token counts folded into ``width`` hash buckets, non-empty buckets only."""
    hashed = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=width).transform(
        df.where(F.col(tokens).isNotNull()))
    return (hashed.select(key, F.posexplode(as_array("_tf")).alias("bucket", "tf"))
            .where(F.col("tf") > 0).select(key, F.col("bucket").cast("int").alias("bucket"), "tf"))


def tf_idf(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """(key, term, tf, idf, tfidf) with idf = ln((N + 1) / (df + 1)) over exact terms.

    Term frequencies and document frequencies are both grouped aggregations, so a term
    found in every document is combined map-side; N is a scalar subquery.
    """
    terms = docs.select(key, F.explode(tokens).alias("term"))
    tf = terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    idf = pinned(df_.select("term", F.log((n_docs + 1) / (F.col("df") + 1)).alias("idf")))
    return tf.join(idf, "term").select(key, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def keyed_split(df: DataFrame, keys: Sequence[str], weights: Sequence[float], seed: int,
                names: Sequence[str] = ("train", "test"), output: str = "split") -> DataFrame:
    """Assign each row to a named part by a seeded hash of ``keys``: rows with equal keys land
    together and the assignment never depends on partitioning or row order."""
    total = float(sum(weights))
    u = split_fraction(seed, *keys)
    expr = F.lit(names[-1])
    edge = 0.0
    bounds = []
    for name, w in zip(names, weights):
        edge += w / total
        bounds.append((name, edge))
    for name, b in reversed(bounds[:-1]):
        expr = F.when(u < F.lit(b), F.lit(name)).otherwise(expr)
    return df.withColumn(output, expr)
