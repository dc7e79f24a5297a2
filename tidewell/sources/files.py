"""File and message-bus sources and sinks: text lines, CSV with or without a header,
delimited files named by position, header-line parsing, Kafka topics, the console.

CSV is parsed by Spark's CSV reader (quoted fields with commas stay whole), with a
declared schema wherever the types are known; inference is offered because it is
convenient for exploration, but it costs an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``)."""
    return spark.read.text(path)


def csv_scan(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
             infer: bool = False, sep: str = ",") -> DataFrame:
    """CSV with a declared schema, inferred types, or (neither) every column as a string."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def delimited_scan_named(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                         sep: str = "\t") -> DataFrame:
    """Headerless delimited file whose columns are named and typed by position."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
    return spark.read.option("header", False).option("sep", sep).schema(schema).csv(path)


# Film metadata corpus: tab-separated, no header, in this column order; the last three
# columns hold JSON objects mapping identifiers to names.
FILM_METADATA_COLUMNS = [
    ("movie_id", "bigint"), ("freebase_id", "string"), ("name", "string"), ("release_date", "string"),
    ("revenue", "bigint"), ("runtime", "double"), ("languages", "string"), ("countries", "string"),
    ("genres", "string"),
]
ID_NAME_MAP = "map<string,string>"


def film_metadata_scan(spark: SparkSession, path: str) -> DataFrame:
    """Film metadata TSV with its id-to-name columns parsed into maps (empty objects give
    empty maps; unreadable ones give null)."""
    raw = delimited_scan_named(spark, path, FILM_METADATA_COLUMNS, sep="\t")
    maps = {c: F.from_json(F.col(c), ID_NAME_MAP).alias(c) for c in ("languages", "countries", "genres")}
    return raw.select(*[maps.get(name, F.col(name)) for name, _ in FILM_METADATA_COLUMNS])


def line_fields(lines: DataFrame, header: str, fields: Mapping[str, tuple[int, str]],
                width: int | None = None, sep: str = ",") -> DataFrame:
    """Parse CSV text lines: drop lines equal to ``header`` and pick typed fields by position.

    ``fields`` maps an output name to (position from 0, type). Quoted values keep their
    commas; a value that does not fit its type becomes null.
    """
    count = width or (max(pos for pos, _ in fields.values()) + 1)
    by_pos = {pos: (name, dtype) for name, (pos, dtype) in fields.items()}
    schema = ", ".join(f"`{by_pos[i][0]}` {by_pos[i][1]}" if i in by_pos else f"`_c{i}` string"
                       for i in range(count))
    body = lines.where(F.col("value") != F.lit(header))
    parsed = body.select(F.from_csv(F.col("value"), schema, {"sep": sep, "mode": "PERMISSIVE"}).alias("r"))
    return parsed.select(*[F.col(f"r.`{name}`").alias(name) for name in fields])


def kafka_stream(spark: SparkSession, servers: str, topics: str, mode: str = "subscribe",
                 starting: str = "latest") -> DataFrame:
    """Read topics by ``assign``, ``subscribe`` or ``subscribePattern`` as a stream of
    (key, value, topic, partition, offset, timestamp) rows; needs the Kafka connector."""
    if mode not in ("assign", "subscribe", "subscribePattern"):
        raise ValueError(f"unknown subscription mode {mode!r}")
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option(mode, topics).option("startingOffsets", starting).load())


def kafka_publish(df: DataFrame, servers: str, topic: str, checkpoint: str,
                  output_mode: str = "update") -> StreamingQuery:
    """Write a streaming DataFrame with a ``value`` (and optional ``key``) column to a topic."""
    cols = [c for c in ("key", "value") if c in df.columns]
    return (df.select(*[F.col(c).cast("string").alias(c) for c in cols]).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode(output_mode).start())


def console_stream(df: DataFrame, output_mode: str = "complete", rows: int = 20) -> StreamingQuery:
    """Print the result table after every micro-batch."""
    return (df.writeStream.format("console").outputMode(output_mode)
            .option("numRows", rows).option("truncate", False).start())
