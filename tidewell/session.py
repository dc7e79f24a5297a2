"""Session helpers: a configured SparkSession and shared storage locations.

Jobs never invent machine-local folders. Scratch data (checkpoints that cut long
lineages, stream progress, stored result tables) lives under locations the cluster
names: ``spark.checkpoint.dir`` for checkpoints and ``spark.sql.warehouse.dir`` for
stored tables. A location is only chosen here when the session leaves it unset.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC instants, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen ids, running counts) grows with history: keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tidewell", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are UTC instants; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's reliable checkpoint folder, set on the session when still unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def pinned(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in reliable storage.

    Besides sparing later steps the work, this lets Spark split hot keys: it cuts a skewed side of a
    join into several tasks only if the other side comes straight from a shuffle of stored rows, not
    out of an aggregation by the same key.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_root(spark: SparkSession) -> str:
    """Folder for stored result tables: ``spark.tidewell.output.dir`` or the warehouse."""
    configured = spark.conf.get("spark.tidewell.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return warehouse_root(spark).rstrip("/") + "/tidewell"


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, else one under the warehouse: the same for every
    session of the cluster, unlike the checkpoint folder that Spark makes for each session in it."""
    return (spark.conf.get("spark.checkpoint.dir", None) or warehouse_root(spark) + "/_checkpoints").rstrip("/")


def progress_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where the streaming job ``job`` over ``source`` keeps progress and results, so that its next run goes on from there."""
    return f"{shared_root(spark)}/progress/{job}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run (stream progress, staging)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
