"""tidewell: DataFrame-first analytics jobs on Apache Spark.

The library is a set of plain functions, DataFrames in and DataFrames out:

* ``tidewell.sources``   - declared table schemas, file scans and sinks
* ``tidewell.functions`` - column-level helpers (tokens, phrases, hashing, JSON messages)
* ``tidewell.operators`` - the analytics: ratings, word statistics, nested documents,
  versioned cells, keyed tables with expiry, graphs, machine learning, news entities
* ``tidewell.streaming`` - Structured Streaming jobs built on the same operators
* ``tidewell.plans``     - ready-made jobs that bind operators to a folder of Parquet tables
"""

__version__ = "0.1.0"
