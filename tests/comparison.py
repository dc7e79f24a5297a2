"""Table folders and comparison of jobs with DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["movies", "ratings", "tags", "plot_summaries", "movie_reviews", "news_feed", "listings",
          "restaurants", "cell_puts", "keyed_writes", "flights", "cars", "film_metadata", "character_metadata"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def duck_rows(base: str, sql: str):
    """Rows as Python objects (NULL stays None, NaN stays NaN), the column names and their types."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols, [str(d[1]) for d in cur.description]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), digits)
    except Exception:
        pass
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(result, digits=6):
    records, cols, _ = result
    return sorted((tuple(_norm(v, digits) for v in rec) for rec in records), key=repr), cols


def assert_same(df, base: str, sql: str, digits: int = 6):
    result = duck_rows(base, sql)
    expected, cols = rows_of_duck(result, digits)
    assert df.columns == cols, (df.columns, cols)
    whole = {"INTEGER": "int", "BIGINT": "bigint"}
    types = {c: whole[t] for c, t in zip(cols, result[2]) if t in whole}
    assert {c: t for c, t in df.dtypes if c in types} == types
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
