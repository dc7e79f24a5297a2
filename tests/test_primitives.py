"""File sources and sinks, custom per-key combining, and row lookups in the cell store."""

from __future__ import annotations

import datetime as dt
import math
import operator
import os
import tempfile

from pyspark.sql import functions as F

from tidewell.operators import cells as C
from tidewell.operators.combine import reduce_by_key
from tidewell.sources import files
from tidewell.sources.sinks import append_table, fresh_folder, read_stored, store_named, write_table


def _write_text(lines):
    folder = tempfile.mkdtemp(prefix="files-")
    path = os.path.join(folder, "data.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_csv_scans(spark):
    path = _write_text(["movieId,title,rating", '1,"Heat, Again (1995)",4.5', "2,Zed,3"])
    inferred = files.csv_scan(spark, path, infer=True)
    assert dict(inferred.dtypes) == {"movieId": "int", "title": "string", "rating": "double"}
    assert inferred.where("movieId = 1").first().title == "Heat, Again (1995)"
    strings = files.csv_scan(spark, path)
    assert {t for _, t in strings.dtypes} == {"string"}
    declared = files.csv_scan(spark, path, schema="movie_id long, title string, rating double")
    assert declared.count() == 2


def test_positional_tsv_and_lines(spark):
    path = _write_text(["7\t3\t4.0", "8\t3\t2.5"])
    named = files.delimited_scan_named(spark, path, [("user_id", "int"), ("movie_id", "int"), ("rating", "double")])
    assert [tuple(r) for r in named.orderBy("user_id").collect()] == [(7, 3, 4.0), (8, 3, 2.5)]
    lines = files.text_scan(spark, _write_text(["userId,movieId,rating", "1,10,4.0", "2,x,3.5"]))
    parsed = files.line_fields(lines, "userId,movieId,rating", {"movie": (1, "bigint"), "rating": (2, "double")})
    assert sorted(map(tuple, parsed.collect()), key=repr) == sorted([(10, 4.0), (None, 3.5)], key=repr)


def test_store_and_append(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    first = spark.createDataFrame([("A123", 500)], "cust_id string, amount long")
    write_table(first, f"{folder}/orders")
    append_table(spark.createDataFrame([("B212", 200, "A")], "cust_id string, amount long, status string"),
                 f"{folder}/orders")
    rows = read_stored(spark, f"{folder}/orders").orderBy("cust_id").collect()
    assert [(r.cust_id, r.amount, r.status) for r in rows] == [("A123", 500, None), ("B212", 200, "A")]


def test_named_table_is_replaced_without_deleting_files(spark):
    folder = tempfile.mkdtemp(prefix="named-")
    store_named(spark.createDataFrame([(1,)], "x int"), "orders_by_customer", folder)
    store_named(spark.createDataFrame([(2,), (3,)], "x int"), "orders_by_customer", folder)
    assert sorted(r.x for r in spark.table("orders_by_customer").collect()) == [2, 3]
    assert len([d for d in os.listdir(folder) if d.startswith("run-")]) == 2
    assert fresh_folder(folder) != fresh_folder(folder)


def test_reduce_by_key_native_and_custom(spark):
    pairs = spark.createDataFrame([(1, 2), (3, 4), (3, 6), (3, None)], "key int, value int")
    summed = {r.key: r.value for r in reduce_by_key(pairs, "key", "value", operator.add, "bigint").collect()}
    assert summed == {1: 2, 3: 10}
    hot = spark.range(0, 20000).select((F.col("id") % 3 == 0).cast("int").alias("key"), (F.col("id") % 7).alias("value"))
    gcd = reduce_by_key(hot.repartition(6), "key", "value", math.gcd, "bigint")
    assert {r.key: r.value for r in gcd.collect()} == {0: 1, 1: 1}
    product = {r.key: r.value for r in reduce_by_key(
        spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0)], "key int, value double"),
        "key", "value", operator.mul, "double").collect()}
    assert product == {1: 24.0}


def test_get_rows(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(1, "jsmith", "addr", "city", t0, "nashville"), (2, "jsmith", "addr", "city", t0 + dt.timedelta(1), "denver"),
         (3, "njones", "addr", "city", t0, "miami")],
        "put_seq long, row_key string, family string, qualifier string, ts timestamp, value string")
    got = C.get_rows(log, ["jsmith"]).collect()
    assert [(r.row_key, r.value) for r in got] == [("jsmith", "denver")]
    keys = spark.createDataFrame([("njones",), ("njones",)], "row_key string")
    assert [r.value for r in C.get_rows(log, keys).collect()] == ["miami"]


def test_console_sink_prints_each_batch(spark):
    folder = tempfile.mkdtemp(prefix="console-")
    spark.createDataFrame([("a b",)], "line string").write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("line string").parquet(f"{folder}/in")
    counts = stream.select(F.explode(F.split("line", " ")).alias("word")).groupBy("word").count()
    query = files.console_stream(counts)
    query.processAllAvailable()
    progress = query.lastProgress
    query.stop()
    assert "Console" in progress["sink"]["description"] and progress["numInputRows"] == 1


def test_film_metadata_maps(spark):
    # Made-up metadata lines in the corpus layout; ids and names are invented.
    path = _write_text([
        '101\t/m/0aaa1\tHarbor Lights\t1999-05-01\t1200000\t98.0\t{"/m/02h40lc": "English Language"}'
        '\t{"/m/09c7w0": "United States of America"}\t{"/m/07s9rl0": "Drama", "/m/01z4y": "Comedy"}',
        '102\t/m/0bbb2\tQuiet Field\t\t\t\t{}\t{}\t{"/m/07s9rl0": "Drama"}',
    ])
    rows = {r.movie_id: r for r in files.film_metadata_scan(spark, path).collect()}
    assert rows[101].genres == {"/m/07s9rl0": "Drama", "/m/01z4y": "Comedy"}
    assert rows[101].runtime == 98.0 and rows[101].revenue == 1200000
    assert rows[102].languages == {} and rows[102].revenue is None


def test_command_line_runner_finds_jobs(spark, capsys):
    from tidewell import run
    jobs = run.available_jobs()
    assert {"best_rated_titles", "graph_components", "news_fetch_stats", "tf_idf"} <= set(jobs)
    assert not {"tables", "stored", "airport_graph"} & set(jobs)
    run.main(["--list"])
    assert "cells_scan_latest" in capsys.readouterr().out
