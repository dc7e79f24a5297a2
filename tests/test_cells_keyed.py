"""Versioned cells and keyed tables against SQL, plus small logs built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewell.operators import cells as C
from tidewell.operators import keyed as K
from tidewell.plans import cells as PC
from tidewell.plans import keyed as PK
from comparison import assert_same, data_dir

CASES = [
    (PC.cells_put, PC.CELLS_PUT_SQL),
    (PC.cells_scan_latest, PC.CELLS_SCAN_LATEST_SQL),
    (PC.cells_retain_versions, PC.CELLS_RETAIN_VERSIONS_SQL),
    (PC.cells_read_versions, PC.CELLS_READ_VERSIONS_SQL),
    (PC.cells_get_row_wide, PC.CELLS_GET_ROW_WIDE_SQL),
    (PC.cells_select_columns, PC.CELLS_SELECT_COLUMNS_SQL),
    (PC.cells_scan_range, PC.CELLS_SCAN_RANGE_SQL),
    (PC.cells_count_rows, PC.CELLS_COUNT_ROWS_SQL),
    (PC.cells_scan_prefix, PC.CELLS_SCAN_PREFIX_SQL),
    (PC.cells_get_row, PC.CELLS_GET_ROW_SQL),
    (PK.keyed_upsert, PK.KEYED_UPSERT_SQL),
    (PK.keyed_clustered_layout, PK.KEYED_CLUSTERED_LAYOUT_SQL),
    (PK.keyed_lookup, PK.KEYED_LOOKUP_SQL),
    (PK.keyed_clustered_scan, PK.KEYED_CLUSTERED_SCAN_SQL),
    (PK.keyed_partition_read, PK.KEYED_PARTITION_READ_SQL),
    (PK.keyed_per_partition_limit, PK.KEYED_PER_PARTITION_LIMIT_SQL),
    (PK.keyed_filter_any_column, PK.KEYED_FILTER_ANY_COLUMN_SQL),
    (PK.keyed_secondary_lookup, PK.KEYED_SECONDARY_LOOKUP_SQL),
    (PK.ttl_live_rows, PK.TTL_LIVE_ROWS_SQL),
    (PK.ttl_remaining, PK.TTL_REMAINING_SQL),
    (PK.season_standings, PK.SEASON_STANDINGS_SQL),
    (PK.result_history, PK.RESULT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


def test_parcel_versions(spark):
    """Made-up parcel log: newest values, retained versions and key ranges follow from the put order."""
    puts = [(f"parcel{i % 4}", "addr" if i % 3 else "order", ("city", "state", "numb")[i % 3 - 1], f"v{i}") for i in range(40)]
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(i, r, f, q, base + dt.timedelta(seconds=i), v) for i, (r, f, q, v) in enumerate(puts)],
                                "put_seq long, row_key string, family string, qualifier string, ts timestamp, value string")
    cells = {}
    for row, family, qualifier, value in puts:
        cells.setdefault((row, family, qualifier), []).insert(0, value)
    latest = {(r.row_key, r.family, r.qualifier): r.value for r in C.latest_cells(log).collect()}
    assert latest == {k: v[0] for k, v in cells.items()}
    kept = {}
    for r in C.retained_versions(log, {"addr": 1, "order": 3}, requested=5).orderBy("version").collect():
        kept.setdefault((r.row_key, r.family, r.qualifier), []).append(r.value)
    assert kept == {k: v[:1 if k[1] == "addr" else 3] for k, v in cells.items()}
    assert {r.row_key for r in C.latest_cells(C.scan_from(log, "parcel2")).collect()} == {"parcel2", "parcel3"}
    assert {r.row_key for r in C.latest_cells(C.scan_prefix(log, "parcel2")).collect()} == {"parcel2"}


def test_late_put_with_old_stamp_does_not_win(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(1, "r", "addr", "city", t0 + dt.timedelta(hours=1), "new"),
         (2, "r", "addr", "city", t0, "old-but-late"),
         (3, "r", "addr", "city", t0 + dt.timedelta(hours=1), "replayed")],
        "put_seq long, row_key string, family string, qualifier string, ts timestamp, value string")
    assert C.latest_cells(log).first().value == "replayed"


def test_put_cells_from_wide_rows(spark):
    empty = spark.createDataFrame([], "put_seq long, row_key string, family string, qualifier string, "
                                      "ts timestamp, value string")
    wide = spark.createDataFrame([(1, "Ann", None), (2, None, "Oslo")], "id long, name string, city string")
    log = C.put_cells(empty, wide, "id", {"name": ("account", "name"), "city": ("address", "city")},
                      F.lit(dt.datetime(2024, 1, 1)).cast("timestamp"), F.col("id"))
    assert sorted((r.row_key, r.family, r.value) for r in log.collect()) == [
        ("1", "account", "Ann"), ("2", "address", "Oslo")]


def test_ttl_expiry_is_exact_and_resolves_first(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    writes = spark.createDataFrame(
        [(1, 2024, "GP", 1, "a", "Ann", 5, t0, None),
         (2, 2024, "GP", 1, "b", "Bob", 7, t0 + dt.timedelta(seconds=10), 100),
         (3, 2024, "GP", 2, "c", "Cid", 3, t0, 50)],
        "write_id long, race_year int, race_name string, rank int, cyclist_id string, cyclist_name string, "
        "points int, written_at timestamp, ttl_seconds long")
    spec = K.KeySpec(("race_year", "race_name"), ("rank",))
    at = F.lit(t0 + dt.timedelta(seconds=50))
    live = {r["rank"]: r.cyclist_name for r in K.live_rows(writes, spec, ["cyclist_name"], at).collect()}
    assert live == {1: "Bob"}  # rank 2 expires exactly at +50 s; Bob's expiry does not bring Ann back
    later = F.lit(t0 + dt.timedelta(seconds=200))
    assert K.live_rows(writes, spec, ["cyclist_name"], later).count() == 0


def test_secondary_lookup_filter_reaches_scan(spark, sf001):
    plan = PK.keyed_secondary_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(rank,1)" in plan


def test_clustered_layout_files_are_sorted(spark, sf001):
    stored = PK.keyed_clustered_layout(spark, sf001)
    per_file = stored.select(F.input_file_name().alias("f"), "race_year", "race_name", "rank").collect()
    files = {}
    for r in per_file:
        files.setdefault(r.f, []).append((r.race_year, r.race_name.encode(), r["rank"]))
    assert len(files) >= 1
    for rows in files.values():
        assert rows == sorted(rows)


def test_hot_partition_positions_match_brute_force(spark):
    """One race partition holds a third of all writes; positions and limits stay exact."""
    import pandas as pd

    rows = []
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    wid = 0
    for race in range(30):
        ranks = 3000 if race == 0 else 100
        for rank in range(1, ranks + 1):
            for copy in range(2 if rank % 7 == 0 else 1):
                wid += 1
                rows.append((wid, 2024, f"race-{race}", rank, f"c{rank % 50}", f"name-{wid}", wid % 11,
                             t0 + dt.timedelta(seconds=wid), None))
    writes = spark.createDataFrame(rows, "write_id long, race_year int, race_name string, rank int, "
                                         "cyclist_id string, cyclist_name string, points int, "
                                         "written_at timestamp, ttl_seconds long").repartition(16)
    spec = K.KeySpec(("race_year", "race_name"), ("rank",))
    resolved = K.resolve(writes, spec, ["cyclist_name", "points"])
    got = K.with_position(resolved, spec).toPandas()
    expected = pd.DataFrame(rows, columns=["write_id", "race_year", "race_name", "rank", "cyclist_id", "cyclist_name",
                                           "points", "written_at", "ttl_seconds"])
    expected = expected.sort_values("write_id").groupby(["race_year", "race_name", "rank"]).tail(1)
    expected["position"] = expected.groupby(["race_year", "race_name"])["rank"].rank(method="first").astype(int)
    merged = got.merge(expected, on=["race_year", "race_name", "rank"], suffixes=("", "_x"))
    assert len(got) == len(expected) == len(merged)
    assert (merged.position == merged.position_x).all() and (merged.cyclist_name == merged.cyclist_name_x).all()
    limited = K.per_partition_limit(resolved, spec, 2)
    assert limited.count() == 60 and limited.where("position > 2").count() == 0
