"""Graph jobs against SQL, a small ferry network with brute-force answers,
and PageRank against a dense power iteration."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.operators import graph as G
from tidewell.plans import graph as P
from comparison import assert_same, data_dir, duck

CASES = [
    (P.graph_build, P.GRAPH_BUILD_SQL),
    (P.graph_size, P.GRAPH_SIZE_SQL),
    (P.graph_out_neighbors, P.GRAPH_OUT_NEIGHBORS_SQL),
    (P.graph_in_degree, P.GRAPH_IN_DEGREE_SQL),
    (P.graph_out_degree, P.GRAPH_OUT_DEGREE_SQL),
    (P.graph_filter_vertices, P.GRAPH_FILTER_VERTICES_SQL),
    (P.graph_filter_edges_drop_isolated, P.GRAPH_FILTER_EDGES_DROP_ISOLATED_SQL),
    (P.graph_bfs, P.GRAPH_BFS_SQL),
    (P.graph_bfs_filtered, P.GRAPH_BFS_FILTERED_SQL),
    (P.graph_shortest_paths, P.GRAPH_SHORTEST_PATHS_SQL),
    (P.graph_components, P.GRAPH_COMPONENTS_SQL),
    (P.graph_edge_weights, P.GRAPH_EDGE_WEIGHTS_SQL),
    (P.graph_triangle_count, P.GRAPH_TRIANGLE_COUNT_SQL),
    (P.flight_delay_report, P.FLIGHT_DELAY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


FERRIES = [(10, 20), (20, 10), (20, 30), (30, 40), (40, 20), (40, 50), (60, 70), (70, 60), (10, 30), (50, 10)]


@pytest.fixture(scope="module")
def ferries(spark):
    """Made-up ferry lines between eight harbours, one of them without any."""
    return G.Graph(spark.createDataFrame([(i,) for i in range(10, 90, 10)], "id long"),
                   spark.createDataFrame(FERRIES, "src long, dst long"))


def _hops(start: int) -> dict[int, int]:
    """Steps from ``start`` to every harbour that can be reached."""
    seen, last = {start: 0}, [start]
    while last:
        last = [d for s, d in FERRIES if s in last and d not in seen]
        seen |= {d: max(seen.values()) + 1 for d in last}
    return seen


def test_ferry_hops_match_breadth_first_search(ferries):
    landmarks = ferries.vertices.where("id in (30, 70)")
    got = {(r.id, r.landmark): r.distance for r in G.hops_to_landmarks(G.routes(ferries.edges), landmarks).collect()}
    assert got == {(i, m): _hops(i)[m] for i in range(10, 90, 10) for m in (30, 70) if m in _hops(i)}


def test_ferry_components_and_triangles(ferries):
    near = {frozenset(e) for e in FERRIES}
    triangles = {i: sum(frozenset((a, b)) in near for a in range(10, 90, 10) for b in range(a, 90, 10)
                        if {frozenset((i, a)), frozenset((i, b))} <= near and a != b) for i in range(10, 90, 10)}
    assert {r.id: r.triangles for r in G.triangle_counts(ferries).collect()} == triangles
    assert {r.id: r.component for r in G.connected_components(ferries).collect()} == {
        10: 10, 20: 10, 30: 10, 40: 10, 50: 10, 60: 60, 70: 60, 80: 80}


def test_overlapping_sets_give_zero_hops(ferries):
    a = ferries.vertices.where("id IN (10, 20)")
    b = ferries.vertices.where("id IN (20, 30)")
    assert [r.path for r in G.shortest_paths_between(G.routes(ferries.edges), a, b, 10).collect()] == [[20]]


def test_long_chain_components_converge(spark):
    n = 300
    chain = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "src long, dst long")
    g = G.Graph(spark.range(n).select(F.col("id")), chain)
    labels = {r.component for r in G.connected_components(g).collect()}
    assert labels == {0}


def _dense_pagerank(base, reset=0.15):
    edges = duck(base, "SELECT origin_airport_id AS s, dest_airport_id AS d FROM flights")
    ids = sorted(set(edges.s) | set(edges.d))
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d in zip(edges.s, edges.d):
        m[index[d], index[s]] += 1
        out[index[s]] += 1
    m = m / np.where(out > 0, out, 1)
    r = np.ones(n)
    for _ in range(2000):
        r = reset + (1 - reset) * m @ r
    return ids, r * n / r.sum()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_pagerank_tolerance_near_fixed_point(spark, folder):
    base = data_dir(folder)
    ids, exact = _dense_pagerank(base)
    got = {r.id: r.pagerank for r in P.graph_pagerank_tolerance(spark, base).collect()}
    assert len(got) == len(ids)
    assert sum(got.values()) == pytest.approx(len(ids), rel=1e-6)
    for v, x in zip(ids, exact):
        assert got[v] == pytest.approx(x, rel=0.02)


def test_pagerank_fixed_top_ten(spark, sf001):
    edges = duck(sf001, "SELECT origin_airport_id AS s, dest_airport_id AS d FROM flights")
    ids = sorted(set(edges.s) | set(edges.d))
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d in zip(edges.s, edges.d):
        m[index[d], index[s]] += 1
        out[index[s]] += 1
    m = m / np.where(out > 0, out, 1)
    r = np.ones(n)
    for _ in range(10):
        r = 0.15 + 0.85 * m @ r
    r = r * n / r.sum()
    order = sorted(range(n), key=lambda i: (-r[i], ids[i]))[:10]
    got = P.graph_pagerank_fixed(spark, sf001).orderBy("position").collect()
    assert [g.id for g in got] == [ids[i] for i in order]
    for g, i in zip(got, order):
        assert g.pagerank == pytest.approx(r[i], rel=1e-9)


def test_build_stores_edge_and_vertex_tables(spark, sf001):
    vertices = P.graph_build(spark, sf001)
    edges = spark.table("graph_edges")
    assert edges.columns == ["flight_id", "src", "dst", "carrier"]
    assert edges.count() == spark.read.parquet(f"{sf001}/flights.parquet").count()
    assert spark.table("graph_vertices").count() == vertices.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_itineraries_are_shortest(spark, folder):
    base = data_dir(folder)
    links = duck(base, "SELECT origin_airport_id AS s, dest_airport_id AS d, min(distance) AS m FROM flights "
                       "WHERE distance >= 0 AND NOT isnan(distance) AND NOT isinf(distance) GROUP BY ALL")
    ids = sorted(set(links.s) | set(links.d))
    at = {v: i for i, v in enumerate(ids)}
    link = {(s, d): m for s, d, m in links.itertuples(index=False, name=None)}
    dist = np.full((len(ids), len(ids)), np.inf)
    for (s, d), m in link.items():
        dist[at[s], at[d]] = m
    np.fill_diagonal(dist, 0)
    for k in range(len(ids)):
        dist = np.minimum(dist, dist[:, [k]] + dist[[k], :])
    rows = P.shortest_itineraries(spark, base).collect()
    assert len(rows) == np.isfinite(dist).sum() - len(ids)
    for r in rows:
        assert r.distance == pytest.approx(dist[at[r.from_id], at[r.to_id]]) == pytest.approx(sum(link[x] for x in zip(r.path, r.path[1:])))
        assert (r.path[0], r.path[-1], len(set(r.path)), len(r.path)) == (r.from_id, r.to_id, r.legs + 1, r.legs + 1)
