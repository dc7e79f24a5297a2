"""Airport-graph jobs over ``flights``: airports are vertices keyed by airport id,
each flight is a directed edge from origin to destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import graph as G
from tidewell.operators.flights import delay_report
from tidewell.operators.ordering import global_position, top_k
from tidewell.plans.common import stored, tables

# Job parameters: a hub origin, target states, carriers and landmark airports.
ORIGIN_CODE = "BIV"
TARGET_STATE = "CD"
FILTERED_TARGET_STATE = "KH"
EXCLUDED_CARRIER = "VT"
MAX_HOPS = 10
FILTERED_MAX_HOPS = 3
LANDMARK_CODES = ("BIV", "RQO")
STATE_SET = ("FU", "DN", "ZA")
KEPT_CARRIER = "PX"
TOP_DEGREES = 5
TOP_RANKS = 10
RESET = 0.15
ROUNDS = 10
TOLERANCE = 0.01


def airport_graph(flights: DataFrame) -> G.Graph:
    """Vertices (id, code, state) from both flight ends; edges (flight_id, src, dst, carrier)."""
    return G.trip_graph(flights, "origin_airport_id", "dest_airport_id",
                        {"code": "origin", "state": "origin_state"},
                        {"code": "dest", "state": "dest_state"}, ["flight_id", "carrier"])


def _graph(spark: SparkSession, base: str) -> G.Graph:
    (flights,) = tables(spark, base, "flights")
    return airport_graph(flights)


_VERTICES_SQL = """
vertices AS (
  SELECT id, min({'code': code, 'state': state}) AS cs FROM (
    SELECT origin_airport_id AS id, origin AS code, origin_state AS state FROM flights
    UNION ALL SELECT dest_airport_id, dest, dest_state FROM flights) GROUP BY id),
routes AS (SELECT DISTINCT origin_airport_id AS src, dest_airport_id AS dst FROM flights)
"""


def graph_build(spark: SparkSession, base: str) -> DataFrame:
    """Build the airport graph, store its edge and vertex tables, return the vertices."""
    g = _graph(spark, base)
    stored(spark, base, "graph_edges", g.edges.select("flight_id", "src", "dst", "carrier"))
    return stored(spark, base, "graph_vertices", g.vertices)


GRAPH_BUILD_SQL = "WITH " + _VERTICES_SQL + " SELECT id, cs.code AS code, cs.state AS state FROM vertices"


def graph_size(spark: SparkSession, base: str) -> DataFrame:
    """Vertex and edge counts."""
    return G.size(_graph(spark, base))


GRAPH_SIZE_SQL = ("WITH " + _VERTICES_SQL +
                  " SELECT (SELECT count(*) FROM vertices) AS vertices, (SELECT count(*) FROM flights) AS edges")


def graph_out_neighbors(spark: SparkSession, base: str, origin: str = ORIGIN_CODE) -> DataFrame:
    """Destinations reached from one origin code, by number of flights."""
    (flights,) = tables(spark, base, "flights")
    per_dest = (flights.where(F.col("origin") == origin).groupBy("dest_airport_id")
                .agg(F.min("dest").alias("dest"), F.count(F.lit(1)).alias("flights")))
    return global_position(per_dest, [F.col("flights").desc(), F.col("dest_airport_id").asc()], "rank").select(
        "dest_airport_id", "dest", "flights", F.col("rank").cast("int"))


GRAPH_OUT_NEIGHBORS_SQL = """
WITH d AS (SELECT dest_airport_id, min(dest) AS dest, count(*) AS flights FROM flights
           WHERE origin = 'BIV' GROUP BY dest_airport_id)
SELECT dest_airport_id, dest, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, dest_airport_id) AS INTEGER) AS rank FROM d
"""


def graph_in_degree(spark: SparkSession, base: str) -> DataFrame:
    """The five airports with the most incoming flights."""
    deg = G.in_degrees(_graph(spark, base))
    return top_k(deg, [F.col("in_degree").desc(), F.col("id").asc()], TOP_DEGREES, "position").select(
        "position", "id", "in_degree")


GRAPH_IN_DEGREE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS position, id, in_degree
FROM (SELECT dest_airport_id AS id, count(*) AS in_degree FROM flights GROUP BY 1)
ORDER BY in_degree DESC, id LIMIT 5
"""


def graph_out_degree(spark: SparkSession, base: str) -> DataFrame:
    """The five airports with the most outgoing flights."""
    deg = G.out_degrees(_graph(spark, base))
    return top_k(deg, [F.col("out_degree").desc(), F.col("id").asc()], TOP_DEGREES, "position").select(
        "position", "id", "out_degree")


GRAPH_OUT_DEGREE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, id) AS INTEGER) AS position, id, out_degree
FROM (SELECT origin_airport_id AS id, count(*) AS out_degree FROM flights GROUP BY 1)
ORDER BY out_degree DESC, id LIMIT 5
"""


def graph_filter_vertices(spark: SparkSession, base: str, states: tuple[str, ...] = STATE_SET) -> DataFrame:
    """Subgraph of airports in a state set: flights between kept airports per (src, dst). All kept airports,
    those without such flights included, are stored as table ``airports_in_states``."""
    sub = G.filter_vertices(_graph(spark, base), F.col("state").isin(list(states)))
    stored(spark, base, "airports_in_states", sub.vertices)
    return sub.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("flights"))


GRAPH_FILTER_VERTICES_SQL = ("WITH " + _VERTICES_SQL + """,
kept AS (SELECT id FROM vertices WHERE cs.state IN ('FU', 'DN', 'ZA'))
SELECT origin_airport_id AS src, dest_airport_id AS dst, count(*) AS flights FROM flights
WHERE origin_airport_id IN (SELECT id FROM kept) AND dest_airport_id IN (SELECT id FROM kept)
GROUP BY 1, 2
""")


def graph_filter_edges_drop_isolated(spark: SparkSession, base: str, carrier: str = KEPT_CARRIER) -> DataFrame:
    """One carrier's flights, then airports left with at least one of them."""
    g = G.drop_isolated(G.filter_edges(_graph(spark, base), F.col("carrier") == carrier))
    outs = G.out_degrees(g).withColumnRenamed("out_degree", "out_flights")
    ins = G.in_degrees(g).withColumnRenamed("in_degree", "in_flights")
    return (g.vertices.join(outs, "id", "left").join(ins, "id", "left")
            .select("id", "code", F.coalesce("out_flights", F.lit(0)).alias("out_flights"),
                    F.coalesce("in_flights", F.lit(0)).alias("in_flights")))


GRAPH_FILTER_EDGES_DROP_ISOLATED_SQL = ("WITH " + _VERTICES_SQL + """,
e AS (SELECT origin_airport_id AS src, dest_airport_id AS dst FROM flights WHERE carrier = 'PX'),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY 1),
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY 1)
SELECT v.id, v.cs.code AS code, coalesce(o.n, 0) AS out_flights, coalesce(i.n, 0) AS in_flights
FROM vertices v LEFT JOIN o USING (id) LEFT JOIN i USING (id)
WHERE o.n IS NOT NULL OR i.n IS NOT NULL
""")


def _search(spark: SparkSession, base: str, target_state: str, max_hops: int,
            excluded_carrier: str | None) -> DataFrame:
    g = _graph(spark, base)
    edges = g.edges if excluded_carrier is None else g.edges.where(F.col("carrier") != excluded_carrier)
    sources = g.vertices.where(F.col("code") == ORIGIN_CODE)
    targets = g.vertices.where(F.col("state") == target_state)
    return G.shortest_paths_between(G.routes(edges), sources, targets, max_hops)


def graph_bfs(spark: SparkSession, base: str) -> DataFrame:
    """All shortest route paths from the origin airport to any airport of the target state,
    up to ten hops."""
    return _search(spark, base, TARGET_STATE, MAX_HOPS, None)


_PATHS_SQL = ("WITH RECURSIVE " + _VERTICES_SQL.replace(
    "routes AS (SELECT DISTINCT origin_airport_id AS src, dest_airport_id AS dst FROM flights)",
    "routes AS (SELECT DISTINCT origin_airport_id AS src, dest_airport_id AS dst FROM flights {where})") + """,
src AS (SELECT id FROM vertices WHERE cs.code = 'BIV'),
tgt AS (SELECT id FROM vertices WHERE cs.state = '{state}'),
reach(v, d) AS (SELECT id, 0 FROM src UNION SELECT r.dst, reach.d + 1 FROM reach JOIN routes r ON r.src = reach.v
                WHERE reach.d < {hops}),
dist AS (SELECT v, min(d) AS d FROM reach GROUP BY v),
best AS (SELECT min(d) AS l FROM dist WHERE v IN (SELECT id FROM tgt)),
walk(path, v, d) AS (SELECT [id], id, 0 FROM src
                     UNION ALL SELECT list_append(walk.path, r.dst), r.dst, walk.d + 1
                     FROM walk JOIN routes r ON r.src = walk.v JOIN dist ON dist.v = r.dst AND dist.d = walk.d + 1
                     WHERE walk.d < (SELECT l FROM best))
SELECT DISTINCT path FROM walk WHERE d = (SELECT l FROM best) AND v IN (SELECT id FROM tgt)
""")

GRAPH_BFS_SQL = _PATHS_SQL.replace("{where}", "").replace("{state}", "CD").replace("{hops}", "10")


def graph_bfs_filtered(spark: SparkSession, base: str) -> DataFrame:
    """Shortest route paths to the target state avoiding one carrier's flights, at most three hops."""
    return _search(spark, base, FILTERED_TARGET_STATE, FILTERED_MAX_HOPS, EXCLUDED_CARRIER)


GRAPH_BFS_FILTERED_SQL = (_PATHS_SQL.replace("{where}", "WHERE carrier <> 'VT'")
                          .replace("{state}", "KH").replace("{hops}", "3"))


def graph_shortest_paths(spark: SparkSession, base: str) -> DataFrame:
    """Hop distance from every airport to each landmark airport along flight direction."""
    g = _graph(spark, base)
    landmarks = g.vertices.where(F.col("code").isin(list(LANDMARK_CODES))).select("id")
    return G.hops_to_landmarks(G.routes(g.edges), landmarks).select("id", "landmark", "distance")


GRAPH_SHORTEST_PATHS_SQL = ("WITH RECURSIVE " + _VERTICES_SQL + """,
lm AS (SELECT id FROM vertices WHERE cs.code IN ('BIV', 'RQO')),
back(v, landmark, d) AS (SELECT id, id, 0 FROM lm
    UNION SELECT r.src, back.landmark, back.d + 1 FROM back JOIN routes r ON r.dst = back.v
    WHERE back.d < (SELECT count(*) FROM vertices))
SELECT v AS id, landmark, CAST(min(d) AS INTEGER) AS distance FROM back GROUP BY v, landmark
""")


def graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Weakly connected components labelled by their smallest airport id."""
    return G.connected_components(_graph(spark, base))


GRAPH_COMPONENTS_SQL = ("WITH RECURSIVE " + _VERTICES_SQL + """,
und AS (SELECT src AS a, dst AS b FROM routes UNION SELECT dst, src FROM routes),
cc(id, c) AS (SELECT id, id FROM vertices UNION SELECT und.b, cc.c FROM cc JOIN und ON und.a = cc.id)
SELECT id, min(c) AS component FROM cc GROUP BY id
""")


def graph_pagerank_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Ten rounds of PageRank (reset 0.15) over flights; the ten highest-ranked airports."""
    ranks = G.pagerank(_graph(spark, base), RESET, ROUNDS)
    return top_k(ranks, [F.col("pagerank").desc(), F.col("id").asc()], TOP_RANKS, "position").select(
        "position", "id", "pagerank")


def graph_pagerank_tolerance(spark: SparkSession, base: str) -> DataFrame:
    """PageRank (reset 0.15) iterated until changes fall under the tolerance, every airport."""
    return G.pagerank_until(_graph(spark, base), RESET, TOLERANCE)


def graph_edge_weights(spark: SparkSession, base: str) -> DataFrame:
    """Transition weight of every flight: one over its origin's number of outgoing flights."""
    return G.edge_weights(_graph(spark, base)).select("flight_id", "src", "dst", "weight")


GRAPH_EDGE_WEIGHTS_SQL = """
SELECT flight_id, origin_airport_id AS src, dest_airport_id AS dst,
       1.0 / count(*) OVER (PARTITION BY origin_airport_id) AS weight FROM flights
"""


def graph_triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """Triangles through each airport, ignoring direction, parallel edges and loops."""
    return G.triangle_counts(_graph(spark, base))


GRAPH_TRIANGLE_COUNT_SQL = ("WITH " + _VERTICES_SQL + """,
e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM routes WHERE src <> dst),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e2.a = e1.b
      JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
m AS (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
SELECT v.id, CAST(count(m.id) AS BIGINT) AS triangles FROM vertices v LEFT JOIN m USING (id) GROUP BY v.id
""")


def flight_delay_report(spark: SparkSession, base: str) -> DataFrame:
    """Punctuality per carrier and month, with subtotals and a grand total."""
    (flights,) = tables(spark, base, "flights")
    return delay_report(flights)


FLIGHT_DELAY_REPORT_SQL = """
WITH f AS (SELECT carrier, CAST(date_trunc('month', fl_date) AS DATE) AS month, CASE WHEN NOT isnan(dep_delay) THEN dep_delay END AS d FROM flights)
SELECT carrier, month, count(*) AS flights, count(*) - count(d) AS cancelled, avg(d) AS mean_delay,
       quantile_disc(d, 0.5) AS median_delay, quantile_disc(d, 0.95) AS p95_delay, avg(CASE WHEN d >= 15 THEN 1 WHEN d < 15 THEN 0 END) AS late_share
FROM f GROUP BY CUBE (carrier, month) HAVING count(*) > 0
"""


def shortest_itineraries(spark: SparkSession, base: str) -> DataFrame:
    """The shortest connection by distance between every two airports, with the airports it passes."""
    (flights,) = tables(spark, base, "flights")
    usable = (F.col("distance") >= 0) & ~F.isnan("distance") & (F.col("distance") < float("inf"))
    edges = flights.where(usable).select(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"),
                                         F.col("distance").alias("cost"))
    return G.cheapest_paths(edges).select(F.col("src").alias("from_id"), F.col("dst").alias("to_id"), F.col("cost").alias("distance"),
                                          (F.size("path") - 1).alias("legs"), "path")
