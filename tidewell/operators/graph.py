"""Graph analytics on a pair of DataFrames: vertices ``(id, ...)`` and edges ``(src, dst, ...)``.

Everything is written as joins and aggregations so work is spread over the
cluster by vertex or edge keys:

* searches advance a frontier one hop per round, drop visited vertices with an
  anti-join, and stop at the first round that reaches a target;
* connected components alternate large-star and small-star contraction
  (Kiveris et al., SoCC 2014), which needs O(log² n) rounds rather than one
  round per unit of diameter;
* chains of shared groups (actors who share films) are searched over the two-sided
  graph of members and groups, never over pairs of members;
* PageRank joins ranks to per-edge transition weights and sums per destination;
* triangles orient every edge from the lower-degree to the higher-degree end,
  so each vertex expands only its O(√m) out-neighbours (Suri and Vassilvitskii,
  WWW 2011) and no hub's whole neighbourhood is paired up.

Iterative loops checkpoint their state every round to the session's reliable
checkpoint folder, which cuts the lineage and survives lost executors, and
raise an error instead of returning a partial answer when a round limit is hit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.session import pinned as _pin


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices`` with column ``id``; ``edges`` with ``src`` and ``dst``."""

    vertices: DataFrame
    edges: DataFrame


class RoundLimitExceeded(RuntimeError):
    """An iterative algorithm did not converge within its round limit."""


def trip_graph(trips: DataFrame, src_id: str, dst_id: str, src_attrs: dict[str, str],
               dst_attrs: dict[str, str], edge_cols: Iterable[str] = ()) -> Graph:
    """Graph from a trip table: one edge per row (parallel edges kept), vertices from both ends.

    ``src_attrs``/``dst_attrs`` map vertex attribute names to the trip columns that carry
    them at either end; a vertex takes the smallest attribute tuple seen on either side.
    """
    names = list(src_attrs)
    # Both ends of every trip in one pass over the trips.
    origin = F.struct(F.col(src_id).alias("id"), *[F.col(src_attrs[n]).alias(n) for n in names])
    destination = F.struct(F.col(dst_id).alias("id"), *[F.col(dst_attrs[n]).alias(n) for n in names])
    ends = trips.select(F.explode(F.array(origin, destination)).alias("_e")).select("_e.*")
    vertices = ends.groupBy("id").agg(F.min(F.struct(*names)).alias("_a")).select(
        "id", *[F.col(f"_a.{n}").alias(n) for n in names])
    edges = trips.select(*edge_cols, F.col(src_id).alias("src"), F.col(dst_id).alias("dst"))
    return Graph(vertices, edges)


def size(g: Graph) -> DataFrame:
    """One row: number of vertices and of edges (parallel edges counted), in one pass."""
    tagged = g.vertices.select(F.lit(1).alias("_v"), F.lit(0).alias("_e")).union(
        g.edges.select(F.lit(0).alias("_v"), F.lit(1).alias("_e")))
    return tagged.agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("vertices"),
                      F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("edges"))


def in_degrees(g: Graph) -> DataFrame:
    """(id, in_degree) of vertices with at least one incoming edge."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(g: Graph) -> DataFrame:
    """(id, out_degree) of vertices with at least one outgoing edge."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def filter_vertices(g: Graph, cond: Column) -> Graph:
    """Keep matching vertices and only the edges between two kept vertices."""
    kept = g.vertices.where(cond)
    # The kept ids (one row per vertex) are materialised once for both endpoint checks.
    ids = _pin(kept.select("id"))
    edges = (g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(kept, edges)


def filter_edges(g: Graph, cond: Column) -> Graph:
    """Keep matching edges and every vertex."""
    return Graph(g.vertices, g.edges.where(cond))


def drop_isolated(g: Graph) -> Graph:
    """Remove vertices with no edge in either direction."""
    ends = g.edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return Graph(g.vertices.join(ends, "id", "left_semi"), g.edges)


def edge_weights(g: Graph) -> DataFrame:
    """Every edge with weight = 1 / out-degree of its source (weights leaving a vertex sum to 1)."""
    return g.edges.join(_pin(out_degrees(g)), g.edges["src"] == F.col("id")).drop("id").withColumn(
        "weight", F.lit(1.0) / F.col("out_degree")).drop("out_degree")


def routes(edges: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs."""
    return edges.select("src", "dst").distinct()


# ---------------------------------------------------------------- searches

def bfs_layers(route_pairs: DataFrame, sources: DataFrame, targets: DataFrame, max_hops: int) -> tuple[DataFrame, int | None]:
    """Hop distance from the source set to every vertex reached before the first target.

    Returns ``(dist, L)`` where ``dist`` holds (id, d) for d <= L and ``L`` is the fewest
    hops from any source to any target, or None when no target lies within ``max_hops``.
    Each level is one pinned frontier and one small action (its size and whether it
    touches a target); ``dist`` is the union of the pinned frontiers.
    """
    flagged = targets.select("id").distinct().withColumn("_t", F.lit(True))

    def level(ids: DataFrame, hop: int) -> tuple[DataFrame, int, bool]:
        pinned = _pin(ids.join(flagged, "id", "left").select(
            "id", F.lit(hop).alias("d"), F.coalesce("_t", F.lit(False)).alias("_t")))
        size, hit = pinned.agg(F.count(F.lit(1)), F.max(F.col("_t").cast("int"))).first()
        return pinned, size, bool(hit)

    frontier, size, hit = level(sources.select("id").distinct(), 0)
    dist = frontier
    for hop in range(0, max_hops + 1):
        if hit:
            return dist.select("id", "d"), hop
        if hop == max_hops or size == 0:
            break
        nxt = (frontier.join(route_pairs, frontier["id"] == route_pairs["src"])
               .select(F.col("dst").alias("id")).distinct()
               .join(dist.select("id"), "id", "left_anti"))
        frontier, size, hit = level(nxt, hop + 1)
        if size == 0:
            break
        dist = dist.unionByName(frontier)
    return dist.select("id", "d"), None


def shortest_paths_between(route_pairs: DataFrame, sources: DataFrame, targets: DataFrame,
                           max_hops: int = 10) -> DataFrame:
    """Every distinct directed path of the overall shortest length L <= ``max_hops`` from a
    source to a target, as ``path`` = array of vertex ids (L = 0 when the sets overlap).

    Paths are grown only along edges of the shortest-path layers that still lead to a
    target, so no work is spent on dead ends and the cost follows the output size.
    """
    # The route table and target set are read every level: materialise them once.
    route_pairs = _pin(route_pairs)
    targets = _pin(targets.select("id").distinct())
    dist, length = bfs_layers(route_pairs, sources, targets, max_hops)
    spark = route_pairs.sparkSession
    if length is None:
        return spark.createDataFrame([], "path array<bigint>")
    tgt = targets.select("id").distinct()
    # Backward pass: vertices of layer i that reach a target in exactly L - i hops.
    good = dist.where(F.col("d") == length).join(tgt, "id", "left_semi").select("id")
    alive = {length: _pin(good)}
    for i in range(length - 1, -1, -1):
        layer = dist.where(F.col("d") == i).select("id")
        nxt = alive[i + 1].withColumnRenamed("id", "dst")
        step = route_pairs.join(nxt, "dst", "left_semi").select(F.col("src").alias("id")).distinct()
        alive[i] = _pin(layer.join(step, "id", "left_semi"))
    # Each hop reads the previous one once and there are at most ``max_hops`` hops, so the
    # growing paths need no checkpoint; the pinned layers keep every join small.
    paths = alive[0].select(F.array(F.col("id")).alias("path"), F.col("id").alias("tip"))
    for i in range(1, length + 1):
        nxt = alive[i].withColumnRenamed("id", "dst")
        hop = route_pairs.join(nxt, "dst", "left_semi")
        paths = paths.join(hop, paths["tip"] == hop["src"]).select(
            F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("tip"))
    return paths.select("path")


def hops_to_landmarks(route_pairs: DataFrame, landmarks: DataFrame, max_rounds: int = 10_000,
                      repin_every: int = 8) -> DataFrame:
    """(id, landmark, distance): fewest hops from each vertex to each landmark along edge
    direction; unreachable pairs are absent. A multi-source search over reversed edges."""
    frontier = _pin(landmarks.select(F.col("id"), F.col("id").alias("landmark")).distinct()
                    .withColumn("distance", F.lit(0)))
    seen = frontier
    reverse = _pin(route_pairs.select(F.col("dst").alias("id"), F.col("src").alias("prev")))
    for rounds in range(1, max_rounds + 1):
        nxt = (frontier.join(reverse, "id").select(F.col("prev").alias("id"), "landmark").distinct()
               .join(seen.select("id", "landmark"), ["id", "landmark"], "left_anti")
               .withColumn("distance", F.lit(rounds)))
        frontier = _pin(nxt)
        if frontier.isEmpty():
            return seen
        seen = seen.unionByName(frontier)
        if rounds % repin_every == 0:
            seen = _pin(seen)
    raise RoundLimitExceeded(f"landmark search did not finish in {max_rounds} rounds")


def cheapest_paths(edges: DataFrame) -> DataFrame:
    """(src, dst, cost, path) of the cheapest path between every two different vertices that one joins.

    ``edges``: src, dst and a ``cost`` of 0 or more; the cheapest of parallel edges counts. Every round
    adds one edge to the paths that the last round found or made cheaper, until none gets any cheaper.
    """
    links = _pin(edges.where("src != dst").groupBy("src", "dst").agg(F.min("cost").alias("cost")))
    steps = links.select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("cost").alias("more"))
    best = changed = _pin(links.select("src", "dst", "cost", F.array("src", "dst").alias("path")))
    while not changed.isEmpty():
        longer = (changed.join(steps, "dst").where("next != src")
                  .groupBy("src", F.col("next").alias("dst"))
                  .agg(F.min(F.struct((F.col("cost") + F.col("more")).alias("cost"), F.concat("path", F.array("next")).alias("path"))).alias("new")))
        known = best.withColumnsRenamed({"cost": "old_cost", "path": "old_path"})
        merged = longer.join(known, ["src", "dst"], "full")
        cheaper = F.coalesce(F.col("new.cost") < F.col("old_cost"), F.col("old_cost").isNull())
        merged = _pin(merged.select("src", "dst", cheaper.alias("cheaper"), F.when(cheaper, F.col("new.cost")).otherwise(F.col("old_cost")).alias("cost"),
                                    F.when(cheaper, F.col("new.path")).otherwise(F.col("old_path")).alias("path")))
        best, changed = merged.drop("cheaper"), merged.where("cheaper").drop("cheaper")
    return best


def membership_chains(links: DataFrame, start: DataFrame, repin_every: int = 8) -> DataFrame:
    """(member, distance, chain): the shortest chain of shared groups from ``start`` to every member.

    ``links`` holds (member, group) rows; members of one group are neighbours. A group is entered
    from one member of the last round only, so a group of very many members never pairs them up.
    Neighbours of the last round are new unless they belong to it or to the round before: nothing
    further back can be next to it. ``start`` has one ``member`` row; the number of rounds is not limited.
    """
    links = _pin(links.select("member", "group").distinct())
    before = start.select("member").limit(0)
    last = _pin(start.select("member", F.lit(0).alias("distance"), F.array("member").alias("chain")))
    seen, rounds = last, 0
    while not last.isEmpty():
        rounds += 1
        entered = last.join(links, "member").groupBy("group").agg(F.min("chain").alias("chain"))
        found = (entered.join(links, "group").groupBy("member").agg(F.min("chain").alias("chain"))
                 .join(last.select("member").union(before), "member", "left_anti"))
        before = last.select("member")
        last = _pin(found.select("member", F.lit(rounds).alias("distance"), F.concat("chain", F.array("member")).alias("chain")))
        seen = seen.union(last)
        if rounds % repin_every == 0:
            seen = _pin(seen)
    return seen


# ------------------------------------------------------ connected components

def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct (hi, lo) pairs with hi > lo: each undirected non-loop edge once."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    # The centre of a large component has all its members as neighbours: a hot key of the join.
    low = _pin(both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("_mv", "u").alias("m")))
    linked = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return (linked.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    low = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = pairs.join(low, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b")).union(
        low.select(F.col("hi").alias("a"), F.col("m").alias("b")))
    return (linked.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())


def connected_components(g: Graph, max_rounds: int = 200) -> DataFrame:
    """(id, component): weakly connected components labelled by their smallest vertex id;
    an isolated vertex is its own component."""
    pairs = _pin(_undirected_pairs(g.edges))
    for _ in range(max_rounds):
        nxt = _pin(_small_star(_large_star(pairs)))
        same = (nxt.withColumn("_n", F.lit(True))
                .join(pairs.withColumn("_o", F.lit(True)), ["hi", "lo"], "full_outer")
                .where(F.col("_n").isNull() | F.col("_o").isNull()).isEmpty())
        pairs = nxt
        if same:
            # Converged to stars: every non-centre vertex points at its centre, the minimum.
            label = pairs.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component"))
            return (g.vertices.select("id").join(label, "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")))
    raise RoundLimitExceeded(f"components did not converge in {max_rounds} rounds")


# ---------------------------------------------------------------- PageRank

def _transition(g: Graph) -> DataFrame:
    """(src, dst, w): share of src's edges going to dst; parallel edges each count."""
    multiplicity = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = multiplicity.groupBy("src").agg(F.sum("n").alias("out"))
    return multiplicity.join(out, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("w"))


def _pagerank_round(ranks: DataFrame, weights: DataFrame, reset: float) -> DataFrame:
    """One round; the previous rank is kept as ``prev`` so the change needs no second join."""
    flow = (ranks.join(weights, ranks["id"] == weights["src"])
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
    return ranks.select("id", F.col("rank").alias("prev")).join(flow, "id", "left").select(
        "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("inflow", F.lit(0.0))).alias("rank"), "prev")


def _scaled(ranks: DataFrame) -> DataFrame:
    """Scale ranks so they sum to the number of vertices (the factor is a scalar subquery)."""
    factor = ranks.agg(F.count(F.lit(1)) / F.sum("rank")).scalar()
    return ranks.select("id", (F.col("rank") * factor).alias("pagerank"))


def pagerank(g: Graph, reset: float = 0.15, rounds: int = 10, rounds_per_pin: int = 2) -> DataFrame:
    """(id, pagerank) after a fixed number of rounds starting from 1, scaled to sum to |V|.

    Each round: r(v) = reset + (1 - reset) * Σ r(u) · share(u→v); vertices without
    out-edges pass nothing on. ``rounds_per_pin`` rounds run in one job before the
    ranks are checkpointed.
    """
    weights = _pin(_transition(g))
    ranks = _pin(g.vertices.select("id").withColumn("rank", F.lit(1.0)))
    for done in range(1, rounds + 1):
        ranks = _pagerank_round(ranks, weights, reset).drop("prev")
        if done % rounds_per_pin == 0 or done == rounds:
            ranks = _pin(ranks)
    return _scaled(ranks)


def pagerank_until(g: Graph, reset: float = 0.15, tol: float = 0.01, max_rounds: int = 1000,
                   rounds_per_pin: int = 4) -> DataFrame:
    """(id, pagerank) iterated until the remaining error is below ``tol`` (relative), scaled to |V|.

    The round map contracts by (1 - reset), so the distance to the fixed point is at
    most (1 - reset) / reset times the last change; iteration stops once that bound,
    measured relative to each vertex's rank, is under ``tol``.
    """
    weights = _pin(_transition(g))
    # Start at 1, the mean of the ranks at the fixed point: far fewer rounds than starting at
    # ``reset``, and the answer is the same fixed point.
    ranks = _pin(g.vertices.select("id").withColumn("rank", F.lit(1.0)))
    factor = (1.0 - reset) / reset
    for _ in range(0, max_rounds, rounds_per_pin):
        step = ranks
        for _ in range(rounds_per_pin - 1):
            step = _pagerank_round(step, weights, reset).drop("prev")
        nxt = _pin(_pagerank_round(step, weights, reset))
        change = nxt.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("c")).first().c
        ranks = nxt.drop("prev")
        if change is None or change * factor < tol:
            return _scaled(ranks)
    raise RoundLimitExceeded(f"PageRank did not converge in {max_rounds} rounds")


# ---------------------------------------------------------------- triangles

def triangle_counts(g: Graph) -> DataFrame:
    """(id, triangles) for every vertex: triangles through it, ignoring direction, parallel
    edges and loops; vertices in none get 0."""
    pairs = _pin(_undirected_pairs(g.edges).select(F.col("lo").alias("a"), F.col("hi").alias("b")))
    degree = _pin(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("deg")))
    da = degree.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = degree.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    ranked = pairs.join(da, "a").join(db, "b")
    forward = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _pin(ranked.select(F.when(forward, F.col("a")).otherwise(F.col("b")).alias("x"),
                                  F.when(forward, F.col("b")).otherwise(F.col("a")).alias("y")))
    first = oriented.select(F.col("x").alias("u"), F.col("y").alias("v"))
    second = oriented.select(F.col("x").alias("v"), F.col("y").alias("w"))
    closing = oriented.select(F.col("x").alias("u"), F.col("y").alias("w"))
    tri = first.join(second, "v").join(closing, ["u", "w"], "left_semi")
    per_vertex = tri.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    return g.vertices.select("id").join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
