"""Undirected graphs: edge lists, degrees and connected components.

Connected components use the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a few
aggregates and equi-joins over the edge list; a neighbourhood minimum is an aggregate,
never a collected list, so a hub vertex with millions of neighbours is combined partially
before the shuffle.  The minima are checkpointed before they meet the edges: adaptive
execution splits a hub's join partition only if both sides come straight from a shuffle.  The
number of rounds grows with the logarithm of the component size, not with its diameter,
so a long path settles in a handful of rounds.  Every round is checkpointed to the shared
checkpoint folder, which bounds the lineage and lets a lost executor's work be recomputed
from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import fresh_dir, shared_dir

ROUNDS_PER_TEST = 4  # rounds of page ranks between two tests whether they have settled
LISTED = 1000  # neighbours in one list while core numbers are found

class ComponentsDidNotSettle(RuntimeError):
    """Raised when the labelling has not reached a fixed point within ``max_rounds``."""


class RanksDidNotSettle(RuntimeError):
    """Raised when page ranks are not exact enough within ``max_rounds``."""


def adjacency_edges(links: DataFrame, vertex: str = "vertex_id", neighbours: str = "neighbours") -> DataFrame:
    """Distinct ``(src, dst)`` pairs of adjacency-list rows, with ``(v, v)`` for every row.

    Direction is kept as listed; the self pair keeps a vertex without neighbours.
    """
    listed = F.array_union(F.array(F.col(vertex)), F.coalesce(F.col(neighbours), F.array()))
    return links.select(F.col(vertex).alias("src"), F.explode(listed).alias("dst")).distinct()


def neighbour_pairs(links: DataFrame, vertex: str = "vertex_id", neighbours: str = "neighbours") -> DataFrame:
    """``(src, dst)`` per listed neighbour plus ``(v, v)`` per row, repeats not removed."""
    listed = F.array_union(F.array(F.col(vertex)), F.coalesce(F.col(neighbours), F.array()))
    return links.select(F.col(vertex).alias("src"), F.explode(listed).alias("dst"))


def vertex_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, degree)``: distinct other vertices joined to each vertex, either direction.

    Every endpoint is a vertex; self-loops and repeats add nothing, so an isolated vertex
    has degree 0.  One aggregation: each edge contributes both orientations, each endpoint
    a presence row with a null neighbour that ``count_distinct`` ignores.
    """
    s, d = F.col(src), F.col(dst)
    other = F.when(s != d, d)
    rows = edges.select(F.explode(F.array(
        F.struct(s.alias("vertex"), other.alias("other")),
        F.struct(d.alias("vertex"), F.when(s != d, s).alias("other")),
    )).alias("r")).select("r.vertex", "r.other")
    return (rows.where(F.col("vertex").isNotNull()).groupBy("vertex")
            .agg(F.count_distinct("other").alias("degree")))


def isolated_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex)`` for every vertex of degree 0."""
    return vertex_degrees(edges, src, dst).where(F.col("degree") == 0).select("vertex")


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the shared folder: smaller than a checkpoint, and of known size when joins are planned."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``x`` to the minimum of ``x``'s closed neighbourhood.

    Each input edge yields at most one output edge, so repeats are left for the
    ``distinct`` at the end of the small-star step rather than removed by a shuffle here.
    """
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y")))
    mins = _checkpoint(both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m")))
    return (both.where(F.col("y") > F.col("x")).join(mins, "x")
            .select(F.col("y").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and all its smaller neighbours to the smallest of them."""
    mins = _checkpoint(edges.groupBy("u").agg(F.min("v").alias("m")))
    moved = (edges.join(mins, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _star_violations(edges: DataFrame) -> int:
    """Vertices that break the star form: two smaller neighbours, or a parent and a child."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("vertex"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("v").alias("vertex"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )).alias("r")).select("r.*")
    per_vertex = roles.groupBy("vertex").agg(F.sum("up").alias("ups"), F.max("down").alias("down"))
    bad = per_vertex.where((F.col("ups") > 1) | ((F.col("ups") >= 1) & (F.col("down") == 1)))
    return bad.count()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 50) -> DataFrame:
    """``(vertex, component)``: each vertex with the smallest vertex of its component.

    Edges are undirected; every endpoint is a vertex, and a self-loop keeps a vertex that
    has no other edge.  Ids may be any orderable type (64-bit integers, phone texts).
    Raises :class:`ComponentsDidNotSettle` rather than return a partial labelling.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    vertices = _checkpoint(pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct())
    current = _checkpoint(pairs.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    for _ in range(max_rounds):
        current = _checkpoint(_small_star(_checkpoint(_large_star(current))))
        if _star_violations(current) == 0:
            parents = current.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
            return (vertices.join(parents, "vertex", "left")
                    .select("vertex", F.coalesce("root", "vertex").alias("component")))
    raise ComponentsDidNotSettle(f"components did not settle within {max_rounds} rounds")


def component_sizes(members: DataFrame) -> DataFrame:
    """``(component, size)`` from a ``(vertex, component)`` table."""
    return members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def count_components(members: DataFrame) -> DataFrame:
    """One row ``n_components`` from a ``(vertex, component)`` table; 0 when it is empty.

    Each component is labelled by its smallest vertex, so counting the vertices that are
    their own label counts the components without a distinct aggregation.
    """
    return members.agg(F.count(F.when(F.col("vertex") == F.col("component"), 1)).alias("n_components"))


def component_members(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 50) -> DataFrame:
    """``(vertex, component)`` for an undirected edge list; see :func:`connected_components`."""
    return connected_components(edges, src, dst, max_rounds)


def component_count(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 50) -> DataFrame:
    """One row ``n_components``: the connected components of an undirected edge list.

    Isolated vertices (given as self-loops) count; an empty graph has 0.
    """
    return count_components(connected_components(edges, src, dst, max_rounds))


def clustering(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, neighbours, triangles, clustering)``: how many neighbours of each vertex are neighbours themselves.

    Self-loops and repeated edges add nothing; ``clustering`` is null below two neighbours. Every
    edge points from its end with fewer neighbours to the other, and only pairs of edges that
    leave one vertex are checked. No vertex has more than ``sqrt(2 * edges)`` of these, so a hub
    makes no more pairs than others.
    """
    degrees = _checkpoint(vertex_degrees(edges, src, dst))
    joined = edges.where(F.col(src) != F.col(dst)).select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct()
    for end in ("a", "b"):
        joined = joined.join(degrees.select(F.col("vertex").alias(end), F.struct("degree", "vertex").alias(f"{end}_order")), end)
    edge = joined.select(F.least("a_order", "b_order")["vertex"].alias("low"), F.greatest("a_order", "b_order").alias("high"))
    edge = _checkpoint(edge)
    pairs = edge.join(edge.withColumnRenamed("high", "far"), "low").where(F.col("high") < F.col("far")).select(
        "low", F.col("high.vertex").alias("middle"), F.col("far.vertex").alias("far"))
    closing = edge.select(F.col("low").alias("middle"), F.col("high.vertex").alias("far"))
    corners = pairs.join(closing, ["middle", "far"]).select(F.explode(F.array("low", "middle", "far")).alias("vertex"))
    counts = corners.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (degrees.withColumnRenamed("degree", "neighbours").join(counts, "vertex", "left")
            .select("vertex", "neighbours", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"))
            .withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible)))


def page_rank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
              error: float = 0.0009, max_rounds: int = 200) -> DataFrame:
    """``(vertex, score)``: the page rank of every endpoint; scores add up to 1.

    Repeated edges count once and self-loops not at all. A vertex without outgoing edges passes its
    score to all vertices alike, which only scales the scores, so they are scaled once at the end.
    Every vertex starts with a flow of 1, and each round passes ``damping`` of the flow along the
    edges; a score is all flow that came by. Once no vertex receives more than ``error``, what
    is still to come changes no score by more than that share of it. Mostly the flow soon shrinks by the
    same ratio everywhere, and the rest is the sum of a geometric series. It is added as soon as no vertex's
    flow strays from that ratio by enough to change a score by more than half of ``error``, which
    leaves the other half for the scaling. Raises :class:`RanksDidNotSettle` rather than return earlier scores.
    """
    pairs = edges.select(F.col(src).alias("vertex"), F.col(dst).alias("to"))
    links = _checkpoint(pairs.where(F.col("vertex") != F.col("to")).distinct())
    shares = _checkpoint(links.groupBy("vertex").agg((F.lit(damping) / F.count(F.lit(1))).alias("share")))
    links = _checkpoint(links.join(shares, "vertex"))
    none = F.lit(0.0)
    flows = _checkpoint(pairs.select(F.explode(F.array("vertex", "to")).alias("vertex")).distinct().select(
        "vertex", F.lit(1.0).alias("flow"), none.alias("before"), F.lit(1.0).alias("total")))
    for done in range(1, max_rounds + 1):
        passed = links.join(flows.select("vertex", "flow").where("flow > 0"), "vertex").select(
            F.col("to").alias("vertex"), (F.col("flow") * F.col("share")).alias("flow"), none.alias("before"), none.alias("total"))
        kept = flows.select("vertex", none.alias("flow"), F.col("flow").alias("before"), "total")
        flows = _checkpoint(passed.unionByName(kept).groupBy("vertex").agg(
            F.sum("flow").alias("flow"), F.sum("before").alias("before"), (F.sum("total") + F.sum("flow")).alias("total")))
        if done % ROUNDS_PER_TEST:
            continue
        largest, flow, before = (x or 0.0 for x in flows.agg(F.max("flow"), F.sum("flow"), F.sum("before")).first())
        rest = 0.0
        if largest > error:
            ratio = min(flow / before, damping)
            strays = flows.agg(F.max(F.abs(F.col("flow") - F.lit(ratio) * F.col("before")))).first()[0] / (1 - ratio)
            if strays > error / 2:
                continue
            rest = ratio / (1 - ratio)
        scores = _checkpoint(flows.select("vertex", (F.col("total") + F.col("flow") * F.lit(rest)).alias("flow")))
        everything = scores.agg(F.sum("flow")).first()[0]
        return scores.select("vertex", (F.col("flow") / F.lit(everything)).alias("score"))
    raise RanksDidNotSettle(f"page ranks did not settle within {max_rounds} rounds")


def core_numbers(edges: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """``(vertex, core)``: the largest k for which the vertex is in a set whose members have k neighbours or more within it.

    Every vertex starts with its number of neighbours. In each round it takes the largest k for which k neighbours have k or more.
    These numbers only fall, and those that no longer change are the core numbers (Lu et al., 2016). A
    vertex's neighbours are counted by value first, so a hub costs one row for each value. Rounds only move numbers: vertices
    get short ids, and each one's neighbours are packed into lists of about ``LISTED``. The job
    fails rather than return numbers that have not settled.
    """
    pairs = _written(edges.where(F.col(src) != F.col(dst)).select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct(), "core-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("vertex"), F.lit(1).alias("n")).unionByName(
        edges.select(F.explode(F.array(src, dst)).alias("vertex"), F.lit(0).alias("n")))
    vertices = _written(ends.groupBy("vertex").agg(F.sum("n").alias("core")).withColumn("id", F.monotonically_increasing_id()), "core-vertices")
    for end in ("a", "b"):
        pairs = pairs.join(vertices.select(F.col("vertex").alias(end), F.struct("id", "core").alias(f"{end}_end")), end).drop(end)
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(f"{x}_end.id").alias("other"), F.col(f"{x}_end.core").alias("size"), F.col(f"{y}_end.id").alias("id"))
                                           for x, y in ("ab", "ba")])))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / LISTED)).alias("part")
    links = _written(both.groupBy("other", part).agg(F.sort_array(F.collect_list("id")).alias("ids")).drop("part"), "core-links")
    cores = vertices.select("id", "core")
    for _ in range(max_rounds):
        theirs = links.join(cores.select(F.col("id").alias("other"), F.col("core").alias("value")), "other").select(F.explode("ids").alias("id"), "value")
        counts = theirs.groupBy("id", "value").agg(F.count("*").alias("n"))
        so_far = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("value")))
        fit = counts.select("id", F.least("value", so_far).alias("k")).groupBy("id").agg(F.max("k").alias("k"))
        core = F.coalesce("k", F.lit(0))
        following = _written(cores.join(fit, "id", "left").select("id", core.alias("core"), (F.col("core") != core).alias("fell")), "cores")
        cores = following.select("id", "core")
        if following.where("fell").isEmpty():
            return vertices.select("id", "vertex").join(cores, "id").select("vertex", "core")
    raise RuntimeError(f"core numbers have not settled after {max_rounds} rounds")
