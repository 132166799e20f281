"""Edge lists, degrees and connected components."""

from __future__ import annotations

import os
import random

import pytest

from tallyloom.operators import graph
from tallyloom.plans.reports import component_count_report
from tallyloom.sources.text import read_adjacency_list
from tests.helpers import read_text_output, write_files

BIG = 2 ** 40  # ids far above 2^31


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def members(spark, pairs, **kw):
    return dict(graph.connected_components(edges(spark, pairs), **kw).collect())


def test_bridging_line_merges_components(spark):
    assert set(members(spark, [(1, 2), (3, 4), (2, 3)]).values()) == {1}
    assert set(members(spark, [(BIG + 200, BIG + 201), (BIG + 201, BIG + 200)]).values()) == {BIG + 200}


def test_isolated_and_self_loop_vertices(spark):
    got = members(spark, [(5, 5), (6, 7), (7, 7), (8, 8)])
    assert got == {5: 5, 6: 6, 7: 6, 8: 8}


def test_long_path_and_large_star(spark):
    path = [(BIG + i, BIG + i + 1) for i in range(1000)]
    random.Random(1).shuffle(path)
    got = members(spark, path)
    assert len(got) == 1001 and set(got.values()) == {BIG}
    star = [(BIG + 5000, BIG + i) for i in range(5001, 7000)] + [(BIG + 9000, BIG + 5000)]
    got = members(spark, star)
    assert set(got.values()) == {BIG + 5000} and len(got) == 2001


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(20, 300)
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(0, 2 * n))]
    pairs += [(v, v) for v in range(0, n, 7)]
    assert members(spark, pairs) == union_find(pairs)


def test_empty_graph_has_no_components(spark):
    got = graph.component_count(edges(spark, [])).first()
    assert got.n_components == 0


def test_fails_instead_of_partial_labels(spark):
    path = [(i, i + 1) for i in range(200)]
    with pytest.raises(graph.ComponentsDidNotSettle):
        members(spark, path, max_rounds=1)


def test_degrees_and_isolated(spark):
    pairs = [(1, 2), (2, 1), (1, 1), (3, 3), (1, 4), (4, 1)]
    assert dict(graph.vertex_degrees(edges(spark, pairs)).collect()) == {1: 2, 2: 1, 3: 0, 4: 1}
    assert [r.vertex for r in graph.isolated_vertices(edges(spark, pairs)).collect()] == [3]


def test_adjacency_list_report(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"g.txt": "0 1 4\n1 0 9\n2 7\n3 5 8\n6\n\n4 1\n"})
    edge_rows = {tuple(r) for r in read_adjacency_list(spark, src).collect()}
    # Direction is kept as listed: line "0 1 4" gives (0, 4), but no line gives (4, 0).
    assert (6, 6) in edge_rows and (0, 4) in edge_rows and (4, 0) not in edge_rows
    assert len(edge_rows) == 14
    out = os.path.join(scratch, "out")
    component_count_report(spark, src, out)
    assert read_text_output(out) == ["4"]


def test_edges_of_a_hub_are_split_over_tasks(spark):
    """Adaptive execution splits the hub's partition in the join with the per-vertex minima."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        ids = spark.range(1, 200_000, numPartitions=8)
        for step, hub in ((graph._large_star, ["id AS u", "0L AS v"]), (graph._small_star, ["200000L AS u", "id AS v"])):
            joined = step(ids.selectExpr(*hub).checkpoint())
            assert len(joined.collect()) == 199_999
            assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString(), step.__name__
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_clustering_counts_each_triangle_at_its_corners(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (4, 4), (5, 5), (3, 5), (4, 5)]
    found = {r.vertex: tuple(r)[1:] for r in graph.clustering(edges(spark, pairs)).collect()}
    assert found == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (4, 2, 2 / 6), 4: (2, 1, 1.0), 5: (2, 1, 1.0)}
    lonely = graph.clustering(edges(spark, [(7, 7), (8, 9)])).orderBy("vertex").collect()
    assert [tuple(r) for r in lonely] == [(7, 0, 0, None), (8, 1, 0, None), (9, 1, 0, None)]


def test_page_ranks_solve_their_equations(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 4), (4, 4), (5, 4), (6, 6)]
    found = dict(graph.page_rank(edges(spark, pairs)).collect())
    links, n = {1: {2, 3}, 2: {3}, 3: {4}, 5: {4}}, 6
    unspent = sum(score for v, score in found.items() if v not in links)
    for v, score in found.items():
        received = sum(found[u] / len(to) for u, to in links.items() if v in to)
        assert score == pytest.approx(0.15 / n + 0.85 * (received + unspent / n), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)
    with pytest.raises(graph.RanksDidNotSettle):
        graph.page_rank(edges(spark, [(1, 2), (2, 1)]), max_rounds=3)


def test_page_ranks_settle_in_few_rounds(spark):
    rng = random.Random(5)
    pairs = {(a, b) for a in range(60) for b in rng.sample(range(70), 6) if a != b}
    found = dict(graph.page_rank(edges(spark, sorted(pairs)), max_rounds=16).collect())
    links = {a: [b for x, b in pairs if x == a] for a in range(60)}
    exact = dict.fromkeys(found, 1 / len(found))
    for _ in range(200):
        unspent = sum(score for v, score in exact.items() if not links.get(v))
        following = dict.fromkeys(found, (0.15 + 0.85 * unspent) / len(found))
        for v, to in links.items():
            for other in to:
                following[other] += 0.85 * exact[v] / len(to)
        exact = following
    assert found == pytest.approx(exact, rel=1e-3)
