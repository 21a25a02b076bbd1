"""Tests for graph algorithms, using graphs with known results."""

import numpy as np
import pytest

from tallymill.operators.graph.components import connected_components
from tallymill.operators.graph.neighborhoods import count_triangles, recommend_edges
from tallymill.operators.graph.pagerank import (
    converged_pagerank,
    pagerank,
    personalized_pagerank,
    ranked_graph,
)
from tallymill.operators.graph.paths import hop_counts
from tallymill.operators.graph.property_graph import Graph
from tallymill.plans import social
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.support import frame, written_rows


def create_graph(spark, ids, edges) -> Graph:
    return Graph(
        frame(spark, zip(ids), "id STRING"),
        frame(spark, edges, "src STRING, dst STRING"),
    )


def solve_exact_pagerank(ids, edges) -> dict[str, float]:
    """Compute PageRank with a reset probability of 0.15 by solving its linear system."""
    vertex_index = {vertex: i for i, vertex in enumerate(ids)}
    transition = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        if src in vertex_index and dst in vertex_index:
            transition[vertex_index[dst], vertex_index[src]] += 1
    transition /= np.maximum(transition.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition, np.full(len(ids), 0.15)
    )
    return dict(zip(ids, ranks / ranks.mean()))


@pytest.mark.parametrize(
    ("vertices", "edges"),
    [
        ("name STRING", "src STRING, dst STRING"),
        ("id STRING", "src STRING, target STRING"),
    ],
)
def test_graph_requires_key_columns(spark, vertices, edges):
    with pytest.raises(ValueError, match="need"):
        Graph(frame(spark, [], vertices), frame(spark, [], edges))


def test_pagerank_stops_at_iteration_limit_without_converging(spark):
    ranks = dict(to_tuples(pagerank(create_graph(spark, "abc", ["ab", "bc", "cb"]))))
    assert ranks == pytest.approx(
        {"a": 0.01, "b": 1.090589011, "c": 1.899410989}, abs=1e-9
    )


def test_pagerank_handles_parallel_edges_sinks_and_invalid_rows(spark):
    edges = ["12", "12", "13", "23", "31", "34", "19", ("1", None)]
    ranks = dict(to_tuples(pagerank(create_graph(spark, "12344", edges))))
    expected = {"1": 0.906194216, "2": 0.827973520, "3": 1.359638047, "4": 0.906194216}
    assert ranks == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(("iterations", "expected"), [(0, [1, 1]), (1, [2 / 3, 4 / 3])])
def test_pagerank_respects_reset_and_iterations(spark, iterations, expected):
    ranks = pagerank(
        create_graph(spark, "ab", ["ab"]), reset=0.5, iterations=iterations
    )
    assert [value for _, value in sorted(to_tuples(ranks))] == pytest.approx(expected)


def test_converged_pagerank_matches_exact_solution_on_sample_data(spark, sample_data):
    ids = [
        person_id
        for person_id, in to_tuples(run_sql(sample_data, "SELECT id FROM people"))
    ]
    edges = run_sql(
        sample_data, f"SELECT src, dst FROM relationships WHERE {social.FOLLOWS}"
    )
    ranks = dict(to_tuples(social.follow_pagerank_converged(spark, sample_data)))
    assert ranks == pytest.approx(solve_exact_pagerank(ids, to_tuples(edges)), rel=1e-3)


def test_converged_pagerank_propagates_rank_along_long_chain(spark):
    sources = [f"fan{i}" for i in range(300)]
    chain = [f"link{i}" for i in range(25)]
    edges = [
        *((src, chain[0]) for src in sources),
        *zip(chain, chain[1:]),
        (chain[-1], chain[-2]),
    ]
    edges += [(sources[0], None), (sources[1], "stranger"), (sources[2], sources[2])]
    ranks = dict(
        to_tuples(converged_pagerank(create_graph(spark, sources + chain, edges)))
    )
    assert ranks == pytest.approx(
        solve_exact_pagerank(sources + chain, edges), rel=1e-3
    )


def test_personalized_pagerank_uses_and_validates_source_vertex(spark):
    graph = create_graph(spark, "abc", ["ab", "ac", "bc"])
    ranks = dict(to_tuples(personalized_pagerank(graph, "b", reset=0.5, iterations=3)))
    assert ranks == pytest.approx({"a": 0, "b": 2 / 3, "c": 1 / 3})
    with pytest.raises(ValueError, match="no vertex 'z'"):
        personalized_pagerank(graph, "z")


def test_connected_components_handles_large_diameter_graph(spark):
    path = [f"v{i * 7 % 2_000:04d}" for i in range(2_000)]
    edges = [*zip(path, path[1:]), ("x", "x"), ("y", "gone"), ("gone", "z")]
    components = to_tuples(
        connected_components(create_graph(spark, [*path, "x", "y", "z"], edges))
    )
    singletons = [(vertex, vertex, 1) for vertex in "xyz"]
    assert (
        sorted(components)
        == [(vertex, "v0000", 2_000) for vertex in sorted(path)] + singletons
    )


def test_hop_counts_follow_edge_direction_without_depth_limit(spark):
    chain = [f"v{i}" for i in range(18)]
    edges = [*zip(chain, chain[1:]), ("upstream", "v0"), ("v17", "v0"), ("v0", "v2")]
    hops = hop_counts(
        create_graph(spark, [*chain, "upstream"], edges), source="v0"
    ).drop("source")
    hops_via_shortcut = {vertex: i - 1 for i, vertex in enumerate(chain)}
    assert dict(to_tuples(hops)) == hops_via_shortcut | {
        "v0": 0,
        "v1": 1,
        "upstream": None,
    }


def test_frontier_contains_only_newly_reached_vertices(spark):
    ring = [(str(n), str((n + step) % 6)) for n in range(6) for step in (1, -1)]
    with written_rows() as row_counts:
        hops = hop_counts(create_graph(spark, "012345", ring), source="0")
    assert [row[2] for row in sorted(to_tuples(hops))] == [0, 1, 2, 3, 2, 1]
    assert row_counts["frontier"] == 2


def test_social_graph_report_counts_edges_with_null_or_unknown_endpoint(spark, tables):
    edges = [("a", None, "follow"), ("ghost", "b", "follow"), ("a", "b", None)]
    data = tables(people=[("a", None, None), ("b", None, None)], relationships=edges)
    report = social.social_graph_report(spark, data, reset=0.5, iterations=1)
    assert_same_rows(to_tuples(report), [("a", 0, 2 / 3, 2), ("b", 2, 4 / 3, 2)])


def test_ranked_graph_preserves_vertex_and_edge_attributes(spark):
    people_df = frame(
        spark, [("a", "Ana"), ("b", None), ("c", "Cy")], "id STRING, name STRING"
    )
    edges = [("a", "b", "x"), ("a", "b", "x"), ("a", "a", None), ("a", "ghost", "x")]
    graph = Graph(people_df, frame(spark, edges, "src STRING, dst STRING, kind STRING"))
    ranked = ranked_graph(graph, reset=0.5, iterations=1)
    expected_vertices = [("a", "Ana", 1.0), ("b", None, 1.25), ("c", "Cy", 0.75)]
    assert_same_rows(to_tuples(ranked.vertices), expected_vertices)
    assert_same_rows(to_tuples(ranked.edges), [(*edge, 1 / 3) for edge in edges[:3]])


def test_triangles_and_recommendations_ignore_direction_duplicates_and_unknown_vertices(
    spark,
):
    graph = create_graph(
        spark, "abcdef", ["ab", "ba", "bc", "ca", "cd", "db", "de", "aa", "az", "zb"]
    )
    assert_same_rows(
        to_tuples(count_triangles(graph).drop("id")),
        [
            (2, 1, 1.0),
            (3, 2, 2 / 3),
            (3, 2, 2 / 3),
            (3, 1, 1 / 3),
            (1, 0, 0.0),
            (0, 0, 0.0),
        ],
    )
    assert sorted(to_tuples(recommend_edges(graph, length=1).drop("rank"))) == [
        ("a", "d", 2),
        ("b", "e", 1),
        ("c", "e", 1),
        ("d", "a", 2),
        ("e", "b", 1),
    ]


def test_hub_vertices_do_not_cause_pair_explosion(spark):
    """Two adjacent hubs share 40,000 neighbors, or 1.6 billion ordered pairs if enumerated."""
    people_df = spark.range(-2, 40_000)
    graph = Graph(
        people_df, people_df.selectExpr("id AS src", "explode(array(-2L, -1L)) AS dst")
    )
    triangle_counts = count_triangles(graph).groupBy("n_triangles").count()
    assert dict(to_tuples(triangle_counts)) == {1: 40_000, 40_000: 2}
    suggestion_counts = (
        recommend_edges(graph, length=1).groupBy("suggested_id", "n_mutual").count()
    )
    assert sorted(to_tuples(suggestion_counts)) == [(0, 2, 39_999), (1, 2, 1)]


def test_follow_edges_filters_by_sql_predicate(spark, tables):
    data = tables(
        people=[("a", "Ana", 30), ("b", None, None)],
        relationships=[
            ("a", "b", "friend"),
            ("a", "b", "follow"),
            (None, "a", "friend"),
        ],
    )
    friends_df = social.follow_edges(spark, data, predicate="relationship LIKE 'fr%'")
    assert set(to_tuples(friends_df)) == {
        ("a", "b", "Ana", None),
        (None, "a", None, "Ana"),
    }
