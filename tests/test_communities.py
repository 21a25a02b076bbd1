"""Tests for community detection: known optimal partitions and modularity on generated tables."""

from collections import Counter
from itertools import combinations

import pytest

from tallymill.operators.graph.communities import find_communities
from tallymill.plans.social import social_communities
from tests.compare import to_tuples
from tests.test_graph import create_graph


def compute_modularity(edges: set[frozenset], labels: dict) -> float:
    n_internal = sum(len({labels[vertex] for vertex in edge}) == 1 for edge in edges)
    volumes = Counter(labels[vertex] for edge in edges for vertex in edge)
    return n_internal / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def test_splits_two_cliques_at_bridge_despite_duplicate_and_invalid_edges(spark):
    clique_edges = [*combinations("abcd", 2), *combinations("wxyz", 2)]
    noisy_edges = [
        ("d", "w"),
        ("w", "d"),
        ("d", "w"),
        ("m", "m"),
        ("m", "unknown"),
        (None, "m"),
    ]
    result_df = find_communities(
        create_graph(spark, [*"abcdwxyzmm", None], clique_edges + noisy_edges)
    )
    assert sorted(to_tuples(result_df)) == [
        *((member, "a", 4) for member in "abcd"),
        ("m", "m", 1),
        *((member, "w", 4) for member in "wxyz"),
    ]


def test_communities_in_generated_friend_graph_have_high_modularity(spark, sample_data):
    rows = to_tuples(social_communities(spark, sample_data))
    labels = {person: label for person, label, _ in rows}
    people = [
        row.id for row in spark.read.parquet(f"{sample_data}/people.parquet").collect()
    ]
    assert sorted(person for person, *_ in rows) == sorted(people)

    sizes = Counter(labels.values())
    assert all(
        labels[label] == label <= person and sizes[label] == n
        for person, label, n in rows
    )
    edges_df = spark.read.parquet(f"{sample_data}/relationships.parquet")
    pairs = map(
        frozenset,
        edges_df.filter("relationship = 'friend'").select("src", "dst").collect(),
    )
    valid_edges = {edge for edge in pairs if len(edge) == 2 and edge <= labels.keys()}
    assert compute_modularity(valid_edges, labels) > 0.75


def test_rejects_zero_rounds(spark):
    with pytest.raises(ValueError, match="at least 1"):
        find_communities(create_graph(spark, [], []), rounds=0)
