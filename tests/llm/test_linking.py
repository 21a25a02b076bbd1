"""Tests for union-find and for finding connected components within candidate groups."""

import random

import numpy as np
import pytest

from tallymill.llm.arrays import window_hashes
from tallymill.llm.blocks import TILE_NODES
from tallymill.llm.linking import build_candidate_groups, find_group_components
from tallymill.llm.union_find import LINKS_PER_TASK, components, find_roots
from tallymill.settings import configured
from tests.llm.support import brute_force_components
from tests.support import frame


@pytest.mark.parametrize("seed", range(5))
def test_root_is_smallest_node_in_component(seed):
    src, dst = np.random.default_rng(seed).integers(120, size=(2, 90))
    edges = {frozenset(edge) for edge in zip(src.tolist(), dst.tolist())}
    expected = brute_force_components(range(120), lambda x, y: {x, y} in edges)
    assert find_roots(120, src, dst).tolist() == list(expected.values())


def test_merges_chain_and_star_components_across_tasks(spark):
    chain_edges = [(node, node + 1) for node in range(-300, 300)]
    star_edges = [(5000, leaf) for leaf in range(1000, 1300)]
    edges_df = frame(
        spark,
        [*chain_edges, *star_edges, (7000, 7000), (9, 8), (9, 8)],
        "a BIGINT, b BIGINT",
    )
    with configured(spark, {LINKS_PER_TASK.key: "120"}):
        actual = dict(components(edges_df).collect())
    star_roots = dict.fromkeys([*range(1000, 1300), 5000], 1000)
    assert actual == dict.fromkeys(range(-300, 301), -300) | star_roots | {7000: 7000}


def test_empty_edge_list_returns_no_components(spark):
    assert components(frame(spark, [], "a BIGINT, b BIGINT")).count() == 0


def test_finds_all_sparse_edges_in_oversized_bucket(spark):
    class AdjacentValueMatcher:
        """Match values that differ by one, which random blocking rarely puts in the same block."""

        def __init__(self, contents):
            self.values = contents.to_numpy()

        def first_match(self, query, candidates):
            matches = candidates[abs(self.values[candidates] - self.values[query]) == 1]
            return matches[0] if matches.size else None

    values = random.Random(0).sample(range(100), 80)
    buckets_df = frame(
        spark, [(7, node) for node in range(80)], "bucket BIGINT, node BIGINT"
    )
    rows = [(node, 8, value) for node, value in enumerate(values)]
    contents_df = frame(spark, rows, "node BIGINT, n_bytes BIGINT, content BIGINT")
    with configured(spark, {TILE_NODES.key: "5"}):
        actual = dict(
            find_group_components(
                build_candidate_groups(buckets_df), contents_df, AdjacentValueMatcher
            ).collect()
        )
    expected = brute_force_components(
        range(80), lambda a, b: abs(values[a] - values[b]) == 1
    )
    assert {node: actual.get(node, node) for node in range(80)} == expected


def test_window_hashes_depend_only_on_values_and_order():
    hashes = window_hashes(np.array([1, 2, 3, 1, 2, 1], np.uint32), 2).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4
