"""Tests for approximate nearest neighbor search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tallymill.llm.permutation_index import PermutationIndex, PivotFiles
from tests.llm.support import (
    pairwise_cosines,
    embeddings,
    sorted_rows,
    with_conflicting_columns,
)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    pivot_orders = np.array(
        [rng.permutation(12)[:3] for _ in range(40)] + [[0, 1, 2], [9, 10, 11]]
    )
    query = np.arange(5)

    def get_pivot_ranks(order: np.ndarray) -> np.ndarray:
        return np.array(
            [list(order).index(pivot) if pivot in order else 5 for pivot in range(12)]
        )

    distances = np.array(
        [
            abs(get_pivot_ranks(order) - get_pivot_ranks(query)).sum()
            for order in pivot_orders
        ]
    )
    expected = (distances - distances.min()) / (distances.max() - distances.min())
    assert PivotFiles(pivot_orders, 12).footrule(query) == pytest.approx(expected)


@pytest.mark.parametrize("crowd", [0, 3000], ids=["uniform", "a third are near copies"])
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, crowd):
    vectors = np.random.default_rng(1).standard_normal((9000, 64))
    vectors[:crowd] = vectors[0] + 0.1 * vectors[:crowd]
    embeddings_df = embeddings(spark, enumerate(vectors))
    index = PermutationIndex.build(embeddings_df)
    assert (index.entries.count(), index.n_shards) == (9000, 2)
    actual = index.search(embeddings_df.filter("vec_id % 50 = 0")).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors[::50] @ unit_vectors.T
    true_neighbors = np.argsort(-cosines, axis=1)[:, 1:6]
    assert len(actual) == true_neighbors.size
    assert (
        np.mean([row.vec_id in true_neighbors[row.query_id // 50] for row in actual])
        >= 0.9
    )
    expected_scores = [cosines[row.query_id // 50, row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-14)


def test_query_blocks_search_all_shards(spark):
    vectors = np.random.default_rng(2).standard_normal((60, 5))
    embeddings_df = embeddings(spark, enumerate(vectors))
    result_df = PermutationIndex.build(embeddings_df, shard_size=16).search(
        embeddings_df, k=3
    )
    true_neighbors = np.argsort(-pairwise_cosines(vectors), axis=1)[:, :3]
    assert [row[2] for row in sorted_rows(result_df)] == true_neighbors.ravel().tolist()


@pytest.mark.parametrize("n_vectors", [40, 0])
def test_save_and_load_preserves_search_results(spark, tmp_path, n_vectors):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(3).standard_normal((n_vectors, 5)))
    )
    index = PermutationIndex.build(embeddings_df, shard_size=16)
    index.save(index_dir := str(tmp_path / "index"))
    actual = sorted_rows(PermutationIndex.load(spark, index_dir).search(embeddings_df))
    assert (
        actual == sorted_rows(index.search(embeddings_df))
        and len(actual) == 5 * n_vectors
    )


def test_indexes_and_searches_mixed_dimension_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = [rng.standard_normal(5 if n % 3 else 7) for n in range(60)]
    expected = {}
    for dimension in (5, 7):
        ids = np.flatnonzero([len(vector) == dimension for vector in vectors])
        true_neighbors = np.argsort(
            -pairwise_cosines(np.array([vectors[n] for n in ids])), axis=1
        )[:, :3]
        expected.update(zip(ids, ids[true_neighbors], strict=True))
    built_index = PermutationIndex.build(
        embeddings(spark, enumerate(vectors)), shard_size=16
    )
    built_index.save(index_dir := str(tmp_path / "index"))
    queries_df = embeddings(spark, enumerate([*vectors, [1, 2]]))
    for index in (built_index, PermutationIndex.load(spark, index_dir)):
        actual = [
            (row[0], row[2]) for row in sorted_rows(index.search(queries_df, k=3))
        ]
        assert actual == [
            (query_id, neighbor_id)
            for query_id in range(60)
            for neighbor_id in expected[query_id]
        ]


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    rows = [
        (0, [1, 0]),
        (9, [3e200, 4e200]),
        (5, [0, 1e-200]),
        (4, [0, 2]),
        (4, [0, 2]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, (None, [1, 0]), *enumerate(invalid_vectors, 20)]
    )
    index = PermutationIndex.build(
        with_conflicting_columns(embeddings_df, "vector", "shard", "order")
    )
    result_df = index.search(embeddings_df.filter("vec_id = 0 OR vec_id >= 20"))
    assert sorted_rows(result_df) == [
        (0, 1, 9, pytest.approx(0.6)),
        (0, 2, 4, 0.0),
        (0, 3, 5, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert PermutationIndex.build(embeddings_df).search(embeddings_df).count() == 0
