"""Tests for binary codes, and for near-duplicate vector detection against a brute-force baseline."""

import math

import numpy as np
import pytest

from tallymill.llm.binary_codes import RotationEncoder, choose_lsh_bands
from tallymill.llm.blocks import TILE_NODES
from tallymill.llm.embedding_dedup import find_near_duplicate_vectors
from tallymill.settings import configured
from tests.llm.support import (
    pairwise_cosines,
    embeddings,
    brute_force_components,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF


def make_pairs_with_cosine(
    cosine: float, count: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    bases = np.linalg.qr(
        np.random.default_rng(0).standard_normal((count, dimension, 2))
    )[0]
    return bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]


@pytest.mark.parametrize("dimension", [8, 64, 300])
@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.95])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine, dimension):
    errors, deviations = [], []
    for seed in range(8):
        encoder = RotationEncoder(dimension, seed=seed)
        left, right = map(
            encoder.encode, make_pairs_with_cosine(cosine, 300, dimension)
        )
        estimates = encoder.estimate(
            encoder.reconstruct(*left), encoder.reconstruct(*right)
        )
        errors.append(estimates.diagonal() - cosine)
        deviations.append(encoder.deviation(left[1], right[1], cosine))
    assert abs(np.mean(errors)) < 0.005
    assert np.abs(np.divide(errors, deviations)).max() < 4.5
    assert np.max(deviations) < 0.1


def test_lsh_bands_collide_for_similar_pairs_and_rarely_for_dissimilar_pairs():
    encoder = RotationEncoder(64)
    bands = choose_lsh_bands(10**6, 128, 0.95, 1e-5)

    def compute_collision_rate(cosine: float) -> float:
        (left, _), (right, _) = map(
            encoder.encode, make_pairs_with_cosine(cosine, 3000, 64)
        )
        return (
            (encoder.band_keys(left, *bands) == encoder.band_keys(right, *bands))
            .any(axis=1)
            .mean()
        )

    assert compute_collision_rate(0.95) > 0.999 and compute_collision_rate(0.0) < 0.02


@pytest.mark.parametrize(
    "limits", [{}, LARGE_DATA_CONF | {TILE_NODES.key: "32"}], ids=["small", "huge"]
)
def test_edge_counts_and_components_match_brute_force(spark, limits):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 32))
    vectors[:300] = vectors[0] + 0.22 * vectors[:300]
    vectors[300:400] = vectors[400:500] + 0.33 * vectors[300:400]
    vectors[500:540] = vectors[7]
    vectors = rng.permutation(vectors)
    adjacency = pairwise_cosines(vectors) >= 0.95
    component_ids = brute_force_components(range(900), lambda a, b: adjacency[a, b])
    with configured(spark, limits):
        actual = sorted_rows(
            find_near_duplicate_vectors(embeddings(spark, enumerate(vectors)))
        )
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(900)
    ]


def test_finds_duplicates_within_each_embedding_dimension(spark):
    vectors_2d = [[1, 0], [1, 0.01], [0, 1], [-1, 0], [0, -1]]
    vectors_3d = [[1, 0, 0], [1, 0, 0], [1, 0.01, 0], [0, 0, 1]]
    embeddings_df = embeddings(
        spark, enumerate([*vectors_2d, *vectors_3d, [1, 0, 0, 0], [1, 0, 0, 0]])
    )
    n_links = [1, 1, 0, 0, 0, 2, 2, 2, 0, 1, 1]
    component_ids = [0, 0, 2, 3, 4, 5, 5, 5, 8, 9, 9]
    expected = [
        (n, n_links[n], component_ids[n], component_ids[n] == n) for n in range(11)
    ]
    assert sorted_rows(find_near_duplicate_vectors(embeddings_df)) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [1, 0, 0],
    ]
    rows = [
        (None, [1, 0]),
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [1e200, 1]),
        (4, [-1, 0]),
    ]
    embeddings_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings_df, "vector", "n_links", "kept")
    )
    assert sorted_rows(result_df) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 19))),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
