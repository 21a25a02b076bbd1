"""Tests for the neighbor-based recommender, using worked examples and a brute-force reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallymill.operators.recommender import approximate
from tallymill.operators.recommender.approximate import approximate_neighbors
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.neighbors import nearest_neighbors
from tallymill.operators.recommender.overlaps import overlap_histogram
from tallymill.operators.recommender.pairs import cosine_pairs
from tallymill.operators.recommender.scoring import recommend
from tallymill.plans import ratings, ratings_sql, recommendations, recommendations_sql
from tallymill.settings import TILE_SIZE, configured
from tests.compare import assert_matches_sql, assert_same_rows, run_sql, to_tuples
from tests.support import frame, number_lines, rating_lines, written_rows

Ratings = dict[int, dict[int, float]]

EXAMPLE_RATINGS = {
    1: {1: 4, 2: 3},
    2: {1: 3, 2: 4, 3: 5},
    3: {1: 4, 2: 3, 3: 1},
    4: {1: 2},
    5: {9: 5},
}


def create_rating_matrix(spark, user_ratings: Ratings) -> SparseMatrix:
    entries = [
        (user, movie, rating)
        for user in user_ratings
        for movie, rating in user_ratings[user].items()
    ]
    return SparseMatrix.of(
        frame(spark, entries, "u BIGINT, m BIGINT, r DOUBLE"), "u", "m", "r"
    )


def compute_expected_pairs(user_ratings: Ratings, min_common: int) -> list[tuple]:
    pairs = []
    for a, b in combinations(sorted(user_ratings), 2):
        common_movies = user_ratings[a].keys() & user_ratings[b].keys()
        if len(common_movies) >= min_common:
            x, y = (
                [user_ratings[user][movie] for movie in common_movies]
                for user in (a, b)
            )
            norm_product = math.hypot(*x) * math.hypot(*y)
            pairs.append(
                (
                    a,
                    b,
                    math.sumprod(x, y) / (norm_product or math.inf),
                    len(common_movies),
                )
            )
    return pairs


def compute_expected_neighbors(
    user_ratings: Ratings, k: int, min_common: int
) -> list[tuple]:
    pairs = compute_expected_pairs(user_ratings, min_common)
    directed_pairs = pairs + [(b, a, *rest) for a, b, *rest in pairs]
    directed_pairs.sort(key=lambda pair: (-round(pair[2], 9), pair[1]))
    return [
        (user, rank, *pair[1:])
        for user in user_ratings
        for rank, pair in enumerate(
            [pair for pair in directed_pairs if pair[0] == user][:k], 1
        )
    ]


def generate_skewed_ratings() -> Ratings:
    """Generate long-tailed ratings where every user rates movie 0 and user 0 rates every movie."""
    rng = random.Random(3)
    return {
        user: {
            movie: rng.randrange(-2, 11) / 2
            for movie in range(60)
            if user == 0 or rng.random() < 3 / (movie + 3)
        }
        for user in range(50)
    }


def test_recommendations_match_worked_example(spark, tables):
    catalog = number_lines("id,title", "1,One", "3,Three")
    data = tables(rating_lines=rating_lines(EXAMPLE_RATINGS), movie_lines=catalog)
    recommendations_df = recommendations.movie_recommendations(
        spark, data, min_common=2
    )
    assert {row.user_id for row in recommendations_df.collect()} == {1, 2, 3}
    assert_same_rows(
        to_tuples(recommendations_df.where("user_id = 1")),
        [
            (1, 1, 1, (0.96 * 3 + 4) / 1.96, "One"),
            (1, 2, 2, (0.96 * 4 + 3) / 1.96, None),
            (1, 3, 3, (0.96 * 5 + 1) / 1.96, "Three"),
        ],
    )
    unseen_df = recommendations.unseen_recommendations(spark, data, min_common=2)
    assert_same_rows(to_tuples(unseen_df), [(1, 1, 3, (0.96 * 5 + 1) / 1.96, "Three")])


def test_min_common_filter_is_applied_before_top_k(spark, tables):
    data = tables(rating_lines=rating_lines(EXAMPLE_RATINGS))
    neighbors_df = ratings.top_neighbors(spark, data, neighbors=1, min_common=2).where(
        "user_id = 2"
    )
    assert_same_rows(to_tuples(neighbors_df), [(2, 1, 1, 0.96, 2)])


def test_single_user_recommendations_match_batch_results(spark, tables):
    catalog = number_lines("id,title", "0,Hit")
    data = tables(
        rating_lines=rating_lines(generate_skewed_ratings()), movie_lines=catalog
    )
    params = {"neighbors": 4, "min_common": 3, "length": 7}
    all_users_df = recommendations.movie_recommendations(spark, data, **params)
    user_rows = to_tuples(
        recommendations.recommend_for_user(spark, data, user=5, **params)
    )
    assert len(user_rows) == 7
    assert sorted(user_rows) == sorted(
        to_tuples(all_users_df.where("user_id = 5").drop("score"))
    )


@pytest.mark.parametrize("min_common", [1, 2, 5])
@pytest.mark.parametrize("focus", [None, range(0, 50, 3)], ids=["all", "focus"])
def test_tiling_and_prefix_filter_preserve_all_pairs(
    spark, at_any_size, min_common, focus
):
    user_ratings = generate_skewed_ratings()
    with configured(spark, {TILE_SIZE.key: "9"}):
        matrix = create_rating_matrix(spark, user_ratings)
    assert matrix.n_crowded_cols > 5 and matrix.n_long_rows > 0
    pairs = cosine_pairs(
        matrix, min_common, focus and frame(spark, zip(focus), "row BIGINT")
    )
    expected = [
        p
        for p in compute_expected_pairs(user_ratings, min_common)
        if {*p[:2]} & {*(focus or user_ratings)}
    ]
    assert_same_rows(to_tuples(pairs), expected)


@pytest.mark.parametrize("focus", [None, range(0, 50, 3)], ids=["all", "focus"])
def test_chunking_oversized_rows_preserves_all_pairs(spark, as_if_huge, focus):
    user_ratings = generate_skewed_ratings()
    with configured(spark, {TILE_SIZE.key: "5"}):
        matrix = create_rating_matrix(spark, user_ratings)
    assert matrix.has_giant_rows and matrix.n_crowded_cols
    pairs = cosine_pairs(matrix, 1, focus and frame(spark, zip(focus), "row BIGINT"))
    expected = [
        p
        for p in compute_expected_pairs(user_ratings, 1)
        if {*p[:2]} & {*(focus or user_ratings)}
    ]
    assert_same_rows(to_tuples(pairs), expected)


def test_long_rows_are_split_into_small_chunks(spark):
    with configured(spark, {TILE_SIZE.key: "100"}):
        matrix = create_rating_matrix(spark, {1: dict.fromkeys(range(3_000), 1.0)})
    chunks = [row.cols for row in matrix.row_chunks().collect()]
    assert max(map(len, chunks)) < 150
    assert sorted(movie for chunk in chunks for movie in chunk) == list(range(3_000))


@pytest.fixture(scope="module")
def blockbuster(spark) -> SparseMatrix:
    """Build a matrix where 200,000 users rate movie 0, giving 20 billion co-rating pairs.

    Users 2n and 2n + 1 also share two more movies.
    """
    ratings_df = spark.range(200_000).selectExpr(
        "id",
        "explode(array(0L, 2 * (id div 2) + 1, 2 * (id div 2) + 2)) AS movie",
        "3D AS rating",
    )
    return SparseMatrix.of(ratings_df, "id", "movie", "rating")


def test_hot_movie_does_not_cause_pair_explosion(blockbuster):
    pairs = cosine_pairs(blockbuster, min_common=2)
    assert to_tuples(pairs.groupBy("n_common").count()) == [(3, 100_000)]


def test_hot_movie_overlaps_are_counted_without_enumerating_pairs(blockbuster):
    histogram = dict(to_tuples(overlap_histogram(blockbuster)))
    assert histogram == {3: 100_000, 1: math.comb(200_000, 2) - 100_000}


def test_overlap_histogram_with_hot_and_rare_movies(spark):
    rng = random.Random(5)
    user_ratings = {
        user: dict.fromkeys(rng.sample(range(90), 25), 1.0) for user in range(30)
    }
    user_ratings |= {30: {500: 1.0}, 31: {500: 1.0}, 32: user_ratings[0]}
    with configured(spark, {TILE_SIZE.key: "5"}):
        matrix = create_rating_matrix(spark, user_ratings)
        assert 63 < matrix.n_crowded_cols < 90
        histogram = dict(to_tuples(overlap_histogram(matrix)))
    assert histogram == Counter(
        pair[3] for pair in compute_expected_pairs(user_ratings, min_common=0)
    )


def test_identical_users_get_exact_neighbors(spark, at_any_size):
    user_ratings = generate_skewed_ratings()
    user_ratings |= {
        user: user_ratings[7 + user % 2] for user in [*range(-6, 0), *range(100, 120)]
    }
    with configured(spark, {TILE_SIZE.key: "9"}):
        actual = to_tuples(
            nearest_neighbors(
                create_rating_matrix(spark, user_ratings), k=5, min_common=3
            )
        )
    assert_same_rows(
        actual, compute_expected_neighbors(user_ratings, k=5, min_common=3)
    )


def test_identical_users_do_not_cause_pair_explosion(spark):
    """Pairing 50,000 users with the same 70 ratings would produce 87 billion co-ratings."""
    ratings_df = spark.range(50_000).selectExpr(
        "id", "explode(sequence(1L, 70L)) AS movie", "5D AS r"
    )
    matrix = SparseMatrix.of(ratings_df, "id", "movie", "r")
    neighbor_counts = (
        nearest_neighbors(matrix, k=2, min_common=10).groupBy("neighbor").count()
    )
    assert dict(to_tuples(neighbor_counts)) == {0: 49_999, 1: 49_999, 2: 2}
    assert to_tuples(overlap_histogram(matrix)) == [(70, math.comb(50_000, 2))]


@pytest.mark.parametrize(
    "name",
    [
        "movie_recommendations",
        "mean_centered_recommendations",
        "most_recommended_movies",
        "recommendation_evidence",
    ],
)
def test_recommendations_are_exact_with_heavy_raters_as_neighbors(spark, tables, name):
    """Groups of users overlap with neither, one or both of two users who rated 400 movies."""
    rng = random.Random(2)
    user_movies = {1: range(400), 2: range(300, 700)}
    for user in range(10, 42):
        start = [0, 330, 600, 900][user % 4]
        user_movies[user] = rng.sample(range(start, start + 25), 16)
    user_ratings = {
        u: {m: rng.randrange(1, 11) / 2 for m in movies}
        for u, movies in user_movies.items()
    }
    user_ratings |= {
        50: dict.fromkeys(range(100, 112), 0),
        51: dict.fromkeys(range(200, 212), -1),
    }
    data = tables(rating_lines=rating_lines(user_ratings), movie_lines=[])
    with configured(spark, {TILE_SIZE.key: "20"}):
        result_df = getattr(recommendations, name)(spark, data)
        assert_matches_sql(result_df, data, getattr(recommendations_sql, name.upper()))


def test_heavy_rater_does_not_trigger_full_catalog_scoring(spark):
    """User -1 rated 200,000 movies and is a neighbor of 20,000 users: 4 billion possible scores."""
    heavy_rater_df = spark.range(200_000).selectExpr(
        "-1L AS user", "id AS movie", "id % 5D AS rating"
    )
    users_df = spark.range(20_000)
    matrix = SparseMatrix.of(
        heavy_rater_df.union(users_df.selectExpr("id", "4L", "1D")),
        *heavy_rater_df.columns,
    )
    neighbors_df = users_df.selectExpr(
        "id AS user_id", "-1L AS neighbor_id", "0.5D AS similarity"
    )
    recommendations_df = recommend(neighbors_df, matrix, length=2, exclude_seen=True)
    assert sorted(
        to_tuples(recommendations_df.groupBy("rank", "movie_id").count())
    ) == [
        (1, 9, 20_000),
        (2, 14, 20_000),
    ]


def generate_clustered_ratings(n_users: int, n_movies: int, per_user: int) -> Ratings:
    """Generate ratings for a small shared catalog, with users in 40 preference clusters."""
    rng = random.Random(11)
    centroids = [[rng.uniform(1, 5) for _ in range(n_movies)] for _ in range(40)]
    user_movies = {
        user: rng.sample(range(n_movies), per_user) for user in range(n_users)
    }
    return {
        u: {m: rng.gauss(centroids[u % 40][m], 0.3) for m in movies}
        for u, movies in user_movies.items()
    }


def compute_dense_similarities(user_ratings: Ratings) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise similarity and overlap matrices for users numbered consecutively from 0."""
    ratings_pdf = pd.DataFrame(list(user_ratings.values()))
    values = ratings_pdf.fillna(0).to_numpy()
    is_rated = ratings_pdf.notna().to_numpy(float)
    sq_norms = values**2 @ is_rated.T
    return (
        values @ values.T / np.sqrt(sq_norms * sq_norms.T).clip(1e-300),
        is_rated @ is_rated.T,
    )


@pytest.mark.parametrize("n_movies", [24, 12], ids=["overlap decides", "taste decides"])
def test_approximate_neighbors_on_dense_ratings(spark, n_movies):
    user_ratings = generate_clustered_ratings(3_000, n_movies, per_user=12)
    similarity, n_common = compute_dense_similarities(user_ratings)
    eligible_scores = np.where(
        (n_common >= 10) & ~np.eye(3_000, dtype=bool), similarity, -np.inf
    )
    is_exact_neighbor = (
        eligible_scores >= np.sort(eligible_scores)[:, -20:-19]
    ) & np.isfinite(eligible_scores)

    matrix = create_rating_matrix(spark, user_ratings)
    with written_rows() as row_counts:
        neighbors_pdf = approximate_neighbors(matrix, k=20, block_size=48).toPandas()
    pairs = neighbors_pdf["row"], neighbors_pdf["neighbor"]
    assert np.allclose(neighbors_pdf["similarity"], eligible_scores[pairs])
    assert (neighbors_pdf["n_common"] == n_common[pairs]).all()
    assert is_exact_neighbor[pairs].sum() >= 0.9 * is_exact_neighbor.sum()
    assert row_counts["likely-pairs"] < 0.3 * math.comb(3_000, 2)


def compute_recall(neighbors_pdf: pd.DataFrame, user_ratings: Ratings, k: int) -> float:
    """Return recall@k against the exact neighbors, assuming all pairs meet the minimum overlap."""
    similarity, n_common = compute_dense_similarities(user_ratings)
    np.fill_diagonal(similarity, -np.inf)
    pairs = neighbors_pdf["row"], neighbors_pdf["neighbor"]
    assert np.allclose(
        neighbors_pdf["similarity"], similarity[pairs], rtol=0, atol=1e-12
    )
    assert (neighbors_pdf["n_common"] == n_common[pairs]).all()
    assert not neighbors_pdf.duplicated(["row", "neighbor"]).any()
    ranks = np.argsort(-similarity.round(9), kind="stable").argsort()
    return (ranks[pairs] < k).sum() / (k * len(user_ratings))


def test_users_with_identical_sketches_get_exact_neighbors(spark):
    rng = random.Random(5)
    # The first movie dominates the variance, so it determines the sign of every projection.
    user_ratings = {
        user: {0: 1 + user % 2 * 4}
        | {movie: rng.uniform(2.9, 3.1) for movie in range(1, 12)}
        for user in range(1_200)
    }
    neighbors_pdf = approximate_neighbors(
        create_rating_matrix(spark, user_ratings), block_size=8
    ).toPandas()
    assert compute_recall(neighbors_pdf, user_ratings, k=200) == 1


def generate_random_ratings(n_users: int) -> Ratings:
    rng = random.Random(6)
    return {
        user: {movie: rng.randint(1, 5) for movie in range(12)}
        for user in range(n_users)
    }


def test_recall_holds_when_raters_per_movie_far_exceed_block_size(spark):
    user_ratings = generate_random_ratings(1_500)
    neighbors_pdf = approximate_neighbors(
        create_rating_matrix(spark, user_ratings), block_size=8
    ).toPandas()
    assert compute_recall(neighbors_pdf, user_ratings, k=200) >= 0.9


def test_search_passes_are_added_until_target_recall_is_reached(spark, monkeypatch):
    # Make approximate passes as cheap, relative to exact search, as they are with far more users.
    monkeypatch.setattr(approximate, "_LISTED_PAIR_WEIGHT", 0.2)
    user_ratings = generate_random_ratings(1_000)
    neighbors_pdf = approximate_neighbors(
        create_rating_matrix(spark, user_ratings), k=10, block_size=12
    ).toPandas()
    assert 0.9 <= compute_recall(neighbors_pdf, user_ratings, k=10) < 1


def test_approximate_neighbors_match_exact_with_long_rows_ties_and_extreme_ratings(
    spark,
):
    user_ratings = generate_skewed_ratings()
    user_ratings |= {
        900: {0: 1e200, 1: 2, 2: 3, 3: 1},
        901: {1: 2, 2: 3, 3: 1},
        902: {0: 0, 1: 0, 2: 0},
    }
    with configured(spark, {TILE_SIZE.key: "8"}):
        matrix = create_rating_matrix(spark, user_ratings)
        actual = to_tuples(
            approximate_neighbors(matrix, k=5, min_common=3, block_size=2)
        )
        assert matrix.n_long_rows
        assert_same_rows(
            actual, to_tuples(nearest_neighbors(matrix, k=5, min_common=3))
        )


def test_overlap_histogram_on_dense_ratings_does_not_materialize_pairs(spark):
    user_ratings = generate_clustered_ratings(600, n_movies=24, per_user=12)
    with configured(spark, {TILE_SIZE.key: "100"}), written_rows() as row_counts:
        histogram = dict(
            to_tuples(overlap_histogram(create_rating_matrix(spark, user_ratings)))
        )
    assert histogram == Counter(
        compute_dense_similarities(user_ratings)[1][np.triu_indices(600, 1)]
    )
    assert max(row_counts.values()) <= 600 * 12


def test_unrelated_hot_movies_do_not_add_candidate_pairs(spark):
    rng = random.Random(4)
    user_ratings = {
        user: dict.fromkeys(rng.sample(range(80), 22), 3.0) for user in range(100)
    }
    expected = compute_expected_pairs(user_ratings, min_common=10)
    user_ratings |= {1_000 + user: {500 + user % 9: 4.0} for user in range(9 * 61)}
    with configured(spark, {TILE_SIZE.key: "60"}), written_rows() as row_counts:
        assert_same_rows(
            to_tuples(
                cosine_pairs(create_rating_matrix(spark, user_ratings), min_common=10)
            ),
            expected,
        )
    assert row_counts["likely-pairs"] == len(expected) < 200


def test_similarity_is_zero_on_overflow(spark):
    user_ratings = {1: {1: 1e200, 2: 3}, 2: {1: 1e200}, 3: {2: 4}}
    neighbors_df = nearest_neighbors(
        create_rating_matrix(spark, user_ratings), k=2, min_common=1
    ).where("row = 1")
    assert sorted(to_tuples(neighbors_df)) == [(1, 1, 3, 1.0, 1), (1, 2, 2, 0.0, 1)]


def test_approximate_neighbors_recall_on_sample_data(spark, sample_data):
    exact_pairs = {
        (row[0], row[2])
        for row in to_tuples(run_sql(sample_data, ratings_sql.TOP_NEIGHBORS))
    }
    approx_pairs = {
        row[:2] for row in to_tuples(ratings.approx_top_neighbors(spark, sample_data))
    }
    assert len(approx_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
