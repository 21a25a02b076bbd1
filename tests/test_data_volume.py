"""Tests for shuffle, spill and output volume when tables are too large to broadcast."""

import random

import pytest

from tallymill.catalog import BATCH_JOBS
from tallymill.settings import TILE_SIZE, configured
from tests.compare import assert_same_rows, to_tuples
from tests.support import moved_bytes, rating_lines, write_tables

N_USERS, RATED_BY_EACH = 400, 60
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "30k"}


@pytest.fixture(scope="module")
def audiences(tmp_path_factory) -> str:
    """Write synthetic ratings for two user groups that rate disjoint sets of 100 movies."""
    rng, ratings = random.Random(1), {}
    for user in range(N_USERS):
        movies = rng.sample(range(user % 2, 200, 2), RATED_BY_EACH)
        ratings[user] = {movie: rng.uniform(1, 5) for movie in movies}
    data_dir = tmp_path_factory.mktemp("audiences")
    return write_tables(data_dir, rating_lines=rating_lines(ratings), movie_lines=[])


@pytest.fixture
def bytes_per_rating(spark, audiences, tmp_path):
    """Return a function that measures the named job's I/O bytes per rating.

    It also asserts that the job's rows match those of a run where every table is broadcast.
    """

    def measure(
        job_name: str, conf: dict[str, str] = LOW_BROADCAST_THRESHOLD_CONF, **kwargs
    ) -> float:
        job = BATCH_JOBS[job_name]
        with configured(spark, conf), moved_bytes(spark, tmp_path) as io_bytes:
            rows = to_tuples(job(spark, audiences, **kwargs))
        assert rows
        assert_same_rows(rows, to_tuples(job(spark, audiences, **kwargs)))
        return io_bytes.total() / (N_USERS * RATED_BY_EACH)

    return measure


def test_evidence_does_not_shuffle_history_and_recommendations_per_neighbor(
    bytes_per_rating,
):
    assert bytes_per_rating("recommendation_evidence", length=2) < 650


def test_approximate_neighbors_do_not_shuffle_two_histories_per_pair(bytes_per_rating):
    assert bytes_per_rating("approx_top_neighbors", neighbors=20, block_size=256) < 280


def test_factor_recommendations_do_not_shuffle_ratings_every_half_iteration(
    bytes_per_rating,
):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "5k"}
    assert bytes_per_rating("factor_recommendations", conf) < 300


def test_mean_centering_does_not_shuffle_history_per_neighbor(bytes_per_rating):
    assert bytes_per_rating("mean_centered_recommendations") < 550


def test_movie_scores_do_not_shuffle_history_per_neighbor(bytes_per_rating):
    assert bytes_per_rating("movie_scores") < 480


def test_holdout_ratings_are_not_shuffled_per_neighbor(bytes_per_rating):
    assert bytes_per_rating("recommender_holdout_error") < 500


def test_recommendations_do_not_shuffle_history_per_neighbor(bytes_per_rating):
    assert bytes_per_rating("movie_recommendations") < 480


def test_unseen_recommendations_do_not_shuffle_history_per_neighbor(bytes_per_rating):
    assert bytes_per_rating("unseen_recommendations") < 480


def test_recommendation_counts_do_not_shuffle_history_per_neighbor(bytes_per_rating):
    assert bytes_per_rating("most_recommended_movies") < 480


def test_factor_training_does_not_shuffle_ratings_every_half_iteration(
    bytes_per_rating,
):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "5k"}
    assert bytes_per_rating("rating_factor_model", conf) < 250


def test_converged_vertices_stop_sending_pagerank_updates(spark, tables, tmp_path):
    """In this synthetic graph, fans and stars converge in one iteration; a 2-cycle takes dozens."""
    rng = random.Random(2)
    fans, stars = ([f"{prefix}{i}" for i in range(5_000)] for prefix in ("fan", "star"))
    edges = [(fan, star) for fan in fans for star in rng.sample(stars, 5)]
    expected = dict.fromkeys(fans + stars, 0.15) | {"a": 1.0, "b": 1.0}
    for _, star in edges:
        expected[star] += 0.85 * 0.15 / 5
    follows = [(*edge, "follow") for edge in [*edges, "ab", "ba"]]
    data_dir = tables(
        people=[(name, name, 30) for name in expected], relationships=follows
    )
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), moved_bytes(
        spark, tmp_path
    ) as io_bytes:
        ranks = dict(
            to_tuples(BATCH_JOBS["follow_pagerank_converged"](spark, data_dir))
        )
    mean = sum(expected.values()) / len(expected)
    assert ranks == pytest.approx(
        {name: rank / mean for name, rank in expected.items()}, rel=1e-3
    )
    assert io_bytes.total() / len(follows) < 200


def test_co_ratings_for_popular_movies_do_not_shuffle_lists_per_pair(bytes_per_rating):
    conf = LOW_BROADCAST_THRESHOLD_CONF | {TILE_SIZE.key: "125"}
    assert bytes_per_rating("neighbor_co_ratings", conf) < 630


def test_co_rater_lookup_avoids_extra_shuffle(bytes_per_rating):
    assert bytes_per_rating("movie_recommendations", neighbors=5, length=2) < 185


def test_histories_are_aggregated_once_for_pairing_and_scoring(bytes_per_rating):
    assert bytes_per_rating("unseen_recommendations", neighbors=5, length=2) < 155


def test_counting_longer_recommendation_lists_does_not_increase_shuffle(
    bytes_per_rating,
):
    top_1_bytes, top_100_bytes = (
        bytes_per_rating("most_recommended_movies", length=n) for n in (1, 100)
    )
    assert top_100_bytes - top_1_bytes < 5


def test_factors_are_routed_to_blocks_in_one_shuffle(spark, tables, tmp_path):
    """Use synthetic long-tail ratings, where the factors take up more bytes than the ratings."""
    rng = random.Random(3)
    ratings = {
        u: {m: rng.uniform(1, 5) for m in rng.sample(range(3_000), 5)}
        for u in range(3_000)
    }
    data_dir = tables(rating_lines=rating_lines(ratings))
    totals = []
    for iterations in (1, 2):
        with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), moved_bytes(
            spark, tmp_path
        ) as io_bytes:
            assert to_tuples(
                BATCH_JOBS["rating_factor_model"](
                    spark, data_dir, iterations=iterations
                )
            )
        totals.append(io_bytes.total())
    assert (totals[1] - totals[0]) / 6_000 < 100
