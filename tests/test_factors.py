"""Tests for the latent-factor model: holdout accuracy and retrieval versus brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import array, randn

from tallymill.operators.recommender.factors import FactorModel
from tallymill.operators.recommender.retrieval import top_unseen_movies
from tallymill.plans import ratings_sql, recommendations
from tallymill.scratch import materialize
from tallymill.settings import configured
from tests.awkward import edge_case_tables
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.support import LARGE_DATA_CONF, frame, number_lines


def test_holdout_error_beats_training_mean_baseline(spark, sample_data):
    predicted = to_tuples(recommendations.rating_factor_model(spark, sample_data))
    train_predicate = "md5(user_id || ',' || movie_id) < 'b3333333'"
    split_sql = f"SELECT user_id, movie_id, rating, {train_predicate} FROM ({ratings_sql.LATEST_RATINGS})"
    ratings = to_tuples(run_sql(sample_data, split_sql))
    assert sorted(row[:3] for row in predicted) == sorted(
        row[:3] for row in ratings if not row[3]
    )

    train_mean = np.mean(
        [rating for _, _, rating, is_training in ratings if is_training]
    )
    actual, prediction = np.array([row[2:] for row in predicted]).T
    assert np.linalg.norm(actual - prediction) < 0.78 * np.linalg.norm(
        actual - train_mean
    )


def test_model_is_independent_of_partitioning(spark, tables):
    data_dir = tables(rating_lines=edge_case_tables()["rating_lines"])
    expected = to_tuples(
        recommendations.rating_factor_model(spark, data_dir, iterations=3)
    )
    with configured(spark, LARGE_DATA_CONF):
        actual = to_tuples(
            recommendations.rating_factor_model(spark, data_dir, iterations=3)
        )
    assert_same_rows(actual, expected)


def test_holdout_ratings_do_not_leak_into_predictions(spark, tables):
    data_dir = tables(rating_lines=edge_case_tables()["rating_lines"])
    before = to_tuples(
        recommendations.rating_factor_model(spark, data_dir).drop("rating")
    )
    tables(
        rating_lines=number_lines(
            *(f"{user},{movie},99" for user, movie, _ in before), first=10**6
        )
    )
    after = to_tuples(
        recommendations.rating_factor_model(spark, data_dir).drop("rating")
    )
    assert np.isfinite([row[2] for row in before]).all()
    assert {row[:2]: row[2] for row in after} == pytest.approx(
        {row[:2]: row[2] for row in before}, abs=1e-4
    )


@pytest.mark.parametrize("odd_rating", ["4", "1e300"], ids=["all equal", "absurd"])
def test_predictions_stay_finite(spark, tables, odd_rating):
    lines = [f"{u},{m},{4 if u else odd_rating}" for u in range(6) for m in range(6)]
    result_df = recommendations.rating_factor_model(
        spark, tables(rating_lines=number_lines(*lines))
    )
    predictions = [row.prediction for row in result_df.collect()]
    assert predictions and np.isfinite(predictions).all()


def test_recommends_unseen_movies_to_every_user_regardless_of_id(
    spark, tables, as_if_huge
):
    edge_cases = edge_case_tables()
    data_dir = tables(
        rating_lines=edge_cases["rating_lines"], movie_lines=edge_cases["movie_lines"]
    )
    rows = to_tuples(recommendations.factor_recommendations(spark, data_dir, length=5))
    seen = {row[:2] for row in to_tuples(run_sql(data_dir, ratings_sql.LATEST_RATINGS))}
    users = {user for user, _ in seen}
    assert sorted(row[:2] for row in rows) == [
        (u, r) for u in sorted(users) for r in range(1, 6)
    ]
    assert not seen & {(user, movie) for user, _, movie, _, _ in rows}


@pytest.mark.parametrize(("n_movies", "n_factors"), [(12, 1), (6_000, 4), (500, 17)])
def test_retrieval_matches_brute_force_scoring(spark, at_any_size, n_movies, n_factors):
    def create_random_factors(name: str, n_rows: int, seed: int):
        factors = array(*(randn(seed + 100 * i) for i in range(1, n_factors + 1)))
        df = spark.range(n_rows).select("id", randn(seed), factors)
        return materialize(
            df.toDF(f"{name}_id", f"{name}_bias", f"{name}_factors"), name
        )

    users_df = create_random_factors("user", 40, seed=0)
    movies_df = create_random_factors("movie", n_movies, seed=50)
    _, user_bias, user_factors = map(np.array, zip(*sorted(to_tuples(users_df))))
    _, movie_bias, movie_factors = map(np.array, zip(*sorted(to_tuples(movies_df))))
    scores = 3.0 + user_bias[:, None] + movie_bias + user_factors @ movie_factors.T
    ranked_movies = np.argsort(-scores).tolist()

    # Users have seen their top-ranked movies; user 0 has seen all movies, and user 1 all but three.
    n_seen = [n_movies, n_movies - 3, *range(38)]
    seen = [
        (user, movie)
        for user, n in enumerate(n_seen)
        for movie in ranked_movies[user][:n]
    ]
    expected = [
        (user, rank, movie, scores[user, movie])
        for user, n in enumerate(n_seen)
        for rank, movie in enumerate(ranked_movies[user][n : n + 10], 1)
    ]
    seen_df = frame(spark, seen, "user_id BIGINT, movie_id BIGINT")
    model = FactorModel(3.0, users_df, movies_df, n_factors)
    assert_same_rows(to_tuples(top_unseen_movies(model, seen_df, length=10)), expected)
