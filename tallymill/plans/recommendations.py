"""Movie recommendation jobs that read ``rating_lines`` and ``movie_lines``.

A movie's score is the similarity-weighted mean rating from the user's ``neighbors`` most similar
users with at least ``min_common`` co-rated movies. The top ``length`` movies are recommended.
Users without neighbors only get recommendations from the latent-factor model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if

from tallymill.functions.splits import is_held_out
from tallymill.operators.recommender import factors
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.neighbors import (
    MIN_COMMON,
    NEIGHBORS,
    nearest_neighbors,
    find_user_neighbors,
)
from tallymill.operators.recommender.ratings import attach_titles, latest_ratings
from tallymill.operators.recommender.retrieval import top_unseen_movies
from tallymill.operators.recommender.scoring import (
    LIST_LENGTH,
    recommend,
    recommend_to_one,
    score_movies,
)
from tallymill.operators.recommender.votes import votes_for_lists
from tallymill.operators.regression.evaluation import error_metrics
from tallymill.plans.ingest import load_movies, load_ratings
from tallymill.plans.ratings import USER_NEIGHBORS, rating_matrix
from tallymill.scratch import materialize
from tallymill.sources.tables import DataLocation


def movie_recommendations(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each user's recommendations with titles, including movies they have already rated."""
    matrix = rating_matrix(spark, data)
    neighbors_df = _materialize_neighbors(matrix, neighbors, min_common)
    return _with_titles(spark, data, recommend(neighbors_df, matrix, length))


def unseen_recommendations(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each user's recommendations with titles, excluding movies they have already rated."""
    matrix = rating_matrix(spark, data)
    neighbors_df = _materialize_neighbors(matrix, neighbors, min_common)
    return _with_titles(
        spark, data, recommend(neighbors_df, matrix, length, exclude_seen=True)
    )


def recommend_for_user(
    spark: SparkSession,
    data: DataLocation,
    *,
    user: int = 2,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compute ``movie_recommendations`` for a single user, avoiding all-pairs similarity."""
    ratings = materialize(
        latest_ratings(load_ratings(spark, data)).drop("line_id"), "ratings"
    )
    neighbors_df = find_user_neighbors(ratings, user, neighbors, min_common)
    return _with_titles(
        spark, data, recommend_to_one(neighbors_df, ratings, length)
    ).drop("score")


def mean_centered_recommendations(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend unseen movies, mean-centering ratings to correct for user bias."""
    matrix = rating_matrix(spark, data)
    neighbors_df = _materialize_neighbors(matrix, neighbors, min_common)
    return recommend(
        neighbors_df, matrix, length, exclude_seen=True, centered=True
    ).drop("seen")


def movie_scores(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Predict each user's rating of every movie that one of their neighbors rated."""
    matrix = rating_matrix(spark, data)
    neighbors_df = _materialize_neighbors(matrix, neighbors, min_common)
    return score_movies(neighbors_df, matrix)


def recommendation_evidence(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the neighbor ratings that contributed to each recommendation."""
    matrix = rating_matrix(spark, data)
    neighbors_df = _materialize_neighbors(matrix, neighbors, min_common)
    recommendations = materialize(
        recommend(neighbors_df, matrix, length).select("user_id", "movie_id"), "lists"
    )
    neighbor_ratings = votes_for_lists(recommendations, neighbors_df, matrix)
    return neighbor_ratings.select(
        "user_id", "movie_id", "neighbor_id", "similarity", "rating"
    )


def most_recommended_movies(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Count how often each movie is recommended, overall and to users who already rated it."""
    matrix = rating_matrix(spark, data)
    neighbors_df = _materialize_neighbors(matrix, neighbors, min_common)
    return (
        recommend(neighbors_df, matrix, length)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_users"),
            count_if("seen").alias("n_seen"),
            avg("rank").alias("mean_rank"),
        )
    )


def recommender_holdout_error(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Evaluate the neighbor-based model's coverage and prediction error on held-out ratings."""
    train, test = _split_ratings(spark, data)
    scores = score_movies(
        _materialize_neighbors(train, neighbors, min_common), train, only=test
    )
    return test.join(scores, ["user_id", "movie_id"], "left").agg(
        count("*").alias("n_test"),
        count("score").alias("n_scored"),
        *error_metrics("rating", "score"),
    )


def rating_factor_model(
    spark: SparkSession,
    data: DataLocation,
    *,
    n_factors: int = factors.N_FACTORS,
    iterations: int = factors.ITERATIONS,
    penalty: float = factors.PENALTY,
) -> DataFrame:
    """Fit a latent-factor model on 70% of the ratings and predict the held-out ratings."""
    train, test = _split_ratings(spark, data)
    return factors.fit_factor_model(train, n_factors, iterations, penalty).predict(test)


def factor_recommendations(
    spark: SparkSession,
    data: DataLocation,
    *,
    length: int = LIST_LENGTH,
    n_factors: int = factors.N_FACTORS,
    iterations: int = factors.ITERATIONS,
    penalty: float = factors.PENALTY,
) -> DataFrame:
    """Return each user's top unseen movies with titles, scored by a latent-factor model."""
    matrix = rating_matrix(spark, data)
    model = factors.fit_factor_model(matrix, n_factors, iterations, penalty)
    seen_movies = matrix.cells.select("row", "col").toDF("user_id", "movie_id")
    return _with_titles(spark, data, top_unseen_movies(model, seen_movies, length))


def _materialize_neighbors(matrix: SparseMatrix, k: int, min_common: int) -> DataFrame:
    neighbors_df = nearest_neighbors(matrix, k, min_common).withColumnsRenamed(
        USER_NEIGHBORS
    )
    return materialize(
        neighbors_df.select("user_id", "neighbor_id", "similarity"), "neighbors"
    )


def _split_ratings(
    spark: SparkSession, data: DataLocation
) -> tuple[SparseMatrix, DataFrame]:
    ratings = latest_ratings(load_ratings(spark, data)).drop("line_id")
    held_out = is_held_out("user_id", "movie_id")
    ratings = materialize(ratings.withColumn("held_out", held_out), "split")
    train = SparseMatrix.of(
        ratings.filter("NOT held_out"), "user_id", "movie_id", "rating"
    )
    return train, ratings.filter("held_out").drop("held_out")


def _with_titles(
    spark: SparkSession, data: DataLocation, lists: DataFrame
) -> DataFrame:
    return attach_titles(lists.drop("seen"), load_movies(spark, data))
