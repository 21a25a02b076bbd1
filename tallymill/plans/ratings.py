"""Jobs that compute rating statistics and user and movie similarity from ``rating_lines``.

Unless noted otherwise, ratings are deduplicated to the latest per user and movie. Similarity is
the cosine similarity of two rating vectors, restricted to their co-rated entries.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.recommender.approximate import (
    BLOCK_SIZE,
    approximate_neighbors,
)
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.neighbors import (
    MIN_COMMON,
    NEIGHBORS,
    nearest_neighbors,
)
from tallymill.operators.recommender.overlaps import overlap_histogram
from tallymill.operators.recommender.pairs import cosine_pairs
from tallymill.operators.recommender.ratings import (
    attach_titles,
    histories,
    latest_ratings,
    mean_ratings,
)
from tallymill.operators.recommender.votes import votes_for_pairs
from tallymill.plans.ingest import load_movies, load_ratings
from tallymill.scratch import materialize
from tallymill.sources.tables import DataLocation

USER_NEIGHBORS = {"row": "user_id", "neighbor": "neighbor_id"}


def user_mean_ratings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each user's mean rating, including duplicate ratings."""
    return mean_ratings(load_ratings(spark, data), "user_id")


def user_histories(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Collect each user's movies and ratings into two parallel arrays, including duplicates."""
    return histories(load_ratings(spark, data))


def movie_mean_ratings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List every rated movie with its title, number of raters and mean rating."""
    means = mean_ratings(latest_ratings(load_ratings(spark, data)), "movie_id")
    means_with_titles = attach_titles(means, load_movies(spark, data))
    return means_with_titles.select("movie_id", "title", "n", "mean_rating")


def user_pair_overlaps(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count all user pairs by number of co-rated movies, to help tune ``min_common``."""
    return overlap_histogram(rating_matrix(spark, data))


def user_similarity(
    spark: SparkSession, data: DataLocation, *, min_common: int = 1
) -> DataFrame:
    """Compute the similarity of every user pair with at least ``min_common`` co-rated movies.

    With ``min_common=1``, the output size is quadratic in the most popular movie's number of
    raters. A higher value lets the join skip the most popular movies.
    """
    pairs = cosine_pairs(rating_matrix(spark, data), min_common)
    return pairs.withColumnsRenamed({"row_a": "user_a", "row_b": "user_b"})


def top_neighbors(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Find each user's nearest neighbors with at least ``min_common`` co-rated movies."""
    neighbors_df = nearest_neighbors(rating_matrix(spark, data), neighbors, min_common)
    return neighbors_df.withColumnsRenamed(USER_NEIGHBORS)


def approx_top_neighbors(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find approximate nearest neighbors, comparing each movie's raters only within blocks."""
    neighbors_df = approximate_neighbors(
        rating_matrix(spark, data), neighbors, min_common, block_size
    )
    return neighbors_df.withColumnsRenamed(USER_NEIGHBORS).drop("rank")


def neighbor_co_ratings(
    spark: SparkSession,
    data: DataLocation,
    *,
    neighbors: int = 5,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Return both ratings of every movie co-rated by a user and one of their nearest neighbors."""
    matrix = rating_matrix(spark, data)
    neighbors_df = nearest_neighbors(matrix, neighbors, min_common).withColumnsRenamed(
        USER_NEIGHBORS
    )
    neighbor_pairs = materialize(
        neighbors_df.select("user_id", "neighbor_id"), "neighbors"
    )
    user_ratings = matrix.cells.select("row", "col", "value").toDF(
        "user_id", "movie_id", "own"
    )
    return votes_for_pairs(user_ratings, neighbor_pairs, matrix).selectExpr(
        "user_id",
        "neighbor_id",
        "movie_id",
        "own AS rating",
        "rating AS neighbor_rating",
    )


def similar_movies(
    spark: SparkSession,
    data: DataLocation,
    *,
    top: int = 30,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Find each movie's most similar movies with at least ``min_common`` raters in common."""
    neighbors_df = nearest_neighbors(
        rating_matrix(spark, data).transposed(), top, min_common
    )
    return neighbors_df.withColumnsRenamed(
        {"row": "movie_id", "neighbor": "similar_id"}
    )


def rating_matrix(spark: SparkSession, data: DataLocation) -> SparseMatrix:
    """Build a sparse matrix of the latest ratings, with users as rows and movies as columns."""
    ratings = latest_ratings(load_ratings(spark, data))
    return SparseMatrix.of(ratings, "user_id", "movie_id", "rating")
