"""Predicted ratings and recommendation lists from the ratings of each user's neighbors.

``matrix`` holds users as rows and movies as columns. ``neighbors`` is a materialized table of
``(user_id, neighbor_id, similarity)``. A movie's *score* is the similarity-weighted mean rating of
the neighbors who rated it; a movie whose weights sum to zero has no score.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from tallymill.operators.joins import (
    fits_broadcast,
    chain_lookup_joins,
    lookup_join,
    materialize_unless_small,
)
from tallymill.operators.ranking import desc_rounded, top_k_per_group
from tallymill.operators.recommender.circles import (
    PARTITION_GROUP,
    get_partition_group_columns,
)
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.votes import (
    all_votes,
    pruned_votes,
    votes_for_pairs,
)
from tallymill.scratch import materialize

# Default number of recommendations per user.
LIST_LENGTH = 30


def recommend(
    neighbors: DataFrame,
    matrix: SparseMatrix,
    length: int = LIST_LENGTH,
    exclude_seen: bool = False,
    centered: bool = False,
) -> DataFrame:
    """Return each user's top ``length`` movies as ``(user_id, rank, movie_id, score, seen)``.

    ``seen`` indicates whether the user has rated the movie. If ``centered``, each rating is first
    shifted by the user's mean rating minus the neighbor's.
    """
    edges = _with_mean_offset(neighbors, matrix) if centered else neighbors
    # Add a self-edge with null similarity to flag the movies each user has seen. An anti-join
    # would have to shuffle every score.
    self_edges = (
        neighbors.select("user_id").distinct().withColumn("neighbor_id", col("user_id"))
    )
    votes = pruned_votes(
        edges.unionByName(self_edges, allowMissingColumns=True), matrix, length
    )
    scores = _aggregate_scores(
        votes.withColumn("rating", expr("rating + mean_gap")) if centered else votes
    )
    top_movies = rank_top_movies(
        scores.filter("NOT seen") if exclude_seen else scores, length
    )
    return top_movies.select("user_id", "rank", "movie_id", "score", "seen")


def recommend_to_one(
    neighbors: DataFrame, ratings: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return ``(user_id, rank, movie_id, score)`` recommendations from one user's neighbors."""
    neighbor_ratings = ratings.withColumnRenamed("user_id", "neighbor_id")
    scores = _aggregate_scores(lookup_join(neighbor_ratings, neighbors, "neighbor_id"))
    return rank_top_movies(scores, length).select(
        "user_id", "rank", "movie_id", "score"
    )


def score_movies(
    neighbors: DataFrame, matrix: SparseMatrix, only: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, movie_id, score, n_raters)`` for every movie that a neighbor rated.

    ``only`` restricts the result to a table of distinct ``(user_id, movie_id)`` pairs.
    """
    if only is None:
        votes = all_votes(neighbors, matrix)
    else:
        votes = votes_for_pairs(only.select("user_id", "movie_id"), neighbors, matrix)
    return _aggregate_scores(votes).drop("seen", PARTITION_GROUP)


def rank_top_movies(scores: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top ``length`` scores with a ``rank``, breaking ties by lower movie id."""
    group_cols = [*get_partition_group_columns(scores), "user_id"]
    return top_k_per_group(
        scores, group_cols, length, desc_rounded("score"), "movie_id"
    )


def _aggregate_scores(votes: DataFrame) -> DataFrame:
    """Aggregate votes into scores, keeping the partition group so that ranking needs no shuffle."""
    scores = votes.groupBy(
        *get_partition_group_columns(votes), "user_id", "movie_id"
    ).agg(
        expr("try_divide(sum(similarity * rating), sum(similarity)) AS score"),
        expr("count(similarity) AS n_raters"),
        expr("bool_or(similarity IS NULL) AS seen"),
    )
    return scores.filter("score IS NOT NULL")


def _with_mean_offset(neighbors: DataFrame, matrix: SparseMatrix) -> DataFrame:
    """Add ``mean_gap``, the user's mean rating minus the neighbor's."""
    means = materialize_unless_small(
        matrix.cells.groupBy("row").agg(avg("value").alias("mean")), "means"
    )
    lookups = {
        "user_id": means.toDF("user_id", "user_mean"),
        "neighbor_id": means.toDF("neighbor_id", "neighbor_mean"),
    }
    offset_expr = "user_mean - neighbor_mean AS mean_gap"
    edges = chain_lookup_joins(neighbors, lookups).selectExpr(
        *neighbors.columns, offset_expr
    )
    # The edges are read several times, so materialize them to avoid repeating shuffle joins.
    return edges if fits_broadcast(means) else materialize(edges, "centered-links")
