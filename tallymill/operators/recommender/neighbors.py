"""Nearest-neighbour search over matrix rows, for finding similar users or similar movies."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.operators.joins import lookup_join, materialize_unless_small
from tallymill.operators.ranking import desc_rounded, top_k, top_k_per_group
from tallymill.operators.recommender.matrix import SparseMatrix, fingerprint
from tallymill.operators.recommender.pairs import cosine_pairs, cosines_with_user
from tallymill.scratch import materialize

# Default number of neighbours per user, and minimum number of movies two neighbours must share.
NEIGHBORS = 200
MIN_COMMON = 10


def nearest_neighbors(
    matrix: SparseMatrix, k: int = NEIGHBORS, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return each row's exact ``k`` nearest as ``(row, rank, neighbor, similarity, n_common)``."""
    search = partial(cosine_pairs, min_common=min_common)
    if matrix.n_crowded_cols < min_common:
        return _keep_nearest(_symmetrize_pairs(search(matrix)), k)
    return rank_neighbors_with_dedup(matrix, k, search)


def rank_neighbors_with_dedup(
    matrix: SparseMatrix, k: int, search: Callable[[SparseMatrix], DataFrame]
) -> DataFrame:
    """Run ``search`` without excess duplicate rows and return each row's ``k`` nearest neighbours.

    Lower ids win ties, so in a group of identical rows, such as a bot farm, only the ``k + 1``
    lowest ids can be a neighbour of any row. The rest are excluded from the search and reuse the
    neighbour list of a representative row.
    """
    duplicates = materialize(
        _find_excess_duplicates(matrix.cells, keep=k + 1), "copies"
    )
    if duplicates.isEmpty():
        return _keep_nearest(_symmetrize_pairs(search(matrix)), k)
    deduplicated_cells = lookup_join(matrix.cells, duplicates, "row", "anti")
    matrix = SparseMatrix.of(deduplicated_cells, "row", "col", "value")
    nearest = materialize(
        _keep_nearest(_symmetrize_pairs(search(matrix)), k), "neighbors"
    )
    copied_neighbors = lookup_join(
        duplicates, nearest.withColumnRenamed("row", "stand_in"), "stand_in"
    )
    return nearest.unionByName(copied_neighbors.drop("stand_in"))


def find_user_neighbors(
    ratings: DataFrame, user_id: int, k: int = NEIGHBORS, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return one user's ``k`` nearest as ``(user_id, neighbor_id, similarity, n_common, rank)``."""
    similarities = cosines_with_user(ratings, user_id, min_common)
    return top_k(similarities, k, desc_rounded("similarity"), "neighbor_id")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = "stack(2, row_a, row_b, row_b, row_a) AS (row, neighbor)"
    return pairs.selectExpr(both_directions, "similarity", "n_common")


def _keep_nearest(candidates: DataFrame, k: int) -> DataFrame:
    nearest = top_k_per_group(
        candidates, "row", k, desc_rounded("similarity"), "neighbor"
    )
    return nearest.select("row", "rank", "neighbor", "similarity", "n_common")


def _find_excess_duplicates(cells: DataFrame, keep: int) -> DataFrame:
    """Return ``(row, stand_in)`` for rows beyond the ``keep`` lowest ids of each duplicate group.

    ``stand_in`` is the group's representative: the retained row with the highest id.
    """
    fingerprints = cells.groupBy("row").agg(
        fingerprint("col", "value").alias("content")
    )
    last_retained = top_k_per_group(fingerprints, "content", keep, "row").filter(
        col("rank") == keep
    )
    representatives = materialize_unless_small(
        last_retained.selectExpr("content", "row AS stand_in"), "stand-ins"
    )
    return (
        lookup_join(fingerprints, representatives, "content")
        .filter("row > stand_in")
        .select("row", "stand_in")
    )
