"""Fetch the ratings of each user's neighbors.

``matrix`` holds users as rows and movies as columns. ``edges`` has ``user_id`` and ``neighbor_id``
columns and a bounded number of rows per user. A *vote* is an edge with a ``movie_id`` and the
neighbor's ``rating`` of that movie.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    sort_array,
    struct,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import global_rank, desc_rounded
from tallymill.operators.recommender.circles import (
    PARTITION_GROUP,
    get_partition_group_columns,
    join_packed_lists,
)
from tallymill.operators.recommender.matrix import HEAVY_ROW_CHUNKS, SparseMatrix
from tallymill.scratch import materialize
from tallymill.settings import TILE_SIZE


def all_votes(edges: DataFrame, matrix: SparseMatrix) -> DataFrame:
    """Return a vote for every movie that each neighbor rated.

    This is the largest table in the recommender, and it is never materialized: rating histories
    are sent as packed chunks and exploded in the task that aggregates the user's scores.
    """
    chunks = matrix.stored_row_chunks().withColumnRenamed("row", "neighbor_id")
    chunk_index = expr("explode(sequence(0, n_chunks - 1)) AS chunk")
    requests = matrix.with_chunk_count(edges, "neighbor_id").select(
        *edges.columns, chunk_index
    )
    packed = join_packed_lists(
        requests, "user_id", matrix, chunks, ["neighbor_id", "chunk"]
    )
    # Sort by user so that the active aggregation buffers stay in the CPU cache.
    packed = packed.sortWithinPartitions("user_id")
    unpacked = packed.selectExpr("*", "posexplode(cols) AS (index, movie_id)")
    rating_expr = "get(values, index) AS rating"
    return unpacked.selectExpr(
        *get_partition_group_columns(packed), *edges.columns, "movie_id", rating_expr
    )


def votes_for_pairs(
    wanted: DataFrame, edges: DataFrame, matrix: SparseMatrix
) -> DataFrame:
    """Return votes for each distinct ``(user_id, movie_id)`` in ``wanted``, with its other columns.

    Each user's movies are packed into one list, or looked up individually if they exceed the tile
    size.
    """
    if matrix.fits_broadcast():
        return _lookup_votes(wanted, edges, matrix)
    exceeds_tile_size = col("count") > TILE_SIZE.get(wanted.sparkSession)
    long_list_users = materialize(
        wanted.groupBy("user_id").count().filter(exceeds_tile_size), "long-lists"
    )
    if long_list_users.isEmpty():
        return votes_for_lists(wanted, edges, matrix)
    short_list_pairs, long_list_pairs = (
        lookup_join(wanted, long_list_users, "user_id", how) for how in ("anti", "semi")
    )
    long_list_edges = materialize(
        lookup_join(edges, long_list_users, "user_id", "semi"), "long-list-links"
    )
    votes = votes_for_lists(short_list_pairs, edges, matrix).drop(PARTITION_GROUP)
    return votes.unionByName(_lookup_votes(long_list_pairs, long_list_edges, matrix))


def votes_for_lists(
    candidates: DataFrame, edges: DataFrame, matrix: SparseMatrix
) -> DataFrame:
    """Like ``votes_for_pairs``, for a bounded list of movies per user.

    The list is intersected directly with each single-chunk history. For longer histories, its
    movies are looked up individually.
    """
    entry = struct(*candidates.drop("user_id").columns)
    user_lists = (
        candidates.repartition("user_id")
        .groupBy("user_id")
        .agg(collect_list(entry).alias("all"))
    )
    array_cols = {name: f"listed_{name}" for name in candidates.drop("user_id").columns}
    user_lists = user_lists.select(
        "user_id",
        *(col("all")[name].alias(array_col) for name, array_col in array_cols.items()),
    )
    short_histories = matrix.narrowed_to(
        matrix.cells.filter("n_chunks = 1")
    ).stored_row_chunks()
    short_histories = short_histories.selectExpr("row AS neighbor_id", "cols", "values")
    packed = join_packed_lists(
        edges, "user_id", matrix, short_histories, ["neighbor_id"], own_lists=user_lists
    )
    matches = packed.withColumn(
        "col", explode(array_intersect("cols", "listed_movie_id"))
    )
    position_expr = "int(array_position(listed_movie_id, col))"
    votes = matches.selectExpr(
        *get_partition_group_columns(packed),
        *edges.columns,
        *(
            f"element_at({array_col}, {position_expr}) AS {name}"
            for name, array_col in array_cols.items()
        ),
        "element_at(values, int(array_position(cols, col))) AS rating",
    )
    if not matrix.n_long_rows:
        return votes
    long_history_edges = (
        matrix.with_chunk_count(edges, "neighbor_id")
        .filter("n_chunks > 1")
        .drop("n_chunks")
    )
    long_histories = matrix.narrowed_to(matrix.cells.filter("n_chunks > 1"))
    long_history_votes = _lookup_votes(
        candidates, materialize(long_history_edges, "long-links"), long_histories
    )
    return votes.drop(PARTITION_GROUP).unionByName(long_history_votes)


def pruned_votes(edges: DataFrame, matrix: SparseMatrix, k: int) -> DataFrame:
    """Like ``all_votes``, but prune many votes for movies that cannot be in a user's top ``k``.

    A heavy user who rated most of the catalog would force every connected user to score all of it.
    A user's set of heavy neighbors is stored as ``panel``. Among movies rated only by those
    neighbors, identical votes give identical scores, and a single vote gives a score equal to its
    rating. So only the top-ranked movies of each such group (``kind``) can be in the top ``k``.
    """
    heavy_ratings = _as_votes(matrix.cells.filter(col("n_chunks") > HEAVY_ROW_CHUNKS))
    if not matrix.has_giant_rows or heavy_ratings.isEmpty():
        return all_votes(edges, matrix)
    heavy_ids = materialize(heavy_ratings.select("neighbor_id").distinct(), "giants")
    heavy_edges = materialize(
        lookup_join(edges, heavy_ids, "neighbor_id", "semi"), "giant-links"
    )
    neighbor_sets = heavy_edges.groupBy("user_id").agg(
        sort_array(collect_list("neighbor_id"))
    )
    neighbor_sets = materialize(neighbor_sets.toDF("user_id", "panel"), "panels")

    regular_votes = all_votes(
        lookup_join(edges, heavy_ids, "neighbor_id", "anti"), matrix
    )
    regular_pairs = regular_votes.select("user_id", "movie_id").distinct()
    candidates = _select_candidates(
        neighbor_sets,
        _rank_heavy_user_candidates(neighbor_sets, heavy_ratings),
        regular_pairs,
        k,
    )
    heavy_votes = candidates.select("user_id", "movie_id", inline("votes"))
    return regular_votes.unionByName(
        heavy_votes.join(heavy_edges.hint("merge"), ["user_id", "neighbor_id"])
    )


def _rank_heavy_user_candidates(
    neighbor_sets: DataFrame, heavy_ratings: DataFrame
) -> DataFrame:
    """Return ``(panel, movie_id, votes, kind, rank)``, ranked consecutively per kind, best first."""
    memberships = (
        neighbor_sets.select("panel")
        .distinct()
        .withColumn("neighbor_id", explode("panel"))
    )
    candidates = (
        lookup_join(heavy_ratings, materialize(memberships, "seats"), "neighbor_id")
        .groupBy("panel", "movie_id")
        .agg(expr("sort_array(collect_list(struct(neighbor_id, rating))) AS votes"))
        .withColumn(
            "kind",
            expr("struct(votes.neighbor_id, IF(size(votes) > 1, votes, NULL) v)"),
        )
        .withColumn("rating", expr("votes[0].rating"))
    )
    return global_rank(
        candidates, "panel", "kind", desc_rounded("rating"), "movie_id"
    ).drop("rating")


def _select_candidates(
    neighbor_sets: DataFrame, candidates: DataFrame, regular_pairs: DataFrame, k: int
) -> DataFrame:
    """Select each user's candidates also rated by regular neighbors, plus ``k`` more per kind."""
    requests = materialize(
        regular_pairs.join(neighbor_sets.hint("merge"), "user_id"), "giant-questions"
    )
    matches = materialize(
        lookup_join(requests, candidates, ["panel", "movie_id"]), "giant-votes"
    )
    # This list is bounded because the user's other neighbors are not heavy users.
    matched_ranks = matches.groupBy("user_id", "kind").agg(
        collect_list("rank").alias("taken")
    )
    rank_ranges = candidates.groupBy("panel", "kind").agg(
        expr("min(rank) low"), expr("max(rank) high")
    )
    ranks_expr = f"sequence(low, least(high, low + size(taken) + {k}))"
    top_unmatched = (
        lookup_join(neighbor_sets, materialize(rank_ranges, "ballot-kinds"), "panel")
        .join(matched_ranks.hint("merge"), ["user_id", "kind"], "left")
        .withColumn("taken", coalesce("taken", array()))
        .selectExpr(
            "user_id", f"explode(slice(array_except({ranks_expr}, taken), 1, {k})) rank"
        )
    )
    return matches.unionByName(lookup_join(top_unmatched, candidates, "rank"))


def _lookup_votes(
    wanted: DataFrame, edges: DataFrame, matrix: SparseMatrix
) -> DataFrame:
    """Compute ``votes_for_pairs`` with one lookup per requested movie and neighbor."""
    requests = lookup_join(
        matrix.spread(wanted, "user_id", "movie_id"), edges, "user_id"
    )
    return lookup_join(requests, _as_votes(matrix.cells), ["neighbor_id", "movie_id"])


def _as_votes(cells: DataFrame) -> DataFrame:
    return cells.select("row", "col", "value").toDF("neighbor_id", "movie_id", "rating")
