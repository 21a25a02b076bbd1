"""Approximate nearest neighbours with at least 90% recall, using as few comparisons as possible.

The exact search pairs all users who rated a movie. This search uses blocking to limit the candidate
pairs. A movie with few raters is a single block. The raters of a *popular* movie are first sorted
so that similar users are adjacent, then split into blocks. Two users who share many movies appear
in many different orderings and only need to share a block once. A pair can therefore be missed only
if both users are *at risk*: they rated enough popular movies to reach ``min_common`` on those alone.

There are two kinds of ordering. One sorts by MinHashes of the popular movies a user rated, and
finds pairs with enough overlap. The other sorts by random projections of the ratings, and finds the
most similar pairs. The more raters a movie has, the more sketch components its sort keys use.

Recall depends on the data, so it is estimated against the exact neighbours of a sample. The number
of orderings is doubled until recall is sufficient. If that would cost more than an exact search of
all at-risk users, the exact search is used instead. Large groups of users with identical sketches
are always searched exactly.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64

from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import global_rank, desc_rounded, top_k_per_group
from tallymill.operators.recommender.circles import aggregate_within_partitions
from tallymill.operators.recommender.crowds import nearest_pairs
from tallymill.operators.recommender.lookups import shared_cells
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.neighbors import (
    MIN_COMMON,
    NEIGHBORS,
    rank_neighbors_with_dedup,
)
from tallymill.operators.recommender.pairs import co_ratings, cosines_from_cells
from tallymill.scratch import materialize

BLOCK_SIZE = 128

# Minimum number of MinHashes (and of projections) per sketch, and of components per sort key.
_SKETCH_SIZE = 32
_PICKS = 12

# Recall on the sample must exceed this target by the given number of standard errors.
_RECALL = 0.9
_STANDARD_ERRORS = 4
_SAMPLED_ROWS = 500
# Cost of a candidate pair, which needs a shuffle and a lookup, relative to one in a matrix product.
_LISTED_PAIR_WEIGHT = 32


def approximate_neighbors(
    matrix: SparseMatrix,
    k: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Approximate ``nearest_neighbors``, with exact similarities and shared column counts.

    Only pairs that share nothing but popular columns can be missed, and only if a sample shows
    that the misses are under 10% of all pairs. Smaller blocks need more orderings to achieve that.
    """
    if min_common < 1 or block_size < 2:
        raise ValueError("min_common must be at least 1, and block_size at least 2")
    search = partial(
        _find_similar_pairs, k=k, min_common=min_common, block_size=block_size
    )
    return rank_neighbors_with_dedup(matrix, k, search)


def _find_similar_pairs(
    matrix: SparseMatrix, k: int, min_common: int, block_size: int
) -> DataFrame:
    cells = matrix.shedding_rows_below(min_common).cells
    popular_cols = _find_popular_columns(cells, block_size)
    cells = lookup_join(cells, popular_cols, "col", "left")
    popular_cells = cells.filter("mean IS NOT NULL")
    sketch_size = max(
        _SKETCH_SIZE, 2 * (popular_cols.agg(F.max("picks")).first()[0] or 0)
    )
    sketches = materialize(_sketch_rows(popular_cells, sketch_size), "sketches")
    at_risk_rows = sketches.filter(col("n_popular") >= min_common)
    unsplit_members = lookup_join(cells.filter("mean IS NULL"), sketches, "row", "left")
    unsplit_members = unsplit_members.selectExpr(
        "col", "-1L AS block", "row", "nvl(n_popular, 0) AS n_popular"
    )

    # A sketch shared by over k rows may include a representative of deduplicated rows, whose
    # neighbour list counts once per duplicate.
    rare_sketch_rows = _drop_frequent_sketches(at_risk_rows, min(block_size, k))
    sample = (
        rare_sketch_rows.select("row")
        .orderBy(xxhash64("row"), "row")
        .limit(_SAMPLED_ROWS)
    )
    sample = materialize(sample, "sample")
    remaining_rows = materialize(
        lookup_join(rare_sketch_rows, sample, "row", "anti"), "unsettled"
    )
    exact_rows = materialize(
        lookup_join(at_risk_rows.select("row"), remaining_rows, "row", "anti"),
        "settled",
    )
    if exact_rows.isEmpty():
        return _compare_blocks(matrix, unsplit_members, exact_rows, min_common)
    exact_pairs = materialize(
        _deduplicate_pairs(nearest_pairs(matrix, exact_rows, k, min_common)),
        "exact-pairs",
    )

    if not remaining_rows.isEmpty():
        expected = materialize(
            _select_nearest_pairs(sample, exact_pairs, k), "sampled-neighbors"
        )
        sketched_cells = lookup_join(popular_cells, at_risk_rows, "row")
        for n_orderings in _candidate_ordering_counts(
            remaining_rows, at_risk_rows.count(), block_size
        ):
            members = unsplit_members.unionByName(
                _assign_blocks(sketched_cells, n_orderings, sketch_size, block_size)
            )
            if _has_sufficient_recall(members, sample, expected, k):
                candidate_pairs = _compare_blocks(
                    matrix, members, exact_rows, min_common
                )
                return _deduplicate_pairs(exact_pairs.unionByName(candidate_pairs))
        exact_pairs = exact_pairs.unionByName(
            nearest_pairs(matrix, remaining_rows, k, min_common)
        )
    return _deduplicate_pairs(
        exact_pairs.unionByName(
            _compare_blocks(matrix, unsplit_members, at_risk_rows, min_common)
        )
    )


def _find_popular_columns(cells: DataFrame, block_size: int) -> DataFrame:
    """Return ``(col, mean, picks)`` for the columns with more than ``block_size`` cells.

    ``picks`` is the sort key length: two components per halving of the column down to one block.
    """
    col_stats = cells.groupBy("col").agg(
        count("*").alias("n"), avg("value").alias("mean")
    )
    key_length = f"greatest({_PICKS}, 2 * int(ceil(log2(n / {block_size})))) AS picks"
    popular_cols = col_stats.filter(col("n") > block_size).selectExpr(
        "col", "mean", key_length
    )
    return materialize(popular_cols, "popular-columns")


def _sketch_rows(cells: DataFrame, sketch_size: int) -> DataFrame:
    """Return ``(row, n_popular, sketch)``. A sketch holds MinHashes, then projection signs."""
    hashes = [f"xxhash64({seed}, col)" for seed in range(sketch_size)]
    minhashes = [f"min(hash({hash_expr}))" for hash_expr in hashes]
    signs = [
        f"int(sum(sign({hash_expr}) * (value - mean)) > 0)" for hash_expr in hashes
    ]
    sketch = expr(f"array({', '.join(minhashes + signs)}) AS sketch")
    return cells.groupBy("row").agg(count("*").alias("n_popular"), sketch)


def _drop_frequent_sketches(sketches: DataFrame, max_count: int) -> DataFrame:
    """Return ``(row, n_popular)`` for the rows whose sketch occurs at most ``max_count`` times."""
    rows = sketches.select("row", "n_popular", xxhash64("sketch").alias("run"))
    frequent_sketches = materialize(
        rows.groupBy("run").count().filter(col("count") > max_count), "runs"
    )
    return lookup_join(rows, frequent_sketches, "run", "anti").drop("run")


def _candidate_ordering_counts(
    rows: DataFrame, n_at_risk: int, block_size: int
) -> list[int]:
    """Return the ordering counts to try: 2, then each doubling cheaper than an exact search."""
    ordering_cost = (
        rows.agg(avg("n_popular")).first()[0] * block_size * _LISTED_PAIR_WEIGHT
    )
    counts = [2]
    while 2 * counts[-1] * ordering_cost < n_at_risk:
        counts.append(2 * counts[-1])
    return counts


def _assign_blocks(
    cells: DataFrame, n_orderings: int, sketch_size: int, block_size: int
) -> DataFrame:
    """Return ``(col, block, row, n_popular)``, using one range-partitioned sort for all columns."""
    hash_expr = "hash(col, int(line div 2) * picks + n)"
    component = f"sketch[line % 2 * {sketch_size} + pmod({hash_expr}, {sketch_size})]"
    sort_key = f"transform(sequence(1, picks), n -> {component}) AS place"
    orderings = cells.selectExpr(
        "*", f"explode(sequence(0, {n_orderings - 1})) AS line"
    )
    orderings = orderings.selectExpr("col", "line", sort_key, "row", "n_popular")
    ranked = global_rank(
        orderings, "col", "line", "place", xxhash64("col", "line", "row")
    )
    return ranked.selectExpr(
        "col", f"rank div {block_size} AS block", "row", "n_popular"
    )


def _select_nearest_pairs(rows: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Return ``(row, other)`` for the ``k`` nearest neighbours in ``pairs`` of each of ``rows``."""
    directed_pairs = pairs.selectExpr(
        "stack(2, row_a, row_b, row_b, row_a) AS (row, other)", "similarity"
    )
    candidates = lookup_join(directed_pairs, rows, "row", "semi")
    nearest = top_k_per_group(candidates, "row", k, desc_rounded("similarity"), "other")
    return nearest.select("row", "other")


def _has_sufficient_recall(
    members: DataFrame, sample: DataFrame, expected: DataFrame, k: int
) -> bool:
    """Check whether blocking recall on the ``expected`` pairs is significantly above the target."""
    sampled_members = lookup_join(
        members.select("col", "block", "row"), sample, "row", "semi"
    )
    others = members.selectExpr("col", "block", "row AS other")
    matches = lookup_join(
        others, materialize(sampled_members, "sampled-members"), ["col", "block"]
    )
    matches = lookup_join(
        matches.select("row", "other"), expected, ["row", "other"], "semi"
    ).distinct()
    surplus_terms = matches.selectExpr("row", "1D AS n").union(
        expected.select("row", lit(-_RECALL))
    )
    surplus_by_row = surplus_terms.groupBy("row").agg(F.sum("n").alias("n"))
    surplus, sum_squares = surplus_by_row.selectExpr(
        "nvl(sum(n), 0)", "nvl(sum(n * n), 0)"
    ).first()
    # Adding k allows for rows too rare to be sampled, each of which may miss all its neighbours.
    return surplus >= _STANDARD_ERRORS * (math.sqrt(sum_squares) + k)


def _compare_blocks(
    matrix: SparseMatrix, members: DataFrame, exact_rows: DataFrame, min_common: int
) -> DataFrame:
    """Compute cosine similarities of rows that share a block, unless both are in ``exact_rows``.

    Blocks form the columns of a second matrix, so co-occurrences are counted within partitions.
    """
    members = lookup_join(
        members, exact_rows.selectExpr("row", "true AS settled"), "row", "left"
    )
    blocks = matrix.with_chunk_count(members, "row").selectExpr(
        "row",
        "struct(col, block) AS col",
        "struct(n_popular, settled) AS value",
        "n_chunks",
        "1 AS n_tiles",
    )
    # A block that spans the boundary between two orderings may contain the same row twice.
    co_occurrences = co_ratings(matrix.regrouped(blocks)).filter("row <> other")
    co_occurrences = co_occurrences.filter(
        "value.settled IS NULL OR other_value.settled IS NULL"
    )
    max_overlap = (
        "count_if(col.block < 0) + max(least(value.n_popular, other_value.n_popular))"
    )
    pairs = aggregate_within_partitions(
        co_occurrences, ["row", "other"], expr(max_overlap).alias("most")
    )
    pairs = materialize(
        pairs.filter(col("most") >= min_common).drop("most"), "likely-pairs"
    )
    return cosines_from_cells(shared_cells(pairs, matrix), min_common)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    aggregates = (F.max(name).alias(name) for name in ("similarity", "n_common"))
    return pairs.groupBy("row_a", "row_b").agg(*aggregates)
