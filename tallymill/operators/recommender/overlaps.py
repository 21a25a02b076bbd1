"""Histogram of shared-column counts over all row pairs, computed without enumerating every pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    least,
    when,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.recommender.circles import aggregate_within_partitions
from tallymill.operators.recommender.lookups import shared_cells
from tallymill.operators.recommender.matrix import SparseMatrix, fingerprint
from tallymill.operators.recommender.pairs import co_ratings
from tallymill.scratch import materialize

_INTRA_CLASS_PAIRS_EXPR = "size * (size - 1) div 2 AS n_pairs"


def overlap_histogram(matrix: SparseMatrix) -> DataFrame:
    """Return ``(n_common, n_pairs)`` over all row pairs, deriving the zero bin by subtraction."""
    counts = (
        _count_with_hot_columns(matrix)
        if matrix.n_crowded_cols
        else _count_directly(matrix)
    )
    row_count = matrix.cells.agg(count_distinct("row").alias("size"))
    total_pairs = row_count.selectExpr("0L AS n_common", _INTRA_CLASS_PAIRS_EXPR)
    return _adjust_histogram(
        total_pairs, counts, source="0L", target="n_common"
    ).filter("n_pairs > 0")


def _count_directly(matrix: SparseMatrix) -> DataFrame:
    return (
        _pairwise_overlaps(matrix).groupBy("n_common").agg(count("*").alias("n_pairs"))
    )


def _count_with_hot_columns(matrix: SparseMatrix) -> DataFrame:
    """Count hot-column overlaps from class sizes, enumerating row pairs only for cold columns.

    Rows with the same hot columns form an equivalence class. Each pair is first counted at the
    overlap of its classes, then moved to a higher bin if it also shares cold columns.
    """
    hot_cells = matrix.cells.filter("n_tiles > 1")
    classes, row_classes = _build_equivalence_classes(hot_cells)
    class_cells = lookup_join(hot_cells.drop("value"), classes, "row")
    class_matrix = SparseMatrix.of(class_cells, "row", "col", "size")
    inter_class_counts = _pairwise_overlaps(class_matrix).selectExpr(
        "n_common", "a * b AS n_pairs"
    )
    hot_counts = inter_class_counts.unionByName(
        classes.selectExpr("length AS n_common", _INTRA_CLASS_PAIRS_EXPR)
    )

    cold_cells = matrix.cells.filter("n_tiles = 1").drop("value")
    cold_cells = lookup_join(
        cold_cells, row_classes.toDF("row", "value"), "row", "left"
    )
    adjustments = _with_class_overlaps(
        _pairwise_overlaps(matrix.narrowed_to(cold_cells)), class_matrix
    )
    return _adjust_histogram(
        hot_counts, adjustments, source="n_common", target="n_common + n_uncrowded"
    )


def _build_equivalence_classes(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group rows with identical column sets into classes, each keyed by its lowest row id.

    Return the classes ``(row, size, length)`` and the mapping ``(row, class)``.
    """
    signatures = cells.groupBy("row").agg(
        fingerprint("col").alias("cols"), count("*").alias("length")
    )
    classes = signatures.groupBy("cols", "length").agg(
        F.min("row").alias("row"), count("*").alias("size")
    )
    classes = materialize(classes, "classes")
    row_classes = lookup_join(
        signatures, classes.selectExpr("cols", "row AS class"), "cols"
    )
    return classes.drop("cols"), materialize(
        row_classes.select("row", "class"), "class-members"
    )


def _pairwise_overlaps(matrix: SparseMatrix) -> DataFrame:
    """Return ``(n_common, a, b)`` per overlapping pair; ``a`` and ``b`` are its rows' values."""
    agg_exprs = "count(*) AS n_common", "max(value) AS a", "max(other_value) AS b"
    return aggregate_within_partitions(
        co_ratings(matrix), ["row", "other"], *map(expr, agg_exprs)
    )


def _with_class_overlaps(pairs: DataFrame, class_matrix: SparseMatrix) -> DataFrame:
    """Return ``(n_uncrowded, n_common, n_pairs)`` for pairs of rows in classes ``a`` and ``b``."""
    both_have_class = isnotnull("a") & isnotnull("b")
    pair_groups = pairs.groupBy(
        when(both_have_class, least("a", "b")).alias("row"),
        when(both_have_class, greatest("a", "b")).alias("other"),
        col("n_common").alias("n_uncrowded"),
    ).agg(count("*").alias("n_pairs"))
    pair_groups = materialize(pair_groups, "pair-kinds")
    # Union each group back in so that it is counted even if its classes share no columns.
    cells = shared_cells(pair_groups.dropna(), class_matrix).unionByName(
        pair_groups, allowMissingColumns=True
    )
    return cells.groupBy(*pair_groups.columns).agg(count("value").alias("n_common"))


def _adjust_histogram(
    counts: DataFrame, adjustments: DataFrame, source: str, target: str
) -> DataFrame:
    """Move each adjustment's ``n_pairs`` from the ``source`` bin to the ``target`` bin."""
    deltas_expr = (
        f"stack(2, {source}, -n_pairs, {target}, n_pairs) AS (n_common, n_pairs)"
    )
    combined = counts.select("n_common", "n_pairs").unionByName(
        adjustments.selectExpr(deltas_expr)
    )
    return combined.groupBy("n_common").agg(F.sum("n_pairs").alias("n_pairs"))
