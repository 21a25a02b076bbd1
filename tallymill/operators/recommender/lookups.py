"""Look up the values in the columns shared by given pairs of matrix rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, explode

from tallymill.operators.joins import chain_lookup_joins, lookup_join
from tallymill.operators.recommender.circles import (
    PARTITION_GROUP,
    get_partition_group_columns,
    join_packed_lists,
)
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.scratch import materialize


def shared_cells(pairs: DataFrame, matrix: SparseMatrix) -> DataFrame:
    """Return one record per pair and shared column, with ``value`` and ``other_value``.

    ``pairs`` is a materialized table with columns ``(row, other)``. Two short rows are joined as
    packed lists and intersected locally. If either row is long, the cells of the shorter one are
    looked up individually, so the cost of a pair is bounded by the length of its shorter row.
    """
    short_rows = (
        matrix.narrowed_to(matrix.cells.filter("n_chunks = 1"))
        .row_chunks()
        .drop("chunk")
    )
    short_rows = materialize(short_rows, "packed-rows")
    own_lists = short_rows.toDF("row", "own_cols", "own_values")
    packed = join_packed_lists(
        pairs,
        "row",
        matrix,
        short_rows.withColumnRenamed("row", "other"),
        ["other"],
        own_lists,
    )
    packed = packed.withColumn("col", explode(array_intersect("own_cols", "cols")))
    packed = packed.selectExpr(
        *get_partition_group_columns(packed),
        *pairs.columns,
        "element_at(own_values, int(array_position(own_cols, col))) AS value",
        "element_at(values, int(array_position(cols, col))) AS other_value",
    )
    if not matrix.n_long_rows:
        return packed
    return packed.drop(PARTITION_GROUP).unionByName(
        _lookup_long_row_cells(pairs, matrix)
    )


def _lookup_long_row_cells(pairs: DataFrame, matrix: SparseMatrix) -> DataFrame:
    chunk_counts = {
        side: matrix.row_lengths.cut.toDF(side, f"{side}_chunks")
        for side in ("row", "other")
    }
    is_shorter = "nvl(row_chunks, 1) <= nvl(other_chunks, 1)"
    long_pairs = chain_lookup_joins(pairs, chunk_counts, "left").filter(
        "nvl(row_chunks, other_chunks) IS NOT NULL"
    )
    id_exprs = (
        f"IF({is_shorter}, row, other) AS shorter",
        f"IF({is_shorter}, other, row) AS longer",
    )
    long_pairs = materialize(
        long_pairs.selectExpr(*pairs.columns, *id_exprs), "long-pairs"
    )
    cells = matrix.cells.select("row", "col", "value")
    probe_cells = lookup_join(long_pairs, cells.toDF("shorter", "col", "x"), "shorter")
    long_row_cells = matrix.cells.filter("n_chunks > 1").selectExpr(
        "row AS longer", "col", "value AS y"
    )
    matched_cells = lookup_join(probe_cells, long_row_cells, ["longer", "col"])
    value_exprs = (
        "IF(shorter = row, x, y) AS value",
        "IF(shorter = row, y, x) AS other_value",
    )
    return matched_cells.selectExpr(*pairs.columns, *value_exprs)
