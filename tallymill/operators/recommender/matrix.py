"""A sparse ratings matrix that handles skew by splitting oversized rows and columns."""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, expr, lit, shiftright, xxhash64

from tallymill.operators.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    lookup_join,
)
from tallymill.scratch import materialize
from tallymill.settings import SHUFFLE_PARTITIONS, TILE_SIZE

# A row with more chunks than this is usually far larger than the rest of a neighbourhood combined.
HEAVY_ROW_CHUNKS = 10

_PACKED_CELL_BYTES = 16
# Each cell has a fan-out of about 100, and a task's aggregation state should fit in memory.
_CELLS_PER_TASK = 30_000
_MAX_TASKS_PER_CORE = 256
# Dropping short rows costs a join, which is worthwhile once they hold this fraction of the cells.
_MIN_DROP_FRACTION = 0.1


@dataclass(frozen=True)
class AxisLengths:
    """Length statistics for the rows or the columns of a matrix.

    ``by_id`` holds ``(id, length)`` for all of them. ``cut`` is a materialized ``(id, pieces)``
    table of the ``n_cut`` that exceed the tile size, or ``None`` if none do.
    """

    by_id: DataFrame
    n_cut: int
    cut: DataFrame | None
    uncut_cells_by_length: dict[int, int]
    most_pieces: int


@dataclass(frozen=True)
class SparseMatrix:
    """A materialized table of cells ``(row, col, value, n_chunks, n_tiles)`` and its statistics.

    ``n_chunks`` is the number of chunks in the cell's row, and ``n_tiles`` the number of tiles in
    its column. A row with several chunks is *long*; a column with several tiles is *crowded*.
    """

    cells: DataFrame
    n_cells: int
    row_lengths: AxisLengths
    col_lengths: AxisLengths
    in_row_order: bool = False

    @classmethod
    def of(cls, df: DataFrame, row: str, col: str, value: str) -> "SparseMatrix":
        """Build a matrix from a DataFrame that has at most one record per ``row`` and ``col``."""
        cells = materialize(
            df.select(row, col, value).toDF("row", "col", "value"), "cells"
        )
        n_cells, row_lengths, col_lengths = _compute_matrix_stats(
            cells, TILE_SIZE.get(df.sparkSession)
        )
        is_small = fits_broadcast(cells)
        for axis, lengths, count_col in (
            ("row", row_lengths, "n_chunks"),
            ("col", col_lengths, "n_tiles"),
        ):
            if lengths.n_cut:
                cells = lookup_join(
                    cells, lengths.cut.toDF(axis, count_col), axis, "left"
                )
                cells = cells.fillna({count_col: 1})
                # A small broadcast join on every read is cheaper than rewriting a large table.
                if is_small or not fits_broadcast(lengths.cut):
                    cells = materialize(cells, "cells")
            else:
                cells = cells.withColumn(count_col, lit(1))
        return cls(cells, n_cells, row_lengths, col_lengths)

    @property
    def n_long_rows(self) -> int:
        """The number of rows split into multiple chunks."""
        return self.row_lengths.n_cut

    @property
    def has_giant_rows(self) -> bool:
        """Whether any row has too many chunks to process in one task."""
        return self.row_lengths.most_pieces > HEAVY_ROW_CHUNKS

    @property
    def n_crowded_cols(self) -> int:
        """The number of columns split into multiple tiles."""
        return self.col_lengths.n_cut

    def fits_broadcast(self) -> bool:
        """Check whether all cells, packed into lists, fit the session's broadcast threshold."""
        return self.n_cells * _PACKED_CELL_BYTES <= get_broadcast_threshold(
            self.cells.sparkSession
        )

    def transposed(self) -> "SparseMatrix":
        """Return the matrix with rows and columns swapped."""
        names = ("row", "col", "value", "n_chunks", "n_tiles")
        cells = self.cells.select("col", "row", "value", "n_tiles", "n_chunks").toDF(
            *names
        )
        return SparseMatrix(cells, self.n_cells, self.col_lengths, self.row_lengths)

    def narrowed_to(self, cells: DataFrame) -> "SparseMatrix":
        """Restrict the matrix to ``cells``, keeping its splits. Its counts become upper bounds."""
        return replace(self, cells=cells)

    def regrouped(self, cells: DataFrame) -> "SparseMatrix":
        """Return a matrix with the same row chunking and with ``cells`` in new, unsplit columns."""
        lengths = cells.groupBy("col").count().toDF("id", "length")
        return SparseMatrix(
            cells, self.n_cells, self.row_lengths, AxisLengths(lengths, 0, None, {}, 1)
        )

    def shedding_rows_below(self, min_length: int) -> "SparseMatrix":
        """Drop rows shorter than ``min_length`` if they hold enough cells to justify the join."""
        cells_by_length = self.row_lengths.uncut_cells_by_length
        n_short_cells = sum(
            count for length, count in cells_by_length.items() if length < min_length
        )
        if n_short_cells <= _MIN_DROP_FRACTION * self.n_cells:
            return self
        eligible_rows = (
            self.cells.groupBy("row").count().filter(F.col("count") >= min_length)
        )
        return self.narrowed_to(lookup_join(self.cells, eligible_rows, "row", "semi"))

    def row_chunks(self) -> DataFrame:
        """Pack rows into ``(row, chunk, cols, values)``, with parallel arrays of bounded length."""
        return self._pack_rows().select("row", "chunk", "cols", "values")

    def stored_row_chunks(self) -> DataFrame:
        """Return ``row_chunks`` for repeated reads, materialized once if the matrix is large."""
        if self.fits_broadcast():
            return self.row_chunks()
        return self._packed_rows.select("row", "chunk", "cols", "values")

    def by_row(self) -> "SparseMatrix":
        """Return an equivalent matrix, read row by row from materialized chunks if it is large."""
        if self.in_row_order or self.fits_broadcast():
            return self
        unpack_expr = (
            "inline(arrays_zip(cols, values, tile_counts)) AS (col, value, n_tiles)"
        )
        cells = self._packed_rows.selectExpr("row", unpack_expr, "n_chunks")
        return replace(self, cells=cells, in_row_order=True)

    @cached_property
    def _packed_rows(self) -> DataFrame:
        return materialize(self._pack_rows(), "packed-rows")

    def _pack_rows(self) -> DataFrame:
        array_exprs = (
            "members.col AS cols",
            "members.value AS values",
            "members.n_tiles AS tile_counts",
        )
        return (
            self.cells.withColumn("chunk", cell_chunk_index())
            .repartition("row", "chunk")
            .groupBy("row", "chunk", "n_chunks")
            .agg(expr("collect_list(struct(col, value, n_tiles)) AS members"))
            .selectExpr("row", "chunk", "n_chunks", *array_exprs)
        )

    def with_chunk_count(self, df: DataFrame, row_col: str) -> DataFrame:
        """Add the ``n_chunks`` of the matrix row identified by ``row_col``."""
        if not self.n_long_rows:
            return df.withColumn("n_chunks", lit(1))
        chunk_counts = self.row_lengths.cut.toDF(row_col, "n_chunks")
        return lookup_join(df, chunk_counts, row_col, "left").fillna({"n_chunks": 1})

    def gather(self, lists: DataFrame, owner_col: str) -> DataFrame:
        """Repartition by owner so that each owner's lists are exploded and aggregated locally.

        If the matrix has heavy rows, ``chunk`` is added to the partition key, and the downstream
        aggregation combines the per-chunk results in one more shuffle.
        """
        keys = [owner_col, "chunk"] if self.gathers_by_chunk(lists) else [owner_col]
        return self.spread(lists, *keys).sortWithinPartitions(owner_col)

    def gathers_by_chunk(self, lists: DataFrame) -> bool:
        """Check whether to also partition by chunk, as an owner's lists may overload one task."""
        return self.has_giant_rows and "chunk" in lists.columns

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` ahead of a fan-out, scaling the partition count to the matrix.

        The count is explicit because adaptive query execution would size the tasks by their input.
        """
        cores = df.sparkSession.sparkContext.defaultParallelism
        max_partitions = max(
            _MAX_TASKS_PER_CORE * cores, SHUFFLE_PARTITIONS.get(df.sparkSession)
        )
        return df.repartition(
            min(max(self.n_cells // _CELLS_PER_TASK, cores), max_partitions), *keys
        )


def cell_chunk_index() -> Column:
    """Return the index of the row chunk that contains a cell."""
    return expr("int(pmod(xxhash64(col), n_chunks))")


def row_sort_hash() -> Column:
    """Return a 31-bit hash that gives rows the same pseudo-random order in every column."""
    return expr("shiftrightunsigned(xxhash64(row), 33)")


def cell_tile_index() -> Column:
    """Return the index of a cell's column tile. Tiles are consecutive ``row_sort_hash`` ranges."""
    return shiftright(row_sort_hash() * F.col("n_tiles"), 31).cast("int")


def fingerprint(*columns: str) -> Column:
    """Aggregate a set of distinct cells into a 128-bit hash, without collecting them."""
    hashes = (bit_xor(xxhash64(lit(seed), *columns)) for seed in (1, 2))
    return array(*hashes)


def _compute_matrix_stats(
    cells: DataFrame, tile_size: int
) -> tuple[int, AxisLengths, AxisLengths]:
    """Compute the cell count and axis lengths from a histogram with one bin for all split ids."""
    counts = (
        cells.unpivot([], ["row", "col"], "axis", "id").groupBy("axis", "id").count()
    )
    counts = materialize(counts, "lengths")
    histogram = (
        counts.groupBy("axis", expr(f"IF(count <= {tile_size}, count, NULL) AS length"))
        .agg(
            expr("count(*) AS ids"),
            expr("sum(count) AS cells"),
            expr("max(count) AS most"),
        )
        .collect()
    )

    def build_axis_lengths(axis: str) -> AxisLengths:
        bins = [entry for entry in histogram if entry.axis == axis]
        n_split = sum(entry.ids for entry in bins if entry.length is None)
        typed_id = F.col("id").cast(cells.schema[axis].dataType)
        by_id = (
            counts.filter(F.col("axis") == axis)
            .select(typed_id, "count")
            .toDF("id", "length")
        )
        split_counts = (
            materialize(_compute_split_counts(by_id, tile_size), "cut")
            if n_split
            else None
        )
        unsplit_cell_counts = {
            entry.length: entry.cells for entry in bins if entry.length
        }
        max_length = max((entry.most for entry in bins), default=0)
        return AxisLengths(
            by_id,
            n_split,
            split_counts,
            unsplit_cell_counts,
            math.ceil(max_length / tile_size),
        )

    n_cells = sum(entry.cells for entry in histogram if entry.axis == "row")
    return n_cells, build_axis_lengths("row"), build_axis_lengths("col")


def _compute_split_counts(lengths: DataFrame, tile_size: int) -> DataFrame:
    oversized = lengths.filter(F.col("length") > tile_size)
    return oversized.selectExpr("id", f"int(ceil(length / {tile_size})) AS pieces")
