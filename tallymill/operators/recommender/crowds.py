"""Exact nearest-neighbour search for heavily overlapping rows, without materializing all pairs.

Rows are split into tiles. A task holds one tile of query rows in memory, streams every candidate
tile that shares enough columns with it, and keeps only a running top k. Its memory use does not
grow with the number of candidates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import global_rank
from tallymill.operators.recommender.lookups import shared_cells
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.pairs import cosines_from_cells
from tallymill.scratch import materialize
from tallymill.settings import TILE_SIZE

_ROW_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 512
_FLOAT_MAX = np.finfo(float).max
# Sentinel below every valid score. Scores are similarities scaled by 1e9.
_NO_NEIGHBOR = -(1 << 32)


def nearest_pairs(
    matrix: SparseMatrix, query_rows: DataFrame, k: int, min_common: int
) -> DataFrame:
    """Return the ``cosine_pairs`` that cover the ``k`` nearest neighbours of each query row.

    ``query_rows`` holds distinct ``row`` ids. A pair of two query rows may appear twice, and pairs
    that include a long row are not limited to ``k``.
    """
    # Sorting by MinHash puts unrelated clusters in different tiles, which are never compared.
    row_stats = matrix.cells.groupBy("row").agg(
        expr("min(xxhash64(col)) AS place"),
        expr("max(n_chunks) > 1 AS is_long"),
        expr("count(*) AS length"),
    )
    candidates = _assign_tiles(row_stats.filter(col("length") >= min_common))
    queries = _assign_tiles(lookup_join(candidates, query_rows, "row", "semi"))
    tile_pairs = _find_candidate_tile_pairs(matrix, queries, candidates, min_common)

    packed = matrix.narrowed_to(matrix.cells.filter("n_chunks = 1")).row_chunks()
    fields = ("tile", "row", "cols", "values")
    buffered = packed.join(queries, "row").selectExpr(*fields, "false AS passing")
    streamed = packed.join(candidates.withColumnRenamed("tile", "other_tile"), "row")
    streamed = lookup_join(streamed, tile_pairs, "other_tile").selectExpr(
        *fields, "true AS passing"
    )
    partitioned = matrix.spread(buffered.unionByName(streamed), "tile")
    id_type = matrix.cells.schema["row"].dataType.simpleString()
    pairs = partitioned.sortWithinPartitions("tile", "passing", "row").mapInArrow(
        partial(_search_tiles, k=k, min_common=min_common),
        f"row {id_type}, other {id_type}, similarity DOUBLE, n_common BIGINT",
    )
    ordered_ids = "least(row, other) AS row_a", "greatest(row, other) AS row_b"
    pairs = pairs.selectExpr(*ordered_ids, "similarity", "n_common")
    if not matrix.n_long_rows:
        return pairs
    long_pair_cells = shared_cells(
        _pairs_with_long_rows(queries, candidates, tile_pairs), matrix
    )
    return pairs.unionByName(cosines_from_cells(long_pair_cells, min_common))


def _assign_tiles(rows: DataFrame) -> DataFrame:
    tile = f"(rank - 1) div {TILE_SIZE.get(rows.sparkSession)} AS tile"
    return global_rank(rows, "place", "row").selectExpr("row", "place", "is_long", tile)


def _find_candidate_tile_pairs(
    matrix: SparseMatrix, queries: DataFrame, candidates: DataFrame, min_common: int
) -> DataFrame:
    """Return ``(tile, other_tile)`` for query and candidate tiles that share enough columns."""
    query_cols, candidate_cols = (
        lookup_join(matrix.cells, rows, "row").select("col", "tile").distinct()
        for rows in (queries, candidates)
    )
    overlaps = (
        query_cols.join(candidate_cols.toDF("col", "other_tile"), "col")
        .groupBy("tile", "other_tile")
        .count()
    )
    return materialize(
        overlaps.filter(col("count") >= min_common).drop("count"), "tile-pairs"
    )


def _pairs_with_long_rows(
    queries: DataFrame, candidates: DataFrame, tile_pairs: DataFrame
) -> DataFrame:
    """List the pairs with a long row, which does not fit in a tile and needs per-cell lookups."""
    others = candidates.selectExpr(
        "row AS other", "tile AS other_tile", "is_long AS other_is_long"
    )
    long_query_pairs = tile_pairs.join(queries.filter("is_long"), "tile").join(
        others, "other_tile"
    )
    long_candidate_pairs = tile_pairs.join(others.filter("other_is_long"), "other_tile")
    long_candidate_pairs = long_candidate_pairs.join(
        queries.filter("NOT is_long"), "tile"
    )
    pairs = (
        long_query_pairs.unionByName(long_candidate_pairs)
        .select("row", "other")
        .filter("row <> other")
    )
    return materialize(pairs, "pairs-with-long-rows")


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, min_common: int
) -> Iterator[pa.RecordBatch]:
    for _, tile_batches in groupby(
        _slice_batches(batches), lambda batch: batch["tile"][0].as_py()
    ):
        nearest = None
        for is_streamed, side_batches in groupby(
            tile_batches, lambda batch: batch["passing"][0].as_py()
        ):
            if not is_streamed:
                nearest = _TopKNeighbors(_PackedRows(list(side_batches)), k, min_common)
            elif nearest:
                for batch in side_batches:
                    nearest.meet(_PackedRows([batch]))
        if nearest:
            yield nearest.pairs()


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of bounded length, each with a single value of ``tile`` and of ``passing``."""
    for batch in batches:
        group_keys = 2 * batch["tile"].to_numpy() + batch["passing"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(group_keys)) + 1, len(group_keys)]
        ):
            for offset in range(start, end, _ROW_BATCH_SIZE):
                yield batch.slice(offset, min(_ROW_BATCH_SIZE, end - offset))


class _PackedRows:
    """A batch of packed rows, with cells sorted by column."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        cols, values = (table[name].combine_chunks() for name in ("cols", "values"))
        row_indices = np.repeat(np.arange(len(cols)), cols.value_lengths())
        cols = cols.flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(cols)
        self.ids = table["row"].to_numpy()
        self.columns = np.unique(cols)
        self._cells = (
            cols[order],
            row_indices[order],
            values.flatten().to_numpy()[order],
        )

    def dense(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return dense values, squared values and a presence mask for the sorted ``columns``."""
        start = np.searchsorted(self._cells[0], columns[0])
        end = np.searchsorted(self._cells[0], columns[-1], "right")
        cols, row_indices, cell_values = (array[start:end] for array in self._cells)
        col_indices = np.searchsorted(columns, cols)
        is_selected = columns[col_indices] == cols
        values, mask = np.zeros((2, len(self.ids), len(columns)))
        values[row_indices[is_selected], col_indices[is_selected]] = cell_values[
            is_selected
        ]
        mask[row_indices[is_selected], col_indices[is_selected]] = 1
        # Clamp the squares, since inf * 0 would give NaN for pairs that do not share the column.
        return values, np.minimum(values * values, _FLOAT_MAX), mask


class _TopKNeighbors:
    """Running top ``k`` per query row. Candidates arrive by ascending id; earlier ones win ties."""

    def __init__(self, queries: _PackedRows, k: int, min_common: int):
        self._held = queries
        self._k = k
        self._min_common = min_common
        dtypes = (np.int64, queries.ids.dtype, float, float)
        self._best = [np.zeros((len(queries.ids), 0), dtype) for dtype in dtypes]

    def meet(self, candidates: _PackedRows) -> None:
        similarity, n_common = _pairwise_cosines(self._held, candidates)
        is_eligible = (n_common >= self._min_common) & (
            self._held.ids[:, None] != candidates.ids
        )
        scores = np.where(is_eligible, np.rint(similarity * 1e9), _NO_NEIGHBOR).astype(
            np.int64
        )
        batch_results = (
            scores,
            np.broadcast_to(candidates.ids, scores.shape),
            similarity,
            n_common,
        )
        self._best = [
            np.hstack(arrays) for arrays in zip(self._best, batch_results, strict=True)
        ]
        if (width := self._best[0].shape[1]) > self._k:
            sort_keys = np.arange(width) - self._best[0] * width
            top_indices = np.sort(np.argpartition(sort_keys, self._k - 1)[:, : self._k])
            self._best = [
                np.take_along_axis(array, top_indices, 1) for array in self._best
            ]

    def pairs(self) -> pa.RecordBatch:
        valid_indices = np.nonzero(self._best[0] > _NO_NEIGHBOR)
        neighbor_ids, similarity, n_common = (
            array[valid_indices] for array in self._best[1:]
        )
        columns = [
            self._held.ids[valid_indices[0]],
            neighbor_ids,
            similarity,
            n_common.astype(np.int64),
        ]
        return pa.record_batch(columns, ["row", "other", "similarity", "n_common"])


@np.errstate(all="ignore")
def _pairwise_cosines(
    left: _PackedRows, right: _PackedRows
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the similarity, as in ``cosine_pairs``, and overlap of every left-right row pair."""
    dot_product, left_sq_norm, right_sq_norm, n_common = np.zeros(
        (4, len(left.ids), len(right.ids))
    )
    shared_cols = np.intersect1d(left.columns, right.columns, assume_unique=True)
    for start in range(0, len(shared_cols), _COLUMN_BATCH_SIZE):
        columns = shared_cols[start : start + _COLUMN_BATCH_SIZE]
        (x, x_squares, x_mask), (y, y_squares, y_mask) = left.dense(
            columns
        ), right.dense(columns)
        dot_product += x @ y.T
        left_sq_norm += x_squares @ y_mask.T
        right_sq_norm += x_mask @ y_squares.T
        n_common += x_mask @ y_mask.T
    norms = np.sqrt(left_sq_norm) * np.sqrt(right_sq_norm)
    is_defined = (
        (norms > 0) & (left_sq_norm < _FLOAT_MAX) & (right_sq_norm < _FLOAT_MAX)
    )
    return np.where(is_defined, dot_product / norms, 0), n_common
