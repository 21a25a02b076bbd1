"""Alternating least squares half-steps: a ridge regression per id on the other side's factors.

An id's partners are the ids on the other side of its ratings. For a large matrix, ratings are
partitioned once per side into cached blocks of ids with similar partners. A half-step then shuffles
no ratings or sums, only each partner's factors, once per block that needs them. Each rating stores
its partner's block, so a fit returns the factors with their target ``blocks`` and routing them
needs no join. Block assignment determines where an id is fitted but does not affect the result.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    pmod,
)

from tallymill.operators.joins import chain_lookup_joins, lookup_join
from tallymill.operators.recommender.circles import (
    PARTITION_GROUP,
    split_anchor_groups,
    find_anchor_keys,
)
from tallymill.operators.recommender.matrix import AxisLengths, SparseMatrix
from tallymill.scratch import materialize
from tallymill.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Maps one side's materialized ``(id, factors)``, with optional ``blocks``, to the other side's.
HalfStep = Callable[[DataFrame], DataFrame]

_BLOCKS_PER_TASK = 8
# Sentinel for hot ids, which have too many ratings for one block and are fitted from partial sums.
_NO_BLOCK = -1


@contextmanager
def half_steps(
    matrix: SparseMatrix, n_factors: int, penalty: float
) -> Iterator[tuple[DataFrame, HalfStep, HalfStep]]:
    """Yield the column ids to initialize with ``factors``, then the row and column half-steps.

    The regularization ``penalty`` is applied per rating.
    """
    by_row = matrix.cells.selectExpr(
        "row AS id", "col AS partner", "value", "n_chunks > 1 AS cut"
    )
    by_col = matrix.cells.selectExpr(
        "col AS id", "row AS partner", "value", "n_tiles > 1 AS cut"
    )
    if matrix.fits_broadcast():

        def fit(cells: DataFrame, fixed_factors: DataFrame) -> DataFrame:
            return materialize(
                _fit_by_sums(cells, fixed_factors, n_factors, penalty), "factors"
            )

        col_ids = materialize(by_col.select("id").distinct(), "columns")
        yield col_ids, partial(fit, by_row), partial(fit, by_col)
        return

    spark = matrix.cells.sparkSession
    n_blocks = matrix.n_cells // HOT_KEY_ROWS.get(spark) + 1
    row_anchors = _find_top_partners(by_row, matrix.col_lengths)
    col_anchors = _find_top_partners(by_col, matrix.row_lengths)
    # Following top-partner links makes each cluster of similar ids converge on a few anchors.
    row_anchors = _propagate_anchors(
        row_anchors, _propagate_anchors(col_anchors, row_anchors)
    )
    row_block_ids = _assign_blocks(row_anchors, n_blocks)
    col_block_ids = _assign_blocks(
        _propagate_anchors(col_anchors, row_anchors), n_blocks
    )
    hot_row_cells = materialize(
        _attach_block_ids(by_row.filter("cut"), row_block_ids, col_block_ids),
        "cut-cells",
    )
    hot_col_cells = materialize(
        _attach_block_ids(by_col.filter("cut"), col_block_ids, row_block_ids),
        "cut-cells",
    )
    with (
        _cached_blocks(
            _attach_block_ids(by_row.filter("NOT cut"), row_block_ids, col_block_ids),
            n_blocks,
        ) as row_blocks,
        _cached_blocks(
            _transpose_cells(row_blocks.unionByName(hot_row_cells)), n_blocks
        ) as col_blocks,
    ):
        ids, hot_ids = (
            df.groupBy("block", "id").agg(_collect_target_blocks())
            for df in (col_blocks, hot_col_cells)
        )
        yield (
            materialize(ids.unionByName(hot_ids).drop("block"), "columns"),
            _make_half_step(row_blocks, hot_row_cells, n_factors, penalty),
            _make_half_step(col_blocks, hot_col_cells, n_factors, penalty),
        )


def _find_top_partners(cells: DataFrame, partner_lengths: AxisLengths) -> DataFrame:
    """Return ``(id, leader, n_requests)``, anchoring each id to its partner with the most ratings.

    Hot movies and heavy users are excluded because they do not distinguish between clusters.
    """
    cold_partners = partner_lengths.by_id.filter(
        col("length") <= max(partner_lengths.uncut_cells_by_length, default=0)
    )
    lengths = cold_partners.toDF("partner", "length")
    return find_anchor_keys(
        cells.filter("NOT cut").repartition("id"), "id", lengths, ["partner"]
    )


def _propagate_anchors(anchors: DataFrame, partner_anchors: DataFrame) -> DataFrame:
    """Replace each anchor with its own anchor on the other side, if it has one."""
    next_hops = partner_anchors.selectExpr("xxhash64(id) AS leader", "leader AS onward")
    propagated = lookup_join(anchors, next_hops, "leader", "left")
    propagated = propagated.selectExpr(
        "id", "nvl(onward, leader) AS leader", "n_requests"
    )
    return materialize(propagated, "leaders")


def _assign_blocks(anchors: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``(id, block)``, assigning each id to a block by its partition group."""
    partition_groups = split_anchor_groups(
        anchors, "id", HOT_KEY_ROWS.get(anchors.sparkSession)
    )
    return partition_groups.select(
        "id", pmod(PARTITION_GROUP, lit(n_blocks)).alias("block")
    )


def _attach_block_ids(
    cells: DataFrame, block_ids: DataFrame, partner_block_ids: DataFrame
) -> DataFrame:
    """Add ``block`` and ``partner_block`` to each cell."""
    lookups = {
        "id": block_ids,
        "partner": partner_block_ids.toDF("partner", "partner_block"),
    }
    joined = chain_lookup_joins(cells.drop("cut"), lookups, "left")
    return joined.fillna(_NO_BLOCK, ["block", "partner_block"])


def _transpose_cells(placed: DataFrame) -> DataFrame:
    """Swap the id and partner sides, dropping cells whose partner has no block."""
    transposed = placed.select("partner", "partner_block", "id", "block", "value")
    transposed = transposed.toDF("id", "block", "partner", "partner_block", "value")
    return transposed.filter(col("block") != _NO_BLOCK)


def _collect_target_blocks() -> Column:
    """Aggregate an id's cells into the set of blocks that need its factors."""
    return collect_set("partner_block").alias("blocks")


@contextmanager
def _cached_blocks(placed: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    spark = placed.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        cores, min(n_blocks // _BLOCKS_PER_TASK, SHUFFLE_PARTITIONS.get(spark))
    )
    blocks = (
        placed.repartition(n_partitions, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        # The planner uses a cached table's partitioning and ordering only once it is materialized.
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def _make_half_step(
    blocks: DataFrame, hot_cells: DataFrame, n_factors: int, penalty: float
) -> HalfStep:
    """Build one side's half-step. Hot ids, too large for a block, are fitted from partial sums."""
    has_hot_ids = not hot_cells.isEmpty()
    fit_block = _make_block_fitter(n_factors, penalty)
    id_type = blocks.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, factors ARRAY<DOUBLE>, blocks ARRAY<INT>"

    def fit(fixed_factors: DataFrame) -> DataFrame:
        replicas = fixed_factors.selectExpr(
            "explode(blocks) AS block", "id AS partner", "factors"
        )
        replicas = replicas.filter(col("block") != _NO_BLOCK)
        cogrouped = blocks.groupBy("block").cogroup(replicas.groupBy("block"))
        fitted = cogrouped.applyInArrow(fit_block, schema)
        if has_hot_ids:
            partner_factors = fixed_factors.filter(array_contains("blocks", _NO_BLOCK))
            fitted = fitted.unionByName(
                _fit_by_sums(
                    hot_cells,
                    partner_factors,
                    n_factors,
                    penalty,
                    _collect_target_blocks(),
                )
            )
        return materialize(fitted, "factors")

    return fit


def _make_block_fitter(
    n_factors: int, penalty: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    solve = _make_solver(n_factors, penalty)

    def fit_block(cells: pa.Table, fixed_factors: pa.Table) -> pa.Table:
        partners = fixed_factors["partner"].to_numpy()
        order = np.argsort(partners)
        partner_indices = order[
            np.searchsorted(partners[order], cells["partner"].to_numpy())
        ]
        factors = (
            fixed_factors["factors"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_factors)
        )
        factors = np.ascontiguousarray(factors[partner_indices].T)
        ids, id_indices = np.unique(cells["id"].to_numpy(), return_inverse=True)
        sums = [
            np.bincount(id_indices, factor * cells["value"].to_numpy())
            for factor in factors
        ]
        upper_indices = zip(*np.triu_indices(n_factors), strict=True)
        sums += [
            np.bincount(id_indices, factors[i] * factors[j]) for i, j in upper_indices
        ]
        means = np.column_stack(sums) / np.bincount(id_indices)[:, None]
        block_ids, block_indices = np.unique(
            cells["partner_block"].to_numpy(), return_inverse=True
        )
        source_indices, target_indices = np.divmod(
            np.unique(id_indices * len(block_ids) + block_indices), len(block_ids)
        )
        offsets = np.searchsorted(source_indices, np.arange(len(ids) + 1))
        target_blocks = pa.ListArray.from_arrays(offsets, block_ids[target_indices])
        fitted = pa.array(ids, cells["id"].type), solve(means), target_blocks
        return pa.table(fitted, ["id", "factors", "blocks"])

    return fit_block


def _fit_by_sums(
    cells: DataFrame,
    fixed_factors: DataFrame,
    n_factors: int,
    penalty: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``(id, factors)`` and any ``extra_aggs`` with a join and an aggregation.

    The normal equations are plain sums, so a popular movie's ratings are aggregated map-side and
    produce a single factor vector however they are partitioned.
    """
    solve = _make_solver(n_factors, penalty)

    def solve_batch(means: pa.Array) -> pa.Array:
        return solve(means.flatten().to_numpy().reshape(len(means), -1))

    upper_indices = zip(*np.triu_indices(n_factors), strict=True)
    terms = [f"factors[{i}] * value" for i in range(n_factors)]
    terms += [f"factors[{i}] * factors[{j}]" for i, j in upper_indices]
    means = expr(
        f"array({', '.join(f'sum({term}) / count(*)' for term in terms)}) AS means"
    )
    joined = lookup_join(
        cells, fixed_factors.selectExpr("id AS partner", "factors"), "partner"
    )
    factors = arrow_udf(solve_batch, "ARRAY<DOUBLE>")("means")
    return (
        joined.groupBy("id")
        .agg(means, *extra_aggs)
        .withColumn("factors", factors)
        .drop("means")
    )


def _make_solver(n_factors: int, penalty: float) -> Callable[[np.ndarray], pa.Array]:
    """Build a batched solver for the regularized normal equations.

    Each row of ``means`` holds one system: the right-hand side, then the matrix's upper triangle.
    """
    upper_indices = np.triu_indices(n_factors)

    def solve(means: np.ndarray) -> pa.Array:
        gram = np.empty((len(means), n_factors, n_factors))
        gram[:, *upper_indices] = gram[:, *upper_indices[::-1]] = means[:, n_factors:]
        factors = np.linalg.solve(
            gram + penalty * np.eye(n_factors), means[:, :n_factors, None]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, factors.size + 1, n_factors), factors.ravel()
        )

    return solve
