"""Exact similarity join over pairs of matrix rows that share at least ``min_common`` columns.

A self-join on movie is quadratic in the movie's popularity. Three optimizations limit the cost
without dropping any qualifying pair.

* **Prefix filtering.** Each row defers its ``min_common - 1`` hottest columns. Two rows that share
  ``min_common`` columns still match on the least frequent one, which neither can have deferred.
  The most popular movies therefore generate no candidates: their ratings are looked up for the
  pairs that matched on other columns.
* **Tiling.** The remaining cells of a hot column are split into tiles, and each cell joins one
  tile at a time. This bounds array and task sizes regardless of column length.
* **Packed arrays.** A tile is shuffled as one array, once per partition group of similar rows. The
  task that owns the pairs explodes and aggregates it, so individual co-ratings are never shuffled.
  Each tile carries its members' partition groups, so routing it to them needs no extra join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tallymill.operators.joins import (
    lookup_join,
    shuffle_lookup_join,
    materialize_unless_small,
)
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.recommender.circles import (
    PARTITION_GROUP,
    aggregate_within_partitions,
    get_partition_group_columns,
    join_packed_lists,
    assign_partition_groups,
)
from tallymill.operators.recommender.lookups import shared_cells
from tallymill.operators.recommender.matrix import (
    SparseMatrix,
    cell_chunk_index,
    row_sort_hash,
    cell_tile_index,
)
from tallymill.scratch import materialize

_SUMS = ("product", "row_square", "other_square", "n_common")


def cosine_pairs(
    matrix: SparseMatrix, min_common: int, focus: DataFrame | None = None
) -> DataFrame:
    """Return ``(row_a, row_b, similarity, n_common)`` per qualifying pair, with ``row_a < row_b``.

    Cosine similarity is computed over the shared columns only. It is 0 if either side has only
    zeros there, or values whose squares overflow. ``focus``, a table of distinct query ``row`` ids,
    restricts the result to pairs that include a query row.
    """
    if min_common < 1:
        raise ValueError(f"min_common must be at least 1, not {min_common}")
    matrix = matrix.by_row().shedding_rows_below(min_common)
    n_deferred = min(min_common - 1, matrix.n_crowded_cols)
    if n_deferred:
        sums = _sum_pairs_with_prefix_filter(matrix, min_common, n_deferred, focus)
    else:
        sums = _sum_pairs(co_ratings(matrix, focus))
    return _canonicalize_pairs(_cosines_from_sums(sums, min_common))


def cosines_from_cells(pair_cells: DataFrame, min_common: int) -> DataFrame:
    """Like ``cosine_pairs``, given every ``(row, other, value, other_value)`` of selected pairs."""
    return _canonicalize_pairs(_cosines_from_sums(_sum_pairs(pair_cells), min_common))


def cosines_with_user(ratings: DataFrame, user_id: int, min_common: int) -> DataFrame:
    """Return one user's ``cosine_pairs`` as ``(user_id, neighbor_id, similarity, n_common)``.

    Each rating joins to at most one of the user's ratings, so this is linear and needs no matrix.
    """
    cells = ratings.select("user_id", "movie_id", "rating")
    user_ratings = cells.filter(col("user_id") == user_id).toDF("row", "col", "value")
    other_ratings = cells.filter(col("user_id") != user_id).toDF(
        "other", "col", "other_value"
    )
    sums = _sum_pairs(
        lookup_join(
            other_ratings, materialize_unless_small(user_ratings, "own-ratings"), "col"
        )
    )
    return _cosines_from_sums(sums, min_common).toDF(
        "user_id", "neighbor_id", "similarity", "n_common"
    )


def co_ratings(
    matrix: SparseMatrix,
    focus: DataFrame | None = None,
    value_fields: tuple[str, ...] = ("value",),
) -> DataFrame:
    """Return ``(row, other, col, value, other_value)`` for every column that two rows share.

    A pair has the same owner, ``row``, in all its columns: the query row (one in ``focus``), or
    else the row that sorts first. Non-query rows are flagged as ``bystander`` and own no pairs.
    The ``value_fields`` of ``matrix.by_row().cells`` are returned for both rows, like ``value``.
    Pass the result to ``aggregate_within_partitions`` rather than materializing it.
    """
    fields = ["row", *value_fields]
    cells = _flag_non_query_rows(matrix.by_row().cells, focus).withColumn(
        "own_tile", cell_tile_index()
    )
    # Earlier tiles only need to be probed if they can contain non-query rows.
    first_tile = col("own_tile") if focus is None else lit(0)
    probed = explode(sequence(first_tile, col("n_tiles") - 1)).alias("tile")
    fetch_tiles = _fetch_tiles if matrix.fits_broadcast() else _fetch_tiles_with_probes
    packed = fetch_tiles(matrix, cells, probed, fields)
    unpacked = packed.filter("skipped < size(row_list)").withColumn(
        "index", expr("explode(sequence(skipped, size(row_list) - 1))")
    )
    return unpacked.selectExpr(
        *get_partition_group_columns(packed),
        "row",
        "get(row_list, index) AS other",
        "col",
        *value_fields,
        *(f"get({name}_list, index) AS other_{name}" for name in value_fields),
    )


def _fetch_tiles(
    matrix: SparseMatrix, cells: DataFrame, probed: Column, fields: list[str]
) -> DataFrame:
    """Join each query cell to the packed tiles it probes. Matches start at offset ``skipped``."""
    chunk = cell_chunk_index().alias("chunk")
    probes = cells.filter("NOT bystander").select(
        *fields, "col", "own_tile", chunk, probed
    )
    joined = join_packed_lists(
        probes, "row", matrix, _pack_tiles(cells, fields), ["col", "tile"]
    )
    offset_expr = "IF(tile < own_tile, n_in_focus, int(array_position(row_list, row)))"
    return joined.withColumn("skipped", expr(offset_expr))


def _fetch_tiles_with_probes(
    matrix: SparseMatrix, cells: DataFrame, probed: Column, fields: list[str]
) -> DataFrame:
    """Like ``_fetch_tiles``, but shuffle the probe cells inside the arrays, marked ``is_own``."""
    probes = cells.filter("NOT bystander").select("row", "col", probed)
    partition_groups = assign_partition_groups(
        probes, "row", matrix.col_lengths.by_id.toDF("col", "length"), ["col"]
    )
    cells = lookup_join(cells, partition_groups, "row", "left")
    if matrix.has_giant_rows:
        # A heavy row's chunks are paired in different tasks, so their sums need an extra shuffle.
        salted_group = when(
            ~col("bystander"), F.hash(PARTITION_GROUP, cell_chunk_index())
        )
        cells = cells.withColumn(PARTITION_GROUP, salted_group)
    replicas = _replicate_tiles_for_members(cells, fields)
    if matrix.n_crowded_cols:
        hot_cells = materialize(cells.filter("n_tiles > 1"), "crowded-cells")
        if not hot_cells.isEmpty():
            replicas = replicas.unionByName(
                _replicate_tiles_for_probes(hot_cells, probed, fields)
            )
    probe_cells = matrix.spread(replicas, PARTITION_GROUP).selectExpr(
        "*", "posexplode(is_own) AS (place, probes)"
    )
    probe_cells = probe_cells.filter("probes").selectExpr(
        "*",
        *(f"get({name}_list, place) AS {name}" for name in fields),
        "greatest(place + 1, n_guests) AS skipped",
    )
    return probe_cells.drop(PARTITION_GROUP) if matrix.has_giant_rows else probe_cells


def _replicate_tiles_for_members(cells: DataFrame, fields: list[str]) -> DataFrame:
    """Replicate each tile to its members' partition groups, starting at each group's first member."""
    groups_col = f"{PARTITION_GROUP}_list"
    replicas = (
        _pack_tiles(cells, [*fields, PARTITION_GROUP])
        .withColumn(
            PARTITION_GROUP,
            expr(f"explode(array_distinct(slice({groups_col}, 1, n_in_focus)))"),
        )
        .withColumn(
            "start", expr(f"int(array_position({groups_col}, {PARTITION_GROUP}))")
        )
        .withColumn("n_left", expr("size(row_list) - start + 1"))
    )
    return replicas.filter("n_left > 1").selectExpr(
        PARTITION_GROUP,
        "col",
        *(f"slice({name}_list, start, n_left) AS {name}_list" for name in fields),
        f"transform(slice({groups_col}, start, n_left), circle -> circle <=> {PARTITION_GROUP}) AS is_own",
        "0 AS n_guests",
    )


def _replicate_tiles_for_probes(
    hot_cells: DataFrame, probed: Column, fields: list[str]
) -> DataFrame:
    """Pack a partition group's probes from a column's other tiles before their matches in a tile."""
    probes = (
        hot_cells.filter("NOT bystander").select("*", probed).filter("tile <> own_tile")
    )
    packed_probes = probes.groupBy(
        PARTITION_GROUP, "col", "tile", expr("tile < own_tile AS is_earlier")
    ).agg(collect_list(struct(*fields)).alias("guests"))
    tiles = _pack_tiles(hot_cells, fields)
    joined = shuffle_lookup_join(
        materialize(packed_probes, "guests"), tiles, ["col", "tile"]
    )
    slice_args = "IF(is_earlier, n_in_focus, 0) + 1, size(row_list)"
    return joined.selectExpr(
        PARTITION_GROUP,
        "col",
        *(
            f"concat(guests.{name}, slice({name}_list, {slice_args})) AS {name}_list"
            for name in fields
        ),
        "array_repeat(true, size(guests)) AS is_own",
        "size(guests) AS n_guests",
    )


def _flag_non_query_rows(cells: DataFrame, focus: DataFrame | None) -> DataFrame:
    if focus is None:
        return cells.withColumn("bystander", lit(False))
    query_rows = focus.select("row", lit(False).alias("bystander"))
    return lookup_join(cells, query_rows, "row", "left").fillna({"bystander": True})


def _pack_tiles(cells: DataFrame, fields: list[str]) -> DataFrame:
    """Return one row per tile with an array per field: query rows first, then by row sort hash."""
    member = struct("bystander", row_sort_hash(), *fields)
    tiles = (
        cells.withColumnRenamed("own_tile", "tile")
        .repartition("col", "tile")
        .groupBy("col", "tile")
        .agg(
            sort_array(collect_list(member)).alias("members"),
            count_if(~col("bystander")).cast("int").alias("n_in_focus"),
        )
    )
    array_exprs = (f"members.{name} AS {name}_list" for name in fields)
    return tiles.selectExpr("col", "tile", "n_in_focus", *array_exprs)


def _sum_pairs(pair_cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    return aggregate_within_partitions(
        pair_cells,
        ["row", "other"],
        expr("sum(value * other_value) AS product"),
        expr("sum(value * value) AS row_square"),
        expr("sum(other_value * other_value) AS other_square"),
        expr("count(value) AS n_common"),
        *extra_aggs,
    )


def _cosines_from_sums(sums: DataFrame, min_common: int) -> DataFrame:
    cosine = "nanvl(coalesce(try_divide(product, sqrt(row_square) * sqrt(other_square)), 0), 0)"
    qualifying_pairs = sums.filter(col("n_common") >= min_common)
    return qualifying_pairs.select(
        "row", "other", expr(cosine).alias("similarity"), "n_common"
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    ordered_ids = "least(row, other) AS row_a", "greatest(row, other) AS row_b"
    return pairs.selectExpr(*ordered_ids, "similarity", "n_common")


def _sum_pairs_with_prefix_filter(
    matrix: SparseMatrix, min_common: int, n_deferred: int, focus: DataFrame | None
) -> DataFrame:
    """Generate candidate pairs from row prefixes, then complete the sums of those that can qualify.

    The partial sums of the first pass exclude all hot columns, which the second pass looks up.
    """
    hot_cells = matrix.cells.filter("n_tiles > 1")
    deferred = top_k_per_group(hot_cells, "row", n_deferred, desc("n_tiles"), "col")
    deferred = materialize(
        deferred.groupBy("row").agg(collect_list("col").alias("aside")), "set-aside"
    )
    prefix_cells = lookup_join(matrix.cells, deferred, "row", "left")
    prefix_cells = prefix_cells.filter(
        "array_contains(aside, col) IS NOT TRUE"
    ).withColumns(
        {
            "value": expr("IF(n_tiles = 1, value, NULL)"),
            "n_aside": expr("nvl(array_size(aside), 0)"),
        }
    )
    matches = co_ratings(
        matrix.narrowed_to(prefix_cells.drop("aside")), focus, ("value", "n_aside")
    )
    # Any shared column missed by the prefix join was deferred by one row and is hot in both.
    matches = matches.withColumn("most_missed", least("n_aside", "other_n_aside"))
    partial_sums = _sum_pairs(
        matches, expr("count(*) AS n_met"), expr("max(most_missed) AS missed")
    )
    candidates = partial_sums.filter(col("n_met") + col("missed") >= min_common).drop(
        "n_met"
    )
    candidates = materialize(candidates, "likely-pairs")
    # If either row has no hot columns, the pair's sums are already complete.
    complete, incomplete = (
        candidates.filter(f"missed {op} 0").drop("missed") for op in "=>"
    )
    hot_sums = _sum_pairs(
        shared_cells(incomplete.select("row", "other"), matrix.narrowed_to(hot_cells))
    )
    return complete.unionByName(
        incomplete.unionByName(hot_sums)
        .groupBy("row", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
    )
