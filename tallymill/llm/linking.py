"""Compute exact connected components from candidate buckets without enumerating all pairs.

Two nodes have an edge if they share a bucket and a search confirms that they match. Only the
components are needed, so nodes that are already connected are not compared. The cost of a large
cluster of near duplicates is therefore linear in its size.

1. Buckets with the same minimum node are merged into a *group*. Near duplicates share many buckets
   but few groups, so their contents are shuffled to few tasks.
2. A group is searched in a single block if it fits. Otherwise each member is assigned to two random
   blocks, which connects almost all of a large cluster.
3. Members left outside their group's largest component are *unmatched*. They are compared with the
   whole group, one pair of tiles at a time, so no edge that affects connectivity is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from tallymill.llm.blocks import TILE_NODES, Block, map_blocks
from tallymill.llm.union_find import components
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

# A tile holds fewer nodes than usual if their contents would exceed this size.
_TILE_BYTES = 1 << 20


class BlockSearch(Protocol):
    """Exact similarity search over the contents of one block, with nodes identified by index."""

    def first_match(self, query: int, candidates: np.ndarray) -> int | None:
        """Return the first of ``candidates`` (sorted ascending) that matches ``query``, or None."""


def build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Map materialized ``(bucket, node)`` rows to ``(group, node)``. A bucket's nodes share a group."""
    bucket_groups = materialize(
        buckets.groupBy("bucket").agg(F.min("node").alias("group")), "leaders"
    )
    members = lookup_join(buckets, bucket_groups, "bucket").select("group", "node")
    return materialize(members.distinct(), "groups")


def find_group_components(
    groups: DataFrame, contents: DataFrame, search: Callable[[pa.Array], BlockSearch]
) -> DataFrame:
    """Return ``(node, component)`` for every node that matches another node in one of its groups.

    ``groups(group, node)`` and ``contents(node, n_bytes, content)`` must be materialized and have
    no duplicate rows.
    """
    members = _with_tile_loads(groups, contents)
    edges = materialize(
        _search_blocks(_assign_random_blocks(members), contents, search), "links"
    )
    labels = components(edges)
    large_groups = members.filter("n_tiles > 1")
    if large_groups.isEmpty():
        return labels
    extra_edges = materialize(
        _search_blocks(
            _assign_unmatched_blocks(large_groups, labels), contents, search
        ),
        "links",
    )
    return labels if extra_edges.isEmpty() else components(edges.union(extra_edges))


def _with_tile_loads(groups: DataFrame, contents: DataFrame) -> DataFrame:
    """Add each member's fraction of a tile (``load``) and its group's tile count (``n_tiles``)."""
    min_load = 1 / TILE_NODES.get(groups.sparkSession)
    load = least(greatest(col("n_bytes") / _TILE_BYTES, lit(min_load)), lit(1.0))
    members = materialize(
        groups.join(contents.select("node", load.alias("load")), "node"), "loads"
    )
    n_tiles = expr("IF(sum(load) <= 2, 1, ceil(sum(load))) AS n_tiles")
    group_sizes = (
        members.groupBy("group")
        .agg(n_tiles, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return lookup_join(members, materialize(group_sizes, "group-sizes"), "group")


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    tile_ids = (pmod(xxhash64(lit(seed), "node"), "n_tiles") for seed in range(2))
    assignments = members.withColumn("tile", explode(array_distinct(array(*tile_ids))))
    return assignments.selectExpr(
        "group", "tile", "tile AS partner", "node", "node AS component"
    )


def _assign_unmatched_blocks(large_groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each tile of unmatched nodes with every tile in its group.

    Unmatched tiles are numbered first. Tiles of the largest component are paired only with them.
    """
    labeled = large_groups.join(labels, "node", "left")
    labeled = labeled.selectExpr(
        "group", "node", "load", "nvl(component, node) AS component"
    )
    labeled = materialize(labeled, "crowds")
    component_loads = labeled.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("group").agg(
        max_by("component", struct("load", "component")).alias("main"),
        ceil(F.sum("load") - F.max("load")).alias("stray_tiles"),
        ceil(F.max("load")).alias("main_tiles"),
    )
    members = lookup_join(
        labeled, materialize(layout.filter("stray_tiles > 0"), "layout"), "group"
    )
    tile_expr = """
        IF(component = main,
           stray_tiles + pmod(xxhash64(node), main_tiles),
           pmod(xxhash64(node), stray_tiles)) AS tile"""
    partner_expr = "explode(sequence(0, stray_tiles - 1 + IF(component = main, 0, main_tiles))) partner"
    return members.selectExpr("group", tile_expr, partner_expr, "node", "component")


def _search_blocks(
    assignments: DataFrame, contents: DataFrame, search: Callable
) -> DataFrame:
    """Return spanning edges ``(a, b)`` that connect all matching nodes in each pair of tiles."""
    tile_pair_cols = {
        "low": least("tile", "partner"),
        "high": greatest("tile", "partner"),
    }
    assignments = assignments.withColumns(tile_pair_cols).drop("partner")
    block_contents = assignments.join(contents.select("node", "content"), "node")
    find_edges = partial(_find_block_edges, search=search)
    return map_blocks(
        block_contents, ["group", "low", "high"], find_edges, "a BIGINT, b BIGINT"
    )


def _find_block_edges(
    key: dict, block: Block, search: Callable
) -> dict[str, np.ndarray]:
    tiles = None if key["low"] == key["high"] else block["tile"].to_numpy()
    index_pairs = _find_spanning_edges(
        search(block["content"]), block["component"].to_numpy().copy(), tiles
    )
    edges = block["node"].to_numpy()[
        np.array(list(index_pairs), np.int64).reshape(-1, 2)
    ]
    return {"a": edges[:, 0], "b": edges[:, 1]}


def _find_spanning_edges(
    search: BlockSearch, labels: np.ndarray, tiles: np.ndarray | None
) -> Iterator[tuple[int, int]]:
    """Yield each node's matches among earlier (or lower-tile) nodes not yet in its component."""
    for query in range(len(labels)):
        candidates = (
            np.arange(query) if tiles is None else np.flatnonzero(tiles < tiles[query])
        )
        while (candidates := candidates[labels[candidates] != labels[query]]).size:
            if (match := search.first_match(query, candidates)) is None:
                break
            yield query, match
            labels[labels == labels[query]] = labels[match]
            candidates = candidates[candidates > match]
