"""Connected components of an edge table, using per-partition union-find and graph contraction.

Each task runs union-find on a bounded number of edges. Each node is then assigned to one of the
sets it appears in, and the sets become the nodes of a smaller graph. Sets are chosen by random
priority, so even a long chain shrinks by a constant factor per level. Edges are partitioned on both
endpoints together, so even a node with a third of all edges causes no skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import mix_hash
from tallymill.operators.joins import chain_lookup_joins, lookup_join
from tallymill.scratch import materialize
from tallymill.settings import Setting

# Target number of edges for each task's in-memory union-find.
LINKS_PER_TASK = Setting("spark.tallymill.llm.linksPerTask", 1_000_000)


def components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges(a, b)``.

    ``edges`` must be a materialized table of 64-bit ids. A component's id is its smallest node id.
    """
    n_tasks = -(-edges.count() // LINKS_PER_TASK.get(edges.sparkSession))
    if n_tasks <= 1:
        roots = _union_within_partitions(edges.coalesce(1), seed=None)
        return materialize(roots.selectExpr("node", "root AS component"), "components")

    local_roots = materialize(
        _union_within_partitions(edges.repartition(n_tasks, "a", "b"), level), "stars"
    )
    node_sets = _label_sets(local_roots)
    set_edges = chain_lookup_joins(
        local_roots,
        {"node": node_sets.toDF("node", "a"), "root": node_sets.toDF("root", "b")},
    )
    contracted_edges = (
        set_edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    set_components = components(materialize(contracted_edges, "links"), level + 1).toDF(
        "set", "component"
    )
    joined = lookup_join(node_sets, set_components, "set", "left")
    return materialize(
        joined.selectExpr("node", "nvl(component, set) AS component"), "components"
    )


def find_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each of ``0 .. n_nodes - 1`` by edges ``(a, b)``."""
    parent = np.arange(n_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _label_sets(local_roots: DataFrame) -> DataFrame:
    """Return ``(node, set)``, assigning each node to its root with the lowest priority value.

    Each set is labeled with its smallest node id.
    """
    assignments = local_roots.groupBy("node").agg(F.min("priority").alias("priority"))
    assignments = materialize(assignments, "roots")
    set_labels = materialize(
        assignments.groupBy("priority").agg(F.min("node").alias("set")), "set-names"
    )
    return materialize(
        lookup_join(assignments, set_labels, "priority").select("node", "set"), "sets"
    )


def _union_within_partitions(edges: DataFrame, seed: int | None) -> DataFrame:
    """Run union-find on each partition and return ``(node, root, priority)``.

    If ``seed`` is None, the smallest node id in each set becomes its root.
    """
    schema = "node BIGINT, root BIGINT, priority BIGINT"
    return edges.select("a", "b").mapInArrow(
        partial(_union_find_partition, seed=seed), schema
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    sort_keys = endpoints
    if seed is not None:
        sort_keys = mix_hash(
            mix_hash(endpoints.view(np.uint64)) + np.uint64(seed)
        ).view(np.int64)
    priorities, first_indices, local_ids = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_roots(len(first_indices), *local_ids.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )
