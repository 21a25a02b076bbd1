"""Breadth-first search."""

from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallymill.operators.graph.adjacency import Adjacency
from tallymill.operators.graph.indexed import IndexedGraph
from tallymill.operators.graph.property_graph import Graph
from tallymill.scratch import materialize, scratch_scope

# Compact the per-hop tables into one at this interval to keep query plans small.
_HOPS_PER_TABLE = 8


def hop_counts(graph: Graph, source: Any = None) -> DataFrame:
    """Return shortest path lengths as ``(id, source, hops)``, with null for unreachable vertices.

    The source defaults to the vertex with the highest out-degree. There is no depth limit. Only
    the current frontier sends messages, so each edge is traversed once.
    """
    indexed = IndexedGraph.of(graph)
    source, source_index = indexed.find_source(source)
    source_vertex = indexed.ids.filter(col("vertex") == source_index)
    visited = frontier = source_vertex.selectExpr("vertex", "0L AS hops")
    edges = indexed.links.select("src", "dst")
    with scratch_scope(edges.sparkSession) as scope, Adjacency(edges) as adjacency:
        for hop in count(1):
            neighbors = adjacency.step(frontier, expr("min(hops) + 1 AS hops"))
            frontier = materialize(
                neighbors.join(visited, "vertex", "anti"), "frontier"
            )
            if frontier.isEmpty():
                break
            visited = visited.union(frontier)
            if hop % _HOPS_PER_TABLE == 0:
                visited = materialize(visited, "reached")
        visited = scope.keep(visited, "reached")
    source_id = lit(source).cast(graph.vertices.schema["id"].dataType)
    return indexed.by_id(visited).select("id", source_id.alias("source"), "hops")
