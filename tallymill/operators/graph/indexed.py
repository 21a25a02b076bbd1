"""Cleaned, integer-indexed graph representation used by the iterative algorithms."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, monotonically_increasing_id

from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.joins import chain_lookup_joins
from tallymill.scratch import materialize


@dataclass(frozen=True)
class IndexedGraph:
    """Two materialized tables that let downstream steps shuffle and hash integers, not strings.

    ``ids(id, vertex)`` maps each distinct vertex id to an index. ``links(src, dst, n)`` holds the
    edges between those indices, where ``n`` counts parallel edges. Dangling edges are dropped.
    """

    ids: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, graph: Graph) -> "IndexedGraph":
        """Assign an index to each vertex and map the edge endpoints to those indices."""
        ids = materialize(
            graph.ids().withColumn("vertex", monotonically_increasing_id()), "ids"
        )
        lookups = {
            endpoint: ids.toDF(endpoint, f"{endpoint}_vertex")
            for endpoint in ENDPOINT_COLUMNS
        }
        edges = chain_lookup_joins(graph.edges.select(*ENDPOINT_COLUMNS), lookups)
        edge_counts = (
            edges.groupBy("src_vertex", "dst_vertex")
            .count()
            .toDF(*ENDPOINT_COLUMNS, "n")
        )
        return cls(ids, materialize(edge_counts, "links"))

    def out_edges(self) -> DataFrame:
        """Return out-degrees as ``(id, vertex, out_edges)``, null if a vertex has no out-edges."""
        out_degrees = self.links.groupBy(col("src").alias("vertex")).agg(
            F.sum("n").alias("out_edges")
        )
        return self.ids.join(out_degrees, "vertex", "left")

    def find_source(self, wanted: Any = None) -> tuple[Any, int | None]:
        """Return the id and index of the vertex with id ``wanted``, which must exist.

        Defaults to the vertex with the highest out-degree, breaking ties by lowest id, or to
        ``(None, None)`` if the graph has no vertices.
        """
        if wanted is None:
            row = self.out_edges().orderBy(desc_nulls_last("out_edges"), "id").first()
        elif (row := self.ids.filter(col("id") == wanted).first()) is None:
            raise ValueError(f"the graph has no vertex {wanted!r}")
        return (None, None) if row is None else (row.id, row.vertex)

    def by_id(self, state: DataFrame) -> DataFrame:
        """Map ``state`` back to one row per original ``id``, with nulls for unmatched vertices."""
        return self.ids.join(state, "vertex", "left").drop("vertex")
