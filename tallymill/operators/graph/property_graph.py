"""A directed multigraph with attributes on its vertices and edges."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tallymill.operators.joins import chain_lookup_joins

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class Graph:
    """A property graph backed by raw ``vertices(id, ...)`` and ``edges(src, dst, ...)`` tables.

    May contain duplicate ids, parallel edges, self-loops and dangling edges (edges with a null or
    unknown endpoint).
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns:
            raise ValueError(
                f"vertices need an id column, but have {self.vertices.columns}"
            )
        if not set(ENDPOINT_COLUMNS) <= set(self.edges.columns):
            raise ValueError(
                f"edges need src and dst columns, but have {self.edges.columns}"
            )

    def filter_edges(self, predicate: str | Column) -> "Graph":
        """Return a graph with only the edges that satisfy a SQL predicate."""
        return Graph(self.vertices, self.edges.filter(predicate))

    def saved(self, output_dir: str) -> "Graph":
        """Write new ``vertices`` and ``edges`` tables under ``output_dir`` and read them back."""
        tables = {"vertices": self.vertices, "edges": self.edges}
        for name, df in tables.items():
            df.write.parquet(f"{output_dir}/{name}")
        reader = self.edges.sparkSession.read
        return Graph(*(reader.parquet(f"{output_dir}/{name}") for name in tables))

    def count_edges(self) -> DataFrame:
        """Return a single row with the edge count ``n``."""
        return self.edges.agg(count("*").alias("n"))

    def ids(self) -> DataFrame:
        """Return the distinct non-null vertex ids."""
        return self.vertices.select("id").dropna().distinct()

    def edges_with(self, *attributes: str) -> DataFrame:
        """Add ``src_<attribute>`` and ``dst_<attribute>`` to each edge, null for unknown endpoints.

        Vertex ids should be unique: an edge is duplicated for each matching vertex row.
        """
        vertex_attributes = self.vertices.select("id", *attributes)
        lookups = {
            endpoint: vertex_attributes.toDF(
                endpoint, *(f"{endpoint}_{name}" for name in attributes)
            )
            for endpoint in ENDPOINT_COLUMNS
        }
        return chain_lookup_joins(self.edges, lookups, "left")


def aggregate_parallel_edges(edges: DataFrame, *measures: Column) -> DataFrame:
    """Return ``(src, dst, n, *measures, n_return)``, where ``n_return`` counts reverse edges."""
    aggregated = (
        edges.dropna(subset=ENDPOINT_COLUMNS)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(count("*").alias("n"), *measures)
    )
    # Each window partition has at most two rows, one per direction.
    pair_total = F.sum("n").over(
        Window.partitionBy(least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))
    )
    n_return = when(col("src") == col("dst"), col("n")).otherwise(pair_total - col("n"))
    return aggregated.withColumn("n_return", n_return)
