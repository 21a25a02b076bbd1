"""Vertex degrees. Every edge row counts, including dangling edges; a self-loop counts twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, desc, posexplode, when

from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.ranking import global_rank

DEGREE_COLUMNS = ("in_degree", "out_degree", "degree")


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree, out_degree, degree)`` per endpoint id. Supports streaming input."""
    endpoints = edges.select(
        posexplode(array("src", "dst")).alias("side", "id")
    ).dropna()
    return endpoints.groupBy("id").agg(
        count_if(col("side") == 1).alias("in_degree"),
        count_if(col("side") == 0).alias("out_degree"),
        count("*").alias("degree"),
    )


def vertex_degrees(graph: Graph) -> DataFrame:
    """Return the degrees of every vertex, with zeros for isolated vertices."""
    return (
        graph.ids()
        .join(degrees(graph.edges), "id", "left")
        .fillna(0, subset=DEGREE_COLUMNS)
    )


def rank_by_degree(df: DataFrame, degree_col: str, rank_col: str) -> DataFrame:
    """Add a rank by descending ``degree_col``, breaking ties by id. Degree 0 gets a null rank."""
    ranked = global_rank(df, desc(degree_col), "id")
    return ranked.withColumn(rank_col, when(col(degree_col) > 0, col("rank"))).drop(
        "rank"
    )


def degree_histogram(graph: Graph) -> DataFrame:
    """Count vertices by in-degree, out-degree and total degree as ``(direction, degree, n)``."""
    by_direction = (
        vertex_degrees(graph).select(*DEGREE_COLUMNS).toDF("in", "out", "total")
    )
    return (
        by_direction.unpivot([], by_direction.columns, "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("n"))
    )


def count_in_neighbors(edges: DataFrame) -> DataFrame:
    """Return ``(id, n)`` with the number of distinct in-neighbours of each destination id."""
    distinct_edges = edges.select(*ENDPOINT_COLUMNS).dropna().distinct()
    return distinct_edges.groupBy(col("dst").alias("id")).agg(count("*").alias("n"))
