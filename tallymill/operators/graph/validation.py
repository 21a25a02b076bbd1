"""Data quality checks for raw input graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tallymill.operators.graph.degrees import degrees
from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.joins import chain_lookup_joins

_COUNT_COLUMNS = (
    "n_vertices",
    "n_repeated_ids",
    "n_edges",
    "n_dangling",
    "n_self_loops",
    "n_parallel",
    "n_isolated",
)


def count_graph_issues(graph: Graph) -> DataFrame:
    """Return a single row with counts of vertices, edges and data quality issues.

    An edge is *dangling* if an endpoint is null or unknown. Every edge after the first with the
    same ``(src, dst)`` is *parallel*. A vertex is *isolated* if no edge references it, including
    dangling edges.
    """
    partial_counts = _count_vertex_issues(graph).unionByName(
        _count_edge_issues(graph), allowMissingColumns=True
    )
    return partial_counts.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    ).fillna(0)


def _count_vertex_issues(graph: Graph) -> DataFrame:
    id_counts = graph.vertices.groupBy("id").agg(count("*").alias("copies"))
    return id_counts.join(degrees(graph.edges), "id", "left").agg(
        count("*").alias("n_vertices"),
        count_if(col("copies") > 1).alias("n_repeated_ids"),
        count_if(isnull("degree")).alias("n_isolated"),
    )


def _count_edge_issues(graph: Graph) -> DataFrame:
    edge_counts = graph.edges.groupBy(*ENDPOINT_COLUMNS).agg(count("*").alias("n"))
    known_ids = graph.ids().withColumn("known", lit(True))
    edge_counts = chain_lookup_joins(
        edge_counts,
        {
            endpoint: known_ids.toDF(endpoint, f"{endpoint}_known")
            for endpoint in ENDPOINT_COLUMNS
        },
        "left",
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value))

    n = col("n")
    return edge_counts.agg(
        F.sum(n).alias("n_edges"),
        sum_if(isnull("src_known") | isnull("dst_known"), n).alias("n_dangling"),
        sum_if(col("src") == col("dst"), n).alias("n_self_loops"),
        sum_if(isnotnull("src") & isnotnull("dst"), n - 1).alias("n_parallel"),
    )
