"""Triangle counting and link prediction over undirected two-hop neighbourhoods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.joins import chain_lookup_joins
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.votes import pruned_votes
from tallymill.scratch import materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Return ``(id, n_neighbors, n_triangles, clustering)`` for every vertex.

    Each edge is oriented away from its lower-degree endpoint. With ``m`` edges, this bounds every
    adjacency list by ``sqrt(2 * m)`` and avoids enumerating a high-degree vertex's neighbour pairs.
    """
    edges = build_undirected_edges(graph)
    degrees = (
        edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id"))
        .groupBy("id")
        .count()
    )
    degrees = materialize(degrees.toDF("id", "n_neighbors"), "neighbor-counts")
    with_degrees = chain_lookup_joins(
        edges,
        {
            endpoint: degrees.toDF(endpoint, f"{endpoint}_size")
            for endpoint in ENDPOINT_COLUMNS
        },
    )
    oriented_edges = with_degrees.selectExpr(
        "IF(src_size <= dst_size, src, dst) AS src",
        "IF(src_size <= dst_size, dst, src) AS dst",
    )
    oriented_edges = materialize(oriented_edges, "upward-ties")
    adjacency_lists = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("above")), "lists"
    )
    triangle_vertices = (
        chain_lookup_joins(
            oriented_edges,
            {
                endpoint: adjacency_lists.toDF(endpoint, f"{endpoint}_above")
                for endpoint in ENDPOINT_COLUMNS
            },
        )
        .selectExpr(
            *ENDPOINT_COLUMNS, "explode(array_intersect(src_above, dst_above)) AS top"
        )
        .selectExpr("explode(array(src, dst, top)) AS id")
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(
        count("*").alias("n_triangles")
    )
    counts = (
        graph.ids()
        .join(degrees, "id", "left")
        .join(triangle_counts, "id", "left")
        .fillna(0)
    )
    clustering = (
        "zeroifnull(try_divide(2 * n_triangles, n_neighbors * (n_neighbors - 1D)))"
    )
    return counts.withColumn("clustering", expr(clustering))


def recommend_edges(graph: Graph, length: int) -> DataFrame:
    """Recommend up to ``length`` non-adjacent vertices per vertex, ranked by common neighbours.

    Returns ``(id, suggested_id, n_mutual, rank)``. Reuses the recommender, with each vertex voting
    for its neighbours. Pruning avoids generating all neighbour pairs of a high-degree vertex: among
    candidates with no other common neighbour, only the lowest ids can be recommended.
    """
    edges = build_undirected_edges(graph)
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (user_id, neighbor_id)"
    )
    matrix = SparseMatrix.of(
        symmetric_edges.withColumn("vote", lit(1.0)), *symmetric_edges.columns, "vote"
    )
    # A vertex's own votes flag its neighbours. It may be its own candidate, hence length + 1.
    self_loops = symmetric_edges.selectExpr(
        "user_id", "user_id AS neighbor_id"
    ).distinct()
    votes = pruned_votes(symmetric_edges.union(self_loops), matrix, length + 1)
    vote_counts = votes.groupBy(
        col("user_id").alias("id"), col("movie_id").alias("suggested_id")
    )
    vote_counts = vote_counts.agg(
        expr("count(*) n_mutual"), expr("any(neighbor_id = user_id) is_tied")
    )
    candidates = vote_counts.filter("NOT is_tied AND id <> suggested_id").drop(
        "is_tied"
    )
    return top_k_per_group(candidates, "id", length, desc("n_mutual"), "suggested_id")


def build_undirected_edges(graph: Graph) -> DataFrame:
    """Materialize deduplicated edges as ``src < dst``, dropping self-loops and dangling edges."""
    ids = materialize(graph.ids(), "ids")
    edges = (
        graph.edges.filter("src <> dst")
        .select(least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))
        .toDF(*ENDPOINT_COLUMNS)
    )
    valid_edges = chain_lookup_joins(
        edges, {endpoint: ids.toDF(endpoint) for endpoint in ENDPOINT_COLUMNS}, "semi"
    )
    return materialize(valid_edges.select(*ENDPOINT_COLUMNS).distinct(), "ties")
