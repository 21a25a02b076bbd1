"""Social graph jobs that read ``people`` and ``relationships``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    zeroifnull,
)

from tallymill.operators.graph import pagerank
from tallymill.operators.graph.communities import find_communities
from tallymill.operators.graph.components import connected_components
from tallymill.operators.graph.degrees import (
    count_in_neighbors,
    degree_histogram,
    vertex_degrees,
)
from tallymill.operators.graph.neighborhoods import count_triangles, recommend_edges
from tallymill.operators.graph.pagerank import DEFAULT_ITERATIONS, RESET_PROBABILITY
from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_k
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.tables import DataLocation, read_table

# Predicates for follow and friend edges. Matching is case- and whitespace-sensitive.
FOLLOWS = "relationship = 'follow'"
FRIENDS = "relationship = 'friend'"


def social_graph_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    reset: float = RESET_PROBABILITY,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Report each person's in-degree and PageRank, and the graph's number of follow edges."""
    graph = social_graph(spark, data)
    in_degrees = graph.edges.groupBy(col("dst").alias("id")).agg(
        count("*").alias("in_degree"), count_if(expr(FOLLOWS)).alias("follows")
    )
    in_degrees = materialize(in_degrees, "in-degrees")
    n_follow = in_degrees.agg(zeroifnull(F.sum("follows"))).scalar().alias("n_follow")
    ranks = pagerank.pagerank(graph, reset, iterations).join(in_degrees, "id", "left")
    return ranks.select(
        "id", zeroifnull("in_degree").alias("in_degree"), "pagerank", n_follow
    )


def ranked_social_graph(
    spark: SparkSession,
    data: DataLocation,
    *,
    store: str | None = None,
    reset: float = RESET_PROBABILITY,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Save the graph with PageRank scores and edge weights, and return the edge triplets.

    The ``vertices`` and ``edges`` tables are written under ``store``, a scratch path by default.
    """
    ranked_graph = pagerank.ranked_graph(social_graph(spark, data), reset, iterations)
    saved_graph = ranked_graph.saved(store or scratch_path(spark, "ranked-graph"))
    attributes = ("name", "age", "pagerank")
    attribute_cols = (
        f"{endpoint}_{attr}" for endpoint in ENDPOINT_COLUMNS for attr in attributes
    )
    return saved_graph.edges_with(*attributes).select(
        *saved_graph.edges.columns, *attribute_cols
    )


def follow_pagerank_converged(
    spark: SparkSession,
    data: DataLocation,
    *,
    reset: float = 0.15,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Rank people by influence, running PageRank on the follow edges until convergence."""
    follow_graph = social_graph(spark, data).filter_edges(FOLLOWS)
    return pagerank.converged_pagerank(follow_graph, reset, tolerance)


def personalized_pagerank(
    spark: SparkSession,
    data: DataLocation,
    *,
    source: str | None = None,
    reset: float = RESET_PROBABILITY,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run personalized PageRank from ``source``, by default the highest out-degree vertex."""
    return pagerank.personalized_pagerank(
        social_graph(spark, data), source, reset, iterations
    )


def social_components(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find connected components, each labeled with its minimum vertex id."""
    return connected_components(social_graph(spark, data)).withColumnRenamed(
        "size", "n_people"
    )


def social_communities(
    spark: SparkSession, data: DataLocation, *, seed: int = 0
) -> DataFrame:
    """Detect communities in the friend graph, each labeled with its minimum vertex id."""
    friend_graph = social_graph(spark, data).filter_edges(FRIENDS)
    return find_communities(friend_graph, seed=seed).withColumnRenamed(
        "size", "n_people"
    )


def social_triangles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    return count_triangles(social_graph(spark, data))


def friend_suggestions(
    spark: SparkSession, data: DataLocation, *, top: int = 10
) -> DataFrame:
    """Suggest new friends for each person, ranked by number of mutual friends."""
    friend_graph = social_graph(spark, data).filter_edges(FRIENDS)
    names = friend_graph.vertices.selectExpr(
        "id AS suggested_id", "name AS suggested_name"
    )
    suggestions = lookup_join(
        materialize(recommend_edges(friend_graph, top), "lists"), names, "suggested_id"
    )
    return suggestions.select(
        "id", "rank", "suggested_id", "suggested_name", "n_mutual"
    )


def follow_edges(
    spark: SparkSession, data: DataLocation, *, predicate: str = FOLLOWS
) -> DataFrame:
    """List the edges that satisfy a SQL predicate, with source and destination names."""
    subgraph = social_graph(spark, data).filter_edges(predicate)
    return subgraph.edges_with("name").select("src", "dst", "src_name", "dst_name")


def most_followed_people(
    spark: SparkSession, data: DataLocation, *, top: int = 20
) -> DataFrame:
    """Find the people with the most distinct followers."""
    follow_graph = social_graph(spark, data).filter_edges(FOLLOWS)
    follower_counts = follow_graph.vertices.join(
        count_in_neighbors(follow_graph.edges), "id"
    )
    most_followed = top_k(follower_counts, top, desc("n"), "id")
    return most_followed.select(
        "rank", "id", "name", "age", col("n").alias("n_followers")
    )


def relationship_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count edges and distinct ``(src, dst)`` pairs per relationship type."""
    pair_counts = (
        read_table(spark, data, "relationships")
        .groupBy("relationship", "src", "dst")
        .count()
    )
    return pair_counts.groupBy("relationship").agg(
        F.sum("count").alias("n"),
        count_if(isnotnull("src") & isnotnull("dst")).alias("n_pairs"),
    )


def people_degrees(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each person's in-degree, out-degree and total degree."""
    return vertex_degrees(social_graph(spark, data))


def degree_distribution(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the people at each in-degree, out-degree and total degree."""
    return degree_histogram(social_graph(spark, data)).withColumnRenamed(
        "n", "n_people"
    )


def social_graph(spark: SparkSession, data: DataLocation) -> Graph:
    """Load the social graph, with people as vertices and relationships as edges."""
    return Graph(
        read_table(spark, data, "people"), read_table(spark, data, "relationships")
    )
