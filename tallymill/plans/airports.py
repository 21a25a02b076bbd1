"""Jobs on the route graph, read from ``airports`` and ``routes``. Each flight leg is an edge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_set, count_distinct, sort_array

from tallymill.operators.graph.degrees import DEGREE_COLUMNS, degrees, rank_by_degree
from tallymill.operators.graph.pagerank import (
    DEFAULT_ITERATIONS,
    RESET_PROBABILITY,
    pagerank,
)
from tallymill.operators.graph.paths import hop_counts
from tallymill.operators.graph.property_graph import Graph, aggregate_parallel_edges
from tallymill.sources.tables import DataLocation, read_table


def airport_degrees(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank each airport id that has flights by in-degree (arrivals) and out-degree (departures).

    One id can map to several airports, so ``names`` concatenates all their codes with ``|``.
    """
    graph = route_graph(spark, data)
    ranked = rank_by_degree(degrees(graph.edges), "in_degree", "in_rank")
    ranked = rank_by_degree(ranked, "out_degree", "out_rank")
    codes = array_join(sort_array(collect_set("name")), "|")
    names = graph.vertices.dropna(subset="name").groupBy("id").agg(codes.alias("names"))
    return ranked.join(names, "id", "left").select(
        "id", "names", *DEGREE_COLUMNS, "in_rank", "out_rank"
    )


def route_frequencies(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate flights into one weighted edge per airport pair and direction."""
    n_flight_numbers = count_distinct("flight_number").alias("n_flight_numbers")
    return aggregate_parallel_edges(read_table(spark, data, "routes"), n_flight_numbers)


def airport_pagerank(
    spark: SparkSession,
    data: DataLocation,
    *,
    reset: float = RESET_PROBABILITY,
    iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Rank airports by PageRank, with edges weighted by flight count."""
    return pagerank(route_graph(spark, data), reset, iterations)


def airport_hops(
    spark: SparkSession, data: DataLocation, *, hub: str | None = None
) -> DataFrame:
    """Compute the minimum hop count to each airport from ``hub`` (default: the busiest airport)."""
    return hop_counts(route_graph(spark, data), hub).withColumnRenamed("source", "hub")


def route_graph(spark: SparkSession, data: DataLocation) -> Graph:
    """Build a graph with airports as vertices and flight legs as edges."""
    return Graph(read_table(spark, data, "airports"), read_table(spark, data, "routes"))
