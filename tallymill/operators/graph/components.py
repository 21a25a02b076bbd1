"""Connected components by iterative graph contraction.

In each iteration, every vertex picks the lowest-hashing of itself and its neighbours as its leader,
and edges are remapped to the leaders. The graph shrinks by a constant factor in expectation, so the
number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallymill.operators.graph.indexed import IndexedGraph
from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.joins import (
    fits_broadcast,
    chain_lookup_joins,
    lookup_join,
    materialize_unless_small,
)
from tallymill.scratch import materialize, scratch_scope


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, size)``, labelling weakly connected components by lowest id."""
    with scratch_scope(graph.edges.sparkSession) as scope:
        return scope.keep(_compute_components(IndexedGraph.of(graph)), "components")


def _compute_components(indexed: IndexedGraph) -> DataFrame:
    edges = indexed.links.select(*ENDPOINT_COLUMNS)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        edges = materialize(_contract(edges, leaders), "links")
        leader_mappings.append(leaders)

    members = _resolve_leaders(
        indexed.ids.withColumnRenamed("vertex", "leader"), leader_mappings
    )
    components = members.groupBy("leader").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    assignments = lookup_join(
        members, materialize_unless_small(components, "components"), "leader"
    )
    return assignments.select("id", "component", "size")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(vertex, leader)`` for every vertex that still has an edge."""
    src_hash, dst_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ENDPOINT_COLUMNS
    )
    candidates = edges.select(
        explode(array(*ENDPOINT_COLUMNS)).alias("vertex"),
        when(src_hash < dst_hash, col("src")).otherwise(col("dst")).alias("offer"),
        least(src_hash, dst_hash).alias("draw"),
    )
    return candidates.groupBy("vertex").agg(min_by("offer", "draw").alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = chain_lookup_joins(
        edges,
        {
            endpoint: leaders.toDF(endpoint, f"{endpoint}_leader")
            for endpoint in ENDPOINT_COLUMNS
        },
    )
    return (
        joined.filter("src_leader <> dst_leader")
        .select(least("src_leader", "dst_leader"), greatest("src_leader", "dst_leader"))
        .toDF(*ENDPOINT_COLUMNS)
        .distinct()
    )


def _resolve_leaders(df: DataFrame, leader_mappings: list[DataFrame]) -> DataFrame:
    """Apply each mapping to the ``leader`` column in order, leaving unmatched leaders unchanged.

    Mappings too large to broadcast are composed starting from the last (smallest), so each is
    shuffled only once.
    """
    if len(leader_mappings) > 1 and not fits_broadcast(leader_mappings[0]):
        leader_mappings = [_resolve_leaders(leader_mappings[0], leader_mappings[1:])]
    for leaders in leader_mappings:
        joined = lookup_join(df, leaders.toDF("leader", "moved_to"), "leader", "left")
        df = joined.withColumn("leader", coalesce("moved_to", "leader")).select(
            *df.columns
        )
    return materialize(df, "leaders")
