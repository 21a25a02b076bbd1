"""Community detection with a parallel Louvain method that applies each round's moves together.

Vertices move to the neighbouring community with the highest modularity gain. After a few rounds,
each community is contracted into one vertex of a coarser graph. This repeats until no merge
improves modularity. A final refinement on the original vertices corrects early misassignments.

Moves that improve modularity individually can reduce it when combined. Each round therefore
randomly marks every community as a source or a target, which prevents swaps, and a move's gain must
exceed the worst-case penalty from other moves involving either of its communities. As a result,
modularity never decreases. All steps are aggregations and lookup joins, so neither a high-degree
vertex nor a very large community is collected in a single task.
"""

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    nvl,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.graph.adjacency import Adjacency
from tallymill.operators.graph.neighborhoods import build_undirected_edges
from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.joins import (
    chain_lookup_joins,
    lookup_join,
    materialize_unless_small,
)
from tallymill.scratch import materialize, scratch_scope


def find_communities(graph: Graph, rounds: int = 3, seed: int = 0) -> DataFrame:
    """Return ``(id, community, size)``, labelling each community with its lowest vertex id.

    Edge direction, parallel edges, self-loops and dangling edges are ignored. Disconnected vertices
    never share a community. The result depends on ``seed``, but not on the partitioning.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, not {rounds}")
    with scratch_scope(graph.edges.sparkSession) as scope:
        edges = build_undirected_edges(graph).selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        edges = materialize(edges.withColumn("weight", lit(1)), "links")
        round_seeds = (lit(f"{seed} {round_index}") for round_index in count())
        labels = _divide(edges, rounds, round_seeds).selectExpr(
            "vertex AS id", "community AS label"
        )

        members = (
            graph.ids()
            .join(labels, "id", "left")
            .withColumn("label", nvl("label", "id"))
        )
        members = materialize(members, "members")
        communities = members.groupBy("label").agg(
            expr("min(id) community"), expr("count(*) size")
        )
        assignments = lookup_join(
            members, materialize_unless_small(communities, "names"), "label"
        )
        return scope.keep(assignments.select("id", "community", "size"), "communities")


def _divide(edges: DataFrame, rounds: int, round_seeds: Iterator[Column]) -> DataFrame:
    """Run multilevel Louvain and return ``(vertex, degree, community)`` per non-isolated vertex."""
    total_weight = float(edges.count())
    degrees = edges.groupBy(col("src").alias("vertex")).agg(
        F.sum("weight").alias("degree")
    )
    state = materialize(degrees.withColumn("community", col("vertex")), "state")
    levels, coarse_edges = [], edges
    while _can_merge(coarse_edges, state, total_weight):
        levels.append(
            _optimize_modularity(
                coarse_edges, state, total_weight, islice(round_seeds, rounds)
            )
        )
        coarse_edges, state = _contract(coarse_edges, levels[-1])
    for finer_state in reversed(levels):
        parents = state.selectExpr("vertex AS community", "community AS merged")
        joined = lookup_join(finer_state, parents, "community")
        state = materialize(
            joined.selectExpr("vertex", "degree", "merged AS community"), "state"
        )
    return (
        _optimize_modularity(edges, state, total_weight, islice(round_seeds, rounds))
        if levels
        else state
    )


def _can_merge(edges: DataFrame, state: DataFrame, total_weight: float) -> bool:
    """Return whether any edge's weight exceeds the weight expected from its endpoint degrees."""
    degrees = {
        endpoint: state.select("vertex", "degree").toDF(endpoint, f"{endpoint}_degree")
        for endpoint in ENDPOINT_COLUMNS
    }
    exceeds_expected = col("weight") * total_weight > expr(
        "double(src_degree) * dst_degree"
    )
    return not chain_lookup_joins(edges, degrees).filter(exceeds_expected).isEmpty()


def _contract(edges: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract each community into one vertex and return the new edges and initial state."""
    lookups = {
        endpoint: state.select("vertex", "community").toDF(endpoint, f"{endpoint}_home")
        for endpoint in ENDPOINT_COLUMNS
    }
    coarse_edges = chain_lookup_joins(edges, lookups).filter("src_home <> dst_home")
    coarse_edges = (
        coarse_edges.groupBy("src_home", "dst_home")
        .sum("weight")
        .toDF(*ENDPOINT_COLUMNS, "weight")
    )
    coarse_state = _community_volumes(state).selectExpr(
        "community AS vertex", "volume AS degree", "community"
    )
    return materialize(coarse_edges, "links"), materialize(coarse_state, "state")


def _optimize_modularity(
    edges: DataFrame,
    state: DataFrame,
    total_weight: float,
    round_seeds: Iterator[Column],
) -> DataFrame:
    """Run one round of local moves per seed and return the updated state."""
    with scratch_scope(edges.sparkSession) as scope, Adjacency(edges) as adjacency:
        for round_index, round_seed in enumerate(round_seeds):
            state = materialize(state, "state") if round_index else state
            moves = _select_safe_moves(
                materialize(
                    _propose_moves(adjacency, state, total_weight, round_seed), "wishes"
                )
            )
            joined = state.join(moves, "vertex", "left")
            state = joined.selectExpr(
                "vertex", "degree", "nvl(target, community) AS community"
            )
        return scope.keep(state, "state")


def _propose_moves(
    adjacency: Adjacency, state: DataFrame, total_weight: float, round_seed: Column
) -> DataFrame:
    """Propose the best target community for each vertex in a source community.

    Returns ``(vertex, degree, community, gain, target)``. ``gain`` is the modularity increase if no
    other vertex moves, scaled by ``total_weight ** 2 / 2``.
    """

    def is_source(community_col: str) -> Column:
        return xxhash64(round_seed, community_col) < 0

    with_volumes = lookup_join(
        state,
        materialize_unless_small(_community_volumes(state), "volumes"),
        "community",
    )
    messages = with_volumes.selectExpr(
        "vertex", "community AS target", "volume AS target_volume"
    )
    candidates = adjacency.step(
        messages, expr("sum(weight) weight"), per=["target", "target_volume"]
    )
    candidates = lookup_join(
        materialize_unless_small(candidates, "offers"),
        with_volumes.filter(is_source("community")),
        "vertex",
    )

    insertion_gain = col("weight") * total_weight - expr(
        "double(degree) * target_volume"
    )
    best_moves = candidates.groupBy("vertex", "degree", "community", "volume").agg(
        F.max(
            when(~is_source("target"), struct(insertion_gain.alias("pull"), "target"))
        ).alias("best"),
        expr("sum(IF(target = community, weight, 0)) AS inside"),
    )
    removal_cost = col("inside") * total_weight - expr(
        "double(degree) * (volume - degree)"
    )
    gain = (col("best.pull") - removal_cost).alias("gain")
    return best_moves.select(
        "vertex", "degree", "community", gain, "best.target"
    ).filter("gain > 0")


def _select_safe_moves(proposals: DataFrame) -> DataFrame:
    """Return ``(vertex, target)`` for moves guaranteed to improve modularity when applied together.

    Two moves lose at most the product of their degrees per shared community. A move is safe if its
    gain covers that penalty for all other moves. A move with the highest gain in both of its
    communities can therefore skip the check, so at least one proposal is always accepted.
    """
    community_cols = ("community", "target")
    move_stats = proposals.select(
        "*", explode(array(*community_cols)).alias("end")
    ).groupBy("end")
    move_stats = move_stats.agg(
        F.sum("degree").alias("load"), expr("max((gain, vertex)).vertex best")
    )
    move_stats = materialize_unless_small(move_stats, "traffic")
    lookups = {
        key: move_stats.toDF(key, f"{key}_load", f"{key}_best")
        for key in community_cols
    }
    exceeds_penalty = (
        "gain > double(degree) * (community_load + target_load - 2 * degree)"
    )
    is_best = "vertex = community_best AND vertex = target_best"
    return (
        chain_lookup_joins(proposals, lookups)
        .filter(f"{exceeds_penalty} OR {is_best}")
        .select("vertex", "target")
    )


def _community_volumes(state: DataFrame) -> DataFrame:
    return state.groupBy("community").agg(F.sum("degree").alias("volume"))
