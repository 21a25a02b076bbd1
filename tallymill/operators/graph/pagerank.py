"""PageRank on the distinct vertices of a graph and the edges between them.

Each iteration sets a vertex's value to its restart value plus ``1 - reset`` times its incoming
contributions. A vertex splits its value evenly across its out-edges, so parallel edges add weight
and sink vertices contribute nothing. Values are normalized once, at the end.
"""

from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, try_divide, when

from tallymill.operators.graph.adjacency import Adjacency
from tallymill.operators.graph.indexed import IndexedGraph
from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS, Graph
from tallymill.operators.joins import fits_broadcast, chain_lookup_joins, lookup_join
from tallymill.scratch import materialize, scratch_scope

# Defaults for the random walk's restart probability and the number of iterations.
RESET_PROBABILITY = 0.01
DEFAULT_ITERATIONS = 20

_STEPS_PER_CHECKPOINT = 10


def pagerank(
    graph: Graph, reset: float = RESET_PROBABILITY, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``(id, pagerank)`` after exactly ``iterations`` steps from 1, normalized to mean 1."""
    indexed = IndexedGraph.of(graph)
    initial_state = _initialize_state(indexed, lit(1.0), reset)
    with _build_transitions(
        indexed, initial_state, restart=reset * col("value")
    ) as transitions:
        return _normalize_ranks(
            indexed,
            _run_power_iterations(transitions, initial_state, iterations),
            avg("value"),
        )


def ranked_graph(
    graph: Graph, reset: float = RESET_PROBABILITY, iterations: int = DEFAULT_ITERATIONS
) -> Graph:
    """Add ``pagerank`` to each vertex and ``weight`` to each edge, preserving other attributes.

    An edge's weight is the reciprocal of its source's out-degree. Dangling edges are dropped.
    """
    ranks = materialize(pagerank(graph, reset, iterations), "ranks")
    valid_edges = chain_lookup_joins(
        graph.edges,
        {endpoint: ranks.select("id").toDF(endpoint) for endpoint in ENDPOINT_COLUMNS},
        "semi",
    )
    valid_edges = materialize(
        valid_edges.select(*graph.edges.columns).drop("weight"), "edges"
    )
    weights = materialize(
        valid_edges.groupBy("src").agg(expr("1 / count(*) AS weight")), "weights"
    )
    vertices = graph.vertices.drop("pagerank").join(ranks, "id")
    return Graph(vertices, lookup_join(valid_edges, weights, "src"))


def personalized_pagerank(
    graph: Graph,
    source: Any = None,
    reset: float = RESET_PROBABILITY,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``(id, pagerank)`` for random walks that start and restart at ``source``.

    Ranks are normalized to sum to 1, and unreached vertices get 0. The source defaults to the
    vertex with the highest out-degree.
    """
    indexed = IndexedGraph.of(graph)
    _, source_index = indexed.find_source(source)
    initial_state = _initialize_state(
        indexed, (col("vertex") == source_index).cast("double"), reset
    )
    with _build_transitions(
        indexed, initial_state, restart=reset * col("value")
    ) as transitions:
        return _normalize_ranks(
            indexed,
            _run_power_iterations(transitions, initial_state, iterations),
            F.sum("value"),
        )


def converged_pagerank(
    graph: Graph, reset: float = 0.15, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(id, pagerank)`` with each value within a relative ``tolerance`` of the fixed point.

    Each vertex tracks its propagated ``value`` separately from its residual, ``pending``. Only
    residuals above a threshold are pushed, so converged parts of the graph send no messages.
    The fixed point results from fully propagating a residual of ``reset`` from every vertex. Once
    no residual exceeds a given fraction of ``reset``, that fraction also bounds the relative error.
    """
    if not 1e-9 <= tolerance < 1:
        raise ValueError(
            f"tolerance must be at least 1e-9 and below 1, not {tolerance}"
        )
    if reset <= 0:
        raise ValueError("PageRank only settles if reset is above 0")
    indexed = IndexedGraph.of(graph)
    initial_state = _initialize_state(indexed, lit(float(reset)), reset)
    max_residual = reset * tolerance / (1 + tolerance)
    with scratch_scope(initial_state.sparkSession) as scope:
        edges = lookup_join(
            indexed.links, initial_state.selectExpr("vertex AS src", "rate"), "src"
        )
        edges = materialize(
            edges.selectExpr(*ENDPOINT_COLUMNS, "n * rate AS weight"), "weighted-links"
        )
        state = initial_state.selectExpr("vertex", "0D AS value", "value AS pending")
        with Adjacency(edges) as adjacency:
            while not state.filter(col("pending") > max_residual).isEmpty():
                # This floor keeps the total a vertex retains over a batch within max_residual.
                state = _push_residuals(
                    adjacency, state, floor=max_residual / (_STEPS_PER_CHECKPOINT + 1)
                )
        state = scope.keep(
            state.selectExpr("vertex", "value + pending AS value"), "pagerank"
        )
    return _normalize_ranks(indexed, state, avg("value"))


def _initialize_state(
    graph: IndexedGraph, initial_value: Column, reset: float
) -> DataFrame:
    """Build the initial ``(vertex, value, rate)``. Each out-edge contributes ``rate * value``."""
    if not 0 <= reset <= 1:
        raise ValueError(f"reset must lie between 0 and 1, not {reset}")
    rate = coalesce((1 - reset) / col("out_edges"), lit(0.0))
    state = graph.out_edges().select(
        "vertex", initial_value.alias("value"), rate.alias("rate")
    )
    return materialize(state, "pagerank")


def _build_transitions(
    graph: IndexedGraph, initial_state: DataFrame, restart: Column
) -> Adjacency:
    """Build the adjacency, adding a self-loop that carries each vertex's restart value and rate.

    The self-loops avoid a second join, against the vertices, in every iteration.
    """
    self_loops = initial_state.select("vertex", "vertex", restart, "rate")
    self_loops = self_loops.toDF("src", "dst", "restart", "own_rate")
    return Adjacency(graph.links.unionByName(self_loops, allowMissingColumns=True))


def _run_power_iterations(
    transitions: Adjacency, state: DataFrame, iterations: int
) -> DataFrame:
    if iterations < 0:
        raise ValueError(
            f"the number of iterations cannot be negative, but is {iterations}"
        )
    value = expr("sum(coalesce(restart, n * rate * value)) AS value")
    rate = expr("max(own_rate) AS rate")
    for batch in batched(range(iterations), _STEPS_PER_CHECKPOINT):
        for _ in batch:
            state = transitions.step(state, value, rate)
        state = materialize(state, "pagerank")
    return state


def _push_residuals(adjacency: Adjacency, state: DataFrame, floor: float) -> DataFrame:
    """Run one batch of push iterations and return the updated ``(vertex, value, pending)``.

    Only residuals above ``floor`` are propagated. The rest are retained and summed at the end.
    """
    is_active = col("pending") > floor
    updated_value = col("value") + when(is_active, col("pending")).otherwise(0.0)
    retained_residual = when(is_active, 0.0).otherwise(col("pending"))
    incoming_residual = expr("sum(weight * pending) AS pending")
    partial_states = []
    for _ in range(_STEPS_PER_CHECKPOINT):
        partial_states.append(
            state.withColumns({"value": updated_value, "pending": retained_residual})
        )
        active_vertices = state.filter(is_active).select("vertex", "pending")
        contributions = adjacency.step(
            active_vertices, incoming_residual, few=fits_broadcast(state)
        )
        state = materialize(contributions, "inflow").withColumn("value", lit(0.0))
    sums = (F.sum(name).alias(name) for name in ("value", "pending"))
    combined = reduce(DataFrame.unionByName, partial_states, state)
    return materialize(combined.groupBy("vertex").agg(*sums), "pagerank")


def _normalize_ranks(
    graph: IndexedGraph, state: DataFrame, divisor_agg: Column
) -> DataFrame:
    normalized = try_divide("value", state.agg(divisor_agg).scalar())
    return graph.by_id(state.select("vertex", normalized.alias("pagerank")))
