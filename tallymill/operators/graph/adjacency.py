"""Prepare edges once for reuse in iterative graph algorithms."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame

from tallymill.operators.graph.property_graph import ENDPOINT_COLUMNS
from tallymill.operators.joins import (
    SALT_COLUMN,
    fits_broadcast,
    hot_keys,
    replicate_for_salts,
    add_salt,
)


class Adjacency:
    """Context manager for joining vertex state to outgoing edges without reshuffling the edges.

    Small edge tables are broadcast. Larger ones are partitioned by source, sorted and cached, so
    each step shuffles only its messages. Lost partitions are recomputed from the materialized
    table. Edges of high-degree vertices are salted, and their state is replicated for each salt.
    """

    def __init__(self, edges: DataFrame):
        """``edges`` must have ``src`` and ``dst`` columns and be read from materialized tables."""
        self._links = edges = edges.dropna(subset=ENDPOINT_COLUMNS).withColumnRenamed(
            "dst", "vertex"
        )
        self._keys, self._hubs = ["src"], None
        self._strategy = "broadcast" if fits_broadcast(edges) else "merge"
        if self._strategy == "broadcast":
            return
        if (hubs := hot_keys(edges, ["src"])) is not None:
            self._keys = ["src", SALT_COLUMN]
            self._hubs = hubs
            edges = add_salt(edges, ["src"], hubs)
        self._links = (
            edges.repartition(*self._keys).sortWithinPartitions(*self._keys).persist()
        )

    def step(
        self,
        state: DataFrame,
        *aggregates: Column,
        per: Sequence[str] = (),
        few: bool = False,
    ) -> DataFrame:
        """Send each ``vertex``'s state along its outgoing edges and aggregate by destination.

        ``aggregates`` can reference edge columns and the source vertex's state. ``per`` lists
        additional grouping columns. Set ``few`` to broadcast ``state`` when it is small.
        """
        state = state.withColumnRenamed("vertex", "src")
        if self._hubs is not None:
            state = replicate_for_salts(state, ["src"], self._hubs)
        if few:
            messages = state.hint("broadcast").join(self._links, self._keys)
        else:
            messages = state.join(self._links.hint(self._strategy), self._keys)
        return messages.groupBy("vertex", *per).agg(*aggregates)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()
