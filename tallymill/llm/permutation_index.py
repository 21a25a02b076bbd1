"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a fixed set of pivots in a similar order. Each vector is represented by its
nearest pivots and added, with their ranks, to those pivots' posting lists. A query reads only the
posting lists of its own nearest pivots, which gives its Spearman footrule distance to every vector,
and computes exact cosine similarity only for the closest (Amato and Savino, "Approximate Similarity
Search in Metric Spaces using Inverted Files", 2008).

The index is hash-partitioned by id into shards, each with its own inverted index, so hot pivots and
duplicate vectors cannot overload a task. Each block of queries is searched against every shard.
Each dimension has its own pivots and index, because cosine similarity requires equal dimensions.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallymill.llm.arrays import from_matrix, lengths_to_offsets, ranges, to_matrix
from tallymill.llm.batches import map_slices
from tallymill.llm.model_files import read_model, write_model
from tallymill.llm.vectors import (
    cosine_similarities,
    per_dimension,
    rescale_vectors,
    l2_normalize,
    filter_valid_vectors,
)
from tallymill.llm.workspace import spread, workspace
from tallymill.operators.ranking import top_k_per_group
from tallymill.scratch import materialize

_SAMPLE_PER_PIVOT = 4
_COMPONENTS_PER_SLICE = 1 << 17
# Below this footrule distance, the order of the pivots says little about which vector is nearer.
_MIN_PIVOT_SEPARATION = 0.25
_NEIGHBOURS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class PermutationIndex:
    """Unit ``pivots`` by dimension, and materialized ``entries(shard, vec_id, vector, order)``."""

    pivots: dict[int, np.ndarray]
    entries: DataFrame
    n_shards: int
    shard_size: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 1024,
        depth: int = 48,
        shard_size: int = 8192,
    ) -> "PermutationIndex":
        """Index each vector that passes ``filter_valid_vectors`` by its ``depth`` nearest pivots.

        Each dimension's pivots are the most diverse vectors in a sample of up to ``4 * n_pivots``.
        """
        if min(n_pivots, depth, shard_size) < 1:
            raise ValueError("n_pivots, depth and shard_size must be at least 1")
        with workspace(embeddings.sparkSession) as scope:
            vectors = materialize(filter_valid_vectors(embeddings), "vectors")
            counts = dict(vectors.groupBy(_dimension()).count().collect())
            n_shards = max(-(-max(counts.values(), default=0) // shard_size), 1)
            pivots = {
                dim: _choose_pivots(vectors.filter(_dimension() == dim), n_pivots)
                for dim in counts
            }
            entries = vectors.select(
                _hash_partition_id(n_shards).alias("shard"),
                "*",
                _nearest_pivots(pivots, depth),
            )
            return cls(
                pivots, scope.keep(entries, "permutations"), n_shards, shard_size
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        """Load an index written by ``save``."""
        layout = read_model(spark, f"{path}/layout", "permutation index")
        pivot_groups = groupby(layout.pop("pivots"), len)
        pivots = {dim: np.array(list(group), np.float32) for dim, group in pivot_groups}
        entries = spark.read.parquet(f"{path}/entries")
        return cls(pivots, entries, layout["n_shards"], layout["shard_size"])

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it outlives the Spark application."""
        self.entries.write.parquet(f"{path}/entries")
        write_model(
            self.entries.sparkSession,
            f"{path}/layout",
            "permutation index",
            pivots=[
                pivot for group in self.pivots.values() for pivot in group.tolist()
            ],
            n_shards=self.n_shards,
            shard_size=self.shard_size,
        )

    def search(
        self, queries: DataFrame, k: int = 5, depth: int = 128, rerank: int = 256
    ) -> DataFrame:
        """Return each valid query's approximate top ``k`` as ``(query_id, rank, vec_id, score)``.

        The score is the exact cosine similarity, with ties broken by the smaller id. Candidates
        must have the query's dimension and a different id. A query reads the posting lists of its
        ``depth`` nearest pivots. Each shard reranks the ``rerank`` vectors with the smallest
        footrule distance, plus any ties and any vectors too close to the query for the pivots to
        distinguish.
        """
        valid_queries = filter_valid_vectors(queries).filter(
            _dimension().isin(list(self.pivots))
        )
        valid_queries = materialize(
            valid_queries.select("*", _nearest_pivots(self.pivots, depth)), "queries"
        )
        n_blocks = max(-(-valid_queries.count() // self.shard_size), 1)
        query_side = valid_queries.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", _explode_partition_ids(self.n_shards))
        index_side = self.entries.withColumn("block", _explode_partition_ids(n_blocks))
        keys = ("dimension", "shard", "block")
        sides = (
            side.withColumn("dimension", _dimension())
            for side in (query_side, index_side)
        )
        left, right = (spread(side, *keys).groupBy(*keys) for side in sides)
        n_pivots = max(map(len, self.pivots.values()), default=0)
        search = partial(_search_shard, n_pivots=n_pivots, k=k, rerank=max(rerank, k))
        candidates = left.cogroup(right).applyInArrow(
            lambda a, b: search(a, b), _NEIGHBOURS_SCHEMA
        )
        top_k = top_k_per_group(candidates, "query_id", k, desc("score"), "vec_id")
        return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


class PivotFiles:
    """One shard's inverted index, mapping each pivot to its ``(vector, position)`` postings."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self._n_vectors, self._depth = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self._members, self._positions = np.divmod(by_pivot, self._depth)
        self._lengths = np.bincount(orders.ravel(), minlength=n_pivots)
        self._starts = lengths_to_offsets(self._lengths)

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to ``order``, from 0 (identical) to 1 (disjoint).

        A pivot missing from one list is ranked just past the end of the longer list. The distance
        is the sum of the rank differences, so only shared pivots reduce it.
        """
        missing_rank = max(len(order), self._depth)
        min_depth = min(len(order), self._depth)
        postings = ranges(self._starts[order], self._lengths[order])
        query_ranks = np.repeat(np.arange(len(order)), self._lengths[order])
        weights = missing_rank - np.maximum(query_ranks, self._positions[postings])
        overlap = np.bincount(self._members[postings], weights, self._n_vectors)
        return 1 - overlap / (missing_rank - np.arange(min_depth)).sum()


def _search_shard(
    queries: pa.Table, shard: pa.Table, n_pivots: int, k: int, rerank: int
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and shard.num_rows:
        inverted_index = PivotFiles(to_matrix(shard["order"]), n_pivots)
        ids = shard["vec_id"].to_numpy()
        vectors = rescale_vectors(to_matrix(shard["vector"]))
        cutoff = min(rerank, len(ids) - 1)
        query_vectors = rescale_vectors(to_matrix(queries["vector"]))
        orders = to_matrix(queries["order"])
        for query_id, vector, order in zip(
            queries["vec_id"].to_numpy(), query_vectors, orders
        ):
            distances = inverted_index.footrule(order)
            radius = max(np.partition(distances, cutoff)[cutoff], _MIN_PIVOT_SEPARATION)
            candidates = np.flatnonzero((distances <= radius) & (ids != query_id))
            scores = cosine_similarities(vectors[candidates], vector)
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _choose_pivots(vectors: DataFrame, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of a sample, so that few are near-duplicates."""
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(_SAMPLE_PER_PIVOT * n_pivots)
        .toArrow()
    )
    points = l2_normalize(to_matrix(sample["vector"])).astype(np.float32)
    selected = []
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(min(n_pivots, len(points))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
        max_similarity[selected[-1]] = np.inf
    return points[selected]


def _nearest_pivots(pivots: dict[int, np.ndarray], depth: int) -> Column:
    """Return a column with the indices of each vector's nearest pivots, nearest first."""

    def rank_pivots(vectors: np.ndarray) -> pa.Array:
        distances = -(l2_normalize(vectors) @ pivots[vectors.shape[1]].T)
        return from_matrix(np.argsort(distances, axis=1)[:, :depth].astype(np.int32))

    rank_fn = partial(per_dimension, rank_pivots)
    return map_slices(
        rank_fn, "ARRAY<INT>", col("vector"), _COMPONENTS_PER_SLICE
    ).alias("order")


def _dimension() -> Column:
    return size("vector")


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
