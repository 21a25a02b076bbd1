"""Synthetic data generators and brute-force reference implementations for the operator tests."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.llm.blocks import TILE_NODES
from tallymill.llm.postings import SHARD_POSTINGS
from tallymill.llm.union_find import LINKS_PER_TASK
from tests.support import LARGE_DATA_CONF, frame

# Forces salted joins, many tiles and multi-level union-find on inputs of a few hundred rows.
FORCE_SHARDING_CONF = LARGE_DATA_CONF | {
    TILE_NODES.key: "4",
    SHARD_POSTINGS.key: "200",
    LINKS_PER_TASK.key: "100",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "draw",
    "size",
    "node",
    "check",
    "first",
    "rank",
    "document",
    "score",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return frame(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with internal ones, each set to its own name."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in (*CONFLICTING_COLUMNS, "a.b", *extra_columns)
        )
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding)`` rows."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with the diagonal set to ``-inf``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random lowercase strings to use as words."""
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` of them replaced at random."""
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = random_words(rng, 1)[0]
    return edited


def brute_force_components(
    nodes: Sequence, is_linked: Callable[..., bool]
) -> dict[Hashable, Hashable]:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(nodes, 2):
        if components[a] is not components[b] and is_linked(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )
