"""Embedding validation, normalization and cosine similarity."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import to_matrix

_VALID_VECTOR_CONDITION = """
    vec_id IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(vector, x -> x <> 0)"""


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return valid ``embeddings(vec_id, embedding)`` as ``(vec_id, vector)`` in double precision.

    Drops null ids, null or zero vectors, and vectors with null or non-finite elements. Duplicate
    ids keep the lexicographically smallest vector. Vectors may have different dimensions.
    """
    df = embeddings.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS ARRAY<DOUBLE>) vector"
    )
    return (
        df.filter(_VALID_VECTOR_CONDITION)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def per_dimension(
    function: Callable[[np.ndarray], pa.Array], vectors: pa.Array
) -> pa.Array:
    """Group vectors into matrices by dimension and apply ``function``, preserving row order."""
    dims = vectors.value_lengths().to_numpy()
    groups = [np.flatnonzero(dims == dim) for dim in np.unique(dims)]
    results = pa.concat_arrays(
        [function(to_matrix(vectors.take(indices))) for indices in groups]
    )
    return results.take(np.argsort(np.concatenate(groups)))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of vectors scaled with ``rescale_vectors``.

    Unlike a matrix product, this gives identical rounding for identical rows.
    """
    return (a * b).sum(axis=-1) / np.sqrt((a * a).sum(axis=-1) * (b * b).sum(axis=-1))
