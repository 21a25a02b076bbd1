"""Sufficient statistics for least squares.

Spark aggregates the rows in one pass into a matrix whose size depends only on the feature count.
Statistics of disjoint row sets can be merged, so one pass covers all cross-validation folds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop, lit

# Relative thresholds below which a standard deviation or eigenvalue is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The count, means and centred cross-products of the features and label, with the label last."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        between = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n, self.mean + delta * (other.n / n), self.scatter + other.scatter + between
        )

    def solve(self) -> tuple[float, np.ndarray]:
        """Return the ordinary least squares intercept and coefficients.

        If features are constant or collinear, this is the solution whose standardised
        coefficients have the minimum norm.
        """
        whitening = self.whitening()
        coefficients = whitening @ (self.scatter[-1, :-1] @ whitening)
        return float(self.mean[-1] - coefficients @ self.mean[:-1]), coefficients

    def whitening(self) -> np.ndarray:
        """Return a matrix that maps the centred features to an orthonormal basis of their span."""
        sum_squares = np.diag(self.scatter)[:-1]
        has_variance = (
            sum_squares > self.n * (_VARIANCE_TOLERANCE * self.mean[:-1]) ** 2
        )
        scale = np.sqrt(np.where(has_variance, sum_squares, np.inf))
        eigvals, eigvecs = np.linalg.eigh(
            self.scatter[:-1, :-1] / np.outer(scale, scale)
        )
        is_nonzero = eigvals > _SINGULARITY_TOLERANCE
        return eigvecs[:, is_nonzero] / np.outer(scale, np.sqrt(eigvals[is_nonzero]))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over rows with no missing ``columns``, or return None if there are none."""
    return compute_moments_by_group(df, columns, lit(0)).get(0)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: Column
) -> dict[Any, Moments]:
    """Compute moments for each value of ``group_col``, which should have low cardinality."""
    upper_indices = np.triu_indices(len(columns))
    group_stats = (
        df.dropna(subset=list(columns))
        .groupBy(group_col.alias("group"))
        .agg(
            count("*"),
            array(*(avg(name) for name in columns)),
            array(*(covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))),
        )
    )
    result = {}
    for key, n, mean, covariances in group_stats.collect():
        scatter = np.zeros((len(columns), len(columns)))
        scatter[upper_indices] = scatter.T[upper_indices] = n * np.array(covariances)
        result[key] = Moments(n, np.array(mean), scatter)
    return result
