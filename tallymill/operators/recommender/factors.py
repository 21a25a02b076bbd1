"""A latent-factor model: rating = mean + user bias + movie bias + user factors . movie factors."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    least,
    lit,
    stddev_pop,
    transform,
    xxhash64,
)

from tallymill.operators.joins import chain_lookup_joins, lookup_join
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.ridge import half_steps
from tallymill.scratch import materialize, scratch_scope

# Defaults that suit users with a few dozen ratings each; denser data can support more factors.
N_FACTORS = 4
ITERATIONS = 8
PENALTY = 0.1

# Biases and factors are shrunk as if there were this many additional ratings, all exactly average.
# Otherwise movies with one or two high ratings would dominate every user's recommendations.
_DAMPING = 2


@dataclass(frozen=True)
class FactorModel:
    """A fitted model, consisting of the global mean rating and two materialized factor tables.

    ``users`` holds ``(user_id, user_bias, user_factors)`` and ``movies`` holds
    ``(movie_id, movie_bias, movie_factors)``.
    """

    mean: float
    users: DataFrame
    movies: DataFrame
    n_factors: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to rows with a ``user_id`` and a ``movie_id``."""
        joined = chain_lookup_joins(
            pairs, {"user_id": self.users, "movie_id": self.movies}, "left"
        )
        return joined.select(*pairs.columns, self.prediction().alias("prediction"))

    def prediction(self) -> Column:
        """Return the predicted rating for rows joined to both tables.

        An unknown user or movie is treated as average.
        """
        terms = (col("user_bias"), col("movie_bias"), self.affinity())
        return sum((coalesce(term, lit(0.0)) for term in terms), lit(self.mean))

    def affinity(self) -> Column:
        """Return the dot product of the user and movie factors."""
        products = (
            f"user_factors[{i}] * movie_factors[{i}]" for i in range(self.n_factors)
        )
        return expr(" + ".join(products))


def fit_factor_model(
    matrix: SparseMatrix,
    n_factors: int = N_FACTORS,
    iterations: int = ITERATIONS,
    penalty: float = PENALTY,
) -> FactorModel:
    """Subtract the global mean and the damped biases, then factorize the residuals."""
    if min(n_factors, iterations) < 1 or not penalty > 0:
        raise ValueError(
            "n_factors and iterations must be at least 1, and the penalty above 0"
        )
    # Ratings are not range-checked, so fall back to the largest magnitude if their squares overflow.
    stddev_expr = least(stddev_pop("value"), F.max(F.abs("value")))
    mean, stddev = matrix.cells.agg(avg("value"), stddev_expr).fillna(0).first()
    scale = stddev or 1.0
    with scratch_scope(matrix.cells.sparkSession) as scope:
        residuals = matrix.cells.withColumn("value", col("value") - mean)
        residuals, user_biases = _remove_bias(residuals, "row")
        residuals, movie_biases = _remove_bias(residuals, "col")
        # Normalize by the standard deviation so that the same penalty suits any rating scale.
        residuals = materialize(
            residuals.withColumn("value", col("value") / scale), "residuals"
        )
        centered = matrix.narrowed_to(residuals)
        user_factors, movie_factors = _factorize(
            centered, n_factors, iterations, penalty
        )
        users = scope.keep(
            _build_factor_table("user", user_biases, user_factors, scale), "users"
        )
        movies = scope.keep(
            _build_factor_table("movie", movie_biases, movie_factors, scale), "movies"
        )
    return FactorModel(mean, users, movies, n_factors)


def _remove_bias(cells: DataFrame, axis: str) -> tuple[DataFrame, DataFrame]:
    """Subtract the row or column bias, and return the residuals and ``(id, bias, trust)``."""
    biases = cells.groupBy(axis).agg(
        expr(f"sum(value) / (count(*) + {_DAMPING}) AS bias"),
        expr(f"count(*) / (count(*) + {_DAMPING}) AS trust"),
    )
    biases = materialize(biases, "biases")
    residuals = lookup_join(cells, biases, axis).withColumn(
        "value", expr("value - bias")
    )
    return residuals.select(*cells.columns), biases.withColumnRenamed(axis, "id")


def _build_factor_table(
    prefix: str, biases: DataFrame, factors: DataFrame, scale: float
) -> DataFrame:
    shrunk_factors = transform(
        "factors", lambda factor: factor * col("trust") * math.sqrt(scale)
    )
    table = biases.join(factors, "id").select("id", "bias", shrunk_factors)
    return table.toDF(f"{prefix}_id", f"{prefix}_bias", f"{prefix}_factors")


def _factorize(
    matrix: SparseMatrix, n_factors: int, iterations: int, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Fit ``(id, factors)`` for the rows and for the columns by alternating least squares."""
    initial_factors = (xxhash64(lit(i), "id") / 2.0**63 for i in range(n_factors))
    with half_steps(matrix, n_factors, penalty) as (col_ids, fit_rows, fit_cols):
        col_factors = col_ids.withColumn("factors", array(*initial_factors))
        for _ in range(iterations):
            row_factors = fit_rows(col_factors)
            col_factors = fit_cols(row_factors)
    return row_factors.select("id", "factors"), col_factors.select("id", "factors")
