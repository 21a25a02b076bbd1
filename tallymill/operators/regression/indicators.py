"""Ordinary least squares with an intercept, on the sparse vectors of a ``FeatureEncoder``.

The highest-cardinality column is *absorbed* as a fixed effect: each of its categories gets its own
intercept, and the other features are demeaned within those groups before fitting. The fit is exact
by the Frisch-Waugh-Lovell theorem. Spark aggregates a small system of normal equations for the
other features, NumPy solves it, and the intercepts are computed as a DataFrame of any size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from tallymill.functions.columns import array_literal
from tallymill.operators.joins import chain_lookup_joins
from tallymill.operators.regression.encoding import FeatureEncoder
from tallymill.operators.regression.moments import Moments, compute_moments
from tallymill.scratch import materialize

# Maximum number of features outside the absorbed column. At this size their matrix takes 128 MB.
MAX_SOLVED_FEATURES = 4_096
# Remaining variation below this fraction of a feature's total is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class IndicatorModel:
    """A linear model over numeric and one-hot encoded features.

    Holds an intercept, a slope per numeric column, and a ``(position, weight)`` table for the
    indicators. All are zero if the training set was empty.
    """

    encoder: FeatureEncoder
    intercept: float
    slopes: list[float]
    weights: DataFrame

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Categories not seen in training contribute zero."""
        indices = range(
            len(self.slopes), len(self.slopes) + len(self.encoder.categorical)
        )
        keyed = encoded.withColumns({f"_key{i}": col("positions")[i] for i in indices})
        lookups = {
            f"_key{i}": self.weights.toDF(f"_key{i}", f"_term{i}") for i in indices
        }
        terms = [
            col("feature_values")[i] * slope for i, slope in enumerate(self.slopes)
        ]
        terms += [zeroifnull(f"_term{i}") for i in indices]
        prediction = sum(terms, lit(self.intercept)).alias("prediction")
        return chain_lookup_joins(keyed, lookups, "left").select(
            *encoded.columns, prediction
        )


def fit_with_indicators(
    train: DataFrame, encoder: FeatureEncoder, label_col: str
) -> IndicatorModel:
    """Fit a model of ``label_col`` on rows that ``encoder`` was fitted on and has transformed."""
    n_numeric = len(encoder.numeric)
    columns = [*encoder.numeric, label_col]
    absorbed = max(encoder.blocks, key=len, default=range(0))
    width = encoder.n_features - len(absorbed)
    if width > MAX_SOLVED_FEATURES:
        raise ValueError(
            f"one categorical column may have any number of values, but the other features number "
            f"{width}, which is more than {MAX_SOLVED_FEATURES}"
        )
    train = train.dropna(subset=columns)
    if (moments := compute_moments(train, columns)) is None:
        empty_weights = encoder.vocabulary.selectExpr("position", "0D AS weight").limit(
            0
        )
        return IndicatorModel(encoder, 0.0, [0.0] * n_numeric, empty_weights)

    # Centre on the rounded mean so that sums of integer values stay exact.
    centre = np.rint(moments.mean)
    cells = materialize(
        _sum_cells(train, columns, centre, absorbed, width), "regression-cells"
    )
    coefficients, means = _solve_within_groups(cells, moments, centre, width)
    centred_intercept = means[-1] - coefficients @ means[:-1]
    weights = _indicator_weights(
        cells, coefficients, centred_intercept, n_numeric, absorbed
    )
    intercept = centred_intercept + centre[-1] - coefficients[:n_numeric] @ centre[:-1]
    return IndicatorModel(
        encoder, float(intercept), coefficients[:n_numeric].tolist(), weights
    )


def _sum_cells(
    train: DataFrame,
    columns: list[str],
    centre: np.ndarray,
    absorbed: range,
    width: int,
) -> DataFrame:
    """Aggregate to one ``(group, n, sums)`` row per cell (combination of categories).

    ``sums`` is a sparse vector of ``(i, x)`` entries. Its indices skip the absorbed features, and
    the label comes last.
    """
    indicators = expr(
        f"slice(positions, {len(columns)}, size(positions)) AS indicators"
    )
    numeric_indices = [*range(len(columns) - 1), width]
    totals = (
        struct(lit(i).alias("i"), F.sum(col(name) - offset).alias("x"))
        for i, name, offset in zip(
            numeric_indices, columns, centre.tolist(), strict=True
        )
    )
    cells = train.groupBy(indicators).agg(
        count("*").alias("n"), array(*totals).alias("dense")
    )
    is_absorbed = f"p >= {absorbed.start} AND p < {absorbed.stop}"
    entry = (
        f"struct(IF(p < {absorbed.start}, p, p - {len(absorbed)}) AS i, double(n) AS x)"
    )
    return cells.selectExpr(
        f"get(filter(indicators, p -> {is_absorbed}), 0) AS group",
        "n",
        f"dense || transform(filter(indicators, p -> NOT ({is_absorbed})), p -> {entry}) AS sums",
    )


def _solve_within_groups(
    cells: DataFrame, moments: Moments, centre: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-absorbed features' coefficients, and the means of those features and the label."""
    total, between = _outer_products(cells, width)
    means = total.diagonal() / moments.n
    # Cell sums are exact for products involving an indicator, but not for two numeric columns.
    numeric_indices = [*range(len(centre) - 1), width]
    means[numeric_indices] = moments.mean - centre
    offset = moments.n * np.outer(means[numeric_indices], means[numeric_indices])
    total[np.ix_(numeric_indices, numeric_indices)] = moments.scatter + offset

    sum_squares = total.diagonal()[:-1]
    scale = np.sqrt(np.where(sum_squares > 0, sum_squares, np.inf))
    within = total - between
    eigvals, eigvecs = np.linalg.eigh(within[:-1, :-1] / np.outer(scale, scale))
    eigvecs = eigvecs[:, eigvals > _SINGULARITY_TOLERANCE]
    eigvals = eigvals[eigvals > _SINGULARITY_TOLERANCE]
    return eigvecs @ (within[-1, :-1] / scale @ eigvecs / eigvals) / scale, means


def _outer_products(cells: DataFrame, width: int) -> np.ndarray:
    """Return two matrices: ``sums * sums' / n`` summed over cells, and summed over groups."""
    groups = (
        cells.select("group", "n", inline("sums"))
        .groupBy("group", "i")
        .agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        .groupBy("group")
        .agg(F.max("n").alias("n"), collect_list(struct("i", "x")).alias("sums"))
    )
    combined = cells.withColumn("kind", lit(0)).unionByName(
        groups.withColumn("kind", lit(1))
    )
    products = (
        combined.selectExpr("*", "explode(sums) AS a")
        .selectExpr("kind", "n", "a", "explode(sums) AS b")
        .filter("a.i <= b.i")
        .groupBy("kind", col("a.i").alias("i"), col("b.i").alias("j"))
        .agg(expr("sum(a.x / n * b.x)"))
    )
    kind, i, j, value = (column.to_numpy() for column in products.toArrow().columns)
    matrices = np.zeros((2, width + 1, width + 1))
    matrices[kind, i, j] = matrices[kind, j, i] = value
    return matrices


def _indicator_weights(
    cells: DataFrame,
    coefficients: np.ndarray,
    level: float,
    n_numeric: int,
    absorbed: range,
) -> DataFrame:
    """Combine the solved indicator weights with the fixed effects of the absorbed categories.

    A category's fixed effect is its mean residual minus ``level``, the centred intercept.
    """
    factors = array_literal([*(-coefficients).tolist(), 1.0], "DOUBLE")
    residual = aggregate(
        "sums", lit(0.0), lambda acc, entry: acc + factors[entry.i] * entry.x
    )
    fixed_effects = (
        cells.dropna(subset="group")
        .groupBy("group")
        .agg(F.sum(residual) / F.sum("n") - level)
    )
    exploded = posexplode(array_literal(coefficients.tolist(), "DOUBLE")).alias(
        "i", "weight"
    )
    solved = (
        cells.sparkSession.range(1, numPartitions=1)
        .select(exploded)
        .filter(f"i >= {n_numeric}")
    )
    position = f"IF(i < {absorbed.start}, i, i + {len(absorbed)}) AS position"
    return materialize(
        solved.selectExpr(position, "weight").union(fixed_effects), "weights"
    )
