"""Ordinary least squares with an intercept, on numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regr_count, regr_intercept, regr_slope, when

from tallymill.operators.regression.moments import Moments, compute_moments

TERMS_SCHEMA = "term STRING, coefficient DOUBLE"

# A per-group intercept or slope this close to zero is rounding error and reported as zero.
_ZERO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column.

    If the training set was empty, the intercept is None and there are no coefficients.
    """

    intercept: float | None
    coefficients: dict[str, float]

    @classmethod
    def from_moments(
        cls, feature_cols: Sequence[str], moments: Moments | None
    ) -> "LinearModel":
        """Fit the model from the moments of the features and the label."""
        if moments is None:
            return cls(None, {})
        intercept, coefficients = moments.solve()
        return cls(intercept, dict(zip(feature_cols, coefficients.tolist())))

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "LinearModel":
        """Rebuild a model from the DataFrame returned by ``terms``."""
        values = {row.term: row.coefficient for row in terms.collect()}
        return cls(values.pop("intercept", None), dict(sorted(values.items())))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls.from_terms(spark.read.schema(TERMS_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's terms as Parquet to ``path``, which must not exist yet."""
        self.terms(spark).write.parquet(path)

    def prediction(self) -> Column:
        """Return the prediction as a column expression, usable in batch and streaming queries."""
        terms = (col(name) * value for name, value in self.coefficients.items())
        return sum(terms, lit(self.intercept).cast("double"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null if the training set was empty."""
        return df.withColumn("prediction", self.prediction())

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return ``(term, coefficient)`` rows, with the intercept as the term ``intercept``."""
        values = {"intercept": self.intercept, **self.coefficients}
        columns = (
            lit(value).cast("double").alias(term) for term, value in values.items()
        )
        wide = spark.range(1, numPartitions=1).select(*columns)
        return wide.unpivot([], wide.columns, "term", "coefficient").dropna()


def fit_linear(
    train: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Regress ``label_col`` on ``feature_cols`` in a single pass over the data."""
    return LinearModel.from_moments(
        feature_cols, compute_moments(train, [*feature_cols, label_col])
    )


def fit_line_per_group(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress ``y`` on ``x`` within each group that has at least two distinct ``x`` values.

    Returns ``(*group_cols, n, intercept, slope)``. Uses built-in aggregates, so a group's rows are
    never collected into a single task.
    """
    fits = df.groupBy(*group_cols).agg(
        regr_count(y, x).alias("n"),
        _snap_to_zero(regr_intercept(y, x)).alias("intercept"),
        _snap_to_zero(regr_slope(y, x)).alias("slope"),
        (F.min(x) < F.max(x)).alias("determined"),
    )
    return fits.filter("determined").drop("determined")


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
