"""Regression metrics and cross-validation. Undefined metrics are null."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallymill.functions.splits import assign_fold
from tallymill.operators.regression.linear import LinearModel
from tallymill.operators.regression.moments import compute_moments_by_group


def error_metrics(label_col: str, prediction_col: str) -> tuple[Column, Column]:
    """Return ``mae`` and ``rmse`` aggregates over the rows that have a prediction."""
    error = col(label_col) - col(prediction_col)
    return avg(F.abs(error)).alias("mae"), sqrt(avg(error * error)).alias("rmse")


def regression_metrics(
    label_col: str, prediction_col: str
) -> tuple[Column, Column, Column]:
    """Return ``mae``, ``rmse`` and ``r2`` aggregates over the rows that have a prediction."""
    error = col(label_col) - col(prediction_col)
    scored_label = when(error.isNotNull(), col(label_col))
    # Compare min and max: merging partial variances of a constant may not give exactly zero.
    variance = when(F.min(scored_label) < F.max(scored_label), var_pop(scored_label))
    r2 = 1 - try_divide(avg(error * error), variance)
    return *error_metrics(label_col, prediction_col), r2.alias("r2")


def cross_validate(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], label_col: str, folds: int
) -> DataFrame:
    """Run k-fold cross-validation of a linear model and return ``(fold, n, mae, rmse)``.

    Takes two passes regardless of the number of folds: one to fit all models and one to score.
    """
    with_folds = df.withColumn("fold", assign_fold(key_col, folds=folds))
    moments_by_fold = compute_moments_by_group(
        with_folds, [*feature_cols, label_col], col("fold")
    )

    def fit_excluding_fold(test_fold: int) -> LinearModel:
        train_moments = [
            moments
            for fold, moments in sorted(moments_by_fold.items())
            if fold != test_fold
        ]
        return LinearModel.from_moments(
            feature_cols, reduce(add, train_moments) if train_moments else None
        )

    predictions = array(
        *(fit_excluding_fold(fold).prediction() for fold in range(folds))
    )
    return (
        with_folds.withColumn("prediction", get(predictions, "fold"))
        .groupBy("fold")
        .agg(count("*").alias("n"), *error_metrics(label_col, "prediction"))
    )
