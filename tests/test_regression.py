"""Tests for least-squares regression, using exact fits and dense NumPy solutions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tallymill.functions.splits import is_held_out
from tallymill.operators.regression.encoding import FeatureEncoder
from tallymill.operators.regression.evaluation import cross_validate, regression_metrics
from tallymill.operators.regression.indicators import (
    MAX_SOLVED_FEATURES,
    fit_with_indicators,
)
from tallymill.operators.regression.linear import LinearModel, fit_linear
from tallymill.plans import flight_models
from tallymill.plans.flight_models_sql import USABLE_FLIGHTS
from tests.awkward import edge_case_tables
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.support import frame, get_sample_dir

POINTS_SCHEMA = "a DOUBLE, b DOUBLE, y DOUBLE"


def test_fit_linear_recovers_coefficients_with_large_feature_offset(spark):
    grid = [(1e9 + a, float(b)) for a in range(20) for b in range(5)]
    df = frame(
        spark,
        [(a, b, 3 + 2 * (a - 1e9) - b) for a, b in grid] + [(None, 0, 9)],
        POINTS_SCHEMA,
    )
    model = fit_linear(df, ["a", "b"], "y")
    assert model.coefficients == pytest.approx({"a": 2, "b": -1}, abs=1e-6)
    metrics = model.predict(df).agg(*regression_metrics("y", "prediction")).first()
    assert metrics == pytest.approx((0, 0, 1), abs=1e-5)


def test_fit_linear_matches_spark_ml(spark):
    rng = random.Random(1)
    df = frame(
        spark, [[rng.gauss(5, 2) for _ in "aby"] for _ in range(200)], POINTS_SCHEMA
    )
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    expected = LinearRegression(labelCol="y").fit(features_df)
    model = fit_linear(df, ["a", "b"], "y")
    assert model.intercept == pytest.approx(expected.intercept)
    assert list(model.coefficients.values()) == pytest.approx(
        list(expected.coefficients)
    )


@pytest.mark.parametrize(
    "points",
    [
        [(x, 0.1, 2 * x) for x in range(30)],
        [(x, 3 * x, 2 * x) for x in range(30)],
        [(1, 2, 3)],
    ],
    ids=["constant", "collinear", "single"],
)
def test_rank_deficient_fit_predicts_exactly(spark, points):
    df = frame(spark, points, POINTS_SCHEMA)
    model = fit_linear(df, ["a", "b"], "y")
    assert max(map(abs, model.coefficients.values())) < 2.001
    assert_same_rows(
        to_tuples(model.predict(df)), [(*map(float, p), float(p[2])) for p in points]
    )


def test_undefined_metrics_are_null(spark):
    df = frame(spark, [(0.1, 0.6)] * 30, "y DOUBLE, prediction DOUBLE")
    assert_same_rows(
        to_tuples(df.agg(*regression_metrics("y", "prediction"))), [(0.5, 0.5, None)]
    )
    single_fold_df = cross_validate(
        frame(spark, [(1, 2, 3)], POINTS_SCHEMA), "a", ["b"], "y", folds=5
    )
    assert to_tuples(single_fold_df.drop("fold")) == [(1, None, None)]


@pytest.mark.parametrize(
    "model", [LinearModel(0.1, {"a": 1 / 3, "b": -2e-17}), LinearModel(None, {})]
)
def test_model_save_load_round_trip(spark, tmp_path, model):
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model


def test_pending_flights_are_scored_with_stored_model(spark, tables, tmp_path):
    path = str(tmp_path / "model")
    LinearModel(100.0, {"scheduled_minute": 1.0, "day_offset": 0.5}).save(spark, path)
    data = tables(flights=[(1, "X-1", "03/01/20", "23:00", None, "QAAA", "QBBB", None)])
    scored_df = flight_models.score_with_stored_model(spark, data, model_path=path)
    assert to_tuples(scored_df) == [(1, 1481.0)]


@pytest.mark.parametrize("share", [0.01, 0.7])
def test_split_matches_requested_train_share(spark, share):
    train_df = spark.range(-10_000, 10_000).where(~is_held_out("id", train_share=share))
    assert train_df.count() / 20_000 == pytest.approx(share, abs=0.01, rel=0.02)


def test_unseen_categories_do_not_contribute_to_predictions(spark):
    schema = "kind STRING, y DOUBLE"
    train_df = frame(spark, [("a", 1), ("a", 1), (None, 5), (None, 5)], schema)
    encoder = FeatureEncoder.fit(train_df, [], ["kind"])
    model = fit_with_indicators(encoder.transform(train_df), encoder, "y")
    test_df = encoder.transform(frame(spark, [("a", 0), (None, 0), ("new", 0)], schema))
    predictions = dict(to_tuples(model.predict(test_df).select("kind", "prediction")))
    assert predictions == pytest.approx({"a": 1, None: 5, "new": 3})


def test_high_cardinality_feature_is_fitted_exactly(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 30011) AS service",
        "id % 101 AS airport",
        "1e9 + sin(id) AS x",
    )
    df = df.selectExpr("*", "3 * (x - 1e9) + service % 17 - airport / 10 AS y")
    encoder = FeatureEncoder.fit(df, ["x"], ["service", "airport"])
    encoded_df = encoder.transform(df)
    scored_df = fit_with_indicators(encoded_df, encoder, "y").predict(encoded_df)
    assert encoder.n_features > 30_000
    assert scored_df.selectExpr("max(abs(y - prediction))").first()[0] < 1e-4


def assert_equals_dense_fit(spark, data: str, tolerance: float):
    result_pdf = (
        flight_models.flight_time_regression(spark, data)
        .toPandas()
        .sort_values("flight_id")
    )
    flights_pdf = run_sql(
        data, f"WITH {USABLE_FLIGHTS} FROM usable ORDER BY flight_id"
    ).to_pandas()
    for column in ("flight_id", "held_out", "label"):
        assert result_pdf[column].tolist() == flights_pdf[column].tolist()

    indicators = pd.get_dummies(
        flights_pdf[list(flight_models.CATEGORICAL_FEATURES)], dummy_na=True
    )
    numeric_features = flights_pdf[list(flight_models.NUMERIC_FEATURES)]
    x = np.column_stack(
        [np.ones(len(flights_pdf)), numeric_features, indicators]
    ).astype(float)
    y = flights_pdf["label"].to_numpy()
    held_out = flights_pdf["held_out"].to_numpy()
    pseudoinverse = np.linalg.pinv(x[~held_out], 1e-11)
    is_estimable = np.abs(x @ (pseudoinverse @ x[~held_out]) - x).max(axis=1) < 1e-6
    prediction = result_pdf["prediction"].to_numpy()
    assert np.isfinite(prediction).all()
    assert (
        np.abs(prediction - x @ (pseudoinverse @ y[~held_out]))[is_estimable].max()
        < tolerance
    )

    errors = (y - prediction)[held_out]
    mse = np.mean(errors**2)
    expected_metrics = [
        np.abs(errors).mean(),
        np.sqrt(mse),
        1 - mse / y[held_out].var(),
    ]
    assert np.allclose(result_pdf[["mae", "rmse", "r2"]], expected_metrics)


def test_full_model_matches_dense_fit_on_sample_data(spark, sample_data):
    assert_equals_dense_fit(spark, sample_data, tolerance=1e-4)


def test_full_model_matches_dense_fit_on_edge_cases(spark, tables, as_if_huge):
    assert_equals_dense_fit(
        spark, tables(flights=edge_case_tables()["flights"]), tolerance=1e-4
    )


def test_full_model_matches_dense_fit_at_10x_scale(spark):
    assert_equals_dense_fit(spark, get_sample_dir("sf0.1"), tolerance=1e-4)


def test_fit_rejects_two_high_cardinality_columns(spark):
    df = spark.range(MAX_SOLVED_FEATURES + 1).selectExpr(
        "id AS a", "id AS b", "1D AS y"
    )
    encoder = FeatureEncoder.fit(df, [], ["a", "b"])
    with pytest.raises(ValueError, match="other features number 4097"):
        fit_with_indicators(encoder.transform(df), encoder, "y")


def test_fit_without_categorical_features(spark):
    df = frame(spark, [(x, x * x, 7 + 2 * x) for x in range(9)], POINTS_SCHEMA)
    encoder = FeatureEncoder.fit(df, ["a", "b"], [])
    model = fit_with_indicators(encoder.transform(df), encoder, "y")
    assert [model.intercept, *model.slopes] == pytest.approx([7, 2, 0], abs=1e-9)


def test_feature_vectors_are_compatible_with_spark_ml_estimators(spark):
    schema = "x DOUBLE, kind STRING, y DOUBLE"
    train_df = frame(
        spark, [(0, "a", 1), (2, "a", 5), (1, None, 13), (4, None, 19)], schema
    )
    encoder = FeatureEncoder.fit(train_df, ["x"], ["kind"])
    test_df = encoder.with_vectors(
        frame(spark, [(0.1, None, 0), (3, "new", 0)], schema)
    )
    assert sorted(list(row.features) for row in test_df.collect()) == [
        [0.1, 0, 1],
        [3, 0, 0],
    ]
    model = LinearRegression(labelCol="y", fitIntercept=False).fit(
        encoder.with_vectors(train_df)
    )
    assert list(model.coefficients) == pytest.approx([2, 1, 11])


def test_late_flight_classifier_outperforms_base_rate(spark, sample_data, tmp_path):
    store = str(tmp_path / "vectors")
    scored_pdf = flight_models.late_flight_classifier(
        spark, sample_data, store=store
    ).toPandas()
    flights_pdf = run_sql(sample_data, f"WITH {USABLE_FLIGHTS} FROM usable").to_pandas()
    flights_pdf["late"] = flights_pdf["label"] - flights_pdf["scheduled_minute"] >= 15
    test_pdf = flights_pdf[flights_pdf["held_out"]]
    base_rate = flights_pdf[~flights_pdf["held_out"]]["late"].mean()
    labels = [
        pdf.set_index("flight_id")["late"].to_dict() for pdf in (scored_pdf, test_pdf)
    ]
    assert labels[0] == labels[1]
    brier_score = np.mean((scored_pdf["probability"] - scored_pdf["late"]) ** 2)
    assert brier_score <= 0.85 * np.mean((base_rate - scored_pdf["late"]) ** 2)
    assert spark.read.parquet(store).where("features IS NOT NULL").count() == len(
        flights_pdf
    )


@pytest.mark.parametrize(("left_at", "chance"), [("10:14", 0.0), ("10:15", 1.0)])
def test_classifier_returns_probabilities_for_single_class_data(
    spark, tables, left_at, chance
):
    flights = [
        (n, f"X-{n}", "03/01/20", "10:00", "03/01/20", None, "QBBB", left_at)
        for n in range(9)
    ]
    scored_df = flight_models.late_flight_classifier(spark, tables(flights=flights))
    assert {row.probability for row in scored_df.collect()} == {chance}


def test_full_model_predicts_with_empty_training_set(spark, tables):
    data = tables(
        flights=[(1, "X-1", "03/01/20", "00:10", "03/01/20", "QAAA", "QBBB", "00:15")]
    )
    assert to_tuples(flight_models.flight_time_regression(spark, data)) == [
        (1, True, 15.0, 0.0, 15.0, 15.0, None)
    ]
