"""Jobs that model actual departure times, read from ``flights``.

The label is the departure time in minutes since midnight of the scheduled day. The *schedule model*
uses only the scheduled minute and day, so it can also score flights that have not departed yet.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tallymill.functions.splits import TRAIN_FRACTION, is_held_out
from tallymill.operators.flights import filter_pending_flights, filter_valid_flights
from tallymill.operators.regression.encoding import FeatureEncoder
from tallymill.operators.regression.evaluation import cross_validate, regression_metrics
from tallymill.operators.regression.indicators import fit_with_indicators
from tallymill.operators.regression.linear import (
    LinearModel,
    fit_line_per_group,
    fit_linear,
)
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.tables import DataLocation, read_table

SCHEDULE_FEATURES = ("scheduled_minute", "day_offset")
NUMERIC_FEATURES = ("day_offset", "scheduled_minute", "actual_day_offset")
CATEGORICAL_FEATURES = ("flight_no", "origin", "destination")
# L2 regularization strength. Limits overfitting on flight numbers or dates with few flights.
_LATE_PENALTY = 0.02


def flight_time_regression(
    spark: SparkSession, data: DataLocation, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Encode and split the flights, fit on all features, predict, and attach held-out metrics."""
    columns = (
        "flight_id",
        "held_out",
        "label",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )
    flights = materialize(
        _load_split_flights(spark, data, train_share).select(*columns), "flights"
    )
    encoder = FeatureEncoder.fit(flights, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    encoded = encoder.transform(flights)
    model = fit_with_indicators(encoded.filter("NOT held_out"), encoder, "label")
    scored = model.predict(encoded).select(
        "flight_id", "held_out", "label", "prediction"
    )
    metrics = (
        scored.filter("held_out")
        .agg(*regression_metrics("label", "prediction"))
        .first()
    )
    return scored.withColumns(
        {k: lit(v).cast("double") for k, v in metrics.asDict().items()}
    )


def flight_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Encode each valid flight's six text columns as one sparse feature vector."""
    flights = filter_valid_flights(read_table(spark, data, "flights"))
    encoder = FeatureEncoder.fit(flights, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return encoder.transform(flights).select(
        "flight_id",
        lit(encoder.n_features).alias("n_features"),
        "positions",
        "feature_values",
    )


def flight_split(
    spark: SparkSession, data: DataLocation, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Deterministically assign each record to the training or held-out set."""
    flights = with_split(read_table(spark, data, "flights"), train_share)
    return flights.select("flight_id", "held_out")


def flight_model_coefficients(
    spark: SparkSession, data: DataLocation, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Fit the schedule model on the training flights and report its coefficients."""
    train = _load_split_flights(spark, data, train_share).filter("NOT held_out")
    return fit_schedule_model(train).terms(spark)


def flight_model_metrics(
    spark: SparkSession, data: DataLocation, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Evaluate the schedule model on the held-out flights."""
    flights = _load_split_flights(spark, data, train_share)
    model = fit_schedule_model(flights.filter("NOT held_out"))
    return flights.withColumn(
        "prediction", when(col("held_out"), model.prediction())
    ).agg(
        count_if(~col("held_out")).alias("n_train"),
        count_if("held_out").alias("n_test"),
        *regression_metrics("label", "prediction"),
    )


def flight_model_cross_validation(
    spark: SparkSession, data: DataLocation, *, folds: int = 5
) -> DataFrame:
    """Cross-validate the schedule model to check how stable its error is across folds."""
    flights = filter_valid_flights(read_table(spark, data, "flights"))
    return cross_validate(flights, "flight_id", SCHEDULE_FEATURES, "label", folds)


def score_pending_flights(
    spark: SparkSession, data: DataLocation, *, model_path: str | None = None
) -> DataFrame:
    """Train and save the schedule model, then score pending flights with the saved model.

    ``model_path`` must not exist yet, and defaults to a scratch directory.
    """
    model_path = model_path or scratch_path(spark, "model")
    fit_schedule_model(filter_valid_flights(read_table(spark, data, "flights"))).save(
        spark, model_path
    )
    return score_with_stored_model(spark, data, model_path=model_path)


def score_with_stored_model(
    spark: SparkSession, data: DataLocation, *, model_path: str
) -> DataFrame:
    """Load a saved schedule model and score the flights that have no actual departure time yet."""
    pending = filter_pending_flights(read_table(spark, data, "flights"))
    return (
        LinearModel.load(spark, model_path)
        .predict(pending)
        .select("flight_id", "prediction")
    )


def late_flight_classifier(
    spark: SparkSession,
    data: DataLocation,
    *,
    store: str | None = None,
    late_from: int = 15,
) -> DataFrame:
    """Train a logistic regression and predict each held-out flight's probability of being late.

    Feature vectors are first written to ``store``, which must not exist yet, and defaults to a
    scratch directory.
    """
    flights = _load_split_flights(spark, data, TRAIN_FRACTION)
    flights = flights.withColumn("late", col("delay_min") >= late_from)
    categorical_cols = (*CATEGORICAL_FEATURES, "flight_date")
    encoder = FeatureEncoder.fit(
        flights.filter("NOT held_out"), ["scheduled_minute"], categorical_cols
    )
    store = store or scratch_path(spark, "flight-vectors")
    columns = "flight_id", "late", "double(late) AS label", "held_out", "features"
    encoder.with_vectors(flights).selectExpr(*columns).write.parquet(store)

    vectors = spark.read.parquet(store)
    if (train := vectors.filter("NOT held_out")).isEmpty():
        return train.selectExpr("flight_id", "late", "label AS probability")
    model = LogisticRegression(regParam=_LATE_PENALTY).fit(train)
    scored = model.transform(vectors.filter("held_out"))
    on_time_prob = vector_to_array("probability")[0]
    return scored.select("flight_id", "late", (1 - on_time_prob).alias("probability"))


def route_delay_models(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Regress delay on scheduled minute per route, to show how delays accumulate over the day."""
    route_cols = ["origin", "destination"]
    flights = filter_valid_flights(
        read_table(spark, data, "flights").dropna(subset=route_cols)
    )
    return fit_line_per_group(flights, route_cols, x="scheduled_minute", y="delay_min")


def fit_schedule_model(train: DataFrame) -> LinearModel:
    """Fit the schedule model on valid flights."""
    return fit_linear(train, SCHEDULE_FEATURES, "label")


def with_split(flights: DataFrame, train_share: float = TRAIN_FRACTION) -> DataFrame:
    """Add a ``held_out`` flag derived only from the flight id."""
    return flights.withColumn(
        "held_out", is_held_out("flight_id", train_share=train_share)
    )


def _load_split_flights(
    spark: SparkSession, data: DataLocation, train_share: float
) -> DataFrame:
    return with_split(
        filter_valid_flights(read_table(spark, data, "flights")), train_share
    )
