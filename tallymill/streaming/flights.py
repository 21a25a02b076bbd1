"""Score a stream of ``flights`` with a pretrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.incremental.stored_table import StoredTable
from tallymill.operators.flights import filter_valid_flights
from tallymill.operators.regression.linear import TERMS_SCHEMA, LinearModel
from tallymill.plans.flight_models import flight_model_coefficients, with_split
from tallymill.sources.tables import DataLocation
from tallymill.streaming.run import DEFAULT_RUN, StreamRun


def stream_flight_scoring(
    spark: SparkSession, data: DataLocation, *, run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Score held-out flights as they arrive, appending each prediction and its error exactly once.

    The first run fits the schedule model on the available training flights and persists it for
    all later runs. If there is no training data yet, the run saves no model and consumes no
    flights, so that a later run can score them all.
    """
    run = run.opened(spark, "flight_scoring")
    model_table = StoredTable(spark, f"{run.store}/model", TERMS_SCHEMA)
    if model_table.next_version() == 0:
        coefficients = flight_model_coefficients(spark, data)
        if coefficients.isEmpty():
            return spark.createDataFrame(
                [], "flight_id BIGINT, label DOUBLE, prediction DOUBLE"
            )
        model_table.upsert(coefficients, version=0)
    model = LinearModel.from_terms(model_table.read())

    flights = with_split(run.source(spark, data, "flights")).filter("held_out")
    scored = model.predict(filter_valid_flights(flights)).select(
        "flight_id", "label", "prediction"
    )
    predictions_path = f"{run.store}/predictions"
    with_error = scored.withColumn("error", col("label") - col("prediction"))
    run.execute(
        with_error.writeStream.format("parquet").option("path", predictions_path)
    )
    return spark.read.schema(scored.schema).parquet(predictions_path)
