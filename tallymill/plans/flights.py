"""Reporting jobs for the ``flights`` table. Flight records are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tallymill.operators.flights import (
    compute_airport_traffic,
    compute_delay_percentiles,
    count_invalid_fields,
    with_delay,
    with_timestamps,
)
from tallymill.sources.tables import DataLocation, read_table


def flight_timestamps(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse date and time strings into timestamps and delays, handling midnight rollover."""
    return with_timestamps(read_table(spark, data, "flights")).select(
        "flight_id",
        "day_offset",
        "scheduled_at",
        "delay_min",
        "actual_at",
        "actual_date_text",
    )


def flight_log_validation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the missing and malformed dates and times that exclude flights from the models."""
    return count_invalid_fields(read_table(spark, data, "flights"))


def flight_mean_delays(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the mean and maximum delay per flight number and route."""
    return (
        with_delay(read_table(spark, data, "flights"))
        .groupBy("flight_no", "origin", "destination")
        .agg(
            count("*").alias("n"),
            count("delay_min").alias("n_timed"),
            avg("delay_min").alias("mean_delay"),
            F.max("delay_min").alias("max_delay"),
        )
    )


def airport_traffic_delays(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report each airport's departures, arrivals and mean departure delay."""
    return compute_airport_traffic(read_table(spark, data, "flights"))


def approx_delay_percentiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report approximate p50, p90 and p99 delays per origin, avoiding a full sort."""
    return compute_delay_percentiles(
        read_table(spark, data, "flights"), "origin", (50, 90, 99)
    )
