"""Transformations for the flight log, which stores all dates and times as strings.

Flights are assumed never to depart early, so an actual time before the scheduled time falls on the
next day. The log's ``actual_date`` often misses this rollover and is not used to compute the delay.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    timestamp_add,
    when,
)

from tallymill.functions.clock import (
    format_short_date,
    minute_of_day,
    minutes_until,
    parse_short_date,
)
from tallymill.functions.columns import evaluate_once

# Day offsets are relative to this date.
REFERENCE_DATE = date(2020, 1, 1)


def with_delay(flights: DataFrame) -> DataFrame:
    """Add ``scheduled_minute`` and ``delay_min``, using only the time columns and not the dates."""
    minute_cols = evaluate_once(
        scheduled_minute=minute_of_day(col("flight_time")),
        actual_minute=minute_of_day(col("actual_time")),
    )
    delay = minutes_until(col("scheduled_minute"), col("actual_minute"))
    return (
        flights.select("*", minute_cols)
        .withColumn("delay_min", delay)
        .drop("actual_minute")
    )


def with_numeric_features(flights: DataFrame) -> DataFrame:
    """Add the delay columns, plus ``day_offset`` and ``actual_day_offset`` from ``REFERENCE_DATE``.

    Each column is null if its input cannot be parsed.
    """
    day_offsets = evaluate_once(
        day_offset=_day_offset("flight_date"),
        actual_day_offset=_day_offset("actual_date"),
    )
    return with_delay(flights).select("*", day_offsets)


def with_timestamps(flights: DataFrame) -> DataFrame:
    """Add the numeric features, ``scheduled_at``, ``actual_at`` and ``actual_date_text``.

    The timestamps have no time zone.
    """
    midnight = date_add(lit(REFERENCE_DATE), "day_offset").cast("timestamp_ntz")
    return (
        with_numeric_features(flights)
        .withColumn(
            "scheduled_at", timestamp_add("MINUTE", "scheduled_minute", midnight)
        )
        .withColumn("actual_at", timestamp_add("MINUTE", "delay_min", "scheduled_at"))
        .withColumn("actual_date_text", format_short_date(col("actual_at")))
    )


def filter_valid_flights(flights: DataFrame) -> DataFrame:
    """Keep flights whose dates and times are all valid, adding numeric features and a ``label``.

    The label is the departure time in minutes since midnight on the scheduled day, and may
    exceed 1440.
    """
    valid_flights = with_numeric_features(flights).dropna(
        subset=["day_offset", "actual_day_offset", "delay_min"]
    )
    label = col("scheduled_minute") + col("delay_min")
    return valid_flights.withColumn("label", label.cast("double"))


def filter_pending_flights(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid schedule and no actual time yet, adding numeric features."""
    pending_flights = with_numeric_features(flights.filter(isnull("actual_time")))
    return pending_flights.dropna(subset=["day_offset", "scheduled_minute"])


def count_invalid_fields(flights: DataFrame) -> DataFrame:
    """Return ``(field, n_missing, n_malformed)`` for each of the four date and time columns."""
    parsers = {
        "flight_date": parse_short_date,
        "flight_time": minute_of_day,
        "actual_date": parse_short_date,
        "actual_time": minute_of_day,
    }

    def count_invalid(col_name: str) -> Column:
        n_missing = count_if(isnull(col_name)).alias("n_missing")
        n_malformed = (count(col_name) - count(parsers[col_name](col(col_name)))).alias(
            "n_malformed"
        )
        return struct(lit(col_name).alias("field"), n_missing, n_malformed)

    return flights.agg(array(*map(count_invalid, parsers)).alias("faults")).select(
        inline("faults")
    )


def compute_airport_traffic(flights: DataFrame) -> DataFrame:
    """Return ``(airport, departures, arrivals, mean_delay)``, averaging delay over departures."""
    endpoints = with_delay(flights).select(
        posexplode(array("origin", "destination")).alias("side", "airport"), "delay_min"
    )
    is_departure = col("side") == 0
    return (
        endpoints.dropna(subset="airport")
        .groupBy("airport")
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
            avg(when(is_departure, col("delay_min"))).alias("mean_delay"),
        )
    )


def compute_delay_percentiles(
    flights: DataFrame, group_col: str, percentiles: tuple[int, ...]
) -> DataFrame:
    """Return ``(<group_col>, n, p<percentile>, ...)`` over flights with a non-null delay.

    There are only 1,440 possible delays, so a histogram is smaller than a quantile sketch, equally
    mergeable, and exact. It also bounds the size of each window partition.
    """
    delays = with_delay(flights).dropna(subset="delay_min")
    histogram = delays.groupBy(group_col, "delay_min").count()
    window = Window.partitionBy(group_col)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("delay_min")),
            "n": F.sum("count").over(window),
        }
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_percentile = col("up_to") * 100 >= col("n") * percentile
        return F.min(when(reaches_percentile, col("delay_min"))).alias(f"p{percentile}")

    return cumulative.groupBy(group_col, "n").agg(*map(compute_percentile, percentiles))


def _day_offset(col_name: str) -> Column:
    return datediff(parse_short_date(col(col_name)), lit(REFERENCE_DATE))
