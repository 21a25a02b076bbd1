"""Tests for parsing the flight log's string columns and the reports derived from them."""

from datetime import datetime

from tallymill.plans import flights
from tests.compare import to_tuples


def create_flight_row(
    flight_id: int, day: str | None, scheduled: str | None, actual: str | None
) -> tuple:
    return (flight_id, "X-1", day, scheduled, day, "QAAA", "QBBB", actual)


def test_delay_past_midnight_advances_date(spark, tables):
    data_dir = tables(flights=[create_flight_row(1, "31/01/20", "23:29", "00:13")])
    assert to_tuples(flights.flight_timestamps(spark, data_dir)) == [
        (
            1,
            30,
            datetime(2020, 1, 31, 23, 29),
            44,
            datetime(2020, 2, 1, 0, 13),
            "01/02/20",
        )
    ]


def test_derived_column_is_null_only_when_its_inputs_are_invalid(spark, tables):
    rows = [
        create_flight_row(1, "30/02/20", "10:00", "10:05"),
        create_flight_row(2, "01/01/20", "10:00", "24:00"),
    ]
    assert sorted(
        to_tuples(flights.flight_timestamps(spark, tables(flights=rows)))
    ) == [
        (1, None, None, 5, None, None),
        (2, 0, datetime(2020, 1, 1, 10), None, None, None),
    ]


def test_delay_percentiles_are_observed_values(spark, tables):
    rows = [
        create_flight_row(i, None, "00:00", f"{i // 60:02d}:{i % 60:02d}")
        for i in range(1, 201)
    ]
    percentiles_df = flights.approx_delay_percentiles(spark, tables(flights=rows))
    assert to_tuples(percentiles_df) == [("QAAA", 200, 100, 180, 198)]
