"""Browser time: microseconds since 1601-01-01 UTC."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    next_day,
    timestamp_add,
    timestamp_micros,
    when,
)

_BROWSER_EPOCH = datetime(1601, 1, 1, tzinfo=timezone.utc)
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def to_browser_time(moment: date | datetime) -> int:
    """The browser time of a moment. A date means its midnight, and no zone means UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return (moment - _BROWSER_EPOCH) // timedelta(microseconds=1)


_UNIX_EPOCH = to_browser_time(date(1970, 1, 1))
_END_OF_9999 = to_browser_time(datetime.max)


def is_valid_browser_time(micros: Column) -> Column:
    """Whether the time lies in the years 1970 to 9999. An unset time, stored as 0, does not."""
    return micros.between(_UNIX_EPOCH, _END_OF_9999)


def format_utc_timestamp(micros: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with the fraction cut off; null outside the years 1601 to 9999."""
    origin = expr("TIMESTAMP_NTZ '1601-01-01 00:00:00'")
    moment = timestamp_add(
        "SECOND", _integer_divide(micros, _MICROS_PER_SECOND), origin
    )
    return when(micros.between(0, _END_OF_9999), moment.cast("string"))


def to_unix_seconds(micros: Column) -> Column:
    """The whole seconds from 1970 to a plausible time."""
    return _integer_divide(micros - _UNIX_EPOCH, _MICROS_PER_SECOND)


def to_utc_hour(micros: Column) -> Column:
    """The first instant of a plausible time's UTC clock hour."""
    return timestamp_micros(
        _integer_divide(micros - _UNIX_EPOCH, _MICROS_PER_HOUR) * _MICROS_PER_HOUR
    )


def to_utc_date(micros: Column) -> Column:
    """The UTC date of a plausible time."""
    return date_from_unix_date(
        _integer_divide(micros - _UNIX_EPOCH, _MICROS_PER_DAY).cast("int")
    )


def to_utc_week(micros: Column, first_day: str) -> Column:
    """The first date of a plausible time's week, for weeks that begin on ``first_day``."""
    return date_sub(next_day(to_utc_date(micros), first_day), 7)


def _integer_divide(micros: Column, unit: int) -> Column:
    # Browser times exceed 2**53, so dividing as doubles would move some across a boundary.
    return call_function("div", micros, lit(unit))
