"""Helpers for flight log dates (``dd/mm/yy``) and times of day (``HH:MM``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    lit,
    pmod,
    substring,
    when,
)

MINUTES_PER_DAY = 24 * 60

_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"


def parse_short_date(text: Column) -> Column:
    """Parse a strict ``dd/mm/yy`` string as a date in the year 20yy; null if invalid."""
    day, month, year = (substring(text, start, 2) for start in (1, 4, 7))
    iso_date = concat_ws("-", concat(lit("20"), year), month, day)
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def format_short_date(timestamp: Column) -> Column:
    """Format the date of a ``TIMESTAMP_NTZ`` column as ``dd/mm/yy``."""
    return date_format(timestamp.cast("date"), "dd/MM/yy")


def minute_of_day(text: Column) -> Column:
    """Parse a strict ``HH:MM`` string into minutes since midnight; null if invalid."""
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (1, 4))
    return when(text.rlike(_TIME_PATTERN), hours * 60 + minutes)


def minutes_until(start_minute: Column, end_minute: Column) -> Column:
    """Return the minutes from one minute of the day to another (0 to 1439), wrapping at midnight."""
    return pmod(end_minute - start_minute, lit(MINUTES_PER_DAY))
