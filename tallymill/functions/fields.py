"""Strict numeric parsing of CSV fields.

A plain cast is too permissive (``1f``, ``0x1p3``, ``Infinity``, tab padding), so each field is
validated against a regex first. Invalid input returns null and never raises an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_NAN_PATTERN = r"(?i)\A *+nan *+\z"


def integer_field(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def number_field(text: Column) -> Column:
    """Parse a finite double from an ASCII decimal with optional sign, fraction and exponent."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN), when(F.abs(value) < math.inf, value))


def number_or_nan_field(text: Column) -> Column:
    """Parse like ``number_field``, but also accept ``NaN`` (case-insensitive)."""
    return coalesce(number_field(text), when(text.rlike(_NAN_PATTERN), math.nan))
