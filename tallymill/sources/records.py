"""Parse raw lines from the ratings, movies and students files into typed records.

Each ``parse_*`` function takes ``(line_id, line)``, keeps every line, and adds the typed fields
and a rejection ``reason`` that is null for valid lines. Loading and quarantining both filter on
that column, so every line ends up in exactly one of the two outputs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    replace,
    size,
    split,
    when,
)

from tallymill.functions.columns import evaluate_once
from tallymill.functions.fields import integer_field, number_field, number_or_nan_field


class FieldType(NamedTuple):
    """A field parser and the rejection reason to report when parsing fails."""

    parse: Callable[[Column], Column]
    fault: str | None


ID = FieldType(integer_field, "bad_id")
NUMBER = FieldType(number_field, "bad_number")
NUMBER_OR_NAN = FieldType(number_or_nan_field, "bad_number")
TEXT = FieldType(lambda text: text, None)

# The leading comma-separated fields of each file. Extra fields are ignored.
RATING_SCHEMA = {"user_id": ID, "movie_id": ID, "rating": NUMBER}
MOVIE_SCHEMA = {"movie_id": ID, "plain_title": TEXT}
STUDENT_SCHEMA = {"student_id": ID, "name": TEXT, "phone": TEXT, "gpa": NUMBER_OR_NAN}

# Matches a double-quoted second field (inner quotes doubled) followed by a comma or end of line.
# Possessive quantifiers prevent a regex stack overflow on long titles.
_QUOTED_TITLE_PATTERN = r'\A[^,]*+,"([^"]*+(?:""[^"]*+)*+)"(?:,|\z)'


def load_ratings(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, user_id, movie_id, rating)`` for each valid rating line."""
    return _filter_valid_records(parse_ratings(lines)).select("line_id", *RATING_SCHEMA)


def load_movies(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, movie_id, title, plain_title)`` for each valid, non-header movie line."""
    return _filter_valid_records(parse_movies(lines)).select(
        "line_id", "movie_id", "title", "plain_title"
    )


def load_students(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(line_id, student_id, name, phone, gpa)`` for each valid student line.

    If ``strict``, a malformed line fails the job.
    """
    return _filter_valid_records(parse_students(lines), strict).select(
        "line_id", *STUDENT_SCHEMA
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(line_id, line, reason)`` for each line rejected during parsing."""
    return parsed.filter(isnotnull("reason")).select("line_id", "line", "reason")


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop the first line and any duplicates of it, which concatenated exports leave mid-file."""
    return lines.filter(~_is_header(lines))


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse lines with ``RATING_SCHEMA``. Headers are rejected like any line with an invalid ID."""
    return _parse(lines, RATING_SCHEMA)


def parse_students(lines: DataFrame) -> DataFrame:
    """Parse lines with ``STUDENT_SCHEMA``. ``phone`` stays a string to preserve leading zeros."""
    return _parse(lines, STUDENT_SCHEMA)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse lines with ``MOVIE_SCHEMA``, rejecting the first line and its duplicates as headers.

    ``title`` honours CSV quoting. ``plain_title`` ends at the next comma regardless of quoting,
    and is the fallback for ``title`` when the quotes are not closed properly.
    """
    unquoted = replace(
        regexp_extract("line", _QUOTED_TITLE_PATTERN, 1), lit('""'), lit('"')
    )
    title = coalesce(
        when(col("line").rlike(_QUOTED_TITLE_PATTERN), unquoted), "plain_title"
    )
    reason = coalesce(when(_is_header(lines), "header"), "reason")
    return _parse(lines, MOVIE_SCHEMA).withColumns({"title": title, "reason": reason})


def _parse(lines: DataFrame, schema: dict[str, FieldType]) -> DataFrame:
    """Parse comma-separated fields, ignoring quoting. ``reason`` holds the first failed check."""
    parsed_cols = {
        name: field_type.parse(get("fields", i))
        for i, (name, field_type) in enumerate(schema.items())
    }
    reason = when(expr("coalesce(trim(line), '') = ''"), "blank")
    reason = reason.when(col("n_fields") < len(schema), "short")
    for name, field_type in schema.items():
        if field_type.fault:
            reason = reason.when(isnull(name), field_type.fault)
    return (
        lines.withColumn("fields", split("line", ",", len(schema) + 1))
        .select(
            "line_id", "line", evaluate_once(n_fields=size("fields"), **parsed_cols)
        )
        .withColumn("reason", reason)
    )


def _is_header(lines: DataFrame) -> Column:
    return col("line") == lines.orderBy("line_id").limit(1).select("line").scalar()


def _filter_valid_records(parsed: DataFrame, strict: bool = False) -> DataFrame:
    is_valid = isnull("reason")
    if not strict:
        return parsed.filter(is_valid)
    message = format_string("malformed line %d (%s)", "line_id", "reason")
    return parsed.filter(when(is_valid, True).otherwise(raise_error(message)))
