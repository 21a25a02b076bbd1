"""General helpers for building columns."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def evaluate_once(**columns: Column) -> Column:
    """Project the named expressions so that downstream filters reuse their values.

    Catalyst inlines a plain projection into every downstream filter, which would parse each row
    several times. It does not inline generators, and this one yields exactly one row.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal, avoiding the per-element JVM call that ``lit`` would make."""
    return from_json(lit(json.dumps(values)), f"ARRAY<{element_type}>")
