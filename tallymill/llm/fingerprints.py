"""Hash fingerprints for comparing texts without shuffling their contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

FINGERPRINT_COLUMNS = ["node", "check"]


def fingerprint(text: Column | str) -> list[Column]:
    """Return a 128-bit hash as ``node`` and ``check``. ``node`` is the text's id in searches."""
    return [
        xxhash64(lit(seed), text).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def with_duplicate_class(
    df: DataFrame, labels_df: DataFrame, searched_df: DataFrame
) -> DataFrame:
    """Replace the fingerprint columns with a ``class`` shared by linked or identical texts.

    ``df`` should already be materialized. ``labels_df(node, component)`` applies only to texts in
    ``searched_df(node, check)``. Any other text whose ``node`` hash collides gets its own class.
    """
    labels_df = materialize(
        labels_df.join(searched_df.select(*FINGERPRINT_COLUMNS), "node"), "labels"
    )
    class_expr = (
        "struct(nvl(component, node) AS node, IF(component IS NULL, check, 0) AS check)"
    )
    joined_df = lookup_join(df, labels_df, FINGERPRINT_COLUMNS, "left")
    return joined_df.withColumn("class", expr(class_expr)).drop(
        *FINGERPRINT_COLUMNS, "component"
    )
