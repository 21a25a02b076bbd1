"""Per-key mean aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide
from pyspark.sql.types import IntegralType


def mean_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return ``(<key_col>, total, n, mean)`` over the non-null values. Supports streaming input.

    Integers are summed as decimals, so totals stay exact beyond 64 bits. With partial aggregation,
    each task shuffles one sum and count per key, regardless of how many rows the key has.
    """
    value = col(value_col)
    if isinstance(df.schema[value_col].dataType, IntegralType):
        value = value.cast("decimal(38, 0)")
    totals = df.groupBy(key_col).agg(
        F.sum(value).alias("total"), count(value_col).alias("n")
    )
    return totals.withColumn("mean", try_divide(col("total").cast("double"), "n"))
