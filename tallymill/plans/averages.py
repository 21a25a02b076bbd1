"""The mean amount per state, read from ``state_values``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.averages import mean_by_key
from tallymill.sources.tables import SCHEMAS, DataLocation, read_table

Pairs = list[tuple[str | None, int | None]]


def state_averages(spark: SparkSession, data: DataLocation | Pairs) -> DataFrame:
    """Compute each state's exact total, count and mean.

    ``data`` may also be a local list of ``(state_name, amount)`` pairs.
    """
    if isinstance(data, list):
        pairs = spark.createDataFrame(data, SCHEMAS["state_values"])
    else:
        pairs = read_table(spark, data, "state_values")
    return mean_by_key(pairs, "state_name", "amount")
