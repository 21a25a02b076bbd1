"""Limit a multi-step operator's disk usage to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.scratch import Scope, scratch_scope
from tallymill.settings import SHUFFLE_PARTITIONS, configured

_EAGER_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scope]:
    """Open a scratch scope that deletes each step's shuffle files once its output is written."""
    with configured(spark, _EAGER_CLEANUP), scratch_scope(spark) as scope:
        yield scope


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to process relative to their size.

    The partition count is explicit because AQE would otherwise coalesce partitions by input size.
    """
    return df.repartition(SHUFFLE_PARTITIONS.get(df.sparkSession), *keys)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force sort-merge joins for a materialized table that grows with the corpus.

    Neither side is broadcast. Both are read directly from a shuffle, so Spark splits skewed keys
    automatically.
    """
    return df.hint("merge")
