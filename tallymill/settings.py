"""Tuning parameters, read from the Spark session config so they can be set with ``--conf``.

They control how work is partitioned across tasks and do not affect job results.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Row count above which a join key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.tallymill.hotKeyRows", 100_000)

# Approximate maximum length of each array holding a movie's raters or a user's rating history.
TILE_SIZE = Setting("spark.tallymill.tileSize", 1_000)

# Number of buckets in a new stored table. Fixed once the table is created.
STORE_BUCKETS = Setting("spark.tallymill.storeBuckets", 16)

# A stored table bucket is compacted once it spans more than this many directories.
SNAPSHOT_EVERY = Setting("spark.tallymill.snapshotEvery", 16)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
