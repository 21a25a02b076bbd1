"""Skew-aware joins using broadcasting and key salting.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side is an aggregate. These joins do not rely on AQE.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tallymill.scratch import materialize
from tallymill.settings import HOT_KEY_ROWS

SALT_COLUMN = "_salt"

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
# Enough samples to estimate a hot key's row count to within about 10%.
_SAMPLED_ROWS_PER_SALT = 100


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast threshold.

    The estimate is based on input file sizes. It is too high after a selective filter or aggregate
    (see ``materialize_unless_small``) and too low after an explode, so avoid it in those cases.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= get_broadcast_threshold(df.sparkSession)


def materialize_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for an accurate size estimate, unless it is already broadcastable."""
    return df if fits_broadcast(df) else materialize(df, label)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise hot keys are salted across several tasks and their lookup
    rows are replicated per salt. Hot key detection eagerly evaluates the join keys of ``df``, so
    materialize it first if it is expensive to compute.
    """
    return _skew_aware_join(df, lookup, [on] if isinstance(on, str) else on, how, df)


def chain_lookup_joins(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply one ``lookup_join`` per join key without recomputing earlier joins to find hot keys."""
    joined = df
    for key, lookup in lookups.items():
        joined = _skew_aware_join(joined, lookup, [key], how, df)
    return joined


def shuffle_lookup_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Run an inner ``lookup_join`` with no broadcast, for arrays larger in memory than on disk."""
    return _salted_join(df, lookup.hint("merge"), keys, "inner", df)


def hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return keys with too many rows for one task and their salt counts, or None if there are none.

    Row counts are estimated from a sample to avoid shuffling every distinct key. The estimates only
    affect which task joins a row; all rows are still joined. The result is materialized because
    both sides of the join must see an identical list.
    """
    rows_per_task = HOT_KEY_ROWS.get(df.sparkSession)
    samples_per_salt = min(rows_per_task, _SAMPLED_ROWS_PER_SALT)
    salt_count_expr = (
        f"int(least(ceil(_rows / {samples_per_salt}), {_MAX_SALTS})) AS _salts"
    )
    hot_keys_df = (
        df.select(*keys)
        .sample(samples_per_salt / rows_per_task, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > samples_per_salt)
        .orderBy(desc("_rows"))
        .limit(_MAX_HOT_KEYS)
        .select(struct(*keys).alias("_hot_key"), expr(salt_count_expr))
    )
    hot_keys_df = materialize(hot_keys_df, "hot-keys")
    return None if hot_keys_df.isEmpty() else hot_keys_df


def add_salt(df: DataFrame, keys: list[str], hot_keys_df: DataFrame) -> DataFrame:
    """Assign each row one of its key's salt values.

    The salt is derived from the input partition id. Unlike a row hash, this also spreads duplicate
    rows, and unlike a random number it is stable across task retries.
    """
    salt = spark_partition_id() % col("_salts")
    return (
        _with_salt_count(df, keys, hot_keys_df)
        .withColumn(SALT_COLUMN, salt)
        .drop("_salts")
    )


def replicate_for_salts(
    lookup: DataFrame, keys: list[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Replicate each lookup row once per salt value of its key."""
    salts = explode(sequence(lit(0), col("_salts") - 1))
    return (
        _with_salt_count(lookup, keys, hot_keys_df)
        .withColumn(SALT_COLUMN, salts)
        .drop("_salts")
    )


def _skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, key_source: DataFrame
) -> DataFrame:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join is inner, left, semi or anti, not {how}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how, key_source)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, key_source: DataFrame
) -> DataFrame:
    if (hot_keys_df := hot_keys(key_source, keys)) is None:
        # The hint keeps the planner from broadcasting ``df``, whose size it may underestimate.
        return df.join(lookup.hint("merge"), keys, how)
    salted = add_salt(df, keys, hot_keys_df)
    replicated = replicate_for_salts(lookup, keys, hot_keys_df)
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def _with_salt_count(
    df: DataFrame, keys: list[str], hot_keys_df: DataFrame
) -> DataFrame:
    # Struct equality is null-safe for fields, so a hot null key is salted as well.
    joined = df.join(broadcast(hot_keys_df), struct(*keys) == col("_hot_key"), "left")
    return joined.drop("_hot_key").fillna({"_salts": 1})
