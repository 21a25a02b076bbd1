"""Tests for lookup joins on skewed data."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallymill.operators.joins import fits_broadcast, hot_keys, lookup_join
from tallymill.settings import configured
from tests.compare import to_tuples
from tests.support import get_query_plan


def create_skewed_df(spark, hot_key: int | None):
    """Create a DataFrame in which half of the rows are duplicates with the hot key."""
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 997)
    return spark.range(4_000, numPartitions=40).select(key.alias("key"))


def create_lookup_df(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_key", [7, 950, None])
def test_lookup_join_matches_standard_join(spark, at_any_size, how, hot_key):
    skewed_df = create_skewed_df(spark, hot_key)
    lookup_df = create_lookup_df(spark)
    expected = Counter(to_tuples(skewed_df.join(lookup_df, "key", how)))
    assert Counter(to_tuples(lookup_join(skewed_df, lookup_df, "key", how))) == expected


@pytest.mark.parametrize("hot_key", [7, None])
def test_duplicate_rows_are_spread_across_partitions(spark, as_if_huge, hot_key):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            create_skewed_df(spark, hot_key), create_lookup_df(spark), "key", "left"
        )
        partition_sizes = Counter(
            to_tuples(joined_df.select(spark_partition_id(), "double").drop("double"))
        )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_hot_keys_are_detected_by_sampling_and_all_rows_are_joined(spark):
    skewed_df = spark.range(3_000_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    assert hot_keys(skewed_df.filter("key > 0"), ["key"]) is None
    [(key, n_salts)] = to_tuples(hot_keys(skewed_df, ["key"]))
    assert key == {"key": 0} and 8 <= n_salts <= 12
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            lookup_join(skewed_df, create_lookup_df(spark), "key").count()
            == 1_000_000 + 600
        )


def test_lookup_is_broadcast_only_within_threshold(spark):
    skewed_df = create_skewed_df(spark, 7)
    lookup_df = create_lookup_df(spark)
    assert fits_broadcast(lookup_df)
    assert "SortMergeJoin" not in get_query_plan(
        lookup_join(skewed_df, lookup_df, "key")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(lookup_df)
        assert "SortMergeJoin" in get_query_plan(
            lookup_join(skewed_df, lookup_df, "key")
        )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="not full"):
        lookup_join(create_skewed_df(spark, 7), create_lookup_df(spark), "key", "full")
