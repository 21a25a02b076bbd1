"""Tests for the ranking operators."""

import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators.ranking import (
    global_rank,
    desc_rounded,
    top_k,
    top_k_per_group,
)
from tallymill.settings import configured
from tests.compare import to_tuples
from tests.support import frame, get_query_plan


def test_global_rank_is_consecutive_across_partitions(spark):
    df = spark.range(5_000, numPartitions=7).withColumn("n", col("id") % 3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = global_rank(df, desc("n"), "id")
    expected_ids = sorted(range(5_000), key=lambda i: (-(i % 3), i))
    assert len(ranked_df.inputFiles()) > 1
    assert sorted(to_tuples(ranked_df.select("rank", "id"))) == list(
        enumerate(expected_ids, 1)
    )


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_k_per_group(spark, k):
    df = spark.range(9_000, numPartitions=3).withColumn("big", col("id") >= 2)
    top_df = top_k_per_group(df, "big", k, desc("id"))
    expected = [
        (1, False, 1),
        (0, False, 2),
        *((8_999 - i, True, i + 1) for i in range(k)),
    ]
    assert sorted(to_tuples(top_df)) == sorted(expected)


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    assert "row_number(), 5, Partial" in get_query_plan(
        top_k_per_group(df, "group", 5, "id")
    )


def test_scores_equal_to_nine_decimals_are_tied(spark):
    scores = [0.3, 0.1 + 0.2, 0.300000002, 1e300, 2e300, -0.0, 0.0, -1.0]
    df = frame(spark, enumerate(scores), "id BIGINT, score DOUBLE")
    ranked_df = top_k(df, 10, desc_rounded("score"), "id")
    assert [row.id for row in ranked_df.collect()] == [4, 3, 2, 0, 1, 5, 6, 7]


def test_top_k_rejects_k_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(spark.range(3), 0, "id")
