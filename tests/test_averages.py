"""Tests for mean aggregation by key."""

from tallymill.operators.averages import mean_by_key
from tallymill.plans.averages import state_averages
from tests.compare import to_tuples
from tests.support import frame


def test_state_averages_accepts_in_memory_pairs(spark):
    max_long = 2**63 - 1
    pairs = [
        ("North", 2),
        ("South", None),
        ("North", 3),
        ("West", max_long),
        ("West", max_long),
    ]
    assert sorted(to_tuples(state_averages(spark, pairs))) == [
        ("North", 5, 2, 2.5),
        ("South", None, 0, None),
        ("West", 2 * max_long, 2, float(max_long)),
    ]


def test_mean_by_key_preserves_fractional_values(spark):
    pairs_df = frame(spark, [("a", 0.25), ("a", 0.5)], "key STRING, value DOUBLE")
    assert to_tuples(mean_by_key(pairs_df, "key", "value")) == [("a", 0.75, 2, 0.375)]
