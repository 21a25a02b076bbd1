"""Tests for allocating source targets by capped water-filling and resampling to meet them."""

import random

import pytest

from tallymill.llm.mixing import (
    assign_copies,
    allocate_capped_targets,
    mix_sources,
    weights_by_source,
    cyclic_weights,
)
from tests.llm.support import sorted_rows, with_conflicting_columns
from tests.support import frame

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.mark.parametrize(
    ("sources", "budget", "targets"),
    [
        ([(100, 3), (100, 1)], 1.0, [150, 50]),
        # Redistributing the first source's excess pushes the second source over its cap too.
        ([(10, 1), (160, 1), (830, 1)], 0.9, [20, 320, 560]),
        ([(10, 1), (30, 5)], 9.0, [20, 60]),
        ([(0, 3), (50, 0), (50, 1)], 0.8, [0, 0, 80]),
        ([(50, 0)], 1.0, [0]),
    ],
)
def test_redistributes_excess_from_capped_sources_by_weight(
    spark, sources, budget, targets
):
    sources_df = frame(spark, sources, "source_size BIGINT, weight DOUBLE")
    allocations = allocate_capped_targets(sources_df, budget, max_epochs=2).collect()
    assert [row.target for row in allocations] == pytest.approx(targets)


@pytest.mark.parametrize("weight", [-1.0, None, float("nan")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weight"):
        allocate_capped_targets(
            frame(spark, [(1, weight)], "source_size BIGINT, weight DOUBLE"), 1, 2
        )


def test_assigns_weights_by_code_point_order_or_source_name(spark):
    sources_df = frame(
        spark, [(name,) for name in ("😀", None, "a", "￿", "B")], "source STRING"
    )
    weights = dict(cyclic_weights([3, 1, 2])(sources_df).collect())
    assert weights == {"B": 3, "a": 1, "￿": 2, "😀": 3, None: 1}
    weights = dict(
        weights_by_source({"a": 4, None: 2}, default=1)(sources_df).collect()
    )
    assert weights == {"B": 1, "a": 4, "￿": 1, "😀": 1, None: 2}


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, at_any_size
):
    rng = random.Random(0)
    sources = rng.choices(["big", "mid", "small", None], [20, 6, 1, 5], k=20_000)
    rows = [
        (doc_id, "w " * rng.randint(0, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    mix_pdf = assign_copies(
        frame(spark, rows, SCHEMA), cyclic_weights([3, 1, 2]), 1.0
    ).toPandas()
    for _, source_pdf in mix_pdf.groupby("source", dropna=False):
        target = source_pdf["target"].iloc[0]
        source_size = source_pdf["size"].sum()
        assert abs((source_pdf["size"] * source_pdf["copies"]).sum() - target) <= 15
        assert set(source_pdf["copies"]) <= {
            target // source_size,
            min(target // source_size + 1, 2),
        }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = frame(
        spark, [(doc_id, "one two", "web") for doc_id in range(200)], SCHEMA
    )

    def sample_rows(df, seed: int) -> list[tuple]:
        return sorted_rows(
            mix_sources(df, weights_by_source({"web": 1}), 0.5, seed=seed)
        )

    baseline = sample_rows(docs_df, seed=0)
    assert len(baseline) == 100
    assert (
        sample_rows(docs_df.repartition(7), seed=0)
        == baseline
        != sample_rows(docs_df, seed=1)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\xa0b\vc", None),
        (1, None, "empty"),
        (2, " twice over ", "web"),
        (2, " twice over ", "web"),
        (3, "w " * 10**6, "web"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "target", "copies", "weight"
    )
    mix_df = assign_copies(docs_df, cyclic_weights([1]), budget=2)
    assert sorted_rows(
        mix_df.select("doc_id", "size", "source_size", "target", "copies", "key")
    ) == [
        (None, 2, 2, 4, 2, "key"),
        (1, 0, 0, 0, 0, "key"),
        (2, 2, 1_000_004, 2_000_008, 2, "key"),
        (2, 2, 1_000_004, 2_000_008, 2, "key"),
        (3, 10**6, 1_000_004, 2_000_008, 2, "key"),
    ]
    expected_df = docs_df.union(docs_df).where("text IS NOT NULL")
    assert sorted_rows(
        mix_sources(docs_df, cyclic_weights([1]), budget=2)
    ) == sorted_rows(expected_df)


def test_handles_empty_input(spark):
    assert mix_sources(frame(spark, [], SCHEMA), cyclic_weights([3, 1, 2])).count() == 0
