"""Tests for line deduplication against a brute-force baseline."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.line_dedup import dedup_lines
from tallymill.llm.minhash import MinHasher
from tests.llm.support import (
    documents,
    replace_random_words,
    random_words,
    brute_force_components,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def jaccard(a: str, b: str) -> float:
    left, right = (
        {line[i : i + 5] for i in range(max(len(line) - 4, 1))} for line in (a, b)
    )
    return len(left & right) / len(left | right)


def run_line_dedup(docs_df) -> list[tuple]:
    return sorted_rows(dedup_lines(docs_df).select("doc_id", "text", "n_removed"))


@pytest.mark.parametrize("n_words", [4, 12, 200])
def test_minhash_agreement_approximates_jaccard_similarity(n_words):
    rng, hasher = random.Random(n_words), MinHasher()
    lines = [" ".join(random_words(rng, n_words)) for _ in range(2000)]
    truncated_lines = [line[(len(line) - 4) // 5 :] for line in lines]
    similarities = list(map(jaccard, lines, truncated_lines))
    agreement = hasher.signatures(pa.array(lines)) == hasher.signatures(
        pa.array(truncated_lines)
    )
    assert agreement.mean() == pytest.approx(np.mean(similarities), abs=0.01)

    band_keys = hasher.band_keys(pa.array(lines))
    assert (band_keys == hasher.band_keys(pa.array(truncated_lines))).any(
        axis=1
    ).mean() > 0.99
    assert len(np.unique(band_keys)) >= band_keys.size - 2


def test_keeps_first_line_per_component(spark, crowded_or_not):
    rng, lines = random.Random(1), []
    for cluster_size in (70, 12, 3, 2, 2, 1, 1, 1):
        words = random_words(rng, 30)
        lines += [
            " ".join(replace_random_words(rng, words, rng.choice([0, 1, 1, 2, 4])))
            for _ in range(cluster_size)
        ]
    for _ in range(15):
        lines.append(" ".join(words := replace_random_words(rng, words, 1)))
    rng.shuffle(lines)
    component_ids = brute_force_components(
        range(len(lines)), lambda a, b: jaccard(lines[a], lines[b]) >= 0.8
    )
    assert 10 < len(set(component_ids.values())) < len(set(lines)) - 30

    line_ranges = [
        range(start, min(start + 4, len(lines))) for start in range(0, len(lines), 4)
    ]
    docs_df = documents(
        spark,
        enumerate(
            "\n".join(lines[n] for n in line_range) for line_range in line_ranges
        ),
    )
    expected_by_doc = [
        [lines[n] for n in line_range if component_ids[n] == n]
        for line_range in line_ranges
    ]
    assert run_line_dedup(docs_df) == [
        (doc_id, "\n".join(expected_lines), len(line_range) - len(expected_lines))
        for doc_id, (line_range, expected_lines) in enumerate(
            zip(line_ranges, expected_by_doc, strict=True)
        )
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(0), 200_000))
    rows = [
        (None, "ok\nno id"),
        (1, None),
        (2, ""),
        (3, "ok\n\n ok\r\n \nOK\n"),
        (4, "same row\nsame row"),
        (4, "same row\nsame row"),
        (5, long_text),
        (6, long_text + " and more"),
        # Doc 7's lines share 8 of 10 shingles (exactly at the threshold); doc 8's share only 7.
        (7, "abcdefghijklmn\nabcdefghijkl"),
        (8, "αβγδεζηθικλμνξ\nαβγδεζηθικλ"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_removed", "lines", "numbers"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted_rows(result_df.select("doc_id", "text", "n_removed", "row")) == [
        (None, "no id", 1, "row"),
        (1, None, 0, "row"),
        (2, "", 0, "row"),
        (3, "ok\n\n \nOK\n", 1, "row"),
        (4, "same row", 1, "row"),
        (4, "same row", 1, "row"),
        (5, long_text, 0, "row"),
        (6, "", 1, "row"),
        (7, "abcdefghijklmn", 1, "row"),
        (8, rows[-1][1], 0, "row"),
    ]


def test_downstream_filter_does_not_recompute_split(spark):
    lines = [chr(0x10000 + offset) for offset in range(100_000)]
    filtered_df = dedup_lines(documents(spark, [(1, "\n".join(lines * 2))])).filter(
        "text <> ''"
    )
    assert get_query_plan(filtered_df).count("split(") <= 2
    assert filtered_df.first().text == "\n".join(lines)


@pytest.mark.parametrize("rows", [[], [(1, "a")]], ids=["no rows", "no shingles"])
def test_handles_input_without_candidates(spark, rows):
    assert run_line_dedup(documents(spark, rows)) == [(*row, 0) for row in rows]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(documents(spark, []), threshold=80)
