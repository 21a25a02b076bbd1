"""Tests for the n-gram Jaccard similarity join against a brute-force baseline."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.divide_skip import OverlapSearch, merge_skip
from tallymill.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallymill.llm.words import shingle_sets
from tests.llm.support import (
    documents,
    replace_random_words,
    random_words,
    brute_force_components,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan

SMALL_SETS = st.lists(
    st.sets(st.integers(0, 11), min_size=1).map(sorted), min_size=1, max_size=12
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in rows}

    def is_similar(a: int, b: int) -> bool:
        overlap = len(doc_shingles[a] & doc_shingles[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(doc_shingles[a]) + len(doc_shingles[b]) - overlap
        )

    component_ids = brute_force_components(list(doc_shingles), is_similar)
    return [
        (doc_id, len(doc_shingles[doc_id]), component_ids[doc_id])
        for doc_id in sorted(doc_shingles)
    ]


@given(posting_lists=SMALL_SETS, min_count=st.integers(1, 8))
def test_merge_skip_returns_all_ids_meeting_min_count(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    expected = sorted(item for item in counts.items() if item[1] >= min_count)
    assert list(merge_skip([*map(tuple, posting_lists), ()], min_count)) == expected


@settings(deadline=None, max_examples=300)
@given(sets=SMALL_SETS, threshold_tenths=st.integers(1, 10))
def test_overlap_search_returns_first_set_meeting_threshold(sets, threshold_tenths):
    search = OverlapSearch(pa.array(sets), Fraction(threshold_tenths, 10))
    query = set(sets[-1])
    matches = (
        index
        for index, candidate in enumerate(map(set, sets[:-1]))
        if 10 * len(query & candidate) >= threshold_tenths * len(query | candidate)
    )
    assert search.first_match(len(sets) - 1, np.arange(len(sets) - 1)) == next(
        matches, None
    )


@settings(deadline=None)
@given(
    texts=st.lists(st.text("aAbÉé \t\n\v\x1c\xa0"), min_size=1), width=st.integers(1, 5)
)
def test_shingle_hashing_preserves_overlap_counts(texts, width):
    hashed = list(map(set, shingle_sets(pa.array(texts), width).to_pylist()))
    raw = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


def test_components_match_brute_force(spark, crowded_or_not):
    rng, texts = random.Random(2), []
    boilerplate = random_words(rng, 40)
    for cluster_size in (60, 10, 3, 2, 2, *[1] * 20):
        words = random_words(rng, rng.randint(60, 90)) + boilerplate
        texts += [
            replace_random_words(rng, words, rng.choice([0, 1, 1, 2, 3]))
            for _ in range(cluster_size)
        ]
    texts += [words := replace_random_words(rng, words, 1) for _ in range(15)]
    texts += [boilerplate[:length] for length in (40, 37, 30, 2, 2)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_clusters(rows, 3, 90)
    assert 30 < len({component for *_, component in expected}) < 70
    assert sorted_rows(jaccard_components(documents(spark, rows), 3, 0.9)) == expected


@pytest.fixture
def odd_docs(spark):
    long_text = " ".join(random_words(random.Random(0), 200_000))
    rows = [
        (None, "alone"),
        (None, "two words"),
        (1, None),
        (2, " "),
        (3, " "),
        (4, "Two\tWORDS\n"),
        (4, "Two\tWORDS\n"),
        (5, long_text),
        (6, long_text + " and more"),
        # Doc 7 has 10 shingles. Doc 8 shares 9 (exactly at the threshold) and doc 9 shares 8.
        (7, "a b c d e f g h i j k l"),
        (8, "a b c d e f g h i j k"),
        (9, "a b c d e f g h i j"),
        (10, "É"),
        (11, "é"),
    ]
    return with_conflicting_columns(documents(spark, rows), "n_shingles")


def test_handles_edge_case_rows(odd_docs):
    assert sorted_rows(jaccard_components(odd_docs, 3, 0.9)) == [
        (None, 1, None),
        (None, 1, 4),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (4, 1, 4),
        (5, len(shingles(odd_docs.filter("doc_id = 5").first().text, 3)), 5),
        (6, len(shingles(odd_docs.filter("doc_id = 6").first().text, 3)), 5),
        (7, 10, 7),
        (8, 9, 7),
        (9, 8, 9),
        (10, 1, 10),
        (11, 1, 11),
    ]


def test_dedup_keeps_one_row_per_component_and_preserves_columns(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs, 3, 0.9)
    plan = get_query_plan(deduped_df)
    assert deduped_df.columns == odd_docs.columns
    expected_ids = [None, 1, 2, 3, 4, 5, 7, 9, 10, 11]
    assert sorted_rows(deduped_df.select("doc_id", "first")) == [
        (doc_id, "first") for doc_id in expected_ids
    ]
    assert plan.count("hashpartitioning") == 2


@pytest.mark.parametrize("rows", [[], [(1, "")]], ids=["no rows", "no words"])
def test_handles_input_without_shingles(spark, rows):
    assert sorted_rows(
        jaccard_components(documents(spark, rows))
    ) == brute_force_clusters(rows, 5, 80)
