"""Tests for tokenization and word frequencies."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, when

from tallymill.operators.words import frequent_words, long_words, tokenize
from tallymill.plans import words, words_sql
from tallymill.settings import SHUFFLE_PARTITIONS, configured
from tests.compare import run_sql, to_tuples
from tests.support import frame


def test_ties_are_broken_by_word_descending(spark, tables):
    lines = ["Banana banana  cherry apple", "orange apple, CHERRY", ""]
    data = tables(book_lines=[(i, 1, line) for i, line in enumerate(lines)])
    assert to_tuples(words.word_counts(spark, data)) == [
        ("cherry", 2, 1),
        ("banana", 2, 2),
        ("orange", 1, 3),
        ("apple,", 1, 4),
    ]
    assert to_tuples(words.top_words(spark, data, top=1)) == [(1, "cherry", 2)]


def test_only_spaces_and_line_breaks_separate_tokens(spark):
    lines_df = frame(spark, [("a\tb  c\r\nd\u00a0e,",), ("",)], "line STRING")
    tokens = [row.token for row in tokenize(lines_df).collect()]
    assert tokens == ["a\tb", "", "c", "", "d\u00a0e,", ""]


def test_word_length_counts_code_points_before_lowercasing(spark):
    lines_df = frame(spark, [("İabcd İabcde 📘📘📘📘📘 ΟΔΥΣΣΕΥΣ",)], "line STRING")
    assert [row.word for row in long_words(lines_df).collect()] == [
        "İabcde".lower(),
        "οδυσσευς",
    ]


def test_reads_books_from_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("lengthy words\n\nlengthy\n")
    (tmp_path / "b.txt").write_text("tiny\n")
    counts = sorted(
        to_tuples(words.book_token_counts(spark, {"book_lines": str(tmp_path)}))
    )
    assert [
        (book_path.rpartition("/")[2], *metrics) for book_path, *metrics in counts
    ] == [
        ("a.txt", 3, 4, 2, 1),
        ("b.txt", 1, 1, 0, 0),
    ]


def assert_within_sketch_bounds(result, exact_counts: dict[str, int], support: float):
    total = sum(exact_counts.values())
    estimates = {word: estimate for word, estimate, _ in result}
    assert len(estimates) == len(result)
    assert {row[2] for row in result} == {total}
    assert {word for word, n in exact_counts.items() if n >= support * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact_counts[word] >= support / 2 * total
        assert abs(estimate - exact_counts[word]) <= support / 4 * total


def test_approx_frequent_words_are_within_error_bounds(spark, sample_data):
    exact_counts = {
        word: n for word, n, _ in to_tuples(run_sql(sample_data, words_sql.WORD_COUNTS))
    }
    result = to_tuples(words.approx_frequent_words(spark, sample_data))
    assert_within_sketch_bounds(result, exact_counts, support=0.001)


@pytest.mark.parametrize("mergers", ["1", "8", "40"])
def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, mergers):
    frequent_word = concat(lit("häufig"), col("id") % 90)
    line = when(col("id") % 3 == 0, frequent_word).otherwise(
        concat(lit("seldom"), "id")
    )
    lines_df = spark.range(60_000, numPartitions=40).select(line.alias("line"))
    exact_counts = Counter(word for word, in to_tuples(lines_df))
    with configured(spark, {SHUFFLE_PARTITIONS.key: mergers}):
        assert_within_sketch_bounds(
            to_tuples(frequent_words(lines_df, 0.01)), exact_counts, support=0.01
        )


def test_rejects_support_below_sketch_minimum(spark):
    with pytest.raises(ValueError, match="support"):
        frequent_words(frame(spark, [], "line STRING"), support=1e-9)
