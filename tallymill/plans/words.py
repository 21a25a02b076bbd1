"""Word count jobs over the ``book_lines`` corpus.

A word is a space-separated token of at least ``min_length`` code points, lower-cased.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.ranking import global_rank, top_k, top_k_per_group
from tallymill.operators.words import (
    MIN_WORD_LENGTH,
    count_words,
    frequent_words,
    compute_text_stats,
    word_count_order,
)
from tallymill.sources.tables import DataLocation, read_table


def top_words(
    spark: SparkSession,
    data: DataLocation,
    *,
    top: int = 5,
    min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return the most frequent words across all books."""
    counts = count_words(read_table(spark, data, "book_lines"), min_length=min_length)
    return top_k(counts, top, *word_count_order()).select("rank", "word", "n")


def word_counts(
    spark: SparkSession, data: DataLocation, *, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Count each word and rank the full vocabulary by descending frequency."""
    counts = count_words(read_table(spark, data, "book_lines"), min_length=min_length)
    return global_rank(counts, *word_count_order()).orderBy("rank")


def top_words_per_book(
    spark: SparkSession,
    data: DataLocation,
    *,
    top: int = 5,
    min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return the most frequent words in each book."""
    counts = count_words(
        read_table(spark, data, "book_lines"), "book_id", min_length=min_length
    )
    top_per_book = top_k_per_group(counts, "book_id", top, *word_count_order())
    return top_per_book.select("book_id", "rank", "word", "n")


def book_token_counts(
    spark: SparkSession, data: DataLocation, *, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Count the lines, tokens, words and distinct words in each book."""
    return compute_text_stats(
        read_table(spark, data, "book_lines"), "book_id", min_length
    )


def approx_frequent_words(
    spark: SparkSession,
    data: DataLocation,
    *,
    support: float = 0.001,
    min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Find words that meet the ``support`` threshold without counting the full vocabulary."""
    return frequent_words(read_table(spark, data, "book_lines"), support, min_length)
