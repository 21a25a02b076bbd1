"""Word frequencies. Input DataFrames must have a ``line`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    replace,
    spark_partition_id,
    split,
    when,
)

from tallymill.settings import SHUFFLE_PARTITIONS

# Minimum length of a long word in code points, including punctuation.
MIN_WORD_LENGTH = 6

# The sketch's count error is at most 3.5 / capacity of all occurrences.
_SKETCH_ERROR_FACTOR = 3.5
_MAX_SKETCH_CAPACITY = 1_000_000
_SKETCHES_PER_MERGE = 32


def tokenize(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Split lines on spaces, CRs and LFs, returning one row per ``token``.

    Tabs and punctuation stay inside tokens, and consecutive delimiters produce an empty token.
    """
    return lines.select(*keep_cols, explode(_tokens()).alias("token"))


def long_words(
    lines: DataFrame, *keep_cols: str, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return one lowercase ``word`` row per token of at least ``min_length`` code points."""
    long_tokens = tokenize(lines, *keep_cols).filter(_is_long(min_length))
    return long_tokens.select(*keep_cols, lower("token").alias("word"))


def count_words(
    lines: DataFrame, *group_cols: str, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Count each long word, returning ``(*group_cols, word, n)``. Supports streaming input."""
    words = long_words(lines, *group_cols, min_length=min_length)
    return words.groupBy(*group_cols, "word").agg(count("*").alias("n"))


def word_count_order() -> tuple[Column, Column]:
    """Return the sort order for word counts: ``n`` descending, then ``word`` descending."""
    return desc("n"), desc("word")


def compute_text_stats(
    lines: DataFrame, group_col: str, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Compute ``(group_col, n_lines, n_tokens, n_words, n_distinct)`` in one pass over the text."""
    tokens = lines.select(group_col, posexplode(_tokens()).alias("position", "token"))
    word = when(_is_long(min_length), lower("token"))
    word_counts = tokens.groupBy(group_col, word.alias("word")).agg(
        count_if(col("position") == 0).alias("line_starts"), count("*").alias("n")
    )
    return word_counts.groupBy(group_col).agg(
        F.sum("line_starts").alias("n_lines"),
        F.sum("n").alias("n_tokens"),
        F.sum(when(isnull("word"), 0).otherwise(col("n"))).alias("n_words"),
        count("word").alias("n_distinct"),
    )


def frequent_words(
    lines: DataFrame, support: float, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return ``(word, estimate, total)`` for words whose relative frequency reaches ``support``.

    Each task shuffles one fixed-size sketch instead of its vocabulary. Estimates are accurate to
    ``0.25 * support * total``, so a threshold of ``0.75 * support * total`` keeps every word that
    reaches the support and none that is below half of it.
    """
    min_support = 4 * _SKETCH_ERROR_FACTOR / _MAX_SKETCH_CAPACITY
    if not min_support < support <= 1:
        raise ValueError(
            f"support must lie above {min_support} and be at most 1, not {support}"
        )
    capacity = int(4 * _SKETCH_ERROR_FACTOR / support) + 1
    n_buckets = SHUFFLE_PARTITIONS.get(lines.sparkSession)
    sketches = (
        long_words(lines, min_length=min_length)
        .withColumn("merger", spark_partition_id() % n_buckets)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(word, {capacity})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    # Merge the sketches by tree aggregation. Each level is grouped, so empty input yields no rows.
    while n_buckets > 1:
        n_buckets = -(-n_buckets // _SKETCHES_PER_MERGE)
        sketches = sketches.groupBy((col("merger") % n_buckets).alias("merger")).agg(
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("n").alias("n"),
        )
    return (
        sketches.select(inline(expr(f"approx_top_k_estimate(sketch, {capacity})")), "n")
        .toDF("word", "estimate", "total")
        .filter(col("estimate") >= 0.75 * support * col("total"))
    )


def _tokens() -> Column:
    # Split on a single literal character to avoid compiling a regex for every row.
    line = col("line")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    return split(line, " ")


def _is_long(min_length: int) -> Column:
    # Measured before lowercasing, which can change a token's length.
    return length("token") >= min_length
