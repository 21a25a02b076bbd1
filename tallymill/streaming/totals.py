"""Streaming aggregations that reuse the batch operators, keeping totals in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.averages import mean_by_key
from tallymill.operators.graph.degrees import degrees
from tallymill.operators.words import MIN_WORD_LENGTH, count_words
from tallymill.sources.tables import DataLocation
from tallymill.streaming.run import DEFAULT_RUN, StreamRun


def stream_word_counts(
    spark: SparkSession,
    data: DataLocation,
    *,
    min_length: int = MIN_WORD_LENGTH,
    run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Maintain running counts of words with at least ``min_length`` code points."""
    run = run.opened(spark, "word_counts", min_length=min_length)
    counts = count_words(run.source(spark, data, "book_lines"), min_length=min_length)
    return run.mirror(counts, "word_counts", ["word"])


def stream_state_averages(
    spark: SparkSession, data: DataLocation, *, run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Maintain the mean amount per state as records arrive."""
    run = run.opened(spark, "state_averages")
    means = mean_by_key(run.source(spark, data, "state_values"), "state_name", "amount")
    return run.mirror(means.drop("total"), "state_averages", ["state_name"])


def stream_people_degrees(
    spark: SparkSession, data: DataLocation, *, run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Maintain each vertex's in-degree, out-degree and total degree as relationships arrive."""
    run = run.opened(spark, "people_degrees")
    counts = degrees(run.source(spark, data, "relationships"))
    return run.mirror(counts, "degrees", ["id"])
