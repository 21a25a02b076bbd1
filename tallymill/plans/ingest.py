"""Ingestion jobs that parse the raw CSV files and track loaded and rejected lines."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallymill.scratch import scratch_path
from tallymill.sources import records
from tallymill.sources.tables import DataLocation, read_table

_PARSERS = {
    "rating_lines": records.parse_ratings,
    "movie_lines": records.parse_movies,
    "student_lines": records.parse_students,
}
_MOVIE_FILES = ("rating_lines", "movie_lines")


def load_ratings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse the ratings file, dropping headers and malformed lines but keeping duplicates."""
    return records.load_ratings(read_table(spark, data, "rating_lines"))


def load_movies(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse the movie catalog, reading each title both as quoted CSV and as plain text."""
    return records.load_movies(read_table(spark, data, "movie_lines"))


def drop_header_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove every occurrence of the header line from the ratings and movies files."""
    return _union_sources(
        _MOVIE_FILES,
        lambda source: records.drop_header(read_table(spark, data, source)),
    )


def movie_file_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the lines read, loaded and dropped in the ratings and movies files."""
    counts = _union_sources(
        _MOVIE_FILES,
        lambda source: _parse_source(spark, data, source).agg(
            count("*").alias("n_lines"), count_if(isnull("reason")).alias("n_loaded")
        ),
    )
    return counts.withColumn("n_dropped", col("n_lines") - col("n_loaded"))


def rejected_lines(
    spark: SparkSession, data: DataLocation, *, quarantine: str | None = None
) -> DataFrame:
    """Write rejected lines and their rejection reasons to a quarantine directory.

    The directory must not already exist and defaults to a scratch path. Returns the written rows.
    """
    rejected = _union_sources(
        _PARSERS,
        lambda source: records.get_rejected_lines(_parse_source(spark, data, source)),
    )
    quarantine = quarantine or scratch_path(spark, "quarantine")
    rejected.write.partitionBy("source").parquet(quarantine)
    return (
        spark.read.schema(rejected.schema).parquet(quarantine).select(*rejected.columns)
    )


def _parse_source(spark: SparkSession, data: DataLocation, source: str) -> DataFrame:
    return _PARSERS[source](read_table(spark, data, source))


def _union_sources(
    sources: Iterable[str], build_df: Callable[[str], DataFrame]
) -> DataFrame:
    source_dfs = (
        build_df(source).select(lit(source).alias("source"), "*") for source in sources
    )
    return reduce(DataFrame.unionByName, source_dfs)
