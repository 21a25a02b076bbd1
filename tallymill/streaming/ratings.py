"""Tables derived from a stream of ``rating_lines``.

Each micro-batch is first upserted into a stored table of current ratings. Results are then
recomputed only for the movies or users whose ratings changed.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.incremental.ratings import (
    MovieRatingAverages,
    SimilarUsers,
    upsert_rating_lines,
)
from tallymill.operators.recommender.neighbors import MIN_COMMON
from tallymill.sources.tables import DataLocation
from tallymill.streaming.run import DEFAULT_RUN, StreamRun


def stream_movie_ratings(
    spark: SparkSession, data: DataLocation, *, run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Maintain each movie's mean rating as ratings are added or updated."""
    run = run.opened(spark, "movie_ratings")
    return _maintain_derived_table(
        spark, data, run, MovieRatingAverages(spark, run.store)
    )


def stream_user_similarity(
    spark: SparkSession,
    data: DataLocation,
    *,
    min_common: int = MIN_COMMON,
    run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Maintain the table of similar user pairs as ratings are added or updated."""
    run = run.opened(spark, "user_similarity", min_common=min_common)
    return _maintain_derived_table(
        spark, data, run, SimilarUsers(spark, run.store, min_common)
    )


def _maintain_derived_table(
    spark: SparkSession,
    data: DataLocation,
    run: StreamRun,
    derived: MovieRatingAverages | SimilarUsers,
) -> DataFrame:
    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        upsert_rating_lines(derived.ratings, lines, batch_id)
        if batch_id >= derived.table.next_version():
            derived.follow(batch_id)

    run.for_each_batch(run.source(spark, data, "rating_lines"), upsert_batch)
    return derived.table.read()
