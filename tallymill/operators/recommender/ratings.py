"""Aggregations over loaded ratings ``(line_id, user_id, movie_id, rating)`` and the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    flatten,
    max_by,
    sort_array,
    struct,
    transform,
)

from tallymill.operators.joins import fits_broadcast, lookup_join
from tallymill.scratch import materialize


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, line_id)``: each user's last word on each movie."""
    return ratings.groupBy("user_id", "movie_id").agg(
        max_by("rating", "line_id").alias("rating"), F.max("line_id").alias("line_id")
    )


def mean_ratings(ratings: DataFrame, group_col: str) -> DataFrame:
    """Return the rating count ``n`` and ``mean_rating`` for each value of ``group_col``."""
    return ratings.groupBy(group_col).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )


def histories(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_ids, ratings)`` with parallel arrays sorted by movie, then rating.

    This is an export format, and a user's entire history must fit in one row. Duplicate ratings
    are shuffled as a count and expanded when that row is built. The recommenders do not use these
    arrays; they read the bounded chunks from ``SparseMatrix.row_chunks``.
    """
    rating_counts = ratings.groupBy("user_id", "movie_id", "rating").agg(
        count("*").alias("copies")
    )
    entry = struct("movie_id", "rating", col("copies").cast("int").alias("copies"))
    user_entries = rating_counts.groupBy("user_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    def expand_duplicates(field: str):
        return flatten(
            transform("entries", lambda e: array_repeat(e[field], e["copies"]))
        )

    return user_entries.select(
        "user_id",
        expand_duplicates("movie_id").alias("movie_ids"),
        expand_duplicates("rating").alias("ratings"),
    )


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` from each movie's latest catalog record, or null if there is none."""
    titles = movies.groupBy("movie_id").agg(max_by("title", "line_id").alias("title"))
    if not fits_broadcast(titles):
        df = materialize(df, "untitled")
    return lookup_join(df, titles, "movie_id", "left").select(*df.columns, "title")
