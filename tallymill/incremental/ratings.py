"""A persistent table with one rating per user and movie, and the tables derived from it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.incremental.stored_table import StoredTable
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.operators.recommender.pairs import cosine_pairs
from tallymill.operators.recommender.ratings import latest_ratings
from tallymill.scratch import materialize, scratch_scope
from tallymill.sources.records import load_ratings
from tallymill.sources.tables import DataLocation, read_table, require_stable_ids


def merge_rating_delivery(
    spark: SparkSession, data: DataLocation, *, store: str
) -> DataFrame:
    """Upsert a batch of ``rating_lines`` into the table under ``store`` and return all ratings."""
    require_stable_ids(spark, data, "rating_lines")
    table = get_ratings_table(spark, store)
    with scratch_scope(spark):
        upsert_rating_lines(
            table, read_table(spark, data, "rating_lines"), table.next_version()
        )
    return table.read()


def get_ratings_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the ratings table under ``store``."""
    schema = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, line_id BIGINT"
    return StoredTable(spark, f"{store}/ratings", schema, ["user_id", "movie_id"])


def upsert_rating_lines(ratings: StoredTable, lines: DataFrame, version: int) -> None:
    """Upsert ratings, keeping the one with the highest ``line_id`` per user and movie.

    Line ids must be comparable across batches. They alone determine precedence, so batches may
    arrive out of order or be replayed.
    """
    ratings.upsert_newer(latest_ratings(load_ratings(lines)), "line_id", version)


class MovieRatingAverages:
    """Maintains a ``table`` of rating counts and means per movie, derived from ``ratings``.

    An intermediate table holds subtotals per movie and user bucket, so a new rating for a popular
    movie reads only one ratings bucket and one subtotals bucket. Subtotals are recomputed, because
    subtracting replaced ratings from running sums would accumulate floating-point error.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.ratings = get_ratings_table(spark, store)
        schema = "movie_id BIGINT, users INT, n BIGINT, total DOUBLE"
        self._subtotals = StoredTable(
            spark, f"{store}/subtotals", schema, ["movie_id", "users"]
        )
        schema = "movie_id BIGINT, n BIGINT, mean_rating DOUBLE"
        self.table = StoredTable(spark, f"{store}/movie_means", schema, ["movie_id"])

    def follow(self, version: int) -> None:
        """Recompute the aggregates for movies whose ratings changed in the latest version."""
        changes_df = self.ratings.changes(version)
        movies_df = materialize(changes_df.select("movie_id").distinct(), "movies")
        affected_df = self.ratings.read(matching=movies_df, near=changes_df)
        subtotals = affected_df.groupBy(
            "movie_id", self.ratings.bucket().alias("users")
        )
        subtotals = subtotals.agg(count("*").alias("n"), F.sum("rating").alias("total"))
        self._subtotals.upsert(subtotals, version)
        means = self._subtotals.read(matching=movies_df).groupBy("movie_id")
        means = means.agg(
            F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")
        )
        self.table.upsert(means, version)


class SimilarUsers:
    """Maintains a similarity ``table`` of user pairs with at least ``min_common`` co-rated movies.

    A copy of ``ratings`` is bucketed by movie, so finding a user's co-raters reads few buckets.
    Ratings are updated but never deleted, so a qualifying pair never needs to be removed.
    """

    def __init__(self, spark: SparkSession, store: str, min_common: int):
        self.ratings = get_ratings_table(spark, store)
        self._min_common = min_common
        self._by_movie = replace(
            self.ratings, path=f"{store}/ratings_by_movie", keys=["movie_id", "user_id"]
        )
        schema = "user_a BIGINT, user_b BIGINT, similarity DOUBLE, n_common BIGINT"
        self.table = StoredTable(
            spark, f"{store}/user_similarity", schema, ["user_a", "user_b"]
        )

    def follow(self, version: int) -> None:
        """Recompute the pairs involving a user whose ratings changed in the latest version."""
        ratings_df = self.ratings.changes(version)
        focus_df = None
        self._by_movie.upsert(ratings_df, version)
        if version > 0:
            users_df = materialize(ratings_df.select("user_id").distinct(), "users")
            movies_df = (
                self.ratings.read(matching=users_df).select("movie_id").distinct()
            )
            ratings_df = self._by_movie.read(materialize(movies_df, "movies"))
            focus_df = users_df.toDF("row")
        matrix = SparseMatrix.of(ratings_df, "user_id", "movie_id", "rating")
        pairs_df = cosine_pairs(matrix, self._min_common, focus_df)
        self.table.upsert(
            pairs_df.withColumnsRenamed({"row_a": "user_a", "row_b": "user_b"}), version
        )
