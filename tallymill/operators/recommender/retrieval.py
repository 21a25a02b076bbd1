"""Exact top-k retrieval of unseen movies from a factor model, without scoring every pair.

Each movie is a vector ``(bias, *factors)``, scored by its inner product with the query vector
``(1, *user factors)``. Two fixed-size summaries of the catalog are sent to the tasks that process
the users:

* *Seed candidates*: a few thousand movies likely to score highly for some user. Their scores give
  each user a lower bound (``floor``) that a full list of unseen movies is guaranteed to reach.
* *Bounding boxes*: a grid that covers all movies. A box's highest-scoring corner gives an upper
  bound on the scores of its movies.

Each user is joined only to the boxes whose upper bound reaches the user's lower bound. Movies in
other boxes cannot be in the top k.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.recommender.factors import FactorModel
from tallymill.operators.recommender.scoring import LIST_LENGTH, rank_top_movies
from tallymill.scratch import materialize
from tallymill.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

_N_SEED_CANDIDATES = 4_096
_GRID_BITS = 15
_USER_BATCH_SIZE = 256
# Keeps a movie that scores exactly at the lower bound, regardless of floating-point rounding.
_SCORE_TOLERANCE = 1e-9


def top_unseen_movies(
    model: FactorModel, seen: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``length`` movies as ``(user_id, rank, movie_id, score)``.

    The ``(user_id, movie_id)`` pairs in ``seen`` are excluded.
    """
    vector_cols = [
        col("movie_bias"),
        *(col("movie_factors")[i] for i in range(model.n_factors)),
    ]
    movies, boxes = _build_bounding_boxes(model.movies, vector_cols)
    seed_priority = col("movie_bias") + sqrt(
        sum(axis * axis for axis in vector_cols[1:])
    )
    seed_candidates = (
        model.movies.orderBy(seed_priority.desc(), "movie_id")
        .limit(_N_SEED_CANDIDATES)
        .select("movie_id", array(*vector_cols).alias("point"))
    )

    seen_counts = (
        seen.join(broadcast(seed_candidates), "movie_id", "semi")
        .groupBy("user_id")
        .count()
    )
    users = model.users.join(seen_counts, "user_id", "left").select(
        *model.users.columns, (coalesce("count", lit(0)) + length).alias("depth")
    )
    requests = users.repartition(
        SHUFFLE_PARTITIONS.get(seen.sparkSession), "user_id"
    ).mapInPandas(
        _make_box_selector(
            seed_candidates.toPandas(), boxes.toPandas(), len(vector_cols)
        ),
        "user_id BIGINT, user_bias DOUBLE, user_factors ARRAY<DOUBLE>, "
        "floor DOUBLE, boxes ARRAY<BIGINT>",
    )
    probes = (
        materialize(requests, "requests")
        .select(*model.users.columns, "floor", explode("boxes").alias("box"))
        .join(broadcast(boxes.select("box", "n_parts")), "box")
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    )
    scores = (
        lookup_join(probes, movies, ["box", "part"])
        .where(col("movie_bias") + model.affinity() >= col("floor"))
        .select("user_id", "movie_id", model.prediction().alias("score"))
        .join(seen, ["user_id", "movie_id"], "anti")
    )
    return rank_top_movies(scores, length).select(
        "user_id", "rank", "movie_id", "score"
    )


def _build_bounding_boxes(
    movies: DataFrame, vector_cols: list[Column]
) -> tuple[DataFrame, DataFrame]:
    """Assign each movie a grid ``box`` and a salt, ``part``, that bounds the rows per join key.

    Return the salted movies and the boxes ``(box, low, high, n_parts)``.
    """
    axes = vector_cols[:_GRID_BITS]
    n_bins = 2 ** (_GRID_BITS // len(axes))
    axis_ranges = movies.agg(
        *(percentile_approx(axis, [0.001, 0.999]) for axis in axes)
    ).first()
    box_id = lit(0)
    for axis, axis_range in zip(axes, axis_ranges):
        low, high = axis_range or (0.0, 0.0)
        bin_index = floor((axis - low) / ((high - low) / n_bins or 1.0))
        box_id = box_id * n_bins + least(greatest(bin_index, lit(0)), lit(n_bins - 1))

    binned_movies = movies.withColumn("box", box_id)
    boxes = binned_movies.groupBy("box").agg(
        array(*map(F.min, vector_cols)).alias("low"),
        array(*map(F.max, vector_cols)).alias("high"),
        ceil(count("*") / HOT_KEY_ROWS.get(movies.sparkSession)).alias("n_parts"),
    )
    boxes = materialize(boxes, "boxes")
    salted_movies = binned_movies.join(broadcast(boxes), "box").select(
        *binned_movies.columns, pmod(xxhash64("movie_id"), "n_parts").alias("part")
    )
    return materialize(salted_movies, "boxed-movies"), boxes


def _make_box_selector(
    seed_candidates: pd.DataFrame, boxes: pd.DataFrame, n_dims: int
) -> Callable:
    """Build a ``mapInPandas`` function that replaces ``depth`` with ``floor`` and ``boxes``."""
    seed_vectors, low, high = (
        np.array(column.tolist()).reshape(-1, n_dims).T
        for column in (seed_candidates["point"], boxes["low"], boxes["high"])
    )
    box_ids = boxes["box"].to_numpy()

    def select_boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _USER_BATCH_SIZE):
                users = batch.iloc[start : start + _USER_BATCH_SIZE]
                queries = np.insert(np.stack(users["user_factors"]), 0, 1.0, axis=1)
                # The lower bound is -inf if ``depth`` exceeds the number of seed candidates.
                seed_scores = np.insert(
                    np.sort(queries @ seed_vectors, axis=1), 0, -np.inf, axis=1
                )
                cutoff_indices = np.maximum(
                    seed_scores.shape[1] - users["depth"].to_numpy(), 0
                )
                lower_bounds = seed_scores[np.arange(len(users)), cutoff_indices]
                lower_bounds -= _SCORE_TOLERANCE * (1 + np.abs(lower_bounds))
                upper_bounds = (
                    np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
                )
                selected_boxes = [
                    box_ids[mask] for mask in upper_bounds >= lower_bounds[:, None]
                ]
                yield users.drop(columns="depth").assign(
                    floor=lower_bounds, boxes=selected_boxes
                )

    return select_boxes
