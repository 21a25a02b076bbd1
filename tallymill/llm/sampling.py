"""Deterministic, size-limited text sampling for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from tallymill.llm.batches import sanitize_text
from tallymill.scratch import materialize


def sampling_keys() -> list[Column]:
    """Return the hash (``draw``) and size (``n_bytes``) used in place of a text during sampling."""
    return [
        xxhash64(sanitize_text()).alias("draw"),
        octet_length(sanitize_text()).alias("n_bytes"),
    ]


def sample_texts(
    docs: DataFrame, targets: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Materialize a ``(draw, text, target)`` sample of distinct texts within both size limits.

    ``targets(draw, n_bytes, target)`` lists the eligible texts by their ``sampling_keys``.
    Duplicates count once, with their mean target, so they cannot dominate the sample. The texts
    with the lowest hashes are selected, untruncated, regardless of ids or partitioning.
    """
    if min(max_rows, max_bytes) < 1:
        raise ValueError("the bounds of a sample must be at least 1")
    deduplicated = targets.groupBy("draw", "n_bytes").agg(avg("target").alias("target"))
    candidates = (
        deduplicated.filter(col("n_bytes") <= max_bytes).orderBy("draw").limit(max_rows)
    )
    candidates = candidates.withColumn(
        "total", F.sum("n_bytes").over(Window.orderBy("draw"))
    )
    selected = materialize(
        candidates.filter(col("total") <= max_bytes).select("draw", "target"), "draws"
    )
    texts = docs.select(sanitize_text().alias("text"), *sampling_keys()).join(
        broadcast(selected), "draw"
    )
    return materialize(texts.select("draw", "text", "target").distinct(), "sample")
