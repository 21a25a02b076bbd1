"""Ranking operators that never sort an unbounded group in a single task.

Each function adds a 1-based ``rank`` column. The sort keys must define a total order; otherwise
ties are broken nondeterministically.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    rint,
    row_number,
    spark_partition_id,
    when,
)

from tallymill.functions.columns import array_literal
from tallymill.scratch import materialize

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows, merging only the local top ``k`` of each partition."""
    _require_positive(k)
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", _row_number([], order_by).cast("bigint"))
    )


def top_k_per_group(
    df: DataFrame, group_by: str | list[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    Each partition is limited to ``k`` rows per group before the shuffle. Spark does this
    automatically for a small ``k``; for a larger one the limit is applied explicitly.
    """
    _require_positive(k)
    group_cols = [group_by] if isinstance(group_by, str) else group_by
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = _filter_by_row_number(
            with_partition_id, [*group_cols, "_task"], k, order_by
        ).drop("_task", "rank")
    return _filter_by_row_number(df, group_cols, k, order_by).withColumn(
        "rank", col("rank").cast("bigint")
    )


def global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Rank all rows by numbering within sorted range partitions and adding partition offsets."""
    numbered = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    numbered = materialize(numbered, "ranges")
    partition_stats = (
        numbered.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    offsets, last_rank = {}, 0
    for partition_id, row_count, max_row_id in sorted(partition_stats):
        last_rank += row_count
        offsets[partition_id] = last_rank - max_row_id
    offset_list = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = get(array_literal(offset_list, "BIGINT"), "_range")
    return numbered.select(*df.columns, (col("_serial") + offset).alias("rank"))


def desc_rounded(col_name: str) -> Column:
    """Return a descending sort expression for a computed double, rounded to nine decimal places.

    The low-order bits of a floating-point sum depend on summation order and must not break ties.
    ``rint`` avoids the per-row decimal arithmetic of rounding to a scale.
    """
    value = col(col_name)
    return when(F.abs(value) < 2.0**53, rint(value * 1e9) / 1e9).otherwise(value).desc()


def _filter_by_row_number(
    df: DataFrame, group_cols: list[str], k: int, order_by: tuple
) -> DataFrame:
    return df.withColumn("rank", _row_number(group_cols, order_by)).filter(
        col("rank") <= k
    )


def _row_number(group_cols: list[str], order_by: tuple) -> Column:
    return row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def _require_positive(k: int) -> None:
    if k < 1:
        raise ValueError(f"a ranking needs at least 1 row, not {k}")
