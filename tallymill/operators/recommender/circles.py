"""Join packed lists to the rows that request them, without shuffling one copy per request.

Similar users request mostly the same lists: the raters of the same movies, or the histories of the
same neighbours. The *owners* of requests are therefore assigned to bounded-size *partition groups*
by their *anchor*, the longest list each one requests. A list is shuffled once per group that needs
it, then attached to the individual requests within the task. Grouping only affects data locality:
owners with nothing in common get the same results, at the cost of one copy per request.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.joins import (
    fits_broadcast,
    chain_lookup_joins,
    lookup_join,
    shuffle_lookup_join,
)
from tallymill.operators.recommender.matrix import SparseMatrix
from tallymill.scratch import materialize
from tallymill.settings import TILE_SIZE

PARTITION_GROUP = "_circle"

# Split a partition group once its requests would fill this many tiles.
_TILES_PER_GROUP = 30


def join_packed_lists(
    requests: DataFrame,
    owner_col: str,
    matrix: SparseMatrix,
    lists: DataFrame,
    keys: list[str],
    own_lists: DataFrame | None = None,
) -> DataFrame:
    """Join ``requests`` to ``lists`` on ``keys``, and optionally to ``own_lists`` on ``owner_col``.

    ``lists`` holds matrix cells packed into one row per key, with an array of ``values``.
    ``requests`` and ``lists`` are read several times, so they should be materialized, ideally with
    requests clustered by owner. The result is partitioned for ``aggregate_within_partitions`` and
    may include a ``PARTITION_GROUP`` column for that purpose.
    """
    if matrix.fits_broadcast():
        partitioned = matrix.gather(requests, owner_col)
        if own_lists is not None:
            partitioned = partitioned.join(own_lists.hint("merge"), owner_col)
        return partitioned.join(broadcast(lists), keys)

    groups = assign_partition_groups(
        requests, owner_col, lists.selectExpr(*keys, "size(values) AS length"), keys
    )
    grouped_requests = lookup_join(requests, groups, owner_col)
    if not fits_broadcast(groups):
        grouped_requests = materialize(grouped_requests, "requests")
    if by_chunk := matrix.gathers_by_chunk(requests):
        grouped_requests = grouped_requests.withColumn(
            PARTITION_GROUP, F.hash(PARTITION_GROUP, "chunk")
        )

    sources = {"_own_list": (own_lists, [owner_col])} if own_lists is not None else {}
    sources["_list"] = lists, keys
    rows = grouped_requests.withColumn("_kind", lit(0))
    for source_id, (name, (table, join_keys)) in enumerate(sources.items(), 1):
        replicas = _replicate_lists_per_group(
            grouped_requests, table, join_keys, name
        ).withColumn("_kind", lit(source_id))
        rows = rows.unionByName(replicas, allowMissingColumns=True)
    # A window reuses the group partitioning, whereas a join would shuffle again on all its keys.
    rows = matrix.spread(rows, PARTITION_GROUP)
    for source_id, (name, (_, join_keys)) in enumerate(sources.items(), 1):
        matched_list = first(name, ignorenulls=True).over(
            Window.partitionBy(PARTITION_GROUP, *join_keys)
        )
        is_matched_request = f"_kind = 0 AND {name} IS NOT NULL"
        rows = rows.withColumn(name, matched_list).filter(
            f"{is_matched_request} OR _kind > {source_id}"
        )
    rows = rows.select(*grouped_requests.columns, *(f"{name}.*" for name in sources))
    return rows.drop(PARTITION_GROUP) if by_chunk else rows


def get_partition_group_columns(df: DataFrame) -> list[str]:
    """Return the column, if any, that a projection must keep for ``aggregate_within_partitions``."""
    return [PARTITION_GROUP] if PARTITION_GROUP in df.columns else []


def aggregate_within_partitions(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, which must include the owner, reusing the list join's partitioning."""
    return (
        df.groupBy(*get_partition_group_columns(df), *keys)
        .agg(*aggregates)
        .drop(PARTITION_GROUP)
    )


def assign_partition_groups(
    requests: DataFrame, owner_col: str, lengths: DataFrame, keys: list[str]
) -> DataFrame:
    """Return a materialized ``(owner_col, PARTITION_GROUP)`` table, given each list's ``length``."""
    anchors = _reassign_to_majority_anchor(
        find_anchor_keys(requests, owner_col, lengths, keys), requests, owner_col, keys
    )
    return split_anchor_groups(
        anchors, owner_col, _TILES_PER_GROUP * TILE_SIZE.get(requests.sparkSession)
    )


def find_anchor_keys(
    requests: DataFrame, owner_col: str, lengths: DataFrame, keys: list[str]
) -> DataFrame:
    """Return ``(owner_col, leader, n_requests)``, where ``leader`` is the owner's anchor key.

    The anchor key is the hash of the keys of the longest requested list. Lists below the mean
    ``length`` are not worth sharing, so an owner that requests only those gets its own anchor.
    """
    long_lists = lengths.filter(col("length") >= lengths.agg(avg("length")).scalar())
    long_lists = materialize(long_lists, "lengths")
    request_lengths = lookup_join(
        requests.select(owner_col, *keys), long_lists, keys, "left"
    )
    anchor = when(isnull("length"), xxhash64(lit(0), owner_col)).otherwise(
        xxhash64(*keys)
    )
    longest = F.max(struct("length", anchor.alias("leader"))).alias("longest")
    anchors = request_lengths.groupBy(owner_col).agg(
        longest, count("*").alias("n_requests")
    )
    return materialize(
        anchors.select(owner_col, "longest.leader", "n_requests"), "leaders"
    )


def split_anchor_groups(
    anchors: DataFrame, owner_col: str, max_requests: int
) -> DataFrame:
    """Return ``(owner_col, PARTITION_GROUP)``, salted to cap groups at about ``max_requests``."""
    split_counts = anchors.groupBy("leader").agg(
        expr(f"ceil(sum(n_requests) / {max_requests}) AS n")
    )
    split_counts = materialize(split_counts.filter("n > 1"), "large-circles")
    group_id = F.hash("leader", pmod(xxhash64(owner_col), coalesce("n", lit(1)))).alias(
        PARTITION_GROUP
    )
    groups = lookup_join(anchors, split_counts, "leader", "left").select(
        owner_col, group_id
    )
    return materialize(groups, "circles")


def _reassign_to_majority_anchor(
    anchors: DataFrame, requests: DataFrame, owner_col: str, keys: list[str]
) -> DataFrame:
    """Replace each anchor with the most common anchor among the owners that request its list."""
    requested_keys = requests.select(owner_col, xxhash64(*keys).alias("leader"))
    anchor_keys = materialize(anchors.select("leader").distinct(), "leading-lists")
    lookups = {
        "leader": anchor_keys,
        owner_col: anchors.selectExpr(owner_col, "leader AS choice"),
    }
    votes = (
        chain_lookup_joins(requested_keys, lookups).groupBy("leader", "choice").count()
    )
    majority_anchors = votes.groupBy("leader").agg(
        expr("max(struct(count, choice)).choice AS choice")
    )
    joined = lookup_join(
        anchors, materialize(majority_anchors, "majorities"), "leader", "left"
    )
    return joined.selectExpr(owner_col, "nvl(choice, leader) AS leader", "n_requests")


def _replicate_lists_per_group(
    grouped_requests: DataFrame, lists: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Return one copy of each list, as the struct ``name``, per partition group requesting it."""
    group_keys = materialize(
        grouped_requests.select(PARTITION_GROUP, *keys)
        .repartition(PARTITION_GROUP)
        .distinct(),
        "deliveries",
    )
    payload = struct(*lists.drop(*keys).columns).alias(name)
    return shuffle_lookup_join(group_keys, lists, keys).select(
        PARTITION_GROUP, *keys, payload
    )
