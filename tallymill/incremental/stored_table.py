"""Crash-safe, idempotent upserts on plain Parquet.

Each table version is a new directory containing its inserted or updated rows. A version is
committed only once Spark writes the ``_SUCCESS`` marker, and is immutable from then on. Nothing is
renamed, overwritten or deleted, so a crash cannot corrupt existing data.

Within a directory, rows are bucketed by a hash of the leading key. Reads resolve each key to its
latest version, starting from its bucket's last snapshot (merge-on-read). Merges read, and
snapshots rewrite, only the affected buckets.

Concurrent writers are not supported.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from tallymill.filesystem import HadoopDirectory
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize
from tallymill.settings import SNAPSHOT_EVERY, STORE_BUCKETS

_FOLDER_NAME = re.compile(
    r"([0-9]{12})-(changes|snapshot)-(?:of-([0-9]+)-)?[0-9a-f]{32}"
)
_BUCKET_NAME = re.compile(r"bucket=([0-9]+)")


class _Part(NamedTuple):
    version: int
    is_snapshot: bool
    n_buckets: int
    name: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path`` with primary key ``keys``. Without keys, it is append-only.

    Rows are bucketed by the SQL expression ``bucket_by``, which defaults to the first key.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    bucket_by: str | None = None
    # Bucket ids per committed directory. Safe to cache because these directories are immutable.
    _contents: dict[_Part, list[int]] = field(
        default_factory=dict, init=False, compare=False
    )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return next((part.version + 1 for part in self._complete_parts()), 0)

    def bucket(self) -> Column:
        """Return an expression that computes a row's bucket id."""
        bucket_expr = self.bucket_by or (self.keys[0] if self.keys else "0")
        return expr(f"int(pmod(xxhash64({bucket_expr}), {self._n_buckets()}))")

    def read(
        self, matching: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``.

        The scan is pruned to the buckets that the rows of ``near`` hash to. ``near`` defaults to
        ``matching``, which must then include the first key column.
        """
        near = matching if near is None else near
        return self._current(self._live_folders(self._buckets_of(near)), matching)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        for part in self._complete_parts():
            if part.version == version and not part.is_snapshot:
                return self._scan(
                    [(part, bucket) for bucket in self._contents[part]]
                ).drop("_version")
        raise LookupError(f"{self.path} has no version {version}")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Commit ``df``, which must have unique keys, as ``version``. No-op if already committed."""
        if version < self.next_version():
            return
        self._write(df, version, "changes")
        max_parts = SNAPSHOT_EVERY.get(self.spark)
        if to_compact := {
            bucket: parts
            for bucket, parts in self._live_folders().items()
            if len(parts) > max_parts
        }:
            self._write(self._current(to_compact, matching=None), version, "snapshot")

    def upsert_newer(self, df: DataFrame, order_col: str, version: int) -> None:
        """Upsert the rows whose key is new or whose ``order_col`` exceeds the stored value."""
        if 0 < self.next_version() <= version:
            df = materialize(df, "delivery")
            new_df = df.alias("new")
            old_df = self.read(df.select(*self.keys)).alias("old")
            is_stale = col(f"old.{order_col}") >= col(f"new.{order_col}")
            df = new_df.join(old_df, [*self._same_key(), is_stale], "anti")
        self.upsert(df, version)

    def upsert_sums(self, df: DataFrame, sum_col: str, version: int) -> None:
        """Add each row's ``sum_col`` to the stored total for its key."""
        if 0 < self.next_version() <= version:
            df = materialize(df, "delivery")
            combined_df = df.unionByName(self.read(df.select(*self.keys)))
            df = combined_df.groupBy(*self.keys).agg(F.sum(sum_col).alias(sum_col))
        self.upsert(df, version)

    def superseded(self) -> list[str]:
        """List directories fully superseded by later snapshots. A retention job may delete them."""
        live_parts = {part for parts in self._live_folders().values() for part in parts}
        latest_version = self.next_version() - 1
        stale_parts = (
            part
            for part in self._parts()
            if part.version < latest_version and part not in live_parts
        )
        return [f"{self.path}/{part.name}" for part in stale_parts]

    def _parts(self) -> list[_Part]:
        """List all version directories, including uncommitted ones, newest first."""
        matches = [
            *filter(
                None,
                map(
                    _FOLDER_NAME.fullmatch,
                    HadoopDirectory(self.spark, self.path).names(),
                ),
            )
        ]
        if not all(m[3] for m in matches):
            raise ValueError(
                f"{self.path} was written without buckets; begin a new store"
            )
        parts = (_Part(int(m[1]), m[2] == "snapshot", int(m[3]), m[0]) for m in matches)
        return sorted(parts, reverse=True)

    def _complete_parts(self) -> Iterator[_Part]:
        for part in self._parts():
            if part not in self._contents:
                names = HadoopDirectory(self.spark, f"{self.path}/{part.name}").names()
                if "_SUCCESS" not in names:
                    continue
                self._contents[part] = [
                    int(m[1]) for m in map(_BUCKET_NAME.fullmatch, names) if m
                ]
            yield part

    def _n_buckets(self) -> int:
        latest_part = next(self._complete_parts(), None)
        return latest_part.n_buckets if latest_part else STORE_BUCKETS.get(self.spark)

    def _live_folders(
        self, buckets: Collection[int] | None = None
    ) -> dict[int, list[_Part]]:
        """Map each selected non-empty bucket to its parts, from newest back to its last snapshot."""
        live_parts = defaultdict(list)
        for part in self._complete_parts():
            for bucket in self._contents[part]:
                if (buckets is None or bucket in buckets) and not (
                    live_parts[bucket] and live_parts[bucket][-1].is_snapshot
                ):
                    live_parts[bucket].append(part)
        return live_parts

    def _buckets_of(self, df: DataFrame | None) -> set[int] | None:
        if df is None:
            return None
        # Hashes depend on the data type, so cast the keys to the table schema first.
        schema_fields = [
            f for f in StructType.fromDDL(self.schema) if f.name in df.columns
        ]
        return {
            bucket
            for (bucket,) in df.to(StructType(schema_fields))
            .select(self.bucket())
            .distinct()
            .collect()
        }

    def _current(
        self, live_parts: dict[int, list[_Part]], matching: DataFrame | None
    ) -> DataFrame:
        base_dirs = [(parts[-1], bucket) for bucket, parts in live_parts.items()]
        delta_dirs = [
            (part, bucket)
            for bucket, parts in live_parts.items()
            for part in parts[:-1]
        ]
        if not self.keys or not delta_dirs:
            return self._scan(base_dirs + delta_dirs, matching).drop("_version")
        # The base holds most of the data and is not shuffled as long as the deltas can be broadcast.
        base_df = self._scan(base_dirs, matching).drop("_version")
        delta_df = self._scan(delta_dirs, matching)
        value_cols = [name for name in base_df.columns if name not in self.keys]
        latest_df = delta_df.groupBy(*self.keys).agg(
            *(max_by(c, "_version").alias(c) for c in value_cols)
        )
        unchanged_df = base_df.alias("old").join(
            delta_df.alias("new"), self._same_key(), "anti"
        )
        return unchanged_df.unionByName(latest_df)

    def _same_key(self) -> list[Column]:
        return [col(f"new.{key}").eqNullSafe(col(f"old.{key}")) for key in self.keys]

    def _scan(
        self, bucket_dirs: list[tuple[_Part, int]], matching: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _version BIGINT")
        df = reader.parquet(
            *(
                f"{self.path}/{part.name}/bucket={bucket}"
                for part, bucket in bucket_dirs
            )
        )
        return df if matching is None else _filter_by_keys(df, matching)

    def _write(self, df: DataFrame, version: int, part_type: str) -> None:
        metadata_cols = {
            "_version": lit(version).cast("bigint"),
            "bucket": self.bucket(),
        }
        versioned_df = df.to(StructType.fromDDL(self.schema)).withColumns(metadata_cols)
        # Rebalancing keeps the file count per bucket low while still splitting skewed buckets.
        sorted_df = versioned_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        dir_name = f"{version:012d}-{part_type}-of-{self._n_buckets()}-{uuid4().hex}"
        writer.partitionBy("bucket").parquet(f"{self.path}/{dir_name}")


def _filter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    # The range filter on the leading key is pushed down, so the scan can skip old ids or dates.
    leading_key = col(wanted.columns[0])
    min_key, max_key = (
        wanted.agg(agg_func(leading_key)).scalar() for agg_func in (F.min, F.max)
    )
    in_range_df = df.filter(
        leading_key.between(min_key, max_key) | leading_key.isNull()
    )
    join_key = struct(*wanted.columns).alias("_key")
    return lookup_join(
        in_range_df.select("*", join_key), wanted.select(join_key), "_key", "semi"
    ).drop("_key")
