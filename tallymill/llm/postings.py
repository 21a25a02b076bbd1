"""Group large numbers of ``(key, value)`` postings by key.

A corpus has hundreds of postings per document, and most keys occur once. Shuffling one row per
posting would cost far more than shuffling the source text. Instead, each task partitions its
postings into shards by key and emits one packed row per shard. The shard count scales with the
number of postings, so a shard always fits in memory.

With millions of shards, each packed row would again hold a single posting. Each task therefore
writes to a bounded number of shard ranges, which are combined and repacked for the next shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.arrays import (
    strings_to_bytes,
    run_start_mask,
    run_offsets,
    bytes_to_strings,
)
from tallymill.settings import SHUFFLE_PARTITIONS, Setting

# Number of postings to pack or group at a time.
SHARD_POSTINGS = Setting("spark.tallymill.llm.shardPostings", 1_000_000)
# Rows with fewer postings than this cost more than an extra shuffle stage.
_MIN_POSTINGS_PER_ROW = 16

PACKED_SCHEMA = "shard INT, keys BINARY, values BINARY, repeats BINARY"

# Parallel arrays of unsigned 64-bit hash keys and signed 64-bit values.
Postings = tuple[np.ndarray, np.ndarray]
# Emits the postings for a batch of rows.
PostingEmitter = Callable[[pa.RecordBatch], Iterable[Postings]]
# Takes postings sorted by key and returns those to shuffle, optionally with partitioning hashes.
Combiner = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions postings by the upper 32 bits of the key, then truncates keys to ``key_type``.

    ``combine`` runs map-side before every shuffle stage and must handle any hot keys.
    """

    count: int
    capacity: int
    combine: Combiner
    key_type: type

    @property
    def spans(self) -> list[int]:
        """The number of shards covered by one packed row at each shuffle stage. The last is 1."""
        max_fan_out, n_stages = max(self.capacity // _MIN_POSTINGS_PER_ROW, 2), 1
        while max_fan_out**n_stages < self.count:
            n_stages += 1
        fan_out = int(self.count ** (1 / n_stages)) + 1
        return [fan_out**remaining for remaining in reversed(range(n_stages))]

    def send(self, df: DataFrame, emit: PostingEmitter) -> DataFrame:
        """Combine and pack the postings that ``emit`` produces for each batch of ``df``."""
        return self._hop(df, emit, self.spans[0])

    def pack(self, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Pack in-memory postings that are already combined, in the same format as ``send``."""
        return self._pack(self.spans[0], keys, values)

    def receive(
        self,
        packed: DataFrame,
        reduce: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle postings to their shards, sort each shard by key and apply ``reduce`` to it."""

        def unpack_batch(batch: pa.RecordBatch) -> list[Postings]:
            return [_unpack(pa.table(batch), np.uint64)]

        def reduce_shard(shard: pa.Table) -> pa.Table:
            return reduce(*_sort_by_key(*_unpack(shard, self.key_type)))

        for span in self.spans[1:]:
            # Intermediate stages don't need whole ranges, so Spark may split them to balance tasks.
            rebalanced = packed.hint("rebalance", "shard").sortWithinPartitions("shard")
            packed = self._hop(rebalanced, unpack_batch, span)
        return packed.groupBy("shard").applyInArrow(reduce_shard, schema)

    def _hop(self, df: DataFrame, emit: PostingEmitter, span: int) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (chunk for batch in batches for chunk in emit(batch))
            for postings in _batch_postings(chunks, self.capacity):
                yield from self._pack(
                    span, *self.combine(*_sort_by_key(*postings))
                ).to_batches()

        return df.mapInArrow(pack_partition, PACKED_SCHEMA)

    def _pack(
        self,
        span: int,
        keys: np.ndarray,
        values: np.ndarray,
        partition_keys: np.ndarray | None = None,
    ) -> pa.Table:
        """Pack postings into one row per range of ``span`` shards, run-length encoding values."""
        shards = (
            ((keys if partition_keys is None else partition_keys) >> 32).view(np.int64)
            % self.count
            // span
        )
        order = np.argsort((shards << 32) | (values & 0xFFFFFFFF))
        keys = keys.astype(self.key_type) if span == 1 else keys
        shards = shards[order]
        keys = keys[order]
        values = values[order]
        shard_offsets = run_offsets(shards)
        is_boundary = np.zeros(len(values) + 1, bool)
        is_boundary[shard_offsets] = is_boundary[run_offsets(values)] = True
        run_bounds = np.flatnonzero(is_boundary)
        shard_run_offsets = np.searchsorted(run_bounds, shard_offsets)
        return pa.table(
            {
                "shard": shards[shard_offsets[:-1]].astype(np.int32),
                "keys": _to_binary_array(keys, shard_offsets),
                "values": _to_binary_array(values[run_bounds[:-1]], shard_run_offsets),
                "repeats": _to_binary_array(
                    np.diff(run_bounds).astype(np.int32), shard_run_offsets
                ),
            }
        )


def create_shard_partitioner(
    spark: SparkSession, n_postings: int, combine: Combiner, key_type: type = np.uint64
) -> ShardPartitioner:
    """Create a partitioner with enough shards to hold the postings and use every shuffle task."""
    capacity = SHARD_POSTINGS.get(spark)
    n_shards = max(n_postings // capacity + 1, 2 * SHUFFLE_PARTITIONS.get(spark))
    return ShardPartitioner(n_shards, capacity, combine, key_type)


def has_multiple_values(is_key_start: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Flag keys with multiple distinct values, given where each key starts in sorted postings."""
    has_multiple = np.zeros(np.count_nonzero(is_key_start), bool)
    has_multiple[
        np.cumsum(is_key_start)[run_start_mask(values) & ~is_key_start] - 1
    ] = True
    return has_multiple


def _batch_postings(chunks: Iterable[Postings], capacity: int) -> Iterator[Postings]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= capacity:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _unpack(packed: pa.Table, key_type: type) -> Postings:
    keys, values, run_lengths = (
        strings_to_bytes(packed[name].combine_chunks())[0].view(dtype)
        for name, dtype in (("keys", key_type), ("values", "i8"), ("repeats", "i4"))
    )
    return keys, np.repeat(values, run_lengths)


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> Postings:
    order = np.argsort(keys)
    return keys[order], values[order]


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return bytes_to_strings(values, offsets * values.itemsize, pa.binary())
