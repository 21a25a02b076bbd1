"""Tests that packed postings are routed to their shards intact in one or more shuffle rounds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.arrays import run_offsets, mix_hash
from tallymill.llm.postings import ShardPartitioner


@pytest.mark.parametrize(("capacity", "hops"), [(10_000, 1), (400, 2), (128, 3)])
def test_totals_are_independent_of_shuffle_round_count(spark, capacity, hops):
    def build_postings(batch):
        return [
            (mix_hash(batch["key"].to_numpy().view(np.uint64)), batch["id"].to_numpy())
        ]

    def sum_by_key(keys, values):
        run_starts = run_offsets(keys)[:-1]
        return keys[run_starts], np.add.reduceat(values, run_starts)

    def summarize_shard(keys, values):
        distinct_keys, totals = sum_by_key(keys, values)
        posting_counts = np.diff(run_offsets(keys))
        return pa.table(
            {
                "key": distinct_keys.astype(np.int64),
                "total": totals,
                "arrived": posting_counts,
            }
        )

    input_df = spark.range(0, 9000, 1, 6).selectExpr(
        "id", "IF(id % 3 = 0, 7, id % 2000) AS key"
    )
    partitioner = ShardPartitioner(300, capacity, sum_by_key, np.uint32)
    actual = partitioner.receive(
        partitioner.send(input_df, build_postings),
        summarize_shard,
        "key LONG, total LONG, arrived LONG",
    )
    actual = actual.collect()

    ids = np.arange(9000, dtype=np.uint64)
    expected = Counter()
    keys = mix_hash(np.where(ids % 3 == 0, 7, ids % 2000)).astype(np.uint32)
    for value, key in enumerate(keys.tolist()):
        expected[key] += value
    assert len(partitioner.spans) == hops
    assert sorted((row.key, row.total) for row in actual) == sorted(expected.items())
    assert max(row.arrived for row in actual) == (6 if hops == 1 else 1)


def test_packing_stays_efficient_with_twenty_million_shards():
    partitioner = ShardPartitioner(
        20_000_000, 1_000_000, lambda keys, values: (keys, values), np.uint32
    )
    ids = np.arange(partitioner.capacity)
    packed = partitioner.pack(mix_hash(ids.view(np.uint64)), ids)
    assert len(partitioner.spans) == 2 and partitioner.capacity / packed.num_rows > 200
