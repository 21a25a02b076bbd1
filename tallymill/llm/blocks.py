"""Apply vectorized functions to large numbers of small, bounded row groups."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tallymill.llm.workspace import spread
from tallymill.settings import Setting

# Large candidate groups are split into tiles of about this many nodes. A block holds two tiles.
TILE_NODES = Setting("spark.tallymill.llm.tileNodes", 256)

Block = dict[str, pa.Array]


def map_blocks(
    df: DataFrame,
    keys: list[str],
    func: Callable[[dict, Block], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's key and non-key columns. Group size must be bounded.

    Unlike ``applyInArrow``, this sends many groups to Python per batch.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                func(key, dict(zip(value_cols, block.values.flatten(), strict=True)))
                for key, block in zip(
                    batch.select(keys).to_pylist(), batch["members"], strict=True
                )
            ]
            columns = {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            yield pa.record_batch(columns)

    members = collect_list(struct(*value_cols)).alias("members")
    return (
        spread(df, *keys)
        .groupBy(*keys)
        .agg(members)
        .mapInArrow(process_batches, schema)
    )
