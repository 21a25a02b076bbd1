"""Encode numeric and categorical columns as sparse feature vectors.

The vocabulary is a DataFrame applied through joins, so it scales to any cardinality.
``StringIndexer`` would collect it to the driver, and does not treat null as a category.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    expr,
    from_json,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from tallymill.operators.joins import chain_lookup_joins
from tallymill.operators.ranking import global_rank


@dataclass(frozen=True)
class FeatureEncoder:
    """Encode rows as the numeric columns followed by a one-hot block per categorical column.

    Each block has one indicator per category, including null, in descending order of frequency.
    ``vocabulary`` is a materialized table of ``(block, value, position)``, and ``blocks`` holds the
    index range of each block.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    vocabulary: DataFrame
    blocks: Sequence[range]

    @property
    def n_features(self) -> int:
        """The size of the feature vector."""
        return len(self.numeric) + sum(map(len, self.blocks))

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "FeatureEncoder":
        """Build the vocabulary by assigning a vector position to each category in ``df``."""
        values = array(*(col(name).cast("string") for name in categorical))
        entries = df.select(
            posexplode(values.cast("array<string>")).alias("block", "value")
        )
        counts = entries.groupBy("block", "value").count()
        ranked = global_rank(counts, "block", desc("count"), asc_nulls_last("value"))
        position = (col("rank") + (len(numeric) - 1)).cast("int").alias("position")
        vocabulary = ranked.select("block", "value", position)
        block_sizes = Counter(dict(vocabulary.groupBy("block").count().collect()))
        offsets = accumulate(
            (block_sizes[i] for i in range(len(categorical))), initial=len(numeric)
        )
        return cls(
            numeric,
            categorical,
            vocabulary,
            [range(*bounds) for bounds in pairwise(offsets)],
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a sparse vector that any ``pyspark.ml`` estimator accepts."""
        known_entries = "filter(arrays_zip(positions, feature_values), entry -> entry.positions >= 0)"
        vector_struct = f"""struct(0Y AS type, {self.n_features} AS size,
                            {known_entries}.positions AS indices, {known_entries}.feature_values AS values)"""
        # Spark SQL has no sparse vector constructor, but can parse VectorUDT's struct from JSON.
        schema = StructType().add("features", VectorUDT())
        parsed = from_json(
            expr(f"to_json(struct({vector_struct} AS features))"), schema
        )
        return self.transform(df).select(
            *df.columns, parsed["features"].alias("features")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``positions`` and ``feature_values``, with one entry per encoded column.

        Unseen categories get a null position.
        """
        join_keys, lookups = {}, {}
        for block, name in enumerate(self.categorical):
            # Wrap the join key in a struct to make the join null-safe.
            key = f"_key{block}"
            join_keys[key] = struct(col(name).cast("string").alias("value"))
            lookups[key] = self.vocabulary.filter(f"block = {block}").selectExpr(
                f"struct(value) AS {key}", f"position AS _position{block}"
            )
        encoded = chain_lookup_joins(df.withColumns(join_keys), lookups, "left")
        blocks = range(len(self.categorical))
        positions = [
            *map(lit, range(len(self.numeric))),
            *(f"_position{i}" for i in blocks),
        ]
        values = [col(name).cast("double") for name in self.numeric] + [lit(1.0)] * len(
            blocks
        )
        return encoded.select(
            *df.columns,
            array(*positions).alias("positions"),
            array(*values).alias("feature_values"),
        )
