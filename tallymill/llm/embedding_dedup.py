"""Near-duplicate embedding detection using binary code filtering and exact cosine verification.

1. Deduplicate identical vectors, then compute codes and correction factors for each.
2. Shuffle only the codes into LSH buckets. Within a bucket, a pair is a candidate if the upper
   confidence bound of its estimated cosine similarity reaches the threshold.
3. Send full vectors only to blocks where they are part of a candidate pair, and verify only those
   pairs. Each block returns counts and a spanning forest rather than its pairs.

A pair is assigned to its first matching band, so it is counted once. Oversized buckets are split
into tiles, and each pair of tiles forms a block. Each vector dimension has its own buckets.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tallymill.llm.arrays import (
    strings_to_bytes,
    from_matrix,
    to_matrix,
    bytes_to_strings,
    to_struct,
)
from tallymill.llm.batches import map_slices
from tallymill.llm.binary_codes import RotationEncoder, choose_lsh_bands
from tallymill.llm.blocks import TILE_NODES, Block, map_blocks
from tallymill.llm.union_find import components, find_roots
from tallymill.llm.vectors import (
    cosine_similarities,
    per_dimension,
    rescale_vectors,
    filter_valid_vectors,
)
from tallymill.llm.workspace import workspace
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

_BUCKET_SIZE = 128
_COMPONENTS_PER_CHUNK = 1 << 18
_BUCKET_KEYS = ["dimension", "band", "bucket"]
_BLOCK_KEYS = [*_BUCKET_KEYS, "low", "high"]


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-5,
    standard_errors: float = 6.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each id in ``embeddings_df``.

    Pairs below the cosine ``threshold`` are never linked. A pair exactly at the threshold shares no
    band with probability about ``miss_rate``; otherwise it is missed only if its similarity is
    underestimated by more than ``standard_errors`` standard errors. Each connected component is
    identified by its smallest id, which is marked ``kept``.

    Only vectors of the same dimension are compared, and those rejected by ``filter_valid_vectors``
    have no links. A duplicated id gets one row, as does the null id, which is kept. Columns other
    than ``vec_id`` and ``embedding`` are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    with workspace(embeddings_df.sparkSession) as scope:
        distinct_df, id_map_df = _deduplicate_exact_vectors(
            filter_valid_vectors(embeddings_df)
        )
        lsh_params = choose_lsh_bands(
            distinct_df.count(), _BUCKET_SIZE, threshold, miss_rate
        )
        matcher = _NearDuplicateMatcher(seed, *lsh_params, threshold, standard_errors)
        edges_df = materialize(
            _find_duplicate_edges(distinct_df, matcher), "vector-links"
        )
        return scope.keep(
            _build_dedup_report(embeddings_df, id_map_df, edges_df), "vector-components"
        )


@lru_cache(maxsize=8)
def _get_encoder(dimension: int, seed: int) -> RotationEncoder:
    return RotationEncoder(dimension, seed=seed)


@dataclass(frozen=True)
class _NearDuplicateMatcher:
    """Encodes batches of vectors and finds near-duplicates within a block."""

    seed: int
    bands: int
    band_bits: int
    threshold: float
    standard_errors: float

    def encode(self, vectors: np.ndarray) -> pa.Array:
        encoder = _get_encoder(vectors.shape[1], self.seed)
        codes, factors = encoder.encode(vectors)
        return to_struct(
            code=bytes_to_strings(
                codes, np.arange(len(codes) + 1) * codes.shape[1], pa.binary()
            ),
            factors=from_matrix(factors),
            buckets=from_matrix(encoder.band_keys(codes, self.bands, self.band_bits)),
        )

    def suspects(self, key: dict, block: Block) -> dict[str, np.ndarray]:
        """Return the block members that appear in a candidate pair."""
        indices = np.unique(self._plausible_pairs(key, block))
        members = {name: block[name].to_numpy()[indices] for name in ("node", "tile")}
        return {
            name: np.full(len(indices), value) for name, value in key.items()
        } | members

    def links(self, key: dict, block: Block) -> dict[str, np.ndarray]:
        """Verify candidate pairs and return each matched node's link count and union-find root."""
        pairs = self._plausible_pairs(key, block)
        vectors = rescale_vectors(to_matrix(block["vector"]))
        n_chunks = pairs.shape[1] * vectors.shape[1] // _COMPONENTS_PER_CHUNK + 1
        similarities = [
            cosine_similarities(vectors[a], vectors[b])
            for a, b in np.array_split(pairs, n_chunks, axis=1)
        ]
        a, b = pairs[:, np.concatenate(similarities) >= self.threshold]

        nodes = block["node"].to_numpy()
        weights = block["n_copies"].to_numpy()
        counts = np.bincount(
            np.append(a, b), weights[np.append(b, a)], len(nodes)
        ).astype(np.int64)
        roots = nodes[find_roots(len(nodes), a, b)]
        is_linked = counts > 0
        return {
            "node": nodes[is_linked],
            "n_links": counts[is_linked],
            "root": roots[is_linked],
        }

    def _plausible_pairs(self, key: dict, block: Block) -> np.ndarray:
        encoder = _get_encoder(key["dimension"], self.seed)
        factors = to_matrix(block["factors"])
        codes = strings_to_bytes(block["code"])[0].reshape(len(factors), -1)
        reconstructed = encoder.reconstruct(codes, factors)
        tiles = block["tile"].to_numpy()
        left = np.flatnonzero(tiles == key["low"])
        right = np.flatnonzero(tiles == key["high"])
        estimates = encoder.estimate(reconstructed[left], reconstructed[right])
        # The block's widest bound prunes nearly all pairs; compute per-pair bounds for the rest.
        min_factors = factors.min(axis=0)
        rows, columns = np.nonzero(
            estimates >= self._least_estimate(encoder, min_factors, min_factors)
        )
        pairs = np.stack([left[rows], right[columns]])
        is_candidate = estimates[rows, columns] >= self._least_estimate(
            encoder, *factors[pairs]
        )
        pairs = pairs[:, is_candidate & ((rows < columns) | (key["low"] < key["high"]))]
        if pairs.size:
            for prior_band_keys in encoder.band_keys(
                codes, key["band"], self.band_bits
            ).T:
                pairs = pairs[:, prior_band_keys[pairs[0]] != prior_band_keys[pairs[1]]]
        return pairs

    def _least_estimate(
        self,
        encoder: RotationEncoder,
        left_factors: np.ndarray,
        right_factors: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum estimate whose upper confidence bound reaches the threshold."""
        std_error = encoder.deviation(left_factors, right_factors, self.threshold)
        return self.threshold - self.standard_errors * std_error


def _deduplicate_exact_vectors(vectors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct ``(node, n_copies, vector)`` rows and a ``(vec_id, node, n_copies)`` map."""
    content_hash = struct(*(xxhash64(lit(seed), "vector") for seed in range(2)))
    vectors_df = materialize(vectors_df.withColumn("content", content_hash), "vectors")
    distinct_df = vectors_df.groupBy("content").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("n_copies"),
        first("vector").alias("vector"),
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    id_map_df = lookup_join(
        vectors_df.drop("vector"), distinct_df.drop("vector"), "content"
    )
    return distinct_df.drop("content"), materialize(id_map_df.drop("content"), "copies")


def _find_duplicate_edges(
    distinct_df: DataFrame, matcher: _NearDuplicateMatcher
) -> DataFrame:
    """Return a ``(node, n_links, root)`` row for each block in which a node has links."""
    schema = "code BINARY, factors ARRAY<FLOAT>, buckets ARRAY<BIGINT>"
    encode = partial(per_dimension, matcher.encode)
    encoded_col = map_slices(encode, schema, col("vector"), _COMPONENTS_PER_CHUNK)
    codes_df = (
        _drop_singleton_dimensions(distinct_df)
        .withColumn("coded", encoded_col)
        .select("node", "dimension", "coded.*")
    )
    codes_df = materialize(codes_df, "codes")

    schema = ", ".join(f"{name} BIGINT" for name in [*_BLOCK_KEYS, "node", "tile"])
    candidates_df = materialize(
        map_blocks(_assign_blocks(codes_df), _BLOCK_KEYS, matcher.suspects, schema),
        "suspects",
    )
    enriched_df = candidates_df.join(
        distinct_df.join(codes_df.drop("dimension", "buckets"), "node"), "node"
    )
    return map_blocks(
        enriched_df,
        _BLOCK_KEYS,
        matcher.links,
        "node BIGINT, n_links BIGINT, root BIGINT",
    )


def _drop_singleton_dimensions(vectors_df: DataFrame) -> DataFrame:
    """Drop vectors with a unique ``dimension`` to avoid building rotation matrices for them."""
    vectors_df = vectors_df.withColumn("dimension", size("vector"))
    shared_dimensions_df = vectors_df.groupBy("dimension").count().filter("count > 1")
    return vectors_df.join(broadcast(shared_dimensions_df), "dimension", "semi")


def _assign_blocks(codes_df: DataFrame) -> DataFrame:
    """Replicate each code to every block that includes its tile, in each of its buckets."""
    members_df = codes_df.select(
        "*", posexplode("buckets").alias("band", "bucket")
    ).drop("buckets")
    tile_size = TILE_NODES.get(codes_df.sparkSession)
    tile_counts_df = members_df.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    oversized_df = materialize(tile_counts_df.filter("n_tiles > 1"), "crowded-buckets")
    members_df = lookup_join(members_df, oversized_df, _BUCKET_KEYS, "left").fillna(
        {"n_tiles": 1}
    )
    members_df = members_df.selectExpr(
        "*",
        "pmod(xxhash64(node), n_tiles) AS tile",
        "explode(sequence(0, n_tiles - 1)) AS partner",
    )
    tile_pair_cols = {
        "low": least("tile", "partner"),
        "high": greatest("tile", "partner"),
    }
    return members_df.withColumns(tile_pair_cols).drop("n_tiles", "partner")


def _build_dedup_report(
    embeddings_df: DataFrame, id_map_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    forest_df = edges_df.filter("node <> root").selectExpr("node AS a", "root AS b")
    link_counts_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_df = materialize(
        link_counts_df.join(components(forest_df), "node"), "linked-vectors"
    )
    assignments_df = lookup_join(id_map_df, linked_df, "node", "left")
    ids_df = embeddings_df.select(col("vec_id").cast("bigint")).distinct()
    report_df = ids_df.join(assignments_df, "vec_id", "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) + nvl(n_copies - 1, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
    )
    return report_df.withColumn("kept", expr("vec_id <=> component_id"))
