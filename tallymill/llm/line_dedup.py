"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are detected by fingerprint. Near-duplicate candidates are generated by MinHash
banding, verified by exact Jaccard similarity, and merged into connected components. The corpus
text is shuffled only to join with short lists of line numbers; all other steps operate on hashes
or on the few candidate lines.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    nvl,
    octet_length,
    split,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallymill.functions.columns import evaluate_once
from tallymill.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    ranges,
    run_offsets,
    mix_hash,
    to_lists,
    to_struct,
)
from tallymill.llm.batches import map_texts, iter_slices, sanitize_text
from tallymill.llm.fingerprints import FINGERPRINT_COLUMNS
from tallymill.llm.linking import build_candidate_groups, find_group_components
from tallymill.llm.minhash import LineComparison, MinHasher
from tallymill.llm.postings import (
    Postings,
    has_multiple_values,
    create_shard_partitioner,
)
from tallymill.llm.thresholds import as_fraction
from tallymill.llm.workspace import disable_broadcast, workspace
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

_WHITESPACE = " \t\r\v\f"
# Small enough for a slice's hashes to fit in the CPU cache.
_SLICE_BYTES = 1 << 17


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Deduplicate lines in ``text`` across ``docs``, keeping one per component of matching lines.

    Lines are split on U+000A and compared with surrounding ASCII whitespace trimmed. Two lines match
    if they are equal or the Jaccard similarity of their character shingles is at least
    ``threshold``. Each component keeps the earliest line of the document with the smallest
    ``doc_id`` (nulls last). Blank lines are always kept.

    Adds or replaces the ``n_removed`` column; other columns pass through. Every row is returned,
    and a null text stays null. Rows with the same id and text count as one document and get the
    same result. Different texts with the same id are separate documents, ordered by a hash of the
    text.
    """
    compare = partial(
        LineComparison, width=hasher.width, threshold=as_fraction(threshold)
    )
    texts = docs.select(_document_key().alias("document"), "text")
    with workspace(docs.sparkSession) as scope:
        line_entries = map_texts(
            _extract_line_entries,
            "ARRAY<STRUCT<number: INT, node: BIGINT, check: BIGINT>>",
        )
        positions = materialize(
            texts.select("document", inline(line_entries)), "line-places"
        )
        groups = build_candidate_groups(
            _find_shared_buckets(texts, positions.count(), hasher)
        )
        candidates = materialize(
            _find_candidate_lines(positions, groups), "suspect-lines"
        )
        labels = find_group_components(
            groups, _fetch_lines(texts, candidates.filter("is_grouped")), compare
        )
        duplicates = scope.keep(
            _find_duplicate_positions(positions, candidates, labels), "repeated-lines"
        )
    return _remove_lines(docs, duplicates)


def _document_key() -> Column:
    """Build the join and sort key for documents. Using a struct makes equality null-safe."""
    return expr(
        "struct(doc_id IS NULL AS is_unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return all trimmed non-blank lines, and their ``(number, node, check)`` entries per text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim(line_lists.flatten(), _WHITESPACE)
    offsets = line_lists.offsets.to_numpy()
    is_nonblank = pc.binary_length(lines).to_numpy() > 0
    line_numbers = np.arange(len(lines), dtype=np.int32) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    lines = lines.filter(is_nonblank)
    digests = map(
        xxh3_128_digest, lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    nodes, checks = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    entries = to_struct(number=line_numbers[is_nonblank], node=nodes, check=checks)
    return lines, to_lists(entries, lengths_to_offsets(is_nonblank)[offsets])


def _extract_line_entries(texts: pa.Array) -> pa.Array:
    return _split_lines(texts)[1]


def _find_shared_buckets(
    texts: DataFrame, n_lines: int, hasher: MinHasher
) -> DataFrame:
    """Return ``(bucket, node)`` for the LSH band keys shared by distinct lines."""
    partitioner = create_shard_partitioner(
        texts.sparkSession, n_lines * hasher.bands, _salt_hot_keys
    )
    emit_postings = partial(_emit_band_postings, hasher=hasher)
    packed = partitioner.send(
        texts.select(sanitize_text().alias("text")), emit_postings
    )
    return materialize(
        partitioner.receive(packed, _filter_shared_buckets, "bucket LONG, node LONG"),
        "buckets",
    )


def _emit_band_postings(batch: pa.RecordBatch, hasher: MinHasher) -> Iterator[Postings]:
    for text_slice in iter_slices(batch["text"]):
        lines, entries = _split_lines(batch["text"][text_slice])
        nodes, unique_indices = np.unique(
            entries.values.field("node").to_numpy(), return_index=True
        )
        # A line shorter than the shingle width is a single shingle, so only exact duplicates match.
        is_long_enough = (
            pc.utf8_length(lines).to_numpy()[unique_indices] >= hasher.width
        )
        lines = lines.take(unique_indices[is_long_enough])
        nodes = nodes[is_long_enough]
        for line_slice in iter_slices(lines, _SLICE_BYTES):
            yield hasher.band_keys(lines[line_slice]).ravel(), np.repeat(
                nodes[line_slice], hasher.bands
            )


def _salt_hot_keys(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Route one posting per key to its unsalted shard, and a repeated key's postings to a salted one.

    A task's postings for a key share one salt, so every shard can still detect shared keys. The
    unsalted shard receives one posting per task regardless of bucket size, which limits skew.
    """
    offsets = run_offsets(keys)
    starts, sizes = offsets[:-1], np.diff(offsets)
    hot_indices = ranges(starts[sizes > 1], sizes[sizes > 1])
    salts = np.repeat(nodes[starts[sizes > 1]], sizes[sizes > 1]).view(np.uint64)
    output_indices = np.append(starts, hot_indices)
    return (
        keys[output_indices],
        nodes[output_indices],
        np.append(keys[starts], mix_hash(keys[hot_indices] ^ salts)),
    )


def _filter_shared_buckets(keys: np.ndarray, nodes: np.ndarray) -> pa.Table:
    is_run_start = run_start_mask(keys)
    is_shared = has_multiple_values(is_run_start, nodes)[np.cumsum(is_run_start) - 1]
    return pa.table(
        {"bucket": keys[is_shared].view(np.int64), "node": nodes[is_shared]}
    )


def _find_candidate_lines(positions: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(node, check, first, is_grouped)`` for lines with an exact duplicate or LSH candidate."""
    position = struct(struct("document", "number").alias("first"), "check").alias(
        "place"
    )
    combined = positions.select("node", position).unionByName(
        groups, allowMissingColumns=True
    )
    line_stats = combined.groupBy("node").agg(
        F.min("place").alias("place"),
        count("*").alias("n"),
        count("group").alias("n_groups"),
    )
    return line_stats.filter("n > 1").selectExpr(
        "node", "place.*", "n_groups > 0 AS is_grouped"
    )


def _fetch_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(node, content, n_bytes)`` for each candidate line, read from its first occurrence."""
    lines_by_doc = candidates.groupBy("first.document").agg(
        collect_list(struct("node", "first.number")).alias("wanted")
    )
    fetched = texts.join(
        disable_broadcast(materialize(lines_by_doc, "wanted-lines")), "document"
    )
    fetched = fetched.select("wanted", split(sanitize_text(), "\n").alias("lines"))
    fetched = fetched.selectExpr(
        "inline(transform(wanted, w -> (w.node, lines[w.number] AS line)))"
    )
    fetched = fetched.select(
        "node", btrim("line", lit(_WHITESPACE)).alias("content")
    ).distinct()
    return materialize(
        fetched.withColumn("n_bytes", octet_length("content")), "candidate-lines"
    )


def _find_duplicate_positions(
    positions: DataFrame, candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``(document, numbers)`` listing the lines that are not first in their component."""
    labeled = candidates.join(labels, "node", "left")
    labeled = materialize(
        labeled.withColumn("component", nvl("component", "node")), "labels"
    )
    first_positions = labeled.groupBy("component").agg(F.min("first").alias("first"))
    representatives = lookup_join(
        labeled.drop("first"), materialize(first_positions, "first-places"), "component"
    )
    representatives = materialize(
        representatives.select(*FINGERPRINT_COLUMNS, "first"), "kept-places"
    )
    duplicates = positions.join(
        disable_broadcast(representatives), FINGERPRINT_COLUMNS
    ).filter("struct(document, number) <> first")
    return duplicates.groupBy("document").agg(collect_set("number").alias("numbers"))


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    keyed = docs.select(_document_key().alias("document"), struct("*").alias("row"))
    lines = when(isnotnull("numbers"), split(sanitize_text("row.text"), "\n"))
    # Otherwise a downstream filter would inline the split into the transform below, once per line.
    keyed = keyed.join(disable_broadcast(duplicates), "document", "left").select(
        "*", evaluate_once(lines=lines)
    )
    retained_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), numbers), n -> lines[n])"
    )
    row = (
        col("row")
        .withField(
            "text",
            coalesce(array_join(expr(retained_lines_expr), "\n"), col("row.text")),
        )
        .withField("n_removed", zeroifnull(array_size("numbers")))
    )
    return keyed.select(row.alias("row")).select("row.*")
