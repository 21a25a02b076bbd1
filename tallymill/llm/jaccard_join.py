"""Exact Jaccard similarity self-join of documents on their word n-grams.

A document with n shingles must share at least T = ceil(threshold * n) posting lists with any match.
Three stages use this bound, each processing less data than the previous one.

1. Overlap filter: a document with fewer than T shingles that occur elsewhere cannot match. This
   prunes most of a corpus with a single packed shuffle of 32-bit keys.
2. Prefix filter: two matching documents must share a posting list that is not among the T - 1
   longest of either. Only these short lists generate candidate groups, so common phrases and
   boilerplate, which have long lists, add no candidates.
3. Verification: each candidate group is searched with DivideSkip using all its posting lists.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, row_number, struct

from tallymill.llm.arrays import run_start_mask, run_offsets, flatten_lists
from tallymill.llm.batches import map_texts, iter_slices, sanitize_text
from tallymill.llm.divide_skip import OverlapSearch
from tallymill.llm.fingerprints import fingerprint, with_duplicate_class
from tallymill.llm.linking import find_group_components
from tallymill.llm.postings import (
    PACKED_SCHEMA,
    Postings,
    ShardPartitioner,
    has_multiple_values,
    create_shard_partitioner,
)
from tallymill.llm.thresholds import as_fraction
from tallymill.llm.words import shingle_sets
from tallymill.llm.workspace import disable_broadcast, workspace
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

# Sentinel owner for a shingle that is already known to occur in multiple texts.
_MULTIPLE_OWNERS = 0
# The overlap filter samples this multiple of the number of unshared shingles needed to prune a text.
# Sampling never loses a match; it can only pass more texts to the later stages.
_OVERSAMPLING_FACTOR = 5
_MIN_SAMPLE_FRACTION = Fraction(1, 4)


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A document's shingle set
    contains its distinct ``width``-word n-grams, or a single shingle if it has fewer words. Two
    documents are linked if their Jaccard similarity is at least ``threshold``; shingles are compared
    by 64-bit hash. ``component_id`` is the smallest ``doc_id`` in the connected component.

    A text that is null or has no words has an empty set and no links. Rows are processed
    individually, even if their ids are duplicated. A row with a null id is linked like any other
    but does not supply a component id. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as scope:
        labeled_docs = _with_component_representative(
            docs, width, as_fraction(threshold)
        )
        result = labeled_docs.selectExpr(
            "doc_id", "n_shingles", "first.doc_id AS component_id"
        )
        return scope.keep(result, "document-components")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row per component of ``jaccard_components``.

    The row with the smallest id is kept (nulls last), with ties broken by a hash of the text.
    Documents without words are all kept, but rows with the same id and text are returned once.
    """
    with workspace(docs.sparkSession) as scope:
        labeled_docs = _with_component_representative(
            docs, width, as_fraction(threshold)
        )
        representatives = scope.keep(
            labeled_docs.select("first").distinct(), "kept-documents"
        )
    keyed = docs.select(
        struct("*").alias("row"), "doc_id", *fingerprint(sanitize_text())
    )
    # Cast to the exact type of the materialized keys so the window and the join share one shuffle.
    keyed = keyed.select(
        _document_sort_key()
        .cast(representatives.schema["first"].dataType)
        .alias("first"),
        "row",
    )
    # Rank before the join so heavily duplicated rows are reduced to one per input task.
    rank = row_number().over(Window.partitionBy("first").orderBy("first"))
    deduplicated = keyed.withColumn("rank", rank).filter("rank = 1")
    return deduplicated.join(disable_broadcast(representatives), "first").select(
        "row.*"
    )


def _document_sort_key() -> Column:
    return expr("struct(doc_id IS NULL AS is_unnamed, doc_id, node)")


def _with_component_representative(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, n_shingles, first)`` per row; ``first`` is its component's minimum sort key."""
    if width < 1:
        raise ValueError(f"a shingle needs at least 1 word, not {width}")
    texts = docs.select("doc_id", sanitize_text().alias("text")).select(
        "*", *fingerprint("text")
    )
    shingle_count = map_texts(
        lambda text_batch: shingle_sets(text_batch, width).value_lengths(), "INT"
    ).cast("bigint")
    doc_stats = materialize(
        texts.withColumn("n_shingles", shingle_count).drop("text"), "set-sizes"
    )

    candidate_sets = _fetch_shingle_sets(
        texts, _find_overlap_candidates(texts, doc_stats, width, threshold), width
    )
    search = partial(OverlapSearch, threshold=threshold)
    labels = find_group_components(
        _group_by_prefix_filter(candidate_sets, threshold), candidate_sets, search
    )

    doc_stats = materialize(
        with_duplicate_class(
            doc_stats.withColumn("place", _document_sort_key()), labels, candidate_sets
        ),
        "classes",
    )
    representatives = doc_stats.filter("n_shingles > 0").groupBy("class")
    representatives = representatives.agg(
        F.min("place").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    joined = lookup_join(
        doc_stats, materialize(representatives, "first-places"), "class", "left"
    )
    return joined.selectExpr("doc_id", "n_shingles", "nvl(first, place) AS first")


def _min_overlap(size_expr: str, threshold: Fraction) -> Column:
    """Return the minimum overlap a set of this size needs to reach the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"({numerator}L * {size_expr} + {denominator - 1}) div {denominator}")


def _find_overlap_candidates(
    texts: DataFrame, doc_stats: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one sort key (``place``) per text that shares enough shingles to possibly match."""
    n_postings = doc_stats.agg(F.sum("n_shingles")).first()[0] or 0
    # Hash collisions make a shingle look shared, which adds work but never loses a match.
    by_shingle = create_shard_partitioner(
        doc_stats.sparkSession, n_postings, _combine_shingle_owners, np.uint32
    )
    by_owner = create_shard_partitioner(
        doc_stats.sparkSession, n_postings, _sum_by_owner
    )
    emit_postings = partial(
        _emit_shingle_postings,
        width=width,
        share=min(_OVERSAMPLING_FACTOR * (1 - threshold), 1),
    )
    postings = by_shingle.send(texts.select("node", "text"), emit_postings)
    counts = by_shingle.receive(
        postings, partial(_count_unshared, by_owner=by_owner), PACKED_SCHEMA
    )
    unshared_totals = by_owner.receive(
        counts, _build_totals_table, "node BIGINT, n BIGINT"
    )

    max_unshared = (col("n_shingles") - _min_overlap("n_shingles", threshold)).alias(
        "spare"
    )
    owners = (
        doc_stats.filter("n_shingles > 0")
        .groupBy("node", max_unshared)
        .agg(F.min(_document_sort_key()).alias("place"))
    )
    candidates = owners.join(disable_broadcast(unshared_totals), "node", "left").filter(
        "nvl(n, 0) <= spare"
    )
    return materialize(candidates.select("place"), "contenders")


def _emit_shingle_postings(
    batch: pa.RecordBatch, width: int, share: Fraction
) -> Iterator[Postings]:
    """Yield postings for shingles up to a hash cutoff, so sampling is consistent across texts."""
    max_hash = int(max(share, _MIN_SAMPLE_FRACTION) * (2**64 - 1))
    for row_slice in iter_slices(batch["text"]):
        shingles, offsets = flatten_lists(shingle_sets(batch["text"][row_slice], width))
        keys = shingles.view(np.uint64)
        nodes = batch["node"][row_slice].to_numpy()
        yield keys[keys <= max_hash], np.repeat(nodes, np.diff(offsets))[
            keys <= max_hash
        ]


def _combine_shingle_owners(keys: np.ndarray, nodes: np.ndarray) -> Postings:
    """Combine postings into one per key so that frequent shingles do not cause skew."""
    is_run_start = run_start_mask(keys)
    return keys[is_run_start], np.where(
        has_multiple_values(is_run_start, nodes), _MULTIPLE_OWNERS, nodes[is_run_start]
    )


def _count_unshared(
    keys: np.ndarray, nodes: np.ndarray, by_owner: ShardPartitioner
) -> pa.Table:
    _, owners = _combine_shingle_owners(keys, nodes)
    return by_owner.pack(
        *np.unique(
            owners[owners != _MULTIPLE_OWNERS].view(np.uint64), return_counts=True
        )
    )


def _sum_by_owner(owners: np.ndarray, counts: np.ndarray) -> Postings:
    starts = run_offsets(owners)[:-1]
    return owners[starts], np.add.reduceat(counts, starts)


def _build_totals_table(owners: np.ndarray, counts: np.ndarray) -> pa.Table:
    nodes, totals = _sum_by_owner(owners, counts)
    return pa.table({"node": nodes.view(np.int64), "n": totals})


def _fetch_shingle_sets(
    texts: DataFrame, candidate_keys: DataFrame, width: int
) -> DataFrame:
    """Return the shingle sets of the candidate texts as ``(node, check, content, n_bytes)``."""
    candidates = texts.withColumn("place", _document_sort_key()).join(
        disable_broadcast(candidate_keys), "place", "semi"
    )
    candidates = candidates.drop("doc_id", "place").dropDuplicates(["node"])
    shingles = map_texts(partial(shingle_sets, width=width), "ARRAY<BIGINT>")
    candidate_sets = candidates.withColumn("content", shingles).drop("text")
    return materialize(
        candidate_sets.selectExpr("*", "8L * size(content) AS n_bytes"), "shingle-sets"
    )


def _group_by_prefix_filter(
    candidate_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(group, node)``, grouping each set by the minimum node of each list in its prefix.

    Posting lists are ordered by length, then by minimum node. The first list that two matching sets
    share precedes all their other shared lists, so it falls in the prefix of both.
    """
    min_overlap = _min_overlap("size(content)", threshold).alias("required")
    postings = candidate_sets.select("node", min_overlap, "content").select(
        "*", explode("content")
    )
    postings = postings.selectExpr("node", "required", "col AS shingle")
    list_stats = postings.groupBy("shingle").agg(
        expr("count(*) length"), expr("min(node) group")
    )
    shared_postings = postings.join(
        disable_broadcast(materialize(list_stats.filter("length > 1"), "lists")),
        "shingle",
    )
    list_counts = shared_postings.groupBy("node", "required", "length", "group").count()
    longest_first = Window.partitionBy("node").orderBy(desc("length"), desc("group"))
    list_counts = list_counts.withColumn(
        "lists_from_here", F.sum("count").over(longest_first)
    )
    prefix_lists = list_counts.filter("lists_from_here >= required")
    return materialize(prefix_lists.select("group", "node").distinct(), "groups")
