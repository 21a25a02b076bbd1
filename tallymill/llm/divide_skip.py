"""T-occurrence search over the inverted index of a block of shingle sets.

A set matches a query if it appears in at least T of the query's posting lists. DivideSkip (Li, Lu
and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008)
separates the L longest lists, heap-merges the rest while skipping ids that cannot occur T - L
times, and probes the long lists for the remaining candidates by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
    flatten_lists,
)

# Cost of a probe relative to a merge step, taken from the paper.
_PROBE_COST = 0.0085


class OverlapSearch:
    """Finds sets that meet a Jaccard similarity threshold with a query set in the same block."""

    def __init__(self, sets: pa.Array, threshold: Fraction):
        shingles, self._set_offsets = flatten_lists(sets)
        self._threshold, self._sizes = threshold, np.diff(self._set_offsets)

        order = np.argsort(shingles, kind="stable")
        self._list_offsets = run_offsets(shingles[order])
        self._list_lengths = np.diff(self._list_offsets)
        self._postings = offsets_to_row_indices(self._set_offsets)[order]
        list_ids = offsets_to_row_indices(self._list_offsets)
        # Flatten all posting lists into one sorted array so a single call can probe many lists.
        self._entries = list_ids * len(sets) + self._postings
        self._lists_of_sets = np.empty_like(list_ids)
        self._lists_of_sets[order] = list_ids
        is_shared = self._list_lengths[list_ids] > 1
        self._n_shared = np.bincount(self._postings[is_shared], minlength=len(sets))

    def first_match(self, query: int, candidates: np.ndarray) -> int | None:
        """Return the first of the sorted ``candidates`` with the required overlap, or None."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = -(
            -numerator * (self._sizes + self._sizes[query]) // (numerator + denominator)
        )
        max_overlap = np.minimum(self._n_shared[candidates], self._n_shared[query])
        candidates = candidates[max_overlap >= min_overlap[candidates]]
        if not candidates.size:
            return None

        min_count = int(min_overlap[candidates].min())
        short_lists, long_lists = self._divide(query, min_count)
        base_keys = np.sort(long_lists) * len(self._sizes)
        for set_id, count in merge_skip(
            self._lists(short_lists, candidates), min_count - len(long_lists)
        ):
            probe_keys = base_keys + set_id
            found_keys = self._entries.take(
                self._entries.searchsorted(probe_keys), mode="clip"
            )
            if (
                count + np.count_nonzero(found_keys == probe_keys)
                >= min_overlap[set_id]
            ):
                return set_id
        return None

    def _divide(self, query: int, min_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Split the query's posting list ids into short and long, excluding unshared lists."""
        list_ids = self._lists_of_sets[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        list_ids = list_ids[np.argsort(self._list_lengths[list_ids])][
            -self._n_shared[query] :
        ]
        target_n_long = min_count / (
            _PROBE_COST * math.log2(self._list_lengths[list_ids[-1]]) + 1
        )
        n_short = len(list_ids) - min(int(target_n_long), min_count - 1)
        return list_ids[:n_short], list_ids[n_short:]

    def _lists(
        self, list_ids: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[int, ...]]:
        """Return the given posting lists, filtered to the candidates."""
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[candidates] = True
        lengths = self._list_lengths[list_ids]
        postings = self._postings[ranges(self._list_offsets[list_ids], lengths)]
        mask = is_candidate[postings]
        flat_ids = postings[mask].tolist()
        offsets = lengths_to_offsets(mask)[lengths_to_offsets(lengths)].tolist()
        return [tuple(flat_ids[start:end]) for start, end in zip(offsets, offsets[1:])]


def merge_skip(
    posting_lists: list[tuple[int, ...]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` in ascending order for ids in at least ``min_count`` sorted lists.

    Identical lists, such as those of shingles from the same passage, merge as one weighted list.
    """
    weights: dict[tuple[int, ...], int] = {}
    for ids in filter(None, posting_lists):
        weights[ids] = weights.get(ids, 0) + 1
    heap = [
        (ids[0], list_id, weight, ids)
        for list_id, (ids, weight) in enumerate(weights.items())
    ]
    heapq.heapify(heap)
    while heap:
        # Pop until the total weight reaches min_count. Ids below the last popped cannot qualify.
        popped, count = [], 0
        while heap and (count < min_count or heap[0][0] == popped[-1][0]):
            popped.append(heapq.heappop(heap))
            count += popped[-1][2]
        if count < min_count:
            return
        target = popped[-1][0]
        if popped[0][0] == target:
            yield target, count
            target += 1
        for _, list_id, weight, ids in popped:
            if (position := bisect_left(ids, target)) < len(ids):
                heapq.heappush(heap, (ids[position], list_id, weight, ids))
