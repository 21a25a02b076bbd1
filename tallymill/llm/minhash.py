"""MinHash signatures and exact Jaccard similarity for lines, based on character shingles."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import (
    strings_to_code_points,
    run_start_mask,
    mix_hash,
    window_hashes,
)

_EMPTY_BIN = np.iinfo(np.uint32).max
_MAX_BINS = 4096
_INCIDENCE_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHasher:
    """One-permutation MinHash with ``bands`` bands of ``rows`` values.

    Each shingle is hashed once into one bin, which keeps its minimum hash. An empty bin copies the
    first non-empty bin in its own random probe sequence (Shrivastava, "Optimal Densification for
    Fast and Accurate Minwise Hashing", 2017). Two lines then collide in a bin with probability
    equal to their Jaccard similarity. With the defaults, lines with similarity 0.8 share a band
    99.8% of the time, and lines with similarity 0.9 are missed at most once in a million.
    """

    width: int = 5
    bands: int = 20
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.width, self.bands, self.rows) < 1
            or self.bands * self.rows > _MAX_BINS
        ):
            raise ValueError(
                f"{self} needs values from 1, and at most {_MAX_BINS} bins"
            )

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Return ``bands * rows`` MinHash values per line. Lines need at least ``width`` characters."""
        n_bins = self.bands * self.rows
        hashes, counts = hash_character_shingles(lines, self.width, np.uint32)
        flat_indices = np.repeat(np.arange(len(lines)) * n_bins, counts)
        flat_indices += (hashes & 0xFFFF) * n_bins >> 16
        minima = np.full(len(lines) * n_bins, _EMPTY_BIN, np.uint32)
        np.minimum.at(minima, flat_indices, hashes)

        signatures = minima.copy()
        empty_indices = np.flatnonzero(minima == _EMPTY_BIN)
        bins = empty_indices % n_bins
        for probe_offsets in self._steps_to_donors:
            if not empty_indices.size:
                break
            signatures[empty_indices] = probed_values = minima[
                empty_indices + probe_offsets[bins]
            ]
            still_empty = np.flatnonzero(probed_values == _EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
        return signatures.reshape(len(lines), n_bins)

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return ``bands`` LSH keys per line. Lines that share a key are candidate duplicates."""
        signatures = self.signatures(lines).reshape(len(lines), self.bands, self.rows)
        positions = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = (mix_hash(positions) | np.uint64(1)).reshape(
            self.bands, self.rows
        )
        return mix_hash(
            np.einsum("lbr,br->lb", signatures.astype(np.uint64), multipliers)
        )

    @cached_property
    def _steps_to_donors(self) -> np.ndarray:
        """Relative offsets of the bins to probe during densification, indexed by attempt and bin."""
        bins = np.arange(self.bands * self.rows)
        sort_keys = mix_hash(np.arange(len(bins) ** 2, dtype=np.uint64)).reshape(
            len(bins), -1
        )
        return np.argsort(sort_keys, axis=0) - bins


class LineComparison:
    """Exact pairwise Jaccard comparison of a block of lines, using an incidence matrix product."""

    def __init__(self, lines: pa.Array, width: int, threshold: Fraction):
        hashes, counts = hash_character_shingles(lines, width, np.uint64)
        order = hashes.argsort()
        line_indices = np.arange(len(counts)).repeat(counts)[order]
        columns = run_start_mask(hashes[order]).cumsum() - 1

        intersection = np.zeros((len(counts), len(counts)), np.int64)
        chunk_size = min(_INCIDENCE_CELLS // len(counts), columns[-1] + 1)
        for start in range(0, columns[-1] + 1, chunk_size):
            chunk = slice(*columns.searchsorted((start, start + chunk_size)))
            incidence = np.zeros((len(counts), chunk_size), np.float32)
            incidence[line_indices[chunk], columns[chunk] - start] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        sizes = intersection.diagonal()
        union = sizes[:, None] + sizes - intersection
        self._is_alike = (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    def first_match(self, query: int, candidates: np.ndarray) -> int | None:
        """Return the first candidate whose similarity to the query meets the threshold, or None."""
        matches = candidates[self._is_alike[query, candidates]]
        return matches[0] if matches.size else None


def hash_character_shingles(
    lines: pa.Array, width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` code points, and the shingle count per line."""
    code_points, offsets = strings_to_code_points(lines)
    hashes = window_hashes(code_points.astype(dtype, copy=False), width)
    is_within_line = np.ones(len(hashes), bool)
    is_within_line[offsets[1:-1, None] - np.arange(1, width)] = False
    return hashes[is_within_line], offsets[1:] - offsets[:-1] - (width - 1)
