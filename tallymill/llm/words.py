"""Word tokenization and shingle hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallymill.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    ranges,
    to_lists,
    window_hashes,
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded as ``indices`` into ``distinct``.

    This lets per-word computations run only once for each distinct word.
    """

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (U+0009 to U+000D and U+0020)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.indices]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's distinct shingles of ``width`` words as a sorted list of 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, or
    none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad short texts to the width of one shingle.
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[ranges(padded_offsets[:-1], n_words)] = words.hashes()

    n_shingles = np.where(n_words > 0, np.diff(padded_offsets) - width + 1, 0)
    shingles = window_hashes(word_hashes, width)[
        ranges(padded_offsets[:-1], n_shingles)
    ].view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return to_lists(
        shingles[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )
