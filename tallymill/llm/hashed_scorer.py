"""Logistic regression over hashed word and word-shape features, trained on soft labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymill.llm import arrays
from tallymill.llm.heuristics import classify_characters, is_consecutive_duplicate
from tallymill.llm.words import Words, hash_strings

N_BUCKETS = 1 << 18

_MAX_SHAPE_LENGTH = 8
_TRAINING_STEPS = 3_000
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
# Damps the first updates of a rare feature, which would otherwise be as large as any other's.
_INITIAL_SQUARED_GRADIENTS = 1e-3


@dataclass(frozen=True)
class HashedScorer:
    """A linear scorer with one weight per hash bucket, followed by the bias."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: pa.Array, targets: np.ndarray, seed: int = 0
    ) -> "HashedScorer":
        """Minimise log loss on ``hashed_features`` using AdaGrad with random mini-batches."""
        buckets, offsets = arrays.flatten_lists(features.field("buckets"))
        frequencies = arrays.flatten_lists(features.field("shares"))[0]
        lengths = np.diff(offsets)
        weights = np.zeros(N_BUCKETS + 1)
        squared_grads = np.full(N_BUCKETS + 1, _INITIAL_SQUARED_GRADIENTS)
        grads = np.zeros(N_BUCKETS + 1)
        rng = np.random.default_rng(seed)
        for _ in range(_TRAINING_STEPS if len(targets) else 0):
            rows = rng.integers(len(targets), size=_BATCH_SIZE)
            indices = arrays.ranges(offsets[rows], lengths[rows])
            batch_buckets = buckets[indices].astype(np.int64)
            values = frequencies[indices]
            logits = arrays.row_sums(
                weights[batch_buckets] * values,
                arrays.lengths_to_offsets(lengths[rows]),
            )
            errors = arrays.sigmoid(logits) - targets[rows]
            np.add.at(grads, batch_buckets, values * np.repeat(errors, lengths[rows]))
            grad = grads[batch_buckets]
            squared_grads[batch_buckets] = accumulator = (
                squared_grads[batch_buckets] + grad**2
            )
            weights[batch_buckets] -= _LEARNING_RATE * grad / np.sqrt(accumulator)
            grads[batch_buckets] = 0
        return cls(weights.astype(np.float32))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability for each text, or 0 if it has no words."""
        words = Words.of(texts)
        n_words = np.diff(words.offsets)
        weight_sums = arrays.row_sums(
            self.weights[_hash_word_features(words)].sum(axis=0), words.offsets
        )
        logits = self.weights[N_BUCKETS] + weight_sums / np.maximum(n_words, 1)
        return arrays.sigmoid(logits) * (n_words > 0)


def hashed_features(texts: pa.Array) -> pa.Array:
    """Return a sparse ``(buckets, shares)`` feature vector for each text.

    Each value is the bucket count divided by the word count. The bias feature has value 1.
    """
    words = Words.of(texts)
    row_keys = arrays.offsets_to_row_indices(words.offsets) << 32
    keys = np.sort(
        np.append(row_keys + _hash_word_features(words), row_keys + N_BUCKETS)
    )
    run_offsets = arrays.run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    frequencies = np.diff(run_offsets) / np.diff(words.offsets)[keys >> 32]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    return arrays.to_struct(
        buckets=arrays.to_lists(keys.astype(np.int32), offsets),
        shares=arrays.to_lists(frequencies.astype(np.float32), offsets),
    )


def _hash_word_features(words: Words) -> np.ndarray:
    """Return three rows of bucket indices, hashing each word, its shape and its character classes.

    A shape combines the word's length with the classes of its first and last characters. The
    character class feature also encodes whether the word repeats the previous one.
    """
    char_classes, offsets = classify_characters(words.distinct)
    char_classes = char_classes.astype(np.uint64)
    lengths = np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH).astype(np.uint64)
    shapes = (
        lengths << 16 | char_classes[offsets[:-1]] << 8 | char_classes[offsets[1:] - 1]
    )
    class_masks = np.bitwise_or.reduceat(2 << char_classes, offsets[:-1])
    hashes = [
        hash_strings(words.distinct)[words.indices],
        arrays.mix_hash(shapes)[words.indices],
        arrays.mix_hash(class_masks[words.indices] | is_consecutive_duplicate(words)),
    ]
    return (np.stack(hashes) & np.uint64(N_BUCKETS - 1)).view(np.int64)
