"""Heuristic labelling functions that vote on whether a text is prose. They overlap and are noisy."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import (
    strings_to_code_points,
    run_start_mask,
    offsets_to_row_indices,
    row_sums,
    window_hashes,
)
from tallymill.llm.label_model import ABSTAIN, BAD, GOOD
from tallymill.llm.words import Words

# Character classes.
SMALL, CAPITAL, DIGIT, STOP, PUNCTUATION, EXCLAMATION, SYMBOL = range(7)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good or bad when a metric reaches the respective threshold, and abstains in between."""

    measure: str
    good: float
    bad: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return a vote for each value, abstaining on NaN."""
        scaled = (values - self.good) / (self.bad - self.good)
        return np.select([scaled >= 1, scaled <= 0], [BAD, GOOD], ABSTAIN)


# The thresholds are relaxed versions of those common in web-corpus filters.
LABELLING_FUNCTIONS = (
    LabellingFunction("words", good=25, bad=2),
    LabellingFunction("letter_share", good=0.85, bad=0.75),
    LabellingFunction("symbol_share", good=0.01, bad=0.05),
    LabellingFunction("capital_share", good=0.15, bad=0.35),
    LabellingFunction("exclamations_per_word", good=0.03, bad=0.2),
    LabellingFunction("plain_word_share", good=0.85, bad=0.7),
    LabellingFunction("short_word_share", good=0.15, bad=0.06),
    LabellingFunction("stops_per_word", good=0.03, bad=0.01),
    LabellingFunction("commonest_word_share", good=0.12, bad=0.25),
    LabellingFunction("doubled_word_share", good=0.05, bad=0.25),
    LabellingFunction("repeated_phrase_share", good=0.1, bad=0.4),
)
# Word ratios are unreliable for shorter texts, so their labelling functions abstain.
_MIN_WORDS_FOR_RATIOS = 20


def apply_labelling_functions(
    texts: pa.Array, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a label matrix with one row per text and one column per labelling function."""
    metrics = compute_text_metrics(texts)
    return np.stack(
        [lf.vote(metrics[lf.measure]) for lf in labelling_functions], axis=1
    ).astype(np.int8)


def classify_characters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each character, along with the string offsets."""
    code_points, offsets = strings_to_code_points(strings)
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = _kind(chr(code_point))
    return class_lookup.astype(np.uint8)[code_points], offsets


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text metrics used by the labelling functions."""
    words = Words.of(texts)
    char_classes, offsets = classify_characters(words.distinct)
    keys = offsets_to_row_indices(offsets) * (SYMBOL + 1) + char_classes
    class_counts = np.bincount(keys, minlength=len(words.distinct) * (SYMBOL + 1))
    class_counts = class_counts.reshape(-1, SYMBOL + 1).T
    lengths = np.diff(offsets)
    n_letters = class_counts[SMALL] + class_counts[CAPITAL]
    is_plain = (
        (n_letters > 0) & (class_counts[CAPITAL] < 2) & (class_counts[SYMBOL] == 0)
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values[words.indices], words.offsets)

    n_words = np.diff(words.offsets)
    n_characters = np.maximum(sum_per_text(lengths), 1)
    n_words_or_nan = np.where(n_words >= _MIN_WORDS_FOR_RATIOS, n_words, np.nan)
    return {
        "words": n_words,
        "letter_share": sum_per_text(n_letters) / n_characters,
        "symbol_share": sum_per_text(class_counts[SYMBOL]) / n_characters,
        "capital_share": sum_per_text(class_counts[CAPITAL]) / n_characters,
        "exclamations_per_word": sum_per_text(class_counts[EXCLAMATION])
        / np.maximum(n_words, 1),
        "plain_word_share": sum_per_text(is_plain) / np.maximum(n_words, 1),
        "short_word_share": sum_per_text(is_plain & (lengths <= 4)) / n_words_or_nan,
        "stops_per_word": sum_per_text(class_counts[STOP]) / n_words_or_nan,
        "commonest_word_share": _max_word_frequencies(words) / n_words_or_nan,
        "doubled_word_share": row_sums(is_consecutive_duplicate(words), words.offsets)
        / n_words_or_nan,
        "repeated_phrase_share": _count_repeated_ngrams(words) / n_words_or_nan,
    }


def is_consecutive_duplicate(words: Words) -> np.ndarray:
    """Return whether each word equals the previous word in the same text."""
    return ~(
        run_start_mask(words.indices)
        | run_start_mask(offsets_to_row_indices(words.offsets))
    )


def _max_word_frequencies(words: Words) -> np.ndarray:
    keys = np.sort((offsets_to_row_indices(words.offsets) << 32) + words.indices)
    run_starts = np.flatnonzero(run_start_mask(keys))
    max_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(
        max_counts, keys[run_starts] >> 32, np.diff(run_starts, append=len(keys))
    )
    return max_counts


def _count_repeated_ngrams(words: Words, width: int = 3) -> np.ndarray:
    """Count the n-grams of ``width`` words that repeat an earlier n-gram in the same text."""
    rows = offsets_to_row_indices(words.offsets)
    ngram_hashes = (
        window_hashes(words.indices.astype(np.uint64), width) >> np.uint64(20)
    ).view("i8")
    start_rows = rows[: len(ngram_hashes)]
    keys = np.sort(((start_rows << 44) + ngram_hashes)[start_rows == rows[width - 1 :]])
    return np.bincount(
        keys[~run_start_mask(keys)] >> 44, minlength=len(words.offsets) - 1
    )


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category == "Lu" else SMALL
    if category[0] == "N":
        return DIGIT
    if character in "!！":
        return EXCLAMATION
    if character in ".?。？।":
        return STOP
    return (
        PUNCTUATION if category[0] in "PZ" and character not in "#%&*@\\_{}" else SYMBOL
    )
