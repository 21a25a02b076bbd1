"""Extract word and stem (word prefix) features from text."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import (
    strings_to_bytes,
    run_start_mask,
    to_lists,
    bytes_to_strings,
)
from tallymill.llm.words import Words

# Prefix lengths used as stems of longer words, since forms of a word tend to share a prefix.
_STEM_LENGTHS = range(3, 9)
# Stems this short also match many unrelated words.
_SHORT_STEM_LENGTHS = range(3, 5)
_ASCII_SYMBOLS_TO_SPACES = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def list_features(texts: pa.Array) -> pa.Array:
    """Return each text's distinct features: words like ``idiots`` and stems like ``idiot-``."""
    words = _tokenize_words(texts)
    encoded = _extract_word_features(words.distinct).dictionary_encode()
    id_lists = _feature_ids_per_text(words, encoded.indices)
    return pa.ListArray.from_arrays(
        id_lists.offsets, encoded.dictionary.take(id_lists.values)
    )


def find_features(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return the sorted vocabulary indices of the features present in each text."""
    words = _tokenize_words(texts)
    min_stem_length = _STEM_LENGTHS[0]
    may_match = pc.is_in(
        _prefix(words.distinct, min_stem_length), _prefix(vocabulary, min_stem_length)
    )
    features = _extract_word_features(pc.if_else(may_match, words.distinct, None))
    return _feature_ids_per_text(words, pc.index_in(features, vocabulary))


def drop_redundant_stems(doc_frequencies: Mapping[str, int]) -> list[str]:
    """Drop short stems that have the same document frequency as a longer feature they prefix.

    For example, if ``stu-`` only occurs in ``stupid``, keeping it would wrongly penalize ``student``.
    """
    redundant_stems = {
        stem
        for feature, count in doc_frequencies.items()
        for length in _SHORT_STEM_LENGTHS
        if len(feature.rstrip("-")) > length
        and doc_frequencies.get(stem := f"{feature[:length]}-") == count
    }
    return [feature for feature in doc_frequencies if feature not in redundant_stems]


def _tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, combining marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    data, offsets = strings_to_bytes(normalized)
    return Words.of(bytes_to_strings(_ASCII_SYMBOLS_TO_SPACES[data], offsets))


def _extract_word_features(words: pa.Array) -> pa.Array:
    """Concatenate the words and their stems of each length, using null if a word is too short."""
    lengths = pc.utf8_length(words)
    feature_arrays = [words]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_rpad(_prefix(words, length), length + 1, "-")
        feature_arrays.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return pa.concat_arrays(feature_arrays)


def _prefix(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, length)


def _feature_ids_per_text(words: Words, feature_ids: pa.Array) -> pa.Array:
    ids_by_word = (
        feature_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    )
    match_positions = np.flatnonzero((ids_by_word >= 0).any(axis=0)[words.indices])
    matched_ids = ids_by_word[:, words.indices[match_positions]]
    row_indices = np.searchsorted(words.offsets, match_positions, "right") - 1
    packed_keys = np.sort(((row_indices << 32) + matched_ids)[matched_ids >= 0])
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return to_lists(
        packed_keys.astype(np.int32),
        packed_keys.searchsorted(np.arange(len(words.offsets)) << 32),
    )
