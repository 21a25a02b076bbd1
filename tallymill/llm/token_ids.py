"""Shared tokenizer helpers for locating tokenizer files and encoding each distinct word once."""

import os
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from tallymill.llm.arrays import to_lists, bytes_to_strings, flatten_lists


def get_tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` in the folder set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, tokenizer: object) -> Broadcast:
    """Broadcast a tokenizer with its code. The size depends only on the vocabulary (a few MB)."""
    return spark.sparkContext.broadcast(_PickledByValue(tokenizer))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def encode_by_words(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode_words: Callable[[pa.Array], pa.Array],
    end_id: int | None,
) -> pa.Array:
    """Encode UTF-8 texts as token ids, encoding each distinct word only once.

    ``is_word_start`` marks the first byte of each word. Tokens cannot span word boundaries.
    """
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = bytes_to_strings(data, boundaries).dictionary_encode()
    token_ids, word_offsets = flatten_lists(
        encode_words(words.dictionary).take(words.indices)
    )
    token_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
    if end_id is None:
        return to_lists(token_ids, token_offsets)
    return to_lists(
        np.insert(token_ids, token_offsets[1:], end_id),
        token_offsets + np.arange(len(offsets)),
    )
