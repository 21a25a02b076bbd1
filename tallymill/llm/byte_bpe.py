"""Byte-level BPE encoding with a word cache, calling the tokenizers library only on misses."""

import json
import string
from collections.abc import Iterable
from functools import cached_property
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallymill.llm.arrays import strings_to_bytes, lengths_to_offsets, to_lists
from tallymill.llm.token_ids import encode_by_words

# Per-process memory budget for the word cache, and per-entry overhead beyond its bytes and ids.
_MEMO_BYTES = 128 << 20
_ENTRY_BYTES = 100
# The tokenizers library is fastest on strings of a few thousand bytes.
_WORDS_PER_CALL = 256


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


_IS_LETTER = _build_byte_mask(string.ascii_letters)


class ByteEncoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer always splits before whitespace followed by a visible character,
    and between a letter and a punctuation mark. The words between these boundaries can therefore
    be encoded independently and their token ids cached.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        _validate_pre_tokenizer(definition := json.loads(self._definition))
        added_token_chars = "".join(
            token["content"] for token in definition["added_tokens"]
        )
        self._is_mark = _build_byte_mask(
            set(string.punctuation) - set(added_token_chars)
        )
        first_bytes = [
            token["content"].encode()[0] for token in definition["added_tokens"]
        ]
        self._starts_added = _build_byte_mask(map(chr, first_bytes))
        self._known_words: dict[bytes, int] = {}
        self._known_bytes = 0
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return the token ids of each text, appending ``end_id`` if given."""
        data, offsets = strings_to_bytes(texts)
        is_word_start = _word_start_mask(data, self._starts_added)
        punct_indices = np.flatnonzero(self._is_mark.take(data))
        is_word_start[punct_indices] = _IS_LETTER[data[punct_indices - 1]]
        return encode_by_words(
            data, offsets, is_word_start, self._recall_or_encode, end_id
        )

    @property
    def n_ids(self) -> int:
        """The maximum token id plus one."""
        return len(self._token_bytes)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        lengths = {i: len(token) for token, i in self._tokenizer.get_vocab().items()}
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        lengths |= {i: len(token.content.encode()) for i, token in added_tokens.items()}
        return np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)])

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._known_words.get, keys, repeat(-1)), np.int64, len(keys)
        )
        new_words = words.filter(is_cache_miss := indices < 0)
        new_ids = self._encode_words(new_words)
        indices[is_cache_miss] = np.arange(len(new_words)) + len(self._known_ids)
        ids = pa.concat_arrays([self._known_ids, new_ids])
        new_bytes = new_words.nbytes + new_ids.nbytes + len(new_words) * _ENTRY_BYTES
        if self._known_bytes + new_bytes <= _MEMO_BYTES:
            self._known_words.update(
                zip(keys[is_cache_miss], count(len(self._known_ids)))
            )
            self._known_ids, self._known_bytes = ids, self._known_bytes + new_bytes
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = strings_to_bytes(words)
        # Only a word that starts with whitespace is guaranteed to be split from the previous word.
        can_concat = _word_start_mask(data, self._starts_added)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_concat[::_WORDS_PER_CALL] = False
        raw = data.tobytes()
        chunk_offsets = [*offsets[:-1][~can_concat].tolist(), len(data)]
        ids: list[int] = []
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            batch = [raw[start:end].decode()]
            ids += self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[
                0
            ].ids
        flat_ids = np.array(ids, np.int32)
        return to_lists(
            flat_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[flat_ids]), offsets),
        )


def _word_start_mask(data: np.ndarray, starts_added_token: np.ndarray) -> np.ndarray:
    """Flag each space or newline followed by a byte that cannot start a whitespace character.

    That byte must not start an added token either, since whitespace before one is not split.
    """
    is_word_start = np.zeros(len(data), bool)
    space_indices = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    next_bytes = data[space_indices + 1]
    is_word_start[space_indices] = (
        (next_bytes > ord(" "))
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    is_word_start[space_indices[starts_added_token[next_bytes]]] = False
    return is_word_start


def _validate_pre_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            len(f"a{token['content']}z".split()) > 1
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level tokenizers with the standard split are supported"
        )
