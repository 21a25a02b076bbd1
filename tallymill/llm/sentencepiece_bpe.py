"""Vectorized SentencePiece BPE encoding and decoding over flat arrays.

The distinct words in a slice of texts are stored in one symbol array. Each round merges the
best-ranked pair in every word at once (the leftmost on ties) and compacts the array. Words with no
mergeable pair are dropped from later rounds. The sentencepiece library only loads the model.
"""

import heapq
import re
import sys
from os import PathLike, fspath

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallymill.llm import arrays
from tallymill.llm.batches import map_slices, map_texts
from tallymill.llm.token_ids import (
    encode_by_words,
    broadcast_tokenizer,
    get_tokenizer_path,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_NO_PAIR = np.iinfo(np.int32).max
# A word needs one round per merge, so longer words use a heap, which produces the same merges.
_MAX_VECTORIZED_LENGTH = 256
# Larger slices benefit more from word deduplication.
_SLICE_BYTES = 2 << 20


class PieceCodec:
    """A BPE tokenizer with byte fallback, a dummy prefix and no input normalisation."""

    def __init__(self, model_path: str | PathLike):
        model = SentencePieceProcessor(model_file=fspath(model_path))
        ids = range(model.get_piece_size())
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        pieces = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        self.end_id = model.eos_id()
        self._size = len(ids)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._learn_merges(pieces, np.array([model.get_score(i) for i in ids]))
        self._learn_surfaces(pieces, {model.unk_id(): model.decode([model.unk_id()])})
        _validate_model(model, pieces, self)

    def encode(self, texts: pa.Array, add_eos: bool = False) -> pa.Array:
        """Encode each text as a list of token ids."""
        spaced = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", spaced, " ")
        )
        data, offsets = arrays.strings_to_bytes(prefixed)
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        eos_id = self.end_id if add_eos else None
        return encode_by_words(data, offsets, is_word_start, self._encode_words, eos_id)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list, skipping control tokens and replacing invalid bytes with U+FFFD."""
        ids, offsets = arrays.flatten_lists(id_lists)
        if (
            ids.dtype.kind != "i"
            or ids.size
            and not 0 <= ids.min() <= ids.max() < self._size
        ):
            raise ValueError(f"ids must be whole numbers from 0 to {self._size - 1}")
        data, bounds = arrays.strings_to_bytes(self._surfaces.take(ids))
        data = data.copy()
        # A multi-byte character cannot span a control token.
        after_control = bounds[1:-1][
            self._is_control[ids[:-1]] & ~self._is_control[ids[1:]]
        ]
        data[after_control[data[after_control] >> 6 == 0b10]] = 0xFF
        texts = _decode_utf8(
            arrays.bytes_to_strings(data, bounds[offsets], pa.binary())
        )

        first_tokens = np.searchsorted(bounds, bounds[offsets[:-1]], "right") - 1
        has_prefix = np.append(self._opens_with_mark[ids], False)[first_tokens]
        return pc.if_else(has_prefix, pc.utf8_slice_codeunits(texts, 1), texts)

    def _learn_merges(self, pieces: dict[str, int], scores: np.ndarray) -> None:
        """Build the merge table: pairs that concatenate to another piece, ranked by its score."""
        merges = {
            (pieces[piece[:split]] << 32) + pieces[piece[split:]]: merged_id
            for piece, merged_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array(list(merges.values()), np.int64)
        ranks = np.unique(-scores, return_inverse=True)[1]
        # A missing pair has index -1, which selects the trailing sentinel rank.
        self._ranks = np.append(ranks[self._merged], _NO_PAIR)

        char_ids = {ord(piece): i for piece, i in pieces.items() if len(piece) == 1}
        self._symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + self._size
        self._symbols[list(char_ids)] = list(char_ids.values())
        self._stands_alone = np.ones(sys.maxunicode + 1, bool)
        self._stands_alone[
            [ord(c) for piece in pieces if len(piece) > 1 for c in piece]
        ] = False

    def _learn_surfaces(self, pieces: dict[str, int], unknown: dict[int, str]) -> None:
        texts = unknown | {i: piece for piece, i in pieces.items()}
        surfaces = {i: text.encode() for i, text in texts.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())}
        self._surfaces = pa.array([surfaces.get(i, b"") for i in range(self._size)])
        self._is_control = np.array([i not in surfaces for i in range(self._size)])
        self._opens_with_mark = np.zeros(self._size, bool)
        self._opens_with_mark[[i for piece, i in pieces.items() if piece[0] == " "]] = (
            True
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = arrays.strings_to_code_points(words)
        symbols = self._symbols[code_points].astype(np.int64)
        # Split words at characters that occur in no longer piece, e.g. in scripts without spaces.
        is_boundary = np.append(self._stands_alone[code_points], True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)

        is_long = lengths > _MAX_VECTORIZED_LENGTH
        self._merge_in_rounds(symbols, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long], strict=True):
            self._merge_by_heap(symbols[start : start + length])
        keep_mask = symbols >= 0
        return self._with_byte_fallback(
            symbols[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]
        )

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer((left << 32) + right)

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges in place within each word, replacing each pair with ``(merged id, -1)``."""
        positions = arrays.ranges(starts, sizes)
        pairs = self._find_pairs(
            symbols[positions], symbols.take(positions + 1, mode="clip")
        )
        while positions.size:
            bounds = arrays.lengths_to_offsets(sizes)
            pairs[bounds[1:] - 1] = -1
            ranked = (self._ranks[pairs] << 32) + np.arange(len(positions))
            best = np.minimum.reduceat(ranked, bounds[:-1])
            can_merge = best >> 32 != _NO_PAIR
            left = best[can_merge] & 0xFFFFFFFF

            symbols[positions[left]] = merged = self._merged[pairs[left]]
            symbols[positions[left + 1]] = -1
            pairs[left - 1] = self._find_pairs(symbols[positions[left - 1]], merged)
            pairs[left] = self._find_pairs(
                merged, symbols[positions.take(left + 2, mode="clip")]
            )

            is_active = np.repeat(can_merge, sizes)
            is_active[left + 1] = False
            positions = positions[is_active]
            pairs = pairs[is_active]
            sizes = sizes[can_merge] - 1

    def _merge_by_heap(self, word: np.ndarray) -> None:
        symbols, end = word.tolist(), len(word)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap: list[tuple[int, ...]] = []

        def push_pair(left: int, right: int) -> None:
            if left >= 0 and right < end:
                if (key := (symbols[left] << 32) + symbols[right]) in self._pairs:
                    pair = self._pairs.get_loc(key)
                    heapq.heappush(
                        heap, (int(self._ranks[pair]), left, right, key, pair)
                    )

        for left in range(end - 1):
            push_pair(left, left + 1)
        while heap:
            _, left, right, key, pair = heapq.heappop(heap)
            if (symbols[left] << 32) + symbols[right] == key:
                symbols[left], symbols[right] = int(self._merged[pair]), -1
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_pair(prev_index[left], left)
                push_pair(left, next_index[left])
        word[:] = symbols

    def _with_byte_fallback(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Replace out-of-vocabulary characters with their UTF-8 byte tokens."""
        is_unknown = symbols >= self._size
        code_points = (symbols[is_unknown] - self._size).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = (
            np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") + 1
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self._size] = self._byte_ids[utf8_bytes]
        return arrays.to_lists(ids, arrays.lengths_to_offsets(widths)[offsets])


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    add_eos: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full ``text`` and, optionally, their ``decoded`` text.

    A null text is treated as empty and yields at most the EOS id. Rows are encoded independently.
    Existing columns with these names are replaced, and all others pass through.
    """
    codec = _broadcast_codec(docs, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        return codec.value.encode(texts, add_eos)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        return arrays.to_struct(
            ids=(ids := encode(texts)), decoded=codec.value.decode(ids)
        )

    if not with_decoded:
        return docs.withColumn(
            "ids", map_texts(encode, "ARRAY<INT>", slice_bytes=_SLICE_BYTES)
        )
    round_trip = map_texts(
        encode_and_decode, "ids ARRAY<INT>, decoded STRING", slice_bytes=_SLICE_BYTES
    )
    fields = {name: col(f"ids.{name}") for name in ("ids", "decoded")}
    return docs.withColumn("ids", round_trip).withColumns(fields)


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    A null list decodes to an empty string. A null or out-of-vocabulary id fails the job.
    """
    codec = _broadcast_codec(df, model_path)
    decoded = map_slices(lambda ids: codec.value.decode(ids), "STRING", col("ids"))
    return df.withColumn("decoded", decoded)


def _broadcast_codec(df: DataFrame, model_path: str | None) -> Broadcast:
    return broadcast_tokenizer(
        df.sparkSession, PieceCodec(model_path or get_tokenizer_path(DEFAULT_MODEL))
    )


def _validate_model(
    model: SentencePieceProcessor, pieces: dict, codec: PieceCodec
) -> None:
    probe = "  Ｗide ﬁles\tof  unnormalised text, 𝔘 12 \n"
    spans_words = any(" " in piece.lstrip(" ") for piece in pieces)
    is_supported = not spans_words and set("".join(pieces)) <= pieces.keys()
    if not is_supported or codec.encode(pa.array([probe]))[0].as_py() != model.encode(
        probe
    ):
        raise ValueError(
            "only BPE models with byte fallback and no normalisation are supported"
        )


def _decode_utf8(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in raw.to_pylist())
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
