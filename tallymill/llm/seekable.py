"""The Zstandard seekable format: independent frames, then a table of their sizes and checksums.

The seek table is a skippable frame, so any Zstandard decoder reads the file as the concatenated
frame contents. A reader that loads the table from the end can decompress any frame independently.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from tallymill.llm.arrays import lengths_to_offsets

# The magic numbers and layouts of the format. All numbers are little-endian.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8  # skippable frame header: magic, length
_ENTRY, _ENTRY_BYTES = "<III", 12  # compressed size, decompressed size, checksum
_FOOTER, _FOOTER_BYTES = "<IBI", 9  # number of frames, flags, magic


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame does not match its checksum."""


class FrameWriter:
    """Appends frames to a stream. The file is valid once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream, self._table = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> None:
        """Compress the content and append it as an independent frame."""
        self._append(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Write metadata and its checksum as a skippable frame."""
        self._append(
            _pack_skippable_frame(
                _METADATA_MAGIC, _checksum(metadata).to_bytes(4, "little") + metadata
            ),
            b"",
        )

    def finish(self) -> None:
        """Write the seek table."""
        n_frames = len(self._table) // _ENTRY_BYTES
        footer = struct.pack(_FOOTER, n_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class FrameReader:
    """Reads individual frames from a seekable stream. ``sizes`` holds their decompressed sizes."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table = self._read(table_end - n_frames * _ENTRY_BYTES, n_frames * _ENTRY_BYTES)
        entries = np.frombuffer(table, "<u4").astype(np.int64).reshape(-1, 3)
        compressed_sizes, self.sizes, self._checksums = entries.T
        self._starts = lengths_to_offsets(compressed_sizes).tolist()
        if self._starts[-1] + _HEADER_BYTES + len(table) != table_end:
            raise CorruptFileError("the seek table does not match the size of the file")

    def read(self, index: int) -> bytes:
        """Decompress one frame and verify its size and checksum."""
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self._checksums[index],
        ):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def read_note(self, index: int) -> bytes:
        """Read a metadata frame written by ``add_note`` and verify its checksum."""
        payload = self._frame(index)[_HEADER_BYTES:]
        if _checksum(payload[4:]) != int.from_bytes(payload[:4], "little"):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return payload[4:]

    def _frame(self, index: int) -> bytes:
        return self._read(
            self._starts[index], self._starts[index + 1] - self._starts[index]
        )

    def _read(self, start: int, length: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._stream.seek(start)
        return self._stream.read(length)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
