"""Tests for token files: parity with the tokenizers library, partial reads and corruption checks."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallymill.llm import byte_bpe
from tallymill.llm.byte_bpe import ByteEncoder
from tallymill.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tallymill.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from tallymill.llm.token_ids import get_tokenizer_path
from tests.llm.support import documents, sorted_rows, with_conflicting_columns

# Synthetic fragments that exercise edge cases in pre-tokenizer splitting.
FRAGMENTS = [*" \n\t\x1c\x85\xa0 　's1.,|é—あ", "  ", "the", "'ll", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
CONTENTS = [b"first", b"", b"third" * 1000]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> ByteEncoder:
    return ByteEncoder(get_tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture
def archive() -> bytes:
    writer = FrameWriter(stream := io.BytesIO(), level=3)
    for content in CONTENTS:
        writer.add(content)
    writer.add_note(b"a note")
    writer.finish()
    return stream.getvalue()


def test_whitespace_before_special_token_is_not_split(encoder, ids_of):
    # Synthetic inputs: the whitespace run is within one text, or would span two if concatenated.
    texts = ["\n\n<|endoftext|>", "end\n", "\n<|endoftext|>", "a\n\n<b>"]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_full_word_cache_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 300)
    encoder = ByteEncoder(get_tokenizer_path(DEFAULT_TOKENIZER))
    for text in ["one two", "one two three four five six", "six two seven"]:
        assert encoder.encode(pa.array([text])).to_pylist() == [ids_of(text)]


def test_frames_support_random_access(archive):
    reader = FrameReader(io.BytesIO(archive))
    assert [reader.read(index) for index in (2, 1, 0)] == CONTENTS[::-1]
    assert reader.read_note(3) == b"a note"


def test_standard_zstd_decoder_reads_frames_sequentially(archive):
    stream = zstandard.ZstdDecompressor().stream_reader(
        archive, read_across_frames=True
    )
    assert stream.read() == b"".join(CONTENTS)
    assert archive.endswith(bytes.fromhex("04000000 80 b1ea928f"))


def test_detects_corruption(archive):
    # The archive is corrupted on purpose.
    reader = FrameReader(
        io.BytesIO(archive.replace(b"first", b"worst").replace(b"note", b"nose"))
    )
    assert reader.read(2) == CONTENTS[2]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(0)
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read_note(3)
    for truncated in (archive[:-1], archive[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, ids_of):
    rows = [
        (None, "no id"),
        (-5, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 10**6),
    ]
    rows += [(doc_id, f"text number {doc_id}") for doc_id in range(10, 40)]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]), "tie")
    output_dir = str(tmp_path / "token files")
    assert (
        write_token_files(docs_df, output_dir, end_id=2, tokens_per_file=20).count() > 5
    )

    ids = [[*ids_of(text), 2] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(seq), seq) for row, offset, seq in zip(rows, offsets, ids)
    ]
    assert sorted_rows(read_token_files(spark, output_dir)) == expected
    selected_df = read_token_files(spark, output_dir, doc_ids=[3, 7, 39])
    assert sorted_rows(selected_df) == [*expected[3:5], expected[-1]]


def test_decompresses_only_requested_frames(spark, tmp_path, ids_of):
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, [(1, "spoilt"), (2, "sound")]), str(output_dir), end_id=70_000
    )
    # Deliberately corrupt the first document's frame and add an orphaned file to the directory.
    for file in output_dir.glob("*.zst"):
        frame = np.array([*ids_of("spoilt"), 70_000], "<u4").tobytes()
        file.write_bytes(file.read_bytes().replace(frame, frame[::-1]))
    (output_dir / "tokens-of-a-lost-attempt.zst").write_bytes(b"half")

    packed = read_token_files(spark, str(output_dir), [2], packed=True).first().ids
    assert np.frombuffer(packed, "<u4").tolist() == [*ids_of("sound"), 70_000]
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_writes_empty_corpus_and_existing_dir_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(documents(spark, []), output_dir).count() == 0
    assert read_token_files(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir)
