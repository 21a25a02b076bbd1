"""Tests that encoding and decoding exactly match the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallymill.llm.sentencepiece_bpe import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_ids,
    encode_texts,
)
from tallymill.llm.token_ids import get_tokenizer_path
from tests.llm.support import (
    documents,
    random_words,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan

# Synthetic fragments that exercise whitespace, byte fallback and special-token literals.
FRAGMENTS = [*" ▁\n\r;a1é梦𝔘\0", "  ", "the", "ing", "aa", "<s>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(get_tokenizer_path(DEFAULT_MODEL))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(seq) for seq in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    sequences=st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([1, 2, 229, 153, 132, 28705]),
            max_size=8,
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(codec, library, sequences):
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


@pytest.mark.parametrize("length", [255, 256, 257, 30_000])
def test_encodes_long_words(codec, library, length):
    letters = "".join(random_words(random.Random(length), length))[:length]
    texts = [
        " " * length,
        "a" * length,
        "-=" * length,
        letters,
        "梦想" * length,
        "x " * length,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("ids", [[32_000], [-1], [5, None]])
def test_decode_rejects_out_of_vocabulary_ids(codec, ids):
    with pytest.raises(ValueError, match="31999"):
        codec.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip(spark, library):
    long_text = "many words " * 300_000
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " twice "),
        (3, " twice "),
        (4, long_text),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    )
    assert sorted_rows(
        decode_ids(encoded_df).select("doc_id", "ids", "decoded", "row")
    ) == [
        (doc_id, [*library.encode(text or ""), 2], text or "", "row")
        for doc_id, text in rows
    ]


def test_null_array_decodes_to_empty_string(spark):
    assert (
        decode_ids(spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")).first().decoded
        == ""
    )


def test_encode_with_decoded_runs_in_one_pass_without_shuffle(spark):
    docs_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    assert encode_texts(docs_df, with_decoded=True).count() == 0
    plan = get_query_plan(
        encode_texts(spark.range(3).selectExpr("string(id) text"), with_decoded=True)
    )
    assert "Exchange" not in plan and plan.count("over_slices(") == 1
