"""Tests for each job on generated data, against SQL, tokenizer libraries or held-out labels."""

import runpy
import sys
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymill.llm import jobs, jobs_sql
from tallymill.llm.sentencepiece_bpe import DEFAULT_MODEL
from tallymill.llm.token_files import DEFAULT_TOKENIZER
from tallymill.llm.token_ids import get_tokenizer_path
from tests.compare import assert_matches_sql
from tests.llm.support import pairwise_cosines, sorted_rows
from tests.support import get_sample_dir


@pytest.fixture(scope="module")
def docs(sample_data) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_data}/documents.parquet").sort_values("doc_id")


def with_labels(result_df, data_dir: str) -> pd.DataFrame:
    return result_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


@pytest.mark.parametrize("name", ["document_components", "embedding_components"])
def test_components_match_sql(spark, sample_data, name):
    result_df = getattr(jobs, name)(spark, sample_data)
    assert (
        assert_matches_sql(result_df, sample_data, getattr(jobs_sql, name.upper())) > 0
    )


def test_piece_digests_match_sentencepiece(spark, sample_data, docs):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL), add_eos=True
    )
    assert sorted_rows(jobs.piece_digests(spark, sample_data)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(
            docs["doc_id"], tokenizer.encode(list(docs["text"])), strict=True
        )
    ]


def test_token_file_digests_match_reference_tokenizer(spark, sample_data, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert sorted_rows(jobs.token_file_digests(spark, sample_data)) == expected


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(
    spark, sample_data, docs
):
    input_lines = {line for text in docs["text"] for line in text.split("\n")}
    texts = jobs.deduplicated_lines(spark, sample_data).toPandas()["text"]
    output_lines = [line for text in texts for line in text.split("\n") if line]
    assert len(texts) == len(docs) and set(output_lines) <= input_lines
    assert (
        0.9 * len(input_lines)
        < len(set(output_lines))
        == len(output_lines)
        < len(input_lines)
    )


def test_neighbor_recall_is_at_least_90_percent(spark):
    embeddings_pdf = pd.read_parquet(
        f"{get_sample_dir('sf0.1')}/embeddings.parquet"
    ).sort_values("vec_id")
    true_neighbors = np.argsort(
        -pairwise_cosines(np.stack(embeddings_pdf["embedding"]).astype(float))[::50]
    )[:, :5]
    actual = jobs.embedding_neighbors(spark, get_sample_dir("sf0.1")).collect()
    assert (
        sum(row.vec_id in true_neighbors[row.query_id // 50] for row in actual)
        >= 0.9 * true_neighbors.size
    )


def test_quality_filter_agrees_with_unseen_labels(spark, sample_data):
    scored_pdf = with_labels(jobs.quality_scores(spark, sample_data), sample_data)
    keep_rate = scored_pdf.groupby("quality")["kept"].mean()
    assert keep_rate[0] <= 0.05 and keep_rate[1] >= 0.98


def test_toxicity_predictions_agree_with_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.1")
    scored_pdf = with_labels(jobs.toxicity_scores(spark, data_dir), data_dir)
    assert list(scored_pdf["held_out"]) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf["doc_id"]
    ]
    positive_rate = (
        scored_pdf[scored_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate[0] <= 0.01 and positive_rate[1] >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    labels_pdf = pd.read_parquet(f"{sample_data}/labels.parquet")
    is_held_out = [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels_pdf["doc_id"]
    ]
    labels_pdf["toxic"] = np.where(
        is_held_out, 1 - labels_pdf["toxic"], labels_pdf["toxic"]
    )
    labels_pdf.to_parquet(labels_path := tmp_path / "labels.parquet")
    flipped_inputs = {
        "documents": f"{sample_data}/documents.parquet",
        "labels": labels_path,
    }
    baseline = sorted_rows(jobs.toxicity_scores(spark, sample_data))
    assert sorted_rows(jobs.toxicity_scores(spark, flipped_inputs)) == baseline


def test_default_source_mix_respects_weights_budget_and_epoch_cap(spark, sample_data):
    mix_pdf = jobs.source_mix(spark, sample_data).toPandas()
    sources_pdf = mix_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "sum"}
    )
    weights = np.resize([3, 1, 2], len(sources_pdf))
    target_per_weight = (sources_pdf["target"] / weights).max()
    assert np.allclose(
        sources_pdf["target"],
        np.minimum(target_per_weight * weights, 2 * sources_pdf["size"]),
    )
    assert sources_pdf["target"].sum() == pytest.approx(1.5 * sources_pdf["size"].sum())
    assert np.allclose(sources_pdf["taken"], sources_pdf["target"], rtol=0.05)
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()


def test_cli_runs_job_and_writes_output(spark, sample_data, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "examples")
    args = ["chat_examples", "--data", sample_data, "--output", output_dir]
    monkeypatch.setattr(sys, "argv", ["tallymill.llm", *args])
    runpy.run_module("tallymill.llm", run_name="__main__")
    turns_df = spark.read.parquet(f"{sample_data}/conversations.parquet")
    assert (
        spark.read.parquet(output_dir).count()
        == turns_df.where("role = 'assistant'").count()
    )
