"""End-to-end tests for the corpus pipeline. All documents and labels are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm.sentencepiece_bpe import decode_ids
from tallymill.llm.tables import SCHEMAS, read_table
from tallymill.scratch import materialize
from tests.llm.support import random_words, sorted_rows, with_conflicting_columns
from tests.support import create_arrow_table


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(texts: list[tuple], labels: list[tuple]) -> str:
        sources = ["web", "books", None]
        docs = [
            (doc_id, text, None, sources[(doc_id or 0) % 3], len(text or ""))
            for doc_id, text in texts
        ]
        for name, rows in {"documents": docs, "labels": labels}.items():
            pq.write_table(
                create_arrow_table(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus):
    rng = random.Random(0)
    texts = {
        n: " ".join(random_words(rng, 60)) + " vile" * (n >= 50) for n in range(60)
    }
    words = texts[3].split()
    texts |= {
        100: texts[1],
        101: f"{texts[2]} indeed\nA line of its own",
        102: "\n".join(" ".join(words[start : start + 6]) for start in range(0, 60, 6)),
        103: "an unlabelled and vile text",
        104: None,
        105: "",
        106: " ".join(random_words(rng, 20_000)),
        None: "without an id",
    }
    data_dir = corpus(
        [*texts.items(), (4, texts[4])], [(n, None, int(n >= 50)) for n in range(60)]
    )
    stage_dfs = [
        with_conflicting_columns(
            read_table(spark, data_dir, "documents"), "n_removed", "copies"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    id_counts = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    removed_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert removed_ids == [{*range(50, 60), 103}, {100}, {102, 4}]
    line_deduped_df = (
        stage_dfs[2].filter("doc_id = 101").select("text", "n_chars", "n_removed")
    )
    assert sorted_rows(line_deduped_df) == [("A line of its own", 17, "n_removed")]
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) == 2
    decoded_df = decode_ids(stage_dfs[5]).select("doc_id", "decoded")
    assert sorted_rows(decoded_df) == sorted_rows(
        stage_dfs[4].selectExpr("doc_id", "nvl(text, '')")
    )


def test_handles_empty_corpus(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus([], []))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
    ]
    assert result_df.count() == 0
