"""Tests for the label model and quality classifier. All clean and corrupted texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.heuristics import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    compute_text_metrics,
)
from tallymill.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from tallymill.llm.quality import QualityModel, score_quality, train_quality_model
from tallymill.llm.toxicity import ToxicityModel
from tests.llm.support import (
    documents,
    random_words,
    sorted_rows,
    with_conflicting_columns,
)

CORRUPTIONS = (
    lambda words: [f"{word}###" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [word for word in words[:3] for _ in range(30)],
)


def make_corpus(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, samples = random.Random(seed), []
    for index in range(count):
        words = random_words(rng, rng.randint(8, 99))
        words = [word + "." * (rng.random() < 0.1) for word in words]
        is_good = index % 5 > 0
        samples.append(
            (" ".join(words if is_good else rng.choice(CORRUPTIONS)(words)), is_good)
        )
    return samples


@pytest.fixture(scope="module")
def model(spark):
    texts = (
        [text for text, _ in make_corpus(0, 500)] + [None, ""] + ["SPAM!! SPAM!!"] * 300
    )
    return train_quality_model(
        with_conflicting_columns(documents(spark, enumerate(texts)), "votes")
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.7, 0.62, 0.6, 0.6])
    true_labels = (rng.random((40_000, 1)) < 0.7).astype(int)
    votes = np.where(rng.random((40_000, 6)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert label_model.balance[GOOD] == pytest.approx(0.7, abs=0.02)

    majority_preds = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    model_preds = label_model.posterior(votes) > 0.5
    assert (model_preds == true_labels.ravel()).mean() > (
        majority_preds == true_labels.ravel()
    ).mean() + 0.05


def test_labelling_function_abstains_between_thresholds():
    votes = LabellingFunction("any", good=0.8, bad=0.2).vote(
        np.array([0.9, 0.8, 0.5, 0.2, np.nan])
    )
    assert votes.tolist() == [GOOD, GOOD, ABSTAIN, BAD, ABSTAIN]


def test_text_metrics_do_not_cross_document_boundaries():
    metrics = compute_text_metrics(pa.array(["go " * 20, "", "go " * 18 + "NOW! $5."]))
    assert metrics["words"].tolist() == [20, 0, 20]
    assert metrics["doubled_word_share"][[0, 2]].tolist() == [19 / 20, 17 / 20]
    assert metrics["repeated_phrase_share"][[0, 2]].tolist() == [17 / 20, 15 / 20]
    assert metrics["commonest_word_share"][[0, 2]].tolist() == [1, 18 / 20]
    assert [metrics[name][2] for name in ("capital_share", "symbol_share")] == [
        3 / 43,
        1 / 43,
    ]


def test_classifies_unseen_texts_accurately(model):
    texts, is_good = zip(*make_corpus(1, 500), strict=True)
    assert ((model.scorer.scores(pa.array(texts)) >= 0.5) == is_good).mean() >= 0.99
    assert list(model.accuracies) == list(LABELLING_FUNCTIONS)


def test_save_and_load_preserves_model_and_rejects_wrong_model_type(
    spark, model, tmp_path
):
    model.save(spark, model_dir := str(tmp_path / "model"))
    loaded = QualityModel.load(spark, model_dir)
    assert np.array_equal(loaded.scorer.weights, model.scorer.weights)
    assert loaded.accuracies == model.accuracies
    with pytest.raises(ValueError, match="does not hold a toxicity model"):
        ToxicityModel.load(spark, model_dir)


def test_scores_edge_case_rows_on_full_text(spark, model):
    clean_text = " ".join(text for text, is_good in make_corpus(2, 50) if is_good)
    rows = [
        (None, clean_text),
        (1, None),
        (2, " \n"),
        (3, clean_text),
        (3, clean_text),
        (4, clean_text * 300),
    ]
    docs_df = documents(spark, [*rows, (5, clean_text + " junk###" * 300_000)])
    scored_df = score_quality(with_conflicting_columns(docs_df, "kept"), model)
    actual = sorted_rows(scored_df.select("doc_id", "kept", "score"))
    assert [row[1] for row in actual] == [True, False, False, True, True, True, False]
    assert actual[1][2] == actual[2][2] == 0


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_training_data(spark, rows):
    docs_df = documents(spark, rows)
    untrained_model = train_quality_model(docs_df)
    assert untrained_model.scorer.scores(pa.array(["some words", ""])).tolist() == [
        0.5,
        0,
    ]
    assert score_quality(docs_df, untrained_model).count() == len(rows)
