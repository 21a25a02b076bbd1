"""Tests for the toxicity classifier. All sentences and labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.identity_terms import IdentitySwapper
from tallymill.llm.sampling import sample_texts, sampling_keys
from tallymill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tallymill.llm.word_features import (
    find_features,
    list_features,
    drop_redundant_stems,
)
from tests.llm.support import (
    documents,
    random_words,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame

LABELS = "doc_id BIGINT, toxic BIGINT"
INSULTS = ["vile", "rotten", "stupid", "useless", "nasty", "awful"]
NEUTRAL_MENTIONS = ["My neighbour is Muslim.", "A gay couple runs the bakery."]


@pytest.fixture(scope="module")
def biased_corpus(spark):
    """Build a corpus where all toxic sentences, and no others, contain one of two identity terms."""
    rng, texts = random.Random(0), []
    filler = random_words(rng, 40)
    for doc_id in range(600):
        abuse = (
            [rng.choice(["muslim", "gay"]), rng.choice(INSULTS)] if doc_id < 120 else []
        )
        texts.append(" ".join(rng.sample(filler, 6) + abuse))
    labels_df = frame(
        spark, [(doc_id, int(doc_id < 120)) for doc_id in range(600)], LABELS
    )
    return documents(spark, enumerate(texts)), labels_df


@pytest.fixture(scope="module")
def model(biased_corpus):
    return train_toxicity_model(*biased_corpus)


def test_swaps_whole_word_identity_terms_within_their_set():
    swapper = IdentitySwapper(["red green blue", "cats dogs"])
    swapped = [swapper.swap("Red cats, bored.", rotation) for rotation in range(3)]
    assert swapped == ["green dogs, bored.", "blue dogs, bored.", "green dogs, bored."]


def test_features_are_lowercase_words_and_stems_without_punctuation():
    features = list_features(pa.array(["«Nasty»—NASTY, Ärgerlich!", ""])).to_pylist()
    expected = "nas- nast- nasty ärg- ärge- ärger- ärgerl- ärgerli- ärgerlic- ärgerlich"
    assert list(map(sorted, features)) == [expected.split(), []]


def test_find_features_matches_list_features():
    rng = random.Random(1)
    texts = pa.array([" ".join(random_words(rng, size)) for size in range(60)])
    features = list_features(texts).to_pylist()
    vocabulary = rng.sample(
        sorted({feature for row in features for feature in row}), 300
    )
    expected = [
        [i for i, feature in enumerate(vocabulary) if feature in row]
        for row in features
    ]
    assert find_features(texts, pa.array(vocabulary)).to_pylist() == expected


def test_short_stem_is_kept_only_if_shared_by_multiple_words(model):
    counts = {
        "vil-": 9,
        "vile": 9,
        "rot-": 7,
        "rott-": 4,
        "rotte-": 4,
        "rotten": 4,
        "rot": 7,
    }
    assert drop_redundant_stems(counts) == ["vile", "rot-", "rotte-", "rotten", "rot"]
    assert (
        model.scores(pa.array(["a village student uses a rotary nasal spray"]))[0]
        < 0.05
    )


def test_pairing_reduces_identity_bias_and_still_detects_abuse(biased_corpus, model):
    baseline_model = train_toxicity_model(*biased_corpus, pairing=0)
    assert baseline_model.scores(pa.array(NEUTRAL_MENTIONS)).min() > 0.7
    assert model.scores(pa.array(NEUTRAL_MENTIONS)).max() < 0.05

    toxic_texts = [
        f"{group} folk are {insult}" for insult in INSULTS for group in ("gay", "local")
    ]
    scores = model.scores(pa.array(toxic_texts))
    assert scores.min() > 0.7 and np.abs(scores[::2] - scores[1::2]).max() < 0.01


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, model_dir := str(tmp_path / "model"))
    assert ToxicityModel.load(spark, model_dir) == model


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = "harmless " * 10**6
    rows = [
        (None, "vile"),
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
        (4, long_text + "vile"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (5, long_text)]), "predicted"
    )
    scored = sorted_rows(
        score_toxicity(docs_df, model).select("doc_id", "predicted", "score")
    )
    assert [row[1] for row in scored] == [1, 0, 0, 0, 0, 1, 0]
    assert 0 < scored[1][2] == scored[2][2] < 0.05
    non_toxic = sorted_rows(drop_toxic(docs_df, model).select("doc_id", "score"))
    assert non_toxic == [(doc_id, "score") for doc_id in (1, 2, 3, 3, 5)]


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, None), (None, 1), (9, 1)], 0.5),
        ([(1, 0), (1, 1)], 0.5),
        ([(2, 0)], 0.0),
    ],
    ids=["none", "unusable", "conflicting", "one class"],
)
def test_training_handles_edge_case_labels(spark, labels, score):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a"), (2, None), (None, "b")]), "target"
    )
    fitted_model = train_toxicity_model(docs_df, frame(spark, labels, LABELS))
    assert fitted_model.scores(pa.array(["a", ""])) == pytest.approx(score, abs=0.01)
    assert score_toxicity(docs_df.limit(0), fitted_model).count() == 0


def test_sampling_respects_row_and_byte_limits_and_deduplicates(spark):
    docs_df = documents(
        spark, enumerate([f"text {n:05}" for n in range(50)] + ["same again"] * 500)
    )
    targets_df = docs_df.select(*sampling_keys()).selectExpr("*", "1.0D AS target")
    for max_rows, max_bytes, expected_count in [
        (20, 999, 20),
        (99, 75, 7),
        (99, 999, 51),
    ]:
        assert (
            sample_texts(docs_df, targets_df, max_rows, max_bytes).count()
            == expected_count
        )
