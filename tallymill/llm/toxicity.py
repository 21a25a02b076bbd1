"""A toxicity classifier trained with counterfactual logit pairing to reduce identity bias.

Abusive text often mentions the group it targets, so a naive classifier learns to treat identity
terms as toxic. To counter this, each labeled text containing identity terms is paired with variants
that swap those terms, and score differences within a pair are penalized.

The model is linear over binary word and stem features. Spark counts the features in the sample and
selects those associated with toxicity, so the optimizer only handles a small, sparse matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, expr, sqrt
from xxhash import xxh32_intdigest

from tallymill.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    sigmoid,
    to_struct,
    flatten_lists,
)
from tallymill.llm.batches import map_texts
from tallymill.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from tallymill.llm.model_files import read_model, write_model
from tallymill.llm.paired_logistic import SparseColumns, fit_paired_logistic
from tallymill.llm.sampling import sample_texts, sampling_keys
from tallymill.llm.word_features import (
    find_features,
    list_features,
    drop_redundant_stems,
)
from tallymill.llm.workspace import workspace
from tallymill.scratch import materialize

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.7

_SWAPS_PER_TEXT = 8
# Feature selection thresholds: the minimum z-score of a feature's toxicity rate against the base
# rate, and the minimum fraction of texts containing the feature that are toxic.
_MIN_EVIDENCE_SCORE = 4.5
_MIN_TOXIC_FRACTION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model, stored as its nonzero feature weights and a bias."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        return cls(**read_model(spark, folder, "toxicity model"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that other corpora can be scored consistently."""
        write_model(
            spark, folder, "toxicity model", weights=self.weights, bias=self.bias
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. Texts with no known features score lowest."""
        feature_ids, offsets = flatten_lists(
            find_features(texts, pa.array([*self.weights], pa.string()))
        )
        return sigmoid(
            self.bias
            + row_sums(np.array([*self.weights.values()])[feature_ids], offsets)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_rows: int = 50_000,
    max_bytes: int = 128 << 20,
    max_features: int = 30_000,
) -> ToxicityModel:
    """Fit a model on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, with labels of 0 or 1.

    Training uses at most ``max_rows`` distinct texts, ``max_bytes`` of text in total, and
    ``max_features`` candidate features. Null and unmatched labels are ignored, and conflicting
    labels are averaged. If there are no labels, every text scores 0.5.
    """
    swapper = IdentitySwapper(identity_terms)
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("avg(int(boolean(toxic))) AS target"))
    with workspace(docs.sparkSession):
        doc_labels = materialize(doc_labels, "labels")
        targets = docs.select("doc_id", *sampling_keys()).join(doc_labels, "doc_id")
        sample = sample_texts(docs, targets, max_rows, max_bytes)
        vocabulary = pa.array(_select_toxic_features(sample, max_features), pa.string())
        featurize = partial(
            _featurize_with_swaps, vocabulary=vocabulary, swapper=swapper
        )
        features_col = map_texts(
            featurize, "present ARRAY<INT>, changes ARRAY<ARRAY<INT>>"
        ).alias("row")
        training_data = (
            sample.select("draw", "target", features_col)
            .select("draw", "target", "row.*")
            .toArrow()
        )
    return _fit(training_data.sort_by("draw"), vocabulary.to_pylist(), pairing)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` for the full ``text`` and a ``predicted`` label of 0 or 1.

    The score depends only on the text, and null text is treated as empty. Existing columns with
    these two names are overwritten; all other columns are preserved.
    """
    scored = docs.withColumn("score", map_texts(model.scores, "DOUBLE"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` would classify as non-toxic, without modifying them."""
    return docs.filter(map_texts(model.scores, "DOUBLE") < threshold)


def _select_toxic_features(sample: DataFrame, max_features: int) -> list[str]:
    """Return the features significantly associated with toxicity, by descending z-score."""
    base_rate = sample.agg(avg("target")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    feature = explode(map_texts(list_features, "ARRAY<STRING>")).alias("feature")
    excess_toxic = F.sum("target") - base_rate * count("*")
    z_score = F.round(
        excess_toxic / sqrt(count("*") * base_rate * (1 - base_rate)), 6
    ).alias("evidence")
    feature_stats = sample.select("target", feature).groupBy("feature")
    feature_stats = feature_stats.agg(
        z_score, avg("target").alias("share"), count("*").alias("n")
    )
    candidates = feature_stats.filter(
        f"evidence >= {_MIN_EVIDENCE_SCORE} AND share >= {_MIN_TOXIC_FRACTION}"
    )
    top_features = candidates.orderBy(desc("evidence"), "feature").take(max_features)
    return drop_redundant_stems({row.feature: row.n for row in top_features})


def _featurize_with_swaps(
    texts: pa.Array, vocabulary: pa.Array, swapper: IdentitySwapper
) -> pa.Array:
    """Return each text's feature ids and the ids each swap adds (as n) or removes (as -n - 1)."""
    feature_ids = find_features(texts, vocabulary)
    identity_counts = find_features(
        texts, pa.array(swapper.terms, pa.string())
    ).value_lengths()
    feature_diffs = [[] for _ in range(len(texts))]
    for row_index in np.flatnonzero(identity_counts):
        text, original_ids = texts[row_index].as_py(), set(
            feature_ids[row_index].as_py()
        )
        seed = xxh32_intdigest(text.encode())
        swapped_texts = [swapper.swap(text, seed + i) for i in range(_SWAPS_PER_TEXT)]
        for swapped_ids in map(
            set, find_features(pa.array(swapped_texts), vocabulary).to_pylist()
        ):
            feature_diffs[row_index].append(
                [
                    *(swapped_ids - original_ids),
                    *(~feature_id for feature_id in original_ids - swapped_ids),
                ]
            )
    return to_struct(
        present=feature_ids, changes=pa.array(feature_diffs, pa.list_(feature_ids.type))
    )


def _fit(
    training_data: pa.Table, vocabulary: list[str], pairing: float
) -> ToxicityModel:
    def to_sparse_matrix(id_lists: pa.Array) -> SparseColumns:
        signed_ids, offsets = flatten_lists(id_lists)
        columns = np.maximum(signed_ids, ~signed_ids)
        signs = np.where(signed_ids < 0, -1.0, 1.0)
        return SparseColumns.of(
            (len(id_lists), len(vocabulary)),
            offsets_to_row_indices(offsets),
            columns,
            signs,
        )

    weights, bias = fit_paired_logistic(
        features=to_sparse_matrix(training_data["present"].combine_chunks()),
        targets=training_data["target"].to_numpy(),
        changes=to_sparse_matrix(training_data["changes"].combine_chunks().flatten()),
        pairing=pairing / _SWAPS_PER_TEXT,
    )
    return ToxicityModel(
        {vocabulary[i]: float(weights[i]) for i in np.flatnonzero(weights)}, bias
    )
