"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labelling functions vote on every text. A label model estimates each function's accuracy
from the votes across the whole corpus. Its posterior labels then train a hashed linear scorer,
which also scores the texts on which the labelling functions abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.llm.arrays import from_matrix, to_matrix, flatten_lists
from tallymill.llm.batches import map_slices, map_texts
from tallymill.llm.hashed_scorer import HashedScorer, hashed_features
from tallymill.llm.heuristics import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    apply_labelling_functions,
)
from tallymill.llm.label_model import LabelModel
from tallymill.llm.model_files import read_model, write_model
from tallymill.llm.sampling import sample_texts, sampling_keys
from tallymill.llm.workspace import workspace
from tallymill.scratch import materialize

# Limits the size of the vote pattern table: n labelling functions give up to 3**n patterns.
_MAX_LABELLERS = 12


@dataclass(frozen=True)
class QualityModel:
    """A trained scorer and the estimated accuracy of each labelling function used to train it."""

    scorer: HashedScorer
    accuracies: dict[LabellingFunction, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        fields = read_model(spark, path, "quality model")
        accuracies = {
            LabellingFunction(*params): accuracy
            for params, accuracy in fields["accuracies"]
        }
        return cls(HashedScorer(np.array(fields["weights"], np.float32)), accuracies)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that later corpora can be scored consistently."""
        weights = self.scorer.weights.tolist()
        accuracies = [
            (astuple(labeller), accuracy)
            for labeller, accuracy in self.accuracies.items()
        ]
        write_model(
            spark, path, "quality model", weights=weights, accuracies=accuracies
        )


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a quality model using only the ``text`` column.

    The label model is fitted on all distinct texts. The scorer is trained on a sample limited to
    ``max_rows`` and ``max_bytes`` in total. If it is empty, every text with words scores 0.5.
    """
    if not 1 <= len(labellers) <= _MAX_LABELLERS:
        raise ValueError(
            f"there must be 1 to {_MAX_LABELLERS} labellers, not {len(labellers)}"
        )
    votes = map_texts(
        lambda texts: from_matrix(apply_labelling_functions(texts, labellers)),
        "ARRAY<TINYINT>",
    )
    with workspace(docs.sparkSession):
        votes_df = materialize(
            docs.select(*sampling_keys(), votes.alias("votes")).distinct(), "votes"
        )
        label_model = LabelModel.fit(*_count_vote_patterns(votes_df, len(labellers)))
        target = map_slices(
            lambda batch: label_model.posterior(to_matrix(batch)),
            "DOUBLE",
            col("votes"),
        )
        sample = sample_texts(
            docs, votes_df.withColumn("target", target), max_rows, max_bytes
        )
        features = map_texts(hashed_features, "buckets ARRAY<INT>, shares ARRAY<FLOAT>")
        train_data = (
            sample.select("draw", "target", features.alias("features"))
            .toArrow()
            .sort_by("draw")
        )
    scorer = HashedScorer.fit(
        train_data["features"].combine_chunks(), train_data["target"].to_numpy()
    )
    return QualityModel(
        scorer, dict(zip(labellers, label_model.accuracies().tolist(), strict=True))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a 0 to 1 ``score`` for each full ``text``, and a ``kept`` flag (score >= threshold).

    Null texts and texts without words score 0, and identical texts get the same score. Existing
    columns with these names are replaced, and all others pass through.
    """
    scored = docs.withColumn("score", map_texts(model.scorer.scores, "DOUBLE"))
    return scored.withColumn("kept", col("score") >= threshold)


def _count_vote_patterns(
    votes_df: DataFrame, n_labellers: int
) -> tuple[np.ndarray, np.ndarray]:
    patterns = votes_df.groupBy("votes").count().toArrow()
    votes = flatten_lists(patterns["votes"].combine_chunks())[0].reshape(
        -1, n_labellers
    )
    order = np.lexsort(votes.T)
    return votes[order], patterns["count"].to_numpy()[order]
