"""Aggregate the votes of noisy labeling functions without ground-truth labels.

Each labeling function votes bad or good, or abstains. Expectation-maximization alternates between
estimating the posterior label of each vote pattern and each function's per-class accuracy (Dawid
and Skene, 1979). It needs only the count of each pattern, regardless of corpus size. Abstentions
are not treated as evidence because they are correlated across functions, especially on short texts.
"""

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8
# Prior pseudocounts for every labeling function, indexed by true label and vote. They assume
# better-than-chance accuracy, which breaks the symmetry between the two classes.
_PRIOR_VOTES = np.array([[1.0, 0.5], [0.01, 1.0]])


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``balance[label]`` is the class prior. ``chances[function, label, vote]`` is the probability of
    a vote, given the true label and that the labeling function does not abstain.
    """

    balance: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to vote patterns, one per row, weighted by their ``counts``."""
        p_good = 0.1 ** (votes == BAD).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(
                votes, np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        vote_log_ratios = np.log(self.chances[:, GOOD] / self.chances[:, BAD])
        log_likelihood_ratio = np.einsum(
            "pjv,jv->p", _one_hot_votes(votes), vote_log_ratios
        )
        return 1 / (
            1 + np.exp(-log_likelihood_ratio) * self.balance[BAD] / self.balance[GOOD]
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeling function's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.balance[:, None]
        return joint.trace(axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, expected_counts: np.ndarray
    ) -> "LabelModel":
        vote_counts = (
            np.einsum("pl,pjv->jlv", expected_counts, _one_hot_votes(votes))
            + _PRIOR_VOTES
        )
        class_counts = expected_counts.sum(axis=0) + 1
        return cls(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )


def _one_hot_votes(votes: np.ndarray) -> np.ndarray:
    """One-hot encode votes along a new last axis. Abstentions are all zeros."""
    return (votes[..., None] == [BAD, GOOD]).astype(float)
