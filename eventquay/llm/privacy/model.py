"""Weakly supervised PII span classification, trained only on labeler votes.

Expectation-maximisation (Dawid and Skene, 1979) alternates between estimating each span's PII
probability from the labeler accuracies and re-estimating the accuracies from those probabilities.
The probabilities then serve as soft labels for a logistic span classifier. The classifier also uses
shape features, so it can score spans on which every labeler abstains.
"""

from dataclasses import dataclass

import numpy as np

from eventquay.llm.privacy.candidates import KINDS
from eventquay.llm.privacy.labelers import LABELERS, NUM_SHAPE_BUCKETS
from eventquay.llm.support.fitting import SparseRows, minimize, sigmoid

PROFILE_LENGTH = 3 + len(LABELERS)

# Weight of a labeler's prior accuracy, as a pseudo-count of votes.
_PRIOR_VOTE_COUNT = 20
# Clip accuracies so that no labeler is treated as worse than random or as perfect.
_ACCURACY_RANGE = (0.55, 0.99)
_EM_ITERATIONS = 200
_L2_PENALTY = 0.05
_MAX_FIT_ITERATIONS = 200


@dataclass(frozen=True)
class SpanClassifier:
    """The classifier's `weights`, and the estimated accuracy of each labeler by name."""

    weights: np.ndarray
    reliabilities: dict[str, float]

    @classmethod
    def fit(cls, profiles: np.ndarray, counts: np.ndarray) -> "SpanClassifier":
        """Fit the classifier on distinct `profiles` (one per row) and their occurrence counts."""
        has_vote = profiles[:, -len(LABELERS) :].any(axis=1)
        profiles = profiles[has_vote]
        counts = counts[has_vote]
        votes = profiles[:, -len(LABELERS) :]
        prior_accuracies = np.array([labeler.presumed_accuracy for labeler in LABELERS])
        accuracies = estimate_accuracies(votes, counts, prior_accuracies)
        targets = sigmoid(votes @ _log_odds(accuracies))
        features = _build_features(profiles)

        # Without evidence from the corpus, the classifier falls back to the weighted vote.
        prior = np.zeros((len(KINDS), PROFILE_LENGTH, NUM_SHAPE_BUCKETS))
        prior[:, -len(LABELERS) :, 0] = _log_odds(accuracies)
        prior = prior.ravel()
        # Log-scale the counts so that heavily duplicated spans don't dominate rare ones.
        row_weights = np.log1p(counts)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features.times(weights)
            delta = weights - prior
            loss = row_weights @ (np.logaddexp(0, logits) - targets * logits)
            gradient = features.weighted_sum(row_weights * (sigmoid(logits) - targets))
            return (
                loss + _L2_PENALTY / 2 * (delta @ delta),
                gradient + _L2_PENALTY * delta,
            )

        names = [labeler.vote.__name__ for labeler in LABELERS]
        return cls(
            minimize(objective, prior, _MAX_FIT_ITERATIONS),
            dict(zip(names, accuracies.tolist())),
        )

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        """Return the probability that each profile's span is PII."""
        return sigmoid(_build_features(profiles).times(self.weights))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate the accuracy of each labeler (column of `votes`) by EM, ignoring abstentions."""
    accuracies = priors
    vote_counts = counts @ (votes != 0)
    for _ in range(_EM_ITERATIONS):
        pii_probs = sigmoid(votes @ _log_odds(accuracies))
        correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        estimates = (correct + _PRIOR_VOTE_COUNT * priors) / (
            vote_counts + _PRIOR_VOTE_COUNT
        )
        previous = accuracies
        accuracies = np.clip(estimates, *_ACCURACY_RANGE)
        if np.allclose(previous, accuracies):
            break
    return accuracies


def _build_features(profiles: np.ndarray) -> SparseRows:
    """Build sparse features with one block per kind: an intercept, one-hot shapes and votes."""
    categories = np.zeros_like(profiles)
    values = profiles.astype(float)
    categories[:, 1:3], values[:, :3] = profiles[:, 1:3], 1
    indices = (
        profiles[:, :1] * PROFILE_LENGTH + np.arange(PROFILE_LENGTH)
    ) * NUM_SHAPE_BUCKETS + categories
    bounds = np.arange(len(profiles) + 1) * PROFILE_LENGTH
    return SparseRows(
        indices.ravel(),
        values.ravel(),
        bounds,
        len(KINDS) * PROFILE_LENGTH * NUM_SHAPE_BUCKETS,
    )


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
