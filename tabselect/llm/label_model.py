"""A weak supervision label model that infers which candidates are positive from noisy labeler votes alone.

A vote is 1, -1, or 0 to abstain. Both models are fitted on the distinct vote patterns and their counts, so the
input size depends on the number of labelers rather than on the size of the corpus.
"""

import numpy as np

from tabselect.llm.boosting import sigmoid

# Priors for the fraction of positive candidates and the probability that a vote is correct.
POSITIVE_PRIOR = 0.3
DEFAULT_RELIABILITY = 0.8

_RELIABILITY_RANGE = (0.55, 0.99)
_PRIOR_VOTES = 20.0
_RIDGE = 1.0
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability of a positive label for each vote pattern, assuming independent labeler errors."""
    return sigmoid(logit(POSITIVE_PRIOR) + votes @ logit(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Only agreements and conflicts between labelers are informative, so patterns with a single vote are ignored.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], DEFAULT_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        probs = posterior(votes, reliabilities)
        expected_correct = (weights * probs) @ (votes > 0) + (weights * (1 - probs)) @ (
            votes < 0
        )
        estimates = (expected_correct + _PRIOR_VOTES * DEFAULT_RELIABILITY) / (
            weights @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, previous = estimates.clip(*_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_classifier(
    votes: np.ndarray,
    covariates: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to the posteriors as soft labels; return the intercept, labeler and covariate weights.

    Candidates on which all labelers abstain are unlabeled and ignored. Labeler weights are regularised towards the
    default reliability, which therefore determines the predictions for patterns not seen in the corpus.
    """
    features = np.column_stack([np.ones(len(counts)), votes, covariates])
    targets, counts = posterior(votes, reliabilities), counts * votes.any(axis=1)
    prior = logit(
        np.array(
            [POSITIVE_PRIOR]
            + [DEFAULT_RELIABILITY] * votes.shape[1]
            + [0.5] * covariates.shape[1]
        )
    )

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            counts @ (np.logaddexp(0, margins) - targets * margins)
            + _RIDGE * ((weights - prior) ** 2).sum() / 2
        )

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        grad = features.T @ (counts * (probs - targets)) + _RIDGE * (weights - prior)
        hess = (features.T * counts * probs * (1 - probs)) @ features + _RIDGE * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hess, grad)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
