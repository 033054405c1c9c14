"""A generative label model that estimates the accuracies and correlations of noisy voters (labelling functions)."""

from typing import NamedTuple

import numpy as np

UNLABELLED = -1
# Pseudocounts by class and vote. They smooth probabilities away from 0 and 1 and assume clean texts rarely get a vote.
PRIOR_COUNTS = np.array([[1.0, 0.02], [0.5, 0.5]])


class LabelModel(NamedTuple):
    """Forest-augmented naive Bayes model: given the class, each vote depends on at most one parent vote.

    `chances[voter, class, parent's vote, vote]` is the conditional probability table. Root voters
    have parent -1, whose vote is always 0.
    """

    positive_share: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of 0/1 votes."""
        likelihoods = self.chances[
            np.arange(len(self.parents)), :, _parent_votes(votes, self.parents), votes
        ]
        log_neg, log_pos = (
            np.log(likelihoods).sum(axis=1)
            + np.log([1 - self.positive_share, self.positive_share])
        ).T
        return np.exp(log_pos - np.logaddexp(log_neg, log_pos))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_probs: np.ndarray,
    iterations: int = 30,
) -> LabelModel:
    """Fit the model by expectation maximisation (EM) on distinct vote patterns and their document counts.

    Known labels stay fixed, and `UNLABELLED` rows are initialised from `initial_probs`. Each iteration
    relearns the forest with the Chow-Liu algorithm, so redundant voters are not double-counted.
    In the result, `accuracies` is each voter's precision and `correlations` holds the within-class
    correlations between voters.
    """
    is_labelled = labels != UNLABELLED
    model = _m_step(votes, counts, np.where(is_labelled, labels, initial_probs))
    for _ in range(iterations):
        model = _m_step(
            votes, counts, np.where(is_labelled, labels, model.posterior(votes))
        )
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _m_step(
    votes: np.ndarray, counts: np.ndarray, positive_probs: np.ndarray
) -> LabelModel:
    weights = np.stack([1 - positive_probs, positive_probs]) * counts
    one_hot = np.eye(2)[votes]
    # Expected pairwise document counts, indexed by (class, voter i, vote i, voter j, vote j).
    joint = (
        np.stack(
            [
                np.tensordot(one_hot * row_weights[:, None, None], one_hot, (0, 0))
                for row_weights in weights
            ]
        )
        + 1e-9
    )
    independent = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=2, keepdims=True)
        / joint.sum(axis=(2, 4), keepdims=True)
    )
    parents = _maximum_spanning_forest(
        (joint * np.log(joint / independent)).sum(axis=(0, 2, 4)),
        np.log(counts.sum() + 2),
    )

    parent_one_hot = np.eye(2)[_parent_votes(votes, parents)]
    smoothed_counts = (
        np.einsum("cn,nvp,nvo->vcpo", weights, parent_one_hot, one_hot)
        + PRIOR_COUNTS[:, None]
    )
    covariances = (joint - independent)[:, :, 1, :, 1].sum(axis=0)
    std_devs = np.sqrt(covariances.diagonal().clip(1e-6))
    return LabelModel(
        positive_share=(weights[1].sum() + 0.1) / (counts.sum() + 1),
        parents=parents,
        chances=smoothed_counts / smoothed_counts.sum(axis=3, keepdims=True),
        accuracies=(weights[1] @ votes + 0.5) / (counts @ votes + 1),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest over the edges with gain above `min_gain`."""
    parents = np.full(len(gains), -1)
    best_gains = np.full(len(gains), min_gain)
    unvisited = list(range(len(gains)))
    while unvisited:
        node = unvisited.pop(int(best_gains[unvisited].argmax()))
        for neighbour in unvisited:
            if gains[node, neighbour] > best_gains[neighbour]:
                parents[neighbour], best_gains[neighbour] = node, gains[node, neighbour]
    return parents
