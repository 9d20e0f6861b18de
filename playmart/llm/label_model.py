"""A generative model of votes from noisy labeling functions (LFs), given a mostly unobserved label.

This is the label model of Ratner et al., "Data Programming" (2016). Given the label, each LF
depends on at most one other, following the tree that maximizes conditional mutual information (Chow
and Liu, 1968), so correlated LFs are not double-counted. The tree and the firing rates are fitted
by expectation maximization, which needs only the number of documents per vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playmart.llm.logistic import sigmoid

_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Fitted probabilities and dependencies between LFs.

    ``joint[y, i, j, a, b]`` is the joint probability of label y, LF i voting a and LF j voting b.
    ``parents`` holds the index of each LF's parent, or its own index if it has none.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> float:
        """The estimated prior probability of label 1."""
        return float(self.joint[1, 0, 0].sum())

    @property
    def precisions(self) -> np.ndarray:
        """For each LF, the probability of label 1 given that it fires."""
        fire_probs = np.einsum("yii->yi", self.joint[..., 1, 1])
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditional on the label."""
        priors = self.joint.sum(axis=(3, 4))
        pair_rates = self.joint[..., 1, 1] / priors
        rates = self.joint[..., 1, :].sum(axis=3) / priors
        covariance = (priors * (pair_rates - rates * rates.transpose(0, 2, 1))).sum(
            axis=0
        )
        std = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std, std)

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``votes``, where 1 means an LF fired."""
        lf_indices = np.arange(len(self.parents))
        parent_joint = self.joint[:, lf_indices, self.parents]
        conditional = parent_joint / np.maximum(
            parent_joint.sum(axis=2, keepdims=True), 1e-300
        )
        marginal = parent_joint.sum(axis=3, keepdims=True) / parent_joint.sum(
            axis=(2, 3), keepdims=True
        )
        likelihoods = np.where(
            (self.parents == lf_indices)[:, None, None], marginal, conditional
        )
        log_ratios = np.log(likelihoods[1] / likelihoods[0])[
            lf_indices, votes, votes[:, self.parents]
        ]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_ratios.sum(axis=1))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_posteriors: np.ndarray,
) -> LabelModel:
    """Fit the model to vote patterns and their ``counts``; ``labels`` is NaN for unlabeled rows.

    If there are labeled documents, the total weight of the unlabeled ones is capped at theirs. This
    keeps the latent label aligned with the observed labels, regardless of corpus size.
    """
    is_labeled = ~np.isnan(labels)
    num_labeled = counts[is_labeled].sum()
    num_unlabeled = counts[~is_labeled].sum()
    weights = counts * np.where(
        is_labeled | (num_labeled == 0), 1, min(1, num_labeled / max(num_unlabeled, 1))
    )
    posteriors = np.where(is_labeled, labels, initial_posteriors)
    for _ in range(200):
        joint = _estimate_joint(votes, np.stack([1 - posteriors, posteriors]) * weights)
        model = LabelModel(joint, _build_dependency_tree(joint, weights.sum()))
        previous = posteriors
        posteriors = np.where(is_labeled, labels, model.posteriors(votes))
        if weights @ np.abs(posteriors - previous) <= 1e-6 * weights.sum():
            break
    return model


def _estimate_joint(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the smoothed joint distribution of label and vote pairs from per-label row weights."""
    num_lfs = votes.shape[1]
    one_hot = np.stack([1.0 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
    counts = np.stack([(one_hot.T * row_weights) @ one_hot for row_weights in weights])
    counts = counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
    is_diagonal = np.eye(num_lfs, dtype=bool)[:, :, None, None]
    counts = counts + _SMOOTHING * np.where(is_diagonal, 2 * np.eye(2), 1)
    return counts / counts[:, 0, 0].sum()


def _build_dependency_tree(joint: np.ndarray, num_documents: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of edges with a positive BIC gain."""
    marginal_product = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
    ratios = joint * joint.sum(axis=(3, 4), keepdims=True) / marginal_product
    mutual_information = (joint * np.log(np.where(joint > 0, ratios, 1))).sum(
        axis=(0, 3, 4)
    )
    gains = num_documents * mutual_information - np.log(num_documents + 2)
    parents = np.arange(len(gains))
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        candidate_gains = np.where(np.outer(~visited, visited), gains, -np.inf)
        child, parent = np.unravel_index(candidate_gains.argmax(), gains.shape)
        visited[child] = True
        if gains[child, parent] > 0:
            parents[child] = parent
    return parents
