"""A generative label model that combines noisy votes into probabilistic labels.

Each voter (labeling function) fires with a probability conditioned on the document's latent class
and on one other voter. These dependencies form a Chow-Liu tree of the strongest class-conditional
correlations, so redundant voters are not counted as independent evidence. Expectation
maximization learns the tree and the probabilities from vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

from logweir.llm.training import sigmoid

ITERATIONS = 50
# Pseudocount for additive smoothing, so that no probability is exactly 0 or 1.
SMOOTHING = 0.25

_HIGH_AGREEMENT_THRESHOLD = 0.9


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``firing[class, voter, parent_vote]`` is the probability that a voter fires. The root's parent
    is -1. ``accuracies`` holds each voter's precision, and ``correlations`` holds the pairwise
    mutual information between voters, conditioned on the class.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of boolean votes."""
        parent_votes = votes[:, self.parents] & (self.parents >= 0)
        firing_probs = self.firing[
            :, np.arange(len(self.parents)), parent_votes.astype(int)
        ]
        loglik_neg, loglik_pos = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(loglik_pos - loglik_neg + np.log(self.prior / (1 - self.prior)))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit to vote patterns (one per row), their document counts and labels (NaN if unlabeled).

    Labeled rows anchor the meaning of the classes. When there are any, unlabeled rows are
    downweighted to at most the same total weight so that a large corpus cannot dominate the fit.
    """
    is_labeled = ~np.isnan(labels)
    n_labeled = counts[is_labeled].sum()
    n_unlabeled = counts[~is_labeled].sum()
    weights = counts * np.where(
        is_labeled, 1, n_labeled / n_unlabeled if 0 < n_labeled < n_unlabeled else 1
    )
    posteriors = _initial_posteriors(votes, weights)
    for _ in range(ITERATIONS):
        model = _maximize_likelihood(
            votes, weights, np.where(is_labeled, labels, posteriors)
        )
        posteriors = model.posterior(votes)
    return model


def _initial_posteriors(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Label rows with at least two votes positive, counting n near-identical voters as sqrt(n)."""
    intersection = (votes.T * weights) @ votes
    union = (
        np.add.outer(intersection.diagonal(), intersection.diagonal()) - intersection
    )
    n_similar = (intersection >= _HIGH_AGREEMENT_THRESHOLD * union).sum(axis=1)
    return (votes @ n_similar**-0.5 >= 2).astype(float)


def _maximize_likelihood(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    voters = np.arange(votes.shape[1])
    class_weights = np.stack([weights * (1 - posteriors), weights * posteriors])
    one_hot = np.stack([~votes, votes], axis=2).astype(float)
    # Weighted joint counts, indexed by [class, voter i, vote of i, voter j, vote of j].
    joint = np.einsum(
        "cn,nia,njb->ciajb", class_weights, one_hot, one_hot, optimize=True
    )
    marginals = np.einsum("cn,nia->cia", class_weights, one_hot) + SMOOTHING
    totals = marginals.sum(axis=2, keepdims=True)

    independent_joint = np.einsum("cia,cjb->ciajb", marginals, marginals / totals)
    pointwise_mi = np.log(np.maximum(joint, 1e-12) / independent_joint)
    mutual_info = (joint * pointwise_mi).sum(axis=(0, 2, 4)) / max(weights.sum(), 1)
    parents = _maximum_spanning_tree(mutual_info)

    # Fall back to the voter's marginal rate when a parent vote is never observed in a class.
    marginal_rates = marginals[:, :, 1:] / totals
    parent_joint = joint[:, voters, :, parents, :].swapaxes(0, 1)
    firing_probs = (parent_joint[:, :, 1] + marginal_rates) / (
        parent_joint.sum(axis=2) + 1
    )
    firing_probs[:, parents < 0] = marginal_rates[:, parents < 0]

    prior = (class_weights[1].sum() + SMOOTHING) / (weights.sum() + 2 * SMOOTHING)
    precisions = marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0)
    return LabelModel(prior, parents, firing_probs, precisions, mutual_info)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree rooted at voter 0 (Prim's method)."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_edges = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
