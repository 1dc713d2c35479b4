"""Gated attention for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each *bag* is labeled, but its instances are not. The model encodes each instance, computes gated
attention weights within each bag, and classifies the attention-weighted mean of the encodings.
"""

from typing import NamedTuple

import numpy as np

from logweir.llm import arrays
from logweir.llm.training import Adam, sigmoid

ENCODING_SIZE = 32
GATE_SIZE = 16
STEPS = 800
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
# A Gaussian prior on all weights. Its effect decreases as the number of bags grows.
L2_PENALTY = 1.0

Weights = dict[str, np.ndarray]


class Bags(NamedTuple):
    """Non-empty bags of instances. Bag ``i`` is ``features[offsets[i]:offsets[i + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        rows = arrays.concat_ranges(self.offsets[indices], sizes)
        return Bags(self.features[rows], arrays.lengths_to_offsets(sizes))


class ForwardPass(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``probability`` are per bag, the rest per instance."""

    bag: np.ndarray
    encoding: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(feature_count: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "encode": (feature_count, ENCODING_SIZE),
        "content": (ENCODING_SIZE, GATE_SIZE),
        "gate": (ENCODING_SIZE, GATE_SIZE),
        "attend": (GATE_SIZE,),
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    zero_init_sizes = {
        "encode_bias": ENCODING_SIZE,
        "classify": ENCODING_SIZE,
        "classify_bias": 1,
    }
    return random_weights | {
        name: np.zeros(size) for name, size in zero_init_sizes.items()
    }


def forward(weights: Weights, bags: Bags) -> ForwardPass:
    starts = bags.offsets[:-1]
    bag_indices = arrays.run_indices(np.diff(bags.offsets))
    encoding = np.tanh(bags.features @ weights["encode"] + weights["encode_bias"])
    content = np.tanh(encoding @ weights["content"])
    gate = sigmoid(encoding @ weights["gate"])
    scores = (content * gate) @ weights["attend"]
    attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_indices])
    attention /= np.add.reduceat(attention, starts)[bag_indices]
    pooled = np.add.reduceat(attention[:, None] * encoding, starts)
    probability = sigmoid(pooled @ weights["classify"] + weights["classify_bias"])
    return ForwardPass(
        bag_indices, encoding, content, gate, attention, pooled, probability
    )


def gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    bag_indices, encoding, content, gate, attention, pooled, probability = forward(
        weights, bags
    )
    grad_logit = (probability - labels) / len(labels)
    grad_pooled = np.outer(grad_logit, weights["classify"])[bag_indices]
    grad_scores = attention * ((encoding - pooled[bag_indices]) * grad_pooled).sum(
        axis=1
    )
    grad_product = np.outer(grad_scores, weights["attend"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_via_attention = (
        grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    )
    grad_encoding = (attention[:, None] * grad_pooled + grad_via_attention) * (
        1 - encoding**2
    )
    return {
        "encode": bags.features.T @ grad_encoding,
        "encode_bias": grad_encoding.sum(axis=0),
        "content": encoding.T @ grad_content,
        "gate": encoding.T @ grad_gate,
        "attend": grad_scores @ (content * gate),
        "classify": grad_logit @ pooled,
        "classify_bias": grad_logit.sum(keepdims=True),
    }


def fit_attention(bags: Bags, labels: np.ndarray, steps: int = STEPS) -> Weights:
    """Train on bag-level labels with a fixed seed. With no bags, the model always predicts 0.5."""
    rng = np.random.default_rng(0)
    weights = init_weights(bags.features.shape[1], rng)
    optimizer = Adam(weights, LEARNING_RATE)
    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        grads = gradients(weights, bags.take(batch_indices), labels[batch_indices])
        weight_decay = L2_PENALTY / len(labels)
        optimizer.step(
            {name: grad + weight_decay * weights[name] for name, grad in grads.items()}
        )
    return weights
