"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The network encodes each
passage, computes gated attention weights, and scores the weighted mean of the encodings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from factload.llm.arrays import lengths_to_offsets, concat_ranges


class Bags(NamedTuple):
    """A feature matrix with one row per passage, and the passage count of each document."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        """Select the bags at ``indices``."""
        rows = concat_ranges(
            lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return Bags(self.features[rows], self.sizes[indices])

    def total(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-passage ``values`` within each bag using ``reducer``."""
        return reducer.reduceat(values, lengths_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value once per passage in that bag."""
        return values.repeat(self.sizes, axis=0)


class Activations(NamedTuple):
    """Per-passage and per-bag outputs of a forward pass."""

    encoded: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class GatedAttention:
    """A gated attention network with weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialize a network that scores every bag as 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            {
                "encoder": init_weights(input_dim, hidden_dim),
                "encoder_bias": np.zeros(hidden_dim),
                "relevance": init_weights(hidden_dim, hidden_dim // 2),
                "gate": init_weights(hidden_dim, hidden_dim // 2),
                "attention": np.zeros(hidden_dim // 2),
                "output": np.zeros(hidden_dim),
                "output_bias": np.zeros(1),
            }
        )

    def forward(self, bags: Bags) -> Activations:
        """Run the forward pass. Every bag must have at least one passage."""
        weights = self.weights
        encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
        relevance = np.tanh(encoded @ weights["relevance"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (relevance * gate) @ weights["attention"]
        attention = np.exp(logits - bags.spread(bags.total(logits, np.maximum)))
        attention /= bags.spread(bags.total(attention))
        pooled = bags.total(attention[:, None] * encoded)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, relevance, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        encoded, relevance, gate, attention, pooled, scores = self.forward(bags)
        d_output = (scores - labels) / len(labels)
        deltas = bags.spread(d_output) * attention
        d_logits = deltas * (
            encoded @ weights["output"] - bags.spread(pooled @ weights["output"])
        )
        d_gated = np.outer(d_logits, weights["attention"])
        d_relevance = d_gated * gate * (1 - relevance**2)
        d_gate = d_gated * relevance * gate * (1 - gate)
        d_encoder = (1 - encoded**2) * (
            np.outer(deltas, weights["output"])
            + d_relevance @ weights["relevance"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.features.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "relevance": encoded.T @ d_relevance,
            "gate": encoded.T @ d_gate,
            "attention": d_logits @ (relevance * gate),
            "output": d_output @ pooled,
            "output_bias": d_output.sum(keepdims=True),
        }


def train_attention_network(
    bags: Bags,
    labels: np.ndarray,
    hidden_dim: int = 24,
    steps: int = 1200,
    batch_size: int = 64,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-4,
    seed: int = 0,
) -> GatedAttention:
    """Train a network on 0/1 ``labels`` with Adam. Deterministic for a given input and seed."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(bags.features.shape[1], hidden_dim, rng)
    moment1 = dict.fromkeys(network.weights, 0.0)
    moment2 = dict.fromkeys(network.weights, 0.0)
    for step in range(1, steps + 1 if len(labels) else 0):
        indices = rng.integers(len(labels), size=min(batch_size, len(labels)))
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            bags.take(indices), labels[indices]
        ).items():
            gradient += weight_decay * network.weights[name]
            moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
            moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
            network.weights[name] -= (
                step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
            )
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
