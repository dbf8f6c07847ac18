"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A bag is a contiguous range of rows in a feature matrix, and only bags have labels. Each instance is encoded as
h = tanh(E x) and weighted by a per-bag softmax of w^T (tanh(V h) * sigmoid(U h)). A logistic unit scores the weighted
sum of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airmart.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

ENCODING_UNITS = 32
ATTENTION_UNITS = 16
TRAINING_STEPS = 1000
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999
# Lower bound on the scale, so standardisation does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


class Activations(NamedTuple):
    """Forward-pass activations. `pooled` and `scores` are per bag; the rest are per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model with named `weights`. Standardises features by mean (`centre`) and scale (`spread`)."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, features: np.ndarray, rng: np.random.Generator
    ) -> "GatedAttention":
        """Initialise a model with random weights and standardisation statistics computed from `features`."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = {
            "encoder": init_weights(features.shape[1], ENCODING_UNITS),
            "encoder_bias": np.zeros(ENCODING_UNITS),
            "content": init_weights(ENCODING_UNITS, ATTENTION_UNITS),
            "gate": init_weights(ENCODING_UNITS, ATTENTION_UNITS),
            "attention": init_weights(ATTENTION_UNITS),
            "output": init_weights(ENCODING_UNITS),
            "output_bias": np.zeros(1),
        }
        std = np.array([column.astype(float).std() for column in features.T])
        return cls(
            features.mean(axis=0, dtype=float),
            np.maximum(std, _MIN_FEATURE_SCALE),
            weights,
        )

    def forward(self, bounds: np.ndarray, features: np.ndarray) -> Activations:
        """Run a forward pass over the bags delimited by `bounds`. Bags must be non-empty."""
        weights = self.weights
        bag_ids = offsets_to_segment_ids(bounds)
        starts = bounds[:-1]
        inputs = (features - self.centre) / self.spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        exp_energy = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_ids])
        attention = exp_energy / np.add.reduceat(exp_energy, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, bounds: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean bag-level cross-entropy with respect to each weight."""
        weights = self.weights
        bag_ids = offsets_to_segment_ids(bounds)
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            bounds, features
        )
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"])[bag_ids]
        d_energy = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(axis=1)
        d_gated = np.outer(d_energy, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoder = d_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_energy @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def train(
    bounds: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    steps: int = TRAINING_STEPS,
) -> GatedAttention:
    """Train a model on labelled bags using Adam, with a fixed seed and linear learning rate decay to zero."""
    rng = np.random.default_rng(0)
    model = GatedAttention.untrained(features, rng)
    first_moments = dict.fromkeys(model.weights, 0.0)
    second_moments = dict.fromkeys(model.weights, 0.0)
    sizes = np.diff(bounds)
    for step in range(1, steps + 1):
        bag_ids = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = model.gradients(
            lengths_to_offsets(sizes[bag_ids]),
            features[concat_ranges(bounds[bag_ids], sizes[bag_ids])],
            labels[bag_ids],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - _SQUARE_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, weight in model.weights.items():
            gradient = gradients[name] + _WEIGHT_DECAY * weight
            first_moments[name] = (
                _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * gradient
            )
            second_moments[name] = (
                _SQUARE_MOMENTUM * second_moments[name]
                + (1 - _SQUARE_MOMENTUM) * gradient**2
            )
            weight -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model
