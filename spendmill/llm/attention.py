"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

    h = tanh(E x)                               one vector per passage
    a = softmax(w . (tanh(V h) * sigmoid(U h))) over the passages of a document
    score = sigmoid(c . sum(a h) + bias)

Labels are document-level; the attention layer learns which passages predict them.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from spendmill.llm.passages import NUM_FEATURES, PASSAGE_WORDS
from spendmill.llm.words import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
)

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 1500, 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_DROPOUT = 0.2


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray


class Activations(NamedTuple):
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention classifier. Takes bags as concatenated passage rows and per-bag row counts."""

    weights: Weights

    @classmethod
    def random(cls, rng: np.random.Generator) -> Self:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        encoder = init_weights(NUM_FEATURES, _HIDDEN), np.zeros(_HIDDEN)
        attention = (
            init_weights(_HIDDEN, _ATTENTION),
            init_weights(_HIDDEN, _ATTENTION),
            init_weights(_ATTENTION),
        )
        return cls(Weights(*encoder, *attention, init_weights(_HIDDEN), np.zeros(1)))

    @classmethod
    def fit(
        cls, counts: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int
    ) -> Self:
        """Minimize cross-entropy with Adam.

        With only one class, skip training and always predict that class, or 1 with no labels.
        """
        rng = np.random.default_rng(seed)
        model = cls.random(rng)
        if (all_positive := (labels == 1).all()) or (labels == 0).all():
            bias = np.array([np.inf if all_positive else -np.inf])
            return cls(model.weights._replace(bias=bias))

        offsets = lengths_to_offsets(sizes)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in model.weights] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            bags = rng.integers(len(sizes), size=min(_BAGS_PER_STEP, len(sizes)))
            inputs = scale_counts(
                counts[
                    np.repeat(offsets[bags], sizes[bags])
                    + lengths_to_positions(sizes[bags])
                ]
            )
            # Apply dropout per bag so a dropped feature cannot leak through its other passages.
            keep_mask = rng.random((len(bags), NUM_FEATURES)) >= _DROPOUT
            inputs *= np.repeat(keep_mask / (1 - _DROPOUT), sizes[bags], axis=0)
            gradients = model.gradients(inputs, sizes[bags], labels[bags])
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, m, v in zip(
                model.weights, gradients, first_moments, second_moments
            ):
                gradient += _WEIGHT_DECAY * weight
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    def forward(self, inputs: np.ndarray, sizes: np.ndarray) -> Activations:
        w = self.weights
        offsets = lengths_to_offsets(sizes)[:-1]
        bag_ids = lengths_to_segment_ids(sizes)
        hidden = np.tanh(inputs @ w.encoder + w.encoder_bias)
        content = np.tanh(hidden @ w.content)
        gate = _sigmoid(hidden @ w.gate)
        logits = (content * gate) @ w.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, offsets)[bag_ids])
        attention /= np.add.reduceat(attention, offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
        scores = _sigmoid(pooled @ w.classifier + w.bias)
        return Activations(hidden, content, gate, attention, pooled, scores)

    def gradients(
        self, inputs: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        w = self.weights
        bag_ids = lengths_to_segment_ids(sizes)
        hidden, content, gate, attention, pooled, scores = self.forward(inputs, sizes)
        d_score = (scores - labels) / len(labels)
        d_passage = d_score[bag_ids] * attention
        d_logits = d_passage * ((hidden - pooled[bag_ids]) @ w.classifier)
        d_gated = np.outer(d_logits, w.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = (
            np.outer(d_passage, w.classifier)
            + d_content @ w.content.T
            + d_gate @ w.gate.T
        )
        d_encoded = d_hidden * (1 - hidden**2)
        return Weights(
            encoder=inputs.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=hidden.T @ d_content,
            gate=hidden.T @ d_gate,
            attention=d_logits @ (content * gate),
            classifier=d_score @ pooled,
            bias=d_score.sum(keepdims=True),
        )


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale passage counts to [0, 1]. The square root gives low-count bins more weight."""
    return np.sqrt(counts / PASSAGE_WORDS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
