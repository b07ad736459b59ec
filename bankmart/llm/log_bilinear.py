"""A log-bilinear network (Mnih and Hinton, 2007) trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the preceding symbols' embeddings, each multiplied by its position matrix.
A class's score is the dot product of its embedding with that vector, plus its bias and log prior.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

NOISE_SAMPLES = 32
TOKENS_PER_STEP = 1024
TOKENS_PER_MATMUL = 256
INIT_SCALE = 0.05


class Weights(NamedTuple):
    """Views into the flat parameter vector that trainers exchange."""

    symbols: np.ndarray
    positions: np.ndarray
    classes: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class Network:
    """A network architecture that predicts one of ``len(prior)`` classes from the preceding ``context`` symbols."""

    symbols: int
    context: int
    width: int
    prior: np.ndarray

    def initial(self) -> np.ndarray:
        """Return initial weights with small random embeddings, so training starts from the prior."""
        flat_weights = (
            np.random.default_rng(0)
            .normal(0, INIT_SCALE, sum(map(prod, self._shapes)))
            .astype(np.float32)
        )
        weights = self.split(flat_weights)
        weights.positions[:] = (
            np.tile(np.eye(self.width), (self.context, 1)) / self.context
        )
        weights.biases[:] = 0
        return flat_weights

    def split(self, flat_weights: np.ndarray) -> Weights:
        parts = np.split(
            flat_weights, np.cumsum([prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def log_probabilities(
        self, flat_weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, normalised over all classes.

        One matrix product gives each class's base-2 logit minus the target's, so their ``exp2`` values sum to 1 / p.
        """
        weights = self.split(flat_weights)
        nll_bits = np.empty(len(targets))
        columns = [
            weights.classes,
            weights.biases + np.log(self.prior),
            np.full(len(self.prior), -np.log(2)),
        ]
        class_vectors = (np.column_stack(columns) / np.log(2)).astype(np.float32)
        ones = np.ones(len(self.prior), np.float32)
        for offset in range(0, len(targets), TOKENS_PER_MATMUL):
            block = slice(offset, offset + TOKENS_PER_MATMUL)
            target_vectors = class_vectors.take(targets[block], axis=0)
            predicted = np.ones_like(target_vectors)
            predicted[:, : self.width] = (
                self._embedded(weights, contexts[block]) @ weights.positions
            )
            predicted[:, -1] = np.einsum(
                "ij,ij->i", predicted[:, :-1], target_vectors[:, :-1]
            )
            logits = predicted @ class_vectors.T
            with np.errstate(over="ignore", invalid="ignore"):
                nll_bits[block] = np.log2(np.exp2(logits, out=logits) @ ones)
            if not np.isfinite(nll_bits[block]).all():
                nll_bits[block] = np.logaddexp2.reduce(
                    predicted @ class_vectors.T, axis=1
                )
        return -np.maximum(nll_bits, 0) * np.log(2)

    def add_gradient(
        self,
        gradient: Weights,
        weights: Weights,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
    ) -> None:
        """Accumulate the NCE log-likelihood gradient. ``noise`` is sampled from the prior and shared by all targets."""
        embeddings = self._embedded(weights, contexts)
        predicted = embeddings @ weights.positions
        target_vectors = weights.classes.take(targets, axis=0)
        noise_vectors = weights.classes[noise]
        log_noise_ratio = np.float32(np.log(len(noise)))
        target_error = _sigmoid(
            log_noise_ratio
            - np.einsum("ij,ij->i", predicted, target_vectors)
            - weights.biases[targets]
        )
        noise_error = _sigmoid(
            predicted @ noise_vectors.T + (weights.biases[noise] - log_noise_ratio)
        )
        predicted_grad = (
            target_error[:, None] * target_vectors - noise_error @ noise_vectors
        )
        _scatter_add(gradient.classes, targets, target_error[:, None] * predicted)
        _scatter_add(gradient.classes, noise, -(noise_error.T @ predicted))
        np.add.at(gradient.biases, targets, target_error)
        np.add.at(gradient.biases, noise, -noise_error.sum(axis=0))
        gradient.positions[:] += embeddings.T @ predicted_grad
        _scatter_add(
            gradient.symbols, contexts.ravel(), predicted_grad @ weights.positions.T
        )

    def _embedded(self, weights: Weights, contexts: np.ndarray) -> np.ndarray:
        return weights.symbols.take(contexts, axis=0).reshape(len(contexts), -1)

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        n_classes, width = len(self.prior), self.width
        return [
            (self.symbols, width),
            (self.context * width, width),
            (n_classes, width),
            (n_classes,),
        ]


class Trainer:
    """Runs AdaGrad gradient ascent on a local copy of the weights."""

    def __init__(
        self, network: Network, start: np.ndarray, learning_rate: float, seed: list[int]
    ):
        # Build a new array, because ``np.add.at`` is ten times slower with the dtype object of an unpickled one.
        self.flat = np.fromiter(start, np.float32)
        self.tokens = 0
        self._network = network
        self._random = np.random.default_rng(seed)
        self._gradient, self._squares = np.zeros_like(self.flat), np.ones_like(
            self.flat
        )
        # Lower the learning rate for position matrices (updated by every token) and biases (already well initialised).
        self._rates = np.full_like(self.flat, learning_rate)
        for group_rates in (
            network.split(self._rates).positions,
            network.split(self._rates).biases,
        ):
            group_rates /= 10

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one training pass over the tokens in shuffled mini-batches."""
        network = self._network
        order = self._random.permutation(len(targets))
        weights = network.split(self.flat)
        gradient = network.split(self._gradient)
        offsets = range(0, len(targets), TOKENS_PER_STEP)
        noise_samples = self._random.choice(
            len(network.prior), (len(offsets), NOISE_SAMPLES), p=network.prior
        )
        for offset, noise in zip(offsets, noise_samples):
            batch_indices = order[offset : offset + TOKENS_PER_STEP]
            self._gradient[:] = 0
            network.add_gradient(
                gradient,
                weights,
                contexts.take(batch_indices, axis=0),
                targets[batch_indices],
                noise,
            )
            self._squares += self._gradient**2
            self.flat += self._rates * self._gradient / np.sqrt(self._squares)
        self.tokens += len(targets)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating duplicate indices. NumPy does this much faster on a flat array."""
    width = table.shape[1]
    np.add.at(
        table.reshape(-1),
        (rows[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
