"""A small byte-level convolutional network for binary text classification.

The text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, max pooling and a ReLU hidden layer. The resulting features are mean- and max-pooled
across all chunks, and a sigmoid output layer produces a single probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 96
FILTER_BYTES = 5
# Overlap the chunks so that every window of FILTER_BYTES bytes fits entirely in at least one.
STRIDE = CHUNK_BYTES - (FILTER_BYTES - 1)

_PADDING_ID = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_BLOCK = 64
_BATCH_SIZE = 32
_CROP_BYTES = 2_048
_LEARNING_RATE = 0.01


class ByteCNN(NamedTuple):
    """Model parameters, which take 16 KB regardless of the training data."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteCNN:
        """Initialise a model that predicts a probability of 0.5 for every text."""

        def init_weights(n_rows: int, n_cols: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (n_rows, n_cols)).astype(np.float32)

        fan_in = FILTER_BYTES * _EMBEDDING
        hidden = init_weights(_FILTERS, _HIDDEN, _FILTERS**-0.5)
        return cls(
            init_weights(_PADDING_ID + 1, _EMBEDDING, 0.5),
            init_weights(fan_in, _FILTERS, fan_in**-0.5),
            # Centre the weights: max-pooled inputs are positive, so a negative mean gives dead ReLUs.
            hidden - hidden.mean(axis=0),
            *(np.zeros(size, np.float32) for size in (_HIDDEN, 2 * _HIDDEN, 1)),
        )

    def probability(self, text: bytes) -> float:
        """Predict the probability for a text of any length, one block of chunks at a time."""
        feature_sum = np.zeros(_HIDDEN)
        feature_max = np.zeros(_HIDDEN)
        n_chunks = 0
        for chunks in iter_chunk_blocks(text):
            features = self._features(
                self._responses(self._patches(chunks)).max(axis=0)
            )
            feature_sum += features.sum(axis=0)
            feature_max = np.maximum(feature_max, features.max(axis=0))
            n_chunks += len(chunks)
        return self._output(
            np.concatenate([feature_sum / n_chunks, feature_max])
        ).item()

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> ByteCNN:
        """Compute the gradient of the mean log loss with respect to each parameter."""
        per_text = [np.concatenate(list(iter_chunk_blocks(text))) for text in texts]
        chunks = np.concatenate(per_text)
        counts = np.array([len(part) for part in per_text])
        offsets = counts.cumsum() - counts
        text_idx = np.arange(len(texts)).repeat(counts)

        pooled, max_positions = self._peaks(chunks)
        features = self._features(pooled)
        feature_max = np.maximum.reduceat(features, offsets)
        text_features = np.hstack(
            [np.add.reduceat(features, offsets) / counts[:, None], feature_max]
        )
        grad_logits = (self._output(text_features) - labels) / len(texts)

        grad_mean, grad_max = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        is_max = features == feature_max[text_idx]
        grad_max /= np.add.reduceat(is_max, offsets)
        grad_features = (grad_mean / counts[:, None])[text_idx] + grad_max[
            text_idx
        ] * is_max
        grad_hidden = grad_features * (features > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # Gradients flow only through each filter's argmax window. Sum them by byte, tap and filter.
        taps = np.arange(FILTER_BYTES)[:, None, None]
        window_bytes = chunks[np.arange(len(chunks))[:, None], max_positions + taps]
        flat_idx = (window_bytes * FILTER_BYTES + taps) * _FILTERS + np.arange(_FILTERS)
        shape = (_PADDING_ID + 1, FILTER_BYTES, _FILTERS)
        flat_grads = np.broadcast_to(grad_pooled, flat_idx.shape).ravel()
        grad_sums = np.bincount(flat_idx.ravel(), flat_grads, np.prod(shape)).reshape(
            shape
        )
        filters = self.filters.reshape(FILTER_BYTES, _EMBEDDING, _FILTERS)
        return ByteCNN(
            np.einsum("btf,tef->be", grad_sums, filters),
            np.einsum("btf,be->tef", grad_sums, self.embedding).reshape(
                self.filters.shape
            ),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )

    def _patches(self, chunks: np.ndarray) -> np.ndarray:
        """Return the embedded bytes of each convolution window, indexed by position and chunk."""
        windows = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
        return self.embedding.take(windows, axis=0).reshape(*windows.shape[:2], -1)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        flat = patches.reshape(-1, patches.shape[2]) @ self.filters
        return flat.reshape(*patches.shape[:2], _FILTERS)

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation in each chunk, and its position."""
        max_values, max_positions = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
            activations = self._responses(
                self._patches(chunks[start : start + _CHUNKS_PER_BLOCK])
            )
            max_values.append(activations.max(axis=0))
            max_positions.append((activations == max_values[-1]).argmax(axis=0))
        return np.concatenate(max_values), np.concatenate(max_positions)

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _output(self, text_features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -(text_features @ self.output + self.output_bias))
        )


def iter_chunk_blocks(text: bytes) -> Iterator[np.ndarray]:
    """Yield blocks of chunks, one chunk per row. End-align the last chunk and pad short texts."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < CHUNK_BYTES:
        data = np.concatenate([data, np.full(CHUNK_BYTES - len(data), _PADDING_ID)])
    last_start = len(data) - CHUNK_BYTES
    starts = np.append(np.arange(0, last_start, STRIDE), last_start)
    for offset in range(0, len(starts), _CHUNKS_PER_BLOCK):
        indices = starts[offset : offset + _CHUNKS_PER_BLOCK, None] + np.arange(
            CHUNK_BYTES
        )
        yield data[indices].astype(np.intp)


def train(
    texts: Sequence[bytes], labels: np.ndarray, steps: int, rng: np.random.Generator
) -> ByteCNN:
    """Minimise the log loss with Adam on class-balanced batches. Both classes must be present."""
    model = ByteCNN.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        grads = model.gradient(
            [_random_crop(texts[idx], rng) for idx in batch], labels[batch]
        )
        decay = min(1, 2 * (1 - (step - 1) / steps))
        step_size = _LEARNING_RATE * decay * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _random_crop(text: bytes, rng: np.random.Generator) -> bytes:
    """Return a random slice of the text, to avoid overfitting on small training sets."""
    size = math.ceil(min(len(text), _CROP_BYTES) * rng.uniform(0.3, 1))
    start = rng.integers(len(text) - size + 1)
    return text[start : start + size]
