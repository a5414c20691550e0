"""A small byte-level convolutional network for text classification."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16

# Special symbols. ECHO replaces a byte if the 4-gram starting at it also occurs shortly before.
# This lets narrow filters detect local repetition regardless of which words are repeated.
PADDING, ECHO = 256, 257
SYMBOLS = 258
MAX_REPEAT_DISTANCE = 24

EMBEDDING_SIZE = 8
FILTER_WIDTH = 8
FILTERS = 32
HIDDEN_UNITS = 16

CHUNK_BATCH_SIZE = 32


def byte_chunks(data: bytes) -> np.ndarray:
    """Split ``data`` into evenly spaced chunks that overlap by more than the filter width.

    Input that is empty or shorter than a chunk produces one padded chunk.
    """
    symbols = np.full(max(len(data), CHUNK_BYTES), PADDING, np.int16)
    symbols[: len(data)] = np.frombuffer(data, np.uint8)
    symbols[_find_repeat_positions(data)] = ECHO
    last_start = len(symbols) - CHUNK_BYTES
    num_steps = -(-last_start // (CHUNK_BYTES - CHUNK_OVERLAP))
    starts = np.arange(num_steps + 1) * last_start // max(num_steps, 1)
    return sliding_window_view(symbols, CHUNK_BYTES)[starts]


def _find_repeat_positions(data: bytes) -> np.ndarray:
    four_grams = np.ndarray(max(len(data) - 3, 0), np.uint32, data, strides=1).copy()
    is_repeat = np.zeros(len(four_grams), bool)
    for distance in range(1, MAX_REPEAT_DISTANCE + 1):
        is_repeat[distance:] |= four_grams[distance:] == four_grams[:-distance]
    return np.flatnonzero(is_repeat)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large magnitudes."""
    return (1 + np.tanh(logits / 2)) / 2


class ByteNetwork(NamedTuple):
    """Byte embeddings, convolution, max pooling and two dense layers giving one logit per chunk."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights and a zero output layer, so every prediction starts at 0.5."""
        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.3, (SYMBOLS, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            np.zeros(FILTERS),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*[values.astype(np.float32) for values in weights])

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict a probability for each text from the mean logit of all its chunks."""
        mean_logits = np.zeros(len(texts))
        for i, text in enumerate(texts):
            chunks = byte_chunks(text)
            for start in range(0, len(chunks), CHUNK_BATCH_SIZE):
                pooled = self._responses(chunks[start : start + CHUNK_BATCH_SIZE]).max(
                    axis=2
                )
                mean_logits[i] += self._layers(pooled)[-1].sum(dtype=np.float64) / len(
                    chunks
                )
        return sigmoid(mean_logits)

    def gradient(self, bags: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the mean log loss gradient, given one equal-sized bag of chunks per label."""
        chunks = bags.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(chunks)
        features, hidden_activations, logits = self._layers(feature_maps.max(axis=2))
        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels

        grad_logits = np.repeat(errors, bags.shape[1]) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden_activations**2)
        grad_features = grad_hidden @ self.hidden.T * (features > 0)

        # Max pooling backpropagates the gradient only to each filter's argmax window.
        max_positions = feature_maps.argmax(axis=2)[:, :, None] + np.arange(
            FILTER_WIDTH
        )
        symbols = chunks[np.arange(len(chunks))[:, None, None], max_positions]
        windows = self.embedding[symbols].reshape(len(chunks), FILTERS, -1)
        grad_windows = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = [
            np.bincount(symbols.ravel(), grad, SYMBOLS) for grad in grad_windows.T
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            np.einsum("cfw,cf->wf", windows, grad_features),
            grad_features.sum(axis=0),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden_activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, indexed by (chunk, filter, position)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(windows).reshape(-1, len(self.filters))
        return (
            (self.filters.T @ windows.T)
            .reshape(FILTERS, len(chunks), -1)
            .swapaxes(0, 1)
        )

    def _layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        hidden_activations = np.tanh(features @ self.hidden + self.hidden_bias)
        return (
            features,
            hidden_activations,
            hidden_activations @ self.output + self.output_bias,
        )
