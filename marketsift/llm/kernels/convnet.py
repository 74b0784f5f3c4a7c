"""A byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution and max pooling. A hidden layer scores the chunk from the pooled features, and the
sigmoid of the mean chunk logit is the text's probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketsift.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    text_bytes,
)

CHUNK_BYTES = 128
OVERLAP_BYTES = 16

_PADDING = 256
_CHUNKS_PER_BLOCK = 32


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


class Chunks:
    """Overlapping chunks of a batch of texts. ``offsets`` holds each text's first chunk index.

    The last chunk is aligned to the end of its text. Only texts shorter than a chunk are padded.
    """

    def __init__(self, texts: pa.Array):
        data, byte_offsets = text_bytes(texts)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        last_start = np.maximum(np.diff(byte_offsets) - CHUNK_BYTES, 0)
        self.counts = 1 + (last_start + stride - 1) // stride
        self.offsets = lengths_to_offsets(self.counts)
        text_indices = offsets_to_row_indices(self.offsets)
        chunk_indices = concat_ranges(np.zeros_like(self.counts), self.counts)
        self._starts = byte_offsets[text_indices] + np.minimum(
            chunk_indices * stride, last_start[text_indices]
        )
        self._ends = byte_offsets[text_indices + 1]
        self._data = np.append(data, np.zeros(CHUNK_BYTES, np.uint8))

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield chunk bytes in small blocks, one chunk per row."""
        for start in range(0, len(self._starts), _CHUNKS_PER_BLOCK):
            block = slice(start, start + _CHUNKS_PER_BLOCK)
            positions = self._starts[block, None] + np.arange(CHUNK_BYTES)
            yield np.where(
                positions < self._ends[block, None],
                self._data[positions],
                np.intp(_PADDING),
            )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-chunk values for each text."""
        return row_sums(values.astype(np.float64), self.offsets) / self.counts


class ConvNet(NamedTuple):
    """The network's weights. ``filters`` is indexed by position, embedding dimension and filter."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _responses(self, block: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, chunk and filter."""
        width, embedding_size, n_filters = self.filters.shape
        embedded = self.embedding.take(block, axis=0).reshape(len(block), -1)
        windows = sliding_window_view(embedded, width * embedding_size, axis=1)[
            :, ::embedding_size
        ].swapaxes(0, 1)
        return windows @ self.filters.reshape(-1, n_filters)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's hidden activations and logit from its max-pooled features."""
        hidden = np.tanh((pooled + self.filter_bias) @ self.hidden + self.hidden_bias)
        return hidden, hidden @ self.output + self.output_bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Nulls are treated as empty."""
        chunks = Chunks(texts)
        logits = [
            self._judge(self._responses(block).max(axis=0))[1]
            for block in chunks.blocks()
        ]
        return sigmoid(chunks.mean(np.concatenate(logits)))

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "ConvNet":
        """Compute the gradient of the mean log loss over full texts."""
        width, _, n_filters = self.filters.shape
        chunks = Chunks(texts)
        pooled = []
        argmax_bytes = []
        for block in chunks.blocks():
            feature_maps = self._responses(block)
            pooled.append(feature_maps.max(axis=0))
            windows = sliding_window_view(block, width, axis=1)
            argmax_bytes.append(
                windows[np.arange(len(block))[:, None], feature_maps.argmax(axis=0)]
            )
        pooled = np.concatenate(pooled)
        argmax_bytes = np.concatenate(argmax_bytes)
        hidden, logits = self._judge(pooled)

        errors = (sigmoid(chunks.mean(logits)) - labels) / len(labels)
        grad_logits = np.repeat(errors / chunks.counts, chunks.counts)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling backpropagates only to the argmax window, so accumulate gradients by its bytes.
        grad_bytes = np.zeros((width, _PADDING + 1, n_filters))
        indices = (np.arange(width), argmax_bytes, np.arange(n_filters)[:, None])
        flat_indices = np.ravel_multi_index(indices, grad_bytes.shape).ravel()
        np.add.at(grad_bytes.ravel(), flat_indices, np.repeat(grad_pooled, width))
        return ConvNet(
            embedding=(grad_bytes @ self.filters.swapaxes(1, 2)).sum(axis=0),
            filters=self.embedding.T @ grad_bytes,
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


@dataclass(frozen=True)
class ConvTrainingConfig:
    """Network dimensions and training schedule for the Adam optimizer (Kingma and Ba, 2015)."""

    embedding_size: int = 8
    filter_width: int = 5
    n_filters: int = 32
    n_hidden: int = 16
    steps: int = 400
    batch_rows: int = 16
    learning_rate: float = 0.01

    def initial(self) -> ConvNet:
        """Initialize an untrained network that predicts 0.5 for every text."""
        if self.filter_width > OVERLAP_BYTES + 1:
            raise ValueError(f"a filter may be {OVERLAP_BYTES + 1} bytes wide at most")
        rng = np.random.default_rng(0)
        fan_in = self.filter_width * self.embedding_size
        weights = ConvNet(
            embedding=rng.normal(0, 0.5, (_PADDING + 1, self.embedding_size)),
            filters=rng.normal(
                0,
                fan_in**-0.5,
                (self.filter_width, self.embedding_size, self.n_filters),
            ),
            filter_bias=-np.ones(self.n_filters),
            hidden=rng.normal(0, self.n_filters**-0.5, (self.n_filters, self.n_hidden)),
            hidden_bias=np.zeros(self.n_hidden),
            output=np.zeros(self.n_hidden),
            output_bias=np.zeros(1),
        )
        return ConvNet(*(array.astype(np.float32) for array in weights))

    def fit(
        self, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ConvNet:
        """Train on 0/1 labels, sampling each mini-batch in proportion to ``sample_weights``."""
        network = self.initial()
        if len(texts) == 0:
            return network
        moments = [np.zeros((2, *weights.shape)) for weights in network]
        batches = np.random.default_rng(0).choice(
            len(texts),
            (self.steps, self.batch_rows),
            p=sample_weights / sample_weights.sum(),
        )
        for step, row_indices in enumerate(batches, start=1):
            lr = self.learning_rate * min(1, 2 * (1 - step / self.steps))
            gradients = network.gradient(texts.take(row_indices), labels[row_indices])
            for weights, gradient, (exp_avg, exp_avg_sq) in zip(
                network, gradients, moments, strict=True
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
                weights -= lr * exp_avg / (1 - 0.9**step) / denominator
        return network
