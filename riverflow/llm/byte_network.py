"""A small byte-level convolutional network for binary document classification.

Each document is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution,
max pooling and a hidden layer. The resulting chunk features are mean- and max-pooled over the document and fed
to a sigmoid output.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riverflow.llm.arrays import lengths_to_offsets, concat_ranges
from riverflow.llm.optimiser import Weights

CHUNK_BYTES = 64
OVERLAP_BYTES = 8
FILTER_BYTES = 8
FILTER_STRIDE = 2
N_CHANNELS = 4
N_FILTERS = 32
N_FEATURES = 24

# Pads a document's last chunk. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_CHUNKS_PER_BATCH = 128


class Chunks(NamedTuple):
    """A batch of chunks: one ``content`` row per chunk, unpadded ``lengths``, and per-document chunk ``offsets``."""

    content: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_into_chunks(data: np.ndarray, offsets: np.ndarray) -> Chunks:
    """Split documents into overlapping chunks that cover every byte. An empty document gets one chunk of padding."""
    n_chunks = _count_chunks(np.diff(offsets))
    return _gather_chunks(
        np.pad(data, (0, CHUNK_BYTES)),
        offsets[:-1],
        offsets[1:],
        n_chunks,
        concat_ranges(0, n_chunks),
    )


def sample_chunks(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    max_chunks: int,
    rng: np.random.Generator,
) -> Chunks:
    """Sample up to ``max_chunks`` chunks from each selected document, evenly spaced from a random start.

    ``data`` must have ``CHUNK_BYTES`` of padding after the last document.
    """
    doc_starts = offsets[doc_indices]
    doc_ends = offsets[doc_indices + 1]
    n_available = _count_chunks(doc_ends - doc_starts)
    n_chunks = np.minimum(n_available, max_chunks)
    shifts, strides = (
        np.repeat(values, n_chunks)
        for values in (rng.random(len(doc_indices)), n_available / n_chunks)
    )
    return _gather_chunks(
        data,
        doc_starts,
        doc_ends,
        n_chunks,
        ((concat_ranges(0, n_chunks) + shifts) * strides).astype(np.int64),
    )


def _count_chunks(lengths: np.ndarray) -> np.ndarray:
    return np.maximum(1, -(-(lengths - OVERLAP_BYTES) // (CHUNK_BYTES - OVERLAP_BYTES)))


def _gather_chunks(
    data: np.ndarray,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
    n_chunks: np.ndarray,
    chunk_indices: np.ndarray,
) -> Chunks:
    """Extract and pad ``n_chunks`` chunks from each document, at the document-relative ``chunk_indices``."""
    chunk_starts = (
        np.repeat(doc_starts, n_chunks) + (CHUNK_BYTES - OVERLAP_BYTES) * chunk_indices
    )
    lengths = np.minimum(np.repeat(doc_ends, n_chunks) - chunk_starts, CHUNK_BYTES)
    content = sliding_window_view(data, CHUNK_BYTES)[chunk_starts]
    rows_to_pad = np.flatnonzero(lengths < CHUNK_BYTES)
    content[rows_to_pad] = np.where(
        np.arange(CHUNK_BYTES) < lengths[rows_to_pad, None],
        content[rows_to_pad],
        _PAD_BYTE,
    )
    return Chunks(content, lengths, lengths_to_offsets(n_chunks))


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise the weights so that the network predicts 0.5 for every document."""
    n_inputs = FILTER_BYTES * N_CHANNELS
    weights = {
        "bytes": rng.normal(0, 0.5, (256, N_CHANNELS)),
        "filters": rng.normal(0, n_inputs**-0.5, (n_inputs, N_FILTERS)),
        "filter_bias": np.zeros(N_FILTERS),
        "hidden": rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_FEATURES)),
        "hidden_bias": np.full(N_FEATURES, 0.1),
        "output": np.zeros(2 * N_FEATURES),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def centre_filters(weights: Weights, chunks: Chunks) -> None:
    """Set the filter biases so that max-pooled activations have zero mean on these chunks, to speed up training."""
    weights["filter_bias"][:] = (
        -_convolve(weights, chunks.content).max(axis=1).mean(axis=0)
    )


def predict_proba(weights: Weights, chunks: Chunks) -> np.ndarray:
    """Return the probability of label 1 for each document."""
    batches = np.split(
        chunks.content, range(_CHUNKS_PER_BATCH, len(chunks.content), _CHUNKS_PER_BATCH)
    )
    max_activations = np.concatenate(
        [_convolve(weights, batch).max(axis=1) for batch in batches]
    )
    return _ClassifierHead(weights, max_activations, chunks).probability


def gradients(weights: Weights, chunks: Chunks, labels: np.ndarray) -> Weights:
    """Compute gradients of the cross-entropy loss, averaged over documents."""
    activations = _convolve(weights, chunks.content)
    max_positions = activations.argmax(axis=1)
    head = _ClassifierHead(
        weights,
        np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0],
        chunks,
    )

    d_logit = ((head.probability - labels) / len(labels)).astype(activations.dtype)
    doc_indices = np.repeat(np.arange(len(labels)), np.diff(chunks.offsets))
    is_max = head.features == head.pooled[doc_indices, N_FEATURES:]
    mean_weights, max_weights = np.split(weights["output"], 2)
    d_hidden = (
        d_logit[doc_indices, None]
        * (head.shares * mean_weights + is_max * max_weights)
        * (head.features > 0)
    )
    d_max_activations = d_hidden @ weights["hidden"].T

    # Max pooling routes each filter's gradient only to the window with the highest activation.
    windows = sliding_window_view(chunks.content, FILTER_BYTES, axis=1)
    windows = windows[
        np.arange(len(max_positions))[:, None], max_positions * FILTER_STRIDE
    ]
    flat_indices = (
        np.arange(N_FILTERS * FILTER_BYTES).reshape(N_FILTERS, FILTER_BYTES) * 256
        + windows
    )
    grad_by_byte = np.bincount(
        flat_indices.ravel(),
        np.repeat(d_max_activations.ravel(), FILTER_BYTES),
        N_FILTERS * FILTER_BYTES * 256,
    )
    grad_by_byte = grad_by_byte.reshape(-1, 256).astype(activations.dtype)
    return {
        "bytes": grad_by_byte.T @ weights["filters"].T.reshape(-1, N_CHANNELS),
        "filters": (grad_by_byte @ weights["bytes"]).reshape(N_FILTERS, -1).T,
        "filter_bias": d_max_activations.sum(axis=0),
        "hidden": head.peaks.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": head.pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _convolve(weights: Weights, content: np.ndarray) -> np.ndarray:
    """Embed and convolve the bytes, returning activations of shape (chunks, positions, filters)."""
    embedded = weights["bytes"].take(content, axis=0).reshape(len(content), -1)
    windows = sliding_window_view(embedded, FILTER_BYTES * N_CHANNELS, axis=1)[
        :, :: FILTER_STRIDE * N_CHANNELS
    ]
    return (
        windows.reshape(-1, FILTER_BYTES * N_CHANNELS) @ weights["filters"]
    ).reshape(len(content), -1, N_FILTERS)


class _ClassifierHead:
    """The layers after max pooling, with intermediate values cached for backpropagation."""

    def __init__(
        self, weights: Weights, max_activations: np.ndarray, chunks: Chunks
    ) -> None:
        doc_starts = chunks.offsets[:-1]
        chunk_lengths = np.maximum(chunks.lengths, 1)
        total_lengths = np.repeat(
            np.add.reduceat(chunk_lengths, doc_starts), np.diff(chunks.offsets)
        )
        self.shares = (chunk_lengths / total_lengths).astype(max_activations.dtype)[
            :, None
        ]
        self.peaks = max_activations + weights["filter_bias"]
        self.features = np.maximum(
            self.peaks @ weights["hidden"] + weights["hidden_bias"], 0
        )
        mean = np.add.reduceat(self.shares * self.features, doc_starts)
        self.pooled = np.hstack([mean, np.maximum.reduceat(self.features, doc_starts)])
        logit = (
            self.pooled.astype(np.float64) @ weights["output"] + weights["output_bias"]
        )
        self.probability = 0.5 + 0.5 * np.tanh(logit / 2)
