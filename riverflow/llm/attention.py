"""A small causal self-attention network over subword ids.

Each position attends to itself and to earlier positions in its window. A hidden layer combines the position's
embedding with its attention output to predict the next token. Hierarchical softmax (Morin and Bengio, 2005) avoids
the cost of a full softmax: each token is encoded as a path through a binary tree, with one output per depth.
Corpus counts set the prior odds of each branch, and the network learns how context shifts them.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riverflow.llm.arrays import lengths_to_offsets, concat_ranges
from riverflow.llm.optimiser import Weights

# Clip attention logits so that their exponentials stay within float32 range.
_MAX_ATTENTION_LOGIT = 30.0
# Matrix products with at most this many rows use the BLAS small-matrix path, which avoids copies.
_MATMUL_BLOCK_ROWS = 512


class HierarchicalSoftmaxTree(NamedTuple):
    """The sign (1 or -1) and prior ``odds`` of the ``not_taken`` branch, indexed by token id and depth."""

    not_taken: np.ndarray
    odds: np.ndarray


class TokenWindows(NamedTuple):
    """Windows of ``tokens`` for next-token prediction, with a loss mask (``counted``) and per-text ``offsets``."""

    tokens: np.ndarray
    counted: np.ndarray
    offsets: np.ndarray


def build_softmax_tree(counts: np.ndarray) -> HierarchicalSoftmaxTree:
    """Build a tree whose prior is the unigram distribution with add-one smoothing.

    Each node splits a range of ids as evenly by count as the tree's depth allows. With ids in alphabetical
    order, the top levels therefore encode whether a token starts a word, and with which letter.
    """
    ids = np.arange(len(counts))
    cum_counts = lengths_to_offsets(counts.astype(np.int64) + 1)
    levels = []
    low = np.zeros_like(ids)
    high = np.full_like(ids, len(ids))
    for max_leaves in 2 ** np.arange((len(ids) - 1).bit_length())[::-1]:
        median = np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2)
        split = median.clip(
            np.maximum(low + 1, high - max_leaves),
            np.minimum(high - 1, low + max_leaves),
        )
        goes_right = ids >= split
        left_count = cum_counts[split] - cum_counts[low]
        right_count = cum_counts[high] - cum_counts[split]
        odds = np.where(goes_right, left_count, right_count) / np.where(
            goes_right, right_count, left_count
        )
        levels.append((np.where(goes_right, -1, 1), odds))
        low = np.where(goes_right, split, low)
        high = np.where(goes_right, high, split)
    return HierarchicalSoftmaxTree(
        *(np.stack(columns, axis=1, dtype=np.float32) for columns in zip(*levels))
    )


def split_into_windows(
    tokens: np.ndarray, offsets: np.ndarray, window_size: int, overlap: int
) -> TokenWindows:
    """Split texts into sliding windows so that each token after the leading start id is scored exactly once.

    In every window except a text's first, the first ``overlap`` positions are context only.
    """
    stride = window_size - overlap
    n_targets = np.diff(offsets) - 1
    n_windows = np.maximum(1, -(-(n_targets - overlap) // stride))
    starts = stride * concat_ranges(0, n_windows)
    positions = np.arange(window_size)
    windows = sliding_window_view(np.pad(tokens, (0, window_size)), window_size + 1)[
        np.repeat(offsets[:-1], n_windows) + starts
    ]
    is_new = positions >= np.where(starts > 0, overlap, 0)[:, None]
    return TokenWindows(
        windows,
        is_new & (positions < (np.repeat(n_targets, n_windows) - starts)[:, None]),
        lengths_to_offsets(n_windows),
    )


def init_weights(
    tree: HierarchicalSoftmaxTree,
    embed_dim: int,
    window_size: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise the weights so that the network predicts the prior distribution."""
    weights = {
        "tokens": rng.normal(0, 0.3, (len(tree.odds), embed_dim)),
        "positions": rng.normal(0, 0.05, (window_size, embed_dim)),
        "query": rng.normal(0, 1 / embed_dim, (embed_dim, embed_dim)),
        "recency": -0.5 * np.abs(np.arange(window_size) - 1.0).clip(0, 10),
        "own": np.eye(embed_dim),
        "gathered": rng.normal(0, 0.5 * embed_dim**-0.5, (embed_dim, embed_dim)),
        "output": np.zeros((embed_dim, tree.odds.shape[1])),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows. The first ``n_context`` positions are attended to but not scored.

    NumPy is slow to sum and broadcast along short rows, so both are implemented as matrix products.
    """

    def __init__(
        self,
        weights: Weights,
        tree: HierarchicalSoftmaxTree,
        tokens: np.ndarray,
        n_context: int = 0,
    ) -> None:
        self._weights = weights
        self._inputs = tokens[:, :-1].astype(np.intp)
        targets = tokens[:, n_context + 1 :].astype(np.intp)
        positions = np.arange(self._inputs.shape[1])
        self._lags = positions[n_context:, None] - positions

        self._embedded = embedded = weights["tokens"].take(self._inputs, axis=0)
        embedded += weights["positions"]
        self._keys = np.ascontiguousarray(embedded.swapaxes(1, 2))
        query_inputs = np.ascontiguousarray(embedded[:, n_context:])
        self._queries = _project(query_inputs, weights["query"])
        self._attention = attention = self._queries @ self._keys
        np.exp(
            attention.clip(-_MAX_ATTENTION_LOGIT, _MAX_ATTENTION_LOGIT, out=attention),
            out=attention,
        )
        attention *= np.exp(weights["recency"])[self._lags] * (self._lags >= 0)
        attention /= _project(
            attention, np.ones((len(positions), len(positions)), attention.dtype)
        )
        self._gathered = attention @ embedded
        self._hidden = hidden = _project(query_inputs, weights["own"])
        hidden += _project(self._gathered, weights["gathered"])
        np.tanh(hidden, out=hidden)

        self._not_taken = tree.not_taken.take(targets, axis=0)
        self._odds = odds = _project(hidden, weights["output"])
        odds *= self._not_taken
        np.exp(odds, out=odds)
        odds *= tree.odds.take(targets, axis=0)

    @property
    def log_probabilities(self) -> np.ndarray:
        """The natural log probability of each target token."""
        branch_losses = np.log(1 + self._odds)
        return _project(
            branch_losses,
            np.full((branch_losses.shape[-1], 1), -1, branch_losses.dtype),
        )[..., 0]

    def gradients(self, loss_mask: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute gradients of the loss summed over positions where ``loss_mask`` is true. Requires ``n_context=0``.

        Also returns the token id for each row of the sparse ``tokens`` gradient.
        """
        weights = self._weights
        embedded = self._embedded
        attention = self._attention
        d_logits = self._odds / (1 + self._odds)
        d_logits *= self._not_taken
        d_logits[np.nonzero(~loss_mask)] = 0

        d_hidden = _project(d_logits, weights["output"].T)
        d_hidden *= 1 - self._hidden * self._hidden
        d_attention_output = _project(d_hidden, weights["gathered"].T)
        d_scores = d_attention_output @ self._keys
        d_scores -= _project(
            d_attention_output * self._gathered, np.ones_like(self._keys[0])
        )
        d_scores *= attention
        d_queries = d_scores @ embedded
        d_embedded = _project(d_hidden, weights["own"].T)
        d_embedded += _project(d_queries, weights["query"].T)
        d_embedded += attention.swapaxes(1, 2) @ d_attention_output
        d_embedded += d_scores.swapaxes(1, 2) @ self._queries

        ids, d_tokens = _sum_by_id(
            self._inputs.ravel(), d_embedded, len(weights["tokens"])
        )
        return {
            "tokens": d_tokens,
            "positions": d_embedded.sum(axis=0),
            "query": _sum_outer_products(embedded, d_queries),
            "recency": np.bincount(
                np.abs(self._lags).ravel(), d_scores.sum(axis=0).ravel()
            ),
            "own": _sum_outer_products(embedded, d_hidden),
            "gathered": _sum_outer_products(self._gathered, d_hidden),
            "output": _sum_outer_products(self._hidden, d_logits),
        }, ids


def _reshape_to_blocks(values: np.ndarray) -> np.ndarray:
    """Reshape into equal-sized blocks of rows, preserving the last axis."""
    return values.reshape(
        -1,
        math.gcd(values.size // values.shape[-1], _MATMUL_BLOCK_ROWS),
        values.shape[-1],
    )


def _project(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``values @ matrix`` in blocks of rows."""
    return (_reshape_to_blocks(values) @ np.ascontiguousarray(matrix)).reshape(
        *values.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_reshape_to_blocks(left).swapaxes(1, 2) @ _reshape_to_blocks(right)).sum(
        axis=0
    )


def _sum_by_id(
    ids: np.ndarray, values: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of ``values`` by id and return the unique ids and their sums."""
    positions = np.arange(len(ids))
    id_to_index = np.empty(vocab_size, np.intp)
    id_to_index[ids] = positions
    unique_ids = ids[id_to_index.take(ids) == positions]
    id_to_index[unique_ids] = positions[: len(unique_ids)]
    sums = np.zeros((len(unique_ids), values.shape[-1]), values.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(id_to_index.take(ids), axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), values.ravel())
    return unique_ids, sums
