"""Shingles, MinHash signatures, and the sequential Bayesian test of candidate pairs, for use inside a task.

The test follows Satuluri and Parthasarathy (2012), "Bayesian locality sensitive hashing for fast similarity search".
"""

import functools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from riverflow.llm.arrays import (
    to_binary_array,
    lower_case_words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_batch_bounds,
    segment_sums,
)

BAND_HASHES = 8
BATCH_HASHES = 32
# A signature keeps one byte of each minimum, so two different minima agree this often.
_HASH_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_PER_BATCH = 1 << 17
_GRID_POINTS = 2_000


def _pad_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with ``width`` zeros after each text, where each shingle starts in them, and the shingles' offsets."""
    n_words = np.diff(offsets)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1] + width * np.arange(len(n_words)), counts)
    return (
        np.insert(words, np.repeat(offsets[1:], width), 0),
        starts,
        lengths_to_offsets(counts),
    )


def _dedup_sequences(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each sequence sorted and without its repeats."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_repeat = np.zeros(len(values) + 1, bool)
    is_repeat[1:-1] = values[1:] == values[:-1]
    is_repeat[offsets] = False
    return values[~is_repeat[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeat), offsets
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles as 64-bit hashes, end to end, and the offsets of the sets."""
    words = lower_case_words(texts)
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, words.distinct.cast(pa.large_binary()).to_pylist()
        ),
        np.uint64,
    )
    padded, starts, offsets = _pad_words(hashes[words.codes], words.offsets, width)
    rolled = np.zeros(len(padded) - width, np.uint64)
    for place in range(width):
        rolled ^= rolled >> np.uint64(29)
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += padded[place : place - width]
    return _dedup_sequences(rolled[starts], offsets)


def encode_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's set of shingles as small numbers, equal exactly where the shingles are."""
    words = lower_case_words(texts)
    padded, starts, offsets = _pad_words(words.codes + 1, words.offsets, width)
    numbers = np.zeros(len(starts), np.int64)
    for place in range(width):
        numbers, _ = pd.factorize(
            numbers * (len(words.distinct) + 1) + padded[starts + place]
        )
    numbers, offsets = _dedup_sequences(numbers, offsets)
    return np.split(numbers, offsets[1:-1])


@dataclass(frozen=True)
class Similarity:
    """When two texts are linked, and how surely such a link must be found.

    Attributes:
        threshold: The least Jaccard similarity of their sets of shingles.
        shingle_words: The words in a shingle. A shorter text is one shingle.
        miss_probability: The chance of overlooking a pair right at the threshold; more similar ones are far safer.
            Half is spent on banding, where it sets the number of bands, and half on pruning.
        seed: Draws the hash functions.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "a similarity needs 0.5 <= threshold <= 1, 0 < miss_probability < 1 and shingle_words > 0"
            )

    @property
    def n_bands(self) -> int:
        """How many bands a signature has."""
        band_miss = 1 - self.threshold**BAND_HASHES
        return (
            math.ceil(math.log(self.miss_probability / 2, band_miss))
            if band_miss
            else 1
        )

    def least_matches(self) -> list[tuple[int, int]]:
        """After each batch: the hashes compared so far, and the fewest matches that keep a pair in the running.

        With fewer, the posterior probability that the pair reaches the threshold, from a uniform prior, is below
        the batch's share of the miss probability.
        """
        n_hashes = self.n_bands * BAND_HASHES
        looks = [*range(BATCH_HASHES, n_hashes, BATCH_HASHES), n_hashes]
        similarity = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
        chance = similarity + (1 - similarity) * _HASH_COLLISION_PROBABILITY
        qualifies = similarity + 1 / _GRID_POINTS > self.threshold
        needs = []
        for compared in looks:
            matches = np.arange(compared + 1)[:, None]
            log_likelihood = matches * np.log(chance) + (compared - matches) * np.log1p(
                -chance
            )
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, qualifies].sum(axis=1) / likelihood.sum(axis=1)
            needs.append(
                (
                    compared,
                    int(np.argmax(posterior >= self.miss_probability / 2 / len(looks))),
                )
            )
        return needs

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Each text's ``n_shingles``, a 128-bit ``fingerprint`` of the set of them, and its ``signature``."""
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        mixed = mix64(shingles)
        fingerprints = np.column_stack(
            [segment_sums(values, offsets, np.uint64) for values in (shingles, mixed)]
        )
        columns = [pa.array(np.diff(offsets)), _rows_to_binary_array(fingerprints)]
        columns.append(
            _rows_to_binary_array(self._signatures(mixed.astype(np.uint32), offsets))
        )
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "signature"]
        )

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(self.seed)
        factors = (
            random.integers(1 << 32, size=self.n_bands * BAND_HASHES, dtype=np.uint32)
            | 1
        )
        signatures = np.zeros((len(offsets) - 1, len(factors)), np.uint8)
        for first, end in iter_batch_bounds(offsets, _SHINGLES_PER_BATCH):
            filled = first + np.flatnonzero(np.diff(offsets[first : end + 1]))
            values, starts = (
                shingles[offsets[first] : offsets[end]],
                offsets[filled] - offsets[first],
            )
            permuted = np.empty_like(values)
            minima = [
                np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
                for factor in factors
            ]
            signatures[filled] = mix64(np.array(minima, np.uint64)).astype(np.uint8).T
        return signatures


def _rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    data = matrix.view(np.uint8)
    return to_binary_array(data.ravel(), np.arange(len(data) + 1) * data.shape[1]).cast(
        pa.binary()
    )


def compute_band_matches(signatures: np.ndarray) -> np.ndarray:
    """For every two signatures, whether they agree in a whole band."""
    return functools.reduce(
        np.logical_or,
        (band[:, None] == band for band in signatures.view(np.uint64).T.copy()),
    )


def prune_candidates(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    least_matches: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """The candidate pairs that stay in the running while their signatures are compared batch by batch."""
    matches, done = np.zeros(len(left), np.int64), 0
    for compared, needed in least_matches:
        batch = signatures[:, done:compared]
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        stays = matches >= needed
        left = left[stays]
        right = right[stays]
        matches = matches[stays]
        done = compared
    return left, right


def merge_verified_pairs(
    texts: pa.Array,
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """The labels after merging, to the least, those of every pair whose full sets reach the threshold.

    ``left`` ascends. A pair that already has one label is not compared, as its link would change nothing.
    """
    if not len(left):
        return labels
    involved = np.union1d(left, right)
    sets = dict(
        zip(
            involved.tolist(),
            encode_shingles(texts.take(involved), similarity.shingle_words),
        )
    )
    in_own_set = np.zeros(sum(map(len, sets.values())), bool)
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    labels = labels.copy()
    firsts = np.flatnonzero(np.diff(left, prepend=-1))
    for own, partners in zip(left[firsts].tolist(), np.split(right, firsts[1:])):
        partners = partners[labels[partners] != labels[own]]
        if not len(partners):
            continue
        others = [sets[partner] for partner in partners.tolist()]
        sizes = np.array([len(other) for other in others])
        in_own_set[sets[own]] = True
        shared = segment_sums(
            in_own_set[np.concatenate(others)], lengths_to_offsets(sizes), np.int64
        )
        in_own_set[sets[own]] = False
        is_linked = threshold.denominator * shared >= threshold.numerator * (
            len(sets[own]) + sizes - shared
        )
        if is_linked.any():
            joined = labels[np.append(partners[is_linked], own)]
            labels[np.isin(labels, joined)] = joined.min()
    return labels
