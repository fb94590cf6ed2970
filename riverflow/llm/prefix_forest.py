"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a bit string, one bit per random hyperplane, and is stored as a sorted array
of those hashes. The more similar two vectors are, the longer the prefix they are likely to share. A query
finds its longest prefix match in every tree, then shortens the prefix in all trees synchronously, starting from
the deepest match, until it has enough candidates. The candidates are ranked by exact cosine similarity.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.arrays import concat_ranges
from riverflow.llm.vector_blocks import (
    BlockSizes,
    Vectors,
    select_finite_vectors,
    search_in_blocks,
)

HASH_BITS = 48
# The number of candidates needed for a given recall grows sublinearly with the row count, with roughly this exponent.
CANDIDATE_POWER = 0.75
_QUERIES_PER_BATCH = 128
_ROWS_PER_BATCH = 256


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    n_trees: int = 256,
    effort: float = 3.0,
    seed: int = 0,
    blocks: BlockSizes = BlockSizes(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for each query's approximate ``k`` nearest rows.

    Every row is indexed in its shard's forest. From a shard of ``n`` rows, a query retrieves at least ``k`` and at
    least ``effort * n ** CANDIDATE_POWER`` candidates. The defaults give over 90% recall even on unstructured
    vectors; clustered vectors need a much lower ``effort``.

    Ties go to the smaller id, and rows with the query's own id are excluded. Null ids are dropped, as are vectors that
    are null, empty, zero or contain a null or non-finite component. Only vectors of the same dimension are compared.
    Duplicate rows are separate candidates, and queries that share an id share one ranking. Other columns are ignored.
    """
    if not 0 < n_trees < (1 << (64 - HASH_BITS)) - 1:
        raise ValueError("there must be from 1 to 65,534 trees")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return select_finite_vectors(df, id_column, vector_column).filter(
            F.exists("vector", lambda value: value != 0)
        )

    def search_shard(
        shard: Vectors, query_block: Vectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shard_vectors = _rescale_vectors(shard.values)
        query_vectors = _rescale_vectors(query_block.values)
        forest = PrefixForest(shard_vectors, n_trees, seed)
        norms = np.linalg.norm(shard_vectors, axis=1)
        n_self_matches = np.searchsorted(
            shard.ids, query_block.ids, "right"
        ) - np.searchsorted(shard.ids, query_block.ids)
        min_candidates = n_self_matches + max(
            k, math.ceil(effort * len(shard_vectors) ** CANDIDATE_POWER)
        )
        hits = []
        for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            for query_idx, is_candidate in enumerate(
                forest.candidates(query_vectors[batch], min_candidates[batch]), start
            ):
                candidates = np.flatnonzero(
                    is_candidate & (shard.ids != query_block.ids[query_idx])
                )
                # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
                dot_products = np.einsum(
                    "ij,j->i", shard_vectors[candidates], query_vectors[query_idx]
                )
                scores = dot_products / (
                    norms[candidates] * np.linalg.norm(query_vectors[query_idx])
                )
                top_k = _top_k_indices(scores, k)
                hits.append(
                    (np.full(len(top_k), query_idx), candidates[top_k], scores[top_k])
                )
        return tuple(map(np.concatenate, zip(*hits)))

    return search_in_blocks(
        select_valid_vectors(rows),
        select_valid_vectors(queries),
        k,
        search_shard,
        "double",
        blocks,
    )


class PrefixForest:
    """LSH Forest for one shard. Each key is a tree number followed by a hash, so one sorted array stores all trees."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int) -> None:
        self._n_rows = len(vectors)
        self._n_trees = n_trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], n_trees * HASH_BITS), np.float32
        )
        keys = self.keys_of(vectors).T.copy()
        row_indices = np.argsort(keys, axis=1).astype(np.int32)
        # Pad both ends with sentinel keys so that every range has a neighbour on each side.
        self._keys = np.pad(np.take_along_axis(keys, row_indices, axis=1).ravel(), 1)
        self._keys[-1] = np.iinfo(np.uint64).max
        self._rows = np.pad(row_indices.ravel(), 1)

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the key of each vector in each tree."""
        packed = np.zeros((len(vectors), self._n_trees, 8), np.uint8)
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            sign_bits = (
                vectors[start : start + _ROWS_PER_BATCH].astype(np.float32)
                @ self._planes
                > 0
            )
            hashes = np.packbits(sign_bits, axis=1).reshape(
                len(sign_bits), self._n_trees, -1
            )
            packed[start : start + _ROWS_PER_BATCH, :, -HASH_BITS // 8 :] = hashes
        return packed.view(">u8")[..., 0] | (
            np.arange(1, self._n_trees + 1, dtype=np.uint64) << np.uint64(HASH_BITS)
        )

    def candidates(self, queries: np.ndarray, min_candidates: np.ndarray) -> np.ndarray:
        """Return a (query, row) mask of matches in any tree, using the longest prefix that yields ``min_candidates``."""
        keys = self.keys_of(queries)
        low = np.searchsorted(self._keys, keys)
        high = low.copy()
        is_candidate = np.zeros((len(queries), self._n_rows), bool)
        active = np.arange(len(queries))
        min_candidates = np.minimum(min_candidates, self._n_rows)
        while len(active):
            # In each tree, the next longest prefix match is adjacent to the range already visited.
            xor_distances = np.minimum(
                self._keys[low[active] - 1] ^ keys[active],
                self._keys[high[active]] ^ keys[active],
            )
            _, n_suffix_bits = np.frexp(xor_distances.min(axis=1))
            suffix_mask = (np.uint64(1) << n_suffix_bits.astype(np.uint64)) - np.uint64(
                1
            )
            active_idx, tree_idx = np.nonzero(xor_distances <= suffix_mask[:, None])
            query_idx = active[active_idx]
            suffix_mask = suffix_mask[active_idx]
            new_low = np.searchsorted(
                self._keys, keys[query_idx, tree_idx] & ~suffix_mask
            )
            new_high = np.searchsorted(
                self._keys, keys[query_idx, tree_idx] | suffix_mask, "right"
            )
            for start, end in (
                (new_low, low[query_idx, tree_idx]),
                (high[query_idx, tree_idx], new_high),
            ):
                is_candidate[
                    np.repeat(query_idx, end - start),
                    self._rows[concat_ranges(start, end - start)],
                ] = True
            low[query_idx, tree_idx], high[query_idx, tree_idx] = new_low, new_high
            active = active[
                np.count_nonzero(is_candidate[active], axis=1) < min_candidates[active]
            ]
        return is_candidate


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which prevents overflow when squaring and preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    candidates = np.flatnonzero(
        scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
    )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
