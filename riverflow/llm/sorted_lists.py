"""Exact top-k by inner product using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Each shard keeps one sorted list per dimension. The lists are scanned from both ends, since positive and negative
weights favour opposite ends. An unseen component lies between the values at its list's two cursors, which gives
every row a lower and an upper bound on its score. A query terminates once no other row's upper bound reaches the
lower bounds of its top ``k``. Only then are those rows looked up to compute their exact scores.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.vector_blocks import (
    BlockSizes,
    Vectors,
    select_finite_vectors,
    search_in_blocks,
)

# Fractions of each list scanned at which the stopping condition is checked.
CHECKPOINTS = (1 / 64, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 63 / 64, 1)
# The inner product of two vectors with norms below this cannot overflow a long.
MAX_NORM = 2.0**31
_QUERIES_PER_BATCH = 16


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 256.0,
    blocks: BlockSizes = BlockSizes(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows by inner product.

    Every component ``x`` is quantised to the integer ``floor(scale * x)``, and scores are exact on those integers.
    Ties go to the smaller id, and rows with the query's own id are excluded.

    Null ids, null vectors and vectors with a null or non-finite component are dropped. So are vectors whose scaled
    norm reaches ``MAX_NORM``, as their scores could overflow a long. Zero and empty vectors are kept. Only vectors
    of the same dimension are compared. Duplicate rows are separate candidates, and queries with the same id share
    one ranking. Other columns are ignored.
    """

    def quantise(df: DataFrame) -> DataFrame:
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + (scale * x) * (scale * x)
        )
        valid_df = select_finite_vectors(df, id_column, vector_column).filter(
            squared_norm < MAX_NORM**2
        )
        return valid_df.withColumn(
            "vector", F.transform("vector", lambda x: F.floor(scale * x))
        )

    def search_shard(
        shard: Vectors, query_block: Vectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, row_idx, _ = find_top_k_by_bounds(shard, query_block, k)
        return (
            query_idx,
            row_idx,
            np.einsum("ij,ij->i", query_block.values[query_idx], shard.values[row_idx]),
        )

    return search_in_blocks(
        quantise(rows), quantise(queries), k, search_shard, "long", blocks
    )


class SortedLists:
    """The per-dimension sorted lists of one shard, and the components seen so far while scanning them."""

    def __init__(self, values: np.ndarray, dtype: type) -> None:
        self._rows = np.argsort(values, axis=0)
        self._values = np.take_along_axis(values, self._rows, axis=0).astype(dtype)
        self._depth = 0
        self._known = np.zeros(values.shape, dtype)
        self._unseen = np.ones(values.shape, dtype)

    def read_to(self, fraction: float) -> None:
        """Advance the scan until ``fraction`` of every list has been read, half from each end."""
        n_rows, n_lists = self._rows.shape
        depth = math.ceil(fraction * n_rows / 2)
        for entries in (
            slice(self._depth, depth),
            slice(n_rows - depth, n_rows - self._depth),
        ):
            self._known[self._rows[entries], np.arange(n_lists)] = self._values[entries]
            self._unseen[self._rows[entries], np.arange(n_lists)] = 0
        self._depth = depth

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds, indexed by query and row. ``rows`` must be ascending."""
        selection = rows if len(rows) < len(self._known) else slice(None)
        cursor_products = (
            queries * self._values[self._depth - 1],
            queries * self._values[-self._depth],
        )
        min_unseen, max_unseen = (
            op(*cursor_products) @ self._unseen[selection].T
            for op in (np.minimum, np.maximum)
        )
        partial_scores = queries @ self._known[selection].T
        return partial_scores + min_unseen, partial_scores + max_unseen


def find_top_k_by_bounds(
    shard: Vectors, query_block: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the query and row indices of every top-k match, and the fraction of the lists that was scanned."""
    n_rows = len(shard.ids)
    # Multiply scores by the row count and subtract the row index, which breaks every tie by id.
    max_abs_score = (
        np.abs(query_block.values).astype(float) @ np.abs(shard.values).max(axis=0)
    ).max() + 1
    dtype = np.float64 if max_abs_score * n_rows < 2**52 else object
    lists = SortedLists(shard.values, dtype)
    weights = query_block.values.astype(dtype) * n_rows

    batches = np.split(
        np.arange(len(weights)),
        range(_QUERIES_PER_BATCH, len(weights), _QUERIES_PER_BATCH),
    )
    unresolved = [(queries, np.ones(n_rows, bool)) for queries in batches]
    matches = []
    for fraction in CHECKPOINTS:
        lists.read_to(fraction)
        pending, unresolved = unresolved, []
        for queries, candidate_mask in pending:
            rows = np.flatnonzero(candidate_mask)
            lower, upper = (
                bound - rows for bound in lists.bounds(weights[queries], rows)
            )
            is_self_match = query_block.ids[queries, None] == shard.ids[rows]
            lower[is_self_match] = -math.inf
            kth = max(len(rows) - k, 0)
            can_qualify = (
                upper >= np.partition(lower, kth, axis=1)[:, kth, None]
            ) & ~is_self_match
            is_resolved = np.count_nonzero(can_qualify, axis=1) <= k
            query_idx, row_idx = np.nonzero(can_qualify[is_resolved])
            matches.append((queries[is_resolved][query_idx], rows[row_idx]))
            if not is_resolved.all():
                candidate_mask[rows] = can_qualify[~is_resolved].any(axis=0)
                unresolved.append((queries[~is_resolved], candidate_mask))
        if not unresolved:
            break
    return *map(np.concatenate, zip(*matches)), fraction
