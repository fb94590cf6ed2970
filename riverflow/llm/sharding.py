"""Deterministic shuffling of a corpus into shards, using a Feistel permutation of its row numbers.

The permutation needs no lookup table: the seed and the row count are enough to map a row to its shuffled
position and back. See Black and Rogaway (2002), "Ciphers with arbitrary finite domains".
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.arrays import mix64
from riverflow.llm.columns import AliasedFrame
from riverflow.llm.ordering import add_row_numbers

_N_ROUND_KEYS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._encipher)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._decipher)

    @property
    def _half_range(self) -> np.uint64:
        """The smallest power of two (minimum 2) whose square is at least ``size``."""
        return np.uint64(1 << max(1, ((self.size - 1).bit_length() + 1) // 2))

    @property
    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, _N_ROUND_KEYS + 1, dtype=np.uint64)
        )

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half_range)
        for key in self._keys:
            left, right = right, left ^ mix64(right ^ key) % self._half_range
        return left * self._half_range + right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half_range)
        for key in self._keys[::-1]:
            left, right = right ^ mix64(left ^ key) % self._half_range, left
        return left * self._half_range + right

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``cipher`` until each value is below ``size`` (cycle walking), in at most four steps on average."""
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one, and slots are contiguous from 0.

    Rows are numbered by id, so the result does not depend on input order or partitioning. Null ids
    sort first, rows that share an id are ordered by a hash of all their columns, and duplicate rows each
    get their own slot. Text is passed through, so null, empty and long texts need no special handling. Duplicate
    texts are shuffled like any other rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    aliased = AliasedFrame(df)
    hash_columns = [
        F.to_json(name) if "map<" in dtype else F.col(name)
        for name, dtype in aliased.rows.dtypes
    ]
    numbered_df, n_rows = add_row_numbers(
        aliased.rows, [aliased[id_column], F.xxhash64(*hash_columns)], "number"
    )
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return aliased.restore(
        numbered_df.withColumn("position", permute("number")),
        row_number=F.col("number"),
        shard=(F.col("position") % n_shards).cast("int"),
        slot=F.expr(f"position DIV {n_shards}"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` as Parquet under ``<path>/shard=<n>/part=<m>``.

    Each part is one sorted file of up to ``rows_per_file`` consecutive slots, so multiple tasks can write a
    shard in parallel. ``path`` must not already exist.
    """
    partitioned_df = sharded_df.withColumn(
        "part", F.expr(f"slot DIV {rows_per_file}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
