"""Blocked top-k search: search every row shard against every query block, then merge the results."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.runtime import materialise_with_metric, repartition_by_keys

_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64()}


class Vectors(NamedTuple):
    """Ascending ``ids`` and their vectors, with one row of ``values`` per id."""

    ids: np.ndarray
    values: np.ndarray


class BlockSizes(NamedTuple):
    """The approximate number of ``rows`` and ``queries`` that a task holds in memory at a time."""

    rows: int = 16_384
    queries: int = 16_384


# Takes a shard and a query block, and returns the query index, row index and score of each match.
ShardSearch = Callable[[Vectors, Vectors], tuple[np.ndarray, np.ndarray, np.ndarray]]


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and a double-precision ``vector`` from rows with a non-null id and only finite components."""

    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    typed = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    return typed.filter(F.isnotnull("id") & F.forall("vector", is_finite))


def search_in_blocks(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    search: ShardSearch,
    score_type: str,
    blocks: BlockSizes,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Ties go to the smaller id. Both inputs have ``id`` and ``vector`` columns, and only vectors of the same dimension
    are compared. Rows are hash-partitioned on both columns, so duplicate vectors spread across all shards. Duplicates
    that also share an id are first capped at ``k`` copies, since no more can appear in the top ``k``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_copies = F.least(F.count("*"), F.lit(k)).cast("int").alias("copies")
    rows, n_rows = materialise_with_metric(
        rows.groupBy("id", "vector").agg(n_copies), "vectors", F.sum("copies")
    )
    queries, n_queries = materialise_with_metric(
        queries.distinct(), "queries", F.count("*")
    )
    counts = {
        "shard": math.ceil((n_rows or 1) / blocks.rows),
        "block": math.ceil((n_queries or 1) / blocks.queries),
    }
    keys = ["length", "shard", "block"]

    def distribute(df: DataFrame, hash_key: str, replica_key: str) -> DataFrame:
        bucketed = df.withColumns(
            {
                "length": F.size("vector"),
                hash_key: F.pmod(F.hash("id", "vector"), counts[hash_key]),
            }
        )
        return repartition_by_keys(
            bucketed.withColumn(
                replica_key,
                F.explode(F.sequence(F.lit(0), F.lit(counts[replica_key] - 1))),
            ),
            *keys,
        )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": _ARROW_TYPES[score_type],
            }
        )
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        row_vectors = _table_to_vectors(shard)
        query_vectors = _table_to_vectors(block)
        query_idx, row_idx, scores = search(row_vectors, query_vectors)
        return pa.table(
            [query_vectors.ids[query_idx], row_vectors.ids[row_idx], scores],
            schema=schema,
        )

    expanded = rows.select(
        "id", F.explode(F.array_repeat("vector", "copies")).alias("vector")
    )
    cogrouped = (
        distribute(expanded, "shard", "block")
        .groupBy(keys)
        .cogroup(distribute(queries, "block", "shard").groupBy(keys))
    )
    matches = cogrouped.applyInArrow(
        search_cogroup, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _table_to_vectors(table: pa.Table) -> Vectors:
    sorted_table = table.sort_by("id")
    values = sorted_table["vector"].combine_chunks().flatten().to_numpy()
    return Vectors(
        sorted_table["id"].to_numpy(),
        values.reshape(len(sorted_table), len(values) // len(sorted_table)),
    )
