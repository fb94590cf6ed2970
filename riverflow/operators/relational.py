"""Relational helpers that optimise query plans: predicate pushdown, skew handling and avoiding repeated evaluation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.runtime import (
    fits_broadcast,
    materialise,
    repartition_by_keys,
    target_partition_count,
)

POOL_KEY = ["pool_high", "pool_low"]
MAX_LISTED_KEYS = 200
MAX_SALTED_KEYS = 1_000
KEYS_PER_SHARE = 1_000
# Fraction of rows sampled to detect hot keys. The sample affects only the plan, never the result.
_SAMPLE_FRACTION = 0.05


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_listed: int = MAX_LISTED_KEYS
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in the single-column ``keys_df``.

    Up to ``max_listed`` keys become an ``IN`` predicate, which allows pushdown to a database or partition
    pruning. Larger key sets use a left semi :func:`salted_join`.
    """
    (key_col,) = keys_df.columns
    key_values = [key for (key,) in keys_df.take(max_listed + 1)]
    if len(key_values) <= max_listed:
        return df.filter(F.col(key_col).isin(key_values))
    return salted_join(df, keys_df, [key_col], "left_semi")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    If either side is within the broadcast threshold, or ``df`` is streaming, this is a plain join. Otherwise
    an extra pass over the join keys of ``df`` detects hot keys, so ``df`` is read twice. Rows with a hot key
    are salted by input partition, and the matching lookup rows are replicated for each salt. ``how`` must be
    an inner or any left join, and the join keys must have the same types on both sides.
    """
    if df.isStreaming or fits_broadcast(lookup_df) or fits_broadcast(df):
        return df.join(lookup_df, list(keys), how)
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(keys)} differ in type, and so would their hashes"
        )
    n_salts = target_partition_count(df.sparkSession)
    df, lookup_df = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    sample = df.select("_key_hash").sample(_SAMPLE_FRACTION, seed=0)
    (hot_hashes,) = sample.freqItems(
        ["_key_hash"], 1 / min(2 * n_salts, MAX_SALTED_KEYS)
    ).first()
    is_hot = (
        F.expr(f"_key_hash IN ({', '.join(f'{value}L' for value in hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )
    salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    replicated = lookup_df.withColumn("_salt", F.explode(salts)).drop("_key_hash")
    return (
        df.withColumn("_salt", salt)
        .drop("_key_hash")
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def flag_known_keys(
    df: DataFrame, key_col: str, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``: whether ``key_col`` occurs in ``keys_df``, a single column of unique keys."""
    known_keys = keys_df.toDF(key_col).withColumn(flag_col, F.lit(True))
    return salted_join(df, known_keys, [key_col], "left").select(
        *df.columns, F.isnotnull(flag_col).alias(flag_col)
    )


def flag_mostly_known_keys(
    df: DataFrame, key_col: str, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Like :func:`flag_known_keys`, optimised for a large ``df`` whose keys repeat and mostly occur in ``keys_df``.

    If ``keys_df`` is too large to broadcast, an extra pass over ``key_col`` finds the distinct unknown keys, and
    ``df`` is joined to those instead. ``df`` is shuffled only if the unknown keys are also too large to broadcast.
    """
    keys_df = keys_df.toDF(key_col)
    if fits_broadcast(keys_df.withColumn(flag_col, F.lit(True))):
        return flag_known_keys(df, key_col, keys_df, flag_col)
    unknown_keys = (
        df.select(key_col)
        .filter(F.isnotnull(key_col))
        .distinct()
        .join(keys_df, key_col, "left_anti")
    )
    # Rebalance first: many small files would inflate the size estimate and prevent a broadcast.
    unknown_keys = materialise(unknown_keys.hint("rebalance"), "unknown-keys")
    return flag_known_keys(df, key_col, unknown_keys, flag_col).withColumn(
        flag_col, F.isnotnull(key_col) & ~F.col(flag_col)
    )


def assign_pools(members: DataFrame, key: str, total: str) -> DataFrame:
    """Group keys that contribute to the same set of totals into a *pool*, and return each key's ``POOL_KEY``.

    ``members`` holds distinct key-total pairs. A pool is identified by a 128-bit hash of its set of totals,
    which avoids carrying the set on every row.
    """
    return members.groupBy(key).agg(
        *(
            F.bit_xor(F.xxhash64(F.lit(hash_col), total)).alias(hash_col)
            for hash_col in POOL_KEY
        )
    )


def _assign_shards(members: DataFrame, key: str, total: str) -> DataFrame:
    """Return each key's ``POOL_KEY`` and shard (``_share``), sharding by its largest total, such as a river's mouth.

    A total or a pool with more than ``KEYS_PER_SHARE`` keys is split across several shards.
    """
    key_pools = assign_pools(members, key, total)
    n_shards = F.ceil(F.count("*") / KEYS_PER_SHARE)
    members_with_counts = members.join(
        members.groupBy(total).agg(
            F.count("*").alias("_n_keys"), n_shards.alias("_n_shares")
        ),
        total,
    )
    largest_totals = members_with_counts.groupBy(key).agg(
        F.max(F.struct("_n_keys", "_n_shares", total)).alias("_widest")
    )
    keys_df = key_pools.join(largest_totals, key).join(
        key_pools.groupBy(*POOL_KEY).agg(n_shards.alias("_n_parts")), POOL_KEY
    )
    shard_index = F.pmod(
        F.xxhash64(*POOL_KEY, F.pmod(F.xxhash64(key), "_n_parts")), "_widest._n_shares"
    )
    return keys_df.select(
        key, *POOL_KEY, F.xxhash64("_widest", shard_index).alias("_share")
    )


def sum_over_members(
    df: DataFrame,
    members: DataFrame,
    key: str,
    total: str,
    by: str,
    measures: Mapping[str, Column],
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum ``measures`` per ``total`` and ``by`` (such as a month) over the keys that ``members`` maps to that total.

    Rows are pre-aggregated by pool, and only the pool sums are replicated for each total. Pools with totals in
    common are co-located in one task, which aggregates the replicated rows so that they are never shuffled. The
    result is partitioned by ``total``.

    ``expand`` runs after the shuffle to add ``by`` and any columns the measures need, and may explode rows. It must
    preserve rows in which all columns of ``df`` are null, with a null ``by``: these map each pool to its totals.
    """
    shards = materialise(_assign_shards(members, key, total), "shares")
    pool_keys = ["_share", *POOL_KEY]
    sharded_data, sharded_members = (
        side.join(shards, key).drop(key) for side in (df, members.select(key, total))
    )
    expanded = expand(
        repartition_by_keys(
            sharded_data.unionByName(sharded_members, allowMissingColumns=True),
            "_share",
        )
    )
    pool_sums = expanded.groupBy(*pool_keys, total, by).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    sums_struct = F.when(F.isnotnull(by), F.struct(by, *measures))
    packed = pool_sums.groupBy(*pool_keys).agg(
        F.collect_list(total).alias("_totals"),
        F.collect_list(sums_struct).alias("_sums"),
    )
    replicated = packed.withColumn(total, F.explode("_totals")).select(
        "_share", total, F.inline("_sums")
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    shard_sums = replicated.groupBy("_share", total, by).agg(*sum_exprs).drop("_share")
    return repartition_by_keys(shard_sums, total).groupBy(total, by).agg(*sum_exprs)


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but prevent inlining of large expressions that are reused downstream.

    The optimizer inlines a projected expression into every filter and join key that references it, so nested
    expressions multiply in size. A single-row generator acts as an optimisation barrier.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(columns_struct)),
    )
