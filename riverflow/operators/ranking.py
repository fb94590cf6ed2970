"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riverflow.runtime import materialise


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with the same ``keys`` and a greater, non-null ``value_col``.

    A ``rank()`` window sorts a whole group in one task. To avoid that, this counts the rows per distinct
    value, range-partitions the counts, and adds each partition's running count to the total of the
    preceding partitions. Null keys are treated as equal.
    """
    keyed_df = materialise(df, "ranked").withColumn("_group", F.struct(*keys))
    value_counts = (
        keyed_df.groupBy("_group", value_col)
        .count()
        .repartitionByRange("_group", F.desc(value_col))
    )
    value_counts = materialise(
        value_counts.withColumn("_range", F.spark_partition_id()), "ranges"
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("count")

    totals = value_counts.groupBy("_group", "_range").agg(F.sum("count").alias("count"))
    offsets = totals.select(
        "_group",
        "_range",
        count_preceding(Window.partitionBy("_group").orderBy("_range")).alias(
            "_offset"
        ),
    )
    rank = (
        1
        + F.col("_offset")
        + count_preceding(
            Window.partitionBy("_group", "_range").orderBy(F.desc(value_col))
        )
    )
    ranks = value_counts.join(offsets, ["_group", "_range"]).select(
        "_group", value_col, rank.alias(rank_col)
    )
    return keyed_df.join(ranks, ["_group", value_col]).select(*df.columns, rank_col)
