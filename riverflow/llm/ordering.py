"""Distributed row numbers and running totals over a global sort order.

Rows are range-partitioned evenly, and each partition offsets its local result by the totals of the preceding
partitions. The partitions are materialised first, so a retried task sees the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riverflow.runtime import materialise

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
_ROW_BITS = 33


def _exclusive_running_sum(value_column: str, window: WindowSpec) -> Column:
    return F.sum(value_column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_column)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number, sorted by ``order_by``. Return the DataFrame and its row count.

    Ties are numbered in arbitrary order; a large group of ties is split across several tasks.
    """
    partitioned = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
    indexed = materialise(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        ),
        output_column,
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _ROW_BITS))
    # Safe to collect: one count per partition, so the size depends on session config rather than data volume.
    counts = dict(indexed.groupBy("_range").count().collect())
    offsets, n_rows = [], 0
    for partition_id in range(max(counts, default=0) + 1):
        offsets.append(f"{n_rows}L")
        n_rows += counts.get(partition_id, 0)
    row_number = F.expr(f"array({', '.join(offsets)})")[
        F.col("_range").cast("int")
    ] + F.col("_place") % (1 << _ROW_BITS)
    return indexed.select(*df.columns, row_number.alias(output_column)), n_rows


def add_running_total(
    df: DataFrame, group_by: str, order_by: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the running total of ``value_column`` per group, sorted by ``order_by`` and excluding the current row.

    ``group_by`` must be non-null, and ``order_by`` must be unique within each group. Groups may be of any size.
    """
    partitioned = materialise(
        df.repartitionByRange(group_by, order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        output_column,
    )
    totals = partitioned.groupBy(group_by, "_range").agg(
        F.sum(value_column).alias(value_column)
    )
    offset = _exclusive_running_sum(
        value_column, Window.partitionBy(group_by).orderBy("_range")
    )
    with_offsets = partitioned.join(
        totals.select(group_by, "_range", offset.alias("_start")), [group_by, "_range"]
    )
    local_sum = _exclusive_running_sum(
        value_column, Window.partitionBy(group_by, "_range").orderBy(order_by)
    )
    return with_offsets.select(
        *df.columns, (F.col("_start") + local_sum).alias(output_column)
    )
