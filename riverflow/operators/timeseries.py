"""Operators on daily series.

In *long* form a series has one row per ``obs_date``. As a *vector* it is one row, with an array that has
a *slot* for every day of a period and null on the days without a value. Vectors are joined by key alone
and indexed by day, so aligning series shuffles one row per series instead of thousands. In both forms the
number of days bounds the size of every group, window and array, however many readings a site reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverflow.functions.numeric import is_finite, lerp
from riverflow.operators.relational import with_columns_no_inline
from riverflow.settings import Period

DAYS_PER_BLOCK = 16


def date_to_slot(date_col: str, period: Period) -> Column:
    """Convert a date to its zero-based index in a vector over the period."""
    return F.datediff(date_col, F.lit(period.start))


def slot_to_date(slot: Column | str, period: Period) -> Column:
    """Convert a slot to its date. Inverse of :func:`date_to_slot`."""
    return F.date_add(F.lit(period.start), slot)


def null_vector(length: Column | int) -> Column:
    """Return an all-null vector of the given length."""
    return F.array_repeat(F.lit(None).cast("double"), length)


def densify(
    readings: DataFrame, keys: Sequence[str], value_col: str, period: Period
) -> DataFrame:
    """Aggregate raw readings into one vector per key, holding the mean of each day's finite readings.

    Daily means are first computed in 16-day blocks, one row per block. Partial aggregation reduces the
    shuffle size, both for sites with many readings per day and for ordinary series.
    """
    slot = date_to_slot("obs_date", period)
    indexed = readings.where(period.contains("obs_date") & is_finite(value_col)).select(
        *keys,
        value_col,
        (slot % DAYS_PER_BLOCK).alias("day"),
        (slot - slot % DAYS_PER_BLOCK).alias("start"),
    )
    means = F.array(
        *(
            F.expr(f"avg({value_col}) FILTER (WHERE day = {day})")
            for day in range(DAYS_PER_BLOCK)
        )
    )
    blocks = indexed.groupBy(*keys, "start").agg(means.alias("means"))
    series = blocks.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "means"))).alias("blocks")
    )

    def pad_to_next_block(block: Column, i: Column) -> Column:
        length = (
            F.coalesce(F.get("blocks", i + 1)["start"], F.lit(period.n_days))
            - block["start"]
        )
        return F.concat(
            F.slice(block["means"], 1, length), null_vector(length - DAYS_PER_BLOCK)
        )

    vector = F.concat(
        null_vector(F.col("blocks")[0]["start"]),
        F.flatten(F.transform("blocks", pad_to_next_block)),
    )
    return series.select(*keys, vector.alias(value_col))


def pack_blocks(
    daily_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pack long-form series into 16-day blocks beginning at ``start``, which are much cheaper to shuffle and sort.

    Each of the numeric ``value_cols`` becomes an array, null on missing days. ``days`` is a bitmask of the days present.
    """
    day_offset = F.pmod(F.unix_date("obs_date"), F.lit(DAYS_PER_BLOCK))
    indexed = daily_df.select(
        *keys,
        *value_cols,
        F.date_sub("obs_date", day_offset).alias("start"),
        day_offset.alias("_day"),
    )
    arrays = (
        F.array(
            *(
                F.expr(f"max(`{name}`) FILTER (WHERE _day = {day})")
                for day in range(DAYS_PER_BLOCK)
            )
        ).alias(name)
        for name in value_cols
    )
    return indexed.groupBy(*keys, "start").agg(
        F.expr("bit_or(shiftleft(1, _day))").alias("days"), *arrays
    )


def unpack_vectors(vectors: DataFrame, period: Period, *value_cols: str) -> DataFrame:
    """Explode parallel vectors to long form, keeping the days on which the first vector is non-null."""
    other_cols = [name for name in vectors.columns if name not in value_cols]
    exploded = vectors.select(
        *other_cols, F.posexplode(F.arrays_zip(*value_cols)).alias("slot", "day")
    )
    return exploded.select(
        *other_cols, slot_to_date("slot", period).alias("obs_date"), "day.*"
    ).where(F.isnotnull(value_cols[0]))


def with_gaps(vectors: DataFrame, value_col: str) -> DataFrame:
    """Add ``gaps``: the ``first`` and ``last`` slot of each run of nulls, in order."""
    vector = F.col(value_col)
    missing_slots = F.filter(
        F.sequence(F.lit(0), F.size(vector) - 1), lambda slot: vector[slot].isNull()
    )

    def find_gap_boundaries(step: int) -> Column:
        return F.filter(
            "missing",
            lambda slot, i: ~F.get("missing", i + step).eqNullSafe(slot + step),
        )

    gaps = F.arrays_zip(
        find_gap_boundaries(-1).alias("first"), find_gap_boundaries(1).alias("last")
    )
    return with_columns_no_inline(
        vectors.withColumn("missing", missing_slots), {"gaps": gaps}
    ).drop("missing")


def build_day_bitmaps(
    readings: DataFrame, keys: Sequence[str], value_col: str, period: Period
) -> DataFrame:
    """Build each key's bitmap of days in the period with a finite reading, as ``bits`` per 64-slot ``word``."""
    slot = date_to_slot("obs_date", period)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot)
    valid_readings = readings.where(period.contains("obs_date") & is_finite(value_col))
    return valid_readings.groupBy(*keys, F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )


def slots_missing_everywhere(bitmaps: DataFrame, period: Period) -> list[int]:
    """Return the slots unset in every bitmap from :func:`build_day_bitmaps`.

    The amount of data collected to the driver is bounded by the period's length.
    """
    bits_by_word = dict(bitmaps.groupBy("word").agg(F.bit_or("bits")).collect())
    return [
        slot
        for slot in range(period.n_days)
        if not bits_by_word.get(slot // 64, 0) >> slot % 64 & 1
    ]


def _with_gap_days(vectors: DataFrame, skipped_slots: Sequence[int]) -> DataFrame:
    """Add a ``days`` field to each gap, listing its slots except those in ``skipped_slots``."""
    days_sql = f"filter(sequence(gap.first, gap.last), slot -> slot NOT IN ({', '.join(map(str, [-1, *skipped_slots]))}))"
    return vectors.withColumn(
        "gaps",
        F.expr(
            f"transform(gaps, gap -> struct(gap.first, gap.last, {days_sql} AS days))"
        ),
    )


def _fill_gaps(
    vectors: DataFrame, value_col: str, output_col: str, limit: int
) -> DataFrame:
    vector = F.col(value_col)

    def build_filled_segment(gap: Column, i: Column) -> Column:
        first, last = gap["first"], gap["last"]
        prev_value = F.get(vector, first - 1)
        next_value = F.get(vector, last + 1)

        def fill_slot(slot: Column) -> Column:
            interpolated = lerp(
                prev_value, next_value, (slot - first + 1) / (last - first + 2)
            )
            return F.when(
                F.array_contains(F.slice(gap["days"], 1, limit), slot),
                F.coalesce(interpolated, prev_value),
            )

        n_known = F.coalesce(F.get("gaps", i + 1)["first"], F.size(vector)) - last - 1
        return F.concat(
            F.transform(F.sequence(first, last), fill_slot),
            F.slice(vector, last + 2, n_known),
        )

    head = F.slice(vector, 1, F.coalesce(F.get("gaps", 0)["first"], F.size(vector)))
    return vectors.withColumn(
        output_col, F.concat(head, F.flatten(F.transform("gaps", build_filled_segment)))
    ).drop("gaps")


def fill_linear(
    vectors: DataFrame,
    value_col: str,
    output_col: str,
    limit: int,
    skipped_slots: Sequence[int] = (),
) -> DataFrame:
    """Add the vector ``output_col``: ``value_col`` with the first ``limit`` days of each of its ``gaps`` filled.

    Interior gaps are linearly interpolated, trailing gaps are forward-filled, and leading gaps stay null.
    The ``skipped_slots`` stay null and do not count towards the limit.
    """
    return _fill_gaps(
        _with_gap_days(vectors, skipped_slots), value_col, output_col, limit
    )


def fill_and_drop_incomplete(
    vectors: DataFrame,
    value_col: str,
    output_col: str,
    limit: int,
    skipped_slots: Sequence[int] = (),
) -> DataFrame:
    """Fill gaps as :func:`fill_linear` does, dropping any series with a gap that cannot be filled completely."""
    has_unfillable_gap = F.exists(
        "gaps",
        lambda gap: F.size(gap["days"]) > F.when(gap["first"] == 0, 0).otherwise(limit),
    )
    return _fill_gaps(
        _with_gap_days(vectors, skipped_slots).where(~has_unfillable_gap),
        value_col,
        output_col,
        limit,
    )


def summarise_consecutive_runs(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, *aggregates: Column
) -> DataFrame:
    """Summarise each run of consecutive days with ``first_date``, ``last_date``, ``n_days`` and the given aggregates."""
    run_id = F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    )
    span_aggregates = (
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count("*").cast("int").alias("n_days"),
    )
    return (
        daily_df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*span_aggregates, *aggregates)
        .drop("_run")
    )


def apply_per_series(
    series: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    order_col: str = "obs_date",
) -> DataFrame:
    """Apply ``func`` to each whole series, sorted by ``order_col``.

    ``func`` takes a pandas DataFrame and returns one that matches ``schema``, with any number of rows. Use
    this for recurrences that window functions cannot express.
    """
    return series.groupBy(*keys).applyInPandas(
        lambda pdf: func(pdf.sort_values(order_col, ignore_index=True)), schema
    )
