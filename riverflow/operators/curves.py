"""Interpolate monthly rates into smooth daily curves, and aggregate those curves.

The curve is the shape-preserving cubic (PCHIP) of Fritsch and Butland (1984): it never overshoots, so
a rate cannot become negative. Each segment is stored as the four control values of a cubic in Bernstein
form. Knots only fall on the start, middle or end of a month, so each month of a curve is two cubics,
and curves are summed by adding those eight control values. Large sums are therefore computed on monthly
rows and expanded to daily rows last, with the same result as summing daily values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.dates import days_in_month, mid_month, month_index, month_start
from riverflow.operators.relational import sum_over_members, with_columns_no_inline
from riverflow.runtime import repartition_by_range

_SEGMENT = ("b0", "b1", "b2", "b3")
_EARLY = ("early0", "early1", "early2", "early3")
_LATE = ("late0", "late1", "late2", "late3")


def build_monthly_knots(rates: DataFrame, key: str, value: str) -> DataFrame:
    """Place each ``month_end``'s rate at mid-month (``knot``), extending the first and last to the month boundary."""
    window = Window.partitionBy(key).orderBy("month_end")
    knots = F.array(
        F.when(F.lag("month_end").over(window).isNull(), F.trunc("month_end", "month")),
        mid_month("month_end"),
        F.when(F.lead("month_end").over(window).isNull(), F.col("month_end")),
    )
    return (
        rates.withColumn("knots", knots)
        .select(key, F.explode("knots").alias("knot"), value)
        .dropna(subset="knot")
    )


def fit_pchip_segments(knots: DataFrame, key: str, value: str) -> DataFrame:
    """Fit a cubic between consecutive knots, returning ``start``, ``length`` in days, ``last_day`` and control values.

    Each segment excludes its end knot, except for the final one. The slope is zero at both endpoints
    of the curve and at local extrema of the rates.
    """
    window = Window.partitionBy(key).orderBy("knot")
    rate = F.col(value)
    days_before = F.datediff("knot", F.lag("knot").over(window))
    days_after = F.datediff(F.lead("knot").over(window), "knot")
    left_secant = (rate - F.lag(rate).over(window)) / days_before
    right_secant = (F.lead(rate).over(window) - rate) / days_after
    a, b, m, n = map(F.col, "abmn")
    slope = F.when(
        m * n > 0, 3 * (a + b) / ((a + 2 * b) / m + (2 * a + b) / n)
    ).otherwise(0.0)
    with_slopes = knots.withColumns(
        {"a": days_before, "b": days_after, "m": left_secant, "n": right_secant}
    ).withColumn("slope", slope)

    next_rate = F.lead(rate).over(window)
    is_final = F.lead(b).over(window).isNull()
    return with_slopes.select(
        key,
        F.col("knot").alias("start"),
        b.alias("length"),
        F.date_add("knot", b - 1 + is_final.cast("int")).alias("last_day"),
        rate.alias("b0"),
        (rate + b * F.col("slope") / 3).alias("b1"),
        (next_rate - b * F.lead("slope").over(window) / 3).alias("b2"),
        next_rate.alias("b3"),
    ).dropna(subset="length")


def _evaluate_cubic(t: Column) -> Column:
    """Evaluate the row's cubic at ``t``, the fractional position along the segment."""
    b0, b1, b2, b3 = map(F.col, _SEGMENT)
    one_minus_t = 1 - t
    return one_minus_t * one_minus_t * (one_minus_t * b0 + 3 * t * b1) + t * t * (
        3 * one_minus_t * b2 + t * b3
    )


def evaluate_pchip_daily(segments: DataFrame, key: str, value: str) -> DataFrame:
    """Evaluate each curve on every ``obs_date`` from its first knot to its last."""
    days = segments.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "start")))
    )
    interpolated = _evaluate_cubic(F.col("day") / F.col("length"))
    # The clamp only removes rounding error, and makes constant segments exact.
    rate = F.least(
        F.greatest(interpolated, F.least("b0", "b3")), F.greatest("b0", "b3")
    )
    return days.select(
        key, F.date_add("start", "day").alias("obs_date"), rate.alias(value)
    )


def _half_month_index(date_column: str) -> Column:
    return 2 * month_index(date_column) + (
        F.col(date_column) >= mid_month(date_column)
    ).cast("int")


def _split_by_half_month(segments: DataFrame) -> DataFrame:
    """Split segments into one cubic per half of a ``month``, spanning that half's first day to its last."""
    halves = segments.withColumn(
        "half",
        F.explode_outer(
            F.sequence(_half_month_index("start"), _half_month_index("last_day"))
        ),
    )
    halves = halves.withColumns(
        {"month": F.shiftright("half", 1), "is_late": F.col("half").bitwiseAND(1) == 1}
    )
    first_day = month_start("month")
    is_late = F.col("is_late")
    start_offset, mid_offset, end_offset = (
        F.datediff(day, "start")
        for day in (first_day, mid_month(first_day), F.last_day(first_day))
    )
    t_bounds = {
        "u": F.when(is_late, mid_offset).otherwise(start_offset) / F.col("length"),
        "v": F.when(is_late, end_offset).otherwise(mid_offset - 1) / F.col("length"),
    }
    b0, b1, b2, b3, u, v = map(F.col, (*_SEGMENT, "u", "v"))

    def evaluate_blossom(s: Column, t: Column) -> Column:
        """Run De Casteljau's algorithm with two of its three steps at ``s`` and one at ``t``."""
        w0 = (1 - s) * (1 - s)
        w1 = 2 * s * (1 - s)
        w2 = s * s
        return (1 - t) * (w0 * b0 + w1 * b1 + w2 * b2) + t * (
            w0 * b1 + w1 * b2 + w2 * b3
        )

    controls = (
        evaluate_blossom(u, u),
        evaluate_blossom(u, v),
        evaluate_blossom(v, u),
        evaluate_blossom(v, v),
    )
    return halves.withColumns(t_bounds).withColumns(dict(zip(_SEGMENT, controls)))


def sum_curves(
    segments: DataFrame, members: DataFrame, key: str, group_key: str, count_column: str
) -> DataFrame:
    """Sum the curves for each ``group_key``, using the distinct pairs in ``members`` to map keys to groups.

    Returns *monthly curves*: ``group_key``, ``month``, eight control values, and the number of curves in
    ``count_column``. A key may belong to many groups, so keys with the same set of groups are pre-aggregated
    and only that partial sum is replicated.
    """
    is_late = F.col("is_late")
    terms = {
        name: F.when(condition, F.col(control))
        for condition, names in ((~is_late, _EARLY), (is_late, _LATE))
        for control, name in zip(_SEGMENT, names)
    }
    terms[count_column] = is_late.cast("long")
    return sum_over_members(
        segments, members, key, group_key, "month", terms, _split_by_half_month
    )


def _explode_half_months(curves: DataFrame) -> DataFrame:
    """Explode monthly curves to one row per ``half``, with its ``first`` day, ``span`` to its last day, and cubic."""
    first_day = month_start("month")
    mid_date = mid_month(first_day)

    def build_half(
        index: int, start_date: Column, end_date: Column, controls: Sequence[str]
    ) -> Column:
        return F.struct(
            (2 * F.col("month") + index).alias("half"),
            start_date.alias("first"),
            F.datediff(end_date, start_date).alias("span"),
            *(F.col(control).alias(name) for control, name in zip(controls, _SEGMENT)),
        )

    other_columns = [
        name for name in curves.columns if name not in ("month", *_EARLY, *_LATE)
    ]
    halves = F.array(
        build_half(0, first_day, F.date_sub(mid_date, 1), _EARLY),
        build_half(1, mid_date, F.last_day(first_day), _LATE),
    )
    return curves.select(*other_columns, F.inline(halves))


def evaluate_curves_daily(curves: DataFrame, value: str) -> DataFrame:
    """Expand monthly curves to one row per ``obs_date``, replacing the month and controls with the curve's value."""
    days = _explode_half_months(curves).withColumn(
        "day", F.explode(F.sequence(F.lit(0), "span"))
    )
    daily = days.withColumns(
        {
            "obs_date": F.date_add("first", "day"),
            value: _evaluate_cubic(F.col("day") / F.col("span")),
        }
    )
    return daily.drop("half", "first", "span", "day", *_SEGMENT)


def count_days(curves: DataFrame) -> int:
    """Count the rows that :func:`evaluate_curves_daily` would return, without generating them."""
    return curves.agg(F.sum(days_in_month(month_start("month")))).first()[0] or 0


def _add_curve_value(matched: DataFrame, value: str) -> DataFrame:
    """Replace each row's ``_cubic`` with its value on ``obs_date``."""
    flattened = matched.select("*", "_cubic.*").withColumn(
        "_share", F.try_divide(F.datediff("obs_date", "first"), "span")
    )
    return flattened.select(
        *matched.drop("_cubic").columns, _evaluate_cubic(F.col("_share")).alias(value)
    )


def curves_on_days(
    days: DataFrame, curves: DataFrame, key: str, value: str
) -> DataFrame:
    """Add the monthly curve's value to each row of ``days`` by ``key`` and ``obs_date``; null outside its range.

    Each key's cubics are packed into one array, so ``key`` is the only join key. Daily rows that are already
    partitioned by it need no shuffle or sort.
    """
    entries = F.collect_list(
        F.struct("half", F.struct("first", "span", *_SEGMENT))
    ).alias("entries")
    grouped = (
        _explode_half_months(curves)
        .groupBy(key)
        .agg(F.min("half").alias("_from"), F.max("half").alias("_to"), entries)
    )
    indexed = with_columns_no_inline(
        grouped, {"by_half": F.map_from_entries("entries")}
    )
    ordered_cubics = F.transform(
        F.sequence("_from", "_to"), lambda half: F.col("by_half")[half]
    )
    packed = indexed.select(key, "_from", ordered_cubics.alias("_cubics"))
    cubic = F.get("_cubics", _half_month_index("obs_date") - F.col("_from"))
    matched = days.join(packed.hint("shuffle_hash"), key, "left").select(
        *days.columns, cubic.alias("_cubic")
    )
    return _add_curve_value(matched, value)


def curves_in_date_ranges(
    days: DataFrame, curves: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the same rows as :func:`curves_on_days`, range-partitioned by date in a single shuffle."""
    cubics = _explode_half_months(curves).select(
        key, "half", F.struct("first", "span", *_SEGMENT).alias("_cubic")
    )
    combined = days.withColumn("half", _half_month_index("obs_date")).unionByName(
        cubics, allowMissingColumns=True
    )
    cubic = F.first("_cubic", ignorenulls=True).over(Window.partitionBy(key, "half"))
    matched = repartition_by_range(combined, "half", key).select(
        *days.columns, cubic.alias("_cubic")
    )
    return _add_curve_value(matched.dropna(subset="obs_date"), value)
