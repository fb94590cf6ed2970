"""Numeric expressions. Missing values may be null or NaN in inputs; results use null only."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverflow.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number and false for null, NaN or infinity; never null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so the upper bound excludes it as well.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def mask_nonpositive(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def floor_nonpositive(value: ColumnOrName, floor: float = 0.001) -> Column:
    """Replace non-positive values with ``floor``. Nulls and positive values, even below ``floor``, are unchanged."""
    value = as_column(value)
    return F.when(value <= 0, floor).otherwise(value)


def clip_lower(value: ColumnOrName, bound: float) -> Column:
    """Clip the value to a minimum of ``bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < bound, bound).otherwise(value)


def clip_upper(value: ColumnOrName, bound: float) -> Column:
    """Clip the value to a maximum of ``bound``. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return F.when(value > bound, bound).otherwise(value)


def safe_sqrt(value: ColumnOrName) -> Column:
    """Return the square root, or null rather than NaN for a negative number."""
    return F.when(as_column(value) >= 0, F.sqrt(value))


def lerp(start: ColumnOrName, end: ColumnOrName, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    start = as_column(start)
    return start + (as_column(end) - start) * fraction


def sorted_quantile(values: ColumnOrName, quantile: Column) -> Column:
    """Return the linearly interpolated quantile of a non-empty array sorted in ascending order."""
    position = (F.size(values) - 1) * quantile
    lower_index = F.floor(position).cast("int")
    upper_index = F.ceil(position).cast("int")
    return lerp(
        F.get(values, lower_index), F.get(values, upper_index), position - lower_index
    )


def round_output(value: ColumnOrName, digits: int = 3) -> Column:
    """Round the value half to even for export. Adding zero normalises -0.0 to 0.0."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale + 0.0
