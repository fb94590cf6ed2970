"""Date expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverflow.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of days in the month containing ``day``."""
    return F.dayofmonth(F.last_day(day))


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(day) - _EPOCH.year) * 12 + F.month(day) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.add_months(F.lit(_EPOCH), as_column(index))


def month_end(index: ColumnOrName) -> Column:
    """Return the last day of the month with the given :func:`month_index`."""
    return F.last_day(month_start(index))


def mid_month(day: ColumnOrName) -> Column:
    """Return month end minus half the month length (rounded half to even): the 15th, or the 14th in a 28-day month."""
    return F.date_sub(F.last_day(day), F.rint(days_in_month(day) / 2).cast("int"))


def water_year(day: ColumnOrName, end_month: int = 6) -> Column:
    """Return the water year of ``day`` (July to June by default), labelled by the calendar year in which it ends."""
    return F.year(F.add_months(day, 12 - end_month))


def days_in_water_year(day: ColumnOrName) -> Column:
    """Return the number of days in the July-to-June water year, whose February falls in its ending calendar year."""
    return F.dayofyear(F.make_date(water_year(day), F.lit(12), F.lit(31)))


def days_between_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp for 00:00 UTC on ``day``."""
    return F.timestamp_seconds(F.lit((day - _EPOCH).days * SECONDS_PER_DAY))


def volume_to_rate(volume: ColumnOrName, month: ColumnOrName) -> Column:
    """Convert a monthly volume (m3) to a mean rate (m3/s)."""
    return as_column(volume) / days_in_month(month) / SECONDS_PER_DAY


def rate_to_volume(rate: ColumnOrName, month: ColumnOrName) -> Column:
    """Convert a monthly mean rate (m3/s) to a volume (m3)."""
    return as_column(rate) * days_in_month(month) * SECONDS_PER_DAY
