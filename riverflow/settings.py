"""Study parameters, validated on construction, before any job reads or writes data."""

from __future__ import annotations

import calendar
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of consents that authorise, or previously authorised, water abstraction.
ACCEPTED_STATUSES = (
    "Issued - Active",
    "Terminated - Surrendered",
    "Terminated - Expired",
    "Terminated - Replaced",
    "Terminated - Cancelled",
)

# Absolute tolerance (m3/s) for treating two flows as equal.
FLOW_TOLERANCE = 1e-6


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        _require(
            isinstance(self.start, date) and isinstance(self.end, date),
            "a period takes two dates",
        )
        _require(
            self.start <= self.end,
            f"the period starts ({self.start}) after it ends ({self.end})",
        )

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, date_col: str) -> Column:
        """Return a predicate that is true where ``date_col`` is within the period."""
        return F.col(date_col).between(self.start, self.end)

    def whole_months(self) -> Period:
        """Return the period expanded to calendar month boundaries."""
        last_day = calendar.monthrange(self.end.year, self.end.month)[1]
        return Period(self.start.replace(day=1), self.end.replace(day=last_day))


@dataclass(frozen=True)
class Box:
    """An inclusive longitude/latitude bounding box. It crosses the antimeridian if ``west > east``."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        _require(
            math.isfinite(self.west) and math.isfinite(self.east),
            "a box needs finite longitudes",
        )
        _require(
            -90 <= self.south <= self.north <= 90,
            "a box needs -90 <= south <= north <= 90",
        )

    def contains(self, lon_col: str = "lon", lat_col: str = "lat") -> Column:
        """Return a predicate that is true where the coordinates are within the bounding box."""
        if self.west <= self.east:
            in_lon_range = F.col(lon_col).between(self.west, self.east)
        else:
            in_lon_range = F.col(lon_col).between(self.west, self.east + 360) | F.col(
                lon_col
            ).between(-180, self.east)
        return in_lon_range & F.col(lat_col).between(self.south, self.north)


@dataclass(frozen=True)
class Plausibility:
    """Inclusive bounds on the usage-to-allocation ratio for accepting reported usage."""

    year_min: float = 0.04
    year_max: float = 2.0
    month_min: float = 0.001

    def __post_init__(self) -> None:
        _require(
            0 <= self.year_min <= self.year_max,
            "plausibility needs 0 <= year_min <= year_max",
        )
        _require(self.month_min >= 0, "month_min must not be negative")


@dataclass(frozen=True)
class Settings:
    """The parameters that, together with the input tables, determine a study's results.

    Attributes:
        period: The date range of the study.
        min_gaugings: The minimum number of paired days required to accept a regression.
        search_radius: The search radius for recorders and climate stations, in metres.
        snap_distance: The maximum distance from a flow site to its river reach, in metres.
        gap_limit: The longest recorder gap to fill, in days.
        calendar_axis: Count days missing from all recorders as part of a gap instead of skipping them.
        usage_from_meters: Build monthly usage from consents, restrictions and meters, not ``usage_monthly``.
        zero_fill_months: Treat months without an allocation as zero abstraction instead of gap-filling them.
        consent_statuses: The consent statuses to include.
        plausibility: The thresholds for accepting reported usage.
        elevation: The elevation of climate stations above sea level, in metres.
        wind_height: The height at which wind is measured, in metres.
        station_box: If set, only climate stations with observations inside this bounding box are used.
        zone_groups: If set, evapotranspiration is interpolated to these zone groups only.
    """

    period: Period = Period(date(2007, 7, 31), date(2018, 6, 30))
    min_gaugings: int = 8
    search_radius: float = 50_000.0
    snap_distance: float = 1_000.0
    gap_limit: int = 10
    calendar_axis: bool = False
    usage_from_meters: bool = False
    zero_fill_months: bool = False
    consent_statuses: tuple[str, ...] = ACCEPTED_STATUSES
    plausibility: Plausibility = Plausibility()
    elevation: float = 500.0
    wind_height: float = 2.0
    station_box: Box | None = None
    zone_groups: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        _require(
            self.min_gaugings >= 3,
            "min_gaugings must be at least 3: a line fits any two points",
        )
        _require(
            0 < self.search_radius < math.inf,
            "search_radius must be positive and finite",
        )
        _require(
            0 < self.snap_distance < math.inf,
            "snap_distance must be positive and finite",
        )
        _require(self.gap_limit >= 0, "gap_limit must not be negative")
        _require(
            len(self.consent_statuses) > 0,
            "consent_statuses must name at least one status",
        )
        _require(
            -500 <= self.elevation <= 9_000, "elevation must lie from -500 to 9,000 m"
        )
        _require(
            0.1 <= self.wind_height < math.inf, "wind_height must be at least 0.1 m"
        )
