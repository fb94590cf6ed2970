"""Project longitude and latitude to transverse Mercator coordinates.

Uses Krueger's series as given by Karney (2011), "Transverse Mercator with an accuracy of a few
nanometers". Unlike the low-order series in mapping handbooks, it remains accurate thousands of kilometres from the
central meridian.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.functions.numeric import finite
from riverflow.operators.relational import with_columns_no_inline

# Karney's equation 35: row j holds the coefficients of n, n^2, ... n^6 in the j-th term of the series.
_KRUEGER_COEFFICIENTS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (0, 0, 61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (0, 0, 0, 49561 / 161280, -179 / 168, 6601661 / 7257600),
    (0, 0, 0, 0, 34729 / 80640, -3418889 / 1995840),
    (0, 0, 0, 0, 0, 212378941 / 319334400),
)


@dataclass(frozen=True)
class TransverseMercator:
    """Projection parameters, with the latitude of origin at the equator. The ellipsoid defaults to GRS80."""

    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float
    semi_major_axis: float = 6_378_137.0
    flattening: float = 1 / 298.257222101


EPSG_2193 = TransverseMercator(173.0, 0.9996, 1_600_000.0, 10_000_000.0)


def reproject(points: DataFrame, crs: TransverseMercator = EPSG_2193) -> DataFrame:
    """Add ``x`` and ``y`` in metres to rows with ``lon`` and ``lat`` in degrees."""
    n = crs.flattening / (2 - crs.flattening)
    eccentricity = math.sqrt(crs.flattening * (2 - crs.flattening))
    radius = (
        crs.scale
        * crs.semi_major_axis
        / (1 + n)
        * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    )

    sin_lat = F.sin(F.radians("lat"))
    delta_lon = F.radians((F.col("lon") - crs.central_meridian) % 360)
    tan_conformal_lat = F.sinh(
        F.atanh(sin_lat) - eccentricity * F.atanh(eccentricity * sin_lat)
    )
    tangent = F.col("_tangent")
    north = F.col("_north")
    east = F.col("_east")
    spherical = points.withColumn("_tangent", tan_conformal_lat).withColumns(
        {
            "_north": F.atan2(tangent, F.cos(delta_lon)),
            "_east": F.asinh(F.sin(delta_lon) / F.hypot(tangent, F.cos(delta_lon))),
        }
    )

    x, y = east, north
    for order, coefficients in enumerate(_KRUEGER_COEFFICIENTS, start=1):
        alpha = sum(
            coefficient * n**power
            for power, coefficient in enumerate(coefficients, start=1)
        )
        x = x + alpha * F.cos(2 * order * north) * F.sinh(2 * order * east)
        y = y + alpha * F.sin(2 * order * north) * F.cosh(2 * order * east)
    projected_cols = {
        "x": crs.false_easting + radius * x,
        "y": crs.false_northing + radius * y,
    }
    projected = with_columns_no_inline(spherical, projected_cols)
    return projected.withColumns({"x": finite("x"), "y": finite("y")}).drop(
        "_tangent", "_north", "_east"
    )
