"""Allocation zone centroids, evapotranspiration (ETo) and site-to-zone validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions import dates
from riverflow.functions.geometry import has_finite_coordinates
from riverflow.functions.numeric import coalesce_zero, round_output
from riverflow.operators.interpolation import interpolate_points
from riverflow.operators.projection import reproject
from riverflow.operators.spatial import (
    compute_centroids,
    make_points,
    join_points_to_polygons,
    join_within_distance,
)
from riverflow.plans.sites import ZONE_KEY
from riverflow.runtime import materialise
from riverflow.settings import Settings


def locate_zones(zones: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compute the area and centroid of each zone in the configured zone groups."""
    selected_zones = (
        zones
        if settings.zone_groups is None
        else zones.filter(F.col("zone_group").isin(*settings.zone_groups))
    )
    return compute_centroids(selected_zones, ZONE_KEY)


def _filter_to_period(station_eto: DataFrame, settings: Settings) -> DataFrame:
    return station_eto.filter(settings.period.whole_months().contains("month_end"))


def interpolate_eto(
    zones: DataFrame,
    station_eto: DataFrame,
    settings: Settings = Settings(),
    method: str = "cubic",
) -> DataFrame:
    """Interpolate monthly ``eto_mm`` at each zone centroid, floored at 0; null outside the stations' convex hull."""
    stations = _filter_to_period(station_eto, settings)
    start_month, end_month = (
        dates.month_index(F.lit(day))
        for day in (settings.period.start, settings.period.end)
    )
    targets = (
        locate_zones(zones, settings)
        .withColumn("month", F.explode(F.sequence(start_month, end_month)))
        .withColumn("month_end", dates.month_end("month"))
        .join(stations.select("month_end").distinct(), "month_end", "left_semi")
        .select(*ZONE_KEY, "month_end", "x", "y")
    )
    # Round to the micrometre so that longitudes 360 degrees apart project to identical coordinates.
    projected_stations = reproject(stations).withColumns(
        {axis: round_output(axis, digits=6) for axis in "xy"}
    )
    return interpolate_points(
        projected_stations, targets, "month_end", "eto_mm", method, min_value=0.0
    )


def nearest_station_eto(
    zones: DataFrame, station_eto: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the ETo of the nearest active station within the search radius for each zone and month.

    To avoid repeating zone-station pairs for every month, each station's active months are encoded as 64-bit
    masks. Stations are ordered by distance from the zone, and each is assigned the months no nearer station covers.
    """
    month_index = dates.month_index("month_end")
    bitmask_cols = {
        "word": F.shiftright(month_index, 6),
        "bit": F.call_function("shiftleft", F.lit(1).cast("long"), month_index),
    }
    # Deduplicate co-located stations before the join, since only the lowest station ID can be selected.
    by_position = (
        _filter_to_period(station_eto, settings)
        .filter(~F.col("filled"))
        .groupBy("lon", "lat", "month_end")
    )
    deduplicated = by_position.agg(
        F.min("station_id").alias("station_id"),
        F.min_by("eto_mm", "station_id").alias("eto_mm"),
    )
    active_months = materialise(deduplicated.withColumns(bitmask_cols), "working")
    station_masks = active_months.groupBy("station_id", "lon", "lat", "word").agg(
        F.bit_or("bit").alias("months")
    )
    candidates = join_within_distance(
        locate_zones(zones, settings).drop("area_m2"),
        make_points(reproject(station_masks), "station_id", "word", "months"),
        settings.search_radius,
    )
    distance_window = Window.partitionBy(*ZONE_KEY, "word").orderBy(
        "distance_m", "station_id"
    )
    covered_mask = coalesce_zero(
        F.bit_or("months").over(
            distance_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    nearest = candidates.withColumn(
        "won", F.col("months").bitwiseAND(F.bitwise_not(covered_mask))
    ).filter(F.col("won") != 0)
    return (
        nearest.join(active_months, ["station_id", "word"])
        .filter(F.col("won").bitwiseAND(F.col("bit")) != 0)
        .select(*ZONE_KEY, "month_end", "station_id", "distance_m", "eto_mm")
    )


def check_site_zones(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each site's recorded zone with the zone containing it (``found_zone``) and add a ``verdict``."""
    polygons = zones.select(F.col("zone_name").alias("found_zone"), "rings")
    is_recorded_zone = F.col("found_zone") == F.col("zone_name")
    found_zones = (
        join_points_to_polygons(make_points(sites, "site_id", "zone_name"), polygons)
        .groupBy("site_id")
        .agg(
            F.coalesce(
                F.min(F.when(is_recorded_zone, F.col("found_zone"))),
                F.min("found_zone"),
            ).alias("found_zone")
        )
    )
    verdict = (
        F.when(~has_finite_coordinates(), "no_position")
        .when(F.isnull("found_zone"), "outside")
        .when(F.isnull("zone_name"), "unlabelled")
        .when(is_recorded_zone, "match")
        .otherwise("mismatch")
    )
    return sites.join(found_zones, "site_id", "left").select(
        "site_id", "zone_name", "found_zone", verdict.alias("verdict")
    )
