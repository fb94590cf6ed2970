"""Queries on climate stations, evapotranspiration and allocation zones."""

from pyspark.sql import DataFrame, SparkSession

from riverflow.jobs.climate import run_met_monthly, run_station_eto, run_zone_eto
from riverflow.plans import climate, zones
from riverflow.plans.usage_reports import fit_irrigation_response
from riverflow.queries import Options
from riverflow.queries.usage import usage_plausibility
from riverflow.runtime import materialise


def _load_observations(
    spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    return climate.filter_to_region(
        options.tables(spark, data_dir)["met_observations"],
        options.settings.station_box,
    )


def _estimate_station_eto(
    spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    return climate.estimate_eto(
        climate.first_monthly_readings(_load_observations(spark, data_dir, options)),
        options.settings,
    )


def met_monthly(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return one value per station, variable and month (first stage of the climate job)."""
    return run_met_monthly(options.run(spark, data_dir)).rows()


def met_variables(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Pivot climate variables into columns for the station-months that have both temperature readings."""
    return climate.pivot_variables(
        climate.first_monthly_readings(_load_observations(spark, data_dir, options))
    )


def station_radiation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the radiation, vapour pressure and wind inputs to each station's evapotranspiration."""
    return climate.compute_radiation_terms(
        met_variables(spark, data_dir, options), options.settings
    )


def station_eto(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return monthly evapotranspiration per station (second stage of the climate job)."""
    return run_station_eto(options.run(spark, data_dir)).rows()


def eto_anomalies(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compare each station's monthly evapotranspiration with its normal, with a running total per water year."""
    return climate.compare_with_normals(_estimate_station_eto(spark, data_dir, options))


def station_projection(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Reproject all positions of each station to the planar coordinate system of the sites and zones."""
    return climate.project_stations(_load_observations(spark, data_dir, options))


def zone_centroids(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the area and centroid of each allocation zone."""
    return zones.locate_zones(
        options.tables(spark, data_dir)["zones"], options.settings
    )


def zone_eto(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Estimate monthly evapotranspiration per zone by cubic interpolation (last stage of the climate job)."""
    return run_zone_eto(options.run(spark, data_dir)).rows()


def zone_eto_linear(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Estimate monthly evapotranspiration per zone by linear interpolation between the three surrounding stations."""
    stations = materialise(
        _estimate_station_eto(spark, data_dir, options), "station-eto"
    )
    polygons = options.tables(spark, data_dir)["zones"]
    return zones.interpolate_eto(
        polygons, stations, options.settings, method="linear"
    ).drop("x", "y")


def zone_nearest_station(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return monthly evapotranspiration per zone from the nearest active station."""
    stations = _estimate_station_eto(spark, data_dir, options)
    return zones.nearest_station_eto(
        options.tables(spark, data_dir)["zones"], stations, options.settings
    )


def site_zone_check(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Validate each site's recorded zone against the zone polygons. Usage ratios depend on the recorded zone."""
    tables = options.tables(spark, data_dir)
    return zones.check_site_zones(tables["sites"], tables["zones"])


def irrigation_eto_response(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Regress the irrigation usage-to-allocation ratio on evapotranspiration for each zone group."""
    screened_usage = usage_plausibility(spark, data_dir, options)
    return fit_irrigation_response(
        screened_usage, zone_nearest_station(spark, data_dir, options)
    )
