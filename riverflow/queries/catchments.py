"""Queries on sites, the river network and catchments."""

from pyspark.sql import DataFrame, SparkSession

from riverflow.jobs.naturalisation import run_upstream_takes, save_delineation
from riverflow.plans import regional, rivers
from riverflow.plans.catchments import Catchments, describe_outlines
from riverflow.plans.sites import locate_sites
from riverflow.queries import Options


def _build_catchments(
    spark: SparkSession, data_dir: str, options: Options
) -> Catchments:
    return Catchments(options.tables(spark, data_dir), options.settings)


def upstream_takes(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the active consents upstream of each requested site (first stage of the main job)."""
    return run_upstream_takes(options.run(spark, data_dir)).rows()


def flow_site_points(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return each listed site's lookup status and coordinates, and save the located sites as a point layer."""
    run = options.run(spark, data_dir).with_filed_sites()
    listed_sites = locate_sites(run.tables["site_list"], run.tables["sites"])
    run.save_layer("flow_sites", listed_sites.dropna(subset="x"))
    return listed_sites


def site_reach_snap(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Snap each requested site to the nearest river reach, if one is within the snap tolerance."""
    return _build_catchments(spark, data_dir, options).site_reaches()


def upstream_reaches(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return all reaches that drain to each requested site."""
    return _build_catchments(spark, data_dir, options).upstream_reaches()


def catchment_delineation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the size and bounds of each requested site's catchment and save its polygons as a layer."""
    catchments = _build_catchments(spark, data_dir, options)
    run = options.run(spark, data_dir)
    run.store("catchment_delineation").write(
        run.run_date, lambda output: save_delineation(output, catchments)
    )
    return catchments.extents()


def catchment_outlines(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return each catchment's outline as WKT, with its part and hole counts, area and perimeter."""
    return describe_outlines(_build_catchments(spark, data_dir, options).outlines())


def catchment_zone_overlay(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the overlap between each requested site's catchment and each allocation zone."""
    catchments = _build_catchments(spark, data_dir, options)
    return regional.overlay_zones(
        catchments.delineation(), catchments.tables["zones"], options.settings
    )


def wap_unit_catchments(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the unit catchments that contain each consented abstraction point."""
    return (
        _build_catchments(spark, data_dir, options)
        .wap_units()
        .select("wap", "reach_id")
        .distinct()
    )


def upstream_waps(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the abstraction points upstream of each requested site and save them as a point layer."""
    waps = _build_catchments(spark, data_dir, options).upstream_waps()
    return (
        options.run(spark, data_dir)
        .save_layer("upstream_waps", waps)
        .features.drop("geometry")
    )


def site_nesting(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return each requested site's next downstream requested site and the count of those upstream."""
    return _build_catchments(spark, data_dir, options).nesting().drop("reach_id")


def sites_without_catchment(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the listed sites that cannot be delineated, with the reason. No takes are added to their flow."""
    return _build_catchments(spark, data_dir, options).undelineated()


def reach_outlets(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Trace each reach downstream to an outlet, a broken link or a cycle."""
    return rivers.trace_outlets(options.tables(spark, data_dir)["reaches"])


def reach_accumulation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Accumulate the upstream reaches, area and abstraction points for every reach, gauged or ungauged."""
    tables = options.tables(spark, data_dir)
    wap_units = Catchments(tables, options.settings).wap_units()
    return rivers.accumulate_reaches(
        tables["reaches"], tables["unit_catchments"], wap_units
    )
