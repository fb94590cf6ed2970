"""Queries on the raw archive and the other input tables."""

from pyspark.sql import DataFrame, SparkSession

from riverflow.jobs.archive import refresh_catalogue
from riverflow.jobs.inputs import (
    export_features,
    export_layers,
    import_features,
    validate_inputs,
)
from riverflow.plans import archive
from riverflow.plans.datasets import RECORDED_FLOW, filter_by_dataset_codes, scan_series
from riverflow.queries import Options
from riverflow.runtime import materialise


def series_extract(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the requested sites' raw recorder and gauging flows, and export them as CSV sorted by site and date."""
    tables = options.tables(spark, data_dir)
    sites = tables["site_list"].select("site")
    extract = scan_series(
        tables["daily_values"], tables["dataset_types"], sites, options.settings.period
    )
    extract = materialise(extract, "extract")
    options.run(spark, data_dir).save_csv(
        "series_extract", extract.orderBy("site_id", "obs_date")
    )
    return extract


def series_summary_refresh(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Refresh a stored copy of the series catalogue from the current readings and return it."""
    return refresh_catalogue(options.run(spark, data_dir))


def approx_flow_percentiles(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute approximate low, median and high flow percentiles for each recorder series."""
    tables = options.tables(spark, data_dir)
    return archive.sketch_percentiles(
        filter_by_dataset_codes(
            tables["daily_values"], tables["dataset_types"], RECORDED_FLOW
        )
    )


def approx_archive_coverage(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Estimate distinct site and site-day counts per dataset and water year to show data availability."""
    return archive.sketch_coverage(options.tables(spark, data_dir)["daily_values"])


def input_validation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Count the input rows that fail each check and save those rows by run date."""
    return validate_inputs(options.run(spark, data_dir))


def geometry_layer_export(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Export sites, reaches, unit catchments and zones as map layers and return each feature's vertex count and bounds."""
    return export_layers(options.run(spark, data_dir))


def geometry_exchange(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Round-trip sites, reaches, unit catchments and zones through WKT and measure the reimported geometries."""
    run = options.run(spark, data_dir)
    _, features = import_features(run, export_features(run))
    return features.drop("problem")
