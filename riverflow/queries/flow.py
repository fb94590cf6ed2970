"""Queries on recorders, regressions and estimated flow."""

from pyspark.sql import DataFrame, SparkSession

from riverflow.jobs.naturalisation import run_flow_estimates
from riverflow.plans import flow, regimes
from riverflow.plans.flow import FlowEstimation
from riverflow.plans.recorders import Recorders
from riverflow.queries import Options
from riverflow.sources.text_files import read_csv


def _build_recorders(spark: SparkSession, data_dir: str, options: Options) -> Recorders:
    return Recorders(options.tables(spark, data_dir), options.settings)


def _build_flow_estimation(
    spark: SparkSession, data_dir: str, options: Options
) -> FlowEstimation:
    return FlowEstimation(options.tables(spark, data_dir), options.settings)


def flow_estimates(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return recorded or regression-estimated daily flow at each requested site (third stage of the main job)."""
    return run_flow_estimates(options.run(spark, data_dir)).rows()


def recorder_catalogue(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the selected recorder series for each site that has one covering the study period."""
    return _build_recorders(spark, data_dir, options).catalogue


def recorder_gap_fill(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return daily recorder flows with short gaps filled, excluding recorders with longer gaps."""
    return _build_recorders(spark, data_dir, options).completed()


def recorder_patched_flows(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return daily flows for all recorders, including incomplete ones, with each gap filled up to the limit."""
    return _build_recorders(spark, data_dir, options).patched()


def recorder_gaps(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """List the gaps in recorders covering the study period, to show what is filled and why some recorders are dropped."""
    return _build_recorders(spark, data_dir, options).gaps()


def recorder_flatlines(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Find runs of identical positive flow readings, which can indicate a stuck sensor."""
    return _build_recorders(spark, data_dir, options).flatlines()


def recorder_infill(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the dropped recorders' flows with missing days imputed from the best nearby complete recorder."""
    return flow.infill_recorders(_build_recorders(spark, data_dir, options))


def nearby_recorders(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Find nearby recorders for each requested site without its own recorder."""
    return _build_flow_estimation(spark, data_dir, options).nearby_recorders()


def gauging_pairs(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Build the regression input by joining each gauging to the same-day flow at each nearby recorder."""
    return _build_flow_estimation(spark, data_dir, options).gauging_pairs()


def flow_fits_one(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Fit a log-log regression of each gauged site on each nearby recorder."""
    return _build_flow_estimation(spark, data_dir, options).fits_one()


def flow_fits_two(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Fit a log-log regression of each gauged site on each pair of nearby recorders."""
    return _build_flow_estimation(spark, data_dir, options).fits_two()


def flow_models(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the best regression model for each gauged site and save the models as a CSV report."""
    models = _build_flow_estimation(spark, data_dir, options).models()
    options.run(spark, data_dir).save_csv("flow_models", flow.models_to_report(models))
    return models


def flow_model_validation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Evaluate each site's regression by leave-one-out cross-validation on its gaugings."""
    return _build_flow_estimation(spark, data_dir, options).validation()


def flow_model_extrapolation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Count the days on which each site's estimated flow is outside the range of the gaugings used in the fit."""
    return _build_flow_estimation(spark, data_dir, options).extrapolation()


def flow_site_status(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return each listed site's flow source, or the reason it has none, and save the result by run date."""
    status = _build_flow_estimation(spark, data_dir, options).site_status()
    return options.run(spark, data_dir).save_table("flow_site_status", status)


def flow_from_saved_models(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Save and reload the regression report, then predict flows after the study period without refitting."""
    estimation = _build_flow_estimation(spark, data_dir, options)
    report_path = options.run(spark, data_dir).save_csv(
        "flow_models", flow.models_to_report(estimation.models())
    )
    return flow.extend_flows(
        flow.models_from_report(read_csv(spark, report_path, flow.REPORT_SCHEMA)),
        estimation.recorders,
    )


def series_baseflow(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return each complete recorder's flow with its baseflow, the component not due to storm runoff."""
    return regimes.separate_baseflow(recorder_gap_fill(spark, data_dir, options))


def flow_regime_clusters(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Cluster recorders by seasonal flow pattern and save each cluster's mean profile by run date."""
    clusters = regimes.cluster_regimes(recorder_gap_fill(spark, data_dir, options))
    options.run(spark, data_dir).save_table(
        "flow_regimes", regimes.mean_profiles(clusters)
    )
    return clusters
