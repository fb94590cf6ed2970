"""Queries on daily takes, natural flow and derived statistics."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riverflow.jobs.naturalisation import (
    NaturalisationJob,
    compare_with_earlier_run,
    describe_sheets,
    export_sheets,
    run_natural_flow,
)
from riverflow.operators.curves import count_days
from riverflow.plans import consents, flow_reports, regional, rivers, usage_reports
from riverflow.plans.naturalisation import (
    Naturalisation,
    site_daily_rates,
    wap_daily_rates,
)
from riverflow.queries import Options
from riverflow.queries.climate import zone_nearest_station
from riverflow.runtime import materialise, run_concurrently

# Nearly all late-arriving readings are received within this time after a period ends.
SETTLING_TIME = timedelta(days=366)


def _build_naturalisation(
    spark: SparkSession, data_dir: str, options: Options
) -> Naturalisation:
    return Naturalisation(options.tables(spark, data_dir), options.settings)


def natural_flow(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Run the main job to estimate each requested site's daily flow without upstream abstraction."""
    return run_natural_flow(options.run(spark, data_dir)).rows()


def natural_flow_from_meters(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute natural flow with takes estimated from consents, restrictions and meters instead of the permit ledger."""
    settings = replace(options.settings, usage_from_meters=True)
    return Naturalisation(options.tables(spark, data_dir), settings).natural_flow()


def natural_flow_wide_export(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Export natural flow to wide-format sheets, one column per site and measure, and return the exported values.

    If ``options.results`` is set, flows come from the main job's stages there, so completed stages are reused.
    """
    run = options.run(spark, data_dir)
    study = _build_naturalisation(spark, data_dir, options)
    if options.results:
        return export_sheets(run, run_natural_flow(run).rows())
    return export_sheets(run, study.natural_flow(), study.flows.sites_with_flow())


def saved_run_sheets(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Write the daily and natural flow sheets from the main job's saved stages and summarise each column.

    The run date defaults to the end of the period plus ``SETTLING_TIME``.
    """
    run_options = replace(
        options,
        run_date=options.run_date or options.settings.period.end + SETTLING_TIME,
    )
    return describe_sheets(NaturalisationJob(run_options.run(spark, data_dir)).sheets)


def wap_daily_rate(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the smoothed daily take rate of each abstraction point upstream of a requested site."""
    study = _build_naturalisation(spark, data_dir, options)
    return wap_daily_rates(study.monthly_rates, study.upstream_waps, options.settings)


def site_usage_rate(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the total daily take upstream of each requested site and export it as CSV."""
    curves = _build_naturalisation(spark, data_dir, options).site_curves
    rates = site_daily_rates(curves)
    options.run(spark, data_dir).save_csv(
        "site_usage_rate", rates, n_rows=count_days(curves)
    )
    return rates


def site_usage_zero_filled(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the total daily take upstream of each requested site, zero-filling months without allocation."""
    settings = replace(options.settings, zero_fill_months=True)
    return site_daily_rates(
        Naturalisation(options.tables(spark, data_dir), settings).site_curves
    ).drop("n_waps")


def usage_volume_balance(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the volume difference between the daily take curves and the monthly estimates."""
    study = _build_naturalisation(spark, data_dir, options)
    monthly_rates = materialise(study.monthly_rates, "monthly-rates")
    return usage_reports.volume_balance(
        wap_daily_rates(monthly_rates, study.upstream_waps, options.settings),
        monthly_rates,
    )


def flow_duration_curves(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute each site's observed and natural flows at given exceedance probabilities."""
    return flow_reports.duration_curves(
        _build_naturalisation(spark, data_dir, options).natural_flow()
    )


def annual_low_flows(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute observed and natural seven-day annual low flows and their long-term means."""
    return flow_reports.low_flows(
        _build_naturalisation(spark, data_dir, options).natural_flow()
    )


def low_flow_spells(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Find spells below the natural mean annual low flow and count the days caused by abstraction."""
    return flow_reports.spells_below_low_flow(
        _build_naturalisation(spark, data_dir, options).natural_flow()
    )


def abstraction_pressure(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the fraction of each river's natural flow abstracted per month."""
    return flow_reports.monthly_pressure(
        _build_naturalisation(spark, data_dir, options).natural_flow()
    )


def allocation_pressure(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the consented upstream rate per site and water year as a fraction of natural mean annual low flow."""
    study = _build_naturalisation(spark, data_dir, options)
    natural_flows = study.natural_flow()
    allocation = consents.allocation_series(study.tables["consents"], options.settings)
    return flow_reports.allocation_against_low_flow(
        natural_flows, allocation, study.upstream_waps
    )


def full_allocation_flow(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute each site's residual daily flow assuming every upstream consent takes its full permitted rate."""
    study = _build_naturalisation(spark, data_dir, options)
    settings = options.settings
    natural_flows = study.natural_flow()
    tables = study.tables
    permitted_rates = consents.compute_permitted_rates(
        tables["consents"], tables["restrictions"], study.upstream_waps, settings
    )
    return flow_reports.under_full_allocation(
        natural_flows, permitted_rates, settings.period
    )


def flow_trends(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute long-term observed and natural flow trends to distinguish abstraction effects from natural decline."""
    return flow_reports.seasonal_trends(
        _build_naturalisation(spark, data_dir, options).natural_flow()
    )


def ungauged_reach_flows(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Estimate each reach's natural mean and low flow by scaling a flow site's values by the catchment area ratio."""
    study = _build_naturalisation(spark, data_dir, options)
    reaches = study.tables["reaches"]
    unit_catchments = study.tables["unit_catchments"]
    natural_flows, areas = run_concurrently(
        spark,
        study.natural_flow,
        lambda: materialise(rivers.catchment_areas(reaches, unit_catchments), "areas"),
    )
    site_means = flow_reports.long_term_means(natural_flows)
    return regional.transfer_to_reaches(
        site_means, study.catchments.site_reaches(), areas, reaches
    )


def catchment_runoff_eto(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return each catchment's monthly natural runoff depth and areal evapotranspiration."""
    study = _build_naturalisation(spark, data_dir, options)
    delineation = study.catchments.delineation()
    natural_flows, overlay, zone_eto = run_concurrently(
        spark,
        study.natural_flow,
        lambda: materialise(
            regional.overlay_zones(
                delineation, study.tables["zones"], options.settings
            ),
            "overlay",
        ),
        lambda: zone_nearest_station(spark, data_dir, options),
    )
    return regional.runoff_beside_eto(
        natural_flows, delineation.sizes(), overlay, zone_eto
    )


def river_gains(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the natural flow gain or loss between each site and the sites immediately upstream."""
    study = _build_naturalisation(spark, data_dir, options)
    return flow_reports.monthly_gains(study.natural_flow(), study.catchments.nesting())


def run_comparison(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compare two saved runs to show how readings that arrived after the period ended changed natural flow."""
    return compare_with_earlier_run(
        options.run(spark, data_dir), options.settings.period.end + timedelta(1)
    )
