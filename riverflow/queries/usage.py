"""Queries on consents, allocation and monthly usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riverflow.jobs.naturalisation import run_usage_estimates
from riverflow.jobs.usage import (
    backtest_ratio_model,
    run_usage_from_meters,
    cross_validate_usage_estimates,
)
from riverflow.plans import consents, usage, usage_reports
from riverflow.plans.catchments import Catchments
from riverflow.queries import Options

HELD_OUT_YEARS = 2


def _build_imputed_usage(
    spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    tables = options.tables(spark, data_dir)
    return usage.screen_and_impute_usage(
        tables["usage_monthly"], tables["sites"], options.settings
    )


def consents_in_force(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the consents that were active at any time during the study period."""
    return consents.select_consents(
        options.tables(spark, data_dir)["consents"], options.settings
    )


def allocation_monthly(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the consented volume per abstraction point, use and month."""
    return consents.allocation_series(
        options.tables(spark, data_dir)["consents"], options.settings
    )


def restricted_allocation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return monthly allocation before and after low-flow restrictions."""
    tables = options.tables(spark, data_dir)
    return consents.restrict_allocation(
        tables["consents"], tables["restrictions"], options.settings
    )


def restriction_spells(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Find each consent's contiguous restriction periods, a measure of supply reliability."""
    return consents.find_restriction_spells(
        options.tables(spark, data_dir)["restrictions"]
    )


def metered_usage(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return metered volume and restricted allocation per abstraction point, use and month."""
    return consents.build_metered_ledger(
        options.tables(spark, data_dir), options.settings
    )


def usage_plausibility(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Check the plausibility of reported monthly volumes against allocation."""
    tables = options.tables(spark, data_dir)
    return usage.screen_usage(
        tables["usage_monthly"], tables["sites"], options.settings
    )


def usage_ratio_levels(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the mean usage-to-allocation ratio by zone, by zone group and overall."""
    return usage.mean_ratios(usage_plausibility(spark, data_dir, options))


def usage_ratios(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compute the ratios for imputing missing usage per zone, use and month of year, and save them by run date."""
    ratios = usage.fallback_ratios(usage_plausibility(spark, data_dir, options))
    return options.run(spark, data_dir).save_table("usage_ratios", ratios)


def usage_imputed(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return region-wide monthly usage, imputing volumes that fail screening, and save it by run date."""
    return options.run(spark, data_dir).save_table(
        "completed_usage", _build_imputed_usage(spark, data_dir, options)
    )


def usage_estimates(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return monthly take rates in the zone groups upstream of the requested sites (second stage of the main job)."""
    return run_usage_estimates(options.run(spark, data_dir)).rows()


def usage_from_meters(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Estimate region-wide monthly take rates from consents and meters instead of the permit ledger."""
    return run_usage_from_meters(options.run(spark, data_dir)).rows()


def usage_ratio_model(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Backtest the usage ratio model on the last two water years against actual ratios and a seasonal mean baseline."""
    train_until = date(options.settings.period.end.year - HELD_OUT_YEARS, 6, 30)
    return backtest_ratio_model(options.run(spark, data_dir), train_until)


def usage_estimate_validation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Compare each plausible volume with its leave-one-point-out estimate and save the errors by run date."""
    return cross_validate_usage_estimates(options.run(spark, data_dir))


def catchment_allocation(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Sum the allocation upstream of each requested site by water year and use."""
    waps = Catchments(options.tables(spark, data_dir), options.settings).upstream_waps()
    return usage_reports.sum_upstream_allocation(
        restricted_allocation(spark, data_dir, options), waps
    )


def zone_water_use(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Summarise annual water use by zone, zone group and region."""
    return usage_reports.summarise_zone_usage(
        _build_imputed_usage(spark, data_dir, options)
    )


def usage_exceedance(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Return the abstraction points whose reported usage exceeded allocation in a water year, ranked per zone group."""
    tables = options.tables(spark, data_dir)
    return usage_reports.rank_exceedances(tables["usage_monthly"], tables["sites"])
