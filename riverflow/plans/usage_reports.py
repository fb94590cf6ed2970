"""Water allocation and usage reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions import dates
from riverflow.functions.numeric import mask_nonpositive, coalesce_zero
from riverflow.operators.ranking import rank_descending
from riverflow.operators.regression import fit_line
from riverflow.plans.catchments import fan_out_to_sites
from riverflow.plans.sites import ZONE_KEY
from riverflow.plans.usage import zone_level


def _water_year() -> Column:
    return dates.water_year("month_end").alias("water_year")


def _sums_or_zero(*names: str) -> list[Column]:
    return [coalesce_zero(F.sum(name)).alias(name) for name in names]


def sum_upstream_allocation(
    allocation: DataFrame, upstream_waps: DataFrame
) -> DataFrame:
    """Sum the allocation upstream of each site by water year and use, before and after restrictions."""
    volume_sums = _sums_or_zero("allocation", "restr_allo")
    yearly_allocation = allocation.groupBy("wap", _water_year(), "water_use").agg(
        *volume_sums
    )
    by_site = fan_out_to_sites(yearly_allocation, upstream_waps).groupBy(
        "flow_site", "water_year", "water_use"
    )
    return by_site.agg(F.count("*").alias("n_waps"), *volume_sums)


def summarise_zone_usage(imputed_usage: DataFrame) -> DataFrame:
    """Summarise yearly allocation, usage and measured share at the zone, zone group and overall levels."""
    volume_sums = _sums_or_zero("restr_allo", "used_volume", "measured")
    # Each point belongs to one zone, so after pre-aggregating, row counts are distinct point counts at every level.
    wap_totals = (
        imputed_usage.withColumn(
            "measured", F.when(~F.col("imputed"), F.col("used_volume"))
        )
        .groupBy("wap", *ZONE_KEY, _water_year())
        .agg(*volume_sums)
    )
    grouping_sets = [
        [*ZONE_KEY, "water_year"],
        ["zone_group", "water_year"],
        ["water_year"],
    ]
    level_totals = wap_totals.groupingSets(grouping_sets, *ZONE_KEY, "water_year").agg(
        zone_level().alias("report_level"), F.count("*").alias("n_waps"), *volume_sums
    )
    measured_share = F.try_divide("measured", "used_volume").alias("measured_share")
    return level_totals.select(
        "report_level",
        *ZONE_KEY,
        "water_year",
        "n_waps",
        "restr_allo",
        "used_volume",
        measured_share
    )


def rank_exceedances(ledger: DataFrame, sites: DataFrame) -> DataFrame:
    """Find points whose reported usage exceeded allocation, ranked by excess within each zone group and water year."""
    volume_cols = ("restr_allo", "used_volume")
    exceedances = (
        ledger.withColumns({name: mask_nonpositive(name) for name in volume_cols})
        .groupBy("wap", _water_year())
        .agg(*_sums_or_zero(*volume_cols))
        .filter(F.col("used_volume") > F.col("restr_allo"))
        .join(sites.select(F.col("site_id").alias("wap"), "zone_group"), "wap", "left")
        .select("wap", "water_year", "zone_group", *volume_cols)
        .withColumn("excess", F.col("used_volume") - F.col("restr_allo"))
    )
    ranked = rank_descending(
        exceedances, ["zone_group", "water_year"], "excess", "excess_rank"
    )
    return ranked.withColumn("excess_rank", F.col("excess_rank").cast("int"))


def volume_balance(daily_rates: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Reconcile each abstraction point's yearly volume from interpolated daily rates with its monthly estimates.

    ``bridged_m3`` is the volume interpolated across the ``bridged_months``, which have no monthly estimate.
    """
    interpolated_volumes = daily_rates.groupBy(
        "wap", F.last_day("obs_date").alias("month_end")
    ).agg((F.sum("usage_rate") * dates.SECONDS_PER_DAY).alias("daily_m3"))
    monthly_volumes = interpolated_volumes.join(
        monthly_rates, ["wap", "month_end"], "left"
    ).withColumns(
        {
            "monthly_m3": dates.rate_to_volume("usage_rate", "month_end"),
            "bridged_m3": F.when(F.isnull("usage_rate"), F.col("daily_m3")),
        }
    )
    return monthly_volumes.groupBy("wap", _water_year()).agg(
        *_sums_or_zero("daily_m3", "monthly_m3", "bridged_m3"),
        F.count("bridged_m3").cast("int").alias("bridged_months")
    )


def fit_irrigation_response(
    screened: DataFrame, zone_eto: DataFrame, min_obs: int = 8
) -> DataFrame:
    """Fit a linear regression of the irrigation usage-to-allocation ratio on ``eto_mm`` for each zone group."""
    irrigation = screened.filter(
        F.col("plausible") & (F.col("water_use") == "irrigation")
    )
    return fit_line(
        irrigation.join(zone_eto, [*ZONE_KEY, "month_end"]),
        ["zone_group"],
        "eto_mm",
        "month_ratio",
        min_obs,
    )
