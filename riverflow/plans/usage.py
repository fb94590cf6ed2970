"""Monthly water usage, with missing or implausible volumes imputed from allocation.

Plausible reported volumes give a mean usage-to-allocation ratio for each zone, water use and month of
year. All other volumes are imputed by multiplying their allocation by that ratio.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions import dates
from riverflow.functions.numeric import finite, is_finite, coalesce_zero
from riverflow.functions.text import recode
from riverflow.operators.relational import salted_join
from riverflow.plans.sites import ZONE_KEY
from riverflow.runtime import materialise, repartition_by_keys
from riverflow.settings import Plausibility, Settings

# These water uses have too few meters individually, so they are pooled when computing ratios.
POOLED_USES = {"industrial": "other", "municipal": "other"}

ROW_KEY = ("wap", "source_use", "month_end")
SEASON_KEY = ("water_use", "month_of_year")


def select_sites_in_upstream_groups(
    sites: DataFrame, upstream_waps: DataFrame
) -> DataFrame:
    """Return all sites in zone groups with an upstream abstraction point, as ratios are computed over whole groups."""
    return sites.join(
        upstream_waps.select("zone_group").distinct(), "zone_group", "left_semi"
    )


def is_plausible(limits: Plausibility) -> Column:
    """Return whether ``year_ratio`` and ``month_ratio`` are within the limits, or false if either is null."""
    within_limits = F.col("year_ratio").between(limits.year_min, limits.year_max) & (
        F.col("month_ratio") >= limits.month_min
    )
    return F.coalesce(within_limits, F.lit(False))


def screen_usage(
    ledger: DataFrame, sites: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add the zone, usage ratios and a ``plausible`` flag to the ledger.

    Only months in the study period with a positive allocation and a known abstraction point are kept.
    """
    allocated = ledger.filter(
        settings.period.whole_months().contains("month_end")
        & is_finite("restr_allo")
        & (F.col("restr_allo") > 0)
    )
    monthly_usage = allocated.join(
        sites.select(F.col("site_id").alias("wap"), *ZONE_KEY), "wap"
    ).select(
        "wap",
        F.col("water_use").alias("source_use"),
        "month_end",
        recode("water_use", POOLED_USES).alias("water_use"),
        *ZONE_KEY,
        dates.water_year("month_end").alias("water_year"),
        "restr_allo",
        finite("used_volume").alias("used_volume"),
    )
    year_window = Window.partitionBy("wap", "water_use", "water_year")
    ratios = {
        "month_ratio": F.col("used_volume") / F.col("restr_allo"),
        "year_ratio": coalesce_zero(F.sum("used_volume").over(year_window))
        / F.sum("restr_allo").over(year_window),
    }
    return monthly_usage.withColumns(ratios).withColumn(
        "plausible", is_plausible(settings.plausibility)
    )


def _aggregate_zone_ratios(screened: DataFrame) -> DataFrame:
    """Sum (``total``) and count (``n_rows``) plausible ratios for every zone, use and month of year in the input."""
    plausible_ratio = F.when(F.col("plausible"), F.col("month_ratio"))
    by_zone_season = screened.groupBy(
        *ZONE_KEY, "water_use", F.month("month_end").alias("month_of_year")
    )
    return by_zone_season.agg(
        F.sum(plausible_ratio).alias("total"), F.count(plausible_ratio).alias("n_rows")
    )


def _pooled_mean() -> Column:
    return F.try_divide(F.sum("total"), F.sum("n_rows"))


def zone_level() -> Column:
    """Label the level of a grouping sets aggregation over the zone columns as ``zone``, ``group`` or ``overall``."""
    group_rolled_up, zone_rolled_up = (F.grouping(name) == 1 for name in ZONE_KEY)
    return (
        F.when(group_rolled_up, "overall")
        .when(zone_rolled_up, "group")
        .otherwise("zone")
    )


def mean_ratios(screened: DataFrame) -> DataFrame:
    """Compute the mean plausible ratio by use and month of year at the zone, zone group and overall levels."""
    level_ratios = (
        _aggregate_zone_ratios(screened.filter("plausible"))
        .groupingSets(
            [[*ZONE_KEY, *SEASON_KEY], ["zone_group", *SEASON_KEY], [*SEASON_KEY]],
            *ZONE_KEY,
            *SEASON_KEY,
        )
        .agg(
            zone_level().alias("ratio_level"),
            _pooled_mean().alias("ratio"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    level = F.col("ratio_level")
    has_level_keys = (level == "overall") | F.isnotnull("zone_group") & (
        (level == "group") | F.isnotnull("zone_name")
    )
    return level_ratios.filter(has_level_keys).select(
        "ratio_level", *ZONE_KEY, *SEASON_KEY, "ratio", "n_rows"
    )


def fallback_ratios(screened: DataFrame) -> DataFrame:
    """Return the mean ``ratio`` per zone, use and month of year, falling back to the group, then the overall mean."""
    zone_totals = materialise(_aggregate_zone_ratios(screened), "ratio-tallies")
    group_means = zone_totals.groupBy("zone_group", *SEASON_KEY).agg(
        _pooled_mean().alias("group")
    )
    overall_means = zone_totals.groupBy(*SEASON_KEY).agg(
        _pooled_mean().alias("overall")
    )
    levels = ("zone", "group", "overall")
    ratio_level = F.coalesce(
        *(F.when(F.isnotnull(level), level) for level in levels), F.lit("none")
    )
    return (
        zone_totals.dropna(subset=ZONE_KEY)
        .withColumn("zone", F.try_divide("total", "n_rows"))
        .join(group_means, ["zone_group", *SEASON_KEY], "left")
        .join(overall_means, [*SEASON_KEY], "left")
        .select(
            *ZONE_KEY,
            *SEASON_KEY,
            F.coalesce(*levels).alias("ratio"),
            ratio_level.alias("ratio_level"),
        )
    )


def impute_from_ratios(screened: DataFrame, ratios: DataFrame) -> DataFrame:
    """Replace missing or implausible volumes with allocation times the zone's ratio, or null if there is no ratio."""
    estimated_volume = F.col("restr_allo") * F.col("ratio")
    return (
        screened.withColumn("month_of_year", F.month("month_end"))
        .join(ratios, [*ZONE_KEY, *SEASON_KEY], "left")
        .select(
            *ROW_KEY,
            "water_use",
            *ZONE_KEY,
            "restr_allo",
            "ratio",
            F.coalesce("ratio_level", F.lit("none")).alias("ratio_level"),
            (~F.col("plausible")).alias("imputed"),
            F.when(F.col("plausible"), F.col("used_volume"))
            .otherwise(estimated_volume)
            .alias("used_volume"),
        )
    )


def estimate_leave_one_out(screened: DataFrame) -> DataFrame:
    """Compute ``estimated_volume`` for each plausible row, holding out all data from its abstraction point."""
    plausible_usage = materialise(
        screened.filter("plausible").withColumn("month_of_year", F.month("month_end")),
        "plausible",
    )
    # Decimal sums are exact, so subtracting a point's own ratios from a total leaves no rounding error.
    wap_totals = plausible_usage.groupBy("wap", *ZONE_KEY, *SEASON_KEY).agg(
        F.sum(F.col("month_ratio").cast("decimal(38, 15)")).alias("total"),
        F.count("*").alias("n_rows"),
    )
    with_means = wap_totals = materialise(wap_totals, "own-ratios")
    levels = {
        "zone": [*ZONE_KEY, *SEASON_KEY],
        "group": ["zone_group", *SEASON_KEY],
        "overall": [*SEASON_KEY],
    }
    for level, keys in levels.items():
        level_totals = wap_totals.groupBy(*keys).agg(
            F.sum("total").alias("all_total"), F.sum("n_rows").alias("all_rows")
        )
        leave_one_out_mean = F.try_divide(
            (F.col("all_total") - F.col("total")).cast("double"),
            F.col("all_rows") - F.col("n_rows"),
        )
        joined = salted_join(with_means, materialise(level_totals, level), keys, "left")
        with_means = joined.select(*with_means.columns, leave_one_out_mean.alias(level))
    has_zone = F.isnotnull("zone_group") & F.isnotnull("zone_name")
    ratio_level = F.coalesce(
        *(F.when(has_zone & F.isnotnull(level), level) for level in levels),
        F.lit("none"),
    )
    ratio = F.when(has_zone, F.coalesce(*levels))
    ratios = with_means.select(
        "wap", *SEASON_KEY, ratio_level.alias("ratio_level"), ratio.alias("ratio")
    )
    estimated_volume = (F.col("restr_allo") * F.col("ratio")).alias("estimated_volume")
    return plausible_usage.join(ratios, ["wap", *SEASON_KEY]).select(
        *ROW_KEY, "water_use", "used_volume", "ratio_level", estimated_volume
    )


def summarise_estimate_errors(estimates: DataFrame) -> DataFrame:
    """Compute the bias and mean absolute error of :func:`estimate_leave_one_out` by use and ratio level."""
    error = F.col("estimated_volume") - F.col("used_volume")
    return estimates.groupBy("water_use", "ratio_level").agg(
        F.count("*").alias("n_rows"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
    )


def screen_and_impute_usage(
    ledger: DataFrame, sites: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Screen the ledger rows for ``sites`` and impute volumes using ratios computed from the same rows."""
    screened = materialise(
        screen_usage(ledger, sites, settings).drop("water_year", "year_ratio"),
        "screened-usage",
    )
    return impute_from_ratios(screened, fallback_ratios(screened))


def wap_monthly_totals(imputed_usage: DataFrame) -> DataFrame:
    """Return total ``used_volume``, mean ``usage_rate`` and ``n_imputed`` across uses, per point and month."""
    total_volume = coalesce_zero(F.sum("used_volume"))
    # The downstream curve-fitting windows reuse this partitioning, which avoids a second shuffle.
    return (
        repartition_by_keys(imputed_usage, "wap")
        .groupBy("wap", "month_end")
        .agg(
            total_volume.alias("used_volume"),
            dates.volume_to_rate(total_volume, "month_end").alias("usage_rate"),
            F.count_if("imputed").alias("n_imputed"),
        )
    )


def monthly_rates(imputed_usage: DataFrame) -> DataFrame:
    """Return the mean ``usage_rate`` per abstraction point and month."""
    return wap_monthly_totals(imputed_usage).select("wap", "month_end", "usage_rate")
