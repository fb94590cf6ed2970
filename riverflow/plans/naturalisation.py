"""Flow naturalisation: estimate river flow in the absence of upstream abstraction."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions import dates
from riverflow.functions.numeric import coalesce_zero
from riverflow.operators import curves
from riverflow.plans import usage
from riverflow.plans.catchments import Catchments
from riverflow.plans.consents import get_usage_ledger
from riverflow.plans.flow import FlowEstimation
from riverflow.runtime import materialise, repartition_by_keys, run_concurrently
from riverflow.settings import Settings
from riverflow.sources.tables import Tables


def zero_fill_months(rates: DataFrame) -> DataFrame:
    """Fill missing months between each abstraction point's first and last month with a rate of 0."""
    month = dates.month_index("month_end")
    n_missing = (
        F.lead(month).over(Window.partitionBy("wap").orderBy("month_end")) - month - 1
    )
    return (
        rates.withColumn("n_missing", coalesce_zero(n_missing))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "n_missing")))
        .select(
            "wap",
            dates.month_end(month + F.col("step")).alias("month_end"),
            F.when(F.col("step") == 0, F.col("usage_rate"))
            .otherwise(0.0)
            .alias("usage_rate"),
        )
    )


def _take_curves(
    rates: DataFrame, upstream_waps: DataFrame, settings: Settings
) -> DataFrame:
    upstream_rates = repartition_by_keys(
        rates.join(upstream_waps, "wap", "left_semi"), "wap"
    )
    monthly_rates = (
        zero_fill_months(upstream_rates)
        if settings.zero_fill_months
        else upstream_rates
    )
    return curves.fit_pchip_segments(
        curves.build_monthly_knots(monthly_rates, "wap", "usage_rate"),
        "wap",
        "usage_rate",
    )


def wap_daily_rates(
    rates: DataFrame, upstream_waps: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Interpolate the monthly rates of upstream abstraction points to a daily ``usage_rate`` using PCHIP."""
    return curves.evaluate_pchip_daily(
        _take_curves(rates, upstream_waps, settings), "wap", "usage_rate"
    )


def site_take_curves(
    rates: DataFrame, upstream_waps: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Sum the abstraction curves of the ``n_waps`` points upstream of each site, with one row per site and month."""
    return curves.sum_curves(
        _take_curves(rates, upstream_waps, settings),
        upstream_waps,
        "wap",
        "flow_site",
        "n_waps",
    )


def site_daily_rates(site_curves: DataFrame) -> DataFrame:
    """Return the total daily abstraction rate upstream of each site and the number of contributing points."""
    daily_rates = curves.evaluate_curves_daily(
        repartition_by_keys(site_curves, "flow_site"), "usage_rate"
    )
    return daily_rates.select("flow_site", "obs_date", "usage_rate", "n_waps")


def naturalise(
    flows: DataFrame, site_curves: DataFrame, by_date: bool = False
) -> DataFrame:
    """Add the upstream ``usage_rate`` (0 if missing) and ``natural_flow`` columns to daily flows.

    The result is partitioned by site, or range-partitioned by date if ``by_date`` is true.
    """
    join_curves = curves.curves_in_date_ranges if by_date else curves.curves_on_days
    with_usage = join_curves(flows, site_curves, "flow_site", "usage_rate").fillna(
        {"usage_rate": 0.0}
    )
    return with_usage.withColumn("natural_flow", F.col("flow") + F.col("usage_rate"))


class Naturalisation:
    """End-to-end pipeline from input tables to natural flow, for interactive analysis.

    :func:`riverflow.jobs.naturalisation.run_natural_flow` runs the same steps and saves the output of each.
    """

    def __init__(self, tables: Tables, settings: Settings = Settings()) -> None:
        self.tables = tables
        self.settings = settings
        self.catchments = Catchments(tables, settings)
        self.flows = FlowEstimation(tables, settings)

    @cached_property
    def upstream_waps(self) -> DataFrame:
        """The abstraction points upstream of each site."""
        return materialise(self.catchments.upstream_waps(), "upstream-waps")

    @cached_property
    def monthly_rates(self) -> DataFrame:
        """The estimated monthly rates of all abstraction points in zone groups that contain an upstream point."""
        group_sites = usage.select_sites_in_upstream_groups(
            self.tables["sites"], self.upstream_waps
        )
        ledger = get_usage_ledger(self.tables, self.settings)
        return usage.monthly_rates(
            usage.screen_and_impute_usage(ledger, group_sites, self.settings)
        )

    def _take_curves(self) -> DataFrame:
        return site_take_curves(self.monthly_rates, self.upstream_waps, self.settings)

    @cached_property
    def site_curves(self) -> DataFrame:
        """The total upstream abstraction curve for each site."""
        return materialise(self._take_curves(), "site-curves")

    def natural_flow(self) -> DataFrame:
        """Return ``flow``, ``usage_rate`` and ``natural_flow`` by site and day, partitioned by ``flow_site``."""
        # The summed curves are co-partitioned with the flows. Materialising them would lose that partitioning.
        flows, site_curves = run_concurrently(
            self.tables.spark, self.flows.daily, self._take_curves
        )
        return naturalise(flows.drop("estimated"), site_curves)
