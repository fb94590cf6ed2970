"""Incrementally updated views of metered water use."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.dates import water_year
from riverflow.functions.numeric import is_finite
from riverflow.plans import archive, consents
from riverflow.plans.datasets import select_meter_readings
from riverflow.runtime import materialise
from riverflow.streaming.live import TalliedTable

# A volume must exceed its allocation by more than this margin (m3) to trigger an alert.
ALERT_MARGIN = 0.001


class _MeterTable(TalliedTable):
    """Base class for results derived from the daily mean volume at each water abstraction point (WAP)."""

    def _daily_tallies(self, batch_df: DataFrame) -> DataFrame:
        return archive.to_partial_aggregates(
            select_meter_readings(batch_df, self.tables["dataset_types"])
        )

    @staticmethod
    def _daily_volumes(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.withColumn("volume", F.col("total") / F.col("n_readings"))

    def combine(self, partial_aggs: DataFrame) -> DataFrame:
        return archive.merge_partial_aggregates(partial_aggs, self.tally_keys)


class MonthlyMeterVolumes(_MeterTable):
    """Monthly metered volume per WAP, joined to the volume reported by the consent holder."""

    keys = scope = ("wap", "month_end")
    partition_key = "month_end"
    tally_keys = (*scope, "obs_date")

    @cached_property
    def _reported(self) -> DataFrame:
        usage = self.tables["usage_monthly"].filter(is_finite("used_volume"))
        return materialise(
            usage.groupBy(*self.keys).agg(
                F.sum("used_volume").alias("reported_volume")
            ),
            "reported",
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return self._daily_tallies(batch_df).withColumn(
            "month_end", F.last_day("obs_date")
        )

    def derive(self, partial_aggs: DataFrame) -> DataFrame:
        return consents.aggregate_monthly_volumes(
            self._daily_volumes(partial_aggs)
        ).join(self._reported, [*self.keys], "left")


class VolumeAlerts(_MeterTable):
    """Alerts for each WAP and water year where metered volume exceeds the allocation, with the first exceedance date.

    A late-arriving reading can lower a daily mean, which may change the exceedance date or retract the alert.
    """

    keys = scope = ("wap", "water_year")
    partition_key = "water_year"
    tally_keys = (*scope, "obs_date")
    withdraws = True

    @cached_property
    def _allocations(self) -> DataFrame:
        monthly_allocations = consents.allocation_series(
            self.tables["consents"], self.settings
        )
        by_water_year = monthly_allocations.groupBy(
            "wap", water_year("month_end").alias("water_year")
        )
        return materialise(
            by_water_year.agg(F.sum("allocation").alias("allocation")), "allocations"
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return self._daily_tallies(batch_df).withColumn(
            "water_year", water_year("obs_date")
        )

    def derive(self, partial_aggs: DataFrame) -> DataFrame:
        cumulative_volume = F.sum("volume").over(
            Window.partitionBy(*self.keys).orderBy("obs_date")
        )
        exceeds_allocation = F.col("so_far") - F.col("allocation") > ALERT_MARGIN
        first_exceedance_date = F.min(F.when(exceeds_allocation, F.col("obs_date")))
        return (
            self._daily_volumes(partial_aggs)
            .join(self._allocations, [*self.keys])
            .withColumn("so_far", cumulative_volume)
            .groupBy(*self.keys, "allocation")
            .agg(
                F.max("so_far").alias("metered_volume"),
                first_exceedance_date.alias("exceeded_on"),
            )
            .dropna(subset="exceeded_on")
        )
