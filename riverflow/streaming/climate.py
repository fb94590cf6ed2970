"""An incrementally updated view of station evapotranspiration."""

from pyspark.sql import DataFrame

from riverflow.plans import climate
from riverflow.settings import Settings
from riverflow.sources.tables import Tables
from riverflow.streaming.live import TalliedTable


class StationEto(TalliedTable):
    """Monthly ETo per station, updated as new or reissued observations arrive.

    A single observation can change the soil heat flux of adjacent months, the gap-filled months and the
    station's location, so every station in a micro-batch is fully recomputed. Each has only a few rows per month.

    The stream processes all stations and rejects settings with a ``station_box``.
    """

    source = "met_observations"
    keys = ("station_id", "month_end")
    tally_keys = climate.MONTHLY_KEY
    scope = ("station_id",)
    partition_key = "station_id"
    withdraws = True

    def __init__(
        self, tables: Tables, folder: str, settings: Settings = Settings()
    ) -> None:
        if settings.station_box is not None:
            raise ValueError(
                "the station ETo stream follows all stations and cannot take a station box"
            )
        super().__init__(tables, folder, settings)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return climate.monthly_candidates(batch_df)

    def combine(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(*self.tally_keys).agg(
            *climate.earliest_aggregates()
        )

    def derive(self, partial_aggs: DataFrame) -> DataFrame:
        return climate.estimate_eto(
            climate.to_standard_units(partial_aggs), self.settings
        )

    def monthly_values(self) -> DataFrame:
        """Return the current value for each station, variable and month."""
        return climate.to_standard_units(self.tallies.read())
