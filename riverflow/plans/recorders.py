"""Series selection, gap detection and gap filling for continuous flow records."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.numeric import round_output
from riverflow.operators.timeseries import (
    build_day_bitmaps,
    fill_and_drop_incomplete,
    summarise_consecutive_runs,
    slot_to_date,
    densify,
    fill_linear,
    null_vector,
    slots_missing_everywhere,
    unpack_vectors,
    with_gaps,
)
from riverflow.plans.archive import SERIES_KEY
from riverflow.plans.datasets import RECORDED_FLOW, daily_means, filter_by_dataset_codes
from riverflow.runtime import checkpoint, materialise, repartition_by_keys
from riverflow.settings import Settings
from riverflow.sources.tables import Tables


class Recorders:
    """Flow recorders whose catalogued date range covers the study period."""

    def __init__(self, tables: Tables, settings: Settings = Settings()) -> None:
        self.tables = tables
        self.settings = settings

    @cached_property
    def catalogue(self) -> DataFrame:
        """Series covering the period, deduplicated per site by latest ``to_date``, then lowest ``dataset_id``."""
        period = self.settings.period
        covering_series = (
            self.tables["series_summary"]
            .filter(
                (F.col("from_date") <= period.start) & (F.col("to_date") >= period.end)
            )
            .join(
                self.tables["dataset_types"].filter(RECORDED_FLOW.match()),
                "dataset_id",
                "left_semi",
            )
        )
        row_number = F.row_number().over(
            Window.partitionBy("site_id").orderBy(F.desc("to_date"), "dataset_id")
        )
        latest_series = covering_series.withColumn("place", row_number).filter(
            F.col("place") == 1
        )
        return materialise(
            latest_series.select("site_id", "dataset_id", "from_date", "to_date"),
            "recorders",
        )

    def in_catalogue(self, df: DataFrame) -> DataFrame:
        """Filter to the series in the catalogue and drop ``dataset_id``.

        Apply this after aggregating. Spark pushes the semi join down to the scan if the catalogue is small
        enough to broadcast. Otherwise, aggregating first avoids shuffling raw readings by site.
        """
        return df.join(self.catalogue, [*SERIES_KEY], "left_semi").drop("dataset_id")

    @cached_property
    def _readings(self) -> DataFrame:
        return filter_by_dataset_codes(
            self.tables["daily_values"], self.tables["dataset_types"], RECORDED_FLOW
        )

    def daily_flows(self, date_filter: Column) -> DataFrame:
        """Return each recorder's daily mean ``flow``, without gap filling, filtered by a predicate on ``obs_date``."""
        return self.in_catalogue(
            daily_means(self._readings.filter(date_filter), SERIES_KEY, "flow")
        )

    def _vectors(self, series: DataFrame) -> DataFrame:
        vectors = densify(self._readings, SERIES_KEY, "reading", self.settings.period)
        return vectors.join(series, [*SERIES_KEY], "left_semi").drop("dataset_id")

    def observed(self, series: DataFrame | None = None) -> DataFrame:
        """Return the daily mean ``reading`` vector and its ``gaps`` for ``series`` (default: the whole catalogue)."""
        return with_gaps(
            self._vectors(self.catalogue if series is None else series), "reading"
        )

    @cached_property
    def skipped_slots(self) -> list[int]:
        """Day slots skipped because no recorder has data. Empty if ``calendar_axis`` is enabled."""
        if self.settings.calendar_axis:
            return []
        period = self.settings.period
        return slots_missing_everywhere(
            self.in_catalogue(
                build_day_bitmaps(self._readings, SERIES_KEY, "reading", period)
            ),
            period,
        )

    def complete_among(
        self, series: DataFrame, keep_readings: bool = True
    ) -> DataFrame:
        """Filter catalogued ``series`` to those with no gap over the gap limit and add the filled ``flow`` vector.

        If ``keep_readings`` is false, the unfilled vector is dropped, which halves the checkpoint size.
        """
        filled = fill_and_drop_incomplete(
            self.observed(series),
            "reading",
            "flow",
            self.settings.gap_limit,
            self.skipped_slots,
        )
        return checkpoint(filled if keep_readings else filled.drop("reading"))

    @cached_property
    def complete(self) -> DataFrame:
        """All recorders with no gap over the gap limit."""
        return self.complete_among(self.catalogue)

    def _long(self, vectors: DataFrame) -> DataFrame:
        daily_flows = unpack_vectors(
            repartition_by_keys(vectors, "site_id"),
            self.settings.period,
            "flow",
            "reading",
        )
        return daily_flows.select(
            "site_id", "obs_date", "flow", F.isnull("reading").alias("filled")
        )

    def completed(self) -> DataFrame:
        """Return daily ``flow`` and a ``filled`` flag for the complete recorders, partitioned by site."""
        return self._long(self.complete)

    def patched(self) -> DataFrame:
        """Like :meth:`completed`, but for all recorders. Only the start of a long gap is filled."""
        return self._long(
            fill_linear(
                self.observed(),
                "reading",
                "flow",
                self.settings.gap_limit,
                self.skipped_slots,
            )
        )

    def gaps(self) -> DataFrame:
        """Find each run of consecutive calendar days in the period on which a recorder has no finite reading."""
        period = self.settings.period
        vectors = self.catalogue.join(self._vectors(self.catalogue), "site_id", "left")
        vectors = vectors.select(
            "site_id",
            F.coalesce("reading", null_vector(period.n_days)).alias("reading"),
        )
        first_slot = F.col("first")
        last_slot = F.col("last")
        is_leading = first_slot == 0
        is_trailing = last_slot == period.n_days - 1
        gap_kind = (
            F.when(is_leading & is_trailing, "whole")
            .when(is_leading, "leading")
            .when(is_trailing, "trailing")
        )
        gaps = (
            with_gaps(vectors, "reading")
            .select("site_id", F.inline_outer("gaps"))
            .dropna()
        )
        return gaps.select(
            "site_id",
            slot_to_date(first_slot, period).alias("first_date"),
            slot_to_date(last_slot, period).alias("last_date"),
            (last_slot - first_slot + 1).alias("n_days"),
            gap_kind.otherwise("interior").alias("gap_kind"),
        )

    def flatlines(self, min_days: int = 7) -> DataFrame:
        """Find runs of at least ``min_days`` consecutive days on which a recorder has a constant positive ``flow``."""
        mean_flows = self.daily_flows(self.settings.period.contains("obs_date"))
        # Round to remove the floating-point error that averaging identical values can introduce.
        rounded_flows = mean_flows.withColumn("flow", round_output("flow", digits=9))
        runs = summarise_consecutive_runs(
            rounded_flows.filter(F.col("flow") > 0), ["site_id", "flow"], "obs_date"
        )
        return runs.filter(F.col("n_days") >= min_days).select(
            "site_id", "first_date", "last_date", "n_days", "flow"
        )
