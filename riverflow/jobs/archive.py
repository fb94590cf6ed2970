"""Jobs that ingest daily values and keep the stored archive and its catalogue up to date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.jobs.run import RunContext
from riverflow.plans import archive
from riverflow.runtime import materialise, with_concurrent_writers
from riverflow.sources.schemas import SCHEMAS
from riverflow.sources.snapshots import Snapshot, SnapshotStore
from riverflow.sources.text_files import read_csv
from riverflow.sources.upserts import UpsertTable


def ingest_delivery(run: RunContext, path: str, name: str) -> DataFrame:
    """Ingest a CSV delivery of daily values and return stored row counts by dataset and outcome.

    Lines are parsed independently, so an unmatched quote cannot corrupt other lines and large files are splittable.
    Output is written to the ``lines`` table in the ``deliveries/<name>`` store. Valid rows go to the partition
    ``status=accepted``, and all others to ``status=quarantined`` with the reason in ``outcome``.
    """
    run.tables.check("sites", "dataset_types")
    spark = with_concurrent_writers(run.spark, 2)
    lines_df = read_csv(
        spark,
        path,
        SCHEMAS["daily_values"],
        keep_malformed_in="raw_line",
        multiline=False,
    )
    validated_df = archive.validate_lines(
        lines_df, run.tables["sites"], run.tables["dataset_types"]
    )
    status = F.when(F.col("outcome") == "accepted", "accepted").otherwise("quarantined")

    def write(out: Snapshot) -> None:
        out.add_table(
            "lines", validated_df.withColumn("status", status), partition_by=["status"]
        )

    return archive.count_outcomes(
        run.store(f"deliveries/{name}").write(run.run_date, write).table("lines")
    )


class DailyValueStore:
    """A table with one value per series and day, updated by late-arriving and additional readings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark, path, archive.SERIES_DAY_KEY, partition_key="obs_date"
        )

    @staticmethod
    def _combine(partial_aggs_df: DataFrame) -> DataFrame:
        return archive.merge_partial_aggregates(
            partial_aggs_df, archive.SERIES_DAY_KEY, greatest=["loaded_at"]
        )

    def merge(self, daily_values_df: DataFrame, load_id: str) -> None:
        """Merge a batch of raw readings idempotently: a ``load_id`` that was already merged is a no-op."""
        partial_aggs_df = archive.to_partial_aggregates(
            daily_values_df.select(*archive.SERIES_DAY_KEY, "reading", "loaded_at")
        )
        self.table.merge(partial_aggs_df, load_id, self._combine)

    def read(self) -> DataFrame:
        """Return the mean and count of finite readings and the latest load time for each series and day."""
        return self.table.read().select(
            *archive.SERIES_DAY_KEY,
            F.try_divide("total", "n_readings").alias("reading"),
            "n_readings",
            F.col("loaded_at").alias("last_loaded_at"),
        )


def snapshot_series_extents(
    run: RunContext, run_dates: Iterable[date]
) -> SnapshotStore:
    """For each run date, save a snapshot of every series' extent as of the start of that date."""
    store = run.store("series_extents")
    for run_date in run_dates:
        store.save(
            archive.series_extents(run.tables.as_of(run_date)["daily_values"]), run_date
        )
    return store


def refresh_catalogue(run: RunContext) -> DataFrame:
    """Refresh the stored catalogue from the daily values, seeding it from ``series_summary`` on the first run.

    Only new and changed series are upserted. Returns the stored catalogue with each series' ``change_kind``.
    """
    run.tables.check("series_summary", "daily_values")
    catalogue = UpsertTable(
        run.spark, f"{run.folder}/series_summary", archive.SERIES_KEY
    )
    if not catalogue.loads():
        catalogue.upsert(run.tables["series_summary"], "copy")
    merged_df = archive.merge_spans(catalogue.read(), run.tables["daily_values"])
    changes_df = materialise(
        merged_df.filter(F.col("change_kind") != "unchanged"), "span-changes"
    )
    catalogue.upsert(
        changes_df.drop("change_kind"), f"refresh-{len(catalogue.loads())}"
    )
    change_kinds_df = changes_df.select(*archive.SERIES_KEY, "change_kind")
    return (
        catalogue.read()
        .join(change_kinds_df, [*archive.SERIES_KEY], "left")
        .fillna({"change_kind": "unchanged"})
    )
