"""Result snapshots, partitioned by run date.

A snapshot is a set of outputs published atomically, under
``<store>/run_date=<date>/<attempt>/<output>``. Saving a run date again publishes a new attempt that
supersedes the previous one, without affecting other dates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverflow.sources.folders import CommitLog, Folder
from riverflow.sources.layers import Layer, write_geometry
from riverflow.sources.text_files import write_csv

_DATE_PREFIX = "run_date="


class Snapshot:
    """The outputs of a single attempt for a run date."""

    def __init__(
        self,
        folder: Folder,
        run_date: date,
        outputs: dict[str, dict[str, Any]],
        made_from: str,
    ) -> None:
        self.folder = folder
        self.run_date = run_date
        self.outputs = outputs
        self.made_from = made_from

    @property
    def attempt(self) -> str:
        """The unique attempt ID."""
        return self.folder.path.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return (self.folder / name).path

    def add(self, name: str, write_output: Callable[[str], StructType | None]) -> None:
        """Call ``write_output`` with the output path. Record any returned schema, and the size for integrity checks."""
        schema = write_output(self.path(name))
        self.outputs[name] = {
            "n_bytes": (self.folder / name).n_bytes(),
            "schema": schema and schema.jsonValue(),
        }

    def add_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: Any
    ) -> DataFrame:
        """Save a Parquet table with the given Spark writer ``options`` and read it back."""

        def write_parquet(path: str) -> StructType:
            df.write.option("compression", "zstd").options(**options).partitionBy(
                *partition_by
            ).parquet(path)
            return df.schema

        self.add(name, write_parquet)
        return self.table(name)

    def add_csv(
        self, name: str, df: DataFrame, rounded: Sequence[str] = (), n_rows: int = 0
    ) -> None:
        """Export CSV with a header as the output ``<name>.csv``, gzipped if ``n_rows`` exceeds ``MAX_PLAIN_ROWS``."""
        self.add(
            f"{name}.csv", lambda path: write_csv(df, path, rounded, n_rows=n_rows)
        )

    def add_layer(self, name: str, features: DataFrame) -> None:
        """Save a map layer as the output ``<name>.layer``."""
        self.add(f"{name}.layer", lambda path: write_geometry(features, path))

    def table(self, name: str) -> DataFrame:
        """Read a saved table using its recorded schema."""
        return self.folder.spark.read.schema(
            StructType.fromJson(self.outputs[name]["schema"])
        ).parquet(self.path(name))

    def csv_path(self, name: str) -> str:
        """Return the path of a CSV export."""
        return self.path(f"{name}.csv")

    def layer(self, name: str) -> Layer:
        """Read a saved map layer."""
        return Layer.of(self.table(f"{name}.layer"))

    def is_intact(self) -> bool:
        """Return whether every output still matches its recorded size."""
        return all(
            (self.folder / name).n_bytes() == output["n_bytes"]
            for name, output in self.outputs.items()
        )


class SnapshotStore:
    """Storage for the snapshots of one result, keyed by run date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def _day(self, run_date: date) -> Folder:
        return self.folder / f"{_DATE_PREFIX}{run_date.isoformat()}"

    def write(
        self,
        run_date: date,
        write_outputs: Callable[[Snapshot], Any],
        made_from: str = "",
    ) -> Snapshot:
        """Create a snapshot, populate it with ``write_outputs`` and commit it on success.

        ``made_from`` identifies the inputs, so that a later run can check whether the snapshot is reusable.
        """
        commit_log = CommitLog(self._day(run_date))
        previous_commit = commit_log.latest()
        snapshot = Snapshot(
            self._day(run_date) / f"attempt-{uuid.uuid4().hex[:12]}",
            run_date,
            {},
            made_from,
        )
        write_outputs(snapshot)
        commit_log.commit(self._record(snapshot), after=previous_commit)
        return snapshot

    def _record(self, snapshot: Snapshot) -> dict[str, Any]:
        partition = snapshot.folder.path.split("/")[-2]
        return {
            "day": partition,
            "attempt": snapshot.attempt,
            "made_from": snapshot.made_from,
            "outputs": snapshot.outputs,
        }

    def carry_over(self, snapshot: Snapshot, run_date: date) -> Snapshot:
        """Publish an existing snapshot under an additional run date without copying its outputs."""
        commit_log = CommitLog(self._day(run_date))
        commit_log.commit(self._record(snapshot), after=commit_log.latest())
        return Snapshot(snapshot.folder, run_date, snapshot.outputs, snapshot.made_from)

    def find(self, run_date: date | None = None) -> Snapshot | None:
        """Return the published snapshot for ``run_date`` (by default the latest), or ``None`` if there is none."""
        if run_date is None:
            return self.latest_before(date.max)
        record = CommitLog(self._day(run_date)).latest()
        if record is None:
            return None
        partition_folder = (
            self.folder / record["day"] if "day" in record else self._day(run_date)
        )
        return Snapshot(
            partition_folder / record["attempt"],
            run_date,
            record["outputs"],
            record["made_from"],
        )

    def latest_before(self, run_date: date) -> Snapshot | None:
        """Return the published snapshot with the latest run date before ``run_date``, if any."""
        partitions = (
            name
            for name in reversed(self.folder.names())
            if name.startswith(_DATE_PREFIX)
        )
        run_dates = (
            date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in partitions
        )
        return next(
            filter(None, (self.find(day) for day in run_dates if day < run_date)), None
        )

    def save(self, df: DataFrame, run_date: date, name: str = "rows") -> DataFrame:
        """Publish a single table as the snapshot for a run date and read it back."""
        return self.write(
            run_date, lambda snapshot: snapshot.add_table(name, df)
        ).table(name)

    def read(self, run_date: date | None = None, name: str = "rows") -> DataFrame:
        """Read a table from the given or latest snapshot, adding ``run_date`` as the first column."""
        snapshot = self.find(run_date)
        if snapshot is None:
            raise FileNotFoundError(
                f"{self.folder.path} has no finished snapshot for {run_date or 'any date'}"
            )
        return snapshot.table(name).select(
            F.lit(snapshot.run_date).alias("run_date"), "*"
        )
