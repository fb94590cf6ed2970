"""Job run context and checkpointed pipeline stages."""

from __future__ import annotations

import functools
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field, fields, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.settings import Settings
from riverflow.sources.layers import Layer
from riverflow.sources.schemas import SCHEMAS
from riverflow.sources.snapshots import Snapshot, SnapshotStore
from riverflow.sources.tables import Tables
from riverflow.sources.text_files import read_csv

_log = logging.getLogger(__name__)


def compute_content_digest(*dfs: DataFrame) -> str:
    """Return a digest of the DataFrames' contents that is independent of row order and storage location."""
    hash_dfs = (
        # Serialise to JSON first, because xxhash64 ignores nulls and array boundaries.
        df.select(
            F.xxhash64(F.lit(index), F.to_json(F.struct("*")))
            .cast("decimal(28)")
            .alias("hash")
        )
        for index, df in enumerate(dfs)
    )
    n_rows, hash_sum = (
        functools.reduce(DataFrame.union, hash_dfs)
        .agg(F.count("*"), F.sum("hash"))
        .first()
    )
    return f"{n_rows}:{hash_sum}"


class StageDependencies(NamedTuple):
    """Names of the input ``tables`` and ``settings`` a stage depends on (default: all), excluding upstream stages.

    ``content`` is the :func:`compute_content_digest` of the stage's input. Setting it allows reuse on later run dates.
    """

    tables: tuple[str, ...] = tuple(SCHEMAS)
    settings: tuple[str, ...] = tuple(setting.name for setting in fields(Settings))
    content: str | None = None


class StageResult(NamedTuple):
    """The result of a completed stage. Its main table is named after the stage."""

    name: str
    snapshot: Snapshot
    reused: bool

    def rows(self) -> DataFrame:
        """Read the stage's main table from its snapshot."""
        return self.snapshot.table(self.name)


@dataclass(frozen=True)
class RunContext:
    """The input tables, output folder, run date and settings of a job.

    Attributes:
        reuse_catchments: Reuse the catchments from the most recent earlier run that also had this enabled, unless
            the sites or the network have changed.
        sheets: Whether the main job also publishes wide-format sheets.
    """

    tables: Tables
    folder: str
    run_date: date = field(default_factory=date.today)
    settings: Settings = Settings()
    reuse_catchments: bool = False
    sheets: bool = False

    def __post_init__(self) -> None:
        if type(self.run_date) is not date:
            raise ValueError(f"run_date must be a date, not {self.run_date!r}")
        if not self.folder:
            raise ValueError("a run needs a folder for its results")

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def store(self, name: str) -> SnapshotStore:
        """Return the snapshot store for the named stage, covering all run dates."""
        return SnapshotStore(self.spark, f"{self.folder}/{name}")

    def stage(
        self,
        name: str,
        write_outputs: Callable[[Snapshot], Any],
        *upstream: StageResult,
        basis: StageDependencies = StageDependencies(),
    ) -> StageResult:
        """Reuse the stage if it already completed for this run date; otherwise run ``write_outputs``.

        A snapshot is reused only if its outputs are intact and its lineage matches: the same table origins, the
        same settings, and the same attempts of the ``upstream`` stages.
        """
        lineage = json.dumps(
            {
                "tables": {table: self.tables.origin(table) for table in basis.tables},
                "settings": {
                    setting: repr(getattr(self.settings, setting))
                    for setting in basis.settings
                },
                "content": basis.content,
                "stages": [stage.snapshot.attempt for stage in upstream],
            }
        )

        def is_reusable(candidate: Snapshot | None) -> bool:
            return (
                candidate is not None
                and candidate.made_from == lineage
                and candidate.is_intact()
            )

        store = self.store(name)
        snapshot = store.find(self.run_date)
        if (
            basis.content
            and not is_reusable(snapshot)
            and is_reusable(previous := store.latest_before(self.run_date))
        ):
            snapshot = store.carry_over(previous, self.run_date)
        if not (reused := is_reusable(snapshot)):
            snapshot = store.write(self.run_date, write_outputs, lineage)
        _log.info(
            "%s %s: %s", name, "reused" if reused else "written", snapshot.folder.path
        )
        return StageResult(name, snapshot, reused)

    def table_stage(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        *upstream: StageResult,
        basis: StageDependencies = StageDependencies(),
    ) -> StageResult:
        """Run or reuse a stage that saves the result of ``build_df`` as a table and exports it as CSV."""
        return self.stage(
            name,
            lambda snapshot: snapshot.add_csv(
                name, snapshot.add_table(name, build_df())
            ),
            *upstream,
            basis=basis,
        )

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write or overwrite a table for the run date and return the saved copy."""
        return self.store(name).save(df, self.run_date)

    def save_csv(self, name: str, df: DataFrame, n_rows: int = 0) -> str:
        """Write or overwrite a CSV with a header for the run date, gzipped if ``n_rows`` is large. Return its path."""
        return (
            self.store(name)
            .write(
                self.run_date,
                lambda snapshot: snapshot.add_csv(name, df, n_rows=n_rows),
            )
            .csv_path(name)
        )

    def save_layer(self, name: str, features_df: DataFrame) -> Layer:
        """Write or overwrite a map layer for the run date and return the saved copy."""
        return (
            self.store(name)
            .write(
                self.run_date, lambda snapshot: snapshot.add_layer(name, features_df)
            )
            .layer(name)
        )

    def with_filed_sites(self) -> RunContext:
        """Snapshot the requested site list as CSV alongside the results and return a context that reads that copy.

        This records which sites were requested and isolates a running job from edits to the source list.
        """
        sites_df = self.tables["site_list"].select("site").dropna()
        dependencies = StageDependencies(tables=("site_list",), settings=())
        run = replace(
            self,
            tables=self.tables.replacing(
                compute_content_digest(sites_df), site_list=sites_df
            ),
        )
        sites_snapshot = run.stage(
            "site_list",
            lambda snapshot: snapshot.add_csv("site_list", sites_df),
            basis=dependencies,
        ).snapshot
        saved_sites_df = read_csv(
            self.spark, sites_snapshot.csv_path("site_list"), SCHEMAS["site_list"]
        )
        return replace(
            self,
            tables=self.tables.replacing(
                run.tables.origin("site_list"), site_list=saved_sites_df
            ),
        )
