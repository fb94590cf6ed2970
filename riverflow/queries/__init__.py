"""Predefined queries. Each takes a SparkSession, a directory of Parquet tables and optional :class:`Options`."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from riverflow.jobs.run import RunContext
from riverflow.runtime import new_scratch_path
from riverflow.settings import Settings
from riverflow.sources.exchange import scan_layer
from riverflow.sources.folders import Folder
from riverflow.sources.tables import Tables
from riverflow.sources.text_files import scan_observations, scan_site_list


@dataclass(frozen=True)
class Options:
    """Configuration for running a query.

    Attributes:
        settings: Study parameters.
        results: Output directory. Defaults to a scratch directory scoped to the session.
        run_date: Date used to label outputs. Defaults to today.
        sites_csv: Path to a CSV of requested sites, with a header row. Overrides the ``site_list`` table.
        observations_json: Path to raw JSON Lines observations. Overrides the ``met_observations`` table.
        layers_csv: Paths to CSVs with well-known text (WKT) geometry, keyed by the table each one overrides.
        reuse_catchments: Whether to reuse an earlier run's catchments if the sites and network are unchanged.
        sheets: Whether the main job also exports wide-format sheets.
    """

    settings: Settings = Settings()
    results: str | None = None
    run_date: date | None = None
    sites_csv: str | None = None
    observations_json: str | None = None
    layers_csv: Mapping[str, str] = field(default_factory=dict)
    reuse_catchments: bool = False
    sheets: bool = False

    def tables(self, spark: SparkSession, data_dir: str) -> Tables:
        """Load the input tables, applying any file overrides."""
        tables = Tables.parquet(spark, data_dir)
        overrides = {
            "site_list": (self.sites_csv, scan_site_list),
            "met_observations": (self.observations_json, scan_observations),
            **{
                name: (path, partial(scan_layer, layer=name))
                for name, path in self.layers_csv.items()
            },
        }
        for name, (path, reader) in overrides.items():
            if path:
                tables = tables.replacing(
                    Folder(spark, path).address(), **{name: reader(spark, path)}
                )
        return tables

    def run(self, spark: SparkSession, data_dir: str) -> RunContext:
        """Create the run context for a query that writes outputs."""
        output_dir = self.results or new_scratch_path(spark, "results")
        tables = self.tables(spark, data_dir)
        run_date = self.run_date or date.today()
        return RunContext(
            tables,
            output_dir,
            run_date,
            self.settings,
            self.reuse_catchments,
            self.sheets,
        )
