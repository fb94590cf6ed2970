"""Jobs that validate the input tables and import or export them as GIS layers."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.functions.geometry import bounds
from riverflow.jobs.run import RunContext
from riverflow.plans import validation
from riverflow.runtime import checkpoint, run_concurrently
from riverflow.sources.exchange import (
    LAYERS,
    describe_features,
    read_features,
    to_features,
    to_table,
)
from riverflow.sources.snapshots import Snapshot


def validate_inputs(run: RunContext) -> DataFrame:
    """Validate schemas and rows, publish the failing rows, and return the counts for each check."""
    checks = validation.build_input_checks(run.tables)
    run.tables.check(*checks, "dataset_types", "unit_catchments")
    failures_df = run.save_table(
        "input_failures", validation.find_failing_rows(run.tables, checks)
    )
    return validation.count_failures(run.tables, checks, failures_df)


def export_layers(run: RunContext) -> DataFrame:
    """Publish the spatial tables as layers and return the vertex count and bounding box of each stored feature."""
    run.tables.check(*LAYERS)

    def write(out: Snapshot) -> None:
        run_concurrently(
            run.spark,
            *(
                functools.partial(out.add_layer, name, run.tables[name])
                for name in LAYERS
            ),
        )

    def summarise_layer(name: str) -> DataFrame:
        layer = snapshot.layer(name)
        features_df = layer.features.select(
            F.lit(name).alias("layer"),
            F.col(LAYERS[name].key).cast("string").alias("feature_key"),
            (F.col("piece") if layer.kind == "polygon" else F.lit(0)).alias("piece"),
            layer.vertices().alias("vertices"),
        )
        summary_cols = {
            "n_vertices": F.size("vertices").cast("long"),
            **bounds("vertices"),
        }
        return features_df.withColumns(summary_cols).drop("vertices")

    snapshot = run.store("map_layers").write(run.run_date, write)
    return functools.reduce(DataFrame.unionByName, map(summarise_layer, LAYERS))


def export_features(run: RunContext) -> dict[str, str]:
    """Publish the spatial tables as CSV with WKT geometry and return their paths by table name."""
    run.tables.check(*LAYERS)

    def write(out: Snapshot) -> None:
        run_concurrently(
            run.spark,
            *(
                functools.partial(out.add_csv, n, to_features(run.tables[n], n))
                for n in LAYERS
            ),
        )

    snapshot = run.store("exported_features").write(run.run_date, write)
    return {name: snapshot.csv_path(name) for name in LAYERS}


def import_features(
    run: RunContext, paths: Mapping[str, str]
) -> tuple[Snapshot, DataFrame]:
    """Import CSV files with WKT geometry as input tables, writing each to ``<name>.parquet`` in a snapshot.

    Features with invalid geometry are imported without it and listed in ``unreadable_features.csv``. Returns
    the snapshot and a summary of every feature.
    """
    read_tasks = (
        functools.partial(checkpoint, read_features(run.spark, path, name))
        for name, path in paths.items()
    )
    feature_dfs = dict(zip(paths, run_concurrently(run.spark, *read_tasks)))
    summary_df = functools.reduce(
        DataFrame.union,
        (describe_features(df, name) for name, df in feature_dfs.items()),
    )

    def write(out: Snapshot) -> None:
        invalid_df = summary_df.dropna(subset="problem").select(
            "layer", "feature_key", "problem", "wkt"
        )
        write_tasks = (
            functools.partial(out.add_table, f"{n}.parquet", to_table(df, n))
            for n, df in feature_dfs.items()
        )
        run_concurrently(
            run.spark,
            lambda: out.add_csv("unreadable_features", invalid_df),
            *write_tasks,
        )

    return run.store("imported_features").write(run.run_date, write), summary_df
