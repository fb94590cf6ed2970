"""Interpolate from scattered stations to target points without collecting all stations in one task.

Targets outside the stations' convex hull are filtered out first. The rest are indexed in a fixed-origin quadtree
whose tiles at level ``n`` are ``2 ** n`` wide. A tile is *crowded*, and is subdivided, if its *neighbourhood* (the tile
plus a margin) contains too many stations. Tile size therefore depends only on local station density.

``cubic`` runs in one pass. A leaf tile receives every station in its neighbourhood. Beyond that, each ancestor's
neighbourhood contributes one station per cell, so stations are downsampled more heavily with distance.

``linear`` iterates from the finest level to the coarsest, deferring targets whose triangle is too large for the
neighbourhood. The vertices of such a triangle lie on a large empty circle, which is true of few stations. Only these
*boundary* stations are propagated into a crowded neighbourhood, so the triangulation is exact at any distance.
Collinear stations are all boundary stations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverflow.functions import geometry
from riverflow.functions.numeric import clip_lower, is_finite
from riverflow.operators import surfaces
from riverflow.operators.relational import salted_join
from riverflow.operators.surfaces import MARGIN
from riverflow.runtime import (
    materialise,
    materialise_with_metric,
    repartition_by_keys,
    run_concurrently,
)

METHODS = ("linear", "cubic")
STATIONS_PER_TILE = 400
TARGETS_PER_TASK = 100_000
STATIONS_PER_HULL = 1_000_000

_TILE_KEY = ["_level", "_column", "_row"]
_LEVELS_PER_PASS = 8
_ROWS_PER_BATCH = 2_000
# Beyond this depth, coordinates lack the floating-point precision to distinguish tiles.
_MAX_DEPTH = 48
_HULL_TOLERANCE = 1e-12


class _Quadtree(NamedTuple):
    """The ``crowded`` tiles and the level range.

    At ``top`` a tile's neighbourhood covers every station; at ``bottom`` no tile is crowded.
    """

    crowded: DataFrame
    top: int
    bottom: int


def interpolate_points(
    stations: DataFrame,
    targets: DataFrame,
    by: str,
    value: str,
    method: str = "cubic",
    min_value: float | None = None,
    stations_per_tile: int = STATIONS_PER_TILE,
    targets_per_task: int = TARGETS_PER_TASK,
) -> DataFrame:
    """Add ``value`` to each target, interpolated from the stations with the same ``by`` key, such as a month.

    Both inputs need ``x`` and ``y``; stations at the same position are averaged. ``linear`` interpolates within
    the enclosing Delaunay triangle. ``cubic`` fits a radial spline through all nearby stations and a downsampled
    set of distant ones. Both are exact at the stations and reproduce planes. The value is null outside the
    stations' convex hull and when all stations are collinear.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    valid_stations = stations.where(
        geometry.has_finite_coordinates() & is_finite(value)
    )
    unique_stations, (n_rows, extent) = materialise_with_metric(
        valid_stations.groupBy(by, "x", "y").agg(F.avg(value).alias("_value")),
        "stations",
        F.struct(
            F.count("*"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
        ),
    )
    extent = extent or 1.0
    hulls, tree, partitioned_targets = run_concurrently(
        unique_stations.sparkSession,
        lambda: materialise(
            _compute_convex_hulls(unique_stations, by, n_rows), "hulls"
        ),
        lambda: _build_quadtree(unique_stations, extent, stations_per_tile),
        lambda: materialise(repartition_by_keys(targets, *targets.columns), "targets"),
    )
    is_inside = geometry.has_finite_coordinates() & geometry.convex_contains(
        "_corners", _HULL_TOLERANCE * extent
    )
    flagged_targets = salted_join(partitioned_targets, hulls, [by], "left").select(
        *targets.columns, is_inside.alias("_inside")
    )
    flagged_targets = materialise(flagged_targets, "tested-targets")
    inside_targets, outside_targets = (
        flagged_targets.where(F.col("_inside") == flag)
        .drop("_inside")
        .withColumn("_value", F.lit(None).cast("double"))
        for flag in (True, False)
    )
    if method == "cubic":
        interpolated = _interpolate_by_splines(
            unique_stations, inside_targets, hulls, tree, by, targets_per_task
        )
    else:
        interpolated = _interpolate_by_triangulation(
            unique_stations, inside_targets, tree, by, targets_per_task
        )
    value_col = (
        F.col("_value") if min_value is None else clip_lower("_value", min_value)
    )
    return interpolated.unionByName(outside_targets).select(
        *targets.columns, value_col.alias(value)
    )


def _to_complex_positions(table: pa.Table) -> np.ndarray:
    return table["x"].to_numpy() + 1j * table["y"].to_numpy()


def _compute_convex_hulls(stations: DataFrame, by: str, n_rows: int) -> DataFrame:
    """Compute the anticlockwise ``_corners`` of each non-degenerate convex hull by tree-reducing partial hulls."""
    schema = StructType([*stations.schema]).add("_place", "long")

    def compute_partial_hull(table: pa.Table) -> pa.Table:
        vertices = table.take(
            surfaces.convex_hull_indices(_to_complex_positions(table))
        ).drop_columns("_part")
        return vertices.append_column("_place", pa.array(range(len(vertices))))

    n_buckets, vertices = math.ceil(max(n_rows, 1) / STATIONS_PER_HULL), stations
    while n_buckets:
        bucketed = vertices.drop("_place").withColumn(
            "_part", F.pmod(F.xxhash64("x", "y"), n_buckets)
        )
        vertices = bucketed.groupBy(by, "_part").applyInArrow(
            compute_partial_hull, schema
        )
        n_buckets = math.ceil(n_buckets / 1_000) if n_buckets > 1 else 0
    sorted_vertices = F.sort_array(
        F.collect_list(F.struct("_place", "x", "y", "_value"))
    )
    return (
        vertices.groupBy(by)
        .agg(sorted_vertices.alias("_corners"))
        .where(F.size("_corners") >= 3)
    )


def _explode_range(
    df: DataFrame, name: str, first: Column | int, last: Column | int
) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(first), F.lit(last))))


def _assign_tiles(points: DataFrame, margin: Column | float = 0.0) -> DataFrame:
    """Assign each point to every tile at its ``_level`` that contains it or is within ``margin`` tile widths."""
    u, v = (F.col(axis) / F.pow(2.0, "_level") for axis in "xy")
    tile_columns = _explode_range(
        points, "_column", F.floor(u - margin), F.floor(u + margin)
    )
    tiles = _explode_range(
        tile_columns, "_row", F.floor(v - margin), F.floor(v + margin)
    )
    return tiles.withColumn(
        "_at_home", (F.floor(u) == F.col("_column")) & (F.floor(v) == F.col("_row"))
    )


def _build_quadtree(
    stations: DataFrame, extent: float, stations_per_tile: int
) -> _Quadtree:
    """Count station positions per neighbourhood, several levels per pass, until a level has no crowded tiles."""
    top = math.ceil(math.log2(1.001 * extent / MARGIN))
    positions = stations.select("x", "y").distinct()
    crowded = None
    for coarsest in range(top, top - _MAX_DEPTH, -_LEVELS_PER_PASS):
        finest = coarsest - _LEVELS_PER_PASS + 1
        counts = (
            _assign_tiles(_explode_range(positions, "_level", finest, coarsest), MARGIN)
            .groupBy(_TILE_KEY)
            .count()
        )
        new_crowded, min_level = materialise_with_metric(
            counts.where(F.col("count") > stations_per_tile).select(_TILE_KEY),
            "crowded-tiles",
            F.min("_level"),
        )
        crowded = new_crowded if crowded is None else crowded.union(new_crowded)
        if min_level != finest:
            return _Quadtree(
                crowded, top, coarsest if min_level is None else min_level - 1
            )
    raise ValueError(
        f"more than {stations_per_tile} stations lie too close to be told apart; round their positions"
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever any of the ``keys`` changes. Keys must not be null."""
    for batch in filter(len, batches):
        columns = (batch[name].to_numpy(zero_copy_only=False) for name in keys)
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([0, *boundaries, len(batch)])
        )


def _apply_per_tile(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    limit: int,
) -> DataFrame:
    """Apply ``func`` to each tile's ``points``: its stations and its ``targets``, whose value is still null.

    A tile with more than ``limit`` targets is salted into shards, with its stations replicated to each. Tiles are
    small and numerous, so they are sent to Python in shared batches rather than one group at a time.
    """
    group_keys = [*keys, "_share"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for _, chunks in groupby(
            _split_batches_by_key(batches, group_keys),
            lambda chunk: [chunk[name][0].as_py() for name in group_keys],
        ):
            if len(result := func(pa.Table.from_batches(chunks))):
                buffer.append(result)
                n_buffered += len(result)
            if n_buffered >= _ROWS_PER_BATCH:
                yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                buffer, n_buffered = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    is_target = F.isnull("_value")
    shard_counts = targets.groupBy(*keys).agg(
        F.ceil(F.count("*") / limit).alias("_n_shares")
    )
    skewed_tiles = materialise(
        shard_counts.where(F.col("_n_shares") > 1), "overfull-tiles"
    )
    n_shards = F.coalesce("_n_shares", F.lit(1))
    salt = F.pmod(F.xxhash64(*targets.columns), n_shards)
    first_shard = F.when(is_target, salt).otherwise(0)
    last_shard = F.when(is_target, salt).otherwise(n_shards - 1)
    sharded = _explode_range(
        salted_join(points, skewed_tiles, keys, "left"),
        "_share",
        first_shard,
        last_shard,
    )
    return (
        repartition_by_keys(sharded.dropna(subset=group_keys), *group_keys)
        .sortWithinPartitions(*group_keys)
        .mapInArrow(process_partition, schema)
    )


def _to_tile_coordinates(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return positions in tile widths from the tile origin, values, and the row indices of distinct stations."""
    level, column, row = (table[name][0].as_py() for name in _TILE_KEY)
    positions = _to_complex_positions(table) / 2.0**level - complex(column, row)
    values = table["_value"].to_numpy().copy()
    station_idx = np.flatnonzero(~np.isnan(values))
    # Sort the stations so that triangulation ties are broken deterministically across retries.
    return (
        positions,
        values,
        station_idx[np.unique(positions[station_idx], return_index=True)[1]],
    )


def _with_values(
    table: pa.Table, values: np.ndarray, columns: Sequence[str]
) -> pa.Table:
    return (
        table.drop_columns("_value")
        .append_column("_value", pa.array(values, from_pandas=True))
        .select(columns)
    )


def _list_interaction_cells(tiles: DataFrame, top: int) -> DataFrame:
    """List the cells in each tile's own neighbourhood (``_is_near``) and those added by each ancestor's.

    A neighbourhood is 4 by 4 cells, each half a tile wide. The parent's neighbourhood is 8 by 8 cells of that size.
    """
    cells = _explode_range(
        tiles.select(F.struct(_TILE_KEY).alias("_tile")),
        "_up",
        0,
        top - F.col("_tile._level"),
    )
    is_near = F.col("_up") == 0
    level_offset = F.greatest(F.col("_up") - 1, F.lit(0))
    in_child_neighbourhood = F.lit(True)
    for axis in ("_column", "_row"):
        child = F.call_function("shiftright", F.col("_tile")[axis], level_offset)
        start = 4 * F.shiftright(child, 1) - 2
        cells = _explode_range(cells, axis, start, start + 7)
        in_child_neighbourhood &= F.col(axis).between(2 * child - 1, 2 * child + 2)
    level = F.col("_tile._level") + level_offset - 1
    return (
        cells.where(is_near == in_child_neighbourhood)
        .withColumns({"_level": level, "_is_near": is_near})
        .drop("_up")
    )


def _interpolate_by_splines(
    stations: DataFrame,
    targets: DataFrame,
    hulls: DataFrame,
    tree: _Quadtree,
    by: str,
    limit: int,
) -> DataFrame:
    output_cols = targets.columns

    def interpolate_tile(table: pa.Table) -> pa.Table:
        positions, values, station_idx = _to_tile_coordinates(table)
        is_target = np.isnan(values)
        if is_target.any():
            values[is_target] = surfaces.interpolate_spline(
                positions[station_idx], values[station_idx], positions[is_target]
            )
        return _with_values(table, values, output_cols).filter(is_target)

    ancestors = _assign_tiles(
        _explode_range(
            targets.select("x", "y").distinct(), "_level", tree.bottom, tree.top
        )
    )
    leaf_candidates = salted_join(
        ancestors, tree.crowded, _TILE_KEY, "left_anti"
    ).groupBy("x", "y")
    leaf_tiles = materialise(
        leaf_candidates.agg(F.max(F.struct(_TILE_KEY)).alias("_tile")).select(
            "x", "y", "_tile.*"
        ),
        "homes",
    )
    tiled_targets = salted_join(targets, leaf_tiles, ["x", "y"])

    station_cells = _assign_tiles(
        _explode_range(stations, "_level", tree.bottom - 1, tree.top - 1)
    ).drop("_at_home")
    width = F.pow(2.0, "_level")
    centre_distance = F.hypot(
        F.col("x") / width - F.col("_column") - 0.5,
        F.col("y") / width - F.col("_row") - 0.5,
    )
    central_stations = station_cells.groupBy(by, *_TILE_KEY).agg(
        F.min(F.struct(centre_distance, "x", "y", "_value")).alias("_central")
    )
    downsampled = central_stations.select(
        by, *_TILE_KEY, "_central.x", "_central.y", "_central._value"
    )
    candidate_stations = station_cells.withColumn("_is_near", F.lit(True)).unionByName(
        downsampled.withColumn("_is_near", F.lit(False))
    )
    interaction_cells = _list_interaction_cells(
        leaf_tiles.select(_TILE_KEY).distinct(), tree.top
    )
    tiled_stations = salted_join(
        interaction_cells, candidate_stations, [*_TILE_KEY, "_is_near"]
    ).select(*stations.columns, "_tile.*")

    # Add three hull vertices to each tile so that its stations are never all collinear.
    hull_vertices = (
        F.col("_corners")[F.floor(F.size("_corners") * i / 3).cast("int")]
        for i in range(3)
    )
    hull_stations = (
        tiled_targets.select(by, *_TILE_KEY)
        .distinct()
        .join(hulls, by)
        .select(by, *_TILE_KEY, F.inline(F.array(*hull_vertices)))
    )
    points = tiled_targets.unionByName(
        tiled_stations.unionByName(hull_stations.drop("_place")),
        allowMissingColumns=True,
    )
    return _apply_per_tile(
        points, tiled_targets, [by, *_TILE_KEY], interpolate_tile, targets.schema, limit
    )


def _select_active_tiles(tree: _Quadtree, level: int, coarser_level: int) -> DataFrame:
    """Select the tiles at ``level`` inside (``_thins``) or adjacent to a crowded neighbourhood at ``coarser_level``.

    Targets further out can be deferred: a triangle from there to a downsampled tile has boundary stations as vertices.
    """
    tiles = tree.crowded.where(F.col("_level") == coarser_level)
    ratio = 2 ** (coarser_level - level)
    should_downsample = F.lit(True)
    for axis in ("_column", "_row"):
        tiles = _explode_range(tiles, f"{axis}_step", -1, 2 * ratio)
        tiles = tiles.withColumn(
            axis, ratio * F.col(axis) - ratio // 2 + F.col(f"{axis}_step")
        )
        should_downsample &= F.col(f"{axis}_step").between(0, 2 * ratio - 1)
    return materialise(
        tiles.groupBy("_column", "_row").agg(
            F.bool_or(should_downsample).alias("_thins")
        ),
        "working-tiles",
    )


def _interpolate_by_triangulation(
    stations: DataFrame, targets: DataFrame, tree: _Quadtree, by: str, limit: int
) -> DataFrame:
    output_cols, top = targets.columns, tree.top

    def interpolate_tile(table: pa.Table) -> pa.Table:
        """Return the tile's targets, with values where resolved, and the stations it propagates to the next level."""
        positions, values, station_idx = _to_tile_coordinates(table)
        is_target = np.isnan(values)
        is_top_level = table["_level"][0].as_py() == top
        should_propagate = (
            ~is_target
            & table["_at_home"].to_numpy()
            & (table["_share"].to_numpy() == 0)
            & (not is_top_level)
        )
        if table["_thins"][0].as_py():
            should_propagate[should_propagate] = surfaces.flag_boundary_stations(
                positions[station_idx], positions[should_propagate]
            )
        values[is_target] = surfaces.interpolate_linear(
            positions[station_idx],
            values[station_idx],
            positions[is_target],
            is_top_level,
        )
        is_done = pa.array(is_target & (is_top_level | ~np.isnan(values)))
        return (
            _with_values(table, values, output_cols)
            .append_column("_is_done", is_done)
            .filter(is_target | should_propagate)
        )

    points = targets.unionByName(stations, allowMissingColumns=True)
    resolved = targets.limit(0)
    schema = StructType([*points.schema]).add("_is_done", "boolean")
    for level in [*range(tree.bottom, top, 2), top]:
        tiled_points = _assign_tiles(
            points.withColumn("_level", F.lit(level)),
            F.when(F.isnull("_value"), 0.0).otherwise(MARGIN),
        )
        if level == top:
            tiled_points = tiled_points.withColumn("_thins", F.lit(False))
        else:
            tiled_points = salted_join(
                tiled_points,
                _select_active_tiles(tree, level, min(level + 2, top)),
                ["_column", "_row"],
                "left",
            )
        active = tiled_points.where(F.isnotnull("_thins"))
        processed = _apply_per_tile(
            active,
            active.where(F.isnull("_value")),
            [by, *_TILE_KEY],
            interpolate_tile,
            schema,
            limit,
        )
        deferred = tiled_points.where(F.isnull("_thins") & F.col("_at_home")).select(
            *output_cols, F.lit(False).alias("_is_done")
        )
        level_result = materialise(processed.unionByName(deferred), "tiles")
        resolved = resolved.unionByName(
            level_result.where("_is_done").select(output_cols)
        )
        points = level_result.where(~F.col("_is_done")).select(output_cols)
    return resolved
