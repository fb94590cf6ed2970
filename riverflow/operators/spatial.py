"""Spatial joins as equi-joins on grid cells. Points have planar ``x`` and ``y`` columns.

All other columns are preserved, so their names must not collide between the two sides of a join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions import geometry
from riverflow.operators.relational import salted_join, with_columns_no_inline
from riverflow.runtime import fits_broadcast

_CELL_KEY = ["_grid", "_column", "_row"]
_GRID_FACTORS = (1, 8, 64, 512, 4096, math.inf)
_MAX_CELLS_ACROSS = 4

# Distances within this tolerance are tied, so rounding error does not decide where a site on a confluence snaps.
SNAP_TIE_TOLERANCE_M = 1e-6


def make_points(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns plus ``x`` and ``y`` from the rows with finite coordinates."""
    return df.filter(geometry.has_finite_coordinates()).select(*columns, "x", "y")


def _explode_cell_range(low: Column, high: Column, size: Column | float) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _cell_size(base_size: float) -> Column:
    return F.lit([float(base_size * factor) for factor in _GRID_FACTORS])[
        F.col("_grid")
    ]


def _assign_grid_level(boxes: DataFrame, cell_size: float) -> DataFrame:
    """Add ``_grid``: the finest grid level at which each box is at most a few cells across."""
    min_x, min_y, max_x, max_y = map(F.col, geometry.BOUNDS)
    extent = F.greatest(max_x - min_x, max_y - min_y) / (cell_size * _MAX_CELLS_ACROSS)
    grid_level = F.coalesce(
        *(F.when(extent <= factor, level) for level, factor in enumerate(_GRID_FACTORS))
    )
    return with_columns_no_inline(
        boxes, {"_grid": grid_level, **{name: F.col(name) for name in geometry.BOUNDS}}
    )


def _explode_to_cells(boxes_with_level: DataFrame, cell_size: float) -> DataFrame:
    """Explode each box to one row per cell that it intersects at its ``_grid`` level."""
    min_x, min_y, max_x, max_y = map(F.col, geometry.BOUNDS)
    size = _cell_size(cell_size)
    return boxes_with_level.withColumn(
        "_column", _explode_cell_range(min_x, max_x, size)
    ).withColumn("_row", _explode_cell_range(min_y, max_y, size))


def _grids_to_probe(probes: DataFrame, boxes_with_level: DataFrame) -> Column:
    """Return the grid levels that contain a box, or all levels if ``probes`` is too small to justify the extra scan."""
    levels = (
        range(len(_GRID_FACTORS))
        if fits_broadcast(probes)
        else boxes_with_level.agg(F.collect_set("_grid")).first()[0]
    )
    return F.lit(sorted(levels)).cast("array<int>")


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, cell_size: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every box (``min_x``, ``min_y``, ``max_x``, ``max_y``) that contains it, once per pair.

    Each box is indexed at the finest level of a hierarchical grid at which it is at most a few cells across, and
    each point probes one cell per level in use. This bounds the replication of large boxes and avoids comparing
    small boxes with distant points. Hot cells are salted across tasks. ``cell_size`` applies to the finest level
    and affects only performance. ``on`` lists additional equi-join keys.
    """
    boxes_with_level = _assign_grid_level(boxes, cell_size)
    size = _cell_size(cell_size)
    probes = points.withColumn(
        "_grid", F.explode(_grids_to_probe(points, boxes_with_level))
    ).withColumns(
        {"_column": F.floor(F.col("x") / size), "_row": F.floor(F.col("y") / size)}
    )
    min_x, min_y, max_x, max_y = map(F.col, geometry.BOUNDS)
    is_inside = F.col("x").between(min_x, max_x) & F.col("y").between(min_y, max_y)
    return (
        salted_join(
            probes, _explode_to_cells(boxes_with_level, cell_size), [*on, *_CELL_KEY]
        )
        .filter(is_inside)
        .drop(*_CELL_KEY, *geometry.BOUNDS)
    )


def join_overlapping_boxes(
    left: DataFrame, right: DataFrame, cell_size: float
) -> DataFrame:
    """Join each left box to every right box that it overlaps or touches, once per pair.

    Boxes are joined at the grid level of the larger one. Pairs are deduplicated by keeping only the match in the
    cell that contains the south-west corner of their intersection.
    """
    size = _cell_size(cell_size)

    def probe_index(
        probe_boxes: DataFrame, indexed_boxes: DataFrame, min_level_offset: int
    ) -> DataFrame:
        levels = F.filter(
            _grids_to_probe(probe_boxes, indexed_boxes),
            lambda level: level >= F.col("_grid") + min_level_offset,
        )
        probes = _explode_to_cells(
            probe_boxes.withColumn("_grid", F.explode(levels)), cell_size
        )
        probes = probes.withColumn("_guest", F.struct(*geometry.BOUNDS)).drop(
            *geometry.BOUNDS
        )
        pairs = salted_join(
            probes, _explode_to_cells(indexed_boxes, cell_size), _CELL_KEY
        )
        for axis, cell_col in (("x", "_column"), ("y", "_row")):
            low = F.greatest(f"min_{axis}", f"_guest.min_{axis}")
            high = F.least(f"max_{axis}", f"_guest.max_{axis}")
            pairs = pairs.filter(
                (low <= high) & (F.floor(low / size) == F.col(cell_col))
            )
        return pairs.drop(*_CELL_KEY, "_guest", *geometry.BOUNDS)

    left = _assign_grid_level(left, cell_size)
    right = _assign_grid_level(right, cell_size)
    return probe_index(left, right, min_level_offset=0).unionByName(
        probe_index(right, left, min_level_offset=1)
    )


def join_points_to_polygons(
    points: DataFrame,
    polygons: DataFrame,
    cell_size: float = 8_000.0,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every polygon (``rings``) that contains it and has equal ``on`` keys. Edges count as inside."""
    boxes = polygons.withColumns(geometry.bounds(F.flatten("rings")))
    return (
        join_points_to_boxes(points, boxes, cell_size, on)
        .filter(geometry.polygon_contains("rings"))
        .drop("rings")
    )


def snap_to_lines(
    points: DataFrame,
    lines: DataFrame,
    point_id: str,
    line_id: str,
    max_distance: float,
) -> DataFrame:
    """Add the ``line_id`` and ``distance_m`` of each point's nearest line (``vertices``), breaking ties by lowest id.

    Points with no line within ``max_distance`` are dropped.
    """
    boxes = lines.select(line_id, "vertices").withColumns(
        geometry.bounds("vertices", margin=max_distance)
    )
    distance = F.col("distance_m")
    point_window = Window.partitionBy(point_id)
    return (
        join_points_to_boxes(points, boxes, cell_size=8 * max_distance)
        .select(
            *points.columns,
            line_id,
            geometry.distance_to_line("vertices").alias("distance_m"),
        )
        # Any number of lines may share a vertex or be duplicates, so collapse equidistant lines before the shuffle.
        .groupBy(*points.columns, distance)
        .agg(F.min(line_id).alias(line_id))
        .withColumn("shortest", F.min(distance).over(point_window))
        .filter(
            distance
            <= F.least(F.col("shortest") + SNAP_TIE_TOLERANCE_M, F.lit(max_distance))
        )
        .groupBy(*points.columns)
        .agg(
            F.min(line_id).alias(line_id),
            F.min_by(distance, line_id).alias("distance_m"),
        )
    )


def join_within_distance(
    targets: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Join each target to every point within ``radius``. ``distance_m`` replaces the coordinate columns."""
    x, y = F.col("_x"), F.col("_y")
    probes = (
        targets.withColumnsRenamed({"x": "_x", "y": "_y"})
        .withColumn("_column", _explode_cell_range(x - radius, x + radius, radius))
        .withColumn("_row", _explode_cell_range(y - radius, y + radius, radius))
    )
    indexed_points = points.withColumns(
        {"_column": F.floor(F.col("x") / radius), "_row": F.floor(F.col("y") / radius)}
    )
    return (
        probes.join(indexed_points, ["_column", "_row"])
        .withColumn("distance_m", geometry.norm(F.col("x") - x, F.col("y") - y))
        .filter(F.col("distance_m") <= radius)
        .drop("_column", "_row", "_x", "_y", "x", "y")
    )


def compute_centroids(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``area_m2`` and the centroid ``x``, ``y`` of each feature with a positive area.

    The input has one row per polygon (``piece``) of a feature. Each ring is fan-triangulated from its first vertex.
    """
    ring_key = [*keys, "piece", "ring_no"]
    apex = F.col("apex")
    a = F.col("a")
    b = F.col("b")
    triangles = polygons.select(
        *keys, "piece", F.posexplode("rings").alias("ring_no", "ring")
    ).select(
        *ring_key,
        F.get("ring", 0).alias("apex"),
        F.inline(F.arrays_zip("ring", F.slice("ring", 2, F.size("ring")))).alias(
            "a", "b"
        ),
    )
    signed_area = geometry.cross_product(a, b, apex["x"], apex["y"]) / 2
    moments = (
        F.sum(signed_area * (apex[axis] + a[axis] + b[axis]) / 3).alias(axis)
        for axis in "xy"
    )
    rings = triangles.groupBy(*ring_key).agg(
        F.sum(signed_area).alias("signed"), *moments
    )

    # Add the exterior ring and subtract the holes, regardless of winding order.
    sign = F.signum("signed") * F.when(F.col("ring_no") == 0, 1).otherwise(-1)
    area = F.sum(sign * F.col("signed"))
    centroid = (
        F.try_divide(F.sum(sign * F.col(axis)), area).alias(axis) for axis in "xy"
    )
    return (
        rings.groupBy(*keys)
        .agg(area.alias("area_m2"), *centroid)
        .filter(F.col("area_m2") > 0)
    )
