"""Dissolve adjacent polygons into their combined boundary.

When every ring is oriented with its interior on the left, an edge shared by two polygons appears once in each
direction. Summing directions per edge therefore cancels the interior edges and leaves the boundary.
This is a plain aggregation, and it can be reapplied to its own output to dissolve areas hierarchically. The remaining
edges are grouped into closed walks by graph traversal. Rings are assembled one walk at a time, so a task never
has to hold an entire boundary or the polygons inside it.

An *edge* row has the endpoints ``a`` and ``b``, in ascending order, and ``direction``: +1 from ``a`` to ``b``.
"""

from __future__ import annotations

import cmath
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions import geometry
from riverflow.operators import network
from riverflow.operators.spatial import join_points_to_boxes, join_points_to_polygons
from riverflow.runtime import checkpoint, materialise, repartition_by_keys
from riverflow.sources.schemas import LINE

# A vertex within this distance of a neighbouring polygon's edge is treated as lying on it.
EDGE_TOLERANCE_M = 1e-6

_ENDPOINT_COLUMNS = ("ax", "ay", "bx", "by")
_EDGE_CELL_M = 64.0
_WALK_TILE_M = 1_024_000.0


def _endpoint_struct(endpoint: str) -> Column:
    return F.struct(F.col(f"{endpoint}x").alias("x"), F.col(f"{endpoint}y").alias("y"))


def _steps_to_edges(segments: DataFrame, key: str) -> DataFrame:
    """Normalise directed segments (``start``, ``stop``, ``direction``) into edge rows."""
    start, stop = F.col("start"), F.col("stop")
    a = F.least(start, stop)
    b = F.greatest(start, stop)
    direction = F.when(start < stop, 1).otherwise(-1) * F.col("direction")
    endpoint_cols = (
        coord.alias(name)
        for name, coord in zip(_ENDPOINT_COLUMNS, (a["x"], a["y"], b["x"], b["y"]))
    )
    return segments.filter(start != stop).select(
        key, *endpoint_cols, direction.alias("direction")
    )


def cancel_shared_edges(edges: DataFrame, key: str) -> DataFrame:
    """Sum edge directions per ``key`` and drop the edges that cancel out."""
    net_edges = edges.groupBy(key, *_ENDPOINT_COLUMNS).agg(
        F.sum("direction").alias("direction")
    )
    return net_edges.filter(F.col("direction") != 0)


def _split_at_vertices(edges: DataFrame, key: str) -> DataFrame:
    """Split edges at T-junctions, since adjacent polygons may use different vertices for a shared border."""
    vertices = edges.select(
        F.inline(F.array(_endpoint_struct("a"), _endpoint_struct("b")))
    ).distinct()
    boxes = edges.withColumns(
        geometry.bounds(
            F.array(_endpoint_struct("a"), _endpoint_struct("b")),
            margin=EDGE_TOLERANCE_M,
        )
    )
    vertex = F.struct("x", "y")
    on_edge = (
        geometry.distance_to_edge(
            _endpoint_struct("a"), _endpoint_struct("b"), F.col("x"), F.col("y")
        )
        <= EDGE_TOLERANCE_M
    )
    edge_window = Window.partitionBy(key, *_ENDPOINT_COLUMNS).orderBy(
        F.hypot(F.col("x") - F.col("ax"), F.col("y") - F.col("ay"))
    )
    split_points = join_points_to_boxes(vertices, boxes, _EDGE_CELL_M).filter(on_edge)
    return _steps_to_edges(
        split_points.withColumns(
            {"start": vertex, "stop": F.lead(vertex).over(edge_window)}
        ),
        key,
    )


def extract_boundary_edges(polygons: DataFrame, key: str) -> DataFrame:
    """Return the boundary edges of each ``key``'s polygons (``rings``), which must not overlap."""
    rings = polygons.select(key, F.posexplode("rings").alias("ring_no", "ring"))
    interior_on_left = (geometry.signed_area("ring") > 0) == (F.col("ring_no") == 0)
    segments = (
        rings.withColumn("direction", F.when(interior_on_left, 1).otherwise(-1))
        .withColumn("following", F.slice("ring", 2, F.size("ring")))
        .select(
            key,
            "direction",
            F.inline(F.arrays_zip("ring", "following")).alias("start", "stop"),
        )
    )
    unmatched = materialise(
        cancel_shared_edges(_steps_to_edges(segments, key), key), "edges"
    )
    return cancel_shared_edges(_split_at_vertices(unmatched, key), key)


def _trace_rings(starts: list[complex], stops: list[complex]) -> Iterator[np.ndarray]:
    """Chain directed edges into simple closed rings.

    Where rings touch, the traversal takes the leftmost turn so that it keeps following the same face.
    A ring is emitted whenever a vertex is revisited.
    """
    adjacency = defaultdict(list)
    for start, stop in zip(starts, stops):
        adjacency[start].append(stop)
    for origin in starts:
        path, path_index, previous = [origin], {origin: 0}, origin - 1
        while successors := adjacency[path[-1]]:
            current = path[-1]
            if len(successors) > 1:
                successors.sort(
                    key=lambda stop: cmath.phase(
                        (stop - current) / (current - previous)
                    )
                )
            stop, previous = successors.pop(), current
            if stop in path_index:
                yield np.array([*path[path_index[stop] :], stop])
                while path[-1] != stop:
                    del path_index[path.pop()]
            else:
                path_index[stop] = len(path)
                path.append(stop)


def _build_ring_table(segments: pa.Table, key: str) -> pa.Table:
    starts, stops = (
        segments[f"{endpoint}x"].to_numpy() + 1j * segments[f"{endpoint}y"].to_numpy()
        for endpoint in "ab"
    )
    order = np.lexsort((stops, starts))
    rings = list(_trace_rings(starts[order].tolist(), stops[order].tolist()))
    vertices = np.concatenate([np.empty(0, complex), *rings])
    points = pa.StructArray.from_arrays(
        [pa.array(vertices.real), pa.array(vertices.imag)], ["x", "y"]
    )
    ring_array = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rings)], dtype=np.int32), points
    )
    return pa.table(
        {key: segments[key].take(np.zeros(len(rings), int)), "ring": ring_array}
    )


def _assign_closed_walks(edges: DataFrame, key: str) -> DataFrame:
    """Orient each edge from ``a`` to ``b`` and label it with the closed ``walk`` found by taking leftmost turns."""
    is_forward = F.col("direction") > 0
    opposite = dict(
        zip(_ENDPOINT_COLUMNS, _ENDPOINT_COLUMNS[2:] + _ENDPOINT_COLUMNS[:2])
    )
    oriented_cols = (
        F.when(is_forward, F.col(name)).otherwise(F.col(opposite[name])).alias(name)
        for name in _ENDPOINT_COLUMNS
    )
    segments = edges.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.abs("direction")))
    ).select(key, *oriented_cols)
    segments = materialise(
        segments.withColumn("node", F.monotonically_increasing_id()), "steps"
    )

    def build_incidence(endpoint: str, other: str, sign: int) -> Column:
        angle = F.atan2(
            F.col(f"{other}y") - F.col(f"{endpoint}y"),
            F.col(f"{other}x") - F.col(f"{endpoint}x"),
        )
        return F.struct(
            _endpoint_struct(endpoint).alias("vertex"),
            angle.alias("angle"),
            F.lit(sign).alias("arrives"),
        )

    # Pair incoming and outgoing segments clockwise around each vertex by nesting depth, as in bracket matching.
    incidences = segments.select(
        key,
        "node",
        F.inline(F.array(build_incidence("a", "b", -1), build_incidence("b", "a", 1))),
    )
    clockwise = (F.desc("angle"), "node")
    sign = F.col("arrives")
    depth = F.sum(sign).over(
        Window.partitionBy(key, "vertex").orderBy(*clockwise)
    ) - F.least(sign, F.lit(0))
    depth_window = Window.partitionBy(key, "vertex", "depth").orderBy(*clockwise)
    next_node = F.coalesce(
        F.lead("node").over(depth_window), F.first("node").over(depth_window)
    )
    tile_cols = (
        F.shiftleft(F.hash(key).cast("long"), 16)
        + F.floor(F.col("vertex")[axis] / _WALK_TILE_M)
        for axis in "xy"
    )
    links = (
        incidences.withColumn("depth", depth)
        .withColumn("target", next_node)
        .filter(sign > 0)
    )
    links = links.withColumns(
        {"ending": F.lit(None).cast("string"), **dict(zip(network.TILE_KEY, tile_cols))}
    )
    return segments.join(
        network.trace_paths(links).select("node", F.col("end").alias("walk")), "node"
    )


def assemble_polygons(edges: DataFrame, key: str) -> DataFrame:
    """Assemble each ``key``'s boundary edges into polygons with ``rings`` and a ``piece`` index, largest first.

    Shells are oriented anticlockwise and holes clockwise. Each hole is assigned to its smallest enclosing shell.
    """
    walks = repartition_by_keys(_assign_closed_walks(edges, key), "walk").groupBy(
        "walk"
    )
    rings = walks.applyInArrow(
        lambda segments: _build_ring_table(segments, key),
        f"{key} {dict(edges.dtypes)[key]}, ring {LINE}",
    )
    # Key each ring by its area and first edge, so that the largest sorts first.
    area = F.col("area")
    ring_id = F.struct(
        -F.abs(area), F.slice("ring", 1, 2), F.monotonically_increasing_id()
    )
    rings = checkpoint(
        rings.withColumn("area", geometry.signed_area("ring")).withColumn(
            "ring_id", ring_id
        )
    )
    shells = rings.filter(area > 0).withColumn("shell", F.col("ring_id"))
    holes = rings.filter(area < 0)

    midpoint_cols = (
        ((F.col("ring")[0][axis] + F.col("ring")[1][axis]) / 2).alias(axis)
        for axis in "xy"
    )
    shell_polygons = shells.select(key, "shell", F.array("ring").alias("rings"))
    enclosing_shells = join_points_to_polygons(
        holes.select(key, "ring_id", *midpoint_cols), shell_polygons, on=[key]
    )
    assigned_holes = holes.join(
        enclosing_shells.groupBy("ring_id").agg(F.max("shell").alias("shell")),
        "ring_id",
    )
    sorted_rings = F.sort_array(F.collect_list(F.struct("ring_id", "ring")))["ring"]
    polygons = (
        shells.unionByName(assigned_holes)
        .groupBy(key, "shell")
        .agg(sorted_rings.alias("rings"))
    )
    piece_index = F.row_number().over(Window.partitionBy(key).orderBy("shell")) - 1
    return (
        shells.select(key, "shell", piece_index.alias("piece"))
        .join(polygons, [key, "shell"])
        .drop("shell")
    )
