"""Planar geometry on nested columns.

A point is ``struct<x, y>`` and a line or ring is an array of points. A polygon is an array of closed
rings: the shell first, then its holes, each in either winding order.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverflow.functions import ColumnOrName, as_column
from riverflow.functions.numeric import is_finite, coalesce_zero

BOUNDS = ("min_x", "min_y", "max_x", "max_y")

# Maps each geometry kind to its well-known text (WKT) tag and coordinate nesting depth.
_WKT_TYPES = {
    "point": ("POINT", 1),
    "line": ("LINESTRING", 1),
    "polygon": ("POLYGON", 2),
    "multipolygon": ("MULTIPOLYGON", 3),
}


def has_finite_coordinates(x: ColumnOrName = "x", y: ColumnOrName = "y") -> Column:
    """Return whether both coordinates are finite; never null."""
    return is_finite(x) & is_finite(y)


def is_non_empty_geometry(geometry: ColumnOrName) -> Column:
    """Return whether a line has at least one vertex or a polygon has at least one ring; never null."""
    return as_column(geometry).isNotNull() & (F.size(geometry) > 0)


def norm(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm of the vector ``(dx, dy)``."""
    return F.sqrt(dx * dx + dy * dy)


def bounds(vertices: ColumnOrName, margin: float = 0.0) -> dict[str, Column]:
    """Return the bounding box as :data:`BOUNDS` columns, padded by ``margin``; null if there are no vertices."""
    xs = as_column(vertices)["x"]
    ys = as_column(vertices)["y"]
    return {
        "min_x": F.array_min(xs) - margin,
        "min_y": F.array_min(ys) - margin,
        "max_x": F.array_max(xs) + margin,
        "max_y": F.array_max(ys) + margin,
    }


def _map_edges(vertices: Column, edge_fn: Callable[[Column, Column], Column]) -> Column:
    """Apply ``edge_fn`` to consecutive vertices. The last pairs with itself, so one vertex gives a zero-length edge."""
    next_vertices = F.concat(
        F.slice(vertices, 2, F.size(vertices)), F.slice(vertices, -1, 1)
    )
    return F.zip_with(vertices, next_vertices, edge_fn)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def cross_product(a: Column, b: Column, x: Column, y: Column) -> Column:
    """Return twice the signed area of triangle ``a``, ``b``, ``(x, y)``; positive if the point is left of the edge."""
    return (a["x"] - x) * (b["y"] - y) - (b["x"] - x) * (a["y"] - y)


def line_length(vertices: ColumnOrName) -> Column:
    """Return the length of a line, or 0 if it is null or has fewer than two vertices."""
    return coalesce_zero(
        _array_sum(
            _map_edges(
                as_column(vertices), lambda a, b: norm(b["x"] - a["x"], b["y"] - a["y"])
            )
        )
    )


def distance_to_edge(a: Column, b: Column, x: Column, y: Column) -> Column:
    """Return the shortest distance from a point to the line segment from ``a`` to ``b``."""
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    px = x - a["x"]
    py = y - a["y"]
    fraction = F.least(
        F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    return F.hypot(px - fraction * dx, py - fraction * dy)


def distance_to_line(
    vertices: ColumnOrName, x: ColumnOrName = "x", y: ColumnOrName = "y"
) -> Column:
    """Return the shortest distance from a point to a polyline, or null if it has no vertices."""
    x, y = as_column(x), as_column(y)
    return F.array_min(
        _map_edges(as_column(vertices), lambda a, b: distance_to_edge(a, b, x, y))
    )


def signed_area(ring: ColumnOrName) -> Column:
    """Return the signed area of a ring, positive for anticlockwise winding.

    Triangles are summed from the first vertex rather than the grid origin to preserve precision with large coordinates.
    """
    first_vertex = F.get(ring, 0)
    return (
        _array_sum(
            _map_edges(
                as_column(ring),
                lambda a, b: cross_product(a, b, first_vertex["x"], first_vertex["y"]),
            )
        )
        / 2
    )


def polygon_area(rings: ColumnOrName) -> Column:
    """Return the area of the shell minus its holes, or 0 if there are no rings."""
    areas = F.transform(
        rings,
        lambda ring, i: F.when(i == 0, 1).otherwise(-1) * F.abs(signed_area(ring)),
    )
    return coalesce_zero(_array_sum(areas))


def polygon_contains(
    rings: ColumnOrName, x: ColumnOrName = "x", y: ColumnOrName = "y"
) -> Column:
    """Return whether the point is inside the polygon (even-odd rule) or on its boundary."""
    x, y = as_column(x), as_column(y)

    def count_crossings(a: Column, b: Column) -> Column:
        """Count the edge's crossings of a ray cast east from the point; NaN if the point is on the edge."""
        orientation = cross_product(a, b, x, y)
        ends_above = b["y"] > y
        in_x_range = (a["x"] - x) * (b["x"] - x) <= 0
        return (
            F.when((a["y"] - y) * (b["y"] - y) > 0, 0.0)
            .when(in_x_range & (orientation == 0), math.nan)
            .when(((a["y"] > y) != ends_above) & ((orientation > 0) == ends_above), 1.0)
            .otherwise(0.0)
        )

    # NaN propagates through the sum and is not even, so one pass detects both interior and boundary points.
    return (
        _array_sum(
            F.flatten(
                F.transform(rings, lambda ring: _map_edges(ring, count_crossings))
            )
        )
        % 2
        != 0
    )


def convex_contains(vertices: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Return whether ``x``, ``y`` is inside or within ``tolerance`` of an anticlockwise convex polygon; never null."""
    vertices, x, y = as_column(vertices), F.col("x"), F.col("y")

    def is_left_of_edge(i: Column) -> Column:
        a = vertices[i - 1]
        b = vertices[i % F.size(vertices)]
        orientation = cross_product(a, b, x, y)
        return (orientation >= 0) | (
            orientation >= -tolerance * norm(b["x"] - a["x"], b["y"] - a["y"])
        )

    is_inside = F.when(
        F.size(vertices) > 0,
        F.forall(F.sequence(F.lit(1), F.size(vertices)), is_left_of_edge),
    )
    return F.coalesce(is_inside, F.lit(False))


def well_known_text(geometry: ColumnOrName, kind: str) -> Column:
    """Serialise a ``point``, ``line``, ``polygon`` or ``multipolygon`` as WKT for GIS tools."""

    def format_coordinates(part: Column, depth: int) -> Column:
        if depth == 0:
            return F.concat_ws(" ", part["x"], part["y"])
        items = F.array_join(
            F.transform(part, lambda item: format_coordinates(item, depth - 1)), ", "
        )
        return F.when(F.size(part) == 0, "EMPTY").otherwise(
            F.concat(F.lit("("), items, F.lit(")"))
        )

    geometry, (tag, depth) = as_column(geometry), _WKT_TYPES[kind]
    body = format_coordinates(F.array(geometry) if kind == "point" else geometry, depth)
    return F.when(geometry.isNotNull(), F.concat(F.lit(f"{tag} "), body))


def parse_wkt(wkt: ColumnOrName) -> dict[str, Column]:
    """Parse WKT in any format written by :func:`well_known_text` into ``geometry_type`` and ``parts`` columns.

    Every type is normalised to multipolygon nesting depth. ``parts`` is null unless the input is in a supported
    format with two finite coordinates per point.
    """
    wkt = F.upper(wkt)
    tag = F.regexp_extract(wkt, r"^\s*([A-Z]+)", 1)
    # Convert the WKT body to JSON by quoting each point and replacing parentheses with square brackets.
    body = F.replace(
        F.regexp_replace(wkt, r"^\s*[A-Z]+", ""), F.lit("EMPTY"), F.lit("()")
    )
    body = F.regexp_replace(
        body, r"(?<=[(,])\s*+([-+.0-9E]++)\s++([-+.0-9E]++)", '{"x":"$1","y":"$2"}'
    )
    body = F.replace(F.replace(body, F.lit("("), F.lit("[")), F.lit(")"), F.lit("]"))
    n_missing_levels = F.coalesce(
        *(F.when(tag == name, 3 - depth) for name, depth in _WKT_TYPES.values())
    )
    opening, closing = (F.repeat(F.lit(bracket), n_missing_levels) for bracket in "[]")
    json_text = F.concat(F.lit('{"parts":'), opening, body, closing, F.lit("}"))
    parsed = F.from_json(
        json_text, "parts array<array<array<struct<x:string,y:string>>>>"
    )["parts"]

    def cast_coordinates(part: Column, depth: int) -> Column:
        if depth == 0:
            return F.struct(
                *(part[axis].try_cast("double").alias(axis) for axis in "xy")
            )
        return F.transform(part, lambda item: cast_coordinates(item, depth - 1))

    def is_valid(parts: Column) -> Column:
        points = F.flatten(F.flatten(parts))
        return F.forall(points, lambda p: has_finite_coordinates(p["x"], p["y"])) & (
            (tag != "POINT") | (F.size(points) <= 1)
        )

    parts = F.get(F.filter(F.array(cast_coordinates(parsed, 3)), is_valid), 0)
    return {"geometry_type": F.nullif(tag, F.lit("")), "parts": parts}
