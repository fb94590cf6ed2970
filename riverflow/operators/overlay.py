"""Compute polygon intersection areas without clipping.

Every non-vertical edge is a lower or upper boundary of its polygon. On any vertical line, the overlap length of two
polygons is a signed sum of the distances between an edge of one and an edge of the other. The intersection area is thus
a plain aggregation over edge pairs, with no special cases for holes, concave shapes or shared borders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions import geometry
from riverflow.functions.numeric import lerp
from riverflow.operators.relational import salted_join
from riverflow.operators.spatial import join_overlapping_boxes
from riverflow.runtime import materialise, repartition_by_keys, run_concurrently

_EDGES_PER_STRIP = 8


def _index_polygons(polygons: DataFrame, id_col: str) -> DataFrame:
    vertices = F.flatten("rings")
    index_cols = {
        id_col: F.monotonically_increasing_id(),
        "_n_edges": F.size(vertices),
        **geometry.bounds(vertices),
    }
    return materialise(
        polygons.withColumns(index_cols).filter(F.col("min_x") < F.col("max_x")),
        "polygons",
    )


def _edges(polygons: DataFrame, keep_cols: Sequence[str], edge_col: str) -> DataFrame:
    """Extract non-vertical edges as structs of ``west`` and ``east`` endpoints and ``sign`` (1 lower, -1 upper)."""
    rings = polygons.select(*keep_cols, F.posexplode("rings").alias("ring_no", "ring"))
    interior_on_left = (geometry.signed_area("ring") > 0) == (F.col("ring_no") == 0)
    segments = rings.withColumns(
        {
            "land_on_left": interior_on_left,
            "following": F.slice("ring", 2, F.size("ring")),
        }
    )
    segments = segments.select(
        *keep_cols,
        "land_on_left",
        F.inline(F.arrays_zip("ring", "following")).alias("a", "b"),
    )
    a, b = F.col("a"), F.col("b")
    sign = F.when((a["x"] < b["x"]) == F.col("land_on_left"), 1).otherwise(-1)
    edge = F.struct(
        F.least(a, b).alias("west"), F.greatest(a, b).alias("east"), sign.alias("sign")
    )
    return segments.filter(a["x"] != b["x"]).select(*keep_cols, edge.alias(edge_col))


def _strip_index(x: Column) -> Column:
    """Return the index of the polygon's vertical strip that contains ``x``, clamped to the valid range."""
    n_strips = F.ceil(F.col("_n_edges") / _EDGES_PER_STRIP)
    strip = F.floor((x - F.col("min_x")) / (F.col("max_x") - F.col("min_x")) * n_strips)
    return F.greatest(F.least(strip, n_strips - 1), F.lit(0))


def _explode_to_strips(edges: DataFrame, edge_col: str) -> DataFrame:
    first, last = (
        _strip_index(F.col(f"{edge_col}.{endpoint}.x")) for endpoint in ("west", "east")
    )
    strips = edges.select(
        "*", F.posexplode(F.sequence(first, last)).alias(f"{edge_col}_step", "_strip")
    )
    return strips.drop("min_x", "max_x", "_n_edges")


def overlap_areas(
    left: DataFrame, right: DataFrame, cell_size: float = 8_000.0
) -> DataFrame:
    """Return ``overlap_m2`` for each pair of overlapping polygons (``rings``), with the other columns of both sides.

    Polygons that only touch or are close may also be returned, with an area of zero up to rounding error. Each left
    edge is joined only to the right edges that share a vertical strip with it, and each strip holds a few edges.
    """
    left_cols, right_cols = (
        [name for name in df.columns if name != "rings"] for df in (left, right)
    )
    left_indexed, right_indexed = run_concurrently(
        left.sparkSession,
        lambda: _index_polygons(left, "_left"),
        lambda: _index_polygons(right, "_right"),
    )
    strip_cols = ("_right", "min_x", "max_x", "_n_edges")
    boxes = left_indexed.select("_left", *geometry.BOUNDS), right_indexed.select(
        F.struct(*strip_cols).alias("_frame"), *geometry.BOUNDS
    )
    candidate_pairs = materialise(
        join_overlapping_boxes(*boxes, cell_size).select("_left", "_frame.*"),
        "polygon-pairs",
    )

    left_edges = _edges(
        repartition_by_keys(left_indexed, "_left"), ["_left"], "e"
    ).join(candidate_pairs, "_left")
    left_edges = left_edges.filter(
        (F.col("e.west.x") < F.col("max_x")) & (F.col("e.east.x") > F.col("min_x"))
    )
    edge_pairs = salted_join(
        _explode_to_strips(left_edges, "e"),
        _explode_to_strips(_edges(right_indexed, strip_cols, "f"), "f"),
        ["_right", "_strip"],
    )
    west = F.greatest("e.west.x", "f.west.x")
    east = F.least("e.east.x", "f.east.x")
    edge_pairs = edge_pairs.filter((west < east) & (F.least("e_step", "f_step") == 0))

    def interpolate_y(edge_col: str, x: Column) -> Column:
        a = F.col(edge_col)["west"]
        b = F.col(edge_col)["east"]
        return lerp(a["y"], b["y"], (x - a["x"]) / (b["x"] - a["x"]))

    p, q = F.col("p"), F.col("q")
    mean_gap = (
        F.when(p * q >= 0, F.abs(p + q)).otherwise((p * p + q * q) / F.abs(p - q)) / 2
    )
    area = F.sum(-F.col("e.sign") * F.col("f.sign") * mean_gap * (east - west) / 2)
    gap_cols = {
        name: interpolate_y("e", x) - interpolate_y("f", x)
        for name, x in (("p", west), ("q", east))
    }
    areas = (
        edge_pairs.withColumns(gap_cols)
        .groupBy("_left", "_right")
        .agg(area.alias("overlap_m2"))
    )
    areas = materialise(
        areas.join(left_indexed.select("_left", *left_cols), "_left"), "overlaps"
    )
    enriched = salted_join(
        areas, right_indexed.select("_right", *right_cols), ["_right"]
    )
    return enriched.select(*left_cols, *right_cols, "overlap_m2")
