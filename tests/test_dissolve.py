"""Tests for dissolving polygons into outlines."""

import random

from riverflow.functions import geometry
from riverflow.operators import dissolve
from riverflow.operators.spatial import join_points_to_polygons
from riverflow.sources.schemas import POLYGON
from tests.support import make_df, make_ring, collect_sorted_rows, make_square


def dissolve_polygons(spark, rows):
    polygons_df = make_df(spark, f"name string, rings {POLYGON}", rows)
    return dissolve.assemble_polygons(
        dissolve.extract_boundary_edges(polygons_df, "name"), "name"
    )


def ring_areas(outlines_df):
    rings_df = outlines_df.selectExpr(
        "name", "piece", "posexplode(rings) AS (ring_no, ring)"
    )
    return collect_sorted_rows(
        rings_df.select("name", "piece", "ring_no", geometry.signed_area("ring"))
    )


def test_adjacent_polygons_merge_regardless_of_winding_order_and_extra_vertices(spark):
    densified_ring = make_ring(
        (2, 0), (4, 0), (4, 2), (2, 2), (2, 1.5), (2, 1.5), (2, 0.25)
    )
    rows = [
        ("a", [make_square(0, 0, 2)[::-1]]),
        ("a", [densified_ring]),
        ("a", [make_square(1, 2, 2)]),
        ("a", None),
        ("b", []),
    ]
    assert ring_areas(dissolve_polygons(spark, rows)) == [("a", 0, 0, 12.0)]


def test_unfilled_holes_are_preserved_and_islands_become_separate_polygons(spark):
    polygon_with_hole = [make_square(0, 0, 10), make_square(1, 1, 8)]
    rows = [
        ("filled", polygon_with_hole),
        ("filled", [make_square(1, 1, 8)]),
        ("nested", polygon_with_hole),
        ("nested", [make_square(3, 3, 4), make_square(4, 4, 1)]),
    ]
    assert ring_areas(dissolve_polygons(spark, rows)) == [
        ("filled", 0, 0, 100.0),
        ("nested", 0, 0, 100.0),
        ("nested", 0, 1, -64.0),
        ("nested", 1, 0, 16.0),
        ("nested", 1, 1, -1.0),
    ]


def count_connected_components(cells: set[tuple[int, int]]) -> int:
    unvisited, count = set(cells), 0
    while unvisited:
        count, frontier = count + 1, {unvisited.pop()}
        while frontier:
            frontier = unvisited & {
                (x + dx, y + dy)
                for x, y in frontier
                for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0))
            }
            unvisited -= frontier
    return count


def test_dissolving_random_cells_preserves_coverage_and_produces_simple_rings(spark):
    rng = random.Random(6)
    grid = [(x, y) for x in range(9) for y in range(9)]
    cells_by_name = {
        f"m{i:02d}": {cell for cell in grid if rng.random() < 0.62} for i in range(30)
    }
    outlines_df = dissolve_polygons(
        spark,
        [
            (name, [make_square(*cell, 1)])
            for name, cells in cells_by_name.items()
            for cell in cells
        ],
    )

    centres_df = make_df(
        spark, "x double, y double", [(x + 0.5, y + 0.5) for x, y in grid]
    )
    expected_centres = sorted(
        (name, x + 0.5, y + 0.5)
        for name, cells in cells_by_name.items()
        for x, y in cells
    )
    assert (
        collect_sorted_rows(
            join_points_to_polygons(centres_df, outlines_df), "name", "x", "y"
        )
        == expected_centres
    )
    assert collect_sorted_rows(outlines_df.groupBy("name").count()) == [
        (name, count_connected_components(cells))
        for name, cells in cells_by_name.items()
    ]
    for row in outlines_df.collect():
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
            for ring in row.rings
        )
