"""Tests for geometry, projection and grid-based spatial joins against worked examples and brute-force results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riverflow.functions import geometry
from riverflow.operators import spatial
from riverflow.operators.projection import TransverseMercator, reproject
from riverflow.sources.schemas import LINE, POLYGON
from tests.support import (
    assert_close,
    make_df,
    make_line,
    make_ring,
    collect_sorted_rows,
    session_setting,
    make_square,
)

POINTS_SCHEMA = "id int, x double, y double"


def test_point_in_box_join_matches_brute_force_across_box_sizes(spark):
    rng = random.Random(1)
    points = [(i, rng.randint(-60, 60), rng.randint(-60, 60)) for i in range(200)] + [
        (200, 1e300, -1e300)
    ]
    boxes = []
    for i, size in enumerate([0, 1, 4, 5, 30, 33, 500, 1e4, 1e9, 1e15] * 8):
        x, y = rng.randint(-60, 60), rng.randint(-60, 60)
        boxes.append((i, x - size, y, x, y + size))
    joined_df = spatial.join_points_to_boxes(
        make_df(spark, POINTS_SCHEMA, points),
        make_df(
            spark,
            "box int, min_x double, min_y double, max_x double, max_y double",
            [*boxes, (-1, *[None] * 4)],
        ),
        cell_size=1.0,
    )
    expected = [
        (i, box)
        for i, x, y in points
        for box, x1, y1, x2, y2 in boxes
        if x1 <= x <= x2 and y1 <= y <= y2
    ]
    assert collect_sorted_rows(joined_df, "id", "box") == expected


def test_large_polygon_join_avoids_partition_skew(spark):
    points_df = spark.range(0, 4_000, numPartitions=4).selectExpr(
        "id", "double(id % 63) AS x", "double(id % 61) AS y"
    )
    large_polygon_df = make_df(
        spark, f"rings {POLYGON}", [([make_square(-1e8, -1e8, 2e8)],)]
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_counts_df = (
            spatial.join_points_to_polygons(points_df, large_polygon_df)
            .groupBy(F.spark_partition_id())
            .count()
        )
        counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 4_000 and max(counts) <= 2_000


def test_box_overlap_join_returns_each_pair_once_across_box_sizes(spark):
    rng = random.Random(2)

    def make_random_boxes():
        corners = (
            (rng.randint(-60, 60), rng.randint(-60, 60), size)
            for size in [0, 1, 5, 30, 33, 500, 1e9] * 8
        )
        return [(i, x - size, y, x, y + size) for i, (x, y, size) in enumerate(corners)]

    left = make_random_boxes()
    right = make_random_boxes()
    bounds_schema = "min_x double, min_y double, max_x double, max_y double"
    input_dfs = make_df(spark, f"a int, {bounds_schema}", left), make_df(
        spark, f"b int, {bounds_schema}", right
    )
    joined_df = spatial.join_overlapping_boxes(*input_dfs, cell_size=1.0)
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if all(a[i] <= b[i + 2] and b[i] <= a[i + 2] for i in (1, 2))
    ]
    assert collect_sorted_rows(joined_df, "a", "b") == expected


@pytest.mark.parametrize("direction", [1, -1])
def test_point_in_polygon_join_includes_boundaries_and_excludes_holes(spark, direction):
    polygon_with_hole = [make_square(0, 0, 10)[::direction], make_square(4, 4, 2)]
    polygons_df = make_df(
        spark,
        f"name string, rings {POLYGON}",
        [("holed", polygon_with_hole), ("none", None), ("empty", [])],
    )
    inside = [(1, 1), (10, 5), (0, 0), (4, 5), (6, 6), (2, 4), (5, 10)]
    outside = [(5, 5), (11, 5), (-1, 0), (10.000001, 10)]
    points_df = make_df(
        spark, POINTS_SCHEMA, [(i, *point) for i, point in enumerate(inside + outside)]
    )
    assert collect_sorted_rows(
        spatial.join_points_to_polygons(points_df, polygons_df), "x", "y"
    ) == sorted(inside)


def test_ray_casting_handles_rays_through_concave_polygon_vertices(spark):
    concave_polygon_df = make_df(
        spark,
        f"rings {POLYGON}",
        [([make_ring((0, 0), (8, 0), (8, 4), (6, 2), (4, 4), (2, 2), (0, 4))],)],
    )
    grid = [(x / 2, y / 2) for x in range(-1, 18) for y in range(-1, 10)]
    expected = [(x, y) for x, y in grid if 0 <= x <= 8 and 0 <= y <= 2 + abs(x % 4 - 2)]
    assert (
        collect_sorted_rows(
            spatial.join_points_to_polygons(
                make_df(spark, "x double, y double", grid), concave_polygon_df
            )
        )
        == expected
    )


def test_distance_join_matches_brute_force_with_inclusive_radius(spark):
    rng = random.Random(2)
    targets, points = (
        [(i, rng.uniform(-2e5, 2e5), rng.uniform(-2e5, 2e5)) for i in range(60)]
        for _ in "ab"
    )
    targets.append((60, 0, 0))
    points += [(60, -30_000, 40_000), (61, 30_000, 40_001), (62, 50_000, 0)]
    pairs_df = spatial.join_within_distance(
        make_df(spark, "target int, x double, y double", targets),
        make_df(spark, POINTS_SCHEMA, points),
        50_000,
    )
    distances = [(i, j, math.dist(a, b)) for i, *a in targets for j, *b in points]
    assert_close(
        collect_sorted_rows(pairs_df), [row for row in distances if row[2] <= 50_000]
    )


def test_snap_to_lines_selects_nearest_line_and_breaks_ties_by_id(spark):
    lines = [
        (9, make_line((0, 0), (0, 0), (1000, 0))),
        (3, make_line((1000, 0), (1000, 900_000))),
        (5, make_line((5000, 0))),
        (1, None),
        (2, []),
    ]
    points = [
        (1, 400, 30),
        (2, 1000, 0),
        (3, 5060, 80),
        (4, 5060, 80.1),
        (5, 990, 456_789),
    ]
    snapped_df = spatial.snap_to_lines(
        make_df(spark, POINTS_SCHEMA, points),
        make_df(spark, f"line int, vertices {LINE}", lines),
        "id",
        "line",
        100,
    )
    assert_close(
        collect_sorted_rows(snapped_df, "id", "line", "distance_m"),
        [(1, 9, 30.0), (2, 3, 0.0), (3, 5, 100.0), (5, 3, 10.0)],
    )


def test_centroids_are_area_weighted_and_exclude_holes(spark):
    polygon_parts = [
        ("corner", [make_ring((0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2))]),
        ("far", [make_square(1_600_000.1, 5_000_000.1, 1)[::-1]]),
        ("flat", [make_ring((0, 0), (1, 1), (2, 2))]),
        ("holed", [make_square(0, 0, 4), make_square(0.5, 0.5, 1)]),
        ("holed", [make_square(10, 0, 1)]),
        ("holed", None),
        ("void", []),
    ]
    expected = [
        ("corner", 3.0, 5 / 6, 5 / 6),
        ("far", 1.0, 1_600_000.6, 5_000_000.6),
        ("holed", 16.0, 41.5 / 16, 31.5 / 16),
    ]
    parts_df = make_df(
        spark,
        f"piece int, name string, rings {POLYGON}",
        [(i, *row) for i, row in enumerate(polygon_parts)],
    )
    assert_close(
        collect_sorted_rows(spatial.compute_centroids(parts_df, ["name"])), expected
    )


def test_line_length_is_zero_with_fewer_than_two_vertices(spark):
    lines_df = make_df(
        spark,
        f"vertices {LINE}",
        [
            (None,),
            ([],),
            (make_line((1, 1)),),
            (make_line((0, 0), (3, 4), (3, 4), (3, 5)),),
        ],
    )
    assert collect_sorted_rows(lines_df.select(geometry.line_length("vertices"))) == [
        (0.0,),
        (0.0,),
        (0.0,),
        (6.0,),
    ]


def test_converts_polygons_to_wkt(spark):
    polygons_df = make_df(
        spark, f"rings {POLYGON}", [([make_ring((0, 0), (1, 0), (0, 1.5))],)]
    )
    (wkt,) = polygons_df.select(
        geometry.well_known_text(F.array("rings"), "multipolygon")
    ).first()
    assert wkt == "MULTIPOLYGON (((0.0 0.0, 1.0 0.0, 0.0 1.5, 0.0 0.0)))"


def test_central_meridian_projection_repeats_every_360_degrees(spark):
    coordinates_df = make_df(
        spark,
        "lon double, lat double",
        [(-187, -44), (173, -44), (173, 0), (533, -44), (None, -44)],
    )
    on_meridian = (1_600_000.0, 5_128_127.16)
    expected = [
        (None, None),
        on_meridian,
        on_meridian,
        on_meridian,
        (1_600_000.0, 10_000_000.0),
    ]
    assert_close(
        collect_sorted_rows(reproject(coordinates_df), "x", "y"), expected, atol=0.005
    )


def test_projection_matches_british_national_grid_worked_example(spark):
    british_grid = TransverseMercator(
        -2, 0.9996012717, 400_000, 0, 6_377_563.396, 1 - 6_356_256.909 / 6_377_563.396
    )
    reference_point = (1 + 43 / 60 + 4.5177 / 3600, 52 + 39 / 60 + 27.2531 / 3600)
    origin, projected = collect_sorted_rows(
        reproject(
            make_df(spark, "lon double, lat double", [(-2, 49), reference_point]),
            british_grid,
        ),
        "x",
        "y",
    )
    assert (projected[0], projected[1] - origin[1] - 100_000) == pytest.approx(
        (651_409.903, 313_177.270), abs=0.002
    )


def test_projection_is_conformal_far_from_central_meridian(spark):
    lon, lat, step = -152.0, 12.0, 1e-4
    offset_points = [
        (0, lon - step, lat),
        (1, lon + step, lat),
        (2, lon, lat - step),
        (3, lon, lat + step),
    ]
    projected = collect_sorted_rows(
        reproject(make_df(spark, "id int, lon double, lat double", offset_points)),
        "id",
        "x",
        "y",
    )
    west, east, south, north = (complex(x, y) for _, x, y in projected)
    e2, phi = 0.00669438002290, math.radians(lat)
    degree_ratio = math.cos(phi) * (1 - e2 * math.sin(phi) ** 2) / (1 - e2)
    assert (east - west) * 1j / (north - south) == pytest.approx(degree_ratio, abs=1e-8)
