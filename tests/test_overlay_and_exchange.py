"""Test polygon overlay against a clipping reference, and well-known text (WKT) import and export."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from riverflow.jobs.inputs import export_features, import_features
from riverflow.jobs.run import RunContext
from riverflow.operators.overlay import overlap_areas
from riverflow.queries import Options, sql
from riverflow.sources.exchange import LAYERS
from riverflow.sources.schemas import POLYGON
from riverflow.sources.tables import Tables
from tests.support import (
    connect_duckdb,
    read_csv_rows,
    make_df,
    make_line,
    make_tables,
    make_ring,
    collect_sorted_rows,
    make_square,
)


def ring_to_points(ring):
    return [complex(vertex["x"], vertex["y"]) for vertex in ring[:-1]]


def cross(u, v):
    return (u.conjugate() * v).imag


def signed_area(points):
    return (
        sum(cross(a - points[0], b - points[0]) for a, b in zip(points, points[1:])) / 2
    )


def clip_to_half_plane(points, start, end):
    clipped = []
    for a, b in zip(points, points[1:] + points[:1]):
        side_a = cross(end - start, a - start)
        side_b = cross(end - start, b - start)
        clipped += [a] * (side_a >= 0)
        if side_a * side_b < 0:
            clipped.append(a + (b - a) * side_a / (side_a - side_b))
    return clipped


def ring_intersection_area(left, right):
    """Return the intersection area of two rings by clipping one to a fan triangulation of the other."""
    fan, subject = sorted((ring_to_points(left), ring_to_points(right)), key=len)
    total = 0.0
    for b, c in zip(fan[1:], fan[2:]):
        if orientation := signed_area([fan[0], b, c]):
            clipped = subject
            triangle = [fan[0], b, c][:: 1 if orientation > 0 else -1]
            for start, end in zip(triangle, triangle[1:] + triangle[:1]):
                clipped = clip_to_half_plane(clipped, start, end)
            total += math.copysign(signed_area(clipped), orientation)
    return abs(total)


def polygon_intersection_area(left, right):
    return sum(
        (-1) ** (bool(i) + bool(j)) * ring_intersection_area(a, b)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
    )


def test_overlap_areas_match_clipping_reference_for_star_polygons_with_holes(spark):
    rng = random.Random(3)

    def make_star_polygon():
        x = rng.uniform(0, 30)
        y = rng.uniform(0, 30)
        n = rng.choice([5, 9, 40])
        polar_coords = ((math.tau * i / n, rng.uniform(4, 12)) for i in range(n))
        shell = make_ring(
            *(
                (x + r * math.cos(angle), y + r * math.sin(angle))
                for angle, r in polar_coords
            )
        )
        return [shell[:: rng.choice([1, -1])], make_square(x - 1, y - 1, 2)]

    left = [
        [make_square(0, 0, 10)],
        [make_square(-1e4, -1e4, 2e4)],
        *(make_star_polygon() for _ in range(8)),
    ]
    right = [
        [make_square(10, 0, 10)],
        [make_square(0, 0, 10)[::-1]],
        [make_square(10, 10, 1)],
        *(make_star_polygon() for _ in range(8)),
    ]
    overlaps_df = overlap_areas(
        make_df(spark, f"a int, rings {POLYGON}", [*enumerate(left), (-1, None)]),
        make_df(spark, f"b int, rings {POLYGON}", [*enumerate(right), (-1, [])]),
        cell_size=2.0,
    )
    areas = Counter({(a, b): area for a, b, area in overlaps_df.collect()})
    for a, left_polygon in enumerate(left):
        expected = [
            polygon_intersection_area(left_polygon, right_polygon)
            for right_polygon in right
        ]
        assert [areas[a, b] for b in range(len(right))] == pytest.approx(
            expected, abs=1e-7
        )


def test_export_import_round_trip_preserves_features(spark, tmp_path):
    rows = {
        "sites": [
            ("007", 'The "Ford",\r\nĀ \\ bridge', 1e-300, 1 / 3, "", None),
            (" 7", None, None, None, "G", "Z"),
        ],
        "reaches": [
            (1, None, make_line((0, 0), (3e7, -4e7), (3e7, -4e7))),
            (2, 1, make_line((1, 2))),
            (3, 1, None),
        ],
        "unit_catchments": [
            (1, 0, [make_square(0, 0, 4)[::-1], make_square(1, 1, 1)]),
            (1, 1, [make_square(9, 9, 1)]),
            (2, 0, None),
        ],
        "zones": [("O'Neil, upper", None, 0, [make_square(0.1, 0.2, 1)])],
    }
    run = RunContext(make_tables(spark, **rows), str(tmp_path))
    snapshot, features_df = import_features(run, export_features(run))
    for name in LAYERS:
        assert sorted(
            map(str, Tables.parquet(spark, snapshot.folder.path)[name].collect())
        ) == sorted(map(str, run.tables[name].collect()))
    assert collect_sorted_rows(
        features_df.filter("layer != 'zones'").drop("wkt", "problem")
    ) == [
        ("reaches", "1", "LINESTRING", 1, 3, 5e7, 0),
        ("reaches", "2", "POINT", 1, 1, 0, 0),
        ("reaches", "3", None, 0, 0, 0, 0),
        ("sites", " 7", None, 0, 0, 0, 0),
        ("sites", "007", "POINT", 1, 1, 0, 0),
        ("unit_catchments", "1", "MULTIPOLYGON", 2, 15, 24, 16),
        ("unit_catchments", "2", None, 0, 0, 0, 0),
    ]


def test_import_parses_wkt_variants_and_reports_invalid_geometries(spark, tmp_path):
    # The errors in these features are synthetic test data.
    error_by_wkt = {
        " polygon((0 0,2 0 , +2 .2e1,0 0)) ": None,
        "MULTIPOLYGON EMPTY": None,
        "": None,
        "POLYGON ((0 0, 2 0, 2 2))": "open_ring",
        "POLYGON ((0 0, 2 0, 2 2, 0 0)": "malformed",
        "POLYGON ((0 0, 2 0, 2 2, 0 0)) and more": "malformed",
        "POLYGON (0 0, 2 0, 2 2, 0 0)": "malformed",
        "POLYGON ((0 0 1, 2 0 1, 2 2 1, 0 0 1))": "malformed",
        "POLYGON ((0 0, 2, 2 2, 0 0))": "malformed",
        "POLYGON ((0 0, 2 1e999, 2 2, 0 0))": "malformed",
        "CIRCLE (1 1)": "malformed",
        "LINESTRING (0 0, 1 1)": "wrong_type",
    }
    path = tmp_path / "zones.csv"
    path.write_text(
        "\n".join(
            [
                "WKT,Zone_Name",
                *(f'"{wkt}",z{i:02d}' for i, wkt in enumerate(error_by_wkt)),
            ]
        )
    )
    snapshot, features_df = import_features(
        RunContext(make_tables(spark), f"{tmp_path}/results"), {"zones": str(path)}
    )
    actual = collect_sorted_rows(features_df, "feature_key", "problem", "area_m2")
    assert [row[1] for row in actual] == list(error_by_wkt.values()) and [
        row[2] for row in actual
    ] == [2] + [0] * 11
    assert len(read_csv_rows(snapshot.csv_path("unreadable_features"))) == 9
    with pytest.raises(Exception, match="z03 cannot be used: open_ring"):
        Options(layers_csv={"zones": str(path)}).tables(spark, str(tmp_path))[
            "zones"
        ].collect()
