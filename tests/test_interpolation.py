"""Test tiled interpolation against brute-force reference implementations that use all stations."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riverflow.operators import interpolation
from riverflow.operators.interpolation import METHODS, interpolate_points
from riverflow.operators.surfaces import find_enclosing_triangles
from tests.support import assert_close, make_df, collect_sorted_rows, session_setting


def reference_delaunay_values(
    points: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute linear Delaunay interpolation by brute force, returning NaN outside the convex hull.

    Of all triangles enclosing a target, the Delaunay triangle is the lowest when lifted to a paraboloid.
    """
    scale = np.abs(points - points.mean(0)).max() or 1.0
    points, targets = (points - points.mean(0)) / scale, (
        targets - points.mean(0)
    ) / scale
    triangles = np.array(
        list(itertools.combinations(range(len(points)), 3)), int
    ).reshape(-1, 3)
    vertices = np.c_[points, np.ones(len(points))][triangles]
    non_degenerate = np.abs(np.linalg.det(vertices)) > 1e-13
    triangles = triangles[non_degenerate]
    inverses = np.linalg.inv(vertices[non_degenerate])
    lifted = (points**2).sum(1)[triangles]
    interpolated = np.full(len(targets), np.nan)
    for i, target in enumerate(targets):
        weights = np.r_[target, 1] @ inverses
        enclosing = np.flatnonzero(weights.min(1, initial=0) >= -1e-11)
        if enclosing.size:
            best = enclosing[(weights[enclosing] * lifted[enclosing]).sum(1).argmin()]
            interpolated[i] = weights[best] @ values[triangles[best]]
    return interpolated


def reference_spline_values(
    points: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit a cubic radial basis spline with a linear term to all points and evaluate it at the targets."""
    centre = points.mean(0)
    scale = points.std(0).max()
    points, targets = (points - centre) / scale, (targets - centre) / scale

    def evaluate_basis(coords: np.ndarray) -> np.ndarray:
        return np.c_[
            np.linalg.norm(coords[:, None] - points, axis=2) ** 3,
            np.ones(len(coords)),
            coords,
        ]

    system = np.r_[
        evaluate_basis(points),
        np.c_[evaluate_basis(points)[:, -3:].T, np.zeros((3, 3))],
    ]
    return evaluate_basis(targets) @ np.linalg.solve(system, np.r_[values, 0, 0, 0])


def interpolate(spark, points, values, targets, method, **options) -> np.ndarray:
    stations_df = make_df(
        spark,
        "month int, x double, y double, v double",
        [(1, *p, v) for p, v in zip(points, values)],
    )
    targets_df = make_df(
        spark,
        "id int, month int, x double, y double",
        [(i, 1, *t) for i, t in enumerate(targets)],
    )
    rows = collect_sorted_rows(
        interpolate_points(stations_df, targets_df, "month", "v", method, **options),
        "id",
        "v",
    )
    assert [i for i, _ in rows] == list(range(len(targets)))
    return np.array([value for _, value in rows], float)


def make_skewed_stations() -> tuple[np.ndarray, np.ndarray]:
    """Return spatially skewed station coordinates and targets covering the same area.

    About a third of the stations form one dense cluster; the rest surround a large empty region.
    """
    rng = np.random.default_rng(3)
    scattered = rng.uniform(0, 1000, (110, 2))
    points = np.r_[
        scattered[np.linalg.norm(scattered - 500, axis=1) > 400],
        rng.normal(100, 2, (25, 2)),
    ]
    return points, np.r_[rng.uniform(-50, 1050, (250, 2)), rng.normal(100, 4, (50, 2))]


@pytest.mark.parametrize("stations_per_tile", [1000, 6])
def test_linear_matches_delaunay_for_skewed_stations(spark, stations_per_tile):
    points, targets = make_skewed_stations()
    values = np.random.default_rng(4).uniform(0, 100, len(points))
    actual = interpolate(
        spark, points, values, targets, "linear", stations_per_tile=stations_per_tile
    )
    np.testing.assert_allclose(
        actual, reference_delaunay_values(points, values, targets), atol=1e-6
    )


def test_cubic_reproduces_plane_within_convex_hull(spark):
    points, targets = make_skewed_stations()
    plane = points @ [0.02, -0.01] + 30
    actual = interpolate(spark, points, plane, targets, "cubic", stations_per_tile=6)
    np.testing.assert_allclose(
        actual, reference_delaunay_values(points, plane, targets), atol=1e-6
    )


def test_tiled_cubic_is_exact_at_stations_and_approximates_global_spline(spark):
    rng = np.random.default_rng(5)
    points = rng.uniform(0, 1000, (1500, 2))
    targets = rng.uniform(0, 1000, (1000, 2))
    values = 80 + 20 * np.sin(points[:, 0] / 90) + rng.normal(0, 4, len(points))
    actual = interpolate(spark, points, values, np.r_[points, targets], "cubic")
    np.testing.assert_allclose(actual[: len(points)], values, atol=1e-5)
    expected = reference_spline_values(points, values, targets)
    assert np.nansum(np.abs(actual[len(points) :] - expected)) < 0.003 * expected.sum()


def test_dense_cluster_on_nonlinear_field_does_not_affect_distant_targets(spark):
    rng = np.random.default_rng(6)
    points = rng.uniform(0, 1000, (700, 2))
    targets = rng.uniform(0, 1000, (1000, 2))
    values = (
        80
        + 20 * np.sin(points[:, 0] / 70) * np.cos(points[:, 1] / 90)
        + rng.normal(0, 1, len(points))
    )
    cluster = rng.uniform(100, 110, (1500, 2))
    before = interpolate(spark, points, values, targets, "cubic")
    cluster_values = reference_spline_values(points, values, cluster)
    after = interpolate(
        spark, np.r_[points, cluster], np.r_[values, cluster_values], targets, "cubic"
    )
    is_distant = targets.max(1) > 512
    np.testing.assert_allclose(after[is_distant], before[is_distant], atol=0.01)
    assert np.nansum(
        np.abs(after - reference_spline_values(points, values, targets))
    ) < 0.001 * np.nansum(after)


@pytest.mark.parametrize("method", METHODS)
def test_reproduces_plane_with_partial_hulls_and_split_tiles(
    spark, monkeypatch, method
):
    monkeypatch.setattr(interpolation, "STATIONS_PER_HULL", 10)
    points, targets = make_skewed_stations()
    plane = points @ [0.02, -0.01] + 30
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = interpolate(
            spark,
            points,
            plane,
            targets,
            method,
            stations_per_tile=50,
            targets_per_task=20,
        )
    np.testing.assert_allclose(
        actual, reference_delaunay_values(points, plane, targets), atol=1e-6
    )


@pytest.mark.parametrize("method", METHODS)
def test_interpolates_each_month_independently_and_clamps_to_min_value(spark, method):
    square = [
        (1, 0, 0, -1),
        (1, 1, 0, 0),
        (1, 0, 1, 1),
        (1, 1, 1, 1),
        (1, 1, 1, 3),
        (1, None, 5, 9),
        (1, 9, 9, None),
    ]
    collinear = [(2, 0, 0, 1), (2, 1, 1, 2), (2, 2, 2, 3)]
    stations_df = make_df(
        spark,
        "month int, x double, y double, v double",
        [*square, *collinear, (3, 1, 1, 7)],
    )
    expected = [
        (1, 0.1, 0.1, 0.0),
        (1, 0.5, 0.5, 0.5),
        (1, 1.0, 0.5, 1.0),
        (1, 1.0, 1.0, 2.0),
        (1, 2.0, 2.0, None),
        (2, 0.5, 0.5, None),
        (3, 1.0, 1.0, None),
        (4, 0.5, 0.5, None),
    ]
    targets_df = make_df(
        spark, "month int, x double, y double", [row[:3] for row in expected]
    )
    assert_close(
        collect_sorted_rows(
            interpolate_points(
                stations_df, targets_df, "month", "v", method, min_value=0.0
            )
        ),
        expected,
    )


def test_returns_null_without_stations_and_rejects_unknown_method(spark):
    assert np.isnan(interpolate(spark, [], [], [(1.0, 1.0)], "linear")).all()
    with pytest.raises(ValueError, match="method"):
        interpolate(spark, [], [], [], "kriging")


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    st.sets(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=14)
)
def test_find_enclosing_triangles_handles_ties_on_regular_grids(cells):
    points = np.array(sorted(cells), float)
    targets = np.array(list(itertools.product(np.arange(-0.5, 5, 0.5), repeat=2)))
    lifted = (points**2).sum(1)
    triangles = find_enclosing_triangles(points @ [0.1, 0.1j], targets @ [0.1, 0.1j])
    actual = [
        (
            np.linalg.solve(np.c_[points[vertices], np.ones(3)], lifted[vertices])
            @ [*target, 1]
            if vertices[0] >= 0
            else np.nan
        )
        for vertices, target in zip(triangles, targets)
    ]
    np.testing.assert_allclose(
        actual, reference_delaunay_values(points, lifted, targets), atol=1e-9
    )
