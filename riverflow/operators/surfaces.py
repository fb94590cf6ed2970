"""NumPy routines that run on one tile's stations: convex hull, Delaunay interpolation and spline interpolation.

Lengths are in tile widths. The tile is the unit square, and the *buffered tile* extends ``MARGIN`` beyond each side.
"""

import math

import numpy as np

MARGIN = 0.5

_TOLERANCE = 1e-12
_MAX_MATRIX_CELLS = 2_000_000


def _cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the cross product of 2D vectors, which this module represents as complex numbers."""
    return u.real * v.imag - u.imag * v.real


def _distance_matrix(points: np.ndarray, stations: np.ndarray) -> np.ndarray:
    """Return the matrix of distances from each point to each station."""
    dx = points.real[:, None] - stations.real
    dy = points.imag[:, None] - stations.imag
    return np.sqrt(dx * dx + dy * dy)


def _barycentric_weights(vertices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the barycentric coordinates of each target in its triangle."""
    offsets = vertices - targets[:, None]
    areas = _cross(offsets[:, [1, 2, 0]], offsets[:, [2, 0, 1]])
    return areas / areas.sum(1, keepdims=True)


def find_enclosing_triangles(stations: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the three station indices of the Delaunay triangle containing each target, or -1 if there is none.

    The station nearest to a target and its own nearest neighbour form a Delaunay edge. The search walks from
    that edge one triangle at a time. The third vertex of the triangle left of an edge is the station at which
    the edge subtends the largest angle. If there is no such station, the target is outside the convex hull.
    """
    triangles = np.full((len(targets), 3), -1)
    if len(stations) < 3:
        return triangles
    a = _distance_matrix(targets, stations).argmin(1)
    distances = _distance_matrix(stations[a], stations)
    b = np.where(distances > 0, distances, np.inf).argmin(1)
    # Search both sides when a target is collinear with its starting edge, as only one may have a triangle.
    side = _cross(stations[a] - targets, stations[b] - targets)
    left = np.flatnonzero(side >= -_TOLERANCE)
    right = np.flatnonzero(side <= _TOLERANCE)
    active_indices, a, b = (
        np.r_[left, right],
        np.r_[a[left], b[right]],
        np.r_[b[left], a[right]],
    )

    # There are fewer than twice as many triangles as stations, and a walk visits each at most once.
    for _ in range(2 * len(stations)):
        if not active_indices.size:
            return triangles
        rotation = (stations - stations[a, None]).conj() * (
            stations - stations[b, None]
        )
        is_left = rotation.imag > _TOLERANCE * np.abs(rotation.real)
        cotangent = np.divide(
            rotation.real,
            rotation.imag,
            out=np.full(rotation.shape, np.inf),
            where=is_left,
        )
        in_hull = is_left.any(1)
        active_indices = active_indices[in_hull]
        vertices = np.c_[a, b, cotangent.argmin(1)][in_hull]
        weights = _barycentric_weights(stations[vertices], targets[active_indices])
        is_inside = weights.min(1) >= -_TOLERANCE
        triangles[active_indices[is_inside]] = vertices[is_inside]
        is_active = ~is_inside & (weights[:, 2] >= -_TOLERANCE)
        active_indices = active_indices[is_active]
        vertices = vertices[is_active]
        exits_opposite_a = (weights[:, 0] < weights[:, 1])[is_active]
        a, b = np.where(exits_opposite_a, vertices[:, [2, 1]].T, vertices[:, [0, 2]].T)
    raise ArithmeticError(
        "rounding errors led a walk through the triangulation in a circle"
    )


def _circumcircle_within_margin(vertices: np.ndarray) -> np.ndarray:
    """Return True where a triangle's circumcircle is within the buffered tile, so no outside station can lie in it."""
    u = vertices[:, 1] - vertices[:, 0]
    v = vertices[:, 2] - vertices[:, 0]
    centre_offset = 1j * (u * np.abs(v) ** 2 - v * np.abs(u) ** 2) / (2 * _cross(u, v))
    centre = vertices[:, 0] + centre_offset - (0.5 + 0.5j)
    return (
        np.maximum(np.abs(centre.real), np.abs(centre.imag)) + np.abs(centre_offset)
        <= 0.5 + MARGIN
    )


def _touches_empty_circle(
    stations: np.ndarray, candidates: np.ndarray, diameter: float
) -> np.ndarray:
    """Return True for each candidate station that lies on an empty circle of the given diameter.

    Each neighbour rules out an arc of directions for the circle's centre. An angular sweep over the arcs,
    sorted by start angle, looks for a direction that none of them covers.
    """
    distances = _distance_matrix(candidates, stations)
    candidate_indices, neighbour_indices = np.nonzero(
        (distances > 0) & (distances < diameter)
    )
    half_angle = np.arccos(distances[candidate_indices, neighbour_indices] / diameter)
    # Offset each candidate's angles into a disjoint range so that one sort and one sweep handle all candidates.
    start = (
        np.angle(stations[neighbour_indices] - candidates[candidate_indices])
        - half_angle
    ) % math.tau + 3 * math.tau * candidate_indices
    order = start.argsort()
    start, end = start[order], (start + 2 * half_angle)[order]
    max_end = np.full(len(candidates), -np.inf)
    np.maximum.at(max_end, candidate_indices, end)
    covered_until = np.maximum(
        np.r_[-np.inf, np.maximum.accumulate(end)][:-1],
        max_end[candidate_indices] - math.tau,
    )
    has_empty_circle = np.isinf(max_end)
    has_empty_circle[candidate_indices[start >= covered_until]] = True
    return has_empty_circle


def _split_into_chunks(points: np.ndarray, n_stations: int) -> list[np.ndarray]:
    """Split the points into chunks to bound the size of each points-by-stations matrix."""
    return np.array_split(points, 1 + len(points) * n_stations // _MAX_MATRIX_CELLS)


def flag_boundary_stations(stations: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Flag the tile's candidate stations that could be a vertex of a triangle too large for the buffered tile."""
    # A circle no wider than the margin always fits in the buffered tile; the 0.99 factor allows for rounding error.
    return np.concatenate(
        [
            _touches_empty_circle(stations, chunk, 0.99 * MARGIN)
            for chunk in _split_into_chunks(candidates, len(stations))
        ]
    )


def interpolate_linear(
    stations: np.ndarray,
    readings: np.ndarray,
    targets: np.ndarray,
    has_all_stations: bool,
) -> np.ndarray:
    """Linearly interpolate each target within its Delaunay triangle.

    Returns NaN where there is no triangle, or where a station outside the buffered tile might change it.
    """

    def interpolate_chunk(chunk: np.ndarray) -> np.ndarray:
        triangles = find_enclosing_triangles(stations, chunk)
        values = np.full(len(chunk), np.nan)
        is_inside = triangles[:, 0] >= 0
        vertices = stations[triangles[is_inside]]
        interpolated = (
            _barycentric_weights(vertices, chunk[is_inside])
            * readings[triangles[is_inside]]
        ).sum(1)
        values[is_inside] = np.where(
            has_all_stations | _circumcircle_within_margin(vertices),
            interpolated,
            np.nan,
        )
        return values

    return np.concatenate(
        [
            interpolate_chunk(chunk)
            for chunk in _split_into_chunks(targets, len(stations))
        ]
    )


def _spline_design_matrix(stations: np.ndarray, points: np.ndarray) -> np.ndarray:
    distances = _distance_matrix(points, stations)
    return np.c_[
        distances * distances * distances,
        np.ones(len(points)),
        points.real,
        points.imag,
    ]


def interpolate_spline(
    stations: np.ndarray, readings: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Interpolate each target using a cubic radial basis function plus a linear polynomial, exact at every station."""
    design_matrix = _spline_design_matrix(stations, stations)
    system = np.r_[design_matrix, np.c_[design_matrix[:, -3:].T, np.zeros((3, 3))]]
    coefficients = np.linalg.solve(system, np.r_[readings, 0, 0, 0])
    return np.concatenate(
        [
            _spline_design_matrix(stations, chunk) @ coefficients
            for chunk in _split_into_chunks(targets, len(stations))
        ]
    )


def convex_hull_indices(points: np.ndarray) -> list[int]:
    """Return the indices of the convex hull's vertices, anticlockwise from the westernmost.

    The points must be distinct and may use any unit of length. Collinear points yield fewer than three vertices.
    """
    west = int(points.argmin())
    east = int(points.argmax())
    vertices = []
    edges = [(east, west, np.arange(len(points))), (west, east, np.arange(len(points)))]
    while edges:
        start, end, candidates = edges.pop()
        edge_vector = points[end] - points[start]
        offsets = points[candidates] - points[start]
        signed_areas = _cross(offsets, edge_vector)
        outside = candidates[
            signed_areas > _TOLERANCE * abs(edge_vector) * np.abs(offsets)
        ]
        if outside.size:
            furthest = int(candidates[signed_areas.argmax()])
            edges += [(furthest, end, outside), (start, furthest, outside)]
        else:
            vertices.append(start)
    return list(dict.fromkeys(vertices))
