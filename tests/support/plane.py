"""Brute-force reference implementations of planar geometry operations."""

import math
from fractions import Fraction
from itertools import combinations, pairwise


def box(vertices):
    if not vertices:
        return None
    xs = [vertex[0] + 0.0 for vertex in vertices]
    ys = [vertex[1] + 0.0 for vertex in vertices]
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(box_a, box_b):
    return (
        box_a[0] <= box_b[2]
        and box_b[0] <= box_a[2]
        and box_a[1] <= box_b[3]
        and box_b[1] <= box_a[3]
    )


def square(x, y, size, clockwise=True):
    ring = [[x, y], [x, y + size], [x + size, y + size], [x + size, y], [x, y]]
    return [
        [float(value) for value in vertex]
        for vertex in (ring if clockwise else ring[::-1])
    ]


def polygon(shell, *holes):
    shell, *holes = (
        [[float(value) for value in vertex] for vertex in ring]
        for ring in (shell, *holes)
    )
    return {"shell": shell, "holes": holes}


def paths(geometry):
    if isinstance(geometry, list):
        return [
            ring
            for part in geometry
            for ring in [part["shell"], *(part["holes"] or [])]
        ]
    if "point" in geometry:
        return [[geometry["point"]]]
    return [geometry["points"]] if "points" in geometry else geometry["lines"]


def vertices(geometry):
    return [vertex for path in paths(geometry) for vertex in path] if geometry else []


def edges(rings):
    return [
        (tuple(start[:2]), tuple(end[:2]))
        for ring in rings
        for start, end in pairwise(ring)
    ]


def usable(geometry):
    if (
        not geometry
        or (isinstance(geometry, list) and None in geometry)
        or not paths(geometry)
    ):
        return False
    min_vertices = 4 if isinstance(geometry, list) else 2 if "lines" in geometry else 1
    for path in paths(geometry):
        if path is None or len(path) < min_vertices:
            return False
        for vertex in path:
            if (
                vertex is None
                or len(vertex) not in (2, 3)
                or None in vertex
                or not all(map(math.isfinite, vertex))
            ):
                return False
        if min_vertices == 4 and path[0][:2] != path[-1][:2]:
            return False
    return True


def orientation(start, end, point):
    return (end[0] - start[0]) * (point[1] - start[1]) - (end[1] - start[1]) * (
        point[0] - start[0]
    )


def signed_area(ring):
    return sum(orientation(ring[0], start, end) for start, end in pairwise(ring)) / 2


def area(polygons):
    return sum(
        abs(signed_area(part["shell"]))
        - sum(abs(signed_area(hole)) for hole in part["holes"] or [])
        for part in polygons
    )


def length(geometry):
    return math.fsum(math.dist(*edge) for edge in edges(paths(geometry)))


def point_on_rings(point, rings):
    return any(
        orientation(*edge, point) == 0 and boxes_intersect(box(edge), box([point]))
        for edge in edges(rings)
    )


def point_in_rings(point, rings):
    straddling_edges = [
        (start, end)
        for start, end in edges(rings)
        if (start[1] > point[1]) != (end[1] > point[1])
    ]
    crossings = sum(
        (orientation(start, end, point) > 0) == (end[1] > start[1])
        for start, end in straddling_edges
    )
    return crossings % 2 == 1 or point_on_rings(point, rings)


def nested(rings):
    shell_ids = [
        ring_id for ring_id, ring in enumerate(rings) if signed_area(ring) <= 0
    ]
    shell_by_hole = {}
    for ring_id, ring in enumerate(rings):
        if ring_id not in shell_ids:
            enclosing_shell_ids = [
                shell_id
                for shell_id in shell_ids
                if all(point_in_rings(vertex, [rings[shell_id]]) for vertex in ring)
            ]
            if enclosing_shell_ids:
                shell_by_hole[ring_id] = min(
                    enclosing_shell_ids,
                    key=lambda shell_id: abs(signed_area(rings[shell_id])),
                )
    return [
        {
            "shell": ring,
            "holes": [
                rings[hole_id]
                for hole_id, shell_id in shell_by_hole.items()
                if shell_id == ring_id
            ],
        }
        for ring_id, ring in enumerate(rings)
        if ring_id not in shell_by_hole
    ]


def segments_cross(edge_a, edge_b):
    return (
        orientation(*edge_a, edge_b[0]) * orientation(*edge_a, edge_b[1]) < 0
        and orientation(*edge_b, edge_a[0]) * orientation(*edge_b, edge_a[1]) < 0
    )


def verdict(polygons):
    if not usable(polygons):
        return "missing" if polygons is None else "malformed"
    rings = paths(polygons)
    hole_shell_pairs = [
        (hole, part["shell"]) for part in polygons for hole in part["holes"] or []
    ]
    violations = {
        "crossing": any(
            segments_cross(*pair) for pair in combinations(edges(rings), 2)
        ),
        "no_area": any(signed_area(ring) == 0 for ring in rings),
        "hole_outside": any(
            not point_in_rings(vertex, [shell])
            for hole, shell in hole_shell_pairs
            for vertex in hole
        ),
        "repeated_vertex": any(start == end for start, end in edges(rings)),
        "winding": any(signed_area(part["shell"]) > 0 for part in polygons)
        or any(signed_area(hole) < 0 for hole, _ in hole_shell_pairs),
    }
    return next(
        (name for name, is_violated in violations.items() if is_violated), "valid"
    )


def covered_area(regions, predicate):
    """Return the area of the regions' intersection (``predicate`` is ``all``) or union (``any``).

    Each region is a list of rings.
    """
    region_edges = [
        (region_id, *sorted(edge))
        for region_id, rings in enumerate(regions)
        for edge in edges(rings)
    ]
    slab_bounds = {vertex[0] for _, *edge in region_edges for vertex in edge}
    for (_, *edge_a), (_, *edge_b) in combinations(region_edges, 2):
        if (
            edge_a[0][0] < edge_b[1][0]
            and edge_b[0][0] < edge_a[1][0]
            and segments_cross(edge_a, edge_b)
        ):
            start_side = orientation(*edge_b, edge_a[0])
            end_side = orientation(*edge_b, edge_a[1])
            slab_bounds.add(
                edge_a[0][0]
                + (edge_a[1][0] - edge_a[0][0]) * start_side / (start_side - end_side)
            )
    total_area = 0.0
    for left, right in pairwise(sorted(slab_bounds)):
        mid_x, inside = (left + right) / 2, [False] * len(regions)
        spanning_edges = [
            (region_id, start, end)
            for region_id, start, end in region_edges
            if start[0] <= left and right <= end[0]
        ]
        crossings = sorted(
            (
                start[1]
                + (end[1] - start[1]) * (mid_x - start[0]) / (end[0] - start[0]),
                region_id,
            )
            for region_id, start, end in spanning_edges
        )
        for (y_low, region_id), (y_high, _) in pairwise(crossings):
            inside[region_id] = not inside[region_id]
            total_area += (y_high - y_low) * (right - left) * predicate(inside)
    return total_area


def squared_distance(point, start, end, numeric_type=float):
    (x, y), (x1, y1), (x2, y2) = (
        [numeric_type(value) for value in vertex[:2]] for vertex in (point, start, end)
    )
    squared_length = (x2 - x1) ** 2 + (y2 - y1) ** 2
    t = (
        max(0, min(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / squared_length))
        if squared_length
        else 0
    )
    return (x - x1 - t * (x2 - x1)) ** 2 + (y - y1 - t * (y2 - y1)) ** 2


def simplify_line(line, tolerance):
    squared_distances = [
        squared_distance(vertex, line[0], line[-1], Fraction) for vertex in line[1:-1]
    ]
    if not squared_distances or max(squared_distances) <= tolerance**2:
        return [line[0][:2], line[-1][:2]]
    farthest_index = squared_distances.index(max(squared_distances)) + 1
    return simplify_line(line[: farthest_index + 1], tolerance)[:-1] + simplify_line(
        line[farthest_index:], tolerance
    )
