"""Test operators against brute-force references, with thresholds lowered so hot keys use the distributed code paths."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, least, lit

from mapsheaf import runtime
from mapsheaf.operators import containment, nearest, networks
from mapsheaf.operators.centres import with_kmeans_clusters
from mapsheaf.operators.containment import points_in_polygons
from mapsheaf.operators.density import dbscan
from mapsheaf.operators.dissolve import dissolve
from mapsheaf.operators.hierarchy import resolve_ancestors
from mapsheaf.operators.joins import skew_aware_join
from mapsheaf.operators.nearest import join_nearest_line
from mapsheaf.operators.networks import connected_components, shortest_distances
from mapsheaf.operators.overlay import compute_intersection_areas
from mapsheaf.operators.ranking import with_running_total_and_next
from tests.support import graphs, plane, plans
from tests.support.compare import LINES_TYPE, POLYGONS_TYPE, check, group_by, rows
from tests.support.dataset import GEOMETRY_COLUMN

ENDPOINTS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def dice():
    return random.Random(7)


def make_points_df(spark, points):
    return spark.createDataFrame(
        [(key, *point) for key, point in points.items()],
        "id bigint, x double, y double",
    )


def make_polygons_df(spark, shapes, id_column):
    return spark.createDataFrame(
        list(shapes), f"{id_column} bigint, {GEOMETRY_COLUMN} {POLYGONS_TYPE}"
    )


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        [(key, {"lines": [line]}) for key, line in lines],
        f"line int, {GEOMETRY_COLUMN} {LINES_TYPE}",
    )


def make_skewed_points(rng):
    """Generate points where a third share one position, a third form a dense cluster, and the rest are uniform."""
    cluster = [(rng.gauss(1, 0.08), rng.gauss(1, 0.08)) for _ in range(500)]
    return dict(
        enumerate(
            [(0.0, 0.0)] * 500
            + cluster
            + [(rng.uniform(-1, 1.5), rng.uniform(-1, 1.5)) for _ in range(500)]
        )
    )


def make_random_polygon(rng, scale, n_vertices):
    x, y = rng.randint(-8, 8), rng.randint(-8, 8)
    ring = [
        [x + scale * rng.randint(-4, 4), y + scale * rng.randint(-4, 4)]
        for _ in range(n_vertices)
    ]
    return [plane.polygon([*ring, ring[0]])]


def make_skewed_graph(rng):
    """Generate the edges of a sparse lattice, a hub node with a third of all edges, and a long chain."""
    lattice = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in range(-9, 9)
        for y in range(-9, 9)
        for dx in (0, 1)
        if rng.random() < 0.5
    ]
    hub = [((0, 0), (rng.randint(50, 99), rng.randint(50, 99))) for _ in range(300)]
    edges = lattice + hub + list(pairwise((-x, 0) for x in range(300)))
    return [tuple(tuple(map(float, endpoint)) for endpoint in edge) for edge in edges]


@pytest.mark.parametrize(
    "limits", [{}, {"MOST_VERTICES_CUT_IN_PLACE": 5, "MOST_TILES_PER_CELL": 0}]
)
def test_points_in_self_intersecting_polygons_of_mixed_sizes(
    spark, dice, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(containment, name, limit)
    shapes = [
        make_random_polygon(dice, scale, n_vertices)
        for scale in (1 / 32, 0.25, 0.5, 1, 8, 64)
        for n_vertices in (3, 9, 60)
    ]
    points = [(x / 2, y / 2) for x in range(-24, 25) for y in range(-24, 25)] + [
        tuple(shape[0]["shell"][1]) for shape in shapes
    ]
    expected = []
    for key, point in enumerate(points):
        matches = [
            (polygon_id, plane.point_on_rings(point, rings))
            for polygon_id, rings in enumerate(map(plane.paths, shapes))
            if plane.point_in_rings(point, rings)
        ]
        expected += [(key, *match) for match in matches or [(None, None)]]
    result_df = points_in_polygons(
        make_points_df(spark, dict(enumerate(points))),
        make_polygons_df(spark, enumerate(shapes), "area"),
        ["area"],
    )
    check(
        result_df.drop("x", "y"), "id bigint, area bigint, on_border boolean", expected
    )


@pytest.mark.parametrize(("n_tiny", "n_grids"), [(3, 1), (300, 2)])
def test_polygon_join_probes_fine_grid_only_when_dense_and_shuffles_edges_once(
    spark, n_tiny, n_grids
):
    tiny = [
        plane.square(key % 20 / 32, key // 20 / 32, 1 / 128) for key in range(n_tiny)
    ]
    large = [plane.square(2.0 * key, 0.0, 1.0) for key in range(400)]
    polygons_df = make_polygons_df(
        spark, enumerate([plane.polygon(ring)] for ring in large + tiny), "area"
    )
    points = {1: (1 / 256, 1 / 256), 2: (1 / 32, 0.0), 3: (2.5, 0.5), 4: (1.5, 0.5)}
    result_df = points_in_polygons(
        make_points_df(spark, points), polygons_df, ["area"]
    ).drop("x", "y")
    expected = [
        (1, 0, False),
        (1, 400, False),
        (2, 0, True),
        (2, 401, True),
        (3, 1, False),
        (4, None, None),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    shuffles = [shuffle for shuffle in plans.get_shuffles(result_df) if shuffle.n_rows]
    assert len([shuffle for shuffle in shuffles if "area" in shuffle.columns]) == 1
    assert next(
        shuffle.n_rows for shuffle in shuffles if "id" in shuffle.columns
    ) == n_grids * len(points)


def test_polygon_join_keeps_invalid_points_and_removes_duplicates(spark):
    inside = [(1, 0.5, 0.5), (1, 0.5, 0.5), (1, 0.0, 9.5), (None, 0.5, 0.5)]
    unmatched = [
        (2, None, 0.5),
        (3, None, None),
        (4, float("nan"), 0.5),
        (5, 0.5, float("inf")),
        (6, 0.5, 5.0),
    ]
    points_df = spark.createDataFrame(
        inside + unmatched * 2, "id bigint, x double, y double"
    )
    multipolygon = [
        plane.polygon(plane.square(x, y, 1.0))
        for x in (0.0, 2.0, 4.0, 6.0)
        for y in (0.0, 9.0)
    ]
    tiny_polygon = [plane.polygon(plane.square(0.5, 0.5, 1 / 256))]
    result_df = points_in_polygons(
        points_df,
        make_polygons_df(spark, [(7, multipolygon), (None, tiny_polygon)], "a"),
        ["a"],
    )
    matches = [
        (1, 7, False),
        (1, None, True),
        (1, 7, True),
        (None, 7, False),
        (None, None, True),
    ]
    check(
        result_df.drop("x", "y"),
        None,
        matches + [(row[0], None, None) for row in unmatched],
    )
    unmatched_df = points_in_polygons(
        points_df, make_polygons_df(spark, [], "a"), ["a"]
    )
    check(
        unmatched_df.drop("x", "y"),
        None,
        [(row[0], None, None) for row in inside[1:] + unmatched],
    )


@pytest.mark.parametrize("key", [7, None])
def test_polygon_join_combines_rings_of_rows_with_same_id_and_bbox(spark, key):
    square, disjoint_square = (
        [plane.polygon(plane.square(x, 0.0, 1.0))] for x in (0.0, 5.0)
    )
    polygons_df = make_polygons_df(
        spark, [(key, square), (key, square), (key, disjoint_square), (8, square)], "a"
    )
    result_df = points_in_polygons(
        make_points_df(spark, {1: (0.5, 0.5), 2: (1.0, 0.5), 3: (5.5, 0.5)}),
        polygons_df,
        ["a"],
    )
    check(
        result_df.drop("x", "y"),
        None,
        [(1, 8, False), (2, key, True), (2, 8, True), (3, key, False)],
    )


@pytest.mark.parametrize("is_hot", [False, True])
def test_polygon_join_scales_partitions_with_row_count_and_splits_hot_cell(
    spark, monkeypatch, is_hot
):
    monkeypatch.setattr(containment, "ROWS_PER_TASK", 1_000)
    x_expr = "least(id, 100) + 0.5d AS x" if is_hot else "id + 0.5d AS x"
    points_df = spark.range(0, 20_000, 1, 8).selectExpr("id", x_expr, "0.5d AS y")
    polygons_df = make_polygons_df(
        spark, [(7, [plane.polygon(plane.square(100.0, 0.0, 1.0))])], "a"
    )
    with runtime.defaults(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        result_df = points_in_polygons(points_df, polygons_df, ["a"])
        assert sorted(row.id for row in result_df.collect() if row.a) == list(
            range(100, 20_000 if is_hot else 101)
        )
    if is_hot:
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
    else:
        assert [
            shuffle.n_partitions
            for shuffle in plans.get_shuffles(result_df)
            if "edges" in shuffle.columns
        ] == [21]


def test_intersection_areas_of_self_intersecting_polygons_of_mixed_sizes(spark, dice):
    left, right = (
        [
            make_random_polygon(dice, scale, 7)
            for scale in (1 / 32, 0.5, 1, 8, 64)
            for _ in range(3)
        ]
        for _ in range(2)
    )
    expected = [
        (left_id, right_id, area, plane.covered_area([plane.paths(left_shape)], all))
        for left_id, left_shape in enumerate(left)
        for right_id, right_shape in enumerate(right)
        if (
            area := plane.covered_area(
                [plane.paths(left_shape), plane.paths(right_shape)], all
            )
        )
        > 1e-8
    ]
    result_df = compute_intersection_areas(
        make_polygons_df(spark, enumerate(left), "a"),
        make_polygons_df(spark, enumerate(right), "b"),
    )
    check(
        result_df.where("area > 1e-8"),
        "a bigint, b bigint, area double, left_area double",
        expected,
        1e-9,
    )


@pytest.mark.parametrize("edges_per_strip", [5, 100_000])
def test_dissolve(spark, dice, edges_per_strip):
    tiles = {(x, y) for x in range(12) for y in range(12) if dice.random() < 0.7}
    perimeter = sum(
        (x + dx, y + dy) not in tiles
        for x, y in tiles
        for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0))
    )
    tile_shapes = [
        [plane.polygon(plane.square(x, y, 1, dice.random() < 0.5))] for x, y in tiles
    ]
    overlapping = [make_random_polygon(dice, 2, 5) for _ in range(8)]
    keyed_shapes = (
        [(1, shape) for shape in tile_shapes + tile_shapes[:20]]
        + [(2, shape) for shape in overlapping]
        + [(None, tile_shapes[0]), (3, None)]
    )
    dissolved = dict(
        rows(
            dissolve(
                make_polygons_df(spark, keyed_shapes, "key"), "key", edges_per_strip
            )
        )
    )
    assert {key: plane.verdict(shape) for key, shape in dissolved.items()} == {
        1: "valid",
        2: "valid",
    }
    assert (plane.area(dissolved[1]), plane.length(dissolved[1])) == (
        len(tiles),
        perimeter,
    )
    assert plane.area(dissolved[2]) == pytest.approx(
        plane.covered_area(list(map(plane.paths, overlapping)), any)
    )


@pytest.mark.parametrize("most_broadcast_rows", [0, runtime.MOST_BROADCAST_ROWS])
def test_nearest_line_join_on_skewed_points(
    spark, dice, monkeypatch, most_broadcast_rows
):
    monkeypatch.setattr(runtime, "MOST_BROADCAST_ROWS", most_broadcast_rows)
    points = make_skewed_points(dice)
    radial_lines = [
        [[1.0, 1.0], [dice.gauss(1, 0.2), dice.gauss(1, 0.2)]] for _ in range(150)
    ]
    other_lines = [
        [[-0.25, -900.0], [-0.25, 900.0]],
        [[-900.0, 900.3], [900.0, -900.0]],
        [[0.5, -0.9], [0.5, -0.9]],
    ]
    lines = {
        key: {"lines": [line]}
        for key, line in enumerate(radial_lines + other_lines + radial_lines[:9])
    }
    result_df = join_nearest_line(
        make_points_df(spark, points),
        spark.createDataFrame(
            lines.items(), f"line int, {GEOMETRY_COLUMN} {LINES_TYPE}"
        ),
        "line",
        0.25,
        1e-9,
        500,
    )
    check(
        result_df.select("id", "line", "distance"),
        None,
        graphs.nearest(points, lines, 0.25, 1e-9),
        1e-12,
    )


def test_nearest_line_join_shuffles_by_block_and_scales_partitions_with_segment_count(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "ROWS_PER_TASK", 100)
    shuffles = plans.track_checkpoint_shuffles(spark, monkeypatch)
    points = dict(
        enumerate((x + 0.25, y + 0.25) for x in range(-16, 16) for y in range(-16, 16))
    )
    lines = [
        (key, [[x, y + 0.25], [x + 0.5, y + 0.25]]) for key, (x, y) in points.items()
    ]
    result_df = join_nearest_line(
        make_points_df(spark, points), make_lines_df(spark, lines), "line", 1.0
    )
    assert {(row.id, row.line, row.distance) for row in result_df.collect()} == {
        (key, key, 0.25) for key in points
    }
    segment_shuffles = [
        shuffle
        for shuffle in shuffles + plans.get_shuffles(result_df)
        if "x1" in shuffle.columns and not shuffle.is_reused
    ]
    assert (
        len(lines)
        <= sum(shuffle.n_rows for shuffle in segment_shuffles)
        < 1.5 * len(lines)
    )
    assert segment_shuffles[0].n_partitions >= 50


@pytest.mark.parametrize("rows_per_block", [150, 1_000_000])
def test_nearest_line_join_across_block_boundaries(
    spark, dice, monkeypatch, rows_per_block
):
    monkeypatch.setattr(nearest, "ROWS_PER_BLOCK", rows_per_block)
    points = dict(
        enumerate((x / 4, y / 4) for x in range(-20, 21) for y in range(-20, 21))
    )
    starts = [
        (dice.randint(-20, 20) / 4, dice.randint(-20, 20) / 4) for _ in range(120)
    ]
    short_lines = [
        [[x, y], [x + dice.randint(-3, 3) / 4, y + dice.randint(-3, 3) / 4]]
        for x, y in starts
    ]
    long_lines = [
        [[3.75, -90.0], [3.75, 90.0]],
        [[-9.0, -70.0], [7.0, 80.0]],
        [[-80.0, -4.25], [80.0, -4.25]],
    ]
    lines = list(enumerate(short_lines + long_lines + short_lines[:9]))
    result_df = join_nearest_line(
        make_points_df(spark, points), make_lines_df(spark, lines), "line", 0.25, 1e-9
    )
    expected = graphs.nearest(
        points, {key: {"lines": [line]} for key, line in lines}, 0.25, 1e-9
    )
    check(result_df.select("id", "line", "distance"), None, expected, 1e-12)


def test_nearest_line_join_keeps_invalid_and_duplicate_points_and_skips_null_line_ids(
    spark,
):
    matched = [(1, 0.0, 0.5), (1, 0.0, 0.5), (1, -1e-323, 0.5), (None, 1.0, 0.5)]
    unmatched = [
        (2, None, 0.5),
        (3, None, None),
        (4, float("nan"), 0.5),
        (5, float("inf"), 0.5),
        (6, 9.0, 9.0),
    ]
    points_df = spark.createDataFrame(
        [*matched, *unmatched, (7, 1e300, 0.5)], "id bigint, x double, y double"
    )
    street = [[-1.0, 0.0], [1.0, 0.0]]
    null_id_line = [[0.0, 0.5], [9.0, 9.0]]
    lines = [
        (8, street),
        (8, street),
        (9, street),
        (None, street),
        (None, null_id_line),
        (3, [[1e300, 0.0], [1e300, 1.0]]),
    ]
    result_df = join_nearest_line(
        points_df, make_lines_df(spark, lines), "line", 1.0
    ).select("id", "line", "distance")
    check(
        result_df,
        None,
        [(row[0], 8, 0.5) for row in matched]
        + [(row[0], None, None) for row in unmatched]
        + [(7, 3, 0.0)],
    )
    assert not join_nearest_line(
        points_df.limit(0), make_lines_df(spark, []), "line", 1.0
    ).collect()


def test_dbscan_on_skewed_points(spark, dice):
    points = make_skewed_points(dice)
    result_df = dbscan(
        make_points_df(spark, points), "id", 0.1, 5, positions_per_cell=12
    )
    check(result_df.drop("x", "y"), None, graphs.clusters(points, 0.1, 5))


def test_connected_components_across_many_blocks(spark, dice):
    edges = make_skewed_graph(dice)
    actual = rows(
        connected_components(
            spark.createDataFrame(
                [start + end for start, end in edges], ENDPOINTS_SCHEMA
            ),
            1.0,
            (10, 60),
        )
    )
    roots = graphs.components(edges)
    components = [
        [row[:2] for row in group]
        for group in group_by(actual, lambda row: row[2:]).values()
    ]
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, group_by(roots, roots.get).values())
    )


def test_shortest_distances_across_many_blocks(spark, dice):
    arcs = [
        (*endpoints, float(dice.randint(0, 9)))
        for edge in make_skewed_graph(dice)
        for endpoints in (edge, edge[::-1])
        if dice.random() < 0.99
    ]
    origins = {arcs[0][0], (0.0, 0.0)}
    arcs_df = spark.createDataFrame(
        [(*start, *end, cost, start in origins) for start, end, cost in arcs],
        f"{ENDPOINTS_SCHEMA}, cost double, from_origin boolean",
    )
    distances = graphs.distances(arcs, origins)
    check(
        shortest_distances(arcs_df, 1.0, (10, 250)),
        None,
        {(*node, distances.get(node)) for arc in arcs for node in arc[:2]},
    )


def test_shortest_distances_with_disconnected_blocks(spark):
    arcs_df = spark.range(200).selectExpr(
        "double(id) x1",
        "0d y1",
        "double(id) x2",
        "1d y2",
        "2d cost",
        "id < 100 from_origin",
    )
    expected = [
        (float(x), y, 2 * y if x < 100 else None)
        for x in range(200)
        for y in (0.0, 1.0)
    ]
    check(shortest_distances(arcs_df, 1.0, (10, 50)), None, expected)


def test_resolve_ancestors_handles_deep_chains_and_long_cycles(spark):
    parents = (
        {key: key - 1 or None for key in range(1, 71)}
        | {key: 100 + (key + 1) % 50 for key in range(100, 160)}
        | {200: 999}
    )
    expected = [(key, "rooted", list(range(key - 1, 0, -1))) for key in range(1, 71)]
    expected += [(key, "cycle", None) for key in range(100, 160)] + [
        (200, "orphan", [])
    ]
    check(
        resolve_ancestors(
            spark.createDataFrame(parents.items(), "id int, parent int"), "id", "parent"
        ),
        None,
        expected,
    )


def test_running_total_preserves_order_across_range_partitions(spark, dice):
    amounts_by_key = {
        key: [dice.randint(0, 1) for _ in range(size)]
        for key, size in enumerate([3, 2000, 1, 40])
    }
    df = spark.createDataFrame(
        [
            (key, index, amount)
            for key, amounts in amounts_by_key.items()
            for index, amount in enumerate(amounts)
        ],
        "key int, at int, n int",
    )
    with runtime.defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_running_total_and_next(
            df, "key", ["at"], col("n"), col("at")
        ).drop("n")
    expected = [
        (key, index, total, index + 1 if index + 1 < len(amounts) else None)
        for key, amounts in amounts_by_key.items()
        for index, total in enumerate(accumulate(amounts))
    ]
    check(result_df, None, expected)


@pytest.mark.parametrize(("n_positions", "n_centres"), [(0, 0), (3, 3), (6, 5)])
def test_kmeans_uses_every_centroid_when_one_position_dominates(
    spark, n_positions, n_centres
):
    positions = [(float(x), 0.0) for x in range(n_positions)]
    actual = rows(
        with_kmeans_clusters(
            make_points_df(spark, dict(enumerate(positions + positions[:1] * 3000))), 5
        )
    )
    assert (
        len({row[3] for row in actual}) == len({row[4:] for row in actual}) == n_centres
    )


def test_shortest_distances_converge_in_few_iterations_on_long_block_chain(
    spark, monkeypatch
):
    calls = []
    original_exchanged = networks._exchanged
    monkeypatch.setattr(
        networks,
        "_exchanged",
        lambda *args: calls.append(1) or original_exchanged(*args),
    )
    chain_df = spark.range(800).selectExpr(
        "double(id) AS x1",
        "0d AS y1",
        "id + 1d AS x2",
        "0d AS y2",
        "0.1d AS cost",
        "id = 0 AS from_origin",
    )
    result_df = shortest_distances(chain_df, 1.0, (50, 50)).selectExpr(
        "int(x)", "distance"
    )
    check(result_df, None, [(x, x / 10) for x in range(801)], 1e-12)
    assert len(calls) <= 4


@pytest.mark.parametrize(("how", "is_stored"), [("inner", True), ("left", False)])
def test_skew_aware_join_splits_hot_key_when_joining_aggregates(spark, how, is_stored):
    with runtime.defaults(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        items_df = spark.range(0, 20_000, 1, 8).withColumn("key", least("id", lit(100)))
        counts_df = items_df.groupBy("key").count()
        joined_df = skew_aware_join(
            items_df,
            runtime.checkpoint(counts_df) if is_stored else counts_df,
            ["key"],
            how,
        )
        actual = {row.id: row["count"] for row in joined_df.collect()}
    assert actual == {i: 1 if i < 100 else 19_900 for i in range(20_000)}
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_resolve_ancestors_splits_hot_key_in_every_iteration(spark, monkeypatch):
    executed_plans = []
    original_checkpoint_with = runtime.checkpoint_with

    def record_plan_and_checkpoint(df, **metrics):
        df.collect()
        executed_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint_with(df, **metrics)

    monkeypatch.setattr(runtime, "checkpoint_with", record_plan_and_checkpoint)
    nodes_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "if(id > 0, least(id - 1, 2), null) AS parent"
    )
    with runtime.defaults(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        actual = {
            row.id: row.ancestors
            for row in resolve_ancestors(nodes_df, "id", "parent").collect()
        }
    assert actual == {i: [2, 1, 0][3 - min(i, 3) :] for i in range(20_000)}
    assert len(executed_plans) > 1 and all(
        "skew=true" in plan for plan in executed_plans
    )
