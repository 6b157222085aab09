import math

import pytest

from mapsheaf.plans import roads, streams, streets
from tests.support import graphs, plane
from tests.support.compare import LINES_TYPE, check, group_by, known, mean, rows
from tests.support.dataset import GEOMETRY_COLUMN

ROAD_LAYER = "ROAD_GENERAL1"


def group_features_by_link(data, layer):
    return group_by(
        (feature for feature in data.features(layer) if feature["LINK_ID"] is not None),
        lambda feature: feature["LINK_ID"],
    )


def ends(street):
    return tuple(street[GEOMETRY_COLUMN]["lines"][0][0][:2]), tuple(
        street[GEOMETRY_COLUMN]["lines"][-1][-1][:2]
    )


def test_sql_view_query(spark, data):
    expected = [
        (
            road_class,
            len(group),
            len(set(known(feature["LINK_ID"] for feature in group))),
            sum(feature["ONEWAY"] == "true" for feature in group),
            sum(len(feature.paths or []) for feature in group),
            mean(known(feature["WIDTH"] for feature in group)),
            max(known(feature["SURVEYED"] for feature in group), default=None),
        )
        for road_class, group in group_by(
            data.features(ROAD_LAYER), lambda feature: feature["CLASS"]
        ).items()
    ]
    schema = """CLASS bigint, n_features bigint, n_links bigint, n_one_way bigint, n_lines bigint, mean_width double,
        last_surveyed string"""
    check(roads.sql_view_query(spark, data.folder), schema, expected, 1e-12)


def test_border_link_dedup(spark, data):
    expected = []
    for link_id, group in group_features_by_link(data, ROAD_LAYER).items():
        latest = max(group, key=lambda feature: feature["SURVEYED"] or "")
        stats = (
            len(group),
            len({feature.set.path for feature in group}),
            len(set(known(feature["SPEED"] for feature in group))) > 1,
        )
        expected.append(
            (
                link_id,
                *latest.origin,
                *latest.pick(f"NAME SPEED SURVEYED {GEOMETRY_COLUMN}"),
                *stats,
            )
        )
    schema = f"""LINK_ID bigint, file_path string, rec bigint, NAME string, SPEED double, SURVEYED string, {GEOMETRY_COLUMN} {LINES_TYPE},
        n_features bigint, n_sets bigint, speed_conflict boolean"""
    check(roads.border_link_dedup(spark, data.folder), schema, expected)


def test_road_rules_join(spark, data):
    links = group_features_by_link(data, ROAD_LAYER)
    rules = group_features_by_link(data, "ROAD_RULES")
    expected = []
    for link_id in {*links, *rules}:
        road_rows = [
            (
                True,
                link["CLASS"],
                link[GEOMETRY_COLUMN] and plane.length(link[GEOMETRY_COLUMN]),
            )
            for link in links[link_id][:1]
        ] or [(False, None, None)]
        distinct_rules = {
            feature.pick("RULE AMOUNT SINCE") for feature in rules[link_id]
        }
        weight_limit = min(
            known(amount for rule, amount, _ in distinct_rules if rule == "weight"),
            default=None,
        )
        expected.append(
            (
                link_id,
                *road_rows[0],
                len(distinct_rules),
                weight_limit,
                max(known(rule[2] for rule in distinct_rules), default=None),
            )
        )
    schema = """LINK_ID bigint, has_road boolean, CLASS bigint, length_km double, n_rules bigint,
        weight_limit double, latest_since string"""
    check(roads.road_rules_join(spark, data.folder), schema, expected, 1e-12)


def test_road_length_rollup(spark, data):
    links = [
        group[0] for group in group_features_by_link(data, ROAD_LAYER).values()
    ] + [feature for feature in data.features(ROAD_LAYER) if feature["LINK_ID"] is None]
    totals = {}
    for link in links:
        length = plane.length(link[GEOMETRY_COLUMN]) if link[GEOMETRY_COLUMN] else 0.0
        for key in (
            ("class", link.set.region, link["CLASS"]),
            ("region", link.set.region, None),
            ("all", None, None),
        ):
            count, km, lane_km = totals.get(key, (0, 0, 0))
            totals[key] = (
                count + 1,
                km + length,
                lane_km + length * (link["LANES"] or 0),
            )
    schema = "grain string, region int, CLASS bigint, n_links bigint, length_km double, lane_km double"
    check(
        roads.road_length_rollup(spark, data.folder),
        schema,
        [key + sums for key, sums in totals.items()],
        1e-9,
    )


def test_stream_archive_watch(spark, data):
    expected = [
        (
            *key,
            len(group),
            len({feature.set.path for feature in group}),
            max(known(feature["AMOUNT"] for feature in group), default=None),
        )
        for key, group in group_by(
            data.features("ROAD_RULES"),
            lambda feature: (feature.set.region, feature["RULE"]),
        ).items()
    ]
    schema = "region int, RULE string, n_rules bigint, n_sets bigint, max_amount double"
    check(streams.stream_archive_watch(spark, data.folder), schema, expected)


@pytest.mark.parametrize("n_blocks", [1, 3])
def test_street_components(spark, data, n_blocks):
    valid_streets = data.usable("streets").values()
    roots = graphs.components(map(ends, valid_streets))
    expected = []
    for component in group_by(
        valid_streets, lambda street: roots[ends(street)[0]]
    ).values():
        summary = (
            min(street["street_id"] for street in component),
            len(component),
            sum(plane.length(street[GEOMETRY_COLUMN]) for street in component),
        )
        expected += [(street["street_id"], *summary) for street in component]
    schema = (
        "street_id bigint, component_id bigint, n_streets bigint, component_km double"
    )
    block_size = (math.ceil(len(valid_streets) / n_blocks),) * 2
    check(
        streets.street_components(spark, data.folder, block_size),
        schema,
        expected,
        1e-9,
    )


@pytest.mark.parametrize("n_blocks", [1, 3])
def test_street_reach(spark, data, n_blocks):
    valid_streets = data.usable("streets").values()
    edges = [
        (*ends(street), plane.length(street[GEOMETRY_COLUMN]))
        for street in valid_streets
    ]
    edges += [
        (end, start, cost)
        for (start, end, cost), street in zip(edges, valid_streets)
        if not street["one_way"]
    ]
    distances = graphs.distances(
        edges,
        [
            node
            for street in valid_streets
            if street["road_class"] == "trunk"
            for node in ends(street)
        ],
    )
    expected = [
        (street["street_id"], *map(distances.get, ends(street)))
        for street in valid_streets
    ]
    reach_df = streets.street_reach(
        spark, data.folder, (math.ceil(2 * len(valid_streets) / n_blocks),) * 2
    )
    check(reach_df, "street_id bigint, start_km double, end_km double", expected, 1e-9)


def test_approx_length_quantiles(spark, data):
    streets_by_class = group_by(
        data.usable("streets").values(), lambda street: street["road_class"]
    )
    schema = "road_class string, n_streets bigint, p50_km double, p90_km double, p99_km double, max_km double"
    actual = rows(streets.approx_length_quantiles(spark, data.folder), schema)
    assert len(actual) == len(streets_by_class)
    for road_class, count, *estimates in actual:
        lengths = sorted(
            plane.length(street[GEOMETRY_COLUMN])
            for street in streets_by_class[road_class]
        )
        assert count == len(lengths)
        assert math.isclose(estimates[-1], lengths[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, length in enumerate(lengths, 1)
                if math.isclose(length, estimate)
            ]
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )
