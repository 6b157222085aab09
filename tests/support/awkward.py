"""Small edge-case tables for the tests. All data is synthetic, including the corrupt records."""

import datetime
import math
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import make_dbf, make_set
from tests.support.plane import polygon, square

START_TIME = datetime.datetime(2024, 1, 31, 23, 30, tzinfo=datetime.UTC)
VERTEX_TYPE = pa.list_(pa.float64())
PATH_TYPE = pa.list_(VERTEX_TYPE)
POLYGONS_TYPE = pa.list_(pa.struct({"shell": PATH_TYPE, "holes": pa.list_(PATH_TYPE)}))
TIME = pa.timestamp("us", "UTC")
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
REAL = pa.float64()

AREA_FIELDS = [
    ("AREA_ID", "N", 12),
    ("NAME", "C", 40),
    ("KIND", "C", 12),
    ("COUNTY", "N", 9),
    ("POP", "N", 9),
]
AREA_FIELDS += [("FOUNDED", "D", 8), ("COASTAL", "L", 1)]
ROAD = [
    ("LINK_ID", "N", 12),
    ("NAME", "C", 40),
    ("CLASS", "N", 2),
    ("LANES", "N", 2),
    ("WIDTH", "N", 6, 2),
]
ROAD += [("SPEED", "F", 8), ("ONEWAY", "L", 1), ("SURVEYED", "D", 8)]
POI = [
    ("POI_ID", "N", 12),
    ("NAME", "C", 7),
    ("CATEGORY", "N", 4),
    ("RATING", "N", 4, 1),
]
RULE = [
    ("LINK_ID", "N", 12),
    ("RULE", "C", 12),
    ("AMOUNT", "N", 8, 2),
    ("SINCE", "D", 8),
    ("MEMO", "M", 10),
]

BOW_TIE_RING = [[0, 0], [3, 2], [3, 0], [0, 1], [0, 0]]
EDGE_CASE_POLYGONS = [
    [polygon(square(0, 0, 8), square(2, 2, 4, False)), polygon(square(3, 3, 1))],
    [polygon(square(8, 0, 8, False))],
    [polygon(square(2, 2, 4), square(3, 3, 1, False))],
    [polygon(BOW_TIE_RING)],
    [polygon(square(-9, -9, 2), square(-5, -5, 1, False))],
    [polygon([[0, 0], [1, 1], [2, 2], [0, 0]])],
    [polygon([[5, 5]] * 4)],
    [polygon([[-0.0, 0], [0, 8], [0, 8], [-4, 4, 1], [0, -0.0]])],
    [{"shell": square(0, 8, 8), "holes": None}],
    [polygon(square(0, 8, 8))],
    [polygon(square(20, 0, 4), [[20, 2], [22, 1], [22, 3], [20, 2]])],
    [polygon(square(30, 0, 2)), polygon(square(31, 1, 2)), polygon(square(33, 3, 1))],
    [polygon(square(-4e6, -4e6, 8e6))],
    None,
    [],
    [None],
    [{"shell": None, "holes": []}],
    [{"shell": square(0, 0, 1), "holes": [None]}],
    [polygon(square(0, 0, 1)[:-1])],
    [polygon([[0, 0], [0, math.nan], [1, 1], [0, 0]])],
]


def write_edge_case_tables(output_dir: Path) -> Path:
    def write_table(name, columns, rows):
        pq.write_table(
            pa.table(list(zip(*rows)), schema=pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )

    archive_rows = [
        (path, None if index % 3 else "Firm", _at(-index * 999), content)
        for index, (path, content) in enumerate(_make_archive().items())
    ]
    columns = {
        "file_path": TEXT,
        "surveyor": TEXT,
        "modified_at": TIME,
        "file_bytes": pa.binary(),
    }
    write_table("archive_files", columns, archive_rows)
    write_table(
        "partner_files",
        columns,
        [
            (path, None, START_TIME, content)
            for path, content in _make_partner_sets().items()
        ],
    )
    columns = {
        "delivery_id": LONG,
        "file_name": TEXT,
        "issued_at": TIME,
        "arrived_at": TIME,
        "file_bytes": pa.binary(),
    }
    write_table("delivery_files", columns, _make_deliveries())
    write_table(
        "json_files", {"file_name": TEXT, "file_text": TEXT}, _make_json_files()
    )
    write_table("csv_files", {"file_name": TEXT, "file_text": TEXT}, _make_csv_files())

    columns = {
        "layer_name": TEXT,
        "field_name": TEXT,
        "dbf_type": TEXT,
        "field_length": INT,
        "decimal_count": INT,
    }
    specs = [
        ("ROAD_GENERAL1", "LINK_ID", "N", 12, 0, True, None, None),
        ("ROAD_GENERAL1", "NAME", "C", 40, 0, True, 1.0, None),
        ("ROAD_GENERAL1", "WIDTH", "N", 6, 2, False, 0.75, 60.0),
        ("LANDUSE", "ZONING", "N", 4, 0, False, 10.0, 20.0),
        ("LANDUSE", "OWNER", "C", 4, 0, True, None, None),
        ("CANAL", "NAME", "C", 4, 0, True, None, None),
    ]
    write_table(
        "layer_specs",
        {**columns, "is_required": pa.bool_(), "min_value": REAL, "max_value": REAL},
        specs,
    )
    columns = {
        "sheet_id": LONG,
        "sheet_name": TEXT,
        "region_no": INT,
        **dict.fromkeys(("x_min", "y_min", "x_max", "y_max"), REAL),
    }
    write_table(
        "map_sheets",
        columns,
        [
            (1, None, 1, 0.0, 0.0, 8.0, 8.0),
            (2, "Two", 1, 8.0, 0.0, 16.0, 8.0),
            (3, "", 2, 0, 8, 8, 16),
        ],
    )

    parent_ids = [None, 1, 2, 3, 4, 5, 7, 9, 8, 9, 999, 11, *[1] * 8]
    districts = [
        (key, parent_ids[key - 1], 1 if key == 13 else 3, key % 4, None, shape)
        for key, shape in enumerate(EDGE_CASE_POLYGONS, 1)
    ]
    columns = {
        "district_id": LONG,
        "parent_id": LONG,
        "tier": INT,
        "sheet_id": LONG,
        "district_name": TEXT,
    }
    write_table("districts", {**columns, "__geometry__": POLYGONS_TYPE}, districts)
    buildings = [
        (key, 1, None if key % 3 == 0 else "house", None, 1990, shape)
        for key, shape in enumerate(EDGE_CASE_POLYGONS, -3)
    ]
    columns = {
        "building_id": LONG,
        "sheet_id": LONG,
        "usage_label": TEXT,
        "floors": INT,
        "built_year": INT,
    }
    write_table(
        "buildings",
        {**columns, "__geometry__": POLYGONS_TYPE},
        buildings + buildings[:3],
    )

    columns = {
        "street_id": LONG,
        "sheet_id": LONG,
        "street_name": TEXT,
        "road_class": TEXT,
        "lanes": INT,
        "speed_kmh": REAL,
    }
    write_table(
        "streets",
        {
            **columns,
            "one_way": pa.bool_(),
            "__geometry__": pa.struct({"lines": pa.list_(PATH_TYPE)}),
        },
        _make_streets(),
    )
    columns = {
        "place_id": LONG,
        "sheet_id": LONG,
        "place_name": TEXT,
        "category": TEXT,
        "rating": REAL,
        "is_open": pa.bool_(),
    }
    columns |= {"opened_on": pa.date32(), "surveyed_at": TIME, "received_at": TIME}
    write_table(
        "places",
        {**columns, "__geometry__": pa.struct({"point": VERTEX_TYPE})},
        _make_places(),
    )
    multipoints = [
        [[1.0, 2.0], [1.0, 2.0, 3.0]],
        [[1e21, -(2.0**-14)], [12345678.5, 1e15]],
        [],
        None,
        [None],
        [[1.0]],
    ]
    groups = [
        (key, 1, None, "tram" if key else None, {"points": points})
        for key, points in enumerate(multipoints)
    ]
    columns = {
        "group_id": LONG,
        "sheet_id": LONG,
        "group_name": TEXT,
        "transport": TEXT,
    }
    write_table(
        "stop_groups",
        {**columns, "__geometry__": pa.struct({"points": PATH_TYPE})},
        [*groups, (9, 7, "", "Bus", None)],
    )
    return output_dir


def _at(hours):
    return START_TIME + datetime.timedelta(hours=hours)


def _make_archive():
    region1_dir = "region=1/edition=2023b/"
    region2_dir = "region=2/edition=2022b/"
    region10_dir = "region=10/edition=2023b/"
    areas = [
        (1, 'Q"uote\\ é', "town", 7, 10, "00010101", "T"),
        (2, "", "", 7, "", "20230230", "?"),
        (3, "Gone", "town", 7, 1, "", "n"),
        (1, "Again", "Town", 7, "+05", "15821010", "y"),
        ("", "\0Null\xa0", "town", 8, "***", "99991231", "1"),
        (5, "Shapeless", "moor", 9, -4, "00000000", ""),
        (6, "Overlaps", "town", 8, 1, "19691231", "F"),
        (7, "Flat", "town", 10, 1, "2023 1 1", "f"),
    ]
    rings = [
        [square(2, 2, 4, False), square(0, 0, 8), square(3, 3, 1)],
        [square(8, 2, 4)],
        [square(50, 50, 1)],
        [square(2, 2, 4), square(3, 3, 1, False)],
        [square(20, 20, 2, False), square(22, 22, 2)],
        None,
        [[[21, 19], [21, 21], [24, 20], [21, 19]]],
        [[[0, 0], [1, 1], [2, 2], [0, 0]]],
    ]
    roads = [
        (1, "High Street", 1, 2, "7.50", "50", "T", "20200101"),
        (2, "", 3, "", ".75", "50.5", "y", "20210505"),
        ("", "No id", "", 1, "1234.5", "2.2e-02", "", ""),
        ("", "No id", "", 1, "123456", "1e+20", "", ""),
        (9, "Deleted", 1, 1, "1", "1", "F", "20200101"),
        ("007", "0", 2, -1, "-.0625", "1,5", "N", "19600101"),
    ]
    lines = [
        [[[0, 0], [3, 4]], [[30, 40], [31, 41]]],
        [[[5, 45], [35, 15]]],
        None,
        [[[9, 19], [9.5, 50]]],
        None,
        [[[1, 1], [1, 1]]],
    ]
    drifted_fields = [
        ("SURFACE", "C", 10),
        ("SURVEYED", "D", 8),
        ("NAME", "C", 60),
        ("LINK_ID", "N", 9),
        ("name", "C", 3),
        ("SPEED", "F", 8),
    ]
    pois = [
        (1, "日本語".encode(), 1, "4.5"),
        (2, b"\x85a\t", "", ""),
        (2, "Twin", 3, "1"),
        ("", "", 4, "2"),
    ]
    points = [[[[1, 2]]], None, [[[-0.0, 2.0**-12]]], [[[3, 4]]]]
    parcel_fields = [
        ("PARCEL_ID", "N", 12),
        ("SCORE", "N", 6),
        ("ZONING", "N", 4),
        ("COVER", "C", 12),
    ]
    rings_3d = [
        [[*vertex, 5.0] for vertex in ring]
        for ring in (square(1, 1, 10), square(7, 7, 2, False))
    ]
    return {
        **make_set(
            f"{region1_dir}Z1_P_AREA_ADMINISTRATION",
            AREA_FIELDS,
            areas,
            5,
            rings,
            deleted=[3],
        ),
        f"{region1_dir}Z1_P_AREA_ADMINISTRATION.prj": b'LOCAL_CS["Site",LOCAL_DATUM["Peg",0],UNIT["Hectometre",100.0]]',
        **make_set(
            f"{region2_dir}Z1_P_AREA_ADMINISTRATION",
            AREA_FIELDS,
            areas,
            5,
            rings,
            deleted=[3],
        ),
        **make_set(f"{region1_dir}Z0_P_AREA_ADMINISTRATION", AREA_FIELDS[::-1], [], 5),
        **make_set(
            f"{region1_dir}Z1_ROAD_GENERAL1",
            ROAD,
            roads,
            3,
            lines,
            deleted=[5],
            box=(-99, -99, 99, 99),
        ),
        **make_set(
            f"{region2_dir}Z002V001_ROAD_GENERAL1",
            ROAD,
            roads,
            23,
            lines,
            measures=True,
        ),
        **make_set(
            f"{region10_dir}Z2_OLD_ROAD_GENERAL1",
            drifted_fields,
            [("tar", "20220202", "N" * 60, 1, "low", "60")],
        ),
        **make_set(
            f"{region10_dir}Z3_ROAD_GENERAL1",
            ROAD,
            roads[:1],
            3,
            lines[:1],
            deleted=[1],
        ),
        **make_set(f"{region1_dir}Z1 ROAD_GENERAL1", ROAD, roads[:1], 3, lines[:1]),
        **make_set(f"{region1_dir}Z1_POI", POI, pois, 1, points),
        f"{region1_dir}Z1_POI.cpg": b" utf-8\n",
        f"{region1_dir}Z1_POI.shp.xml": b"<metadata/>",
        **make_set(
            f"{region1_dir}Z2_POI",
            POI,
            [(1, "日本語学".encode("shift_jis"), 1, "1")],
            1,
            points[:1],
        ),
        f"{region1_dir}Z2_POI.cpg": b"SHIFT_JIS",
        **make_set(f"{region1_dir}Z3_POI", POI, [], 1),
        **make_set(f"{region2_dir}Z3_POI", POI, pois, 1, points),
        **make_set(f"{region2_dir}Z4_POI", POI, pois, 1, points),
        f"{region2_dir}Z5_POI.DBF": make_dbf(POI, pois),
        **make_set(
            f"{region1_dir}Z1_LANDUSE",
            parcel_fields,
            [(1, 5, "007", "wood"), (2, "", "", "")],
            15,
            [rings_3d, None],
        ),
        **make_set(
            f"{region2_dir}Z2_LANDUSE",
            [("ZONING", "C", 8), ("SCORE", "F", 19, 11)],
            [("007", "1.5")],
            25,
            [[BOW_TIE_RING[::-1]]],
        ),
        **make_set(
            f"{region1_dir}Z1_ENTRANCE",
            [("SITE_ID", "N", 20)],
            [(2**63 - 1,)] * 2 + [(2**63,)],
            18,
            [[[[1, 2, 3]] * 2]] * 3,
        ),
        **make_set(
            f"{region1_dir}Z1_SPOT_HEIGHT",
            [("SPOT_ID", "N", 12)],
            [(1,)],
            11,
            [[[[1, 2, 3]]]],
            measures=True,
        ),
        **make_set(
            f"{region1_dir}Z2_SPOT_HEIGHT",
            [("SPOT_ID", "N", 12)],
            [(2,)],
            21,
            [[[[1, 2]]]],
            measures=True,
        ),
        **make_set(
            f"{region1_dir}Z1_NOTE",
            [("REC", "N", 3), ("a.b", "C", 2), ("REGION", "C", 5)],
            [(1, "x", "north")],
            1,
            points[:1],
        ),
        **make_set(f"{region1_dir}Z2_NOTE", [("NAME", "C", 3)], [("a",)], 3, lines[:1]),
        **make_set(
            f"{region1_dir}Z1_LANDMARK", [("NAME", "C", 3)], [("a",)], 31, lines[:1]
        ),
        "LEGEND.dbf": make_dbf([("NAME", "C", 60)], [("Key",)], closed=False),
        f"{region1_dir}Z1_ROAD_RULES.dbf": make_dbf(
            RULE, [(1, "weight", "3.5", "20200101", "007")] * 2 + [(77, "", "", "", "")]
        ),
        f"{region2_dir}Z1_ROAD_RULES.dbf": make_dbf(
            RULE, [(1, "Weight", "1", "20210101", ""), ("", "weight", "9", "", "")]
        ),
        "loose files/Z1_ROAD_RULES.dbf": make_dbf(RULE[:1], [(77,)]),
    }


def _make_partner_sets():
    fields = [("NAME", "C", 4)]
    records = [("a",), ("b",), ("c",)]
    geographic_wkt = b'GEOGCS["UNIT[9], auxiliary_sphere",DATUM["d",SPHEROID["s",6378000,300],TOWGS84[10,-20,30]],'
    geographic_wkt += b' PRIMEM["p", 2.5], UNIT["Degree",0.0174532925199433]]'
    rings_3d = [
        [[*vertex, 7.0] for vertex in ring]
        for ring in (square(2, 2, 1, False), square(1, 1, 5))
    ]
    shapefile_specs = {
        "S1_PLOT": (
            15,
            [rings_3d, None, [[[*vertex, 0.0] for vertex in square(9, 9, 1, False)]]],
            geographic_wkt,
        ),
        "S2_TRACK": (23, [[[[0, 0], [1, 1]], [[2, 2], [3, -3]]]] * 3, geographic_wkt),
        "S3_GATE": (8, [[[[1, 2], [1, 2]]]] * 3, geographic_wkt[:-1]),
        "S4_MARKER": (1, [[[[1, 2]]]] * 3, b" "),
    }
    files = make_set("office=1/S5_MARKER", fields, records, 1, [None] * 3) | make_set(
        "office=1/S6_PLOT", fields, [], 5
    )
    for stem, (shape_type, shapes, crs_wkt) in shapefile_specs.items():
        files |= make_set(
            f"office=1/{stem}",
            fields,
            records,
            shape_type,
            shapes,
            deleted=[1] * (shape_type == 23),
        )
        files[f"office=1/{stem}.prj"] = crs_wkt
    return (
        files
        | make_set("S7_NOTE", fields, records)
        | {"S7_NOTE.prj": geographic_wkt, "office=1/S6_PLOT.prj": geographic_wkt}
    )


def _make_deliveries():
    def make_change_files(stem, *edits, deleted=()):
        records = [
            (link_id, f"Edit {index}", 1, 2, "3", "40", "T", "20240101", operation)
            for index, (link_id, operation) in enumerate(edits)
        ]
        shapes = [
            None if operation == "D" else [[[index, 0], [1, 1]]]
            for index, (_, operation) in enumerate(edits)
        ]
        return make_set(
            f"{stem}_ROAD_CHANGE",
            [*ROAD, ("EDIT", "C", 1)],
            records,
            3,
            shapes,
            deleted,
        )

    def make_poi_files(stem, *records, **options):
        return make_set(
            f"{stem}_POI",
            POI,
            records,
            1,
            [[[[1, 2]]] if row[2] else None for row in records],
            **options,
        )

    def corrupt_files(files, suffix, transform):
        return {
            name: transform(content) if name.endswith(suffix) else content
            for name, content in files.items()
        }

    valid_files = make_poi_files(
        "Z1", (1, "日本語".encode(), 1, "4.5"), (2, "New", "", "3"), (3, "Added", 1, "")
    )
    deliveries = [
        (
            5,
            make_change_files(
                "Z1",
                (1, "U"),
                (1, "D"),
                (1, "U"),
                (2, "D"),
                (50, "U"),
                ("", "U"),
                (7, "u"),
                (7, "D"),
                deleted=[8],
            ),
        ),
        (2, make_change_files("Z2", (2, "U"), (60, "D"), (50, "D"))),
        (
            5,
            {
                **make_change_files("Z2", (50, "U")),
                **make_change_files("Z10", (50, "U")),
            },
        ),
        (
            9,
            corrupt_files(
                make_change_files("Z3", (7, "D")), "shp", lambda data: data[:-2]
            ),
        ),
        (
            9,
            corrupt_files(
                make_change_files("Z3", (7, "U")),
                "shp",
                lambda data: data[:148] + struct.pack("<i", 99) + data[152:],
            ),
        ),
        (1, valid_files),
        (
            1,
            corrupt_files(
                make_poi_files(
                    "Z1",
                    (2, "Moved", 1, ""),
                    (4, "Gone", "", ""),
                    box=(0, 0, 9, 9),
                    deleted=[2],
                ),
                "shx",
                lambda data: None,
            ),
        ),
        (8, corrupt_files(valid_files, "dbf", lambda data: None)),
        (8, corrupt_files(valid_files, "dbf", lambda data: data[:-9])),
        (8, corrupt_files(valid_files, "shp", lambda data: b"")),
        (8, corrupt_files(valid_files, "shp", lambda data: b"<html>" * 40)),
        (8, corrupt_files(valid_files, "dbf", lambda data: make_dbf(POI, []))),
        (3, make_poi_files("Z2")),
        (
            3,
            corrupt_files(
                make_poi_files("Z3", (1, "First", 1, ""), box=(5, 5, 6, 6)),
                "shx",
                lambda data: data[:-8],
            ),
        ),
        (3, make_poi_files("Z9", (1, "Only", 1, ""))),
        (
            4,
            {
                name: content
                for name, content in valid_files.items()
                if not name.endswith("shp")
            },
        ),
        (
            4,
            {
                name: content
                for name, content in valid_files.items()
                if not name.endswith("dbf")
            },
        ),
        (4, {"readme.txt": b"hello", "Z1_POI.shx": b""}),
    ]
    delay_hours = [0, 24, 24.001, -30, 1]
    rows = [
        (
            2**53 + 100 - index,
            name,
            _at(issued_hour),
            _at(50 + name.endswith("shp") * delay_hours[index % 5]),
            content,
        )
        for index, (issued_hour, files) in enumerate(deliveries)
        for name, content in files.items()
    ]
    return rows + rows[:20]


def _make_json_files():
    lines = [
        '{"key-a": 1, "key-b": [[1, 2], []], "key-c": "caf\\u00e9 \\"x\\"", "key-d": 1.5, "more": {"x": [1]}}',
        '{"key-c": "", "key-a": 3000000000}',
        '{"key-b": [[1, null]]}',
        '{"key-b": [null], "key-c": null}',
        "{}",
        "",
        "  ",
        '{"key-a": 5, "key-b": [[1',
        '{"key-a": 6} {"key-a": 7}',
        '{"key-a": 6}]',
        '[{"key-a": 8}]',
        "{'key-a': 9}",
        "null",
        ' {"key-a": -2147483648} ',
    ]
    return [
        ("a b+c%20.json", "\n".join(lines)),
        ("crlf.json", "{}\r\n{}\r\n"),
        ("empty.json", ""),
    ]


def _make_csv_files():
    header = "address_id,area_id,label,households,x,y"
    lines = [
        '001,1,"Main, 1",2,1.5,-2',
        "1,1,Same,2,1.5,-2",
        " 2 ,1, padded ,,3,4,extra",
        '3,5,"",x,NaN,1',
        "",
        header,
        "4,99",
        '5,"7",#,3,"1,5",2',
        "#6,1,,1,.5,1",
        f"{'9' * 19},1,,1,1,1",
        ",,,,,",
    ]
    return [
        ("one.csv", "\r\n".join([header, *lines])),
        ("only header.csv", f"{header}\n"),
    ]


def _make_streets():
    shapes = [
        [[[0, 0], [5, 0], [5, 5], [10, 10]]],
        [[[10, 10], [10, 11]], [[-7, -3], [-0.0, 12]]],
        [[[0, 12, 1], [0.5, 12.015625, 1], [1, 12.5], [2, 12.5], [3, 12]]],
        [[[20, 20], [3, 12]]],
        [[[20, 20], [21, 20], [21, 21], [20, 20]]],
        [[[40, 40], [40, 40]]],
        [[[4, 1], [6, 1], [6, 2], [4, 2], [5.0000005, 3]]],
        [[[0, 0], [5, 0]]],
        [[[-300, -200], [-20, -90]]],
        [[[1, 1]]],
        [[[1, 1], [math.inf, 2]]],
        [[[1, 1], None]],
        [None],
        [],
        None,
    ]
    names = [None, "", " padded ", "é" + "😀" * 30, "x" * 300]
    road_classes = ["trunk", None, "local", "local", "", "Trunk"]
    speeds = [50.0, None, math.nan, 30.0]
    rows = [
        (
            key,
            key % 3 - 1,
            names[key % 5],
            road_classes[key % 6],
            key % 3 or None,
            speeds[key % 4],
            [True, None, False][key % 3],
            {"lines": lines},
        )
        for key, lines in enumerate(shapes)
    ]
    return [*rows, *rows[:4], (99, 1, None, None, None, None, None, None)]


def _make_places():
    points = [
        [0, 0],
        [-0.0, 0, 7],
        [8, 4],
        [3.5, 3.5],
        [2.5, 2.5],
        [5, 5],
        [1, 1],
        [2, -1],
        [40, 41],
        [21, 2],
        [9e6, 9e6],
    ]
    points += [
        [-4.5, -4.5],
        [31.5, 1.5],
        [10, 10],
        *[[60, 60]] * 4,
        [60.09375, 60],
        [60.1875, 60],
        [-160, -145.5],
    ]
    points += [[1], [1, None], [1, 2, math.nan], [1, 2, 3, 4], [], None]
    names = [None, " Café 日本 😀", "x" * 253 + " y", "\0nul"]
    ratings = [4.5, None, 1e-30, -1.2345678901234567e300, 0.1 + 0.2]
    opening_dates = [None, datetime.date(1, 1, 1), datetime.date(2020, 2, 29)]
    rows = [
        (
            key,
            key % 2,
            names[key % 4],
            ["food", "Food", None][key % 3],
            math.nan if key == 10 else ratings[key % 5],
        )
        + (
            [True, False, None][key % 3],
            opening_dates[key % 3],
            None if key % 7 == 6 else _at(key % 2),
            _at([0, 24, 25, 700][key % 4]),
        )
        + ({"point": point},)
        for key, point in enumerate(points)
    ]
    return [
        *rows,
        *rows[:5],
        *[rows[2]] * 9,
        (99, 1, *[None] * 5, START_TIME, START_TIME, None),
    ]
