import csv
import json
import re

from mapsheaf.plans import areas, side_files
from mapsheaf.sources.tables import StoredTable
from tests.support import plane
from tests.support.compare import POINT, check, group_by, known
from tests.support.dataset import GEOMETRY_COLUMN


def iter_lines(data, table, skip_lines=0):
    for row in data.table(table):
        yield from (
            (row["file_name"], line)
            for line in re.split(r"\r?\n", row["file_text"])[skip_lines:]
            if line.strip()
        )


def iter_json_objects(data):
    for file_name, line in iter_lines(data, "json_files"):
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        yield file_name, line, value if isinstance(value, dict) else None


def addresses(data):
    return [
        (
            file_name,
            *[value or None for value in [*next(csv.reader([line])), *[""] * 6][:6]],
        )
        for file_name, line in iter_lines(data, "csv_files", 1)
    ]


def number(value, pattern="[0-9]{1,18}", convert=int):
    return convert(value) if value and re.fullmatch(pattern, value.strip(" ")) else None


def test_json_read_inferred(spark, data):
    expected = [
        (
            file_name,
            *((record or {}).get(f"key-{letter}") for letter in "abcd"),
            line if record is None else None,
        )
        for file_name, line, record in iter_json_objects(data)
    ]
    expected = [
        (*row[:4], None if row[4] is None else float(row[4]), row[5])
        for row in expected
    ]
    schema = "file_name string, key_a bigint, key_b array<array<bigint>>, key_c string, key_d double, bad_line string"
    check(side_files.json_read_inferred(spark, data.folder), schema, expected)


def test_json_read_declared(spark, data, tmp_path):
    def is_int32(value, depth=0):
        if depth:
            return isinstance(value, list) and all(
                is_int32(item, depth - 1) for item in value
            )
        return type(value) is int and -(2**31) <= value < 2**31

    valid_rows, quarantined_rows = [], []
    for file_name, line, record in iter_json_objects(data):
        a, b, c = ((record or {}).get(f"key-{letter}") for letter in "abc")
        if (
            record is not None
            and (a is None or is_int32(a))
            and (b is None or is_int32(b, 2))
            and isinstance(c, str | None)
        ):
            valid_rows.append((file_name, a, b, c))
        else:
            quarantined_rows.append((file_name, line))
    schema = "file_name string, key_a int, key_b array<array<int>>, key_c string"
    check(
        side_files.json_read_declared(spark, data.folder, tmp_path), schema, valid_rows
    )
    check(
        StoredTable(spark, tmp_path / "quarantine").read(),
        "file_name string, line string",
        quarantined_rows,
    )


def test_csv_folder_read(spark, data):
    schema = "file_name string, address_id string, area_id string, label string, households string, x string, y string"
    check(side_files.csv_folder_read(spark, data.folder), schema, addresses(data))


def test_csv_to_point_layer(spark, data, tmp_path):
    valid_rows, quarantined_rows = [], []
    for row in addresses(data):
        _, address_id, area_id, _, households, *coordinates = row
        point = [number(value, r"-?[0-9]+(\.[0-9]+)?", float) for value in coordinates]
        if None in (number(address_id), *point):
            quarantined_rows.append(row)
        else:
            valid_rows.append(
                (
                    number(address_id),
                    number(area_id),
                    number(households),
                    {"point": point},
                )
            )
    schema = f"ADDRESS_ID bigint, AREA_ID bigint, HOUSEHOLDS bigint, {GEOMETRY_COLUMN} {POINT}"
    check(
        side_files.csv_to_point_layer(spark, data.folder, tmp_path), schema, valid_rows
    )
    check(StoredTable(spark, tmp_path / "quarantine").read(), None, quarantined_rows)


def test_area_household_totals(spark, data):
    distinct_addresses = {
        (number(row[1]), number(row[2]), number(row[4])) for row in addresses(data)
    }
    addresses_by_area = group_by(
        (row for row in distinct_addresses if row[0] is not None), lambda row: row[1]
    )
    expected = []
    for area_id, (first, *_) in group_by(
        data.features("P_AREA_ADMINISTRATION"), lambda feature: feature["AREA_ID"]
    ).items():
        if area_id is not None:
            area_km2 = first[GEOMETRY_COLUMN] and plane.area(first[GEOMETRY_COLUMN])
            households = sum(known(row[2] for row in addresses_by_area[area_id]))
            expected.append(
                (
                    area_id,
                    first["NAME"],
                    area_km2,
                    len(addresses_by_area[area_id]),
                    households,
                    households / area_km2 if area_km2 else None,
                )
            )
    schema = "AREA_ID bigint, NAME string, area_km2 double, n_addresses bigint, n_households bigint, per_km2 double"
    check(areas.area_household_totals(spark, data.folder), schema, expected, 1e-9)
